"""Shared storage: paths, intermediate tables and tables published in batches."""
