"""Readers for tables, VCF text and gene lists."""
