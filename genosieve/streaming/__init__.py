"""Structured Streaming jobs. Each stores its checkpoint and output tables in one directory and resumes from it."""
