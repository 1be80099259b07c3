"""Readers and writers: landed parquet tables, JSON documents, delimited text and reports."""
