"""Readers and writers: Parquet tables, uploaded delimited files, LIBSVM text."""
