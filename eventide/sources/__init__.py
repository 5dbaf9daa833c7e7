"""Readers: Parquet tables, delimited and quoted CSV, whole files, lines and JSON."""
