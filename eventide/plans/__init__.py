"""Whole jobs and table-level queries.

Each public function takes ``(spark, tables_dir)`` - the folder holding the
input tables as ``<name>.parquet`` - and returns a DataFrame.  Jobs that write
take their output folders as arguments and return what they wrote, read back.
"""
