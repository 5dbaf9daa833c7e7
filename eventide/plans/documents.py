"""Jobs over whole JSON documents (``json_docs``: one row per file, its full text)."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.documents import document_records, map_documents, measure_documents
from eventide.sources.tables import read_table
from eventide.workspace import scratch_dir


@dataclass
class DocumentJobOutput:
    records: DataFrame
    quarantine: DataFrame


def run_document_job(docs: DataFrame, records_dir: str, quarantine_dir: str) -> DocumentJobOutput:
    """Parse every document, write its records as a table and quarantine the
    documents that yield no record (empty, truncated or not an array/object)."""
    spark = docs.sparkSession
    records = document_records(docs)
    records.write.mode("overwrite").parquet(records_dir)
    written = spark.read.parquet(records_dir)
    bad = docs.select("path").join(written.select("path").distinct(), "path", "left_anti")
    bad.write.mode("overwrite").parquet(quarantine_dir)
    return DocumentJobOutput(written, spark.read.parquet(quarantine_dir))


def json_document_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document job over ``json_docs``; returns the records table."""
    base = scratch_dir(spark, "json-documents")
    out = run_document_job(read_table(spark, tables_dir, "json_docs"),
                           os.path.join(base, "records"), os.path.join(base, "quarantine"))
    return out.records


def document_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A per-partition function over documents: characters and lines of each."""
    docs = read_table(spark, tables_dir, "json_docs").select("path", "value")
    return map_documents(docs, measure_documents, "path string, n_chars long, n_lines long")
