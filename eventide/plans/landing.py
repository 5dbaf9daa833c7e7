"""Validated ingest of landing files: verdicts, success table, audit and routing.

The table-level queries read ``landing_files`` (one row per listed file, with
its content).  :func:`run_landing_ingest` is the whole job over a real landing
folder: it writes the accepted rows and the audit, then moves every file.
Re-running it over the same files adds no rows: beside each table stands a ledger of
the files it holds, by a hash of path and bytes, and appends skip those.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.landing import (REQUIRED_COLUMNS, accepted_rows, audit_rows, conform, data_rows,
                                        header_verdicts, long_values)
from eventide.sources.files import _fs, path_exists, read_binary_files
from eventide.sources.tables import read_table
from eventide.workspace import materialize, scratch_dir

LOAD_COLUMNS = ["id", "name", "email", "age", "salary", "note"]
RECORD_TYPE = [("id", "bigint"), ("name", "string"), ("email", "string"), ("age", "int"), ("salary", "string")]


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files").select("path", "content")


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_verdicts(landing_files(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the outcome of every file to an audit table; returns the table."""
    table = os.path.join(scratch_dir(spark, "audit"), "audit")
    append_audit(landing_files(spark, tables_dir), table)
    return stored_rows(spark, table)


def load_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the rows of accepted files to a success table; returns the table."""
    table = os.path.join(scratch_dir(spark, "load"), "success")
    append_accepted(landing_files(spark, tables_dir), table)
    return stored_rows(spark, table)


def delimited_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty file's field values bound by header name (a long table)."""
    return long_values(data_rows(landing_files(spark, tables_dir)))


def conformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows bound to ``id bigint, name, email, age int, salary``."""
    rows = accepted_rows(landing_files(spark, tables_dir), LOAD_COLUMNS)
    return conform(rows, RECORD_TYPE, required=REQUIRED_COLUMNS)


# --- the whole job -------------------------------------------------------------

LEDGER_SCHEMA = "batch_key string, load string, part string"


def batch_keys(files: DataFrame) -> DataFrame:
    """Each file's path with its batch key, and the part of a ledger in which that is noted."""
    content = F.coalesce("content", F.lit(b"").cast("binary"))
    keys = files.select("path", F.sha2(F.concat(F.col("path").cast("binary"), content), 256).alias("batch_key"))
    return keys.withColumn("part", F.left("batch_key", F.lit(1)))


def append_new(rows: DataFrame, files: DataFrame, target: str) -> None:
    """Append the rows of files that ``target`` does not hold yet.

    A ledger under ``target`` notes files before their rows are written, together with the load that brings them.
    A load is one folder, complete or not; where a run stopped before its load was complete, the next run over
    those files writes that folder again. The table itself is never read, and of the ledger only the
    parts in which the given files would stand.
    """
    spark, ledger = rows.sparkSession, os.path.join(target, "_files")
    keys, load = batch_keys(files), uuid.uuid4().hex
    folder = lambda name: os.path.join(target, f"load={name}")
    unfinished = []
    if path_exists(spark, ledger):
        keys = materialize(keys)
        parts = [r.part for r in keys.select("part").distinct().collect()]
        noted = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("part").isin(parts)).drop("part")
        known = materialize(keys.select("path", "batch_key").join(noted, "batch_key"))
        unfinished = [r.load for r in known.select("load").distinct().collect() if not path_exists(spark, folder(r.load) + "/_SUCCESS")]
        keys = keys.join(known, "batch_key", "left_anti")
        for name in unfinished:
            rows.join(known.where(F.col("load") == name).select("path"), "path", "left_semi").write.mode("overwrite").parquet(folder(name))
        if keys.isEmpty():
            return
        rows = rows.join(keys.select("path"), "path", "left_semi")
    keys.select("batch_key", F.lit(load).alias("load"), "part").repartition("part").write.mode("append").partitionBy("part").parquet(ledger)
    rows.write.mode("overwrite").parquet(folder(load))


def stored_rows(spark: SparkSession, table: str) -> DataFrame:
    """A table filled by appends, without the column that tells its loads apart."""
    return spark.read.parquet(table).drop("load")


def append_accepted(files: DataFrame, table: str, required=REQUIRED_COLUMNS) -> None:
    """Append the data rows of accepted files, bound by column name; a rerun adds nothing."""
    append_new(accepted_rows(files, LOAD_COLUMNS, required), files, table)


def append_audit(files: DataFrame, table: str, required=REQUIRED_COLUMNS) -> None:
    """Append one row per file with its outcome; a rerun adds nothing."""
    append_new(audit_rows(files, required), files, table)


def move_files(spark: SparkSession, routes: DataFrame, processed_dir: str, rejected_dir: str, at_once: int = 16) -> int:
    """Rename each routed file into its destination folder, several at a time.

    A file whose name is taken there goes to a subfolder named after its batch key.  Raises if a
    file could not be moved, so that none stays behind unnoticed.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in (processed_dir, rejected_dir):
        target, fs = _fs(spark, folder)
        fs.mkdirs(target)

    def move(row) -> bool:
        source, fs = _fs(spark, row.path)
        folder = path_of(processed_dir if row.destination == "processed" else rejected_dir)
        target = path_of(folder, source.getName())
        if fs.exists(target):
            folder = path_of(folder, row.batch_key[:16])
            fs.mkdirs(folder)
            target = path_of(folder, source.getName())
            if fs.exists(target):  # the same bytes under the same name, moved before
                target = path_of(folder, f"{uuid.uuid4().hex[:8]}-{source.getName()}")
        if not fs.rename(source, target):
            raise OSError(f"could not move {row.path} to {target}")
        return True

    with ThreadPoolExecutor(at_once) as pool:
        return sum(pool.map(move, routes.select("path", "destination", "batch_key").toLocalIterator()))


@dataclass
class LandingIngestOutput:
    audit: DataFrame
    routes: DataFrame
    success_table: str
    audit_table: str
    moved: int


def run_landing_ingest(spark: SparkSession, landing_dir: str, success_table: str, audit_table: str,
                       processed_dir: str, rejected_dir: str,
                       required=REQUIRED_COLUMNS) -> LandingIngestOutput:
    """Validate, load, audit and route every file in ``landing_dir`` (one level).

    Order: accepted rows are appended to the success table, then the audit
    rows, and files are moved last.  A run that stops in between leaves the files that it
    did not move in place, and a rerun finishes the job without adding anything twice.
    """
    files = read_binary_files(spark, landing_dir).select("path", "content").cache()
    append_accepted(files, success_table, required)
    append_audit(files, audit_table, required)
    audit = materialize(audit_rows(files, required).join(batch_keys(files), "path"))
    routes = audit.select("path", F.col("status").alias("destination"), "batch_key")
    moved = move_files(spark, routes, processed_dir, rejected_dir)
    files.unpersist()
    return LandingIngestOutput(audit.select("path", "status", "missing", "n_rows"), routes.select("path", "destination"),
                               success_table, audit_table, moved)


def landing_folders(base: str) -> dict[str, str]:
    return {name: os.path.join(base, name) for name in ("success", "audit", "processed", "rejected")}
