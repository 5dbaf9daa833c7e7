"""A current table of people, kept from successive landing files: the newest row of each id counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.landing import accepted_rows
from eventide.plans.landing import append_new
from eventide.sources.files import _fs, path_exists
from eventide.sources.tables import read_table
from eventide.workspace import scratch_dir

PERSON = ["name", "email", "age", "salary"]
ORDER = ["modificationTime", "path", "row_number"]


def latest_version(spark: SparkSession, table: str) -> int:
    """The number of the last version written in full; 0 where there is none."""
    if not path_exists(spark, table):
        return 0
    root, fs = _fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    return max((int(n[1:]) for n in names if n[1:].isdigit() and path_exists(spark, f"{table}/{n}/_SUCCESS")), default=0)


def upsert_people(files: DataFrame, folder: str) -> DataFrame:
    """Apply landing files (path, modificationTime, content) to the stored table; returns it as it is now.

    A row replaces the earlier row of its id whole. What counts is the file's time, then its path, then the
    row's place in it, not the order in which files arrive, so applying a file again changes
    nothing. Rows without an id go to ``rejects``. Each call writes a new version beside the old one, which
    readers can use until the new one is complete.
    """
    spark, table = files.sparkSession, f"{folder}/people"
    rows = accepted_rows(files, ["id", *PERSON]).join(files.select("path", "modificationTime"), "path")
    append_new(rows.where("id is null"), files, f"{folder}/rejects")
    rows = rows.where("id is not null").select("id", *ORDER, *PERSON)
    version = latest_version(spark, table)
    if version:
        rows = rows.unionByName(spark.read.parquet(f"{table}/v{version}"))
    newest = rows.groupBy("id").agg(F.max(F.struct(*ORDER, *PERSON)).alias("newest")).select("id", "newest.*")
    newest.write.mode("overwrite").parquet(f"{table}/v{version + 1}")
    return spark.read.parquet(f"{table}/v{version + 1}").select("id", *PERSON, "path")


def people_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table after all landing files."""
    return upsert_people(read_table(spark, tables_dir, "landing_files"), scratch_dir(spark, "people"))
