"""Join queries over ``persons``, ``programs`` and ``statuses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.relational import (explode_positions, join_drop_left_key, join_full_outer_unique,
                                           join_inner, join_using)
from eventide.sources.tables import read_table

PERSON_COLUMNS = ["id", "name", "graduate_program", "spark_status"]
PROGRAM_COLUMNS = ["program_id", "degree", "department", "school"]


def _persons(spark, d):
    return read_table(spark, d, "persons").select(*PERSON_COLUMNS)


def _programs(spark, d):
    return read_table(spark, d, "programs").select("id", "degree", "department", "school")


def persons_with_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People joined to their graduate program; people without one are absent."""
    j = join_inner(_persons(spark, tables_dir), _programs(spark, tables_dir),
                   "graduate_program", "id", rename_right_key="program_id")
    return j.select(*PERSON_COLUMNS, *PROGRAM_COLUMNS)


def persons_programs_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person and every program, matched where possible, padded with nulls."""
    j = join_full_outer_unique(_persons(spark, tables_dir), _programs(spark, tables_dir),
                               "graduate_program", "id", rename_right_key="program_id")
    return j.select(*PERSON_COLUMNS, *PROGRAM_COLUMNS)


def persons_join_using(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join on the shared ``graduate_program`` name; the key comes once, first."""
    prog = _programs(spark, tables_dir).withColumnRenamed("id", "graduate_program")
    j = join_using(_persons(spark, tables_dir), prog, "graduate_program")
    return j.select("graduate_program", "id", "name", "spark_status", "degree", "department", "school")


def persons_join_drop_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join on an expression between same-named keys, dropping the persons copy."""
    prog = _programs(spark, tables_dir).withColumnRenamed("id", "graduate_program")
    return join_drop_left_key(_persons(spark, tables_dir), prog, "graduate_program")


def person_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each person's status list, with its position."""
    e = explode_positions(_persons(spark, tables_dir), ["id"], "spark_status", "status_id")
    return e.select("id", F.col("pos").cast("int"), "status_id")


def person_status_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status codes labelled with their names; unknown codes and nulls give no row."""
    e = explode_positions(_persons(spark, tables_dir), ["id", "name"], "spark_status", "status_id")
    st = read_table(spark, tables_dir, "statuses").select(F.col("id").alias("sid"), "status")
    j = e.join(st, e["status_id"] == st["sid"], "inner")
    return j.select("id", "name", F.col("pos").cast("int"), "status_id", "status")


# --- reference SQL (DuckDB) ----------------------------------------------------

JOIN_INNER_SQL = """
SELECT p.id, p.name, p.graduate_program, p.spark_status,
       g.id AS program_id, g.degree, g.department, g.school
FROM persons p JOIN programs g ON p.graduate_program = g.id
"""

JOIN_FULL_OUTER_SQL = """
SELECT p.id, p.name, p.graduate_program, p.spark_status,
       g.id AS program_id, g.degree, g.department, g.school
FROM persons p FULL OUTER JOIN programs g ON p.graduate_program = g.id
"""

JOIN_USING_SQL = """
SELECT p.graduate_program, p.id, p.name, p.spark_status, g.degree, g.department, g.school
FROM persons p JOIN programs g ON p.graduate_program = g.id
"""

JOIN_DROP_DUPLICATE_KEY_SQL = """
SELECT p.id, p.name, p.spark_status, g.id AS graduate_program, g.degree, g.department, g.school
FROM persons p JOIN programs g ON p.graduate_program = g.id
"""

EXPLODE_ARRAY_SQL = """
SELECT id, (i - 1)::INTEGER AS pos, spark_status[i] AS status_id
FROM persons, range(1, len(spark_status) + 1) r(i)
WHERE spark_status IS NOT NULL
"""

PERSON_STATUS_JOIN_SQL = """
SELECT p.id, p.name, (i - 1)::INTEGER AS pos, p.spark_status[i] AS status_id, s.status
FROM persons p, range(1, len(p.spark_status) + 1) r(i)
JOIN statuses s ON s.id = p.spark_status[i]
WHERE p.spark_status IS NOT NULL
"""
