"""Erasure of users from what the session job has stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.session_job import (DATASET_COLUMNS, DATASET_SCHEMA, PARTITION_COLUMNS, on_dates, raw_clicks, run_session_job,
                                        stored_sessions, write_partitioned)
from eventide.sources.tables import read_table
from eventide.workspace import materialize, scratch_dir, stored


def erase_users(spark: SparkSession, job_dir: str, users: DataFrame) -> DataFrame:
    """Erase users from the sessions, rejects, daily and monthly totals under ``job_dir``; return the sessions left.

    ``users`` has a column ``user_id``, compared as exact text; nulls and repeats change nothing. Of the sessions,
    only dates on which an erased user has rows are written anew. Files without such a user are not touched, so that
    a second call with the same users changes nothing, and one after a stop does what is left to do.
    """
    users = materialize(users.select("user_id").dropna().distinct())
    for name in ("rejects", "daily", "monthly"):
        table = spark.read.parquet(f"{job_dir}/{name}")
        if not table.join(users, "user_id", "left_semi").isEmpty():
            kept = stored(table.join(users, "user_id", "left_anti").select(table.columns))
            kept.write.mode("overwrite").parquet(f"{job_dir}/{name}")

    target = f"{job_dir}/sessions"
    sessions = stored_sessions(spark, target)
    dates = materialize(sessions.join(users, "user_id", "left_semi").select(*PARTITION_COLUMNS).distinct())
    if not dates.isEmpty():
        kept = stored(on_dates(sessions, dates).join(users, "user_id", "left_anti").select(*DATASET_COLUMNS))
        write_partitioned(kept, target, changed_only=True)
        _write_empty(spark, target, dates.join(kept.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_anti"))
    return stored_sessions(spark, target).select(*DATASET_COLUMNS)


def _write_empty(spark: SparkSession, target: str, dates: DataFrame) -> None:
    """Replace whole dates by files without rows, as a partitioned write leaves dates alone that it has no rows for."""
    nothing = spark.createDataFrame([], DATASET_SCHEMA).drop(*PARTITION_COLUMNS)
    for date in dates.collect():  # one row per date
        nothing.write.mode("overwrite").parquet("/".join([target, *(f"{c}={date[c]}" for c in PARTITION_COLUMNS)]))


def erasure_requests(messages: DataFrame) -> DataFrame:
    """Users named by the key of a topic message without a value. Keys that are null or not UTF-8 name nobody."""
    user = F.col("key").cast("string")
    return messages.where("value is null").select(F.when(F.is_valid_utf8(user), user).alias("user_id")).dropna().distinct()


def user_erasure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sessions of all clicks, then erase the users who asked for it; returns the dataset read back."""
    job_dir = scratch_dir(spark, "erasure")
    run_session_job(raw_clicks(spark, tables_dir), job_dir)
    return erase_users(spark, job_dir, erasure_requests(read_table(spark, tables_dir, "topic_messages")))
