"""Queries over the shared ``events`` table (``user_id`` bigint, ``ts`` wall clock).

``ts`` is a ``TIMESTAMP_NTZ`` read as UTC.  Events are ordered at full
precision and sessionized on whole seconds, so all events of one second share
their session; of several events in one second only the earliest carries the
gap to the previous second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import date_parts, epoch_seconds_ntz
from eventide.operators.sessions import (DEFAULT_RULES, SessionRules, activity_seconds,
                                         previous_seconds, session_columns, sessionized_seconds)
from eventide.sources.tables import read_table


def event_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a user and a time, as ``(user_id, ts, t)``."""
    e = read_table(spark, tables_dir, "events").select("user_id", "ts")
    return (e.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("t", epoch_seconds_ntz("ts")))


def events_sessionize(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Every event with its session id and activity seconds."""
    rows = event_clicks(spark, tables_dir)
    labels = sessionized_seconds(rows.select("user_id", "t"), rules).select("user_id", "t", "d", "start")
    first_in_second = F.row_number().over(Window.partitionBy("user_id", "t").orderBy("ts")) == 1
    joined = rows.join(labels, ["user_id", "t"], "inner")
    joined = joined.withColumn("gap", F.when(first_in_second, F.col("d")).otherwise(F.lit(0)))
    out = session_columns(joined, rules)
    return out.select("user_id", "ts", "session_id",
                      activity_seconds("gap", rules.gap).alias("activity_time"))


def events_time_spent_daily(spark: SparkSession, tables_dir: str,
                            rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """How long was each user active on each UTC day of the event table."""
    secs = previous_seconds(event_clicks(spark, tables_dir).select("user_id", "t"))
    return (secs.select("user_id", *date_parts("t"), activity_seconds("d", rules.gap).alias("a"))
            .groupBy("user_id", "yr", "mm", "dd")
            .agg(F.sum("a").cast("long").alias("total_activity_time")))


# --- reference SQL (DuckDB) ----------------------------------------------------

EVENT_GAPS_SQL = """
SELECT user_id, ts, floor(epoch(ts))::BIGINT AS t,
       row_number() OVER (PARTITION BY user_id ORDER BY ts) AS rn,
       coalesce(floor(epoch(ts))::BIGINT
                - lag(floor(epoch(ts))::BIGINT) OVER (PARTITION BY user_id ORDER BY ts), 0) AS d
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
"""

EVENTS_TIME_SPENT_DAILY_SQL = f"""
WITH g AS ({EVENT_GAPS_SQL})
SELECT user_id, year(ts)::INTEGER AS yr, month(ts)::INTEGER AS mm, day(ts)::INTEGER AS dd,
       sum(CASE WHEN d > 3600 THEN 0 ELSE d END)::BIGINT AS total_activity_time
FROM g GROUP BY ALL
"""

EVENTS_SESSIONIZE_SQL = f"""
WITH RECURSIVE g AS ({EVENT_GAPS_SQL}),
walk AS (
  SELECT user_id, rn, t, t AS start FROM g WHERE rn = 1
  UNION ALL
  SELECT g.user_id, g.rn, g.t,
         CASE WHEN g.d >= 3600 OR g.t - walk.start >= 7200 THEN g.t ELSE walk.start END
  FROM walk JOIN g ON g.user_id = walk.user_id AND g.rn = walk.rn + 1
)
SELECT g.user_id, g.ts,
       md5(strftime(make_timestamp(walk.start * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z'
           || CAST(g.user_id AS VARCHAR)) AS session_id,
       (CASE WHEN g.d > 3600 THEN 0 ELSE g.d END)::BIGINT AS activity_time
FROM g JOIN walk USING (user_id, rn)
"""
