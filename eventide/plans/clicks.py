"""Queries over the raw ``clickstream`` table (``click_ts`` text, ``user_id`` text).

Every query validates clicks the same way (see
:mod:`eventide.operators.clicks`), works in whole UTC epoch seconds and returns
``click_ts`` exactly as given (a valid click time is already canonical text, so
it is rebuilt from its seconds after repeated clicks were collapsed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import click_text, date_parts, seconds_to_timestamp
from eventide.operators.clicks import click_rejects, parse_timestamps, valid_clicks
from eventide.operators.sessions import (DEFAULT_RULES, SessionRules, activity_seconds,
                                         click_timeline, expand_clicks, previous_seconds, session_columns,
                                         sessionized_seconds)
from eventide.operators.ordered import compact_seconds, with_bucket, with_running
from eventide.sources.tables import read_table

WIDE_RULES = SessionRules(gap=43200, cap=86400)


def clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "clickstream").select("click_ts", "user_id")


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_clicks(clickstream(spark, tables_dir))


# --- row-level parsing ---------------------------------------------------------

def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its parsed UTC instant ``ts`` (null when invalid)."""
    return parse_timestamps(clickstream(spark, tables_dir))


def rejected_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot be sessionized, each with its reason."""
    return click_rejects(clickstream(spark, tables_dir))


def click_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day (UTC) of each valid click; no shuffle."""
    c = clicks(spark, tables_dir)
    return c.select("user_id", "click_ts", *date_parts("t"))


# --- ordered per-user values ---------------------------------------------------

def _click_rows(spark, tables_dir, rules=DEFAULT_RULES, sessions=False) -> DataFrame:
    c = clicks(spark, tables_dir)
    secs = sessionized_seconds(c, rules) if sessions else previous_seconds(c)
    return expand_clicks(secs).withColumn("click_ts", click_text("t"))


def previous_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same user's previous click time, null for the first."""
    rows = _click_rows(spark, tables_dir)
    return rows.select("user_id", "click_ts", seconds_to_timestamp("lag_t").alias("ts_lag"))


def click_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the same user's previous click (0 for the first)."""
    rows = _click_rows(spark, tables_dir)
    return rows.select("user_id", "click_ts", "ts_diff")


def activity_time(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Each click's gap credited as activity, or 0 when the gap exceeds the idle gap."""
    rows = _click_rows(spark, tables_dir, rules)
    return rows.select("user_id", "click_ts", "ts_diff",
                       activity_seconds("ts_diff", rules.gap).alias("activity_time"))


def session_gap_split(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Burst number of each click: idle gaps of at least ``gap`` seconds before it."""
    rows = expand_clicks(click_timeline(clicks(spark, tables_dir), rules))
    return rows.select("user_id", click_text("t").alias("click_ts"), "burst")


def click_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click's 1-based position in its user's time order, and the user's count.

    A per-key ordered computation over a user's whole history, run as running
    sums over distinct seconds so that a heavy user is spread over many tasks.
    """
    secs = with_bucket(compact_seconds(clicks(spark, tables_dir)))
    secs = with_running(secs, "user_id", "t", [("upto", F.col("n"), "sum")], totals=("upto",))
    rows = secs.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    return rows.select("user_id", click_text("t").alias("click_ts"),
                       (F.col("upto") - F.col("n") + F.col("k")).cast("long").alias("seq"),
                       F.col("upto_total").cast("long").alias("n_clicks"))


def collect_user_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One time-ordered list of ``(ts, ts_diff)`` per user.

    The list is built from distinct seconds (with their counts) and expanded
    inside the array, so only distinct seconds cross the shuffle.
    """
    secs = previous_seconds(clicks(spark, tables_dir))
    per_user = secs.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("t", "d", "n"))).alias("secs"))
    expanded = F.flatten(F.transform("secs", lambda x: F.concat(
        F.array_repeat(F.struct(seconds_to_timestamp(x["t"]).alias("ts"), F.lit(0).cast("long").alias("ts_diff")),
                       (x["n"] - 1).cast("int")),
        F.array(F.struct(seconds_to_timestamp(x["t"]).alias("ts"), x["d"].alias("ts_diff"))))))
    return per_user.select("user_id", expanded.alias("clicks"))


# --- sessions ------------------------------------------------------------------

def _session_rows(spark, tables_dir, rules=DEFAULT_RULES) -> DataFrame:
    return session_columns(_click_rows(spark, tables_dir, rules, sessions=True), rules)


def session_duration_cap(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """The start time of each click's session."""
    return _session_rows(spark, tables_dir, rules).select("user_id", "click_ts", "session_start")


def session_keys(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Each click's session key: ISO-8601 start with milliseconds and zone, then the user."""
    return _session_rows(spark, tables_dir, rules).select("user_id", "click_ts", "session_key")


def sessionize(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Every valid click with its session id and activity seconds."""
    rows = _session_rows(spark, tables_dir, rules)
    return rows.select("user_id", "session_id", "click_ts",
                       activity_seconds("ts_diff", rules.gap).alias("activity_time"))


def session_ids_by_zone(spark: SparkSession, tables_dir: str, zone: str = "+05:30",
                        rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Sessionize clicks whose times are wall-clock times at the fixed offset ``zone``.

    Only the ids differ from :func:`sessionize`: their keys name the offset.
    """
    rows = session_columns(_click_rows(spark, tables_dir, rules, sessions=True), rules, zone=zone)
    return rows.select("user_id", "session_id", "click_ts", activity_seconds("ts_diff", rules.gap).alias("activity_time"))


def sessionize_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize with a 12-hour idle gap and a 24-hour cap, where the cap matters."""
    return sessionize(spark, tables_dir, WIDE_RULES)


def _sessions(spark, tables_dir, rules=DEFAULT_RULES) -> DataFrame:
    secs = sessionized_seconds(clicks(spark, tables_dir), rules)
    per = (secs.groupBy("user_id", "start")
           .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"),
                F.sum("n").alias("n_clicks"),
                F.sum(activity_seconds("d", rules.gap)).alias("total_activity_time")))
    return session_columns(per, rules)


def session_summary(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """One row per session: bounds, click count and activity seconds."""
    s = _sessions(spark, tables_dir, rules)
    return s.select("user_id", "session_id",
                    seconds_to_timestamp("first_t").alias("session_start"),
                    seconds_to_timestamp("last_t").alias("session_end"),
                    F.col("n_clicks").cast("long"), F.col("total_activity_time").cast("long"))


def session_ids(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Every distinct session key with its MD5 session id."""
    return _sessions(spark, tables_dir, rules).select("session_key", "session_id")


def session_duration_quantiles(spark: SparkSession, tables_dir: str,
                               rules: SessionRules = DEFAULT_RULES, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 session duration per month of session start.

    ``percentile_approx`` keeps a mergeable sketch per group, so this is one
    partial-aggregate shuffle; with ``accuracy`` 10000 the rank error is at
    most n/10000.
    """
    s = _sessions(spark, tables_dir, rules)
    s = s.select(*date_parts("first_t"), (F.col("last_t") - F.col("first_t")).alias("duration"))
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    out = s.groupBy("yr", "mm").agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("q"))
    return out.select("yr", "mm", "n_sessions",
                      F.col("q")[0].cast("double").alias("p50"),
                      F.col("q")[1].cast("double").alias("p90"),
                      F.col("q")[2].cast("double").alias("p99"))


# --- rollups -------------------------------------------------------------------

def time_spent_daily(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Activity seconds per user and UTC day; a gap counts on the later click's day."""
    secs = previous_seconds(clicks(spark, tables_dir))
    return (secs.select("user_id", *date_parts("t"), activity_seconds("d", rules.gap).alias("a"))
            .groupBy("user_id", "yr", "mm", "dd")
            .agg(F.sum("a").cast("long").alias("total_activity_time")))


def time_spent_monthly(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Activity seconds per user and UTC month, rolled up from the daily totals."""
    daily = time_spent_daily(spark, tables_dir, rules)
    return (daily.groupBy("user_id", "yr", "mm")
            .agg(F.sum("total_activity_time").cast("long").alias("total_activity_time")))


def approx_daily_active_users(spark: SparkSession, tables_dir: str, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct active users per UTC day.

    A HyperLogLog sketch of ``2^log_buckets`` buckets is off by about 0.8% on busy days and
    counts days of up to about two thousand users exactly.
    """
    c = clicks(spark, tables_dir)
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_buckets)))
    return c.select("user_id", *date_parts("t")).groupBy("yr", "mm", "dd").agg(sketch.cast("double").alias("active_users"))


# --- reference SQL (DuckDB) ----------------------------------------------------
# Each statement states what the query above returns, over views named after
# the tables.  They are plain SQL, with a recursive walk for the session cap.

VALID_CLICKS_SQL = r"""
SELECT user_id, click_ts,
       epoch(try_strptime(click_ts, '%Y-%m-%d %H:%M:%S'))::BIGINT AS t
FROM clickstream
WHERE user_id IS NOT NULL
  AND regexp_full_match(click_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(click_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

CLICK_GAPS_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL})
SELECT user_id, click_ts, t,
       lag(t) OVER (PARTITION BY user_id ORDER BY t) AS prev_t,
       coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t), 0) AS d,
       row_number() OVER (PARTITION BY user_id ORDER BY t) AS rn
FROM v
"""

PARSE_TIMESTAMP_SQL = r"""
SELECT click_ts, user_id,
       CASE WHEN regexp_full_match(click_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(click_ts, '%Y-%m-%d %H:%M:%S') END AS ts
FROM clickstream
"""

CLICK_REJECTS_SQL = r"""
SELECT click_ts, user_id,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN click_ts IS NULL THEN 'null_time'
            ELSE 'bad_time' END AS reason
FROM clickstream
WHERE user_id IS NULL OR click_ts IS NULL
   OR NOT regexp_full_match(click_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
   OR try_strptime(click_ts, '%Y-%m-%d %H:%M:%S') IS NULL
"""

DATE_PARTS_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL})
SELECT user_id, click_ts,
       year(make_timestamp(t * 1000000))::INTEGER AS yr,
       month(make_timestamp(t * 1000000))::INTEGER AS mm,
       day(make_timestamp(t * 1000000))::INTEGER AS dd
FROM v
"""

PREVIOUS_CLICK_SQL = f"""
WITH g AS ({CLICK_GAPS_SQL})
SELECT user_id, click_ts, make_timestamp(prev_t * 1000000) AS ts_lag FROM g
"""

CLICK_GAP_SQL = f"""
WITH g AS ({CLICK_GAPS_SQL})
SELECT user_id, click_ts, d::BIGINT AS ts_diff FROM g
"""

ACTIVITY_TIME_SQL = f"""
WITH g AS ({CLICK_GAPS_SQL})
SELECT user_id, click_ts, d::BIGINT AS ts_diff,
       (CASE WHEN d > 3600 THEN 0 ELSE d END)::BIGINT AS activity_time
FROM g
"""

SESSION_GAP_SPLIT_SQL = f"""
WITH g AS ({CLICK_GAPS_SQL})
SELECT user_id, click_ts,
       sum(CASE WHEN d >= 3600 THEN 1 ELSE 0 END)
         OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS burst
FROM g
"""

CLICK_SEQUENCE_SQL = f"""
WITH g AS ({CLICK_GAPS_SQL})
SELECT user_id, click_ts, rn::BIGINT AS seq,
       (count(*) OVER (PARTITION BY user_id))::BIGINT AS n_clicks
FROM g
"""


def session_walk_sql(gap: int = 3600, cap: int = 7200) -> str:
    """Sessions by walking each user's clicks in order (a recursive query)."""
    return f"""
WITH RECURSIVE g AS ({CLICK_GAPS_SQL}),
walk AS (
  SELECT user_id, rn, t, t AS start FROM g WHERE rn = 1
  UNION ALL
  SELECT g.user_id, g.rn, g.t,
         CASE WHEN g.d >= {gap} OR g.t - walk.start >= {cap} THEN g.t ELSE walk.start END
  FROM walk JOIN g ON g.user_id = walk.user_id AND g.rn = walk.rn + 1
),
labelled AS (
  SELECT g.user_id, g.click_ts, g.t, g.d, walk.start,
         strftime(make_timestamp(walk.start * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z' || g.user_id AS session_key,
         (CASE WHEN g.d > {gap} THEN 0 ELSE g.d END)::BIGINT AS activity_time
  FROM g JOIN walk USING (user_id, rn)
)
SELECT * FROM labelled
"""


SESSIONIZE_SQL = f"""
WITH s AS ({session_walk_sql()})
SELECT user_id, md5(session_key) AS session_id, click_ts, activity_time FROM s
"""

SESSIONIZE_WIDE_SQL = f"""
WITH s AS ({session_walk_sql(43200, 86400)})
SELECT user_id, md5(session_key) AS session_id, click_ts, activity_time FROM s
"""

SESSION_DURATION_CAP_SQL = f"""
WITH s AS ({session_walk_sql()})
SELECT user_id, click_ts, make_timestamp(start * 1000000) AS session_start FROM s
"""

SESSION_KEY_SQL = f"""
WITH s AS ({session_walk_sql()})
SELECT user_id, click_ts, session_key FROM s
"""

MD5_ID_SQL = f"""
WITH s AS ({session_walk_sql()})
SELECT DISTINCT session_key, md5(session_key) AS session_id FROM s
"""

SESSION_SUMMARY_SQL = f"""
WITH s AS ({session_walk_sql()})
SELECT user_id, md5(session_key) AS session_id,
       make_timestamp(min(t) * 1000000) AS session_start,
       make_timestamp(max(t) * 1000000) AS session_end,
       count(*)::BIGINT AS n_clicks, sum(activity_time)::BIGINT AS total_activity_time
FROM s GROUP BY user_id, session_key
"""

TIME_SPENT_DAILY_SQL = f"""
WITH g AS ({CLICK_GAPS_SQL})
SELECT user_id,
       year(make_timestamp(t * 1000000))::INTEGER AS yr,
       month(make_timestamp(t * 1000000))::INTEGER AS mm,
       day(make_timestamp(t * 1000000))::INTEGER AS dd,
       sum(CASE WHEN d > 3600 THEN 0 ELSE d END)::BIGINT AS total_activity_time
FROM g GROUP BY ALL
"""

TIME_SPENT_MONTHLY_SQL = f"""
WITH g AS ({CLICK_GAPS_SQL})
SELECT user_id,
       year(make_timestamp(t * 1000000))::INTEGER AS yr,
       month(make_timestamp(t * 1000000))::INTEGER AS mm,
       sum(CASE WHEN d > 3600 THEN 0 ELSE d END)::BIGINT AS total_activity_time
FROM g GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL})
SELECT year(make_timestamp(t * 1000000))::INTEGER AS yr,
       month(make_timestamp(t * 1000000))::INTEGER AS mm,
       day(make_timestamp(t * 1000000))::INTEGER AS dd,
       count(DISTINCT user_id)::DOUBLE AS active_users
FROM v GROUP BY ALL
"""
