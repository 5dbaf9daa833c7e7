"""Raw click validation: parse times, keep valid clicks, set the rest aside.

A valid click has a non-null user and a click time of the exact form
``yyyy-MM-dd HH:mm:ss`` naming a real UTC time.  User ids are exact text: case,
spaces and Unicode all count, so they are never normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import epoch_seconds, parse_click_ts, read_click_ts


def parse_timestamps(raw: DataFrame, ts_col: str = "click_ts", user_col: str = "user_id") -> DataFrame:
    """Every input row with ``ts``: the parsed UTC instant, or null."""
    return raw.select(F.col(ts_col), F.col(user_col), parse_click_ts(ts_col).alias("ts"))


def valid_clicks(raw: DataFrame, ts_col: str = "click_ts", user_col: str = "user_id") -> DataFrame:
    """Valid clicks as ``(user_id, click_ts, t)`` with ``t`` in whole epoch seconds."""
    # Spark parses once to filter and again for the result, where the layout needs no second check.
    return (raw.where(F.col(user_col).isNotNull() & parse_click_ts(ts_col).isNotNull())
            .select(F.col(user_col).alias("user_id"), F.col(ts_col).alias("click_ts"),
                    epoch_seconds(read_click_ts(ts_col)).alias("t")))


def click_rejects(raw: DataFrame, ts_col: str = "click_ts", user_col: str = "user_id") -> DataFrame:
    """Rows that cannot be sessionized, with ``reason``: null_user, null_time or bad_time."""
    ts = parse_click_ts(ts_col)
    reason = (F.when(F.col(user_col).isNull(), "null_user")
              .when(F.col(ts_col).isNull(), "null_time")
              .when(ts.isNull(), "bad_time"))
    return (raw.select(F.col(ts_col).alias("click_ts"), F.col(user_col).alias("user_id"),
                       reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
