"""How many users come, come back and are there at the same time, from ``clickstream``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import seconds_to_timestamp, utc_date
from eventide.operators.sessions import DEFAULT_RULES, SessionRules, sessionized_seconds
from eventide.plans.clicks import clicks

HOUR = 3600


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts: of the users who first came in one week, how many are active in each later week.

    A user's weeks fit into one small set, so each user is one row after the first aggregate.
    """
    monday = F.date_trunc("week", utc_date("t").cast("timestamp_ntz")).cast("date")
    users = (clicks(spark, tables_dir).select("user_id", monday.alias("week"))
             .groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks")))
    active = (users.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_week", "week_number", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def active_users_rolling(spark: SparkSession, tables_dir: str, week: int = 7, month: int = 30) -> DataFrame:
    """Exact distinct users of the last 7 and 30 dates, and new users, for every date with a click.

    An active date counts its user in the windows that end on it and on the following dates, up to
    the user's next active date.  So each user date adds one and takes one away, and a running sum
    over dates gives the distinct users, without comparing windows.
    """
    dates = clicks(spark, tables_dir).select("user_id", utc_date("t").alias("day")).distinct()
    order = Window.partitionBy("user_id").orderBy("day")
    dates = dates.select("day", F.lead("day").over(order).alias("next"), F.lag("day").over(order).isNull().alias("new"))

    def steps(days: int) -> F.Column:
        end = F.least(F.date_add("day", days), F.coalesce("next", F.date_add("day", days)))
        return F.array(F.struct(F.col("day").alias("day"), F.lit(1).alias("step")), F.struct(end.alias("day"), F.lit(-1).alias("step")))

    def changes(days: int, name: str) -> DataFrame:
        return dates.select(F.inline(steps(days))).groupBy("day").agg(F.sum("step").alias(name))

    new = dates.groupBy("day").agg(F.sum(F.col("new").cast("int")).alias("new_users"))
    # One row per date from here on, so the running sums are short.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = changes(week, "wau").join(changes(month, "mau"), "day", "full").join(new, "day", "full")
    return (daily.select(F.col("day").alias("activity_date"), F.sum(F.coalesce("wau", F.lit(0))).over(running).alias("wau"),
                         F.sum(F.coalesce("mau", F.lit(0))).over(running).alias("mau"), "new_users").where("new_users is not null"))


def session_concurrency(spark: SparkSession, tables_dir: str, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Per hour with an open session: how many are open in it, and how many at most in one second.

    Sessions are cut at the hours they span, so each hour is counted by itself.
    """
    seconds = sessionized_seconds(clicks(spark, tables_dir), rules)
    sessions = seconds.groupBy("user_id", "start").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    hours = F.sequence(F.floor(F.col("first") / HOUR), F.floor(F.col("last") / HOUR))
    parts = sessions.select("first", "last", F.explode(hours).alias("hour"))
    begin, end = F.greatest("first", F.col("hour") * HOUR), F.least(F.col("last") + 1, (F.col("hour") + 1) * HOUR)
    steps = F.array(F.struct(begin.alias("t"), F.lit(1).alias("step"), F.lit(1).alias("opened")), F.struct(end.alias("t"), F.lit(-1).alias("step"), F.lit(0).alias("opened")))
    changes = parts.select("hour", F.inline(steps)).groupBy("hour", "t").agg(F.sum("step").alias("step"), F.sum("opened").alias("opened"))
    running = Window.partitionBy("hour").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (changes.withColumn("open", F.sum("step").over(running)).groupBy("hour").agg(F.sum("opened").alias("sessions_open"), F.max("open").alias("peak_sessions"))
            .select(seconds_to_timestamp(F.col("hour") * HOUR).alias("hour_start"), "sessions_open", "peak_sessions"))
