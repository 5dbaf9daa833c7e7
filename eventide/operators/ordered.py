"""Per-key ordered scans that stay parallel when one key holds much of the data.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so a single heavy user would serialise the job.  These helpers instead
partition by ``(key, bucket)``, where ``bucket`` is a fixed slice of time, run
the window inside each bucket, and carry the value across bucket boundaries
from a per-``(key, bucket)`` summary.  That summary has at most one row per key
and bucket (its size grows with the time span, not with the row count), so the
only per-key sequential step is tiny.

All helpers expect ``order`` to be unique within a key (for example distinct
seconds after :func:`compact_seconds`), so running values are well defined.
Running sums assume non-negative values (counts), so that a bucket's total is
its last running value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def compact_seconds(clicks: DataFrame, key: str = "user_id", t: str = "t") -> DataFrame:
    """Distinct ``(key, t)`` with the multiplicity ``n``.

    Repeated clicks in the same second share every session property, so the
    ordered work runs on distinct seconds only.  The aggregate combines map
    side, which collapses a heavy key's repeats before the shuffle.
    """
    return clicks.groupBy(key, t).agg(F.count(F.lit(1)).alias("n"))


def with_bucket(df: DataFrame, t: str = "t", width: int = DAY_SECONDS, out: str = "bucket") -> DataFrame:
    return df.withColumn(out, F.floor(F.col(t) / F.lit(width)).cast("long"))


def with_previous(df: DataFrame, key: str, order: str, bucket: str = "bucket",
                  out: str = "prev") -> DataFrame:
    """Add the previous ``order`` value of the same key (null for the first)."""
    w = Window.partitionBy(key, bucket).orderBy(order)
    local = df.withColumn("_local", F.lag(order).over(w))
    # The bucket summary is taken from the windowed rows, which are already
    # clustered by (key, bucket): the input is shuffled once, not twice.
    summary = local.groupBy(key, bucket).agg(F.max(order).alias("_bmax"))
    carry = summary.select(
        key, bucket,
        F.lag("_bmax").over(Window.partitionBy(key).orderBy(bucket)).alias("_carry"))
    return (local.join(carry, [key, bucket], "inner")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_local", "_carry"))


def with_running(df: DataFrame, key: str, order: str, specs: Sequence[tuple[str, Column, str]],
                 bucket: str = "bucket", totals: Sequence[str] = ()) -> DataFrame:
    """Add inclusive running aggregates per key in ``order``.

    ``specs`` holds ``(output name, value column, 'sum' | 'max')``.  Each is the
    aggregate over the key's rows up to and including the current one.  For
    names listed in ``totals`` the key-wide aggregate is added as
    ``<name>_total``; it comes from the per-bucket summary, so no join on the
    key alone (which would send a heavy key to one task) is needed.
    """
    w_local = (Window.partitionBy(key, bucket).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_carry = (Window.partitionBy(key).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    w_all = Window.partitionBy(key)
    fns = {"sum": F.sum, "max": F.max}
    local = df
    for name, value, how in specs:
        local = local.withColumn(f"_l_{name}", fns[how](value).over(w_local))
    # Per-bucket aggregate = the last running value of the bucket; taking it
    # from the windowed rows reuses their (key, bucket) clustering.
    summary = local.groupBy(key, bucket).agg(
        *[F.max(f"_l_{name}").alias(f"_b_{name}")
          for name, _, how in specs])
    carry = summary.select(
        key, bucket,
        *[fns[how](f"_b_{name}").over(w_carry).alias(f"_c_{name}") for name, _, how in specs],
        *[fns[how](f"_b_{name}").over(w_all).alias(f"{name}_total")
          for name, _, how in specs if name in totals])
    out = local.join(carry, [key, bucket], "inner")
    for name, _, how in specs:
        loc, carried = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if how == "sum":
            value = loc + F.coalesce(carried, F.lit(0))
        else:
            value = F.greatest(loc, carried)
        out = out.withColumn(name, value).drop(f"_l_{name}", f"_c_{name}")
    return out


def with_latest(rows: DataFrame, events: DataFrame, key: str, t: str, value: str, within: int, width: int = DAY_SECONDS) -> DataFrame:
    """As-of join: to each row its key's latest event at or before ``t``, at least of the last ``within`` seconds.

    Adds the event's ``value``, and its time as ``<value>_t``; an earlier event than that may be found or not. Both
    tables are dealt by key and time bucket, so that a heavy key is spread over many tasks. A
    bucket's last event is copied into the following buckets that it can reach.
    """
    seen = f"{value}_t"
    event = F.struct(F.col(t).alias(seen), F.col(value).alias(value))
    placed = with_bucket(events, t, width).select(key, "bucket", F.col(t).alias("_at"), event.alias("_event"))
    reach = F.explode(F.sequence(F.col("bucket") + 1, F.floor((F.col("_event")[seen] + within) / width)))
    last = placed.groupBy(key, "bucket").agg(F.max("_event").alias("_event")).where(F.floor((F.col("_event")[seen] + within) / width) > F.col("bucket"))
    copies = last.select(key, reach.alias("bucket"), F.col("_event")[seen].alias("_at"), "_event")
    asked = with_bucket(rows, t, width).select(key, "bucket", F.col(t).alias("_at"), F.struct(*rows.columns).alias("_row"))
    both = asked.unionByName(placed.unionByName(copies), allowMissingColumns=True)
    # Of one second, events come first.
    order = Window.partitionBy(key, "bucket").orderBy("_at", F.col("_row").isNotNull())
    found = both.withColumn("_event", F.last("_event", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return found.where(F.col("_row").isNotNull()).select("_row.*", "_event.*")
