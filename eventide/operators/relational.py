"""Joins that always return unique column names, array explosion and set difference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               rename_right_key: str | None = None) -> DataFrame:
    """Inner equi-join on differently named keys, keeping every column of both.

    Nulls never match.  The join strategy is Spark's: a right side whose size
    the Parquet footers bound below the broadcast threshold is broadcast,
    anything larger is shuffled.
    """
    r = right.withColumnRenamed(right_key, rename_right_key) if rename_right_key else right
    rk = rename_right_key or right_key
    return left.join(r, left[left_key] == r[rk], "inner")


def join_full_outer_unique(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           rename_right_key: str | None = None) -> DataFrame:
    """Full outer equi-join where ``right_key`` is unique on the right side.

    Written as a left outer join plus the right rows that no left row matches.
    That keeps the plan shuffle-free when the right side is small, and a hot
    left key (a third of the rows on one value) can be split by adaptive skew
    handling - neither is possible for a plain full outer join.
    """
    r = right.withColumnRenamed(right_key, rename_right_key) if rename_right_key else right
    rk = rename_right_key or right_key
    matched = left.join(r, left[left_key] == r[rk], "left_outer")
    keys = left.select(F.col(left_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    unmatched = r.join(keys, r[rk] == keys["_k"], "left_anti")
    for c in left.columns:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    return matched.unionByName(unmatched.select(*matched.columns))


def join_using(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a column both sides share by name; the key appears once, first."""
    return left.join(right, key, "inner")


def join_drop_left_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on an expression between same-named keys, then drop the left copy."""
    return left.join(right, left[key] == right[key], "inner").drop(left[key])


def explode_positions(df: DataFrame, keep: Sequence[str], array_col: str, value_name: str) -> DataFrame:
    """One row per array element with its 0-based ``pos``; null or empty arrays give none."""
    return df.select(*keep, F.posexplode(array_col).alias("pos", value_name))


def symmetric_difference(a: DataFrame, b: DataFrame, a_label: str, b_label: str,
                         side: str = "side", tasks: int | None = None) -> DataFrame:
    """Distinct rows present on exactly one side, tagged with that side's label.

    One shuffle: both sides are tagged, unioned and grouped on every column. By default
    repeats collapse before the exchange, in tasks that each hold the distinct rows of one input split.
    With ``tasks`` rows are dealt to so many tasks first, which bounds what one of them holds.
    """
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    if tasks:
        tagged = tagged.repartition(tasks, *cols)
    g = tagged.groupBy(*cols).agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    return (g.where(F.col("_a") + F.col("_b") == 1)
            .select(F.when(F.col("_a") == 1, F.lit(a_label)).otherwise(F.lit(b_label)).alias(side), *cols))
