"""The session batch job, its date-partitioned dataset and incremental merges.

Dataset layout: Parquet under ``yr=/mm=/dd=`` folders holding
``user_id, session_id, click_ts, activity_time``; the partition values are the
click's own UTC date.  Each date gets as many writers as its number of rows calls for.
"""

from __future__ import annotations

import os
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import click_text, date_parts, epoch_seconds, parse_click_ts
from eventide.operators.clicks import click_rejects, valid_clicks
from eventide.operators.ordered import DAY_SECONDS, with_bucket, with_running
from eventide.operators.sessions import (DEFAULT_RULES, SessionRules, activity_seconds, expand_clicks,
                                         session_columns, sessionized_seconds)
from eventide.sources.files import _fs
from eventide.sources.files import path_exists as _exists
from eventide.workspace import materialize, stored

PARTITION_COLUMNS = ["yr", "mm", "dd"]
DATASET_COLUMNS = ["user_id", "session_id", "click_ts", "activity_time", "yr", "mm", "dd"]
DATASET_SCHEMA = "user_id string, session_id string, click_ts string, activity_time long, yr int, mm int, dd int"
BURST_SCHEMA = "user_id string, first long, last long, yr int, mm int, dd int"
ROWS_PER_WRITER = 2_000_000


def write_partitioned(df: DataFrame, target: str, partition_cols=PARTITION_COLUMNS, sized_like: DataFrame | None = None,
                      changed_only: bool = False) -> None:
    """Replace ``target`` with ``df`` as Parquet partitioned by ``partition_cols``, or with ``changed_only``
    just the partitions that ``df`` has rows for.

    Rows are counted per partition beforehand, in ``sized_like`` if given: a table with as many rows per
    partition that is cheaper to compute.
    """
    writer = dealt_by_date(df, partition_cols, ROWS_PER_WRITER, sized_like).write.mode("overwrite").partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic" if changed_only else "static").parquet(target)


def dealt_by_date(df: DataFrame, partition_cols=PARTITION_COLUMNS, rows_per_writer: int = ROWS_PER_WRITER,
                  sized_like: DataFrame | None = None) -> DataFrame:
    """Rows dealt to tasks by date, one task for every ``rows_per_writer`` rows of a date.

    The number of tasks is fixed, as adaptive execution would merge small ones into a
    single writer of every date.
    """
    spark, pieces = df.sparkSession, F.ceil(F.col("count") / rows_per_writer).cast("int")
    sizes = (sized_like if sized_like is not None else df).groupBy(*partition_cols).count()
    sizes = sizes.select(*partition_cols, pieces.alias("_pieces")).toArrow()  # one row per date
    tasks = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")), sum(sizes["_pieces"].to_pylist()))
    rows = df.join(F.broadcast(spark.createDataFrame(sizes)), list(partition_cols), "left").select(*df.columns, F.coalesce("_pieces", F.lit(1)).alias("_pieces"))
    piece = F.pmod(F.xxhash64(*[c for c in df.columns if c not in partition_cols]), F.col("_pieces"))
    return rows.repartition(tasks, *partition_cols, piece).drop("_pieces")


def read_partitioned(spark: SparkSession, target: str, where: F.Column | None = None) -> DataFrame:
    """Read a partitioned dataset back; partition values come back as integers,
    and a filter on them prunes whole folders before any file is opened."""
    df = spark.read.parquet(target)
    return df.where(where) if where is not None else df


def dated_clicks(raw: DataFrame) -> DataFrame:
    c = valid_clicks(raw)
    return c.select("user_id", "click_ts", *date_parts("t"))


def session_rows(raw: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Sessionized clicks in the dataset layout (one row per valid click)."""
    return dated_sessions(sessionized_seconds(valid_clicks(raw), rules), rules)


def dated_sessions(seconds: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Sessionized seconds as clicks in the dataset layout."""
    rows = session_columns(expand_clicks(seconds), rules)
    return rows.select("user_id", "session_id", click_text("t").alias("click_ts"),
                       activity_seconds("ts_diff", rules.gap).alias("activity_time"), *date_parts("t"))


def daily_totals(dataset: DataFrame) -> DataFrame:
    return (dataset.groupBy("user_id", "yr", "mm", "dd")
            .agg(F.sum("activity_time").cast("long").alias("total_activity_time")))


def monthly_totals(daily: DataFrame) -> DataFrame:
    return (daily.groupBy("user_id", "yr", "mm")
            .agg(F.sum("total_activity_time").cast("long").alias("total_activity_time")))


@dataclass
class SessionJobOutput:
    dataset: DataFrame
    daily: DataFrame
    monthly: DataFrame
    rejects: DataFrame


def run_session_job(raw: DataFrame, out_dir: str, rules: SessionRules = DEFAULT_RULES) -> SessionJobOutput:
    """Raw clicks -> rejects aside -> sessions -> partitioned Parquet -> rollups.

    Writes ``sessions`` (partitioned), ``rejects``, ``daily`` and ``monthly``
    under ``out_dir``, each replacing what was there, so a rerun on the same
    input leaves the same dataset.  Rollups are computed from the dataset as
    read back from storage; the monthly one rolls up the daily one.
    """
    spark = raw.sparkSession
    paths = {k: os.path.join(out_dir, k) for k in ("sessions", "rejects", "daily", "monthly")}
    click_rejects(raw).write.mode("overwrite").parquet(paths["rejects"])
    write_partitioned(session_rows(raw, rules), paths["sessions"], sized_like=dated_clicks(raw))
    dataset = read_partitioned(spark, paths["sessions"])
    daily_totals(dataset).write.mode("overwrite").parquet(paths["daily"])
    daily = spark.read.parquet(paths["daily"])
    monthly_totals(daily).write.mode("overwrite").parquet(paths["monthly"])
    return SessionJobOutput(dataset.select(*DATASET_COLUMNS), daily,
                            spark.read.parquet(paths["monthly"]), spark.read.parquet(paths["rejects"]))


# --- incremental merge -----------------------------------------------------------

def load_fingerprint(raw: DataFrame) -> DataFrame:
    """A one-row identity of a load: row count plus an order-free hash sum."""
    h = F.xxhash64(F.coalesce(F.col("click_ts"), F.lit("\u0000null")),
                   F.coalesce(F.col("user_id"), F.lit("\u0000null")))
    return raw.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(h.cast("decimal(38,0)")).cast("string").alias("hash_sum"))


@dataclass
class MergeOutput:
    dataset: DataFrame
    rewritten: DataFrame
    applied: bool


def merge_clicks(spark: SparkSession, dataset_dir: str, raw: DataFrame,
                 rules: SessionRules = DEFAULT_RULES, load_id: str | None = None) -> MergeOutput:
    """Merge a load of raw clicks into the session dataset at ``dataset_dir``.

    A click can change only the sessions of its burst, the run of a user's clicks without an idle
    gap around it. ``_bursts`` lists every burst under each date it covers, so that a load reads
    the dates of its clicks there, and in the dataset only the dates of the bursts that it touches.
    Only date partitions whose rows change are rewritten, with dynamic partition overwrite.
    Rejected rows go to a folder per load under ``_rejects``; each applied load is recorded in ``_loads`` under
    ``load_id`` (by default a fingerprint of its rows), and a load already recorded changes nothing.

    The changed partitions are first written whole to ``_staged``, and only then copied
    over the dataset.  A run that stops in between is repeated with the same load: it finds the
    staged partitions complete and copies them again, whatever the dataset holds by then.
    """
    ledger = os.path.join(dataset_dir, "_loads")
    rejects_dir = os.path.join(dataset_dir, "_rejects")
    sessions_dir, bursts_dir = (os.path.join(dataset_dir, name) for name in ("sessions", "_bursts"))
    fp = load_fingerprint(raw)
    ident = F.lit(load_id) if load_id is not None else F.concat_ws(":", "n_rows", "hash_sum")
    fp = materialize(fp.select(ident.alias("load_id"), "n_rows", "hash_sum"))
    staged = os.path.join(dataset_dir, "_staged", f"load={_folder_name(fp.first().load_id)}")
    if _exists(spark, ledger) and spark.read.parquet(ledger).join(fp, ["load_id"]).limit(1).count():
        _remove_staged(spark, staged)
        return MergeOutput(stored_sessions(spark, sessions_dir),
                           spark.createDataFrame([], "yr int, mm int, dd int"), False)
    click_rejects(raw).write.mode("overwrite").parquet(os.path.join(rejects_dir, os.path.basename(staged)))
    if not _exists(spark, f"{staged}/bursts/_SUCCESS"):
        _stage_changes(spark, sessions_dir, bursts_dir, raw, rules, staged)
    replacement, bursts = (spark.read.parquet(f"{staged}/{name}") for name in ("sessions", "bursts"))
    write_partitioned(replacement, sessions_dir, changed_only=True)
    write_partitioned(bursts, bursts_dir, changed_only=True)
    changed = materialize(replacement.select(*PARTITION_COLUMNS).distinct())
    record_load(fp, ledger)
    _remove_staged(spark, staged)
    return MergeOutput(stored_sessions(spark, sessions_dir), changed, True)


def stored_sessions(spark: SparkSession, sessions_dir: str) -> DataFrame:
    """The session dataset, which may have no rows yet."""
    return spark.read.schema(DATASET_SCHEMA).parquet(sessions_dir)


def _remove_staged(spark: SparkSession, staged: str) -> None:
    """Delete the staged copy of one load, which is in the dataset now."""
    path, fs = _fs(spark, staged)
    if fs.exists(path):
        fs.delete(path, True)


def record_load(load: DataFrame, ledger: str) -> None:
    """Note that a load is applied; from here on it changes nothing."""
    load.write.mode("append").parquet(ledger)


def _folder_name(load_id: str) -> str:
    """A load id as part of a folder name; ids that hold other characters are told apart by a checksum."""
    plain = re.sub(r"[^0-9A-Za-z._-]", "-", load_id)
    return plain if plain == load_id else f"{plain}-{zlib.crc32(load_id.encode()):08x}"


def bursts_by_date(seconds: DataFrame, gap: int) -> DataFrame:
    """Every burst as ``user_id, first, last``, once under each UTC date from its first to its last click.

    Clicks exactly one idle gap apart count as one burst here, as the gap is credited to the later one.
    """
    edge = F.col("prev").isNull() | (F.col("d") > gap)
    opened = with_running(with_bucket(seconds.select("user_id", "t", "prev", "d")), "user_id", "t", [("first", F.when(edge, F.col("t")), "max")])
    bursts = opened.groupBy("user_id", "first").agg(F.max("t").alias("last"))
    return _each_date(bursts, "first", "last")


def _each_date(spans: DataFrame, first: str | F.Column, last: str | F.Column) -> DataFrame:
    """One row for each UTC date between two times in seconds, with the date's parts."""
    first, last = (F.col(c) if isinstance(c, str) else c for c in (first, last))
    day = F.explode(F.sequence(F.floor(first / DAY_SECONDS), F.floor(last / DAY_SECONDS)))
    return spans.withColumn("_day", day).select(*spans.columns, *date_parts(F.col("_day") * DAY_SECONDS))


def on_dates(table: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of a partitioned table on some dates. The dates are looked up first, so that only their folders are read."""
    days = [tuple(d) for d in dates.select(*PARTITION_COLUMNS).distinct().collect()]
    number = F.col("yr") * 10000 + F.col("mm") * 100 + F.col("dd")
    return table.where(number.isin([y * 10000 + m * 100 + d for y, m, d in days]))


def _stage_changes(spark: SparkSession, sessions_dir: str, bursts_dir: str, raw: DataFrame, rules: SessionRules, staged: str) -> None:
    """Write every date partition that the load changes, of the dataset and of its bursts, as it is to be afterwards."""
    new = stored(valid_clicks(raw))
    if not _exists(spark, sessions_dir):
        seconds = stored(sessionized_seconds(new, rules))
        dated_sessions(seconds, rules).write.mode("overwrite").parquet(f"{staged}/sessions")
        bursts_by_date(seconds, rules.gap).write.mode("overwrite").parquet(f"{staged}/bursts")
        return
    # A burst is touched by a click inside it, or no more than an idle gap before or after it.
    near = _each_date(new.select("user_id", "t").distinct(), F.col("t") - rules.gap, F.col("t") + rules.gap)
    old_bursts = spark.read.schema(BURST_SCHEMA).parquet(bursts_dir)
    touches = (near.t >= old_bursts["first"] - rules.gap) & (near.t <= old_bursts["last"] + rules.gap)
    same_day = [near[c] == old_bursts[c] for c in ("user_id", *PARTITION_COLUMNS)]
    touched = stored(on_dates(old_bursts, near).join(near, [*same_day, touches], "left_semi").select("user_id", "first", "last").distinct())
    touched_days = _each_date(touched, "first", "last")

    old = on_dates(stored_sessions(spark, sessions_dir), touched_days.unionByName(near, allowMissingColumns=True))
    old = old.withColumn("t", epoch_seconds(parse_click_ts("click_ts")))
    inside = [old[c] == touched_days[c] for c in ("user_id", *PARTITION_COLUMNS)] + [old.t.between(touched_days["first"], touched_days["last"])]
    history = old.join(touched_days, inside, "left_semi")
    seconds = stored(sessionized_seconds(history.select("user_id", "t").unionByName(new.select("user_id", "t")), rules))
    rows = dated_sessions(seconds, rules)

    # Dates whose rows differ, as multisets, between the old and the new version.
    counts = history.select(*DATASET_COLUMNS, F.lit(-1).alias("n")).unionByName(rows.withColumn("n", F.lit(1)))
    changed = counts.groupBy(*DATASET_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0").select(*PARTITION_COLUMNS).distinct()
    changed = spark.createDataFrame(changed.toArrow())  # one row per date
    kept = old.join(touched_days, inside, "left_anti").select(*DATASET_COLUMNS)
    kept.unionByName(rows).join(F.broadcast(changed), PARTITION_COLUMNS, "left_semi").write.mode("overwrite").parquet(f"{staged}/sessions")

    new_bursts = stored(bursts_by_date(seconds, rules.gap))
    all_bursts = on_dates(old_bursts, new_bursts)
    all_bursts.join(touched, ["user_id", "first", "last"], "left_anti").unionByName(new_bursts).write.mode("overwrite").parquet(f"{staged}/bursts")


# --- table-level queries --------------------------------------------------------

def raw_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventide.sources.tables import read_table

    return read_table(spark, tables_dir, "clickstream").select("click_ts", "user_id")


def partitioned_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid clicks partitioned by UTC date, replacing the target, and read them back."""
    from eventide.workspace import scratch_dir

    target = os.path.join(scratch_dir(spark, "partitioned-sink"), "clicks")
    write_partitioned(dated_clicks(raw_clicks(spark, tables_dir)), target)
    return read_partitioned(spark, target).select("user_id", "click_ts", "yr", "mm", "dd")


def session_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole batch job; returns the written session dataset read back."""
    from eventide.workspace import scratch_dir

    return run_session_job(raw_clicks(spark, tables_dir), scratch_dir(spark, "session-job")).dataset
