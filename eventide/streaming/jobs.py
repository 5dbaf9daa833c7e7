"""Stream jobs: ingest, relay, per-batch actions, offset ranges, typed records
and sessions maintained from a stream.

Per-batch writes made from ``foreachBatch`` go to ``<folder>/batch_id=<id>``
with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import parse_click_ts
from eventide.operators.sessions import DEFAULT_RULES, SessionRules
from eventide.plans.hub import decode_body, hub_clicks
from eventide.plans.messages import accepted_records, parse_messages
from eventide.plans.session_job import merge_clicks, stored_sessions
from eventide.sources.files import path_exists
from eventide.streaming.sinks import append_sink, nonempty_batches, run_bounded, topic_sink


@dataclass
class StreamPaths:
    """Output and checkpoint folders of one stream job."""

    base: str

    def __getitem__(self, name: str) -> str:
        return os.path.join(self.base, name)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What all batches wrote; an empty table if no batch has written yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("batch_id")


# --- ingest ---------------------------------------------------------------------

def event_ingest(stream: DataFrame, table: str, checkpoint: str, timeout_seconds: float | None = None,
                 trigger="available_now"):
    """Decode each event body to text in place and append the rows to ``table``."""
    q = append_sink(decode_body(stream), table, checkpoint, trigger=trigger)
    return run_bounded(q, timeout_seconds)


def copy_stream(stream: DataFrame, table: str, checkpoint: str, timeout_seconds: float | None = None,
                trigger="available_now", console: bool = False):
    """Append every row of a stream unchanged to a Parquet folder (or the console)."""
    return run_bounded(append_sink(stream, table, checkpoint, trigger=trigger, console=console),
                       timeout_seconds)


# --- relay, batches and offsets -------------------------------------------------

def relay_values(stream: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                 fmt: str = "kafka", path: str | None = None, trigger="1 second",
                 timeout_seconds: float | None = None, until_drained: bool = False):
    """Copy every value to ``topic`` in micro-batches, dropping all other fields."""
    q = topic_sink(stream.select("value"), topic, checkpoint, servers, fmt, path, trigger)
    return run_bounded(q, timeout_seconds, until_drained)


def record_batches(stream: DataFrame, log_dir: str, checkpoint: str, trigger="available_now",
                   timeout_seconds: float | None = None):
    """Run an action on every non-empty micro-batch; the action records the
    batch id and its row count."""
    def action(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit(batch_id).cast("long").alias("id"), "n_rows"), log_dir, batch_id)

    w = stream.writeStream.foreachBatch(nonempty_batches(action)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return run_bounded(w.start(), timeout_seconds)


def offset_ranges(batch: DataFrame) -> DataFrame:
    """The half-open offset range read per topic partition in one batch."""
    return (batch.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("n_rows")))


def merge_offset_ranges(ranges: DataFrame) -> DataFrame:
    return (ranges.groupBy("topic", "partition")
            .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
                 F.sum("n_rows").cast("long").alias("n_rows")))


def track_offsets(stream: DataFrame, ranges_dir: str, checkpoint: str, trigger="available_now",
                  timeout_seconds: float | None = None):
    """Record each batch's offset range per topic partition as it completes."""
    def action(batch: DataFrame, batch_id: int) -> None:
        write_batch(offset_ranges(batch), ranges_dir, batch_id)

    w = stream.writeStream.foreachBatch(nonempty_batches(action)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return run_bounded(w.start(), timeout_seconds)


def relay_job(stream: DataFrame, topic: str, paths: StreamPaths, servers: str | None = None,
              fmt: str = "kafka", trigger="1 second", timeout_seconds: float | None = None,
              until_drained: bool = False):
    """The topic relay: per non-empty batch, record its offset ranges, then
    publish its values (no key) to ``topic``; progress is checkpointed after
    each batch, so a restart resumes there.  Kafka output is at least once
    (idempotent producer); the file stand-in is exactly once per batch."""
    topic_dir, ranges_dir = paths["topic"], paths["ranges"]

    def action(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(offset_ranges(batch), ranges_dir, batch_id)
        out = batch.selectExpr("CAST(NULL AS BINARY) AS key", "value", f"'{topic}' AS topic")
        if fmt == "kafka":
            (out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
             .option("kafka.enable.idempotence", "true").option("kafka.acks", "all").save())
        else:
            write_batch(out, topic_dir, batch_id)
        batch.unpersist()

    w = stream.writeStream.foreachBatch(nonempty_batches(action)).option("checkpointLocation", paths["checkpoint"])
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return run_bounded(w.start(), timeout_seconds, until_drained)


# --- typed records ----------------------------------------------------------------

def typed_record_stream(stream: DataFrame, paths: StreamPaths, trigger="available_now",
                        timeout_seconds: float | None = None):
    """Parse values as typed records as they arrive: good records to one file
    sink, the rest with their reason to a quarantine sink (exactly once each)."""
    parsed = parse_messages(stream)
    good = accepted_records(parsed)
    bad = parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    q1 = append_sink(good, paths["records"], paths["records_checkpoint"], trigger=trigger)
    q2 = append_sink(bad, paths["quarantine"], paths["quarantine_checkpoint"], trigger=trigger)
    try:
        run_bounded(q1, timeout_seconds)
    except BaseException:
        q2.stop()
        raise
    run_bounded(q2, timeout_seconds)


# --- sessions with bounded state ----------------------------------------------------

def closed_sessions(stream: DataFrame, gap_seconds: int = 3600, lateness: str = "2 days") -> DataFrame:
    """Sessions of a click stream, each emitted once, when it can no longer change.

    A session is a run of a user's clicks without an idle gap of ``gap_seconds``; a maximum
    duration is not applied.  The watermark trails the latest click time seen by ``lateness``.  A
    session closes once the watermark passes its last click by the gap, and clicks older than the
    watermark are dropped, so the state holds only users active within that time.
    """
    clicks = hub_clicks(stream).select("user_id", parse_click_ts("click_ts").alias("ts")).where("user_id is not null and ts is not null")
    window = F.session_window("ts", f"{gap_seconds} seconds")
    closed = clicks.withWatermark("ts", lateness).groupBy("user_id", window).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("n_clicks"))
    return closed.drop("session_window")


# --- sessions maintained from a stream --------------------------------------------

def session_stream(stream: DataFrame, dataset_dir: str, checkpoint: str,
                   rules: SessionRules = DEFAULT_RULES, trigger="available_now",
                   timeout_seconds: float | None = None):
    """Keep a session dataset equal to batch sessionization of all clicks seen.

    Each micro-batch of clicks is merged into the partitioned dataset (see
    :func:`eventide.plans.session_job.merge_clicks`): the users it touches are
    re-sessionized, so late arrivals land in their sessions, and only changed
    date partitions are rewritten.  The load id names the query and the batch, so a replayed
    batch changes nothing, and a query with a new checkpoint, which numbers its batches
    from 0 again, adds to what others have merged.
    """
    clicks = hub_clicks(stream).select("click_ts", "user_id")

    def action(batch: DataFrame, batch_id: int) -> None:
        query = json.loads(batch.sparkSession.read.text(os.path.join(checkpoint, "metadata")).first().value)["id"]
        merge_clicks(batch.sparkSession, dataset_dir, batch, rules, load_id=f"{query}-{batch_id}")

    w = stream.sparkSession and clicks.writeStream.foreachBatch(nonempty_batches(action))
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return run_bounded(w.start(), timeout_seconds)


def session_dataset(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return stored_sessions(spark, os.path.join(dataset_dir, "sessions"))
