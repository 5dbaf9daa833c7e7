"""Stream queries over ``hub_events`` and ``topic_messages``.

Each query reads its table as a stream from the start (a Parquet file stream
with the connector's columns), runs until everything available is processed,
and returns what its sink holds afterwards.  Sinks and checkpoints live in a
fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.sessions import DEFAULT_RULES
from eventide.plans.session_job import daily_totals
from eventide.sources.tables import table_path
from eventide.streaming import jobs
from eventide.streaming.sources import event_source, topic_source, topic_text
from eventide.workspace import scratch_dir

INPUT_TOPIC, OUTPUT_TOPIC = "input_topic", "output_topic"
HUB, CONSUMER_GROUP = "clicks", "$Default"


def _hub(spark, tables_dir):
    return event_source(spark, HUB, CONSUMER_GROUP, connection="", fmt="parquet",
                        path=table_path(tables_dir, "hub_events"))


def _topic(spark, tables_dir):
    return topic_source(spark, INPUT_TOPIC, fmt="parquet", path=table_path(tables_dir, "topic_messages"))


def _paths(spark, name) -> jobs.StreamPaths:
    return jobs.StreamPaths(scratch_dir(spark, name))


def event_ingest_job(spark: SparkSession, tables_dir: str, timeout_seconds: float | None = None) -> DataFrame:
    p = _paths(spark, "event-ingest")
    jobs.event_ingest(_hub(spark, tables_dir), p["table"], p["checkpoint"], timeout_seconds)
    return spark.read.parquet(p["table"])


def event_stream_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event stream's rows exactly as the source yields them."""
    p = _paths(spark, "event-source")
    jobs.copy_stream(_hub(spark, tables_dir), p["table"], p["checkpoint"])
    return spark.read.parquet(p["table"])


def stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream row once in an append-mode Parquet sink, across a stop and
    a restart (the second run finds nothing new and adds nothing)."""
    p = _paths(spark, "append-sink")
    jobs.copy_stream(_hub(spark, tables_dir), p["table"], p["checkpoint"])
    jobs.copy_stream(_hub(spark, tables_dir), p["table"], p["checkpoint"])
    return spark.read.parquet(p["table"])


def stream_bounded(spark: SparkSession, tables_dir: str, timeout_seconds: float | None = None) -> DataFrame:
    """Back-to-back micro-batches until the input present at start is drained."""
    p = _paths(spark, "bounded-run")
    q = jobs.copy_stream(_hub(spark, tables_dir), p["table"], p["checkpoint"], timeout_seconds)
    assert not q.isActive
    return spark.read.parquet(p["table"])


def topic_messages_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's messages with key and value as text."""
    p = _paths(spark, "topic-source")
    jobs.copy_stream(topic_text(_topic(spark, tables_dir)), p["table"], p["checkpoint"])
    return spark.read.parquet(p["table"])


def publish_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values published with no key to ``output_topic``; returns the topic's records."""
    p = _paths(spark, "topic-sink")
    jobs.relay_values(_topic(spark, tables_dir), OUTPUT_TOPIC, p["checkpoint"], fmt="parquet",
                      path=p["topic"], until_drained=True)
    return spark.read.parquet(p["topic"]).select("key", "value", "topic")


def relay_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value copied to the output stream; all other fields dropped."""
    return publish_values(spark, tables_dir).select("value")


def topic_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay job; returns the messages found in the output topic."""
    p = _paths(spark, "topic-relay")
    jobs.relay_job(_topic(spark, tables_dir), OUTPUT_TOPIC, p, fmt="parquet", until_drained=True)
    return jobs.read_batches(spark, p["topic"], "key binary, value binary, topic string")


def batch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per micro-batch in which the action ran, with its row count."""
    p = _paths(spark, "nonempty-batches")
    jobs.record_batches(_topic(spark, tables_dir), p["log"], p["checkpoint"])
    out = jobs.read_batches(spark, p["log"], "id long, n_rows long")
    return out.select(F.col("id").alias("batch_id"), "n_rows")


def consumed_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets consumed per topic partition over all micro-batches."""
    p = _paths(spark, "offset-ranges")
    jobs.track_offsets(_topic(spark, tables_dir), p["ranges"], p["checkpoint"])
    ranges = jobs.read_batches(spark, p["ranges"], "topic string, partition int, from_offset long, "
                                                   "until_offset long, n_rows long")
    return jobs.merge_offset_ranges(ranges)


def typed_record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming typed ingest; returns the records sink."""
    p = _paths(spark, "typed-stream")
    jobs.typed_record_stream(_topic(spark, tables_dir), p)
    return spark.read.parquet(p["records"])


def stream_session_watermark(spark: SparkSession, tables_dir: str, lateness: str = "2 days") -> DataFrame:
    """Closed sessions of the event stream; those still open when it is drained are not in the result."""
    p = _paths(spark, "closed-sessions")
    jobs.copy_stream(jobs.closed_sessions(_hub(spark, tables_dir), lateness=lateness), p["table"], p["checkpoint"])
    return spark.read.parquet(p["table"])


def _session_stream(spark, tables_dir):
    p = _paths(spark, "stream-sessions")
    jobs.session_stream(_hub(spark, tables_dir), p["dataset"], p["checkpoint"], DEFAULT_RULES)
    return jobs.session_dataset(spark, p["dataset"])


def stream_sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of the clicks on the event stream, late arrivals included."""
    return _session_stream(spark, tables_dir).select("user_id", "session_id", "click_ts", "activity_time")


def stream_time_spent_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity seconds per user, from the session dataset the stream maintains."""
    return daily_totals(_session_stream(spark, tables_dir))


