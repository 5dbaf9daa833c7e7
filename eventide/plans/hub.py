"""Queries over ``hub_events`` (an event-hub stream as its reader yields it)
and the reconciliation of streamed clicks with batch clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import with_record
from eventide.functions.time import epoch_seconds, parse_click_ts, seconds_between
from eventide.operators.relational import symmetric_difference
from eventide.sources.tables import read_table

ROWS_PER_TASK = 1_000_000
CLICK_FIELDS = {"user_id": "string", "click_ts": "string"}


def decode_body(events: DataFrame, body: str = "body", out: str = "Body") -> DataFrame:
    """Cast the binary body to text in place.

    The cast never fails: bytes that are not valid UTF-8 are kept as they are
    (``make_valid_utf8`` would replace them instead).
    """
    cols = [F.col(body).cast("string").alias(out) if c == body else F.col(c) for c in events.columns]
    return events.select(*cols)


def hub_clicks(events: DataFrame) -> DataFrame:
    """Clicks carried in bodies that are UTF-8 JSON objects with string
    ``user_id`` and ``click_ts``; other bodies are skipped."""
    return with_record(events, F.col("body").cast("string"), CLICK_FIELDS).drop("is_corrupt")


def hub_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hub_events")


def decoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body as text with the event coordinates."""
    e = decode_body(hub_events(spark, tables_dir))
    return e.select("Body", "partition", "sequenceNumber", "enqueuedTime")


def ingest_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole seconds between each click's time and its arrival time."""
    c = hub_clicks(hub_events(spark, tables_dir))
    t = epoch_seconds(parse_click_ts("click_ts"))
    c = c.where(t.isNotNull() & F.col("user_id").isNotNull())
    return c.select("partition", "sequenceNumber", "click_ts", "enqueuedTime",
                    seconds_between(epoch_seconds("enqueuedTime"), t).alias("delay_seconds"))


def stream_batch_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(user_id, click_ts)`` pairs present only in the batch clicks or
    only in the streamed clicks."""
    clicks, events = read_table(spark, tables_dir, "clickstream"), hub_events(spark, tables_dir)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (clicks.count() + events.count()) // ROWS_PER_TASK + 1)
    batch = (clicks.select("user_id", "click_ts")
             .where(F.col("user_id").isNotNull() & F.col("click_ts").isNotNull()))
    stream = (hub_clicks(events).select("user_id", "click_ts")
              .where(F.col("user_id").isNotNull() & F.col("click_ts").isNotNull()))
    return symmetric_difference(batch, stream, "batch_only", "stream_only", tasks=tasks)
