"""Stream sources: topics, event hubs and Parquet file streams."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column layout of Spark's Kafka source.
TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")
# Column layout of the event-hub source.
EVENT_SCHEMA = ("body binary, partition string, offset string, sequenceNumber bigint, "
                "enqueuedTime timestamp, publisher string, partitionKey string")


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file (its folder,
    filtered to that file's name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def topic_source(spark: SparkSession, topics: str, servers: str | None = None, fmt: str = "kafka",
                 path: str | None = None, starting_offsets: str = "earliest",
                 options: dict | None = None) -> DataFrame:
    """Subscribe to ``topics``; with no recorded progress, start at the earliest offset."""
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topics).option("startingOffsets", starting_offsets))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    stream = file_stream(spark, path, TOPIC_SCHEMA)
    wanted = [t.strip() for t in topics.split(",")]
    return stream.where(F.col("topic").isin(wanted))


def topic_text(stream: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes kept), with the message coordinates."""
    return stream.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                         "topic", "partition", "offset", "timestamp")


def event_hub_options(hub: str, consumer_group: str, connection: str,
                      position: str = "start") -> dict[str, str]:
    """Connector options to read ``hub`` from the start (or end) of the stream."""
    start = {"offset": "-1" if position == "start" else "@latest", "seqNo": -1,
             "enqueuedTime": None, "isInclusive": True}
    return {"eventhubs.connectionString": connection, "eventhubs.name": hub,
            "eventhubs.consumerGroup": consumer_group, "eventhubs.startingPosition": json.dumps(start)}


def event_source(spark: SparkSession, hub: str, consumer_group: str, connection: str,
                 fmt: str = "eventhubs", path: str | None = None, position: str = "start") -> DataFrame:
    """Read a named event hub from the start with caller-supplied connection settings."""
    if fmt == "eventhubs":
        return (spark.readStream.format("eventhubs")
                .options(**event_hub_options(hub, consumer_group, connection, position)).load())
    return file_stream(spark, path, EVENT_SCHEMA)
