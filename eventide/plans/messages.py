"""Typed records from topic messages: ``Name`` string, ``Age`` int, ``Salary`` string.

Message values are bytes; they are read as UTF-8 text and parsed as one JSON
object with exact, case-sensitive field names (see
:mod:`eventide.functions.records`).  Good records go to a typed table and the
rest to a quarantine table with the reason.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import with_record
from eventide.functions.time import epoch_seconds, session_id
from eventide.operators.clicks import valid_clicks
from eventide.operators.ordered import with_latest
from eventide.operators.sessions import DEFAULT_RULES, SessionRules, sessionized_seconds
from eventide.sources.tables import read_table
from eventide.workspace import scratch_dir

RECORD_FIELDS = {"Name": "string", "Age": "int", "Salary": "string"}
RECORD_COLUMNS = list(RECORD_FIELDS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Each message with its parsed record fields, ``is_corrupt`` and ``reason``.

    ``reason`` is null for an accepted record, else ``null_value``,
    ``corrupt`` or ``missing_name``.
    """
    out = with_record(messages, F.col("value").cast("string"), RECORD_FIELDS)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("is_corrupt"), F.lit("corrupt"))
              .when(F.col("Name").isNull(), F.lit("missing_name")))
    return out.withColumn("reason", reason)


def accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("partition", "offset", *RECORD_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message parsed under the record type, corrupt ones flagged."""
    p = parse_messages(messages_table(spark, tables_dir))
    return p.select("partition", "offset", *RECORD_COLUMNS, "is_corrupt")


def typed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become typed records, with the reason."""
    return rejected_records(parse_messages(messages_table(spark, tables_dir)))


@dataclass
class TypedRecordOutput:
    records: DataFrame
    quarantine: DataFrame


def run_typed_record_job(messages: DataFrame, records_dir: str, quarantine_dir: str) -> TypedRecordOutput:
    """Write accepted records as a typed Parquet table and the rest to quarantine.

    Both writes replace their target, so a rerun over the same messages leaves
    the same tables.  Returns both tables read back from storage.
    """
    spark = messages.sparkSession
    parsed = parse_messages(messages)
    accepted_records(parsed).write.mode("overwrite").parquet(records_dir)
    rejected_records(parsed).write.mode("overwrite").parquet(quarantine_dir)
    return TypedRecordOutput(spark.read.parquet(records_dir), spark.read.parquet(quarantine_dir))


def typed_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the typed-record job over ``topic_messages``; returns the typed table."""
    base = scratch_dir(spark, "typed-records")
    out = run_typed_record_job(messages_table(spark, tables_dir),
                               os.path.join(base, "records"), os.path.join(base, "quarantine"))
    return out.records


# --- the session in which a message was sent ------------------------------------------

def messages_in_sessions(messages: DataFrame, clicks: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Tie every topic message to the click session its producer was in when sending it.

    ``clicks`` has ``user_id`` and ``t`` in seconds. A message belongs to the session of its user's latest click up to
    its own second, if the session was still open then: neither idle for the gap nor as old as the cap. Returns
    one row per message with ``session_id`` and ``seconds_since_click``, both null where there is no such session.
    Copies of a message count once; messages without a readable key have no user.
    """
    text = F.col("key").cast("string")
    sent = messages.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", F.when(F.is_valid_utf8(text), text).alias("user_id"), epoch_seconds("timestamp").alias("t"))
    starts = sessionized_seconds(clicks, rules).select("user_id", "t", "start")
    found = with_latest(sent.where("user_id is not null"), starts, "user_id", "t", "start", within=rules.gap)
    found = found.unionByName(sent.where("user_id is null"), allowMissingColumns=True)
    since = F.col("t") - F.col("start_t")
    open_still = (since < rules.gap) & (F.col("t") - F.col("start") < rules.cap)
    return found.select("topic", "partition", "offset", "user_id", F.when(open_still, session_id("start", "user_id")).alias("session_id"),
                        F.when(open_still, since).alias("seconds_since_click"))


def message_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the session of every topic message as a Parquet table; returns it read back."""
    target = os.path.join(scratch_dir(spark, "message-sessions"), "messages")
    messages_in_sessions(messages_table(spark, tables_dir), valid_clicks(read_table(spark, tables_dir, "clickstream"))).write.parquet(target)
    return spark.read.parquet(target)
