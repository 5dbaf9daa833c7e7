"""Stream sinks and run control."""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, trigger):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger is None:
        return writer
    return writer.trigger(processingTime=trigger)


def append_sink(stream: DataFrame, path: str | None, checkpoint: str, fmt: str = "parquet",
                trigger="available_now", console: bool = False, name: str | None = None) -> StreamingQuery:
    """Emit each new row once, in append mode.

    The file sink with a checkpoint is exactly-once: a restart neither loses
    nor repeats rows.  ``console=True`` prints untruncated rows instead.
    """
    w = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if console:
        w = w.format("console").option("truncate", False)
    else:
        w = w.format(fmt).option("path", path)
    return _trigger(w, trigger).start()


def topic_sink(stream: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
               fmt: str = "kafka", path: str | None = None, trigger="1 second") -> StreamingQuery:
    """Publish each row's ``value`` to ``topic`` with no key.

    Kafka delivery is at least once, through an idempotent producer; progress
    is checkpointed so a restart never skips a value.  With ``fmt="parquet"``
    the topic is a folder of ``key, value, topic`` records.
    """
    out = stream.selectExpr("CAST(NULL AS BINARY) AS key", "value", f"'{topic}' AS topic")
    w = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        w = (w.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
             .option("kafka.enable.idempotence", "true").option("kafka.acks", "all"))
    else:
        w = w.format(fmt).option("path", path)
    return _trigger(w, trigger).start()


def run_bounded(query: StreamingQuery, timeout_seconds: float | None = None,
                until_drained: bool = False) -> StreamingQuery:
    """Wait until the query ends, or until the caller's timeout in seconds, and stop it cleanly.

    An ``availableNow`` query ends by itself once its input is drained; one with a periodic
    trigger runs on, unless ``until_drained`` stops it there.  Progress stays checkpointed.  A
    timeout that cuts a run short gives a warning, as the output then holds a part of the input.
    """
    try:
        if until_drained:
            query.processAllAvailable()
        elif timeout_seconds is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_seconds):
            warnings.warn(f"stream stopped after {timeout_seconds} s with input left", RuntimeWarning, stacklevel=2)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def nonempty_batches(action: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` action so that it is not called for empty batches."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            action(batch, batch_id)

    return run
