"""The session of each message against a plain search through every user's clicks."""

import hashlib
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators.clicks import valid_clicks
from eventide.operators.ordered import with_latest
from eventide.plans import messages


def walked(clicks, gap=3600, cap=7200):
    """Per user, the sorted click times and the start of the session of each."""
    times = defaultdict(list)
    for user, t in clicks:
        times[user].append(t)
    for user, all_times in times.items():
        starts, before = [], None
        for t in sorted(all_times):
            new = before is None or t - before >= gap or t - starts[-1] >= cap
            starts.append(t if new else starts[-1])
            before = t
        times[user] = (sorted(all_times), starts)
    return times


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    times = walked([(r.user_id, r.t) for r in valid_clicks(spark.read.parquet(f"{tables}/clickstream.parquet")).collect()])
    expected = {}
    for r in spark.read.parquet(f"{tables}/topic_messages.parquet").selectExpr("topic", "partition", "offset", "key", "unix_seconds(timestamp) s").collect():
        try:
            user = bytes(r.key).decode() if r.key is not None else None
        except UnicodeDecodeError:
            user = None
        session = since = None
        clicks, starts = times.get(user, ([], []))
        i = bisect_right(clicks, r.s) - 1
        if i >= 0 and r.s - clicks[i] < 3600 and r.s - starts[i] < 7200:
            start = datetime.fromtimestamp(starts[i], timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")
            session, since = hashlib.md5((start + user).encode()).hexdigest(), r.s - clicks[i]
        expected[r.topic, r.partition, r.offset] = (user, session, since)
    found = messages.message_session_job(spark, tables).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)
    assert any(e[1] for e in expected.values())


def test_heavy_user_is_spread(spark):
    """A user present on every day has one group of rows per day, and events reach into later buckets."""
    day = 86_400
    events = spark.range(40).selectExpr("'u' as user_id", f"id * {day} + 86000 as t", "id as value")
    rows = spark.range(40).selectExpr("'u' as user_id", f"(id + 1) * {day} + 100 as t", "id as expected")
    found = with_latest(rows, events, "user_id", "t", "value", within=3600)
    assert found.where("value = expected and value_t = t - 500").count() == 40
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    far = with_latest(rows.selectExpr("user_id", f"t + {2 * day} as t"), events.where("value = 0"), "user_id", "t", "value", within=3 * day)
    assert {r.value for r in far.collect() if r.t < 4 * day} == {0}
