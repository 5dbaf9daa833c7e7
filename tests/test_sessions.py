"""Sessionization against a plain loop over the definition, boundary cases and
the golden session id."""

import hashlib
import random
import re
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.functions.time import click_text, parse_click_ts
from eventide.operators.sessions import SessionRules, expand_clicks, session_columns, sessionized_seconds
from eventide.operators.clicks import valid_clicks


def brute_force(clicks, gap, cap):
    """(user, t) -> list of (start, activity) by walking each user's clicks."""
    by_user = {}
    for u, t in clicks:
        by_user.setdefault(u, []).append(t)
    out = Counter()
    for u, ts in by_user.items():
        ts.sort()
        start = prev = None
        for t in ts:
            d = 0 if prev is None else t - prev
            if prev is None or d >= gap or t - start >= cap:
                start = t
            out[(u, t, start, 0 if d > gap else d)] += 1
            prev = t
    return out


def run(spark, clicks, rules):
    rows = [(datetime.fromtimestamp(t, timezone.utc).strftime("%Y-%m-%d %H:%M:%S"), u) for u, t in clicks]
    raw = spark.createDataFrame(rows, "click_ts string, user_id string")
    secs = sessionized_seconds(valid_clicks(raw), rules)
    out = expand_clicks(secs)
    return Counter((r.user_id, r.t, r.start, 0 if r.ts_diff > rules.gap else r.ts_diff)
                   for r in out.select("user_id", "t", "start", "ts_diff").collect())


def _dense(seed, users, days, max_step):
    rnd = random.Random(seed)
    base = 1738368000
    clicks = []
    for u in range(users):
        t = base + rnd.randrange(0, 5000)
        end = base + days * 86400
        while t < end:
            clicks.append((f"U{u}", t))
            if rnd.random() < 0.05:
                clicks.append((f"U{u}", t))
            t += rnd.choice([0, 1, rnd.randrange(1, max_step), rnd.randrange(1, max_step), 3600, 7200])
    rnd.shuffle(clicks)
    return clicks


@pytest.mark.parametrize("seed,rules,max_step", [
    (1, SessionRules(3600, 7200), 900),
    (2, SessionRules(3600, 7200), 3000),
    (3, SessionRules(43200, 86400), 9000),
    (4, SessionRules(600, 1800), 400),
])
def test_matches_definition_on_dense_bursts(spark, seed, rules, max_step):
    clicks = _dense(seed, users=3, days=4, max_step=max_step)
    assert run(spark, clicks, rules) == brute_force(clicks, rules.gap, rules.cap)


def test_chunks_that_span_batches(spark):
    """A user who is never idle, and others, with fewer rows to a batch than a day holds."""
    clicks = _dense(5, users=4, days=3, max_step=500) + [("never idle", 1738368000 + 40 * i) for i in range(12_000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    try:
        assert run(spark, clicks, SessionRules()) == brute_force(clicks, 3600, 7200)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_boundaries(spark):
    def ts(s):
        return int(datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp())
    day = "2018-01-01 "
    cases = {
        "gap": [day + x for x in ("10:00:00", "10:59:59", "11:59:59", "13:00:00")],
        "cap": [day + x for x in ("10:00:00", "10:40:00", "11:20:00", "11:59:59", "12:00:00")],
        "anchor": [day + x for x in ("10:00:00", "10:50:00", "11:40:00", "12:30:00", "13:20:00", "14:10:00",
                                     "15:00:00")],
        "midnight": ["2018-01-31 23:50:00", "2018-02-01 00:10:00"],
        "tie": [day + x for x in ("10:00:00", "10:10:00", "10:10:00")],
    }
    clicks = [(u, ts(x)) for u, xs in cases.items() for x in xs]
    got = run(spark, clicks, SessionRules())
    assert got == brute_force(clicks, 3600, 7200)
    acts = {}
    for (u, t, start, a), n in got.items():
        acts.setdefault(u, []).extend([a] * n)
    assert sorted(acts["gap"]) == sorted([0, 3599, 3600, 0])
    assert sorted(acts["cap"]) == sorted([0, 2400, 2400, 2399, 1])
    assert sorted(acts["anchor"]) == sorted([0] + [3000] * 6)
    starts = {start for (u, t, start, a) in got if u == "anchor"}
    assert len(starts) == 3


def test_golden_session_id_in_utc(spark):
    raw = spark.createDataFrame([("2018-01-01 11:00:00", "u1")], "click_ts string, user_id string")
    out = session_columns(expand_clicks(sessionized_seconds(valid_clicks(raw))))
    row = out.select("session_key", "session_id", click_text("t").alias("c")).collect()[0]
    assert row.session_key == "2018-01-01T11:00:00.000Zu1"
    assert row.session_id == "26b9ce3913caeada9ac99f21cb135be5"
    assert row.session_id == hashlib.md5(row.session_key.encode()).hexdigest()
    assert row.c == "2018-01-01 11:00:00"


def test_session_zone_does_not_change_results(spark):
    raw = spark.createDataFrame([("2018-01-01 23:30:00", "u"), ("2018-01-02 00:20:00", "u")],
                                "click_ts string, user_id string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        out = session_columns(expand_clicks(sessionized_seconds(valid_clicks(raw))))
        keys = sorted(r.session_key for r in out.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert keys == ["2018-01-01T23:30:00.000Zu", "2018-01-01T23:30:00.000Zu"]


def test_clicks_are_read_and_shuffled_once(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", False)  # so that the plan shows which shuffles are used again
    try:
        seconds = sessionized_seconds(valid_clicks(spark.read.parquet(f"{sf_small}/clickstream.parquet")))
        plan = seconds._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
    assert len(re.findall(r"Sort \[.*\bt#", plan)) == 1  # clicks are sorted once, too


def test_clicks_are_packed_by_user_and_day_before_a_shuffle(spark, sf_small):
    seconds = sessionized_seconds(valid_clicks(spark.read.parquet(f"{sf_small}/clickstream.parquet")))
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", seconds._jdf.queryExecution().executedPlan().toString())
    assert dealt and not [keys for keys in dealt if re.search(r"\bt#", keys)]


def test_repeated_clicks_far_apart_in_the_input_count_together(spark):
    """One user's busy day, three times over, among 200,000 other users in one task."""
    day = spark.range(0, 600_000, numPartitions=1).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("u"), "id")).otherwise("busy").alias("user_id"), (F.col("id") % 80_000).alias("t"))
    seconds = sessionized_seconds(day)
    expected = day.groupBy("user_id", "t").agg(F.count(F.lit(1)).alias("n"))
    got = seconds.select("user_id", "t", "n")
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_click_times_are_exact(spark):
    """Texts that differ from a valid time in up to two places parse only if they have the exact layout."""
    pick = random.Random(7)
    texts = ["2025-01-01 00:00:5N", "2025-01-01 00:00:5 ", "2024-02-29 23:59:59", "2025-02-29 00:00:00", "2025-01-01 24:00:00"]
    for _ in range(20_000):
        text = list("2024-02-29 13:14:15")
        for _ in range(pick.randint(1, 2)):
            at = pick.randrange(len(text))
            text[at : at + pick.randint(0, 2)] = pick.choice(["", *"0123456789-+: .TZNtU\t\n\x00\u0663\u00e9"])
        texts.append("".join(text))
    frame = spark.createDataFrame([(t,) for t in texts], "c string")
    layout = F.col("c").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    expected = F.when(layout, F.concat("c", F.lit("Z")).try_cast("timestamp"))
    assert frame.where(expected.isNotNull()).count() > 100
    assert frame.where(~parse_click_ts("c").eqNullSafe(expected)).collect() == []
