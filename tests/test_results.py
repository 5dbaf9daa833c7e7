"""Results of table and stream queries against plain Python over the same rows."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from eventide.plans import clicks, landing, streams

UTC = dt.timezone.utc


def parsed(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC) if len(text or "") == 19 else None
    except ValueError:
        return None


def bag(frame, *columns):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in frame.select(*columns or frame.columns).collect())


def instant(value):
    """Spark hands timestamps over in the machine's zone."""
    return value.astimezone(UTC)


@pytest.fixture(scope="module")
def times(spark, odd_dir):
    """Click times of every user in order, repeats included."""
    found = defaultdict(list)
    for r in spark.read.parquet(f"{odd_dir}/clickstream.parquet").collect():
        if r.user_id is not None and parsed(r.click_ts):
            found[r.user_id].append(parsed(r.click_ts))
    return {user: sorted(own) for user, own in found.items()}


def test_daily_users(spark, odd_dir, times):
    exact = defaultdict(set)
    for user, own in times.items():
        for t in own:
            exact[t.year, t.month, t.day].add(user)
    found = {(r.yr, r.mm, r.dd): r.active_users for r in clicks.approx_daily_active_users(spark, odd_dir).collect()}
    assert found.keys() == exact.keys() and all(abs(found[d] - len(u)) <= 0.05 * len(u) for d, u in exact.items())


def test_clicks_per_user(spark, odd_dir, times):
    found = {r.user_id: [(instant(c.ts), c.ts_diff) for c in r.clicks] for r in clicks.collect_user_clicks(spark, odd_dir).collect()}
    gaps = {u: [0, *(int((b - a).total_seconds()) for a, b in zip(own, own[1:]))] for u, own in times.items()}
    assert {u: sorted(c) for u, c in found.items()} == {u: sorted(zip(times[u], gaps[u])) for u in times}


def test_session_quantiles(spark, odd_dir):
    durations = defaultdict(list)
    for r in clicks.session_summary(spark, odd_dir).collect():
        start = instant(r.session_start)
        durations[start.year, start.month].append((r.session_end - r.session_start).total_seconds())
    for r in clicks.session_duration_quantiles(spark, odd_dir).collect():
        own = sorted(durations.pop((r.yr, r.mm)))
        assert r.n_sessions == len(own)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert own[max(int((q - 0.01) * len(own)), 0)] <= value <= own[min(int((q + 0.01) * len(own)) + 1, len(own) - 1)]
    assert not durations


def test_loaded_and_conformed_rows(spark, odd_dir):
    expected, audit = Counter(), {}
    for r in spark.read.parquet(f"{odd_dir}/landing_files.parquet").collect():
        text = bytes(r.content).decode("utf-8", "replace").removeprefix("﻿").replace("\r\n", "\n")
        header = [h.strip('"') for h in text.split("\n")[0].split(";")] if text else []
        lines = [line for line in text.split("\n")[1:] if line]
        ok = {"id", "name"} <= set(header)
        audit[r.path] = ("processed", len(lines)) if ok else ("rejected", None)
        expected[r.path] = len(lines) if ok else 0
    loaded = landing.load_accepted(spark, odd_dir)
    assert Counter(r.path for r in loaded.select("path").collect()) == +expected
    assert {r.path: (r.status, r.n_rows) for r in landing.ingest_audit(spark, odd_dir).collect()} == audit
    typed = {(r.path, r.row_number): r for r in landing.conformed_records(spark, odd_dir).collect()}
    for r in loaded.collect():
        row = typed[r.path, r.row_number]
        assert (row.name, row.email, row.salary) == (r.name, r.email, r.salary)
        assert row.id == (int(r.id) if (r.id or "").removeprefix("-").isascii() and (r.id or "").removeprefix("-").isdigit() else None)


def test_streams_carry_every_row(spark, odd_dir):
    hub, topic = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("hub_events", "topic_messages"))
    assert bag(streams.event_stream_rows(spark, odd_dir), *hub.columns) == bag(hub) == bag(streams.stream_append(spark, odd_dir), *hub.columns)
    ingested = streams.event_ingest_job(spark, odd_dir).selectExpr("cast(Body as binary)", "partition", "sequenceNumber")
    assert bag(ingested) == bag(hub, "body", "partition", "sequenceNumber")
    assert bag(streams.topic_messages_text(spark, odd_dir).selectExpr("cast(key as binary)", "cast(value as binary)", "offset")) == bag(topic, "key", "value", "offset")
    assert bag(streams.publish_values(spark, odd_dir)) == Counter({(None, v, "output_topic"): n for (v,), n in bag(topic, "value").items()})


def test_daily_time_from_the_stream(spark, odd_dir):
    own = defaultdict(list)
    for r in spark.read.parquet(f"{odd_dir}/hub_events.parquet").collect():
        try:
            body = json.loads(bytes(r.body or b"").decode())
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("user_id"), str) and isinstance(body.get("click_ts"), str) and parsed(body["click_ts"]):
            own[body["user_id"]].append(parsed(body["click_ts"]))
    expected = Counter()
    for user, found in own.items():
        found.sort()
        for before, t in zip([found[0], *found], found):
            gap = int((t - before).total_seconds())
            expected[user, t.year, t.month, t.day] += gap if gap <= 3600 else 0
    assert {tuple(r)[:4]: r[4] for r in streams.stream_time_spent_daily(spark, odd_dir).collect()} == dict(expected)
