"""Jobs that stop halfway: replayed loads, streams cut short, damaged output, sessions closed by a watermark."""

import json
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from eventide.functions.time import click_text
from eventide.plans import hub, session_job
from eventide.sources.files import file_manifest, read_whole_files
from eventide.streaming import jobs
from eventide.streaming.sources import EVENT_SCHEMA, file_stream

LOADS = [[("2025-03-01 10:00:00", "u"), ("2025-03-01 10:30:00", "u"), ("2025-03-02 08:00:00", "v"), ("bad", "u")],
         [("2025-03-01 10:10:00", "u"), ("2025-03-03 09:00:00", "w"), (None, "w")]]


def rows(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns or frame.columns).collect())


@pytest.mark.parametrize("step", ["dealt_by_date", "record_load"])
@pytest.mark.parametrize("load", [0, 1])
def test_replayed_load_changes_nothing(spark, tmp_path, monkeypatch, step, load):
    frames = [spark.createDataFrame(part, "click_ts string, user_id string") for part in LOADS]
    for i, frame in enumerate(frames):
        if i == load:
            with monkeypatch.context() as patch:  # the run dies before the copy, or after it and before the record
                patch.setattr(session_job, step, lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    session_job.merge_clicks(spark, str(tmp_path), frame, load_id=f"load {i}")
        for _ in range(2):
            session_job.merge_clicks(spark, str(tmp_path), frame, load_id=f"load {i}")
    whole = session_job.session_rows(frames[0].unionAll(frames[1]))
    merged = session_job.read_partitioned(spark, f"{tmp_path}/sessions")
    assert rows(merged, *session_job.DATASET_COLUMNS) == rows(whole, *session_job.DATASET_COLUMNS)
    assert spark.read.parquet(f"{tmp_path}/_rejects").count() == 2


def test_partitioned_write_uses_several_tasks(spark, sf_small, tmp_path):
    clicks = session_job.dated_clicks(spark.read.parquet(f"{sf_small}/clickstream.parquet"))
    session_job.write_partitioned(clicks, str(tmp_path / "out"))
    per_task = Counter(name.split("-")[1] for _, _, files in os.walk(tmp_path / "out") for name in files if name.startswith("part-"))
    dates = clicks.select("yr", "mm", "dd").distinct().count()
    assert len(per_task) > 1 and max(per_task.values()) < dates


def test_writers_grow_with_a_date(spark, tmp_path, monkeypatch):
    """A date with a hundred times the rows is written by about a hundred times as many tasks."""
    monkeypatch.setattr(session_job, "ROWS_PER_WRITER", 100)
    clicks = spark.range(10_100).selectExpr("concat('u', id) user_id", "2025 yr", "3 mm", "if(id < 100, 1, 2) dd")
    session_job.write_partitioned(clicks, str(tmp_path / "out"))
    files = {dd: len(list((tmp_path / f"out/yr=2025/mm=3/dd={dd}").glob("part-*"))) for dd in (1, 2)}
    assert files[1] == 1 and files[2] > 50
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10_100


def test_merges_read_only_the_dates_they_can_change(spark, tmp_path, monkeypatch):
    """Many small loads, in any order, leave the same dataset as all clicks at once, and open few dates."""
    rnd = random.Random(3)
    steps = [40, 900, 3599, 3600, 3601, 7200, 20_000, 90_000]
    clicks = [(u, 1740700000 + t) for u in ("a", "b", "never idle") for t in accumulate(rnd.choice(steps[:2] if u > "c" else steps) for _ in range(400))]
    rnd.shuffle(clicks)
    table = spark.createDataFrame(clicks, "user_id string, t long").select("user_id", click_text("t").alias("click_ts"))
    table = spark.createDataFrame(table.collect(), table.schema)
    parts = [table.where(f"pmod(hash(user_id, click_ts), 10) {test}") for test in ("< 7", "= 7", "> 7")]
    for part in parts:
        session_job.merge_clicks(spark, str(tmp_path / "data"), part)
    merged = session_job.stored_sessions(spark, str(tmp_path / "data/sessions"))
    assert rows(merged) == rows(session_job.session_rows(table).select(*session_job.DATASET_COLUMNS))

    late = spark.createDataFrame([("a", "2025-03-01 12:00:00")], "user_id string, click_ts string")
    files = [f for table in ("sessions", "_bursts") for f in (tmp_path / "data" / table).glob("yr=*/mm=*/dd=*/part-*")]
    near = [f"mm={m}/dd={d}" for m, d in ((2, 28), (3, 1), (3, 2))]
    far = [f for f in files if str(f.parent).split("yr=2025/")[1] not in near]
    kept = {tuple(r) for r in merged.where("user_id = 'a' and mm = 3 and dd = 1").collect()}
    for file in far:  # whoever opens one of these fails
        file.write_bytes(b"not parquet")
    session_job.merge_clicks(spark, str(tmp_path / "data"), late)
    stored = session_job.stored_sessions(spark, str(tmp_path / "data/sessions")).where("user_id = 'a' and mm = 3 and dd = 1")
    assert len(far) > 50 and stored.count() == len(kept) + 1
    assert not (tmp_path / "data/_staged").exists() or not os.listdir(tmp_path / "data/_staged")


def test_a_new_checkpoint_adds_to_the_dataset(spark, tmp_path):
    for n in (1, 2):
        events(spark, tmp_path / f"in{n}", "x", [("u", f"2025-03-01 1{n}:00:00")])
        jobs.session_stream(file_stream(spark, f"{tmp_path}/in{n}/*", EVENT_SCHEMA), f"{tmp_path}/data", f"{tmp_path}/state{n}")
    assert jobs.session_dataset(spark, f"{tmp_path}/data").count() == 2


def events(spark, folder, name, clicks):
    made = [(json.dumps({"user_id": u, "click_ts": t}).encode(),) for u, t in clicks]
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    frame = empty.unionByName(spark.createDataFrame(made, "body binary"), allowMissingColumns=True)
    frame.select(*empty.columns).coalesce(1).write.parquet(f"{folder}/{name}")


def test_watermark_closes_sessions_and_drops_late_clicks(spark, tmp_path):
    def run():
        stream = jobs.closed_sessions(file_stream(spark, f"{tmp_path}/in/*", EVENT_SCHEMA), lateness="1 hour")
        jobs.copy_stream(stream, f"{tmp_path}/out", f"{tmp_path}/state")
        return {(r.user_id, r.n_clicks) for r in spark.read.parquet(f"{tmp_path}/out").collect()}

    events(spark, tmp_path / "in", "1", [("u", "2025-03-01 10:00:00"), ("u", "2025-03-01 10:30:00"), ("v", "2025-03-01 11:00:00")])
    assert run() == set()
    events(spark, tmp_path / "in", "2", [("v", "2025-03-01 11:20:00"), ("w", "2025-03-01 13:00:00")])
    assert run() == {("u", 2)}
    events(spark, tmp_path / "in", "3", [("u", "2025-03-01 09:50:00"), ("w", "2025-03-02 00:00:00")])
    assert run() == {("u", 2), ("v", 2), ("w", 1)}


def test_short_run_says_so(spark, sf_small, tmp_path):
    stream = file_stream(spark, f"{sf_small}/hub_events.parquet", EVENT_SCHEMA)
    with pytest.warns(RuntimeWarning, match="input left"):
        jobs.copy_stream(stream, f"{tmp_path}/out", f"{tmp_path}/state", timeout_seconds=0.01)


def test_damaged_batches_are_not_an_empty_table(spark, tmp_path):
    assert jobs.read_batches(spark, str(tmp_path / "none"), "id long").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        jobs.read_batches(spark, str(tmp_path / "bad"), "id long").count()


def test_hidden_files_are_listed(spark, tmp_path):
    for name in ("_x.csv", ".y.csv", "z.csv"):
        (tmp_path / name).write_text("id;name\n1;a")
    assert {os.path.basename(r.path) for r in file_manifest(spark, str(tmp_path)).collect()} == {"_x.csv", ".y.csv", "z.csv"}
    assert {os.path.basename(r.path): r.value is None for r in read_whole_files(spark, str(tmp_path)).collect()} == {"_x.csv": True, ".y.csv": True, "z.csv": False}


def test_delay_needs_a_user(spark, odd_dir):
    found = hub.ingest_delay(spark, odd_dir).count()
    users = hub.hub_clicks(hub.hub_events(spark, odd_dir)).where("user_id is not null and try_cast(click_ts as timestamp) is not null and click_ts rlike '^.{10} .{8}$'")
    assert found == users.count()
