"""Erasure against the dataset as it was before, and against the stored files."""

from collections import Counter

from eventide.plans.erasure import erase_users, erasure_requests, user_erasure_job
from eventide.plans.session_job import run_session_job, session_batch_job


def modified(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_whole_table(spark, odd_dir):
    named = set()
    for r in spark.read.parquet(f"{odd_dir}/topic_messages.parquet").where("value is null and key is not null").select("key").collect():
        try:
            named.add(bytes(r.key).decode())
        except UnicodeDecodeError:
            pass
    before = Counter(map(tuple, session_batch_job(spark, odd_dir).collect()))
    left = Counter(map(tuple, user_erasure_job(spark, odd_dir).collect()))
    assert left == Counter({row: n for row, n in before.items() if row[0] not in named})
    requests = spark.createDataFrame([(b"a", None), (b"a", None), (b"\xff", None), (None, None), (b"b", b"x")], "key binary, value binary")
    assert [r.user_id for r in erasure_requests(requests).collect()] == ["a"]


def test_every_stored_file(spark, tmp_path):
    clicks = [("2025-01-01 10:00:00", "a"), ("2025-01-01 10:05:00", "b"), ("2025-01-02 10:00:00", "a"), ("2025-01-03 10:00:00", "b"), ("bad", "a"), ("bad", "b"), ("bad", None)]
    run_session_job(spark.createDataFrame(clicks, "click_ts string, user_id string"), str(tmp_path))
    untouched = modified(tmp_path / "sessions" / "yr=2025" / "mm=1" / "dd=3")
    users = spark.createDataFrame([("a",), ("a",), (None,), ("A",), ("nobody",)], "user_id string")
    left = erase_users(spark, str(tmp_path), users)
    assert sorted((r.user_id, r.click_ts) for r in left.collect()) == [("b", "2025-01-01 10:05:00"), ("b", "2025-01-03 10:00:00")]
    for name in ("rejects", "daily", "monthly"):
        assert {r.user_id for r in spark.read.parquet(f"{tmp_path}/{name}").collect()} <= {"b", None}
    files = modified(tmp_path)
    assert files and all(spark.read.parquet(f).where("user_id = 'a'").isEmpty() for f in files)
    assert untouched.items() <= files.items()
    erase_users(spark, str(tmp_path), users)
    assert modified(tmp_path) == files
    assert erase_users(spark, str(tmp_path), spark.createDataFrame([("b",)], "user_id string")).count() == 0
