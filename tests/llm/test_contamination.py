"""Benchmark matches against a plain scan for every window."""

import hashlib
import re

import pytest

from eventide.llm import contamination


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, window):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(len(words) - window, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + window]), set()).add(str(item))
    result = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        result[doc] = (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    return result


def test_invented_rows(spark, tmp_path, monkeypatch):
    items = [(1, "One two three four five"), (10, "two THREE"), (2, "one two three four"), (3, ""), (4, "a a a a a a"), (5, "étude, no. 5"), (6, "x"), (6, "y")]
    docs = [(1, "zero one two three four five six"), (2, "ONE-two;three"), (3, None), (4, ""), (5, "a " * 50), (6, "Étude étude no 5 é"),
            (7, "w " * 60 + "x"), (8, "four five"), (9, "one two three four"), (10, "y")]
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as spans", "'q' as items").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r[0]: tuple(r)[1:6] for r in contamination.contaminated_documents(spark, str(tmp_path), window=4).collect()}
    assert found == brute_force(docs, items, 4)
    blocks = contamination.benchmark_blocks
    monkeypatch.setattr(contamination, "benchmark_blocks", lambda b: blocks(b, limit=20))
    assert {r[0]: tuple(r)[1:6] for r in contamination.contaminated_documents(spark, str(tmp_path), window=4).collect()} == found


def test_rows_without_an_id_of_their_own_stay_apart(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "x y"), (1, "c d e f"), (1, "q r s"), (1, "q r s")], "doc_id long, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["a b c", "b c d", "d e", "q r", "r s", "f"])], "item_id long, text string")
    whole = sorted(map(str, contamination.matches(docs, items, window=3).collect()))
    blocks = contamination.benchmark_blocks
    monkeypatch.setattr(contamination, "benchmark_blocks", lambda b: blocks(b, limit=4))
    assert sorted(map(str, contamination.matches(docs, items, window=3).collect())) == whole and len(whole) == 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "c d")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b"), (1, None)], "item_id long, text string")
    assert contamination.without_contaminated(docs, items).count() == 2
    assert contamination.without_contaminated(docs.limit(0), docs.selectExpr("doc_id as item_id", "text")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    docs, items = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    found = {r[0]: tuple(r)[1:6] for r in contamination.contaminated_documents(spark, f"{data_root}/{folder}").collect()}
    expected = brute_force([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items], contamination.WINDOW)
    assert found == expected and any(r[4] for r in found.values())
