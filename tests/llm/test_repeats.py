"""Removal of repeated passages against a plain dictionary of windows."""

import re

import pytest

from eventide.llm import repeats, sparse_repeats
from eventide.llm.anchors import by_row, keyed, shared_runs

FINDERS = pytest.mark.parametrize("method", [repeats, sparse_repeats])


def brute_force(rows, length):
    """Words left per document, from the definition: look every window up in all smaller ids."""
    first, result = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i, words in split.items():
        for k in range(len(words) - length + 1):
            window = tuple(words[k:k + length])
            first[window] = min(first.get(window, i), i)
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - length + 1) if first[tuple(words[k:k + length])] < i for j in range(length)}
        result[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return result


def result_of(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


@FINDERS
def test_invented_rows(spark, monkeypatch, method):
    passage = [f"w{i}" for i in range(12)]
    rows = [(1, " ".join(passage)), (2, "x " + " ".join(passage[:9]) + "  y"), (3, None), (4, ""), (5, "a " * 40), (6, "a " * 30 + "b"),
            (7, " ".join(passage)), (8, "z\x00  q " + " ".join(passage[2:])), (9, " ".join(passage[:4])), (-3, "q r s " + " ".join(passage[3:]))]
    rows += [(i, f"u{i} " + " ".join(passage) + f" v{i}") for i in range(20, 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 as id", "'x' as starts")
    expected = brute_force(rows, 6)
    assert result_of(repeats.without_repeats(frame, length=6, find=method.repeated_starts)) == expected
    monkeypatch.setattr(method, "SPLIT_ABOVE", 4)  # so that the common passage's subtrees are split
    monkeypatch.setattr(repeats, "GROUP", 3)  # so that prefixes grow
    assert result_of(repeats.without_repeats(frame, length=6, find=method.repeated_starts)) == expected


@FINDERS
def test_null_id_and_repeated_rows(spark, method):
    rows = [(None, "a b c d e f g"), (1, "a b c d e f g"), (2, "x b c d e f g y"), (2, "x b c d e f g y")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=5, find=method.repeated_starts).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == [(0, "a b c d e f g"), (1, ""), (2, "x y"), (2, "x y")]
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string"), find=method.repeated_starts).count() == 0


@FINDERS
def test_one_id_with_different_texts(spark, method):
    rows = [(2, "a b c d e f g"), (2, "x a b c d e y z"), (None, "p q r s t"), (None, "o p q r s t u v"), (3, "a b c d e y")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=5, find=method.repeated_starts).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == [(0, "o p q r s t u v"), (0, "p q r s t"), (2, "a b c d e f g"), (2, "x a b c d e y z"), (3, "")]


def test_common_opening_is_spread(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", 50)
    opening = " ".join(f"w{i}" for i in range(10))
    rows = [(i, opening + "".join(f" u{i // 2}x{j}" for j in range(45)) + f" v{i}") for i in range(400)]  # pairs share 55 words, all share ten
    docs = by_row(keyed(spark.createDataFrame(rows, "doc_id long, text string")))
    leaves = repeats._suffixes(docs.join(shared_runs(docs, 50), "row"), 50)
    assert leaves.groupBy("head").count().agg({"count": "max"}).first()[0] >= 400
    assert repeats._prefix(leaves).groupBy("prefix").count().agg({"count": "max"}).first()[0] <= 50


def test_passages_and_their_source(spark):
    passage = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(["a", *passage])), (2, " ".join(["b", "c", *passage[3:15], "d", *passage[:6]])), (3, "e"), (4, None), (5, " ".join(passage[:4]))]
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=5)
    assert sorted(tuple(r) for r in found.collect()) == [(2, 2, 12, 1, 4), (2, 15, 6, 1, 1)]


@FINDERS
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder, method):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert result_of(repeats.without_repeats(docs, find=method.repeated_starts)) == brute_force([(r.doc_id, r.text) for r in docs.collect()], repeats.PASSAGE)
