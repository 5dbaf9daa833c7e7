"""Measures against a plain count, and the learned verdict against labels it never saw."""

import re
from collections import Counter

import pytest

from eventide.llm import quality


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}))


def test_invented_texts(spark):
    texts = [None, "", "  \n ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 30, "é|ü 🙂#\n\n y\n y\n\ty", "\x0b\x0c\r\n z", "ab " * 7 + "end " + "ab " * 9]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a", "b")], "doc_id long, text string, words string")
    found = {r.doc_id: r[1:6] for r in quality.measures(docs).collect()}
    assert found == {i: brute_force(t) for i, t in enumerate(texts)} | {None: brute_force("a")}
    assert quality.judged(quality.measures(docs.limit(0))).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    found = {r.doc_id: r for r in quality.document_quality(spark, f"{data_root}/{folder}").collect()}
    for doc in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect():
        row, expected = found[doc.doc_id], brute_force(doc.text)
        assert row[1:6] == expected
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (row.base_failed and row.kept)


def test_verdict_agrees_with_labels(spark, data_root):
    found = {r.doc_id: r.kept for r in quality.document_quality(spark, f"{data_root}/sf0.1").where("not base_failed").collect()}
    labels = [(r.quality, found[r.doc_id]) for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect() if r.doc_id in found]
    assert sum(k for q, k in labels if q) / sum(q for q, _ in labels) > 0.97
    assert sum(k for q, k in labels if not q) / sum(1 - q for q, _ in labels) < 0.1
