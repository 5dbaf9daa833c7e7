"""Measures of writing, the estimated share of good texts, and accuracy on documents held out from training."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import trusted


def test_measures_do_not_depend_on_batches(monkeypatch):
    # Made-up texts, one much longer than the pieces in which bytes are read.
    texts = ["", None, "ab", "Hello, World. 12", "é ü\n", "word " * 500, "one two three four one two three"]
    measure = trusted.Writing()
    together = measure(pa.array(texts))
    monkeypatch.setattr(trusted, "PIECE", 7)
    for text, row in zip(texts, together):
        assert measure(pa.array(["other", text, "x"]))[1] == pytest.approx(row)
    repeated = together[:, -3:]
    assert repeated[5].tolist() == pytest.approx([497 / 498, 499 / 500, 0]) and repeated[6].tolist() == pytest.approx([1 / 5, 0, 0])
    assert repeated[:2].tolist() == [[0, 0, 1], [0, 0, 1]] and (together[2, :-3] == 0).all()


def test_risk_finds_the_bad_texts_without_examples():
    """Seven in ten unlabelled rows are like the trusted ones; the rest differ in one measure only."""
    rng = np.random.default_rng(1)
    rows = rng.random((4000, trusted.MEASURES)) * (np.arange(trusted.MEASURES) < 20)
    bad = np.arange(4000) >= 3100
    rows[bad, 3] += 2
    model = trusted.fit(rows[:1000], rows[1000:], 0.7)
    right = (model.scores(rows[1000:]) >= 0.5) != bad[1000:]
    assert right.mean() > 0.97


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = trusted.quality_scores(spark, tables).collect()
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [(r.predicted, good[r.doc_id]) for r in rows if r.held_out and r.doc_id in good]
    assert sum(p for p, g in judged if g) > 0.99 * sum(g for _, g in judged)
    assert sum(p for p, g in judged if not g) < 0.03 * sum(1 - g for _, g in judged)


def test_share_of_good_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    share = labels.selectExpr("avg(quality)").first()[0]
    assert trusted.model_of(docs, labels).prior == pytest.approx(share, abs=0.03)


def test_odd_rows(spark):
    # Made-up texts; the tables have null and repeated rows and a column named like the result.
    docs = spark.createDataFrame([(1, "A good text.", "x"), (1, "A good text.", "x"), (None, None, None), (3, "", "y"), (4, "$$$ " * 200_000, "z")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (None, 1), (3, None)], "doc_id long, quality int")
    model = trusted.model_of(docs, labels)
    found = trusted.scored(docs, model).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in trusted.scored(docs, trusted.model_of(docs, labels.limit(0))).collect()} == {0.5}
    assert trusted.scored(docs.limit(0), trusted.model_of(docs.limit(0), labels)).count() == 0
