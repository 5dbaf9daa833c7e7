"""Restored spellings, defined results for odd rows, and accuracy on held-out documents."""

import zlib

import pytest

from eventide.llm.toxicity import LetterModel, letter_counts, model_of, scored, toxicity_scores, train


@pytest.fixture(scope="module")
def letters(spark, data_root):
    return LetterModel(letter_counts(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")).toArrow())


def test_disguised_words_are_restored(letters):
    # Made-up disguises of words that occur in the corpus.
    assert letters.restore(["You 1d10t", "s t u p i d thing", "stuuuupid", "$tup1d l0ser!!", "plain text", "", "m.o.r.o.n"]) == [
        "you idiot", "stupid thing", "stupid", "stupid loser", "plain text", "", "moron"]


def test_long_disguises_and_lookalikes_at_the_end_are_restored(letters):
    # Made-up disguises, longer than any word or with look-alikes only at the end.
    assert letters.restore(["an idi07 here", "idi" + "o" * 50 + "t", "idiot!", "x" * 30 + "_1d10t"])[:3] == ["an idiot here", "idiot", "idiot"]
    spaced = letters.restore([" ".join("theidiotandthestupidmoronofthat")])[0]
    assert spaced.replace(" ", "") == "theidiotandthestupidmoronofthat" and {"idiot", "moron"} <= set(spaced.split())
    assert len(letters.restore(["a b " * 50_000])[0].replace(" ", "")) == 100_000
    assert "9" not in letters.restore(["a 9reat deal, bi99er"])[0]


def test_disguise_does_not_change_the_score(spark, data_root, letters):
    tables = [spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels")]
    model = model_of(*tables)
    plain, hidden, clean, empty = model.scores(["and the idiot of that", "and the 1d1ot of that", "and the of that", ""])
    assert plain == hidden > 0.5 > clean and empty < 0.5
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "the idiot " * 40_000, None)], "doc_id long, text string, score string")
    rows = scored(docs, model).collect()
    assert [r.score for r in rows[:2]] == [empty, empty] and rows[2].score > 0.5
    assert scored(docs.limit(0), model).count() == 0


def test_no_labels(spark, letters):
    model = train(spark.createDataFrame([], "text string, label int"), letters)
    assert model.scores(["a", ""]).max() < 0.01


def test_held_out_accuracy(spark, data_root):
    rows = toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    judged = [(r.predicted, toxic[r.doc_id]) for r in rows if r.held_out and r.doc_id in toxic]
    caught = sum(p for p, t in judged if t) / sum(t for _, t in judged)
    wrong = sum(p for p, t in judged if not t) / sum(1 - t for _, t in judged)
    assert caught > 0.85 and wrong < 0.02
