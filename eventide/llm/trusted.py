"""Text quality learned from trusted good texts and unlabelled ones, without any example of a bad text.

A logistic model looks at how a text is written: which kinds of characters follow each other, and
how much of it repeats. It is trained on positive and unlabelled texts by the non-negative unbiased risk. The
loss of calling an unlabelled text bad, less what good texts contribute to it, stands for the loss on
bad texts. This needs the share of good texts among all. A first model ranks the corpus, and the share is
read off where the ranking holds the fewest texts for each trusted one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import WordCoder, plain_table, run_hashes
from eventide.sources.tables import read_table

KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".!?", ",;:", "'\"()-")
MEASURES = (len(KINDS) + 2) ** 3 + 3
RUN = 3
PIECE = 1 << 20
SLICE = 64
TRAINING_ROWS = 10_000
BINS = 1000
LEAST_TRUSTED = 0.2


def kind_table() -> np.ndarray:
    """Per byte the number of its kind: those of KINDS, then parts of non-ASCII characters, then all other symbols."""
    table = np.full(256, len(KINDS) + 1, np.int64)
    table[0x80:] = len(KINDS)
    for number, characters in enumerate(KINDS):
        table[list(characters.encode())] = number
    return table


def repeated_share(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the share of its hashes that it holds more than once, first ones not counted."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:][again], minlength=texts) / np.maximum(np.bincount(owner, minlength=texts), 1)


class Writing:
    """Measures the writing of texts, each as a row of numbers from 0 to 1."""

    def __init__(self):
        self.kinds, self.coder = kind_table(), WordCoder(plain_table())

    def __call__(self, texts: pa.Array) -> np.ndarray:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        n, size = len(texts), len(KINDS) + 2
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
        data = np.frombuffer(data or b"", np.uint8)
        counts = np.zeros((n, size**3))
        for at in range(int(ends[0]), int(ends[-1]), PIECE):
            kinds = self.kinds[data[at : min(at + PIECE + 2, int(ends[-1]))]]
            triples = (kinds[:-2] * size + kinds[1:-1]) * size + kinds[2:]
            place = np.arange(at, at + len(triples))
            owner = np.searchsorted(ends, place, "right") - 1
            inside = place + 2 < ends[owner + 1]
            counts += np.bincount(owner[inside] * size**3 + triples[inside], minlength=counts.size).reshape(n, -1)
        words = self.coder(texts)
        owner = words.texts()
        runs = run_hashes(words.codes, RUN)
        whole = owner[: len(runs)] == owner[RUN - 1 : RUN - 1 + len(runs)]
        same = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
        return np.column_stack([
            np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)), repeated_share(runs[whole], owner[: len(runs)][whole], n),
            np.bincount(owner[1:][same], minlength=n) / np.maximum(np.diff(words.bounds), 1), np.diff(words.bounds) == 0])


@dataclass
class QualityModel:
    """Weights of a logistic model, and the estimated share of good texts among all."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measured @ self.weights + self.bias, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500, rate: float = 0.05, ridge: float = 1e-5) -> QualityModel:
    """Minimise the non-negative risk by gradient descent with a step size of its own for every weight.

    Where the estimated loss on bad texts falls below zero, which no real loss can, the model has begun to learn
    the sample by heart; the step then goes back up on that part alone.
    """
    rows = np.vstack([good, unlabelled])
    used = np.flatnonzero(rows.any(0))
    rows = np.column_stack([rows[:, used], np.ones(len(rows))]).astype(np.float32)
    is_good = np.arange(len(rows)) < len(good)
    as_good = np.where(is_good, prior / len(good), 0.0)
    as_bad = np.where(is_good, -prior / len(good), 1 / len(unlabelled))
    weights = np.zeros(rows.shape[1])
    mean = square = np.zeros_like(weights)
    for step in range(1, steps + 1):
        value = np.clip(rows @ weights.astype(np.float32), -30, 30)
        score = 1 / (1 + np.exp(-value))
        if as_bad @ np.logaddexp(0, value) >= 0:
            slope = as_good * (score - 1) + as_bad * score
        else:
            slope = -as_bad * score
        gradient = slope.astype(np.float32) @ rows + ridge * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    out = np.zeros(MEASURES)
    out[used] = weights[:-1]
    return QualityModel(out, float(weights[-1]), prior)


def measured_rows(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The measures of all texts of a table, on the driver; the caller bounds their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writing = Writing()
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = writing(batch.column(0).slice(at, SLICE)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["measures"])

    found = docs.select(text).mapInArrow(run, "measures binary").toArrow()["measures"].to_pylist()
    return np.frombuffer(b"".join(found), np.float32).reshape(-1, MEASURES)


def scored(docs: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add the probability that a text is good, replacing a column of that name. Null texts score like empty ones."""
    kept = [c for c in docs.columns if c != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writing = Writing()
        for whole in batches:
            for at in range(0, len(whole), SLICE):
                batch = whole.slice(at, SLICE)
                scores = model.scores(writing(batch.column(text)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, to])

    return docs.mapInArrow(run, docs.select(*kept).withColumn(to, F.lit(0.0)).schema)


def good_share(docs: DataFrame, model: QualityModel, trusted: np.ndarray, text: str = "text") -> float:
    """The share of good texts in a whole table.

    Of all texts above some score, at least the share that holds for trusted ones is good. The score at which the
    fewest texts come on each trusted one gives the closest bound. `trusted` are measures of good texts that `model` was
    not trained on; scores that fewer than a fifth of them reach say too little.
    """
    place = F.least(F.floor(F.col("score") * BINS), F.lit(BINS - 1)).cast("int").alias("place")
    counts = np.zeros(BINS)
    for row in scored(docs.select(text), model, text).groupBy(place).count().collect():
        counts[row.place] = row["count"]
    known = np.bincount(np.minimum(model.scores(trusted) * BINS, BINS - 1).astype(int), minlength=BINS)
    above, known = counts[::-1].cumsum() / counts.sum(), known[::-1].cumsum() / len(trusted)
    return float(np.clip((above / np.maximum(known, 1e-9))[known >= LEAST_TRUSTED].min(), 0.01, 0.99))


def train(docs: DataFrame, good: DataFrame, unlabelled: DataFrame, text: str = "text") -> QualityModel:
    """Learn from trusted good texts and unlabelled ones, both bounded by the caller; the share of good texts is that of `docs`.

    With fewer than two trusted texts, or no unlabelled one, every text scores one half.
    """
    trusted, others = measured_rows(good, text), measured_rows(unlabelled, text)
    if len(trusted) < 2 or not len(others):
        return QualityModel(np.zeros(MEASURES), 0.0, 0.5)
    ranking = fit(trusted[::2], others, 0.5)
    return fit(trusted, others, good_share(docs, ranking, trusted[1::2], text))


def held_out() -> Column:
    """Whether a document is kept for testing: one id in three, by checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def sampled(rows: DataFrame, limit: int) -> DataFrame:
    """About `limit` rows at most, chosen by a hash of doc_id."""
    share = int(min(1.0, limit / max(rows.count(), 1)) * (1 << 20))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)


def model_of(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """A model from at most about `rows` texts labelled good and as many unlabelled ones, none with a held-out id.

    Labels of bad texts are not used. The share of good texts comes from all of `docs`.
    """
    trusted = sampled(labels.where((F.col("quality") == 1) & ~held_out()).select("doc_id").dropna().distinct(), rows)
    good = docs.join(F.broadcast(trusted), "doc_id", "left_semi")
    return train(docs, good.select("text"), sampled(docs.where(~held_out()), rows).select("text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a quality score from 0 to 1, the verdict at one half, and whether it was held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scored(docs, model_of(docs, read_table(spark, tables_dir, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
