"""Toxicity scores of texts after undoing disguised spellings.

People hide words from filters with look-alike characters (`1d10t`), spacing (`i d i o t`) and
repeated letters (`idiooot`). Each such stretch becomes a lattice of the letters it may stand
for, and a Viterbi search picks the most likely reading under a character language model that
is counted over the whole corpus. The restored text is then scored by a logistic regression on
the character sequences that tell labelled toxic texts from others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import mix, run_hashes
from eventide.sources.tables import read_table

# What each look-alike character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Single letters with a gap between each two; a word with a look-alike next to a letter; a letter three times or more.
DISGUISED = re.compile(
    r"(?<!\w)[^\W\d_](?:[ .\-_*][^\W\d_](?!\w)){3,}"
    r"|(?<![\w@$!|+])(?=[\w@$!|+]*(?:[01345789@$!|+][^\W\d_]|[^\W\d_][01345789@$!|+]))[\w@$!|+]{3,}"
    r"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*")
REMEMBERED = 1 << 16
NEW_WORD = 2.0
SYMBOLS = 28
ORDER = 4
SUBSTITUTED = 1.0
GRAMS = (5, 7)
DENSE = 0.01
FEATURES = 1000
LEAST_SURPRISE = 3.5
TRAINING_ROWS = 20_000
SLICE = 128


def symbol_table() -> np.ndarray:
    """Per byte: 1-26 for letters in either case, 27 for the first byte of any other character, 0 for a gap, 255 to skip."""
    table = np.zeros(256, np.uint8)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(1, 27)
    table[0x80:0xC0] = 255
    table[0xC0:] = 27
    return table


def letter_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each sequence of four symbols occurs in all texts. Columns: gram, n; at most 28^4 rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = symbol_table(), np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for value in batch.column(0):
                data = np.frombuffer(value.as_buffer() or b"", np.uint8) if value.is_valid else np.zeros(0, np.uint8)
                for at in range(0, len(data), 1 << 20):
                    symbols = table[data[at : at + (1 << 20)]]
                    symbols = np.concatenate(([0] * (ORDER - 1), symbols[symbols != 255], [0])).astype(np.int32)
                    grams = symbols[: 1 - ORDER]
                    for k in range(1, ORDER):
                        grams = grams * SYMBOLS + symbols[k : len(symbols) - ORDER + 1 + k]
                    totals += np.bincount(grams, minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(totals[seen])], ["gram", "n"])

    return docs.select(text).mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class LetterModel:
    """Log-probabilities of a symbol after the three before it, and the most likely reading of disguised text."""

    def __init__(self, counts: pa.Table):
        table = np.zeros(SYMBOLS**ORDER)
        table[counts["gram"].to_numpy()] = counts["n"].to_numpy()
        shape = table.reshape(-1, SYMBOLS, SYMBOLS, SYMBOLS)
        single = (shape.sum((0, 1, 2)) + 1) / (shape.sum() + SYMBOLS)
        pair = (shape.sum((0, 1)) + 5 * single) / (shape.sum((0, 1, 3))[:, None] + 5)
        triple = (shape.sum(0) + 5 * pair) / (shape.sum((0, 3))[:, :, None] + 5)
        self.cost = -np.log((shape + 5 * triple) / (shape.sum(3, keepdims=True) + 5)).astype(np.float32).ravel()
        self.known: dict[str, str] = {}

    def __call__(self, disguised: str) -> str:
        """The most likely reading. Those of short stretches are remembered, as many come again and again."""
        read = self.known.get(disguised)
        if read is None:
            read = self.decode(disguised)
            if len(disguised) <= 24 and len(self.known) < REMEMBERED:
                self.known[disguised] = read
        return read

    def decode(self, disguised: str) -> str:
        """Viterbi over the lattice; a state is the last three symbols, with a link to the letters before."""
        best: dict[tuple[int, int, int], tuple[float, tuple]] = {(0, 0, 0): (0.0, ())}
        settled: list[str] = []
        for options in lattice(disguised):
            following: dict[tuple[int, int, int], tuple[float, tuple]] = {}
            for state, (cost, read) in best.items():
                for letters, extra in options:
                    now, total = state, cost + extra
                    for letter in letters:
                        symbol = ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27
                        total += float(self.cost[((now[0] * SYMBOLS + now[1]) * SYMBOLS + now[2]) * SYMBOLS + symbol])
                        now = (now[1], now[2], symbol)
                    if now not in following or total < following[now][0]:
                        following[now] = (total, (read, letters))
            best = following
            if len(best) == 1:  # all readings agree so far
                [(state, (cost, read))] = best.items()
                settled.append(spelled(read))
                best = {state: (cost, ())}
        ends = ((cost + float(self.cost[((s[0] * SYMBOLS + s[1]) * SYMBOLS + s[2]) * SYMBOLS]), i, read) for i, (s, (cost, read)) in enumerate(best.items()))
        return "".join(settled) + spelled(min(ends)[2])

    def restore(self, texts: list[str]) -> list[str]:
        """The texts in lower case with every disguised stretch replaced by its most likely reading."""
        texts = [t.lower() for t in texts]
        for i in suspects(texts):
            texts[i] = DISGUISED.sub(lambda found: self(found[0]), texts[i])
        return texts


def spelled(read: tuple) -> str:
    """The letters along a chain of links, first ones first."""
    parts = []
    while read:
        read, letters = read
        parts.append(letters)
    return "".join(reversed(parts))


def suspects(texts: list[str]) -> list[int]:
    """Which lower-case texts hold what every disguised stretch has, looked up for all bytes at once."""
    data = np.frombuffer("\0\0".join([*texts, "\0" * 8]).encode(), np.uint8)
    letter = np.zeros(256, bool)
    letter[[*range(97, 123), *range(128, 256)]] = True
    lookalike = np.zeros(256, bool)
    lookalike[[ord(c) for c in LOOKALIKES]] = True
    letter, lookalike = letter[data], lookalike[data]
    n = len(data) - 8
    found = lookalike[:n] & letter[1 : n + 1] | letter[:n] & lookalike[1 : n + 1]
    found |= letter[:n] & (data[:n] == data[1 : n + 1]) & (data[:n] == data[2 : n + 2])
    single = letter[1:-1] & ~letter[:-2] & ~letter[2:]
    found |= single[:n] & single[2 : n + 2] & single[4 : n + 4]
    found |= (data[:n] >= 0xC3) & (data[:n] == data[2 : n + 2]) & (data[:n] == data[4 : n + 4])
    ends = np.cumsum([len(t.encode()) + 2 for t in texts])
    return np.unique(np.searchsorted(ends, np.flatnonzero(found), "right")).tolist()


def lattice(disguised: str) -> list[list[tuple[str, float]]]:
    """Per run of one character, the letters it may stand for and the cost of that reading.

    Between letters that stand apart, a new word may begin. Exclamation marks at the end may be just that.
    """
    spaced = re.fullmatch(r"\w(?:\W\w|_\w)+", disguised)
    if spaced:
        return [[(x, 0.0), (" " + x, NEW_WORD)] if i else [(x, 0.0)] for i, x in enumerate(disguised[::2])]
    steps = []
    for run in re.finditer(r"(.)\1*", disguised):
        letter, length = run[1], len(run[0])
        if letter.isalpha():
            steps.append([(letter, 0.0)] if length == 1 else [(letter * 2, 0.0), (letter, 0.0 if length > 2 else 3.0)])
        else:
            read = [(x, SUBSTITUTED) for x in LOOKALIKES.get(letter, "")]
            steps.append(read + [(x * 2, SUBSTITUTED) for x, _ in read if length > 1] + [("", 4.0 if read and not (letter == "!" and run.end() == len(disguised)) else 0.0)])
    return steps


def letter_table() -> np.ndarray:
    """Per byte, a random number for letters and non-ASCII bytes, and one common number for all others."""
    numbers = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    numbers[[b for b in range(128) if not 97 <= b <= 122]] = numbers[0]
    return numbers


def sequences(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first letters of every word, for each size in GRAMS, and the text of each.

    A word with fewer letters counts with the gap after it and what follows.
    """
    data = np.frombuffer((" " + " ".join(texts) + " ").encode(), np.uint8)
    sizes = np.array([len(t.encode()) + 1 for t in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    codes = table[data]
    gap = codes == table[0]
    begins = np.flatnonzero(gap[:-1] & ~gap[1:])
    hashes, owners = [], []
    for size in GRAMS:
        whole = begins[begins <= len(data) - size]
        hashes.append(run_hashes(codes, size)[whole])
        owners.append(text[whole])
    return np.concatenate(hashes), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """Everything a task needs to score texts; its size does not depend on the corpus."""

    letters: LetterModel
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, feature number and value. A beginning has two features: that it occurs, and how dense it is."""
        found, owner = sequences(self.letters.restore(texts), letter_table())
        if not len(self.features) or not len(found):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        words = np.bincount(owner, minlength=len(texts)) / len(GRAMS)
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        hit = self.features[at] == found
        pairs, counts = np.unique(owner[hit] * len(self.features) + at[hit], return_counts=True)
        owner, at = pairs // len(self.features), pairs % len(self.features)
        density = np.minimum(counts / np.maximum(words[owner], 1) / DENSE, 2.0)
        return np.repeat(owner, 2), np.stack((2 * at, 2 * at + 1), 1).ravel(), np.stack((np.ones(len(at)), density), 1).ravel()

    def scores(self, texts: list[str]) -> np.ndarray:
        owner, feature, value = self.present(texts)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(owner, self.weights[feature] * value, len(texts)), -30, 30)))


def train(labelled: DataFrame, letters: LetterModel, text: str = "text", label: str = "label") -> ToxicityModel:
    """Fit the classifier to texts labelled 0 or 1; the caller bounds their number.

    The word beginnings to look at are those whose presence says most about the label.
    Without labelled texts of both kinds every text scores close to 0.
    """
    labelled = labelled.select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    totals = dict(labelled.groupBy("label").count().collect())
    if len(totals) < 2:
        return ToxicityModel(letters, np.zeros(0, np.uint64), np.zeros(0), -30.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for whole in batches:
            for at in range(0, len(whole), SLICE):
                batch = whole.slice(at, SLICE)
                found, owner = sequences(letters.restore(batch.column("text").to_pylist()), table)
                order = np.lexsort((owner, found))
                found, owner = found[order], owner[order]
                new = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])] if len(found) else np.zeros(0, bool)
                values, first, n = np.unique(found[new], return_index=True, return_counts=True)
                marks = batch.column("label").to_numpy()[owner[new]]
                toxic = np.add.reduceat(marks, first) if len(first) else marks
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(toxic.astype(np.int64))], ["gram", "n", "toxic"])

    sums = labelled.mapInArrow(count, "gram long, n long, toxic long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    share = totals[1] / (totals[0] + totals[1])
    surprise = F.expr(f"toxic * ln((toxic + 0.01) / (n * {share})) + (n - toxic) * ln((n - toxic + 0.01) / (n * {1 - share}))")
    best = (sums.withColumn("surprise", surprise).where((F.col("surprise") >= LEAST_SURPRISE) & (F.col("toxic") > share * F.col("n")))
            .orderBy(F.desc("surprise"), "gram").limit(FEATURES).select("gram").toArrow())
    model = ToxicityModel(letters, np.sort(best["gram"].to_numpy().view(np.uint64)), np.zeros(2 * best.num_rows), 0.0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                owner, feature, value = model.present(part.column("text").to_pylist())
                bounds = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.ListArray.from_arrays(bounds, pa.array(feature.astype(np.int32))), pa.ListArray.from_arrays(bounds, pa.array(value))],
                    ["label", "features", "amounts"])

    sample = labelled.mapInArrow(encode, "label int, features array<int>, amounts array<double>").toArrow().combine_chunks()
    features = sample["features"].combine_chunks()
    owner = np.repeat(np.arange(len(features)), pc.list_value_length(features).to_numpy())
    model.weights, model.bias = fit(owner, features.flatten().to_numpy(), sample["amounts"].combine_chunks().flatten().to_numpy(),
                                    sample["label"].to_numpy().astype(float), len(model.weights))
    return model


def fit(owner: np.ndarray, feature: np.ndarray, value: np.ndarray, labels: np.ndarray, features: int, steps: int = 1500, ridge: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse features that are not negative, by accelerated gradient descent.

    The last weight is the bias. Every weight has its own step: the curvature along it is at most a
    quarter of the sum of its values, each times the sum of all values of that text. As toxic texts
    are rare, each counts for more: the square root of how many others there are to one.
    """
    n = len(labels)
    importance = np.where(labels > 0, np.sqrt((1 - labels.mean()) / labels.mean()), 1.0)
    owner, feature, value = np.concatenate((owner, np.arange(n))), np.concatenate((feature, np.full(n, features))), np.concatenate((value, np.ones(n)))
    rate = 1 / (ridge + np.bincount(feature, value * (importance * np.bincount(owner, value))[owner], features + 1) / 4)
    before = ahead = np.zeros(features + 1)
    for step in range(steps):
        error = importance * (1 / (1 + np.exp(-np.clip(np.bincount(owner, ahead[feature] * value, n), -30, 30))) - labels)
        weights = ahead - rate * (np.bincount(feature, error[owner] * value, features + 1) + ridge * ahead)
        ahead, before = weights + step / (step + 3) * (weights - before), weights
    return before[:-1], float(before[-1])


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add the probability that a text is toxic, replacing a column of that name. Null texts score like empty ones."""
    kept = [c for c in docs.columns if c != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), SLICE):
                batch = whole.slice(at, SLICE)
                scores = model.scores([t or "" for t in batch.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, to])

    schema = docs.select(*kept).withColumn(to, F.lit(0.0)).schema
    return docs.mapInArrow(run, schema)


def model_of(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from all texts of `docs`, and about `rows` labels at most, none of them of a held-out id.

    The labels are sampled by a hash of the id. Only they are broadcast, so `rows` bounds their size.
    """
    letters = LetterModel(letter_counts(docs).toArrow())
    known = labels.select("doc_id", F.col("toxic").alias("label")).where(~held_out()).dropna().distinct()
    share = F.lit(int(min(1.0, rows / max(known.count(), 1)) * (1 << 20)))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)
    return train(docs.join(F.broadcast(known), "doc_id").select("text", "label"), letters)


def held_out() -> Column:
    """Whether a document is kept for testing: one id in five, by checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a toxicity score from 0 to 1, the verdict at one half, and whether it was held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = model_of(docs, read_table(spark, tables_dir, "labels"))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
