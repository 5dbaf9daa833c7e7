"""Document quality by weak supervision: simple rules vote, and their agreement tells how far to trust each.

Every rule looks at one measure of a text and votes that it is good, votes that it is bad, or
abstains. Expectation-maximisation over the counts of vote patterns estimates how often each rule
is right about good and about bad texts, without any labels. A document's posterior probability
of being good replaces the usual demand that it pass every rule.

All work on documents is done with Spark's own functions. What reaches the driver is the number of
documents per vote pattern, at most 3^8 rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table
from eventide.workspace import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Per rule, the condition for a good vote and the condition for a bad vote; else it abstains.
RULES = {
    "length": ("n_words >= 100", "n_words < 20"),
    "word_length": ("word_chars between 4 * n_words and 8 * n_words", "word_chars < 2.5 * n_words or word_chars > 12 * n_words"),
    "sentences": ("n_words between 3 * n_stops and 40 * n_stops", "n_words > 100 * n_stops"),
    "symbols": ("false", "10 * n_symbols > n_words"),
    "repeated_lines": ("false", "5 * n_dup_lines > n_lines"),
    "repeated_words": ("false", "10 * n_repeat_words > n_words"),
    "variety": ("false", "n_distinct < least(0.2 * n_words, 100)"),
    "capitals": ("false", "3 * n_capitals > word_chars"),
}
# How often rules are expected to vote (bad, good) on good and on bad texts, and what that belief weighs beside the data.
EXPECTED = ((0.005, 0.3), (0.3, 0.2))
BELIEF = 0.1
# A bad vote must be an exception among good texts; a rule cannot talk its way out of this by firing often.
FALSE_ALARMS = 0.01


def bound(value: Column, use) -> Column:
    """`use(value)` with `value` worked out once, however often `use` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur more than once in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bound(hashes, lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW)))))

    def inside(w: Column) -> Column:
        places = bound(F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), lambda s: F.filter(
            s, lambda x, k: ((k > 0) & (x.h == F.get(s, k - 1).h)) | F.coalesce(x.h == F.get(s, k + 1).h, F.lit(False))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.array_sort(F.transform(places, lambda x: x.i)), start,
                           lambda a, i: F.struct((a.n + i + WINDOW - F.greatest(a.end, i)).alias("n"), (i + WINDOW).alias("end")), lambda a: a.n)

    counted = bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), inside(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0).cast("long")


def measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What the rules look at, for every whole text. A null text has no words and no lines."""
    without = lambda c, characters: F.length(F.translate(c, characters, "")).cast("long")
    split = docs.select(F.col(doc_id), F.coalesce(text, F.lit("")).alias("text")).select(
        doc_id, "text", F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0).alias("lines"))
    size = F.length("text").cast("long")
    return split.select(
        doc_id, F.size("words").cast("long").alias("n_words"), without("text", " \t\n\x0b\f\r").alias("word_chars"),
        (size - without("text", "#*$%&|<>")).alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"), F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_distinct"),
        (size - without("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"), (size - without("text", ".!?。")).alias("n_stops"))


def fit(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Estimate from vote patterns how much each vote says.

    A pattern holds one vote per rule: 1 good, -1 bad, 0 abstained. Returns the log-odds of a good
    text before any vote and, per rule, what a bad and a good vote add to them; abstaining adds nothing.
    """
    total = sum(count for _, count in patterns)
    rules = len(RULES)
    rates, start, belief = [EXPECTED] * rules, math.log(9), BELIEF * total + 1
    for _ in range(rounds):
        added = [{v: math.log(g / b) for v, g, b in zip((-1, 1), *rate)} | {0: 0.0} for rate in rates]
        tallies = [[[belief * share for share in kind] for kind in EXPECTED] for _ in range(rules)]
        good_total, all_total = 0.9 * belief, total + belief
        for votes, count in patterns:
            good = count / (1 + math.exp(-start - sum(a[v] for a, v in zip(added, votes))))
            good_total += good
            for tally, vote in zip(tallies, votes):
                if vote:
                    tally[0][vote > 0] += good
                    tally[1][vote > 0] += count - good
        start = math.log(good_total / (all_total - good_total))
        kinds = good_total + belief / 10, all_total - good_total + belief
        rates = [tuple(tuple(n / size for n in kind) for kind, size in zip(tally, kinds)) for tally in tallies]
        rates = [((min(good[0], FALSE_ALARMS), good[1]), bad) for good, bad in rates]
    return start, added


def judged(measured: DataFrame) -> DataFrame:
    """Add `quality`, the posterior probability that a document is good, to its measures."""
    votes = {name: F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for name, (good, bad) in RULES.items()}
    patterns = measured.select(*(v.alias(n) for n, v in votes.items())).groupBy(*votes).count().collect()
    start, added = fit([(tuple(row)[:-1], row[-1]) for row in patterns])
    odds = F.lit(start)
    for vote, adds in zip(votes.values(), added):
        odds = odds + F.when(vote < 0, adds[-1]).when(vote > 0, adds[1]).otherwise(0.0)
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of words, symbols and repeats, whether they rule it out, and whether it is kept."""
    ensure_checkpoint_dir(spark)
    rated = judged(measures(read_table(spark, tables_dir, "documents")).checkpoint())
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
