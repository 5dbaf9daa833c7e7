"""Where long passages can repeat at all: runs of windows that share a content-chosen anchor.

Every window of `length` words picks the smallest hash among its shorter word runs as its
anchor. Equal windows pick equal anchors, so a window whose anchor occurs in one text only
cannot repeat elsewhere. This narrows later steps to a small part of the corpus without
losing a repeat, for one row per dozen words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import WordCoder, Words, plain_table, run_hashes, sliding_minimum

LOWEST = -(1 << 63)
SLICE = 256


def keyed_id(doc_id: str) -> Column:
    """An id as `keyed` tables have it."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(LOWEST))


def keyed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Columns id and text, and `rest` with the columns to keep if there are any.

    A null id ranks before all others; a null text is empty.
    """
    rest = [F.struct(*keep).alias("rest")] if keep else []
    return docs.select(keyed_id(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"), *rest)


def restored(key: Column | str) -> Column:
    """An id of a `keyed` table as it was before."""
    return F.nullif(F.col(key) if isinstance(key, str) else key, F.lit(LOWEST))


def by_row(docs: DataFrame) -> DataFrame:
    """Add `row` to a `keyed` table: a key that also tells apart rows with one id and different texts."""
    return docs.withColumn("row", F.xxhash64("id", "text"))


def first_copies(docs: DataFrame) -> DataFrame:
    """The row with the smallest id of each distinct text of a `by_row` table."""
    return docs.groupBy(F.md5("text").alias("digest")).agg(F.min(F.struct("id", "row")).alias("first")).select("first.row")


def anchor_runs(words: Words, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor: text index, anchor, first and last start within the text."""
    span = max(1, 4 * length // 5)
    anchors = sliding_minimum(run_hashes(words.codes, length - span + 1), span)
    text = words.texts()
    starts = np.flatnonzero(text[: len(anchors)] == text[length - 1 : length - 1 + len(anchors)])
    if not len(starts):
        return starts, anchors[:0], starts, starts
    new = np.r_[True, (anchors[starts[1:]] != anchors[starts[:-1]]) | (text[starts[1:]] != text[starts[:-1]])]
    first = starts[new]
    last = np.append(starts[np.flatnonzero(new)[1:] - 1], starts[-1])
    base = words.bounds[text[first]]
    return text[first], anchors[first], first - base, last - base


def shared_runs(docs: DataFrame, length: int) -> DataFrame:
    """Per row, the runs of window starts whose anchor also occurs in a different text.

    Columns: row, runs (array of first, last, uses, anchor). `uses` counts the windows with that
    anchor in the whole corpus, so it is the same for equal windows. `docs` is a `by_row` table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(plain_table())
        for whole in batches:
            for at in range(0, len(whole), SLICE):
                batch = whole.slice(at, SLICE)
                text, anchor, first, last = anchor_runs(coder(batch.column("text")), length)
                text = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(text), batch.column("body").take(text), pa.array(anchor.view(np.int64)),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["row", "body", "anchor", "first", "last"])

    anchors = (docs.select("id", "row", "text", F.xxhash64("text").alias("body"))
               .mapInArrow(run, "row long, body long, anchor long, first int, last int"))
    shared = (anchors.groupBy("anchor").agg(F.min("body").alias("low"), F.max("body").alias("high"), F.sum(F.col("last") - F.col("first") + 1).alias("uses"))
              .where("low < high").select("anchor", "uses"))
    return (anchors.drop("body").join(shared, "anchor").groupBy("row")
            .agg(F.collect_set(F.struct("first", "last", "uses", "anchor")).alias("runs")))
