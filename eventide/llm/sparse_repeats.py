"""Removal of repeated passages with a sparse suffix array.

Only suffixes at content-selected positions enter the array: of all short word runs in a window, the
one with the smallest hash marks the position, so equal passages select the same positions and
about one word in twenty is kept. Suffixes are sorted by the run they start with. Those that start
alike are neighbours, and how far they agree is read from the windows around the position, from
the leftmost that still contains it to the rightmost: a window of `length` words found at an earlier
neighbour is a repeat. Each suffix carries the hashes of these windows.

A position that very many documents share is dealt out by document. Every part settles its own
repeats and hands the windows it could not settle to a second, small array, dealt out by the window itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.anchors import shared_runs
from eventide.llm.repeats import PASSAGE, without_repeats
from eventide.llm.words import WordCoder, plain_table, run_hashes
from eventide.sources.tables import read_table

SPLIT_ABOVE = 50_000
SUFFIX = "anchor long, part int, id long, row long, first int, windows array<long>"
COLUMNS = ["anchor", "part", "id", "row", "first", "windows"]


def repeated_starts(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """Window starts whose `length` words also start somewhere in a document with a smaller id.

    `docs` is a `by_row` table in which no text belongs to two ids. Columns: row, starts (array, any order).
    """
    settled = _compare(_suffixes(docs.join(shared_runs(docs, length), "row"), length))
    left = settled.where("part > 0 and unsettled").select("id", "row", "first", "starts", F.posexplode("windows").alias("at", "anchor"))
    left = left.withColumn("first", F.col("first") + F.col("at")).where(~F.array_contains("starts", F.col("first")))
    again = left.select("anchor", F.lit(0).alias("part"), "id", "row", "first", F.array("anchor").alias("windows"))
    starts = settled.select("row", "starts").unionAll(_compare(again).select("row", "starts")).where("size(starts) > 0")
    return starts.groupBy("row").agg(F.flatten(F.collect_set("starts")).alias("starts"))


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """One row per selected position that also occurs in another text, with the windows around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(plain_table())
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                words, runs = coder(batch.column("text")), batch.column("runs")
                windows = run_hashes(words.codes, length).view(np.int64)
                doc = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
                first, last, uses, anchor = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in range(4))
                size = last - first + 1
                ends = np.cumsum(size)
                place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.bounds[doc] + first - ends + size, size)
                ids, keys, parts = batch.column("id").to_numpy()[doc], batch.column("row").to_numpy()[doc], uses // SPLIT_ABOVE
                parts = np.where(parts > 0, 1 + ids % (parts + 1), 0)
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(windows[place]))
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(parts.astype(np.int32)), pa.array(ids), pa.array(keys), pa.array(first.astype(np.int32)), lists], COLUMNS)

    return docs.mapInArrow(run, SUFFIX)


def _compare(suffixes: DataFrame) -> DataFrame:
    """Add to each suffix the window starts that repeat a smaller id, and whether any window has no such neighbour.

    Suffixes come sorted, by id where they start alike. A task remembers the windows of the current
    group alone, each with the smallest id that has it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, seen = None, {}
        for batch in batches:
            starts, unsettled = [], []
            keys = zip(batch.column("anchor").to_pylist(), batch.column("part").to_pylist())
            for key, doc, first, windows in zip(keys, batch.column("id").to_pylist(), batch.column("first").to_pylist(), batch.column("windows").to_pylist()):
                if key != group:
                    group, seen = key, {}
                repeats = [first + i for i, w in enumerate(windows) if seen.setdefault(w, doc) < doc]
                starts.append(repeats)
                unsettled.append(len(repeats) < len(windows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.list_(pa.int32())), pa.array(unsettled, pa.bool_())],
                                             [*batch.schema.names, "starts", "unsettled"])

    return (suffixes.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "id")
            .mapInArrow(run, f"{SUFFIX}, starts array<int>, unsettled boolean"))


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat earlier documents, and a digest of the rest."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"), find=repeated_starts)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
