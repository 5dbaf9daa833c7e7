"""Removal of long passages that an earlier document already holds, by suffix trees.

Every window start that may repeat becomes a suffix of `length` words, written as three
symbols (hashes of its first fifth, the rest of its first half, and its second half). Suffixes are dealt out
by a prefix: one symbol long, and longer where more suffixes begin alike than a group may hold. Each group is
sorted, which puts the leaves of a subtree next to each other; a task walks them in order and never
holds more than one batch. Where neighbours share all symbols, they hang from a node at least `length` words
deep, and every leaf but the one in the smallest document is a later copy. Later copies that follow
each other in two documents alike are joined to one repeat, as long as it goes.

No prefix splits a node that very many documents share, so it is split by document. Each part
settles its own later copies and passes on its first leaf, and a second, small walk settles those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.anchors import by_row, first_copies, keyed, restored, shared_runs
from eventide.llm.words import WordCoder, plain_table, run_hashes
from eventide.sources.tables import read_table

PASSAGE = 50
SPLIT_ABOVE = 5_000
GROUP = 20_000
SLOTS = 1 << 16
SYMBOLS = ["head", "middle", "tail"]
COLUMNS = [*SYMBOLS, "part", "id", "row", "start"]
SUFFIX = "head long, middle long, tail long, part int, id long, row long, start int"


def later_copies(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """Windows of `length` words that also start somewhere in a document with a smaller id.

    Columns: row, id, start, from_id and from_start (where the window stands in such a document).
    `docs` is a `by_row` table in which no text belongs to two ids.
    """
    leaves = _suffixes(docs.join(shared_runs(docs, length), "row"), length)
    walked = _walk(_prefix(leaves))
    open_leaves = walked.where("part > 0 and not later").withColumn("part", F.lit(0)).select(COLUMNS)
    settled = _walk(open_leaves.withColumn("prefix", F.xxhash64(*SYMBOLS)))
    return walked.unionAll(settled).where("later").select("row", "id", "start", "from_id", "from_start")


def repeated_starts(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """The starts of `later_copies` by row. Columns: row, starts (array, any order)."""
    return later_copies(docs, length).groupBy("row").agg(F.collect_set("start").alias("starts"))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = PASSAGE) -> DataFrame:
    """Where documents repeat earlier ones: one row for each stretch that runs on in one earlier document.

    Columns: the id, first (the stretch's first word, from 0), n_words (at least `length`), from_id and from_first (where
    it stands in the earlier document). Stretches of one document may overlap if they come from different places.
    Exact copies of a whole earlier text are not listed. Null texts have no words; a null id ranks before all others.
    """
    base = by_row(keyed(docs, doc_id, text))
    copies = later_copies(base.join(first_copies(base), "row", "left_semi"), length).distinct()
    diagonal = Window.partitionBy("row", "id", "from_id", F.col("from_start") - F.col("start")).orderBy("start")
    runs = copies.withColumn("run", F.col("start") - F.row_number().over(diagonal))
    found = runs.groupBy("row", "id", "from_id", (F.col("from_start") - F.col("start")).alias("shift"), "run").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    return found.select(restored("id").alias(doc_id), "first", (F.col("last") - F.col("first") + length).alias("n_words"),
                        restored("from_id").alias("from_id"), (F.col("first") + F.col("shift")).alias("from_first"))


def _prefix(suffixes: DataFrame) -> DataFrame:
    """Add `prefix`, by which suffixes are dealt out: as many symbols as it takes for a group of at most GROUP suffixes.

    Groups are counted in a table of fixed size, so the counts can be sent to every task. Two groups
    in one slot are counted together, which at worst makes their prefixes longer than needed.
    """
    def slot(level: int) -> Column:
        return F.pmod(F.xxhash64(*SYMBOLS[:level]), F.lit(SLOTS)) + level * SLOTS

    counts = suffixes.select(F.explode(F.array(slot(1), slot(2))).alias("slot")).groupBy("slot").count().where(F.col("count") > GROUP)
    for level in (1, 2):
        crowded = counts.select(F.col("slot").alias(f"slot{level}"), F.lit(True).alias(f"crowded{level}"))
        suffixes = suffixes.withColumn(f"slot{level}", slot(level)).join(F.broadcast(crowded), f"slot{level}", "left")
    prefix = F.when(F.col("crowded1").isNull(), F.xxhash64("head")).when(F.col("crowded2").isNull(), F.xxhash64("head", "middle")).otherwise(F.xxhash64(*SYMBOLS))
    return suffixes.select(*COLUMNS, prefix.alias("prefix"))


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """One row per candidate window start. Part 0 is a whole subtree; larger parts share one."""
    cuts = [0, max(1, length // 5), max(1, length // 2), length]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(plain_table())
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                words = coder(batch.column("text"))
                runs = batch.column("runs")
                of_doc = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
                first, last, uses = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
                size = last - first + 1
                row = np.repeat(np.arange(len(size)), size)
                start = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + first[row]
                place = words.bounds[of_doc[row]] + start
                ids, keys = (batch.column(c).to_numpy()[of_doc[row]] for c in ("id", "row"))
                parts = uses[row] // SPLIT_ABOVE
                parts = np.where(parts > 0, 1 + ids % np.maximum(parts + 1, 1), 0)
                symbols = [run_hashes(words.codes, b - a)[place + a] if b > a else np.zeros(len(place), np.uint64) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(s.view(np.int64)) for s in symbols), pa.array(parts.astype(np.int32)), pa.array(ids), pa.array(keys), pa.array(start.astype(np.int32))],
                    COLUMNS)

    return docs.mapInArrow(run, SUFFIX)


def _walk(suffixes: DataFrame) -> DataFrame:
    """Visit the leaves of every subtree in order and tell which repeat an earlier document.

    `suffixes` has the column `prefix`, equal for equal suffixes. Adds `later`: the leaf hangs from a node as
    deep as the suffix whose first leaf is in a smaller document; from_id and from_start name that leaf.
    Only later leaves, and first leaves of split subtrees, are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, source = None, (0, 0)
        for batch in batches:
            if not len(batch):
                continue
            keys = [batch.column(c).to_numpy() for c in [*SYMBOLS, "part"]]
            places = batch.column("id").to_numpy(), batch.column("start").to_numpy()
            opens = np.ones(len(batch), bool)
            opens[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
            opens[0] = node != [k[0] for k in keys]
            at = np.maximum.accumulate(np.where(opens, np.arange(len(batch)), -1))
            from_id, from_start = (np.where(at >= 0, p[at], s) for p, s in zip(places, source))
            node, source = [k[-1] for k in keys], (from_id[-1], from_start[-1])
            later = places[0] > from_id
            found = [*batch.columns, pa.array(later), pa.array(from_id), pa.array(from_start.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(found, [*COLUMNS, "later", "from_id", "from_start"]).filter(pa.array(later | (keys[-1] > 0)))

    return (suffixes.repartition("prefix", "part").sortWithinPartitions(*COLUMNS).select(COLUMNS)
            .mapInArrow(run, f"{SUFFIX}, later boolean, from_id long, from_start int"))


def covered(count: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of `count` words lie in a window of `length` words that begins at one of `starts`."""
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, count), -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = PASSAGE, keep: Sequence[str] = (),
                    find: Callable[[DataFrame, int], DataFrame] = repeated_starts) -> DataFrame:
    """The text of every document without words that repeat a document of smaller id.

    A word is removed if some `length` consecutive words around it also stand in a document
    with a smaller id. Windows are judged on the input. Returns the id, n_words, n_removed and
    `kept`: the words left, joined by single spaces, then the columns named in `keep`. Documents
    shorter than a window stay whole. Null texts have no words. A null id ranks before all
    others. Rows that share an id but not their text are different documents, neither earlier than the
    other. `find` names the window starts to remove.
    """
    base = by_row(keyed(docs, doc_id, text, keep))
    firsts = first_copies(base)
    starts = find(base.join(firsts, "row", "left_semi"), length)
    judged = base.join(firsts.withColumn("first", F.lit(True)), "row", "left").join(starts, "row", "left").withColumn("first", F.coalesce("first", F.lit(False)))
    rest = ["rest"] if keep else []
    schema = judged.select("id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept"), *rest).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for value, first, starts in zip(batch.column("text"), batch.column("first").to_pylist(), batch.column("starts")):
                words = bytes(value.as_buffer() or b"").split()
                counts.append(len(words))
                if not first and len(words) >= length:
                    words = []
                elif starts.is_valid:
                    gone = covered(len(words), starts.values.to_numpy(), length)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), *(batch.column(c) for c in rest)],
                ["id", "n_words", "n_removed", "kept", *rest])

    return judged.mapInArrow(run, schema).select(restored("id").alias(doc_id), "n_words", "n_removed", "kept", *(F.col("rest")[c].alias(c) for c in keep))


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat earlier documents, and a digest of the rest."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
