"""Benchmark passages inside training documents, found with suffix arrays of the documents.

The benchmark is cut into test suffixes: every `window` consecutive words of an item, or all
words of a shorter item. Each task builds a suffix array over a shard of documents and finds
every test suffix in it by binary search, which yields all places where it stands verbatim.
Suffixes of the documents that begin like no test suffix are left out of the array beforehand.

The benchmark reaches the tasks in blocks of bounded size. Where there are several, a task takes a group
of documents and loads one block after the other for it, so every document gives one row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import WordCoder, folded_table, run_hashes
from eventide.sources.tables import read_table

WINDOW = 13
BLOCK_BYTES = 16 << 20
SHARD = 512
GROUP_BYTES = 32 << 20
OPENING = 3
FOUND = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The benchmark's items in parts of about `limit` bytes; items without text or id are left out."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // limit
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()


class ItemSuffixes:
    """The distinct windows of one block, and the items that hold each."""

    def __init__(self, block: pa.Table, window: int):
        words = WordCoder(folded_table())(block.column("text"))
        names = block.column("item").to_pylist()
        holders: dict[bytes, set[str]] = defaultdict(set)
        for name, begin, end in zip(names, words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            codes = words.codes[begin:end].astype(">u8").tobytes()
            for at in range(max(end - begin - window, 0) + 1 if end > begin else 0):
                holders[codes[8 * at : 8 * (at + window)]].add(name)
        self.window = window
        self.keys = list(holders)
        self.items = [sorted(holders[k]) for k in self.keys]
        self.lengths = np.array([len(k) // 8 for k in self.keys], np.int64)
        self.low = np.array(self.keys, f"S{8 * window}")
        self.high = np.array([k.ljust(8 * window, b"\xff") for k in self.keys], f"S{8 * window}")
        self.openings = {}
        for size in {min(n, OPENING) for n in self.lengths.tolist()}:
            starts = np.frombuffer(b"".join(k[: 8 * size] for k in self.keys if min(len(k) // 8, OPENING) == size), ">u8").astype(np.uint64).reshape(-1, size)
            table = np.zeros(1 << 20, bool)
            table[[int(run_hashes(s, size)[0]) >> 44 for s in starts]] = True
            self.openings[size] = table

    def find(self, codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a test suffix stands within one text: word positions and suffix numbers."""
        begins = np.zeros(len(codes), bool)
        for size, table in self.openings.items():
            hashes = run_hashes(codes, size)
            begins[: len(hashes)] |= table[hashes >> np.uint64(44)]
        places = np.flatnonzero(begins)
        following = places[:, None] + np.arange(self.window)
        inside = following < len(codes)
        following = np.where(inside, following, 0)
        inside &= text[following] == text[places][:, None]
        suffixes = np.where(inside, codes[following], np.uint64(0)).astype(">u8").view(f"S{8 * self.window}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes, places = suffixes[order], places[order]
        first, last = np.searchsorted(suffixes, self.low, "left"), np.searchsorted(suffixes, self.high, "right")
        counts = last - first
        which = np.repeat(np.arange(len(counts)), counts)
        return places[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + first[which]], which


def matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Where each document repeats benchmark items verbatim.

    Returns the `keep` columns, n_words, `spans` (first and last word of every matched stretch,
    from 0) and `items` (ids of the items with a window in the document, as text), one row for each
    row of `docs`. Null and empty texts have no words; items without text or id match nothing.
    """
    source = docs.select(*keep, F.col(text).alias("__text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields if f.name != "__text") + ", " + FOUND
    blocks = [docs.sparkSession.sparkContext.broadcast(block) for block in benchmark_blocks(benchmark)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, loaded, tests = WordCoder(folded_table()), None, None
        for group in _groups(batches, GROUP_BYTES if len(blocks) > 1 else 0):
            found: list[list[tuple]] = [[] for _ in group]
            for number, block in enumerate(blocks):
                if loaded != number:
                    tests = None  # frees the block before
                    loaded, tests = number, ItemSuffixes(_value(block), window)
                for results, batch in zip(found, group):
                    results.append(_shard(tests, coder, batch.column("__text")))
                    if len(results) > 1:
                        results[:] = [_merged(*results)]
            for [(spans, items, counts)], batch in zip(found, group):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k) for k in keep), pa.array(counts, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), pa.array(items, pa.list_(pa.string()))],
                    [*keep, "n_words", "spans", "items"])

    return source.mapInArrow(run, schema)


def _value(block: Broadcast) -> pa.Table:
    """A block's table, read from the worker's disk and not kept in memory by the broadcast."""
    table = block.value
    if getattr(block, "_path", None):
        vars(block).pop("_value", None)
    return table


def _groups(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[pa.RecordBatch]]:
    """Shards of documents, together as many as hold about `limit` bytes, but one at least."""
    group, size = [], 0
    for whole in batches:
        for at in range(0, len(whole), SHARD):
            group.append(whole.slice(at, SHARD))
            size += group[-1].nbytes
            if size >= limit:
                yield group
                group, size = [], 0
    if group:
        yield group


def _merged(one: tuple, other: tuple) -> tuple[list, list, np.ndarray]:
    """Results of the same documents for two blocks as those of one: stretches that overlap or touch are joined."""
    spans = []
    for both in map(list.__add__, one[0], other[0]):
        joined: list[dict[str, int]] = []
        for span in sorted(both, key=lambda s: s["first"]):
            if joined and span["first"] <= joined[-1]["last"] + 1:
                joined[-1] = {"first": joined[-1]["first"], "last": max(joined[-1]["last"], span["last"])}
            else:
                joined.append(span)
        spans.append(joined)
    return spans, [sorted({*a, *b}) for a, b in zip(one[1], other[1])], one[2]


def _shard(tests: ItemSuffixes, coder: WordCoder, texts: pa.Array) -> tuple[list, list, np.ndarray]:
    words = coder(texts)
    spans: list[list] = [[] for _ in range(len(texts))]
    items: list[list] = [[] for _ in range(len(texts))]
    text = words.texts()
    places, which = tests.find(words.codes, text)
    if len(places):
        edges = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + tests.lengths[which], -1)
        hit = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
        begins = np.flatnonzero(hit[1:-1] & (~hit[:-2] | np.isin(np.arange(len(text)), words.bounds)))
        ends = np.flatnonzero(hit[1:-1] & (~hit[2:] | np.isin(np.arange(1, len(text) + 1), words.bounds)))
        base = words.bounds[text[begins]]
        for doc, first, last in zip(text[begins].tolist(), (begins - base).tolist(), (ends - base).tolist()):
            spans[doc].append({"first": first, "last": last})
        for doc, suffix in np.unique(np.stack([text[places], which], 1), axis=0).tolist():
            items[doc].extend(tests.items[suffix])
    return spans, [sorted(set(i)) for i in items], np.diff(words.bounds)


def judged(found: DataFrame) -> DataFrame:
    """Add n_hit, the words inside matched stretches, and `contaminated`: at least one in twenty words."""
    inside = F.expr("""aggregate(array_sort(spans), named_struct('n', 0L, 'end', -1),
        (a, s) -> named_struct('n', a.n + greatest(0, s.last - greatest(s.first - 1, a.end)), 'end', greatest(a.end, s.last)), a -> a.n)""")
    return found.withColumn("n_hit", inside).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, that do not hold too much of the benchmark."""
    columns = tuple(docs.columns)
    return judged(matches(docs, benchmark, window=window, keep=columns)).where("not contaminated").select(*columns)


def contaminated_documents(spark: SparkSession, tables_dir: str, window: int = WINDOW) -> DataFrame:
    """Per document: how many of its words repeat benchmark items, which items, and the verdict."""
    found = judged(matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=window))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated", "spans")
