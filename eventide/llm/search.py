"""Ranked lexical search: the best documents of a whole corpus for every item of a query set.

A document is restricted to the terms that occur in the items and written as a vector of terms and
counts, the terms with the most documents first. Each task puts the vectors of a shard into a trie, in which
documents share the path of their common first terms. Every subtree knows the highest count of each
term in it and the lowest length factor, and so a score that none of its documents can exceed. Each
item goes through the trie depth first, the most promising subtree ahead, and leaves out all
subtrees that cannot reach its best documents so far.

Documents are never shuffled. A first search over a small share of them tells for each item a score
that its best documents are sure to reach; the search over all documents returns only
those that reach it, so the rows to merge do not grow with the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.anchors import keyed, restored
from eventide.llm.words import WordCoder, folded_table
from eventide.sources.tables import read_table
from eventide.workspace import ensure_checkpoint_dir

TOP = 50
BLOCK_BYTES = 1 << 18
SLICE = 256
SHARD_TERMS = 1 << 20
SHARD_DOCUMENTS = 1 << 13
LEAF = 64
FIRST_SHARE = 64


def item_blocks(items: DataFrame, item_id: str, text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The distinct items in parts of about `limit` bytes of text, as columns item_id and text."""
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text is not null").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // limit
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Every document with a term, restricted to the given sorted term codes.

    Columns: id, n (all terms with repeats), terms (places in the given array) and counts. `docs` is a `keyed` table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(folded_table())
        for whole in batches:
            for at in range(0, len(whole), SLICE):
                batch = whole.slice(at, SLICE)
                words = coder(batch.column("text"))
                place = np.minimum(np.searchsorted(terms, words.codes), len(terms) - 1)
                known = terms[place] == words.codes
                found, counts = np.unique(words.texts()[known] * len(terms) + place[known], return_counts=True)
                bounds = pa.array(np.searchsorted(found, np.arange(len(batch) + 1) * len(terms)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(bounds, pa.array((found % len(terms)).astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32)))],
                    ["id", "n", "terms", "counts"])

    return docs.select("id", "text").mapInArrow(run, "id long, n long, terms array<int>, counts array<int>").where("n > 0")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the `size` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["term", "held"])

    found = vectors.select("terms").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    out = np.zeros(size, np.int64)
    out[found["term"].to_numpy()] = found["held"].to_numpy()
    return out


def gain(counts: np.ndarray, length: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What terms add to a score. It grows with the count and falls with the document's length factor."""
    return weights * (1_000_000_000 * counts // (1000 * counts + 20 * length))


class DocumentTrie:
    """The documents of one shard in the order of a trie over their terms.

    `terms` are numbered from the commonest on. Entry i of the trie covers the documents begins[i]:ends[i]; it has
    further entries below it (`below`) or is a leaf of at most 64 documents, the subtrees of which are not told apart.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, vocabulary: int):
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((terms, owner))
        terms, counts = terms[order], counts[order]
        bounds = np.append(0, np.cumsum(sizes))
        paths = [terms[a:b].astype(">u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        rank = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        self.ids, self.lengths = ids[rank], lengths[rank]
        self.bounds = np.append(0, np.cumsum(sizes[rank]))
        moved = np.arange(len(terms)) + np.repeat(bounds[rank] - self.bounds[:-1], sizes[rank])
        self.terms, self.counts = terms[moved], counts[moved]
        self.owner = np.repeat(np.arange(len(ids)), sizes[rank])
        self.shared = np.array([0] + [self._common(i) for i in range(1, len(ids))])
        self.begins, self.ends, self.below = [0], [len(ids)], []
        while len(self.below) < len(self.begins):
            self.below.append(self._divided(len(self.below)))
        self.most = np.zeros((len(self.begins), vocabulary), np.int32)
        for i in reversed(range(len(self.begins))):  # entries come before those below them
            if self.below[i] is None:
                inside = slice(self.bounds[self.begins[i]], self.bounds[self.ends[i]])
                np.maximum.at(self.most[i], self.terms[inside], self.counts[inside])
            else:
                self.most[i] = self.most[self.below[i]].max(0)
        self.least = np.array([self.lengths[a:b].min() for a, b in zip(self.begins, self.ends)])

    def _common(self, i: int) -> int:
        """How many first terms a document shares with the one before it."""
        a, b, c = self.bounds[i - 1 : i + 2]
        size = min(b - a, c - b)
        differ = self.terms[a : a + size] != self.terms[b : b + size]
        return int(differ.argmax()) if differ.any() else int(size)

    def _divided(self, number: int) -> np.ndarray | None:
        """Add the subtrees of an entry as entries of their own; returns their numbers, or None for a leaf."""
        begin, end = self.begins[number], self.ends[number]
        if end - begin <= LEAF:
            return None
        shared = self.shared[begin + 1 : end]
        edges = [*(np.flatnonzero(shared == shared.min()) + begin + 1).tolist(), end]
        starts, before = [begin], begin
        for edge in edges:
            if edge - starts[-1] > LEAF and starts[-1] < before:  # small neighbours stay together
                starts.append(before)
            before = edge
        first = len(self.begins)
        self.begins.extend(starts)
        self.ends.extend([*starts[1:], end])
        return np.arange(first, len(self.begins))

    def best(self, terms: np.ndarray, weights: np.ndarray, reach: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `top` documents with a score of `reach` or more, ties by id."""
        weight = np.zeros(self.most.shape[1], np.int64)
        weight[terms] = weights
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        stack = [(np.iinfo(np.int64).max, 0)]
        while stack:
            bound, at = stack.pop()
            if bound < reach:
                continue
            below = self.below[at]
            if below is not None:
                bounds = gain(self.most[below[:, None], terms].astype(np.int64), self.least[below, None], weights).sum(1)
                order = np.argsort(bounds)
                stack.extend(zip(bounds[order].tolist(), below[order].tolist()))
                continue
            begin, end = self.begins[at], self.ends[at]
            inside = slice(self.bounds[begin], self.bounds[end])
            each = weight[self.terms[inside]]
            hit = np.flatnonzero(each)
            owner = self.owner[inside][hit]
            gains = gain(self.counts[inside][hit].astype(np.int64), self.lengths[owner], each[hit])
            found = np.bincount(owner - begin, gains, end - begin).astype(np.int64)  # sums stay far below 2^53, so none is rounded
            good = np.flatnonzero(found >= reach)
            if len(good):
                ids, scores = np.append(ids, self.ids[begin + good]), np.append(scores, found[good])
                order = np.lexsort((ids, -scores))[:top]
                ids, scores = ids[order], scores[order]
                if len(ids) == top:
                    reach = max(reach, int(scores[-1]))
        return ids, scores


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Documents in parts of bounded size, but one batch at least."""
    group, terms = [], 0
    for batch in batches:
        group.append(batch)
        terms += len(batch.column("terms").flatten())
        if terms >= SHARD_TERMS or sum(map(len, group)) >= SHARD_DOCUMENTS:
            yield pa.Table.from_batches(group)
            group, terms = [], 0
    if group:
        yield pa.Table.from_batches(group)


def search_block(docs: DataFrame, block: pa.Table, top: int) -> DataFrame | None:
    """The best documents for the items of one block. Columns: item_id, rank, id, score."""
    words = WordCoder(folded_table())(block.column("text"))
    terms = np.unique(words.codes)
    if not len(terms):
        return None
    vectors = term_vectors(docs, terms).checkpoint()
    total, length = vectors.agg(F.count("*"), F.sum("n")).first()
    held = document_frequencies(vectors, len(terms))
    number = np.empty(len(terms), np.int32)  # of each term, from the commonest on
    number[np.argsort(-held, kind="stable")] = np.arange(len(terms), dtype=np.int32)
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) if n else 0 for n in held.tolist()], np.int64)
    items = []
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        places = np.searchsorted(terms, np.unique(words.codes[begin:end]))
        places = places[weight[places] > 0]
        items.append((number[places], weight[places]))
    item_ids = block.column("item_id").combine_chunks()
    kind = {pa.int64(): "long", pa.int32(): "int"}.get(item_ids.type, "string")
    if kind == "string":
        item_ids = item_ids.cast(pa.string())

    def ranked(some: DataFrame, reach: list[int]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _shards(batches):
                shard = shard.combine_chunks()
                n, lists = shard["n"].to_numpy(), shard["terms"].combine_chunks()
                trie = DocumentTrie(shard["id"].to_numpy(), 50 + 50 * n * total // length, np.diff(lists.offsets.to_numpy()),
                                    number[lists.flatten().to_numpy()], shard["counts"].combine_chunks().flatten().to_numpy(), len(terms))
                found = [trie.best(*item, least, top) for item, least in zip(items, reach)]
                which = np.repeat(np.arange(len(items)), [len(ids) for ids, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(which), item_ids.take(pa.array(which)), pa.array(np.concatenate([ids for ids, _ in found])), pa.array(np.concatenate([s for _, s in found]))],
                    ["item", "item_id", "id", "score"])

        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
        return some.mapInArrow(run, f"item long, item_id {kind}, id long, score long").withColumn("rank", rank).where(F.col("rank") <= top)

    reach = [1] * len(items)
    first = ranked(vectors.where(F.pmod(F.xxhash64("id", "n"), F.lit(FIRST_SHARE)) == 0), reach)
    for item, score in first.where(F.col("rank") == top).select("item", "score").collect():
        reach[item] = score
    return ranked(vectors, reach).select("item_id", "rank", "id", "score")


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """The `top` documents with the highest scores above 0 for each item.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case. Returns item_id, rank (from
    1), the document's id and its score; documents with equal scores are ranked by id, a null id first.

    Null and empty texts have no terms, and items without a match no rows. Repeated documents are ranked one by one. An
    item that is repeated with the same id and text counts once; two texts under one id are two items. Other
    columns are ignored. Items are handled in blocks of 256 kB of text, each in a pass over all documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    base = keyed(docs, doc_id, text)
    found = [part for block in item_blocks(items, item_id, item_text) if (part := search_block(base, block, top)) is not None]
    kind = items.schema[item_id].dataType.simpleString()
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, `{doc_id}` long, score long")
    out = found[0]
    for part in found[1:]:
        out = out.unionAll(part)
    return out.select(F.col("item_id").cast(kind).alias("item_id"), "rank", restored("id").alias(doc_id), "score")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
