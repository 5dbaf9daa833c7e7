"""Byte-level BPE as a streaming transducer.

A merge can only be influenced by a bounded stretch of text to its right. That bound, the
sufficient lookahead, follows from the merge list alone. The encoder therefore reads a text
in blocks, emits every token that lies further from the end of what it has read than the
lookahead, and keeps only the rest; its memory does not grow with the text. Decoding feeds
token bytes through an incremental UTF-8 decoder in the same way.

Null texts encode like empty ones: no tokens, and an empty decoded text.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
import sys
from array import array
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.sources.tables import read_table

# How byte-level BPE files cut text before merging (the pattern published with GPT-2).
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1 << 16
LONG_PIECE = 256
SHORT_PIECE = 64
REMEMBERED = 200_000
SLICE = 256


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def lookahead(merges: list[tuple[int, int]], made: list[int], width: dict[int, int]) -> int:
    """Bytes right of a token boundary that can decide whether a merge crosses it.

    Merge (x, y) fails if an earlier merge takes the right end of y first. The tokens that can
    stand at that end are y, its right part, the right part of that, and so on; `reach` holds
    how far the earlier merges that begin with each token depend on text to their right.
    """
    right_part: dict[int, int] = {}
    reach: dict[int, int] = {}
    longest = 0
    for (x, y), token in zip(merges, made):
        further, end = 0, y
        while end is not None:
            further = max(further, reach.get(end, 0))
            end = right_part.get(end)
        reach[x] = max(reach.get(x, 0), width[y] + further)
        right_part.setdefault(token, y)
        longest = max(longest, width[y] + further)
    return longest


class Bpe:
    """Encoder and decoder of one vocabulary file (the `tokenizers` JSON layout, byte-level BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self._load(json.load(f))

    def _load(self, spec: dict) -> None:
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        self.bytes_of = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()}
        self.byte_id = {b: vocab[c] for c, b in symbols.items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        merges, made = [(vocab[x], vocab[y]) for x, y in pairs], [vocab[x + y] for x, y in pairs]
        self.rank, self.made = {m: r for r, m in enumerate(merges)}, made
        self.lookahead = lookahead(merges, made, {i: len(b) for i, b in self.bytes_of.items()})
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: content.encode() for content, i in self.added.items()}
        self.added_pattern = regex.compile("|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True))) if self.added else None
        self.pattern = regex.compile(PIECES)
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Apply the merge list to one stretch of bytes: lowest rank first, leftmost first."""
        ids = [self.byte_id[b] for b in data]
        return self.merge_long(ids) if len(ids) > SHORT_PIECE else self.merge_short(ids)

    def merge_short(self, ids: list[int]) -> list[int]:
        """The same for a word, by looking for the best pair among all that are left."""
        rank, none = self.rank.get, len(self.made)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i : i + 2] = [self.made[best]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, in time that hardly grows faster than the stretch."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.rank[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.rank]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] != pair[0] or j >= len(ids) or ids[j] != pair[1]:
                continue
            ids[i], ids[j], after[i] = self.made[rank], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (p := (ids[left], ids[right])) in self.rank:
                    heapq.heappush(heap, (self.rank[p], left, p))
        return [i for i in ids if i >= 0]

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of one long piece, each emitted once no later byte can change it."""
        start, end = 0, 0
        while end < len(data):
            end = min(len(data), max(end, start) + max(BLOCK // 16, 2 * self.lookahead))
            for token in self.merge(data[start:end]):
                size = len(self.bytes_of[token])
                if end < len(data) and start + size > end - self.lookahead:
                    break
                start += size
                yield token

    def piece(self, text: str) -> Iterable[int]:
        data = text.encode()
        if len(data) > LONG_PIECE:
            return self.stream(data)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        found = self.known[text] = tuple(self.merge(data))
        return found

    def blocks(self, text: str, start: int, end: int) -> Iterator[str]:
        """Cut before a space that follows a non-space, where every split begins a new piece."""
        while end - start > BLOCK:
            cut = start + BLOCK
            while cut < end and not (text[cut] == " " and not text[cut - 1].isspace()):
                cut += 1
            yield text[start:cut]
            start = cut
        yield text[start:end]

    def encode(self, text: str) -> Iterator[array]:
        """Token ids of the text, a block at a time; added tokens in the text keep their own id."""
        start = 0
        for special in self.added_pattern.finditer(text) if self.added_pattern else ():
            yield from self.encode_plain(text, start, special.start())
            yield array("I", [self.added[special[0]]])
            start = special.end()
        yield from self.encode_plain(text, start, len(text))

    def encode_plain(self, text: str, start: int, end: int) -> Iterator[array]:
        for block in self.blocks(text, start, end):
            ids = array("I")
            known = self.known
            for piece in self.pattern.findall(block):
                ids.extend(known.get(piece) or self.piece(piece))
            yield ids

    def decode(self, ids: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of blocks of token ids; characters split between tokens are completed across them."""
        state = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for block in ids:
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, block)))
        yield state.decode(b"", final=True)


def loaded(path: str) -> Bpe:
    """The encoder of a vocabulary file, one per process: later tasks find the words of earlier ones remembered.

    Functions reach the workers by value, so what tasks share stands outside this module.
    """
    shared = sys.modules.setdefault("eventide_vocabularies", ModuleType("eventide_vocabularies"))
    return vars(shared).get(path) or vars(shared).setdefault(path, Bpe(path))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, vocabulary: str, text: str = "text", to: str = "tokens") -> DataFrame:
    """Add the token ids of `text` as the array column `to`, and `lossless`: they decode to the same text.

    Columns of these names are replaced. `vocabulary` is a file that every executor can open under
    the same path.
    """

    def values(bpe: Bpe, value: str | None) -> tuple[np.ndarray, bool]:
        ids = array("I")
        for block in bpe.encode(value or ""):
            ids.extend(block)
        return np.frombuffer(ids, np.uint32).astype(np.int32), "".join(bpe.decode([ids])) == (value or "")

    return _mapped(docs, vocabulary, text, {to: (pa.list_(pa.int32()), T.ArrayType(T.IntegerType())), "lossless": (pa.bool_(), T.BooleanType())}, values)


def decode(docs: DataFrame, vocabulary: str, tokens: str = "tokens", to: str = "text") -> DataFrame:
    """Add the text of the id array `tokens` as column `to`; a null array gives an empty text."""
    return _mapped(docs, vocabulary, tokens, {to: (pa.string(), T.StringType())}, lambda bpe, value: ("".join(bpe.decode([value or []])),))


def _mapped(docs: DataFrame, vocabulary: str, source: str, made: dict[str, tuple[pa.DataType, T.DataType]], values) -> DataFrame:
    kept = [f for f in docs.schema.fields if f.name not in made]
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, (_, kind) in made.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        for whole in batches:
            for at in range(0, len(whole), SLICE):
                batch = whole.slice(at, SLICE)
                columns = zip(*(values(bpe, v.as_py()) for v in batch.column(source)))
                arrays = [pa.array(c, kind) for c, (kind, _) in zip(columns, made.values())]
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *arrays], schema.names)

    return docs.mapInArrow(run, schema)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every document and return digests of both results.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (the decoded text in UTF-8). Blocks of ids go straight into the decoder and
    the digests, so no text's ids are ever held whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                count, ids_digest, text_digest = 0, hashlib.sha256(), hashlib.sha256()

                def told() -> Iterator[array]:
                    nonlocal count
                    for ids in bpe.encode(text.as_py() or ""):
                        count += len(ids)
                        ids_digest.update(ids.tobytes())
                        yield ids

                for part in bpe.decode(told()):
                    text_digest.update(part.encode())
                rows.append((count, ids_digest.hexdigest(), text_digest.hexdigest()))
            counts, ids_sha, text_sha = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    return round_trip(read_table(spark, tables_dir, "documents"), vocabulary or default_vocabulary())
