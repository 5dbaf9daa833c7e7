"""Words of many texts at once, as 64-bit codes, and hashes of runs of words.

Texts are cut at ASCII separators and hashed with array operations, without a Python loop over
words. Equal words have equal codes in every process, so codes can be shuffled and joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
PIECE = 1 << 20


def plain_table() -> np.ndarray:
    """Per byte, what it counts as in a word; 0 separates. Words are runs without ASCII white space."""
    table = np.arange(256, dtype=np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 0
    table[0] = 0x20  # a NUL belongs to a word; the space is free to stand for it
    return table


def folded_table() -> np.ndarray:
    """The same for words of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    table = np.zeros(256, dtype=np.uint8)
    for low, high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = np.arange(low, high)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


@dataclass
class Words:
    """Codes of all words; text i holds words bounds[i]:bounds[i + 1]."""

    codes: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class WordCoder:
    """Cuts and hashes words under one byte table. A word's code sums a random number per byte and place."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.numbers = np.random.default_rng(20250201).integers(0, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, texts: pa.Array | pa.ChunkedArray) -> Words:
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        codes, starts, at = [], [], int(ends[0])
        while at < ends[-1]:
            end = self._cut(data, ends, min(at + PIECE, int(ends[-1])))
            found, first = self._piece(data[at:end], ends[np.searchsorted(ends, at) : np.searchsorted(ends, end)] - at)
            codes.append(found)
            starts.append(first + at)
            at = end
        starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        return Words(np.concatenate(codes) if codes else np.zeros(0, np.uint64), np.searchsorted(starts, ends))

    def _cut(self, data: np.ndarray, ends: np.ndarray, near: int) -> int:
        """The next place from `near` on where no word is cut: a separator or the end of a text."""
        limit = int(ends[np.searchsorted(ends, near)])
        while near < limit:
            gaps = np.flatnonzero(self.table[data[near : min(near + 4096, limit)]] == 0)
            if len(gaps):
                return near + int(gaps[0])
            near = min(near + 4096, limit)
        return limit

    def _piece(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = self.table[data]
        inside = data != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        text_starts = text_starts[text_starts < len(data)]
        begins[text_starts] = inside[text_starts]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.uint64), starts
        letters = data[inside]
        first = np.flatnonzero(begins[inside])
        place = np.arange(len(letters)) - np.repeat(first, np.diff(np.append(first, len(letters))))
        values = self.numbers[((place & 255) << 8) | letters]
        if place.max() > 255:
            values = values * (2 * (place >> 8) + 1).astype(np.uint64)
        return mix(np.add.reduceat(values, first)), starts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each position on; positions too near the end are left out.

    Runs that cross from one text into the next are the caller's to leave out.
    """
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    n = len(codes) - length + 1
    total, done, step, width, power = None, 0, codes, 1, BASE
    with np.errstate(over="ignore"):
        while done < length:
            if length & width:
                total = step[:n] if total is None else total * power + step[done : done + n]
                done += width
            step, power, width = step[:-width] * power + step[width:], power * power, 2 * width
    return mix(total)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values, in time that does not depend on the width."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, values.max(), values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])
