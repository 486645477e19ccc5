"""Vectorised word scanning of Arrow text columns.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
Whole columns are scanned with numpy instead of splitting strings in Python:
word boundaries come from a byte table and word hashes from one running sum, so
the cost is a few nanoseconds a byte and the memory a few times the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that are scanned at once; a longer text is scanned on its own.
SLICE_BYTES = 512 << 10

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The different values of two ascending arrays, ascending."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.full(n, _BASE, dtype=np.uint64), np.full(n, _INVERSE, dtype=np.uint64)
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.multiply.accumulate(s) for s in steps)
        return cls.up, cls.down


@dataclass
class Words:
    """The words of some texts, in order.

    ``data`` holds the texts' bytes end to end, text i being
    ``data[bounds[i]:bounds[i + 1]]``; word j is ``data[starts[j]:ends[j]]`` and
    text i has the words ``firsts[i]`` to ``firsts[i + 1] - 1``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    _sums: dict[bool, np.ndarray] = field(default_factory=dict, repr=False)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def texts(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; with ``lower``, A-Z count as a-z."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        up, down = _Powers.get(len(self.data) + 1)
        if lower not in self._sums:
            sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[self.data] * up[: len(self.data)], out=sums[1:])
            self._sums[lower] = sums
        sums = self._sums[lower]
        return mix((sums[ends] - sums[starts]) * down[starts])

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.span_hashes(self.starts, self.ends, lower)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words within a text, and the first word of each."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        joined = hashes[:n].copy()
        for k in range(1, size):
            joined = mix(joined) + hashes[k : k + n]
        left = np.repeat(self.firsts[1:], self.counts)[:n] - np.arange(n)
        first = np.flatnonzero(left >= size)
        return mix(joined[first]), first


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``size``-word shingles, lower-cased, as (hashes, sizes).

    The hashes come text by text in ascending order. A text with fewer words
    has one shingle, all of its words; a text without words has none.
    """
    hashes, counts, texts = words.hashes(lower=True), words.counts, words.texts
    found, first = words.windows(hashes, size)
    parts, owners = [found], [texts[first]]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        if len(short):
            found, first = words.windows(hashes, few)
            whole = counts[texts[first]] == few
            parts.append(found[whole])
            owners.append(texts[first[whole]])
    joined, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((joined, owner))
    joined, owner = joined[order], owner[order]
    new = np.ones(len(joined), dtype=bool)
    new[1:] = (joined[1:] != joined[:-1]) | (owner[1:] != owner[:-1])
    return joined[new], np.bincount(owner[new], minlength=len(counts))


def scan(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find the words of the texts that ``bounds`` marks in ``data``."""
    word = ~_SPACE[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    np.not_equal(word[1:], word[:-1], out=edge[1:-1])
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    inside = word[edges[:-1]] if len(data) else np.zeros(0, dtype=bool)
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and each text's bounds; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Cut Arrow batches into runs of rows of about ``SLICE_BYTES`` of text, with their words."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
            own = bounds[first : last + 1]
            yield batch.slice(first, last - first), scan(data[own[0] : own[-1]], own - own[0])
            first = last


def summed(docs: DataFrame, size: int, cells: Callable[[Iterator[Words]], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of the ``size`` numbers that ``cells`` makes of each task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = cells(words for _, words in slices(batches))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["cell", "x"])

    rows = docs.mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros(size)
    out[rows["cell"].to_numpy(dtype=np.int64)] = rows["x"].to_numpy(dtype=np.float64)
    return out
