"""Packing tokenised documents into training sequences by minimum bin slack.

Documents are cut into full sequences and a remainder. The remainders are packed
one sequence at a time: a subset-sum table over the remaining lengths, kept as
bits of one integer per length, shows the fullest load that any choice of pieces
reaches, and walking back through the table gives the choice. The same choice is
repeated while its pieces last, so the work follows the number of different
lengths, not of documents.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxilens.llm.words import Words, merged, slices
from taxilens.storage import StepTables

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Remainders that one task packs together. More of them leave less padding: a
#: group ends with one sequence that may be partly empty.
GROUP_PIECES = 50_000
#: Different words whose tokens a worker remembers; beyond that it starts afresh.
CACHED_WORDS = 1_500_000


_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b"!#$%&*,.:;?|")] = True


def _room(x: np.ndarray, size: int) -> np.ndarray:
    """``x``, or a copy twice as long as needed where it is shorter than ``size``."""
    return x if len(x) >= size else np.concatenate([x, np.zeros(2 * size - len(x), dtype=x.dtype)])


def _units(words: Words) -> Words:
    """The words, cut before a punctuation mark that follows a letter, so that "word," is "word" and ","."""
    data = words.data
    cuts = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
    starts, ends = merged(words.starts, cuts), merged(words.ends, cuts)
    return Words(data, words.bounds, starts, ends, np.searchsorted(starts, words.bounds))


class WordTokens:
    """Token ids of words, each different word being tokenised once.

    Right for lower-casing tokenizers that drop white space and never join characters
    across it, nor letters with the punctuation marks after them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = (re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.added = re.compile(b"|".join(added) or b"(?!)", re.IGNORECASE)
        self.known: dict[int, int] = {}
        self.clear()

    def clear(self) -> None:
        self.known.clear()
        self.ids = np.zeros(0, dtype="<u4")
        self.bounds = np.zeros(1, dtype=np.int64)

    def lookup(self, hashes: np.ndarray, first: np.ndarray, words: Words) -> np.ndarray:
        """The numbers of some different words, which are learnt where they are new."""
        if len(self.known) > CACHED_WORDS:
            self.clear()
        keys = hashes.tolist()
        numbers = np.fromiter((self.known.get(k, -1) for k in keys), dtype=np.int64, count=len(keys))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            data = words.data.tobytes()
            texts = [data[a:b].decode() for a, b in zip(words.starts[first[new]], words.ends[first[new]])]
            # As one text, whose tokens' places tell the words apart: a call for each word costs more.
            all_found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            ids = np.array(all_found.ids, dtype="<u4")
            places = np.fromiter((a for a, _ in all_found.offsets), dtype=np.int64, count=len(ids))
            ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1)
            sizes = np.bincount(np.searchsorted(ends, places, "right"), minlength=len(texts))
            numbers[new] = np.arange(len(new)) + len(self.known)
            self.known.update(zip((keys[i] for i in new), numbers[new].tolist()))
            first, used = len(self.known) - len(new), self.bounds[len(self.known) - len(new)]
            self.bounds = _room(self.bounds, first + len(new) + 1)
            self.ids = _room(self.ids, used + len(ids))
            self.bounds[first + 1 : first + len(new) + 1] = used + np.cumsum(sizes)
            self.ids[used : used + len(ids)] = ids
        return numbers

    def documents(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text closed by ``END_TOKEN``, and the texts' bounds.

        A text that spells out one of the tokenizer's added tokens is encoded as a whole, as
        these may stand anywhere in a word.
        """
        ids, bounds = self._by_words(_units(words))
        data = words.data.tobytes()
        found = {int(np.searchsorted(words.bounds, m.start(), "right")) - 1 for m in self.added.finditer(data)}
        if not found:
            return ids, bounds
        parts = [ids[a:b] for a, b in pairwise(bounds)]
        for i in found:
            text = data[words.bounds[i] : words.bounds[i + 1]].decode()
            parts[i] = np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, END_TOKEN], dtype="<u4")
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def _by_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        different, first, back = np.unique(words.hashes(lower=True), return_index=True, return_inverse=True)
        number = self.lookup(different, first, words)[back]
        length = self.bounds[number + 1] - self.bounds[number]
        before = np.concatenate([[0], np.cumsum(length)])
        start = before[words.firsts] + np.arange(len(words.firsts))
        ids = np.full(start[-1], END_TOKEN, dtype="<u4")
        at = np.arange(before[-1])
        source = np.repeat(self.bounds[number] - before[:-1], length) + at
        ids[at + np.repeat(words.texts, length)] = self.ids[source]
        return ids, start


_tokens: dict[str, WordTokens] = {}


def _cut(path: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokens:
            _tokens[path] = WordTokens(path)
        for batch, words in slices(batches):
            ids, bounds = _tokens[path].documents(words)
            total = np.diff(bounds)
            pieces = -(-total // size)
            row = np.repeat(np.arange(len(total)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(total[row] - start, size)
            begin = bounds[row] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(row)),
                    *(pa.array(c, pa.int64()) for c in (start, length, sums, total[row])),
                ],
                ["doc", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return run


def fullest_choice(stock: dict[int, int], room: int) -> Counter:
    """The multiset of lengths, out of ``stock`` (length: count), whose sum comes closest to ``room`` from below."""
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted(stock, reverse=True):
        left, some = min(stock[length], room // length), 1
        while left and not reach >> room & 1:  # powers of two of the count reach every smaller count
            take = min(some, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & within
            left, some = left - take, some * 2
        if reach >> room & 1:
            break
    load, chosen = reach.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> load & 1:
            chosen[length] += take
            load -= length * take
    return chosen


def pack(lengths: np.ndarray, room: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length (1 to ``room``), in as full sequences as can be."""
    order = np.argsort(lengths, kind="stable")
    values, first, count = np.unique(lengths[order], return_index=True, return_counts=True)
    stock, following = dict(zip(values.tolist(), count.tolist())), dict(zip(values.tolist(), first.tolist()))
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    used = 0
    while stock:
        longest = max(stock)
        stock[longest] -= 1  # every sequence starts with the longest piece, the hardest to place
        choice = fullest_choice({k: n for k, n in stock.items() if n and k <= room - longest}, room - longest)
        stock[longest] += 1
        choice[longest] += 1
        times = min(stock[k] // n for k, n in choice.items())
        at = 0
        for length, n in choice.items():
            rows = order[following[length] : following[length] + n * times].reshape(times, n)
            sequence[rows] = used + np.arange(times)[:, None]
            offset[rows] = at + length * np.arange(n)[None, :]
            at += length * n
            following[length] += n * times
            stock[length] -= n * times
            if not stock[length]:
                del stock[length]
        used += times
    return sequence, offset


def _pack_group(size: int):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc", "start", "ids_crc32"], kind="stable")
        sequence, offset = pack(pieces["length"].to_numpy(), size)
        return pieces.assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset).drop(columns="part")

    return run


def packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece of a document: where it starts in it and where it lies in which sequence.

    Columns: the id, ``start``, ``length``, ``ids_crc32`` (of the piece's ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``.
    Null and empty texts consist of the end token. Repeated rows and null ids are
    packed like others; other columns are ignored.
    """
    steps = StepTables(docs.sparkSession, "packing")
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"doc {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = steps.put(
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
            _cut(tokenizer_path, sequence_tokens), columns
        )
    )
    rest = pieces.where(F.col("length") < sequence_tokens)
    parts = max(1, round(rest.count() / GROUP_PIECES))
    spread = F.pmod(F.xxhash64("doc", "start", "ids_crc32"), F.lit(parts))
    packed = (
        rest.withColumn("part", spread)
        .groupBy("part")
        .applyInPandas(_pack_group(sequence_tokens), columns + ", sequence_id long, offset long")
    )
    full = pieces.where(F.col("length") == sequence_tokens).select(
        "*", (F.lit(1 << 62) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return full.unionByName(packed).withColumnRenamed("doc", id_col)
