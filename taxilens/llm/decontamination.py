"""Documents that contain benchmark items, by latent semantic retrieval.

1. Benchmark items are cut into passages, weighted by TF-IDF with document
   frequencies from the whole corpus, and a randomised singular value decomposition
   gives the latent space that they span.
2. Every passage of every document is folded into that space; those close to a
   benchmark passage by cosine are candidates. Words outside the benchmark don't
   count there, so a short item stands out in a longer passage. Passages with fewer of
   an item's words than the last step asks for are left out, which loses none.
3. A candidate is aligned with its item. The longest common subsequence of their
   words decides, and for looser paraphrases also whether the item's last sentence,
   where its answer stands, is there.

The benchmark is a stated query set. It is taken in blocks of ``BLOCK_ITEMS``, so
what tasks hold of it is bounded, and every block meets all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import Words, scan, slices, summed, text_bytes

BLOCK_ITEMS = 20_000
#: A passage is two neighbouring half passages, and each half belongs to two passages.
HALF_PASSAGE_WORDS = 16
RANK, EXTRA, POWER_STEPS = 128, 16, 2
MIN_COSINE = 0.5
#: Cosines that are held at once, and pairs of passage and item whose words are compared at once.
BLOCK_COSINES, BLOCK_PAIRS = 1 << 19, 1 << 12
#: Shares of an item's words that a document has to hold in order: enough alone, and
#: enough if as large a share of the last sentence is there as ``ANSWER_SHARE``.
SHARE, SHARE_WITH_ANSWER, ANSWER_SHARE = 0.75, 0.55, 0.8


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for x in b:
        match = row & places.get(x, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


@dataclass
class Item:
    """A benchmark item's word hashes; the answer starts at word ``answer``."""

    key: object
    words: np.ndarray
    answer: int

    @cached_property
    def by_value(self) -> tuple[np.ndarray, np.ndarray]:
        """The item's words in ascending order, and where each stands."""
        order = np.argsort(self.words, kind="stable")
        return self.words[order], order

    @property
    def slack(self) -> int:
        """Words by which the item may be longer in a document at either end."""
        return len(self.words) // 5 + 2

    @property
    def least_shared(self) -> int:
        """The item's words that one passage holds at least, of any document that ``in_text`` accepts.

        Where the item stands, the document has so many half passages; every other
        passage covers them all, so one of these has its part of the shared words.
        """
        halves = -(-(len(self.words) + 2 * self.slack - 1) // HALF_PASSAGE_WORDS) + 1
        return math.ceil(SHARE_WITH_ANSWER * len(self.words) / -(-halves // 2))

    def in_text(self, text: np.ndarray, near: int) -> bool:
        """Whether the document's words hold the item around position ``near``."""
        n, (sorted_words, order) = len(self.words), self.by_value
        around = text[max(0, near - n) : near + 2 * HALF_PASSAGE_WORDS + n]
        at = np.minimum(np.searchsorted(sorted_words, around), n - 1)
        hit = np.flatnonzero(sorted_words[at] == around)
        if len(hit) < SHARE_WITH_ANSWER * n:
            return False
        # Words in both places vote for where the item would start.
        shift = hit - order[at[hit]] + n
        votes = np.convolve(np.bincount(shift, minlength=2 * n + 1), np.ones(max(1, n // 8)), "same")
        start = int(votes.argmax()) - n
        low, high = max(0, start - self.slack), max(0, start + n + self.slack)
        # No more words than both have, however often each occurs, can be in the same order.
        inside = np.bincount(at[hit[(hit >= low) & (hit < high)]], minlength=n)
        if np.minimum(inside, np.bincount(np.searchsorted(sorted_words, sorted_words), minlength=n)).sum() < SHARE_WITH_ANSWER * n:
            return False
        found = around[low:high].tolist()
        own = self.words.tolist()
        share = common_subsequence(own, found) / n
        if share >= SHARE or share < SHARE_WITH_ANSWER:
            return share >= SHARE
        answer = own[self.answer :]
        return common_subsequence(answer, found) >= ANSWER_SHARE * len(answer)


def benchmark_items(frame: pd.DataFrame) -> list[Item]:
    """The items with words; the last sentence of each is taken for its answer."""
    items = []
    data, bounds = text_bytes(pa.array(frame["text"], pa.string()))
    words = scan(data, bounds)
    hashes = words.hashes(lower=True)
    for i, (key, text) in enumerate(zip(frame["item"], frame["text"])):
        own = hashes[words.firsts[i] : words.firsts[i + 1]]
        if len(own):
            before = re.match(r"(?s)(.*[.!?\n]\s+)?", text)[0]
            items.append(Item(key, own, min(len(re.findall(r"[^\x20\x09-\x0D]+", before)), len(own) - 1)))
    return items


@dataclass
class LatentSpace:
    """Benchmark vocabulary and its projection; the benchmark passages' directions and items.

    ``item_terms`` has the ``item_keys`` of each item's words, ascending.
    """

    terms: np.ndarray
    projection: np.ndarray
    passages: np.ndarray
    owners: np.ndarray
    item_terms: np.ndarray

    def item_keys(self, item: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """A number for each item, term and how often the term came before, from ascending ``terms`` in rows."""
        place = np.broadcast_to(np.arange(terms.shape[1]), terms.shape)
        new = np.diff(terms, axis=1, prepend=-1) != 0
        # No passage has more equal words than it has words.
        before = np.minimum(place - np.maximum.accumulate(np.where(new, place, 0), axis=1), 2 * HALF_PASSAGE_WORDS - 1)
        return (item[:, None] * (len(self.terms) + 1) + terms) * 2 * HALF_PASSAGE_WORDS + before

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word among the terms, the last number being for all other words."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, len(self.terms))


def _passages(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages of texts whose words begin at ``firsts``: each one's text, and for all
    words in them the number of their passage and their place."""
    counts = np.diff(firsts)
    each = np.where(counts > 0, np.maximum(1, -(-counts // HALF_PASSAGE_WORDS) - 1), 0)
    owner = np.repeat(np.arange(len(counts)), each)
    start = firsts[owner] + (np.arange(len(owner)) - (np.cumsum(each) - each)[owner]) * HALF_PASSAGE_WORDS
    at = start[:, None] + np.arange(2 * HALF_PASSAGE_WORDS)
    passage, column = np.nonzero(at < firsts[owner + 1, None])
    return owner, passage, at[passage, column]


def _times(value: np.ndarray, x: np.ndarray, to: np.ndarray, source: np.ndarray, size: int) -> np.ndarray:
    """A sparse matrix with ``value`` in the cells (``to``, ``source``) times ``x``."""
    out = np.zeros((size, x.shape[1]))
    np.add.at(out, to, value[:, None] * x[source])
    return out


def term_directions(texts: DataFrame, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF matrix of the passages of ``texts``, one column each.

    The randomised decomposition multiplies a few columns by the matrix and back. Spark
    tasks do so with their own passages and Spark adds up the results for each term; only
    the columns are made orthogonal on the driver.
    """

    def there_and_back(x: np.ndarray) -> np.ndarray:
        def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(x)
            for _, words in slices(batches):
                owner, passage, at = _passages(words.firsts)
                term = np.searchsorted(terms, words.hashes(lower=True))[at]
                folded = _times(weights[term], x, passage, term, len(owner))
                total += _times(weights[term], folded, term, passage, len(terms))
            found = np.flatnonzero(total.any(axis=1))
            ends = np.arange(len(found) + 1, dtype=np.int32) * x.shape[1]
            rows = pa.ListArray.from_arrays(ends, total[found].ravel())
            yield pa.RecordBatch.from_arrays([pa.array(found), rows], ["term", "x"])

        # A term has one row for each task that reads the benchmark.
        added = F.aggregate(
            F.collect_list("x"),
            F.array_repeat(F.lit(0.0), x.shape[1]),
            lambda total, row: F.zip_with(total, row, lambda a, b: a + b),
        )
        rows = texts.mapInArrow(product, "term long, x array<double>").groupBy("term").agg(added.alias("x")).toPandas()
        out = np.zeros_like(x)
        out[rows["term"].to_numpy(dtype=np.int64)] = np.stack(rows["x"])
        return out

    basis = np.random.Generator(np.random.PCG64(11)).normal(size=(len(terms), min(RANK + EXTRA, len(terms))))
    for _ in range(POWER_STEPS + 1):
        basis = np.linalg.qr(there_and_back(basis))[0]
    inner = basis.T @ there_and_back(basis)
    _, turn = np.linalg.eigh((inner + inner.T) / 2)
    return basis @ turn[:, ::-1][:, :RANK]


def latent_space(items: list[Item], terms: np.ndarray, weights: np.ndarray, directions: np.ndarray) -> LatentSpace:
    """The items' passages in the space that ``directions`` of the terms span."""
    owners, passage, at = _passages(np.cumsum([0, *(len(i.words) for i in items)]))
    term = np.searchsorted(terms, np.concatenate([i.words for i in items]))[at]
    folded = _times(weights[term], directions, passage, term, len(owners))
    folded /= np.maximum(np.linalg.norm(folded, axis=1, keepdims=True), 1e-12)
    projection = np.vstack([directions * weights[:, None], np.zeros((1, directions.shape[1]))])
    space = LatentSpace(terms, projection.astype(np.float32), folded.astype(np.float32), owners, np.zeros(0))
    keys = (space.item_keys(np.array([k]), np.sort(space.term_numbers(i.words))[None]) for k, i in enumerate(items))
    space.item_terms = np.unique(np.concatenate([k[0] for k in keys]))
    return space


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each term stands, and the number of documents."""

    def count(slices_of_task: Iterator[Words]) -> np.ndarray:
        total = np.zeros(len(terms) + 1)
        for words in slices_of_task:
            hashes = words.hashes(lower=True)
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[at] == hashes
            cells = np.unique(words.texts[known] * len(terms) + at[known]) % len(terms)
            total[:-1] += np.bincount(cells, minlength=len(terms))
            total[-1] += len(words.counts)
        return total

    out = summed(docs, len(terms) + 1, count)
    return out[:-1], int(out[-1])


def _found(words: Words, space: LatentSpace, items: list[Item]) -> set[tuple[int, int]]:
    """(text, item) numbers of the items that the scanned texts contain."""
    halves = -(-words.counts // HALF_PASSAGE_WORDS)
    text = np.repeat(np.arange(len(halves)), halves)
    if not len(text):
        return set()
    hashes = words.hashes(lower=True)
    place = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves)
    start = words.firsts[text] + place * HALF_PASSAGE_WORDS
    end = np.minimum(start + 2 * HALF_PASSAGE_WORDS, words.firsts[text + 1])
    alone = end - start <= HALF_PASSAGE_WORDS
    term = space.term_numbers(hashes)
    known = np.concatenate([[0], np.cumsum(term < len(space.terms))])
    least = np.array([item.least_shared for item in items])
    enough = known[end] - known[start] >= least.min()
    found: set[tuple[int, int]] = set()

    def terms_from(first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
        """A row of terms for each span, filled up with the number for other words."""
        at = first[:, None] + np.arange(length)
        return np.where(at < last[:, None], term[np.minimum(at, len(term) - 1)], len(space.terms))

    size = max(1, BLOCK_COSINES // max(512, len(space.passages)))
    for first in range(0, len(text), size):
        # Each half is folded once, and once more where the next block begins.
        own = np.arange(first, min(first + size + 1, len(text)))
        halved = terms_from(start[own], np.minimum(end[own], start[own] + HALF_PASSAGE_WORDS), HALF_PASSAGE_WORDS)
        folded = space.projection.take(halved, axis=0).sum(axis=1)
        folded[:-1] += np.where(alone[own[:-1], None], 0, folded[1:])
        rows = np.flatnonzero(enough[first : first + size])
        folded = folded[rows]
        folded /= np.maximum(np.linalg.norm(folded, axis=1, keepdims=True), 1e-12)
        row, passage = np.nonzero(folded @ space.passages.T >= MIN_COSINE)
        pairs = np.unique((first + rows[row]) * len(items) + space.owners[passage])
        for block in range(0, len(pairs), BLOCK_PAIRS):
            row, item = np.divmod(pairs[block : block + BLOCK_PAIRS], len(items))
            keys = space.item_keys(item, np.sort(terms_from(start[row], end[row], 2 * HALF_PASSAGE_WORDS), axis=1))
            near = np.minimum(np.searchsorted(space.item_terms, keys), len(space.item_terms) - 1)
            shared = (space.item_terms[near] == keys).sum(axis=1) >= least[item]
            for r, i in zip(row[shared].tolist(), item[shared].tolist()):
                t = int(text[r])
                if (t, i) not in found:
                    own_words = hashes[words.firsts[t] : words.firsts[t + 1]]
                    if items[i].in_text(own_words, int(start[r] - words.firsts[t])):
                        found.add((t, i))
    return found


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The id of each row of ``docs`` that contains benchmark items, with their ids in ``items``.

    Null and empty texts contain nothing, texts of any length are read whole, and null and empty items are contained
    nowhere. Repeated rows are reported as often as they occur; a null id is
    reported like others. An empty benchmark gives no rows. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    asked = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    kinds = [texts.schema["doc"].dataType.simpleString(), asked.schema["item"].dataType.simpleString()]
    columns = f"doc {kinds[0]}, items array<{kinds[1]}>"
    blocks = -(-asked.count() // BLOCK_ITEMS)
    out = docs.sparkSession.createDataFrame([], columns)
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        items = benchmark_items(own.toPandas())
        if items:
            out = out.union(texts.mapInArrow(_search(texts, own, items), columns))
    return out.withColumnRenamed("doc", id_col)


def _search(texts: DataFrame, benchmark: DataFrame, items: list[Item]):
    terms = np.unique(np.concatenate([i.words for i in items]))
    frequency, total = document_frequencies(texts, terms)
    weights = np.log((total + 1) / (frequency + 1)) + 0.01
    space = latent_space(items, terms, weights, term_directions(benchmark, terms, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches):
            hits: dict[int, list] = {}
            for text, item in sorted(_found(words, space, items)):
                hits.setdefault(text, []).append(items[item].key)
            if hits:
                kind = pa.infer_type([k for keys in hits.values() for k in keys])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(list(hits))), pa.array(list(hits.values()), pa.list_(kind))],
                    ["doc", "items"],
                )

    return run
