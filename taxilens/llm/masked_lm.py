"""Pseudo-likelihood scores from a masked language model trained on the corpus itself.

A small network looks at the words on both sides of a masked one and predicts it;
the log-probabilities of all of a document's words, each predicted from its
neighbours, add up to the document's score. Junk is unlikely in its own context.

1. All words are counted, in hash buckets whose number grows with the corpus. The most
   frequent words have an output of their own, and rarer ones share one with words of
   similar frequency; there, a word's part is its share of their occurrences.
2. The network is trained on every text once, in ``ROUNDS`` parts. In each round, every
   task goes on from the same parameters over its own texts, and Spark averages what the
   tasks have learnt. An output is found in two steps, first its group and then its place
   in the group, so probabilities add up to one at a small part of the cost.
3. Every text is scored by the final parameters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import Words, slices, summed

#: Buckets per square root of the corpus's bytes, as vocabularies grow: 80 million at 100 TB.
BUCKETS_PER_ROOT, LEAST_BUCKETS = 8, 1 << 16
#: Outputs are ``GROUP`` groups of ``GROUP`` places. Output 0 is the edge of a text.
GROUP = 64
OUTPUTS = GROUP * GROUP
OWN_OUTPUTS = OUTPUTS * 3 // 4
#: Words seen on each side, numbers that describe each of them, and hidden units.
REACH, WIDTH, HIDDEN = 2, 16, 24
ROUNDS, BATCH_WORDS, RATE = 4, 8192, 0.05

Parameters = dict[str, np.ndarray]


def _buckets(words: Words, n: int) -> np.ndarray:
    return ((words.hashes(lower=True) >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def word_outputs(counts: np.ndarray) -> np.ndarray:
    """The output of each bucket: one each for the frequent ones, the rare ones many together."""
    order = np.argsort(-counts, kind="stable")
    mass = np.cumsum(np.sqrt(counts[order[OWN_OUTPUTS:]] + 1e-9))
    shared = 1 + OWN_OUTPUTS + ((OUTPUTS - 1 - OWN_OUTPUTS) * mass / mass[-1]).astype(np.int64)
    out = np.empty(len(counts), dtype=np.uint16)
    out[order[:OWN_OUTPUTS]] = 1 + np.arange(OWN_OUTPUTS)
    out[order[OWN_OUTPUTS:]] = np.minimum(shared, OUTPUTS - 1)
    return out


def first_parameters(seen: np.ndarray) -> Parameters:
    """A network that predicts each output as often as it was seen, whatever stands beside it."""
    rng = np.random.Generator(np.random.PCG64(3))
    seen = (seen + 0.1).reshape(GROUP, GROUP) / (seen.sum() + 1)
    start = {
        "word": rng.normal(0, 0.3, (OUTPUTS, WIDTH)),
        "hidden": rng.normal(0, 0.2, (2 * REACH * WIDTH, HIDDEN)),
        "group": np.zeros((HIDDEN, GROUP)),
        "group_bias": np.log(seen.sum(axis=1)),
        "place": np.zeros((GROUP, HIDDEN, GROUP)),
        "place_bias": np.log(seen),
    }
    return {name: x.astype(np.float32) for name, x in start.items()}


def _softmax(logits: np.ndarray, at: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The log-probabilities of the entries ``at``, and exponentials with their sums.

    Hidden units lie between -1 and 1, so the exponentials can't overflow.
    """
    powers = np.exp(logits)
    total = powers @ np.ones(powers.shape[1], dtype=np.float32)
    return logits[at] - np.log(total), powers, total


def _error(powers: np.ndarray, total: np.ndarray, at: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """The gradient of the mean loss of ``n`` words by the logits."""
    powers *= (1 / (total * n))[:, None]
    powers[at] -= 1 / n
    return powers


def predict(p: Parameters, around: np.ndarray, own: np.ndarray, slopes: Parameters | None = None) -> np.ndarray:
    """The log-probability of each output in ``own`` between those in the rows of ``around``.

    ``slopes``, if given, takes the gradient of their mean loss by each parameter.
    """
    n = len(own)
    beside = p["word"].take(around.ravel(), axis=0).reshape(n, -1)
    hidden = np.tanh(beside @ p["hidden"])
    group, place = own // GROUP, own % GROUP
    at = np.arange(n), group
    result, powers, total = _softmax(hidden @ p["group"] + p["group_bias"], at)
    if slopes is not None:
        slopes.update({name: np.zeros_like(p[name]) for name in ("place", "place_bias")})
        error = _error(powers, total, at, n)
        slopes["group"], slopes["group_bias"] = hidden.T @ error, error.sum(axis=0)
        back = error @ p["group"].T
    order = np.argsort(group.astype(np.uint8), kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=GROUP))
    for g in np.flatnonzero(np.diff(ends, prepend=0)):
        rows = order[ends[g - 1] if g else 0 : ends[g]]
        inside, at = hidden[rows], (np.arange(len(rows)), place[rows])
        logs, powers, total = _softmax(inside @ p["place"][g] + p["place_bias"][g], at)
        result[rows] += logs
        if slopes is not None:
            error = _error(powers, total, at, n)
            slopes["place"][g], slopes["place_bias"][g] = inside.T @ error, error.sum(axis=0)
            back[rows] += error @ p["place"][g].T
    if slopes is not None:
        back *= 1 - hidden**2
        slopes["hidden"] = beside.T @ back
        # Summed over equal words, which are brought together first: much faster than adding them one by one.
        order = np.argsort(around.ravel().astype(np.uint16), kind="stable")
        words = around.ravel()[order]
        firsts = np.flatnonzero(np.diff(words, prepend=-1))
        to_words = (back @ p["hidden"].T).reshape(-1, WIDTH).take(order, axis=0)
        slopes["word"] = np.zeros_like(p["word"])
        slopes["word"][words[firsts]] = np.add.reduceat(to_words, firsts, axis=0)
    return result


def _masked(words: Words, own: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Batches of ``size`` words: which ones, the outputs around each and its own; beyond a text stand edges."""
    own = own.astype(np.int64)
    at = np.arange(len(own)) + REACH * (words.texts + 1)
    padded = np.zeros(len(own) + REACH * (len(words.counts) + 1), dtype=np.int64)
    padded[at] = own
    beside = np.array([k for k in range(-REACH, REACH + 1) if k])
    for first in range(0, len(own), size):
        batch = slice(first, first + size)
        yield batch, padded[at[batch, None] + beside], own[batch]


def _packed(p: Parameters) -> np.ndarray:
    return np.concatenate([x.ravel() for x in p.values()])


def _unpacked(flat: np.ndarray, like: Parameters) -> Parameters:
    ends = np.cumsum([x.size for x in like.values()])
    parts = np.split(flat.astype(np.float32), ends[:-1])
    return {name: part.reshape(like[name].shape) for name, part in zip(like, parts)}


def trained(texts: DataFrame, start: Parameters, output_of: np.ndarray) -> Parameters:
    """The parameters after a pass over all texts, averaged over the tasks after each round."""
    size = sum(x.size for x in start.values())
    for part in range(ROUNDS):

        def learn(slices_of_task: Iterator[Words], start: Parameters = start) -> np.ndarray:
            """This task's change of the parameters times its words, and its number of words."""
            p = {name: x.copy() for name, x in start.items()}
            squares = {name: np.full_like(x, 1e-8) for name, x in start.items()}
            n = 0
            for words in slices_of_task:
                for _, around, own in _masked(words, output_of[_buckets(words, len(output_of))], BATCH_WORDS):
                    slopes: Parameters = {}
                    predict(p, around, own, slopes)
                    for name, slope in slopes.items():
                        squares[name] += slope * slope
                        p[name] -= RATE * slope / np.sqrt(squares[name])
                    n += len(own)
            return np.append((_packed(p) - _packed(start)).astype(np.float64) * n, n)

        own_part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part)
        change = summed(own_part, size + 1, learn)
        start = _unpacked(_packed(start) + change[:-1] / max(change[-1], 1), start)
    return start


def pseudo_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` (a word) of each row of ``docs``.

    Null and wordless texts have a likelihood of 0 and no mean; texts of any length are
    read whole. Repeated rows count as often as they occur and score alike; null ids are
    scored like others. Other columns are not read and may have any name.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, int(BUCKETS_PER_ROOT * size**0.5))

    def count(slices_of_task: Iterator[Words]) -> np.ndarray:
        total = np.zeros(buckets)
        for words in slices_of_task:
            total += np.bincount(_buckets(words, buckets), minlength=buckets)
        return total

    counts = summed(texts, buckets, count)
    output_of = word_outputs(counts)
    p = trained(texts, first_parameters(np.bincount(output_of, counts, OUTPUTS)), output_of)
    smooth = counts + 0.5
    share = np.log(smooth / np.bincount(output_of, smooth, OUTPUTS)[output_of]).astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches):
            bucket = _buckets(words, buckets)
            each = share[bucket].astype(np.float64)
            for own_words, around, own in _masked(words, output_of[bucket], BATCH_WORDS):
                each[own_words] += predict(p, around, own)
            total = np.bincount(words.texts, each, batch.num_rows)
            n = words.counts
            mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(n, pa.int64()), pa.array(total), mean],
                ["doc", "n_words", "log_likelihood", "mean_log_likelihood"],
            )

    columns = f"doc {kind}, n_words long, log_likelihood double, mean_log_likelihood double"
    return texts.mapInArrow(score, columns).withColumnRenamed("doc", id_col)
