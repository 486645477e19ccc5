"""A quality classifier that stays readable: an additive model with pairwise interactions.

Boosting goes round the features in turn and fits a shallow tree on one feature
at a time, so the sum of a feature's trees is a lookup table over its bins. Pairs
of features with the most left to explain get tables of their own afterwards. A
score is the sum of table entries, one per feature and pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.text_stats import COUNTS, text_stats
from taxilens.storage import StepTables

#: Labelled rows that the model is fitted on at most, chosen by a hash of the id.
MAX_TRAINING_ROWS = 60_000
BINS, PAIR_BINS, PAIRS = 48, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, LEAVES = 150, 60, 0.15, 4


def features(stats: pd.DataFrame) -> np.ndarray:
    """Model inputs, mostly shares, from the counts of ``text_stats``."""
    c = {name: stats[name].to_numpy(dtype=float) for name in COUNTS}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    letters, lines = np.maximum(c["n_upper"] + c["n_lower"], 1), np.maximum(c["n_lines"], 1)
    return np.column_stack(
        [
            np.log1p(c["n_words"]),
            c["word_chars"] / words,
            c["n_symbols"] / words,
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words,
            np.log1p(words / lines),
            c["n_distinct_words"] / words,
            c["n_echo_words"] / words,
            c["n_upper"] / letters,
            c["n_digits"] / chars,
            c["n_marks"] / words,
            c["n_shouts"] / words,
            c["n_bars"] / words,
            c["n_enders"] / words,
            np.log1p(c["longest_word"]),
        ]
    )


def _step_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """A least-squares tree over ordered bins: each bin's Newton step, equal within a leaf."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    cuts = [0, len(gradient)]
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in zip(cuts[:-1], cuts[1:]):
            m = np.arange(a + 1, b)
            if len(m):
                gain = (g[m] - g[a]) ** 2 / (h[m] - h[a] + 1) + (g[b] - g[m]) ** 2 / (h[b] - h[m] + 1)
                gain -= (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)
                k = int(gain.argmax())
                best = max(best, (float(gain[k]), int(m[k])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(cuts[:-1], cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return out


def _square_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over a grid of bins: one cut across, and one cut the other way on either side."""
    best, found = -1.0, np.zeros_like(gradient)
    for m in range(1, len(gradient)):
        table, gain = np.zeros_like(gradient), 0.0
        for rows in (slice(0, m), slice(m, None)):
            g, h = gradient[rows].sum(axis=0), weight[rows].sum(axis=0)
            step = _step_tree(g, h, 2)
            table[rows] = step
            gain += float(step @ g)
        if gain > best:
            best, found = gain, table
    return found


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` gives the probability of label 1."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, k], "right")]
        for (i, j), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.pair_edges[k], x[:, k], "right") for k in (i, j))]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the model to features and 0/1 labels; without rows it scores 0.5, with one label that label's smoothed rate."""
    rate = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(rate / (1 - rate)))
    if not len(y):
        return AdditiveModel(start, [], [], [], {})
    edges, pair_edges = _edges(x, BINS), _edges(x, PAIR_BINS)
    bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), start)

    def newton() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for b, table in zip(bins, tables):
            g, h = newton()
            step = RATE * _step_tree(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)), LEAVES)
            table += step
            total += step[b]

    coarse = [np.searchsorted(e, c, "right") for e, c in zip(pair_edges, x.T)]
    shapes = {(i, j): (len(pair_edges[i]) + 1, len(pair_edges[j]) + 1) for i, j in combinations(range(len(edges)), 2)}

    def square(pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell = np.ravel_multi_index((coarse[pair[0]], coarse[pair[1]]), shapes[pair])
        g, h = newton()
        n = shapes[pair][0] * shapes[pair][1]
        sums = (np.bincount(cell, v, n).reshape(shapes[pair]) for v in (g, h))
        return cell, *sums

    def left(pair: tuple[int, int]) -> float:
        _, g, h = square(pair)
        return float((g**2 / (h + 1)).sum())

    pairs = {p: np.zeros(shapes[p]) for p in sorted(shapes, key=left, reverse=True)[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for pair, table in pairs.items():
            cell, g, h = square(pair)
            step = RATE * _square_tree(g, h)
            table += step
            total += step.ravel()[cell]
    return AdditiveModel(start, edges, tables, pair_edges, pairs)


def _scorer(model: AdditiveModel) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc": frame["doc"], "score": model.score(features(frame))})

    return run


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """The id and the ``score`` (0 to 1, higher: label 1 likelier) of each row of ``docs``.

    The model learns from the labelled rows alone, at most ``max_training_rows`` of
    them. Null and empty texts are scored like texts without words; a null id or
    label trains nothing; an id with several labels trains with each of them.
    """
    stats = StepTables(docs.sparkSession, "quality-scores").put(text_stats(docs, id_col, text_col))
    known = labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("double").alias("label")).dropna()
    sample = (
        stats.join(known, "doc").orderBy(F.xxhash64("doc"), "doc", "label").limit(max_training_rows).toPandas()
    )
    model = fit(features(sample), sample["label"].to_numpy(dtype=float))
    kind = stats.schema["doc"].dataType.simpleString()
    return stats.mapInPandas(_scorer(model), f"doc {kind}, score double").withColumnRenamed("doc", id_col)
