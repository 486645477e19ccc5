"""Whitened vectors against numpy's eigenvectors of the exact covariance, on small made-up vectors."""

import math

import numpy as np
import pytest

from taxilens.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, n string"


def vectors(seed: int, n: int, length: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    mixed = rng.standard_normal((n, length)) @ rng.standard_normal((length, length))
    return [[float(np.float32(c)) for c in v] for v in mixed]


def test_whitened_matches_eigenvectors(spark):
    good = vectors(1, 60, 7)
    rows = [(i, v, "extra") for i, v in enumerate(good)]
    rows += [(100 + i, good[0], None) for i in range(40)]  # copies don't pull the fit
    odd = [None, [], [None] * 7, [math.nan, *good[1][1:]], [math.inf, *good[1][1:]], good[1][:6]]
    rows += [(200 + i, v, None) for i, v in enumerate(odd)] + [(None, good[2], None)]
    found = whitened(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()

    x = np.floor(np.array(good) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - sums / n) @ directions[:, :4] / np.sqrt(values[:4])
    got = {(r.vec_id, r.component): r for r in found}
    assert len(found) == len(got) == 4 * (60 + 40 + 1)
    for component in range(1, 5):
        column = np.array([got[i, component].whitened for i in range(60)])
        want = expected[:, component - 1]
        assert np.allclose(column, want * np.sign(column @ want), atol=1e-9)
        assert got[100, component].whitened == column[0] and got[None, component].whitened == column[2]
    for i in range(60):
        r = got[i, 1]
        assert (r.n, r.deviation) == (n, int(((n * x[i] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[0] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_vectors_in_fewer_dimensions_give_fewer_components(spark):
    flat = [[a, b, 0.0, a + b, 1.0] for a in (0.0, 1.0, 2.0) for b in (0.0, 1.0, 3.0)]
    found = whitened(spark.createDataFrame([(i, v, None) for i, v in enumerate(flat)], SCHEMA)).collect()
    assert {r.component for r in found} == {1, 2} and len(found) == 18
    assert all(r.identity_error < 1e-9 for r in found)


def test_nothing_to_whiten(spark):
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], SCHEMA)).count() == 0
