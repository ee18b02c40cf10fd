"""Whitened components against an eigenvalue decomposition of all rows."""

import numpy as np
import pytest

from npaflow.llm.whitening import GRID, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, n int"


def by_component(rows):
    out = {}
    for r in rows:
        out.setdefault(r["component"], []).append(r)
    return out


def test_equals_an_eigenvalue_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(1000 + k, vectors[0].tolist(), 1) for k in range(50)]
    got = whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4 * 350

    fit = np.unique(np.floor(vectors.astype(float) * GRID).astype(np.int64), axis=0)
    mean = fit.sum(axis=0) / len(fit)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    x = np.floor(np.array([r[1] for r in rows]) * GRID).astype(np.int64)
    deviation = {k: int(d) for (k, *_), d in zip(rows, ((x * len(fit) - fit.sum(axis=0)) ** 2).sum(axis=1))}
    for component, found in by_component(got).items():
        found.sort(key=lambda r: r["vec_id"])
        want = (x[np.argsort([r[0] for r in rows])] - mean) @ axes[:, -component] / values[-component] ** 0.5
        whitened = np.array([r["whitened"] for r in found])
        assert min(abs(whitened - want).max(), abs(whitened + want).max()) < 1e-9
        assert found[0]["explained"] == pytest.approx(values[-component] / values.sum(), rel=1e-9)
        assert all(r["n"] == len(fit) and r["deviation"] == deviation[r["vec_id"]] and r["identity_error"] < 1e-9 for r in found)


def test_unusable_vectors_are_left_out(spark):
    good = [(k, [float(k), float(k * k), 1.0], 1) for k in range(8)]
    bad = [(20, None, 1), (21, [1.0, None, 2.0], 1), (22, [1.0, float("nan"), 0.0], 1), (23, [float("inf"), 1.0, 0.0], 1), (24, [], 1), (25, [1.0], 1)]
    rows = whiten_vectors(spark.createDataFrame(good + bad + [(None, [0.0, 1.0, 1.0], 1)], SCHEMA)).collect()
    # The third entry never varies, so there are two components.
    assert {r["vec_id"] for r in rows} == {None, *range(8)} and {r["component"] for r in rows} == {1, 2}
    assert max(r["identity_error"] for r in rows) < 1e-9


def test_large_entries_neither_overflow_nor_fail(spark):
    rows = [(1, [3e38, 0.0], 1), (2, [3e38, 1.0], 1), (3, [-3e38, 5.0], 1)]
    assert {r["deviation"] for r in whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}


def test_tables_without_variance_give_no_rows(spark):
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)], SCHEMA)).count() == 0
