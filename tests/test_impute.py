"""Chained Bayesian-ridge imputation against a row-matrix NumPy implementation."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import impute
from tessera.spec import PanelSpec

EPS = np.finfo(np.float64).eps


def _ridge_rows(x, y, max_iter=300, tol=1e-3):
    """Bayesian ridge on the row matrix through its SVD (the textbook route)."""
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    eig = s ** 2
    xty = xc.T @ yc
    alpha, lam, old = 1.0 / (np.var(yc) + EPS), 1.0, None
    n = len(y)
    for it in range(max_iter):
        coef = vt.T @ ((vt @ xty) / (eig + lam / alpha))
        rmse = np.sum((yc - xc @ coef) ** 2)
        gamma = np.sum(alpha * eig / (lam + alpha * eig))
        lam = (gamma + 2e-6) / (np.sum(coef ** 2) + 2e-6)
        alpha = (n - gamma + 2e-6) / (rmse + 2e-6)
        if it != 0 and np.sum(np.abs(old - coef)) < tol:
            break
        old = coef.copy()
    coef = vt.T @ ((vt @ xty) / (eig + lam / alpha))
    return coef, ym - xm @ coef


def _chained(x, max_iter=10, tol=1e-3):
    mask = np.isnan(x)
    filled = np.where(mask, np.nanmean(x, axis=0), x)
    order = [j for j in np.argsort(mask.mean(axis=0), kind="mergesort") if mask[:, j].any()]
    scale = np.max(np.abs(x[~mask]))
    for _ in range(max_iter):
        prev = filled.copy()
        for j in order:
            others = [k for k in range(x.shape[1]) if k != j]
            coef, b = _ridge_rows(filled[~mask[:, j]][:, others], filled[~mask[:, j], j])
            filled[mask[:, j], j] = filled[mask[:, j]][:, others] @ coef + b
        if np.max(np.sum(np.abs(filled - prev), axis=1)) < tol * scale:
            break
    return filled


def test_chained_imputation_matches_row_matrix(spark):
    rng = np.random.default_rng(1)
    n = 300
    base = rng.normal(size=(n, 1))
    x = np.hstack([base * 3 + rng.normal(size=(n, 1)), base - 2 + 0.5 * rng.normal(size=(n, 1)),
                   rng.normal(size=(n, 1)) * 10, base * 100 + 5])
    x[rng.random((n, 4)) < np.array([0.3, 0.1, 0.0, 0.2])] = np.nan
    rows = [(f"E{i:04d}", 2000, *[None if np.isnan(v) else float(v) for v in r]) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "entity string, year int, a double, b double, c double, d double")
    got = impute.impute_iterative(df, ["a", "b", "c", "d"]).orderBy("entity").toPandas()
    want = _chained(x.copy())
    assert np.allclose(got[["a", "b", "c", "d"]].to_numpy(), want, rtol=1e-6, atol=1e-6)


def test_all_null_column_is_reported(spark):
    df = spark.createDataFrame([("A", 2000, 1.0, None), ("B", 2000, 2.0, None)],
                               "entity string, year int, a double, b double")
    with pytest.raises(impute.ImputationError, match="b"):
        impute.impute_panel(df, PanelSpec(measures=("a", "b")))


def test_imputing_stores_no_copies_of_the_panel(spark):
    rows = [(f"E{i}", 2000, float(i), None if i % 3 == 0 else 2.0 * i + i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "entity string, year int, a double, b double")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = {str(f.getPath()) for f in files.listStatus(folder)}
    assert impute.impute_iterative(df, ["a", "b"]).where("b is null").isEmpty()
    assert {str(f.getPath()) for f in files.listStatus(folder)} <= before
