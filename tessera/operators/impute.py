"""Model-based imputation by chained equations with Bayesian ridge regressions.

Gaps left after filling are imputed column by column, fewest-missing first:
each column is regressed on all the others over the rows where it was
observed, and only its missing cells are replaced by the prediction; rounds
repeat until the largest row-wise change is small relative to the largest
observed magnitude.

Bayesian ridge (MacKay's evidence maximisation) needs only the sufficient
statistics ``n, sum x, sum x x', sum x y, sum y^2`` of its training rows.  Each
chained step is therefore one pass over the panel that sums matrix products
batch by batch, and the p x p solve runs on the driver on those statistics;
panel rows never leave the executors.  A pass first repeats the steps fitted so
far on its batch, a few products of small matrices, so no half-imputed copy of
the panel is ever stored.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.fill import clip_nonnegative, fill_within_entity, nonnegative_columns
from tessera.session import cut_lineage
from tessera.spec import NONNEGATIVE_TOKENS, PanelSpec

EPS = float(np.finfo(np.float64).eps)

# The kernels run on executors: ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ImputationError(ValueError):
    """Raised when a column cannot be imputed or nulls remain."""


def bayesian_ridge_from_moments(n: float, sx: np.ndarray, sy: float, sxx: np.ndarray, sxy: np.ndarray,
                                syy: float, max_iter: int = 300, tol: float = 1e-3,
                                alpha_1: float = 1e-6, alpha_2: float = 1e-6,
                                lambda_1: float = 1e-6, lambda_2: float = 1e-6):
    """Bayesian ridge with intercept from sufficient statistics.

    Returns ``(coef, intercept)``.  Inputs are raw sums over the training rows;
    they are centred here.  The evidence updates of the precisions follow MacKay
    (1992) with Gamma priors, iterated until the coefficients move less than
    ``tol`` in L1.
    """
    x_mean = sx / n
    y_mean = sy / n
    gram = sxx - n * np.outer(x_mean, x_mean)
    xty = sxy - n * x_mean * y_mean
    yty = syy - n * y_mean * y_mean
    gram = (gram + gram.T) / 2.0
    eig, vec = np.linalg.eigh(gram)
    eig = np.clip(eig, 0.0, None)
    proj = vec.T @ xty
    alpha = 1.0 / (yty / n + EPS)
    lam = 1.0
    coef_old = None

    def update(alpha, lam):
        coef = vec @ (proj / (eig + lam / alpha))
        rmse = yty - 2.0 * coef @ xty + coef @ gram @ coef
        return coef, max(rmse, 0.0)

    for it in range(max_iter):
        coef, rmse = update(alpha, lam)
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * lambda_1) / (float(np.sum(coef ** 2)) + 2 * lambda_2)
        alpha = (n - gamma + 2 * alpha_1) / (rmse + 2 * alpha_2)
        if it != 0 and np.sum(np.abs(coef_old - coef)) < tol:
            break
        coef_old = coef.copy()
    coef, _ = update(alpha, lam)
    return coef, float(y_mean - x_mean @ coef)


@dataclass(frozen=True)
class _Step:
    """A fitted regression: missing cells of column ``target`` become ``intercept + row @ coef``."""

    target: int
    coef: np.ndarray  # one weight per column, 0 for the target itself
    intercept: float


def _matrix(batch: pa.RecordBatch, cols: list[str], start: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """The columns as a matrix with ``start`` in missing cells, and which cells are missing."""
    arrays = [batch.column(c) for c in cols]
    missing = np.column_stack([a.is_null().to_numpy(zero_copy_only=False) for a in arrays])
    return np.column_stack([a.fill_null(x).to_numpy() for a, x in zip(arrays, start)]), missing


def _apply(x: np.ndarray, missing: np.ndarray, steps: list[_Step]) -> None:
    """Repeat fitted steps on a matrix, in place."""
    for step in steps:
        gaps = missing[:, step.target]
        x[gaps, step.target] = x[gaps] @ step.coef + step.intercept


def _moments(df: DataFrame, cols: list[str], start: list[float], steps: list[_Step], target: int) -> np.ndarray:
    """``z' z`` over rows where ``target`` was observed, ``z`` being 1 and the row after ``steps``."""
    def kernel(batches):
        total = np.zeros((len(cols) + 1, len(cols) + 1))
        for batch in batches:
            x, missing = _matrix(batch, cols, start)
            _apply(x, missing, steps)
            x = x[~missing[:, target]]
            z = np.column_stack([np.ones(len(x)), x])
            total += z.T @ z
        yield pa.RecordBatch.from_pydict({"total": [total.ravel()]})

    parts = df.select(*cols).mapInArrow(kernel, "total array<double>").select(F.posexplode("total").alias("i", "x"))
    sums = {row["i"]: row["x"] for row in parts.groupBy("i").agg(F.sum("x").alias("x")).collect()}
    return np.array([sums[i] for i in range(len(sums))]).reshape(len(cols) + 1, -1)


def _fitted(moments: np.ndarray, target: int) -> _Step:
    """The regression of column ``target`` on all others."""
    y = target + 1
    x = [i for i in range(1, len(moments)) if i != y]
    found, intercept = bayesian_ridge_from_moments(
        moments[0, 0], moments[0, x], moments[0, y], moments[np.ix_(x, x)], moments[x, y], moments[y, y])
    return _Step(target, np.insert(found, target, 0.0), intercept)


def _largest_change(df: DataFrame, cols: list[str], start: list[float], before: list[_Step], round_: list[_Step]) -> float:
    """The largest sum of changes within a row that a round of steps makes."""
    def kernel(batches):
        for batch in batches:
            x, missing = _matrix(batch, cols, start)
            _apply(x, missing, before)
            old = x.copy()
            _apply(x, missing, round_)
            yield pa.RecordBatch.from_pydict({"change": [np.abs(x - old).sum(axis=1).max(initial=0.0)]})

    return df.select(*cols).mapInArrow(kernel, "change double").agg(F.max("change")).first()[0] or 0.0


def _imputed(df: DataFrame, cols: list[str], start: list[float], steps: list[_Step]) -> DataFrame:
    """``df`` with the result of all steps in place of missing cells."""
    def kernel(batches):
        for batch in batches:
            x, missing = _matrix(batch, cols, start)
            _apply(x, missing, steps)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[:, cols.index(c)]) if c in cols else batch.column(c) for c in batch.schema.names],
                batch.schema.names)

    return df.mapInArrow(kernel, df.schema)


def impute_iterative(df: DataFrame, cols, max_iter: int = 10, tol: float = 1e-3) -> DataFrame:
    """Impute remaining nulls of ``cols`` by chained Bayesian ridge regressions.

    Missing cells start at their column mean.  A column with no observed value
    cannot be imputed and raises ``ImputationError`` naming it.  ``df`` is read once
    per step, so it should be stored.
    """
    cols = [c for c in cols if c in df.columns]
    stats = df.agg(*[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)],
                   *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                   *[F.max(F.abs(c)).alias(f"a_{i}") for i, c in enumerate(cols)],
                   F.count(F.lit(1)).alias("rows")).first()
    total = stats["rows"]
    empty = [c for i, c in enumerate(cols) if stats[f"n_{i}"] == 0 and total > 0]
    if empty:
        raise ImputationError(f"columns with no observed value cannot be imputed: {', '.join(empty)}")
    missing = [total - stats[f"n_{i}"] for i in range(len(cols))]
    todo = [i for i in sorted(range(len(cols)), key=missing.__getitem__) if missing[i] > 0]
    if not todo:
        return df
    scale = max(stats[f"a_{i}"] for i in range(len(cols)))
    start = [stats[f"m_{i}"] for i in range(len(cols))]
    df = df.withColumns({c: F.col(c).cast("double") for c in cols})
    steps: list[_Step] = []
    for _ in range(max_iter):
        before = list(steps)
        for target in todo:
            steps.append(_fitted(_moments(df, cols, start, steps, target), target))
        if _largest_change(df, cols, start, before, steps[len(before):]) < tol * scale:
            break
    return _imputed(df, cols, start, steps)


def impute_panel(df: DataFrame, spec: PanelSpec, tokens=NONNEGATIVE_TOKENS, max_iter: int = 10,
                 tol: float = 1e-3) -> DataFrame:
    """Fill within entity, impute what remains, floor rate-like columns; no null may remain."""
    cols = [m for m in spec.measures if m in df.columns]
    filled = cut_lineage(fill_within_entity(df, spec, cols))
    imputed = impute_iterative(filled, cols, max_iter, tol)
    out = cut_lineage(clip_nonnegative(imputed, nonnegative_columns(cols, tokens)))
    left = out.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    bad = [c for c in cols if left[c]]
    if bad:
        raise ImputationError(f"nulls remain after imputation in: {', '.join(bad)}")
    return out
