"""Composite index: min-max normalisation, pillar means and weighted scores.

Global statistics (minima, maxima, medians) are one aggregate each whose
one-row result the driver keeps as literals (statistics, never panel rows);
other single values enter row expressions as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.stats import exact_medians, position_rank
from tessera.spec import IndexSpec, PanelSpec


def minmax_normalize(df: DataFrame, cols, scale: float = 100.0, constant: float = 50.0) -> DataFrame:
    """``(x - min) / (max - min) * scale`` over all rows; a constant column gives ``constant``."""
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    bounds = df.agg(*[F.min(c).alias(f"_min_{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"_max_{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        lo, hi, x = bounds[f"_min_{i}"], bounds[f"_max_{i}"], F.col(c)
        if lo is None:
            out[c] = F.lit(None).cast("double")
        elif hi == lo:
            out[c] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(constant))
        else:
            out[c] = (x - F.lit(lo)) / F.lit(hi - lo) * F.lit(scale)
    return df.withColumns(out)


def _null_skipping_mean(exprs, default: float):
    if not exprs:
        return F.lit(default)
    total = sum((F.coalesce(e, F.lit(0.0)) for e in exprs), F.lit(0.0))
    count = sum((F.when(e.isNotNull(), 1).otherwise(0) for e in exprs), F.lit(0))
    return F.when(count > 0, total / count).otherwise(F.lit(default))


def pillar_scores(normalized: DataFrame, index: IndexSpec, empty: float = 50.0) -> DataFrame:
    """``pillar_<name>``: mean of positives and of ``100 - x`` for negatives, nulls skipped."""
    index = index.restricted_to(normalized.columns)
    cols = {}
    for p in index.pillars:
        exprs = [F.col(c) for c in p.positives] + [F.lit(100.0) - F.col(c) for c in p.negatives]
        cols[f"pillar_{p.name}"] = _null_skipping_mean(exprs, empty)
    return normalized.withColumns(cols)


def composite_score(df: DataFrame, index: IndexSpec, name: str = "target_score") -> DataFrame:
    """Weighted sum of pillars; a pillar without weight counts 0; no renormalisation."""
    total = F.lit(0.0)
    for p in index.pillars:
        w = float(index.weights.get(p.name, 0.0))
        total = total + F.col(f"pillar_{p.name}") * F.lit(w)
    return df.withColumn(name, total)


def score_index(panel: DataFrame, spec: PanelSpec, index: IndexSpec) -> DataFrame:
    """``(entity, period, target_score, pillar_*)`` for every panel row."""
    index = index.restricted_to(panel.columns)
    normalized = minmax_normalize(panel.select(*spec.keys, *index.indicators), index.indicators)
    scored = composite_score(pillar_scores(normalized, index), index)
    return scored.select(*spec.keys, "target_score", *index.pillar_columns)


def attach_scores(features: DataFrame, scores: DataFrame, spec: PanelSpec) -> DataFrame:
    """Left-join score and pillar columns onto the feature table by key."""
    return features.join(scores, spec.keys, "left")


def reweight_scores(scores: DataFrame, spec: PanelSpec, weights: dict[str, float],
                    name: str = "score") -> DataFrame:
    """Rescore rows with caller weights over the given columns.

    Per column: nulls take the column's exact median over all rows, values are
    clipped to 0..100 and multiplied by ``w / sum(w)``; the score is the sum, or
    0 when the weights sum to 0.  Run it before any period filter, as the
    medians are meant over all periods.
    """
    cols = list(weights)
    total_w = float(sum(weights.values()))
    if total_w == 0:
        return scores.select(*spec.keys, F.lit(0.0).alias(name))
    medians = exact_medians(scores, cols)
    score = F.lit(0.0)
    for c in cols:
        x = F.coalesce(F.col(c), F.lit(medians[c]).cast("double"))
        clipped = F.when(x < 0, F.lit(0.0)).when(x > 100, F.lit(100.0)).otherwise(x)
        score = score + clipped * F.lit(weights[c] / total_w)
    return scores.select(*spec.keys, score.alias(name))


def score_sanity(scores: DataFrame, spec: PanelSpec, score: str = "target_score") -> DataFrame:
    """Entity mean scores ranked descending, with the overall min, max and mean."""
    means = scores.groupBy(spec.entity).agg(F.avg(score).alias("mean_score"))
    ranked = position_rank(means, [F.col("mean_score").desc(), F.col(spec.entity).asc()], "rank")
    overall = scores.agg(F.min(score).alias("overall_min"), F.max(score).alias("overall_max"),
                         F.avg(score).alias("overall_mean"))
    return ranked.select(spec.entity, "mean_score", F.col("rank").cast("int").alias("rank"),
                         *[overall.select(c).scalar().alias(c)
                           for c in ("overall_min", "overall_max", "overall_mean")])
