"""Feature engineering over the filled panel: lags, growth, products, dummies, trend.

Lags and the warm-up filter share one entity-partitioned window, so building
the whole feature matrix costs a single shuffle by entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.stats import position_rank
from tessera.spec import INTERACTIONS, RATE_OF_CHANGE_MEASURES, TREND_ORIGIN, PanelSpec


def _ordered(spec: PanelSpec):
    return Window.partitionBy(spec.entity).orderBy(spec.period)


def add_lags(df: DataFrame, spec: PanelSpec, cols=None, lags=(1, 2)) -> DataFrame:
    """``<c>_lag<k>``: the value k rows earlier within the entity."""
    w = _ordered(spec)
    cols = [c for c in (cols or spec.measures) if c in df.columns]
    return df.withColumns({f"{c}_lag{k}": F.lag(F.col(c), k).over(w) for c in cols for k in lags})


def rate_of_change(cur, prev):
    """``(x - prev) / prev``; 0 when prev is 0 or missing or x is missing."""
    return F.coalesce(F.try_divide(cur - prev, prev), F.lit(0.0))


def add_rate_of_change(df: DataFrame, spec: PanelSpec, cols=RATE_OF_CHANGE_MEASURES) -> DataFrame:
    """``<c>_roc`` from ``<c>`` and ``<c>_lag1``; absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    missing_lag = [c for c in present if f"{c}_lag1" not in df.columns]
    if missing_lag:
        df = add_lags(df, spec, missing_lag, lags=(1,))
    return df.withColumns({f"{c}_roc": rate_of_change(F.col(c), F.col(f"{c}_lag1"))
                           for c in present})


def add_interactions(df: DataFrame, pairs=INTERACTIONS) -> DataFrame:
    """Named products of two columns, skipped when either column is absent."""
    return df.withColumns({name: F.col(a) * F.col(b) for name, a, b in pairs
                           if a in df.columns and b in df.columns})


def add_trend(df: DataFrame, spec: PanelSpec, origin: int = TREND_ORIGIN,
              name: str | None = None) -> DataFrame:
    """Periods since ``origin`` (``year_since_2000`` by default)."""
    return df.withColumn(name or f"{spec.period}_since_{origin}",
                         (F.col(spec.period) - F.lit(origin)).cast("int"))


def drop_warmup(df: DataFrame, spec: PanelSpec, warmup: int = 2) -> DataFrame:
    """Drop the first ``warmup`` rows of each entity (they have no full lag history)."""
    w = _ordered(spec)
    return (df.withColumn("_prior", F.lag(F.col(spec.period), warmup).over(w))
            .where(F.col("_prior").isNotNull()).drop("_prior"))


def engineer_features(panel: DataFrame, spec: PanelSpec, lags=(1, 2),
                      roc_cols=RATE_OF_CHANGE_MEASURES, pairs=INTERACTIONS,
                      origin: int = TREND_ORIGIN) -> DataFrame:
    """The wide feature matrix: measures, lags, growth rates, products and trend."""
    df = add_lags(panel, spec, lags=lags)
    df = add_rate_of_change(df, spec, roc_cols)
    df = add_interactions(df, pairs)
    df = add_trend(df, spec, origin)
    return drop_warmup(df, spec, max(lags))


def feature_columns(features: DataFrame, spec: PanelSpec, exclude=()) -> list[str]:
    """Numeric feature columns in table order: everything but keys, scores and strings."""
    skip = set(spec.keys) | set(exclude)
    return [f.name for f in features.schema.fields
            if f.name not in skip and not f.name.startswith("pillar_")
            and f.dataType.typeName() in ("double", "integer", "long", "float")]


def features_long(features: DataFrame, spec: PanelSpec, cols=None) -> DataFrame:
    """``(entity, period, feature, value)`` with every feature as a double."""
    cols = cols or feature_columns(features, spec)
    casted = features.select(*spec.keys, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(spec.keys, cols, "feature", "value")


def one_hot_entity(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Sparse one-hot entity code: ``index`` (0-based sorted position) and ``size``.

    Equivalent to a 0/1 column per entity with no level dropped.  Positions come
    from a distributed rank over the distinct entities, so no single task sees
    them all.
    """
    levels = df.select(spec.entity).distinct()
    ranked = position_rank(levels, [F.col(spec.entity).asc()], "_pos")
    size = ranked.agg(F.count(F.lit(1)).cast("int")).scalar()
    codes = ranked.select(spec.entity, (F.col("_pos") - 1).cast("int").alias("index"),
                          size.alias("size"))
    return df.join(codes, spec.entity, "left")

