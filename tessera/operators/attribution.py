"""Attribution analytics over a long attribution table.

An attribution table has one row per (entity, period, feature) with the
feature ``value``, its attribution ``phi``, and per row the model's ``base``
value and ``prediction``.  The operators here (additivity gate, global
importance, waterfall, dependence pairs, per-entity drivers) work for any
such table: tree attributions from a fitted model or the exact attributions
of an additive model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import latest_period, rank_by
from tessera.spec import PanelSpec


def additive_attributions(scores: DataFrame, spec: PanelSpec, weights: dict[str, float],
                          target: str = "target_score") -> DataFrame:
    """Exact attributions of a weighted additive model around the column means.

    ``phi_f = w_f * (x_f - mean x_f)``, ``base`` = mean of ``target`` and
    ``prediction = base + sum(phi)``.
    """
    cols = list(weights)
    means = scores.agg(F.avg(target).alias("_base"),
                       *[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(cols)]).first()
    base = F.lit(means["_base"])
    phis = {c: F.lit(weights[c]) * (F.col(c) - F.lit(means[f"_m_{i}"])) for i, c in enumerate(cols)}
    pred = base
    for c in cols:
        pred = pred + phis[c]
    wide = scores.select(*spec.keys, base.alias("base"), pred.alias("prediction"),
                         *[F.struct(F.col(c).alias("value"), phis[c].alias("phi")).alias(c) for c in cols])
    long = wide.unpivot([*spec.keys, "base", "prediction"], cols, "feature", "_vp")
    return long.select(*spec.keys, "feature", F.col("_vp.value").alias("value"),
                       F.col("_vp.phi").alias("phi"), "base", "prediction")


def check_additivity(attr: DataFrame, spec: PanelSpec, tolerance: float = 0.1) -> DataFrame:
    """``max |base + sum(phi) - prediction|`` over rows, and whether it is below tolerance."""
    per_row = attr.groupBy(*spec.keys).agg(
        F.abs(F.first("base") + F.sum("phi") - F.first("prediction")).alias("_err"))
    return per_row.agg(F.max("_err").alias("max_error")).select(
        "max_error", (F.col("max_error") < tolerance).alias("passed"))


def global_importance(attr: DataFrame, k: int = 20) -> DataFrame:
    """Mean absolute attribution per feature, ranked, top ``k``.

    The aggregate has one row per feature (bounded by the model width), so the
    final ranking window is over that small table only.
    """
    imp = attr.groupBy("feature").agg(F.avg(F.abs("phi")).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return (imp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("feature", "importance", F.col("rank").cast("int")))


def attribution_waterfall(attr: DataFrame, spec: PanelSpec, n_entities: int = 30,
                          bars: int = 15, other: str = "other") -> DataFrame:
    """Top entities by prediction at the latest period; their largest attributions.

    Per entity the first ``bars - 1`` features by ``|phi|`` (ties by name) are
    bars of their own, the rest pool into one ``other`` bar; ``running_total``
    is ``base`` plus the cumulative attribution.
    """
    e, p = spec.entity, spec.period
    latest = attr.where(F.col(p) == latest_period(attr, spec))
    preds = latest.groupBy(e).agg(F.first("prediction").alias("prediction"))
    top = rank_by(preds, "prediction", spec, "_erank").where(F.col("_erank") <= n_entities)
    rows = latest.join(top.select(e), e, "left_semi")
    w = Window.partitionBy(e).orderBy(F.abs("phi").desc(), F.col("feature").asc())
    ordered = rows.withColumn("_pos", F.row_number().over(w))
    own = ordered.where(F.col("_pos") < bars).select(e, F.col("feature").alias("bar"),
                                                     F.col("_pos").cast("int").alias("position"),
                                                     "phi", "base")
    pooled = (ordered.where(F.col("_pos") >= bars).groupBy(e)
              .agg(F.sum("phi").alias("phi"), F.first("base").alias("base"))
              .select(e, F.lit(other).alias("bar"), F.lit(bars).cast("int").alias("position"),
                      "phi", "base"))
    bars_df = own.unionByName(pooled)
    run = Window.partitionBy(e).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return bars_df.select(e, "bar", "position", "phi",
                          (F.col("base") + F.sum("phi").over(run)).alias("running_total"))


def attribution_dependence(attr: DataFrame, spec: PanelSpec, k: int = 5) -> DataFrame:
    """``(entity, period, feature, value, phi)`` for the ``k`` most important features."""
    top = global_importance(attr, k).select("feature")
    return (attr.join(F.broadcast(top), "feature", "left_semi")
            .select(*spec.keys, "feature", "value", "phi"))


def entity_drivers(attr: DataFrame, spec: PanelSpec, k: int = 15,
                   exclude=("prediction",)) -> DataFrame:
    """Per entity, the ``k`` features with the largest signed mean attribution by magnitude."""
    e = spec.entity
    means = (attr.where(~F.col("feature").isin(*exclude))
             .groupBy(e, "feature").agg(F.avg("phi").alias("mean_phi")))
    w = Window.partitionBy(e).orderBy(F.abs("mean_phi").desc(), F.col("feature").asc())
    return (means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(e, "feature", "mean_phi", F.col("rank").cast("int")))
