"""Scores taken apart: what each indicator adds to a change, and what a weak one would gain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.stats import exact_medians
from tessera.operators.index import minmax_normalize
from tessera.operators.ranking import at_latest
from tessera.spec import IndexSpec, PanelSpec

#: Medians this close above a component don't make it a weak one.
CLOSE = 1e-6
#: Scores are compared in millionths; a range of them is ranked in one task.
UNIT, RANGE_UNITS = 1e-6, 10_000


def score_components(panel: DataFrame, spec: PanelSpec, index: IndexSpec) -> DataFrame:
    """Keys and one column per pillar indicator: its normalised value, turned so that more is better."""
    rows = minmax_normalize(panel.select(*spec.keys, *index.indicators), index.indicators)
    return rows.withColumns({c: F.lit(100.0) - F.col(c) for p in index.pillars for c in p.negatives})


def _shares(index: IndexSpec) -> list[tuple[str, str, Column]]:
    """Indicator, pillar, and how much one point of the indicator's component moves the score of its row."""
    out = []
    for pillar in index.pillars:
        members = [*pillar.positives, *pillar.negatives]
        present = sum((F.col(c).isNotNull().cast("int") for c in members), F.lit(0))
        share = F.try_divide(F.lit(float(index.weights.get(pillar.name, 0.0))), present)
        out += [(c, pillar.name, share) for c in members]
    return out


def explain_score_change(filled: DataFrame, raw: DataFrame, spec: PanelSpec, index: IndexSpec) -> DataFrame:
    """Per entity, period from its second on, and indicator: its contribution to the change of the score.

    ``observed`` tells whether the raw panel has the value; a value carried over from
    another period contributes nothing.
    """
    index = index.restricted_to(filled.columns)
    before = F.lag(F.struct(*index.indicators)).over(Window.partitionBy(spec.entity).orderBy(spec.period))
    observed = raw.select(*spec.keys, F.struct(*[F.col(c).isNotNull().alias(c) for c in index.indicators]).alias("_observed"))
    rows = (score_components(filled, spec, index).withColumn("_before", before).where("_before is not null")
            .join(observed, spec.keys))
    parts = F.array(*[F.struct(
        F.lit(c).alias("indicator"), F.lit(pillar).alias("pillar"),
        (share * (F.col(c) - F.col(f"_before.{c}"))).alias("contribution"), F.col(f"_observed.{c}").alias("observed"))
        for c, pillar, share in _shares(index)])
    return rows.select(*spec.keys, F.inline(parts)).where("contribution is not null")


def ranks_of(scores: DataFrame, score: str, wanted: DataFrame) -> DataFrame:
    """``(units, rank)`` for each distinct value of ``units`` in ``wanted``: 1 + how many scores are higher.

    Equal scores are counted together first, then added up within short ranges of
    scores and over the ranges, so no task sorts all rows.
    """
    counts = scores.select(in_units(F.col(score)).alias("units"), F.lit(1).alias("n"))
    counts = counts.unionByName(wanted.select("units", F.lit(0).alias("n"))).groupBy("units").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("range", F.floor(F.col("units") / RANGE_UNITS))
    ahead = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = counts.groupBy("range").agg(F.sum("n").alias("n"))
    ranges = ranges.select("range", ahead(Window.orderBy(F.desc("range"))).alias("before"))
    within = counts.withColumn("within", ahead(Window.partitionBy("range").orderBy(F.desc("units"))))
    return within.join(ranges, "range").select("units", (F.col("before") + F.col("within") + 1).alias("rank"))


def in_units(score: Column) -> Column:
    return F.rint(score / UNIT).cast("long")


def improvement_levers(filled: DataFrame, scores: DataFrame, spec: PanelSpec, index: IndexSpec) -> DataFrame:
    """Per entity and weak indicator: score and rank in the latest period if the indicator reached the median.

    Weak is an indicator whose component lies below the median of all entities;
    everything else about the entity and the scale stays as it is.
    """
    index = index.restricted_to(filled.columns)
    latest = at_latest(score_components(filled, spec, index), spec)
    medians = exact_medians(latest, index.indicators)
    gains = F.array(*[F.struct(F.lit(c).alias("indicator"), (F.lit(medians[c]) - F.col(c)).alias("below"), share.alias("share"))
                      for c, _, share in _shares(index) if medians[c] is not None])
    own = scores.select(*spec.keys, "target_score")
    rows = (latest.join(own, spec.keys).select(spec.entity, "target_score", F.inline(gains)).where(F.col("below") > CLOSE)
            .withColumn("new_score", F.col("target_score") + F.col("share") * F.col("below"))
            .withColumns({"_old": in_units(F.col("target_score")), "_new": in_units(F.col("new_score"))}))
    wanted = rows.select(F.explode(F.array("_old", "_new")).alias("units"))
    ranks = ranks_of(at_latest(own, spec), "target_score", wanted)
    old, new = (ranks.select(F.col("units").alias(units), F.col("rank").alias(name))
                for units, name in (("_old", "rank"), ("_new", "new_rank")))
    return rows.join(old, "_old").join(new, "_new").select(spec.entity, "indicator", "new_score", "rank", "new_rank")
