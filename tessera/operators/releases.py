"""Two releases of the index side by side: as of an earlier time, and now.

The observations are read and grouped once.  Each group holds the means of all
values and those of the values landed before the earlier release, so both panels
come from one aggregate.  Everything behind the panels (filled gaps, scales, scores,
ranks) is computed for each release alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import fill, index, panel, ranking
from tessera.session import cut_lineage
from tessera.spec import FIRST_YEAR, LAST_YEAR, IndexSpec, PanelSpec


def release_panels(observations: DataFrame, spec: PanelSpec, start: int = FIRST_YEAR,
                   end: int = LAST_YEAR) -> tuple[DataFrame, DataFrame]:
    """The raw panels of the earlier release and of the present one.

    ``observations`` has entity, period, indicator, value, ``anchor`` (whether the
    row's source decides which entities the panel has) and ``earlier`` (whether
    the earlier release knew it).
    """
    known = F.col("earlier")
    means = observations.groupBy(*spec.keys, "indicator").agg(
        F.avg("value").alias("now"), F.avg(F.when(known, F.col("value"))).alias("then"),
        F.bool_or("anchor").alias("now_anchor"), F.bool_or(F.col("anchor") & known).alias("then_anchor"))
    anchors = [F.bool_or(c).alias(c) for c in ("now_anchor", "then_anchor")]
    wide = cut_lineage(panel.spread_indicators(means, spec, {"now": "now_", "then": "then_"}, spec.measures, anchors))

    def built(release: str) -> DataFrame:
        rows = wide.select(*spec.keys, *[F.col(f"{release}_{m}").alias(m) for m in spec.measures])
        grid = panel.panel_grid(wide.where(f"{release}_anchor"), spec, start, end)
        return grid.join(rows, spec.keys, "left").select(*spec.keys, *spec.measures)

    return built("then"), built("now")


def compare_releases(observations: DataFrame, names: DataFrame, spec: PanelSpec, index_spec: IndexSpec) -> DataFrame:
    """Per entity of either release: old and new score and rank in the latest period, and their changes.

    A positive ``rank_change`` is a climb.  An entity that a release lacks has
    nulls for it and for the changes.
    """
    old, new = (
        ranking.rank_latest(cut_lineage(index.score_index(fill.fill_and_clip(release, spec), spec, index_spec)), names, spec)
        .select(spec.entity, F.col("score").alias(f"{age}_score"), F.col("rank").alias(f"{age}_rank"))
        for age, release in zip(("old", "new"), release_panels(observations, spec)))
    return old.join(new, spec.entity, "full_outer").select(
        spec.entity, "old_score", "new_score", (F.col("new_score") - F.col("old_score")).alias("score_change"),
        "old_rank", "new_rank", (F.col("old_rank") - F.col("new_rank")).alias("rank_change"))
