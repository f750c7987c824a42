"""Rankings and comparisons over scored panels.

"Latest period" is a scalar subquery, so the filter stays in the plan and no
value round-trips through the driver.  Positional ranks over all entities use
the distributed ``position_rank`` (range partitioning), never a window
without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import is_nation_code, readable_label
from tessera.functions.stats import position_rank
from tessera.spec import PanelSpec


def latest_period(df: DataFrame, spec: PanelSpec) -> Column:
    """The greatest period of ``df`` as a scalar subquery column."""
    return df.select(F.max(spec.period)).scalar()


def at_latest(df: DataFrame, spec: PanelSpec) -> DataFrame:
    return df.where(F.col(spec.period) == latest_period(df, spec))


def with_names(df: DataFrame, names: DataFrame, spec: PanelSpec) -> DataFrame:
    """Attach ``name`` from a dimension ``(entity, name)``; the code when absent."""
    dim = names.select(F.col("entity").alias(spec.entity), F.col("name").alias("_name"))
    return (df.join(dim, spec.entity, "left")
            .withColumn("name", F.coalesce(F.col("_name"), F.col(spec.entity))).drop("_name"))


def rank_by(df: DataFrame, value: str, spec: PanelSpec, rank_col: str = "rank") -> DataFrame:
    """Positional rank by ``value`` descending, ties by entity ascending, from 1."""
    return position_rank(df, [F.col(value).desc(), F.col(spec.entity).asc()], rank_col)


def rank_latest(scores: DataFrame, names: DataFrame, spec: PanelSpec,
                score: str = "target_score") -> DataFrame:
    """Entities at the latest period ranked by score: ``entity, name, score, rank``."""
    latest = at_latest(scores, spec).select(spec.entity, F.col(score).alias("score"))
    ranked = rank_by(latest, "score", spec)
    return with_names(ranked, names, spec).select(spec.entity, "name", "score", "rank")


def rank_mobility(scores: DataFrame, spec: PanelSpec, score: str = "target_score") -> DataFrame:
    """Per entity: its ranks in its first and last scored period, their change, and its largest single move.

    Ranks hold within a period, the best score first and ties by entity.  A
    positive change or move is a climb; of equally large moves the earliest
    counts.  An entity with one scored period has no move.  All periods are
    ranked in one distributed sort, so no task holds a whole period.
    """
    e, p = spec.entity, spec.period
    rows = position_rank(scores.where(F.col(score).isNotNull()).select(e, p, score),
                         [F.col(p).asc(), F.col(score).desc(), F.col(e).asc()], "_place")
    before = rows.groupBy(p).agg((F.min("_place") - 1).alias("_before"))
    rank = F.col("_place") - F.col("_before")
    series = Window.partitionBy(e).orderBy(p)
    moves = (rows.join(before, p).select(e, p, rank.alias("rank"))
             .withColumn("move", F.lag("rank").over(series) - F.col("rank")))
    size = F.when(F.col("move").isNotNull(), F.struct(F.abs("move"), -F.col(p)))
    return (moves.groupBy(e).agg(
        F.min(p).alias("first_year"), F.max(p).alias("last_year"),
        F.min_by("rank", p).alias("first_rank"), F.max_by("rank", p).alias("last_rank"),
        F.max_by(F.struct("move", p), size).alias("_largest"))
        .select(e, "first_year", "last_year", "first_rank", "last_rank",
                (F.col("first_rank") - F.col("last_rank")).alias("rank_change"),
                F.col("_largest.move").alias("largest_move"), F.col(f"_largest.{p}").alias("move_year")))


def top_bottom(ranked: DataFrame, spec: PanelSpec, k: int = 10) -> DataFrame:
    """Best ``k`` (``top``) and worst ``k`` listed worst first (``bottom``)."""
    n = ranked.agg(F.max("rank")).scalar()
    top = ranked.where(F.col("rank") <= k).select(
        F.lit("top").alias("side"), F.col("rank").cast("int").alias("position"), spec.entity, "score")
    bottom = ranked.where(F.col("rank") > n - F.lit(k)).select(
        F.lit("bottom").alias("side"), (n - F.col("rank") + 1).cast("int").alias("position"),
        spec.entity, "score")
    return top.unionByName(bottom)


def entity_scorecard(scores: DataFrame, ranked: DataFrame, spec: PanelSpec,
                     score: str = "target_score") -> DataFrame:
    """Per ranked entity: score, rank, field size and change from the previous period."""
    latest = latest_period(scores, spec)
    previous = (scores.where(F.col(spec.period) == latest - 1)
                .select(spec.entity, F.col(score).alias("_prev")))
    field = ranked.agg(F.count(F.lit(1))).scalar()
    return (ranked.join(previous, spec.entity, "left")
            .select(spec.entity, "score", "rank", field.alias("field"),
                    (F.col("score") - F.col("_prev")).alias("change")))


def pillar_breakdown(scores: DataFrame, spec: PanelSpec, cols=None) -> DataFrame:
    """Latest pillar values in long form with readable labels (``Safety Infra``)."""
    cols = cols or [c for c in scores.columns if c.startswith("pillar_")]
    latest = at_latest(scores, spec).select(spec.entity, *cols)
    return (latest.unpivot([spec.entity], cols, "_col", "value")
            .select(spec.entity, readable_label(F.col("_col")).alias("label"), "value"))


def ring_pairs(entities: DataFrame, spec: PanelSpec) -> DataFrame:
    """Each entity with the next one in ascending code order, the last with the first.

    A pair of identical entities (a ring of one) is rejected.
    """
    ranked = position_rank(entities.select(spec.entity).distinct(), [F.col(spec.entity).asc()], "_pos")
    n = ranked.agg(F.count(F.lit(1))).scalar()
    a = ranked.select(F.col(spec.entity).alias("entity_a"), F.pmod(F.col("_pos"), n).alias("_next"))
    b = ranked.select(F.col(spec.entity).alias("entity_b"), (F.col("_pos") - 1).alias("_next"))
    return (a.join(b, "_next").where(F.col("entity_a") != F.col("entity_b"))
            .select("entity_a", "entity_b"))


def compare_entities(pairs: DataFrame, ranked: DataFrame, breakdown: DataFrame,
                     spec: PanelSpec, component_label: str = "Health") -> DataFrame:
    """Side-by-side score, rank and one component for pairs; missing values are 0."""
    comp = breakdown.where(F.col("label") == component_label).select(spec.entity, "value")

    def side(tag):
        r = ranked.select(F.col(spec.entity).alias(f"entity_{tag}"),
                          F.col("score").alias(f"score_{tag}"), F.col("rank").alias(f"rank_{tag}"))
        c = comp.select(F.col(spec.entity).alias(f"entity_{tag}"), F.col("value").alias(f"_c_{tag}"))
        return r, c

    ra, ca = side("a")
    rb, cb = side("b")
    out = (pairs.join(ra, "entity_a", "left").join(ca, "entity_a", "left")
           .join(rb, "entity_b", "left").join(cb, "entity_b", "left"))
    zero = F.lit(0.0)
    return out.select(
        "entity_a", "entity_b",
        F.coalesce("score_a", zero).alias("score_a"), F.coalesce("score_b", zero).alias("score_b"),
        F.coalesce("rank_a", F.lit(0).cast("long")).alias("rank_a"),
        F.coalesce("rank_b", F.lit(0).cast("long")).alias("rank_b"),
        F.coalesce("_c_a", zero).alias("health_a"), F.coalesce("_c_b", zero).alias("health_b"))


def nations(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Rows whose entity is a nation (three-letter code)."""
    return df.where(is_nation_code(F.col(spec.entity)))


def score_history(scores: DataFrame, names: DataFrame, spec: PanelSpec,
                  score: str = "target_score") -> DataFrame:
    """Named score series of the selected entities, stacked."""
    named = with_names(scores.select(*spec.keys, F.col(score).alias("score")), names, spec)
    return named.select(spec.entity, "name", spec.period, "score")


def future_rows(forecast: DataFrame, scores: DataFrame, spec: PanelSpec) -> DataFrame:
    """Forecast rows after the latest observed period of ``scores``."""
    return forecast.where(F.col(spec.period) > latest_period(scores, spec))


def rank_forecast(forecast: DataFrame, spec: PanelSpec, period: int | None = None,
                  value: str = "yhat") -> DataFrame:
    """Rank by the value rounded half-even to 1 decimal at a period (default: the last)."""
    p = F.lit(period) if period is not None else latest_period(forecast, spec)
    rows = forecast.where(F.col(spec.period) == p).select(
        spec.entity, F.bround(F.col(value), 1).alias(value))
    return rank_by(rows, value, spec).select(spec.entity, value, "rank")


def forecast_change(forecast: DataFrame, scores: DataFrame, spec: PanelSpec,
                    score: str = "target_score") -> DataFrame:
    """``round(round(yhat, 1) - latest, 1)`` at the last forecast period (half-even)."""
    p = latest_period(forecast, spec)
    latest = at_latest(scores, spec).select(spec.entity, F.col(score).alias("_latest"))
    rows = forecast.where(F.col(spec.period) == p).select(spec.entity, "yhat")
    return (rows.join(latest, spec.entity, "left")
            .select(spec.entity, F.bround(F.bround("yhat", 1) - F.col("_latest"), 1).alias("change")))


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows per group by ``order`` (a bounded per-group window)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
