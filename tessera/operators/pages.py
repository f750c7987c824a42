"""The table behind the page of one entity: everything that the page shows, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import profiles, ranking, routes
from tessera.spec import PanelSpec


def one_profile_each(stored: DataFrame) -> DataFrame:
    """One profile per entity: of several whose codes mean the same one, that whose stored code sorts first."""
    first = stored.groupBy(profiles.profile_entity().alias("_entity")).agg(F.min("code").alias("code"))
    return stored.join(first.select("code"), "code", "left_semi")


def entity_pages(scores: DataFrame, names: DataFrame, trend: DataFrame, stored: DataFrame, spec: PanelSpec,
                 pillars: list[str]) -> DataFrame:
    """One row per ranked entity: name, score, rank, change, pillars, forecast, living costs and best inbound route.

    ``trend`` holds forecasts (entity, period, yhat); the last period counts.
    What an entity lacks is null.
    """
    e = spec.entity
    ranked = ranking.rank_latest(scores, names, spec)
    change = ranking.entity_scorecard(scores, ranked, spec).select(e, "change")
    latest = ranking.at_latest(scores, spec).select(e, *pillars)
    forecast = trend.groupBy(e).agg(F.max(spec.period).alias("forecast_year"),
                                    F.max_by("yhat", spec.period).alias("forecast"))
    chosen = one_profile_each(stored)
    costs = profiles.affordability(chosen).select(F.col("entity").alias(e), "total", "surplus")
    edges = routes.route_edges(chosen)
    best = routes.top_routes(routes.enrich_routes(edges), 1).select("destination", "position")
    inbound = edges.join(best, ["destination", "position"]).select(
        F.col("destination").alias(e), F.col("from_entity").alias("route_from"), F.col("mode").alias("route_mode"),
        F.col("duration_hrs").alias("route_hours"))
    for part in (change, latest, forecast, costs, inbound):
        ranked = ranked.join(part, e, "left")
    return ranked.select(e, "name", "score", "rank", "change", *pillars, "forecast_year", "forecast", "total", "surplus",
                         "route_from", "route_mode", "route_hours")
