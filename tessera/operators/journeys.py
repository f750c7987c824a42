"""Fastest journeys over any number of legs.

Shortest paths are found in rounds.  A round extends the journeys to the entities
whose time improved in the round before, keeps the best arrival per entity and
writes the times to the checkpoint folder.  The rounds end when no time improves,
after about as many as the longest of the fastest journeys has legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def usable_legs(edges: DataFrame) -> DataFrame:
    """(origin, destination, leg_hours): the fastest leg per direction, from stored routes.

    Codes are trimmed and upper-cased.  A route without an origin, or whose
    duration is null, NaN, infinite or not above 0, is no leg; neither is one
    that ends where it starts.
    """
    legs = edges.select(F.upper(F.trim("from_entity")).alias("origin"), "destination",
                        F.col("duration_hrs").alias("leg_hours"))
    hours = F.col("leg_hours")
    return (legs.where((F.col("origin") != "") & (F.col("origin") != F.col("destination")))
            .where((hours > 0) & ~F.isnan(hours) & (hours < float("inf")))
            .groupBy("origin", "destination").agg(F.min("leg_hours").alias("leg_hours")))


def best_connected(legs: DataFrame) -> DataFrame:
    """One row, ``entity``: the one with legs to most others, the smallest code among equals."""
    return (legs.groupBy(F.col("origin").alias("entity")).count()
            .orderBy(F.desc("count"), "entity").limit(1).select("entity"))


def fastest_journeys(legs: DataFrame, start: DataFrame) -> DataFrame:
    """(entity, hours, previous): the least total time from ``start`` to every entity within reach.

    ``previous`` is the last stop before the entity on a fastest journey, the
    smallest code where several are equally fast.  The start has 0 hours and no
    previous stop.  ``legs`` is what ``usable_legs`` returns; without a start
    there are no journeys.
    """
    legs = cut_lineage(legs)
    times = cut_lineage(start.select("entity", F.lit(0.0).alias("hours"), F.lit(True).alias("improved")))
    while not times.where("improved").isEmpty():
        arrivals = (times.where("improved").join(legs, F.col("entity") == F.col("origin"))
                    .groupBy(F.col("destination").alias("entity"))
                    .agg(F.min(F.col("hours") + F.col("leg_hours")).alias("arrival")))
        better = F.col("arrival") < F.coalesce("hours", F.lit(float("inf")))
        times = cut_lineage(times.drop("improved").join(arrivals, "entity", "full_outer").select(
            "entity", F.when(better, F.col("arrival")).otherwise(F.col("hours")).alias("hours"),
            F.coalesce(better, F.lit(False)).alias("improved")))
    times = times.drop("improved")
    stops = (legs.join(times.toDF("origin", "until"), "origin")
             .join(times.toDF("destination", "hours"), "destination")
             .where(F.col("until") + F.col("leg_hours") == F.col("hours"))
             .groupBy(F.col("destination").alias("entity")).agg(F.min("origin").alias("previous")))
    return times.join(stops, "entity", "left").select("entity", "hours", "previous")
