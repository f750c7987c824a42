"""Route analytics: stored inbound edges, modelled costs, defaults and choices.

A route is a directed one-hop edge stored on its destination's profile.  The
edge table comes from ``posexplode`` of each profile's bounded route list;
per-destination choices are windows partitioned by destination and pair
choices are one aggregate keyed by the unordered pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.stats import position_rank
from tessera.operators.profiles import decimal_lit, money, profile_entity

# Per-mode base (cost in USD, reliability score, carbon in kg); other modes use Road.
MODE_BASES = (("Flight", 240.0, 72.0, 180.0), ("Train", 65.0, 84.0, 28.0), ("Bus", 45.0, 68.0, 35.0),
              ("Ferry", 55.0, 70.0, 40.0), ("Road", 95.0, 62.0, 70.0))
FALLBACK_MODE = "Road"
# Default inbound routes of a profile with none: ring offset, mode, duration in hours.
DEFAULT_ROUTES = ((-1, "Flight", 2.5), (1, "Train", 5.0), (2, "Bus", 8.0))


def route_edges(profiles: DataFrame) -> DataFrame:
    """``destination, position (from 1), from_entity, mode, duration_hrs`` per stored route."""
    return (profiles.select(profile_entity().alias("destination"),
                            F.posexplode(F.coalesce("fastest_routes", F.array())).alias("_i", "_r"))
            .select("destination", (F.col("_i") + 1).cast("int").alias("position"),
                    F.col("_r.from_iso3").alias("from_entity"), F.col("_r.mode").alias("mode"),
                    F.col("_r.duration_hrs").alias("duration_hrs")))


def enrich_routes(edges: DataFrame, bases=MODE_BASES) -> DataFrame:
    """Attach modelled cost, reliability and carbon (half-even to 1 decimal).

    ``cost = base + 9.5 h``; ``reliability = clip(base - 1.2 h, 35, 98)``;
    ``carbon = base + 6 h`` with ``h`` the duration (missing counts 0).  The
    arithmetic runs in decimals, so a value such as 259.95 is an exact tie.
    """
    table = {m: (c, r, k) for m, c, r, k in bases}

    def base(i):
        expr = decimal_lit(table[FALLBACK_MODE][i])
        for mode, vals in table.items():
            expr = F.when(F.col("mode") == F.lit(mode), decimal_lit(vals[i])).otherwise(expr)
        return expr

    h = money(F.coalesce(F.col("duration_hrs"), F.lit(0.0)))
    rel = base(1) - decimal_lit(1.2) * h
    rel = F.when(rel < 35, decimal_lit(35)).when(rel > 98, decimal_lit(98)).otherwise(rel)
    return edges.withColumns({
        "cost": F.bround(base(0) + decimal_lit(9.5) * h, 1).cast("double"),
        "reliability": F.bround(rel, 1).cast("double"),
        "carbon": F.bround(base(2) + decimal_lit(6) * h, 1).cast("double"),
    })


def default_routes(profiles: DataFrame, defaults=DEFAULT_ROUTES) -> DataFrame:
    """Inbound routes from ring neighbours (sorted codes) for profiles with no routes."""
    ents = profiles.select(profile_entity().alias("entity"),
                           (F.coalesce(F.size("fastest_routes"), F.lit(0)) == 0).alias("_empty"))
    ring = position_rank(ents, [F.col("entity").asc()], "_pos")
    n = ring.agg(F.count(F.lit(1))).scalar()
    offsets = F.array(*[F.struct(F.lit(o).alias("offset"), F.lit(m).alias("mode"),
                                 F.lit(d).alias("duration_hrs")) for o, m, d in defaults])
    wanted = (ring.where("_empty").select(F.col("entity").alias("destination"), "_pos", F.inline(offsets))
              .withColumn("_src", F.pmod(F.col("_pos") - 1 + F.col("offset"), n)))
    sources = ring.select(F.col("entity").alias("from_entity"), (F.col("_pos") - 1).alias("_src"))
    return (wanted.join(sources, "_src")
            .select("destination", F.col("offset").cast("int"), "from_entity", "mode", "duration_hrs"))


def route_value(df: DataFrame) -> DataFrame:
    """Lower is better: ``-reliability + .08 cost + 2.5 h``."""
    h = F.coalesce(F.col("duration_hrs"), F.lit(0.0))
    return df.withColumn("value", -F.col("reliability") + 0.08 * F.col("cost") + 2.5 * h)


def top_routes(enriched: DataFrame, k: int = 5, strategy: str = "value") -> DataFrame:
    """Per destination the ``k`` best inbound routes (ascending key, ties by list position).

    Strategies: ``value``, ``duration``, ``cost`` and ``carbon``.
    """
    keyed = route_value(enriched)
    key = {"value": F.col("value"), "duration": F.col("duration_hrs"), "cost": F.col("cost"),
           "carbon": F.col("carbon")}[strategy]
    w = Window.partitionBy("destination").orderBy(key.asc_nulls_last(), F.col("position").asc())
    return (keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("destination", F.col("rank").cast("int"), "position", "value"))


def best_route_between(enriched: DataFrame) -> DataFrame:
    """For each unordered connected pair ``A < B``, the better direction of travel.

    Each direction's first stored route (smallest position) is compared by
    ``reliability - .08 cost - 3 h - .02 carbon``; B to A wins ties and a missing
    direction never wins.
    """
    h = F.coalesce(F.col("duration_hrs"), F.lit(0.0))
    merit = F.col("reliability") - 0.08 * F.col("cost") - 3.0 * h - 0.02 * F.col("carbon")
    a = F.least("from_entity", "destination")
    b = F.greatest("from_entity", "destination")
    edges = (enriched.where(F.col("from_entity").isNotNull() & (F.col("from_entity") != F.col("destination")))
             .select(a.alias("entity_a"), b.alias("entity_b"),
                     (F.col("from_entity") == a).alias("_ab"), "position", merit.alias("merit")))
    def first(cond):
        return F.min(F.when(cond, F.struct("position", "merit")))

    pairs = edges.groupBy("entity_a", "entity_b").agg(first(F.col("_ab")).alias("_fab"),
                                                      first(~F.col("_ab")).alias("_fba"))
    mab, mba = F.col("_fab.merit"), F.col("_fba.merit")
    a_wins = mab.isNotNull() & (mba.isNull() | (mab > mba))
    return pairs.select("entity_a", "entity_b",
                        F.when(a_wins, F.col("entity_a")).otherwise(F.col("entity_b")).alias("chosen_from"),
                        F.when(a_wins, mab).otherwise(mba).alias("merit"))
