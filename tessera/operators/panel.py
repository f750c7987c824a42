"""Harmonisation: long observations -> dense entity x period panel.

All sources are unioned into one long table ``(entity, period, indicator,
value)``, averaged per key and indicator and then widened.  Partial aggregation
runs before the first shuffle, so an entity with many repeated records (a hot
key) is combined map-side.  The grid of anchor
entities x periods is then left-joined, so entities seen only in other
sources, and periods outside the range, do not appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.spec import FIRST_YEAR, LAST_YEAR, PanelSpec


def to_long(df: DataFrame, spec: PanelSpec, measures) -> DataFrame:
    """Wide measure columns -> ``(entity, period, indicator, value)``, nulls dropped."""
    measures = [m for m in measures if m in df.columns]
    if not measures:
        return df.sparkSession.createDataFrame(
            [], f"{spec.entity} string, {spec.period} int, indicator string, value double")
    return (df.unpivot(spec.keys, measures, "indicator", "value")
            .where(F.col("value").isNotNull()))


def union_observations(parts: list[DataFrame], spec: PanelSpec) -> DataFrame:
    """Union long observation tables (each with entity, period, indicator, value)."""
    cols = [spec.entity, spec.period, "indicator", "value"]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out


def collapse_mean(obs: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Null-skipping mean per key (for example rows split by a breakdown)."""
    return obs.groupBy(*keys).agg(F.avg(value).alias(value))


def spread_indicators(values: DataFrame, spec: PanelSpec, names: dict[str, str], measures, others=()) -> DataFrame:
    """One row per (entity, period) from rows with one value per indicator.

    ``names`` maps each column of values to the prefix of its new columns, and ``others``
    are further aggregates.  Rows are dealt out by key before they are widened:
    otherwise each task would hold a wide row for nearly every one it reads.
    """
    columns = [F.max(F.when(F.col("indicator") == m, F.col(c))).alias(f"{prefix}{m}")
               for c, prefix in names.items() for m in measures]
    return values.repartition(*spec.keys).groupBy(*spec.keys).agg(*others, *columns)


def widen(obs: DataFrame, spec: PanelSpec, measures=None) -> DataFrame:
    """One row per (entity, period) with the mean of each indicator's values.

    Repeated keys are averaged rather than multiplied, before the rows are widened.
    """
    return spread_indicators(collapse_mean(obs, [*spec.keys, "indicator"]), spec, {"value": ""}, measures or spec.measures)


def panel_grid(anchor: DataFrame, spec: PanelSpec, start: int = FIRST_YEAR,
               end: int = LAST_YEAR) -> DataFrame:
    """Distinct entities of the anchor source x every period in ``start..end``."""
    return (anchor.select(spec.entity).distinct()
            .select(spec.entity, F.explode(F.sequence(F.lit(start), F.lit(end))).alias(spec.period)))


def build_panel(obs: DataFrame, anchor: DataFrame, spec: PanelSpec,
                start: int = FIRST_YEAR, end: int = LAST_YEAR) -> DataFrame:
    """Dense panel: the anchor grid left-joined with the widened observations."""
    wide = widen(obs.where(F.col(spec.period).between(start, end)), spec)
    grid = panel_grid(anchor, spec, start, end)
    return grid.join(wide, spec.keys, "left").select(*spec.keys, *spec.measures)


def missingness_profile(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Null share per measure column, with row count, entity count and the mean share."""
    measures = [m for m in spec.measures if m in panel.columns]
    stats = panel.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct(spec.entity).alias("n_entities"),
                      *[F.count_if(F.col(m).isNull()).alias(m) for m in measures])
    long = stats.unpivot(["n_rows", "n_entities"], measures, "column_name", "nulls")
    share = F.try_divide(F.col("nulls").cast("double"), F.col("n_rows").cast("double"))
    long = long.withColumn("null_share", share)
    mean_share = long.agg(F.avg("null_share")).scalar()
    return long.select("column_name", "null_share", "n_rows", "n_entities",
                       mean_share.alias("mean_null_share"))


def indicator_freshness(landed: DataFrame, catalog: DataFrame, period: str = "year") -> DataFrame:
    """Per catalog source and indicator: the latest period with a value, when its first value landed, and the lag.

    ``landed`` has one row per valid value: ``source, indicator, period, landed_at``.
    The lag counts days from the period's 1 January.  Indicators without values
    keep their row, with nulls.
    """
    keys = ["source", "indicator"]
    first = landed.groupBy(*keys, period).agg(F.min("landed_at").alias("landed_at"))
    latest = first.groupBy(*keys).agg(F.max(period).alias("latest_year"),
                                      F.max_by("landed_at", period).alias("landed_at"))
    rows = catalog.select("source", F.col("column_name").alias("indicator")).distinct()
    start = F.make_date(F.col("latest_year"), F.lit(1), F.lit(1))
    return rows.join(latest, keys, "left").select(
        *keys, "latest_year", "landed_at", F.date_diff(F.to_date("landed_at"), start).alias("lag_days"))


def source_coverage(sources: dict[str, DataFrame], panel_entities: DataFrame,
                    entity: str = "entity") -> DataFrame:
    """Rows per (source, entity) and whether the entity made it into the panel."""
    parts = [df.groupBy(entity).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("source"), entity, "rows")
             for name, df in sources.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    in_panel = panel_entities.select(entity).distinct().withColumn("in_panel", F.lit(True))
    return (counts.join(in_panel, entity, "left")
            .select("source", entity, "rows",
                    F.coalesce(F.col("in_panel"), F.lit(False)).alias("in_panel")))


def filter_scope(df: DataFrame, allow: DataFrame | None, start: int, end: int,
                 spec: PanelSpec) -> DataFrame:
    """Rows whose entity is in ``allow`` (``None`` = global scope) and period in range."""
    rows = df.where(F.col(spec.period).between(start, end))
    if allow is None:
        return rows
    return rows.join(allow.select(spec.entity).distinct(), spec.entity, "left_semi")


def filter_coverage(obs: DataFrame, spec: PanelSpec, min_periods: int = 5,
                    indicator: str = "indicator") -> DataFrame:
    """Entities whose best-covered indicator has at least ``min_periods`` periods with a value."""
    per = (obs.where(F.col("value").isNotNull()).groupBy(spec.entity, indicator)
           .agg(F.count_distinct(spec.period).alias("_n")))
    best = per.groupBy(spec.entity).agg(F.max("_n").alias("best_count"))
    return best.where(F.col("best_count") >= min_periods)


def busiest_entity(records: DataFrame, candidates: DataFrame, code: str = "countryiso3code",
                   entity: str = "entity") -> DataFrame:
    """The candidate entity with the most raw records (ties by code): one row."""
    counts = (records.select(F.trim(F.col(code)).alias(entity)).groupBy(entity).count()
              .join(candidates.select(entity).distinct(), entity, "left_semi"))
    most = counts.agg(F.max("count")).scalar()
    return counts.where(F.col("count") == most).agg(F.min(entity).alias(entity))
