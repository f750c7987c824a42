"""Validation of landed indicator sources into typed long observations.

Each source is validated in one pass: every row gets the first reason it
fails (or none), kept rows become observations and the rest go to a
quarantine table with their reason.  The catalog is a fixed, small table and
is broadcast explicitly.  The entity registry grows with the data, so its
join carries no hint: Spark broadcasts it only while its measured size stays
under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks
at run time), and otherwise shuffles both sides and splits skewed keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import digits_year, nan_to_null
from tessera.spec import FIRST_YEAR, LAST_YEAR

@dataclass
class Validated:
    """Kept observations and the quarantined rows (original columns + ``reason``)."""

    kept: DataFrame
    rejected: DataFrame


def registry_entities(registry: DataFrame) -> DataFrame:
    """Entity dimension: non-empty trimmed ids whose region is not ``NA`` (aggregates).

    A null region passes.  ``name`` falls back to the entity code.  Should two raw
    ids trim to the same code, the one that sorts first is kept.
    """
    entity = F.trim(F.col("id"))
    rows = (registry
            .where((entity != "") & ~F.col("region_id").eqNullSafe(F.lit("NA")))
            .select(entity.alias("entity"), F.col("id"),
                    F.coalesce(F.col("name"), entity).alias("name"), F.col("region_id")))
    first = F.min_by(F.struct("name", "region_id"), F.col("id"))
    return (rows.groupBy("entity").agg(first.alias("r"))
            .select("entity", F.col("r.name").alias("name"), F.col("r.region_id").alias("region_id")))


def catalog_columns(catalog: DataFrame, source: str) -> DataFrame:
    """``indicator_code -> indicator`` (panel column name) for one source kind.

    Catalog codes are unique, so this is a plain projection.
    """
    return (catalog.where(F.col("source") == source)
            .select("indicator_code", F.col("column_name").alias("indicator")))


def _first_failure(checks: list[tuple[str, object]]):
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def validate_indicator_records(records: DataFrame, entities: DataFrame,
                               catalog: DataFrame, first_year: int = FIRST_YEAR,
                               last_year: int = LAST_YEAR) -> Validated:
    """Paged indicator records -> ``(record_id, entity, indicator, year, value, fetched_at)``.

    Kept when the trimmed code (case kept) is a registry entity, ``date`` is an
    all-digit year in range, the value is neither null nor NaN and the code is a
    paged catalog indicator.  Repeated landings of one record (same ``record_id``,
    identical rows) count once, via a hash aggregate on the kept columns;
    distinct records for the same key all stay.
    """
    ents = entities.select(F.col("entity").alias("_ent"))
    cat = F.broadcast(catalog_columns(catalog, "paged"))
    code = F.trim(F.col("countryiso3code"))
    year = digits_year(F.col("date"))
    value = nan_to_null(F.col("value"))
    joined = (records
              .withColumns({"_code": code, "_year": year, "_value": value})
              .join(ents, F.col("_code") == F.col("_ent"), "left")
              .join(cat, "indicator_code", "left"))
    reason = _first_failure([
        ("unknown_entity", F.col("_ent").isNotNull()),
        ("bad_year", F.col("_year").between(first_year, last_year)),
        ("missing_value", F.col("_value").isNotNull()),
        ("unknown_indicator", F.col("indicator").isNotNull()),
    ])
    flagged = joined.withColumn("reason", reason)
    kept = (flagged.where(F.col("reason").isNull())
            .select("record_id", F.col("_code").alias("entity"), "indicator",
                    F.col("_year").alias("year"), F.col("_value").alias("value"), "fetched_at")
            .distinct())
    rejected = flagged.where(F.col("reason").isNotNull()).select(*records.columns, "reason")
    return Validated(kept, rejected)


def validate_gho_facts(facts: DataFrame, entities: DataFrame, catalog: DataFrame,
                       first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Validated:
    """OData facts -> ``(fact_id, entity, indicator, year, dim1, value, date_modified)``, one row per fact.

    Kept when the fact is a ``COUNTRY`` fact whose code (as sent) is a registry
    entity, the year is in range, the value is neither null nor NaN and the code
    is an OData catalog indicator.  Breakdowns (``dim1``) all stay.
    """
    ents = entities.select(F.col("entity").alias("_ent"))
    cat = F.broadcast(catalog_columns(catalog, "odata"))
    value = nan_to_null(F.col("numeric_value"))
    joined = (facts
              .join(ents, F.col("spatial_dim") == F.col("_ent"), "left")
              .join(cat, "indicator_code", "left"))
    reason = _first_failure([
        ("not_country", F.col("spatial_dim_type") == "COUNTRY"),
        ("unknown_entity", F.col("_ent").isNotNull()),
        ("bad_year", F.col("time_dim").between(first_year, last_year)),
        ("missing_value", value.isNotNull()),
        ("unknown_indicator", F.col("indicator").isNotNull()),
    ])
    flagged = joined.withColumn("reason", reason)
    kept = (flagged.where(F.col("reason").isNull())
            .select("fact_id", F.col("spatial_dim").alias("entity"), "indicator",
                    F.col("time_dim").alias("year"), "dim1", value.alias("value"), "date_modified"))
    rejected = flagged.where(F.col("reason").isNotNull()).select(*facts.columns, "reason")
    return Validated(kept, rejected)


def observed_entity_names(entities: DataFrame, observations: DataFrame) -> DataFrame:
    """Dimension rows (``entity, name``) that have at least one observation."""
    seen = observations.select("entity").distinct()
    return entities.join(seen, "entity", "left_semi").select("entity", "name")
