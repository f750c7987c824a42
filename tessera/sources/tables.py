"""Explicit schemas of the landed source tables, typed reads and overwriting writes.

Sources are never schema-inferred: a read always states the schema, and a
source that is missing yields an empty table with its columns, so one failed
download does not stop the rebuild of the others.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INDICATOR_RECORDS = _struct(
    ("record_id", _L), ("indicator_code", _S), ("page", _I), ("countryiso3code", _S),
    ("country_value", _S), ("date", _S), ("value", _D), ("obs_status", _S),
    ("decimal", _I), ("fetched_at", T.TimestampNTZType()))

GHO_FACTS = _struct(
    ("fact_id", _L), ("indicator_code", _S), ("spatial_dim_type", _S), ("spatial_dim", _S),
    ("time_dim_type", _S), ("time_dim", _I), ("dim1", _S), ("numeric_value", _D),
    ("display_value", _S), ("low", _D), ("date_modified", T.TimestampNTZType()))

ENTITY_REGISTRY = _struct(
    ("id", _S), ("name", _S), ("region_id", _S), ("region_value", _S), ("income_level", _S),
    ("capital_city", _S), ("longitude", _D), ("latitude", _D))

WORKBOOK_CELLS = _struct(("file", _S), ("sheet", _S), ("row", _I), ("col", _I), ("text", _S))

WORKBOOK_FILES = _struct(("landing_id", _L), ("file", _S), ("landed_at", T.TimestampNTZType()),
                         ("size_bytes", _L))

ENTITY_ALIASES = _struct(("alias", _S), ("code", _S))

INDICATOR_CATALOG = _struct(
    ("indicator_code", _S), ("source", _S), ("column_name", _S), ("pillar", _S),
    ("direction", _S), ("unit", _S))

CURRENCY = _struct(("name", _S), ("code", _S), ("symbol", _S), ("approx_usd_rate", _D))
COST_OF_LIVING = _struct(
    ("monthly_rent_city_1br", _D), ("monthly_groceries", _D), ("monthly_transport", _D),
    ("monthly_utilities", _D), ("avg_monthly_salary_net", _D), ("meal_cheap_restaurant", _D))
MOVE_READINESS = _struct(
    ("visa_friction", _D), ("healthcare_access", _D), ("internet_reliability", _D),
    ("climate_risk", _D), ("safety_risk", _D))
TOURIST_SPOT = _struct(("name", _S), ("description", _S), ("type", _S),
                       ("entry_fee_usd", _D), ("best_season", _S))
ROUTE = _struct(
    ("from_iso3", _S), ("mode", _S), ("duration_hrs", _D), ("notes", _S),
    ("estimated_cost_usd", _D), ("reliability_score", _D), ("carbon_kg", _D),
    ("visa_friction", _S), ("data_source", _S), ("updated_at", _S))
TRANSPORT_INTERNAL = _struct(
    ("metro_cities", T.ArrayType(_S)), ("intercity_options", T.ArrayType(_S)),
    ("ride_hailing_apps", T.ArrayType(_S)), ("notes", _S))
DATA_QUALITY = _struct(("source", _S), ("updated_at", _S), ("confidence_score", _D),
                       ("quality_notes", _S))

PROFILES = _struct(
    ("code", _S), ("name", _S), ("capital", _S), ("population", _S), ("area_km2", _L),
    ("history", _S), ("languages", T.ArrayType(_S)), ("fun_facts", T.ArrayType(_S)),
    ("currency", CURRENCY), ("cost_of_living", COST_OF_LIVING),
    ("move_readiness", MOVE_READINESS), ("tourist_spots", T.ArrayType(TOURIST_SPOT)),
    ("fastest_routes", T.ArrayType(ROUTE)), ("transport_internal", TRANSPORT_INTERNAL),
    ("data_quality", DATA_QUALITY))

# Current value per entity, indicator and year, with the record that gave it.
CURRENT_VALUES = _struct(("entity", _S), ("indicator", _S), ("year", _I), ("value", _D),
                         ("fetched_at", T.TimestampNTZType()), ("record_id", _L))

SCHEMAS = {
    "indicator_records": INDICATOR_RECORDS,
    "gho_facts": GHO_FACTS,
    "entity_registry": ENTITY_REGISTRY,
    "workbook_cells": WORKBOOK_CELLS,
    "workbook_files": WORKBOOK_FILES,
    "entity_aliases": ENTITY_ALIASES,
    "indicator_catalog": INDICATOR_CATALOG,
    "profiles": PROFILES,
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan with an explicit schema; a missing source is an empty typed table."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that an earlier job wrote completely, or nothing."""
    return spark.read.parquet(path) if _exists(spark, posixpath.join(path, "_SUCCESS")) else None


def fingerprint(spark: SparkSession, paths) -> tuple:
    """(path, total bytes, latest modification time) per path: changes when a source changes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for path in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(conf)
        if not fs.exists(jpath):
            out.append((path, -1, -1))
            continue
        summary = fs.getContentSummary(jpath)
        latest = max((st.getModificationTime() for st in fs.listStatus(jpath)), default=0)
        out.append((path, summary.getLength(), latest))
    return tuple(out)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` (``<root>/<name>.parquet``) with its declared schema."""
    return read_table(spark, posixpath.join(root, f"{name}.parquet"), SCHEMAS[name])


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Landed table ``name`` with the columns its files have, for checks of the files themselves."""
    return spark.read.parquet(posixpath.join(root, f"{name}.parquet"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a stage output (atomic per job through the committer)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows``; of the partitions that the table has, only those among them are replaced."""
    (rows.hint("rebalance", columns[0]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))
