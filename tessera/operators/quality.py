"""Data-quality gates: each returns ``(check, violations, passed)`` rows.

A gate is one aggregate pass over its table.  ``enforce`` turns failed checks
into an exception so a pipeline stops before writing downstream tables.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import digits_year, is_entity_code
from tessera.spec import FIRST_YEAR, LAST_YEAR, PanelSpec


class QualityGateError(RuntimeError):
    """Raised when a quality gate has a failing check."""


def _long_checks(stats: DataFrame, names) -> DataFrame:
    long = stats.unpivot([], list(names), "check", "violations")
    return long.select("check", F.col("violations").cast("long").alias("violations"),
                       (F.col("violations") == 0).alias("passed"))


def check_raw(records: DataFrame, code: str = "countryiso3code", date: str = "date",
              value: str = "value", first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Required columns, non-null well-formed keys and years in range."""
    required = [code, date, value]
    missing = sum(1 for c in required if c not in records.columns)
    t = F.trim(F.col(code)) if code in records.columns else F.lit(None).cast("string")
    y = digits_year(F.col(date)) if date in records.columns else F.lit(None).cast("int")
    stats = records.agg(
        F.lit(missing).cast("long").alias("columns"),
        F.count_if(t.isNull() | (t == "")).alias("key_null"),
        F.count_if(t.isNotNull() & (t != "") & ~is_entity_code(t)).alias("key_format"),
        F.count_if(~F.coalesce(y.between(first_year, last_year), F.lit(False))).alias("year_range"))
    return _long_checks(stats, ["columns", "key_null", "key_format", "year_range"])


def check_observations(observations: DataFrame, first_year: int = FIRST_YEAR,
                       last_year: int = LAST_YEAR) -> DataFrame:
    """Validated observations exist, with well-formed entities and years in range."""
    needed = {"entity", "year", "value"}
    if missing := needed - set(observations.columns):
        return observations.sparkSession.createDataFrame(
            [("columns", len(missing), False)], "check string, violations long, passed boolean")
    return _long_checks(observations.agg(
        (F.count("*") == 0).cast("long").alias("rows"),
        F.count_if(~F.coalesce(is_entity_code(F.col("entity")), F.lit(False))).alias("key_format"),
        F.count_if(~F.coalesce(F.col("year").between(first_year, last_year), F.lit(False))).alias("year_range")),
        ["rows", "key_format", "year_range"])


def check_features(features: DataFrame, columns: list[str]) -> DataFrame:
    """No feature null on every row and no infinite value, in one pass over the wide table."""
    empty = [(F.count(c) == 0).cast("long") for c in columns]
    infinite = [F.count_if(F.abs(c) == float("inf")) for c in columns]
    return _long_checks(features.agg(reduce(add, empty).alias("all_null"), reduce(add, infinite).alias("infinite")),
                        ["all_null", "infinite"])


def check_scores(scores: DataFrame, spec: PanelSpec, score: str = "target_score",
                 lo: float = 0.0, hi: float = 100.0, min_entities: int = 40) -> DataFrame:
    """Scores in bounds, unique keys and at least ``min_entities`` entities."""
    s = F.col(score)
    bounds = scores.agg(F.count_if(s.isNull() | (s < lo) | (s > hi))).scalar()
    dupes = (scores.groupBy(*spec.keys).count().where(F.col("count") > 1)
             .agg(F.count(F.lit(1))).scalar())
    n_ent = scores.agg(F.count_distinct(spec.entity)).scalar()
    stats = scores.sparkSession.range(1).select(
        bounds.alias("bounds"), dupes.alias("unique_key"),
        F.greatest(F.lit(0), F.lit(min_entities) - n_ent).alias("min_entities"))
    return _long_checks(stats, ["bounds", "unique_key", "min_entities"])


def check_model(metrics: DataFrame, min_r2: float = 0.70, r2: str = "r2") -> DataFrame:
    """Held-out R2 at or above the floor (violations = 1 when it is not)."""
    bad = F.coalesce(F.col(r2) < min_r2, F.lit(True)).cast("long")
    return metrics.select(F.lit("r2_floor").alias("check"), bad.alias("violations"),
                          (bad == 0).alias("passed"), F.col(r2).alias("r2"))


def enforce(checks: DataFrame, stage: str = "") -> None:
    """Raise ``QualityGateError`` listing every failed check."""
    failed = [r["check"] for r in checks.where(~F.col("passed")).select("check").collect()]
    if failed:
        raise QualityGateError(f"quality gate {stage!r} failed: {', '.join(failed)}")
