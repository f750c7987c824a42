"""Scalar column expressions: parsing, validation and labels.

All of these compile to Catalyst expressions, so they stay inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An entity code: three upper-case letters, optionally a hyphen and eight digits.
ENTITY_CODE_PATTERN = r"^[A-Z]{3}(-[0-9]{8})?\z"
NATION_CODE_PATTERN = r"^[A-Z]{3}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so aggregates skip it like any missing value."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_decimal(text) -> Column:
    """Trimmed text read as a finite double; anything unparsable is NULL."""
    t = F.trim(_col(text))
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value)


def digits_year(text) -> Column:
    """An all-digit year text as an int; NULL for null, empty or other text."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def is_entity_code(c) -> Column:
    """Three upper-case letters, optionally followed by a hyphen and eight digits."""
    return _col(c).rlike(ENTITY_CODE_PATTERN)


def is_nation_code(c) -> Column:
    return _col(c).rlike(NATION_CODE_PATTERN)


def readable_label(name, prefix: str = "pillar_") -> Column:
    """``pillar_safety_infra`` -> ``Safety Infra``."""
    stripped = F.regexp_replace(_col(name), "^" + prefix, "")
    return F.initcap(F.regexp_replace(stripped, "_", " "))
