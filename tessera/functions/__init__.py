"""Column-level helpers shared by the operators (all JVM-side expressions)."""

from tessera.functions.columns import (
    digits_year, is_entity_code, nan_to_null, parse_decimal, readable_label,
)

__all__ = ["digits_year", "is_entity_code", "nan_to_null", "parse_decimal", "readable_label"]
