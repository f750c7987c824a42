"""Gap filling within each entity's series and non-negativity clipping.

Windows are partitioned by entity and ordered by period, so one shuffle by
entity serves every measure.  Backward filling reverses the sort instead of
using an unbounded-following frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.spec import NONNEGATIVE_TOKENS, PanelSpec


def _windows(spec: PanelSpec):
    forward = (Window.partitionBy(spec.entity).orderBy(F.col(spec.period).asc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    backward = (Window.partitionBy(spec.entity).orderBy(F.col(spec.period).desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return forward, backward


def fill_within_entity(df: DataFrame, spec: PanelSpec, cols=None,
                       backward: bool = True) -> DataFrame:
    """A null takes the nearest earlier value, then (optionally) the nearest later one.

    No distance limit; an all-null series stays null.  With ``backward=False``
    only earlier periods are used, so no value leaks from the future.
    """
    cols = [c for c in (cols or spec.measures) if c in df.columns]
    forward, back = _windows(spec)
    filled = {}
    for c in cols:
        expr = F.last(F.col(c), ignorenulls=True).over(forward)
        if backward:
            expr = F.coalesce(expr, F.last(F.col(c), ignorenulls=True).over(back))
        filled[c] = expr
    return df.withColumns(filled)


def nonnegative_columns(cols, tokens=NONNEGATIVE_TOKENS) -> list[str]:
    """Measures whose name marks a rate-like quantity."""
    return [c for c in cols if any(t in c for t in tokens)]


def clip_nonnegative(df: DataFrame, cols) -> DataFrame:
    """Floor the given columns at zero; nulls stay null."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c))
                           for c in cols if c in df.columns})


def fill_and_clip(df: DataFrame, spec: PanelSpec, tokens=NONNEGATIVE_TOKENS) -> DataFrame:
    """Forward then backward fill every measure, then floor rate-like measures at zero."""
    filled = fill_within_entity(df, spec)
    return clip_nonnegative(filled, nonnegative_columns(spec.measures, tokens))

