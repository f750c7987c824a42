"""Panels from stored sums, so that new records join old ones without reading those again.

A mean can't be updated, but the total and number of its values can.  They are kept
per entity, period and indicator: far fewer rows than the records behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.panel import panel_grid
from tessera.spec import FIRST_YEAR, LAST_YEAR, PanelSpec


def value_sums(observations: DataFrame, spec: PanelSpec) -> DataFrame:
    """``(entity, period, indicator, total, n)`` of long observations."""
    return (observations.groupBy(*spec.keys, "indicator")
            .agg(F.sum("value").alias("total"), F.count("value").alias("n")))


def panel_from_sums(anchor: DataFrame, others: DataFrame, spec: PanelSpec, start: int = FIRST_YEAR,
                    end: int = LAST_YEAR) -> DataFrame:
    """The dense panel of means.  ``anchor`` holds the sums of the source that decides on the entities."""
    sums = anchor.unionByName(others).where(F.col(spec.period).between(start, end))

    def mean(measure):
        of = lambda column: F.sum(F.when(F.col("indicator") == measure, F.col(column)))
        return F.try_divide(of("total"), of("n")).alias(measure)

    wide = sums.groupBy(*spec.keys).agg(*[mean(m) for m in spec.measures])
    return panel_grid(anchor, spec, start, end).join(wide, spec.keys, "left").select(*spec.keys, *spec.measures)
