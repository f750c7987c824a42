"""What was known when, and which current values break with their series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.stats import exact_group_medians
from tessera.session import cut_lineage
from tessera.spec import PanelSpec


def observation_history(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Every value a key ever had, with the time span in which it was current.

    ``records`` has the keys, indicator, value, fetched_at and record_id.  Of records
    landed at the same time the one with the greatest id counts.  Landing the same
    value again opens no new version; a value that comes back does.  All windows
    share one sort within a key.
    """
    keys = [spec.entity, "indicator", spec.period]
    order = Window.partitionBy(*keys).orderBy("fetched_at", "record_id")
    counting = records.withColumn("_next", F.lead("fetched_at").over(order)).where("_next is null or _next > fetched_at")
    first = F.row_number().over(order) == 1
    changed = (counting.withColumn("_new", first | (F.col("value") != F.lag("value").over(order))).where("_new"))
    return changed.select(*keys, F.row_number().over(order).alias("version"), "value",
                          F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"))


def values_as_of(history: DataFrame, time: str) -> DataFrame:
    """The values that were current at a time (text of a timestamp without zone)."""
    at = F.lit(time).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def suspect_observations(current: DataFrame, indicators: list[str], spec: PanelSpec, limit: float = 3.5) -> DataFrame:
    """Current values far from the straight line between their neighbours in the series.

    The gap to the line is compared with the gaps of all values of the indicator:
    ``severity`` is its distance from their median in units of their median absolute
    deviation (scaled to match standard deviations), so units don't matter.  The ends of
    a series are never judged, nor are indicators whose deviation is 0.
    """
    series = Window.partitionBy(spec.entity, "indicator").orderBy(spec.period)
    near = {f"_{side}_{what}": step(column).over(series) for side, step in (("before", F.lag), ("after", F.lead))
            for what, column in (("period", spec.period), ("value", "value"))}
    slope = (F.col("_after_value") - F.col("_before_value")) / (F.col("_after_period") - F.col("_before_period"))
    judged = cut_lineage(
        current.where(F.col("indicator").isin(indicators)).withColumns(near)
        .where("_before_period is not null and _after_period is not null")
        .withColumn("expected", F.col("_before_value") + slope * (F.col(spec.period) - F.col("_before_period")))
        .select(spec.entity, "indicator", spec.period, "record_id", "value", "expected"))

    def per_indicator(value):
        """The median of a column expression among the values of each row's indicator."""
        medians = exact_group_medians(judged.select("indicator", value.alias("value")), "indicator", "value")
        if not medians:
            return F.lit(None).cast("double")
        return F.create_map(*[F.lit(x) for pair in medians.items() for x in pair])[F.col("indicator")]

    gap = F.col("value") - F.col("expected")
    distance = F.abs(gap - per_indicator(gap))
    severity = F.try_divide(F.lit(0.6745) * distance, per_indicator(distance))
    return judged.withColumn("severity", severity).where(F.col("severity") > limit)
