"""Approximate aggregates with stated error bounds (mergeable sketches).

Both use Spark's partial aggregation: HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary for quantiles, so a hot key costs one sketch per
map task, not one row per record in a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, col: str, rsd: float = 0.01,
                              name: str = "entities") -> DataFrame:
    """Approximate distinct count of ``col`` per group (relative std. deviation ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias(name))


def approx_quantiles_per_group(df: DataFrame, group: str, col: str, quantiles=(0.5, 0.9),
                               accuracy: int = 10_000, names=("p50", "p90")) -> DataFrame:
    """Approximate quantiles of ``col`` per group; rank error at most ``1/accuracy`` of n."""
    q = F.percentile_approx(col, list(quantiles), accuracy)
    out = df.groupBy(group).agg(q.alias("_q"))
    return out.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
