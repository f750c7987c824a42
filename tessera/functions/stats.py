"""Distributed statistics that must stay exact at any scale.

* ``exact_group_medians`` and ``exact_medians``: exact (interpolated) medians per
  group or column.  Passes over the table count values per histogram bucket and
  narrow each middle rank to one bucket, until it is a single value.  No task or
  driver ever holds more than the histograms.
* ``position_rank``: a positional rank (1..n, no shared ranks) over the whole
  table without an unpartitioned window: rows are range-partitioned on the
  sort key, each partition is numbered locally, and partition offsets come
  from one small count per partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tessera.session import cut_lineage

HISTOGRAM_BUCKETS = 1024


@dataclass(frozen=True)
class _Rank:
    """A wanted rank (0-based) among the ``n`` values of a group that lie in ``low`` to ``high``."""

    group: str
    rank: int
    n: int
    low: float
    high: float

    @property
    def value(self) -> float | None:
        """The value at the rank, once the bounds tell it."""
        return self.low if self.rank == 0 or self.low == self.high else self.high if self.rank == self.n - 1 else None

    @property
    def span(self) -> tuple[str, float, float]:
        return self.group, self.low, self.high

    def within(self, histogram: list[Row]) -> _Rank:
        """The same rank in the one bucket that holds it."""
        rank = self.rank
        for row in sorted(histogram, key=lambda row: row["low"]):
            if rank < row["n"]:
                return _Rank(self.group, rank, row["n"], row["low"], row["high"])
            rank -= row["n"]
        raise ValueError(f"the values of {self.group} changed between two passes")


def _narrowed(values: DataFrame, ranks: list[_Rank]) -> list[_Rank]:
    """One pass over the values: every rank in a bucket of its histogram."""
    spans = list(dict.fromkeys(rank.span for rank in ranks))
    known = values.sparkSession.createDataFrame(
        [(i, *span) for i, span in enumerate(spans)], "i int, group string, from double, to double")
    place = F.floor((F.col("value") - F.col("from")) / (F.col("to") - F.col("from")) * HISTOGRAM_BUCKETS)
    found = (values.join(F.broadcast(known), "group").where(F.col("value").between(F.col("from"), F.col("to")))
             .groupBy("i", F.least(place, F.lit(HISTOGRAM_BUCKETS - 1)).alias("bucket"))
             .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect())
    histograms = {span: [row for row in found if row["i"] == i] for i, span in enumerate(spans)}
    return [rank.within(histograms[rank.span]) for rank in ranks]


def exact_group_medians(df: DataFrame, group: str, value: str) -> dict[str, float]:
    """Exact median of ``value`` in each group (mean of the two middle values for even counts).

    Meant for few groups of any size.  Nulls and NaN do not count; a group without
    values has no median.  ``df`` is read once per pass, so it should be stored.
    """
    number = F.nanvl(F.col(value).cast("double"), F.lit(None))
    values = df.select(F.col(group).alias("group"), number.alias("value")).where("group is not null and value is not null")
    bounds = values.groupBy("group").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    ranks = [_Rank(row["group"], rank, row["n"], row["low"], row["high"]) for row in bounds.collect()
             for rank in ((row["n"] - 1) // 2, row["n"] // 2)]
    while unknown := [rank for rank in ranks if rank.value is None]:
        ranks = [rank for rank in ranks if rank.value is not None] + _narrowed(values, unknown)
    middle: dict[str, list[float]] = {}
    for rank in ranks:
        middle.setdefault(rank.group, []).append(rank.value)
    return {name: sum(found) / 2 for name, found in middle.items()}


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column; a column without values has none."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column", "value")
    return dict.fromkeys(cols) | exact_group_medians(long, "column", "value")


def position_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position in ``order`` over all rows.

    ``order`` must be a total order (end it with a unique key) for the rank to
    be deterministic.  The input is range-partitioned on the sort key (the
    partitioner samples every key column, so ties on the first key still
    split), sorted within partitions and checkpointed; positions then come from
    the partition index and row position encoded in
    ``monotonically_increasing_id`` plus per-partition offsets.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    rid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_rid", rid)
    part = F.shiftright(F.col("_rid"), 33)
    local = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = {r[0]: r[1] for r in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1))).collect()}
    if not counts:
        return ranged.withColumn(rank_col, F.lit(None).cast("long"))
    before = list(accumulate((counts.get(p, 0) for p in range(max(counts) + 1)), initial=0))
    return (tagged.withColumn(rank_col, F.get(F.lit(before), part.cast("int")) + local + F.lit(1))
            .drop("_rid"))
