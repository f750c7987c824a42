"""How far ranks depend on the pillar weights, over every weight setting of a slider step.

An entity's rank under a setting is 1 plus the number of entities with a higher
score.  Tasks share the work by settings and by chunks of entities: each keeps the
sorted scores of one chunk and counts the others as they stream past in batches.
So no task holds all entities, and no score is ever stored or shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.spec import PanelSpec

#: Most entities whose scores a task keeps, and the number of parts that the settings are dealt into.
CHUNK = 200_000
PARTS = 64

# The counting runs on executors: ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weight_settings(columns: int, steps: int) -> np.ndarray:
    """Every way to give the columns weights in ``1 / steps`` that add up to 1, one per row."""
    parts = [(*first, steps - sum(first)) for first in product(range(steps + 1), repeat=columns - 1) if sum(first) <= steps]
    return np.array(parts) / steps


def _score(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sums of the columns (one array each) in millionths of a point; scores lie between 0 and 100."""
    total = np.zeros(points.shape[1])
    for column, weight in zip(points, weights):
        total += weight * column
    return np.rint(total * 1e6).astype(np.int32)


def weight_sensitivity(scores: DataFrame, spec: PanelSpec, pillars: list[str], step: float = 0.05,
                       top: int = 10) -> DataFrame:
    """Per entity: best_rank, worst_rank, mean_rank, and in how many settings it is among the ``top``.

    ``scores`` has one row per entity.  Scores are rounded to 6 decimals, and equal
    ones share a rank.
    """
    entity, settings = spec.entity, weight_settings(len(pillars), round(1 / step))
    chunks = max(1, -(-scores.count() // CHUNK))

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rank the group's own rows, which come first, among the others, which are all entities."""
        weights = settings[key[0].as_py()::PARTS]
        names, own, ordered = [], [], []
        for batch in batches:
            points = np.array([batch.column(p).to_numpy() for p in pillars])
            other = batch.column("other").to_numpy(zero_copy_only=False)
            if not other.all():
                names += batch.column(entity).filter(pa.array(~other)).to_pylist()
                own.append(points[:, ~other])
            if other.any():
                if not ordered:
                    own = np.concatenate(own, axis=1)
                    ordered = [np.sort(_score(own, w)) for w in weights]
                    lower = np.zeros((len(weights), len(names) + 1), dtype=np.int32)  # others by the own rows below them
                for w, mine, found in zip(weights, ordered, lower):
                    found += np.bincount(np.searchsorted(mine, _score(points[:, other], w)), minlength=len(found))
        best, worst = np.full(len(names), np.iinfo(np.int64).max), np.zeros(len(names), dtype=np.int64)
        total, among = np.zeros_like(worst), np.zeros_like(worst)
        for w, found in zip(weights, lower):
            rank = np.empty_like(worst)
            rank[np.argsort(_score(own, w))] = 1 + np.cumsum(found[:0:-1], dtype=np.int64)[::-1]
            best, worst, total, among = np.minimum(best, rank), np.maximum(worst, rank), total + rank, among + (rank <= top)
        yield pa.RecordBatch.from_pydict({
            entity: pa.array(names, pa.string()), "best": best, "worst": worst, "total": total, "among": among,
            "settings": np.full(len(names), len(weights))})

    rows = (scores.select(entity, *pillars, F.pmod(F.xxhash64(entity), F.lit(chunks)).alias("of"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(min(PARTS, len(settings)) - 1)))))
    own = rows.withColumnRenamed("of", "chunk").withColumn("other", F.lit(False))
    others = (rows.drop("of").withColumns({entity: F.lit(None).cast("string"), "other": F.lit(True)})
              .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long")))))
    dealt = own.unionByName(others).repartition(PARTS * chunks, "part", "chunk").sortWithinPartitions("part", "chunk", "other")
    found = dealt.groupBy("part", "chunk").applyInArrow(
        count, f"{entity} string, best long, worst long, total long, among long, settings long")
    return found.groupBy(entity).agg(
        F.min("best").alias("best_rank"), F.max("worst").alias("worst_rank"),
        (F.sum("total") / F.sum("settings")).alias("mean_rank"), F.sum("among").alias("top_ten"))
