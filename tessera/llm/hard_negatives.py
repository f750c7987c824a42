"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of vectors of whole numbers.  Two searches run over all
rows, first for each anchor's positives, then for the negatives in a band of
scores below each positive.

Rows are ranked by length and cut into buckets, so a bucket's vectors are about
equally long.  A bucket can only score above a threshold where the angle to the
anchor is small enough, and that bounds each coordinate of the vector's direction.
Every bucket keeps a sorted list per coordinate; the feasible ranges of the
anchor's largest coordinates are cut out of these lists and intersected, and only
the rows left are scored.  Where the ranges leave most of a bucket, as with
low thresholds, its rows are scored as one block.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.stats import position_rank
from tessera.session import cut_lineage

# workers get this module's functions with the tasks and need no installed library
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKET_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 12
#: Anchors scored together, and rows of each bucket that give them a first threshold.
ANCHORS_AT_ONCE, FIRST_ROWS = 256, 512
FOCUS = 4
#: Share of a bucket above which its rows are scored as one block.
DENSE = 1 / 16
ROUNDING = 1e-9


def scaled_vectors(rows: DataFrame, scale: int = 256, *, row_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """(id, label, vector, length): components become ``floor(scale * x)``.

    Rows take no part if their id, label or vector is null, or any component is
    null, NaN or infinite.  Of rows that share an id the smallest counts.
    """
    known = rows.select(F.col(row_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return (known.dropna().where(finite).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("id", "row.label", F.col("row.vector").alias("vector"))
            .withColumn("vector", whole).withColumn("length", length))


def feasible(focus: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that a coordinate can have in a direction whose cosine with the anchor's is at least ``cosine``."""
    own, turn = np.arccos(np.clip(focus, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    return np.cos(np.minimum(own + turn, np.pi)) - ROUNDING, np.cos(np.maximum(own - turn, 0)) + ROUNDING


class Bucket:
    """Rows of similar length, with the sorted list of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.longest = lengths.max()
        self.directions = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray | None]]:
        """Per anchor: whether any row can reach its threshold, and the rows that may (None: too many to list)."""
        lengths = np.sqrt((anchors.astype(float) ** 2).sum(1))
        reach = np.maximum(lengths * self.longest, ROUNDING)
        cosines = np.where(thresholds > 0, thresholds / reach, -1.0)
        focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
        low, high = feasible(np.take_along_axis(anchors, focus, 1) / np.maximum(lengths, 1)[:, None], cosines[:, None])
        first, last = np.empty(focus.shape, int), np.empty(focus.shape, int)
        for coordinate in np.unique(focus):
            at = focus == coordinate
            first[at] = np.searchsorted(self.sorted[:, coordinate], low[at], "left")
            last[at] = np.searchsorted(self.sorted[:, coordinate], high[at], "right")
        sizes, lists = last - first, []
        for anchor, narrowest in enumerate(sizes.argmin(1)):
            if sizes[anchor, narrowest] > DENSE * len(self.ids):
                lists.append(None)
                continue
            rows = self.order[first[anchor, narrowest]:last[anchor, narrowest], focus[anchor, narrowest]]
            values = self.directions[np.ix_(rows, focus[anchor])]
            lists.append(rows[((values >= low[anchor]) & (values <= high[anchor])).all(1)])
        return cosines <= 1 + ROUNDING, lists

    def search(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
               same_label: bool, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, band, row, score) of the best ``count`` rows in every band of scores of every anchor.

        ``low`` and ``high`` have a column per band.
        """
        def fits(of_anchor, of_row):
            return (((labels[of_anchor] == self.labels[of_row]) == same_label) & (ids[of_anchor] != self.ids[of_row]))

        # a few rows from all over the bucket show which scores are good enough
        some = np.linspace(0, len(self.ids) - 1, min(FIRST_ROWS, len(self.ids)), dtype=int)
        scores, floors = anchors @ self.vectors[some].T, low.copy()
        allowed = fits(np.arange(len(ids))[:, None], some[None])
        if len(some) >= count:
            for band in range(low.shape[1]):
                inside = allowed & (scores >= low[:, band, None]) & (scores <= high[:, band, None])
                best = np.partition(np.where(inside, scores, -np.inf), -count, axis=1)[:, -count]
                floors[:, band] = np.maximum(floors[:, band], best)

        reachable, lists = self.candidates(anchors, floors.min(1))
        blocks = np.array([found is None for found in lists]) & reachable
        of_block = np.flatnonzero(blocks)
        scores = anchors[of_block] @ self.vectors.T
        anchor, row = np.nonzero((scores >= floors[of_block].min(1)[:, None]) & (scores <= high[of_block].max(1)[:, None]))
        found = [(of_block[anchor], row, scores[anchor, row])]
        for anchor in np.flatnonzero(reachable & ~blocks):
            rows = lists[anchor]
            found.append((np.full(len(rows), anchor), rows, self.vectors[rows] @ anchors[anchor]))
        anchor, row, score = map(np.concatenate, zip(*found))
        fit = fits(anchor, row)
        anchor, row, score = anchor[fit], row[fit], score[fit]
        results = []
        for band in range(low.shape[1]):
            inside = np.flatnonzero((score >= floors[anchor, band]) & (score <= high[anchor, band]))
            inside = inside[np.lexsort((self.ids[row[inside]], -score[inside], anchor[inside]))]
            starts = np.searchsorted(anchor[inside], anchor[inside], "left")
            inside = inside[np.arange(len(inside)) - starts < count]
            results.append((anchor[inside], np.full(len(inside), band), row[inside], score[inside]))
        return tuple(map(np.concatenate, zip(*results)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones go on with zeros."""
    sizes = np.array([len(value) for value in column], int)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < sizes[:, None]] = np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks])
    return matrix


def _search(same_label: bool, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Arrow step: the best rows of one bucket for the anchors of one block."""
    def step(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["anchor_id", "band", "id", "score"]
        if not anchors.num_rows or not rows.num_rows:
            return pa.table([pa.array([], pa.int64())] * 4, names)
        width = max(len(value) for column in (anchors["vector"], rows["vector"]) for value in column)
        vectors, wanted = _matrix(rows["vector"], width), _matrix(anchors["vector"], width)
        if np.abs(vectors).max(initial=0) * np.abs(wanted).max(initial=0) * width < 1 << 24:
            vectors, wanted = vectors.astype(np.float32), wanted.astype(np.float32)  # all sums are exact
        bucket = Bucket(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)
        ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        bands = max(len(value) for value in anchors["low"])
        low, high = _matrix(anchors["low"], bands), _matrix(anchors["high"], bands)
        unused = np.arange(bands) >= np.array([len(value) for value in anchors["low"]])[:, None]
        low[unused], high[unused] = np.inf, -np.inf
        found = []
        for at in range(0, len(ids), ANCHORS_AT_ONCE):
            part = slice(at, at + ANCHORS_AT_ONCE)
            anchor, band, row, score = bucket.search(ids[part], labels[part], wanted[part], low[part], high[part],
                                                     same_label, count)
            found.append((ids[part][anchor], band, bucket.ids[row], score.astype(np.int64)))
        return pa.table([pa.array(np.concatenate(column), pa.int64()) for column in zip(*found)], names)
    return step


def best_in_bands(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int) -> DataFrame:
    """(anchor_id, band, id, score, rank): the best ``count`` rows per anchor and band of scores.

    ``anchors`` has id, label, vector, and the arrays low and high with a
    value per band; ``rows`` has id, label, vector and bucket.  Every block of
    anchors meets every bucket in a task of its own.
    """
    blocks = anchors.count() // BLOCK_ANCHORS + 1
    buckets = (rows.agg(F.max("bucket")).first()[0] or 0) + 1
    place = F.pmod(F.xxhash64("id"), F.lit(blocks))
    asked = anchors.toDF(*anchors.columns).withColumn("block", place).withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    offered = rows.select("id", "label", "vector", F.col("bucket").cast("int").alias("bucket"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = (asked.groupBy("block", "bucket").cogroup(offered.groupBy("block", "bucket"))
             .applyInArrow(_search(same_label, count), "anchor_id long, band long, id long, score long"))
    best = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   band: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` is what ``scaled_vectors`` returns; ``is_anchor`` tells anchors by
    its columns.  An anchor's positives are its best rows of the same label.
    Each one's negatives are the best rows of other labels that score
    between the two percentages of the positive's score.  Higher scores come
    first, and smaller ids among equals.  Fewer rows are returned where there
    are no more; anchors without positives or negatives, and empty tables, have
    none.  Vectors of different sizes are compared as if the shorter went on
    with zeros.
    """
    ranked = position_rank(vectors, [F.desc("length"), F.asc("id")])
    rows = ranked.withColumn("bucket", F.floor((F.col("rank") - 1) / BUCKET_ROWS)).drop("rank", "length")
    anchors = rows.where(is_anchor).select("id", "label", "vector")
    everything = [F.array(F.lit(bound)).alias(name) for name, bound in (("low", -np.inf), ("high", np.inf))]
    found = cut_lineage(best_in_bands(anchors.select("*", *everything), rows, True, positives))

    bounds = [F.ceil(F.col("score") * band[0] / 100), F.floor(F.col("score") * band[1] / 100)]
    # an anchor has few positives; their order numbers the bands
    wanted = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", *(b.cast("double").alias(n) for n, b in zip(("low", "high"), bounds)))))
        .alias("bands")).select("id", F.col("bands.low").alias("low"), F.col("bands.high").alias("high"))
    negative = best_in_bands(anchors.join(wanted, "id"), rows, False, negatives)
    return (negative.select("anchor_id", (F.col("band") + 1).cast("int").alias("of"), "rank",
                            F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(found.select("anchor_id", F.col("rank").alias("of"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score")), ["anchor_id", "of"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
