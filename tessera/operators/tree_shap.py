"""Path-dependent Shapley attributions (TreeSHAP) for MLlib tree ensembles.

The ensemble's structure (splits, leaf values, node cover counts and tree
weights) is read from the model's saved Parquet node table: model parameters,
bounded by the number of trees and nodes, never by the data.  Attributions
are then computed for all rows of a batch at once inside ``mapInPandas``, so
the work is spread over the partitions of the feature table.

A leaf is reached when every feature of its path lies in an interval.  With a
feature unknown, the share of training rows that went the leaf's way stands in
for it.  The Shapley weight of a set of s out of m - 1 features is the integral
of t^s (1-t)^(m-1-s) over 0..1, so summing over all sets gives the integral of a
product with one factor per feature: a polynomial that Gauss-Legendre
quadrature integrates exactly.

Each row's attributions plus the base value (the cover-weighted mean
prediction) add up to the model's prediction for that row.
"""

from __future__ import annotations

import posixpath
import sys
from functools import cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The attribution kernel runs on executors: ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_ensemble(spark: SparkSession, model, path: str):
    """Save ``model`` under ``path`` and read back its trees as arrays.

    Returns ``(trees, weights)`` where each tree is a tuple of arrays indexed by
    node id: ``left, right, feature, threshold, value, cover`` (leaves have
    ``left = -1``).  Forests average their trees; boosting weights them.
    """
    model.write().overwrite().save(path)
    nodes = (spark.read.parquet(posixpath.join(path, "data"))
             .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild",
                     "nodeData.rightChild", "nodeData.split.featureIndex",
                     F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr"),
                     F.col("nodeData.split.numCategories").alias("ncat"),
                     F.col("nodeData.impurityStats")[0].alias("cover"))
             .collect())
    if any(r["ncat"] is not None and r["ncat"] > 0 for r in nodes):
        raise ValueError("categorical splits are not supported by this attribution kernel")
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = by_tree[tid]
        size = max(r["id"] for r in rows) + 1
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        feature = np.full(size, -1, dtype=np.int64)
        threshold = np.zeros(size)
        value = np.zeros(size)
        cover = np.zeros(size)
        for r in rows:
            i = r["id"]
            left[i], right[i], value[i], cover[i] = r["leftChild"], r["rightChild"], r["prediction"], r["cover"]
            if r["leftChild"] >= 0:
                feature[i] = r["featureIndex"]
                threshold[i] = r["thr"][0]
        trees.append((left, right, feature, threshold, value, cover))
    n = len(trees)
    is_forest = type(model).__name__.startswith("RandomForest")
    weights = [1.0 / n] * n if is_forest else [float(w) for w in model.treeWeights]
    return trees, weights


def expected_value(tree) -> float:
    """Cover-weighted mean of the leaf values (the prediction with no feature known)."""
    left, _, _, _, value, cover = tree
    leaves = left < 0
    return float(np.sum(value[leaves] * cover[leaves]) / cover[0])


def leaf_paths(tree) -> list[tuple]:
    """Per leaf: its features, the interval (low, high] of each, each one's share of rows, and the leaf's value."""
    left, right, feature, threshold, value, cover = tree
    leaves, todo = [], [(0, {})]
    while todo:
        node, path = todo.pop()
        if left[node] < 0:
            if path:
                low, high, share = (np.array(part) for part in zip(*path.values()))
                leaves.append((np.array(list(path)), low, high, share, value[node]))
            continue
        split = threshold[node]
        low, high, share = path.get(feature[node], (-np.inf, np.inf, 1.0))
        for child, bounds in ((left[node], (low, min(high, split))), (right[node], (max(low, split), high))):
            todo.append((child, path | {feature[node]: (*bounds, share * cover[child] / cover[node])}))
    return leaves


def _path_shap(inside: np.ndarray, share: np.ndarray, quadrature) -> np.ndarray:
    """Shapley values of a leaf of value 1: ``inside`` says which of its intervals hold (intervals by cases)."""
    nodes, node_weights = quadrature(len(share) // 2 + 1)
    inside, share = inside.astype(np.float64), share[:, None]
    total = np.zeros_like(inside)
    for t, node_weight in zip((nodes + 1) / 2, node_weights / 2):
        factors = share * (1 - t) + inside * t
        total += node_weight * factors.prod(axis=0) / factors
    return (inside - share) * total


def ensemble_shap(x: np.ndarray, trees, weights) -> np.ndarray:
    """Path-dependent Shapley values of the weighted trees, in the shape of ``x`` (rows by features).

    Rows only differ in which intervals of a leaf hold, so each combination is
    computed once and looked up, unless there are fewer rows than combinations.
    """
    quadrature = cache(np.polynomial.legendre.leggauss)
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros(columns.shape)
    for tree, weight in zip(trees, weights):
        for features, low, high, share, value in leaf_paths(tree):
            inside = [(columns[f] > a) & (columns[f] <= b) for f, a, b in zip(features, low, high)]
            if 1 << len(features) < len(x):
                case = np.zeros(len(x), np.min_scalar_type((1 << len(features)) - 1))
                for bit, holds in enumerate(inside):
                    case |= np.left_shift(holds, bit, dtype=case.dtype)
                case = case.astype(np.intp)
                combinations = np.arange(1 << len(features)) >> np.arange(len(features))[:, None] & 1
                values = weight * value * _path_shap(combinations, share, quadrature)
                for feature, of_case in zip(features, values):
                    phi[feature] += of_case.take(case)
            else:
                phi[features] += weight * value * _path_shap(np.array(inside), share, quadrature)
    return phi.T


def tree_attributions(model, rows: DataFrame, keys: list[str], feature_cols: list[str],
                      path: str) -> DataFrame:
    """Long attribution table: ``keys, feature, value, phi, base, prediction``.

    ``rows`` holds the keys and the raw feature columns in the model's order;
    ``path`` is where the model is saved to read its trees.
    """
    spark = rows.sparkSession
    trees, weights = read_ensemble(spark, model, path)
    base = float(sum(w * expected_value(t) for t, w in zip(trees, weights)))
    fields = [rows.schema[k] for k in keys] + [
        T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType()),
        T.StructField("phi", T.DoubleType()), T.StructField("base", T.DoubleType()),
        T.StructField("prediction", T.DoubleType())]
    names = list(feature_cols)

    def kernel(batches):
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=np.float64)
            phis = ensemble_shap(x, trees, weights)
            pred = base + phis.sum(axis=1)
            out = {k: np.repeat(pdf[k].to_numpy(), len(names)) for k in keys}
            out.update(feature=np.tile(names, len(x)), value=x.reshape(-1), phi=phis.reshape(-1),
                       base=np.full(x.size, base), prediction=np.repeat(pred, len(names)))
            yield pd.DataFrame(out)

    spread = rows.select(*keys, *[F.col(c).cast("double").alias(c) for c in names])
    return spread.mapInPandas(kernel, T.StructType(fields))
