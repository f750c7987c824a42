"""TreeSHAP against brute-force Shapley values, and additivity on fitted MLlib models."""

from __future__ import annotations

import itertools
import math
import posixpath

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from tessera.operators import tree_shap


def _conditional(tree, x, known, node=0):
    left, right, feature, threshold, value, cover = tree
    if left[node] < 0:
        return value[node]
    d = feature[node]
    if d in known:
        nxt = left[node] if x[d] <= threshold[node] else right[node]
        return _conditional(tree, x, known, nxt)
    return (cover[left[node]] * _conditional(tree, x, known, left[node])
            + cover[right[node]] * _conditional(tree, x, known, right[node])) / cover[node]


def _brute_force(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for r in range(m):
            for s in itertools.combinations(others, r):
                w = math.factorial(r) * math.factorial(m - r - 1) / math.factorial(m)
                phi[i] += w * (_conditional(tree, x, set(s) | {i}) - _conditional(tree, x, set(s)))
    return phi


def test_tree_shap_matches_brute_force():
    # A made-up depth-3 tree over 3 features, reusing feature 0 on one path.
    left = np.array([1, 3, 5, -1, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, -1, -1])
    feature = np.array([0, 1, 0, -1, -1, -1, -1])
    threshold = np.array([0.5, 1.5, 2.5, 0, 0, 0, 0])
    value = np.array([0, 0, 0, 1.0, -2.0, 4.0, 7.5])
    cover = np.array([100.0, 40.0, 60.0, 10.0, 30.0, 25.0, 35.0])
    tree = (left, right, feature, threshold, value, cover)
    rows = np.array([[0.0, 1.0, 9.0], [0.0, 2.0, 9.0], [1.0, 0.0, 0.0], [3.0, 5.0, 1.0], [0.5, 1.5, 2.5]])
    for x, phi in zip(rows, tree_shap.ensemble_shap(rows, [tree], [1.0])):
        assert np.allclose(phi, _brute_force(tree, x, 3), atol=1e-12)
        assert math.isclose(tree_shap.expected_value(tree) + phi.sum(), _conditional(tree, x, {0, 1, 2}))


def test_each_combination_of_a_leaf_is_computed_once(monkeypatch):
    # A made-up tree with two splits: 5,000 rows differ in at most four ways.
    tree = tuple(np.array(part) for part in ([1, -1, 3, -1, -1], [2, -1, 4, -1, -1], [0, -1, 1, -1, -1],
                                             [0.5, 0, 0.5, 0, 0], [0, 1.0, 0, 2.0, 4.0], [10.0, 4.0, 6.0, 5.0, 1.0]))
    computed, path_shap = [], tree_shap._path_shap
    monkeypatch.setattr(tree_shap, "_path_shap", lambda inside, *rest: computed.append(inside.shape[1])
                        or path_shap(inside, *rest))
    rows = np.random.default_rng(5).random((5000, 2))
    found = tree_shap.ensemble_shap(rows, [tree], [1.0])
    assert max(computed) == 4
    assert np.allclose(found[:50], [_brute_force(tree, x, 2) for x in rows[:50]], atol=1e-12)


def test_attributions_add_up_to_mllib_predictions(spark, scratch_dir):
    rng = np.random.default_rng(3)
    rows = [(f"E{i:03d}", 2000 + i % 5, *map(float, rng.normal(size=4))) for i in range(200)]
    df = spark.createDataFrame(rows, "entity string, year int, a double, b double, c double, d double")
    df = df.withColumn("target_score", df.a * 2 + (df.b > 0).cast("double") * 3 + df.c * df.d)
    feats = ["a", "b", "c", "d"]
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(df)
    for i, est in enumerate((GBTRegressor(labelCol="target_score", maxIter=8, maxDepth=3, seed=42),
                             RandomForestRegressor(labelCol="target_score", numTrees=6, maxDepth=4, seed=42))):
        model = est.fit(data)
        attr = tree_shap.tree_attributions(model, df, ["entity", "year"], feats,
                                           posixpath.join(scratch_dir, f"shap-model-{i}"))
        sums = attr.groupBy("entity").agg(F.sum("phi").alias("s"), F.first("prediction").alias("p"))
        got = {r["entity"]: (r["s"], r["p"]) for r in sums.collect()}
        preds = {r["entity"]: r["prediction"] for r in model.transform(data).collect()}
        base = attr.first()["base"]
        for e, (s, p) in got.items():
            assert abs(base + s - preds[e]) < 1e-6 and abs(p - preds[e]) < 1e-6
