"""Supervised models on the feature table with time-aware validation (MLlib).

The model matrix is the feature table with the composite score as label,
assembled into one vector column.  Boosted trees and forests are MLlib
estimators, so every fit is a distributed job over the rows.  Hyper-parameter
search draws seeded random parameter sets and evaluates them on expanding
time folds; independent trials are submitted concurrently from a thread pool
(Spark schedules their jobs side by side).  The chosen model is persisted as a
``PipelineModel`` with its feature order, parameters and held-out metrics.
"""

from __future__ import annotations

import json
import math
import posixpath
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.evaluation import regression_metrics
from tessera.session import cut_lineage
from tessera.spec import SEED, TEST_START, TRAIN_END, PanelSpec

LABEL = "target_score"
FEATURES = "features"

# Boosting search space: (name, kind, low, high); "log" draws uniformly in log space.
BOOSTING_SPACE = (
    ("n_estimators", "int", 100, 1000), ("max_depth", "int", 2, 8),
    ("learning_rate", "log", 0.01, 0.3), ("subsample", "float", 0.5, 1.0),
    ("colsample_bytree", "float", 0.5, 1.0), ("min_child_weight", "int", 1, 10),
    ("reg_alpha", "log", 1e-5, 10.0), ("reg_lambda", "log", 1e-5, 10.0),
)
# Forest search space; max_features is categorical.
FOREST_SPACE = (
    ("n_estimators", "int", 100, 500), ("max_depth", "int", 3, 15),
    ("min_samples_split", "int", 2, 20), ("min_samples_leaf", "int", 1, 10),
    ("max_features", "choice", ("sqrt", "log2", 0.5, 0.8), None),
)
STACK_TRIGGER_R2 = 0.85


def model_table(features: DataFrame, scores: DataFrame, spec: PanelSpec, feature_cols: list[str],
                label: str = LABEL) -> DataFrame:
    """Feature rows with the label and one assembled feature vector (order kept).

    The joined rows are stored, as every fit reads them several times.
    """
    joined = features.join(scores.select(*spec.keys, F.col(label).alias(label)), spec.keys)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol=FEATURES, handleInvalid="keep")
    return assembler.transform(cut_lineage(joined.where(F.col(label).isNotNull())))


def one_partition_a_core(rows: DataFrame) -> DataFrame:
    """``rows`` in no more partitions than the cluster has cores, without a shuffle.

    Growing a tree takes a job per level, in which each partition hands on sums for
    all open nodes.  More partitions than cores only add tasks and sums.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def fit(estimator, rows: DataFrame):
    """``estimator`` fitted to ``rows``."""
    return estimator.fit(one_partition_a_core(rows))


def sample_params(space, n: int, seed: int = SEED) -> list[dict]:
    """``n`` seeded random parameter sets from a search space."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        p = {}
        for name, kind, lo, hi in space:
            if kind == "int":
                p[name] = int(rng.integers(lo, hi + 1))
            elif kind == "float":
                p[name] = float(rng.uniform(lo, hi))
            elif kind == "log":
                p[name] = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
            else:
                p[name] = lo[int(rng.integers(0, len(lo)))]
        out.append(p)
    return out


def _subset_strategy(value) -> str:
    return value if isinstance(value, str) else repr(float(value))


def boosted_trees(params: dict, seed: int = SEED, validation_col: str | None = None) -> GBTRegressor:
    """Squared-error gradient-boosted trees with MLlib names for the parameters.

    ``n_estimators -> maxIter``, ``learning_rate -> stepSize``, ``subsample ->
    subsamplingRate``, ``min_child_weight -> minInstancesPerNode``,
    ``colsample_bytree -> featureSubsetStrategy`` (per node).  L1/L2 leaf
    penalties have no MLlib counterpart and are recorded only.
    """
    gbt = GBTRegressor(featuresCol=FEATURES, labelCol=LABEL, lossType="squared", seed=seed,
                       maxIter=int(params["n_estimators"]), maxDepth=int(params["max_depth"]),
                       stepSize=float(params["learning_rate"]),
                       subsamplingRate=float(params["subsample"]),
                       minInstancesPerNode=int(params["min_child_weight"]),
                       featureSubsetStrategy=_subset_strategy(params["colsample_bytree"]))
    if validation_col:
        gbt = gbt.setValidationIndicatorCol(validation_col)
    return gbt


def random_forest(params: dict, seed: int = SEED) -> RandomForestRegressor:
    """Regression forest: ``n_estimators -> numTrees``, ``min_samples_leaf ->
    minInstancesPerNode``, ``max_features -> featureSubsetStrategy``."""
    return RandomForestRegressor(featuresCol=FEATURES, labelCol=LABEL, seed=seed,
                                 numTrees=int(params["n_estimators"]),
                                 maxDepth=int(params["max_depth"]),
                                 minInstancesPerNode=int(params["min_samples_leaf"]),
                                 featureSubsetStrategy=_subset_strategy(params["max_features"]))


def rmse(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> float:
    return regression_metrics(pred, label, prediction).first()["rmse"]


def _fold_frames(table: DataFrame, folds: DataFrame, fold: int, period: str):
    f = folds.where(F.col("fold") == fold)
    train = table.join(F.broadcast(f.where("role = 'train'").select(period)), period, "left_semi")
    val = table.join(F.broadcast(f.where("role = 'validate'").select(period)), period, "left_semi")
    return train, val


def tune_boosted_trees(table: DataFrame, folds: DataFrame, spec: PanelSpec, n_trials: int = 100,
                       seed: int = SEED, parallelism: int = 8) -> DataFrame:
    """Random search scored by RMSE on the last fold, with early stopping on it.

    Early stopping uses MLlib's validation indicator (training stops once the
    validation loss stops improving by ``validationTol``).  Returns one row per
    trial: ``trial, params (JSON), rmse``.
    """
    spark = table.sparkSession
    last = folds.agg(F.max("fold")).first()[0]
    train, val = _fold_frames(table, folds, last, spec.period)
    both = (train.withColumn("_is_val", F.lit(False)).unionByName(val.withColumn("_is_val", F.lit(True)))
            .cache())
    val = val.cache()
    trials = sample_params(BOOSTING_SPACE, n_trials, seed)

    def run(i):
        model = fit(boosted_trees(trials[i], seed, "_is_val"), both)
        return i, json.dumps(trials[i], sort_keys=True), rmse(model.transform(val))

    with ThreadPoolExecutor(max(1, parallelism)) as pool:
        rows = list(pool.map(run, range(n_trials)))
    both.unpersist()
    val.unpersist()
    return spark.createDataFrame(rows, "trial int, params string, rmse double")


def cross_validated_rmse(estimator, table: DataFrame, folds: DataFrame, spec: PanelSpec) -> float:
    """Unweighted mean of per-fold validation RMSE over the expanding folds."""
    scores = []
    for (fold,) in folds.select("fold").distinct().orderBy("fold").collect():
        train, val = _fold_frames(table, folds, fold, spec.period)
        scores.append(rmse(fit(estimator, train).transform(val)))
    return float(np.mean(scores))


def tune_random_forest(table: DataFrame, folds: DataFrame, spec: PanelSpec, n_trials: int = 50,
                       seed: int = SEED, parallelism: int = 8) -> DataFrame:
    """Random search scored by mean RMSE over all expanding folds."""
    spark = table.sparkSession
    cached = table.cache()
    trials = sample_params(FOREST_SPACE, n_trials, seed)

    def run(i):
        return i, json.dumps(trials[i], sort_keys=True), cross_validated_rmse(
            random_forest(trials[i], seed), cached, folds, spec)

    with ThreadPoolExecutor(max(1, parallelism)) as pool:
        rows = list(pool.map(run, range(n_trials)))
    cached.unpersist()
    return spark.createDataFrame(rows, "trial int, params string, rmse double")


def best_params(trials: DataFrame) -> dict:
    """Parameters of the trial with the lowest RMSE (ties by trial number)."""
    row = trials.orderBy(F.col("rmse").asc_nulls_last(), "trial").first()
    return json.loads(row["params"])


def split_rows(table: DataFrame, spec: PanelSpec, train_end: int = TRAIN_END, test_start: int = TEST_START):
    p = F.col(spec.period)
    return table.where(p <= train_end), table.where(p >= test_start)


def held_out_metrics(model, test: DataFrame, name: str) -> DataFrame:
    m = regression_metrics(model.transform(test), LABEL, "prediction")
    return m.select(F.lit(name).alias("model"), "n", "rmse", "mae", "r2")


def fit_stack(table: DataFrame, folds: DataFrame, spec: PanelSpec, bases: dict, reg: float = 1.0):
    """Ridge on out-of-fold predictions of the base models (validation rows only).

    Returns a ``Stack`` holding the refitted bases and the ridge.  The ridge
    penalty ``reg`` is the sum-of-squares weight; MLlib scales it by the row count.
    """
    parts = None
    for (fold,) in folds.select("fold").distinct().orderBy("fold").collect():
        train, val = _fold_frames(table, folds, fold, spec.period)
        fold_pred = val.select(*spec.keys, LABEL)
        for name, est in bases.items():
            p = fit(est, train).transform(val).select(*spec.keys, F.col("prediction").alias(name))
            fold_pred = fold_pred.join(p, spec.keys)
        parts = fold_pred if parts is None else parts.unionByName(fold_pred)
    n = parts.count()
    stack_in = VectorAssembler(inputCols=list(bases), outputCol="_stack_x").transform(parts)
    ridge = LinearRegression(featuresCol="_stack_x", labelCol=LABEL, elasticNetParam=0.0,
                             regParam=reg / max(n, 1), standardization=False).fit(stack_in)
    train, _ = split_rows(table, spec)
    fitted = {name: fit(est, train) for name, est in bases.items()}
    return Stack(fitted, ridge)


class Stack:
    """Base models plus a ridge over their predictions."""

    def __init__(self, bases: dict, ridge):
        self.bases, self.ridge = bases, ridge

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for name, model in self.bases.items():
            out = model.transform(out).withColumnRenamed("prediction", name)
        out = VectorAssembler(inputCols=list(self.bases), outputCol="_stack_x").transform(out)
        return self.ridge.transform(out).drop("_stack_x", *self.bases)


def persist_model(model, feature_cols: list[str], params: dict, metrics: DataFrame, path: str) -> None:
    """Save the fitted pipeline, its feature order, parameters and held-out metrics."""
    spark = metrics.sparkSession
    model.write().overwrite().save(posixpath.join(path, "model"))
    meta = spark.createDataFrame([(json.dumps(feature_cols), json.dumps(params, sort_keys=True))],
                                 "feature_order string, params string")
    meta.write.mode("overwrite").json(posixpath.join(path, "meta"))
    metrics.write.mode("overwrite").json(posixpath.join(path, "metrics"))


def load_model(spark: SparkSession, path: str):
    """Reload a persisted pipeline and its feature order."""
    meta = spark.read.json(posixpath.join(path, "meta")).first()
    return PipelineModel.load(posixpath.join(path, "model")), json.loads(meta["feature_order"])


def pipeline_for(estimator, feature_cols: list[str]) -> Pipeline:
    """Assembler + estimator, so a saved model scores raw feature rows."""
    return Pipeline(stages=[VectorAssembler(inputCols=feature_cols, outputCol=FEATURES,
                                            handleInvalid="keep"), estimator])
