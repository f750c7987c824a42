"""Model fits on a small made-up panel whose scores follow its features."""

from __future__ import annotations

import posixpath
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import models, quality
from tessera.plans import queries
from tessera.spec import PanelSpec

SPEC = PanelSpec(measures=("a", "b", "late"))
COLUMNS = ["a", "b", "late"]


@pytest.fixture(scope="module")
def panel(spark):
    """Scores jump by 20 from 2017 on, which only the last training years show."""
    rnd = random.Random(4)
    rows = [(f"E{i:02d}", year, rnd.random(), rnd.random(), float(year >= 2017))
            for i in range(12) for year in range(2003, 2025)]
    features = spark.createDataFrame(rows, "entity string, year int, a double, b double, late double")
    return features.withColumn(models.LABEL, 10 * F.col("a") + 5 * F.col("b") + 20 * F.col("late")).cache()


@pytest.fixture(scope="module")
def table(panel):
    return models.model_table(panel.drop(models.LABEL), panel, SPEC, COLUMNS)


def test_fits_read_stored_rows_in_a_partition_a_core(spark, panel):
    class Partitions:
        def fit(self, rows):
            return rows.rdd.getNumPartitions()

    assert models.fit(Partitions(), panel.repartition(40)) == spark.sparkContext.defaultParallelism
    joined = models.model_table(panel.drop(models.LABEL), panel, SPEC, COLUMNS)
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()


def test_persisted_model_scores_as_before(spark, panel, scratch_dir):
    forest = models.random_forest(queries.FIT_FOREST | {"n_estimators": 5, "max_depth": 4})
    fitted = models.pipeline_for(forest, COLUMNS).fit(panel)
    metrics = models.held_out_metrics(fitted, panel, "forest")
    path = posixpath.join(scratch_dir, "persisted-forest")
    models.persist_model(fitted, COLUMNS, queries.FIT_FOREST, metrics, path)
    loaded, order = models.load_model(spark, path)
    assert order == COLUMNS
    score = lambda model: [r[0] for r in model.transform(panel).orderBy(*SPEC.keys).select("prediction").collect()]
    assert score(loaded) == score(fitted)


def test_model_gate(spark):
    """Made-up metrics above, at and below the floor, and missing ones."""
    metrics = spark.createDataFrame([("a", 0.9), ("b", 0.7), ("c", 0.69), ("d", None)], "model string, r2 double")
    found = quality.check_model(metrics).collect()
    assert [(row.violations, row.passed) for row in found] == [(0, True), (0, True), (1, False), (1, False)]
