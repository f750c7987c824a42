"""The gated rebuild: reruns reuse finished stages and a resumed run gives the same tables."""

from __future__ import annotations

import os
import posixpath

import pytest

from tessera.operators import quality
from tessera.operators.quality import QualityGateError
from tessera.plans.pipelines import refresh_full_rebuild, run_folder
from tessera.spec import PanelSpec
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_and_resume(spark, scratch_dir):
    root, out = data_dir("sf0.01"), posixpath.join(scratch_dir, "rebuild")
    first_log, second_log, third_log = [], [], []
    first = _rows(refresh_full_rebuild(spark, root, out, report=first_log))
    assert "scores/index" in first_log and "panel/raw" in first_log
    assert _rows(refresh_full_rebuild(spark, root, out, report=second_log)) == first
    assert second_log == []
    # Simulate a run stopped before the score stage finished.
    os.remove(posixpath.join(run_folder(spark, root, out), "scores/index/_SUCCESS"))
    assert _rows(refresh_full_rebuild(spark, root, out, report=third_log)) == first
    assert "scores/index" in third_log and "panel/raw" not in third_log


def test_score_gate_reports_each_check(spark):
    scores = spark.createDataFrame([("A", 2000, 50.0), ("A", 2000, 60.0), ("B", 2000, 101.0)],
                                   "entity string, year int, target_score double")
    checks = {r["check"]: r["violations"] for r in quality.check_scores(scores, PanelSpec()).collect()}
    assert checks == {"bounds": 1, "unique_key": 1, "min_entities": 38}
    with pytest.raises(QualityGateError, match="bounds, min_entities, unique_key"):
        quality.enforce(quality.check_scores(scores, PanelSpec()).orderBy("check"), "scores")
