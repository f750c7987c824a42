"""Hand-computed cases worked from the formulas, on small tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.columns import parse_decimal
from tessera.operators import fill, index, panel, quality, ranking, routes, sketches
from tessera.operators.features import rate_of_change
from tessera.sources.tables import PROFILES
from tessera.spec import IndexSpec, PanelSpec, Pillar

SPEC = PanelSpec(measures=("x",))


def _series(spark, values, entity="AAA", start=2000):
    rows = [(entity, start + i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "entity string, year int, x double")


def _col(df, name, order="year"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_parse_decimal(spark):
    df = spark.createDataFrame([("1.5",), ("..",), ("nan",), (None,), (" -2e3 ",), ("1,5",), ("N/A",)], "t string")
    assert [r[0] for r in df.select(parse_decimal("t")).collect()] == [1.5, None, None, None, -2000.0, None, None]


def test_collapse_mean_skips_nulls(spark):
    df = spark.createDataFrame([("A", 1, 10.0), ("A", 1, 20.0), ("A", 1, None)], "entity string, year int, value double")
    assert panel.collapse_mean(df, ["entity", "year"]).first()["value"] == 15.0


def test_fill_forward_then_backward(spark):
    df = _series(spark, [None, 2, None, 5, None])
    assert _col(fill.fill_within_entity(df, SPEC), "x") == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert _col(fill.fill_within_entity(df, SPEC, backward=False), "x") == [None, 2.0, 2.0, 5.0, 5.0]
    assert _col(fill.fill_within_entity(_series(spark, [None, None]), SPEC), "x") == [None, None]


def test_rate_of_change(spark):
    df = _series(spark, [0, 5, 10, 5])
    w = Window.partitionBy("entity").orderBy("year")
    out = df.withColumn("roc", rate_of_change(F.col("x"), F.lag("x").over(w)))
    assert _col(out, "roc") == [0.0, 0.0, 1.0, -0.5]


def test_minmax_normalize(spark):
    df = spark.createDataFrame([(2.0, 7.0), (4.0, 7.0), (10.0, 7.0)], "a double, b double")
    out = index.minmax_normalize(df, ["a", "b"]).orderBy("a").collect()
    assert [r["a"] for r in out] == [0.0, 25.0, 100.0]
    assert [r["b"] for r in out] == [50.0, 50.0, 50.0]


def test_pillar_scores_positive_negative_and_empty(spark):
    df = spark.createDataFrame([(80.0, 30.0)], "p double, n double")
    spec = IndexSpec((Pillar("one", ("p",), ("n",)), Pillar("none")), {"one": 1.0})
    row = index.pillar_scores(df, spec).first()
    assert row["pillar_one"] == 75.0 and row["pillar_none"] == 50.0


def test_reweight_clips_and_normalises_weights(spark):
    df = spark.createDataFrame([("A", 2000, 120.0, 40.0)], "entity string, year int, a double, b double")
    assert index.reweight_scores(df, SPEC, {"a": 1.0, "b": 3.0}).first()["score"] == 55.0
    assert index.reweight_scores(df, SPEC, {"a": 0.0, "b": 0.0}).first()["score"] == 0.0


def _profile(spark, **fields):
    base = {f.name: None for f in PROFILES.fields}
    base.update(code="aaa", name="Aland")
    base.update(fields)
    return spark.createDataFrame([base], PROFILES)


def test_route_enrichment(spark):
    edges = spark.createDataFrame([("AAA", 1, "BBB", "Train", 5.0), ("AAA", 2, "CCC", "Kayak", None)],
                                  "destination string, position int, from_entity string, mode string, "
                                  "duration_hrs double")
    out = routes.enrich_routes(edges).orderBy("position").collect()
    assert (out[0]["cost"], out[0]["reliability"], out[0]["carbon"]) == (112.5, 78.0, 58.0)
    assert (out[1]["cost"], out[1]["reliability"], out[1]["carbon"]) == (95.0, 62.0, 70.0)


def test_feature_gate_counts_empty_and_infinite_features(spark):
    df = spark.createDataFrame([(1.0, None, float("inf"), 1), (None, None, float("-inf"), 2)],
                               "a double, b double, c double, d int")
    assert [tuple(r) for r in quality.check_features(df, ["a", "b", "c", "d"]).collect()] == [
        ("all_null", 1, False), ("infinite", 2, False)]
    assert all(r.passed for r in quality.check_features(df, ["a", "d"]).collect())


def test_rank_mobility_takes_the_earliest_of_equal_moves(spark):
    scores = {"A": [3, 1, 3, 3], "B": [2, 2, 2, 2], "C": [1, 3, 1, None], "D": [None, None, None, 9]}
    df = spark.createDataFrame([(e, 2000 + i, None if v is None else float(v))
                                for e, values in scores.items() for i, v in enumerate(values)],
                               "entity string, year int, target_score double")
    assert sorted(tuple(r) for r in ranking.rank_mobility(df, SPEC).collect()) == [
        ("A", 2000, 2003, 1, 2, -1, -2, 2001), ("B", 2000, 2003, 2, 3, -1, -1, 2003),
        ("C", 2000, 2002, 3, 3, 0, 2, 2001), ("D", 2003, 2003, 1, 1, 0, None, None)]


def test_sketches_stay_within_their_error_bounds(spark):
    df = spark.range(40_000).selectExpr("id % 2 AS g", "id % 9000 AS entity", "cast(id AS double) AS value")
    for row in sketches.approx_distinct_per_group(df, "g", "entity").collect():
        assert abs(row.entities - 4500) <= 0.05 * 4500
    for row in sketches.approx_quantiles_per_group(df, "g", "value").collect():
        assert abs(row.p50 - 20_000) <= 10 and abs(row.p90 - 36_000) <= 10
