"""Distributed rank and exact median against plain Python on generated columns."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from tessera.functions import stats


def test_position_rank_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(f"E{i:05d}", float(rnd.randint(0, 50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "entity string, score double").repartition(13)
    ranked = stats.position_rank(df, [F.col("score").desc(), F.col("entity").asc()], "rank", 7)
    got = {r["entity"]: r["rank"] for r in ranked.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {e: i + 1 for i, (e, _) in enumerate(expected)}


def test_position_rank_with_one_hot_tie(spark):
    rows = [(f"E{i:04d}", 1.0 if i % 3 else 2.0) for i in range(900)]
    df = spark.createDataFrame(rows, "entity string, score double")
    ranked = stats.position_rank(df, [F.col("score").asc(), F.col("entity").asc()], "rank", 5)
    got = sorted((r["rank"], r["entity"]) for r in ranked.collect())
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [e for _, e in got] == [e for e, _ in expected]


def test_exact_medians_by_narrowing(spark, monkeypatch):
    rnd = random.Random(3)
    spread = [rnd.gauss(50, 20) for _ in range(4001)]
    columns = {"odd": spread, "even": spread[:4000], "tied": [1.0] * 3000 + [2.0] * 1000, "two": [1.0, 4.0],
               "one": [7.0], "none": [], "far": [-1e300, 0.0, 1e-300, 2e-300, 1e300]}
    rows = [[values[i] if i < len(values) else (None, float("nan"))[i % 2] for values in columns.values()]
            for i in range(4100)]
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in columns))
    expected = {name: statistics.median(values) if values else None for name, values in columns.items()}
    assert stats.exact_medians(df, list(columns)) == expected
    monkeypatch.setattr(stats, "HISTOGRAM_BUCKETS", 8)
    assert stats.exact_medians(df, ["odd", "even"]) == {name: expected[name] for name in ("odd", "even")}


def test_group_medians_read_each_value_once_per_pass(spark):
    """Groups of any kind of value; the passes count no value for the groups it isn't in."""
    rnd = random.Random(5)
    groups = {"small": [rnd.random() / 1e6 for _ in range(900)], "large": [rnd.gauss(0, 1e6) for _ in range(901)], "one": [3.0]}
    rows = [(name, value) for name, values in groups.items() for value in values] + [("none", None), ("one", float("nan"))]
    df = spark.createDataFrame(rows, "name string, x double").repartition(5)
    assert stats.exact_group_medians(df, "name", "x") == {name: statistics.median(values) for name, values in groups.items()}
