"""Histories, suspect values, contributions and incremental refreshes, on made-up series and the smallest tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators import contributions, history
from tessera.plans import queries
from tessera.spec import PanelSpec
from tests.conftest import data_dir

SPEC = PanelSpec()
START = datetime(2024, 1, 1)
RECORDS = "entity string, indicator string, year int, value double, fetched_at timestamp_ntz, record_id long"


def landed(values):
    """Records of one key; each value comes with the day of its landing and its record id."""
    return [("AAA", "x", 2020, value, START + timedelta(days=day), record) for value, day, record in values]


def test_history_opens_a_version_only_for_another_value(spark):
    rows = landed([(3.0, 9, 9), (1.0, 0, 1), (1.0, 2, 2), (2.0, 4, 3), (7.0, 6, 4), (1.0, 6, 5)])
    found = history.observation_history(spark.createDataFrame(rows, RECORDS), SPEC).orderBy("version").collect()
    assert [(r.version, r.value, (r.valid_from - START).days) for r in found] == [(1, 1.0, 0), (2, 2.0, 4), (3, 1.0, 6), (4, 3.0, 9)]
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]


@pytest.mark.parametrize("time", ["2023-01-01 00:00:00", "2024-08-01 00:00:00", "2030-01-01 00:00:00"])
def test_history_gives_back_any_past_state(spark, time):
    records = queries.ingest_indicator_records(spark, data_dir("sf0.001"))
    then = records.where(F.col("fetched_at") <= F.lit(time).cast("timestamp_ntz"))
    keys = ["entity", "indicator", "year"]
    expected = then.groupBy(*keys).agg(F.max_by("value", F.struct("fetched_at", "record_id")).alias("value"))
    found = history.values_as_of(history.observation_history(records, SPEC), time).select(*keys, "value")
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_suspect_values_do_not_depend_on_units(spark):
    """Two made-up indicators, one a thousandfold of the other, with one outlier; a straight line has no spread."""
    series = [(year, (year % 3) * 0.1 + (50 if year == 2010 else 0)) for year in range(2000, 2021)]
    rows = [("AAA", name, year, value * unit, START, year) for name, unit in (("a", 1.0), ("b", 1000.0)) for year, value in series]
    rows += [("AAA", "line", year, float(year), START, year) for year in range(2000, 2021)]
    found = history.suspect_observations(spark.createDataFrame(rows, RECORDS), ["a", "b", "line", "absent"], SPEC).collect()
    severities = {name: {r.year: round(r.severity, 6) for r in found if r.indicator == name} for name in ("a", "b", "line")}
    assert severities["a"] == severities["b"] and severities["line"] == {}
    assert max(severities["a"], key=severities["a"].get) == 2010
    assert history.suspect_observations(spark.createDataFrame([], RECORDS), ["a"], SPEC).collect() == []


def test_ranks_count_higher_scores(spark):
    scores = [50.0, 50.0, 70.0, 0.0, 99.9999999, 100.0, 69.99999]
    points = [100.0, 70.0, 60.0, 50.0, 0.0]
    wanted = spark.createDataFrame([(p,) for p in points], "p double").select(contributions.in_units(F.col("p")).alias("units"))
    found = contributions.ranks_of(spark.createDataFrame([(s,) for s in scores], "s double"), "s", wanted)
    ranks = {row.units: row.rank for row in found.collect()}
    assert [ranks[round(p * 1e6)] for p in points] == [1 + sum(round(s, 6) > p for s in scores) for p in points]


def test_changes_of_indicators_add_up_to_the_change_of_the_score(spark):
    root = data_dir("sf0.001")
    parts = queries.explain_score_change(spark, root).groupBy("entity", "year").agg(F.sum("contribution").alias("change"))
    scores = queries.score_index(spark, root)
    before = scores.select("entity", (F.col("year") + 1).alias("year"), F.col("target_score").alias("before"))
    rows = scores.join(before, ["entity", "year"]).join(parts, ["entity", "year"])
    assert rows.count() and rows.where("abs(target_score - before - change) > 1e-9").isEmpty()


def test_refresh_can_be_repeated_and_may_find_nothing_new(spark):
    root = data_dir("sf0.001")
    first, again = (sorted(map(tuple, queries.refresh_incremental(spark, root).collect())) for _ in range(2))
    assert first == again and any(row[3] for row in first)
    late = queries.refresh_incremental(spark, root, "2100-01-01 00:00:00").collect()
    assert len(late) == len(first) and not any(row.new_records for row in late)
