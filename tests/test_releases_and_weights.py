"""Releases, weight settings and unresolved codes on small cases that the test makes up."""

from __future__ import annotations

import itertools
import random

from tessera.operators import panel, sensitivity
from tessera.operators.sensitivity import weight_sensitivity
from tessera.plans import queries
from tessera.sources.unresolved import unresolved_entities
from tessera.sources.tables import SCHEMAS
from tessera.spec import PanelSpec
from tests.conftest import data_dir


def test_release_after_the_last_landing_changes_nothing(spark):
    rows = queries.compare_releases(spark, data_dir("sf0.001"), "2100-01-01 00:00:00").collect()
    assert rows and all(r.score_change == 0 and r.rank_change == 0 for r in rows)


def test_weight_settings_equal_brute_force(spark):
    rng = random.Random(4)
    pillars = ["a", "b", "c"]
    rows = [(f"E{i}", *(rng.choice([0.0, 50.0, 100.0, rng.random() * 100]) for _ in pillars)) for i in range(30)]
    rows += [("best", 100.0, 100.0, 100.0), ("twin", *rows[0][1:])]
    found = {r.entity: (r.best_rank, r.worst_rank, round(r.mean_rank, 9), r.top_ten) for r in weight_sensitivity(
        spark.createDataFrame(rows, "entity string, a double, b double, c double"), PanelSpec(), pillars, 0.25, 3).collect()}
    ranks = {entity: [] for entity, *_ in rows}
    for setting in itertools.product(range(5), repeat=3):
        if sum(setting) == 4:
            scores = {entity: round(sum(w / 4 * v for w, v in zip(setting, values)), 6) for entity, *values in rows}
            for entity, score in scores.items():
                ranks[entity].append(1 + sum(other > score for other in scores.values()))
    assert found == {entity: (min(r), max(r), round(sum(r) / len(r), 9), sum(x <= 3 for x in r)) for entity, r in ranks.items()}
    assert found["best"][1] == 1 and found["twin"] == found["E0"]


def test_ranks_do_not_depend_on_how_entities_are_dealt_out(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(f"E{i}", rng.random() * 100, float(rng.randint(0, 3))) for i in range(50)]
    scores = spark.createDataFrame(rows, "entity string, a double, b double")
    whole = sorted(map(tuple, weight_sensitivity(scores, PanelSpec(), ["a", "b"]).collect()))
    monkeypatch.setattr(sensitivity, "CHUNK", 7)
    dealt = sorted(map(tuple, weight_sensitivity(scores, PanelSpec(), ["a", "b"]).collect()))
    assert whole == dealt and len(whole) == 50


def test_rows_are_widened_after_they_are_dealt_out(spark):
    """Else every task holds a wide row for nearly each row that it reads."""
    rows = spark.createDataFrame([("A", 2000, "hdi_score", 1.0), ("A", 2000, "hdi_score", 3.0)],
                                 "entity string, year int, indicator string, value double")
    wide = panel.widen(rows, PanelSpec())
    assert wide.first().hdi_score == 2.0
    plan = wide._jdf.queryExecution().sparkPlan().toString().splitlines()
    dealt = next(i for i, line in enumerate(plan) if "Exchange" in line)
    assert not any("epi_score" in line for line in plan[dealt:])


def test_suggestions_need_a_single_candidate(spark):
    def table(name, columns, rows):
        schema = SCHEMAS[name]
        return spark.createDataFrame([tuple(dict(zip(columns, row)).get(c) for c in schema.names) for row in rows], schema)

    registry = table("entity_registry", ["id", "name", "region_id"], [
        ("AAA ", "Aland", "R"), ("BBB", "Twin", "R"), ("CCC", "twin ", "R"), ("DDD", "Dland", None), ("ZQ1", "All", "NA"),
        ("EeE", "Eland", "R"), ("eEe", "Fland", "R")])
    entities = spark.createDataFrame([("AAA", "Aland"), ("BBB", "Twin"), ("CCC", "twin "), ("DDD", "Dland"), ("EeE", "Eland"),
                                      ("eEe", "Fland")], "entity string, name string")
    records = table("indicator_records", ["record_id", "countryiso3code", "country_value"], [
        (1, " aaa", "x"), (1, " aaa", "x"), (2, "aaa ", " x "), (3, None, "TWIN"), (4, "", "dland "), (5, None, None),
        (6, "AAA", "y"), (7, "ZQ1", "All"), (8, "eee", "Aland"), (9, "zzz", "Nowhere")])
    facts = table("gho_facts", ["fact_id", "spatial_dim_type", "spatial_dim"], [
        (1, "COUNTRY", "ddd"), (2, "COUNTRY", "DDD"), (3, "REGION", "xxx")])
    cells = [("env_snapshot_1", "S", row, col, text) for row, texts in enumerate(
        [("code", "country", "EPI score"), ("N/A", " Aland ", "5"), ("", "Known as", "6"), ("bbb", "any", "7")])
             for col, text in enumerate(texts) if text]
    found = unresolved_entities(records, facts, table("workbook_cells", ["file", "sheet", "row", "col", "text"], cells),
                                registry, table("entity_aliases", ["alias", "code"], [("Known as", "AAA")]), entities)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("paged", "aaa", "x", 2, "AAA"), ("paged", "", "TWIN", 1, None), ("paged", "", "dland", 1, "DDD"),
        ("paged", "eee", "Aland", 1, None), ("paged", "zzz", "Nowhere", 1, None), ("odata", "ddd", "", 1, "DDD"),
        ("snapshot", "N/A", "Aland", 1, "AAA")]))
