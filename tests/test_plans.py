"""Physical-plan checks: no row-at-a-time Python, pushed-down filters, no windows in global ranks.

Global ranks are range-partitioned and numbered per partition, so their plans
contain no window operator (which would need all rows of a rank in one task).
"""

from __future__ import annotations
from tessera.sources import ingest, workbooks
from tessera.sources.tables import read_source
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_pushes_filters_and_stays_in_the_jvm(spark):
    root = data_dir("sf0.01")
    records = read_source(spark, root, "indicator_records")
    registry = read_source(spark, root, "entity_registry")
    catalog = read_source(spark, root, "indicator_catalog")
    kept = ingest.validate_indicator_records(records, ingest.registry_entities(registry), catalog).kept
    plan = _plan(kept)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(source,paged)" in plan


def test_workbook_layout_does_not_gather_a_file_in_one_task(spark):
    root = data_dir("sf0.001")
    cells, aliases = read_source(spark, root, "workbook_cells"), read_source(spark, root, "entity_aliases")
    for extract in (workbooks.vintage_scores, workbooks.snapshot_scores):
        scores = extract(cells, aliases)
        assert scores.count() > 0
        assert "Window" not in _plan(scores)
