"""Jobs over landed tables that are folders of files, grow, or lack a column."""

from __future__ import annotations

import posixpath
import shutil
import tempfile

import pytest
from tessera.operators.quality import QualityGateError
from tessera.plans import pipelines, queries
from tessera.plans.stages import PANEL_SOURCES
from tessera.sources.tables import read_source
from tessera.spec import PanelSpec
from tests.conftest import data_dir

CURRENT = ["entity", "indicator", "year", "value", "record_id"]


@pytest.fixture
def landed(scratch_dir):
    """A folder with the smallest tables, but without the indicator records."""
    root = tempfile.mkdtemp(dir=scratch_dir)  # a new folder, as the tables' own may be read-only
    for table in set(PANEL_SOURCES) - {"indicator_records"}:
        shutil.copyfile(posixpath.join(data_dir("sf0.001"), f"{table}.parquet"),
                        posixpath.join(root, f"{table}.parquet"))
    return root


def _rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_missing_column_fails_the_gate_and_stops_the_rebuild(spark, landed, scratch_dir):
    read_source(spark, data_dir("sf0.001"), "indicator_records").drop("value").write.parquet(
        posixpath.join(landed, "indicator_records.parquet"))
    columns = queries.check_raw(spark, landed).where("check = 'columns'").first()
    assert (columns.violations, columns.passed) == (1, False)
    with pytest.raises(QualityGateError):
        pipelines.refresh_full_rebuild(spark, landed, tempfile.mkdtemp(dir=scratch_dir))


def test_run_folder_depends_on_the_panel_settings(spark):
    root, spec = data_dir("sf0.001"), PanelSpec()
    other = PanelSpec(measures=spec.measures[:-1])
    assert pipelines.run_folder(spark, root, "x") == pipelines.run_folder(spark, root, "x", spec)
    assert pipelines.run_folder(spark, root, "x") != pipelines.run_folder(spark, root, "x", other)
