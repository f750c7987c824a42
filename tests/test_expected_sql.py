"""Every query with expected SQL matches DuckDB's result on the same tables.

The ``odd`` tables carry nulls, repeated rows and repeated keys; the sf0.01
tables are the regular scale-factor data.
"""

from __future__ import annotations

import pytest

from tessera.plans import expected_sql
from tessera.plans import queries as q
from tests.compare import duckdb_result, mismatches
from tests.conftest import data_dir

NAMES = sorted(expected_sql.ORACLES)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, name, folder):
    root = data_dir(folder)
    got = getattr(q, name)(spark, root).toPandas()
    expected = duckdb_result(expected_sql.ORACLES[name], root)
    assert mismatches(got, expected) == []
