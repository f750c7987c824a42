"""Compare a Spark query result with the DuckDB result of its expected SQL."""

from __future__ import annotations

import datetime as dt
import math
import posixpath

import duckdb
import pandas as pd

TABLES = ("indicator_records", "gho_facts", "entity_registry", "workbook_cells", "workbook_files", "entity_aliases",
          "indicator_catalog", "profiles")


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = posixpath.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if isinstance(v, (dt.date, dt.datetime)):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _is_float_col(s: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(s)


def mismatches(spark_df: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6,
               abs_tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two results as multisets of rows (floats within tolerance)."""
    problems = []
    if set(spark_df.columns) != set(expected.columns):
        return [f"columns differ: {sorted(spark_df.columns)} vs {sorted(expected.columns)}"]
    expected = expected[list(spark_df.columns)]
    if len(spark_df) != len(expected):
        problems.append(f"row count {len(spark_df)} vs {len(expected)}")
        return problems
    cols = list(spark_df.columns)
    floats = [c for c in cols if _is_float_col(spark_df[c]) or _is_float_col(expected[c])]
    keys = [c for c in cols if c not in floats]

    def rows(df):
        out = []
        for rec in df.itertuples(index=False):
            r = [_norm(v) for v in rec]
            out.append(r)
        idx = [cols.index(c) for c in keys] + [cols.index(c) for c in floats]

        def sort_key(r):
            return tuple((r[i] is None, str(r[i]) if i < 0 else (round(r[i], 4) if isinstance(r[i], float)
                                                                 else str(r[i]))) for i in idx)
        return sorted(out, key=sort_key)

    a, b = rows(spark_df), rows(expected)
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if va is None and vb is None:
                continue
            if c in floats:
                if va is None or vb is None or not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{c}: {va!r} vs {vb!r} in row {ra}")
            elif va != vb and str(va) != str(vb):
                problems.append(f"{c}: {va!r} vs {vb!r} in row {ra}")
            if len(problems) >= limit:
                return problems
    return problems
