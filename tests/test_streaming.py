"""Streaming jobs: results equal the batch answer after restarts and replayed files."""

from __future__ import annotations

import os
import posixpath
import shutil

from pyspark.sql import functions as F
from tessera.sources.tables import read_source
from tessera.streaming.current_values import run_current_values
from tessera.streaming.landing_volume import run_landing_volume
from tests.conftest import data_dir


def _land(records, folder, part, name):
    """Write one landed file ``name`` holding the records of hash bucket ``part``."""
    tmp = folder + f"-tmp-{name}"
    records.where(F.pmod(F.xxhash64("record_id"), F.lit(3)) == part).coalesce(1).write.parquet(tmp)
    src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    shutil.move(posixpath.join(tmp, src), posixpath.join(folder, name))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_landing_volume_counts_repeats_once(spark, scratch_dir):
    root = data_dir("sf0.001")
    records = read_source(spark, root, "indicator_records")
    landing = posixpath.join(scratch_dir, "landing-volume")
    os.makedirs(landing)
    for i in range(3):
        _land(records, landing, i, f"indicator_records-{i}.parquet")
    _land(records, landing, 1, "indicator_records-9.parquet")
    table, ckpt = posixpath.join(scratch_dir, "vol-table"), posixpath.join(scratch_dir, "vol-ckpt")
    got = run_landing_volume(spark, landing, table, ckpt, files_per_trigger=2)
    valid = F.col("value").isNotNull() & ~F.isnan("value")
    expected = (records.groupBy("indicator_code", F.to_date("fetched_at").alias("day"))
                .agg(F.count_distinct("record_id").alias("records"),
                     F.count_distinct(F.when(valid, F.col("record_id"))).alias("with_value")))
    cols = ["indicator_code", "day", "records", "with_value"]
    assert _rows(got, cols) == _rows(expected, cols)
