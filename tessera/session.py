"""Session helpers: building a session, the shared checkpoint folder, outputs.

Lineage is cut with ``DataFrame.checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``.  Without one, a local session uses a fresh
local folder and any other session fails with a clear error.
"""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.tessera.output.dir"


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _local_folder(spark: SparkSession, setting: str) -> str:
    """A fresh local folder for ``setting``; only a local master may do without a shared one."""
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise RuntimeError(f"{setting} is not set; point it at a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set(setting, path)
    return path


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    return (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
            or _local_folder(spark, CHECKPOINT_CONF))


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = fallback
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``spark.tessera.output.dir``, else one in the warehouse.

    A local session without that setting writes into a fresh local folder.
    """
    path = spark.conf.get(OUTPUT_CONF, None)
    if path:
        return path
    if spark.sparkContext.master.startswith("local["):
        return _local_folder(spark, OUTPUT_CONF)
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "tessera")


def output_path(spark: SparkSession, name: str) -> str:
    return posixpath.join(output_root(spark), name)
