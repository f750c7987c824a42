"""Current indicator values maintained from a stream of landed records.

Landed record files are read with the file stream source.  Each micro-batch
is validated against the static registry and catalog (stream-static joins),
its rejects are written to a quarantine folder named by the batch id, and its
kept rows are merged into a persistent current-value table where the latest
landing (greatest ``fetched_at``, then ``record_id``) wins per key.

Restarts are safe: the query's checkpoint records which files were consumed,
and a batch that is replayed after a stop replaces what it wrote under its own
name.  The merge is a ``max`` per key, so late records of any age still replace
older values and replayed records change nothing.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.revisions import merge_revisions
from tessera.sources import ingest
from tessera.sources.tables import CURRENT_VALUES, INDICATOR_RECORDS, fingerprint, read_table


def landed_files(spark: SparkSession, root: str, table: str = "indicator_records") -> tuple[str, str | None, str]:
    """Where a table's files lie, the pattern that selects them, and a name for the progress over them.

    A table that is a folder grows by new files, which one progress follows.  A
    table that is a single file is replaced as a whole; the new file gets a
    progress of its own, so it is read again.
    """
    path = posixpath.join(root, f"{table}.parquet")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(target).isDirectory():
        return path, None, "files"
    version = hashlib.sha1(repr(fingerprint(spark, [path])).encode("utf-8")).hexdigest()[:16]
    return root, f"{table}.parquet", f"file-{version}"


def record_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Landed record files in ``folder`` (matching ``pattern``, if given) as a stream."""
    reader = spark.readStream.schema(INDICATOR_RECORDS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_current_values(spark: SparkSession, folder: str, entities: DataFrame, catalog: DataFrame,
                       table_root: str, checkpoint: str, quarantine_root: str,
                       pattern: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file not yet consumed, then return the current table."""
    stream = record_stream(spark, folder, pattern, files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"{posixpath.basename(checkpoint)}-batch-{batch_id}"
        batch.persist()  # read for the rejected and for the kept rows
        checked = ingest.validate_indicator_records(batch, entities, catalog)
        checked.rejected.write.mode("overwrite").parquet(posixpath.join(quarantine_root, name))
        merge_revisions(checked.kept, table_root, name)
        batch.unpersist()

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_table(spark, posixpath.join(table_root, "current"), CURRENT_VALUES)
