"""Landing volume per indicator and landing day, counted from the record stream.

A record may land again at any later time and must count once, so its id has to
be remembered for good.  The ids are kept in a table partitioned by landing
month, not in streaming state: each micro-batch adds its distinct ids, then
counts only the months that it touched again.  Both tables are written by whole
partitions, and the ids by batch id too, so a batch that is replayed after a
stop replaces what it wrote before.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import replace_partitions
from tessera.streaming.current_values import record_stream

RECORDS = "indicator_code string, day date, record_id bigint, usable boolean, month int, batch string"
COUNTS = "indicator_code string, day date, records bigint, with_value bigint, month int"


def landed_records(records: DataFrame) -> DataFrame:
    """Distinct record ids per indicator and day, with whether the record has a usable value."""
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    day = F.to_date("fetched_at")
    return (records.groupBy("indicator_code", day.alias("day"), "record_id").agg(F.bool_or(usable).alias("usable"))
            .withColumn("month", F.coalesce(F.year("day") * 100 + F.month("day"), F.lit(0))))


def landing_counts(landed: DataFrame) -> DataFrame:
    """Records, and records with a usable value, per indicator and day; an id counts once."""
    once = landed.groupBy("month", "indicator_code", "day", "record_id").agg(F.bool_or("usable").alias("usable"))
    return once.groupBy("month", "indicator_code", "day").agg(
        F.count("record_id").alias("records"),
        F.count_if(F.col("usable") & F.col("record_id").isNotNull()).alias("with_value"))


def run_landing_volume(spark: SparkSession, folder: str, table_root: str, checkpoint: str,
                       pattern: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file not yet consumed, then return the counts table."""
    ids, counts = posixpath.join(table_root, "ids"), posixpath.join(table_root, "counts")

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"{posixpath.basename(checkpoint)}-{batch_id}"
        replace_partitions(landed_records(batch).withColumn("batch", F.lit(name)), ids, "month", "batch")
        known = batch.sparkSession.read.schema(RECORDS).parquet(ids)
        months = [row[0] for row in known.where(F.col("batch") == name).select("month").distinct().collect()]
        replace_partitions(landing_counts(known.where(F.col("month").isin(months))), counts, "month")

    stream = record_stream(spark, folder, pattern, files_per_trigger)
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(counts)
    if not made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(made):
        return spark.createDataFrame([], COUNTS).drop("month")
    return spark.read.schema(COUNTS).parquet(counts).drop("month")
