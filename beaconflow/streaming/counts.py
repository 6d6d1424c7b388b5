"""Exact per-app hourly counts kept current while the log streams.

Distinct-device counts cannot live in one streaming aggregate without holding
every device of a group in one state row. Instead each micro-batch adds to
two tables:

* ``devices``: every (appkey, dt, hour, uuid) once, in the batch that brought it first. The table is
  partitioned by a hash bucket of ``dt`` (a date text can be empty or malformed, so it is not used as
  a directory name), and a batch is compared with the buckets that it touches only;
* ``counts``: per batch and (appkey, dt, hour), how many records and new devices it added.

The counts so far are the sums of these additions, so history is never counted again. Repeated
deliveries are removed before, by the stream's position de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.operators.records import materialize
from beaconflow.sinks.tables import BATCH_COLUMN, has_table, write_batch

GROUP = ["appkey", "dt", "hour"]
DT_BUCKETS = 256
DEVICES_SCHEMA = f"appkey string, dt string, hour string, uuid string, _dtb int, {BATCH_COLUMN} bigint"
COUNTS_SCHEMA = f"appkey string, dt string, hour string, n_records bigint, n_devices bigint, {BATCH_COLUMN} bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if has_table(spark, path) else spark.createDataFrame([], schema)


def merge_hourly_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add one batch of accepted records (``appkey, dt, hour, uuid``; uuid null when it does not count).

    A batch that runs again is compared with the batches before it and replaces its own rows.
    """
    spark = batch.sparkSession
    per_device = materialize(batch.groupBy(*GROUP, "uuid").agg(F.count("*").alias("n"))
                             .withColumn("_dtb", F.pmod(F.xxhash64("dt"), F.lit(DT_BUCKETS)).cast("int")))
    touched = [r[0] for r in per_device.select("_dtb").distinct().collect()]  # at most DT_BUCKETS rows
    known = (_read(spark, f"{out_dir}/devices", DEVICES_SCHEMA)
             .where(F.col("_dtb").isin(touched) & (F.col(BATCH_COLUMN) < batch_id)).select(*GROUP, "uuid"))
    same = [per_device[c].eqNullSafe(known[c]) for c in GROUP] + [per_device["uuid"] == known["uuid"]]
    new = materialize(per_device.where("uuid IS NOT NULL").join(known, same, "left_anti").select(*GROUP, "uuid", "_dtb"))
    (new.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_dtb", BATCH_COLUMN).parquet(f"{out_dir}/devices"))
    added = per_device.select(*GROUP, F.col("n").alias("n_records"), F.lit(0).cast("bigint").alias("n_devices")).unionByName(
        new.select(*GROUP, F.lit(0).cast("bigint").alias("n_records"), F.lit(1).cast("bigint").alias("n_devices")))
    write_batch(_summed(added), f"{out_dir}/counts", batch_id)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*GROUP).agg(F.sum("n_records").alias("n_records"), F.sum("n_devices").alias("n_devices"))


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``appkey, dt, hour, n_records, n_devices`` as of the last batch."""
    return _summed(_read(spark, f"{out_dir}/counts", COUNTS_SCHEMA))
