"""Records that a stream hasn't delivered before, without a time limit.

A watermark would forget old positions, and drop records that arrive after it. Instead the
positions of every batch are kept in a table, in buckets of neighbouring offsets, and a
batch is compared with the buckets it touches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.operators.parse import POSITION
from beaconflow.operators.records import materialize
from beaconflow.sinks.tables import BATCH_COLUMN, has_table

BUCKETS = 512
NEIGHBOURS = 1 << 20


def unseen_records(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """One row per position of ``batch`` that no earlier batch had; records them below ``seen_dir``.

    A batch that runs again is compared with earlier batches only and replaces its own
    positions, so it gives the same rows.
    """
    spark = batch.sparkSession
    block = F.xxhash64("topic", "partition", F.floor(F.col("offset") / NEIGHBOURS))
    new = materialize(batch.dropDuplicates(POSITION).withColumn("_bucket", F.pmod(block, F.lit(BUCKETS)).cast("int")))
    if has_table(spark, seen_dir):
        touched = [r[0] for r in new.select("_bucket").distinct().collect()]  # at most BUCKETS rows
        seen = spark.read.parquet(seen_dir).where(F.col("_bucket").isin(touched) & (F.col(BATCH_COLUMN) < batch_id))
        new = materialize(new.join(seen.select(*POSITION), POSITION, "left_anti"))
    (new.select(*POSITION, "_bucket", F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket", BATCH_COLUMN).parquet(seen_dir))
    return new.select(*batch.columns)
