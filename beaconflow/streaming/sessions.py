"""Device sessions kept current while the log streams, however late a record comes.

A late record may extend an old session, join two, or add one in the past, so no session is ever closed
for good. Sessions are kept in a table, in buckets of devices. A batch is cut into parts of sessions, which are
chained with the stored sessions of the buckets that it touches, and only these are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.operators.devices import chain_sessions, readable_sessions, session_pieces
from beaconflow.operators.records import materialize
from beaconflow.sinks.tables import BATCH_COLUMN, has_table

BUCKETS = 256
SCHEMA = f"uuid string, s bigint, e bigint, n bigint, apps array<string>, _bucket int, {BATCH_COLUMN} bigint"


def _stored(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The sessions after the last batch, or after the last one before batch ``before``.

    Each bucket stands in the newest batch that wrote it.
    """
    if not has_table(spark, path):
        return spark.createDataFrame([], SCHEMA)
    rows = spark.read.schema(SCHEMA).parquet(path)
    if before is not None:
        rows = rows.where(F.col(BATCH_COLUMN) < before)
    newest = rows.groupBy("_bucket").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))  # at most BUCKETS rows
    return rows.join(F.broadcast(newest), ["_bucket", BATCH_COLUMN])


def merge_sessions(records: DataFrame, batch_id: int, path: str, gap_s: int) -> None:
    """Add one batch of ``uuid, ts, appkey`` to the sessions below ``path``.

    A batch that runs again starts from the sessions before it and replaces its own.
    """
    bucket = F.pmod(F.xxhash64("uuid"), F.lit(BUCKETS)).cast("int")
    new = materialize(session_pieces(records, gap_s).withColumn("_bucket", bucket))
    touched = [r[0] for r in new.select("_bucket").distinct().collect()]  # at most BUCKETS rows
    old = _stored(records.sparkSession, path, batch_id).where(F.col("_bucket").isin(touched)).select(*new.columns)
    merged = chain_sessions(new.unionByName(old).drop("_bucket"), gap_s)
    (materialize(merged.withColumns({"_bucket": bucket, BATCH_COLUMN: F.lit(batch_id).cast("bigint")}))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket", BATCH_COLUMN).parquet(path))


def current_sessions(spark: SparkSession, path: str) -> DataFrame:
    """``uuid, session_start, session_end, n_records, apps`` as of the last batch."""
    return readable_sessions(_stored(spark, path))
