"""Documents dealt into shards by jump consistent hashing, and the shards as files.

A document's key and the number of shards decide where it lies; no table of ranges or ring has to
be kept. With one more shard, only the documents that the new one takes move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The generator that draws a key's next jump, and the scale of a draw.
MULTIPLIER, SCALE = np.uint64(2862933555777941757), float(1 << 31)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of every 64-bit key.

    As shards are added one by one, a key moves at ever rarer points. The loop jumps from one of them
    to the next, for all keys at once, and ends when each one's next jump leads past the last shard.
    """
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving, after = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    while len(moving):
        shard[moving] = after
        state = state * MULTIPLIER + np.uint64(1)
        after = ((after + 1) * (SCALE / ((state >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        more = after < shards
        moving, state, after = moving[more], state[more], after[more]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, a column of any type. All null keys share one."""
    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy().view(np.uint64), shards))

    return place(F.xxhash64(key))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` below ``path``, which must be new: a folder for each shard, a manifest of the files, and the columns.

    ``docs`` needs a column ``text`` besides ``key``; all columns are kept but ``shard``, which is replaced. Within a shard,
    documents lie in the order of their keys' hashes, so a reader of the first files gets a random part. The
    range sort splits a shard over as many tasks as its size asks for.
    """
    order = ["shard", "__hash", key, "__text"]
    rows = docs.withColumns({"shard": shard_of(F.col(key), shards), "__hash": F.xxhash64(key, F.lit("order")),
                             "__text": F.crc32(F.col("text").cast("binary"))})
    rows.drop("__hash", "__text").limit(0).write.parquet(f"{path}/columns")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("__hash", "__text")
     .write.partitionBy("shard").parquet(f"{path}/shards"))
    written = _written(docs.sparkSession, path)
    files = written.groupBy("shard", F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.min("_metadata.file_name").alias("name"))
    number = F.regexp_extract("name", r"part-(\d+)", 1).cast("long")
    earlier = Window.partitionBy("shard").orderBy(number, "name").rowsBetween(Window.unboundedPreceding, -1)
    (files.select("shard", "file", "rows", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_slot"))
     .coalesce(1).write.parquet(f"{path}/manifest"))


def _written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(f"{path}/shards")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path``, with ``shard`` and ``slot``, their place in it from 0 on without gaps.

    A place is the file's first slot, which the manifest gives, plus the row's number in the file.
    """
    rows = _written(spark, path).select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    manifest = spark.read.parquet(f"{path}/manifest").select(F.col("file").alias("__file"), "first_slot")
    return rows.join(manifest, "__file").withColumn("slot", F.col("first_slot") + F.col("__row")).drop(
        "__file", "__row", "first_slot")


def rows_to_move(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """The documents that shard number ``shards`` takes when it is added to the first ``shards``; the rest stay."""
    return docs.where(shard_of(F.col(key), shards + 1) == shards)
