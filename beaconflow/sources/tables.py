"""Batch readers for the job's tables, stored one Parquet dataset per table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_COLUMNS = ["topic", "partition", "offset", "arrival_ts", "line"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (a folder of ``<name>.parquet`` datasets)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log records: ``topic, partition, offset, arrival_ts, line``."""
    return spread(read_table(spark, data_dir, "log_lines").select(*LOG_COLUMNS))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch over at least the session's default parallelism.

    A scan of one large file with a single row group yields one partition, and
    the per-line parse is CPU bound, so such input is re-distributed round-robin.
    Input that already has enough partitions (many files, many row groups, as
    on a cluster) is returned unchanged, so no shuffle is added there.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


# Log text that one task parses and keeps. Parsed lines take about two and a half times as much.
TASK_BYTES = 64 << 20


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread log lines that are to be kept once they are parsed: a task's share doesn't grow with the log.

    Scans cut files by their size on disk and never within a row group, so a task may get many times the text that
    its neighbours get. The text is therefore measured first, which reads the lines once more but costs little beside
    the parse. For a live bus, where reading again is dear, use ``spread``.
    """
    text = lines.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("line")).alias("n"))
    shares = [r["n"] or 0 for r in text.collect()]  # one small row per task
    target = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(sum(shares) / TASK_BYTES))
    if max(shares, default=0) > TASK_BYTES or lines.rdd.getNumPartitions() < target:
        return lines.repartition(target)
    return lines
