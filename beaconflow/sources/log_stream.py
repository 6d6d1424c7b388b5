"""The log bus as a stream: Kafka in production, Parquet archives for replay.

Both sources give the same columns, ``topic, partition, offset, arrival_ts, line``,
so the cleaning job reads a live bus and an archive the same way.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.sources import tables
from beaconflow.sources.tables import LOG_COLUMNS, table_path

# Kafka's name for the first offset that a partition still has.
EARLIEST = -2
LOG_SCHEMA = "topic string, partition int, offset bigint, arrival_ts timestamp_ntz, line string"


def kafka_options(brokers: str, topics: list[str] | tuple[str, ...],
                  starts: dict[tuple[str, int], int] | None = None,
                  partitions: dict[str, int] | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    Without stored positions the topics are subscribed from the earliest offset.
    ``starts`` gives the first offset to read of a partition, or None to leave it out.
    ``partitions`` holds the number of partitions of each topic: those without a
    position are then read from their beginning, and positions of partitions that are gone are ignored.
    If all partitions are to be read, the topics are subscribed, so that the stream also picks up partitions
    that are added while it runs. Otherwise those to be read are *assigned*, and others are never asked for.
    A stream whose offsets are gone from the bus fails rather than skip records.
    """
    opts = {"kafka.bootstrap.servers": brokers}
    if not starts:
        opts.update({"subscribe": ",".join(sorted(set(topics))), "startingOffsets": "earliest"})
        return opts
    known = dict(starts)
    if partitions is not None:
        known = {(t, p): starts.get((t, p), EARLIEST) for t in topics for p in range(partitions.get(t, 0))}
    by_topic: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in sorted((at, n) for at, n in known.items() if n is not None):
        by_topic.setdefault(topic, {})[str(partition)] = int(offset)
    if partitions is not None and None not in known.values():
        opts["subscribe"] = ",".join(sorted(set(topics)))
    else:
        opts["assign"] = json.dumps({t: sorted(int(p) for p in ps) for t, ps in by_topic.items()})
    opts["startingOffsets"] = json.dumps(by_topic)
    return opts


def topic_partitions(spark: SparkSession, brokers: str, topics) -> dict[str, int]:
    """How many partitions each topic has on the bus now (needs the Kafka connector, which brings the client)."""
    jvm = spark.sparkContext._jvm
    client = jvm.org.apache.kafka.clients.admin.AdminClient.create({"bootstrap.servers": brokers})
    try:
        found = client.describeTopics(sorted(set(topics))).allTopicNames().get()
        return {topic: found[topic].partitions().size() for topic in found}
    finally:
        client.close()


def read_kafka_stream(spark: SparkSession, brokers: str, topics, starts=None) -> DataFrame:
    """The log bus as a streaming DataFrame (needs the Kafka connector on the classpath).

    With ``starts`` (see ``kafka_options``) the bus is asked which partitions there are, and only for offsets from
    the stored ones on. They count for a new stream; one with a checkpoint goes on from there.
    """
    partitions = topic_partitions(spark, brokers, topics) if starts else None
    raw = spark.readStream.format("kafka").options(**kafka_options(brokers, topics, starts, partitions)).load()
    return raw.select("topic", "partition", "offset",
                      F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
                      F.col("value").cast("string").alias("line"))


def read_archive_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of archived log records (Parquet) as a stream, oldest files first."""
    reader = spark.readStream.schema(LOG_SCHEMA).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path).select(*LOG_COLUMNS)


def read_log_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``log_lines`` table of ``data_dir`` replayed as a stream.

    The table may be one file or a folder of files. A file stream takes a single file
    only where a pattern finds it, so the path ends in one that matches just itself.
    """
    path = table_path(data_dir, "log_lines")
    return read_archive_stream(spark, f"{path[:-1]}[{path[-1]}]")


# The fewest files of each slice of a staged archive.
SLICE_FILES = 8


def stage_archive(lines: DataFrame, path: str, slices: int) -> int:
    """Write ``lines`` as ``slices`` arrival-ordered folders under ``path``.

    Returns the number of files in each slice, which grows with the log, so that a file's size doesn't.
    Each slice is written after the previous one, so a file stream over the folders with as
    many files per trigger replays the log batch by batch in arrival order.
    """
    lo, hi, text = lines.agg(F.min("arrival_ts"), F.max("arrival_ts"), F.sum(F.octet_length("line"))).collect()[0]
    files = max(SLICE_FILES, math.ceil((text or 0) / slices / tables.TASK_BYTES))
    if lo is None:
        return files
    width = max((hi - lo).total_seconds() / slices, 1e-6)
    secs = (F.unix_micros(F.col("arrival_ts").cast("timestamp"))
            - F.unix_micros(F.lit(lo).cast("timestamp"))) / 1e6
    sliced = lines.withColumn("__slice", F.least(F.floor(secs / width), F.lit(slices - 1)).cast("int"))
    for i in range(slices):
        (sliced.where(F.col("__slice") == i).drop("__slice").repartition(files)
         .write.mode("errorifexists").parquet(f"{path}/slice={i:05d}"))
    return files
