"""Jobs over consumer positions: batch ranges, the commit ledger, resume positions,
the fast cache, lag and audits, plus the log's own partition and repeat checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.operators import offsets as off
from beaconflow.operators.parse import POSITION
from beaconflow.plans.common import (
    DEFAULT_AS_OF,
    DEFAULT_GROUP,
    DEFAULT_KEY,
    DEFAULT_MAX_AGE_S,
    classified_lines,
)
from beaconflow.session import new_run_dir
from beaconflow.sinks.tables import BATCH_COLUMN, has_table, write_batch
from beaconflow.sources.tables import LOG_COLUMNS, read_log_lines, read_table

DEFAULT_RESUME_TOPICS = ("devlog_main", "devlog_media")
# The default batch for commit examples: the last day of the span, committed at its end.
DEFAULT_BATCH_START = _dt.datetime(2026, 11, 8, 0, 0)
DEFAULT_BATCH_END = _dt.datetime(2026, 11, 9, 0, 0)


def offset_ranges(spark: SparkSession, data_dir: str, t0=None, t1=None) -> DataFrame:
    """The offset span each partition consumed in the arrival window ``[t0, t1)``."""
    return off.offset_ranges(read_log_lines(spark, data_dir), t0, t1)


def commit_offsets(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                   t0=DEFAULT_BATCH_START, t1=DEFAULT_BATCH_END, committed_at=DEFAULT_BATCH_END,
                   run_dir: str | None = None) -> DataFrame:
    """Write one batch's lines, then append its end offsets to the ledger, and return the appended rows.

    They carry the group's next commit number. Lines and ledger lie below ``run_dir``, by
    default a fresh folder; commits made there earlier count too.
    """
    run = run_dir or new_run_dir(spark, "commit")
    commits = read_table(spark, data_dir, "offset_commits").select("group_name", "commit_seq")
    if has_table(spark, f"{run}/ledger"):
        commits = commits.unionByName(spark.read.parquet(f"{run}/ledger").select("group_name", "commit_seq"))
    number = off.next_commit_seq(commits, group)
    batch = read_log_lines(spark, data_dir).where((F.col("arrival_ts") >= F.lit(t0)) & (F.col("arrival_ts") < F.lit(t1)))
    data = f"{run}/lines/{group}"
    write_batch(batch, data, number)
    ranges = off.offset_ranges(spark.read.parquet(f"{data}/{BATCH_COLUMN}={number}"))
    off.commit_rows(ranges, group, number, committed_at).write.mode("append").parquet(f"{run}/ledger")
    return spark.read.parquet(f"{run}/ledger").where((F.col("group_name") == group) & (F.col("commit_seq") == number))


def ledger_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current offset of every group and partition from the commit history."""
    return off.ledger_current_state(read_table(spark, data_dir, "offset_commits"))


def resume_from_offsets(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                        topics=DEFAULT_RESUME_TOPICS, zero_rule: bool = False) -> DataFrame:
    """The log of ``topics`` replayed from the group's durable offsets."""
    lines = read_log_lines(spark, data_dir).where(F.col("topic").isin(*topics))
    starts = off.resume_starts(read_table(spark, data_dir, "offset_ledger"), group, zero_rule)
    return off.replay_from(lines, starts).select(*LOG_COLUMNS)


def resume_with_fallback(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                         as_of=DEFAULT_AS_OF, max_age_s: int = DEFAULT_MAX_AGE_S) -> DataFrame:
    """Start positions from the fresh fast cache, else from the durable ledger."""
    return off.fallback_starts(read_table(spark, data_dir, "offset_cache"),
                               read_table(spark, data_dir, "offset_ledger"), group, as_of, max_age_s)


def _rewrite(spark: SparkSession, df: DataFrame, purpose: str, out_dir: str | None) -> DataFrame:
    """Write ``df`` as the new version of a small state table and read it back."""
    path = out_dir or f"{new_run_dir(spark, purpose)}/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sync_offsets(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                 as_of=DEFAULT_AS_OF, max_age_s: int = DEFAULT_MAX_AGE_S, out_dir: str | None = None) -> DataFrame:
    """The durable ledger after copying the group's fresh cache offsets onto it,
    written as the ledger's new version (below ``out_dir`` or a fresh run folder)."""
    synced = off.sync_offsets(read_table(spark, data_dir, "offset_ledger"),
                              read_table(spark, data_dir, "offset_cache"), group, as_of, max_age_s)
    return _rewrite(spark, synced, "sync_offsets", out_dir)


def expire_cached_offsets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          max_age_s: int = DEFAULT_MAX_AGE_S, out_dir: str | None = None) -> DataFrame:
    """The fast cache without entries older than the maximum age, written as the
    cache's new version (below ``out_dir`` or a fresh run folder)."""
    cache = read_table(spark, data_dir, "offset_cache")
    cutoff = as_of - _dt.timedelta(seconds=max_age_s)
    kept = cache.where(F.col("updated_at") >= F.lit(cutoff).cast("timestamp_ntz")).select(
        *off.LEDGER_KEY, "offset", "updated_at")
    return _rewrite(spark, kept, "expire_cache", out_dir)


def partition_counts(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Distinct partitions seen per topic."""
    lines = read_table(spark, data_dir, "log_lines")
    if topics:
        lines = lines.where(F.col("topic").isin(*topics))
    return lines.groupBy("topic").agg(F.countDistinct("partition").alias("n_partitions"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group's committed offset is behind the end of each log partition."""
    return off.consumer_lag(read_table(spark, data_dir, "log_lines"),
                            read_table(spark, data_dir, "offset_commits"))


def offset_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durable ledger, fast cache and log extent compared per group and partition."""
    return off.offset_audit(read_table(spark, data_dir, "offset_ledger"),
                            read_table(spark, data_dir, "offset_cache"),
                            read_table(spark, data_dir, "log_lines"))


def dedupe_replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log position: repeated deliveries of a record collapse to one."""
    return read_log_lines(spark, data_dir).dropDuplicates(POSITION).select(*LOG_COLUMNS)


def ingest_reconciliation(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Per partition: input, accepted and rejected counts, repeats and offset gaps."""
    c = classified_lines(spark, data_dir, key)
    agg = c.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        F.countDistinct("offset").alias("n_distinct"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return agg.select(
        "topic", "partition", "n_input", "n_accepted", "n_rejected", "n_distinct",
        (F.col("n_input") - F.col("n_distinct")).alias("n_repeated"), "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct")).alias("n_gaps"))


def reject_summary(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Rejected lines per reason, topic and arrival hour."""
    c = classified_lines(spark, data_dir, key).where(F.col("reason").isNotNull())
    return c.groupBy("reason", "topic", F.date_trunc("hour", "arrival_ts").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("partition", "offset").alias("n_distinct"))


def stream_lag_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each micro-batch lagged behind the log and how long it ran, to size trigger intervals."""
    return off.batch_lags(read_table(spark, data_dir, "batch_ranges"), read_log_lines(spark, data_dir))
