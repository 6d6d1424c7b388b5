"""Consumer-position bookkeeping as table jobs: batch ranges, the commit ledger,
resume positions, the fast cache and its sync to the durable ledger.

All inputs here are small (one row per group and partition, or per commit), or
are reduced to that size by a partially aggregated ``groupBy`` before any join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_KEY = ["group_name", "topic_name", "partition_num"]


def offset_ranges(lines: DataFrame, t0=None, t1=None) -> DataFrame:
    """Per (topic, partition): smallest offset, largest offset + 1 and the record count,
    over the lines whose ``arrival_ts`` lies in ``[t0, t1)`` (all lines by default)."""
    batch = lines
    if t0 is not None:
        batch = batch.where(F.col("arrival_ts") >= F.lit(t0))
    if t1 is not None:
        batch = batch.where(F.col("arrival_ts") < F.lit(t1))
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("n_records"))


def next_commit_seq(commits: DataFrame, group: str) -> int:
    """The group's next commit number: its largest ``commit_seq`` plus one (1 if none)."""
    last = commits.where(F.col("group_name") == group).agg(F.max("commit_seq")).collect()[0][0]
    return int(last or 0) + 1


def commit_rows(ranges: DataFrame, group: str, commit_seq: int, committed_at) -> DataFrame:
    """Ledger rows for one batch's ranges, all under one commit number."""
    return ranges.select(
        F.lit(group).alias("group_name"), F.col("topic").alias("topic_name"),
        F.col("partition").alias("partition_num"), F.col("until_offset"),
        F.lit(commit_seq).cast("bigint").alias("commit_seq"),
        F.lit(committed_at).cast("timestamp_ntz").alias("committed_at"))


def ledger_current_state(commits: DataFrame) -> DataFrame:
    """Current offset per (group, topic, partition): the value of its latest commit.

    The largest ``commit_seq`` wins even when its offset is lower (a replay after a
    restart); among rows of that commit the largest ``until_offset`` and the
    largest ``committed_at`` are taken. One partially aggregated ``groupBy``.
    """
    agg = commits.groupBy(*LEDGER_KEY).agg(
        F.max(F.struct("commit_seq", "until_offset")).alias("o"),
        F.max(F.struct("commit_seq", "committed_at")).alias("c"))
    return agg.select(*LEDGER_KEY, F.col("o.until_offset").alias("offset"),
                      F.col("o.commit_seq").alias("commit_seq"),
                      F.col("c.committed_at").alias("committed_at"))


def durable_starts(ledger: DataFrame, group: str) -> DataFrame:
    """Per partition of ``group``: ``start`` (largest enabled offset) and ``excluded``
    (some row of the partition has ``enabled = 0``)."""
    return (ledger.where(F.col("group_name") == group)
            .groupBy("topic_name", "partition_num")
            .agg(F.max(F.when(F.col("enabled") == 1, F.col("offset"))).alias("start"),
                 F.max((F.col("enabled") == 0).cast("int")).alias("excluded")))


def replay_from(lines: DataFrame, starts: DataFrame) -> DataFrame:
    """Lines at or after their partition's start; partitions marked ``excluded`` are
    left out and partitions without a row are read from their beginning.

    ``starts`` holds one row per partition; Spark broadcasts it if its table is small.
    """
    st = starts.select(
        F.col("topic_name").alias("__t"), F.col("partition_num").alias("__p"),
        F.col("start").alias("__start"), F.col("excluded").alias("__excluded"))
    joined = lines.join(st, (lines["topic"] == st["__t"]) & (lines["partition"] == st["__p"]), "left")
    keep = F.coalesce(F.col("__excluded"), F.lit(0)) == 0
    keep = keep & (F.col("__start").isNull() | (F.col("offset") >= F.col("__start")))
    return joined.where(keep).select(*lines.columns)


def resume_starts(ledger: DataFrame, group: str, zero_rule: bool = False) -> DataFrame:
    """Start positions of ``group`` from the durable ledger, applying the optional zero
    rule (an enabled offset of 0 discards every stored offset of the group)."""
    starts = durable_starts(ledger, group)
    if zero_rule:
        has_zero = ledger.where((F.col("group_name") == group) & (F.col("enabled") == 1)
                                & (F.col("offset") == 0)).limit(1).count() > 0
        if has_zero:
            return starts.limit(0)
    return starts


def fresh_cache(cache: DataFrame, as_of, max_age_s: int) -> DataFrame:
    """Cache rows updated at or after ``as_of - max_age_s``; repeated copies collapse."""
    cutoff = as_of - _dt.timedelta(seconds=max_age_s)
    return (cache.where(F.col("updated_at") >= F.lit(cutoff).cast("timestamp_ntz"))
            .dropDuplicates(LEDGER_KEY))


def fallback_starts(cache: DataFrame, ledger: DataFrame, group: str, as_of, max_age_s: int) -> DataFrame:
    """Start positions from the fast cache, or from the durable ledger when the cache
    has nothing fresh for the group: ``group_name, topic_name, partition_num, offset, source``."""
    fast = (fresh_cache(cache, as_of, max_age_s).where(F.col("group_name") == group)
            .select(*LEDGER_KEY, "offset", F.lit("fast").alias("source")))
    durable = (durable_starts(ledger, group).where((F.col("excluded") == 0) & F.col("start").isNotNull())
               .select(F.lit(group).alias("group_name"), "topic_name", "partition_num",
                       F.col("start").alias("offset"), F.lit("durable").alias("source")))
    fast_groups = fast.select("group_name").distinct()
    return fast.unionByName(durable.join(fast_groups, "group_name", "left_anti"))


def fallback_positions(cache: DataFrame, ledger: DataFrame, group: str, as_of, max_age_s: int) -> DataFrame:
    """Where a job that resumes from ``fallback_starts`` begins, in the form of ``durable_starts``.

    A partition without a start position is left out if some durable row of it is disabled; else it is read
    from its beginning, as those without any row are.
    """
    chosen = fallback_starts(cache, ledger, group, as_of, max_age_s).select(
        "topic_name", "partition_num", F.col("offset").alias("start"), F.lit(0).alias("excluded"))
    disabled = durable_starts(ledger, group).where("excluded = 1")
    return chosen.unionByName(disabled.join(chosen, ["topic_name", "partition_num"], "left_anti"))


def positions(starts: DataFrame) -> dict[tuple[str, int], int | None]:
    """``starts`` as a live source takes them: an offset per partition, None for those left out.

    One small row per partition of the group comes to the driver, as the source's options need them there.
    """
    return {(r["topic_name"], r["partition_num"]): None if r["excluded"] else r["start"]
            for r in starts.collect() if r["excluded"] or r["start"] is not None}


def sync_offsets(ledger: DataFrame, cache: DataFrame, group: str, as_of, max_age_s: int) -> DataFrame:
    """The durable ledger after copying fresh cache offsets of ``group`` onto matching rows.

    Disabled rows are updated too; cache rows without a durable row add nothing.
    """
    fast = (fresh_cache(cache, as_of, max_age_s).where(F.col("group_name") == group)
            .select(*LEDGER_KEY, F.col("offset").alias("__fast")))
    joined = ledger.join(fast, LEDGER_KEY, "left")
    return joined.select(*LEDGER_KEY, F.coalesce("__fast", "offset").alias("offset"), "enabled")


def log_extents(lines: DataFrame) -> DataFrame:
    """Per (topic, partition) of the log: ``log_start`` and ``log_end`` (exclusive)."""
    return lines.groupBy(F.col("topic").alias("topic_name"), F.col("partition").alias("partition_num")).agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end"))


def consumer_lag(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and log partition of the topics it commits for: committed offset and lag."""
    extents = log_extents(lines)
    group_topics = commits.select("group_name", "topic_name").distinct()
    state = ledger_current_state(commits).select(*LEDGER_KEY, F.col("offset").alias("committed"))
    rows = group_topics.join(extents, "topic_name").join(state, LEDGER_KEY, "left")
    lag = F.coalesce(F.col("log_end") - F.col("committed"), F.col("log_end") - F.col("log_start"))
    return rows.select(*LEDGER_KEY, "log_start", "log_end", "committed", lag.alias("lag"))


def offset_audit(ledger: DataFrame, cache: DataFrame, lines: DataFrame) -> DataFrame:
    """Durable ledger, fast cache and log extent side by side per group and partition."""
    durable = ledger.groupBy(*LEDGER_KEY).agg(F.max("offset").alias("durable_offset"),
                                              F.min("enabled").alias("durable_enabled"))
    fast = cache.groupBy(*LEDGER_KEY).agg(F.max("offset").alias("cache_offset"),
                                          F.max("updated_at").alias("cache_updated_at"))
    rows = durable.join(fast, LEDGER_KEY, "full").join(log_extents(lines),
                                                       ["topic_name", "partition_num"], "left")
    top = F.greatest("durable_offset", "cache_offset")
    return rows.select(*LEDGER_KEY, "durable_offset", "durable_enabled", "cache_offset",
                       "cache_updated_at", "log_start", "log_end",
                       (top > F.col("log_end")).alias("beyond_end"),
                       (F.col("durable_offset") != F.col("cache_offset")).alias("differs"))


# Ranges and records meet in blocks of this many offsets.
BLOCK = 4096


def batch_lags(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Per micro-batch: how many records it read, how old the newest was when it started, and how long it ran.

    ``batches`` has the offsets that each batch read of each partition. Records are joined to the ranges
    that hold them by block of offsets, so a long range is spread over many tasks.
    """
    key = ["group_name", "batch_id"]
    ranges = batches.dropDuplicates([*key, "topic_name", "partition_num"])
    millis = lambda a, b: F.floor(F.timestamp_diff("MICROSECOND", a, b) / 1000).cast("bigint")
    runs = ranges.groupBy(*key).agg(
        F.min("started_at").alias("started_at"),
        F.when(F.count("finished_at") == F.count("*"), F.max("finished_at")).alias("finished_at"))
    block = lambda offset: F.floor(offset / BLOCK)
    blocks = ranges.where("from_offset < until_offset").select(
        *key, F.col("topic_name").alias("topic"), F.col("partition_num").alias("partition"), "from_offset", "until_offset",
        F.explode(F.sequence(block(F.col("from_offset")), block(F.col("until_offset") - 1))).alias("block"))
    records = lines.select("topic", "partition", "offset", "arrival_ts").dropDuplicates(["topic", "partition", "offset"])
    read = (records.withColumn("block", block(F.col("offset"))).join(blocks, ["topic", "partition", "block"])
            .where("offset >= from_offset AND offset < until_offset")
            .groupBy(*key).agg(F.count("*").alias("n_records"), F.max("arrival_ts").alias("newest_arrival")))
    return runs.join(read, key, "left").select(
        *key, "started_at", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"), "newest_arrival",
        millis("newest_arrival", "started_at").alias("lag_ms"), millis("started_at", "finished_at").alias("busy_ms"))
