"""Device-level analyses: sessions, identity components and the device dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.operators.components import component_roots
from beaconflow.operators.records import materialize

SPLIT_SECONDS = 3600


def device_sessions(records: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Sessions per ``uuid`` over ``ts``: a gap longer than ``gap_s`` seconds ends one.

    ``records`` has ``uuid, ts, appkey``.
    """
    return readable_sessions(chain_sessions(session_pieces(records, gap_s), gap_s))


def session_pieces(records: DataFrame, gap_s: int) -> DataFrame:
    """Parts of sessions, none longer than an hour: ``uuid, s, e, n, apps``, with times in seconds.

    Work is split by (uuid, hour), so a device that floods the log is spread over many tasks.
    """
    secs = F.unix_timestamp(F.col("ts").cast("timestamp"))
    r = records.withColumns({"__t": secs, "__h": F.floor(secs / SPLIT_SECONDS)})
    w = Window.partitionBy("uuid", "__h").orderBy("__t")
    gap = F.col("__t") - F.lag("__t").over(w)
    r = r.withColumn("__new", F.when(gap.isNull() | (gap > gap_s), 1).otherwise(0))
    r = r.withColumn("__piece", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return r.groupBy("uuid", "__h", "__piece").agg(
        F.min("__t").alias("s"), F.max("__t").alias("e"), F.count(F.lit(1)).alias("n"),
        F.collect_set("appkey").alias("apps")).drop("__h", "__piece")


def chain_sessions(pieces: DataFrame, gap_s: int) -> DataFrame:
    """Join parts of sessions, or whole ones, that lie no more than ``gap_s`` seconds apart."""
    w = Window.partitionBy("uuid").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    chained = pieces.withColumn("__new", F.when(prev_end.isNull() | (F.col("s") - prev_end > gap_s), 1).otherwise(0))
    chained = chained.withColumn("__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy("uuid", "__sid").agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("apps")))).alias("apps")).drop("__sid")


def readable_sessions(sessions: DataFrame) -> DataFrame:
    as_ts = lambda c: F.timestamp_seconds(F.col(c)).cast("timestamp_ntz")
    return sessions.select("uuid", as_ts("s").alias("session_start"), as_ts("e").alias("session_end"),
                           F.col("n").cast("bigint").alias("n_records"), "apps")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest ``label`` of its connected component.

    ``nodes``: ``node, label``; ``edges``: ``a, b`` (undirected).
    """
    roots = nodes.join(component_roots(edges), "node", "left").select(
        "node", "label", F.coalesce("root", "node").alias("root"))
    roots = materialize(roots)
    least = roots.groupBy("root").agg(F.min("label").alias("label"))
    return roots.select("node", "root").join(least, "root").select("node", "label")


def merge_device_day(state: DataFrame | None, day: DataFrame) -> DataFrame:
    """Upsert one day's per-device aggregate into the device table.

    Both sides have ``uuid, first_seen, last_seen, last (struct ordering key + ver),
    n_records, apps``; the merge is associative, so any day cut gives one result.
    """
    if state is None:
        return day
    s, d = state.alias("s"), day.alias("d")
    j = s.join(d, "uuid", "full")
    pick = lambda a, b, f: F.coalesce(f(F.col(f"s.{a}"), F.col(f"d.{a}")), F.col(f"s.{a}"), F.col(f"d.{a}"))
    return j.select(
        "uuid",
        pick("first_seen", None, F.least).alias("first_seen"),
        pick("last_seen", None, F.greatest).alias("last_seen"),
        pick("last", None, F.greatest).alias("last"),
        (F.coalesce(F.col("s.n_records"), F.lit(0)) + F.coalesce(F.col("d.n_records"), F.lit(0))).alias("n_records"),
        F.array_sort(F.array_union(F.coalesce(F.col("s.apps"), F.array().cast("array<string>")),
                                   F.coalesce(F.col("d.apps"), F.array().cast("array<string>")))).alias("apps"))


def device_day_aggregate(records: DataFrame, *by: str) -> DataFrame:
    """Aggregate per device, and per value of the columns ``by``, of some records:
    ``uuid, arrival_ts, topic, partition, offset, ver, appkey``."""
    return records.groupBy("uuid", *by).agg(
        F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen"),
        F.max(F.struct("arrival_ts", "topic", "partition", "offset", "ver")).alias("last"),
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_set("appkey")).alias("apps"))
