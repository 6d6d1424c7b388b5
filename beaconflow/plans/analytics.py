"""Analyses of accepted traffic: app and device counts, geography, payload keys,
field quality, heavy hitters, playback, sessions and device identity."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconflow.operators import devices as dev
from beaconflow.operators.clean import classify_lines
from beaconflow.operators.clean import project_fields as explode_fields
from beaconflow.operators.geo import enrich_geo
from beaconflow.operators.parse import POSITION, parse_lines, with_time_parts
from beaconflow.operators.records import (
    materialize,
    one_per_position,
    strict_time,
    valid_id,
    with_payload_fields,
)
from beaconflow.plans.common import DEFAULT_KEY, classified_lines, cleaned_lines, load_spec
from beaconflow.sources.tables import read_log_lines, read_table

# Top-k per group is computed in two steps: first per (group, salt), then per group,
# so no single task ranks all items of a large group.
TOPK_SALTS = 64


def _accepted(spark, data_dir, key, fields=("uuid",), dedupe=True) -> DataFrame:
    acc = classified_lines(spark, data_dir, key).where(F.col("reason").isNull())
    acc = with_payload_fields(with_time_parts(acc), list(fields))
    return one_per_position(acc) if dedupe else acc


def hourly_app_counts(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Accepted records and distinct devices per app, device date and hour."""
    # Copies of a record have the same line, so whole rows can be compared, which needs no sort.
    acc = _accepted(spark, data_dir, key, dedupe=False).select(
        *POSITION, "appkey", "dt", "hour", valid_id(F.col("uuid")).alias("uuid")).distinct()
    return acc.groupBy("appkey", "dt", "hour").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("uuid").alias("n_devices"))


def daily_active_devices(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Exact distinct active devices per app and device date."""
    acc = _accepted(spark, data_dir, key, dedupe=False).select(
        "appkey", "dt", valid_id(F.col("uuid")).alias("uuid"))
    return acc.groupBy("appkey", "dt").agg(F.countDistinct("uuid").alias("devices"))


def approx_daily_active_devices(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                                rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct devices per app and date (HyperLogLog++ sketches merged per
    group); groups whose estimate is under ``exact_below`` are counted exactly."""
    pairs = materialize(_accepted(spark, data_dir, key, dedupe=False).select(
        "appkey", "dt", valid_id(F.col("uuid")).alias("uuid")).distinct())
    est = pairs.groupBy("appkey", "dt").agg(F.approx_count_distinct("uuid", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("appkey", "dt")
    exact = (pairs.join(small, ["appkey", "dt"])
             .groupBy("appkey", "dt").agg(F.countDistinct("uuid").alias("exact")))
    return est.join(exact, ["appkey", "dt"], "left").select(
        "appkey", "dt", F.coalesce("exact", "est").cast("double").alias("devices_est"))


def geo_traffic_breakdown(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Records and devices per app, device date, country and ISP."""
    acc = _accepted(spark, data_dir, key, dedupe=False).select(
        *POSITION, "appkey", "dt", "ip_num", valid_id(F.col("uuid")).alias("uuid")).distinct()
    located = enrich_geo(acc.drop(*POSITION), read_table(spark, data_dir, "ip_ranges"))
    return located.groupBy("appkey", "dt", "country", "isp").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("uuid").alias("n_devices"))


def payload_key_discovery(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """JSON keys each app sends, at top level and inside ``value``, and whether the spec selects them."""
    p = parse_lines(read_log_lines(spark, data_dir))
    p = one_per_position(p.where(F.col("top").isNotNull() & F.col("appkey").isNotNull() & (F.col("appkey") != "-"))
                         .select(*POSITION, "appkey", "top"))
    from beaconflow.functions import with_json_object

    p = with_json_object(p, "nested", "top['value']")
    levels = F.array(
        F.struct(F.lit("top").alias("level"), F.map_keys("top").alias("keys")),
        F.struct(F.lit("value").alias("level"),
                 F.coalesce(F.map_keys("nested"), F.array().cast("array<string>")).alias("keys")))
    keys = (p.select("appkey", F.explode(levels).alias("l"))
            .select("appkey", "l.level", F.explode("l.keys").alias("key")))
    counts = keys.groupBy("appkey", "level", "key").agg(F.count(F.lit(1)).alias("n_records"))
    spec = (load_spec(spark, data_dir, key)
            .select("appkey", F.explode("fields.field").alias("key")).distinct()
            .withColumn("configured", F.lit(True)))
    return counts.join(F.broadcast(spec), ["appkey", "key"], "left").select(
        "appkey", "level", "key", "n_records", F.coalesce("configured", F.lit(False)).alias("configured"))


def missing_field_rate(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Per app and configured field: how often the output is the missing marker '-'."""
    rows = explode_fields(one_per_position(cleaned_lines(spark, data_dir, key)))
    agg = rows.groupBy("appkey", "field").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("value") == "-", 1)).alias("n_missing"))
    return agg.withColumn("rate", F.col("n_missing") / F.col("n"))


def heavy_hitter_devices(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY, k: int = 20) -> DataFrame:
    """The ``k`` devices with the most accepted records, with their share of all records."""
    per = materialize(_accepted(spark, data_dir, key).select(valid_id(F.col("uuid")).alias("uuid"))
                      .where(F.col("uuid").isNotNull()).groupBy("uuid").agg(F.count(F.lit(1)).alias("n_records")))
    total = per.agg(F.sum("n_records")).collect()[0][0] or 0
    top = per.orderBy(F.col("n_records").desc(), F.col("uuid").asc()).limit(k)
    w = Window.orderBy(F.col("n_records").desc(), F.col("uuid").asc())
    return top.select(F.row_number().over(w).alias("rank"), "uuid", "n_records",
                      (F.col("n_records") / F.lit(total)).alias("share"))


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Client addresses carrying at least ``min_share`` of the matched lines.

    Counts are exact per address (partially aggregated, so a flooding address
    costs one row per task before the shuffle), which meets any error bound.
    """
    from beaconflow.operators.parse import with_request

    req = with_request(read_log_lines(spark, data_dir)).where(F.col("matched"))
    per = materialize(req.groupBy("ip").agg(F.count(F.lit(1)).alias("n")))
    total = per.agg(F.sum("n")).collect()[0][0] or 0
    return per.where(F.col("n") >= F.lit(min_share * total)).select(
        "ip", F.col("n").cast("double").alias("est_lines"))


def _playback(spark, data_dir, key):
    acc = _accepted(spark, data_dir, key, fields=("contentid", "uuid", "playtime"))
    acc = acc.where(F.col("appkey") == "playback")
    pt = F.coalesce(F.col("playtime"), F.lit("-"))
    valid = pt.rlike(r"\A[0-9]{1,9}\z")
    return acc.select("dt", F.coalesce("contentid", F.lit("-")).alias("contentid"),
                      valid_id(F.col("uuid")).alias("uuid"),
                      F.when(valid, pt.cast("bigint")).alias("playtime"), valid.alias("valid"))


def playback_stats_by_content(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Plays, devices and watch time per content id of the playback app."""
    return _playback(spark, data_dir, key).groupBy("contentid").agg(
        F.count(F.lit(1)).alias("n_plays"), F.countDistinct("uuid").alias("n_devices"),
        F.coalesce(F.sum("playtime"), F.lit(0)).cast("bigint").alias("total_playtime"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_bad_playtime"))


def approx_playtime_quantiles(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                              accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of valid playback time per device date."""
    pb = _playback(spark, data_dir, key).where(F.col("valid"))
    q = F.percentile_approx("playtime", [0.5, 0.9, 0.99], accuracy)
    return pb.groupBy("dt").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "dt", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def top_content_daily(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY, k: int = 10) -> DataFrame:
    """Per device date, the ``k`` content ids watched by the most distinct devices."""
    pb = _playback(spark, data_dir, key).where(~F.col("contentid").isin("-", ""))
    stats = pb.groupBy("dt", "contentid").agg(F.countDistinct("uuid").alias("n_devices"),
                                              F.count(F.lit(1)).alias("n_plays"))
    order = [F.col("n_devices").desc(), F.col("n_plays").desc(), F.col("contentid").asc()]
    salted = stats.withColumn("__salt", F.abs(F.xxhash64("contentid")) % TOPK_SALTS)
    local = salted.withColumn("__r", F.row_number().over(Window.partitionBy("dt", "__salt").orderBy(*order)))
    ranked = local.where(F.col("__r") <= k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("dt").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("dt", "rank", "contentid", "n_devices", "n_plays")


def device_sessions(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY, gap_s: int = 1800) -> DataFrame:
    """Sessions of each device on device time, cut at gaps longer than ``gap_s`` seconds."""
    acc = _accepted(spark, data_dir, key)
    rec = acc.select(valid_id(F.col("uuid")).alias("uuid"), strict_time(F.col("itime")).alias("ts"), "appkey")
    return dev.device_sessions(rec.where(F.col("uuid").isNotNull() & F.col("ts").isNotNull()), gap_s)


ID_KINDS = ("uuid", "imei", "androidid", "mac")


def device_identity_graph(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Device identifiers linked by co-occurrence, grouped into connected components."""
    acc = _accepted(spark, data_dir, key, fields=ID_KINDS)
    junk = r"\A[0:\-]*\z"
    ids = F.filter(F.array(*[F.struct(F.lit(k).alias("id_kind"), F.col(k).alias("id_value")) for k in ID_KINDS]),
                   lambda s: s["id_value"].isNotNull() & ~s["id_value"].rlike(junk))
    rec = acc.select(ids.alias("ids")).where(F.size("ids") > 0).distinct()
    node_key = lambda s: F.when(s["id_kind"] == "uuid", F.concat(F.lit("0"), s["id_value"])).otherwise(
        F.concat(F.lit("1"), s["id_kind"], F.lit(":"), s["id_value"]))
    nodes = (rec.select(F.explode("ids").alias("n")).distinct()
             .select(F.col("n").alias("node"), node_key(F.col("n")).alias("label")))
    edges = rec.select(F.col("ids")[0].alias("a"), F.explode(F.slice("ids", 2, 4)).alias("b"))
    labels = dev.connected_components(edges, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node.id_kind").alias("id_kind"), F.col("node.id_value").alias("id_value"),
        F.substring("label", 2, 1 << 30).alias("component"), "component_size")


def device_dimension_upsert(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """The device table after merging each arrival day's records into it in turn."""
    acc = _accepted(spark, data_dir, key, fields=("uuid", "ver"))
    rec = (acc.select(valid_id(F.col("uuid")).alias("uuid"), F.coalesce("ver", F.lit("-")).alias("ver"),
                      "appkey", "arrival_ts", *POSITION)
           .where(F.col("uuid").isNotNull())
           .withColumn("__day", F.to_date("arrival_ts")))
    # One pass over the records; the merges read a row per device and day.
    daily = materialize(dev.device_day_aggregate(rec, "__day"))
    days = sorted(r[0] for r in daily.select("__day").distinct().collect())
    state = None
    for day in days:
        state = materialize(dev.merge_device_day(state, daily.where(F.col("__day") == day).drop("__day")))
    if state is None:
        state = daily
    return state.select("uuid", "first_seen", "last_seen", F.col("last.ver").alias("last_ver"),
                        "n_records", "apps")


def late_arrivals(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY, threshold_s: int = 3600) -> DataFrame:
    """Accepted records whose device time lags their arrival by more than ``threshold_s``."""
    acc = one_per_position(classified_lines(spark, data_dir, key).where(F.col("reason").isNull())
                           .select(*POSITION, "appkey", "itime", "arrival_ts"))
    t = acc.withColumn("itime_ts", strict_time(F.col("itime"))).where(F.col("itime_ts").isNotNull())
    secs = F.unix_timestamp(F.col("arrival_ts").cast("timestamp")) - F.unix_timestamp(F.col("itime_ts").cast("timestamp"))
    return (t.withColumn("lateness_s", secs.cast("bigint")).where(F.col("lateness_s") > threshold_s)
            .select(*POSITION, "appkey", "itime_ts", "arrival_ts", "lateness_s"))


DEFAULT_WINDOW = (_dt.datetime(2026, 11, 8), _dt.datetime(2026, 11, 9))


def touched_partitions(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                       t0=DEFAULT_WINDOW[0], t1=DEFAULT_WINDOW[1]) -> DataFrame:
    """Output partitions (appkey, dt, hour) written by records arriving in ``[t0, t1)``."""
    lines = read_log_lines(spark, data_dir).where((F.col("arrival_ts") >= F.lit(t0)) & (F.col("arrival_ts") < F.lit(t1)))
    acc = with_time_parts(classify_lines(lines, load_spec(spark, data_dir, key)).where(F.col("reason").isNull()))
    return acc.groupBy("appkey", "dt", "hour").agg(F.count(F.lit(1)).alias("rows"))


def unmatched_ip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid client addresses that no range covers, grouped by /16 prefix."""
    p = parse_lines(read_log_lines(spark, data_dir)).where(F.col("matched") & ~F.col("bad_ip"))
    located = enrich_geo(p.select("ip_num"), read_table(spark, data_dir, "ip_ranges"), keep_coverage=True)
    miss = located.where(F.col("geo_coverage") == 0).withColumn("prefix", F.shiftright("ip_num", 16))
    agg = miss.groupBy("prefix").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("ip_num").alias("distinct_ips"))
    low = F.col("prefix").bitwiseAND(65535)
    text = F.concat_ws(".", F.shiftright(low, 8).cast("string"), low.bitwiseAND(255).cast("string"),
                       F.lit("0"), F.lit("0/16"))
    return agg.select("prefix", text.alias("prefix_text"), "lines", "distinct_ips")


def app_version_adoption(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Distinct devices per app, device date and reported app version (``ver``), with
    each version's share of the app's devices that day, to follow a rollout.

    A device reporting two versions on one day counts for both; ``ver`` missing is '-'.
    """
    acc = _accepted(spark, data_dir, key, fields=("uuid", "ver"), dedupe=False)
    pairs = acc.select("appkey", "dt", F.coalesce("ver", F.lit("-")).alias("ver"),
                       valid_id(F.col("uuid")).alias("uuid")).where(F.col("uuid").isNotNull())
    devices = pairs.groupBy("appkey", "dt", "uuid").agg(F.collect_set("ver").alias("vers"))
    # Each device's first version stands for the device in the day's total.
    per_ver = devices.select("appkey", "dt", F.posexplode("vers").alias("n", "ver")).groupBy("appkey", "dt", "ver").agg(
        F.count("*").alias("devices"), F.count_if(F.col("n") == 0).alias("firsts"))
    day_devices = F.sum("firsts").over(Window.partitionBy("appkey", "dt"))
    return per_ver.select("appkey", "dt", "ver", "devices", (F.col("devices") / day_devices).alias("share"))


# A device whose typical clock offset exceeds this many seconds is flagged.
CLOCK_SUSPECT_S = 86_400


def device_clock_skew(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                      accuracy: int = 10_000) -> DataFrame:
    """Per device: how far its clock (strict ``itime``) is from the broker's arrival time.

    ``offset_s`` is arrival minus device time in whole seconds (late uploads are
    positive, clocks ahead negative). Minimum and maximum are exact; the median is
    estimated (rank error 1/``accuracy``) so a flooding device never gathers all its
    offsets in one place. ``clock_suspect`` flags a median beyond one day either way.
    """
    acc = _accepted(spark, data_dir, key)
    ts = strict_time(F.col("itime"))
    off = (F.unix_timestamp(F.col("arrival_ts").cast("timestamp")) - F.unix_timestamp(ts.cast("timestamp")))
    rec = acc.select(valid_id(F.col("uuid")).alias("uuid"), off.cast("bigint").alias("offset_s")).where(
        F.col("uuid").isNotNull() & F.col("offset_s").isNotNull())
    agg = rec.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("offset_s").alias("min_offset_s"),
        F.max("offset_s").alias("max_offset_s"),
        F.percentile_approx("offset_s", 0.5, accuracy).alias("median_offset_s"))
    return agg.withColumn("clock_suspect", F.abs(F.col("median_offset_s")) > CLOCK_SUSPECT_S)
