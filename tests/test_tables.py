"""Table-level rules: the range join, field specs, job config and consumer positions."""

import datetime as dt
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from beaconflow.operators import offsets as off
from beaconflow.operators.geo import GeoLookup, enrich_geo, overlap_pairs, prepare_lookup, scan_ranges
from beaconflow.operators.sizing import BROADCAST_MAX_BYTES
from beaconflow.operators.specs import field_specs
from beaconflow.sources.config import ConfigError, load_job_config, validate_job_config
from tests.helpers import as_multiset

RANGE_SCHEMA = "country string, province string, city string, isp string, ip_start bigint, ip_end bigint"


def test_range_join_bounds_and_ambiguity(spark):
    # Made-up ranges for the test, with deliberate repeats, overlaps and malformed rows.
    ranges = spark.createDataFrame([
        ("c1", "p1", "x", None, 3546428672, 3546428679),
        ("c2", "p2", "y", "i2", 100, 200), ("c3", "p3", "z", "i3", 150, 300),
        ("c2", "p2", "y", "i2", 100, 200),           # exact repeat: one range
        ("bad", "b", "b", "b", 10, 5), ("bad", "b", "b", "b", None, 5),
    ], RANGE_SCHEMA)
    ips = [3546428671, 3546428672, 3546428673, 3546428679, 3546428680, 120, 160, 250, 301, None]
    ev = spark.createDataFrame([(i, v) for i, v in enumerate(ips)], "id int, ip_num bigint")
    got = {r["id"]: (r["country"], r["isp"]) for r in enrich_geo(ev, ranges).collect()}
    assert len(got) == len(ips)
    assert [got[i] for i in range(len(ips))] == [
        ("-", "-"), ("c1", "-"), ("c1", "-"), ("c1", "-"), ("-", "-"),
        ("c2", "i2"), ("-", "-"), ("c3", "i3"), ("-", "-"), ("-", "-")]
    scan = {(r["country"], r["overlaps"], r["n_malformed"]) for r in scan_ranges(ranges).collect()}
    assert scan == {("c1", False, None), ("c2", True, None), ("c3", True, None), ("#malformed", None, 2)}
    pairs = [tuple(r) for r in overlap_pairs(ranges).collect()]
    assert pairs == [(100, 200, "y", 150, 300, "z", 150, 200)]


def test_overlaps_are_all_pairs_that_share_addresses(spark):
    random = Random(5)
    starts = [random.choice([random.randrange(300), random.randrange(200_000)]) for _ in range(80)]
    rows = sorted({("c", "p", f"r{i % 40}", "i", s, s + random.choice([0, 5, 90_000])) for i, s in enumerate(starts)},
                  key=lambda r: (r[4], r[5], r[:4]))
    want = sorted((*a[4:], a[2], *b[4:], b[2], max(a[4], b[4]), min(a[5], b[5]))
                  for a, b in combinations(rows, 2) if a[4] <= b[5] and b[4] <= a[5])
    assert sorted(map(tuple, overlap_pairs(spark.createDataFrame(rows + rows[:9], RANGE_SCHEMA)).collect())) == want


def test_events_of_a_busy_address_are_dealt_out_over_tasks(spark):
    # Made-up events: half have one address, some have none, and each id comes twice.
    ranges = spark.createDataFrame([("c1", "p", "x", "i", 100, 200), ("c2", "p", "y", "i", 150, 300)], RANGE_SCHEMA)
    address = F.when(F.col("id") % 2 == 0, 120).when(F.col("id") % 7 > 0, F.col("id") % 400)
    events = spark.range(4000).union(spark.range(4000)).select("id", address.cast("bigint").alias("ip_num")).repartition(16)
    large = GeoLookup(prepare_lookup(ranges).segments, BROADCAST_MAX_BYTES + 1)
    spread = enrich_geo(events, large, keep_coverage=True, spread_by=["id"])
    assert max(r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()) < 2000
    plain = enrich_geo(events, ranges, keep_coverage=True)
    assert spread.columns == plain.columns
    assert as_multiset(map(tuple, spread.collect())) == as_multiset(map(tuple, plain.collect()))


def test_range_join_never_multiplies_on_dense_overlaps(spark):
    rows = [("c", "p", f"r{i}", "i", 1000 + i, 70000 + 10 * i) for i in range(30)]
    ranges = spark.createDataFrame(rows, RANGE_SCHEMA)
    ev = spark.range(0, 200000, 997).select(F.col("id").alias("ip_num"))
    out = enrich_geo(ev, ranges)
    assert out.count() == ev.count()


def test_field_spec_turns(spark):
    cfg = spark.createDataFrame([
        ("k", "a", "x", 9, 1), ("k", "a", "y", 1, 1), ("k", "a", "z", 5, 1), ("k", "a", "z", 5, 1),
        ("k", "b", "x", 0, 1), ("k", "b", "y", 0, 1),
        ("k", "c", "x", 0, 1), ("k", "c", "x", 1, 1),
        ("k", "d", "x", None, 1), ("k", "e", " x", 0, 1), ("k", "f", "x", 0, 0),
    ], "streaming_key string, appkey string, field string, turn int, enabled int")
    got = {r["appkey"]: ([f["field"] for f in r["fields"]], r["problem"]) for r in field_specs(cfg, "k").collect()}
    assert got["a"] == (["y", "z", "x"], None)
    assert got["b"][1] == "duplicate_turn" and got["c"][1] == "duplicate_field"
    assert got["d"][1] == "null_turn" and got["e"][1] == "bad_name" and "f" not in got


def test_job_config_rows(spark):
    # Made-up job configuration rows, some deliberately faulty.
    cfg = spark.createDataFrame([
        ("one", " t2 , t2,t1,", "sdk_v3", "g", "db"), ("two", "t", "sdk_v3", "g", "db"),
        ("two", "t", "sdk_v3", "g", "db"), ("odd", "t", "nope", "g", None),
    ], "streaming_key string, topics string, formator string, group_id string, table_name string")
    for c in ["app_name", "driver_cores", "broker_list"]:
        cfg = cfg.withColumn(c, F.lit(None).cast("string"))
    assert load_job_config(cfg, "one").topics == ("t1", "t2")
    with pytest.raises(ConfigError):
        load_job_config(cfg, "two")
    with pytest.raises(ConfigError):
        load_job_config(cfg, "missing")
    got = {r["streaming_key"]: r["startable"] for r in validate_job_config(cfg).collect()}
    assert got == {"one": True, "two": False, "odd": False}


LEDGER = "group_name string, topic_name string, partition_num int, offset bigint, enabled int"
CACHE = "group_name string, topic_name string, partition_num int, offset bigint, updated_at timestamp_ntz"
T = dt.datetime(2026, 11, 9)


def test_resume_zero_rule(spark):
    ledger = spark.createDataFrame([("g", "t", 0, 5, 1), ("g", "t", 1, 0, 1)], LEDGER)
    lines = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(8)], "topic string, partition int, offset bigint")
    plain = off.replay_from(lines, off.resume_starts(ledger, "g"))
    assert sorted((r.partition, r.offset) for r in plain.collect()) == [(0, o) for o in range(5, 8)] + [(1, o) for o in range(8)]
    zero = off.replay_from(lines, off.resume_starts(ledger, "g", zero_rule=True))
    assert zero.count() == 16


def test_fallback_and_sync(spark):
    durable = spark.createDataFrame([("g", "t", 0, 5, 1), ("g", "t", 1, 7, 1)], LEDGER)
    fast = spark.createDataFrame([("g", "t", 0, 9, T), ("g", "t", 2, 3, T)], CACHE)
    empty = spark.createDataFrame([], CACHE)
    got = {(r.partition_num, r.offset, r.source) for r in off.fallback_starts(
        fast.where("partition_num = 0"), durable, "g", T, 86400).collect()}
    assert got == {(0, 9, "fast")}
    got = {(r.partition_num, r.offset) for r in off.fallback_starts(empty, durable, "g", T, 86400).collect()}
    assert got == {(0, 5), (1, 7)}
    synced = {(r.partition_num, r.offset) for r in off.sync_offsets(durable, fast, "g", T, 86400).collect()}
    assert synced == {(0, 9), (1, 7)}
    stale = fast.withColumn("updated_at", F.lit(dt.datetime(2026, 11, 1)).cast("timestamp_ntz"))
    got = {(r.partition_num, r.source) for r in off.fallback_starts(stale, durable, "g", T, 86400).collect()}
    assert got == {(0, "durable"), (1, "durable")}


def test_ledger_latest_commit_wins(spark):
    commits = spark.createDataFrame([
        ("g", "t", 0, 100, 1, T), ("g", "t", 0, 40, 2, T), ("g", "t", 0, 40, 2, T), ("g", "t", 1, 7, 1, T)],
        "group_name string, topic_name string, partition_num int, until_offset bigint, commit_seq bigint, "
        "committed_at timestamp_ntz")
    got = {(r.partition_num, r.offset, r.commit_seq) for r in off.ledger_current_state(commits).collect()}
    assert got == {(0, 40, 2), (1, 7, 1)}
