"""Laws of the cleaning job over the shared tables and the odd-row copy."""

import os

import pytest
from pyspark.sql import functions as F

from beaconflow.plans import analytics, cleaning, jobs, offsets
from beaconflow.plans.common import classified_lines, load_spec


def test_accepted_plus_rejected_is_input(spark, sf01):
    c = cleaning.classify_records(spark, sf01)
    total = spark.read.parquet(f"{sf01}/log_lines.parquet").count()
    assert c.count() == total
    accepted = c.where(F.col("reason").isNull()).count()
    assert cleaning.clean_logs(spark, sf01).count() == accepted
    assert cleaning.quarantine_rejects(spark, sf01).count() == total - accepted


def test_clean_values_align_with_names(spark, sf01):
    rows = cleaning.clean_logs(spark, sf01)
    bad = rows.where((F.size("names") != F.size("values")) | F.exists("values", lambda v: v.isNull()))
    assert bad.count() == 0


def test_range_join_keeps_row_count(spark, sf01):
    located = cleaning.enrich_geo(spark, sf01)
    parsed = cleaning.ip_to_number(spark, sf01).where(~F.col("bad_ip"))
    assert located.count() == parsed.count()


def test_stream_equals_batch(spark, sf01):
    counts = {r.table_name: r.rows for r in jobs.stream_ingest(spark, sf01).collect()}
    topics = ["devlog_main", "devlog_media"]
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet").where(F.col("topic").isin(*topics))
    assert sum(counts.values()) == lines.count()
    batch = cleaning.clean_logs(spark, sf01)
    batch_topics = batch.where(F.col("topic").isin(*topics)).groupBy("appkey").count().collect()
    for r in batch_topics:
        assert counts[f"box_stat.{r['appkey']}_stat"] == r["count"]


def test_restart_gives_uninterrupted_result(spark, sf01):
    once = {r.table_name: r.rows for r in jobs.stream_ingest(spark, sf01).collect()}
    again = {r.table_name: r.rows for r in jobs.restart_after_stop(spark, sf01).collect()}
    assert once == again


def test_crash_between_data_and_commit(spark, sf01):
    from beaconflow.operators.offsets import ledger_current_state

    once = {r.table_name: r.rows for r in jobs.stream_ingest(spark, sf01).collect()}
    sink, _ = jobs._run_with_one_stop(spark, sf01, "box_rt", "exactly_once_test", 4, 1, True)
    from beaconflow.sinks.tables import table_counts

    again = {r.table_name: r.rows for r in table_counts(spark, sink.out_dir, list(sink.written)).collect()}
    assert once == again
    ledger = spark.read.parquet(sink.ledger_dir)
    assert ledger.select("commit_seq").distinct().count() == 4
    state = {(r.topic_name, r.partition_num): r.offset for r in ledger_current_state(ledger).collect()}
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet").where(F.col("topic").isin("devlog_main", "devlog_media"))
    ends = {(r.topic, r.partition): r.e for r in lines.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("e")).collect()}
    assert state == ends


def test_stream_dedupe_equals_batch(spark, sf01):
    assert jobs.stream_dedupe(spark, sf01).count() == offsets.dedupe_replayed_lines(spark, sf01).count()


@pytest.mark.parametrize("slices", [None, 3])
def test_stream_hourly_counts_equal_batch(spark, sf01, slices):
    a = {tuple(r) for r in jobs.stream_hourly_counts(spark, sf01, slices=slices).collect()}
    b = {tuple(r) for r in analytics.hourly_app_counts(spark, sf01).collect()}
    assert a == b


def test_sessions_against_brute_force(spark, sf01):
    got = analytics.device_sessions(spark, sf01).select("uuid", "session_start", "n_records").collect()
    # Brute force in plain Python over the same small input: sort each device's times.
    from beaconflow.operators.records import one_per_position, strict_time, valid_id, with_payload_fields

    acc = classified_lines(spark, sf01).where(F.col("reason").isNull())
    acc = one_per_position(with_payload_fields(acc, ["uuid"]))
    rec = acc.select(valid_id(F.col("uuid")).alias("u"), strict_time(F.col("itime")).alias("t")).where(
        F.col("u").isNotNull() & F.col("t").isNotNull()).collect()
    by = {}
    for r in rec:
        by.setdefault(r.u, []).append(r.t)
    want = set()
    for u, ts in by.items():
        ts.sort()
        start, n = ts[0], 1
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 1800:
                want.add((u, start, n))
                start, n = b, 0
            n += 1
        want.add((u, start, n))
    assert {tuple(r) for r in got} == want


def test_top_content_matches_full_ranking(spark, sf01):
    got = {(r.dt, r.rank, r.contentid) for r in analytics.top_content_daily(spark, sf01).collect()}
    # The same records, ranked in full in plain Python.
    pb = analytics._playback(spark, sf01, "box_rt").where(~F.col("contentid").isin("-", ""))
    rows = pb.groupBy("dt", "contentid").agg(F.countDistinct("uuid").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.dt, []).append((-r.d, -r.n, r.contentid))
    want = {(dt, i + 1, c) for dt, items in by.items() for i, (_, _, c) in enumerate(sorted(items)[:10])}
    assert got == want


def test_approx_devices_within_bounds(spark, sf01):
    exact = {(r.appkey, r.dt): r.devices for r in analytics.daily_active_devices(spark, sf01).collect()}
    est = {(r.appkey, r.dt): r.devices_est for r in analytics.approx_daily_active_devices(spark, sf01).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
        if v < 100:
            assert est[k] == v


@pytest.mark.parametrize("name", ["classify_records", "clean_logs", "ip_ranges_scan", "hourly_app_counts",
                                  "device_identity_graph", "ledger_current_state"])
def test_odd_rows_do_not_fail(spark, data_root, name):
    import importlib

    for mod in ("cleaning", "config", "offsets", "analytics"):
        fn = getattr(importlib.import_module(f"beaconflow.plans.{mod}"), name, None)
        if fn:
            fn(spark, os.path.join(data_root, "odd")).collect()
            return
    raise AssertionError(name)


def test_spec_snapshot_is_small_and_exact(spark, sf01):
    spec = load_spec(spark, sf01)
    assert spec.count() == 7


def test_backfill_slices_add_up_and_rerun_replaces(spark, sf01):
    import datetime as dt

    from beaconflow.session import new_run_dir

    whole = {r.table_name: r.rows for r in jobs.backfill_from_archive(spark, sf01).collect()}
    out = new_run_dir(spark, "backfill_test")
    cut = dt.datetime(2026, 11, 5)
    jobs.backfill_from_archive(spark, sf01, t0=dt.datetime(2000, 1, 1), t1=cut, out_dir=out)
    jobs.backfill_from_archive(spark, sf01, t0=cut, t1=dt.datetime(2100, 1, 1), out_dir=out)
    again = jobs.backfill_from_archive(spark, sf01, t0=cut, t1=dt.datetime(2100, 1, 1), out_dir=out)
    assert {r.table_name: r.rows for r in again.collect()} == whole


def test_identity_components_against_union_find(spark, sf01):
    from beaconflow.operators.records import one_per_position, with_payload_fields

    got = {(r.id_kind, r.id_value): (r.component, r.component_size)
           for r in analytics.device_identity_graph(spark, sf01).collect()}
    acc = classified_lines(spark, sf01).where(F.col("reason").isNull())
    acc = with_payload_fields(acc, list(analytics.ID_KINDS))
    rows = acc.select(*analytics.ID_KINDS).collect()
    # Plain union-find over the same records.
    import re

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        ids = [(k, r[k]) for k in analytics.ID_KINDS
               if r[k] is not None and not re.fullmatch(r"[0:\-]*", r[k])]
        for n in ids:
            parent.setdefault(n, n)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {}
    for members in groups.values():
        uuids = sorted(v.encode() for k, v in members if k == "uuid")
        label = uuids[0].decode() if uuids else sorted(f"{k}:{v}".encode() for k, v in members)[0].decode()
        for n in members:
            want[n] = (label, len(members))
    assert got == want


def test_playtime_quantiles_within_rank_error(spark, sf01):
    import math

    got = {r.dt: r for r in analytics.approx_playtime_quantiles(spark, sf01).collect()}
    vals = analytics._playback(spark, sf01, "box_rt").where(F.col("valid")).select("dt", "playtime").collect()
    by = {}
    for r in vals:
        by.setdefault(r.dt, []).append(r.playtime)
    assert set(got) == set(by)
    for dt, xs in by.items():
        xs.sort()
        n = len(xs)
        assert got[dt].n == n
        for q, est in ((0.5, got[dt].p50), (0.9, got[dt].p90), (0.99, got[dt].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n, (dt, q)


def test_heavy_hitter_ips_bounds(spark, sf01):
    got = {r.ip: r.est_lines for r in analytics.approx_heavy_hitter_ips(spark, sf01).collect()}
    req = cleaning.extract_requests(spark, sf01).where(F.col("matched"))
    counts = {r.ip: r["count"] for r in req.groupBy("ip").count().collect()}
    total = sum(counts.values())
    for ip, c in counts.items():
        if c >= 0.01 * total:
            assert ip in got
        if c < 0.005 * total:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.005 * total


def test_reload_keeps_rows_of_unchanged_specs(spark, sf01):
    changed = {r.appkey for r in spark.read.parquet(f"{sf01}/field_changes.parquet")
               .where(F.col("streaming_key") == "box_rt").select("appkey").distinct().collect()}
    reloaded = jobs.reload_specs(spark, sf01).where(~F.col("appkey").isin(*changed))
    batch = cleaning.clean_logs(spark, sf01).where(~F.col("appkey").isin(*changed))
    from tests.helpers import as_multiset

    assert as_multiset([tuple(r) for r in reloaded.collect()]) == as_multiset([tuple(r) for r in batch.collect()])


def test_device_clock_skew_against_exact(spark, sf01):
    import math

    from beaconflow.operators.records import one_per_position, strict_time, valid_id, with_payload_fields

    got = {r.uuid: r for r in analytics.device_clock_skew(spark, sf01).collect()}
    acc = one_per_position(with_payload_fields(classified_lines(spark, sf01).where(F.col("reason").isNull()), ["uuid"]))
    rows = acc.select(valid_id(F.col("uuid")).alias("u"), strict_time(F.col("itime")).alias("t"), "arrival_ts").where(
        F.col("u").isNotNull() & F.col("t").isNotNull()).collect()
    by = {}
    for r in rows:
        by.setdefault(r.u, []).append(math.floor(r.arrival_ts.timestamp()) - int(r.t.timestamp()))
    assert set(got) == set(by)
    for u, xs in by.items():
        xs.sort()
        g = got[u]
        assert (g.n_records, g.min_offset_s, g.max_offset_s) == (len(xs), xs[0], xs[-1])
        ranks = [i + 1 for i, x in enumerate(xs) if x == g.median_offset_s]
        assert ranks and min(abs(k - math.ceil(0.5 * len(xs))) for k in ranks) <= max(1, 0.01 * len(xs))
        assert g.clock_suspect == (abs(g.median_offset_s) > analytics.CLOCK_SUSPECT_S)


def test_evolving_tables_hold_each_rows_own_fields(spark, sf01):
    got = {(r.table_name, r.column_name): r.non_null for r in jobs.stream_with_schema_evolution(spark, sf01).collect()}
    rows = jobs.reload_specs(spark, sf01).select("appkey", F.explode("names").alias("name"))
    want = {(f"box_stat.{r.appkey}_stat", r.name): r["count"] for r in rows.groupBy("appkey", "name").count().collect()}
    assert got == want


def test_reprocessed_rows_equal_cleaning_under_new_spec(spark, sf01):
    from beaconflow.operators.clean import clean_logs as clean_table
    from beaconflow.operators.specs import spec_snapshot, valid_spec
    from beaconflow.plans.config import field_specs_as_of
    from beaconflow.sources.tables import read_log_lines, read_table
    from tests.helpers import as_multiset

    out = cleaning.reprocess_rejects(spark, sf01)
    assert out.where(F.col("old_reason") != "unknown_appkey").where(F.col("new_reason").isNull()).count() == 0
    accepted = out.where(F.col("new_reason").isNull())
    new_spec = spec_snapshot(valid_spec(field_specs_as_of(spark, sf01)))
    batch = clean_table(read_log_lines(spark, sf01), read_table(spark, sf01, "ip_ranges"), new_spec)
    keys = accepted.select(*["topic", "partition", "offset"]).distinct()
    want = batch.join(keys, ["topic", "partition", "offset"]).select("topic", "partition", "offset", "appkey", "names", "values")
    got = accepted.select("topic", "partition", "offset", "appkey", "names", "values")
    assert as_multiset([tuple(r) for r in got.collect()]) == as_multiset([tuple(r) for r in want.collect()])
