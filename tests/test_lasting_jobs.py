"""Jobs that go on where an earlier run ended, and tables that change between runs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from beaconflow.operators.clean import attach_spec
from beaconflow.operators.specs import spec_intervals, spec_snapshot
from beaconflow.plans import cleaning, jobs
from beaconflow.plans.offsets import commit_offsets
from beaconflow.sinks import tables as sinks
from beaconflow.streaming.ingest import IngestSink, SpecSource, current_cache, process_batch
from tests.helpers import as_multiset

SPEC = "appkey string, fields array<struct<turn:int,field:string>>"
CONFIG = "streaming_key string, appkey string, field string, turn int, enabled int"
MIDNIGHT = dt.datetime(2026, 11, 2)


def _rows(df):
    return as_multiset([tuple(r) for r in df.collect()])


def _fields_at(spark, changes, times):
    """The fields in force at seconds after midnight, for made-up edits of one field and 180 s between refreshes."""
    config = spark.createDataFrame([("k", "a", "x", 0, 1)], CONFIG)
    edits = spark.createDataFrame([("k", "a", f, t, e, MIDNIGHT + dt.timedelta(seconds=s)) for s, f, t, e in changes],
                                  CONFIG + ", changed_at timestamp_ntz")
    spec = spec_snapshot(spec_intervals(config, edits, "k", MIDNIGHT, 180))
    asked = [(s, "a", MIDNIGHT + dt.timedelta(seconds=s)) for s in times]
    found = attach_spec(spark.createDataFrame(asked, "s int, appkey string, arrival_ts timestamp_ntz"), spec)
    assert found.count() == len(times)
    return {r.s: [f.field for f in r.fields or []] for r in found.collect()}


def test_edits_count_from_the_next_refresh(spark):
    assert _fields_at(spark, [(10, "y", 1, 1)], [0, 179, 180, 500]) == {0: ["x"], 179: ["x"], 180: ["x", "y"], 500: ["x", "y"]}


def test_a_spec_that_no_refresh_loads_is_never_used(spark):
    # y is good for ten seconds between two refreshes, then takes the turn of x.
    assert _fields_at(spark, [(10, "y", 1, 1), (20, "y", 0, 1)], [0, 180, 400]) == {0: ["x"], 180: ["x"], 400: ["x"]}


def test_a_spec_with_every_field_disabled_takes_effect(spark):
    assert _fields_at(spark, [(180, "x", 0, 0), (400, "x", 0, 1)], [179, 180, 539, 540]) == {
        179: ["x"], 180: [], 539: [], 540: ["x"]}


def test_a_rewritten_batch_leaves_each_line_in_one_table(spark, sf01, tmp_path):
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet").where("topic = 'devlog_media'")
    both = spark.createDataFrame([("playback", [(0, "uuid")]), ("heartbeat", [(0, "uuid")])], SPEC)
    sink = IngestSink(out_dir=f"{tmp_path}/t", db="d")
    for spec in (both, both.where("appkey = 'heartbeat'")):
        process_batch(lines, 0, SpecSource(lambda spec=spec: (spec, True)), None, sink)
        counts = {r.table_name: r.rows for r in
                  sinks.table_counts(spark, sink.out_dir, sinks.listed_tables(spark, sink.out_dir)).collect()}
        assert sum(counts.values()) == lines.count()
    assert counts["d.playback_stat"] == 0


def test_fields_that_differ_only_in_case_keep_their_values(spark, tmp_path):
    cleaned = spark.createDataFrame([("a/../b", ["1", "2", "3"])], "appkey string, values array<string>")
    spec = spark.createDataFrame([("a/../b", [(0, "uid"), (1, "Uid"), (2, "uid_2")])], SPEC)
    [(name, names)] = sinks.route_by_appkey(cleaned, spec, str(tmp_path), "d", 0)
    assert names == ["uid", "Uid", "uid_2"] and sinks.listed_tables(spark, str(tmp_path)) == [name]
    row = spark.read.parquet(sinks.table_dir(str(tmp_path), name)).drop("_batch").collect()[0]
    assert row.asDict() == {"uid": "1", "Uid_2": "2", "uid_2_2": "3"}


def test_a_second_ingest_call_reads_only_new_records(spark, data_root, tmp_path):
    source, data = f"{data_root}/sf0.001", tmp_path / "data"
    data.mkdir()
    for name in ("job_config", "field_config", "ip_ranges"):
        os.symlink(f"{source}/{name}.parquet", data / f"{name}.parquet")
    lines = spark.read.parquet(f"{source}/log_lines.parquet")
    half = F.col("offset") % 2 == 0
    run, log = f"{tmp_path}/run", f"{data}/log_lines.parquet"
    lines.where(half).coalesce(1).write.parquet(log)
    first = {r.table_name: r.rows for r in jobs.stream_ingest(spark, str(data), run_dir=run).collect()}
    lines.where(~half).coalesce(1).write.mode("append").parquet(log)
    both = jobs.stream_ingest(spark, str(data), run_dir=run)
    assert 0 < sum(first.values()) < both.agg(F.sum("rows")).first()[0]
    assert _rows(both) == _rows(jobs.stream_ingest(spark, source))


def test_a_live_job_reads_the_topics_from_its_brokers(spark, data_root, tmp_path, monkeypatch):
    source, asked, positions = f"{data_root}/sf0.001", [], []

    def bus(session, brokers, topics, starts):
        asked.append((brokers, sorted(topics)))
        positions.append(starts)
        return jobs.read_log_table_stream(session, source).where(F.col("topic").isin(*topics))

    monkeypatch.setattr(jobs, "read_kafka_stream", bus)
    job = spark.read.parquet(f"{source}/job_config.parquet").where("streaming_key = 'box_rt'").first()
    run = f"{tmp_path}/run"
    sink, _, versions = jobs.run_with_cached_offsets(spark, source, run_dir=run, live=True)
    assert asked == [(job.broker_list, ["devlog_main", "devlog_media"])]
    fresh = spark.read.parquet(f"{source}/offset_cache.parquet").where(
        (F.col("group_name") == job.group_id) & (F.col("updated_at") >= F.lit("2026-11-08").cast("timestamp_ntz")))
    assert {at: n for at, n in positions[0].items() if n is not None} == {
        (r.topic_name, r.partition_num): r.offset for r in fresh.collect()}
    # A second call with the same folder finds nothing new and keeps the tables and the cache.
    state = lambda: (_rows(sinks.table_counts(spark, sink.out_dir, sinks.listed_tables(spark, sink.out_dir))),
                     _rows(current_cache(spark, sink.cache_dir)))
    before = state()
    jobs.run_with_cached_offsets(spark, source, run_dir=run, live=True)
    assert before == state() and before[0] and before[1]
    assert len([v for v in os.listdir(versions) if v.startswith("v=")]) == 2


def test_thousands_of_edits_leave_the_plan_as_it_is(spark):
    def plan(edits):
        history = spark.range(edits).select(
            F.lit("k").alias("streaming_key"), F.concat(F.lit("a"), F.col("id") % 9).alias("appkey"),
            F.concat(F.lit("f"), F.col("id") % 5).alias("field"), (F.col("id") % 5).cast("int").alias("turn"),
            F.lit(1).alias("enabled"), (F.lit(MIDNIGHT) + F.make_dt_interval(mins=F.col("id").cast("int") * 5)).cast("timestamp_ntz").alias("changed_at"))
        spec = spec_snapshot(spec_intervals(spark.createDataFrame([], CONFIG), history, "k", MIDNIGHT, 180))
        lines = spark.createDataFrame([("a1", MIDNIGHT + dt.timedelta(days=400))], "appkey string, arrival_ts timestamp_ntz")
        joined = attach_spec(lines, spec)
        assert [len(r.fields) for r in joined.collect()] == [5]
        return len(joined._jdf.queryExecution().optimizedPlan().toString().splitlines())

    assert plan(50) == plan(10_000)


def test_a_repeated_batch_keeps_its_spec_after_a_restart(spark, tmp_path):
    for field in ("x", "y"):
        specs = SpecSource(lambda: (spark.createDataFrame([("a", [(0, field)])], SPEC), True))
        specs.folder = str(tmp_path)
        assert specs.for_batch(3).collect()[0]["fields"][0]["field"] == "x"
    assert specs.for_batch(4).collect()[0]["fields"][0]["field"] == "y"


def test_commits_are_appended(spark, sf01, tmp_path):
    run = str(tmp_path)
    first, second = (commit_offsets(spark, sf01, run_dir=run).collect() for _ in range(2))
    assert {r.commit_seq + 1 for r in first} == {r.commit_seq for r in second}
    assert spark.read.parquet(f"{run}/ledger").count() == len(first) + len(second)


def test_missing_columns_are_added_to_the_tables(spark, sf01, tmp_path):
    added = jobs.evolve_schema(spark, sf01, tables_dir=str(tmp_path)).orderBy("table_name", "position").collect()
    table = added[0].table_name
    path = sinks.table_dir(str(tmp_path), table)
    names = [r.column_name for r in added if r.table_name == table]
    sinks.write_batch(spark.createDataFrame([("1",)], f"`{names[0]}` string"), path, 0)
    rows = sinks.read_table_dir(spark, path).select(*names).collect()
    assert [tuple(r) for r in rows] == [("1", *[None] * (len(names) - 1))]


def test_catalog_tables_gain_columns_by_name(spark, sf01, tmp_path):
    database = jobs.job_cfg.load_job_config(spark.read.parquet(f"{sf01}/job_config.parquet"), "box_rt").table_name
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/db'")
    try:
        table = f"{database}.playback_stat"
        spark.sql(f"CREATE TABLE {table} (own STRING, dt STRING) USING parquet")
        spark.sql(f"INSERT INTO {table} VALUES ('kept', '2026-11-02')")
        added = jobs.evolve_schema(spark, sf01, catalog=True).collect()
        new = [r.column_name for r in sorted(added, key=lambda r: r.position) if r.table_name == table]
        assert new and "dt" not in new and spark.table(table).columns == ["own", "dt", *new]
        assert [tuple(r) for r in spark.table(table).collect()] == [("kept", "2026-11-02", *[None] * len(new))]
        assert len({r.table_name for r in added}) > 1 and jobs.evolve_schema(spark, sf01, catalog=True).collect() == []
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def test_a_second_reprocessing_appends_nothing_twice(spark, sf01, tmp_path):
    run = str(tmp_path)
    first = cleaning.reprocess_rejects(spark, sf01, out_dir=run)
    tables = [t for t in sinks.listed_tables(spark, f"{run}/tables") if not t.endswith("rejects")]
    before = _rows(sinks.table_counts(spark, f"{run}/tables", tables))
    left = first.where("new_reason IS NOT NULL").count()
    again = cleaning.reprocess_rejects(spark, sf01, out_dir=run)
    assert again.count() == left and again.where("new_reason IS NULL").count() == 0
    assert _rows(sinks.table_counts(spark, f"{run}/tables", tables)) == before and before
