"""Streams read every file of a table and lose no late record; small rules of the line format."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beaconflow.functions.payload import parse_json_object
from beaconflow.operators import sizing
from beaconflow.operators.components import component_roots
from beaconflow.operators.records import strict_time
from beaconflow.operators.specs import spec_snapshot
from beaconflow.plans import jobs, offsets
from beaconflow.sources import tables
from beaconflow.sources.config import normalise_topics
from beaconflow.sources.log_stream import kafka_options, read_log_table_stream, stage_archive
from beaconflow.streaming.dedupe import unseen_records
from beaconflow.streaming.ingest import IngestSink, SpecSource, process_batch
from tests.helpers import as_multiset

POSITION = "topic string, partition int, offset bigint"


@pytest.fixture(scope="module")
def folder_table(spark, sf01, tmp_path_factory):
    """The log table as a folder with one file per topic, so that topics arrive one after the other."""
    root = tmp_path_factory.mktemp("tables")
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet")
    lines.repartition(3, "topic").write.parquet(f"{root}/log_lines.parquet")
    return str(root)


def count_stream(spark, stream, path):
    q = (stream.writeStream.format("parquet").option("path", f"{path}/out").option("checkpointLocation", f"{path}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{path}/out").count()


def test_a_table_streams_whole_as_one_file_or_as_a_folder(spark, sf01, folder_table, tmp_path):
    rows = spark.read.parquet(f"{sf01}/log_lines.parquet").count()
    assert count_stream(spark, read_log_table_stream(spark, sf01), tmp_path / "file") == rows
    assert count_stream(spark, read_log_table_stream(spark, folder_table), tmp_path / "folder") == rows


def test_streamed_positions_pass_once(spark, folder_table):
    streamed = jobs.stream_dedupe(spark, folder_table)
    expected = offsets.dedupe_replayed_lines(spark, folder_table).select(*streamed.columns)
    rows = lambda df: sorted(df.collect(), key=lambda r: r[:3])
    assert rows(streamed) == rows(expected)


def test_late_records_are_kept_and_a_batch_can_run_again(spark, tmp_path):
    seen = str(tmp_path / "seen")
    batch = lambda *rows: spark.createDataFrame([("t", 0, o) for o in rows], POSITION)
    found = lambda df: sorted(r["offset"] for r in df.collect())
    assert found(unseen_records(batch(5, 5, 6), 0, seen)) == [5, 6]
    assert found(unseen_records(batch(1, 6, 7), 1, seen)) == [1, 7]
    assert found(unseen_records(batch(1, 6, 7), 1, seen)) == [1, 7]
    assert found(unseen_records(batch(1, 5, 7), 2, seen)) == []


def test_lost_offsets_stop_the_stream():
    assert "failOnDataLoss" not in kafka_options("broker:9092", ["a"])


@pytest.mark.parametrize("text, accepted", [
    ('{"itime":"x"}', True), (' {"itime":"x", "v":{"a":[1]}}\n', True), ("{itime:\"x\"}", True), ("{}", True),
    ('{"itime":"x"} {"b":1}', False), ('{"itime":"x"}}', False), ('{"itime":"x"},{"b":1}', False), ('{"a":1', False)])
def test_a_payload_is_one_json_object(spark, text, accepted):
    row = spark.createDataFrame([(text,)], "t string").select(parse_json_object("t").alias("m")).first()
    assert (row["m"] is not None) is accepted


def test_topic_names_lose_all_outer_white_space(spark):
    row = spark.createDataFrame([(" a,\tb\n,,b",)], "t string").select(normalise_topics(F.col("t")).alias("t")).first()
    assert row["t"] == ["a", "b"]


def test_device_time_does_not_depend_on_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-02-30 00:00:00",)], "t string")
        assert [r[0] for r in times.select(strict_time(F.col("t"))).collect()] == [dt.datetime(2026, 3, 8, 2, 30), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    edges = chain + [(100, k) for k in range(101, 130)] + [(200, 200), (301, 300), (300, 301), (None, 5)]
    roots = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 1 for i in range(1, 41)} | {k: 100 for k in range(100, 130)} | {300: 300, 301: 300}
    assert roots == expected


def _most_text_in_a_task(lines):
    return max(r["n"] for r in lines.groupBy(F.spark_partition_id()).agg(F.sum(F.length("line")).alias("n")).collect())


@pytest.mark.parametrize("rows", [2_000, 20_000])
def test_a_task_keeps_no_more_text_of_a_longer_log(spark, tmp_path, monkeypatch, rows):
    # Made-up lines of 100 characters: one large file among small ones.
    monkeypatch.setattr(tables, "TASK_BYTES", 20_000)
    lines = spark.range(rows).select(F.lit("t").alias("topic"), F.lpad(F.col("id").cast("string"), 100, "x").alias("line"))
    lines.coalesce(1).write.parquet(f"{tmp_path}/log")
    lines.limit(8).repartition(8).write.mode("append").parquet(f"{tmp_path}/log")
    stored = spark.read.parquet(f"{tmp_path}/log")
    spread = tables.spread_lines(stored)
    assert _most_text_in_a_task(spread) <= 1.2 * 20_000
    assert as_multiset(map(tuple, spread.collect())) == as_multiset(map(tuple, stored.collect()))


def test_a_batch_is_kept_in_shares_of_bounded_size(spark, tmp_path, monkeypatch):
    # Made-up lines that no check accepts, so that all are rejects; each task writes one file of them.
    monkeypatch.setattr(tables, "TASK_BYTES", 20_000)
    lines = spark.range(4_000).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit("2026-11-02").cast("timestamp_ntz").alias("arrival_ts"), F.lit("x" * 100).alias("line"))
    spec = spec_snapshot(spark.createDataFrame([("a", [(0, "uuid")])], "appkey string, fields array<struct<turn:int,field:string>>"))
    process_batch(lines, 0, SpecSource(lambda: (spec, True)), None, IngestSink(out_dir=f"{tmp_path}/t", db="d"))
    rejects = spark.read.parquet(f"{tmp_path}/t/d.rejects")
    assert rejects.count() == 4_000
    assert len(rejects.inputFiles()) >= 20


def test_reloaded_specs_clean_a_long_log_in_bounded_shares(spark, sf01, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 100_000)
    assert len(jobs.reload_specs(spark, sf01).inputFiles()) >= 20


def test_slices_of_a_longer_log_have_more_files(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 50_000)
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet")
    files = stage_archive(lines, f"{tmp_path}/a", 2)
    staged = spark.read.parquet(f"{tmp_path}/a")
    assert files > 20 and len(staged.inputFiles()) == 2 * files
    assert staged.count() == lines.count()


def test_a_backfill_keeps_a_long_log_in_bounded_shares(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 100_000)
    counts = {r.table_name: r.rows for r in jobs.backfill_from_archive(spark, sf01, out_dir=str(tmp_path)).collect()}
    written = spark.read.parquet(f"{tmp_path}/tables/box_stat.playback_stat")
    assert written.count() == counts["box_stat.playback_stat"]
    assert len(written.inputFiles()) >= 10


def test_a_stream_keeps_a_long_log_in_bounded_shares(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 100_000)
    jobs.stream_ingest(spark, sf01, run_dir=str(tmp_path))
    assert len(spark.read.parquet(f"{tmp_path}/tables/box_stat.playback_stat").inputFiles()) >= 10


def test_a_resumed_stream_keeps_a_long_log_in_bounded_shares(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 100_000)
    sink = jobs.run_with_durable_offsets(spark, sf01, run_dir=str(tmp_path))
    assert len(spark.read.parquet(f"{sink.out_dir}/box_stat.playback_stat").inputFiles()) >= 10


def test_a_restarted_stream_still_reads_slice_by_slice(spark, sf01, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 50_000)
    sink, _ = jobs._run_with_one_stop(spark, sf01, "box_rt", "restart", 2, 0, False)
    written = spark.read.parquet(f"{sink.out_dir}/box_stat.playback_stat")
    assert [r[0] for r in written.select("_batch").distinct().sort("_batch").collect()] == [0, 1]
    assert len(written.inputFiles()) >= 20


def test_a_resumed_stream_deals_out_busy_addresses_under_a_large_range_table(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 100_000)
    monkeypatch.setattr(sizing, "BROADCAST_MAX_BYTES", 0)
    sink = jobs.run_with_durable_offsets(spark, sf01, run_dir=str(tmp_path))
    assert len(spark.read.parquet(f"{sink.out_dir}/box_stat.playback_stat").inputFiles()) >= 10


def test_a_restarted_stream_deals_out_busy_addresses_under_a_large_range_table(spark, sf01, monkeypatch):
    plain = {r.table_name: r.rows for r in jobs.stream_ingest(spark, sf01).collect()}
    monkeypatch.setattr(tables, "TASK_BYTES", 50_000)
    monkeypatch.setattr(sizing, "BROADCAST_MAX_BYTES", 0)
    sink, _ = jobs._run_with_one_stop(spark, sf01, "box_rt", "restart", 2, 0, False)
    written = spark.read.parquet(f"{sink.out_dir}/box_stat.playback_stat")
    assert len(written.inputFiles()) > 2 * 8  # the session's shuffle partitions, in each batch
    assert written.count() == plain["box_stat.playback_stat"]
