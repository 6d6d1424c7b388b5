"""Start-up refusals and spec reload rules of the ingest job."""

import pytest
from pyspark.sql import functions as F

from beaconflow.plans import cleaning, config, jobs
from beaconflow.sources.config import ConfigError
from beaconflow.streaming.ingest import SpecSource


def test_job_key_with_two_rows_is_refused(spark, sf01):
    with pytest.raises(ConfigError):
        config.load_job_config(spark, sf01, "dup_rt")
    row = config.load_job_config(spark, sf01, "media_rt").collect()[0]
    assert row.topics == ["devlog_media", "devlog_retry"]


def test_unknown_formatter_is_refused_before_reading(spark, sf01):
    with pytest.raises(jobs.JobRefused, match="sdk_v1_missing"):
        cleaning.custom_formatter(spark, sf01, "legacy_rt")
    assert cleaning.custom_formatter(spark, sf01, "box_rt").count() > 0


def test_spec_with_a_problem_refuses_the_job(spark, sf01):
    problems = {r.streaming_key for r in config.validate_field_config(spark, sf01).collect()}
    assert "media_rt" in problems and "box_rt" not in problems
    with pytest.raises(jobs.JobRefused):
        jobs.prepare_job(spark, sf01, "media_rt")


def test_reload_keeps_last_good_snapshot(spark):
    # Made-up specs and a fake clock for the reload rule.
    good = spark.createDataFrame([("a", [(0, "x")])], "appkey string, fields array<struct<turn:int,field:string>>")
    newer = spark.createDataFrame([("a", [(0, "y")])], "appkey string, fields array<struct<turn:int,field:string>>")
    now = {"t": 0.0}
    answers = [(good, True), (newer, False), RuntimeError("config unreadable"), (newer, True)]

    def loader():
        item = answers.pop(0)
        if isinstance(item, Exception):
            raise item
        return item

    specs = SpecSource(loader, interval_s=180, clock=lambda: now["t"])
    field = lambda s: s.collect()[0]["fields"][0]["field"]
    assert field(specs.for_batch(0)) == "x"
    now["t"] = 200
    assert field(specs.for_batch(1)) == "x"   # the refreshed spec has a problem
    now["t"] = 400
    assert field(specs.for_batch(2)) == "x"   # the refresh failed
    assert field(specs.for_batch(1)) == "x"   # a retried batch reuses its snapshot
    now["t"] = 600
    assert field(specs.for_batch(3)) == "y"


def test_resume_flag_zero_reads_everything(spark, sf01):
    counts = {r.table_name: r.rows for r in jobs.ingest_with_durable_offsets(spark, sf01, resume=0).collect()}
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet").where(F.col("topic").isin("devlog_main", "devlog_media"))
    assert sum(counts.values()) == lines.count()
    resumed = {r.table_name: r.rows for r in jobs.ingest_with_durable_offsets(spark, sf01).collect()}
    assert sum(resumed.values()) < sum(counts.values())


def test_cached_offsets_end_state(spark, sf01):
    import datetime as dt

    from beaconflow.operators.offsets import fallback_starts, sync_offsets
    from beaconflow.streaming.ingest import current_cache

    sink, run, durable_dir = jobs.run_with_cached_offsets(spark, sf01)
    seed = spark.read.parquet(f"{sf01}/offset_cache.parquet")
    cache = {(r.topic_name, r.partition_num): r.offset
             for r in current_cache(spark, sink.cache_dir, seed).where(F.col("group_name") == "cg_box_rt").collect()}
    starts = {(r.topic_name, r.partition_num): r.offset for r in fallback_starts(
        seed, spark.read.parquet(f"{sf01}/offset_ledger.parquet"), "cg_box_rt", dt.datetime(2026, 11, 9), 86400).collect()}
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet").where(F.col("topic").isin("devlog_main", "devlog_media"))
    read = {}
    for r in lines.select("topic", "partition", "offset").collect():
        if r.offset >= starts.get((r.topic, r.partition), -1):
            read[(r.topic, r.partition)] = max(read.get((r.topic, r.partition), -1), r.offset + 1)
    for part, end in read.items():
        assert cache[part] == end
    # The last durable version equals the sync of the final cache onto the ledger.
    versions = sorted(p.name for p in __import__("pathlib").Path(durable_dir.replace("file:", "")).iterdir()
                      if p.name.startswith("v="))
    final = spark.read.parquet(f"{durable_dir}/{versions[-1]}")
    now = dt.datetime.now() + dt.timedelta(seconds=1)
    want = sync_offsets(spark.read.parquet(f"{sf01}/offset_ledger.parquet"),
                        current_cache(spark, sink.cache_dir, seed), "cg_box_rt", now, 86400)
    from tests.helpers import as_multiset

    assert as_multiset([tuple(r) for r in final.collect()]) == as_multiset([tuple(r) for r in want.collect()])


def test_durable_offsets_ledger_state(spark, sf01):
    from beaconflow.operators.offsets import ledger_current_state
    from beaconflow.plans.offsets import resume_from_offsets

    sink = jobs.run_with_durable_offsets(spark, sf01)
    state = {(r.topic_name, r.partition_num): r.offset
             for r in ledger_current_state(spark.read.parquet(sink.ledger_dir)).collect()}
    read = resume_from_offsets(spark, sf01).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("e"))
    assert state == {(r.topic, r.partition): r.e for r in read.collect()}
    next_seq = spark.read.parquet(f"{sf01}/offset_commits.parquet").where(F.col("group_name") == "cg_box_rt").agg(
        F.max("commit_seq")).collect()[0][0] + 1
    assert spark.read.parquet(sink.ledger_dir).agg(F.min("commit_seq")).collect()[0][0] == next_seq
