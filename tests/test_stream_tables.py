"""Tables kept by streams, and reports on the log, against plain versions of themselves."""

from collections import defaultdict

from pyspark.sql import functions as F

from beaconflow.operators.records import numbered
from beaconflow.plans import analytics, cleaning, jobs, offsets
from beaconflow.streaming.counts import current_counts, merge_hourly_batch
from tests.helpers import as_multiset


def rows(df):
    return as_multiset([tuple(r) for r in df.collect()])


def test_streamed_sessions_equal_those_of_the_whole_log(spark, data_root):
    folder = f"{data_root}/sf0.001"
    expected = rows(analytics.device_sessions(spark, folder))
    assert expected == rows(jobs.stream_device_sessions(spark, folder))
    assert expected == rows(jobs.stream_device_sessions(spark, folder, slices=3))


def test_batches_lag_as_a_plain_search_says(spark, data_root):
    folder = f"{data_root}/sf0.001"
    log, batches = defaultdict(dict), defaultdict(dict)
    for r in spark.read.parquet(f"{folder}/log_lines.parquet").select("topic", "partition", "offset", "arrival_ts").collect():
        log[r.topic, r.partition][r.offset] = r.arrival_ts
    for r in spark.read.parquet(f"{folder}/batch_ranges.parquet").collect():
        batches[r.group_name, r.batch_id][r.topic_name, r.partition_num] = r
    found = offsets.stream_lag_by_batch(spark, folder).collect()
    assert len(found) == len(batches)
    for f in found:
        parts = batches[f.group_name, f.batch_id]
        read = [log[at][o] for at, r in parts.items() for o in range(r.from_offset, r.until_offset) if o in log[at]]
        start, ends = min(r.started_at for r in parts.values()), [r.finished_at for r in parts.values()]
        millis = lambda delta: delta.days * 86_400_000 + delta.seconds * 1000 + delta.microseconds // 1000
        assert tuple(f)[2:] == (start, len(read), max(read, default=None), millis(start - max(read)) if read else None,
                                None if None in ends else millis(max(ends) - start))


def test_rejects_are_listed_newest_first(spark, sf01):
    found = cleaning.reject_samples_by_reason(spark, sf01).collect()
    groups = defaultdict(list)
    for r in found:
        groups[r.reason, r.topic].append(r)
        assert r.sender == (None if r.line is None else r.line.split(" ")[0])
    for group in groups.values():
        group.sort(key=lambda r: r.example_no)
        assert [r.example_no for r in group] == list(range(1, len(group) + 1))
        assert group == sorted(group, key=lambda r: (-r.arrival_ts.timestamp(), r.partition, r.offset))
    rejected = cleaning.classify_records(spark, sf01).where("reason IS NOT NULL").select("topic", "partition", "offset", "reason")
    assert rows(rejected.distinct()) == as_multiset([(r.topic, r.partition, r.offset, r.reason) for r in found])


def test_numbers_run_through_tasks(spark):
    df = spark.range(5000).select((F.col("id") % 3 == 0).alias("k"), "id").repartition(7)
    for r in numbered(df, "n", ["k"], [F.col("id").desc()]).collect():
        later = range(r.id + 1, 5000)
        assert r.n == 1 + sum((i % 3 == 0) == r.k for i in later)


def test_streams_of_topics_hold_every_record(spark, data_root):
    folder = f"{data_root}/sf0.001"
    log = spark.read.parquet(f"{folder}/log_lines.parquet").select("topic", "partition", "offset", "arrival_ts", "line")
    of = lambda *topics: rows(log.where(F.col("topic").isin(*topics)))
    assert rows(jobs.log_stream_scan(spark, folder)) == of("devlog_main", "devlog_media")
    merged = jobs.union_streams(spark, folder, (("devlog_main",), ("devlog_retry", "devlog_main")), 3)
    assert rows(merged) == of("devlog_main") + of("devlog_main", "devlog_retry")


def test_streamed_reject_rates_equal_a_count(spark, data_root):
    folder = f"{data_root}/sf0.001"
    arrivals = spark.read.parquet(f"{folder}/log_lines.parquet").select("topic", "partition", "offset", "arrival_ts").distinct()
    reasons = cleaning.classify_records(spark, folder).join(arrivals, ["topic", "partition", "offset"])
    expected = reasons.groupBy("topic", F.date_trunc("hour", "arrival_ts").cast("timestamp_ntz").alias("h")).agg(
        F.count("*").alias("n"), F.count("reason").alias("r"))
    assert rows(expected) == rows(jobs.stream_reject_rate(spark, folder).select("topic", "window_start", "n_lines", "n_rejected"))


def test_hourly_counts_add_up_when_a_batch_runs_again(spark, tmp_path):
    schema, out = "appkey string, dt string, hour string, uuid string", str(tmp_path / "counts")
    # Made-up records, with dates, hours and devices missing.
    batches = [[("a", "d1", "01", "x"), ("a", "d1", "01", "x"), ("a", "d1", "01", None), ("a", None, None, "x")], [],
               [("a", "d1", "01", "x"), ("a", "d1", "01", "y"), ("b", "", "", None), ("a", None, None, "x")]]
    for number in (0, 1, 2, 2):
        merge_hourly_batch(spark.createDataFrame(batches[number], schema), number, out)
    assert rows(current_counts(spark, out)) == as_multiset(
        [("a", "d1", "01", 5, 2), ("a", None, None, 2, 1), ("b", "", "", 1, 0)])


def test_appended_rows_are_those_of_the_app(spark, data_root):
    folder, app = f"{data_root}/sf0.001", "playback"
    expected = cleaning.clean_logs(spark, folder).where(F.col("appkey") == app).collect()
    found = jobs.jdbc_append(spark, folder, appkey=app).collect()
    assert expected and len({r["table_name"] for r in found}) == 1
    assert as_multiset([(r["row"],) for r in found]) == as_multiset([(dict(zip(r["names"], r["values"])),) for r in expected])
