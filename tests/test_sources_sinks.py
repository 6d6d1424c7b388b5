"""Sources and sinks: range file, Kafka options, by-name append, schema evolution, batch rewrites."""

import datetime as dt
import json
import os
import tempfile

import pytest

from beaconflow.operators.geo import scan_ranges
from beaconflow.operators.offsets import fallback_positions, positions
from beaconflow.sinks import tables as sinks
from beaconflow.sources.log_stream import kafka_options
from beaconflow.sources.ranges import read_ip_ranges_tsv


def test_range_file(spark):
    folder = tempfile.mkdtemp(prefix="ranges-")
    path = os.path.join(folder, "ranges.tsv")
    # A made-up range file with an empty line and a deliberately bad bound.
    with open(path, "w") as fh:
        fh.write('CN\t"Bei\tjing"\t-\tisp\t100\t200\n'.replace('"Bei\tjing"', '"Beijing"'))
        fh.write("\n")
        fh.write("CN\tP\tC\tI\t300\tabc\n")
    df = read_ip_ranges_tsv(spark, path)
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("CN", '"Beijing"', "-", "isp", 100, 200), ("CN", "P", "C", "I", 300, None)]
    assert {r["country"]: r["n_malformed"] for r in scan_ranges(df).collect()}["#malformed"] == 1


def test_kafka_options():
    opts = kafka_options("b:9092", ["t2", "t1", "t2"])
    assert opts["subscribe"] == "t1,t2" and opts["startingOffsets"] == "earliest"
    opts = kafka_options("b:9092", ["t1"], {("t1", 0): 5, ("t1", 2): 0})
    assert json.loads(opts["assign"]) == {"t1": [0, 2]}
    assert json.loads(opts["startingOffsets"]) == {"t1": {"0": 5, "2": 0}}
    # Partition 1 has no position and starts from the beginning; partition 2 is left out.
    opts = kafka_options("b:9092", ["t1", "t2"], {("t1", 0): 5, ("t1", 2): None}, {"t1": 3, "t2": 1})
    assert json.loads(opts["assign"]) == {"t1": [0, 1], "t2": [0]}
    assert json.loads(opts["startingOffsets"]) == {"t1": {"0": 5, "1": -2}, "t2": {"0": -2}}


def test_new_partitions_are_read_from_their_beginning():
    # All partitions are wanted, so later ones are found while the stream runs; partition 7 is gone.
    opts = kafka_options("b:9092", ["t1"], {("t1", 0): 5, ("t1", 7): 3}, {"t1": 2})
    assert opts["subscribe"] == "t1" and "assign" not in opts
    assert json.loads(opts["startingOffsets"]) == {"t1": {"0": 5, "1": -2}}


def test_a_disabled_partition_without_a_fresh_offset_is_left_out(spark):
    cache = spark.createDataFrame([("g", "t", 0, 9, dt.datetime(2026, 1, 2))], "group_name string, topic_name string, "
                                  "partition_num int, offset bigint, updated_at timestamp_ntz")
    ledger = spark.createDataFrame([("g", "t", 0, 5, 0), ("g", "t", 1, 7, 1), ("g", "t", 2, 4, 0)], "group_name string, "
                                   "topic_name string, partition_num int, offset bigint, enabled int")
    chosen = lambda at: positions(fallback_positions(cache, ledger, "g", at, 86_400))
    assert chosen(dt.datetime(2026, 1, 2)) == {("t", 0): 9, ("t", 2): None}
    assert chosen(dt.datetime(2026, 1, 9)) == {("t", 0): None, ("t", 1): 7, ("t", 2): None}


def test_append_by_name_keeps_earlier_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="append-"), "t")
    spark.createDataFrame([("old", "1", "2")], "note string, b string, a string").write.parquet(path)
    batch = spark.createDataFrame([("x", "y")], "a string, b string")
    sinks.append_by_name(batch, ["note", "b", "a"], lambda d: d.write.mode("append").parquet(path))
    got = sorted((tuple(r) for r in spark.read.parquet(path).select("note", "a", "b").collect()), key=str)
    assert got == [("old", "2", "1"), (None, "x", "y")]
    with pytest.raises(ValueError):
        sinks.append_by_name(spark.createDataFrame([("z",)], "zz string"), ["a"], lambda d: None)


def test_missing_columns_and_alter_text():
    assert sinks.missing_columns(list("abcdef"), list("edcba")) == [("f", 5)]
    assert sinks.add_columns_sql("db.t", ["f"]) == "ALTER TABLE db.t ADD COLUMNS (`f` STRING)"


def test_batch_rewrite_replaces_only_that_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="batches-"), "t")
    sinks.write_batch(spark.createDataFrame([("a",), ("b",)], "v string"), path, 1)
    sinks.write_batch(spark.createDataFrame([("c",)], "v string"), path, 2)
    sinks.write_batch(spark.createDataFrame([("a2",)], "v string"), path, 1)
    got = sorted((r.v, r._batch) for r in spark.read.parquet(path).collect())
    assert got == [("a2", 1), ("c", 2)]


def test_evolved_table_reads_null_in_new_columns(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="evolve-"), "t")
    sinks.write_batch(spark.createDataFrame([("1",)], "a string"), path, 1)
    sinks.write_batch(spark.createDataFrame([("2", "x")], "a string, f string"), path, 2)
    got = sorted((tuple(r) for r in sinks.read_table_dir(spark, path).select("a", "f").collect()), key=str)
    assert got == [("1", None), ("2", "x")]
