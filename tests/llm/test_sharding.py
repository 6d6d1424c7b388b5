"""Sharding by jump hashing: published values, what moves when a shard is added, and files read back."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconflow.llm import jobs, sharding


def jump_one(key, shards):
    """The shard of one key, from the published description."""
    shard, after = -1, 0
    while after < shards:
        shard = after
        key = (key * 2862933555777941757 + 1) % 2**64
        after = int((shard + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return shard


def test_jumps_agree_with_one_key_at_a_time():
    r = random.Random(3)
    keys = [0, 1, 2**64 - 1, *(r.randrange(2**64) for _ in range(500))]
    for shards in (1, 2, 8, 9, 1000):
        assert sharding.jump(np.array(keys, np.uint64), shards).tolist() == [jump_one(k, shards) for k in keys]
    assert sharding.jump(np.array([42, 0xDEAD10CC, 256], np.uint64), 1024).tolist()[2] == 520
    assert sharding.jump(np.array([], np.uint64), 8).tolist() == []


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    return [None, "", "ä" * 70_000, "same", "same"] + ["w" * r.randrange(40) for _ in range(800)]


def test_shards_hold_every_document_once(spark, texts, tmp_path):
    rows = [(i, t, "clash", 3, 5) for i, t in enumerate(texts)] + [(None, "no id", "x", 1, 1), (None, None, "x", 1, 1), (4, "same", "x", 1, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int, size int").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet"))
    found = jobs.shard_documents(spark, str(tmp_path)).collect()
    size = lambda t: len((t or "").encode())
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == \
        sorted((str(i), size(t) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    for shard in range(8):
        slots = [r["slot"] for r in found if r["shard"] == shard]
        assert sorted(slots) == list(range(len(slots))) and 60 < len(slots) < 140
    moved = [r for r in found if r["shard"] != r["grown_shard"]]
    assert {r["grown_shard"] for r in moved} == {8} and 50 < len(moved) < 140


def test_only_a_new_shards_rows_move(spark, texts):
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "name string, text string")
    before, after = (dict(docs.select("name", sharding.shard_of(F.col("name"), n)).collect()) for n in (4, 5))
    moved = {r["name"] for r in sharding.rows_to_move(docs, 4, "name").collect()}
    assert moved == {k for k in before if before[k] != after[k]} == {k for k in after if after[k] == 4}


def test_an_empty_table_has_empty_shards(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    sharding.write_shards(docs, str(tmp_path / "none"), 8)
    assert sharding.read_shards(spark, str(tmp_path / "none")).count() == 0
