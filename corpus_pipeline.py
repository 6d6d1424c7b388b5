"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes every stage's
result as Parquet and reads it back as the next one's documents, so that a lost executor
costs one stage's tasks at most.

The first stage gives every row a key of its own, which the others use in place of ``doc_id``.
So documents without an id, or with the same one, are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.llm import exact_copies, host_rules, mixing, near_copies, packing
from beaconflow.session import new_run_dir
from beaconflow.sources.tables import read_table


KEY = "__row_key"


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``KEY``, written once so that every later read finds the same keys."""
    if KEY in docs.columns:
        return docs
    path = f"{new_run_dir(spark, 'corpus')}/keyed"
    docs.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _kept(spark: SparkSession, docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    docs = _keyed(spark, docs)
    kept = judge(docs.withColumn("doc_id", F.col(KEY))).where("kept").select(F.col("doc_id").alias("__kept"))
    return docs.join(kept, F.col(KEY) == F.col("__kept"), "left_semi")


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _kept(spark, docs, host_rules.judge_documents)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _kept(spark, docs, exact_copies.exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _kept(spark, docs, near_copies.near_copies)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix takes it."""
    return mixing.training_order(_keyed(spark, docs), key=KEY).drop(KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", reject_poor_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
