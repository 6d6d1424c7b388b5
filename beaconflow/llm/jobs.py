"""The corpus operations applied to the tables of a data folder.

Each job takes the session and the folder that holds ``documents``, ``pages`` and ``labels``,
works on the whole table and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.llm import (exact_copies, host_rules, line_spread, main_text, mixing, near_copies, packing,
                            quality_model, sharding, token_alignment, warc)
from beaconflow.operators.records import materialize
from beaconflow.session import new_run_dir
from beaconflow.sources.tables import read_table, spread

ARCHIVE_DATE = "2026-11-02T00:00:00Z"
RECORD_ID = "urn:page:"
KEEP_SCORE = 0.7
SHARDS = 8


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and read them back: one row per record."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", F.col("url").alias("target_uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    name = lambda page: F.concat(F.lit(RECORD_ID), page.cast("string"))
    records = warc.mark_revisits(pages).withColumns(
        {"record_id": name(F.col("page_id")), "refers_to": name(F.col("refers_to"))})
    archives = materialize(warc.write_archives(records, new_run_dir(spark, "archives"), ARCHIVE_DATE))
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return warc.read_archives(archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), F.col("target_uri").alias("url"), "fault")


def remove_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_spread.remove_common_lines(read_table(spark, data_dir, "documents"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(spread(read_table(spark, data_dir, "pages")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the training mix takes of every document, in the order of training; what it leaves out comes first."""
    return mixing.mix(read_table(spark, data_dir, "documents")).orderBy(F.get("positions", F.lit(0)), "doc_id")


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copies(spread(read_table(spark, data_dir, "documents")))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept, given its source's record."""
    return host_rules.judge_documents(spread(read_table(spark, data_dir, "documents")))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document by a model trained on the labels that aren't held out."""
    docs = spread(read_table(spark, data_dir, "documents"))
    held_out = lambda c: F.coalesce(F.crc32(c.cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = quality_model.score_texts(docs, quality_model.train(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens laid out in training sequences."""
    return packing.pack(spread(read_table(spark, data_dir, "documents")))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens meet in every document, and how common its links are in all documents."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    folder = new_run_dir(spark, "alignment")
    (token_alignment.align(spread(read_table(spark, data_dir, "documents")))
     .select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")).drop("groups")
     .write.parquet(f"{folder}/aligned"))
    aligned = spark.read.parquet(f"{folder}/aligned")
    token_alignment.link_counts(aligned).write.parquet(f"{folder}/links")
    support = token_alignment.link_support(aligned, spark.read.parquet(f"{folder}/links"), "row")
    return aligned.join(support, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into shards, and say where each lies and where it would with one more shard."""
    folder = f"{new_run_dir(spark, 'shards')}/documents"
    sharding.write_shards(spread(read_table(spark, data_dir, "documents")), folder, SHARDS)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.read_shards(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
