"""Jobs over the per-line cleaning stages: each exposes one stage of the transform
as a table, so a stage can be audited on real traffic by itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.operators.clean import RESERVED_FIELDS, attach_spec, clean_logs as clean_table
from beaconflow.operators.clean import project_fields as explode_fields
from beaconflow.operators.geo import enrich_geo as locate
from beaconflow.operators.parse import (
    POSITION,
    fence,
    parse_lines,
    with_params,
    with_request,
    with_time_parts,
)
from beaconflow.operators.records import numbered, one_per_position
from beaconflow.plans.common import DEFAULT_KEY, classified_lines, cleaned_lines, load_spec
from beaconflow.sources.tables import read_log_lines, read_table


def extract_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client IP and request query of every line; ``matched`` false when the line has no request."""
    return with_request(read_log_lines(spark, data_dir)).select(*POSITION, "matched", "ip", "query")


def parse_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appkey, ltype, enc and log parameters of every matched line, with ``bad_param``."""
    req = fence(with_request(read_log_lines(spark, data_dir)).where(F.col("matched")))
    return with_params(req).select(*POSITION, "bad_param", "appkey",
                                   F.col("ltype_raw").alias("ltype"), "enc", "log")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_log_lines(spark, data_dir))


def decode_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-decoded payloads of plainly encoded lines; ``ltype`` passes through undecoded."""
    p = _parsed(spark, data_dir).where(F.col("has_log") & F.col("plain"))
    return p.select(*POSITION, "payload", "ltype", "bad_encoding")


def decode_obfuscated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded payload and ltype of obfuscated lines (URL-decode, then undo the substitution)."""
    p = _parsed(spark, data_dir).where(F.col("has_log") & ~F.col("plain"))
    return p.select(*POSITION, "payload", "ltype", "bad_encoding", "missing_ltype")


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payload parsed into a top-level string map, with its required ``itime``."""
    p = _parsed(spark, data_dir).where(F.col("payload").isNotNull() & ~F.col("missing_ltype"))
    return p.select(*POSITION, "bad_json", "missing_itime",
                    F.when(~F.col("bad_json"), F.col("top")).alias("top"), "itime")


def extract_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested ``value`` member of each parsed payload, whole, as text ('-' when absent)."""
    p = _parsed(spark, data_dir).where(F.col("top").isNotNull())
    return p.select(*POSITION, F.coalesce(F.col("top")["value"], F.lit("-")).alias("value_text"))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device date, hour and minute text of every parsed payload with an ``itime``."""
    p = _parsed(spark, data_dir).where(F.col("itime").isNotNull())
    return with_time_parts(p).select(*POSITION, "dt", "hour", "mins")


def ip_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client address of every matched line as a 64-bit number, with ``bad_ip``."""
    p = _parsed(spark, data_dir).where(F.col("matched"))
    return p.select(*POSITION, "ip_num", "bad_ip")


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, province, city and ISP of every valid client address ('-' when unknown)."""
    p = _parsed(spark, data_dir).where(F.col("matched") & ~F.col("bad_ip"))
    located = locate(p.select(*POSITION, "ip_num"), read_table(spark, data_dir, "ip_ranges"))
    return located.select(*POSITION, "ip_num", "country", "province", "city", "isp")


def match_appkeys(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Whether each line's appkey has enabled fields in the spec of ``key``."""
    p = _parsed(spark, data_dir).where(F.col("appkey").isNotNull() & (F.col("appkey") != "-"))
    return attach_spec(p.select(*POSITION, "appkey"), load_spec(spark, data_dir, key)).select(
        *POSITION, "appkey", "known")


def classify_records(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every line with its first failed check (``reason``), null when accepted."""
    return classified_lines(spark, data_dir, key).select(*POSITION, "appkey", "reason")


def clean_logs(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """The cleaning transform: each accepted line as its app's configured names and values."""
    return clean_table(read_log_lines(spark, data_dir), read_table(spark, data_dir, "ip_ranges"),
                       load_spec(spark, data_dir, key))


def project_fields(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """One row per accepted line and configured field, with its turn-order position."""
    return explode_fields(cleaned_lines(spark, data_dir, key))


def resolve_fields(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Payload lookups of every configured non-reserved field of each accepted line."""
    rows = explode_fields(cleaned_lines(spark, data_dir, key))
    return (rows.where(~F.col("field").isin(*RESERVED_FIELDS))
            .select(*POSITION, "appkey", "field", F.col("value").alias("value_text")))


def quarantine_rejects(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every rejected raw line, unchanged, with the reason it failed."""
    return (classified_lines(spark, data_dir, key).where(F.col("reason").isNotNull())
            .select(*POSITION, "arrival_ts", "line", "reason"))


def reject_samples_by_reason(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every rejected line under its reason and topic, newest first, with the address that sent it.

    Readers take as many examples of each reason as they need: ``example_no`` runs from 1 on without gaps.
    """
    rejects = one_per_position(classified_lines(spark, data_dir, key).where(F.col("reason").isNotNull())
                               .select(*POSITION, "arrival_ts", "appkey", "reason", "line"))
    order = [F.col("arrival_ts").desc(), F.col("partition"), F.col("offset")]
    return numbered(rejects, "example_no", ["reason", "topic"], order).select(
        "reason", "topic", F.col("example_no").cast("bigint"), "partition", "offset", "arrival_ts", "appkey",
        F.substring_index("line", " ", 1).alias("sender"), "line")


def custom_formatter(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """The line formatter named in the job's configuration applied to the log.

    An unknown or missing formatter name refuses the job before any data is read.
    """
    from beaconflow.plans.jobs import resolve_formatter
    from beaconflow.sources.config import load_job_config

    job = load_job_config(read_table(spark, data_dir, "job_config"), key)
    return resolve_formatter(job.formator)(spark, data_dir, key)


def replay_offset_range(spark: SparkSession, data_dir: str, topic: str = "devlog_main", partition: int = 0,
                        from_offset: int = 0, until_offset: int = 2 ** 62, key: str = DEFAULT_KEY) -> DataFrame:
    """Cleaned or rejected rows of one partition between two offsets (end exclusive)."""
    spec = load_spec(spark, data_dir, key)
    from beaconflow.operators.clean import classify_lines, clean_lines
    from beaconflow.operators.clean import spec_uses_location

    lines = read_log_lines(spark, data_dir).where(
        (F.col("topic") == topic) & (F.col("partition") == partition)
        & (F.col("offset") >= from_offset) & (F.col("offset") < until_offset))
    classified = classify_lines(lines, spec)
    ranges = read_table(spark, data_dir, "ip_ranges") if spec_uses_location(spec) else None
    accepted = clean_lines(classified, ranges).select(*POSITION, "appkey", "reason", "values")
    rejected = classified.where(F.col("reason").isNotNull()).select(
        *POSITION, "appkey", "reason", F.lit(None).cast("array<string>").alias("values"))
    return accepted.unionByName(rejected)


def reprocess_rejects(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY, as_of=None,
                      out_dir: str | None = None) -> DataFrame:
    """Rejected lines re-run under the spec as of ``as_of``: still rejected, or newly accepted.

    The outcome is written once; from it, newly accepted rows are appended to their
    app tables and the rejects table is replaced by the rows still rejected (below
    ``out_dir`` or a fresh run folder). A further run with the same ``out_dir`` takes up what the
    last one left rejected; one that was cut off is done again. Returns the written outcome.
    """
    from beaconflow.operators.clean import classify_lines, clean_lines
    from beaconflow.operators.specs import spec_snapshot, valid_spec
    from beaconflow.plans.config import DEFAULT_SPEC_TIME, field_specs_as_of
    from beaconflow.session import new_run_dir
    from beaconflow.sinks import tables as sinks
    from beaconflow.sources.config import load_job_config

    db = load_job_config(read_table(spark, data_dir, "job_config"), key).table_name
    run = out_dir or new_run_dir(spark, "reprocess")
    number = len(sinks.listed_tables(spark, f"{run}/done"))
    if number:
        old = (spark.read.parquet(f"{run}/outcome/{number - 1}").where("new_reason IS NOT NULL")
               .withColumn("reason", F.col("new_reason")))
    else:
        old = classified_lines(spark, data_dir, key).where(F.col("reason").isNotNull())
    new_spec = spec_snapshot(valid_spec(field_specs_as_of(spark, data_dir, key, as_of or DEFAULT_SPEC_TIME)))
    lines = old.select(*POSITION, "arrival_ts", "line", F.col("reason").alias("old_reason"))
    again = classify_lines(lines, new_spec).withColumnRenamed("reason", "new_reason")
    ranges = read_table(spark, data_dir, "ip_ranges")
    accepted = clean_lines(again.withColumn("reason", F.col("new_reason")), ranges).select(
        *POSITION, "appkey", "old_reason", "new_reason", "names", "values", "arrival_ts", "line")
    still = again.where(F.col("new_reason").isNotNull()).select(
        *POSITION, "appkey", "old_reason", "new_reason",
        F.lit(None).cast("array<string>").alias("names"), F.lit(None).cast("array<string>").alias("values"),
        "arrival_ts", "line")
    outcome_path = f"{run}/outcome/{number}"
    accepted.unionByName(still).write.mode("overwrite").parquet(outcome_path)
    outcome = spark.read.parquet(outcome_path)
    now_accepted = outcome.where(F.col("new_reason").isNull())
    sinks.route_by_appkey(now_accepted, new_spec, f"{run}/tables", db, number)
    rejects = outcome.where(F.col("new_reason").isNotNull()).select(
        *POSITION, "arrival_ts", "line", F.col("new_reason").alias("reason"))
    rejects.write.mode("overwrite").parquet(sinks.table_dir(f"{run}/tables", sinks.REJECTS_TABLE.format(db=db)))
    sinks.write_batch(spark.range(1), f"{run}/done", number)
    return outcome.select(*POSITION, "appkey", "old_reason", "new_reason", "names", "values")
