"""Job configuration: the one row describing a streaming job key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names under which the line formatter of this package is registered.
KNOWN_FORMATTERS = ("sdk_v3", "sdk_legacy")
WHITE_SPACE = " \t\n\r\x0b\x0c"
JOB_COLUMNS = ["streaming_key", "app_name", "driver_cores", "formator", "topics",
               "group_id", "table_name", "broker_list"]


class ConfigError(RuntimeError):
    """A job's configuration cannot start it."""


def normalise_topics(topics: Column) -> Column:
    """Comma-separated topic text to a sorted array of distinct, trimmed, non-empty names."""
    items = F.transform(F.split(topics, ",", -1), lambda t: F.trim(t, F.lit(WHITE_SPACE)))
    return F.array_sort(F.array_distinct(F.filter(items, lambda t: t != "")))


def job_rows(job_config: DataFrame, key: str) -> DataFrame:
    """The rows of ``key`` with normalised topics (exact, case-sensitive key match)."""
    return (job_config.where(F.col("streaming_key") == key)
            .withColumn("topics", F.coalesce(normalise_topics(F.col("topics")),
                                             F.array().cast("array<string>")))
            .select(*JOB_COLUMNS))


@dataclass(frozen=True)
class JobConfig:
    streaming_key: str
    app_name: str | None
    driver_cores: str | None
    formator: str | None
    topics: tuple[str, ...]
    group_id: str | None
    table_name: str | None
    broker_list: str | None


def load_job_config(job_config: DataFrame, key: str) -> JobConfig:
    """The single configuration row of ``key``; zero or several rows refuse the job."""
    rows = job_rows(job_config, key).limit(3).collect()
    if len(rows) != 1:
        n = job_config.where(F.col("streaming_key") == key).count()
        raise ConfigError(f"job key {key!r} has {n} configuration rows; exactly one is required")
    r = rows[0].asDict()
    r["topics"] = tuple(r["topics"] or ())
    return JobConfig(**r)


def validate_job_config(job_config: DataFrame) -> DataFrame:
    """One row per job key: row count, merged topics, formatter check and startability."""
    known = F.coalesce(F.col("formator").isin(*KNOWN_FORMATTERS), F.lit(False))
    agg = job_config.groupBy("streaming_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.flatten(F.collect_list(F.coalesce(normalise_topics(F.col("topics")),
                                            F.array().cast("array<string>")))).alias("all_topics"),
        F.min(known.cast("int")).alias("known"),
        F.min((F.col("group_id").isNotNull() & F.col("table_name").isNotNull()).cast("int")).alias("named"),
    )
    topics = F.array_sort(F.array_distinct(F.col("all_topics")))
    return agg.select(
        "streaming_key", "n_rows", topics.alias("topics"),
        (F.col("known") == 1).alias("formatter_known"),
        ((F.col("n_rows") == 1) & (F.size(topics) > 0) & (F.col("known") == 1)
         & (F.col("named") == 1)).alias("startable"))
