"""Jobs over the configuration tables: field specs, job rows and the IP range table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.operators import geo
from beaconflow.operators.specs import (
    conflicting_changes,
    field_config_as_of,
    specs_by_key,
)
from beaconflow.operators.specs import field_specs as specs_of
from beaconflow.plans.common import DEFAULT_KEY
from beaconflow.sources import config as job_cfg
from beaconflow.sources.tables import read_table

# The default moment at which specs are rebuilt from the change history: the end of the span.
DEFAULT_SPEC_TIME = _dt.datetime(2026, 11, 9, 0, 0)


def field_specs(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Each appkey's ordered output fields for ``key``, with the first problem found."""
    return specs_of(read_table(spark, data_dir, "field_config"), key)


def validate_field_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (job key, appkey) whose enabled field configuration cannot be used."""
    specs = specs_by_key(read_table(spark, data_dir, "field_config"))
    return specs.where(F.col("problem").isNotNull()).select("streaming_key", "appkey", "problem")


def field_specs_as_of(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                      as_of=DEFAULT_SPEC_TIME) -> DataFrame:
    """The specs of ``key`` as they stood at ``as_of``, after the timed field edits."""
    changes = read_table(spark, data_dir, "field_changes").where(F.col("streaming_key") == key)
    if conflicting_changes(changes, as_of).limit(1).count():
        raise job_cfg.ConfigError(f"field changes for {key!r} disagree at the same instant")
    config = field_config_as_of(read_table(spark, data_dir, "field_config")
                                .where(F.col("streaming_key") == key), changes, as_of)
    return specs_of(config, key)


def load_job_config(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """The single configuration row of ``key`` with its topic list normalised."""
    table = read_table(spark, data_dir, "job_config")
    job_cfg.load_job_config(table, key)
    return job_cfg.job_rows(table, key)


def validate_job_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job key: rows, merged topics, whether the formatter is known and the job can start."""
    return job_cfg.validate_job_config(read_table(spark, data_dir, "job_config"))


def ip_ranges_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated range table: distinct well-formed rows flagged for overlaps, plus a
    row counting the malformed ones."""
    return geo.scan_ranges(read_table(spark, data_dir, "ip_ranges"))


def ip_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct ranges that share addresses, with the shared span."""
    return geo.overlap_pairs(read_table(spark, data_dir, "ip_ranges"))
