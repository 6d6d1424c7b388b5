"""Shared loaders for the plans: lines, spec snapshots, classified and cleaned lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from beaconflow.operators.clean import classify_lines, clean_lines, spec_uses_location
from beaconflow.operators.specs import field_specs, spec_snapshot, valid_spec
from beaconflow.sources.tables import read_log_lines, read_table

DEFAULT_KEY = "box_rt"
DEFAULT_GROUP = "cg_box_rt"
# End of the default observation span: the time against which cache ages are measured.
DEFAULT_AS_OF = _dt.datetime(2026, 11, 9, 0, 0)
DEFAULT_MAX_AGE_S = 86_400


def load_spec(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Snapshot of the valid spec of ``key`` (``appkey, fields``)."""
    return spec_snapshot(valid_spec(field_specs(read_table(spark, data_dir, "field_config"), key)))


def classified_lines(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                     spec: DataFrame | None = None) -> DataFrame:
    """Every log line parsed, matched to the spec of ``key`` and given its ``reason``."""
    spec = spec if spec is not None else load_spec(spark, data_dir, key)
    return classify_lines(read_log_lines(spark, data_dir), spec)


def cleaned_lines(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                  spec: DataFrame | None = None, always_locate: bool = False) -> DataFrame:
    """Accepted lines with ``names``/``values`` and context columns.

    The range join runs only when the spec asks for a location field, unless
    ``always_locate`` is set.
    """
    spec = spec if spec is not None else load_spec(spark, data_dir, key)
    ranges = read_table(spark, data_dir, "ip_ranges")
    locate = always_locate or spec_uses_location(spec)
    return clean_lines(classified_lines(spark, data_dir, key, spec), ranges if locate else None)
