"""Classification and projection: the whole cleaning transform, raw line to app row.

``classify_lines`` attaches each line's spec (a broadcast equi-join on appkey) and
its first failed check. ``clean_lines`` keeps accepted lines, adds location
from the range join when the spec asks for it, and builds ``names``/``values``
by mapping every configured field through one ``transform`` over the spec array,
so any number of appkeys and fields costs one projection, not one per appkey.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.functions import col, lit, resolve_field_sql, with_json_object
from beaconflow.operators.geo import LABELS, enrich_geo
from beaconflow.operators.parse import POSITION, parse_lines, reason_column, with_time_parts

# Field names answered by the job itself rather than looked up in the payload.
GEO_FIELDS = ("country", "province", "city", "isp")
RESERVED_FIELDS = GEO_FIELDS + ("appkey", "ltype", "value", "dt", "hour", "mins")
MISSING = "-"


def attach_spec(parsed: DataFrame, spec: DataFrame) -> DataFrame:
    """Left-join each line to its appkey's spec; adds ``fields`` and ``known``.

    Appkeys are compared exactly (case-sensitive, untrimmed). ``spec`` is a ``spec_snapshot``, which Spark
    broadcasts if it is small. Specs with ``since`` and ``until`` are joined as of each line's
    arrival, and ``spec_version`` says since when the line's spec is in force.
    """
    if "since" in spec.columns:
        joined = _as_of(parsed, spec)
    else:
        sp = spec.select(F.col("appkey").alias("__spec_appkey"), "fields")
        joined = parsed.join(sp, parsed["appkey"] == sp["__spec_appkey"], "left").drop("__spec_appkey")
    return joined.withColumn("known", F.col("fields").isNotNull())


def _as_of(parsed: DataFrame, spec: DataFrame) -> DataFrame:
    """Join lines to the spec in force when they arrived.

    Replaced specs are found by appkey and day, so that a line is compared only with its app's specs of that day,
    however long the history is. The current spec of an app is found by appkey.
    """
    day = lambda ts: F.unix_date(ts.cast("date"))
    past = spec.where("until IS NOT NULL").select(
        F.col("appkey").alias("__past"), F.explode(F.sequence(day(F.col("since")), day(F.col("until")))).alias("__day"),
        F.col("since").alias("__from"), F.col("until").alias("__to"), F.struct("since", "fields").alias("__old"))
    current = spec.where("until IS NULL").select(
        F.col("appkey").alias("__now"), F.col("since").alias("__since"), F.struct("since", "fields").alias("__new"))
    at = F.col("arrival_ts")
    found = (parsed.join(past, (F.col("appkey") == F.col("__past")) & (day(at) == F.col("__day"))
                         & (F.col("__from") <= at) & (at < F.col("__to")), "left")
             .join(current, (F.col("appkey") == F.col("__now")) & (F.col("__since") <= at), "left")
             .withColumn("__spec", F.coalesce("__new", "__old")))
    return found.select(*parsed.columns, F.col("__spec.since").alias("spec_version"), F.col("__spec.fields").alias("fields"))


def classify_lines(lines: DataFrame, spec: DataFrame) -> DataFrame:
    """Parse ``lines`` and add ``reason`` (null for accepted lines), keeping every row.

    With a spec that changes over time (``spec_intervals``) each line uses the one in force when it arrived.
    """
    return attach_spec(parse_lines(lines, keep_payload=False), spec).withColumn("reason", reason_column())


def spec_uses_location(spec: DataFrame) -> bool:
    """Whether any configured field needs the range join (read from the spec snapshot)."""
    return any(f["field"] in GEO_FIELDS for r in spec.select("fields").collect() for f in r["fields"])


def with_field_context(accepted: DataFrame, ip_ranges, spread_by: list[str] | None = None) -> DataFrame:
    """Add what the reserved fields need: location, time parts, ``value`` text, nested map."""
    out = accepted
    if ip_ranges is not None:
        out = enrich_geo(out, ip_ranges, spread_by=spread_by)
    else:
        out = out.withColumns({c: F.lit(MISSING) for c in LABELS})
    out = with_time_parts(out).withColumn("value_text", col(f"coalesce(top['value'], '{MISSING}')"))
    return with_json_object(out, "nested", "top['value']")


# Reserved fields and the column that answers each; other names are payload lookups.
RESERVED_SOURCES = (
    ("appkey", "appkey"), ("ltype", f"coalesce(ltype, '{MISSING}')"),
    ("country", "country"), ("province", "province"), ("city", "city"), ("isp", "isp"),
    ("value", "value_text"), ("dt", "dt"), ("hour", "hour"), ("mins", "mins"),
)


def field_value_sql(name: str) -> str:
    """Output text of the configured field named by SQL expression ``name``; never null."""
    branches = " ".join(f"WHEN {name} = {lit(field)} THEN {src}" for field, src in RESERVED_SOURCES)
    lookup = resolve_field_sql("top", "nested", name)
    return f"coalesce(CASE {branches} ELSE {lookup} END, '{MISSING}')"


def clean_lines(classified: DataFrame, ip_ranges, spread_by: list[str] | None = None) -> DataFrame:
    """Accepted lines with ``names`` and ``values`` in turn order, plus context columns.

    Streams pass the columns that tell lines apart as ``spread_by`` (see ``enrich_geo``).
    """
    accepted = classified.where(F.col("reason").isNull())
    ctx = with_field_context(accepted, ip_ranges, spread_by)
    return ctx.withColumns({
        "names": col("transform(fields, f -> f.field)"),
        "values": col(f"transform(fields, f -> {field_value_sql('f.field')})"),
    })


def clean_logs(lines: DataFrame, ip_ranges: DataFrame, spec: DataFrame) -> DataFrame:
    """The cleaning transform as a table: ``topic, partition, offset, appkey, names, values``."""
    ranges = ip_ranges if spec_uses_location(spec) else None
    cleaned = clean_lines(classify_lines(lines, spec), ranges)
    return cleaned.select(*POSITION, "appkey", "names", "values")


def project_fields(cleaned: DataFrame) -> DataFrame:
    """One row per accepted line and configured field: ``position, field, value``."""
    return cleaned.select(
        *POSITION, "appkey",
        F.posexplode(F.arrays_zip(F.col("names").alias("field"), F.col("values").alias("value")))
        .alias("position", "fv"),
    ).select(*POSITION, "appkey", F.col("position").cast("int"), "fv.field", "fv.value")
