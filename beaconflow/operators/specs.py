"""Field specs: which columns each appkey writes, in which order, for one job key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.operators.records import materialize

# A usable output column name: a letter or '_' followed by letters, digits or '_'.
FIELD_NAME_PATTERN = r"\A[A-Za-z_][A-Za-z0-9_]*\z"
SPEC_COLUMNS = ["appkey", "fields", "problem"]


def specs_by_key(field_config: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (streaming_key, appkey) with enabled fields: ordered fields and problem.

    ``fields`` is ``array<struct<turn,field>>`` sorted by turn (exact repeated rows
    count once). ``problem`` is the first of null_turn, duplicate_turn,
    duplicate_field, bad_name that applies. Gapped turns are valid; a turn is a
    sort key, not a slot. One aggregation (a single shuffle) builds it.
    """
    grouped = (field_config.where(F.col("enabled") == 1)
               .groupBy(*extra_keys, "streaming_key", "appkey")
               .agg(F.sort_array(F.collect_set(F.struct(F.col("turn"), F.col("field")))).alias("fields")))
    turns = F.transform("fields", lambda f: f["turn"])
    names = F.transform("fields", lambda f: f["field"])
    n = F.size("fields")
    n_turn = F.size(F.filter(turns, lambda t: t.isNotNull()))
    problem = (F.when(n_turn < n, "null_turn")
               .when(F.size(F.array_distinct(turns)) < n, "duplicate_turn")
               .when(F.size(F.array_distinct(names)) < n, "duplicate_field")
               .when(F.exists(names, lambda x: ~x.rlike(FIELD_NAME_PATTERN)), "bad_name"))
    return grouped.select(*extra_keys, "streaming_key", "appkey", "fields", problem.alias("problem"))


def field_specs(field_config: DataFrame, key: str) -> DataFrame:
    """Specs of one job key: ``appkey, fields, problem``."""
    return (specs_by_key(field_config.where(F.col("streaming_key") == key))
            .select(*SPEC_COLUMNS))


def valid_spec(specs: DataFrame) -> DataFrame:
    """The usable part of a spec: appkeys without a problem, as ``appkey, fields``."""
    return specs.where(F.col("problem").isNull()).select("appkey", "fields")


def field_config_as_of(field_config: DataFrame, field_changes: DataFrame, as_of) -> DataFrame:
    """The field configuration as it stood at ``as_of``.

    Every change with ``changed_at <= as_of`` replaces the rows with the same
    (streaming_key, appkey, field), the latest change winning; fields never
    changed keep their starting rows. Changes at the same instant for the same
    field must agree, otherwise the result holds a ``conflict`` marker row.
    """
    key = ["streaming_key", "appkey", "field"]
    applied = field_changes.where(F.col("changed_at") <= F.lit(as_of))
    latest = applied.groupBy(*key).agg(F.max("changed_at").alias("changed_at"))
    winners = (applied.join(latest, key + ["changed_at"], "inner")
               .select(*key, "turn", "enabled").distinct())
    untouched = field_config.select(*key, "turn", "enabled").join(latest.select(*key), key, "left_anti")
    return untouched.unionByName(winners)


def conflicting_changes(field_changes: DataFrame, as_of) -> DataFrame:
    """Field edits that disagree at the same instant (same key, field and time)."""
    key = ["streaming_key", "appkey", "field", "changed_at"]
    return (field_changes.where(F.col("changed_at") <= F.lit(as_of))
            .select(*key, "turn", "enabled").distinct()
            .groupBy(*key).count().where(F.col("count") > 1))


# A job's spec is configuration: one row per appkey and change. Specs larger than this are
# kept as a written table instead of a local copy.
SPEC_MAX_ROWS = 100_000


def spec_snapshot(spec: DataFrame) -> DataFrame:
    """Freeze a spec, usually into a local relation.

    The job takes one snapshot at start and one per refresh, as a driver-side
    copy of the configuration, so every batch of a run uses the same columns.
    Spark knows the exact size of a local relation and broadcasts it if it is small enough.
    """
    rows = spec.limit(SPEC_MAX_ROWS + 1).toArrow()
    if rows.num_rows > SPEC_MAX_ROWS:
        return materialize(spec)
    return spec.sparkSession.createDataFrame(rows, spec.schema)


def spec_intervals(field_config: DataFrame, field_changes: DataFrame, key: str, epoch: datetime,
                   interval_s: int) -> DataFrame:
    """When each spec of ``key`` is in force while the configuration is edited: ``appkey, since, until, fields``.

    Specs are refreshed at ``epoch`` plus multiples of ``interval_s``, so a change counts from the
    first refresh at or after it, and of several changes of a field between two refreshes only
    the last. A refresh that finds a problem in any spec loads none, and the earlier ones stay.
    ``until`` is null for a spec that nothing replaces; a time without enabled fields has no row.
    """
    field = ["appkey", "field"]
    start = F.lit(epoch.isoformat()).cast("timestamp_ntz")
    late = (F.col("changed_at") - start).cast("interval second").cast("decimal(20,6)")
    steps = F.greatest(F.ceil(late / interval_s), F.lit(0))
    changes = (field_changes.where(F.col("streaming_key") == key)
               .withColumn("since", start + F.make_dt_interval(secs=(steps * interval_s).cast("decimal(18,6)")))
               .groupBy(*field, "since").agg(F.max_by(F.struct("turn", "enabled"), "changed_at").alias("now"))
               .withColumn("until", F.lead("since").over(Window.partitionBy(*field).orderBy("since"))))
    first = changes.groupBy(*field).agg(F.min("since").alias("until"))
    base = (field_config.where(F.col("streaming_key") == key).join(first, field, "left")
            .select(*field, "turn", "enabled", start.alias("since"), "until"))
    states = base.unionByName(changes.select(*field, "now.turn", "now.enabled", "since", "until"))

    # What each app's spec was at every refresh that changed it.
    refreshes = states.select("appkey", F.col("since").alias("refresh")).distinct()
    in_force = (F.col("since") <= F.col("refresh")) & (F.col("until").isNull() | (F.col("refresh") < F.col("until")))
    found = specs_by_key(refreshes.join(states, "appkey").where(in_force).withColumn("streaming_key", F.lit(key)), ("refresh",))
    specs = (refreshes.join(found.drop("streaming_key"), ["appkey", "refresh"], "left")
             .withColumn("next", F.lead("refresh").over(Window.partitionBy("appkey").orderBy("refresh"))))

    # A refresh loads its specs if no app has a problem then; else the next one that does loads them.
    broken = specs.where("problem IS NOT NULL")
    faults = (specs.select("refresh", F.lit(0).alias("n")).unionByName(broken.select("refresh", F.lit(1).alias("n")))
              .unionByName(broken.where("next IS NOT NULL").select(F.col("next").alias("refresh"), F.lit(-1).alias("n")))
              .groupBy("refresh").agg(F.sum("n").alias("n")))
    order = Window.orderBy("refresh")  # one row per refresh with a change
    sound = F.when(F.sum("n").over(order) == 0, F.col("refresh"))
    loads = faults.withColumn("sound", sound).select("refresh", F.min("sound").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("since"))
    return (specs.join(loads.where("since IS NOT NULL"), "refresh")
            .groupBy("appkey", "since").agg(F.max_by(F.struct("fields"), "refresh")["fields"].alias("fields"))
            .select("appkey", "since", F.lead("since").over(Window.partitionBy("appkey").orderBy("since")).alias("until"), "fields")
            .where("fields IS NOT NULL"))
