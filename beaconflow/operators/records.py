"""Accepted records as analysis input: one row per log position, payload fields
resolved on demand, device time read strictly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.functions import col, dedupe_map_keys_sql, lit, parse_json_object_sql
from beaconflow.operators.parse import POSITION

# Device time in the one strict form analyses accept.
STRICT_TIME = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def with_payload_fields(df: DataFrame, names: list[str], prefix: str = "") -> DataFrame:
    """Add one column per name: the payload value at top level, else inside ``value``.

    The nested ``value`` object is parsed only for rows where some requested
    name is missing at top level, so most rows never parse it.
    """
    missing = " OR ".join(f"try_element_at(top, {lit(n)}) IS NULL" for n in names)
    nested = parse_json_object_sql("top['value']")
    out = df.withColumn("__nested_raw", col(f"CASE WHEN {missing} THEN {nested} END"))
    out = out.withColumn("__nested", col(dedupe_map_keys_sql("__nested_raw")))
    out = out.withColumns({
        prefix + n: col(f"coalesce(try_element_at(top, {lit(n)}), try_element_at(__nested, {lit(n)}))")
        for n in names})
    return out.drop("__nested_raw", "__nested")


def valid_id(c: Column) -> Column:
    """The identifier, or null when it is missing, empty or the '-' marker."""
    return F.when(c.isNotNull() & (c != "") & (c != "-"), c)


def strict_time(itime: Column) -> Column:
    """``itime`` as a UTC ``timestamp_ntz`` when it is exactly 'yyyy-MM-dd HH:mm:ss', else null."""
    return F.when(itime.rlike(STRICT_TIME),
                  itime.try_cast("timestamp_ntz"))


def one_per_position(df: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: one row per (topic, partition, offset).

    Rows sharing a position are copies, so any one stands for the record. The
    shuffle is keyed by position, which no hot device or app can skew.
    """
    return df.dropDuplicates(POSITION)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and cut its lineage.

    Used where one expensive input feeds several aggregates, so the parse runs once
    and a lost executor re-reads the written files instead of re-running it.
    """
    from beaconflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered(df: DataFrame, name: str, keys: list[str], order: list[Column]) -> DataFrame:
    """Add ``name``: the row's number within its ``keys``, from 1 on in the given order.

    One range sort spreads each group over as many tasks as it needs. A row's number is its place
    in its task plus the group's rows in earlier tasks, so no group is ever ordered in one task.
    """
    sort = [*keys, *order]
    rows = materialize(df.repartitionByRange(*sort).sortWithinPartitions(*sort)
                       .withColumns({"__task": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}))
    earlier = Window.partitionBy(*keys).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy(*keys, "__task").agg(F.count("*").alias("__n"), F.min("__at").alias("__first"))
              .withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n"))
    return (rows.join(firsts, [*keys, "__task"])
            .withColumn(name, F.col("__before") + F.col("__at") - F.col("__first") + 1)
            .drop("__task", "__at", "__first", "__before"))
