"""The IP range file: six tab-separated columns, no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANGE_SCHEMA = ("country string, province string, city string, isp string, "
                "ip_start bigint, ip_end bigint")


def read_ip_ranges_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read range lines ``country, province, city, isp, start, end`` separated by tabs.

    Quotes are not special, empty lines are dropped, and a bound that is not a
    number reads as null (so ``ip_ranges_scan`` counts the row as malformed).
    """
    raw = (spark.read.option("sep", "\t").option("quote", "").option("header", "false")
           .option("mode", "PERMISSIVE").schema("c0 string, c1 string, c2 string, c3 string, c4 string, c5 string")
           .csv(path))
    raw = raw.where(~(F.coalesce(F.concat_ws("", *[F.col(f"c{i}") for i in range(6)]), F.lit("")) == ""))
    return raw.select(
        F.col("c0").alias("country"), F.col("c1").alias("province"), F.col("c2").alias("city"),
        F.col("c3").alias("isp"), F.col("c4").try_cast("bigint").alias("ip_start"),
        F.col("c5").try_cast("bigint").alias("ip_end"))
