"""SQL text helpers: the column functions are written as Spark SQL expressions.

Building one expression from SQL text is a single call into the JVM, where the
same expression assembled from Python ``Column`` objects costs one call per
operator. The per-line functions take their inputs as SQL expressions (a column
name is the simplest) and return text that can be nested or wrapped in a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(value: str) -> str:
    """A Spark SQL string literal for ``value``; raw (no escape processing) when possible."""
    if "'" not in value and not value.endswith("\\"):
        return "r'" + value + "'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(sql: str) -> Column:
    """A Column from SQL expression text."""
    return F.expr(sql)
