"""URL filters by lists that change over time.

Blocklists gain and lose entries. Whether a capture was listed depends on the day it was
fetched, so dated list changes become validity intervals, and every capture is joined to the
entries that were in force at its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without a closing dot, or null."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.+$", "")
    return F.when(host != "", host)


def host_suffixes(host: Column) -> Column:
    """The host and all its parent domains: ``a.b.org`` gives ``a.b.org, b.org, org``."""
    parts = F.split(host, r"\.")
    return F.array_distinct(F.transform(parts, lambda _, i: F.concat_ws(".", F.slice(parts, i + 1, F.size(parts)))))


def list_intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals ``domain, category, valid_from, valid_to`` from dated list changes.

    ``changes`` has ``domain, category, changed_at, listed`` (boolean). An interval starts with
    the change that lists a domain and ends, exclusively, with the one that removes it; the last may be open
    (null). Repeated changes of the same kind don't split it, and of several changes at one
    time the listing one counts. Changes with a null domain, time or kind are left out; a null
    category is a category of its own.
    """
    known = (changes.where("domain IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL")
             .groupBy(F.lower("domain").alias("domain"), "category", "changed_at").agg(F.max("listed").alias("listed")))
    order = Window.partitionBy("domain", "category").orderBy("changed_at")
    turns = known.withColumn("__before", F.lag("listed").over(order)).where(
        F.col("__before").isNull() & F.col("listed") | (F.col("__before") != F.col("listed")))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("domain", "category", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id, url, fetched_at, blocked, categories, listed_domains``.

    ``captures`` has ``capture_id, url, fetched_at``. A capture is blocked if an entry for its host
    or a parent domain was in force when it was fetched. Captures without a host or a time match
    nothing and are kept unblocked, as are all captures if the lists are empty. Rows that repeat
    with their id are each returned. Other columns are ignored.
    """
    captures = captures.select("capture_id", "url", "fetched_at")
    # Captures of one host at one time need one look-up, however many there are.
    asked = (captures.select(host_of(F.col("url")).alias("__host"), F.col("fetched_at").alias("__at"))
             .where("__host IS NOT NULL AND __at IS NOT NULL").distinct())
    keys = asked.select("__host", "__at", F.explode(host_suffixes(F.col("__host"))).alias("domain"))
    active = (F.col("valid_from") <= F.col("__at")) & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to")))
    hits = (keys.join(list_intervals(changes), "domain").where(active).groupBy("__host", "__at")
            .agg(F.array_sort(F.collect_set("category")).alias("categories"),
                 F.array_sort(F.collect_set("domain")).alias("listed_domains")))
    matched = captures.withColumn("__h", host_of(F.col("url"))).join(
        hits, (F.col("__h") == F.col("__host")) & (F.col("fetched_at") == F.col("__at")), "left")
    none = F.array().cast("array<string>")
    return matched.select("capture_id", "url", "fetched_at", F.col("listed_domains").isNotNull().alias("blocked"),
                          F.coalesce("categories", none).alias("categories"),
                          F.coalesce("listed_domains", none).alias("listed_domains"))
