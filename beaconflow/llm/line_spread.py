"""Boilerplate lines, recognised by how many sites carry them.

A line that many sites share is a licence notice, a menu or a slogan rather than content. Short
lines also recur by chance, long ones don't: a long line is a copied passage once two sites have it. Each
line's sites are counted by HyperLogLog sketches, which merge as the lines are aggregated. Where a
sketch can't tell on which side of the threshold a line is, its sites are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconflow.llm.texts import WORD
from beaconflow.operators.records import materialize

MIN_SITES = 8
# Lines of more than LONG_WORDS words are common from so many sites on.
LONG_SITES = 2
LONG_WORDS = 50
SKETCH_BITS = 10
# Four standard errors of a sketch with 2**10 registers.
UNSURE = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(docs: DataFrame) -> DataFrame:
    """``site, doc_id, n, line, long`` of every line with a word, known by a 128-bit hash."""
    line = F.trim("line")
    key = lambda c: F.struct(F.xxhash64(c, F.lit(0)).alias("x"), F.xxhash64(c, F.lit(1)).alias("y"))
    # Counting words is spared where there are too few characters for them.
    long = (F.length("line") > 2 * LONG_WORDS) & (F.regexp_count("line", F.lit(WORD)) > LONG_WORDS)
    return (docs.select("doc_id", "site", F.posexplode_outer(F.split("text", "\n")).alias("n", "line"))
            .select("doc_id", "site", "n", key(line).alias("line"), long.alias("long"), line.alias("__words")).where("__words <> ''")
            .drop("__words"))


def common_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line, first_doc``: the lines of ``doc_id, site, text`` that at least ``min_sites`` sites carry.

    For long lines, ``LONG_SITES`` are enough.
    """
    lines = _lines(docs)
    needed = F.when(F.col("long"), min(min_sites, LONG_SITES)).otherwise(min_sites)
    spread = (lines.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"),
                                        F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"),
                                        F.bool_or("long").alias("long"))
              .withColumn("needed", needed).where("n >= needed")
              .select("line", "first_doc", "needed", F.hll_sketch_estimate("sites").alias("sites")))
    spread = materialize(spread.where(F.col("sites") >= F.col("needed") * (1 - UNSURE)))
    sure = F.col("sites") > F.col("needed") * (1 + UNSURE)
    unsure = spread.where(~sure).select("line", "first_doc", "needed")
    exact = (lines.join(unsure, "line").select("line", "first_doc", "needed", "site").distinct()
             .groupBy("line", "first_doc", "needed").agg(F.count("site").alias("sites"))
             .where("sites >= needed").select("line", "first_doc"))
    return spread.where(sure).select("line", "first_doc").unionByName(exact)


def _without(out: str) -> Callable[[Column], Column]:
    """A function that drops the items at the sorted positions ``out`` from an array.

    It puts together what lies between these positions, in time linear in the array's length.
    """
    def drop(items: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), F.col(out))
        after = F.concat(F.col(out), F.array(F.size(items)))
        return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(items, a + 2, b - a - 1)))

    return drop


def remove_common_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """One row per document: ``doc_id, text, n_lines, n_removed``.

    ``docs`` has ``doc_id, text`` and the column named by ``site``. Lines are compared without
    outer spaces. A line that at least ``min_sites`` sites carry, or a line of more than 50 words
    that two sites carry, is removed everywhere but in the document with the smallest id, so that no line is lost to the corpus. Lines without a word
    stay. A null site isn't a site. A null text stays null and has no lines. ``doc_id`` is unique.
    """
    docs = docs.select("doc_id", F.col(site).cast("string").alias("site"), "text")
    common = materialize(common_lines(docs, min_sites))
    removed = (_lines(docs).join(common, "line").where("doc_id <> first_doc")
               .groupBy(F.col("doc_id").alias("__doc")).agg(F.sort_array(F.collect_set("n")).alias("__out")))
    lines = F.split("text", "\n")
    # The array around the lines lets a text be split once, not once per gap.
    kept = F.get(F.transform(F.array(lines), _without("__out")), F.lit(0))
    return (docs.join(removed, F.col("doc_id") == F.col("__doc"), "left")
            .select("doc_id", F.when(F.col("__out").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("__out"), F.lit(0)).alias("n_removed")))
