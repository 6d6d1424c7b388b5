"""Connected components of large graphs in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.operators.records import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges`` (``a, b``).

    ``root`` is the smallest node of the component. Alternating star operations:
    the large star hangs each node's larger neighbours on its smallest neighbour,
    the small star does the same for the smaller ones. The number of rounds grows
    with the logarithm of the component's size, not with the length of its chains,
    and both steps only need a minimum per node, which is pre-aggregated. The minima are saved
    before edges are joined with them: adaptive execution splits the edges of a node with very many
    of them only if no aggregate is part of the join's stage. Self-loops and repeated or null edges
    are allowed; a node without any edge has no row.
    """
    e = edges.select("a", "b").where("a <> b")
    e = materialize(_descending(e))
    while True:
        larger = _large_star(e)
        after = materialize(_small_star(larger))
        # At the fixed point every edge leads straight to its component's root.
        roots = after.select(F.col("b").alias("r")).distinct()
        if after.join(roots, F.col("a") == F.col("r"), "left_semi").isEmpty() and \
                after.groupBy("a").count().where("count > 1").isEmpty():
            break
        e = after
    leaves = after.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.unionByName(after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _descending(e: DataFrame) -> DataFrame:
    return e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    least = materialize(e.groupBy("a").agg(F.min("b").alias("m")))
    hung = e.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _descending(hung.unionByName(least.select("a", F.col("m").alias("b"))))
