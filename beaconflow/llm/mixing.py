"""Mixing sources to target weights that change in the course of training.

A curriculum gives each source a weight over training time, from 0 to 1. Its integral is
the source's share of the mix. The inverse of its running integral turns a document's place
in its source's queue into a place in training, and a range sort by that place gives the
training order. Everything is plain DataFrame work: sources of any size are laid out by
prefix sums over blocks, never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.llm.texts import WORD
from beaconflow.operators.records import materialize

BASE_WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
# Documents above this share of their source's target are placed first, so that small ones even out the sum.
LARGE_SHARE = 0.01
# A source's queue is summed in 2**12 blocks of random order.
BLOCK_BITS = 12
# Documents of each source whose repeats are chosen together in the end, so that their sum meets the target.
CHOSEN = 8


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ramp_schedule(sources: DataFrame) -> DataFrame:
    """``source, weight, slope``: heavy sources fade out over training, light ones fade in.

    Weights 5, 2 and 1 repeat over the sources in code point order, null last. At time t
    a source weighs ``weight + slope * (t - 1/2)``, so that ``weight`` is the integral.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, BASE_WEIGHTS)), F.pmod(rank, F.lit(len(BASE_WEIGHTS))))
    return sources.select("source", weight.alias("weight")).withColumn(
        "slope", F.when(F.col("weight") == BASE_WEIGHTS[0], -F.col("weight")).otherwise(F.col("weight")))


def source_targets(sizes: DataFrame, share: float = TOTAL_SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: the words to take from each source.

    ``share`` times all words are dealt by weight. No target exceeds ``repeats`` times its
    source; what is above goes to the others by weight, until none is above. The sources
    that reach their limit are those with the least room per weight, so one running sum
    over the sources in that order finds them. One row per source passes through it.
    """
    room = repeats * F.col("source_size").cast("double")
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everyone) * share - F.coalesce(F.sum(room).over(before), F.lit(0.0)))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = sizes.withColumns({"__room": room, "__level": left / weights})
    reached = F.col("__level") >= F.col("__room") / F.col("weight")
    final = F.min(F.when(~reached, F.struct(F.col("__room") / F.col("weight"), F.col("__level")))).over(everyone)["__level"]
    return (level.withColumn("target", F.when(reached, F.col("__room")).otherwise(F.col("weight") * final))
            .drop("__room", "__level"))


def _running_sum(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``size`` of a group's rows that come earlier in its fixed random order."""
    rows = rows.withColumn("__at", F.xxhash64("doc_id", F.lit(6)))
    rows = rows.withColumn("__block", F.shiftrightunsigned("__at", 64 - BLOCK_BITS))
    blocks = rows.groupBy(*keys, "__block").agg(F.sum("size").alias("__sum"))
    ahead = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__block").alias("__b"),
                           F.coalesce(F.sum("__sum").over(ahead), F.lit(0)).alias("__ahead"))
    inside = Window.partitionBy(*keys, "__block").orderBy("__at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    rows = rows.withColumn("__inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    on = F.col("__block") == F.col("__b")
    for condition in same:
        on = on & condition
    return (rows.join(blocks, on).withColumn("before", F.col("__ahead") + F.col("__inside"))
            .drop("__at", "__block", "__b", "__ahead", "__inside", *[f"__{k}" for k in keys]))


def _taken(goal: Column, total: Column) -> Column:
    """Words taken from a document: its size, as often as the goal covers the middle of it."""
    middle = F.col("before") + F.col("size") / 2
    rounds = F.floor((goal - middle) / total) + 1
    return F.when(total > 0, F.col("size") * F.greatest(F.lit(0), rounds)).otherwise(0).cast("long")


def _meet_targets(rows: DataFrame) -> DataFrame:
    """Correct ``taken`` so that each source's sum comes as near its target as a few of its documents can bring it.

    Whole documents next to the point where a source's queue was cut leave a rest, which is large where documents are
    few. For the ``CHOSEN`` ones nearest to it, all sums of taking each of them never, once or twice
    are compared. A source of no more documents than that gets the best mix there is.
    """
    order = Window.partitionBy("source").orderBy("__gap", "size", "doc_id", "__row")
    near = rows.withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= CHOSEN)
    near = near.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("__n", "__row", "size", "taken"))).alias("docs"))
    sums = rows.groupBy(F.col("source").alias("__source")).agg(F.sum("taken").alias("all"), F.first("target").alias("goal"))
    near = near.join(sums, F.col("source").eqNullSafe(F.col("__source")))
    add = lambda total, n: F.transform(total, lambda t: t + n)
    none = F.array(F.lit(0).cast("long"))
    totals = F.aggregate("docs", none, lambda total, d: F.flatten(
        F.array(*[add(total, d["size"] * n) for n in range(MOST_REPEATS + 1)])))
    own = F.aggregate("docs", F.lit(0).cast("long"), lambda total, d: total + d["taken"])
    near = near.select("docs", (F.col("goal") - F.col("all") + own).alias("goal"), totals.alias("totals"))
    best = F.array_min(F.transform("totals", lambda t, i: F.struct(F.abs(F.col("goal") - t), i.alias("i"))))["i"]
    times = lambda n: F.floor(F.col("best") / F.pow(F.lit(MOST_REPEATS + 1), n - 1)) % (MOST_REPEATS + 1)
    chosen = near.select("docs", best.alias("best")).select("best", F.inline("docs")).select(
        F.col("__row").alias("__chosen"), (times(F.col("__n")) * F.col("size")).cast("long").alias("__taken"))
    return (rows.join(chosen, F.col("__row") == F.col("__chosen"), "left")
            .withColumn("taken", F.coalesce("__taken", "taken")).drop("__taken"))


def mix(docs: DataFrame, schedule=ramp_schedule) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken, positions``.

    ``docs`` has ``doc_id, source, text``; other columns are ignored. ``taken`` is how many
    words the mix takes of the document: nothing, all, or all of them twice. ``positions`` (0 to 1)
    says where in training it comes, once for each time it is taken.
    A null text has no words; documents without a source are one source. The order within
    a source is random but fixed by ``doc_id``, so reruns agree; repeated rows are taken alike
    or side by side. An empty table gives an empty result.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.monotonically_increasing_id().alias("__row")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = schedule(totals.select("source")).withColumnRenamed("source", "__s")
    targets = source_targets(totals.join(plan, F.col("source").eqNullSafe(F.col("__s"))).drop("__s"))
    targets = materialize(targets.withColumnRenamed("source", "__source"))
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    rows = materialize(_running_sum(rows.withColumn("large", F.col("size") > LARGE_SHARE * F.col("target")),
                                    ["source", "large"]))

    part = rows.groupBy("source").agg(
        F.sum(F.when(F.col("large"), F.col("size")).otherwise(0)).alias("__large"), F.first("target").alias("__t"),
        F.first("source_size").alias("__all"))
    part = part.withColumnRenamed("source", "__source")
    rows = rows.join(part.select("__source", "__large"), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    goal = F.col("target") * F.col("__large") / F.col("source_size")
    rows = rows.withColumn("__first", F.when(F.col("large"), _taken(goal, F.col("__large"))))
    done = rows.groupBy(F.col("source").alias("__source")).agg(F.coalesce(F.sum("__first"), F.lit(0)).alias("__done"))
    rows = rows.join(done, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    small = F.col("source_size") - F.col("__large")
    rest = F.greatest(F.lit(0), F.least(F.col("target") - F.col("__done"), MOST_REPEATS * small))
    rows = rows.withColumn("taken", F.coalesce("__first", _taken(rest, small)))
    stratum = F.when(F.col("large"), F.col("__large")).otherwise(small)
    cut = F.when(stratum > 0, F.pmod(F.when(F.col("large"), goal).otherwise(rest), stratum)).otherwise(0)
    rows = _meet_targets(materialize(rows.withColumn("__gap", F.abs(F.col("before") + F.col("size") / 2 - cut))))

    copies = F.when(F.col("taken") > 0, F.sequence(F.lit(0), (F.col("taken") / F.col("size")).cast("int") - 1))
    part = (F.col("before") + F.col("size") / 2) / stratum
    # Documents chosen to meet the target are spread evenly, as their repeats don't follow the queue.
    place = lambda k: (k + part) * F.when(F.col("__chosen").isNotNull(), F.col("size") / F.col("taken")).otherwise(
        F.col("source_size") / F.col("target"))
    return rows.select("doc_id", "source", "size", "source_size", "target", "taken",
                       F.transform(F.coalesce(copies, F.array().cast("array<int>")), lambda k: time_of(place(k)))
                       .alias("positions"))


def training_order(docs: DataFrame, schedule=ramp_schedule, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, sorted by their place in training.

    Needs a unique column ``key`` besides ``source`` and ``text``; all columns are returned as they are.
    Documents without a word have no place in the mix.
    """
    places = mix(docs.withColumn("doc_id", F.col(key)), schedule).select(F.col("doc_id").alias("__doc"), F.explode("positions").alias("__position"))
    return (docs.join(places, F.col(key) == F.col("__doc"))
            .repartitionByRange("__position", "__doc").sortWithinPartitions("__position", "__doc").drop("__position", "__doc"))


def time_of(share: Column) -> Column:
    """When a source has met ``share`` of its demand: the inverse of its weight's running integral.

    The integral up to t is ``weight * t + slope * (t * t - t) / 2``; a flat schedule is the identity.
    """
    w, s = F.col("weight"), F.col("slope")
    b = w - s / 2
    root = (F.sqrt(F.greatest(F.lit(0.0), b * b + 2 * s * w * share)) - b) / s
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.when(s == 0, share).otherwise(root)))
