"""Exact duplicates of long texts, found without moving the texts to be compared.

Each text is cut into chunks where its own content says so. Every distinct chunk is moved
once, to verify that its digest stands for it alone. Texts are then compared as short
ordered lists of chunk identifiers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from beaconflow.operators.records import materialize

MASK = np.uint32((1 << 12) - 1 << 20)  # a cut about every 4096 bytes
LONGEST = 1 << 16
WINDOW = 32
BLOCK = 1 << 20
# One random number per byte value, for the rolling hash.
GEAR = np.random.default_rng(20).integers(0, 2**32, 256, dtype=np.uint32)


def content_cuts(data: np.ndarray) -> np.ndarray:
    """Positions in ``data`` (bytes) after which the rolling hash of the last 32 bytes asks for a cut."""
    found = []
    for start in range(0, len(data), BLOCK):
        back = min(start, WINDOW - 1)
        h = GEAR[data[start - back:start + BLOCK]]
        for step in (1, 2, 4, 8, 16):
            h[step:] += h[:-step] << np.uint32(step)
        found.append(np.flatnonzero(h[back:] & MASK == 0) + start + 1)
    return np.concatenate(found) if found else np.empty(0, dtype=np.int64)


def chunk_ends(texts: pa.Array) -> pa.Array:
    """For each string, the byte positions where its chunks end; the last is its length.

    The cuts of a text depend on its bytes only, so equal texts have equal chunks.
    An empty text has one empty chunk.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    cuts = content_cuts(data)
    owner = np.searchsorted(ends, cuts, side="left")
    inside = (cuts - starts[owner] >= WINDOW) & (cuts < ends[owner])
    cuts, owner = np.concatenate([cuts[inside], ends]), np.concatenate([owner[inside], np.arange(len(ends))])
    order = np.lexsort((cuts, owner))
    cuts, owner = cuts[order], owner[order]
    before = np.where(np.r_[True, owner[1:] != owner[:-1]], starts[owner], np.r_[0, cuts[:-1]])
    pieces = np.maximum(1, -(-(cuts - before) // LONGEST))
    if (pieces > 1).any():  # long stretches without a cut are cut at fixed steps
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces) + 1
        cuts = np.minimum(np.repeat(before, pieces) + step * LONGEST, np.repeat(cuts, pieces))
        owner = np.repeat(owner, pieces)
    counts = np.bincount(owner, minlength=len(ends))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()),
                                    pa.array((cuts - starts[owner]).astype(np.int32)))


@F.arrow_udf(ArrayType(IntegerType()))
def _chunk_ends(texts: pa.Array) -> pa.Array:
    return chunk_ends(texts)


def md5_digest(chunk: Column) -> Column:
    return F.unhex(F.md5(chunk))


def _recipes(docs: DataFrame, digest) -> DataFrame:
    """``docs`` with ``chunks`` (struct of digest and bytes) of ``__text``."""
    data = F.col("__text").cast("binary")
    start = lambda i: F.when(i > 0, F.get(F.col("__ends"), i - 1)).otherwise(0)
    chunk = lambda end, i: F.substring(data, start(i) + 1, end - start(i))
    return (docs.withColumn("__ends", _chunk_ends("__text"))
            .withColumn("chunks", F.transform("__ends", lambda end, i: F.struct(
                digest(chunk(end, i)).alias("digest"), chunk(end, i).alias("bytes")))))


def _clashing_digests(docs: DataFrame, digest) -> DataFrame:
    """Digests that stand for more than one chunk."""
    # The outer form spares a filter that would cut and hash every text a second time.
    distinct = _recipes(docs, digest).select(F.inline_outer("chunks")).distinct()
    return distinct.groupBy("digest").count().where("count > 1").select("digest")


def exact_copies(docs: DataFrame, digest=md5_digest) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``docs`` has ``doc_id, text``; other columns are ignored. Texts are equal when their
    bytes are; null counts as empty. Of equal texts the row with the largest ``doc_id``
    stays. Should rows repeat with their ``doc_id``, each counts in ``group_size`` and all
    of the largest stay. ``digest`` names chunks; where it gives different chunks the same
    name, their bytes take its place, so that a weak or broken digest can't merge texts.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("__text"))
    clashes = materialize(_clashing_digests(docs, digest))
    recipes = _recipes(docs, digest).withColumn("text_sha256", F.sha2("__text", 256))
    if clashes.isEmpty():
        recipes = recipes.select("doc_id", "text_sha256", F.col("chunks.digest").alias("recipe"))
    else:
        recipes = _recipes_without_clashes(recipes, clashes)
    recipes = materialize(recipes)
    # Saved first, so that adaptive execution can split the other side where one text has very many copies.
    groups = materialize(recipes.groupBy("recipe").agg(F.max("doc_id").alias("__keep"), F.count("*").alias("__size"))
                         .where("__size > 1"))
    return (recipes.join(groups, "recipe", "left")
            .select("doc_id", F.coalesce("__keep", "doc_id").alias("keep_id"),
                    F.coalesce("__size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("doc_id") == F.col("__keep"), F.lit(True)).alias("kept"), "text_sha256"))


def _recipes_without_clashes(recipes: DataFrame, clashes: DataFrame) -> DataFrame:
    rows = recipes.withColumn("__row", F.monotonically_increasing_id())
    chunks = materialize(rows.select("__row", "doc_id", "text_sha256", F.posexplode_outer("chunks").alias("n", "c"))
                         .select("__row", "doc_id", "text_sha256", "n", "c.*"))
    named = chunks.join(clashes.withColumn("__clash", F.lit(True)), "digest", "left")
    name = F.when(F.col("__clash"), F.concat(F.lit(b"="), "bytes")).otherwise(F.concat(F.lit(b"#"), "digest"))
    return (named.groupBy("__row", "doc_id", "text_sha256")
            .agg(F.array_sort(F.collect_list(F.struct("n", name.alias("name")))).alias("l"))
            .select("doc_id", "text_sha256", F.col("l.name").alias("recipe")))
