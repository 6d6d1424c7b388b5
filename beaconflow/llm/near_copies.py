"""Near-duplicate documents by a set similarity join over chosen paths.

A document is the set of its word shingles. In each of several independent trees, documents
branch by minwise tokens: at a node, all documents choose the same hash function, and those
whose smallest token under it agrees go on together. Similar documents mostly stay together,
others part. A node that is small enough is compared exhaustively, a larger one branches
again. Enough trees find practically every similar pair, and all links are confirmed on the
full sets. Large groups of documents that are nearly the same don't fall apart. They are linked
through a few of their own documents, and only what this leaves unconnected is compared further.

Equal sets are one member from the start, so a group of copies of any size costs as much as one
document. No task ever holds more than a small node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconflow.llm.texts import whole_groups
from beaconflow.operators.components import component_roots
from beaconflow.operators.records import materialize

PERCENT = 85
SHINGLE = 3
TREES = 12
TOKENS = 64
NODE = 2048
LEVELS = 8
# A pair is compared in full if this share of its minwise tokens agrees: four standard errors below PERCENT.
SKETCH_SHARE = 0.67
_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(0, 2**31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 2**32, TOKENS, dtype=np.uint32)
MIX = _RANDOM.integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of texts as sorted 64-bit hashes in one array, and where each set ends.

    A to Z are lower-cased, and words end at ASCII white space. A text with fewer than
    ``width`` words has all its words as its only shingle, and one without words has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.list_flatten(words).dictionary_encode()
    known = np.array([xxhash.xxh3_64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()], np.uint64)
    flat = known[coded.indices.to_numpy(zero_copy_only=False)] if len(known) else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    real = flat != 0  # a text with outer white space has an empty first or last word
    flat, owner = flat[real], owner[real]
    counts = np.bincount(owner, minlength=len(counts))
    starts = np.cumsum(counts) - counts
    inside = np.arange(len(flat)) - starts[owner]
    first = np.where(counts[owner] < width, inside == 0, inside + width <= counts[owner])
    at, who = np.flatnonzero(first), owner[first]
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = k < counts[who]
        word = flat[np.minimum(at + k, len(flat) - 1)] if len(flat) else flat
        total = (total ^ np.where(there, word, np.uint64(k + 1))) * MIX[k % len(MIX)]
        total ^= total >> np.uint64(29)
    order = np.lexsort((total, who))
    total, who = total[order], who[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (who[1:] != who[:-1])
    return total[new], np.cumsum(np.bincount(who[new], minlength=len(counts)))


def minwise_tokens(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each non-empty set, the smallest of its tokens under each of ``TOKENS`` hash functions."""
    starts = np.r_[0, ends[:-1]][ends > np.r_[0, ends[:-1]]]
    tokens = (hashes >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(starts), TOKENS), np.uint32)
    if len(starts):
        for k in range(TOKENS):
            found[:, k] = np.minimum.reduceat((tokens ^ SHIFTS[k]) * FACTORS[k], starts)
    return found


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, tokens`` of every document; the last two are null for empty sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                hashes, ends = shingle_sets(batch["text"])
                begins = np.r_[0, ends[:-1]]
                tokens = iter(minwise_tokens(hashes, ends).view(np.int32))
                keys = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) if b > a else None for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(ends - begins, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array([next(tokens) if k else None for k in keys], pa.list_(pa.int32()))],
                    names=["doc_id", "n_shingles", "set_key", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, tokens array<int>")


def _branches(path: Column, tokens: Column) -> Column:
    """The nodes below ``path`` that a document belongs to: one, or now and then two.

    On average there are 100 / PERCENT of them, so that a pair just similar enough is
    expected to stay together in one node of a tree, however deep it is.
    """
    def below(salt: int) -> Column:
        function = F.pmod(F.xxhash64(path, F.lit(salt)), F.lit(TOKENS)).cast("int")
        return F.xxhash64(path, function, F.get(tokens, function))

    second = F.pmod(F.xxhash64(path, F.lit(2)), F.lit(PERCENT)) < 100 - PERCENT
    return F.when(second, F.array_distinct(F.array(below(0), below(1)))).otherwise(F.array(below(0)))


def small_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``path, doc_id`` of all nodes with 2 to ``NODE`` of the ``sets`` (``doc_id, tokens``), and of tight ones.

    Tight nodes are larger still after ``LEVELS`` levels, as most of their documents are alike.
    """
    roots = F.flatten(F.array(*[_branches(F.lit(tree).cast("long"), F.col("tokens")) for tree in range(TREES)]))
    entries, small = sets.select("doc_id", F.explode_outer(roots).alias("path")), None
    for level in range(LEVELS):
        sizes = entries.groupBy("path").count().where("count > 1")
        entries = materialize(entries.join(sizes, "path"))
        ready = entries.where(F.col("count") <= NODE).select("path", "doc_id")
        small = ready if small is None else small.unionByName(ready)
        large = entries.where(F.col("count") > NODE)
        if large.isEmpty():
            return small, None
        if level + 1 < LEVELS:
            entries = large.join(sets, "doc_id").select("doc_id", F.explode_outer(_branches(F.col("path"), F.col("tokens"))).alias("path"))
    return small, large.select("path", "doc_id", F.col("count").alias("n"))


def _shares(count: Column) -> Column:
    """How many shares of about half a node ``count`` documents make."""
    return F.ceil(count * 2 / NODE).cast("long")


def dealt_nodes(tight: DataFrame) -> DataFrame:
    """Small nodes that link most documents of the ``tight`` ones (``path, doc_id, n``).

    Each document is dealt to one share of one of its nodes. Some documents of a node, its hubs,
    are in all of its shares and connect them. Nodes have mostly the same hubs, which connect the nodes.
    """
    homes = tight.groupBy("doc_id").agg(F.min("path").alias("home"))
    shares = _shares(F.col("n"))
    hub = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 33) * F.col("n") < NODE // 16 * 2**31
    own = F.when(F.col("path") == F.col("home"), F.array(F.pmod(F.xxhash64("doc_id"), shares)))
    return (tight.join(homes, "doc_id")
            .select("path", "doc_id", F.explode(F.when(hub, F.sequence(F.lit(0).cast("long"), shares - 1)).otherwise(own)).alias("share"))
            .select(F.xxhash64("path", "share").alias("path"), "doc_id"))


def open_nodes(tight: DataFrame, roots: DataFrame) -> DataFrame:
    """Small nodes with all pairs of the ``tight`` ones that may still connect something.

    ``roots`` has ``doc_id, root``: what is connected so far. Documents with a node's most common
    root need no comparison among themselves. The others meet each other and all of those,
    share by share, so no pair is left out and no small node holds more than two shares.
    """
    known = materialize(tight.join(roots, "doc_id"))
    main = (known.groupBy("path", "root").count().groupBy("path")
            .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.max("count").alias("__in"), F.sum("count").alias("__all"))
            .select("path", "main", _shares(F.col("__all") - F.col("__in")).alias("out"), _shares(F.col("__in")).alias("in"))
            .where("out > 0"))
    inside = F.col("root") == F.col("main")
    number = F.xxhash64("doc_id", F.lit(4))
    share = F.when(inside, F.col("out") + F.pmod(number, F.col("in"))).otherwise(F.pmod(number, F.col("out")))
    others = F.sequence(F.lit(0).cast("long"), F.when(inside, F.col("out")).otherwise(F.col("out") + F.col("in")) - 1)
    return (known.join(main, "path").withColumn("share", share)
            .select("path", "doc_id", "share", F.explode(others).alias("other")).where("share <> other")
            .select(F.xxhash64("path", F.least("share", "other"), F.greatest("share", "other")).alias("path"), "doc_id"))


def _joined(size: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest item that ``pairs`` connect it with."""
    label = np.arange(size)
    while len(pairs):
        least = np.minimum(label[pairs[:, 0]], label[pairs[:, 1]])
        before = label.copy()
        np.minimum.at(label, pairs[:, 0], least)
        np.minimum.at(label, pairs[:, 1], least)
        label = label[label]
        if (label == before).all():
            break
    return label


def candidate_groups(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``group_key, doc_id``: documents of one node that are connected by similar sketches.

    Every pair of a node is looked at, but for those that have the same ``root`` in ``sets``
    (``doc_id, tokens, root``) already. Most nodes of different trees lead to the same groups,
    which are returned once.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "path"):
            path, ids, root = (frame[c].to_numpy() for c in ("path", "doc_id", "root"))
            sketch = np.stack(frame["tokens"].to_list()).astype(np.uint8)
            stops = np.append(np.flatnonzero(path[1:] != path[:-1]) + 1, len(path))
            stop = stops[np.searchsorted(stops, np.arange(len(path)), side="right")]
            at, found = np.arange(len(path)), []
            for step in range(1, len(path)):
                at = at[at + step < stop[at]]
                if not len(at):
                    break
                apart = at[root[at] != root[at + step]]
                alike = apart[(sketch[apart] == sketch[apart + step]).sum(1) >= SKETCH_SHARE * TOKENS]
                found.append(np.c_[alike, alike + step])
            pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
            label = _joined(len(path), pairs)
            member = np.unique(pairs)
            rows = pd.DataFrame({"label": label[member], "doc_id": ids[member]}).drop_duplicates().sort_values(["label", "doc_id"])
            cuts = np.flatnonzero(np.diff(rows["label"], prepend=-1, append=-1))
            own = rows["doc_id"].to_numpy()
            keys = [xxhash.xxh3_64_intdigest(own[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pd.DataFrame({"group_key": np.repeat(np.array(keys, np.uint64), np.diff(cuts)).view(np.int64), "doc_id": own})

    rows = nodes.join(sets, "doc_id").select("path", "doc_id", "tokens", "root")
    return (rows.repartition("path").sortWithinPartitions("path").mapInPandas(run, "group_key long, doc_id long")
            .distinct())


def similar_sets(hashes: np.ndarray, ends: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """All pairs of sets whose intersection is at least ``percent`` of their union, counted in full."""
    count = len(ends)
    sizes = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(count), sizes)
    column = np.unique(hashes, return_inverse=True)[1]
    # A set with too many shingles of its own is similar to none; without it, others may be so too.
    able = sizes > 0
    while True:
        there = able[owner]
        there &= np.bincount(column[there], minlength=len(column))[column] > 1
        left = able & (100 * np.bincount(owner[there], minlength=count) >= percent * sizes)
        if (left == able).all():
            break
        able = left
    member = np.flatnonzero(able)
    row, column = np.searchsorted(member, owner[there]), np.unique(column[there], return_inverse=True)[1]
    both = np.zeros((len(member), len(member)), np.float32)
    columns = int(column.max(initial=-1)) + 1
    width = min(4096, columns)
    for first in range(0, columns, 4096):
        part = (column >= first) & (column < first + width)
        block = np.zeros((len(member), width), np.float32)
        block[row[part], column[part] - first] = 1
        both += block @ block.T
    own = sizes[member]
    return member[np.argwhere(np.triu(100 * both >= percent * (own[:, None] + own[None, :] - both), 1))]


def confirmed_links(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the documents of each group as their similar pairs do."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "group_key"):
            key, ids = frame["group_key"].to_numpy(), frame["doc_id"].to_numpy()
            hashes, ends = shingle_sets(pa.array(frame["text"], pa.large_string()))
            begins = np.r_[0, ends]
            stops = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
            links = []
            for a, b in zip(np.r_[0, stops[:-1]], stops):
                label = _joined(b - a, similar_sets(hashes[begins[a]:begins[b]], ends[a:b] - begins[a]))
                linked = np.flatnonzero(label != np.arange(b - a))
                links.append(np.c_[ids[a + linked], ids[a + label[linked]]])
            yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return (groups.join(texts, "doc_id").repartition("group_key").sortWithinPartitions("group_key")
            .mapInPandas(run, "a long, b long").distinct())


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` has ``doc_id, text``; other columns are ignored. Documents are linked if the
    intersection of their sets of 3-word shingles is at least 85 percent of the union.
    ``component_id`` is the smallest id that links lead to, and the document that has it is kept.
    Texts without a word, null ones too, are linked with nothing and kept. ``doc_id`` is unique;
    repeated rows are copies of each other. An empty table gives an empty result.
    """
    described = materialize(describe_sets(docs))
    firsts = described.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    firsts = materialize(firsts)
    sets = materialize(described.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                       .select("doc_id", "tokens"))
    small, tight = small_nodes(sets)
    nodes = small if tight is None else small.unionByName(dealt_nodes(tight))
    groups = materialize(candidate_groups(nodes, sets.withColumn("root", F.col("doc_id"))))
    links = confirmed_links(groups, docs)
    if tight is not None:
        links = materialize(links)
        connected = sets.join(component_roots(links), F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", "tokens", F.coalesce("root", "doc_id").alias("root"))
        connected = materialize(connected)
        groups = materialize(candidate_groups(open_nodes(tight, connected.select("doc_id", "root")), connected))
        links = links.unionByName(confirmed_links(groups, docs))
    roots = component_roots(links)
    merged = (firsts.join(roots, F.col("first") == F.col("node"), "left")
              .select("set_key", F.coalesce("root", "first").alias("root")))
    component = F.coalesce("root", "doc_id")
    return described.join(merged, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
