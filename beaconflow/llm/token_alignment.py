"""Texts as two tokenizers see them, aligned token by token.

Where a token of either tokenizer ends at the same byte, both start afresh. These places cut a text
into groups that hold the same bytes in two spellings, and within a group tokens are linked where
their bytes overlap. Counted over a corpus, links say which tokens of one vocabulary stand for which of the
other, as needed to carry embeddings or predictions from one model to another.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Neither vocabulary has a token that goes on behind a word with a single space, so texts are tokenised word by word.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
# Tokens kept in each Python worker for words met before, and characters aligned at once.
CACHED_TOKENS, CHARACTERS = 1 << 21, 1 << 21
# Links that at least one in so many of all link counts fall on; there are never more than this.
FREQUENT = 1 << 18
LINKS = "array<struct<a int, b int, times int>>"


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    alphabet = set(ByteLevel.alphabet())
    plain = [b for b in range(256) if chr(b) in alphabet]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class Words(dict):
    """Numbers words and keeps both tokenizers' ids of each, with the space before it."""

    def __init__(self, byte_level: str, pieces: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        values = byte_values()
        names = map(self.first.id_to_token, range(self.first.get_vocab_size()))
        a = [bytes(map(values.get, name)) if set(name) <= values.keys() else b"" for name in names]
        b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.spelled = a, b
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in self.spelled]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.ends, self.exact = (array("i"), array("i")), (array("q", [0]), array("q", [0])), bytearray()

    def learn(self, words: list[str]) -> None:
        new = list({w for w in words if w not in self})
        if not new:
            return
        encoded = [e.ids for e in self.first.encode_batch_fast([f" {w}" for w in new], add_special_tokens=False)]
        texts, exact = [f" {w}".encode() for w in new], np.ones(len(new), bool)
        for ids, store, ends, spelled in zip((encoded, self.second.encode(new, num_threads=1)), self.ids, self.ends, self.spelled):
            before, flat = len(store), list(chain.from_iterable(ids))
            store.extend(flat)
            stops = np.cumsum([len(i) for i in ids])
            ends.extend((stops + before).tolist())
            if b"".join(map(spelled.__getitem__, flat)) != b"".join(texts):
                exact &= [b"".join(map(spelled.__getitem__, i)) == t for i, t in zip(ids, texts)]
        self.exact.extend(exact.tobytes())
        self.update(zip(new, range(len(self), len(self) + len(new))))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both lists of ids for each text; empty ones if either tokenizer changes the text."""
        if len(self.ids[0]) > CACHED_TOKENS:
            self.forget()
        split = [WORD_GAP.split(t) if t else [] for t in texts]
        flat = [w for words in split for w in words]
        self.learn(flat)
        numbers = np.fromiter(map(self.__getitem__, flat), np.int64, len(flat))
        stops = np.cumsum([len(words) for words in split])
        exact = np.frombuffer(bytes(self.exact), np.uint8)[numbers]
        sides = []
        for store, ends in zip(self.ids, self.ends):
            bounds = np.array(ends)
            size = np.diff(bounds)[numbers]
            last = np.cumsum(size)
            where = np.repeat(bounds[numbers] - (last - size), size) + np.arange(last[-1] if len(last) else 0)
            sides.append(np.split(np.array(store)[where], np.r_[0, last][stops[:-1]]))
        whole = [e.all() for e in np.split(exact, stops[:-1])]
        return [(a, b) if ok else (a[:0], b[:0]) for a, b, ok in zip(*sides, whole)]


def gallop(shorter: list[int], longer: list[int]) -> list[int]:
    """For each number of ``shorter``, how many of ``longer`` are below it. Both ascend and end alike.

    Each search starts where the last one ended, doubles its step until it has passed the number, and
    halves the last step to find the place.
    """
    places, at, last = [], 0, len(longer) - 1
    for number in shorter:
        if longer[at] < number:
            step, at = 1, at + 1
            while longer[at] < number:
                step *= 2
                at = min(at + step, last)
            if step > 1:
                at = bisect_left(longer, number, max(0, at - step), at)
        places.append(at)
    return places


def align_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(group_a, group_b, link_a, link_b)`` for two lists of byte positions where tokens end.

    Groups end behind token numbers ``group_a`` and ``group_b``; tokens ``link_a[i]`` and ``link_b[i]`` overlap.
    """
    if len(ends_a) > len(ends_b):
        group_b, group_a, link_b, link_a = align_tokens(ends_b, ends_a)
        return group_a, group_b, link_a, link_b
    if not len(ends_a):
        return (np.empty(0, np.int64),) * 4
    rank = np.array(gallop(ends_a.tolist(), ends_b.tolist()))
    common = ends_b[rank] == ends_a
    # A token overlaps from the first token that ends behind its start to the first that doesn't end before its end.
    begin = np.r_[0, (rank + common)[:-1]]
    width = rank - begin + 1
    link_a = np.repeat(np.arange(len(rank)), width)
    link_b = np.arange(len(link_a)) + np.repeat(begin - (np.cumsum(width) - width), width)
    return np.flatnonzero(common), rank[common], link_a, link_b


class Notation:
    """Groups as text: ids in decimal, those of A, a bar and those of B, with semicolons between groups."""

    def __init__(self, tokens_a: int, tokens_b: int):
        numbers = [str(i) for i in range(max(tokens_a, tokens_b))]
        self.inside, self.bar, self.end = (np.array([n + mark for n in numbers], object) for mark in ",|;")

    def write(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """``last_a[i]`` and ``last_b[i]`` are the last tokens of group i."""
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        out = np.empty(len(a) + len(b), object)
        place_a = np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)
        out[place_a], out[place_b] = self.inside[a], self.inside[b]
        out[place_a[last_a]], out[place_b[last_b]] = self.bar[a[last_a]], self.end[b[last_b]]
        return "".join(out.tolist())[:-1]


@cache
def _tokenizers(byte_level: str, pieces: str) -> tuple[Words, Notation]:
    """Kept by a Python worker from task to task, with the words it has met."""
    words = Words(byte_level, pieces)
    return words, Notation(*map(len, words.spelled))


def _aligned(words: Words, notation: Notation, texts: list[str]) -> list[pa.Array]:
    groups, links, counts = [], [], []
    for a, b in words.encode(texts):
        group_a, group_b, link_a, link_b = align_tokens(np.cumsum(words.sizes[0][a]), np.cumsum(words.sizes[1][b]))
        pair, times = np.unique(a[link_a].astype(np.int64) << 32 | b[link_b], return_counts=True)
        groups.append(notation.write(a, b, group_a, group_b))
        links.append((pair >> 32, pair & 0xFFFFFFFF, times))
        counts.append((len(a), len(b), len(group_a), len(link_a)))
    flat = pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int32()) for c in zip(*links)], ["a", "b", "times"])
    stops = np.cumsum([0, *(len(p[0]) for p in links)])
    return [*(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(pa.array(stops, pa.int32()), flat)]


def align(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, groups, links``.

    ``docs`` has ``doc_id, text``; other columns are ignored. Tokenizer A is a byte-level vocabulary, B a
    sentencepiece model with byte fallback, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    ``$TOKENIZER_DIR``. Both read the text with a space before it, and special tokens' names as plain text.
    ``groups`` spells the ids of all groups in text order, as in ``5,7|81;9|3,4``; ``links`` every pair of ids whose tokens overlap, and how
    often they do. A null or empty text has no tokens, nor has one that a tokenizer can't spell back byte by byte.
    Repeated rows are aligned one by one.
    """
    byte_level = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, notation), names = _tokenizers(byte_level, pieces), ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
        for batch in batches:
            texts = batch["text"].to_pylist()
            part = np.cumsum([len(t) for t in texts]) // CHARACTERS
            bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for start, stop in zip(bounds, bounds[1:]):
                if start < stop:
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].slice(start, stop - start), *_aligned(words, notation, texts[start:stop])], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, docs, best``: how many documents hold each link, and whether no other link of ``a`` is in more."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("docs"))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """``key, n_best, count_sum`` for each row of ``aligned`` that has links; ``key`` tells its rows apart.

    Over a row's links: how many are a best one, and the sum of their counts, as ``link_counts`` gives them. Both
    tables should be saved ones. Frequent links, which could each fill a task, are looked up in a broadcast table: as each
    holds at least one in ``FREQUENT`` of all counts, there are at most that many. The rest are joined by a shuffle.
    """
    total = counts.agg(F.sum("docs")).collect()[0][0] or 0
    frequent = F.col("docs") * FREQUENT >= total
    links = aligned.select(key, F.inline("links"))
    common = F.broadcast(counts.where(frequent))
    rare = links.join(common.select("a", "b"), ["a", "b"], "left_anti").join(counts.where(~frequent), ["a", "b"])
    best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
    sums = [part.groupBy(key).agg(best, F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
            for part in (links.join(common, ["a", "b"]), rare)]
    return sums[0].unionByName(sums[1]).groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
