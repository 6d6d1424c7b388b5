"""Packing tokenised documents into sequences of fixed length with as little space left as possible.

Documents are cut only where they are longer than a sequence. What remains is bin packing by
minimum bin slack: for each sequence, subset sums over the available lengths find the fullest
feasible combination, which is then taken away. Only the number of pieces of each length matters to that,
so the search works on a histogram with at most one entry per length, however many documents
there are, and repeats a combination as often as it is available.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beaconflow.operators.records import materialize

SEQUENCE = 2048
END_ID = 0
# Words kept with their ids in each Python worker.
CACHED_WORDS = 1 << 19
# Documents tokenised at once; more of them share more words, and take more memory.
ROWS = 4000
PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long")


def fullest_combination(available: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """``(length, times)`` of the longest available piece and those that best fill the rest beside it.

    ``available[n]`` is the number of pieces of length n. The reachable sums are the bits of one
    number, to which each length is added by shifts; long pieces come first, as they are
    hardest to place later.
    """
    lengths = np.flatnonzero(available)[::-1]
    largest = int(lengths[0])
    room = capacity - largest
    steps: list[tuple[int, int, int]] = []
    sums, full, mask = 1, 1 << room, (1 << room + 1) - 1
    for length in map(int, lengths[np.searchsorted(-lengths, -room):]):
        left = min(int(available[length]) - (length == largest), room // length)
        times = 1
        while left > 0:
            times = min(times, left)
            steps.append((sums, length, times))
            sums |= sums << length * times & mask
            left -= times
            times *= 2
        if sums & full:
            break
    total, used = sums.bit_length() - 1, {largest: 1}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return sorted(used.items(), reverse=True)


def pack_lengths(available: np.ndarray, capacity: int) -> np.ndarray:
    """Rows ``length, first_rank, first_sequence, times, offset`` that place every piece.

    The pieces of a length are numbered from 0. Those from ``first_rank`` on, until the next
    row of that length, lie ``times`` to a sequence from ``first_sequence`` on, at ``offset``.
    """
    available, rank, sequence, rows = available.copy(), np.zeros(capacity + 1, np.int64), 0, []
    while available.any():
        chosen = fullest_combination(available, capacity)
        repeats = min(int(available[length]) // times for length, times in chosen)
        offset = 0
        for length, times in chosen:
            rows.append((length, rank[length], sequence, times, offset))
            rank[length] += repeats * times
            available[length] -= repeats * times
            offset += length * times
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


class WordIds(dict):
    """Numbers words as they are first asked for, and keeps the token ids of each.

    The vocabulary's tokens never span white space, so each distinct word is tokenised once.
    Words of plain letters with marks behind them, which are most, go to the vocabulary's model
    part by part; any other word takes the tokenizer's full path.
    """

    PLAIN = re.compile("([a-zß-öø-ÿ]*)([.,;:!?|%&$*#]*)")

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.ids, self.ends = array("I", [END_ID]), array("q", [0, 1])  # number 0 ends a document

    def of(self, number: int) -> array:
        return self.ids[self.ends[number]:self.ends[number + 1]]

    def __missing__(self, word: str) -> int:
        plain = self.PLAIN.fullmatch(word.lower())
        if not plain:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif word in plain.groups():
            # The vocabulary spells bytes above ASCII as characters of its own.
            spelled = word if word.isascii() else self.tokenizer.pre_tokenizer.pre_tokenize_str(word)[0][0]
            ids = [t.id for t in self.model.tokenize(spelled)]
        else:
            ids = [i for part in plain.groups() if part for i in self.of(self[part])]
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        self[word] = len(self.ends) - 2
        return self[word]


class WordTokenizer:
    """Token ids of many texts at once; remembers up to ``CACHED_WORDS`` words between calls."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordIds(self.tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``END_ID``, and where each text's ids end."""
        if len(self.words) > CACHED_WORDS:
            self.words = WordIds(self.tokenizer)
        split = pc.ascii_split_whitespace(texts)
        coded = pc.list_flatten(split).dictionary_encode()
        known = np.fromiter(map(self.words.__getitem__, coded.dictionary.to_pylist()), np.int32, len(coded.dictionary))
        flat, bounds = np.array(self.words.ids), np.array(self.words.ends)
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        order = np.insert(known[coded.indices.to_numpy(zero_copy_only=False)], ends, 0)
        size = np.diff(bounds)[order]
        stops = np.cumsum(size)
        where = np.repeat(bounds[order] - (stops - size), size)
        where += np.arange(len(where))
        return flat[where], stops[ends + np.arange(len(ends))]


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE) -> DataFrame:
    """The pieces of every document, with ``PIECE_SCHEMA``'s columns.

    ``rank`` numbers the pieces of each length within a task's ``part``. Save the result before use.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = WordTokenizer(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                ids, ends = words.encode(batch["text"])
                begins = np.r_[0, ends[:-1]]
                pieces = -(-(ends - begins) // capacity)
                row = np.repeat(np.arange(len(ends)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                at = begins[row] + piece * capacity
                length = np.minimum(capacity, ends[row] - at)
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(row), np.int64)
                rank[order] = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + seen[length[order]]
                seen += counts
                crc = [zlib.crc32(ids[a:a + n].astype("<u4").tobytes()) for a, n in zip(at, length)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(at - begins[row], pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(np.full(len(row), part), pa.int32()),
                     pa.array(rank)], names=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, PIECE_SCHEMA)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``docs`` has ``doc_id, text``; other columns are ignored. ``tokenizer`` is the vocabulary's
    file, by default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``. A document is its ids and one end
    id, so a null or empty text is a piece of length one. Repeated rows are packed one by one.
    An empty table gives no sequences. Sequences are numbered from 0, and their pieces lie side by side.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(cut_pieces(docs, tokenizer, capacity))
    parts = materialize(pieces.groupBy("part", "length").agg(F.count("*").alias("n")))
    available = np.zeros(capacity + 1, np.int64)
    for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        available[r["length"]] = r["n"]
    places = docs.sparkSession.sparkContext.broadcast(pack_lengths(available, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, rank, sequence, times, offset = places.value.T
        order = np.rec.fromarrays([length, rank])
        for frame in frames:
            own, at = frame["length"].to_numpy(), (frame.pop("rank") + frame.pop("first")).to_numpy()
            row = np.searchsorted(order, np.rec.fromarrays([own, at], dtype=order.dtype), side="right") - 1
            more = at - rank[row]
            yield frame.assign(sequence_id=sequence[row] + more // times[row], offset=offset[row] + more % times[row] * own)

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return (pieces.join(first, ["part", "length"])
            .select(*[c.split()[0] for c in columns.split(", ")], "rank", "first")
            .mapInPandas(place, f"{columns}, sequence_id long, offset long"))
