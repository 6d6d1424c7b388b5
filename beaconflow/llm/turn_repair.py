"""Conversations mended with the fewest edits, so that users and assistants take turns.

Every turn is a symbol: who speaks and what is wrong. The cheapest edits of a stretch of turns form a small matrix:
for each state before and after it, the cost and the edits. Matrices of neighbouring stretches multiply
(minimum of sums), so a grammar that names repeated pairs of symbols (Re-Pair) lets each repeated
stretch be solved once, for all conversations that hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.operators.records import materialize

BLANKS = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")
# A turn's symbol is a letter from A on: four times the speaker's number plus the fault's.
SPEAKERS, FAULTS = ("s", "u", "a", "other"), ("none", "truncated", "blank", "duplicate")
NEXT_SPEAKERS = ("su", "ua", "au")
RENAME, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
# States: nothing said yet, or who spoke last. A repaired conversation is empty or ends with an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
AFTER = (USER, USER, ASSISTANT, USER)  # who may speak next, besides a system at the start
# A pair gets a name while it makes up at least this share of all symbols, and enough to repay its matrix.
PAIR_SHARE, PAIR_USES = 1 / 200, 5
# Turns of a conversation whose symbols one task puts in order.
STRETCH_BITS = 12
REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Rope:
    """A text made of two others, spelled out only when it is compared or asked for."""

    __slots__ = ("parts", "text")

    def __init__(self, left: "Rope | str", right: "Rope | str"):
        self.parts, self.text = (left, right), None

    def __str__(self) -> str:
        if self.text is None:
            spelled, todo = [], [self]
            while todo:
                part = todo.pop()
                if isinstance(part, str) or part.text is not None:
                    spelled.append(part if isinstance(part, str) else part.text)
                else:
                    todo.extend(reversed(part.parts))
            self.text, self.parts = "".join(spelled), None
        return self.text


def times(left: list, right: list) -> list:
    """The cheapest way through both matrices, for each state before and after; of equal costs the least edits in ASCII order.

    Edits of equal cost that join the same states never start one another, so the order of the parts
    decides that of the whole.
    """
    product = []
    for row in left:
        out = []
        for after in range(4):
            best = None
            for one, others in zip(row, right):
                two = others[after]
                if one is None or two is None:
                    continue
                cost = one[0] + two[0]
                if best is None or cost < best[0]:
                    best = cost, Rope(one[1], two[1])
                elif cost == best[0] and str(rope := Rope(one[1], two[1])) < str(best[1]):
                    best = cost, rope
            out.append(best)
        product.append(out)
    return product


def _matrix(ways: dict[tuple[int, int], tuple[int, str]]) -> list:
    return [[ways.get((i, j)) for j in range(4)] for i in range(4)]


_NOTHING = {(state, state): (0, "") for state in range(4)}
_ONE_MORE = _matrix(_NOTHING | {(state, AFTER[state]): (INSERT, "I") for state in range(4)})
INSERTS = times(_ONE_MORE, _ONE_MORE)  # two are enough from any state to any other


def turn_matrix(symbol: int) -> list:
    """What may happen to one turn, with the turns that may be put in before it."""
    speaker, fault = divmod(symbol, 4)
    ways = {(state, state): (DELETE, "D") for state in range(4)}
    if FAULTS[fault] in ("none", "truncated"):
        extra = UNFINISHED * (FAULTS[fault] == "truncated")
        ways |= {(state, AFTER[state]): (RENAME + extra, "R") for state in range(4)}
        if SPEAKERS[speaker] == "s":
            ways[START, SYSTEM] = extra, "K"
        elif SPEAKERS[speaker] != "other":
            role = USER if SPEAKERS[speaker] == "u" else ASSISTANT
            ways |= {(state, role): (extra, "K") for state in range(4) if AFTER[state] == role}
    return times(INSERTS, _matrix(ways))


TURNS = [turn_matrix(symbol) for symbol in range(16)]


def name_pairs(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: the most frequent pair of neighbours becomes a symbol of its own, again and again.

    Negative numbers part the sequences. Returns what is left and the pairs, which are numbered from 16 on.
    """
    pairs: list[tuple[int, int]] = []
    while len(symbols) > 1:
        one, two = symbols[:-1], symbols[1:]
        found, uses = np.unique((one << 32 | two)[(one >= 0) & (two >= 0)], return_counts=True)
        if not len(found) or uses.max() < max(PAIR_USES, PAIR_SHARE * len(symbols)):
            break
        first, second = divmod(int(found[uses.argmax()]), 1 << 32)
        at = np.flatnonzero((one == first) & (two == second))
        if first == second:  # of a run, take every other pair
            run = np.r_[True, np.diff(at) > 1]
            at = at[(at - np.maximum.accumulate(np.where(run, at, 0))) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = 16 + len(pairs)
        symbols = np.delete(symbols, at + 1)
        pairs.append((first, second))
    return symbols, pairs


def cheapest_repairs(shapes: list[str]) -> list[tuple[int, str]]:
    """Cost and edits for each sequence of turns, given as letters.

    Edits are K to keep a turn, R to give it the other role, D to delete it, I to insert an empty one.
    """
    numbers = np.frombuffer("@".join(shapes).encode(), np.uint8).astype(np.int64) - ord("A")
    rest, pairs = name_pairs(numbers)
    solved = list(TURNS)
    for one, two in pairs:
        solved.append(times(solved[one], solved[two]))
    repairs = []
    for part in np.split(rest, np.flatnonzero(rest < 0)):
        matrices = [solved[s] for s in part.tolist() if s >= 0]
        while len(matrices) > 1:
            joined = [times(a, b) for a, b in zip(matrices[::2], matrices[1::2])]
            matrices = joined + matrices[len(joined) * 2:]
        whole = times(matrices[0], INSERTS) if matrices else INSERTS
        repairs.append(min((cost, str(edits)) for cost, edits in (whole[START][state] for state in FINAL)))
    return repairs


def shape_reports(shapes: pd.Series) -> pd.DataFrame:
    """The columns of ``REPORT`` for each sequence of turns; equal ones are solved once."""
    distinct = shapes.unique().tolist()
    rows = {}
    for shape, (cost, audit) in zip(distinct, cheapest_repairs(distinct)):
        numbers = np.frombuffer(shape.encode(), np.uint8) - ord("A")
        pairs = [SPEAKERS.index(a) * 4 + SPEAKERS.index(b) for a, b in NEXT_SPEAKERS]
        speaker, fault = numbers // 4, np.bincount(numbers % 4, minlength=4).tolist()
        illegal = ~np.isin(speaker[:-1] * 4 + speaker[1:], pairs)
        rows[shape] = fault[2], fault[3], fault[1], int(illegal.sum()), cost, audit
    return pd.DataFrame([rows[s] for s in shapes], columns=[c.split()[0] for c in REPORT.split(", ")])


def _readable(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and a digest of the text, without nulls in the last three."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


ORDER = ["conv_id", "turn", "role", "digest"]  # nulls first


def diagnose(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are read in the order of ``turn``,
    nulls first, and where that is equal by role and the text's digest. A null role or text counts as a space;
    rows without ``conv_id`` are one conversation; an empty table has none.

    A turn has at most one fault: ``blank`` without any visible character; ``duplicate`` if the conversation had the same
    role and text before; ``truncated`` if the last visible character ends no sentence. ``gaps`` are numbers missing
    between the first and the last turn, ``illegal`` neighbours that may not follow one another. ``cost`` and ``audit``
    belong to the cheapest edits after which an optional system turn is followed by users and assistants in turn.

    Only a letter per turn is ever gathered by conversation; the texts stay where they are.
    """
    seen = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(seen == "", 2).when(F.right(seen, F.lit(1)).isin(*ENDINGS), 0).otherwise(1)
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    short = _readable(turns).select("conv_id", "turn", "role", "digest", speaker.alias("speaker"), fault.alias("fault"))
    # The numbers ascend through all of the sorted table, so a conversation of any length may lie in many tasks.
    ordered = materialize(short.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
                          .withColumn("at", F.monotonically_increasing_id()))
    same = ["conv_id", "role", "digest"]
    repeated = materialize(ordered.where("fault <> 2").groupBy(*same).agg(F.min("at").alias("first"), F.count("*").alias("n"))
                           .where("n > 1").select(*[F.col(c).alias(f"__{c}") for c in same], "first"))
    on = F.col("conv_id").eqNullSafe(F.col("__conv_id")) & (F.col("role") == F.col("__role")) & (F.col("digest") == F.col("__digest"))
    fault = F.when((F.col("fault") != 2) & (F.col("at") > F.col("first")), 3).otherwise(F.col("fault"))
    symbols = ordered.join(repeated, on, "left").select(
        "conv_id", "turn", "at", F.char(ord("A") + F.col("speaker") * 4 + fault).alias("letter"))

    def joined(column: str):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", column))), lambda s: s[column]), "")

    stretches = (symbols.groupBy("conv_id", F.shiftright("at", STRETCH_BITS).alias("stretch"))
                 .agg(F.min("at").alias("at"), joined("letter").alias("letters")))
    shapes = stretches.groupBy("conv_id").agg(joined("letters").alias("shape"))
    numbers = ordered.groupBy(F.col("conv_id").alias("__conv_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return (shapes.select("conv_id", F.pandas_udf(shape_reports, REPORT)("shape").alias("r"))
            .join(numbers, F.col("conv_id").eqNullSafe(F.col("__conv_id"))).select("conv_id", "gaps", "r.*"))


def repair(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired conversations, turn by turn: ``conv_id, place, edit, role, text``.

    ``reports`` comes from ``diagnose`` over the same ``turns``. Each conversation lies in one partition in
    order, and passes through it row by row. One of which nothing stays has no rows.
    """
    heads = reports.select("conv_id", "audit")
    rows = _readable(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(heads, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])
    columns = ["conv_id", "place", "edit", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, at, state, place, out = None, "", 0, START, 0, []

        def say(edit: str, role: str | None, text: str) -> None:
            nonlocal state, place
            role = role or ("user" if AFTER[state] == USER else "assistant")
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            out.append((conversation, place, edit, role, text))
            place += 1

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                say("I", None, "")
                at += 1

        def said() -> pa.RecordBatch:
            values = zip(*out) if out else [[]] * len(columns)
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], columns)

        for batch in batches:
            out.clear()
            for conv_id, role, text, audit in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                insert()
                if audit is not None:  # a conversation begins
                    conversation, edits, at, state, place = conv_id, audit, 0, START, 0
                    continue
                if edits[at] != "D":
                    say(edits[at], role if edits[at] == "K" else None, text)
                at += 1
            yield said()
        out.clear()
        insert()
        if out:
            yield said()

    return rows.select("conv_id", "role", "text", "audit").mapInArrow(
        run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, edit string, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: a digest of each conversation's ``role:text`` lines, as ``repair`` returns them.

    A text of any length is hashed as it passes through.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = digest = None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield rows(done, batch.schema.field("conv_id").type)
        if digest:
            yield rows([(conversation, digest.hexdigest())], batch.schema.field("conv_id").type)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, hashes = zip(*done) if done else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``diagnose`` with ``repaired_sha256``, the digest of what the repair leaves."""
    reports = materialize(diagnose(turns))
    hashes = digests(repair(turns, reports)).withColumnRenamed("conv_id", "__conv_id")
    return (reports.join(hashes, F.col("conv_id").eqNullSafe(F.col("__conv_id")), "left").drop("__conv_id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))))
