"""Conversation repair against plain searches. All turns are made up for the tests."""

import hashlib
import heapq
import random

import numpy as np
from pyspark.sql import functions as F

from beaconflow.llm import turn_repair
from beaconflow.llm.turn_repair import FAULTS, SPEAKERS, cheapest_repairs, name_pairs

TURNS = "conv_id long, turn long, role string, text string, cost string, audit int"


def search(shape):
    """Cheapest edits of a sequence of letters, by trying all of them in order of cost and edits."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(shape) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        following = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 3, edits + "I", at, following))
        if at < len(shape):
            speaker, fault = divmod(ord(shape[at]) - ord("A"), 4)
            speaker, fault = SPEAKERS[speaker], FAULTS[fault]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last))
            if fault in ("none", "truncated"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + 3 + more, edits + "R", at + 1, following))
                if speaker == following or (speaker, last) == ("s", ""):
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, speaker))


def test_repairs_agree_with_a_search():
    r = random.Random(2)
    shapes = [""] + ["".join(r.choice("AEIMBFJGH" if k % 2 else "EI") for _ in range(r.randrange(1, 25))) for k in range(400)]
    shapes += ["EI" * 500, "A" * 300, "A" + "EI" * 200 + "E" * 7]
    assert cheapest_repairs(shapes) == [search(s) for s in shapes]


def test_named_pairs_spell_the_sequence():
    r = random.Random(3)
    numbers = np.array([r.choice((-1, 0, 0, 0, 5, 6)) for _ in range(3000)])
    rest, pairs = name_pairs(numbers)

    def spelled(symbol):
        return [symbol] if symbol < 16 else [s for part in pairs[symbol - 16] for s in spelled(part)]

    assert pairs and len(rest) < 2000
    assert [s for symbol in rest.tolist() for s in spelled(symbol)] == numbers.tolist()


def test_odd_turns_have_defined_reports(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
            (2, None, "user", "Hello."), (2, 4, None, "Who?"), (2, 7, "assistant", None), (2, 7, "assistant", " \n"),
            (None, 1, "user", "No id."), (None, 2, "assistant", "cut of"), (None, 2, "assistant", "cut of"),
            (3, None, "user", ""), (4, 1, "user", "long " * 40_000 + "end."), (4, 1, "user", "long " * 40_000 + "end.")]
    turns = spark.createDataFrame([(*row, "clash", 9) for row in rows], TURNS).repartition(4)
    found = {r[0]: tuple(r)[1:-1] for r in turn_repair.repair_report(turns).collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 2, 0, 0, 3, 11, "KRDD"), None: (0, 0, 1, 1, 1, 7, "KKD"),
                     3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 1, 0, 1, 7, "KDI")}


def test_long_conversations_are_put_together(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "STRETCH_BITS", 3)
    turns = spark.range(3000).select(
        F.lit("one").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Number "), "id", F.lit(".")).alias("text"))
    report = turn_repair.repair_report(turns).collect()
    said = "\n".join(f"{('user', 'assistant')[i % 2]}:Number {i}." for i in range(3000))
    assert [tuple(r) for r in report] == [("one", 0, 0, 0, 0, 0, 0, "K" * 3000, hashlib.sha256(said.encode()).hexdigest())]


def test_repaired_turns_take_turns(spark):
    rows = [(1, 0, "assistant", "Hi."), (1, 1, "assistant", "Yes."), (1, 2, "user", "Bye.")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    repaired = turn_repair.repair(turns, turn_repair.diagnose(turns)).orderBy("place").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in repaired] == [
        ("R", "user", "Hi."), ("K", "assistant", "Yes."), ("K", "user", "Bye."), ("I", "assistant", "")]


def test_an_empty_table_has_no_conversations(spark):
    assert turn_repair.repair_report(spark.createDataFrame([], TURNS)).collect() == []
