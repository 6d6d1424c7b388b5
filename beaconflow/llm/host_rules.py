"""Quality rules whose strictness follows the host a document comes from.

Every document is measured by simple rules. Rule failures are then counted per host,
and each host's failure rate is shrunk towards the corpus by a beta prior fitted to all
hosts, so that a host with three documents isn't judged like one with three million.
Documents of hosts with a high shrunk rate have to meet stricter limits. A document
without any fault is thus kept wherever it comes from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.llm.texts import window_ids, words_of
from beaconflow.operators.records import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Largest share of symbols per word and of repeated lines per line: (usual hosts, distrusted hosts).
SYMBOLS_PER_WORD = (0.25, 0.1)
DUP_LINES_PER_LINE = (0.5, 0.2)
DISTRUST_RATE = 0.5

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """The six measures of one text, in the order of ``MEASURES``."""
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    keys = window_ids(words, WINDOW)
    covered = 0
    if len(keys) > 1:
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        if same.any():
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + WINDOW, -1)
            covered = int((np.cumsum(edges) > 0).sum())
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), covered)


def measure_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the measures of its whole ``text`` (null: no words)."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [measure(t or "") for t in frame.pop("__text")]
            names = [part.split()[0] for part in MEASURES.split(", ")]
            yield pd.concat([frame, pd.DataFrame(rows, columns=names, index=frame.index, dtype="int64")], axis=1)

    slim = docs.select(*keep, F.col("text").alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return slim.mapInPandas(run, f"{kept}, {MEASURES}")


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters of the beta prior of ``failed`` of ``n`` per host, by the method of moments.

    The spread between hosts is what remains of the weighted variance of their rates
    after the part that sampling alone explains. Without hosts, or without any spread,
    the prior is worth a hundred documents at the common rate.
    """
    n, k = F.col("n").cast("double"), F.col("failed").cast("double")
    s = hosts.agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.sum(k * k / n).alias("kk"),
                  F.sum(n * n).alias("nn"), F.count("*").alias("hosts")).first()
    if not s["n"]:
        return 0.5, 99.5
    mean = min(max(s["k"] / s["n"], 1e-6), 1 - 1e-6)
    within = mean * (1 - mean)
    room = s["n"] - s["nn"] / s["n"]
    between = (s["kk"] - s["n"] * mean**2 - (s["hosts"] - 1) * within) / room if room > 0 else 0.0
    strength = min(max(within / between - 1, 2.0), 100.0) if between > 0 else 100.0
    return mean * strength, (1 - mean) * strength


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed``, ``host_rate``, ``kept``.

    ``docs`` has ``doc_id, text`` and the column named by ``host``; other columns are
    ignored. A null or empty text has no words and fails. Documents without a host are
    judged together as one host. Repeated rows are judged one by one. An empty table
    gives an empty result.
    """
    measured = materialize(measure_texts(docs.select("doc_id", F.col(host).cast("string").alias("__host"), "text"),
                                         ["doc_id", "__host"]))
    few = F.col("n_words") < MIN_WORDS
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    over = lambda level: ((F.col("n_symbols") > SYMBOLS_PER_WORD[level] * F.col("n_words"))
                          | (F.col("n_dup_lines") > DUP_LINES_PER_LINE[level] * F.col("n_lines")))
    judged = measured.withColumns({"base_failed": few | repeated, "__usual": over(0), "__strict": over(1)})
    hosts = judged.groupBy("__host").agg(
        F.count("*").alias("n"), F.count_if(F.col("base_failed") | F.col("__usual")).alias("failed"))
    a, b = beta_prior(hosts)
    rates = hosts.select(F.col("__host").alias("__h"), ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate"))
    passed = ~F.when(F.col("host_rate") > DISTRUST_RATE, F.col("__strict")).otherwise(F.col("__usual"))
    return (judged.join(rates, F.col("__host").eqNullSafe(F.col("__h")), "left")
            .withColumn("kept", ~F.col("base_failed") & passed)
            .drop("__host", "__h", "__usual", "__strict"))
