"""A factorisation machine that scores text quality.

A text becomes a sparse vector: hashed words, statistics of its structure, and its length as
metadata. The model adds to a linear score the interaction of every pair of features through
low-rank factors. The sum over all pairs needs only linear time: for each factor it is half of
the square of the weighted sum less the sum of the squares.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.llm.texts import window_ids, words_of

WORD_BUCKETS = 1 << 15
STEPS = 12
MAX_TRAINING_ROWS = 8000
FACTORS = 8
STATISTICS = ("symbols per word", "capitals per character", "exclamation marks per word", "bars per word",
              "distinct words", "repeated pairs", "word length", "words ending a sentence", "digits per character",
              "lines per word", "distinct lines", "most frequent word", "words", "characters")


CAPITAL = re.compile("[A-ZÀ-ÖØ-Þ]")
DIGIT = re.compile("[0-9]")


def statistics(text: str, words: list[bytes], counts: Counter) -> list[float]:
    """One number from 0 to 1 for each of ``STATISTICS``."""
    n, chars = max(1, len(words)), max(1, len(text))
    lines = text.split("\n")
    pairs = window_ids(words, 2)
    ratio = [
        sum(map(text.count, "#*$%&<>{}=_^~")) / n, (len(CAPITAL.findall(text)) / chars), text.count("!") / n, text.count("|") / n,
        len(counts) / n, 1 - len(np.unique(pairs)) / max(1, len(pairs)), len(text) / n / 20,
        (text.count(". ") + text.count(".\n")) / n * 4, len(DIGIT.findall(text)) / chars, len(lines) / n * 4, len(set(lines)) / len(lines),
        max(counts.values(), default=0) / n, np.log1p(len(words)) / 12, np.log1p(len(text)) / 15]
    return [min(1.0, r) for r in ratio]


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted feature numbers of a text and their values; an empty text has statistics only."""
    words = words_of(text)
    counts = Counter(words)
    hashed = np.fromiter((zlib.crc32(w) % WORD_BUCKETS for w in counts), np.int64, len(counts))
    weight = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
    index, where = np.unique(hashed, return_inverse=True)
    value = np.bincount(where, weight, len(index)) if len(index) else np.empty(0)
    value = value / max(1e-9, np.sqrt((value**2).sum()))
    stats = np.array(statistics(text, words, counts))
    # Each statistic counts as a number and as the step it falls into, so that its effect may bend.
    step = np.minimum(STEPS - 1, (np.sqrt(stats) * STEPS).astype(np.int64))
    first = WORD_BUCKETS + np.arange(len(stats)) * (STEPS + 1)
    return (np.concatenate([index, first, first + 1 + step]),
            np.concatenate([value, stats, np.ones(len(stats))]).astype(np.float32))


@dataclass
class FactorisationMachine:
    """Weights of the model: ``bias``, ``linear`` (features) and ``factors`` (features x rank)."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        v = self.factors[index] * value[:, None]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        margin = self.bias + float(self.linear[index] @ value) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 6, rate: float = 0.1,
        penalty: float = 1e-5, seed: int = 10) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss; with no rows every text scores one half."""
    random = np.random.default_rng(seed)
    size = WORD_BUCKETS + len(STATISTICS) * (STEPS + 1)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32),
                                 random.normal(0, 0.01, (size, FACTORS)).astype(np.float32))
    seen_linear, seen_factors, seen_bias = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
    for _ in range(passes):
        for k in random.permutation(len(rows)):
            index, value, label = rows[k]
            slope = model.score(index, value) - label
            own = model.factors[index]
            total = (own * value[:, None]).sum(0)
            by_factor = slope * value[:, None] * (total - own * value[:, None]) + penalty * own
            by_linear = slope * value + penalty * model.linear[index]
            seen_bias += slope**2
            seen_linear[index] += by_linear**2
            seen_factors[index] += by_factor**2
            model.bias -= rate * slope / seen_bias**0.5
            model.linear[index] -= rate * by_linear / np.sqrt(seen_linear[index])
            model.factors[index] -= rate * by_factor / np.sqrt(seen_factors[index])
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit the model to ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id, which
    bounds what reaches the driver. Null labels are left out.
    """
    chosen = (labels.where("quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [features(t or "") for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["quality"],
                                "index": [i.astype(np.int32).tobytes() for i, _ in found],
                                "value": [v.tobytes() for _, v in found]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(run, "doc_id long, label int, index binary, value binary").toPandas())
    rows = rows.sort_values(["doc_id", "label"], kind="stable")
    return fit([(np.frombuffer(i, np.int32).astype(np.int64), np.frombuffer(v, np.float32), y)
                for i, v, y in zip(rows["index"], rows["value"], rows["label"])])


def score_texts(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id, score`` of every row of ``docs`` (``doc_id, text``), from its whole text; null counts as empty.

    The model is a few MB whatever the size of the corpus, and is sent to each executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = [shared.value.score(*features(t or "")) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": np.array(scores, dtype=float)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")
