"""Text quality by a generalised additive model with pairwise interactions.

A document is described by a few measures of its text, each cut into bins. The
model is a lookup table per measure, plus tables for some pairs of measures; a
score is the sum of one entry of each. The tables are learned by boosting: round
after round, each measure in turn gets a shallow tree on its own bins, fitted to
what the model still gets wrong. Pairs come after that, chosen by how much of
the remaining error they explain.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import first_by_hash

#: Most labelled documents that the model is fitted on.
SAMPLE = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6

MEASURES = (
    "log_bytes",
    "log_words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "beyond_ascii",
    "spaces",
    "distinct_words",
    "commonest_word",
    "distinct_pairs",
    "repeated_lines",
    "line_words",
    "stops",
    "exclamations",
    "plain_word_ends",
    "longest_word",
)


def measures(text: bytes | None) -> list[float]:
    """The measures of a whole UTF-8 text, in the order of MEASURES; null is measured like an empty text."""
    text = text or b""
    size = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    words = text.split()
    n = max(1, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    common = Counter(words)
    lower, upper, digits = int(counts[97:123].sum()), int(counts[65:91].sum()), int(counts[48:58].sum())
    beyond = int(counts[128:].sum())
    spaces = int(counts[[9, 10, 11, 12, 13, 32]].sum())
    usual = int(counts[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]].sum())
    return [
        float(np.log1p(len(text))),
        float(np.log1p(len(words))),
        (len(text) - spaces) / n,
        upper / max(1, lower + upper),
        digits / size,
        usual / size,
        (len(text) - lower - upper - digits - beyond - spaces - usual) / size,
        beyond / size,
        spaces / size,
        len(common) / n,
        max(common.values(), default=0) / n,
        len(set(zip(words, words[1:], strict=False))) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        n / max(1, len(lines)),
        int(counts[46]) / n,
        int(counts[33]) / n,
        sum(w[-1:].isalnum() or w[-1] >= 128 for w in words) / n,
        float(np.log1p(max(map(len, words), default=0))),
    ]


@dataclass
class QualityModel:
    bias: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of measures: bins are looked up and their entries added."""
        total = np.full(len(rows), self.bias)
        bins = [np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)]
        for table, own in zip(self.tables, bins, strict=True):
            total += table[own]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[_coarse(bins[a], self.edges[a]), _coarse(bins[b], self.edges[b])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // (len(edges) + 1)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float = 3.0) -> np.ndarray:
    """The values of a tree over ordered bins that splits `depth` times where the error falls most."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(g) > 1:
        left, right = (g[:-1], w[:-1]), (g[-1] - g[:-1], w[-1] - w[:-1])
        gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
        gain[(left[1] < least) | (right[1] < least)] = -1
        at = int(gain.argmax()) + 1
        if gain[at - 1] > g[-1] ** 2 / (w[-1] + 1):
            return np.concatenate(
                [_tree(gradient[:at], weight[:at], depth - 1, least), _tree(gradient[at:], weight[at:], depth - 1, least)]
            )
    return np.full(len(gradient), g[-1] / (w[-1] + 1))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two measures: one split of the first, then one of the second on either side."""
    best, found = -1.0, np.zeros_like(gradient)
    for at in range(1, len(gradient)):
        table = np.empty_like(gradient)
        gain = 0.0
        for side in (slice(None, at), slice(at, None)):
            g, w = gradient[side].sum(axis=0), weight[side].sum(axis=0)
            values = _tree(g, w, 1)
            table[side] = values
            gain += float((2 * g * values - w * values**2).sum())
        if gain > best:
            best, found = gain, table
    return found


def train(rows: np.ndarray, good: np.ndarray, rounds: int = 150, rate: float = 0.1) -> QualityModel:
    """Fit on measures and labels (1: good). With one label only, every score is its smoothed share."""
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = QualityModel(float(np.log(share / (1 - share))))
    if len(np.unique(good)) < 2:
        return model
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, rows.T, strict=True)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(rows), model.bias)

    def sums(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, good - p, n), np.bincount(cells, p * (1 - p), n)

    for _ in range(rounds):
        for table, own in zip(model.tables, bins, strict=True):
            step = rate * _tree(*sums(own, len(table)), depth=2)
            table += step
            total += step[own]
    coarse = [_coarse(own, e) for own, e in zip(bins, model.edges, strict=True)]
    cells = {(a, b): coarse[a] * PAIR_BINS + coarse[b] for a, b in combinations(range(len(bins)), 2)}

    def explained(pair: tuple[int, int]) -> float:
        g, w = sums(cells[pair], PAIR_BINS**2)
        return float((g**2 / (w + 1)).sum())

    model.pairs = sorted(cells, key=explained, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(rounds // 3):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            g, w = (x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cells[pair], PAIR_BINS**2))
            step = rate * _pair_tree(g, w)
            table += step
            total += step.ravel()[cells[pair]]
    return model


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
    sample: int = SAMPLE,
) -> QualityModel:
    """A model from a fixed random sample of at most `sample` labelled documents (1: good, 0: bad)."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(quality).cast("int").alias("good")).where("good in (0, 1)")
    ids = docs.select(F.col(doc_id).alias("id"))
    chosen = first_by_hash(known.join(ids, "id"), "id", sample)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")).join(F.broadcast(chosen), "id")

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t) for t in texts])

    found = rows.select("id", "good", measured("text").alias("measures")).toPandas().sort_values("id")
    if found.empty:
        return QualityModel(0.0)
    return train(np.stack(found["measures"].to_numpy()), found["good"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality") -> DataFrame:
    """The documents with a column of their quality: from 0 to 1, higher for a text that is likelier good.

    Null texts are scored like empty ones. A model without any example gives 0.5 to all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series(dtype=float)
        return pd.Series(shared.value.score(np.array([measures(t) for t in texts])))

    return docs.withColumn(into, scored(F.col(text).cast("binary")))
