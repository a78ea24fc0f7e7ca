"""Toxicity scores from subword embeddings.

A word is the mean of the embeddings of its character n-grams, so a misspelt or
inflected word is close to the words it shares n-grams with. A passage is the
mean of its words, and goes through a linear softmax. Embeddings and softmax are
trained jointly. A few toxic words in a long document would drown in a mean over
all of it; a document is therefore judged by its passages, the worst ones most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import first_by_hash

SIZES = (5, 7, 9)
BUCKET_BITS = 17
DIMENSIONS = 8
#: Words of a passage.
PASSAGE = 24
#: An n-gram counts if its shares of toxic and clean documents differ by this many standard errors.
CLEAR = 5.0
#: Weight decay of embeddings and softmax.
PENALTY = 1e-7
#: Most training documents of each label.
PER_LABEL = 2_000
#: Bytes of text that are looked at at a time.
PIECE = 1 << 18

#: Maps A-Z to a-z and ASCII characters that are no letters or digits to space.
FOLDED = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def subwords(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of a UTF-8 text: their buckets, their weights in the mean of their passage, and its number."""
    words = text.translate(FOLDED).split()
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    gaps = np.cumsum(codes == 32)
    rolled, buckets, owners = np.zeros(len(codes) + 1, dtype=np.uint32), [], []
    for size in range(1, max(SIZES) + 1):
        if len(codes) < size or not words:
            break
        rolled = rolled[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in SIZES:
            inside = np.flatnonzero(gaps[size - 2 : len(codes) - 1] == gaps[1 : len(codes) - size + 2])
            inside = inside[codes[inside + 1] != 32]
            mixed = (rolled[inside] ^ (rolled[inside] >> np.uint32(15))) * np.uint32(0x9E3779B1)
            buckets.append(mixed >> np.uint32(32 - BUCKET_BITS))
            owners.append(gaps[inside + 1] - 1)
    if not buckets:
        return np.zeros(0, np.uint32), np.zeros(0), np.zeros(0, np.int64)
    owner = np.concatenate(owners)
    passage = owner // PASSAGE
    sizes = np.bincount(np.arange(len(words)) // PASSAGE)
    return np.concatenate(buckets), 1 / (np.bincount(owner, minlength=len(words))[owner] * sizes[passage]), passage


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass
class ToxicityModel:
    #: For each n-gram, its embedding times the difference of the softmax's two weight vectors.
    table: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        """How likely a text is toxic, from 0 to 1; a text without words gets what an empty passage gets."""
        worst, at = None, 0
        text = text or b""
        while at < len(text):
            end = len(text) if at + PIECE >= len(text) else max(text.rfind(b" ", at + 1, at + PIECE), at + PIECE // 2)
            buckets, weights, passage = subwords(text[at:end])
            if len(buckets):
                z = float(np.bincount(passage, self.table[buckets] * weights).max())
                worst = z if worst is None else max(worst, z)
            at = end
        return float(_sigmoid(self.bias + (worst or 0.0)))


def _telling(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], truth: np.ndarray) -> np.ndarray:
    """N-grams that are clearly more frequent in documents of one label than in those of the other."""
    documents_with = np.zeros((2, 1 << BUCKET_BITS))
    for (found, _, _), label in zip(parts, truth, strict=True):
        documents_with[int(label), np.unique(found)] += 1
    totals = np.bincount(truth.astype(int), minlength=2)[:, None]
    both = (documents_with.sum(axis=0) + 1) / (totals.sum() + 2)
    error = np.sqrt(both * (1 - both) * (1 / totals).sum())
    shares = documents_with / totals
    return np.flatnonzero(np.abs(shares[1] - shares[0]) > CLEAR * error)


def train(
    texts: list[bytes],
    toxic: list[int],
    prior: float | None = None,
    epochs: int = 30,
    batches: int = 8,
    rate: float = 1.0,
    seed: int = 1,
) -> ToxicityModel:
    """Fit on labelled texts. `prior`: the share of toxic documents to expect, if the sample has another.

    If the sample has one label only, or no n-gram that tells the labels apart,
    every text gets the share of toxic ones as its score.
    """
    share = (sum(toxic) + 0.5) / (len(toxic) + 1)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    parts = [subwords(texts[i]) for i in order]
    truth = np.array(toxic, dtype=float)[order]
    known = _telling(parts, truth)
    if not len(known):
        expected = prior if prior and 0 < prior < 1 else share
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(expected / (1 - expected))))
    place = np.full(1 << BUCKET_BITS, -1)
    place[known] = np.arange(len(known))
    work = []
    for rows in np.array_split(np.arange(len(parts)), batches):
        sizes = [int(parts[i][2].max()) + 1 if len(parts[i][2]) else 1 for i in rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        grams = place[np.concatenate([parts[i][0] for i in rows])]
        weights = np.concatenate([parts[i][1] for i in rows])
        passage = np.concatenate([parts[i][2] + a for i, a in zip(rows, first, strict=False)]).astype(np.int64)
        kept = grams >= 0
        work.append((truth[rows], first, np.repeat(np.arange(len(rows)), sizes), grams[kept], weights[kept], passage[kept]))
    params = [random.normal(0, 0.1, (len(known), DIMENSIONS)), random.normal(0, 1, DIMENSIONS), np.array([-1.0])]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros(1) for _ in params]
    for step in range(1, epochs * batches + 1):
        labels, first, document, grams, weights, passage = work[step % batches]
        embeddings, direction, bias = params
        z = np.bincount(passage, (embeddings @ direction)[grams] * weights, minlength=first[-1])
        pull = np.exp((1 + 4 * step / (epochs * batches)) * (z - np.maximum.reduceat(z, first[:-1])[document]))
        pull /= np.add.reduceat(pull, first[:-1])[document]
        error = (_sigmoid(np.add.reduceat(pull * z, first[:-1]) + bias[0]) - labels) / len(labels)
        by_gram = np.bincount(grams, (error[document] * pull)[passage] * weights, minlength=len(known))
        gradients = [
            np.outer(by_gram, direction) + PENALTY * embeddings,
            by_gram @ embeddings + PENALTY * direction,
            np.array([error.sum()]),
        ]
        for p, g, m, s in zip(params, gradients, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * ((g * g).max() - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    embeddings, direction, bias = params
    table = np.zeros(1 << BUCKET_BITS, np.float32)
    table[known] = embeddings @ direction
    shift = np.log(prior / (1 - prior)) - np.log(share / (1 - share)) if prior and 0 < prior < 1 else 0.0
    return ToxicityModel(table, float(bias[0] + shift))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    per_label: int = PER_LABEL,
) -> ToxicityModel:
    """A model from fixed random samples of at most `per_label` toxic and as many clean labelled documents."""
    known = docs.select(F.col(doc_id).alias("id")).join(
        labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")), "id"
    )
    counts = {r["toxic"]: r["count"] for r in known.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    sample = first_by_hash(known.where("toxic = 1"), "id", per_label).unionByName(
        first_by_hash(known.where("toxic = 0"), "id", per_label)
    )
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    found = rows.join(F.broadcast(sample), "id").toPandas().sort_values("id")
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train([bytes(t or b"") for t in found["text"]], found["toxic"].tolist(), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents with a column `toxicity`: from 0 to 1, higher for a text that is likelier toxic.

    Null and empty texts are scored like a text without a known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn("toxicity", scored(F.col(text).cast("binary")))
