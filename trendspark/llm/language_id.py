"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted n-grams. It is
trained with follow-the-regularised-leader (proximal), whose elastic-net penalty
keeps most weights at exactly zero, and its probabilities are then calibrated
with a temperature on examples left out of the training.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIZES = (1, 2, 3)
BUCKET_BITS = 16
#: Most training documents for each language.
PER_LANGUAGE = 1_000
#: Positions that are looked up at a time, which bounds memory for very long texts.
PIECE = 1 << 18
UNKNOWN = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")


def gram_buckets(text: str) -> np.ndarray:
    """The hashed buckets of all n-grams of a text: lower-cased, with one space for all between two words."""
    spaced = f" {NOT_LETTERS.sub(' ', text.lower())} "
    codes = np.frombuffer(spaced.encode("utf-32-le"), dtype=np.uint32)
    rolled, buckets = np.zeros(len(codes) + 1, dtype=np.uint32), []
    for size in range(1, max(SIZES) + 1):
        if len(codes) < size:
            break
        rolled = rolled[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in SIZES:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(size)
            buckets.append((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(buckets)


@dataclass
class LanguageModel:
    labels: list[str]
    #: One row per bucket: IDF times the weight for each label.
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        buckets = gram_buckets(text)
        total = np.zeros(len(self.labels))
        for at in range(0, len(buckets), PIECE):
            total += self.table[buckets[at : at + PIECE]].sum(axis=0)
        return self.bias + total / len(buckets)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` and 0 without any letter."""
        if not text or not self.labels or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = _softmax(self.logits(text) / self.temperature)
        return self.labels[int(p.argmax())], float(p.max())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    texts: list[str],
    languages: list[str],
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 1e-3,
    l2: float = 1e-3,
    seed: int = 1,
) -> LanguageModel:
    """Fit on labelled texts; every fifth of them only sets the temperature."""
    usable = [(t, y) for t, y in zip(texts, languages, strict=True) if t and any(map(str.isalpha, t))]
    labels = sorted({y for _, y in usable})
    if not labels:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0))
    rows, in_documents = [], np.zeros(1 << BUCKET_BITS)
    for text, language in usable:
        buckets, counts = np.unique(gram_buckets(text), return_counts=True)
        in_documents[buckets] += 1
        rows.append((buckets, counts / counts.sum(), labels.index(language)))
    idf = np.log((1 + len(rows)) / (1 + in_documents)) + 1
    order = np.random.default_rng(seed).permutation(len(rows))
    held, used = order[::5] if len(rows) >= 50 else order, order[np.arange(len(rows)) % 5 > 0] if len(rows) >= 50 else order
    scale = np.sqrt(len(idf)) / 4
    z, n = np.zeros((len(idf) + 1, len(labels))), np.zeros((len(idf) + 1, len(labels)))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for i in used:
            buckets, share, label = rows[i]
            at = np.append(buckets, len(idf))
            x = np.append(share * idf[buckets] * scale, 1.0)
            w = weights(at)
            p = _softmax(x @ w)
            p[label] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    model = LanguageModel(labels, (w[:-1] * idf[:, None] * scale).astype(np.float32), w[-1])
    logits = np.array([model.bias + rows[i][1] @ model.table[rows[i][0]] for i in held])
    truth = np.array([rows[i][2] for i in held])

    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def learn_languages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang", per_language: int = PER_LANGUAGE
) -> LanguageModel:
    """A model from a fixed random sample of at most `per_language` labelled documents of each language."""
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    sample = (
        docs.select(F.col(doc_id).alias("id"), F.col(language).alias("language"))
        .where("language is not null")
        .withColumn("turn", F.row_number().over(by_hash))
        .where(F.col("turn") <= per_language)
        .select("id", "language")
    )
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    found = rows.select("id", "text", "language").toPandas().sort_values("id")
    return train(found["text"].tolist(), found["language"].tolist())


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents with a column `language`: the predicted label and its probability.

    Null texts and texts without a letter are labelled `und`, with probability 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<label:string,probability:double>")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["label", "probability"])

    return docs.withColumn("language", predicted(F.col(text)))
