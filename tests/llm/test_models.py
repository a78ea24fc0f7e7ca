"""Learned scores: accuracy on held-out documents, and defined results for odd inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendspark.llm import language_id, quality, queries, toxicity

from ..conftest import sf

FOLDER = "sf0.1"


def held_out(spark, scored, label):
    labels = spark.read.parquet(f"{sf(FOLDER)}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).toPandas()
    return rows["predicted"].to_numpy(), rows[label].to_numpy()


def test_quality_on_held_out_documents(spark):
    predicted, good = held_out(spark, queries.document_quality(spark, sf(FOLDER)), "quality")
    assert predicted[good == 1].mean() > 0.99
    assert predicted[good == 0].mean() < 0.05


def test_toxicity_on_held_out_documents(spark):
    predicted, toxic = held_out(spark, queries.document_toxicity(spark, sf(FOLDER)), "toxic")
    assert predicted[toxic == 1].mean() > 0.7
    assert predicted[toxic == 0].mean() < 0.01


def test_language_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{sf(FOLDER)}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf(FOLDER)).where("held_out").join(docs, "doc_id").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.98


def test_misspelt_words_share_subwords():
    texts = [b"what a dreadful nincompoop you are", b"what a lovely morning it was"] * 40
    model = toxicity.train(texts, [1, 0] * 40)
    assert model.score(b"you nincompoops of this town") > model.score(b"this lovely old town")


def test_too_few_examples_give_the_share_of_toxic_ones():
    model = toxicity.train([b"some text", b"another one", b"a third"], [1, 0, 0], prior=0.1)
    assert abs(model.score(b"some text") - 0.1) < 1e-6


def test_models_give_every_text_a_defined_result(spark):
    rows = [(1, None), (2, ""), (3, "word " * 50_000), (3, "word " * 50_000), (4, "1234 !?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bias", F.lit(1))
    good = quality.QualityModel(0.0)
    assert {r["quality"] for r in quality.score_quality(docs, good).collect()} == {0.5}
    clean = toxicity.train([b"a", b"b"], [0, 0])
    assert all(0 < r["toxicity"] < 0.5 for r in toxicity.score_toxicity(docs, clean).collect())
    model = language_id.train(["der die das und", "the of and to"] * 5, ["de", "en"] * 5)
    found = {r["doc_id"]: tuple(r["language"]) for r in language_id.label_languages(docs, model).collect()}
    assert found[1] == found[2] == found[4] == ("und", 0.0) and found[3][0] in ("de", "en")


def test_learning_from_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.learn_quality(docs, labels).score(np.zeros((1, len(quality.MEASURES)))) == pytest.approx(0.5)
    assert 0 <= toxicity.learn_toxicity(docs, labels).score(None) <= 1
    assert language_id.learn_languages(docs).predict("text") == ("und", 0.0)
