"""The stages of the corpus pipeline on rows with nulls, repeats and columns of the stages' own names."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

from ..conftest import sf


def test_stages_keep_columns_and_accept_odd_rows(spark):
    folder = sf("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    empty = docs.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    docs = docs.unionByName(docs.where("doc_id < 20")).unionByName(empty)
    docs = docs.select("*", *[F.lit(1).alias(c) for c in ("quality", "mix", "copy", "items", "fingerprint", "version")])
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns[: len(docs.columns)] == docs.columns, name
        assert len(set(out.columns)) == len(out.columns) and out.count() > 0, name
    assert out.columns[-1] == "copy_"


def test_stages_accept_an_empty_table(spark):
    folder = sf("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
