"""Preparing a corpus for training: five stages over a table of documents.

Documents of poor quality go; of each group of near duplicates one stays;
documents that hold benchmark passages go; secrets are masked; and the sources
are mixed to their target weights. Each stage is written to the shared
checkpoint folder, so that the next one starts from files and no lost executor
takes it back further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.common import read_table, stored, unused
from trendspark.llm.mixing import mix_sources
from trendspark.llm.passages import drop_documents_with_passages
from trendspark.llm.quality import learn_quality, score_quality
from trendspark.llm.queries import GOOD
from trendspark.llm.secrets import mask_secrets
from trendspark.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts; it learns from all labelled ones among them."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    score = unused(docs, "quality")
    return score_quality(docs, model, into=score).where(F.col(score) >= GOOD).drop(score)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id."""
    return drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without any passage of a benchmark item."""
    return drop_documents_with_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mask_all_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by its kind, and n_chars to match."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for, numbered by `copy`."""
    plan, copy = unused(docs, "mix"), unused(docs, "copy")
    copies = F.col(plan)["copies"]
    mixed = mix_sources(docs, into=plan).where(copies > 0)
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias(copy))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("benchmark_passages", keep_clean),
    ("secrets", mask_all_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a folder of tables, taken through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
