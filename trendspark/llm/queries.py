"""The corpus operators as queries over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .alignment import align_tokens, rate_links
from .common import fold, read_table
from .language_id import label_languages, learn_languages
from .main_text import extract_main_text
from .mixing import mix_sources
from .neighbours import nearest
from .packing import pack_documents
from .passages import find_passages
from .quality import learn_quality, score_quality
from .repeats import drop_repeats
from .secrets import KINDS, find_secrets, listed
from .simhash import near_duplicates
from .toxicity import learn_toxicity, score_toxicity


#: Documents with at least this quality are taken for good ones.
GOOD = 0.3
#: Documents with at least this toxicity are taken for toxic ones.
TOXIC = 0.7


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by a model that learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = learn_quality(docs.where(~held_out), read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= GOOD).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model that learned from the texts of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = learn_languages(docs.where(~held_out))
    return label_languages(docs.drop("lang"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.label").alias("lang_pred"),
        F.col("language.probability").alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without what surrounds it."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that learned from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    model = learn_toxicity(docs.where(~held_out), read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words and more that also stand elsewhere."""
    found = drop_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item, and which items those are."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the plain ones, and all spans, encoded ones included."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["layer"] == 0)
    kinds = F.transform(plain, lambda s: s["kind"])
    others = {kind: F.size(F.array_remove(kinds, kind)) for kind in KINDS}
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{kind}") for kind, n in others.items()]
    return found.select(
        "doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with half as many words again as there are."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        F.col("mix.words").alias("taken"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least id among the documents that near copies connect it to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document, and how usual its links are in all documents."""
    aligned = align_tokens(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
