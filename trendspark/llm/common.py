"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import table_path

#: A word for the operators that split on white space: anything but space, tab, and the line breaks.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus, stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    It cuts the lineage: a lost executor rereads files instead of recomputing
    what came before, and later steps see one fixed version of the rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores after it as it takes to be no column of the documents."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def first_by_hash(rows: DataFrame, doc_id: str, n: int) -> DataFrame:
    """A fixed random sample of at most n rows: those whose hashed ids come first."""
    return rows.orderBy(F.xxhash64(doc_id), doc_id).limit(n)
