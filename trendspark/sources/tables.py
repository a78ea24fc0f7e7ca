"""Columnar inputs: the snapshot and category tables stored as Parquet (or any Spark table format)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import CATEGORY_DOCUMENT_SCHEMA, SNAPSHOT_SCHEMA


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read(spark: SparkSession, path: str, format: str, schema: T.StructType) -> DataFrame:
    """Read with the declared schema where the format binds columns by name.

    Parquet and ORC resolve a declared schema by column name, which also spares
    the job that would otherwise read file footers to infer it. Other formats
    are read with their own schema and conformed by name afterwards.
    """
    if format in ("parquet", "orc"):
        return spark.read.schema(schema).format(format).load(path)
    return spark.read.format(format).load(path)


def read_snapshot_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Raw snapshots from a columnar table, bound by column name to the declared types.

    Only the columns a query uses are read from disk: the cast projection is
    pruned by the optimizer like any other.
    """
    return conform(_read(spark, path, format, SNAPSHOT_SCHEMA), SNAPSHOT_SCHEMA)


def read_category_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The category document(s) from a columnar table, one row per document."""
    return conform(_read(spark, path, format, CATEGORY_DOCUMENT_SCHEMA), CATEGORY_DOCUMENT_SCHEMA)


def table_path(base: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_named_snapshots(spark: SparkSession, base: str, name: str = "trending_snapshots") -> DataFrame:
    """Raw snapshots stored as `<base>/<name>.parquet`."""
    return read_snapshot_table(spark, table_path(base, name))


def read_named_categories(spark: SparkSession, base: str, name: str = "category_feed") -> DataFrame:
    """Category document stored as `<base>/<name>.parquet`."""
    return read_category_table(spark, table_path(base, name))
