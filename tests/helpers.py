"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from trendspark.schemas import CATEGORY_DOCUMENT_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA


def snapshots(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw snapshot rows from dicts; missing columns are null."""
    data = [tuple(r.get(c) for c in SNAPSHOT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, SNAPSHOT_SCHEMA)


def category_doc(spark: SparkSession, items: list[tuple[str | None, str | None]]) -> DataFrame:
    """A one-row category document with (id, title) items."""
    elems = [("k", "e", i, (t, True, "c")) for i, t in items]
    return spark.createDataFrame([("kind", "etag", elems)], CATEGORY_DOCUMENT_SCHEMA)


def norm(v):
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def collect(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
