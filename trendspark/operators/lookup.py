"""The category document: flattening, and the lookup made from it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Integer text: optional surrounding spaces, an optional sign, then digits.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def integer_from_text(c) -> "F.Column":
    """Text converted to int; null when it is not integer text or does not fit."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("int"))


def flatten_categories(doc: DataFrame) -> DataFrame:
    """One (category_id, category_name) row per element of `items`, in every document row.

    Ids that are not integer text become null; repeated ids and shared names are kept.
    """
    items = doc.select(F.explode("items").alias("item"))
    return items.select(
        integer_from_text(F.col("item.id")).alias("category_id"),
        F.col("item.snippet.title").alias("category_name"),
    )


def category_lookup(doc: DataFrame) -> DataFrame:
    """Join-ready lookup: one row per non-null id, with its first non-null name.

    Names come in document order, documents by ascending etag, so the choice does
    not depend on the order of rows. Collapsing repeated ids keeps a left join from
    multiplying the other side.
    """
    items = doc.select("etag", F.posexplode("items").alias("pos", "item")).select(
        integer_from_text(F.col("item.id")).alias("category_id"),
        F.col("item.snippet.title").alias("category_name"),
        F.struct(F.col("item.snippet.title").isNull(), "etag", "pos", "item.snippet.title").alias("turn"),
    )
    return (
        items.filter(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.min_by("category_name", "turn").alias("category_name"))
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns with defaults."""
    return df.fillna(dict(defaults))
