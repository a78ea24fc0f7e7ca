"""Collapse many snapshot rows into one row per key, deterministically.

"First" and "last" values are taken with min/max over a struct whose leading
fields are the ordering, so the result never depends on row order or
partitioning. Every aggregate here is duplicate-insensitive and is split by
Spark into a map-side partial and a final merge, so a key holding a large share
of the rows is pre-reduced inside each input task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(order: Sequence[str], values: Sequence[str], alias: str) -> Column:
    """Aggregate: struct of `values` from the row with the least (order..., values...)."""
    return F.min(F.struct(*[F.col(c) for c in [*order, *values]])).alias(alias)


def last_by(order: Sequence[str], values: Sequence[str], alias: str) -> Column:
    """Aggregate: struct of `values` from the row with the greatest (order..., values...)."""
    return F.max(F.struct(*[F.col(c) for c in [*order, *values]])).alias(alias)


def collapse_snapshots(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    first: Sequence[str],
    last: Sequence[str],
    maxima: Sequence[str],
    span: tuple[str, str, str] | None = None,
) -> DataFrame:
    """One row per `key`.

    - `first` columns come from the row with the least (order_by..., first...);
    - `last` columns come from the row with the greatest (order_by..., last...);
    - `maxima` columns are independent maxima;
    - `span` = (column, min_alias, max_alias) adds the least and greatest value of a column.
    """
    aggs = [first_by(order_by, first, "_first"), last_by(order_by, last, "_last")]
    aggs += [F.max(c).alias(c) for c in maxima]
    if span is not None:
        col, lo, hi = span
        aggs += [F.min(col).alias(lo), F.max(col).alias(hi)]
    grouped = df.groupBy(key).agg(*aggs)
    return grouped.select(
        key,
        *[F.col(f"_first.{c}").alias(c) for c in first],
        *[F.col(f"_last.{c}").alias(c) for c in last],
        *maxima,
        *([span[1], span[2]] if span is not None else []),
    )
