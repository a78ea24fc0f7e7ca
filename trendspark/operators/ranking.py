"""Ordering, top-k and best-per-group helpers that stay distributed.

- `top_k` is an ORDER BY ... LIMIT, which Spark plans as TakeOrderedAndProject:
  every task keeps its own k best rows and only those reach the final merge.
- `best_per_group` is a grouped aggregate of min(struct(...)), so each group is
  pre-reduced on the map side; a group holding most of the rows costs no more
  than a small one.
- `first_n_per_group` filters on row_number() directly, which Spark turns into a
  partial WindowGroupLimit before the shuffle, so at most n rows per group and
  task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_spec(desc: Sequence[str] = (), asc: Sequence[str] = ()) -> list[Column]:
    """Descending keys (nulls last) followed by ascending keys (nulls first)."""
    return [F.col(c).desc_nulls_last() for c in desc] + [F.col(c).asc_nulls_first() for c in asc]


def top_k(df: DataFrame, k: int, desc: Sequence[str] = (), asc: Sequence[str] = ()) -> DataFrame:
    """The first k rows by the given order."""
    return df.orderBy(*order_spec(desc, asc)).limit(k)


def best_per_group(
    df: DataFrame, group: str, larger: str, smaller: str, value_alias: str | None = None
) -> DataFrame:
    """One row per `group`: the row with the largest `larger`; ties go to the smallest `smaller`.

    `larger` must be an integral column; its negation turns "largest first" into
    the natural minimum of a struct.
    """
    best = F.min(F.struct((-F.col(larger)).alias("neg"), F.col(smaller).alias("pick")))
    return df.groupBy(group).agg(best.alias("_best")).select(
        group,
        F.col("_best.pick").alias(smaller),
        (-F.col("_best.neg")).alias(value_alias or larger),
    )


def first_n_per_group(
    df: DataFrame, group: str, n: int, order: Sequence[Column], position: str = "position"
) -> DataFrame:
    """The first n rows of each group by `order`, numbered 1..n in `position`."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)
