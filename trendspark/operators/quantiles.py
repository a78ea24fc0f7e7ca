"""Exact quantiles of many columns without gathering any column into one task.

Spark's exact `percentile` aggregate merges every distinct value of a column
into a single buffer. Here the work stays distributed:

1. each (column, value) pair is counted with a partially aggregated group-by, so
   a value repeated a billion times is one row from then on;
2. the counted pairs are range-partitioned by (column, value) and checkpointed,
   so every later step sees the same partitions;
3. per-partition row totals (one small row per partition and column) give each
   partition its starting rank, and so tell which partitions hold a wanted rank;
4. a running sum inside those turns counts into global rank ranges;
5. only the rows holding the wanted ranks are kept and interpolated.

Quartiles follow linear interpolation between the order statistics at
position q * (n - 1), counting from 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def exact_quantiles(
    df: DataFrame,
    values: dict[str, Column],
    quantiles: Sequence[float],
    partitions: int | None = None,
) -> DataFrame:
    """One row per named value expression: column_name, n, and q0, q1, ... as doubles.

    `values` maps an output name to a numeric expression over `df`; nulls are ignored.
    Columns with no values get null quantiles.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    names = list(values)
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("c"), values[n].cast("double").alias("x")) for n in names])
        ).alias("p")
    ).select("p.c", "p.x")
    counted = pairs.filter(F.col("x").isNotNull()).groupBy("c", "x").agg(F.count(F.lit(1)).alias("k"))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        counted.repartitionByRange(parts, "c", "x")
        .withColumn("pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    # Rows of every (partition, column): small, one row per pair.
    totals = ranged.groupBy("pid", "c").agg(F.sum("k").alias("t")).collect()
    by_column: dict[str, list[tuple[int, int]]] = {}
    for r in totals:
        by_column.setdefault(r["c"], []).append((r["pid"], r["t"]))
    sizes = {c: sum(t for _, t in items) for c, items in by_column.items()}

    # Wanted ranks per column: floor and ceil of q * (n - 1).
    wanted = []
    for c, n in sizes.items():
        for i, q in enumerate(quantiles):
            pos = q * (n - 1)
            wanted.append((c, i, math.floor(pos), math.ceil(pos), pos - math.floor(pos)))
    wanted_df = spark.createDataFrame(
        wanted or [("", 0, 0, 0, 0.0)], "c string, qi int, lo long, hi long, frac double"
    )

    # Starting ranks of the partitions that hold a wanted rank; the others are not looked at again.
    offsets = []
    for c, items in by_column.items():
        ranks_of_column = {r for w in wanted if w[0] == c for r in w[2:4]}
        start = 0
        for pid, t in sorted(items):
            if any(start <= r < start + t for r in ranks_of_column):
                offsets.append((pid, c, start))
            start += t
    offset_df = spark.createDataFrame(offsets or [(0, "", 0)], "pid int, c string, start long")

    w = Window.partitionBy("pid", "c").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = (
        ranged.join(F.broadcast(offset_df), ["pid", "c"])
        .withColumn("end", F.col("start") + F.sum("k").over(w))
        .withColumn("begin", F.col("end") - F.col("k"))
    )

    def holds(rank: str) -> Column:
        return (F.col("begin") <= F.col(rank)) & (F.col(rank) < F.col("end"))

    def value_at(rank: str, i: int) -> Column:
        """The column's value at the given wanted rank of quantile i."""
        return F.max(F.when((F.col("qi") == i) & holds(rank), F.col("x")))

    def quantile(i: int) -> Column:
        lo, hi = value_at("lo", i), value_at("hi", i)
        return (lo + (hi - lo) * F.max(F.when(F.col("qi") == i, F.col("frac")))).alias(f"q{i}")

    hits = ranks.join(F.broadcast(wanted_df), "c").filter(holds("lo") | holds("hi"))
    per_column = hits.groupBy("c").agg(*[quantile(i) for i in range(len(quantiles))])
    names_df = spark.createDataFrame([(n, sizes.get(n, 0)) for n in names], "column_name string, n long")
    return names_df.join(per_column, names_df["column_name"] == per_column["c"], "left").drop("c")
