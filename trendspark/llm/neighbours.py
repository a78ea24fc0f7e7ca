"""Approximate nearest neighbours by cross-polytope hashing.

A vector is rotated at random and assigned to the signed axis it lies closest
to. Vectors that point in similar directions often share that axis. Rotations
are pseudo-random: random signs and a fast Hadamard transform, three times over.
Each table has a rotation of its own. A vector is filed under one axis per table;
a query also looks under its next closest axes. Everything found is compared
exactly.

Inner products of vectors of different lengths are not an angle. Vectors are
therefore hashed in bands of similar length. Those of a band are scaled by its
largest length, and get one more component that fills each up to length 1; a query,
scaled to length 1, gets a 0 there. The closest directions are then those of the
largest inner products. Vectors of one length need no such component.

Tables of every size are searched in the same way, so whether a vector is found for a
query doesn't depend on how many others there are. A query that finds fewer results than
there are looks under all axes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

TABLES = 4
#: The share of all axes that a query looks under in each table, and the least number of them.
PROBES = 5 / 16
LEAST_PROBES = 32
SEED = 7
#: The lengths in a band differ by this factor at most.
BAND = 1.25
#: Vectors of a bucket that one task compares with the bucket's queries at a time.
PART = 20_000
#: Queries that are compared with them at once.
BLOCK = 64


def padded(width: int) -> int:
    """The next power of two."""
    return 1 << max(1, (width - 1).bit_length())


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, step = rows.shape[1], 1
    while step < n:
        halves = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
        rows = rows.reshape(len(rows), n)
        step *= 2
    return rows / np.sqrt(n)


def axes(rows: np.ndarray, table: int, probes: int, seed: int = SEED) -> np.ndarray:
    """For each row, the signed axes it lies closest to after the table's rotation, closest first."""
    width = padded(rows.shape[1])
    rotated = np.zeros((len(rows), width))
    rotated[:, : rows.shape[1]] = rows
    random = np.random.default_rng([seed, table])
    for _ in range(3):
        rotated = hadamard(rotated * random.choice([-1.0, 1.0], width))
    closest = np.argsort(-np.abs(rotated), axis=1, kind="stable")
    closest = 2 * closest + (np.take_along_axis(rotated, closest, axis=1) < 0)
    # The opposite of an axis is as far away as the axis is close.
    return np.column_stack([closest[:, :probes], (closest ^ 1)[:, ::-1][:, : max(0, probes - width)]])


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, highest first, ties to the smaller id."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= floor)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))][:k]


def nearest(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    tables: int = TABLES,
    probes: float = PROBES,
) -> DataFrame:
    """For each vector that satisfies `is_query`: its k nearest others found, by inner product.

    Returns query_id, rank (from 1), vec_id and score, nearest first, ties to the
    smaller id. Vectors that are null, empty, all zero, of another length than
    most, or hold null or non-finite components take no part. Equal vectors are
    filed once, with the ids that can still be among k results; that loses none.
    """
    ok = F.exists(embedding, lambda x: x != 0) & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(embedding).cast("array<double>").alias("v"),
        F.expr(is_query).alias("is_query"),
    ).where(F.coalesce(F.when(F.size(embedding) > 0, ok), F.lit(False)))
    widths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = widths["n"] if widths else 0
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = stored(rows.where(F.size("v") == width).withColumn("length", length), "vectors")
    n, shortest, longest = rows.agg(F.count("*"), F.min("length"), F.max("length")).first()
    of_one_length = not n or shortest > 0.9999 * longest
    band = F.lit(0) if of_one_length else F.floor(F.log("length") / float(np.log(BAND))).cast("int")
    rows = rows.withColumn("band", band)
    all_axes = 2 * padded(width + (not of_one_length))
    looked_under = min(all_axes, max(LEAST_PROBES, int(np.ceil(all_axes * probes))))
    if looked_under == all_axes:
        tables = 1

    equal = Window.partitionBy("v").orderBy("id")
    filed = (
        rows.withColumn("copy", F.row_number().over(equal))
        .where(F.col("copy") <= k + 1)
        .groupBy("v", "band")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )

    def hashed_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            v = np.stack(batch["v"].to_numpy())
            if not of_one_length:
                v = v / BAND ** (batch["band"].to_numpy()[:, None] + 1.0)
                v = np.column_stack([v, np.sqrt(np.maximum(0, 1 - (v**2).sum(axis=1)))])
            for table in range(tables):
                yield batch.assign(table=table, axis=axes(v, table, 1)[:, 0])

    def hashed_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            v = np.stack(batch["v"].to_numpy())
            v = v / np.linalg.norm(v, axis=1)[:, None]
            if not of_one_length:
                v = np.column_stack([v, np.zeros(len(v))])
            for table in range(tables):
                yield batch.assign(table=table, axes=list(axes(v, table, looked_under)))

    keys = ["band", "table", "axis", "part"]

    def compared(asked: DataFrame, held: DataFrame) -> DataFrame:
        """The best results of each query from each part of the buckets it looks into, in all bands."""
        sizes = stored(held.groupBy(keys[:3]).count(), "bucket-sizes")
        parts = sizes.select(*keys[:3], F.ceil(F.col("count") / PART).cast("int").alias("parts"))
        held = held.join(parts, keys[:3]).select(
            *keys[:3], F.pmod(F.xxhash64("v"), F.col("parts")).cast("int").alias("part"), "v", "ids"
        )
        asked = asked.select("id", "v", "table", F.explode("axes").alias("axis"))
        asked = asked.join(parts.toDF(*keys[:3], "n"), keys[1:3]).select(
            *keys[:3], F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("part"), "id", "v"
        )
        pairs = asked.groupBy(keys).cogroup(held.groupBy(keys))
        return pairs.applyInPandas(compare, "query_id long, vec_id long, score double")

    def compare(queries: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or bucket.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        counts = bucket["ids"].str.len().to_numpy()
        ids = np.concatenate(bucket["ids"].to_numpy())
        matrix, asked_for = np.stack(bucket["v"].to_numpy()), queries["id"].to_numpy()
        who, whom, how = [], [], []
        for at in range(0, len(queries), BLOCK):
            products = np.stack(queries["v"].iloc[at : at + BLOCK].to_numpy()) @ matrix.T
            for query, row in zip(asked_for[at : at + BLOCK], products, strict=True):
                scores = np.repeat(row, counts)
                scores[ids == query] = -np.inf
                top = best(scores, ids, k)
                top = top[scores[top] > -np.inf]
                who.append(np.full(len(top), query))
                whom.append(ids[top])
                how.append(scores[top])
        return pd.DataFrame({"query_id": np.concatenate(who), "vec_id": np.concatenate(whom), "score": np.concatenate(how)})

    asked = rows.where("is_query").select("id", "v")
    held = filed.mapInPandas(hashed_vectors, "v array<double>, band int, ids array<long>, table int, axis int")
    found = compared(asked.mapInPandas(hashed_queries, "id long, v array<double>, table int, axes array<int>"), held)
    found = stored(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "found")
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1))
    short = stored(asked.join(enough, F.col("id") == F.col("query_id"), "anti"), "short-queries")
    if looked_under < all_axes and not short.isEmpty():
        everywhere = {"table": F.lit(0), "axes": F.sequence(F.lit(0), F.lit(all_axes - 1))}
        rest = compared(short.withColumns(everywhere), held.where("table = 0"))
        found = found.unionByName(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
