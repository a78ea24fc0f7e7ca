"""Near duplicates by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint sums up the hashes of its word shingles, so
similar texts get fingerprints that differ in few bits. All pairs of
fingerprints within the radius are linked, and documents in one connected
component are one group.

Fingerprints at most `radius` bits apart agree on at least two of `radius + 2`
blocks of their bits, so each fingerprint goes to one shard per pair of blocks,
keyed by the bits there. A shard's BK-tree files each fingerprint under its
distance to the parent; a search follows only the edges whose distance can
still lead to something within the radius. A shard reports no more links than
join its fingerprints into groups. A crowded shard is dealt out over cells, so
that any two of its members still meet in one of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .components import connected_components

SHINGLE = 4
RADIUS = 4
SEED = 42
#: Most fingerprints of a crowded shard that are dealt to one part; a cell holds two parts.
PART = 1_000


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit SimHash of a UTF-8 text.

    Words are split at white space, with A-Z lower-cased. Each run of `shingle`
    words counts as often as it occurs; fewer words are one shingle. A bit is
    set if it is set in over half the shingles' XXH64 hashes. No words: zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    hashed = xxhash.xxh64_intdigest
    last = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, last, strict=False)], dtype=np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


class BKTree:
    """64-bit fingerprints, each filed under its parent by the number of bits in which they differ."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """All fingerprints of the tree at most `radius` bits from the value."""
        found, work = [], [self.root]
        while work:
            held, children = work.pop()
            distance = (held ^ value).bit_count()
            if distance <= radius:
                found.append(held)
            work += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect all values which such links can connect, and no more."""
    parent = {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    links, tree = [], BKTree(values[0])
    for value in values[1:]:
        for near in tree.within(value, radius):
            if (a := top(value)) != (b := top(near)):
                parent[a] = b
                links.append((value, near))
        tree.add(value)
    return links


def _blocks(value: Column, n: int) -> list[Column]:
    """The 64 bits in n blocks of nearly equal width."""
    edges = [64 * i // n for i in range(n + 1)]
    return [
        F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:], strict=False)
    ]


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join the distinct values of column `fingerprint` within the radius into components."""
    blocks = _blocks(F.col("fingerprint"), radius + 2)
    shards = [
        F.struct(F.lit(i).alias("pair"), x.alias("x"), y.alias("y")) for i, (x, y) in enumerate(combinations(blocks, 2))
    ]
    members = fingerprints.select("fingerprint", F.explode(F.array(*shards)).alias("shard")).select("fingerprint", "shard.*")
    keys = ["pair", "x", "y"]
    crowded = members.groupBy(keys).count().where(F.col("count") > 2 * PART)
    parts = F.coalesce(F.ceil(F.col("count") / PART), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (
        members.join(crowded, keys, "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy(*keys, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(cells: pd.Series) -> pd.Series:
        unsigned = [[v & (2**64 - 1) for v in cell.tolist()] for cell in cells]
        signed = lambda v: v - 2**64 if v >> 63 else v
        return pd.Series([[dict(a=signed(a), b=signed(b)) for a, b in spanning_links(c, radius)] for c in unsigned])

    return dealt.select(F.explode(linked("members")).alias("link")).select("link.*")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """Per document: doc_id, fingerprint (signed long) and component_id, the least id of its group.

    Null and empty texts have fingerprint zero and link like any other. Rows that
    repeat an id are reported as often as they occur, in the groups of their texts.
    A group without any id has a null component_id.
    """
    return _grouped(docs, doc_id, text, shingle, radius).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, radius: int) -> DataFrame:
    """Per document: doc_id, version (a hash of its text), fingerprint, and `first`, the doc_id and version
    of its group's first document: the least id, nulls last."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    ids = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("version"),
        hashed(F.col(text).cast("binary")).alias("fingerprint"),
    )
    ids = stored(ids, "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version"))
    distinct = stored(ids.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, radius))
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = grouped.drop("first").join(least, "component").select("fingerprint", "first")
    return ids.join(named, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """The documents with one of each group of near duplicates: the one with the least id.

    Of rows that repeat both id and text one stays. A group without any id keeps one document, too.
    """
    grouped = _grouped(docs, doc_id, text, shingle, radius)
    firsts = grouped.where(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version")))
    firsts = stored(
        firsts.groupBy(F.xxhash64("doc_id").alias("_kept_id"), F.col("version").alias("_kept_version")).count(), "kept-ids"
    )
    same = (F.xxhash64(docs[doc_id]) == F.col("_kept_id")) & (F.xxhash64(docs[text]) == F.col("_kept_version"))
    kept = docs.join(firsts, same, "left_semi")
    # Most tables repeat no row, and are spared the shuffle of their texts.
    return kept if firsts.where("count > 1").isEmpty() else kept.dropDuplicates([doc_id, text])
