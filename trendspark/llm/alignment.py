"""Aligning the tokens of two tokenizers through the bytes that they cover.

Each tokenizer gives a matrix that says which token covers which byte of a text.
Their product links the tokens that overlap. Where tokens of both end at the same
byte, the text falls into groups; the matrices of tokens and groups give, in the
same way, which tokens share a group. All matrices hold ones only and are stored
in compressed rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import stored
from .tokenizers import byte_level_bpe, piece_bpe, tokenizer_file

#: Documents are aligned together until they have so many bytes, and their links rated together up to the second number.
BATCH_BYTES, BLOCK_BYTES = 1 << 20, 8 << 20
#: A pair of token ids is one number: the first id times this, plus the second.
PAIR = 1 << 20


class Rows:
    """A matrix of ones in compressed rows: row i has its columns in `columns[starts[i]:starts[i + 1]]`."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, width: int):
        self.starts, self.columns, self.width = starts, columns, width

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product with another matrix: row, column and value of what is not zero, in this order.

        Row by row: each column that a row names picks a row of the other matrix,
        and the picked rows are added up.
        """
        sizes = np.diff(other.starts)[self.columns]
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        first = np.repeat(other.starts[self.columns] - (np.cumsum(sizes) - sizes), sizes)
        cell = row * other.width + other.columns[first + np.arange(len(row))]
        if (cell[1:] < cell[:-1]).any():
            cell.sort()
        new = np.flatnonzero(np.diff(cell, prepend=-1))
        return *np.divmod(cell[new], other.width), np.diff(new, append=len(cell))

    def sums(self) -> np.ndarray:
        """The sum of each row: its product with a column of ones."""
        return np.diff(self.starts)


def _rows(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths)))


def overlapping(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens, one of each sequence, that overlap; the sequences are given by their tokens' lengths in bytes."""
    size = int(a.sum())
    a_bytes = Rows(_rows(a), np.arange(size), size)
    bytes_b = Rows(np.arange(size + 1), np.repeat(np.arange(len(b)), b), max(len(b), 1))
    return a_bytes.times(bytes_b)[:2]


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each sequence end up to each byte at which tokens of both end."""
    a_ends, b_ends = np.cumsum(a), np.cumsum(b)
    both = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return np.searchsorted(a_ends, both, "right"), np.searchsorted(b_ends, both, "right")


def group_members(ends: np.ndarray) -> Rows:
    """The matrix of groups and their tokens, from how many tokens there are up to each group's end."""
    count = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate(([0], ends)), np.arange(count), max(count, 1))


def tokens_in_groups(ends: np.ndarray) -> Rows:
    """The matrix of tokens and their group."""
    sizes = np.diff(ends, prepend=0)
    return Rows(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(ends)), sizes), max(len(ends), 1))


def grouped(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens, one of each sequence, that share a group; the sequences are given as for `overlapping`."""
    a_ends, b_ends = group_ends(a, b)
    return tokens_in_groups(a_ends).times(group_members(b_ends))[:2]


def _spans(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Cut two sequences at ends of groups into spans of about BATCH_BYTES, so that no matrix gets large."""
    a_ends, b_ends = group_ends(a, b)
    far = np.cumsum(a)[a_ends - 1] // BATCH_BYTES
    last = np.flatnonzero(np.diff(far, append=-1))
    i = j = 0
    for k, m in zip(a_ends[last].tolist(), b_ends[last].tolist()):
        yield slice(i, k), slice(j, m)
        i, j = k, m


class _Aligner:
    def __init__(self, bpe, pieces, link):
        self.a, self.b, self.link = bpe, pieces, link
        self.a_bytes, self.b_bytes = bpe.token_bytes(), pieces.token_bytes()
        self.a_lengths = np.array([len(t) for t in self.a_bytes])
        self.b_lengths = np.array([len(t) for t in self.b_bytes])
        self.names = [f"{i}{sign}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for sign in ",|;"]

    def tokens(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers for each text with a space before it; none unless both cover exactly its bytes."""
        texts = [text or "" for text in texts]
        a, b = [self.a.encode(" " + text, special=False) for text in texts], self.b.encode(texts)
        for i, text in enumerate(texts):
            line = b" " + text.encode()
            if not text or any(
                b"".join([token[t] for t in ids]) != line for token, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i]))
            ):
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str | None]) -> list[list]:
        """For each text: its tokens of each kind, groups, links and pairs sharing a group; the groups; links by ids."""
        a, b = self.tokens(texts)
        a_count, b_count = np.array([*map(len, a)]), np.array([*map(len, b)])
        a_ids, b_ids = [np.array([t for ids in side for t in ids], np.int64) for side in (a, b)]
        a_length, b_length = self.a_lengths[a_ids], self.b_lengths[b_ids]
        text_of = np.repeat(np.arange(len(texts)), a_count)
        links = np.zeros(len(texts), np.int64)
        found = []
        for in_a, in_b in _spans(a_length, b_length) if len(a_ids) else []:
            x, y = self.link(a_length[in_a], b_length[in_b])
            links += np.bincount(text_of[in_a][x], minlength=len(texts))
            # One number for text and pair keeps the pairs of each text together.
            found.append((text_of[in_a][x] * PAIR + a_ids[in_a][x]) * PAIR + b_ids[in_b][y])
        pair = np.sort(np.concatenate([*found, np.zeros(0, np.int64)]))
        new = np.flatnonzero(np.diff(pair, prepend=-1))
        pair, times = pair[new], np.diff(new, append=len(pair))
        cut = np.searchsorted(pair, np.arange(len(texts) + 1) * PAIR * PAIR)
        pair %= PAIR * PAIR

        a_ends, b_ends = group_ends(a_length, b_length)
        # The sum of the product of both group matrices, multiplied from its ends so that no pair is formed.
        shared = group_members(a_ends).sums() * group_members(b_ends).sums()
        of = np.searchsorted(a_ends, np.concatenate(([0], np.cumsum(a_count))), "right")
        each = list(zip(of[:-1], of[1:]))
        return [
            a_count,
            b_count,
            np.diff(of),
            links,
            [int(shared[i:j].sum()) for i, j in each],
            self._written(a_ids, b_ids, a_ends, b_ends, np.cumsum(a_count + b_count)),
            [pair[i:j] for i, j in zip(cut[:-1], cut[1:])],
            [times[i:j] for i, j in zip(cut[:-1], cut[1:])],
        ]

    def _written(self, a_ids, b_ids, a_ends, b_ends, text_ends) -> list[str]:
        """The groups of each text as `a1,a2|b1;a3|b2,b3`: each id is followed by a comma or, last of its side, another sign."""
        a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        line = np.empty(len(a_ids) + len(b_ids), np.int64)
        for ids, ends, place, sign in (
            (a_ids, a_ends, np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes), 1),
            (b_ids, b_ends, np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes), 2),
        ):
            signs = np.zeros(len(ids), np.int64)
            signs[ends - 1] = sign
            line[place] = ids * 3 + signs
        words = [self.names[i] for i in line.tolist()]
        return ["".join(words[i:j])[:-1] for i, j in zip([0, *text_ends[:-1].tolist()], text_ends.tolist())]


def align_tokens(
    docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, by_group: bool = False
) -> DataFrame:
    """Align the tokens that two tokenizers make of each document (doc_id, text), one row per document.

    `byte_level` is the JSON file of a byte-level BPE tokenizer (A), `pieces` the
    model file of a sentencepiece tokenizer (B), which puts a space before each text;
    A gets the same space. Where tokens of both end at the same byte, the text is cut
    into groups. Tokens are linked if they overlap, or with `by_group` if they share
    a group.

    `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_group_links` (pairs that share
    a group), `groups` (token ids as `a1,a2|b1;a3|b2,b3`), `pairs` (the different
    linked pairs of ids, each as A's id * 2^20 + B's id), `times` (links of each
    pair) and `block` (numbers documents that were aligned one after another).

    A document has no tokens if its text is null or empty, or if one of the tokenizers
    does not keep its bytes. Ids may be missing or repeated. Nothing is shuffled.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        a_file = context.broadcast(f.read())
    with open(pieces or tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        b_file = context.broadcast(f.read())
    columns = {
        "doc_id": docs.schema["doc_id"].dataType,
        **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links", "n_group_links"], T.LongType()),
        "groups": T.StringType(),
        "pairs": T.ArrayType(T.LongType()),
        "times": T.ArrayType(T.LongType()),
        "block": T.LongType(),
    }
    schema = T.StructType([T.StructField(name, kind) for name, kind in columns.items()])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(byte_level_bpe(a_file.value), piece_bpe(b_file.value), grouped if by_group else overlapping)
        block, size = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            ends = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts])
            start = 0
            while start < len(batch):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + BATCH_BYTES, "right")))
                found = aligner.align(texts[start:stop].to_pylist())
                size += ends[stop - 1] - before
                kinds = [pa.int64()] * 5 + [pa.string()] + [pa.list_(pa.int64())] * 2
                made = [pa.array(column, kind) for column, kind in zip(found, kinds)]
                blocks = pa.array(np.full(stop - start, block))
                yield pa.RecordBatch.from_arrays([ids[start:stop], *made, blocks], schema.names)
                start = stop
                if size >= BLOCK_BYTES:
                    block, size = block + 1, 0

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate each document's links by how many documents hold the same pair of ids linked.

    Takes documents with the columns `pairs`, `times` and `block` of `align_tokens`,
    and any others, and puts in place of the three: `n_best`, the links whose pair is
    held by as many documents as any pair with the same A id, and `count_sum`, the
    documents that hold the pair, added up over the links. Both are 0 without links.

    Pairs are counted by block before anything is shuffled. The counts then go to the
    blocks that need them, so that no task holds more than one block of documents and
    the counts of its pairs.
    """
    held = stored(aligned, "aligned")
    in_block = held.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("docs"))
    counts = in_block.groupBy("pair").agg(F.sum("docs").alias("count"))
    most = counts.groupBy(F.shiftright("pair", 20).alias("a")).agg(F.max("count").alias("most"))
    rated = counts.join(most, F.shiftright("pair", 20) == F.col("a")).select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best")
    )
    needed = in_block.select(F.col("block").alias("of_block"), "pair").join(rated, "pair")
    kept = [f for f in held.schema if f.name not in ("pairs", "times", "block")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def rate(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        known, count = pairs["pair"].to_numpy(), pairs["count"].to_numpy()
        best = pairs["best"].to_numpy()
        links = docs["pairs"].combine_chunks()
        times = docs["times"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(known, links.flatten().to_numpy())
        of = np.repeat(np.arange(len(docs)), links.value_lengths().to_numpy())
        sums = []
        for value in (best[at] * times, count[at] * times):
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, of, value)
            sums.append(pa.array(total))
        return pa.table([*[docs[f.name] for f in kept], *sums], names=schema.names)

    return held.groupBy("block").cogroup(needed.groupBy("of_block")).applyInArrow(rate, schema)
