"""Packing documents into training sequences of equal length and similar cost.

A sequence costs time in proportion to its tokens, and to the square of the
length of each document in it, as tokens attend to their own document. Pieces
are taken by descending length, and each goes to the cheapest sequence that has
room for it; what fits nowhere is cut. There are as many sequences as the tokens
fill completely, so that no padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .tokenizers import byte_level_bpe, tokenizer_file

#: Tokens of a sequence.
CAPACITY = 1024
#: The id that ends each document.
END = 0
#: Cost of a document's tokens: 1 each for the layers, and this share of the document's length for attention.
ATTENTION = 1 / 6144
#: So many sequences are filled together; a task holds their tokens at once.
SEQUENCES = 1024


def assign(lengths: np.ndarray, sequences: int, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Deal pieces to a number of sequences: (piece, its first token, tokens, sequence, offset there).

    A piece goes to the cheapest sequence with room for all of it. If there is
    none, the cheapest with any room takes a part, and the rest is dealt on. Ties
    go to the piece and the sequence that come first. Tokens that are left when
    all sequences are full are not dealt.
    """
    room = np.full(sequences, capacity)
    cost = np.zeros(sequences)
    dealt = []
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            open_to = room >= left
            if not open_to.any():
                open_to = room > 0
                if not open_to.any():
                    return dealt
            to = int(np.where(open_to, cost, np.inf).argmin())
            taken = min(left, int(room[to]))
            dealt.append((int(piece), start, taken, to, capacity - int(room[to])))
            room[to] -= taken
            cost[to] += taken + ATTENTION * taken * taken
            start, left = start + taken, left - taken
    return dealt


class _Packer:
    """Takes documents one by one and gives back full sequences; it never holds more than one block of tokens."""

    def __init__(self, first_id: int, capacity: int, sequences: int):
        self.capacity, self.block = capacity, sequences * capacity
        self.next_id = first_id
        self.waiting: list[tuple] = []  # document id, its tokens, ids of the piece, where the piece starts
        self.held = 0
        self.packed: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Take a document. What fills whole sequences gets them at once; the rest waits for others to join it."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._place((doc_id, len(ids), ids, 0), start, self.capacity, self.next_id, 0)
            self.next_id += 1
        if whole < len(ids):
            self.waiting.append((doc_id, len(ids), ids[whole:].copy(), whole))
            self.held += len(ids) - whole
        if self.held >= self.block:
            self._fill(self.held // self.capacity, self.capacity)

    def _place(self, piece: tuple, start: int, length: int, sequence: int, offset: int) -> None:
        doc_id, total, ids, before = piece
        tokens = ids[start : start + length].astype("<u4").tobytes()
        self.packed.append((doc_id, before + start, tokens, total, sequence, offset))

    def _fill(self, sequences: int, capacity: int) -> None:
        """Fill so many sequences with waiting tokens, and keep the tokens that are left."""
        taken = [0] * len(self.waiting)
        for piece, start, length, to, offset in assign(
            np.array([len(ids) for _, _, ids, _ in self.waiting], int), sequences, capacity
        ):
            self._place(self.waiting[piece], start, length, self.next_id + to, offset)
            taken[piece] = start + length
        self.next_id += sequences
        self.held -= sequences * capacity
        self.waiting = [
            (doc_id, total, ids[n:], before + n)
            for n, (doc_id, total, ids, before) in zip(taken, self.waiting)
            if n < len(ids)
        ]

    def finish(self) -> None:
        """Pack what is still waiting: whole sequences first, then shorter ones, each a power of two long."""
        if self.held >= self.capacity:
            self._fill(self.held // self.capacity, self.capacity)
        while self.held:
            self._fill(1, 1 << (self.held.bit_length() - 1))

    def take(self) -> list[tuple]:
        packed, self.packed = self.packed, []
        return packed


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack documents (doc_id, text) into token sequences, one row per piece of a document.

    `doc_id`, `start` (tokens of the document before the piece), `ids` (the
    piece's token ids, 4 bytes each, least byte first), `doc_tokens`,
    `sequence_id` and `offset` (tokens of the sequence before the piece). Every
    document ends with the id 0; a null or empty text is that id alone. Each row
    of `docs` is a document of its own, also if its id is null or repeated.

    Every sequence has `capacity` tokens, except for up to ten last ones of each
    input partition, whose lengths are powers of two. `tokenizer` is the JSON file
    of a byte-level BPE tokenizer. Documents are packed where they are read:
    nothing is shuffled, and a lost task packs its own partition again, in the same way.
    """
    spark = docs.sparkSession
    with open(tokenizer or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_level_bpe(definition.value)
        packer = _Packer(TaskContext.get().partitionId() << 33, capacity, SEQUENCES)
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            types = [ids.type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc_id, text in zip(ids.to_pylist(), texts):
                packer.add(doc_id, np.array([*bpe.encode(text.as_py() or ""), END], "<u4"))
                if len(packer.packed) >= 4 * SEQUENCES:
                    yield _table(packer.take(), schema.names, types)
        packer.finish()
        if packer.packed:
            yield _table(packer.take(), schema.names, types)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
