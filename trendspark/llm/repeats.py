"""Removing passages that repeat, within a document or across documents.

A passage repeats if some run of `WINDOW` words in it starts at another place
too. The corpus is never compared pair by pair, nor are all its runs counted:

1. Every window is represented by an anchor, the least hash among the short
   phrases in it. Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so there are few. Windows whose anchor occurs once are settled.
   A phrase that very many places share makes a poor anchor: windows under it get
   another one from longer phrases, and in the end from all of their words.
2. The others are cut out of their documents, with equal pieces counted as one,
   and dealt out by anchor. All places where a window can repeat meet in one shard.
3. A shard confirms each recurring passage once, at the first place that has it, and
   compiles the passages into an Aho-Corasick automaton over words. The automaton
   then finds every occurrence in the shard's pieces.
4. What was located is marked in the documents, and their other words are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

WINDOW = 35
#: Words of the phrases that anchors are chosen from, and of those used where an anchor is shared too widely.
PHRASE, LONG_PHRASE = 8, 20
#: Most words that go into one automaton, unless a single anchor has more.
AUTOMATON_WORDS = 500_000
#: Windows under an anchor with more places than this are given anchors from longer phrases.
ANCHOR_PLACES = 20_000
#: Bytes of text whose windows are worked out together.
BATCH_BYTES = 1 << 20

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Characters from here on stand for words in an automaton; the one before them separates pieces.
FIRST_CHARACTER = 0xE000


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, one after another, and how many words each text has.

    A word's bytes are added up, each times a power that grows along the line; dividing
    by the power where the word starts gives equal words equal hashes wherever they stand.
    """
    line = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = (line == 0x20) | ((line >= 0x09) & (line <= 0x0D))
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(line) + 1, MULTIPLIER)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((line + np.uint64(1)) * powers[:-1])])
    inverse = np.full(len(line) + 1, np.uint64(pow(int(MULTIPLIER), -1, 1 << 64)))
    inverse[0] = 1
    hashes = (sums[ends] - sums[starts]) * np.cumprod(inverse)[starts]
    hashes ^= hashes >> np.uint64(32)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes * MULTIPLIER, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def rolled(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` values."""
    n = max(0, len(values) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size if n else 0):
        total = total * MULTIPLIER + values[i : i + n]
    total ^= total >> np.uint64(32)
    return total * MULTIPLIER


def anchor_runs(texts: list[bytes], window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, for many texts at once.

    Five columns: the text's number, the anchor, the first and last window, and how
    often the anchor's phrase occurs there.
    """
    words, sizes = word_hashes(texts)
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = rolled(words, phrase)
    least, span, wanted = grams, 1, window - phrase + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    at = np.flatnonzero(np.arange(len(least)) + window <= ends[text])
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    text, least = text[at], least[at]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])]))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    anchors, of = least[new], text[new]
    # Places of each phrase lie together, in order, so that two searches count those within a run.
    kinds, kind = np.unique(grams, return_inverse=True)
    places = np.sort(kind * len(grams) + np.arange(len(grams)))
    start = np.searchsorted(kinds, anchors) * len(grams)
    times = np.searchsorted(places, start + last + wanted) - np.searchsorted(places, start + first)
    before = (ends - sizes)[of]
    return of, anchors.astype(np.int64), first - before, last - before, times


def stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1


def recurring_passages(line: np.ndarray, inside: np.ndarray, times: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Where each recurring passage stands first in a line of words, as its first and last word.

    inside: places where a window may start; times: how often the text at each counts. A
    passage goes on from one recurring window to the next as long as both always stand
    together, so that it occurs as a whole wherever any of its windows does.
    """
    _, first, window_of, places = np.unique(
        rolled(line * MULTIPLIER, window)[inside], return_index=True, return_inverse=True, return_counts=True
    )
    recurs = np.bincount(window_of, times) > 1
    # The window after each place, or -1 where another piece begins.
    follows = np.where(np.diff(inside, append=-1) == 1, np.append(window_of[1:], -1), -1)
    in_order = np.argsort(window_of, kind="stable")
    starts = np.cumsum(places) - places
    least, most = (extreme.reduceat(follows[in_order], starts) for extreme in (np.minimum, np.maximum))
    together = (least == most) & (least >= 0) & recurs
    together &= places == places[least]
    begins = np.sort(first[recurs])
    goes_on = together[window_of[begins]] & (np.diff(begins, append=-1) == 1)
    last = np.flatnonzero(~goes_on)
    for i, j in zip(np.concatenate([[0], last[:-1] + 1]), last):
        yield int(inside[begins[i]]), int(inside[begins[j]]) + window - 1


def repeated_words(pieces: list[list[bytes]], times: list[int], window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """The stretches of words covered by windows that start at more than one place in all pieces.

    Three columns: the piece's number, and the first and last word in it. times: how often
    each piece occurs. All occurrences of a window must be among the pieces.
    """
    numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(pieces)), 1)}
    sizes = np.array([len(piece) + 1 for piece in pieces])
    line = np.zeros(sizes.sum(), np.uint64)  # 0 comes after each piece
    ends = np.cumsum(sizes)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(pieces)), np.uint64, len(line) - len(pieces))
    line[np.delete(np.arange(len(line)), ends - 1)] = words
    piece = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.flatnonzero(np.arange(len(line)) + window < ends[piece])
    if FIRST_CHARACTER + len(numbers) <= 0x10FFFF:
        # A word is one character, which the automaton reads fastest.
        text = (line + FIRST_CHARACTER - 1).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
    else:
        text = tuple(line.tolist())
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    if len(inside):
        for first, last in recurring_passages(line, inside, np.asarray(times)[piece[inside]], window):
            automaton.add_word(text[first : last + 1], last + 1 - first)
    if not len(automaton):
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    automaton.make_automaton()
    found = np.array(list(automaton.iter(text)), np.int64).reshape(-1, 2)
    covered = np.bincount(found[:, 0] - found[:, 1] + 1, minlength=len(line) + 1)[: len(line) + 1]
    covered = np.cumsum(covered - np.bincount(found[:, 0] + 1, minlength=len(line) + 1))
    # Stretches of neighbouring pieces are kept apart by the 0 between them.
    first, last = stretches(covered[:-1] > 0)
    of = piece[first]
    before = (ends - sizes)[of]
    return of, first - before, last - before


def _locate(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """For the distinct pieces of a shard, sorted by anchor: the stretches of words that repeat."""
    waiting: list[tuple[int, bytes, int]] = []

    def settle(rows: list[tuple[int, bytes, int]]) -> pa.RecordBatch:
        of, first, last = repeated_words([piece.split() for _, piece, _ in rows], [n for _, _, n in rows], window)
        anchors, pieces = pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())
        columns = [anchors.take(pa.array(of)), pieces.take(pa.array(of)), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "piece", "first", "last"])

    size = 0
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "piece", "times")), strict=True):
            if size > AUTOMATON_WORDS and row[0] != waiting[-1][0]:
                yield settle(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += row[1].count(b" ") + 1
    if waiting:
        yield settle(waiting)


def _find_runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor in each text."""
    for batch in batches:
        texts = [text.as_py() or b"" for text in batch.column("text")]
        sizes = np.cumsum([len(text) for text in texts]) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        for start, stop in zip(cuts, cuts[1:]):
            of, anchor, *places = anchor_runs(texts[start:stop], window, min(PHRASE, window))
            row = pa.array(of + start)
            keys = [batch.column(name).take(row) for name in ("owner", "version")]
            columns = [*keys, pa.array(anchor), *[pa.array(c, pa.int32()) for c in places]]
            yield pa.RecordBatch.from_arrays(columns, ["owner", "version", "anchor", "first", "last", "times"])


def _split_pieces(batches: Iterator[pa.RecordBatch], window: int, phrase: int) -> Iterator[pa.RecordBatch]:
    """Pieces cut further, at changes of the anchor that longer phrases give their windows."""
    for batch in batches:
        pieces = batch.column("piece").to_pylist()
        of, anchor, first, last, times = anchor_runs(pieces, window, phrase)
        words = [piece.split() for piece in pieces]
        parts = [b" ".join(words[i][a : b + window]) for i, a, b in zip(of.tolist(), first.tolist(), last.tolist())]
        owner, version, weight = (batch.column(name).take(pa.array(of)) for name in ("owner", "version", "times"))
        places = pa.array(times * weight.to_numpy())
        columns = [owner, version, pa.array(anchor), pa.array(first, pa.int32()), pa.array(parts, pa.binary()), weight, places]
        yield pa.RecordBatch.from_arrays(columns, ["owner", "version", "anchor", "start", "piece", "times", "places"])


def _located(pieces: DataFrame, located: DataFrame) -> DataFrame:
    """What was located in distinct pieces (anchor, piece's hash, spans), at all places of these pieces."""
    places = pieces.select("owner", "version", "anchor", "start", F.xxhash64("piece").alias("piece"))
    found = places.join(located, ["anchor", "piece"]).select("owner", "version", "start", F.explode("spans").alias("span"))
    first, last = [(F.col("start") + F.col("span")[end]).alias(end) for end in ("first", "last")]
    return found.select("owner", "version", first, last)


def _spans(found: DataFrame, key: list[str]) -> DataFrame:
    return found.groupBy(*key).agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def _repeats(pieces: DataFrame, window: int) -> DataFrame:
    """The stretches that repeat in pieces (owner, version, anchor, start, piece, times), each as owner, version, first, last."""
    located = (
        pieces.groupBy("anchor", "piece")
        .agg(F.sum("times").alias("times"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _locate(batches, window), "anchor long, piece binary, first int, last int")
        .withColumn("piece", F.xxhash64("piece"))
    )
    # Stored, so that Spark can split the places of a piece that very many documents hold.
    return _located(pieces, stored(_spans(located, ["anchor", "piece"]), "located"))


def _repeats_under_shared_anchors(pieces: DataFrame, window: int, most: int, phrase: int = LONG_PHRASE) -> DataFrame:
    """The same for pieces whose anchors are shared too widely for one shard: they are cut and dealt out by longer phrases."""
    phrase = min(phrase, window)
    distinct = pieces.groupBy("anchor", "piece").agg(F.sum("times").alias("times"))
    distinct = distinct.select(F.col("anchor").alias("owner"), F.xxhash64("piece").alias("version"), "piece", "times")
    schema = "owner long, version long, anchor long, start int, piece binary, times long, places long"
    parts = stored(distinct.mapInArrow(lambda batches: _split_pieces(batches, window, phrase), schema), "parts")
    common = parts.groupBy("anchor").agg(F.sum("places").alias("all")).where(F.col("all") > 1)
    common = stored(common.withColumn("shared", (F.col("all") > most) & F.lit(phrase < window)), "common")
    parts = parts.join(common, "anchor")
    found = _repeats(parts.where("not shared"), window)
    if not common.where("shared").isEmpty():
        found = found.unionByName(_repeats_under_shared_anchors(parts.where("shared"), window, most, window))
    spans = _spans(found.withColumnsRenamed({"owner": "anchor", "version": "piece"}), ["anchor", "piece"])
    return _located(pieces, stored(spans, "located"))


def drop_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, anchor_places: int = ANCHOR_PLACES
) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, and `kept`, its remaining words joined by spaces.

    Words are separated by white space and compared as they are. Every word that
    lies in a repeated window goes, wherever it stands; what repeats is judged on
    the texts as given. Null and empty texts have no words. Copies of a row count
    as places of their own, and so do rows without an id.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    rows = rows.withColumn("owner", F.xxhash64("id")).withColumn("version", F.xxhash64("text"))
    key = ["owner", "version"]

    schema = "owner long, version long, anchor long, first int, last int, times int"
    places = stored(rows.select(*key, "text").mapInArrow(lambda batches: _find_runs(batches, window), schema), "anchors")
    common = places.groupBy("anchor").agg(F.sum("times").alias("all")).where(F.col("all") > 1)
    common = stored(common.select("anchor", (F.col("all") > anchor_places).alias("shared")), "common")
    open_runs = places.join(common, "anchor").groupBy(key).agg(
        F.collect_set(F.struct("anchor", "first", "last", "shared")).alias("runs")
    )

    @F.pandas_udf("struct<n_words:long,n_removed:long,kept:binary>")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, gone in zip(texts, spans, strict=True):
            words = t.split() if t else []
            stay = np.ones(len(words), dtype=bool)
            for span in gone if gone is not None else ():
                stay[span["first"] : span["last"] + 1] = False
            out.append((len(words), int((~stay).sum()), b" ".join([w for w, s in zip(words, stay, strict=True) if s])))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    matched = stored(rows.join(open_runs, key, "left"), "open-documents")
    open_documents = matched.where("runs is not null")

    @F.pandas_udf("array<struct<anchor:long,first:int,piece:binary>>")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for t, found in zip(texts, runs, strict=True):
            words = t.split()
            out.append(
                [
                    dict(anchor=r["anchor"], first=r["first"], piece=b" ".join(words[r["first"] : r["last"] + window]))
                    for r in found
                ]
            )
        return pd.Series(out)

    def pieces(shared: bool) -> DataFrame:
        wanted = open_documents.withColumn("runs", F.filter("runs", lambda r: r["shared"] == shared)).where(F.size("runs") > 0)
        cuts = wanted.select(*key, F.explode(cut("text", "runs")).alias("cut"))
        return cuts.select(*key, "cut.anchor", F.col("cut.first").alias("start"), "cut.piece", F.lit(1).cast("long").alias("times"))

    gone = _repeats(pieces(False), window)
    if not common.where("shared").isEmpty():
        gone = gone.unionByName(_repeats_under_shared_anchors(pieces(True), window, anchor_places))
    gone = _spans(gone, key)
    settled = matched.where("runs is null").select("id", "text", F.lit(None).cast("array<struct<first:int,last:int>>").alias("spans"))
    marked = open_documents.join(gone, key, "left").select("id", "text", "spans")
    return settled.unionByName(marked).select(F.col("id").alias("doc_id"), kept("text", "spans").alias("kept")).select(
        "doc_id", "kept.*"
    )
