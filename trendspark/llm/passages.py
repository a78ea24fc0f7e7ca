"""Finding passages of known items (benchmark questions, say) in documents.

A prefix-filtered set join. An item is cut into windows of consecutive words. A
document holds a window only if it holds all of its words, so one word is enough
to rule most documents out: the rarest one over all documents, the window's
prefix. Documents look their words up among the prefixes. For each one found,
its place in the window says where the window would have to start; if it fits
between the ends of the document, its words are compared one by one.

The items are a query set against all documents. They are handed to every task
in blocks of bounded size, each block in a pass over the documents of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

WINDOW = 10
#: Most bytes of item text in a block.
BLOCK_BYTES = 32 << 20

#: Maps A-Z to a-z and all that is no letter, digit or non-ASCII character to space.
FOLDED = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)

FOUND = "struct<n_words:long,spans:array<struct<first:int,last:int>>,items:array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(FOLDED).split() if text else []


def windows_of(words: list[bytes], size: int = WINDOW) -> list[tuple[bytes, ...]]:
    """All runs of `size` words; a shorter text is one window, an empty one has none."""
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def prefix_index(items: dict[tuple[int, str | None], list[bytes]], documents_with: dict[bytes, int], size: int = WINDOW) -> dict:
    """For each prefix word: the windows it stands for, as (place in the window, words, ids of the items).

    Items are keyed by their row's number and id; one without an id still counts as found, but is not named.
    """
    owners: dict[tuple[bytes, ...], set[str | None]] = defaultdict(set)
    for (_, item), words in items.items():
        for window in windows_of(words, size):
            owners[window].add(item)
    index = defaultdict(list)
    for window, ids in owners.items():
        place = min(range(len(window)), key=lambda i: (documents_with.get(window[i], 0), window[i]))
        index[window[place]].append((place, list(window), ids - {None}))
    return dict(index)


def match(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Stretches of the words covered by windows of the index (first word, last word), and whose items they are."""
    spans, ids = [], set()
    if found := index.keys() & set(words):
        for at, word in enumerate(words):
            if word in found:
                for place, window, owners in index[word]:
                    start = at - place
                    if start >= 0 and words[start : start + len(window)] == window:
                        spans.append((start, start + len(window) - 1))
                        ids.update(owners)
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged, ids


def _document_counts(docs: DataFrame, text: str, vocabulary) -> dict[bytes, int]:
    """In how many documents each word of the vocabulary occurs, counted over all of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, counts = vocabulary.value, Counter()
        for batch in batches:
            for document in batch["text"]:
                counts.update(known & set(words_of(document)))
        yield pd.DataFrame({"word": list(counts), "documents": list(counts.values())})

    counted = docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "word binary, documents long")
    totals = counted.groupBy("word").agg(F.sum("documents").alias("documents"))
    return {bytes(r["word"]): r["documents"] for r in totals.toLocalIterator()}


def _matcher(index):
    """A function of a UTF-8 text column that gives its word count, covered stretches and items found."""

    @F.pandas_udf(FOUND)
    def found(documents: pd.Series) -> pd.DataFrame:
        out = []
        for document in documents:
            words = words_of(document)
            spans, ids = match(words, index.value)
            out.append((len(words), [dict(first=a, last=b) for a, b in spans], list(ids)))
        return pd.DataFrame(out, columns=["n_words", "spans", "items"])

    return found


def _matchers(docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str, window: int) -> Iterator:
    """A function of `_matcher` for each block of the items; at least one."""
    spark = docs.sparkSession
    texts = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toLocalIterator()
        held: dict[tuple[int, str | None], list[bytes]] = {}
        for n, row in enumerate(rows):
            held[n, row["item"]] = words_of(bytes(row["text"] or b""))
        vocabulary = spark.sparkContext.broadcast({w for words in held.values() for w in words})
        counts = _document_counts(docs, text, vocabulary) if held else {}
        yield _matcher(spark.sparkContext.broadcast(prefix_index(held, counts, window)))


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Per document: its id (as `doc_id`), n_words, n_hit, and `items`, the ids of items with a window in it.

    n_hit counts the words that lie inside any occurrence of a window. An item
    with fewer words than a window is one window as a whole. Null and empty
    texts have no words and match nothing, on both sides; without items every
    document is clean. Rows that repeat an id are reported one by one.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).cast("binary").alias("text"))
    passes = [
        rows.select("doc_id", "version", found("text").alias("found")).select("doc_id", "version", "found.*")
        for found in _matchers(docs, text, items, item_id, item_text, window)
    ]
    result = passes[0]
    if len(passes) > 1:
        for more in passes[1:]:
            result = result.unionByName(more)
        copies = (F.count("*") / len(passes)).cast("int")
        result = result.groupBy("doc_id", "version").agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_set("spans")).alias("spans"),
            F.flatten(F.collect_set("items")).alias("items"),
            F.sequence(F.lit(1), copies).alias("copies"),
        )
        result = result.withColumn("copy", F.explode("copies"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))))
    return result.select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items")
    )


def drop_documents_with_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """The documents that hold no window of any item, judged row by row; those without words stay."""
    clean = docs
    for n, found in enumerate(_matchers(docs, text, items, item_id, item_text, window)):
        if n:
            # One block of items at a time is in memory.
            clean = stored(clean, "clean-documents")
        clean = clean.where(F.size(found(F.col(text).cast("binary"))["spans"]) == 0)
    return clean
