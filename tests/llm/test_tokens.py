"""Packing and alignment against the tokenizers themselves and brute force over bytes and pairs."""

from __future__ import annotations

import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from trendspark.llm.alignment import align_tokens, grouped, overlapping, rate_links
from trendspark.llm.packing import assign, pack_documents
from trendspark.llm.queries import packed_documents, token_alignment
from trendspark.llm.tokenizers import ByteLevelBPE, tokenizer_file

# Made-up texts with what tokenizers treat in special ways.
TEXTS = [
    "A plain line of words, and another one.",
    "A plain line of words, and another one.",
    "  two  spaces\t\ttabs\n\n\nlines ",
    "naïve café 漢字仮名 😀 ﬁ ½ d́",
    "<|endoftext|> and <s> </s> <unk> are text",
    "it's they'LL 12345 ... !!! ▁ sign",
    "a" * 5000,
    " " * 70,
    "word " * 3000,
    "",
    None,
]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def documents(spark, texts):
    rows = [(i if i != 3 else None, text, "a column of the same name") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(2)


def test_fast_ids_equal_the_tokenizers_library(reference):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        fast = ByteLevelBPE(f.read())
    spaces = " " * 1_000_000
    for text in [*filter(None, TEXTS), spaces, spaces + "x"]:
        assert fast.encode(text) == reference.encode(text, add_special_tokens=False).ids
    reference.encode_special_tokens = True
    text = TEXTS[4]
    assert fast.encode(text, special=False) == reference.encode(text, add_special_tokens=False).ids
    reference.encode_special_tokens = False


def test_packing_loses_no_token_and_pads_nothing(spark, reference):
    pieces = pack_documents(documents(spark, TEXTS), capacity=128).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        by_document[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, len(ids)))
    for i, text in enumerate(TEXTS):
        parts = sorted(by_document[i if i != 3 else None])
        ids = list(itertools.chain(*[ids for _, ids, _ in parts]))
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert [start for start, _, _ in parts] == [*itertools.accumulate([len(p) for _, p, _ in parts], initial=0)][:-1]
        assert {total for _, _, total in parts} == {len(ids)}
    for parts in by_sequence.values():
        length = 0
        for offset, tokens in sorted(parts):
            assert offset == length
            length += tokens
        assert length in (1, 2, 4, 8, 16, 32, 64, 128)
    assert sum(sum(n for _, n in parts) < 128 for parts in by_sequence.values()) <= 14


def test_pieces_go_to_the_cheapest_sequence_with_room():
    # By hand: 6 and 5 open both sequences, 3 joins the cheaper 5, 2 fits only beside 6, and 4 was dealt before them.
    dealt = assign(np.array([3, 6, 2, 5]), 2, capacity=8)
    assert dealt == [(1, 0, 6, 0, 0), (3, 0, 5, 1, 0), (0, 0, 3, 1, 5), (2, 0, 2, 0, 6)]
    # What fits nowhere is cut, and tokens beyond all room stay.
    assert assign(np.array([3, 3, 3]), 2, capacity=4) == [(0, 0, 3, 0, 0), (1, 0, 3, 1, 0), (2, 0, 1, 0, 3), (2, 1, 1, 1, 3)]


def test_packing_an_empty_table(spark):
    assert pack_documents(documents(spark, TEXTS).where("false")).collect() == []


def test_links_by_bytes():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = int(rng.integers(1, 30))
        a, b = [np.diff([0, *sorted({*rng.integers(1, size + 1, 6).tolist(), size})]) for _ in range(2)]
        of_a, of_b = np.repeat(np.arange(len(a)), a), np.repeat(np.arange(len(b)), b)
        assert sorted(set(zip(of_a, of_b))) == list(zip(*overlapping(a, b)))
        ends = sorted(set(np.cumsum(a)) & set(np.cumsum(b)))
        group_a, group_b = [np.searchsorted(ends, np.cumsum(side)) for side in (a, b)]
        pairs = [(i, j) for i in range(len(a)) for j in range(len(b)) if group_a[i] == group_b[j]]
        assert pairs == list(zip(*grouped(a, b)))


def brute_force(texts: dict, a, b) -> dict:
    """Each document's numbers, groups and links, from sets of bytes and a count of all documents' pairs."""
    pieces = {i: b.id_to_piece(i) for i in range(b.get_piece_size())}
    found, held = {}, Counter()
    for key, text in texts.items():
        line = " " + (text or "")
        ids = [a.encode(line, add_special_tokens=False).ids, b.encode(text or "")]
        spans = []
        for side, one in enumerate(ids):
            at = 0
            for i in one:
                if side:
                    token = bytes([int(pieces[i][3:5], 16)]) if b.is_byte(i) else pieces[i].replace("▁", " ").encode()
                    assert token
                else:
                    token = a.id_to_token(i)  # one character for each byte
                spans.append((side, i, set(range(at, at + len(token)))))
                at += len(token)
        whole = b"".join(
            bytes([int(pieces[i][3:5], 16)]) if b.is_byte(i) else pieces[i].replace("▁", " ").encode() for i in ids[1]
        )
        if not text or whole != line.encode():
            found[key] = (0, 0, 0, "", [])
            continue
        tokens = [[(i, bytes_) for side, i, bytes_ in spans if side == which] for which in (0, 1)]
        ends = sorted({max(x) for _, x in tokens[0]} & {max(x) for _, x in tokens[1]})
        groups, start = [], 0
        for end in ends:
            inside = [[str(i) for i, x in side if start <= max(x) <= end] for side in tokens]
            groups.append("|".join(map(",".join, inside)))
            start = end + 1
        links = [(i, j) for i, x in tokens[0] for j, y in tokens[1] if x & y]
        held.update(set(links))
        found[key] = (len(ids[0]), len(ids[1]), len(ends), ";".join(groups), links)
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return {
        key: (*numbers, len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))
        for key, (*numbers, links) in found.items()
    }


def test_alignment_equals_brute_force(spark, reference):
    texts = [text if text is None else text[:400] for text in TEXTS]
    reference.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    expected = brute_force({i if i != 3 else None: text for i, text in enumerate(texts)}, reference, pieces)
    reference.encode_special_tokens = False
    rows = rate_links(align_tokens(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) == expected[r.doc_id]
    by_group = align_tokens(documents(spark, texts), by_group=True).collect()
    assert all(r.n_links == r.n_group_links == sum(r.times) for r in by_group)
    assert rate_links(align_tokens(documents(spark, texts).where("false"))).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_queries_return_every_document(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{path}/documents.parquet").count()
    aligned, packed = token_alignment(spark, path), packed_documents(spark, path)
    assert aligned.count() == docs == packed.select("doc_id").distinct().count()
    assert aligned.where("n_best > n_links or count_sum < n_links or length(groups_sha256) <> 64").count() == 0
