"""The exact corpus queries as registered, against plain Python over whole sample tables."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import xxhash

from trendspark.llm import queries

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(os.environ.get("TEST_DATA_DIR", ""), f))]
SPACED, PLAIN = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    return folder, texts


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_documents_without_repeats(spark, tables):
    folder, texts = tables
    words = {key: SPACED.findall(text) for key, text in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = {r[0]: tuple(r[1:]) for r in queries.documents_without_repeats(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for key, w in words.items():
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(35)}
        kept = " ".join(word for i, word in enumerate(w) if i not in gone)
        assert found[key] == (len(w), len(gone), digest(kept))


def test_benchmark_overlap(spark, tables):
    folder, texts = tables
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = PLAIN.findall((r.text or "").translate(LOWER))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(r.item_id))
    sizes = {len(window) for window in windows}
    found = {r[0]: tuple(r[1:]) for r in queries.benchmark_overlap(spark, folder).collect()}
    for key, text in texts.items():
        w, hit, items = PLAIN.findall(text.translate(LOWER)), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if named := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= named
        assert found[key] == (len(w), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))


def test_near_duplicate_groups(spark, tables):
    folder, texts = tables
    prints = {}
    for key, text in texts.items():
        w = SPACED.findall(text.translate(LOWER))
        shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum((sum(h >> bit & 1 for h in hashes) * 2 > len(hashes)) << bit for bit in range(64))
    least, waiting = {}, sorted(prints)
    for start in waiting:
        if start not in least:
            least[start], open_ = start, [start]
            while open_:
                one = open_.pop()
                for other in waiting:
                    if other not in least and (prints[one] ^ prints[other]).bit_count() <= 4:
                        least[other] = start
                        open_.append(other)
    found = {r[0]: tuple(r[1:]) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert found == {key: (f"{prints[key]:016x}", least[key]) for key in texts}


def test_document_secrets(spark, tables):
    folder, texts = tables
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [
        ("assign", re.compile(assign, re.I | re.A), 1, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    found = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern, group, least) in enumerate(kinds)
            for m in pattern.finditer(text)
            if len(m[group]) >= least
        ]
        names, r = [name for _, _, name in sorted(spans)], found[key]
        assert r.base_sha256 == digest(",".join(names)) and set(names) <= set(r.spans.split(","))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(n.startswith(k[0]) for n in names) for k in kinds)
