"""Exact operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import random
from urllib.parse import quote

import numpy as np
import pytest

from trendspark.llm import mixing, neighbours, passages, queries, repeats, secrets, simhash
from trendspark.llm.main_text import main_text

from ..conftest import sf


def documents(spark, texts, **more):
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{k} string" for k in more]]))


def some_texts(n=60, words=80, seed=3):
    rng = random.Random(seed)
    shared = [f"s{i}" for i in range(50)]
    out = []
    for _ in range(n):
        text = [f"w{rng.randrange(400)}" for _ in range(words)]
        if rng.random() < 0.5:
            start = rng.randrange(20)
            text[10:10] = shared[start : start + rng.randrange(5, 31)]
        out.append(" ".join(text))
    return [*out, out[0], None, "", "one", "same " * 60, "  \t\n"]


@pytest.mark.parametrize("places", [repeats.ANCHOR_PLACES, 5, 0])
def test_repeats_match_a_count_of_all_windows(spark, places):
    texts = some_texts()
    split = [(t or "").encode().split() for t in texts]
    counts = {}
    for words in split:
        for i in range(len(words) - 11):
            key = tuple(words[i : i + 12])
            counts[key] = counts.get(key, 0) + 1
    found = {r["doc_id"]: r for r in repeats.drop_repeats(documents(spark, texts), window=12, anchor_places=places).collect()}
    for i, words in enumerate(split):
        gone = {j + k for j in range(len(words) - 11) if counts[tuple(words[j : j + 12])] > 1 for k in range(12)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"], bytes(found[i]["kept"])) == (len(words), len(gone), kept)


def test_passages_match_a_search_for_every_window(spark):
    texts = some_texts()
    items = [texts[1][:150], "s3 S4, s5", "one", None, "", texts[2]]
    item_rows = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    found = {r["doc_id"]: r for r in passages.find_passages(documents(spark, texts), item_rows).collect()}
    windows = [(str(i), w) for i, t in enumerate(items) for w in passages.windows_of(passages.words_of((t or "").encode()))]
    for i, text in enumerate(texts):
        words = passages.words_of((text or "").encode())
        hit, ids = set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(item)
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(words), len(hit), sorted(ids))


def test_items_in_several_blocks_give_the_same_result(spark, monkeypatch):
    docs = documents(spark, some_texts())
    items = documents(spark, some_texts(n=12)).withColumnRenamed("doc_id", "item_id")
    once = sorted(map(tuple, passages.find_passages(docs, items).collect()))
    monkeypatch.setattr(passages, "BLOCK_BYTES", 2_000)
    assert sorted(map(tuple, passages.find_passages(docs, items).collect())) == once


def test_rows_without_an_id_lose_their_repeats(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(None, text), (None, text), (None, "other"), (1, f"a {text} b")], "doc_id long, text string")
    found = sorted((r["n_words"], r["n_removed"]) for r in repeats.drop_repeats(rows).collect())
    assert found == [(1, 0), (40, 40), (40, 40), (42, 40)]


def test_documents_with_passages_go_row_by_row(spark, monkeypatch):
    texts = some_texts()
    items = documents(spark, [texts[1][:150], texts[2], "one", None]).withColumnRenamed("doc_id", "item_id")
    docs = documents(spark, texts)
    clean = sorted(r["doc_id"] for r in passages.find_passages(docs, items).where("n_hit = 0").collect())
    assert 0 < len(clean) < len(texts)
    same_id = docs.selectExpr("cast(null as long) as doc_id", "text", "doc_id as n")
    for size in (passages.BLOCK_BYTES, 300):
        monkeypatch.setattr(passages, "BLOCK_BYTES", size)
        kept = passages.drop_documents_with_passages(same_id, items)
        assert kept.columns == same_id.columns and sorted(r["n"] for r in kept.collect()) == clean


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    rows = [(3, a, 0), (2, a, 1), (2, a, 2), (2, b, 3), (None, a, 4), (None, "no id", 5), (None, "no id", 6), (7, None, 7), (8, "", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()))
    assert found == sorted([(2, a), (2, b), (0, "no id"), (7, "")])


def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 3)
    texts = some_texts()
    texts += [t.replace("w1", "w2", 1) for t in texts[:20]]
    prints = np.array([simhash.fingerprint((t or "").encode()) for t in texts]).astype(np.uint64)
    group = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= simhash.RADIUS)
            group[i] = min(group[j] for j in near)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert len(set(group)) < len(texts)


def test_bk_tree_finds_what_a_scan_finds():
    rng = random.Random(1)
    values = [rng.getrandbits(12) for _ in range(500)]
    tree = simhash.BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    for v in values[:50]:
        assert set(tree.within(v, 2)) == {w for w in values if (v ^ w).bit_count() <= 2}


# The credentials below are made up for these tests.
SECRET = "password=hunter2hunter2"


def test_secrets_are_found_through_nested_encodings():
    escaped = "".join(f"\\u{ord(c):04x}" for c in SECRET)
    packed = base64.b64encode(gzip.compress(SECRET.encode())).decode()
    for wrapped in (
        quote(SECRET, safe=""),
        quote(quote(SECRET, safe=""), safe=""),
        escaped,
        base64.b64encode(SECRET.encode()).decode(),
        base64.b64encode(base64.b64encode(SECRET.encode())).decode(),
        packed,
        quote(packed, safe=""),
    ):
        text = f"é before {wrapped} after"
        found = secrets.find_spans(text)
        assert [(k, s) for k, s, _, _ in found] == [("assign", text.index(wrapped))] and found[0][3] > 0
        assert "hunter2" not in secrets.mask(text) and secrets.mask(text).endswith(" after")


def test_every_copy_of_a_packed_secret_is_found():
    packed = base64.b64encode(gzip.compress(SECRET.encode(), mtime=0)).decode()
    other = base64.b64encode(gzip.compress(SECRET.encode(), 1, mtime=5)).decode()
    text = f"one {packed} two {packed} three {other} end"
    starts = [text.index(packed), text.rindex(packed), text.index(other)]
    assert [(k, s) for k, s, _, _ in secrets.find_spans(text)] == [("assign", s) for s in starts]
    assert secrets.mask(text) == "one [assign] two [assign] three [assign] end"


def wrapped(data: bytes, width: int = 76, line_break: str = "\n") -> str:
    text = base64.b64encode(data).decode()
    return line_break.join(text[i : i + width] for i in range(0, len(text), width))


@pytest.mark.parametrize("width, line_break", [(76, "\n"), (64, "\r\n"), (50, "\n  ")])
def test_secrets_in_wrapped_base64_are_found_whole(width, line_break):
    noise = random.Random(2).randbytes(400).hex(" ").encode()
    for before in range(30, 60):
        plain = wrapped(b"x" * before + b" " + SECRET.encode() + b" and more text" * 5, width, line_break)
        for text in (f"a\n{plain}\nafter", f"-----BEGIN NOTE-----\n{plain}\n-----END NOTE-----"):
            ((kind, start, end, _),) = secrets.find_spans(text)
            inside = text[start:end].replace(line_break, "")
            assert kind == "assign" and abs(len(inside) - len(SECRET) * 4 / 3) <= 2
    for pack in (gzip.compress, bz2.compress, lzma.compress):
        packed = wrapped(pack(noise + SECRET.encode()), width, line_break)
        assert secrets.mask(f"a\n{packed}\n-----END NOTE-----") == "a\n[assign]\n-----END NOTE-----"


def test_compressed_data_is_read_to_its_end():
    noise = random.Random(2).randbytes(1_000_000).hex(" ").encode()
    twice = gzip.compress(gzip.compress(noise + b" " + SECRET.encode(), 1), 1)
    members = gzip.compress(b"nothing") + gzip.compress(b"here") + bz2.compress(SECRET.encode())
    for data in (twice, members):
        assert secrets.mask(f"a {base64.b64encode(data).decode()} b") == "a [assign] b"


def test_plain_secrets_and_near_misses():
    text = f"{SECRET} token: short AKIA{'A1' * 8} {'0f' * 16} {'0f' * 15}"
    assert [k for k, *_ in secrets.find_spans(text)] == ["assign", "access", "hex"]
    assert secrets.find_spans(None) == secrets.find_spans("") == []
    assert secrets.mask(None) is None


def test_mix_meets_its_targets(spark):
    texts = [" ".join(["w"] * (1 + i % 37)) for i in range(900)]
    sources = [None if i % 7 == 0 else "big" if i % 3 == 0 else f"s{i % 5}" for i in range(900)]
    docs = documents(spark, [*texts, None], source=[*sources, "big"])
    rows = [r["mix"] for r in mixing.mix_sources(docs).collect()]
    assert len(rows) == 901 and all(0 <= r["copies"] <= 2 for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {(r["source_size"], r["target"]) for r in rows}
    assert abs(sum(t for _, t in targets) - 1.5 * total) < 1e-6 * total and all(t <= 2 * s for s, t in targets)
    for size, target in targets:
        taken = sum(r["size"] * r["copies"] for r in rows if r["source_size"] == size)
        assert abs(taken - target) <= 2
    again = sorted(map(tuple, (r["mix"] for r in mixing.mix_sources(docs.repartition(5)).collect())))
    assert again == sorted(map(tuple, rows))


def test_mix_passes_over_documents_that_are_too_long(spark):
    texts = ["w " * 100] * 1000 + ["w " * 20_000] * 3
    docs = documents(spark, texts, source=["a"] * len(texts))
    for seed in range(3):
        rows = [r["mix"] for r in mixing.mix_sources(docs, share=0.35, seed=seed).collect()]
        assert abs(sum(r["size"] * r["copies"] for r in rows) - rows[0]["target"]) <= 50


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(-1, None), (-2, [0.0] * 24), (-3, [float("nan")] * 24)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, "vec_id % 100 = 0", k=10).collect()
    hits = 0
    for q in range(0, 3000, 100):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        expected = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:10]
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == q)
        assert [rank for rank, _ in mine] == list(range(1, 11))
        hits += len(set(expected.tolist()) & {v for _, v in mine})
    assert hits >= 0.9 * 300


def test_main_text_leaves_out_what_surrounds_the_article():
    article = "<h1>Title &amp; all</h1><p>First, a  sentence<br>with a break.</p><p>Short</p><ul><li>point</li></ul>"
    beside = "<div class='comments'><p>I liked it, very much so, thanks.</p></div><form><p>Sign up.</p></form>"
    expected = "Title & all\nFirst, a sentence with a break.\nShort\npoint"
    for page in (
        f"<nav>menu</nav><article>{article}</article>{beside}<footer>c</footer>",
        f"<body><header>Site</header><div id=post>{article}</div><script>x='</p>'</script>{beside}",
    ):
        assert main_text(page) == expected
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""


def test_main_text_keeps_articles_in_unusual_places():
    # The pages are made up for this test.
    lines = [f"Paragraph {i} of the text, which is long enough, tells what happened on day {i}." for i in range(6)]
    body, whole = "".join(f"<p>{x}</p>" for x in lines), "\n".join(lines)
    menu, remark = "<nav>Home</nav>", f"<div class='comments'><p>{lines[0]}</p></div>"
    assert main_text(f"<div class='site has-sidebar'>{menu}<div class=post>{body}</div>{remark}</div>") == whole
    section = f"<section id='sharing-data'><h2>Sharing</h2>{body}</section><h2 id='search'>Search</h2>"
    assert main_text(f"<article>{body}{section}{body}{remark}</article>") == f"{whole}\nSharing\n{whole}\nSearch\n{whole}"
    assert main_text(f"<article>{body}<section id=search><h2>Search</h2>{body}</section></article>") == f"{whole}\nSearch\n{whole}"
    assert main_text(f"<svg class='a' /><article>{body}</article><svg><text>x</text></svg>") == whole
    assert main_text(f"<article>{body}</article><article><p>{lines[1]}</p></article>") == f"{whole}\n{lines[1]}"
    teasers = "<article class=teaser><h3><a href=x>Other news</a></h3><p>More, soon.</p></article>" * 4
    assert main_text(f"<div class=story>{body}</div>{teasers}") == whole
    assert main_text(f"<main>{body}</main>{teasers}") == whole
    assert main_text("<div class='menu'>Home</div>") == ""


def test_exact_operators_accept_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert repeats.drop_repeats(docs).count() == 0
    assert passages.find_passages(docs, items).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert secrets.find_secrets(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, "true").count() == 0


def test_page_texts_cover_all_pages(spark):
    pages = queries.page_texts(spark, sf("sf0.001"))
    assert pages.count() == spark.read.parquet(f"{sf('sf0.001')}/pages.parquet").count()
    assert pages.where("n_chars = 0").count() == 0
