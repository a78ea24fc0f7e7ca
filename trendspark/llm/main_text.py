"""The main text of web pages, found by tag-path ratios.

Text that plays the same part on a page sits at the end of the same path of
tags. Per path, the length and the punctuation of its text are added up and
divided by its number of text blocks: high for prose, low for menus and labels.
Both ratios are smoothed along the page, fused, and compared with the page's
best. The elements that hold a path above the threshold hold the content, short
paragraphs and headings among it included.

Elements that are by their tag something else (navigation, footers, asides, forms)
are left out before that. Names are weaker evidence: an element whose class, id or
role speaks of adverts, notices or reader comments lowers the ratios of the paths
in it, unless it holds most of the page's prose. `article` and `main` elements
bound the search if they hold the prose, and not if they are teasers beside it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A path counts as content if its fused ratio reaches this share of the page's highest.
THRESHOLD = 0.25
#: What is left of a path's ratio for each element around it with a name from BESIDE, and with one that has such a
#: word among others (as `sharing-data`) or is the anchor of a section.
NAMED_BESIDE = 0.05
PARTLY_BESIDE = 0.45
#: Text without punctuation is a label if it is shorter.
LABEL = 40

UNREAD = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|object|textarea|select|title|button)\b"
    r"""(?:(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>|.*?(?:</\1\s*>|\Z))""",
    re.S | re.I,
)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>""")
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARKS = re.compile(r"[.,;:!?…。，、！？]")

#: Elements that are part of a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rp rt s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that never hold the article.
ASIDE = frozenset("nav footer aside form head dialog menu fieldset".split())
#: Words in the class, id or role of an element that holds something beside the article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar aside complementary footer contentinfo masthead cookie cookies consent notice alert popup modal "
    "overlay comment comments respond disqus reply replies share sharing social related recommended newsletter subscribe "
    "subscription signup login search pagination pager widget toolbar".split()
)
#: Those of them that tell of readers' remarks, which can be longer than the article.
REMARKS = frozenset("comment comments respond disqus reply replies".split())
#: Elements whose id is the anchor of a heading, not a name for what they hold.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS |= {"option": {"option"}}


class Label(str):
    """An element's tag and names, and what its names leave of the ratios in it."""

    left = 1.0
    remarks = False


def _label(tag: str, attributes: str) -> Label:
    named = [(m[0].split("=")[0].strip().lower(), "".join(g or "" for g in m.groups())) for m in NAMED.finditer(attributes)]
    tokens = [(kind, re.split(r"[_-]+", token)) for kind, value in named for token in value.lower().split()]
    names = {w for _, words in tokens for w in words}
    label = Label(".".join([tag, *sorted(names)]))
    if names & BESIDE and tag not in ("html", "body", "article", "main"):
        telling = [words for kind, words in tokens if not (kind == "id" and tag in HEADINGS) and BESIDE & set(words)]
        if telling:
            label.remarks = any(REMARKS & set(words) for words in telling)
            anchor = tag == "section" and not label.remarks and not any(kind != "id" and BESIDE & set(w) for kind, w in tokens)
            whole = not anchor and any(BESIDE.issuperset(words) for words in telling)
            label.left = NAMED_BESIDE if whole else PARTLY_BESIDE
    return label


class Block:
    """A run of text between block elements, and the path of those that are open around it."""

    def __init__(self, path: tuple[Label, ...], article: int):
        self.path, self.article, self.parts, self.linked, self.text = path, article, [], 0, ""

    def close(self) -> bool:
        """Settle the text; whether there is any."""
        self.text = " ".join(unescape("".join(self.parts)).split())
        return bool(self.text)

    def prose(self) -> int:
        """Characters outside links."""
        return max(0, len(self.text) - self.linked)

    def is_label(self) -> bool:
        return self.prose() < LABEL and not MARKS.search(self.text)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, without those in elements that never hold the article."""
    html = UNREAD.sub(" ", html)
    open_tags: list[tuple[str, Label, bool, int]] = []
    found, at, in_link, number = [Block((), 0)], 0, 0, 0

    def put(text: str) -> None:
        if text and not (open_tags and open_tags[-1][2]):
            found[-1].parts.append(text)
            found[-1].linked += len(text) if in_link else 0

    def start() -> None:
        found.append(Block(tuple(label for _, label, _, _ in open_tags), open_tags[-1][3] if open_tags else 0))

    for m in TAG.finditer(html):
        put(html[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag in INLINE:
            in_link = 0 if closing else in_link + (tag == "a")
            continue
        if tag in EMPTY:
            put(" ")
            continue
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        else:
            while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] in ENDS.get(tag, ())):
                open_tags.pop()
            article = open_tags[-1][3] if open_tags else 0
            beside = tag in ASIDE or (tag == "header" and not article)
            if tag in ("article", "main") and not article:
                number += 1
                article = number
            open_tags.append((tag, _label(tag, m[3]), beside or bool(open_tags and open_tags[-1][2]), article))
        in_link = 0
        start()
    put(html[at:])
    return [b for b in found if b.close()]


def _smooth(values: list[float]) -> list[float]:
    """Each value, half by itself and half by the values beside it."""
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]


def _in_articles(found: list[Block]) -> list[Block]:
    """The blocks of those articles, and of the page around them, that hold prose enough.

    Articles in the same place with the same names stay or go together.
    """
    groups: dict[tuple[Label, ...] | None, list[Block]] = defaultdict(list)
    for b in found:
        at = next((i for i, label in enumerate(b.path) if label.split(".")[0] in ("article", "main")), None)
        groups[None if at is None else b.path[: at + 1]].append(b)
    each = {
        key: sum(b.prose() * _left(b.path) for b in group) / len({b.article for b in group}) for key, group in groups.items()
    }
    least = THRESHOLD * max(each.values(), default=0)
    chosen = {id(b) for key, group in groups.items() if each[key] >= least for b in group}
    return [b for b in found if id(b) in chosen]


def _left(path: tuple[Label, ...]) -> float:
    """What the names along a path leave of its ratio."""
    return prod(label.left for label in path)


def _clear_wrappers(found: list[Block]) -> None:
    """Names don't count against an element that holds most of the page's prose, and its articles if there are any."""
    held: dict[tuple[Label, ...], int] = defaultdict(int)
    for b in found:
        for i, label in enumerate(b.path):
            if label.left < 1 and not label.remarks:
                held[b.path[: i + 1]] += 0 if b.is_label() else b.prose()
    most = sum(b.prose() for b in found if not any(label.remarks for label in b.path)) / 2
    articles = {b.path for b in found if b.article}
    wrappers = {
        path
        for path, prose in held.items()
        if prose > most and (not articles or any(a[: len(path)] == path for a in articles))
    }
    if wrappers:
        for b in found:
            b.path = tuple(Label(label) if b.path[: i + 1] in wrappers else label for i, label in enumerate(b.path))


def main_text(html: str | None) -> str:
    """The article of a page as text: one line per block, white space within a block made one space.

    A null or empty page, and a page without any text beside its menus, has none.
    """
    found = blocks(html) if html else []
    _clear_wrappers(found)
    found = _in_articles(found)
    if not found:
        return ""
    totals: dict[tuple[Label, ...], list[float]] = {}
    for b in found:
        total = totals.setdefault(b.path, [0, 0, 0])
        total[0] += 1
        total[1] += b.prose()
        total[2] += len(MARKS.findall(b.text)) if not b.linked else 0
    told = {b.path for b in found if not b.is_label()}
    fused: dict[tuple[Label, ...], float] = {}
    for beside in (False, True):
        paths = [path for path in totals if (_left(path) < 1) == beside]
        if paths:
            lengths = _smooth([totals[path][1] / totals[path][0] for path in paths])
            marks = _smooth([totals[path][2] / totals[path][0] for path in paths])
            for path, length, mark in zip(paths, lengths, marks, strict=True):
                fused[path] = (length * (1 + mark)) ** 0.5 * _left(path) * (not beside or path in told)
    best = max(fused.values())
    content = {path[:-1] for path, ratio in fused.items() if ratio >= THRESHOLD * best and (ratio or _left(path) == 1)}

    def holds(path: tuple[Label, ...]) -> bool:
        """Whether content is around a path, with no element between that is named as something else."""
        for i in range(len(path), -1, -1):
            if path[:i] in content:
                return True
            if i and path[i - 1].left < 1:
                return False
        return False

    return "\n".join(b.text for b in found if holds(b.path))


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """The pages with a column of their main text (see `main_text`)."""

    @F.pandas_udf("string")
    def extracted(documents: pd.Series) -> pd.Series:
        return pd.Series([main_text(d) for d in documents], dtype=object)

    return pages.withColumn(into, extracted(F.col(html)))
