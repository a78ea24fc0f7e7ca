"""Keyword language labelling as one JVM-side CASE WHEN expression.

A label is the first language, in rule order, whose keyword occurs in the
lower-cased title or tags. Order outranks the field: a language earlier in the
list wins even when only its tag matches and a later language is in the title.
Matching is by substring, so a keyword inside another word still counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .util import col_of

# Language labels in priority order, each with its lower-case keywords.
LANGUAGE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("English", ("english",)),
    ("Hindi", ("hindi",)),
    ("Tamil", ("tamil",)),
    ("Telugu", ("telugu",)),
    ("Malayalam", ("malayalam",)),
    ("Kannada", ("kannada",)),
    ("Punjabi", ("punjabi",)),
    ("Bengali", ("bengali", "bangla")),
    ("Marathi", ("marathi",)),
    ("Gujarati", ("gujarati",)),
    ("Odia", ("odia", "oriya")),
)

UNKNOWN_LANGUAGE = "Unknown"

LANGUAGES = tuple(label for label, _ in LANGUAGE_RULES)


def classify_keywords(
    cols: Sequence,
    rules: Sequence[tuple[str, Sequence[str]]] = LANGUAGE_RULES,
    default: str = UNKNOWN_LANGUAGE,
) -> Column:
    """Label of the first rule with a keyword inside any of `cols`, else `default`.

    Null text matches nothing. The result is a single CASE WHEN chain, so it stays
    inside whole-stage code generation instead of calling out to Python.
    """
    lowered = [F.lower(col_of(c)) for c in cols]
    expr = None
    for label, keywords in rules:
        hit = None
        for text in lowered:
            for keyword in keywords:
                cond = F.coalesce(text.contains(keyword.lower()), F.lit(False))
                hit = cond if hit is None else hit | cond
        if hit is None:
            continue
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def detect_language(title="video_title", tags="tags") -> Column:
    """Language of a snapshot from its title and tags."""
    return classify_keywords([title, tags])
