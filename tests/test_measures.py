"""Exact half-up rounding of ratios, and the language rule."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trendspark.functions.language import LANGUAGE_RULES, classify_keywords
from trendspark.functions.measures import round_ratio

from .helpers import collect


def exact_round(num: int, den: int, factor: int) -> float | None:
    if den == 0:
        return None
    q = Fraction(factor * num, den)
    sign = -1 if q < 0 else 1
    units = (abs(q) * 100 + Fraction(1, 2)).__floor__()
    return sign * units / 100


def test_known_halves(spark):
    df = spark.createDataFrame([(201, 20000), (1005, 1000), (-1005, 1000), (1, 3), (5, 0)], "n long, d long")
    got = collect(df.select(round_ratio("n", "d", factor=100), round_ratio("n", "d")))
    assert got == [(1.01, 0.01), (100.5, 1.01), (-100.5, -1.01), (33.33, 0.33), (None, None)]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**12), 10**12)),
        min_size=1,
        max_size=30,
    )
)
def test_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = collect(df.select(round_ratio("n", "d", factor=100), round_ratio("n", "d")))
    want = [(exact_round(n, d, 100), exact_round(n, d, 1)) for n, d in pairs]
    for (g1, g2), (w1, w2) in zip(got, want):
        assert g1 == (None if w1 is None else pytest.approx(float(w1), rel=1e-15, abs=0))
        assert g2 == (None if w2 is None else pytest.approx(float(w2), rel=1e-15, abs=0))


def test_language_order_outranks_field(spark):
    # Made-up titles and tags.
    df = spark.createDataFrame(
        [
            ("Tamil song", "hindi|music"),
            ("Trip to Cambodia", "[None]"),
            ("BANGLA sketch", "x"),
            ("plain", None),
            (None, None),
            ("ENGLISH Telugu", ""),
            ("Oriya news", "marathi"),
        ],
        "title string, tags string",
    )
    got = [r[0] for r in collect(df.select(classify_keywords(["title", "tags"])))]
    assert got == ["Hindi", "Odia", "Bengali", "Unknown", "Unknown", "English", "Marathi"]


def test_rules_are_in_priority_order():
    assert [label for label, _ in LANGUAGE_RULES][:3] == ["English", "Hindi", "Tamil"]
