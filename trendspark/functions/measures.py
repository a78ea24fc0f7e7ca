"""Shared measures: exact rounded ratios, interaction rate, flag shares, means.

Rounded values are computed from the exact quotient with integral division on
decimal(38, 0), so a true value of 1.005 rounds to 1.01 even though no double
holds 1.005 exactly. Halves round away from zero. A zero divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .util import col_of

_EXACT = "decimal(38,0)"


def round_ratio(num, den, factor: int = 1, digits: int = 2) -> Column:
    """round(factor * num / den, digits), half away from zero, from the exact quotient.

    `num` and `den` are integer-valued columns. Null when either is null or `den` is 0.
    """
    num = col_of(num).cast(_EXACT)
    den = col_of(den).cast(_EXACT)
    scale = factor * 10**digits
    a = F.abs(num)
    b = F.abs(den)
    # floor(scale * a / b + 1/2) == floor(x / y) with x = 2 * scale * a + b, y = 2 * b.
    # x - (x mod y) is a multiple of y, so the decimal division below is exact.
    x = (F.lit(2 * scale).cast(_EXACT) * a + b).cast(_EXACT)
    y = (F.lit(2).cast(_EXACT) * b).cast(_EXACT)
    units = ((x - x % y) / y).cast(_EXACT)
    sign = F.signum(num) * F.signum(den)
    return F.when(den != 0, sign * (units.cast("double") / F.lit(float(10**digits))))


def interactions(likes="likes", dislikes="dislikes", comments="comment_count") -> Column:
    """Likes + dislikes + comments of one row."""
    return col_of(likes) + col_of(dislikes) + col_of(comments)


def interaction_rate(views="view_count", include_dislikes: bool = True) -> Column:
    """Per-row rate: interactions per 100 views, rounded to 2 decimals; null for 0 views."""
    num = interactions() if include_dislikes else col_of("likes") + col_of("comment_count")
    return round_ratio(num, col_of(views), factor=100)


def pooled_interaction_sums(include_dislikes: bool = True) -> tuple[Column, Column]:
    """(sum of interactions, sum of views) aggregates for a pooled rate."""
    likes = F.sum("likes")
    comments = F.sum("comment_count")
    num = likes + F.sum("dislikes") + comments if include_dislikes else likes + comments
    return num, F.sum("view_count")


def pooled_interaction_rate(include_dislikes: bool = True) -> Column:
    """Aggregate rate: 100 * (sum likes + sum dislikes + sum comments) / sum views.

    A ratio of sums, not a mean of per-row ratios; null when the view sum is 0.
    """
    num, den = pooled_interaction_sums(include_dislikes)
    return round_ratio(num, den, factor=100)


def flag_percentage(c) -> Column:
    """Aggregate: percentage of rows whose boolean is true, over non-null values."""
    c = col_of(c)
    return round_ratio(F.count_if(c), F.count(c), factor=100)


def rounded_average(c) -> Column:
    """Aggregate: mean of an integer column rounded to 2 decimals from the exact quotient."""
    c = col_of(c)
    return round_ratio(F.sum(c), F.count(c))
