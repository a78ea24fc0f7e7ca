"""Forecasting the peak views of videos from their first day on the trending list, and estimating hidden dislikes.

How far a video still climbs depends on how many views it starts with: small
ones grow manyfold, large ones hardly. The model is the median growth of past
videos for each octave of first-day views (a doubling), so it has at most 64
numbers however many videos it is learned from, and no outlier sways it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import instant_literal, utc_date
from .videos import DISLIKE_CUTOFF_TEXT

#: Videos that first trended before this are learned from; the later ones are forecast.
FORECAST_FROM = "2024-01-01T00:00:00Z"
#: An octave with fewer past videos is forecast by the median growth of all.
LEAST_VIDEOS = 30


def first_day_views(k: DataFrame, v: DataFrame) -> DataFrame:
    """Per video: its largest view count on its first trending day, and its peak."""
    first = v.select("video_id", "first_trending_date", F.col("view_count").alias("peak_views"))
    rows = k.select("video_id", "trending_date", "view_count").join(first, "video_id")
    return (
        rows.where(utc_date("trending_date") == utc_date("first_trending_date"))
        .groupBy("video_id", "first_trending_date", "peak_views")
        .agg(F.max("view_count").alias("first_day_views"))
    )


def _octave() -> Column:
    return F.floor(F.log2("first_day_views"))


def learn_growth(past: DataFrame) -> dict[int | None, float]:
    """Median of ln(peak / first-day views) per octave of first-day views, and of all videos under None."""
    growth = F.ln(F.col("peak_views") / F.col("first_day_views"))
    known = past.where("first_day_views > 0 and peak_views > 0").select(_octave().alias("octave"), growth.alias("growth"))
    medians = known.rollup("octave").agg(F.percentile_approx("growth", 0.5).alias("growth"), F.count("*").alias("videos"))
    return {r["octave"]: r["growth"] for r in medians.collect() if r["octave"] is None or r["videos"] >= LEAST_VIDEOS}


def forecast_peak_views(k: DataFrame, v: DataFrame, since: str = FORECAST_FROM) -> DataFrame:
    """Forecast peaks of the videos that first trended at or after `since`, next to the true ones.

    Without any past video the forecast is the first day's views.
    """
    videos = first_day_views(k, v)
    is_new = F.col("first_trending_date") >= instant_literal(since)
    growth = learn_growth(videos.where(~is_new))
    expected = F.lit(growth.pop(None, None) or 0.0)
    for octave, median in growth.items():
        expected = F.when(_octave() == octave, median).otherwise(expected)
    return videos.where(is_new).select(
        "video_id", "first_day_views", (F.col("first_day_views") * F.exp(expected)).alias("predicted_views"), "peak_views"
    )


#: Videos listed before this day only are learned from: their dislikes were all published.
DISLIKES_LEARNED_UNTIL = "2021-07-01T00:00:00Z"
#: A category with fewer past videos is estimated by the median of all.
LEAST_CATEGORY_VIDEOS = 100


def estimate_hidden_dislikes(v: DataFrame, since: str = DISLIKES_LEARNED_UNTIL) -> DataFrame:
    """Estimated dislikes of the videos that first trended at or after `since`, next to those still published.

    Dislikes follow views: the estimate is a video's views times the median dislikes per
    view of earlier videos of its category. `reported_dislikes` is null for videos listed
    after dislike counts stopped being published. Without any earlier video with
    dislikes there is no estimate (null).
    """
    past = v.where((F.col("last_trending_date") < instant_literal(since)) & (F.col("dislikes") > 0))
    rate = F.percentile_approx(F.col("dislikes") / F.col("view_count"), 0.5)
    rates = past.groupBy("category_name").agg(rate.alias("rate"), F.count("*").alias("learned_from"))
    rates = rates.where(F.col("learned_from") >= LEAST_CATEGORY_VIDEOS).select("category_name", "rate")
    usual = past.agg(rate).first()[0]
    published = F.col("last_trending_date") < instant_literal(DISLIKE_CUTOFF_TEXT)
    return v.where(F.col("first_trending_date") >= instant_literal(since)).join(rates, "category_name", "left").select(
        "video_id",
        (F.col("view_count") * F.coalesce("rate", F.lit(usual).cast("double"))).alias("estimated_dislikes"),
        F.when(published, F.col("dislikes")).alias("reported_dislikes"),
    )
