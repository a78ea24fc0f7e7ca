"""Analytical queries over the videos table.

Every function takes the videos DataFrame `v` (see `videos.build_videos`) and
returns a lazy DataFrame. Averages, rates and percentages are rounded half away
from zero to two decimals from the exact quotient; ties in every ordering are
broken by the group name (or `video_id`) ascending, so results are stable.

Scale notes: grouped queries are hash aggregates with map-side partials, so a
group holding a third of all videos is reduced inside each task before the
shuffle. Top-k queries never sort globally (TakeOrderedAndProject).
Best-per-group queries are aggregates, not unbounded windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import (
    flag_percentage,
    interaction_rate,
    pooled_interaction_rate,
    pooled_interaction_sums,
    round_ratio,
    rounded_average,
)
from ..functions.timestamps import instant_literal, utc_year, weekday_name
from ..operators.ranking import best_per_group, first_n_per_group, order_spec, top_k
from .videos import DISLIKE_CUTOFF_TEXT

TOP_K = 10


def _grouped(v: DataFrame, key: str | Column, *measures: Column) -> DataFrame:
    return v.groupBy(key).agg(*measures)


# --- overview -------------------------------------------------------------


def overview_row_count(v: DataFrame) -> DataFrame:
    """Number of videos."""
    return v.agg(F.count(F.lit(1)).alias("total_rows"))


def overview_year_range(v: DataFrame) -> DataFrame:
    """Earliest and latest publication year (UTC)."""
    year = utc_year("published_at")
    return v.agg(F.min(year).alias("start_year"), F.max(year).alias("end_year"))


def overview_cardinalities(v: DataFrame) -> DataFrame:
    """Titled videos, and exact distinct channels, categories and languages."""
    return v.agg(
        F.count("video_title").alias("total_videos"),
        F.count_distinct("channel_title").alias("total_channels"),
        F.count_distinct("category_name").alias("total_categories"),
        F.count_distinct("language").alias("total_languages"),
    )


# --- categories -----------------------------------------------------------


def category_video_count(v: DataFrame) -> DataFrame:
    """Videos per category, most first."""
    out = _grouped(v, "category_name", F.count(F.lit(1)).alias("total_trending_videos"))
    return out.orderBy(*order_spec(["total_trending_videos"], ["category_name"]))


def category_total_views(v: DataFrame) -> DataFrame:
    """Total views per category, most first."""
    out = _grouped(v, "category_name", F.sum("view_count").alias("total_views"))
    return out.orderBy(*order_spec(["total_views"], ["category_name"]))


def category_average_views(v: DataFrame) -> DataFrame:
    """Mean views per video in each category, highest first."""
    out = _grouped(v, "category_name", rounded_average("view_count").alias("average_views"))
    return out.orderBy(*order_spec(["average_views"], ["category_name"]))


def category_interaction_rate(v: DataFrame) -> DataFrame:
    """Pooled interaction rate per category, highest first."""
    out = _grouped(v, "category_name", pooled_interaction_rate().alias("interaction_rate"))
    return out.orderBy(*order_spec(["interaction_rate"], ["category_name"]))


def category_disabled_share(v: DataFrame) -> DataFrame:
    """Percentages of videos with comments and with ratings disabled, per category."""
    out = _grouped(
        v,
        "category_name",
        flag_percentage("comments_disabled").alias("comments_disabled_percentage"),
        flag_percentage("ratings_disabled").alias("ratings_disabled_percentage"),
    )
    return out.orderBy(
        *order_spec(
            ["comments_disabled_percentage", "ratings_disabled_percentage"], ["category_name"]
        )
    )


def category_days_to_trend(v: DataFrame) -> DataFrame:
    """Mean days from publication to first trending day per category, quickest first."""
    out = _grouped(
        v, "category_name", rounded_average("days_to_trend").alias("average_days_to_trend")
    )
    return out.orderBy(*order_spec([], ["average_days_to_trend", "category_name"]))


# --- channels (identified by display name) --------------------------------


def channel_top_video_count(v: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k channels with the most videos."""
    out = _grouped(v, "channel_title", F.count(F.lit(1)).alias("total_trending_videos"))
    return top_k(out, k, ["total_trending_videos"], ["channel_title"])


def channel_top_total_views(v: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k channels with the most total views."""
    out = _grouped(v, "channel_title", F.sum("view_count").alias("total_views"))
    return top_k(out, k, ["total_views"], ["channel_title"])


def channel_top_average_views(v: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k channels with the highest mean views (no minimum video count)."""
    out = _grouped(v, "channel_title", rounded_average("view_count").alias("average_views"))
    return top_k(out, k, ["average_views"], ["channel_title"])


def channel_top_interaction_rate(v: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k channels with the highest pooled interaction rate."""
    out = _grouped(v, "channel_title", pooled_interaction_rate().alias("interaction_rate"))
    return top_k(out, k, ["interaction_rate"], ["channel_title"])


def channel_category_counts(v: DataFrame) -> DataFrame:
    """Distinct category names per channel, as a two-level aggregate (no Expand)."""
    pairs = v.select("channel_title", "category_name").distinct()
    return pairs.groupBy("channel_title").agg(F.count(F.lit(1)).alias("total_categories"))


def channel_top_category_diversity(v: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k channels whose videos span the most categories."""
    return top_k(channel_category_counts(v), k, ["total_categories"], ["channel_title"])


# --- videos ---------------------------------------------------------------


def video_top_views(v: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most viewed videos."""
    return top_k(v.select("video_id", "video_title", "view_count"), k, ["view_count"], ["video_id"])


def video_top_days_trending(v: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k videos with the longest inclusive trending span."""
    out = v.select("video_id", "video_title", "days_trending")
    return top_k(out, k, ["days_trending"], ["video_id"])


def video_top_interaction_rate(v: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k videos with the highest per-video interaction rate."""
    out = v.select("video_id", "video_title", interaction_rate().alias("interaction_rate"))
    return top_k(out, k, ["interaction_rate"], ["video_id"])


def video_comments_disabled_share(v: DataFrame) -> DataFrame:
    """Percentage of videos with comments disabled."""
    return v.agg(flag_percentage("comments_disabled").alias("comments_disabled_percentage"))


def video_ratings_disabled_share(v: DataFrame) -> DataFrame:
    """Percentage of videos with ratings disabled."""
    return v.agg(flag_percentage("ratings_disabled").alias("ratings_disabled_percentage"))


# --- languages ------------------------------------------------------------


def language_video_count(v: DataFrame) -> DataFrame:
    """Videos per detected language, most first."""
    out = _grouped(v, "language", F.count(F.lit(1)).alias("total_trending_videos"))
    return out.orderBy(*order_spec(["total_trending_videos"], ["language"]))


def language_average_views(v: DataFrame) -> DataFrame:
    """Mean views per video for each language, highest first."""
    out = _grouped(v, "language", rounded_average("view_count").alias("average_views"))
    return out.orderBy(*order_spec(["average_views"], ["language"]))


def language_interaction_rate(v: DataFrame) -> DataFrame:
    """Pooled interaction rate per language, highest first."""
    out = _grouped(v, "language", pooled_interaction_rate().alias("interaction_rate"))
    return out.orderBy(*order_spec(["interaction_rate"], ["language"]))


def language_category_views(v: DataFrame) -> DataFrame:
    """Videos and total views for every (language, category) pair present."""
    return v.groupBy("language", "category_name").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("total_views")
    )


def language_top_category(v: DataFrame) -> DataFrame:
    """Per language, the category with the most total views (ties: smallest name)."""
    pairs = v.groupBy("language", "category_name").agg(F.sum("view_count").alias("total_views"))
    return best_per_group(pairs, "language", "total_views", "category_name").select(
        "language", "category_name", "total_views"
    )


def language_top_channel(v: DataFrame) -> DataFrame:
    """Per language, the channel with the most total views (ties: smallest name)."""
    pairs = v.groupBy("language", "channel_title").agg(F.sum("view_count").alias("total_views"))
    return best_per_group(pairs, "language", "total_views", "channel_title").select(
        "language", "channel_title", "total_views"
    )


# --- time -----------------------------------------------------------------


def trending_by_year(v: DataFrame) -> DataFrame:
    """Videos by the UTC year of their first trending day, years ascending."""
    out = _grouped(
        v,
        utc_year("first_trending_date").alias("trending_year"),
        F.count(F.lit(1)).alias("total_trending_videos"),
    )
    return out.orderBy("trending_year")


def weekday_video_count(v: DataFrame) -> DataFrame:
    """Videos by publication weekday (UTC), most first."""
    out = _grouped(
        v, weekday_name("published_at").alias("weekday"), F.count(F.lit(1)).alias("total_videos")
    )
    return out.orderBy(*order_spec(["total_videos"], ["weekday"]))


def weekday_interaction_rate(v: DataFrame) -> DataFrame:
    """Pooled interaction rate by publication weekday, highest first."""
    out = _grouped(
        v,
        weekday_name("published_at").alias("weekday"),
        pooled_interaction_rate().alias("interaction_rate"),
    )
    return out.orderBy(*order_spec(["interaction_rate"], ["weekday"]))


def average_days_to_trend(v: DataFrame) -> DataFrame:
    """Overall mean days from publication to first trending day."""
    return v.agg(rounded_average("days_to_trend").alias("average_days_to_trend"))


def days_to_trend_histogram(v: DataFrame) -> DataFrame:
    """Number of videos for each days-to-trend value."""
    return v.groupBy("days_to_trend").agg(F.count(F.lit(1)).alias("videos"))


def weekday_category_rates(v: DataFrame) -> DataFrame:
    """Videos and pooled interaction rate for every (category, publication weekday) present."""
    return v.groupBy("category_name", weekday_name("published_at").alias("weekday")).agg(
        F.count(F.lit(1)).alias("videos"), pooled_interaction_rate().alias("interaction_rate")
    )


def category_best_weekday(v: DataFrame) -> DataFrame:
    """Per category, every publication weekday whose exact pooled rate is the category's highest.

    Rates are compared exactly, as fractions, by cross-multiplication: weekdays
    equal only after rounding do not tie, weekdays with identical fractions do.
    Each category has at most seven weekday rows, so gathering them into one
    array per category is bounded regardless of data size.
    """
    num, den = pooled_interaction_sums()
    cells = v.groupBy("category_name", weekday_name("published_at").alias("weekday")).agg(
        num.alias("n"), den.alias("d")
    )
    # Normalise so the denominator is non-negative; the sign moves to the numerator.
    cells = cells.select(
        "category_name",
        "weekday",
        F.when(F.col("d") < 0, -F.col("n")).otherwise(F.col("n")).cast("decimal(38,0)").alias("n"),
        F.abs(F.col("d")).cast("decimal(38,0)").alias("d"),
    )
    per_category = cells.groupBy("category_name").agg(
        F.collect_list(F.struct("n", "d", "weekday")).alias("cells")
    )

    def greater(x: Column, y: Column) -> Column:
        # x > y as fractions; a zero denominator (undefined rate) is below everything.
        return (x["d"] != 0) & ((y["d"] == 0) | (x["n"] * y["d"] > y["n"] * x["d"]))

    def same(x: Column, y: Column) -> Column:
        return ((x["d"] == 0) & (y["d"] == 0)) | (
            (x["d"] != 0) & (y["d"] != 0) & (x["n"] * y["d"] == y["n"] * x["d"])
        )

    best = F.aggregate(
        "cells", F.col("cells")[0], lambda acc, x: F.when(greater(x, acc), x).otherwise(acc)
    )
    winners = F.filter("cells", lambda x: same(x, F.col("_best")))
    out = per_category.withColumn("_best", best).select(
        "category_name", F.explode(winners).alias("w")
    )
    return out.select(
        "category_name",
        F.col("w.weekday").alias("weekday"),
        round_ratio(F.col("w.n"), F.col("w.d"), factor=100).alias("interaction_rate"),
    )


def interaction_rate_by_dislike_era(v: DataFrame) -> DataFrame:
    """Per category and era (before / after 2021-11-10 UTC by first trending day): videos and rates."""
    cutoff = instant_literal(DISLIKE_CUTOFF_TEXT)
    era = F.when(F.col("first_trending_date") < cutoff, F.lit("before")).otherwise(F.lit("after"))
    return v.groupBy("category_name", era.alias("era")).agg(
        F.count(F.lit(1)).alias("videos"),
        pooled_interaction_rate().alias("interaction_rate"),
        pooled_interaction_rate(include_dislikes=False).alias("rate_without_dislikes"),
    )


def category_year_report(v: DataFrame) -> DataFrame:
    """Per (first-trending year, category): videos, total views and pooled rate."""
    return v.groupBy(utc_year("first_trending_date").alias("trending_year"), "category_name").agg(
        F.count(F.lit(1)).alias("total_trending_videos"),
        F.sum("view_count").alias("total_views"),
        pooled_interaction_rate().alias("interaction_rate"),
    )


def top_videos_per_category(v: DataFrame, n: int = 5) -> DataFrame:
    """The n most viewed videos within each category, numbered by position."""
    ranked = first_n_per_group(
        v.select("category_name", "video_id", "video_title", "view_count"),
        "category_name",
        n,
        order_spec(["view_count"], ["video_id"]),
    )
    return ranked.select("category_name", "position", "video_id", "video_title", "view_count")
