"""Dashboard datasets: a slice of the videos table and one-pass report tables.

Each report computes all of its measures in a single aggregate per grain, so a
page of the dashboard costs one scan of the videos table (or of a slice of it),
and every value equals the single-measure query it repeats.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import (
    flag_percentage,
    pooled_interaction_rate,
    pooled_interaction_sums,
    round_ratio,
    rounded_average,
)
from ..functions.timestamps import utc_year


def report_filter(
    v: DataFrame,
    years: Iterable[int] = (),
    categories: Iterable[str] = (),
    languages: Iterable[str] = (),
) -> DataFrame:
    """Videos whose first-trending year (UTC), category and language are in the given sets.

    An empty set places no restriction.
    """
    cond = F.lit(True)
    years, categories, languages = list(years), list(categories), list(languages)
    if years:
        cond = cond & utc_year("first_trending_date").isin(years)
    if categories:
        cond = cond & F.col("category_name").isin(categories)
    if languages:
        cond = cond & F.col("language").isin(languages)
    return v.filter(cond)


def report_overview(v: DataFrame) -> DataFrame:
    """One row of headline totals."""
    return v.agg(
        F.count("video_title").alias("total_videos"),
        F.count_distinct("channel_title").alias("total_channels"),
        F.count_distinct("category_name").alias("total_categories"),
        F.count_distinct("language").alias("total_languages"),
        F.sum("view_count").alias("total_views"),
        pooled_interaction_rate().alias("interaction_rate"),
        flag_percentage("comments_disabled").alias("comments_disabled_percentage"),
        flag_percentage("ratings_disabled").alias("ratings_disabled_percentage"),
        rounded_average("days_to_trend").alias("average_days_to_trend"),
    )


def report_categories(v: DataFrame) -> DataFrame:
    """One row per category with every category measure."""
    return v.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("total_trending_videos"),
        F.sum("view_count").alias("total_views"),
        rounded_average("view_count").alias("average_views"),
        pooled_interaction_rate().alias("interaction_rate"),
        flag_percentage("comments_disabled").alias("comments_disabled_percentage"),
        flag_percentage("ratings_disabled").alias("ratings_disabled_percentage"),
        rounded_average("days_to_trend").alias("average_days_to_trend"),
    )


def report_channels(v: DataFrame) -> DataFrame:
    """One row per channel (every channel) with every channel measure.

    Distinct categories are counted by first aggregating per (channel, category)
    and then per channel, which keeps both steps as partial hash aggregates.
    """
    num, _ = pooled_interaction_sums()
    pairs = v.groupBy("channel_title", "category_name").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").alias("views"),
        num.alias("interactions"),
    )
    per_channel = pairs.groupBy("channel_title").agg(
        F.sum("videos").alias("total_trending_videos"),
        F.sum("views").alias("total_views"),
        F.sum("interactions").alias("interactions"),
        F.count(F.lit(1)).alias("total_categories"),
    )
    return per_channel.select(
        "channel_title",
        "total_trending_videos",
        "total_views",
        round_ratio("total_views", "total_trending_videos").alias("average_views"),
        round_ratio("interactions", "total_views", factor=100).alias("interaction_rate"),
        "total_categories",
    )


def report_languages(v: DataFrame) -> DataFrame:
    """One row per language: videos, mean views, pooled rate and the leading category.

    One pass: videos are first aggregated per (language, category) with every
    sum the report needs, then per language, where the totals are re-summed and
    the leading category is the min of (-views, name).
    """
    num, _ = pooled_interaction_sums()
    cells = v.groupBy("language", "category_name").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").alias("views"),
        num.alias("interactions"),
    )
    per_language = cells.groupBy("language").agg(
        F.sum("videos").alias("total_trending_videos"),
        F.sum("views").alias("views"),
        F.sum("interactions").alias("interactions"),
        F.min(F.struct((-F.col("views")).alias("neg"), F.col("category_name").alias("name"))).alias("top"),
    )
    return per_language.select(
        "language",
        "total_trending_videos",
        round_ratio("views", "total_trending_videos").alias("average_views"),
        round_ratio("interactions", "views", factor=100).alias("interaction_rate"),
        F.col("top.name").alias("top_category"),
        (-F.col("top.neg")).alias("top_category_views"),
    )
