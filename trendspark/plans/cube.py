"""One small table with the totals of every dashboard selection.

It has a row for each choice of one value or all of them in three dimensions. Its
size depends on how many years, categories and languages there are, not on how
many videos, so a dashboard can answer any filter from it at once.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import interactions, round_ratio
from ..functions.timestamps import utc_year

DIMENSIONS = ["trending_year", "category_name", "language"]
#: What adds up over rows that share no video; channels do not.
TOTALS = [
    "videos",
    "views",
    "interactions",
    "comments_disabled_videos",
    "ratings_disabled_videos",
    "total_days_to_trend",
]


def dashboard_cube(v: DataFrame) -> DataFrame:
    """Totals per choice of one trending year, category and language, or all of them (null)."""
    videos = v.withColumn("trending_year", utc_year("first_trending_date"))
    return videos.cube(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_distinct("channel_title").alias("channels"),
        F.sum("view_count").alias("views"),
        F.sum(interactions()).alias("interactions"),
        F.count_if("comments_disabled").alias("comments_disabled_videos"),
        F.count_if("ratings_disabled").alias("ratings_disabled_videos"),
        F.sum("days_to_trend").cast("long").alias("total_days_to_trend"),
    )


def selection_overview(
    cube: DataFrame,
    years: Collection[int] = (),
    categories: Collection[str] = (),
    languages: Collection[str] = (),
) -> DataFrame:
    """The headline totals of any selection, from the cube alone; an empty set places no restriction.

    They equal `report_overview` over the videos of the selection. A channel can have
    videos in several years, categories or languages, so `total_channels` is null if
    more than one value of a dimension is chosen.
    """
    chosen = [sorted(set(values)) for values in (years, categories, languages)]
    rows = [F.col(name).isin(values) if values else F.col(name).isNull() for name, values in zip(DIMENSIONS, chosen)]
    single = all(len(values) < 2 for values in chosen)
    sums = cube.where(reduce(lambda a, b: a & b, rows)).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in TOTALS], F.coalesce(F.sum("channels"), F.lit(0)).alias("channels")
    )
    return sums.select(
        F.col("videos").alias("total_videos"),
        F.when(F.lit(single), F.col("channels")).alias("total_channels"),
        F.when(F.col("videos") > 0, F.col("views")).alias("total_views"),
        round_ratio("interactions", "views", factor=100).alias("interaction_rate"),
        round_ratio("comments_disabled_videos", "videos", factor=100).alias("comments_disabled_percentage"),
        round_ratio("ratings_disabled_videos", "videos", factor=100).alias("ratings_disabled_percentage"),
        round_ratio("total_days_to_trend", "videos").alias("average_days_to_trend"),
    )
