"""Channels by id, category trends by month, and the daily growth of videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import pooled_interaction_sums, round_ratio
from ..functions.timestamps import parse_instant, utc_date


def channel_ids(raw: DataFrame) -> DataFrame:
    """Per video: the channel id of its earliest snapshot that has one, ties to the lesser id."""
    rows = raw.select("video_id", parse_instant("trending_date").alias("day"), "channelId")
    rows = rows.where("day is not null and channelId is not null")
    first = rows.groupBy("video_id").agg(F.min(F.struct("day", "channelId")).alias("first"))
    return first.select("video_id", F.col("first.channelId").alias("channel_id"))


def channel_id_report(v: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per channel id with the measures of `report_channels`; videos without an id share a row.

    Channels that share a display name stay apart, and one that changed its name
    is one row, under the name of its latest video.
    """
    num, _ = pooled_interaction_sums()
    cells = (
        v.join(channel_ids(raw), "video_id", "left")
        .groupBy("channel_id", "category_name")
        .agg(
            F.count(F.lit(1)).alias("videos"),
            F.sum("view_count").alias("views"),
            num.alias("interactions"),
            F.max(F.struct("last_trending_date", "video_id", "channel_title")).alias("latest"),
        )
    )
    channels = cells.groupBy("channel_id").agg(
        F.max("latest")["channel_title"].alias("channel_title"),
        F.sum("videos").alias("total_trending_videos"),
        F.sum("views").alias("total_views"),
        F.sum("interactions").alias("interactions"),
        F.count(F.lit(1)).alias("total_categories"),
    )
    return channels.select(
        "channel_id",
        "channel_title",
        "total_trending_videos",
        "total_views",
        round_ratio("total_views", "total_trending_videos").alias("average_views"),
        round_ratio("interactions", "total_views", factor=100).alias("interaction_rate"),
        "total_categories",
    )


def category_month_trend(v: DataFrame) -> DataFrame:
    """Videos, views and pooled interaction rate per category and month of first trending, without gaps."""
    num, _ = pooled_interaction_sums()
    month = F.trunc(utc_date("first_trending_date"), "month")
    cells = v.groupBy("category_name", month.alias("trending_month")).agg(
        F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("total_views"), num.alias("interactions")
    )
    first, last = cells.agg(F.min("trending_month"), F.max("trending_month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = cells.select("category_name").distinct().withColumn("trending_month", F.explode(months))
    return grid.join(cells, ["category_name", "trending_month"], "left").select(
        "category_name",
        "trending_month",
        F.coalesce("videos", F.lit(0)).cast("long").alias("videos"),
        F.coalesce("total_views", F.lit(0)).cast("long").alias("total_views"),
        round_ratio("interactions", "total_views", factor=100).alias("interaction_rate"),
    )


def video_growth_rates(k: DataFrame) -> DataFrame:
    """Growth in views of each video from one trending day to the next one it is listed on."""
    days = k.groupBy("video_id", utc_date("trending_date").alias("trending_day")).agg(F.max("view_count").alias("views"))
    in_order = Window.partitionBy("video_id").orderBy("trending_day")
    before = days.withColumn("before", F.lag(F.struct("trending_day", "views")).over(in_order)).where("before is not null")
    since = F.date_diff("trending_day", F.col("before.trending_day"))
    gained = F.col("views") - F.col("before.views")
    return before.select(
        "video_id",
        "trending_day",
        "views",
        since.alias("days_since_previous"),
        gained.alias("views_gained"),
        (gained / since).alias("views_gained_per_day"),
        (100 * (gained / since) / F.col("before.views")).alias("daily_growth_percentage"),
    )
