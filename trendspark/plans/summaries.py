"""Small summaries per month or day that answer questions about any period without the videos.

Sets of channels are kept as theta sketches, which can be united, intersected and
subtracted; view counts as KLL sketches, which can be merged and asked for
quantiles. A summary has a bounded size, however many videos it stands for.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import utc_date

#: Base-2 logarithm of the hashes a set keeps: errors are about 0.8% of all channels in both periods.
SET_SIZE = 14
#: Size of a quantile sketch: ranks are off by about 0.3% of the videos.
QUANTILE_SIZE = 1000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def monthly_channels(v: DataFrame) -> DataFrame:
    """One summary of the channels active in each UTC month: those with a video that first trended in it."""
    month = F.trunc(utc_date("first_trending_date"), "month").alias("month")
    return v.groupBy(month).agg(F.theta_sketch_agg("channel_title", SET_SIZE).alias("channels"))


def _compared(earlier: str, later: str) -> dict[str, Column]:
    estimates = {
        "shared_channels": F.theta_intersection(earlier, later),
        "lost_channels": F.theta_difference(earlier, later),
        "new_channels": F.theta_difference(later, earlier),
    }
    return {name: F.theta_sketch_estimate(sketch).cast("double") for name, sketch in estimates.items()}


def compare_periods(summaries: DataFrame, earlier: Collection[date], later: Collection[date]) -> DataFrame:
    """Estimate how many channels two sets of months share, lose and gain; one row, null for a set without channels."""
    sides = {"earlier": list(earlier), "later": list(later)}
    unions = [F.theta_union_agg(F.when(F.col("month").isin(months), F.col("channels")), SET_SIZE).alias(side) for side, months in sides.items()]
    return summaries.agg(*unions).select(*[c.alias(name) for name, c in _compared("earlier", "later").items()])


def channel_overlap(summaries: DataFrame) -> DataFrame:
    """The same for every two months that have active channels."""
    last = summaries.agg(F.max("month")).first()[0]
    later = F.sequence(F.add_months("month", 1), F.lit(last).cast("date"), F.expr("interval 1 month"))
    pairs = summaries.where(F.col("month") < F.lit(last)).select("month", F.explode(later).alias("later_month"))
    after = summaries.select(F.col("month").alias("later_month"), F.col("channels").alias("later"))
    both = pairs.join(after, "later_month").join(summaries, "month")
    return both.select("month", "later_month", *[c.alias(name) for name, c in _compared("channels", "later").items()])


def daily_views(v: DataFrame) -> DataFrame:
    """One summary of the view counts of the videos that first trended on each UTC day."""
    day = utc_date("first_trending_date").alias("day")
    return v.groupBy(day).agg(
        F.count(F.lit(1)).alias("videos"), F.kll_sketch_agg_bigint("view_count", F.lit(QUANTILE_SIZE)).alias("views")
    )


def _quartiles(sketch: str) -> list[Column]:
    """Quartiles from a merged sketch; null where there are no videos."""
    known = F.when(F.col("videos") > 0, F.col(sketch))
    return [F.kll_sketch_get_quantile_bigint(known, F.lit(q)).cast("double").alias(name) for name, q in QUARTILES.items()]


def view_quartiles(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Videos and approximate quartiles of views over a range of days, both ends included; one row."""
    merged = summaries.where(F.col("day").between(first, last)).agg(
        F.coalesce(F.sum("videos"), F.lit(0)).alias("videos"), F.kll_merge_agg_bigint("views", F.lit(QUANTILE_SIZE)).alias("merged")
    )
    return merged.select("videos", *_quartiles("merged"))


def rolling_view_quartiles(summaries: DataFrame, days: int = 28) -> DataFrame:
    """The same for each day from the first to the last, over that day and those before it, `days` in all."""
    first, last = summaries.agg(F.min("day"), F.max("day")).first()
    first, last = [F.lit(day).cast("date") for day in (first, last)]
    until = F.least(F.date_add("day", days - 1), last)
    ranges = summaries.withColumn("trending_day", F.explode(F.sequence("day", until)))
    merged = ranges.groupBy("trending_day").agg(
        F.sum("videos").alias("videos"), F.kll_merge_agg_bigint("views", F.lit(QUANTILE_SIZE)).alias("merged")
    )
    every = summaries.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("trending_day")).where("trending_day is not null")
    found = every.join(merged, "trending_day", "left").withColumn("videos", F.coalesce("videos", F.lit(0)).cast("long"))
    return found.select("trending_day", "videos", *_quartiles("merged"))
