"""What changed over time: versions of videos, returning channels, restated deliveries; and the reach of tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import pooled_interaction_rate
from ..functions.timestamps import utc_date
from ..operators.cleaning import trim_text
from ..schemas import COUNTER_COLUMNS

ATTRIBUTES = ["video_title", "channel_title", "category_id", "comments_disabled", "ratings_disabled"]


def video_attribute_history(k: DataFrame) -> DataFrame:
    """One row per version of a video's title, channel name, category and flags, with the days it was valid.

    A day's last snapshot speaks for the day. Days off the list end no version.
    """
    day = utc_date("trending_date").alias("day")
    days = k.groupBy("video_id", day).agg(F.max(F.struct("trending_date", "view_count", *ATTRIBUTES)).alias("last"))
    states = days.select("video_id", "day", F.struct(*[F.col("last")[c].alias(c) for c in ATTRIBUTES]).alias("state"))
    in_order = Window.partitionBy("video_id").orderBy("day")
    before = F.lag("state").over(in_order)
    changes = states.withColumn("same", before.eqNullSafe(F.col("state"))).where("not same")
    return changes.select(
        "video_id",
        F.row_number().over(in_order).alias("version"),
        "state.*",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"),
    )


def title_change_effect(k: DataFrame) -> DataFrame:
    """Views gained per day under the title before and after each change of a video's title.

    A day's last snapshot gives the day's title, without white space around it. Views
    gained on the way from one title to the next count for neither; a title that held
    for one day has no rate.
    """
    named = trim_text(k, ["video_title"], all_whitespace=True)
    last = F.max(F.struct("trending_date", "view_count", "video_title"))["video_title"]
    days = named.groupBy("video_id", utc_date("trending_date").alias("day")).agg(
        last.alias("title"), F.max("view_count").alias("views")
    )
    in_order = Window.partitionBy("video_id").orderBy("day")
    changed = F.lag("title").over(in_order) != F.col("title")
    runs = days.withColumn("changed", F.coalesce(changed, F.lit(False)).cast("int")).withColumn("run", F.sum("changed").over(in_order))
    span = F.date_diff(F.max("day"), F.min("day"))
    gained = F.max_by("views", "day") - F.min_by("views", "day")
    rates = runs.groupBy("video_id", "run").agg(
        F.min("day").alias("changed_on"), F.first("title").alias("new_title"), (gained / F.nullif(span, F.lit(0))).alias("new_views_per_day")
    )
    before = Window.partitionBy("video_id").orderBy("run")
    return rates.select(
        "video_id",
        "changed_on",
        F.lag("new_title").over(before).alias("old_title"),
        "new_title",
        F.lag("new_views_per_day").over(before).alias("old_views_per_day"),
        "new_views_per_day",
        "run",
    ).where("run > 0").drop("run")


def category_trending_survival(v: DataFrame) -> DataFrame:
    """Share of a category's videos that stay listed for longer than each number of days.

    Videos still listed on the last day of the data have not ended: they count for as
    long as they have been seen and then leave the estimate (Kaplan and Meier).
    """
    day = utc_date("last_trending_date")
    ended = day < F.lit(v.agg(F.max(day)).first()[0]).cast("date")
    stays = v.groupBy("category_name", F.col("days_trending").alias("days")).agg(
        F.count(F.lit(1)).alias("videos"), F.count_if(ended).alias("ended")
    )
    longer = Window.partitionBy("category_name").orderBy(F.desc("days"))
    so_far = Window.partitionBy("category_name").orderBy("days")
    left = stays.withColumn("at_risk", F.sum("videos").over(longer))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far)
    return left.select("category_name", "days", "at_risk", "ended", survival.alias("survival"))


def video_tags(rows: DataFrame) -> DataFrame:
    """Each tag of each video once, in lower case and without quotes, from snapshots that still have their tags."""
    tag = F.btrim(F.lower("piece"), F.lit(' "'))
    pieces = rows.select("video_id", F.explode(F.split("tags", r"\|")).alias("piece"))
    return pieces.select("video_id", tag.alias("tag")).where("tag not in ('', '[none]')").distinct()


def tag_report(v: DataFrame, rows: DataFrame) -> DataFrame:
    """Videos, views and pooled interaction rate of every tag, in whatever case or quotes it was written.

    rows: the snapshots that the videos were built from, while they still have their tags.
    """
    return video_tags(rows).join(v, "video_id").groupBy("tag").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").alias("total_views"),
        pooled_interaction_rate().alias("interaction_rate"),
    )


def channel_cohort_retention(v: DataFrame) -> DataFrame:
    """How many of the channels that first trended in a month trended again in each later month."""
    month = F.trunc(utc_date("first_trending_date"), "month")
    active = v.select("channel_title", month.alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("channel_title"))
    since = lambda later: F.months_between(later, "cohort_month").cast("int")
    cells = (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since("month").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    latest = F.lit(v.agg(F.max(month)).first()[0]).cast("date")
    sizes = cells.where("months_since = 0").select("cohort_month", F.col("active").alias("channels"))
    grid = sizes.withColumn("months_since", F.explode(F.sequence(F.lit(0), since(latest))))
    active_channels = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "channels",
        active_channels.alias("active_channels"),
        (active_channels / F.col("channels")).alias("retention"),
    )


def reconcile_delivery(held: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each video's days in the span of a delivery: added, missing, restated or unchanged, and by how much.

    Both tables are cleaned snapshots. They are put under each other and grouped
    once, which takes one shuffle where a join would take two.
    """
    day = utc_date("trending_date")
    rows = [t.select("video_id", day.alias("trending_day"), *COUNTER_COLUMNS) for t in (held, delivered)]
    first, last = rows[1].agg(F.min("trending_day"), F.max("trending_day")).first()
    both = rows[0].withColumn("new", F.lit(False)).unionByName(rows[1].withColumn("new", F.lit(True)))
    both = both.where(F.col("trending_day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    counters = [F.max(F.when(F.col("new") == new, F.col(c))).alias(f"{c}_{new}") for c in COUNTER_COLUMNS for new in (False, True)]
    days = both.groupBy("video_id", "trending_day").agg(F.min("new").alias("only_new"), F.max("new").alias("any_new"), *counters)
    changes = {c: F.col(f"{c}_True") - F.col(f"{c}_False") for c in COUNTER_COLUMNS}
    unchanged = F.lit(True)
    for change in changes.values():
        unchanged &= change == 0
    status = F.when(F.col("only_new"), "added").when(~F.col("any_new"), "missing").when(unchanged, "unchanged")
    names = ["view_change", "like_change", "dislike_change", "comment_change"]
    return days.select(
        "video_id",
        "trending_day",
        status.otherwise("restated").alias("status"),
        *[change.alias(name) for name, change in zip(names, changes.values(), strict=True)],
    )
