"""Data-quality checks, the one-pass audit, quarantine of rejected rows, and per-video series checks.

Checks over cleaned snapshots take K (`clean_snapshots`) or K0 (before zero-view
rows are dropped) and are single aggregates: counting violations instead of
`bool_and`, so an empty input passes rather than yielding null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import round_ratio
from ..functions.timestamps import instant_literal, is_bad_instant_text, is_midnight, parse_instant, utc_date
from ..operators.cleaning import UNICODE_WHITESPACE, strip_chars
from ..operators.lookup import flatten_categories
from ..operators.reshape import stack_rows
from ..schemas import COUNTER_COLUMNS, KEPT_SNAPSHOT_COLUMNS
from ..session import scratch_path
from ..sources.sinks import write_table
from .videos import DISLIKE_CUTOFF_TEXT, TIMESTAMP_COLUMNS, complete_rows, finish_cleaning


def quality_zero_view_rows(k0: DataFrame) -> DataFrame:
    """Cleaned snapshots with zero views (as they are before removal)."""
    return k0.filter(F.col("view_count") == 0).select(
        "video_id",
        "video_title",
        "channel_title",
        "published_at",
        "trending_date",
        "likes",
        "dislikes",
        "comment_count",
    )


def quality_dislike_cutoff(k: DataFrame) -> DataFrame:
    """How zero dislikes concentrate on or after the cutoff day."""
    post = F.col("trending_date") >= instant_literal(DISLIKE_CUTOFF_TEXT)
    zero = F.col("dislikes") == 0
    counts = k.agg(
        F.count_if(post).alias("post_cutoff_rows"),
        F.count_if(post & zero).alias("zero_dislikes_after"),
        F.count_if(zero).alias("zero_dislike_rows"),
    )
    return counts.select(
        "post_cutoff_rows",
        "zero_dislikes_after",
        "zero_dislike_rows",
        round_ratio("zero_dislikes_after", "post_cutoff_rows", factor=100).alias("pct_zero_of_post"),
        round_ratio("zero_dislikes_after", "zero_dislike_rows", factor=100).alias("pct_post_of_zero"),
    )


def quality_zero_comment_breakdown(k: DataFrame) -> DataFrame:
    """Zero-comment rows counted per comments_disabled value."""
    return (
        k.filter(F.col("comment_count") == 0)
        .groupBy("comments_disabled")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quality_timestamp_order(k: DataFrame) -> DataFrame:
    """Rows published later than their trending timestamp (full instants)."""
    return k.filter(F.col("published_at") > F.col("trending_date")).select(
        "video_id", "video_title", "published_at", "trending_date"
    )


def quality_midnight_check(k: DataFrame) -> DataFrame:
    """How many trending timestamps are not midnight UTC, and whether all are."""
    counts = k.agg(F.count_if(~is_midnight("trending_date")).alias("not_midnight"))
    return counts.select("not_midnight", (F.col("not_midnight") == 0).alias("all_midnight"))


def quality_date_order(k: DataFrame) -> DataFrame:
    """Publication-after-trending violations by UTC date and by instant."""
    return k.agg(
        F.count_if(utc_date("published_at") > utc_date("trending_date")).alias("violations"),
        F.count_if(F.col("published_at") > F.col("trending_date")).alias("timestamp_violations"),
    )


def quality_engagement_bounds(k: DataFrame) -> DataFrame:
    """For likes, comment_count and dislikes: rows where views are below the counter."""
    cols = ["likes", "comment_count", "dislikes"]
    wide = k.agg(*[F.count_if(F.col("view_count") < F.col(c)).alias(c) for c in cols])
    rows = [(c, [F.col(c), F.col(c) == 0]) for c in cols]
    return wide.select(stack_rows(rows, ["column_name", "violations", "holds"]))


# --- the audit -------------------------------------------------------------------


def quality_audit(raw: DataFrame, category_doc: DataFrame) -> DataFrame:
    """Every cleaning-stage check with its violation count, rows checked and pass or fail.

    All snapshot checks come from one grouped pass: raw rows are grouped by their
    13 kept (parsed) columns with a copy count, a partially aggregated shuffle, and
    every stage of the cleaning is a filter over those groups.
    """
    parsed = raw.select(*KEPT_SNAPSHOT_COLUMNS).withColumns(
        {c: parse_instant(c) for c in TIMESTAMP_COLUMNS}
    )
    groups = parsed.groupBy(*KEPT_SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    complete = F.lit(True)
    for c in KEPT_SNAPSHOT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    copies = F.col("copies")
    in_k = complete & (F.col("view_count") != 0)

    def untrimmed(c: str) -> Column:
        return complete & (F.col(c) != strip_chars(F.col(c), UNICODE_WHITESPACE))

    wide = groups.agg(
        F.sum(copies).alias("raw_rows"),
        F.sum(F.when(~complete, copies)).alias("null_rows"),
        F.sum(F.when(complete, copies)).alias("complete_rows"),
        F.count_if(complete).alias("distinct_rows"),
        F.count_if(untrimmed("title")).alias("untrimmed_title"),
        F.count_if(untrimmed("channelTitle")).alias("untrimmed_channel"),
        F.count_if(complete & (F.col("view_count") == 0)).alias("zero_views"),
        F.count_if(in_k).alias("k_rows"),
        F.count_if(in_k & (F.col("publishedAt") > F.col("trending_date"))).alias("pub_after"),
        F.count_if(in_k & ~is_midnight("trending_date")).alias("not_midnight"),
        F.count_if(in_k & (utc_date("publishedAt") > utc_date("trending_date"))).alias("date_after"),
        F.count_if(in_k & (F.col("view_count") < F.col("likes"))).alias("likes_above"),
        F.count_if(in_k & (F.col("view_count") < F.col("dislikes"))).alias("dislikes_above"),
        F.count_if(in_k & (F.col("view_count") < F.col("comment_count"))).alias("comments_above"),
    )
    z = F.lit(0).cast("long")

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), z).cast("long")

    checks = [
        ("null_rows", n("null_rows"), n("raw_rows")),
        ("duplicate_rows", n("complete_rows") - n("distinct_rows"), n("complete_rows")),
        ("untrimmed_title", n("untrimmed_title"), n("distinct_rows")),
        ("untrimmed_channel", n("untrimmed_channel"), n("distinct_rows")),
        ("zero_views", n("zero_views"), n("distinct_rows")),
        ("published_after_trending", n("pub_after"), n("k_rows")),
        ("trending_not_midnight", n("not_midnight"), n("k_rows")),
        ("published_date_after_trending_date", n("date_after"), n("k_rows")),
        ("likes_above_views", n("likes_above"), n("k_rows")),
        ("dislikes_above_views", n("dislikes_above"), n("k_rows")),
        ("comments_above_views", n("comments_above"), n("k_rows")),
    ]
    snapshot_checks = wide.select(
        stack_rows([(name, [v, r]) for name, v, r in checks], ["check", "violations", "rows_checked"])
    )
    ids = flatten_categories(category_doc).groupBy("category_id").agg(F.count(F.lit(1)).alias("c"))
    lookup_check = ids.agg(
        F.lit("duplicate_category_ids").alias("check"),
        F.coalesce(F.sum(F.col("c") - 1), z).cast("long").alias("violations"),
        F.coalesce(F.sum("c"), z).cast("long").alias("rows_checked"),
    )
    out = snapshot_checks.unionByName(lookup_check)
    return out.withColumn("passed", F.col("violations") == 0)


# --- quarantine --------------------------------------------------------------------

REASONS = ("bad_timestamp", "missing_value", "duplicate", "zero_views")


def count_copies(valid: DataFrame) -> DataFrame:
    """Each distinct row with its number of `copies` in each input partition (`part`).

    Copies are counted where they are read, so a heavily repeated row is spread
    over as many tasks as it has input partitions.
    """
    return valid.groupBy(*KEPT_SNAPSHOT_COLUMNS, F.spark_partition_id().alias("part")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def split_copies(counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows, and every surplus copy, from the counts of `count_copies`."""

    def beyond_first(counts: DataFrame, n: str) -> DataFrame:
        more = counts.filter(F.col(n) > 1)
        return more.select(*KEPT_SNAPSHOT_COLUMNS, F.explode(F.sequence(F.lit(2), F.col(n)))).drop("col")

    distinct = counted.groupBy(*KEPT_SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("places"))
    surplus = beyond_first(counted, "copies").unionByName(beyond_first(distinct, "places"))
    return distinct.drop("places"), surplus


def quarantine_reason() -> Column:
    """Reason a raw row is rejected before deduplication, or null: bad_timestamp, then missing_value."""
    bad_ts = is_bad_instant_text("publishedAt") | is_bad_instant_text("trending_date")
    missing = F.lit(False)
    for c in KEPT_SNAPSHOT_COLUMNS:
        missing = missing | F.col(c).isNull()
    return F.when(bad_ts, F.lit("bad_timestamp")).when(missing, F.lit("missing_value"))


def quarantine_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with a reason, accepted cleaned rows K).

    Every raw row lands in exactly one of the two. Reasons, in order of precedence:
    bad_timestamp, missing_value, duplicate (each surplus copy), zero_views.
    The copies of each row are counted once, into the shared checkpoint folder,
    and both outputs are derived from the counts.
    """
    tagged = raw.select(*KEPT_SNAPSHOT_COLUMNS).withColumn("reason", quarantine_reason())
    early = tagged.filter(F.col("reason").isNotNull())
    path = scratch_path(raw.sparkSession, f"row-copies-{uuid.uuid4().hex}")
    write_table(count_copies(tagged.filter(F.col("reason").isNull())), path)
    distinct, surplus = split_copies(raw.sparkSession.read.parquet(path))

    duplicates = surplus.withColumn("reason", F.lit("duplicate"))
    zero = distinct.filter(F.col("view_count") == 0).withColumn("reason", F.lit("zero_views"))
    accepted = finish_cleaning(complete_rows(distinct.filter(F.col("view_count") != 0)))
    return early.unionByName(duplicates).unionByName(zero), accepted


def quarantine_bad_snapshots(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaning removes, with the reason."""
    return quarantine_split(raw)[0]


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# --- channel names and per-video series -------------------------------------------


def channel_title_conflicts(raw: DataFrame) -> DataFrame:
    """Space-stripped channel names carried by two or more channel ids.

    Counted per (name, id) first and then per name, so a channel holding a large
    share of all rows is pre-aggregated in every task.
    """
    rows = raw.filter(F.col("channelId").isNotNull() & F.col("channelTitle").isNotNull())
    pairs = rows.groupBy(F.btrim("channelTitle", F.lit(" ")).alias("channel_title"), "channelId").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_name = pairs.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("channel_ids"), F.sum("n").alias("snapshots")
    )
    return per_name.filter(F.col("channel_ids") >= 2)


def daily_counters(k: DataFrame) -> DataFrame:
    """Per video and UTC trending day: the maximum of each counter that day."""
    return k.groupBy("video_id", utc_date("trending_date").alias("trending_day")).agg(
        *[F.max(c).alias(c) for c in COUNTER_COLUMNS]
    )


def counter_decreases(k: DataFrame) -> DataFrame:
    """(video, day, counter) where the day's value fell below the previous present day's.

    The window is per video over its daily rows, whose number is bounded by the
    number of calendar days covered by the data, not by the data size.
    """
    days = daily_counters(k)
    w = Window.partitionBy("video_id").orderBy("trending_day")
    with_prev = days.select(
        "video_id",
        "trending_day",
        *[F.col(c).alias(f"cur_{c}") for c in COUNTER_COLUMNS],
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in COUNTER_COLUMNS],
    )
    long = with_prev.select(
        "video_id",
        "trending_day",
        stack_rows(
            [(c, [F.col(f"prev_{c}"), F.col(f"cur_{c}")]) for c in COUNTER_COLUMNS],
            ["counter", "previous", "current"],
        ),
    )
    return long.filter(F.col("current") < F.col("previous"))


def video_trending_streaks(k: DataFrame) -> DataFrame:
    """Per video: distinct trending days, runs of consecutive days, longest run, inclusive span.

    Gaps and islands: within a video, day number minus the day's rank is constant
    along a run of consecutive days.
    """
    days = k.select("video_id", utc_date("trending_date").alias("d")).distinct()
    w = Window.partitionBy("video_id").orderBy("d")
    runs = days.withColumn(
        "grp", F.date_diff(F.col("d"), F.lit("1970-01-01").cast("date")) - F.row_number().over(w)
    )
    lengths = runs.groupBy("video_id", "grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    return lengths.groupBy("video_id").agg(
        F.sum("len").cast("int").alias("distinct_days"),
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.max("len").cast("int").alias("longest_run"),
        (F.date_diff(F.max("hi"), F.min("lo")) + 1).cast("int").alias("span_days"),
    )


#: Weeks before and after a day whose same weekdays say how many videos to expect.
NEARBY_WEEKS = 8


def broken_delivery_days(k: DataFrame) -> DataFrame:
    """Videos listed per day, against the median of the same weekday in the weeks around it.

    A day is broken if it lists less than half or more than twice as many. Days
    without rows count as 0 videos; days outside the data do not count.
    """
    counts = k.groupBy(utc_date("trending_date").alias("trending_day")).agg(F.count_distinct("video_id").alias("videos"))
    first, last = [F.lit(day).cast("date") for day in counts.agg(F.min("trending_day"), F.max("trending_day")).first()]
    every = k.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("trending_day"))
    days = every.join(counts, "trending_day", "left").select(
        "trending_day", F.coalesce("videos", F.lit(0)).cast("long").alias("videos")
    )
    weeks = F.array(*[F.lit(7 * week) for week in range(-NEARBY_WEEKS, NEARBY_WEEKS + 1) if week])
    nearby = days.select(F.col("videos").alias("usual"), F.explode(weeks).alias("off"), "trending_day")
    nearby = nearby.select("usual", F.date_add("trending_day", F.col("off")).alias("trending_day"))
    expected = nearby.groupBy("trending_day").agg(F.median("usual").alias("expected_videos"))
    broken = (F.col("videos") < F.col("expected_videos") / 2) | (F.col("videos") > F.col("expected_videos") * 2)
    return days.join(expected, "trending_day", "left").select(
        "trending_day", "videos", "expected_videos", F.coalesce(broken, F.lit(False)).alias("broken")
    )
