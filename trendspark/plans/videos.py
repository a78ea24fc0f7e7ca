"""The batch ETL: raw trending snapshots + category document -> one row per video.

Cleaning order matters and is fixed: ignore three raw columns, parse the two
timestamps, drop rows with any null, drop identical rows, strip spaces from the
title and channel name, rename, label the language, drop `tags`, drop zero-view
rows, collapse to one row per video, derive day counts, name the category.

Plan shape (see `build_videos`): one Parquet scan with pruned columns and the
zero-view filter pushed into it, a codegen'd projection, one hash-partitioned
shuffle on `video_id` preceded by a map-side partial aggregate, and category
names joined after the collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.language import detect_language
from ..functions.timestamps import days_between, inclusive_span
from ..operators.cleaning import (
    drop_duplicate_rows,
    drop_null_rows,
    drop_zero_rows,
    parse_timestamps,
    rename_columns,
    trim_text,
)
from ..operators.collapse import first_by, last_by
from ..operators.lookup import (
    category_lookup,
    fill_defaults,
)
from ..schemas import (
    CLEAN_SNAPSHOT_COLUMNS,
    KEPT_SNAPSHOT_COLUMNS,
    SNAPSHOT_RENAMES,
    VIDEO_COLUMNS,
)

UNKNOWN_CATEGORY = "Unknown Category"
# The day dislike counts stopped being published; later snapshots mostly show 0 dislikes.
DISLIKE_CUTOFF_TEXT = "2021-11-10T00:00:00Z"
TIMESTAMP_COLUMNS = ["publishedAt", "trending_date"]
TRIMMED_COLUMNS = ["title", "channelTitle"]

# Ordering of a video's snapshots: the earliest trending day first, then views.
SNAPSHOT_ORDER = ["trending_date", "view_count"]
# Attributes taken from a video's first snapshot (ties broken by these values in turn).
FIRST_ATTRIBUTES = [
    "published_at",
    "channel_title",
    "language",
    "category_id",
    "comments_disabled",
    "ratings_disabled",
]
COUNTERS = ["view_count", "likes", "dislikes", "comment_count"]


def parsed_kept_rows(raw: DataFrame) -> DataFrame:
    """The 13 kept raw columns with both timestamps parsed (invalid text is null)."""
    return parse_timestamps(raw.select(*KEPT_SNAPSHOT_COLUMNS), TIMESTAMP_COLUMNS)


def complete_rows(raw: DataFrame) -> DataFrame:
    """Kept, parsed rows without any null."""
    return drop_null_rows(parsed_kept_rows(raw))


def deduplicated_rows(raw: DataFrame) -> DataFrame:
    """Complete rows with identical copies removed (before any trimming)."""
    return drop_duplicate_rows(complete_rows(raw))


def finish_cleaning(rows: DataFrame) -> DataFrame:
    """Trim, rename, label language and drop `tags` (rows stay one to one)."""
    rows = rename_columns(trim_text(rows, TRIMMED_COLUMNS), SNAPSHOT_RENAMES)
    rows = rows.withColumn("language", detect_language("video_title", "tags"))
    return rows.select(*CLEAN_SNAPSHOT_COLUMNS)


def clean_snapshots_with_zero_views(raw: DataFrame) -> DataFrame:
    """Cleaned snapshots before zero-view rows are removed (one row per distinct raw row)."""
    return finish_cleaning(deduplicated_rows(raw))


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """Cleaned snapshot rows: every cleaning step up to and including dropping zero views."""
    return drop_zero_rows(clean_snapshots_with_zero_views(raw), "view_count")


def video_state(clean: DataFrame) -> DataFrame:
    """Per-video collapse state: the min/max structs and maxima, before any projection.

    Every field is a min or max, so the state of a union of row sets equals the
    merge (`merge_video_states`) of their states: late rows, re-sent rows and a
    batch replayed after a restart all leave it unchanged.
    """
    return clean.groupBy("video_id").agg(*_state_aggregates(raw_rows=True))


def _state_aggregates(raw_rows: bool) -> list:
    if raw_rows:
        return [
            first_by(SNAPSHOT_ORDER, FIRST_ATTRIBUTES, "first_row"),
            last_by(SNAPSHOT_ORDER, ["video_title"], "last_row"),
            *[F.max(c).alias(c) for c in COUNTERS],
            F.min("trending_date").alias("first_trending_date"),
            F.max("trending_date").alias("last_trending_date"),
        ]
    return [
        F.min("first_row").alias("first_row"),
        F.max("last_row").alias("last_row"),
        *[F.max(c).alias(c) for c in COUNTERS],
        F.min("first_trending_date").alias("first_trending_date"),
        F.max("last_trending_date").alias("last_trending_date"),
    ]


def merge_video_states(*states: DataFrame) -> DataFrame:
    """Combine per-video states (one shuffle on video_id, partially aggregated map-side)."""
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return union.groupBy("video_id").agg(*_state_aggregates(raw_rows=False))


def finish_state(state: DataFrame) -> DataFrame:
    """Per-video columns from the state, with day counts, still keyed by category id."""
    videos = state.select(
        "video_id",
        *[F.col(f"first_row.{c}").alias(c) for c in FIRST_ATTRIBUTES],
        F.col("last_row.video_title").alias("video_title"),
        *COUNTERS,
        "first_trending_date",
        "last_trending_date",
    )
    return videos.withColumns(
        {
            "days_to_trend": days_between("published_at", "first_trending_date"),
            "days_trending": inclusive_span("first_trending_date", "last_trending_date"),
        }
    )


def collapse_to_videos(clean: DataFrame) -> DataFrame:
    """One row per video from cleaned snapshots, with day counts, still keyed by category id."""
    return finish_state(video_state(clean))


def name_categories(videos: DataFrame, category_doc: DataFrame) -> DataFrame:
    """Attach category names (Unknown Category when unmatched) and project the video columns."""
    return name_from_lookup(videos, category_lookup(category_doc))


def name_from_lookup(videos: DataFrame, names: DataFrame) -> DataFrame:
    """The same, with names that have already been looked up (category_id, category_name)."""
    named = videos.join(names, on="category_id", how="left")
    named = fill_defaults(named, {"category_name": UNKNOWN_CATEGORY})
    return named.select(*VIDEO_COLUMNS)


def videos_from_state(state: DataFrame, category_doc: DataFrame) -> DataFrame:
    """The videos table from a per-video state."""
    return name_categories(finish_state(state), category_doc)


def collapsible_rows(raw: DataFrame) -> DataFrame:
    """Cleaned, non-zero-view rows, with identical copies still present.

    Identical rows cannot change a min/max collapse, so callers that only collapse
    skip the separate 13-column deduplication shuffle: the collapse's own map-side
    partial aggregate absorbs the copies and the result is the same.
    """
    return drop_zero_rows(finish_cleaning(complete_rows(raw)), "view_count")


def build_videos(raw: DataFrame, category_doc: DataFrame) -> DataFrame:
    """The videos table: one row per video, from raw snapshots and the category document.

    Equals collapsing `clean_snapshots(raw)`, with a single shuffle (see `collapsible_rows`).
    """
    return videos_from_state(video_state(collapsible_rows(raw)), category_doc)
