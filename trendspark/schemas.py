"""Declared schemas of every table the engine reads or writes.

Declaring the schemas (instead of inferring them) saves a full pass over the
input, binds CSV columns by header name, and keeps 64-bit counters from being
narrowed to 32-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw snapshot columns in their stored order.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("channelId", T.StringType()),
        T.StructField("channelTitle", T.StringType()),
        T.StructField("categoryId", T.IntegerType()),
        T.StructField("trending_date", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("thumbnail_link", T.StringType()),
        T.StructField("comments_disabled", T.BooleanType()),
        T.StructField("ratings_disabled", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

# Columns the cleaning ignores from the start.
IGNORED_SNAPSHOT_COLUMNS = ["channelId", "thumbnail_link", "description"]

# The 13 raw columns that survive the first projection, in stored order.
KEPT_SNAPSHOT_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in IGNORED_SNAPSHOT_COLUMNS]

COUNTER_COLUMNS = ["view_count", "likes", "dislikes", "comment_count"]

SNIPPET_TYPE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("assignable", T.BooleanType()),
        T.StructField("channelId", T.StringType()),
    ]
)

CATEGORY_ITEM_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("snippet", SNIPPET_TYPE),
    ]
)

CATEGORY_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("items", T.ArrayType(CATEGORY_ITEM_TYPE)),
    ]
)

# Cleaned snapshots: one row per distinct surviving raw snapshot.
CLEAN_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("video_title", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("trending_date", T.TimestampType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("comments_disabled", T.BooleanType()),
        T.StructField("ratings_disabled", T.BooleanType()),
        T.StructField("language", T.StringType()),
    ]
)

CLEAN_SNAPSHOT_COLUMNS = [f.name for f in CLEAN_SNAPSHOT_SCHEMA.fields]

# The videos table: one row per video, the input of every analysis.
VIDEO_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("video_title", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("first_trending_date", T.TimestampType()),
        T.StructField("last_trending_date", T.TimestampType()),
        T.StructField("days_to_trend", T.IntegerType()),
        T.StructField("days_trending", T.IntegerType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("comments_disabled", T.BooleanType()),
        T.StructField("ratings_disabled", T.BooleanType()),
    ]
)

VIDEO_COLUMNS = [f.name for f in VIDEO_SCHEMA.fields]

# Raw snapshot columns and their clean names.
SNAPSHOT_RENAMES = {
    "title": "video_title",
    "publishedAt": "published_at",
    "channelTitle": "channel_title",
    "categoryId": "category_id",
}
