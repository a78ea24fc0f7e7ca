"""Loading the standard inputs from a folder of Parquet tables.

A folder holds `trending_snapshots.parquet`, `category_feed.parquet` and,
optionally, `snapshot_increment.parquet`. Each query entry point below takes
`(spark, folder)` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import drop_zero_rows
from ..schemas import CLEAN_SNAPSHOT_SCHEMA, VIDEO_SCHEMA
from ..session import scratch_path, use_utc
from ..sources.files import hadoop_fs, input_signature
from ..sources.sinks import write_table
from ..sources.tables import read_named_categories, read_named_snapshots, table_path
from .videos import build_videos, clean_snapshots_with_zero_views

SNAPSHOTS = "trending_snapshots"
INCREMENT = "snapshot_increment"
CATEGORIES = "category_feed"


def raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Raw snapshot rows as delivered, in stored order."""
    use_utc(spark)
    return read_named_snapshots(spark, folder, SNAPSHOTS)


def stored_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The raw snapshot table exactly as stored: its own column order and types."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, SNAPSHOTS))


def increment_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The later delivery of snapshot rows."""
    use_utc(spark)
    return read_named_snapshots(spark, folder, INCREMENT)


def category_document(spark: SparkSession, folder: str) -> DataFrame:
    """The category document table."""
    use_utc(spark)
    return read_named_categories(spark, folder, CATEGORIES)


def videos_from(spark: SparkSession, folder: str) -> DataFrame:
    """The videos table built from the folder's snapshots and category document (a lazy plan)."""
    return build_videos(raw_snapshots(spark, folder), category_document(spark, folder))


def _stored(spark: SparkSession, folder: str, name: str, inputs: list[str], build, schema) -> DataFrame:
    """A derived table built once per application and version of its inputs, then read.

    It is written under the session's checkpoint folder, named by the application
    and a digest of the input files (names, sizes, modification times), so queries
    over the same inputs share one build, any change to the inputs builds a new
    table, and no application reads what other code or another run wrote. A build interrupted before its `_SUCCESS`
    marker is simply rebuilt.
    """
    use_utc(spark)
    paths = [table_path(folder, t) for t in inputs]
    target = scratch_path(spark, f"{name}-{spark.sparkContext.applicationId}-{input_signature(spark, paths)}")
    fs, done = hadoop_fs(spark, f"{target}/_SUCCESS")
    if not fs.exists(done):
        write_table(build(), target)
    return spark.read.schema(schema).parquet(target)


def stored_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The videos table for the folder's inputs, built once and then read from storage."""
    return _stored(
        spark, folder, "videos", [SNAPSHOTS, CATEGORIES], lambda: videos_from(spark, folder), VIDEO_SCHEMA
    )


def stored_clean_with_zero_views(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned snapshots (zero-view rows kept) for the folder's inputs, built once and then read."""
    return _stored(
        spark,
        folder,
        "clean-snapshots",
        [SNAPSHOTS],
        lambda: clean_snapshots_with_zero_views(raw_snapshots(spark, folder)),
        CLEAN_SNAPSHOT_SCHEMA,
    )


def clean_from(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned snapshots (zero-view rows removed), from the stored cleaned table."""
    return drop_zero_rows(stored_clean_with_zero_views(spark, folder), "view_count")


def clean_with_zero_views_from(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned snapshots before zero-view rows are removed, from the stored cleaned table."""
    return stored_clean_with_zero_views(spark, folder)
