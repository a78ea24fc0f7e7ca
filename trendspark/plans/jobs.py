"""Batch jobs that read inputs, run a plan and write its outputs.

Inputs are given as locations and formats; snapshot CSV files are bound by
header name, JSON category documents may span many lines. Every write replaces
the target, so re-running a job with the same inputs gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import VIDEO_SCHEMA
from ..session import use_utc
from ..sources.files import read_category_json, read_snapshots_csv
from ..sources.sinks import read_csv_export, write_csv, write_table
from ..sources.tables import read_category_table, read_snapshot_table
from .quality import quarantine_split, reason_counts
from .videos import build_videos


def read_snapshots(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Raw snapshots from CSV files (by header name) or any Spark table format (by column name)."""
    use_utc(spark)
    if format == "csv":
        return read_snapshots_csv(spark, path)
    return read_snapshot_table(spark, path, format)


def read_categories(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The category document from multi-line JSON or any Spark table format."""
    if format == "json":
        return read_category_json(spark, path)
    return read_category_table(spark, path, format)


def run_build_videos(
    spark: SparkSession,
    snapshots: str,
    categories: str,
    target: str,
    snapshots_format: str = "parquet",
    categories_format: str = "parquet",
    target_format: str = "parquet",
) -> DataFrame:
    """Build the videos table and write it to `target`, replacing any earlier version."""
    videos = build_videos(
        read_snapshots(spark, snapshots, snapshots_format),
        read_categories(spark, categories, categories_format),
    )
    write_table(videos, target, target_format)
    return spark.read.format(target_format).load(target)


def run_quarantine(raw: DataFrame, quarantine_target: str, accepted_target: str) -> DataFrame:
    """Write rejected rows (with reasons) and accepted cleaned rows; return the count per reason."""
    quarantined, accepted = quarantine_split(raw)
    write_table(quarantined, quarantine_target)
    write_table(accepted, accepted_target)
    spark = raw.sparkSession
    return reason_counts(spark.read.parquet(quarantine_target))


def export_videos_csv(videos: DataFrame, path: str) -> DataFrame:
    """Export the videos table as one headed CSV folder (replacing it) and read it back."""
    write_csv(videos, path)
    return read_csv_export(videos.sparkSession, path, VIDEO_SCHEMA)
