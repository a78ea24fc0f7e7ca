"""Refreshing every dataset of the dashboard after a delivery of snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import write_table
from .reports import report_categories, report_channels, report_languages, report_overview
from .store import VideoStore
from .trends import category_month_trend

#: Each dataset, how it is built from the videos table, and its column that adds up to the number of videos.
DATASETS = {
    "report_overview": (report_overview, "total_videos"),
    "report_categories": (report_categories, "total_trending_videos"),
    "report_channels": (report_channels, "total_trending_videos"),
    "report_languages": (report_languages, "total_trending_videos"),
    "category_month_trend": (category_month_trend, "videos"),
}


def refresh_dashboard(store: VideoStore, delivery: DataFrame, category_doc: DataFrame, target: str) -> DataFrame:
    """Merge a delivery into the store and rewrite all datasets under `target` from the merged videos table.

    Returns control totals, read back from what was written: per dataset its rows
    and the videos it accounts for, which is the same number for all of them.
    """
    videos = store.merge_snapshots(delivery, category_doc)
    totals = []
    for name, (build, counted) in DATASETS.items():
        path = f"{target.rstrip('/')}/{name}"
        write_table(build(videos), path)
        totals.append(
            store.spark.read.parquet(path).agg(
                F.lit(name).alias("dataset"),
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(counted), F.lit(0)).cast("long").alias("videos"),
            )
        )
    return reduce(DataFrame.unionByName, totals)
