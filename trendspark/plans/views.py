"""Temporary views for ad-hoc SQL over the raw tables and the derived tables.

    register_views(spark, "warehouse/inputs")
    spark.sql("SELECT category_name, count(*) FROM videos GROUP BY 1").show()

The views are lazy plans: querying `videos` runs the cleaning and collapse
unless a stored videos table is registered instead (`videos=` argument).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .inputs import category_document, raw_snapshots
from .videos import build_videos, clean_snapshots, clean_snapshots_with_zero_views


def register_views(spark: SparkSession, folder: str, videos: DataFrame | None = None) -> list[str]:
    """Register trending_snapshots, category_feed, clean_snapshots, clean_snapshots_with_zero_views
    and videos as temporary views; returns their names."""
    raw = raw_snapshots(spark, folder)
    doc = category_document(spark, folder)
    views = {
        "trending_snapshots": raw,
        "category_feed": doc,
        "clean_snapshots": clean_snapshots(raw),
        "clean_snapshots_with_zero_views": clean_snapshots_with_zero_views(raw),
        "videos": videos if videos is not None else build_videos(raw, doc),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
