"""Approximate distinct counts for inputs too large for exact distinct counting.

Uses HyperLogLog sketches (`hll_sketch_agg`, the Apache DataSketches HLL in
Spark): each group keeps a compact binary sketch of 2^lg_k registers, merged
map-side before the shuffle, whatever the number of distinct values. With
lg_k = 14 the relative standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the number of sketch registers; 14 gives about 0.8% relative standard error.
LG_K = 14


def approx_distinct(c: str, lg_k: int = LG_K) -> Column:
    """Aggregate: estimated number of distinct non-null values of a column, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double")


def approx_overview_cardinalities(v: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Exact titled-video count and sketched distinct channels, categories and languages."""
    return v.agg(
        F.count("video_title").alias("total_videos"),
        approx_distinct("channel_title", lg_k).alias("channels_estimate"),
        approx_distinct("category_name", lg_k).alias("categories_estimate"),
        approx_distinct("language", lg_k).alias("languages_estimate"),
    )


def approx_category_distinct_channels(v: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per category: exact video count and sketched number of distinct channels."""
    return v.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("videos"),
        approx_distinct("channel_title", lg_k).alias("channels_estimate"),
    )
