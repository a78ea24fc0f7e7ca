"""The video store merge and the streaming jobs match the batch results."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from trendspark.plans.quality import quarantine_split
from trendspark.plans.store import VideoStore
from trendspark.plans.videos import build_videos, clean_snapshots
from trendspark.functions.timestamps import utc_date
from trendspark.sources.tables import read_named_categories, read_named_snapshots
from trendspark.streaming.pipelines import (
    accepted_rows,
    daily_trending,
    quarantined_rows,
    start_build_videos,
    start_daily_trending,
    start_quarantine,
)

from .conftest import sf
from .helpers import as_multiset, collect


@pytest.fixture(scope="module")
def base(spark):
    folder = sf("sf0.001")
    return (
        read_named_snapshots(spark, folder),
        read_named_snapshots(spark, folder, "snapshot_increment"),
        read_named_categories(spark, folder),
    )


def test_merge_equals_rebuild_and_is_idempotent(spark, base, tmp_folder):
    raw, inc, doc = base
    store = VideoStore(spark, tmp_folder)
    store.merge_snapshots(raw, doc)
    assert as_multiset(collect(store.videos())) == as_multiset(collect(build_videos(raw, doc)))
    merged = as_multiset(collect(store.merge_snapshots(inc, doc)))
    assert merged == as_multiset(collect(build_videos(raw.unionByName(inc), doc)))
    again = as_multiset(collect(store.merge_snapshots(inc, doc)))
    assert again == merged
    assert store.versions() == [1, 2]  # what changes no video publishes nothing


def test_stream_adds_to_what_a_store_already_holds(spark, base, tmp_folder):
    raw, inc, doc = base
    store, source = VideoStore(spark, f"{tmp_folder}/store"), f"{tmp_folder}/source"
    store.merge_snapshots(raw, doc)
    inc.coalesce(1).write.parquet(source)
    rebuilt = as_multiset(collect(build_videos(raw.unionByName(inc), doc)))
    for checkpoint in ("first", "restarted"):
        start_build_videos(spark, source, doc, store.root, f"{tmp_folder}/{checkpoint}").awaitTermination()
        assert as_multiset(collect(store.videos())) == rebuilt


def stage(spark, raw, folder, pieces=3):
    # Cut the table, in stored order, into files arriving one after another.
    ordered = raw.withColumn("_pos", F.monotonically_increasing_id())
    cuts = ordered.approxQuantile("_pos", [i / pieces for i in range(1, pieces)], 0.0)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("_pos") > lo
        if hi is not None:
            cond &= F.col("_pos") <= hi
        ordered.filter(cond).drop("_pos").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def run_twice(spark, raw, root, start):
    """Stream the first two files, stop, add the rest, restart from the same checkpoint."""
    source, checkpoint = f"{root}/source", f"{root}/checkpoint"
    parts = raw.randomSplit([1.0, 1.0], seed=7)
    stage(spark, parts[0], source, pieces=2)
    for q in start(source, checkpoint):
        q.awaitTermination()
    stage(spark, parts[1], source, pieces=2)
    for q in start(source, checkpoint):
        q.awaitTermination()


def test_stream_build_videos_survives_restart(spark, base, tmp_folder):
    raw, _, doc = base
    run_twice(spark, raw, tmp_folder,
              lambda src, cp: [start_build_videos(spark, src, doc, f"{tmp_folder}/store", cp)])
    got = VideoStore(spark, f"{tmp_folder}/store").videos()
    assert as_multiset(collect(got)) == as_multiset(collect(build_videos(raw, doc)))


def test_stream_daily_trending(spark, base, tmp_folder):
    raw, _, _ = base
    run_twice(spark, raw, tmp_folder,
              lambda src, cp: start_daily_trending(spark, src, f"{tmp_folder}/daily", cp))
    k = clean_snapshots(raw).withColumn("d", utc_date("trending_date"))
    want = k.groupBy("d").agg(F.count_distinct("video_id"), F.count(F.lit(1)))
    assert as_multiset(collect(daily_trending(spark, f"{tmp_folder}/daily"))) == as_multiset(collect(want))


def test_stream_quarantine_matches_batch(spark, base, tmp_folder):
    raw, _, _ = base
    doubled = raw.unionByName(raw)  # every row arrives twice, far apart
    run_twice(spark, doubled, tmp_folder,
              lambda src, cp: start_quarantine(spark, src, f"{tmp_folder}/v", cp))
    q, k = quarantine_split(doubled)
    got_q = quarantined_rows(spark, f"{tmp_folder}/v")
    assert as_multiset(collect(got_q)) == as_multiset(collect(q))
    assert as_multiset(collect(accepted_rows(spark, f"{tmp_folder}/v"))) == as_multiset(collect(k))
    assert got_q.count() + k.count() == doubled.count()


def test_many_small_files_are_read_in_one_batch(spark, base, tmp_folder):
    raw, _, _ = base
    raw.repartition(6).write.parquet(f"{tmp_folder}/source")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        streams = start_quarantine(spark, f"{tmp_folder}/source", f"{tmp_folder}/v", f"{tmp_folder}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    for stream in streams:
        stream.awaitTermination()
        assert len([p for p in stream.recentProgress if p.numInputRows]) == 1
    # What is remembered lies in few parts, as each costs time in every batch.
    assert all(s.numShufflePartitions < 200 for p in streams[0].recentProgress for s in p.stateOperators)
