"""Versions of stored tables: whole, separate, safe from failures and from each other; all rows are made up."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from trendspark.plans.store import VideoStore
from trendspark.plans.videos import build_videos
from trendspark.sources.files import create_once, read_text
from trendspark.sources.sinks import write_csv, write_table
from trendspark.sources.tables import read_named_categories, read_named_snapshots

from .conftest import sf
from .helpers import as_multiset, category_doc, collect, snapshots


def row(video, day, views=10, **other):
    return {
        "video_id": video, "title": "t", "publishedAt": "2023-01-01T00:00:00Z", "channelId": "c", "channelTitle": "c",
        "categoryId": 1, "trending_date": f"{day}T00:00:00Z", "tags": "[None]", "view_count": views, "likes": 1,
        "dislikes": 0, "comment_count": 1, "comments_disabled": False, "ratings_disabled": False,
    } | other


def rows_of(df):
    return as_multiset(collect(df))


DOC = [("1", "A"), ("2", "B")]


def failing(spark):
    """Rows of which the last one ends the job."""
    return spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("broken row"))).alias("id"))


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_folder):
    for write, read in ((write_table, spark.read.parquet), (write_csv, spark.read.option("header", True).csv)):
        target = f"{tmp_folder}/{write.__name__}"
        write(spark.range(5), target)
        with pytest.raises(Exception, match="broken row"):
            write(failing(spark), target)
        assert read(target).count() == 5
        write(spark.range(3), target)
        assert read(target).count() == 3
        write(read(target).limit(2), target)  # a table may be replaced by what is made from it
        assert read(target).count() == 2


def test_only_one_writer_creates_a_file(spark, tmp_folder):
    with ThreadPoolExecutor(8) as pool:
        done = list(pool.map(lambda i: create_once(spark, f"{tmp_folder}/new/entry", f"writer {i}"), range(8)))
    assert done.count(True) == 1
    assert read_text(spark, f"{tmp_folder}/new/entry") == f"writer {done.index(True)}"
    assert os.listdir(f"{tmp_folder}/new") == ["entry"]


def test_versions_stay_readable_and_can_come_back(spark, tmp_folder):
    store, doc = VideoStore(spark, tmp_folder), category_doc(spark, DOC)
    first = [row("a", "2023-01-05"), row("b", "2023-02-05"), row("c", "2023-02-06")]
    second = [row("b", "2023-03-01", 50), row("d", "2023-03-02"), row("c", "2023-02-06")]
    store.merge_snapshots(snapshots(spark, first), doc)
    store.merge_snapshots(snapshots(spark, second), doc)
    before, after = build_videos(snapshots(spark, first), doc), build_videos(snapshots(spark, first + second), doc)
    assert rows_of(store.videos(1)) == rows_of(before)
    assert rows_of(store.videos()) == rows_of(after)
    changes = {r["video_id"]: r for r in store.changes(1).collect()}
    assert {k: r["change"] for k, r in changes.items()} == {"b": "updated", "d": "inserted"}
    assert changes["b"]["view_count"] == 50
    # January holds no changed video, so both versions share its files.
    one, two = store.table.version(1).parts, store.table.version(2).parts
    assert {part for part in two if one.get(part) == two[part]} == {"2023-01"}
    assert rows_of(store.restore(1)) == rows_of(before) == rows_of(store.videos())
    assert store.versions() == [1, 2, 3]
    assert {(r["video_id"], r["change"]) for r in store.changes(2, 3).collect()} == {("b", "updated"), ("d", "deleted")}


def test_new_category_names_reach_all_videos_without_rewriting_them(spark, tmp_folder):
    store = VideoStore(spark, tmp_folder)
    store.merge_snapshots(snapshots(spark, [row("a", "2023-01-05"), row("b", "2023-01-05", categoryId=2)]), category_doc(spark, DOC))
    store.merge_snapshots(snapshots(spark, []), category_doc(spark, [("1", "new"), ("2", "B")]))
    assert [(r["video_id"], r["category_name"]) for r in store.changes(1).collect()] == [("a", "new")]
    assert store.table.version(1).parts == store.table.version(2).parts


def test_a_failed_merge_leaves_readers_on_the_version_before(spark, tmp_folder):
    store, doc = VideoStore(spark, tmp_folder), category_doc(spark, DOC)
    store.merge_snapshots(snapshots(spark, [row("a", "2023-01-05")]), doc)
    broken = snapshots(spark, [row("b", "2023-01-05")]).withColumn(
        "view_count", F.when(F.col("video_id") == "b", F.raise_error(F.lit("broken row")).cast("long"))
    )
    with pytest.raises(Exception, match="broken row"):
        store.merge_snapshots(broken, doc)
    assert store.versions() == [1]
    assert [r["video_id"] for r in store.videos().collect()] == ["a"]


def test_deliveries_merged_at_once_all_count(spark, tmp_folder):
    doc = category_doc(spark, DOC)
    deliveries = [snapshots(spark, [row("shared", f"2023-01-0{i + 1}", 10 + i), row(f"own{i}", "2023-01-05")]) for i in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda raw: VideoStore(spark, tmp_folder).merge_snapshots(raw, doc), deliveries))
    store = VideoStore(spark, tmp_folder)
    assert store.versions() == [1, 2, 3, 4]
    together = deliveries[0]
    for raw in deliveries[1:]:
        together = together.unionByName(raw)
    assert rows_of(store.videos()) == rows_of(build_videos(together, doc))


def test_a_correction_replaces_whole_days(spark, tmp_folder):
    store, doc = VideoStore(spark, tmp_folder), category_doc(spark, DOC)
    held = snapshots(spark, [
        row("kept", "2023-01-01", 5), row("kept", "2023-01-10", 900),  # the second row is wrong
        row("gone", "2023-01-11"), row("before", "2023-01-09"), row("after", "2023-01-13"),
    ])
    correction = snapshots(spark, [row("kept", "2023-01-10", 9), row("new", "2023-01-12"), row("zero", "2023-01-20", 0)])
    store.merge_snapshots(held, doc)
    got = store.replace_days(held, correction, doc)
    left = held.where("trending_date < '2023-01-10' or trending_date > '2023-01-12T24'").unionByName(correction)
    assert rows_of(got) == rows_of(build_videos(left, doc))
    assert {r["video_id"]: r["view_count"] for r in got.collect()} == {"kept": 9, "before": 10, "after": 10, "new": 10}
    assert store.replace_days(held, correction, doc).count() == 4 and store.versions() == [1, 2]
    assert store.replace_days(held, snapshots(spark, []), doc).count() == 4 and store.versions() == [1, 2]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_versions_of_the_sample_tables(spark, tmp_folder, folder):
    path = sf(folder)
    raw, inc = read_named_snapshots(spark, path), read_named_snapshots(spark, path, "snapshot_increment")
    doc, store = read_named_categories(spark, path), VideoStore(spark, tmp_folder)
    store.merge_snapshots(raw, doc)
    store.merge_snapshots(inc, doc)
    old, new = {r["video_id"]: r for r in store.videos(1).collect()}, {r["video_id"]: r for r in store.videos(2).collect()}
    changes = {r["video_id"]: r for r in store.changes(1, 2).collect()}
    assert changes.keys() == {k for k, r in new.items() if old.get(k) != r}
    for k, r in changes.items():
        assert r[:-1] == new[k] and r["change"] == ("updated" if k in old else "inserted")
    one, two = store.table.version(1).parts, store.table.version(2).parts
    assert sum(one.get(p) == two[p] for p in two) > len(two) / 2  # most months are left alone
