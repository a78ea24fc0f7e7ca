"""Sources and sinks: CSV by header name, multi-line JSON, table replacement, CSV export."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from trendspark.plans.jobs import export_videos_csv, run_build_videos
from trendspark.plans.store import VideoStore
from trendspark.plans.videos import build_videos
from trendspark.schemas import CATEGORY_DOCUMENT_SCHEMA
from trendspark.sources.files import read_category_json, read_snapshots_csv
from trendspark.sources.sinks import write_csv, write_table
from trendspark.sources.tables import read_named_categories, read_named_snapshots

from .conftest import sf
from .helpers import as_multiset, collect, snapshots


def test_csv_round_trip_by_header_name(spark, tmp_folder):
    # Made-up rows with quotes, line breaks, padding, Unicode and empty versus null text.
    rows = [
        {"video_id": "a", "title": ' say "hi",\nthere\t', "channelTitle": " Chan ",
         "description": "", "tags": None, "view_count": 3 * 2**31, "comments_disabled": True},
        {"video_id": "b", "title": "", "channelTitle": None, "description": "line\r\nbreak",
         "tags": "a|b", "view_count": 0, "comments_disabled": False},
    ]
    raw = snapshots(spark, rows)
    cols = raw.columns
    write_csv(raw.filter(F.col("video_id") == "a").select(*cols), f"{tmp_folder}/one")
    write_csv(raw.filter(F.col("video_id") == "b").select(*cols[::-1]), f"{tmp_folder}/two")
    back = read_snapshots_csv(spark, tmp_folder)
    assert back.columns == cols
    assert as_multiset(collect(back)) == as_multiset(collect(raw))


def test_csv_reads_sample_table_unchanged(spark, tmp_folder):
    raw = read_named_snapshots(spark, sf("sf0.001"))
    cols = raw.columns
    write_csv(raw.select(*cols[3:], *cols[:3]), f"{tmp_folder}/x")
    back = read_snapshots_csv(spark, tmp_folder)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_multiline_json_documents(spark, tmp_folder):
    doc = read_named_categories(spark, sf("sf0.001"))
    for i, row in enumerate(doc.collect()):
        with open(os.path.join(tmp_folder, f"d{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(row.asDict(recursive=True), fh, indent=4)
    back = read_category_json(spark, tmp_folder)
    assert back.schema == CATEGORY_DOCUMENT_SCHEMA
    assert collect(back) == collect(doc)


def test_write_table_replaces(spark, tmp_folder):
    target = f"{tmp_folder}/t"
    write_table(spark.range(5), target)
    write_table(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3


def test_build_job_reads_csv_and_json(spark, tmp_folder):
    base = sf("sf0.001")
    raw = read_named_snapshots(spark, base)
    doc = read_named_categories(spark, base)
    write_csv(raw, f"{tmp_folder}/csv")
    with open(f"{tmp_folder}/doc.json", "w", encoding="utf-8") as fh:
        json.dump(doc.collect()[0].asDict(recursive=True), fh, indent=2)
    out = run_build_videos(spark, f"{tmp_folder}/csv", f"{tmp_folder}/doc.json", f"{tmp_folder}/videos",
                           snapshots_format="csv", categories_format="json")
    assert as_multiset(collect(out)) == as_multiset(collect(build_videos(raw, doc)))


def test_export_reads_back_and_replaces(spark, tmp_folder):
    base = sf("sf0.001")
    v = build_videos(read_named_snapshots(spark, base), read_named_categories(spark, base))
    path = f"{tmp_folder}/export"
    first = export_videos_csv(v, path)
    assert as_multiset(collect(first)) == as_multiset(collect(v))
    second = export_videos_csv(v.limit(3), path)
    assert second.count() == 3
    header = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, header[0]), encoding="utf-8") as fh:
        assert fh.readline().strip().startswith("video_id,video_title,channel_title")


def test_command_line_job(spark, tmp_folder, capsys):
    from trendspark.job import main

    base = sf("sf0.001")
    raw = read_named_snapshots(spark, base)
    write_csv(raw, f"{tmp_folder}/csv")
    main(["build", "--snapshots", f"{tmp_folder}/csv", "--snapshots-format", "csv",
          "--categories", f"{base}/category_feed.parquet", "--target", f"{tmp_folder}/videos"])
    main(["quarantine", "--snapshots", f"{base}/trending_snapshots.parquet",
          "--quarantine", f"{tmp_folder}/q", "--accepted", f"{tmp_folder}/k"])
    out = capsys.readouterr().out
    assert "rows written to" in out and ("duplicate" in out or "missing_value" in out)
    built = spark.read.parquet(f"{tmp_folder}/videos")
    assert built.count() == build_videos(raw, read_named_categories(spark, base)).count()
    assert spark.read.parquet(f"{tmp_folder}/q").count() + spark.read.parquet(f"{tmp_folder}/k").count() == raw.count()


def test_sql_over_registered_views(spark):
    from trendspark.plans.analyses import category_video_count
    from trendspark.plans.views import register_views

    names = register_views(spark, sf("sf0.001"))
    assert "videos" in names
    got = spark.sql(
        "SELECT category_name, count(*) AS total_trending_videos FROM videos "
        "GROUP BY category_name ORDER BY total_trending_videos DESC, category_name"
    )
    assert collect(got) == collect(category_video_count(spark.table("videos")))


def test_stored_videos_built_once_per_input_version(spark):
    from trendspark.plans.inputs import stored_videos, videos_from

    first = stored_videos(spark, sf("sf0.001"))
    again = stored_videos(spark, sf("sf0.001"))
    assert first.inputFiles() == again.inputFiles()
    assert as_multiset(collect(first)) == as_multiset(collect(videos_from(spark, sf("sf0.001"))))
    other = stored_videos(spark, sf("sf0.01"))
    assert set(other.inputFiles()).isdisjoint(first.inputFiles())


def test_command_line_merge_is_idempotent(spark, tmp_folder, capsys):
    from trendspark.job import main

    base = sf("sf0.001")
    args = ["--categories", f"{base}/category_feed.parquet", "--store", f"{tmp_folder}/store"]
    main(["merge", "--snapshots", f"{base}/trending_snapshots.parquet", *args])
    main(["merge", "--snapshots", f"{base}/snapshot_increment.parquet", *args])
    first = as_multiset(collect(VideoStore(spark, f"{tmp_folder}/store").videos()))
    main(["merge", "--snapshots", f"{base}/snapshot_increment.parquet", *args])
    assert as_multiset(collect(VideoStore(spark, f"{tmp_folder}/store").videos())) == first
    raw = read_named_snapshots(spark, base).unionByName(read_named_snapshots(spark, base, "snapshot_increment"))
    assert first == as_multiset(collect(build_videos(raw, read_named_categories(spark, base))))
    assert capsys.readouterr().out.count("rows in") == 3
    # The first delivery as a correction takes back what the second one restated on its days.
    held = ["--held", f"{base}/snapshot_increment.parquet"]
    main(["correct", "--snapshots", f"{base}/trending_snapshots.parquet", *held, *args])
    store = VideoStore(spark, f"{tmp_folder}/store")
    last = read_named_snapshots(spark, base).where("trending_date rlike '^20[0-9-]+T00:00:00Z$'").agg(F.max("trending_date")).first()[0]
    later = read_named_snapshots(spark, base, "snapshot_increment").where(F.col("trending_date") > last)
    raw = read_named_snapshots(spark, base).unionByName(later)
    corrected = as_multiset(collect(store.videos()))
    assert corrected == as_multiset(collect(build_videos(raw, read_named_categories(spark, base)))) != first
    main(["restore", "--version", "2", "--store", store.root])
    assert as_multiset(collect(store.videos())) == first and store.versions() == [1, 2, 3, 4]


def test_csv_folder_is_read_whole_compressed_or_not(spark, tmp_folder):
    raw = snapshots(spark, [{"video_id": "a", "title": "one"}, {"video_id": "b", "title": "two"}])
    raw.where("video_id = 'a'").write.options(header=True, compression="gzip").csv(f"{tmp_folder}/in")
    raw.where("video_id = 'b'").coalesce(1).write.options(header=True).mode("append").csv(f"{tmp_folder}/in")
    back = read_snapshots_csv(spark, f"{tmp_folder}/in")
    assert sorted((r["video_id"], r["title"]) for r in back.collect()) == [("a", "one"), ("b", "two")]


def test_missing_snapshots_leave_the_target_alone(spark, tmp_folder):
    target = f"{tmp_folder}/videos"
    spark.range(3).write.parquet(target)
    doc = f"{sf('sf0.001')}/category_feed.parquet"
    with pytest.raises(FileNotFoundError):
        run_build_videos(spark, f"{tmp_folder}/mistyped", doc, target, snapshots_format="csv")
    assert spark.read.parquet(target).count() == 3
