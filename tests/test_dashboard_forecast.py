"""The dashboard refresh, the forecast of peak views, and the build from files."""

from __future__ import annotations

import gzip
import os

import pytest

from trendspark import queries as q
from trendspark.plans.forecast import estimate_hidden_dislikes, forecast_peak_views
from trendspark.plans.inputs import stored_videos
from trendspark.plans.jobs import run_build_videos
from trendspark.plans.dashboard import DATASETS, refresh_dashboard
from trendspark.plans.store import VideoStore
from trendspark.plans.videos import build_videos, clean_snapshots
from trendspark.schemas import SNAPSHOT_COLUMNS
from trendspark.sources.tables import read_named_categories, read_named_snapshots

from .conftest import sf
from .helpers import as_multiset, category_doc, collect, snapshots


def row(video, day, views, **other):
    return {
        "video_id": video, "title": "t", "publishedAt": "2023-01-01T00:00:00Z", "channelId": "c", "channelTitle": "c",
        "categoryId": 1, "trending_date": f"{day}T00:00:00Z", "tags": "[None]", "view_count": views, "likes": 1,
        "dislikes": 0, "comment_count": 1, "comments_disabled": False, "ratings_disabled": False,
    } | other


def test_refresh_accounts_for_every_video_and_repeats(spark, tmp_folder):
    folder = sf("sf0.001")
    doc = read_named_categories(spark, folder)
    store = VideoStore(spark, f"{tmp_folder}/store")
    store.merge_snapshots(read_named_snapshots(spark, folder), doc)

    def refresh():
        delivery = read_named_snapshots(spark, folder, "snapshot_increment")
        totals = collect(refresh_dashboard(store, delivery, doc, f"{tmp_folder}/out"))
        tables = {n: as_multiset(collect(spark.read.parquet(f"{tmp_folder}/out/{n}"))) for n in DATASETS}
        return totals, tables

    totals, tables = refresh()
    assert [t[0] for t in totals] == list(DATASETS)
    assert {t[2] for t in totals} == {store.videos().count()}
    assert [t[1] for t in totals] == [len(tables[t[0]]) for t in totals]
    assert refresh() == (totals, tables)


def test_forecast_beats_the_first_days_views(spark):
    folder = sf("sf0.01")
    got = q.forecast_peak_views(spark, folder).selectExpr(
        "avg(abs(ln(predicted_views) - ln(peak_views))) as model",
        "avg(abs(ln(first_day_views) - ln(peak_views))) as plain",
        "count(*) as videos",
    ).first()
    new = stored_videos(spark, folder).where("first_trending_date >= timestamp'2024-01-01 00:00:00'").count()
    assert got["videos"] == new > 0
    assert got["model"] <= 0.9 * got["plain"]


def test_forecast_looks_at_the_first_day_only(spark):
    doc = category_doc(spark, [("1", "A")])
    past = [row(f"old{i}", "2023-02-01", 100) for i in range(3)] + [row(f"old{i}", "2023-02-05", 400) for i in range(3)]
    new = [row("new", "2024-02-01", 1000), row("new", "2024-02-01", 900)]
    for later in (1500, 90_000):
        raw = snapshots(spark, [*past, *new, row("new", "2024-02-03", later)])
        (got,) = collect(forecast_peak_views(clean_snapshots(raw), build_videos(raw, doc)))
        assert got == ("new", 1000, pytest.approx(4000), later)
    alone = snapshots(spark, new)
    assert collect(forecast_peak_views(clean_snapshots(alone), build_videos(alone, doc))) == [("new", 1000, 1000.0, 1000)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_estimated_dislikes_beat_the_median(spark, folder):
    v = stored_videos(spark, sf(folder))
    since = "timestamp'2021-07-01 00:00:00'"
    found = q.estimate_hidden_dislikes(spark, sf(folder)).cache()
    assert found.count() == v.where(f"first_trending_date >= {since}").count()
    assert found.where("estimated_dislikes is null or estimated_dislikes <= 0").count() == 0
    median = v.where(f"last_trending_date < {since} and dislikes > 0").selectExpr("median(dislikes)").first()[0]
    model, plain = found.where("reported_dislikes > 0").selectExpr(
        "avg(abs(ln(estimated_dislikes) - ln(reported_dislikes)))", f"avg(abs(ln({median}) - ln(reported_dislikes)))"
    ).first()
    assert model <= 0.6 * plain


def test_own_dislikes_do_not_count(spark):
    doc = category_doc(spark, [("1", "A")])
    past = [row(f"old{i}", "2021-02-01", 1000, dislikes=20) for i in range(3)]
    days = ["2021-07-01", "2021-12-01"]
    for dislikes in (0, 500):
        new = [row(day, day, 300, dislikes=dislikes) for day in days]
        got = collect(estimate_hidden_dislikes(build_videos(snapshots(spark, [*past, *new]), doc)))
        assert sorted(got) == [(days[0], pytest.approx(6.0), dislikes), (days[1], pytest.approx(6.0), None)]
    alone = collect(estimate_hidden_dislikes(build_videos(snapshots(spark, [row("new", days[0], 300)]), doc)))
    assert alone == [("new", None, 0)]


def test_build_reads_compressed_and_single_files_and_keeps_the_target_on_errors(spark, tmp_folder):
    def line(video):
        r = row(video, "2023-02-01", 5)
        return ",".join(str(r.get(c, "")) for c in SNAPSHOT_COLUMNS)

    header = ",".join(SNAPSHOT_COLUMNS)
    raw, categories, target = (f"{tmp_folder}/{n}" for n in ("raw", "categories", "videos"))
    os.makedirs(f"{raw}/_unfinished")
    os.makedirs(categories)
    with gzip.open(f"{raw}/a.csv.gz", "wt") as f:
        f.write(f"{header}\n{line('zipped')}\n")
    for name, video in (("b.csv", "plain"), ("delivery", "unnamed"), ("_unfinished/c.csv", "hidden")):
        with open(f"{raw}/{name}", "w") as f:
            f.write(f"{header}\n{line(video)}\n")

    def build(snapshots_path):
        return sorted(r["video_id"] for r in run_build_videos(spark, snapshots_path, categories, target, "csv", "json").collect())

    with pytest.raises(FileNotFoundError):
        build(raw)
    with open(f"{categories}/doc.json", "w") as f:
        f.write('{\n "kind": "k", "etag": "e",\n "items": [{"id": "1", "snippet": {"title": "A"}}]\n}')
    assert build(raw) == ["plain", "unnamed", "zipped"]
    with pytest.raises(FileNotFoundError):
        build(f"{tmp_folder}/mistyped")
    assert spark.read.parquet(target).count() == 3
    assert build(f"{raw}/a.csv.gz") == ["zipped"]


def test_store_writes_only_what_a_delivery_brings(spark, tmp_folder):
    doc = category_doc(spark, [("1", "A")])
    store = VideoStore(spark, tmp_folder)
    rows = [row(f"v{i}", f"2023-0{i + 1}-01", 5) for i in range(6)] + [row("v0", "2023-02-02", 50)]
    written = []
    for delivery in (rows[:4], rows[4:5], rows[5:6], rows[6:], rows[3:]):
        before = store.table.version().parts
        store.merge_snapshots(snapshots(spark, delivery), doc)
        after = store.table.version().parts
        written.append(sorted(part for part in after if after[part] != before.get(part)))
    assert written == [["2023-01", "2023-02", "2023-03", "2023-04"], ["2023-05"], ["2023-06"], ["2023-01"], []]
    assert as_multiset(collect(store.videos())) == as_multiset(collect(build_videos(snapshots(spark, rows), doc)))
