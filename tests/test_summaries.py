"""Cube, stored sketches, topics and the archive, against direct computation; made-up rows where no table is named."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendspark import queries as q
from trendspark.plans import topics
from trendspark.plans.cube import dashboard_cube, selection_overview
from trendspark.plans.inputs import stored_videos
from trendspark.plans.reports import report_filter, report_overview
from trendspark.plans.summaries import compare_periods, daily_views, monthly_channels, view_quartiles
from trendspark.plans.topics import tag_pairs, topic_leaders
from trendspark.plans.videos import build_videos
from trendspark.sources.tables import read_named_categories, read_named_snapshots
from trendspark.streaming.pipelines import archived_snapshots, start_archive

from .conftest import sf
from .helpers import as_multiset, collect


@pytest.fixture(scope="module")
def videos(spark):
    return stored_videos(spark, sf("sf0.01"))


def test_every_selection_equals_the_direct_report(spark, videos):
    cube = dashboard_cube(videos).cache()
    categories = sorted(r[0] for r in videos.select("category_name").distinct().collect())
    languages = ["Hindi", "Tamil"]
    for years, names, spoken in [
        ((), (), ()), ([2022], (), ()), ([2022], categories[:1], ["Hindi"]), ([2021, 2023], categories[:3], ()),
        ((), categories[1:4], languages), ([1999], (), ()),
    ]:
        (got,) = selection_overview(cube, years, names, spoken).collect()
        (want,) = report_overview(report_filter(videos, years, names, spoken)).collect()
        one_each = max(len(years), len(names), len(spoken)) < 2
        assert got.total_channels == (want.total_channels if one_each else None)
        for name in set(got.asDict()) - {"total_channels"}:
            assert got[name] == want[name], (name, years, names, spoken)
    cube.unpersist()


def test_channels_of_periods(spark, videos):
    rows = videos.select("channel_title", F.to_date("first_trending_date").alias("day")).collect()
    active = defaultdict(set)
    for r in rows:
        active[r.day.replace(day=1)].add(r.channel_title)
    found = {(r.month, r.later_month): r[2:] for r in q.approx_channel_overlap(spark, sf("sf0.01")).collect()}
    assert found.keys() == set(itertools.combinations(sorted(active), 2))
    for (a, b), estimates in found.items():
        exact = len(active[a] & active[b]), len(active[a] - active[b]), len(active[b] - active[a])
        assert all(0 <= x and abs(x - y) <= 0.05 * len(active[a] | active[b]) for x, y in zip(estimates, exact))
    years = [[month for month in active if month.year == year] for year in (2021, 2022)]
    a, b = [set().union(*[active[month] for month in months]) for months in years]
    (got,) = compare_periods(monthly_channels(videos), *years).collect()
    assert all(abs(x - y) <= 0.05 * len(a | b) for x, y in zip(got, (len(a & b), len(a - b), len(b - a))))


def test_sketches_hold_their_error_for_large_sets(spark):
    # Two months with 60,000 channels each, of which 20,000 are shared.
    months = spark.range(120_000).select(
        F.when(F.col("id") < 60_000, F.lit("2023-01-05")).otherwise(F.lit("2023-02-05")).cast("timestamp").alias("first_trending_date"),
        F.when(F.col("id") < 60_000, F.col("id")).otherwise(F.col("id") - 20_000).cast("string").alias("channel_title"),
        F.xxhash64("id").alias("view_count"),
    )
    (got,) = compare_periods(monthly_channels(months), [date(2023, 1, 1)], [date(2023, 2, 1)]).collect()
    assert all(abs(x - y) <= 0.05 * 100_000 for x, y in zip(got, (20_000, 40_000, 40_000)))
    views = np.sort([r[0] for r in months.select("view_count").collect()])
    (got,) = view_quartiles(daily_views(months), date(2023, 1, 1), date(2023, 3, 1)).collect()
    for share, value in zip((0.25, 0.5, 0.75), got[1:]):
        assert abs(np.searchsorted(views, value) / len(views) - share) <= 0.01


def test_rolling_quartiles_are_within_their_bound(spark, videos):
    views = defaultdict(list)
    for r in videos.select(F.to_date("first_trending_date").alias("day"), "view_count").collect():
        views[r.day].append(r.view_count)
    found = {r.trending_day: r for r in q.approx_rolling_view_quartiles(spark, sf("sf0.01")).collect()}
    assert sorted(found) == [min(views) + timedelta(i) for i in range((max(views) - min(views)).days + 1)]
    for day, r in found.items():
        held = sorted(itertools.chain(*[views.get(day - timedelta(i), []) for i in range(28)]))
        assert r.videos == len(held)
        for share, value in zip((0.25, 0.5, 0.75), (r.p25, r.p50, r.p75)):
            if held:
                below, up_to = np.searchsorted(held, value), np.searchsorted(held, value, "right")
                assert value in held and below <= (share + 0.01) * len(held) and up_to >= (share - 0.01) * len(held)
            else:
                assert value is None


def tagged_videos(spark, tags: dict[str, tuple[str, str]]):
    videos = spark.createDataFrame([(video, channel) for video, (channel, _) in tags.items()], "video_id string, channel_title string")
    rows = spark.createDataFrame([(video, text) for video, (_, text) in tags.items()], "video_id string, tags string")
    return videos, rows


def test_topic_leaders_solve_the_walk(spark):
    rng = np.random.default_rng(3)
    words = ["cricket", "bat", "Ball ", '"news"', "film", "song", "[None]"]
    tags = {f"v{i}": (f"c{rng.integers(8)}", "|".join(rng.choice(words[:6], rng.integers(1, 5)))) for i in range(40)}
    tags |= {"apart": ("island", "sea|sand"), "none": ("c1", "[None]")}
    links = Counter()
    for channel, text in tags.values():
        for tag in {t.strip(' "').lower() for t in text.split("|")} - {"[none]"}:
            links["channel", channel, "tag", tag] += 1
    nodes = sorted({k[:2] for k in links} | {k[2:] for k in links})
    walk = np.zeros((len(nodes), len(nodes)))
    for k, weight in links.items():
        i, j = nodes.index(k[:2]), nodes.index(k[2:])
        walk[i, j] = walk[j, i] = weight
    walk /= walk.sum(axis=0)
    back = np.array([node in {("tag", "cricket"), ("tag", "film")} for node in nodes]) / 2
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * walk, 0.15 * back)
    found = {r[:2]: r.score for r in topic_leaders(*tagged_videos(spark, tags), {"cricket", "film", "unknown"}).collect()}
    assert sum(found.values()) == pytest.approx(1, abs=1e-8)
    assert found.keys() == {node for node, score in zip(nodes, exact) if score > 1e-12}
    for node, score in zip(nodes, exact):
        assert found.get(node, 0) == pytest.approx(score, abs=1e-8)
    assert topic_leaders(*tagged_videos(spark, tags), {"unknown"}).collect() == []


def test_pairs_of_many_tags(spark):
    many = "|".join(f"tag {i:03}" for i in range(120))
    tags = {f"v{i}": ("c", many) for i in range(3)} | {"one": ("c", "tag 001|TAG 002|tag 001"), "none": ("c", "[None]")}
    found = {(r.tag, r.other_tag): (r.videos, r.lift) for r in tag_pairs(*tagged_videos(spark, tags)).collect()}
    assert len(found) == 120 * 119 // 2
    assert found["tag 001", "tag 002"] == (4, 4 * 5 / (4 * 4)) and found["tag 001", "tag 003"] == (3, 3 * 5 / (4 * 3))


def test_pairs_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    # 40 short lists that fit one task by their size, and make 40 * 45 pairs.
    tags = {f"v{i}": ("c", "|".join(f"tag {(i * j) % 97:02}" for j in range(1, 11))) for i in range(1, 41)}
    whole = tag_pairs(*tagged_videos(spark, tags), 1)
    monkeypatch.setattr(topics, "PAIRS_A_TASK", 100)
    dealt = tag_pairs(*tagged_videos(spark, tags), 1)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(tags#\d+, (\d+)\), REPARTITION_BY_NUM", plan) == [str(40 * 45 // 100 + 1)]
    assert sorted(dealt.collect()) == sorted(whole.collect())


def test_archive_keeps_each_row_once_across_restarts(spark, tmp_folder):
    folder = sf("sf0.001")
    raw, inc = read_named_snapshots(spark, folder), read_named_snapshots(spark, folder, "snapshot_increment")
    first = raw.limit(1).withColumn("description", F.lit(None).cast("string"))
    # Rows that differ only in a null, in padding or in case.
    odd = first.unionByName(first.withColumn("description", F.lit(""))).unionByName(first.withColumn("title", F.concat(F.lit(" "), F.upper("title"))))
    for delivery in (raw, inc, raw, odd, odd):
        delivery.coalesce(1).write.mode("append").parquet(f"{tmp_folder}/source")
        start_archive(spark, f"{tmp_folder}/source", f"{tmp_folder}/archive", f"{tmp_folder}/checkpoint").awaitTermination()
    archive = archived_snapshots(spark, f"{tmp_folder}/archive")
    together = raw.unionByName(inc).unionByName(odd)
    assert as_multiset(collect(archive)) == as_multiset(collect(together.distinct()))
    doc = read_named_categories(spark, folder)
    assert as_multiset(collect(build_videos(archive, doc))) == as_multiset(collect(build_videos(together, doc)))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")


def test_archive_stream_does_not_count_what_it_remembers(spark, tmp_folder):
    """The count costs a second look at everything remembered for each new row."""
    read_named_snapshots(spark, sf("sf0.001")).limit(50).write.parquet(f"{tmp_folder}/source")
    query = start_archive(spark, f"{tmp_folder}/source", f"{tmp_folder}/archive", f"{tmp_folder}/checkpoint")
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsUpdated"] > 0
    assert state["numRowsTotal"] <= 0
