"""A small hand-built case that exercises every cleaning and collapse rule.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendspark.plans import analyses as A
from trendspark.plans import quality as Q
from trendspark.plans.videos import build_videos, clean_snapshots, complete_rows, deduplicated_rows

from .helpers import category_doc, collect, snapshots


def row(vid, title, pub, chan, cat, trend, tags, views, likes, dislikes, comments, cd, rd, desc, channel_id="c1"):
    return {
        "video_id": vid, "title": title, "publishedAt": pub, "channelId": channel_id,
        "channelTitle": chan, "categoryId": cat, "trending_date": trend, "tags": tags,
        "view_count": views, "likes": likes, "dislikes": dislikes, "comment_count": comments,
        "thumbnail_link": "u", "comments_disabled": cd, "ratings_disabled": rd, "description": desc,
    }


ROWS = [
    row("a", "Song final", "2021-11-08T10:00:00Z", "Alpha", 10, "2021-11-12T00:00:00Z", "music", 1000, 80, 0, 15, False, False, "one"),
    row("a", " Tamil song ", "2021-11-08T10:00:00Z", "Alpha ", 10, "2021-11-09T00:00:00Z", "hindi|music", 400, 90, 5, 10, False, False, 'line one\nsaid "hi", twice'),
    row("a", "Song final", "2021-11-08T10:00:00Z", "Alpha", 10, "2021-11-12T00:00:00Z", "music", 1000, 80, 0, 15, False, False, "two"),
    row("b", "Trip to Cambodia", "2022-01-07T04:30:00Z", "Beta", 29, "2022-01-07T00:00:00Z", "[None]", 500, 50, 0, 0, True, False, None),
    row("c", "Sketch", "2022-12-30T23:00:00Z", "Alpha", 23, "2022-12-31T00:00:00Z", "fun", 0, 0, 0, 0, False, False, "x"),
    row("c", "Sketch", "2022-12-30T23:00:00Z", "Alpha", 23, "2023-01-01T00:00:00Z", "fun", 200, 20, 0, 0, False, False, "x"),
    row("d", "BANGLA sketch", "2023-01-02T08:00:00Z", "Gamma", 34, "2023-01-03T00:00:00Z", "fun", 200, 18, 0, 2, False, False, "x"),
    row("e", "No channel", "2023-01-02T08:00:00Z", None, 10, "2023-01-03T00:00:00Z", "fun", 70, 1, 0, 1, False, False, "x"),
    row("f", "Only zero", "2023-01-02T08:00:00Z", "Gamma", 10, "2023-01-03T00:00:00Z", "fun", 0, 3, 0, 1, False, False, "x"),
    row("g", "Hindi and English news", "2020-08-11T12:00:00Z", "Beta", 25, "2020-08-12T00:00:00Z", "news", 20000, 0, 0, 201, False, True, "x"),
]

LOOKUP = [("10", "Music"), ("23", "Comedy"), ("25", "News & Politics"), ("34", "Comedy")]

D = dt.datetime


@pytest.fixture(scope="module")
def inputs(spark):
    return snapshots(spark, ROWS), category_doc(spark, LOOKUP)


@pytest.fixture(scope="module")
def videos(inputs):
    return build_videos(*inputs)


def test_stage_counts(inputs):
    raw, _ = inputs
    assert complete_rows(raw).count() == 9
    assert deduplicated_rows(raw).count() == 8
    assert clean_snapshots(raw).count() == 6


def test_videos_table(videos):
    got = {
        r["video_id"]: (
            r["video_title"], r["channel_title"], r["category_name"], r["language"],
            r["first_trending_date"], r["last_trending_date"], r["days_to_trend"], r["days_trending"],
            r["view_count"], r["likes"], r["dislikes"], r["comment_count"],
        )
        for r in videos.collect()
    }
    assert got == {
        "a": ("Song final", "Alpha", "Music", "Hindi", D(2021, 11, 9), D(2021, 11, 12), 1, 4, 1000, 90, 5, 15),
        "b": ("Trip to Cambodia", "Beta", "Unknown Category", "Odia", D(2022, 1, 7), D(2022, 1, 7), 0, 1, 500, 50, 0, 0),
        "c": ("Sketch", "Alpha", "Comedy", "Unknown", D(2023, 1, 1), D(2023, 1, 1), 2, 1, 200, 20, 0, 0),
        "d": ("BANGLA sketch", "Gamma", "Comedy", "Bengali", D(2023, 1, 3), D(2023, 1, 3), 1, 1, 200, 18, 0, 2),
        "g": ("Hindi and English news", "Beta", "News & Politics", "English", D(2020, 8, 12), D(2020, 8, 12), 1, 1, 20000, 0, 0, 201),
    }


def test_cardinalities(videos):
    assert collect(A.overview_cardinalities(videos)) == [(5, 3, 4, 5)]


def test_category_rates_ordered_and_rounded_half_up(videos):
    assert collect(A.category_interaction_rate(videos)) == [
        ("Music", 11.0),
        ("Comedy", 10.0),
        ("Unknown Category", 10.0),
        ("News & Politics", 1.01),
    ]


def test_average_days_to_trend(videos):
    assert collect(A.average_days_to_trend(videos)) == [(1.0,)]


def test_best_weekday_keeps_exact_ties(videos):
    rows = collect(A.category_best_weekday(videos))
    assert len(rows) == 5
    comedy = sorted(r[1] for r in rows if r[0] == "Comedy")
    assert comedy == ["Friday", "Monday"]


def test_order_violations(inputs):
    k = clean_snapshots(inputs[0])
    assert collect(Q.quality_date_order(k)) == [(0, 1)]
    assert [r[0] for r in collect(Q.quality_timestamp_order(k))] == ["b"]


def test_no_python_in_plan(videos):
    plan = videos._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_language_is_per_snapshot(inputs):
    langs = clean_snapshots(inputs[0]).filter(F.col("video_id") == "a").select("language").distinct()
    assert sorted(r[0] for r in collect(langs)) == ["Hindi", "Unknown"]
