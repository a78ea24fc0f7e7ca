"""Empty input, ties, padding, placeholders, large counters and malformed timestamps.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from trendspark.plans import analyses as A
from trendspark.plans import profiles as P
from trendspark.plans import quality as Q
from trendspark.plans import reports as R
from trendspark.plans.videos import build_videos, clean_snapshots
from trendspark.operators.cleaning import parse_timestamps

from .helpers import category_doc, collect, snapshots


def snap(vid, title="t", chan="C", views=100, likes=10, pub="2022-01-03T10:00:00Z", trend="2022-01-04T00:00:00Z",
         cat=1, tags="x", dislikes=0, comments=1):
    return {
        "video_id": vid, "title": title, "publishedAt": pub, "channelId": "id", "channelTitle": chan,
        "categoryId": cat, "trending_date": trend, "tags": tags, "view_count": views, "likes": likes,
        "dislikes": dislikes, "comment_count": comments, "thumbnail_link": "u",
        "comments_disabled": False, "ratings_disabled": False, "description": "d",
    }


@pytest.fixture(scope="module")
def doc(spark):
    return category_doc(spark, [("1", "One"), ("2", None)])


def test_empty_input(spark, doc):
    v = build_videos(snapshots(spark, []), doc)
    assert collect(A.overview_row_count(v)) == [(0,)]
    assert collect(A.average_days_to_trend(v)) == [(None,)]
    assert collect(A.category_video_count(v)) == []
    assert collect(A.video_comments_disabled_share(v)) == [(None,)]
    k = clean_snapshots(snapshots(spark, []))
    assert collect(Q.quality_midnight_check(k)) == [(0, True)]
    assert [r[2] for r in collect(Q.quality_engagement_bounds(k))] == [True, True, True]
    assert collect(P.profile_duplicate_count(snapshots(spark, []))) == [(0,)]


def test_zero_view_sum_gives_null_rate(spark, doc):
    rows = [snap("a", views=5), snap("b", views=-5)]
    v = build_videos(snapshots(spark, rows), doc)
    assert collect(A.category_interaction_rate(v)) == [("One", None)]


def test_eleven_tied_channels_keep_first_ten_by_name(spark, doc):
    rows = [snap(f"v{i}", chan=f"ch{i:02d}") for i in range(11)]
    v = build_videos(snapshots(spark, rows), doc)
    got = [r[0] for r in collect(A.channel_top_total_views(v))]
    assert got == [f"ch{i:02d}" for i in range(10)]


def test_rates_equal_only_after_rounding_do_not_tie(spark, doc):
    # Monday rate 10/3000 = 0.3333..%, Tuesday 1/300 exactly the same; Wednesday slightly lower.
    rows = [
        snap("a", pub="2022-01-03T10:00:00Z", views=3000, likes=10, comments=0),
        snap("b", pub="2022-01-04T10:00:00Z", views=300, likes=1, comments=0),
        snap("c", pub="2022-01-05T10:00:00Z", views=3001, likes=10, comments=0),
    ]
    v = build_videos(snapshots(spark, rows), doc)
    got = sorted(r[1] for r in collect(A.category_best_weekday(v)))
    assert got == ["Monday", "Tuesday"]
    rows[1] = snap("b", pub="2022-01-04T10:00:00Z", views=29999, likes=100, comments=0)
    v = build_videos(snapshots(spark, rows), doc)
    got = collect(A.category_best_weekday(v))
    assert [r[1] for r in got] == ["Tuesday"]
    assert got[0][2] == 0.33


def test_padding_is_kept_by_default_and_counted(spark, doc):
    rows = [snap("a", title="\ttabbed ", chan=" spaced "), snap("b", title="NA", chan="None")]
    raw = snapshots(spark, rows)
    v = build_videos(raw, doc)
    titles = {r[0]: (r[1], r[2]) for r in collect(v.select("video_id", "video_title", "channel_title"))}
    assert titles == {"a": ("\ttabbed ", "spaced"), "b": ("NA", "None")}
    assert dict(collect(P.profile_untrimmed_counts(raw))) == {"title": 1, "channelTitle": 1}


def test_large_counters_do_not_overflow(spark, doc):
    big = 3 * 2**31
    rows = [snap("a", views=big, likes=big // 2), snap("b", views=big, likes=big // 2)]
    v = build_videos(snapshots(spark, rows), doc)
    assert collect(A.category_total_views(v)) == [("One", 2 * big)]
    assert collect(A.category_interaction_rate(v)) == [("One", 50.0)]


def test_malformed_timestamps(spark, doc):
    rows = [snap("a", pub="2022-02-30T10:00:00Z"), snap("b", trend="2022-07-15T25:10:00Z"),
            snap("c", pub="unknown"), snap("d", pub="2022-01-03 10:00:00"), snap("e")]
    raw = snapshots(spark, rows)
    v = build_videos(raw, doc)
    assert [r[0] for r in collect(v.select("video_id"))] == ["e"]
    strict = parse_timestamps(raw.select("publishedAt"), ["publishedAt"], strict=True)
    with pytest.raises(PySparkException):
        strict.collect()
    reasons = sorted(r["reason"] for r in Q.quarantine_bad_snapshots(raw).collect())
    assert reasons == ["bad_timestamp"] * 4


def test_checks_report_violations(spark, doc):
    rows = [
        snap("a", views=10, likes=20),
        snap("b", trend="2022-01-04T05:00:00Z"),
        snap("c", pub="2022-01-05T10:00:00Z", trend="2022-01-04T00:00:00Z"),
    ]
    k = clean_snapshots(snapshots(spark, rows))
    assert dict((r[0], r[1]) for r in collect(Q.quality_engagement_bounds(k)))["likes"] == 1
    assert collect(Q.quality_midnight_check(k)) == [(1, False)]
    assert collect(Q.quality_date_order(k)) == [(1, 1)]


def test_unknown_and_null_named_categories(spark, doc):
    rows = [snap("a", cat=2), snap("b", cat=99), snap("c", cat=1)]
    v = build_videos(snapshots(spark, rows), doc)
    names = dict(collect(v.select("video_id", "category_name")))
    assert names == {"a": "Unknown Category", "b": "Unknown Category", "c": "One"}


def test_report_filter_and_reports_agree(spark, doc):
    rows = [snap(f"v{i}", chan=f"c{i % 3}", views=100 + i, cat=1 + i % 2,
                 trend=f"202{1 + i % 3}-01-04T00:00:00Z", pub=f"202{1 + i % 3}-01-03T00:00:00Z") for i in range(12)]
    v = build_videos(snapshots(spark, rows), doc)
    sliced = R.report_filter(v, years=[2022], categories=["One"])
    assert all(r["category_name"] == "One" and r["first_trending_date"].year == 2022 for r in sliced.collect())
    assert sliced.count() == v.filter((F.year("first_trending_date") == 2022) & (F.col("category_name") == "One")).count()
    channels = {r[0]: r for r in collect(R.report_channels(v))}
    for name, count in collect(A.channel_top_video_count(v)):
        assert channels[name][1] == count
    cats = {r[0]: r for r in collect(R.report_categories(v))}
    for name, rate in collect(A.category_interaction_rate(v)):
        assert cats[name][4] == rate


def test_describe_on_empty_input_has_every_column(spark, doc):
    v = build_videos(snapshots(spark, []), doc)
    rows = {r["column_name"]: r for r in P.profile_describe(v).collect()}
    assert list(rows) == v.columns
    assert rows["video_title"]["non_null"] == 0 and rows["video_title"]["top_value"] is None
    assert rows["view_count"]["non_null"] == 0 and rows["view_count"]["p50"] is None
