"""Versions of videos, tags, returning channels and restated deliveries on hand-written rows."""

from __future__ import annotations

from datetime import date, datetime

from trendspark import queries
from trendspark.plans import history

from .conftest import sf
from .helpers import collect

VIDEO = "video_id string, channel_title string, first_trending_date timestamp, view_count long, likes long, dislikes long, comment_count long"


def test_versions_follow_the_last_snapshot_of_a_day(spark):
    day = lambda d, h=0: datetime(2023, 1, d, h)
    rows = [
        ("a", day(1), 5, "one"), ("a", day(1), 9, "two"), ("a", day(2), 1, "two"),
        ("a", day(5), 1, "one"), ("a", day(9), 1, "two"), ("b", day(3), 1, "x"),
    ]
    k = spark.createDataFrame(
        [(i, t, v, title, "c", 1, False, True) for i, t, v, title in rows],
        "video_id string, trending_date timestamp, view_count long, video_title string, channel_title string, "
        "category_id int, comments_disabled boolean, ratings_disabled boolean",
    )
    found = history.video_attribute_history(k).select("video_id", "version", "video_title", "valid_from", "valid_to")
    assert sorted(collect(found)) == [
        ("a", 1, "two", date(2023, 1, 1), date(2023, 1, 4)),
        ("a", 2, "one", date(2023, 1, 5), date(2023, 1, 8)),
        ("a", 3, "two", date(2023, 1, 9), None),
        ("b", 1, "x", date(2023, 1, 3), None),
    ]


def test_a_video_counts_once_under_each_of_its_tags(spark):
    k = spark.createDataFrame(
        [("a", 'Music| "new song" |music'), ("a", "MUSIC||x"), ("b", '"music"'), ("c", "[None]")], "video_id string, tags string"
    )
    v = spark.createDataFrame([(i, "c", datetime(2023, 1, 1), 100, 5, 0, n) for n, i in enumerate("abc")], VIDEO)
    assert sorted(collect(history.tag_report(v, k))) == [("music", 2, 200, 5.5), ("new song", 1, 100, 5.0), ("x", 1, 100, 5.0)]


def test_cohorts_have_a_row_for_every_later_month(spark):
    months = [("a", 1), ("a", 3), ("b", 1), ("c", 2), ("c", 2)]
    v = spark.createDataFrame([(str(n), c, datetime(2023, m, 9), 1, 0, 0, 0) for n, (c, m) in enumerate(months)], VIDEO)
    assert sorted(collect(history.channel_cohort_retention(v))) == [
        (date(2023, 1, 1), 0, 2, 2, 1.0),
        (date(2023, 1, 1), 1, 2, 0, 0.0),
        (date(2023, 1, 1), 2, 2, 1, 0.5),
        (date(2023, 2, 1), 0, 1, 1, 1.0),
        (date(2023, 2, 1), 1, 1, 0, 0.0),
    ]
    assert history.channel_cohort_retention(v.where("false")).count() == 0


def test_a_delivery_is_compared_day_by_day(spark):
    def rows(*cells):
        schema = "video_id string, trending_date timestamp, view_count long, likes long, dislikes long, comment_count long"
        return spark.createDataFrame([(i, datetime(2023, 1, d), views, 1, 1, 1) for i, d, views in cells], schema)

    held = rows(("a", 1, 5), ("a", 2, 10), ("b", 2, 7), ("b", 2, 6), ("c", 3, 1), ("c", 9, 1))
    delivered = rows(("a", 2, 8), ("b", 2, 7), ("d", 3, 4))
    assert sorted(collect(history.reconcile_delivery(held, delivered)), key=str) == [
        ("a", date(2023, 1, 2), "restated", -2, 0, 0, 0),
        ("b", date(2023, 1, 2), "unchanged", 0, 0, 0, 0),
        ("c", date(2023, 1, 3), "missing", None, None, None, None),
        ("d", date(2023, 1, 3), "added", None, None, None, None),
    ]
    assert history.reconcile_delivery(held, delivered.where("false")).count() == 0


def test_history_queries_keep_their_totals(spark):
    folder = sf("sf0.001")
    versions = queries.video_attribute_history(spark, folder)
    assert versions.where("valid_to is null").count() == queries.overview_row_count(spark, folder).first()[0]
    channels = queries.channel_cohort_retention(spark, folder).where("months_since = 0")
    assert channels.where("retention <> 1").count() == 0 and channels.count() > 0
    assert queries.tag_report(spark, folder).count() > 0
    assert {r["status"] for r in queries.reconcile_delivery(spark, folder).collect()} >= {"added", "unchanged", "restated"}
