"""Channel ids, monthly trends, daily growth and previews on hand-written rows."""

from __future__ import annotations

from datetime import date, datetime

from trendspark import queries
from trendspark.plans import trends
from trendspark.plans.profiles import first_stored_rows, profile_null_counts

from .conftest import sf
from .helpers import collect, snapshots


def videos(spark):
    day = lambda m, d: datetime(2023, m, d)
    rows = [
        ("a", "Old name", "Music", day(1, 5), day(1, 9), 100, 5, 1, 4),
        ("b", "New name", "Music", day(3, 1), day(3, 2), 300, 0, 0, 30),
        ("c", "New name", "Film", day(3, 9), day(3, 9), 200, 10, 0, 0),
    ]
    return spark.createDataFrame(
        rows,
        "video_id string, channel_title string, category_name string, first_trending_date timestamp, "
        "last_trending_date timestamp, view_count long, likes long, dislikes long, comment_count long",
    )


def test_channels_are_told_apart_by_id(spark):
    raw = snapshots(
        spark,
        [
            {"video_id": "a", "trending_date": "2023-01-06T00:00:00Z", "channelId": "other"},
            {"video_id": "a", "trending_date": "2023-01-05T00:00:00Z", "channelId": "one"},
            {"video_id": "b", "trending_date": "2023-03-01T00:00:00Z", "channelId": "one"},
            {"video_id": "c", "trending_date": "unknown", "channelId": "two"},
        ],
    )
    assert sorted(collect(trends.channel_id_report(videos(spark), raw)), key=str) == [
        ("one", "New name", 2, 400, 200.0, 10.0, 1),
        (None, "New name", 1, 200, 200.0, 5.0, 1),
    ]


def test_months_have_no_gaps(spark):
    got = {(r[0], r[1]): tuple(r[2:]) for r in collect(trends.category_month_trend(videos(spark)))}
    assert len(got) == 6
    assert got["Music", date(2023, 1, 1)] == (1, 100, 10.0)
    assert got["Music", date(2023, 2, 1)] == got["Film", date(2023, 1, 1)] == (0, 0, None)
    assert got["Film", date(2023, 3, 1)] == (1, 200, 5.0)


def test_growth_is_per_day_since_the_previous_listing(spark):
    rows = [("a", datetime(2023, 1, 1), 100), ("a", datetime(2023, 1, 1), 200), ("a", datetime(2023, 1, 3), 300)]
    rows += [("a", datetime(2023, 1, 4), 150), ("b", datetime(2023, 1, 1), 7)]
    k = spark.createDataFrame(rows, "video_id string, trending_date timestamp, view_count long")
    assert sorted(collect(trends.video_growth_rates(k))) == [
        ("a", date(2023, 1, 3), 300, 2, 100, 50.0, 25.0),
        ("a", date(2023, 1, 4), 150, 1, -150, -150.0, -50.0),
    ]


def test_null_counts_of_any_table(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "")], "a int, b string")
    assert collect(profile_null_counts(df)) == [("a", 1, 3), ("b", 2, 3)]


def test_previews_follow_stored_order(spark, tmp_folder):
    spark.range(3).coalesce(1).write.parquet(f"{tmp_folder}/t/part=1")
    spark.range(10, 20).coalesce(1).write.parquet(f"{tmp_folder}/t/part=2")
    assert first_stored_rows(spark, f"{tmp_folder}/t/part=2").count() == 5
    assert [r["id"] for r in first_stored_rows(spark, f"{tmp_folder}/t/part=1").collect()] == [0, 1, 2]
    stored = spark.read.parquet(f"{sf('sf0.001')}/trending_snapshots.parquet")
    assert collect(queries.profile_preview_snapshots(spark, sf("sf0.001"))) == [tuple(r) for r in stored.take(5)]
    assert queries.profile_preview_categories(spark, sf("sf0.001")).columns == [
        "kind", "etag", "id", "title", "assignable", "channelId",
    ]
