"""Properties: order and partitioning do not matter, repeated rows change nothing,
the videos-table invariants hold, and group counts add up. Generated rows are made up.
"""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendspark.plans import analyses as A
from trendspark.plans.duckdb_sql import BUILD_VIDEOS_SQL
from trendspark.plans.videos import build_videos
from trendspark.sources.tables import read_named_categories, read_named_snapshots

from .conftest import sf
from .helpers import as_multiset, category_doc, collect, snapshots


@pytest.fixture(scope="module")
def inputs(spark):
    folder = sf("sf0.001")
    return read_named_snapshots(spark, folder), read_named_categories(spark, folder)


def test_order_partitioning_and_repeats_do_not_matter(inputs):
    raw, doc = inputs
    base = as_multiset(collect(build_videos(raw, doc)))
    shuffled = raw.orderBy(F.rand(3)).repartition(7)
    assert as_multiset(collect(build_videos(shuffled, doc))) == base
    repeated = raw.unionByName(raw.sample(fraction=0.3, seed=5)).coalesce(2)
    assert as_multiset(collect(build_videos(repeated, doc))) == base


def test_invariants_and_counts_add_up(inputs):
    v = build_videos(*inputs)
    n = v.count()
    assert v.select("video_id").distinct().count() == n
    assert v.dropna().count() == n
    assert v.filter((F.col("view_count") == 0) | (F.col("days_trending") < 1)).count() == 0
    for q in (A.category_video_count, A.language_video_count, A.trending_by_year, A.weekday_video_count):
        assert sum(r[1] for r in collect(q(v))) == n


STAMP = st.one_of(
    st.sampled_from(["2021-11-09T00:00:00Z", "2021-11-10T00:00:00Z", "2022-02-28T23:59:59Z",
                     "2021-11-09T13:45:00Z", "2022-02-30T00:00:00Z", "unknown", "", None]),
)
TEXT = st.sampled_from(["Song", " Tamil song ", "HINDI\tnews", "Trip to Cambodia", "NA", "", "bangla", None])
ROW = st.fixed_dictionaries(
    {
        "video_id": st.sampled_from(["a", "b", "c"]),
        "title": TEXT,
        "publishedAt": STAMP,
        "channelId": st.sampled_from(["c1", "c2"]),
        "channelTitle": st.sampled_from(["Alpha", "Alpha ", " Beta", None]),
        "categoryId": st.sampled_from([1, 2, 3, None]),
        "trending_date": STAMP,
        "tags": st.sampled_from(["music", "hindi|tamil", "[None]", None]),
        "view_count": st.sampled_from([0, 5, 100, 3 * 2**31, -1, None]),
        "likes": st.sampled_from([0, 3, 200]),
        "dislikes": st.sampled_from([0, 1]),
        "comment_count": st.sampled_from([0, 7]),
        "thumbnail_link": st.just("u"),
        "comments_disabled": st.booleans(),
        "ratings_disabled": st.booleans(),
        "description": st.sampled_from(["x", None]),
    }
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=25))
def test_random_rows_match_sql(spark, rows):
    raw = snapshots(spark, rows)
    doc = category_doc(spark, [("1", "One"), ("2", None), ("2", "Two"), ("x", "Bad")])
    got = as_multiset(collect(build_videos(raw, doc)))
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    snapshot_table = raw.toArrow()
    category_table = doc.toArrow()
    con.register("trending_snapshots", snapshot_table)
    con.register("category_feed", category_table)
    want = as_multiset(con.sql(BUILD_VIDEOS_SQL).fetchall())
    assert got == want
