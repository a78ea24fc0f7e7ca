"""Every query with a plain-SQL statement gives the same rows in Spark and in DuckDB.

A query `name` in `trendspark.queries` is checked against `duckdb_sql.NAME_SQL`,
as multisets of rows, on the sample tables and on the table copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect
import os

import duckdb
import pytest

from trendspark import queries
from trendspark.plans import duckdb_sql

from .conftest import data_dir
from .helpers import as_multiset, collect

TABLES = ("trending_snapshots", "category_feed", "snapshot_increment")

CHECKED = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__
    and hasattr(duckdb_sql, f"{name.upper()}_SQL")
    and not name.startswith("approx_")
)
APPROXIMATE = ["approx_overview_cardinalities", "approx_category_distinct_channels"]


def folders() -> list[str]:
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_dir(), "..", "odd")) or os.path.isdir(os.path.join(data_dir(), "odd")):
        out.append("odd")
    return out


def folder_path(name: str) -> str:
    direct = os.path.join(data_dir(), name)
    return direct if os.path.isdir(direct) else os.path.join(data_dir(), "..", name)


@pytest.fixture(scope="module", params=folders())
def tables(request):
    folder = folder_path(request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    yield folder, con
    con.close()


def test_every_sql_statement_has_a_query():
    names = {n[: -len("_SQL")].lower() for n in dir(duckdb_sql) if n.endswith("_SQL") and n.isupper()}
    helpers = {"ingest_snapshot_csv", "ingest_category_json", "stream_daily_trending", "stream_archive_snapshots"}
    assert names - set(CHECKED) - set(APPROXIMATE) - helpers == set()


@pytest.mark.parametrize("name", APPROXIMATE)
def test_estimates_within_five_percent(spark, tables, name):
    folder, con = tables
    got = as_multiset(collect(getattr(queries, name)(spark, folder)))
    want = as_multiset(con.sql(getattr(duckdb_sql, f"{name.upper()}_SQL")).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(b, float):
                assert abs(a - b) <= 0.05 * abs(b)
            else:
                assert a == b


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    got = collect(getattr(queries, name)(spark, folder))
    want = con.sql(getattr(duckdb_sql, f"{name.upper()}_SQL")).fetchall()
    assert as_multiset(got) == as_multiset(want)


ORDERED = [
    "category_video_count",
    "category_interaction_rate",
    "category_disabled_share",
    "category_days_to_trend",
    "channel_top_average_views",
    "video_top_interaction_rate",
    "language_average_views",
    "trending_by_year",
    "weekday_interaction_rate",
    "profile_value_shares",
]


@pytest.mark.parametrize("name", ORDERED)
def test_row_order_matches_sql(spark, tables, name):
    folder, con = tables
    got = collect(getattr(queries, name)(spark, folder))
    want = con.sql(getattr(duckdb_sql, f"{name.upper()}_SQL")).fetchall()
    assert [as_multiset([r])[0] for r in got] == [as_multiset([r])[0] for r in want]
