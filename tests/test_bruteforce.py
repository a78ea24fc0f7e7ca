"""Queries without a SQL statement, checked against brute-force pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from trendspark import queries
from trendspark.functions.timestamps import utc_date
from trendspark.plans import quality as Q
from trendspark.plans.language_model import confidence_cut, evaluate, video_texts
from trendspark.plans.videos import clean_snapshots
from trendspark.sources.tables import read_named_snapshots

from .conftest import sf

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def videos_pd(spark):
    return queries.build_videos(spark, sf(FOLDER)).toPandas()


def test_profile_describe(spark, videos_pd):
    got = {r["column_name"]: r for r in queries.profile_describe(spark, sf(FOLDER)).collect()}
    assert list(got) == list(videos_pd.columns)
    for c in ["video_title", "channel_title", "category_name", "language", "comments_disabled"]:
        s = videos_pd[c].map(lambda x: str(x).lower() if isinstance(x, (bool, np.bool_)) else x)
        counts = s.value_counts()
        top = sorted(counts[counts == counts.max()].index)[0]
        assert (got[c]["non_null"], got[c]["distinct_values"], got[c]["top_value"], got[c]["top_count"]) == (
            s.notna().sum(), s.nunique(), top, counts.max())
    for c in ["view_count", "days_to_trend", "published_at"]:
        x = videos_pd[c]
        if pd.api.types.is_datetime64_any_dtype(x):
            x = (x - pd.Timestamp("1970-01-01")).dt.total_seconds()
        x = x.astype(float)
        q = np.quantile(x, [0.25, 0.5, 0.75])
        row = got[c]
        assert row["mean"] == pytest.approx(x.mean())
        assert row["min"] == x.min() and row["max"] == x.max()
        assert [row["p25"], row["p50"], row["p75"]] == pytest.approx(list(q))
        if c == "published_at":
            assert row["stddev"] is None
        else:
            assert row["stddev"] == pytest.approx(x.std(ddof=1))


def test_approx_quantiles_rank_error(spark, videos_pd):
    n = len(videos_pd)
    for r in queries.approx_describe_quantiles(spark, sf(FOLDER)).collect():
        x = videos_pd[r["column_name"]].astype(float).to_numpy()
        for q, v in zip([0.25, 0.5, 0.75], [r["p25"], r["p50"], r["p75"]]):
            assert (x < v).sum() <= q * n + 0.01 * n
            assert (x <= v).sum() >= q * n - 0.01 * n


def test_profile_schema_and_shape(spark):
    raw = read_named_snapshots(spark, sf(FOLDER)).toPandas()
    rows = queries.profile_schema(spark, sf(FOLDER)).collect()
    assert [r["column_name"] for r in rows] == list(raw.columns)
    assert [r["position"] for r in rows] == list(range(1, 17))
    assert {r["column_name"]: r["non_null"] for r in rows} == raw.notna().sum().to_dict()
    types = {r["column_name"]: r["data_type"] for r in rows}
    assert types["view_count"] == "bigint" and types["categoryId"] == "int" and types["title"] == "string"
    shape = {r["table_name"]: (r["rows"], r["columns"]) for r in queries.profile_shape(spark, sf(FOLDER)).collect()}
    assert shape["snapshots"] == (len(raw), 16)
    assert shape["videos"][1] == 16 and shape["categories"][1] == 2


def test_counter_decreases(spark):
    k = clean_snapshots(read_named_snapshots(spark, sf(FOLDER))).withColumn("day", utc_date("trending_date"))
    pdf = k.toPandas()
    daily = pdf.groupby(["video_id", "day"])[["view_count", "likes", "dislikes", "comment_count"]].max()
    want = set()
    for vid, g in daily.groupby(level=0):
        g = g.sort_index()
        for c in g.columns:
            prev = g[c].shift(1)
            for (v, d), cur, p in zip(g.index, g[c], prev):
                if not pd.isna(p) and cur < p:
                    want.add((v, d, c, int(p), int(cur)))
    got = {tuple(r) for r in queries.counter_decreases(spark, sf(FOLDER)).collect()}
    assert got == want


def test_quality_audit_agrees_with_single_checks(spark):
    folder = sf(FOLDER)
    audit = {r["check"]: (r["violations"], r["rows_checked"], r["passed"]) for r in queries.quality_audit(spark, folder).collect()}
    assert len(audit) == 12
    raw = read_named_snapshots(spark, folder)
    assert audit["duplicate_rows"][0] == queries.profile_duplicate_count(spark, folder).first()[0]
    untrimmed = dict((r[0], r[1]) for r in queries.profile_untrimmed_counts(spark, folder).collect())
    assert audit["untrimmed_title"][0] == untrimmed["title"]
    assert audit["untrimmed_channel"][0] == untrimmed["channelTitle"]
    assert audit["zero_views"][0] == queries.quality_zero_view_rows(spark, folder).count()
    order = queries.quality_date_order(spark, folder).first()
    assert audit["published_after_trending"][0] == order["timestamp_violations"]
    assert audit["published_date_after_trending_date"][0] == order["violations"]
    assert audit["trending_not_midnight"][0] == queries.quality_midnight_check(spark, folder).first()[0]
    bounds = dict((r[0], r[1]) for r in queries.quality_engagement_bounds(spark, folder).collect())
    assert audit["likes_above_views"][0] == bounds["likes"]
    assert audit["comments_above_views"][0] == bounds["comment_count"]
    assert audit["dislikes_above_views"][0] == bounds["dislikes"]
    k_rows = queries.clean_snapshots(spark, folder).count()
    assert audit["likes_above_views"][1] == k_rows
    nulls = raw.count() - raw.dropna(subset=[c for c in raw.columns if c not in ("channelId", "thumbnail_link", "description")]).count()
    assert audit["null_rows"][0] >= nulls
    for check, (v, _, passed) in audit.items():
        assert passed == (v == 0)


def test_quarantine_adds_up(spark):
    raw = read_named_snapshots(spark, sf(FOLDER))
    q, k = Q.quarantine_split(raw)
    assert q.count() + k.count() == raw.count()
    assert {r[0] for r in Q.reason_counts(q).collect()} <= set(Q.REASONS)


def test_trending_streaks(spark):
    got = {r["video_id"]: tuple(r)[1:] for r in queries.video_trending_streaks(spark, sf(FOLDER)).collect()}
    videos = {r["video_id"]: r["days_trending"] for r in queries.build_videos(spark, sf(FOLDER)).collect()}
    assert set(got) == set(videos)
    for vid, (distinct_days, runs, longest, span) in got.items():
        assert span == videos[vid]
        assert 1 <= longest <= distinct_days <= span and 1 <= runs <= distinct_days


def test_language_model_beats_majority_on_held_out_videos(spark):
    texts = video_texts(read_named_snapshots(spark, sf("sf0.1")))
    r = evaluate(texts).first()
    assert r["test_videos"] > 100
    assert r["accuracy"] > r["majority_accuracy"]


def test_language_backfill_keeps_rule_labels(spark):
    out = queries.language_model_backfill(spark, sf(FOLDER))
    rows = out.collect()
    assert len(rows) == queries.build_videos(spark, sf(FOLDER)).count()
    for r in rows:
        if r["rule_language"] != "Unknown":
            assert r["language"] == r["rule_language"]
        assert 0.0 <= r["confidence"] <= 1.0


def test_backfill_cut_follows_held_out_precision(spark):
    # Labels of high confidence are right, of middling confidence mostly, of low confidence never.
    rows = [("Tamil", "Tamil", 0.999)] * 40 + [("Tamil", "Hindi" if i < 5 else "Tamil", 0.9) for i in range(40)]
    rows += [("Tamil", "Hindi", 0.6)] * 40
    scored = spark.createDataFrame(rows, "rule_language string, model_language string, confidence double")
    assert confidence_cut(scored, precision=0.9) == 1.0
    assert confidence_cut(scored, precision=0.99) == 3.0
    assert confidence_cut(scored.where("confidence < 0.7")) is None


def test_exact_quantiles_match_numpy_with_a_hot_value(spark):
    from pyspark.sql import functions as F

    from trendspark.operators.quantiles import exact_quantiles

    # One value holds a third of the rows; another column is partly null.
    rows = [(7 if i % 3 == 0 else i, None if i % 4 == 0 else -i * 0.5) for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b double")
    got = {r["column_name"]: r for r in exact_quantiles(df, {"a": F.col("a"), "b": F.col("b")}, [0.1, 0.5, 0.9]).collect()}
    pdf = df.toPandas()
    for c in ["a", "b"]:
        x = pdf[c].dropna().astype(float).to_numpy()
        assert got[c]["n"] == len(x)
        assert [got[c]["q0"], got[c]["q1"], got[c]["q2"]] == pytest.approx(list(np.quantile(x, [0.1, 0.5, 0.9])))
