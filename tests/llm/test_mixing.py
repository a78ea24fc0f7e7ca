"""Source mixes with missing and repeated ids, and unequal odds against a plainly sorted sample."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trendspark.llm.mixing import mix_sources
from trendspark.llm.queries import source_mix


def test_missing_and_repeated_ids(spark):
    rows = [(None, "ten words " * 5, "same")] * 100
    rows += [(None, f"row {i} of ten words with a number in it", "apart") for i in range(300)]
    rows += [(7, f"text {i} " + "w " * (i % 50), "one id") for i in range(1000)] + [(8, "x y", "one id")] * 200
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    for source in ("same", "apart", "one id"):
        mixes = [r["mix"] for r in found if r["source"] == source]
        assert abs(sum(m["words"] for m in mixes) - mixes[0]["target"]) <= 0.01 * mixes[0]["target"] + 50 * (source == "same")
        assert all(0 <= m["words"] <= 2 * m["size"] for m in mixes)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_every_source_meets_its_target(spark, folder):
    found = source_mix(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")).select("doc_id", "source")
    sums = found.join(docs, "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert [r for r in sums.collect() if abs(r.taken - r.target) > 1] == []
    assert found.where("taken > 2 * size or taken < 0").count() == 0


def test_unequal_odds_equal_a_sorted_pareto_sample(spark):
    # One source of equally long texts, of which a third is wanted.
    rows = [(i, f"w {i}", "a", float(1 + i % 4)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    found = mix_sources(docs, preference="liked", share=1 / 3, seed=3)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(3), "doc_id", "text"), 12) + 0.5) / float(2**52)
    ranked = found.select("liked", "mix.copies", draw.alias("u")).toPandas()
    odds = ranked.liked * (1 / 3) / (2 / 3)
    order = (ranked.u / (1 - ranked.u) / odds).argsort()
    assert ranked.copies[order[:300]].eq(1).all() and ranked.copies[order[300:]].eq(0).all()
    shares = ranked.groupby("liked").copies.mean()
    assert shares.is_monotonic_increasing and shares[4.0] > 1.5 * shares[1.0]
