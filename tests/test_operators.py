"""Generic operators on small made-up frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendspark.functions.timestamps import parse_instant
from trendspark.operators.cleaning import UNICODE_WHITESPACE, cast_columns, trim_text
from trendspark.operators.collapse import collapse_snapshots
from trendspark.operators.lookup import category_lookup, flatten_categories
from trendspark.operators.ranking import best_per_group, first_n_per_group, order_spec, top_k
from trendspark.schemas import CATEGORY_DOCUMENT_SCHEMA

from .helpers import category_doc, collect


def test_collapse_first_last_and_maxima(spark):
    df = spark.createDataFrame(
        [("a", 2, 10, "late"), ("a", 1, 5, "early"), ("a", 2, 9, "late-low"), ("b", 1, 1, "only")],
        "k string, day int, v int, t string",
    )
    out = collapse_snapshots(df, "k", ["day", "v"], first=["t"], last=["t"], maxima=["v"], span=("day", "lo", "hi"))
    assert sorted(collect(out)) == [("a", "early", "late", 10, 1, 2), ("b", "only", "only", 1, 1, 1)]


def test_trim_modes(spark):
    df = spark.createDataFrame([("  x\t ",)], "s string")
    assert collect(trim_text(df, ["s"])) == [("  x\t",)]
    assert collect(trim_text(df, ["s"], all_whitespace=True)) == [("x",)]
    assert "　" in UNICODE_WHITESPACE and "a" not in UNICODE_WHITESPACE


def test_cast_columns_nulls_what_does_not_convert(spark):
    df = spark.createDataFrame([("12", "x"), ("1.5", "2")], "a string, b string")
    assert collect(cast_columns(df, {"a": "int", "b": "int"})) == [(12, None), (None, 2)]


def test_category_ids_and_duplicates(spark):
    doc = category_doc(spark, [("10", "A"), ("x1", "B"), ("10", "C"), ("11", None), ("11", "D"), ("99999999999", "E")])
    assert collect(flatten_categories(doc)) == [(10, "A"), (None, "B"), (10, "C"), (11, None), (11, "D"), (None, "E")]
    assert sorted(collect(category_lookup(doc))) == [(10, "A"), (11, "D")]


def test_names_do_not_depend_on_the_order_of_documents(spark):
    def doc(etag, name):
        return ("kind", etag, [("k", "e", "10", (name, True, "c"))])

    docs = [doc("b", "Second"), doc("a", None), doc("aa", "First")]
    for rows in (docs, docs[::-1]):
        frame = spark.createDataFrame(rows, CATEGORY_DOCUMENT_SCHEMA)
        assert collect(category_lookup(frame)) == [(10, "First")]


def test_ranking_helpers(spark):
    df = spark.createDataFrame(
        [("x", "b", 5), ("x", "a", 5), ("x", "c", 1), ("y", "z", 2)], "g string, name string, v long"
    )
    assert sorted(collect(best_per_group(df, "g", "v", "name"))) == [("x", "a", 5), ("y", "z", 2)]
    firsts = first_n_per_group(df, "g", 2, order_spec(["v"], ["name"]))
    assert sorted((r["g"], r["position"], r["name"]) for r in firsts.collect()) == [
        ("x", 1, "a"), ("x", 2, "b"), ("y", 1, "z"),
    ]
    assert [r["name"] for r in top_k(df, 2, ["v"], ["name"]).collect()] == ["a", "b"]


def test_shuffle_partitions_follow_input_size(spark):
    from trendspark import session

    from .conftest import sf

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        path = f"{sf('sf0.01')}/trending_snapshots.parquet"
        assert session.input_bytes(spark, [path]) > 0
        n = session.size_for_input(spark, [path])
        assert n == spark.sparkContext.defaultParallelism
        assert session.size_for_input(spark, [path], explicit=True) == n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_instants_are_cast_and_still_held_to_their_layout(spark):
    """Every snapshot has two of them, and reading them by a format takes many times longer."""
    good = {"2020-02-29T23:59:59Z": 1583020799, "1969-12-31T23:59:59Z": -1, "0000-01-01T00:00:00Z": -62167219200}
    bad = ["2020-02-30T00:00:00Z", "2020-01-01T24:00:00Z", "2020-01-01T00:00:00Z\n", " 2020-01-01T00:00:00Z", "2020-01-01", "", None]
    texts = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    parsed = texts.select("t", F.unix_seconds(parse_instant("t")))
    assert dict(collect(parsed)) == good | dict.fromkeys(bad)
    assert "gettimestamp" not in parsed._jdf.queryExecution().executedPlan().toString().lower()
