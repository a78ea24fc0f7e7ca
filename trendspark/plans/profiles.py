"""Profiles of the raw, lookup and videos tables, each in as few passes as possible.

Per-column statistics are computed in one aggregate per table (not one job per
column) and turned into rows with `stack`, so the number of scans does not grow
with the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.measures import round_ratio
from ..operators.cleaning import UNICODE_WHITESPACE, strip_chars
from ..operators.quantiles import exact_quantiles
from ..operators.ranking import order_spec, top_k
from ..operators.reshape import stack_rows
from ..schemas import COUNTER_COLUMNS
from ..session import checkpoint_root
from .videos import (
    TIMESTAMP_COLUMNS,
    complete_rows,
    deduplicated_rows,
)


def profile_preview(v: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the smallest video_id, in that order."""
    return top_k(v, n, asc=["video_id"])


def first_stored_rows(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first n rows of a Parquet table as stored, its files taken by name.

    Only as many files are read as it takes to find the rows.
    """
    files = sorted(spark.read.parquet(path).inputFiles())
    taken = n
    while True:
        rows = spark.read.parquet(*files[:taken]) if files else spark.read.parquet(path)
        rows = rows.orderBy("_metadata.file_name", "_metadata.row_index").limit(n)
        if taken >= len(files) or rows.count() == n:
            return rows
        taken *= 2


def first_category_items(doc: DataFrame, n: int = 5) -> DataFrame:
    """The first n items of the category documents, taken by etag, with nested fields as columns."""
    items = doc.select(F.col("etag").alias("_document"), F.posexplode("items").alias("_position", "item"))
    return items.orderBy("_document", "_position").limit(n).select("item.kind", "item.etag", "item.id", "item.snippet.*")


def profile_schema(raw: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-null count of every column, in one pass."""
    fields = raw.schema.fields
    wide = raw.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [
        (f.name, [F.lit(i + 1), F.lit(f.dataType.simpleString()), F.col(f"c{i}")])
        for i, f in enumerate(fields)
    ]
    out = wide.select(stack_rows(rows, ["column_name", "position", "data_type", "non_null"]))
    return out.select(
        F.col("position").cast("int").alias("position"),
        "column_name",
        "data_type",
        F.col("non_null").cast("long").alias("non_null"),
    )


def profile_shape(raw: DataFrame, lookup: DataFrame, videos: DataFrame) -> DataFrame:
    """Rows and columns of the raw table, the flattened lookup and the videos table."""
    parts = [
        ("snapshots", raw),
        ("categories", lookup),
        ("videos", videos),
    ]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        out = one if out is None else out.unionByName(one)
    return out


def profile_null_counts(raw: DataFrame) -> DataFrame:
    """Nulls per column of a table, with its row count; invalid text in a raw snapshot timestamp counts as null."""
    from ..functions.timestamps import parse_instant

    parsed = raw.withColumns({c: parse_instant(c) for c in TIMESTAMP_COLUMNS if c in raw.columns})
    cols = raw.columns
    wide = parsed.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    rows = [(c, [F.col(f"n{i}"), F.col("_total")]) for i, c in enumerate(cols)]
    return wide.select(stack_rows(rows, ["column_name", "null_count", "total_rows"]))


def profile_duplicate_count(raw: DataFrame) -> DataFrame:
    """Surplus identical rows among complete rows: rows minus distinct rows (0 when empty).

    The copies of each distinct row are counted with a partially aggregated group-by,
    so a row repeated a huge number of times is pre-counted inside every task.
    """
    counted = complete_rows(raw).groupBy(*complete_rows(raw).columns).count()
    return counted.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_rows")
    )


def profile_untrimmed_counts(raw: DataFrame) -> DataFrame:
    """Values of title and channelTitle with Unicode white space at either end, after deduplication."""
    rows = deduplicated_rows(raw)
    wide = rows.agg(
        *[
            F.count_if(F.col(c) != strip_chars(F.col(c), UNICODE_WHITESPACE)).alias(c)
            for c in ("title", "channelTitle")
        ]
    )
    return wide.select(
        stack_rows([("title", [F.col("title")]), ("channelTitle", [F.col("channelTitle")])],
               ["column_name", "untrimmed"])
    )


def profile_value_shares(k0: DataFrame, col: str = "language") -> DataFrame:
    """Rows and share of all rows per value of `col`, largest first.

    The total comes from a window over the grouped result, which has one row per
    label of a bounded labelling rule.
    """
    counts = k0.groupBy(col).agg(F.count(F.lit(1)).alias("snapshots"))
    total = F.sum("snapshots").over(Window.partitionBy())
    out = counts.withColumn("share", F.col("snapshots") / total)
    return out.orderBy(*order_spec(["share"], [col]))


def profile_zero_counts(k0: DataFrame, cols: list[str] = COUNTER_COLUMNS) -> DataFrame:
    """Zeros per counter column: count and percentage of all rows."""
    wide = k0.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c) == 0).alias(c) for c in cols],
    )
    rows = [
        (c, [F.col(c), round_ratio(F.col(c), F.col("_total"), factor=100)]) for c in cols
    ]
    return wide.select(stack_rows(rows, ["column_name", "zero_count", "zero_percentage"]))


def profile_distinct_values(lookup: DataFrame, col: str = "category_id") -> DataFrame:
    """Each distinct value of `col` with the number of rows carrying it (null is one value)."""
    return lookup.groupBy(col).agg(F.count(F.lit(1)).alias("items"))


# --- describe ------------------------------------------------------------------

_TEXT_TYPES = (T.StringType, T.BooleanType)
_INTEGER_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
QUARTILES = [0.25, 0.5, 0.75]


def _numeric_value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(name)).cast("double") / F.lit(1_000_000.0)
    return F.col(name).cast("double")


def profile_describe(
    v: DataFrame, exact: bool = True, accuracy: int = 100_000, materialize: bool = True
) -> DataFrame:
    """Summary statistics for every column.

    Text and boolean columns: non-null count, distinct values, most frequent value
    (ties: smallest text) and its count. Integer and timestamp columns: mean,
    sample standard deviation (integers only), min, quartiles and max; timestamps
    in seconds since the epoch. Quartiles interpolate linearly at q * (n - 1).

    Exact quartiles are computed by `operators.quantiles.exact_quantiles`, which
    ranks counted values across range partitions instead of merging a column's
    values in one task (it runs a few small jobs when called). With
    `exact=False` they come from a bounded-memory sketch (`percentile_approx`).

    The statistics take several passes over `v`; with `materialize` the input is
    checkpointed once (to the shared checkpoint folder) so its plan runs only once.
    """
    if materialize:
        checkpoint_root(v.sparkSession)
        v = v.checkpoint(eager=True)
    text_cols = [f.name for f in v.schema.fields if isinstance(f.dataType, _TEXT_TYPES)]
    num_cols = [
        f.name
        for f in v.schema.fields
        if isinstance(f.dataType, (*_INTEGER_TYPES, T.TimestampType))
    ]
    order = {name: i for i, name in enumerate(v.columns)}

    # Text: unpivot to (column, value) once, count each value with a partial aggregate,
    # then reduce per column. Each step is a hash aggregate, so no value list is gathered.
    pairs = v.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (
                            F.when(F.col(c), F.lit("true")).when(~F.col(c), F.lit("false"))
                            if isinstance(v.schema[c].dataType, T.BooleanType)
                            else F.col(c)
                        ).alias("value"),
                    )
                    for c in text_cols
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    value_counts = pairs.filter(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    text = value_counts.groupBy("column_name").agg(
        F.sum("count").cast("long").alias("non_null"),
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("top"),
    )
    # Every text column gets a row, also when it has no values at all.
    names = v.sparkSession.createDataFrame([(c,) for c in text_cols], "column_name string")
    text = names.join(text, "column_name", "left").select(
        "column_name",
        F.coalesce("non_null", F.lit(0).cast("long")).alias("non_null"),
        F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
        "top",
    )
    text = text.select(
        "column_name",
        "non_null",
        "distinct_values",
        F.col("top.value").alias("top_value"),
        (-F.col("top.neg")).cast("long").alias("top_count"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "stddev", "min", "p25", "p50", "p75", "max")],
    )

    # Numbers: one aggregate for the moments, and distributed exact (or sketched) quartiles.
    aggs = []
    for i, c in enumerate(num_cols):
        x = _numeric_value(v, c)
        is_time = isinstance(v.schema[c].dataType, T.TimestampType)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            (F.lit(None).cast("double") if is_time else F.stddev_samp(x)).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(x, QUARTILES, accuracy).alias(f"q{i}"))
    wide = v.agg(*aggs)
    if exact:
        quartiles = exact_quantiles(v, {c: _numeric_value(v, c) for c in num_cols}, QUARTILES)
        q = {r["column_name"]: [r["q0"], r["q1"], r["q2"]] for r in quartiles.collect()}
        quart = {c: [F.lit(x).cast("double") for x in q[c]] for c in num_cols}
    else:
        quart = {c: [F.col(f"q{i}")[j].cast("double") for j in range(3)] for i, c in enumerate(num_cols)}
    rows = [
        (
            c,
            [
                F.col(f"n{i}").cast("long"),
                F.col(f"mean{i}"),
                F.col(f"sd{i}"),
                F.col(f"min{i}"),
                *quart[c],
                F.col(f"max{i}"),
            ],
        )
        for i, c in enumerate(num_cols)
    ]
    numbers = wide.select(
        stack_rows(rows, ["column_name", "non_null", "mean", "stddev", "min", "p25", "p50", "p75", "max"])
    ).select(
        "column_name",
        "non_null",
        F.lit(None).cast("long").alias("distinct_values"),
        F.lit(None).cast("string").alias("top_value"),
        F.lit(None).cast("long").alias("top_count"),
        "mean",
        "stddev",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )
    out = text.unionByName(numbers)
    position = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return out.orderBy(position[F.col("column_name")]).select(
        "column_name",
        "non_null",
        "distinct_values",
        "top_value",
        "top_count",
        "mean",
        "stddev",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def approx_describe_quantiles(
    v: DataFrame,
    cols: tuple[str, ...] = (
        "view_count",
        "likes",
        "dislikes",
        "comment_count",
        "days_to_trend",
        "days_trending",
    ),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quartiles (rank error about 1/accuracy of the rows) in bounded memory."""
    wide = v.agg(
        *[
            F.percentile_approx(F.col(c), QUARTILES, accuracy).alias(f"q{i}")
            for i, c in enumerate(cols)
        ]
    )
    rows = [
        (c, [F.col(f"q{i}")[j].cast("double") for j in range(3)]) for i, c in enumerate(cols)
    ]
    return wide.select(stack_rows(rows, ["column_name", "p25", "p50", "p75"]))
