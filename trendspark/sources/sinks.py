"""Outputs: replace a table in any Spark format, or export a headed CSV folder."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from ..session import scratch_path
from .files import hadoop_fs, put_in_place, read_csv_by_header

# Writer options that make a CSV folder read back unchanged: padding is kept,
# timestamps keep microseconds and are written in UTC, quotes are doubled, and
# null (unquoted empty field) stays distinct from empty text (quoted empty field).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "nullValue": "",
    "emptyValue": '""',
}


def _replace(writer: DataFrameWriter, spark: SparkSession, target: str) -> None:
    """Write beside the target, and put the result in its place once it is complete."""
    fs, final = hadoop_fs(spark, target)
    written = f"{final.getParent().toString()}/.{final.getName()}.{uuid.uuid4().hex}"
    try:
        writer.save(written)
    except BaseException:
        fs.delete(hadoop_fs(spark, written)[1], True)
        raise
    put_in_place(spark, written, target)


def write_table(
    df: DataFrame,
    target: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    as_table: bool = False,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Replace the table at `target` (a path, or a catalog name when `as_table`) with `df`.

    A job that fails leaves the earlier table as it was. At a path, the table that was
    replaced stays beside the new one as a hidden folder, until its owner removes it. A
    catalog table is replaced from a finished copy in the checkpoint folder.
    """
    spark = df.sparkSession
    if as_table:
        copy = scratch_path(spark, f"table-{uuid.uuid4().hex}")
        df.write.parquet(copy)
        df = spark.read.schema(df.schema).parquet(copy)
    writer = df.write.format(format).options(**dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if as_table:
        writer.mode("overwrite").saveAsTable(target)
    else:
        _replace(writer, spark, target)


def write_csv(df: DataFrame, path: str) -> None:
    """Export `df` as one CSV folder with a header row, replacing any earlier export once it is complete."""
    _replace(df.write.format("csv").options(**CSV_WRITE_OPTIONS), df.sparkSession, path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by `write_csv` back with the given schema, by header name."""
    return read_csv_by_header(spark, path, schema)
