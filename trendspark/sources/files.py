"""Text inputs: headed CSV snapshot files and multi-line JSON category documents.

CSV files are bound by header name, not by position: every file's header is
read, files are grouped by their column layout, and each group is read with a
declared all-text schema in that layout and then cast by name. The number of
distinct layouts, not the number of files, sets the size of the plan.
"""

from __future__ import annotations

import csv
import io
import os
import uuid
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import CATEGORY_DOCUMENT_SCHEMA, SNAPSHOT_SCHEMA

# Reader options for RFC 4180 style files: quoted fields may hold the delimiter,
# doubled quotes and line breaks; an unquoted empty field is null and a quoted
# empty field is empty text. The parser reports an unquoted empty field as
# `nullValue`; a value no text field holds (a lone NUL character) keeps a quoted
# empty field from also matching it and turning into null.
NULL_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
}


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, hpath = hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its whole content, or return False if the name is taken.

    The file is written under another name and then put in place in one step that
    fails if another writer was first: a link on a local disk, and elsewhere a
    rename, which HDFS and stores with its semantics refuse for a name in use.
    """
    fs, final = hadoop_fs(spark, path)
    fs.mkdirs(final.getParent())
    _, draft = hadoop_fs(spark, f"{final.getParent().toString()}/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    try:
        if fs.getScheme() == "file":
            os.link(draft.toUri().getPath(), final.toUri().getPath())
            return True
        return not fs.exists(final) and fs.rename(draft, final)
    except FileExistsError:
        return False
    finally:
        if fs.exists(draft):
            fs.delete(draft, False)


def put_in_place(spark: SparkSession, written: str, target: str) -> None:
    """Move a finished folder to its target; what was there stays beside it, hidden, as `.<name>.before-<id>`."""
    fs, final = hadoop_fs(spark, target)
    _, new = hadoop_fs(spark, written)
    if fs.exists(final):
        _, before = hadoop_fs(spark, f"{final.getParent().toString()}/.{final.getName()}.before-{uuid.uuid4().hex}")
        if not fs.rename(final, before):
            raise OSError(f"can't replace {target}")
    if not fs.rename(new, final):
        raise OSError(f"can't put {written} in place of {target}")


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under a path (a file, a folder or a glob), whatever their names, but for hidden and marker files.

    Raises FileNotFoundError when there are none.
    """
    fs, hpath = hadoop_fs(spark, path)
    statuses = fs.globStatus(hpath) or []
    out: list[str] = []
    for st in statuses:
        if st.isDirectory():
            it = fs.listFiles(st.getPath(), True)
            while it.hasNext():
                f = it.next().getPath()
                within = f.toString()[len(st.getPath().toString()) :].split("/")
                if not any(name.startswith((".", "_")) for name in within):
                    out.append(f.toString())
        else:
            out.append(st.getPath().toString())
    if not out:
        raise FileNotFoundError(f"no data files under {path}")
    return sorted(out)


def read_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in the first line of a CSV file, compressed or not (only that line is read)."""
    fs, hpath = hadoop_fs(spark, file)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
    if codec is not None:
        stream = codec.createInputStream(stream)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return tuple(next(csv.reader(io.StringIO(line.lstrip("\ufeff"))), []))


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    options: Mapping[str, str] = CSV_READ_OPTIONS,
) -> DataFrame:
    """Headed CSV files, columns bound by header name and cast to `schema`.

    Files may order their columns differently and may carry extra columns.
    Values stay as written: padding, tabs, line breaks and Unicode are kept, and
    null stays distinct from empty text.
    """
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for f in list_data_files(spark, path):
        layouts[read_header(spark, f)].append(f)
    wanted = {f.name for f in schema.fields}
    parts: list[DataFrame] = []
    for header, files in layouts.items():
        missing = wanted - set(header)
        if missing:
            raise ValueError(f"CSV files {files[:3]} lack columns {sorted(missing)}")
        text_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        df = spark.read.options(**dict(options)).schema(text_schema).csv(files)
        parts.append(
            df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_snapshots_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw snapshots from headed CSV files, bound by header name to the declared types."""
    return read_csv_by_header(spark, path, SNAPSHOT_SCHEMA)


def read_category_json(
    spark: SparkSession, path: str, schema: T.StructType = CATEGORY_DOCUMENT_SCHEMA
) -> DataFrame:
    """Category documents from JSON files that may span many lines, one row per document.

    Raises FileNotFoundError when there are none.
    """
    return spark.read.schema(schema).option("multiLine", "true").json(list_data_files(spark, path))


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under the paths (name, size, modification time).

    It changes whenever an input file is added, removed or rewritten, so it can
    name tables derived from exactly these inputs.
    """
    import hashlib

    entries = []
    for p in paths:
        fs, hpath = hadoop_fs(spark, p)
        for st in fs.globStatus(hpath) or []:
            it = fs.listFiles(st.getPath(), True)
            while it.hasNext():
                f = it.next()
                entries.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:24]
