"""Tables published in versions, of which a new one rewrites only the parts that changed.

Layout under a table's root folder:

    data/<write>/folder=<part>/   files of one part, never changed once written
    versions/000000002            which folder holds each part in that version

A version exists from the moment its entry does, and entries are created whole or
not at all. So readers see a complete version at any time, a writer that fails
leaves no trace but unused files, and of two writers who publish the same number
one is told to start over from the other's result. Old versions stay readable
until the owner of the table removes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import create_once, hadoop_fs, read_text

#: The folder column that splits a write into parts.
FOLDER = "folder"


@dataclass
class Version:
    """What a version holds: its number, the folder of each part, the columns, and whatever else it needs to be read."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    schema: str | None = None
    extra: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """A table under one root folder, split into parts by a text column `part` of its rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of all published versions, ascending."""
        fs, entries = hadoop_fs(self.spark, f"{self.root}/versions")
        if not fs.exists(entries):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(entries)]
        return sorted(int(name) for name in names if name.isdigit())

    def version(self, number: int | None = None) -> Version:
        """A published version, the latest unless a number is given; before the first one, version 0 without parts."""
        if number is None:
            number = max(self.versions(), default=0)
        return Version(**json.loads(read_text(self.spark, self._entry(number)))) if number else Version()

    def _entry(self, number: int) -> str:
        return f"{self.root}/versions/{number:09d}"

    def read(self, version: Version, parts: set[str] | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts."""
        paths = [f"{self.root}/{path}" for part, path in version.parts.items() if parts is None or part in parts]
        schema = T.StructType.fromJson(json.loads(version.schema))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame) -> dict[str, str]:
        """Store rows as new parts and return where each of them is; they belong to no version yet.

        Spark sizes the files: small parts share a task, and large ones are split.
        """
        path = f"data/{uuid.uuid4().hex}"
        rows = rows.withColumn(FOLDER, F.col("part")).hint("rebalance", FOLDER)
        rows.write.partitionBy(FOLDER).parquet(f"{self.root}/{path}")
        fs, folder = hadoop_fs(self.spark, f"{self.root}/{path}")
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return {name.split("=", 1)[1]: f"{path}/{name}" for name in names if name.startswith(f"{FOLDER}=")}

    def publish(self, after: Version, parts: dict[str, str], schema: T.StructType, extra: dict[str, str]) -> Version | None:
        """Publish parts as the version that follows another, or return None if that number has been taken since."""
        new = Version(after.number + 1, parts, schema.json(), extra)
        return new if create_once(self.spark, self._entry(new.number), json.dumps(vars(new))) else None

    def restore(self, number: int) -> Version:
        """Make an earlier version current again, by publishing what it holds as the next version."""
        old = self.version(number)
        while True:
            latest = self.version()
            new = self.publish(latest, old.parts, T.StructType.fromJson(json.loads(old.schema)), old.extra)
            if new:
                return new
