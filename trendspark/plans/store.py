"""A stored videos table that absorbs deliveries and corrections, and keeps its versions.

The published videos table alone cannot be merged exactly: it does not keep the
view count of the row that supplied a title, nor the tie-breaking fields of a
video's first snapshot. The store therefore holds the per-video collapse state
(`videos.video_state`): min/max structs and maxima. Two states of a video merge
under the same min/max, so re-sent rows count once, restated counters raise
maxima, late rows are never dropped, and merging the same delivery twice changes
nothing. A projection and the join of the category names turn states into videos
when they are read.

Videos are stored by the month in which they first trended, when they first came
in. A delivery covers few months, so it rewrites few parts: those in which a video
changes or is new. See `sources.versions` for how versions are published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import utc_date
from ..operators.lookup import category_lookup
from ..schemas import VIDEO_COLUMNS
from ..session import scratch_path
from ..sources.versions import Version, VersionedTable
from .videos import COUNTERS, collapsible_rows, finish_state, name_from_lookup, video_state

LEAST = ["first_row", "first_trending_date"]
GREATEST = ["last_row", *COUNTERS, "last_trending_date"]
#: Entries of a version that say where its category names are, and a digest of them.
CATEGORIES, DIGEST = "categories", "digest"


def _month(instant: str) -> Column:
    return F.date_format(utc_date(instant), "yyyy-MM")


class VideoStore:
    """The videos table in versions, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.table = spark, VersionedTable(spark, root)

    @property
    def root(self) -> str:
        return self.table.root

    def versions(self) -> list[int]:
        """Numbers of all versions, ascending."""
        return self.table.versions()

    def videos(self, version: int | None = None) -> DataFrame:
        """The videos table of a version, the latest unless a number is given."""
        return self._named(self.table.version(version))

    def restore(self, version: int) -> DataFrame:
        """Make an earlier version current again (as a new version), and return its videos."""
        return self._named(self.table.restore(version))

    def _named(self, version: Version, parts: set[str] | None = None) -> DataFrame:
        names = self.spark.read.parquet(f"{self.root}/{version.extra[CATEGORIES]}")
        return name_from_lookup(finish_state(self.table.read(version, parts)), names)

    def changes(self, since: int, version: int | None = None) -> DataFrame:
        """Videos that differ between two versions, as they are in the later one, with `change`.

        `inserted` or `updated`; a video that the later version lacks is `deleted` and
        has its id only. Tables that follow this one need no more than these rows. Parts
        that both versions share are not read.
        """
        old, new = self.table.version(since), self.table.version(version)
        parts = {p for p in {*old.parts, *new.parts} if old.parts.get(p) != new.parts.get(p)}
        if old.extra != new.extra:
            parts = {*old.parts, *new.parts}
        after = self._named(new, parts).withColumn("_new", F.lit(True))
        before = self._named(old, parts) if old.number else after.drop("_new").where("false")
        before = before.select(F.col("video_id").alias("_id"), F.struct(*VIDEO_COLUMNS).alias("_old"))
        both = after.join(before, F.col("video_id") == F.col("_id"), "full")
        change = (
            F.when(F.col("_new").isNull(), "deleted")
            .when(F.col("_old").isNull(), "inserted")
            .when(~F.col("_old").eqNullSafe(F.struct(*VIDEO_COLUMNS)), "updated")
        )
        columns = [F.coalesce("video_id", "_id").alias("video_id"), *[c for c in VIDEO_COLUMNS if c != "video_id"]]
        return both.withColumn("change", change).where("change is not null").select(*columns, "change")

    def merge_snapshots(self, raw: DataFrame, category_doc: DataFrame) -> DataFrame:
        """Merge raw snapshot rows (any delivery) into the store and return the videos.

        A delivery that changes no video publishes no version.
        """
        return self._apply(video_state(collapsible_rows(raw)), category_doc, _merged)

    def replace_days(self, held: DataFrame, correction: DataFrame, category_doc: DataFrame) -> DataFrame:
        """Replace all that is held for the UTC trending days of a correction, and return the videos.

        The days are those from the earliest to the latest of the correction's cleaned
        rows; `held` are all raw snapshots received before it. Unlike after a merge,
        counters can fall and spans can shrink, and a video goes if nothing is left of it.
        Only videos that either side lists on these days are built anew.
        """
        new, day = collapsible_rows(correction), utc_date("trending_date")
        first, last = new.agg(F.min(day), F.max(day)).first()
        if first is None:
            return self.videos()
        old, replaced = collapsible_rows(held), day.between(first, last)
        listed = old.where(replaced).select("video_id").union(new.select("video_id")).distinct()
        left = old.where(~replaced).join(listed, "video_id", "semi").unionByName(new)
        return self._apply(listed.join(video_state(left), "video_id", "left"), category_doc, _replaced)

    def _apply(self, delivery: DataFrame, category_doc: DataFrame, combine) -> DataFrame:
        """Bring states into the store. If another writer publishes meanwhile, start over from what it published."""
        given = self._stored(delivery, "delivery")
        names = category_lookup(category_doc)
        hashes = F.xxhash64("category_id", "category_name").cast("decimal(38)")
        digest = "-".join(map(str, names.agg(F.count("*"), F.sum(hashes)).first()))
        while True:
            latest = self.table.version()
            new = self._next(latest, given, names, digest, combine)
            if new:
                return self._named(new)

    def _next(self, latest: Version, given: DataFrame, names: DataFrame, digest: str, combine) -> Version | None:
        """Publish the version that follows the latest, if states or names change; None if another writer was first."""
        schema = given.withColumn("part", F.lit("")).schema
        held = self.table.read(latest) if latest.number else self.spark.createDataFrame([], schema)
        fields = [f.name for f in given.schema if f.name != "video_id"]
        # Against a small delivery the store is read once and not shuffled.
        listed = held.join(given.select("video_id"), "video_id", "semi")
        old = listed.select("video_id", F.struct(*fields).alias("old"), "part")
        pairs = given.select("video_id", F.struct(*fields).alias("new")).join(old, "video_id", "left")
        state = F.struct(*[combine(name).alias(name) for name in fields])
        changed = pairs.select("video_id", "part", "old", state.alias("state")).where(~F.col("old").eqNullSafe(F.col("state")))
        part = F.coalesce("part", _month("state.first_trending_date"))
        changed = self._stored(changed.select("video_id", part.alias("part"), "state"), "changed")
        touched = {row["part"] for row in changed.select("part").where("part is not null").distinct().collect()}
        renamed = latest.extra.get(DIGEST) != digest
        if not touched and not renamed:
            return latest
        kept = self.table.read(latest, touched) if latest.number else held
        kept = kept.join(changed.select("video_id"), "video_id", "anti")
        rows = changed.where("state.first_row is not null").select("video_id", "state.*", "part").unionByName(kept)
        parts = {name: path for name, path in latest.parts.items() if name not in touched} | self.table.write(rows)
        extra = latest.extra
        if renamed:
            extra = {CATEGORIES: f"categories/{uuid.uuid4().hex}", DIGEST: digest}
            names.coalesce(1).write.parquet(f"{self.root}/{extra[CATEGORIES]}")
        return self.table.publish(latest, parts, rows.schema, extra)

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        """Rows as a table of their own, whose size Spark knows when it plans a join."""
        path = scratch_path(self.spark, f"{name}-{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def _merged(name: str) -> Column:
    """A field of a video's state after both the old and the new rows; either may be missing."""
    return (F.least if name in LEAST else F.greatest)(F.col(f"old.{name}"), F.col(f"new.{name}"))


def _replaced(name: str) -> Column:
    """A field of a video's state as the new rows give it."""
    return F.col(f"new.{name}")
