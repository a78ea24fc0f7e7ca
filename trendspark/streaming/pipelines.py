"""Structured Streaming jobs over snapshot files arriving in a folder.

Every job is restart-safe: progress and operator state live in the streaming
checkpoint, and each micro-batch writes only into locations named by its batch
id (overwriting them). A batch replayed after a failure therefore rewrites
exactly what it wrote before, so no row is lost or counted twice. No watermark
is used: late rows are always counted in their own day, at the price of state
that keeps a digest of every distinct row (or each video and day) seen.

Run with `trigger="available_now"` to process everything present and stop
(in micro-batches of about `BATCH_BYTES`, or of `max_files_per_trigger` files), or
with a processing-time interval to run continuously. Each batch has a cost of its
own, so their number follows the bytes that arrive and not the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timestamps import utc_date
from ..plans.quality import count_copies, quarantine_reason, split_copies
from ..plans.store import VideoStore
from ..plans.videos import complete_rows, finish_cleaning
from ..schemas import KEPT_SNAPSHOT_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from ..sources.sinks import write_table

BATCH_COLUMN = "batch_id"


#: How much a micro-batch reads, unless a number of files is given.
BATCH_BYTES = 1 << 30


def snapshot_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw snapshot rows from Parquet files arriving in `source`, oldest files first."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


#: Keeps what streams remember in RocksDB on the executors' disks, within a fixed share of their memory. Counting the
#: remembered rows would look each new one up once more, which takes ever longer as they grow.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
#: Parts into which a stream's state is split, on a cluster of few cores. Opening and saving a part costs time in every batch.
STATE_PARTS = 32


def _start(df: DataFrame, fn, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Start a stream whose state may grow beyond memory; other streams of the session keep their own settings."""
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if trigger in (None, "available_now"):
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    conf, parts = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    wanted = max(STATE_PARTS, 2 * df.sparkSession.sparkContext.defaultParallelism)
    settings = DISK_STATE | {parts: str(min(wanted, int(conf.get(parts))))}
    before = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def _digest(rows: DataFrame, columns: list[str]) -> Column:
    """A digest of columns without nulls, so that a stream needn't remember the rows. Texts and instants count exactly."""
    types = dict(rows.dtypes)
    texts = [(F.unix_micros(c) if types[c] == "timestamp" else F.col(c)).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]), 256))


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/{BATCH_COLUMN}={batch_id}"


# --- videos table ---------------------------------------------------------------------


def start_build_videos(
    spark: SparkSession,
    source: str,
    category_doc: DataFrame,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Keep the store's videos table up to date as snapshot files arrive.

    Each micro-batch is collapsed to a per-video state and merged into whatever the
    store holds by then; a replayed batch changes nothing (see `VideoStore.merge_state`).
    """
    store = VideoStore(spark, store_root)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge_snapshots(batch, category_doc)

    return _start(snapshot_stream(spark, source, max_files_per_trigger), merge_batch, checkpoint, trigger)


# --- daily counts ----------------------------------------------------------------------


def _accepted_rows(stream: DataFrame) -> DataFrame:
    """Complete, parsed, non-zero-view rows of the 13 kept columns, with their UTC trending day."""
    rows = complete_rows(stream).filter(F.col("view_count") != 0)
    return rows.withColumn("trending_day", utc_date("trending_date"))


def start_daily_trending(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: str | None = None,
) -> list[StreamingQuery]:
    """Two streams: distinct cleaned snapshots per day, and distinct videos per day.

    Each deduplicates with Spark's streaming state (first sight of a row, or of a
    (video, day) pair, across all batches) and writes per-batch counts per day;
    `daily_trending(root)` sums them.
    """
    rows = _accepted_rows(snapshot_stream(spark, source, max_files_per_trigger))
    cp = checkpoint.rstrip("/")

    def counter(table: str):
        def write_counts(batch: DataFrame, batch_id: int) -> None:
            counts = batch.groupBy("trending_day").agg(F.count(F.lit(1)).alias("n"))
            write_table(counts, _batch_path(root, table, batch_id))

        return write_counts

    digests = rows.select("trending_day", _digest(rows, KEPT_SNAPSHOT_COLUMNS).alias("digest"))
    snapshots = digests.dropDuplicates(["digest"])
    pairs = rows.select("video_id", "trending_day").dropDuplicates(["video_id", "trending_day"])
    return [
        _start(snapshots, counter("snapshot_counts"), f"{cp}/snapshots", trigger),
        _start(pairs, counter("video_counts"), f"{cp}/videos", trigger),
    ]


def daily_trending(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC trending day: distinct videos and distinct cleaned snapshots seen so far."""
    base = root.rstrip("/")
    snaps = spark.read.parquet(f"{base}/snapshot_counts").groupBy("trending_day").agg(
        F.sum("n").alias("snapshots")
    )
    vids = spark.read.parquet(f"{base}/video_counts").groupBy("trending_day").agg(
        F.sum("n").alias("videos")
    )
    return vids.join(snaps, "trending_day", "full").select(
        "trending_day",
        F.coalesce("videos", F.lit(0)).cast("long").alias("videos"),
        F.coalesce("snapshots", F.lit(0)).cast("long").alias("snapshots"),
    )


# --- archive ------------------------------------------------------------------------------


def start_archive(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Add each distinct raw row to the archive under `root` once, however often and late it is sent again.

    The stream remembers a digest of every row, not the row. Rows are equal if all
    columns are: null differs from empty text, and text is compared exactly.
    """
    rows = snapshot_stream(spark, source, max_files_per_trigger)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*SNAPSHOT_COLUMNS)), 256))
    once = rows.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")

    def add(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, _batch_path(root, "snapshots", batch_id))

    return _start(once, add, checkpoint, trigger)


def archived_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw row archived so far."""
    path = f"{root.rstrip('/')}/snapshots"
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select(*SNAPSHOT_COLUMNS)


# --- quarantine --------------------------------------------------------------------------


def start_quarantine(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: str | None = None,
) -> list[StreamingQuery]:
    """Validate arriving rows: set rejects aside with a reason, pass accepted cleaned rows on.

    Two streams. One passes on the first copy ever seen of each valid row, which
    Spark's streaming deduplication remembers however far apart the copies
    arrive. It removes the copies within each input partition first, so that a
    heavily repeated row doesn't reach one task whole. The other keeps no state:
    it sets rows with a bad timestamp or a missing value aside and counts the
    copies of all others, from which `quarantined_rows` tells the surplus ones.
    """
    rows = snapshot_stream(spark, source, max_files_per_trigger).select(*KEPT_SNAPSHOT_COLUMNS)
    tagged = rows.withColumn("reason", quarantine_reason())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    valid = valid.withColumn("digest", _digest(valid, KEPT_SNAPSHOT_COLUMNS))
    once_a_part = valid.withColumn("part", F.spark_partition_id()).dropDuplicates(["digest", "part"])
    first_copies = once_a_part.drop("part").dropDuplicates(["digest"]).drop("digest")

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_table(batch.filter(F.col("view_count") == 0), _batch_path(root, "zero_views", batch_id))
            accepted = finish_cleaning(complete_rows(batch.filter(F.col("view_count") != 0)))
            write_table(accepted, _batch_path(root, "accepted", batch_id))
        finally:
            batch.unpersist()

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.filter(F.col("reason").isNotNull()), _batch_path(root, "rejected", batch_id))
        copies = count_copies(batch.filter(F.col("reason").isNull()))
        write_table(copies, _batch_path(root, "copies", batch_id))

    cp = checkpoint.rstrip("/")
    return [
        _start(first_copies, pass_on, f"{cp}/accepted", trigger),
        _start(tagged, set_aside, f"{cp}/rejected", trigger),
    ]


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row the stream quarantined so far, with its reason."""
    rejected, zero, copies = (
        spark.read.parquet(f"{root.rstrip('/')}/{table}") for table in ("rejected", "zero_views", "copies")
    )
    return (
        rejected.drop(BATCH_COLUMN)
        .unionByName(split_copies(copies)[1].withColumn("reason", F.lit("duplicate")))
        .unionByName(zero.drop(BATCH_COLUMN).withColumn("reason", F.lit("zero_views")))
    )


def accepted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned row the stream accepted so far."""
    return spark.read.parquet(f"{root.rstrip('/')}/accepted").drop(BATCH_COLUMN)
