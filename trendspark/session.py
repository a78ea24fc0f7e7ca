"""Session settings the engine relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Show and write timestamps in UTC (calendar fields are computed in UTC regardless)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _fresh_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        return tempfile.mkdtemp(prefix="trendspark-checkpoint-")
    fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines of the cluster share")
    return f"{fs.getHomeDirectory().toString()}/.trendspark/{sc.applicationId}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    When the setting is absent, a fresh folder is chosen and recorded in the setting,
    so later calls in the session reuse it: a temporary one in a local session, and one
    on the default file system on a cluster. A cluster whose default file system is
    each machine's own disk has no place that all can read, which is an error.
    The folder is also made the context's checkpoint directory, for `checkpoint()`.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = _fresh_folder(spark)
        spark.conf.set(CHECKPOINT_KEY, configured)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A location under the shared checkpoint folder for an intermediate table."""
    return checkpoint_root(spark).rstrip("/") + "/" + name


# Aim for shuffle partitions of about this many input bytes; adaptive execution
# coalesces smaller ones after the fact, but cannot split ones that are too big.
TARGET_PARTITION_BYTES = 512 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under the given paths (globs allowed), from file-system metadata."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        for st in fs.globStatus(hpath) or []:
            total += fs.getContentSummary(st.getPath()).getLength()
    return total


def size_for_input(spark: SparkSession, paths: list[str], explicit: bool = False) -> int:
    """Set shuffle partitions from the input size (unless `explicit`) and enable adaptive execution.

    Partitions are sized so each holds about TARGET_PARTITION_BYTES of input, never
    fewer than the cluster's cores, and adaptive execution coalesces small ones and
    splits skewed join partitions. Returns the partition count in effect.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if explicit:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    wanted = -(-input_bytes(spark, paths) // TARGET_PARTITION_BYTES)
    partitions = max(cores, wanted)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions
