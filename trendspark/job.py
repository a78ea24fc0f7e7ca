"""Command-line batch entry point (for spark-submit or python -m trendspark.job).

Examples:

    python -m trendspark.job build --snapshots s3a://bucket/raw/*.csv \\
        --snapshots-format csv --categories s3a://bucket/raw/categories.json \\
        --categories-format json --target s3a://bucket/warehouse/videos

    python -m trendspark.job merge --store /data/video_store \\
        --snapshots /data/increment.parquet --categories /data/category_feed.parquet

    python -m trendspark.job refresh --store /data/video_store --target /data/dashboard \\
        --snapshots /data/increment.parquet --categories /data/category_feed.parquet

    python -m trendspark.job quarantine --snapshots /data/raw.parquet \\
        --quarantine /data/quarantine --accepted /data/clean_snapshots
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans.dashboard import refresh_dashboard
from .plans.jobs import (
    export_videos_csv,
    read_categories,
    read_snapshots,
    run_build_videos,
    run_quarantine,
)
from .plans.store import VideoStore
from .session import size_for_input


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="trendspark.job", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def inputs(sp, categories=True):
        sp.add_argument("--snapshots", required=True)
        sp.add_argument("--snapshots-format", default="parquet", choices=["parquet", "orc", "csv"])
        if categories:
            sp.add_argument("--categories", required=True)
            sp.add_argument("--categories-format", default="parquet", choices=["parquet", "orc", "json"])

    b = sub.add_parser("build", help="build the videos table and replace the target")
    inputs(b)
    b.add_argument("--target", required=True)
    b.add_argument("--target-format", default="parquet")

    m = sub.add_parser("merge", help="merge a snapshot delivery into a video store")
    inputs(m)
    m.add_argument("--store", required=True)

    c = sub.add_parser("correct", help="replace whole trending days of a video store by a corrected delivery")
    inputs(c)
    c.add_argument("--store", required=True)
    c.add_argument("--held", required=True, help="all snapshots received before, in the same format")

    back = sub.add_parser("restore", help="make an earlier version of a video store current again")
    back.add_argument("--store", required=True)
    back.add_argument("--version", required=True, type=int)

    r = sub.add_parser("refresh", help="merge a snapshot delivery into a video store and rebuild the dashboard datasets")
    inputs(r)
    r.add_argument("--store", required=True)
    r.add_argument("--target", required=True)

    q = sub.add_parser("quarantine", help="split raw snapshots into quarantined and accepted rows")
    inputs(q, categories=False)
    q.add_argument("--quarantine", required=True)
    q.add_argument("--accepted", required=True)

    e = sub.add_parser("export-csv", help="export the videos table as a headed CSV folder")
    inputs(e)
    e.add_argument("--target", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"trendspark {args.command}").getOrCreate()
    explicit = spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions")
    if args.command == "restore":
        out = VideoStore(spark, args.store).restore(args.version)
        print(f"videos: {out.count()} rows in {args.store}")
        return
    size_for_input(spark, [args.snapshots], explicit=explicit)
    if args.command == "build":
        out = run_build_videos(
            spark,
            args.snapshots,
            args.categories,
            args.target,
            args.snapshots_format,
            args.categories_format,
            args.target_format,
        )
        print(f"videos: {out.count()} rows written to {args.target}")
    elif args.command == "merge":
        raw = read_snapshots(spark, args.snapshots, args.snapshots_format)
        doc = read_categories(spark, args.categories, args.categories_format)
        out = VideoStore(spark, args.store).merge_snapshots(raw, doc)
        print(f"videos: {out.count()} rows in {args.store}")
    elif args.command == "correct":
        raw, held = (read_snapshots(spark, path, args.snapshots_format) for path in (args.snapshots, args.held))
        doc = read_categories(spark, args.categories, args.categories_format)
        out = VideoStore(spark, args.store).replace_days(held, raw, doc)
        print(f"videos: {out.count()} rows in {args.store}")
    elif args.command == "refresh":
        raw = read_snapshots(spark, args.snapshots, args.snapshots_format)
        doc = read_categories(spark, args.categories, args.categories_format)
        for row in refresh_dashboard(VideoStore(spark, args.store), raw, doc, args.target).collect():
            print(f"{row['dataset']}: {row['rows']} rows for {row['videos']} videos")
    elif args.command == "quarantine":
        raw = read_snapshots(spark, args.snapshots, args.snapshots_format)
        for row in run_quarantine(raw, args.quarantine, args.accepted).collect():
            print(f"{row['reason']}: {row['rows']}")
    elif args.command == "export-csv":
        from .plans.videos import build_videos

        raw = read_snapshots(spark, args.snapshots, args.snapshots_format)
        doc = read_categories(spark, args.categories, args.categories_format)
        out = export_videos_csv(build_videos(raw, doc), args.target)
        print(f"videos: {out.count()} rows exported to {args.target}")


if __name__ == "__main__":
    main()
