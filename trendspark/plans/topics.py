"""Tags that go together, and the channels and tags that lead a topic."""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .history import video_tags

#: Pairs that one task forms and counts, about.
PAIRS_A_TASK = 1_000_000
#: How often the walk goes back to the topic instead of following a link.
RETURN = 0.15
#: Largest error of all scores together.
TOLERANCE = 1e-9
#: Steps that are planned as one job, before their result is stored.
STEPS_A_JOB = 6


def tag_pairs(v: DataFrame, rows: DataFrame, least_videos: int = 3) -> DataFrame:
    """Pairs of tags that at least so many videos carry both of, and how much more often than by chance.

    Tags that too few videos carry can't be in such a pair, and go before tags are
    paired. Videos with the same tags are paired once. A list of tags makes far more
    pairs than its size tells, so lists are dealt to tasks by the number of their pairs.
    `rows` are the snapshots with their tags, as for `tag_report`.
    """
    tagged = video_tags(rows).join(v.select("video_id"), "video_id")
    totals = tagged.groupBy("tag").agg(F.count("*").alias("total")).where(F.col("total") >= least_videos)
    totals = _stored(totals, "tag-totals")
    lists = tagged.join(totals, "tag").groupBy("video_id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    lists = _stored(lists.where("size(tags) > 1").groupBy("tags").agg(F.count("*").alias("videos")), "tag-lists")
    made = lists.agg(F.sum(F.expr("size(tags) * (size(tags) - 1L) div 2"))).first()[0] or 0
    lists = lists.repartition(made // PAIRS_A_TASK + 1, "tags")
    first = lists.select("videos", "tags", F.posexplode("tags").alias("place", "tag"))
    pairs = first.select("videos", "tag", F.explode(F.slice("tags", F.col("place") + 2, F.size("tags"))).alias("other_tag"))
    pairs = pairs.groupBy("tag", "other_tag").agg(F.sum("videos").alias("videos")).where(F.col("videos") >= least_videos)
    lift = F.col("videos").cast("double") * v.count() / (F.col("total").cast("double") * F.col("other_total"))
    others = totals.withColumnsRenamed({"tag": "other_tag", "total": "other_total"})
    return pairs.join(totals, "tag").join(others, "other_tag").select(
        "tag", "other_tag", "videos", lift.alias("lift")
    )


def topic_leaders(v: DataFrame, rows: DataFrame, topic: Collection[str]) -> DataFrame:
    """Channels and tags by how much of its time a random walk around the topic's tags spends on them.

    A channel and a tag are linked by as many videos as the channel has with the tag.
    At each step the walk follows a link of its node, chosen by weight, or returns to
    one of the topic's tags. Nodes that it can't reach have no row. `rows` are the
    snapshots with their tags, as for `tag_report`.

    The shares solve x = r + d P x, where r is the return to the topic and d = 1 - RETURN.
    Each step forms r + d P x and goes beyond it by a factor that depends on d alone
    (Chebyshev's semi-iteration), which takes a third of the steps of a plain walk. A
    step is one join with the links and one aggregate; nodes and links stay distributed.
    """
    spark, follow = v.sparkSession, 1 - RETURN
    tagged = video_tags(rows).join(v.select("video_id", "channel_title"), "video_id")
    pairs = tagged.groupBy("channel_title", "tag").agg(F.count("*").alias("weight"))
    channel = F.struct(F.lit("channel").alias("kind"), F.col("channel_title").alias("name"))
    tag = F.struct(F.lit("tag").alias("kind"), F.col("tag").alias("name"))
    both_ways = [F.struct(a.alias("a"), b.alias("b"), "weight") for a, b in ((channel, tag), (tag, channel))]
    links = pairs.select(F.explode(F.array(*both_ways)).alias("link")).select("link.*")
    sums = links.groupBy("a").agg(F.sum("weight").alias("total"))
    shares = links.join(sums, "a").select("a", "b", (F.col("weight") / F.col("total")).alias("share"))
    # A link of each node to itself (share null) carries what the node had before.
    own = sums.select("a", F.col("a").alias("b"), F.lit(None).cast("double").alias("share"))
    shares = _stored(shares.unionByName(own), "links")
    start = shares.where(F.col("share").isNull() & (F.col("a.kind") == "tag") & F.col("a.name").isin(list(topic))).select("a")
    tags = start.count()
    if not tags:
        return spark.createDataFrame([], "kind string, name string, score double")
    back = _stored(start.select("a", F.lit(RETURN / tags).alias("back")), "topic")
    nodes = back.select("a", F.col("back").alias("score"), F.lit(0.0).alias("before"))

    # The error shrinks by this factor with every step.
    rate = follow / (1 + math.sqrt(1 - follow**2))
    steps = math.ceil(math.log(TOLERANCE) / math.log(rate))
    beyond = 2 / (2 - follow**2)
    for step in range(1, steps + 1):
        moved = nodes.join(shares, "a").select(
            "b",
            F.coalesce(beyond * follow * F.col("share") * F.col("score"), (1 - beyond) * F.col("before")).alias("score"),
            F.when(F.col("share").isNull(), F.col("score")).otherwise(0.0).alias("before"),
        )
        returned = back.select(F.col("a").alias("b"), (beyond * F.col("back")).alias("score"), F.lit(0.0).alias("before"))
        nodes = moved.unionByName(returned).groupBy(F.col("b").alias("a")).agg(
            F.sum("score").alias("score"), F.sum("before").alias("before")
        )
        beyond = 1 / (1 - follow**2 * beyond / 4)
        if step % STEPS_A_JOB == 0 or step == steps:
            nodes = _stored(nodes, "walk")
    return nodes.select("a.kind", "a.name", "score")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Cut the lineage by a table in the checkpoint folder."""
    path = scratch_path(rows.sparkSession, f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
