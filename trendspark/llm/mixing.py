"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document is expected in the mix
`target / source size` times. The whole part of that number is granted to every
document as certain copies. The rest is a sample without replacement: each
document draws a uniform number u from its id, and documents are taken in
ascending order of

    (u / (1 - u)) / (p / (1 - p)),    p = the fractional part, its inclusion probability

until the source's remaining words are used up. A document that is too long for
what remains is passed over. Documents may carry a preference, so that inclusion
probabilities differ within a source as well.

The order is never sorted as a whole. Words are summed per source and slice of
the order, which shows the slice where the words run out; only the documents of
that slice are put in order. The same is done again with the words still missing
and the documents that fit, as long as it takes several to fill the gap; then the
longest that fits is taken. Each step at least halves the gap. When none fits, one
that is too long may still bring the source closer to its target. What is missing
or too much in the end is made up for by counting only a part of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACED_WORD, stored

#: Slices of the sampling order per source.
SLICES = 4_096
STRETCHES = "array<struct<after:double,stop:double,room:double>>"


def word_count(text: str | Column) -> Column:
    """Number of white-space separated words; null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words per source, from rows of `source` and `size`: source, source_size, target.

    Sources in code-point order, null last, take the weights in turn and divide
    `share` times all words in proportion to them. No target exceeds `most` times
    its source's own words; what is cut off is divided among the others by weight,
    again and again, until none is above. That end point is found directly: with
    the sources ordered by the level at which each reaches its limit, the common
    level is the first that none of the remaining sources reaches.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = total.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    )
    limit = most * F.col("source_size")
    everything = Window.partitionBy()
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    levels = weighted.withColumn("level", level).withColumn(
        "open", F.when(F.col("level") <= limit / F.col("weight"), F.struct(limit / F.col("weight"), "level"))
    )
    common = F.min("open").over(everything)["level"]
    target = F.least(limit, F.coalesce(common * F.col("weight"), limit))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def _uniform(doc_id: str, text: str, seed: int) -> Column:
    """A fixed number strictly between 0 and 1 for each id and text."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 12) + 0.5) / float(2**52)


def _pareto_order(u: Column, part: Column, odds_factor: Column) -> Column:
    """The Pareto rank as a number from 0 to 1; without a part to fill, a document comes last."""
    rank = u / (1 - u) * (1 - part)
    return F.when(part > 0, rank / (rank + part * odds_factor)).otherwise(1.0)


def _taken(at: Column, size: Column, stretches: Column, extra: Column) -> Column:
    """Whether a document is in a stretch of the order and fitted there, or was taken besides."""
    return F.exists(stretches, lambda s: (at > s["after"]) & (at < s["stop"]) & (size <= s["room"])) | F.exists(
        extra, lambda e: (at == e["at"]) & (size == e["size"])
    )


def _reached() -> Column:
    """How far a source's order has been gone through."""
    return F.coalesce(F.try_element_at("stretches", F.lit(-1))["stop"], F.lit(-1.0))


def _gone_through(ranked: DataFrame, cuts: DataFrame) -> DataFrame:
    """The cuts with one more stretch for each source that lacks several documents: up to the first that is too much."""
    after = _reached()
    fitting = (
        ranked.join(F.broadcast(cuts.where("several")), F.col("of").eqNullSafe(F.col("cut_of")))
        .where((F.col("at") > after) & (F.col("size") <= F.col("missing")))
        .where(~F.exists("extra", lambda e: (e["at"] == F.col("at")) & (e["size"] == F.col("size"))))
        .select("of", "size", "at", "slice", F.col("missing").alias("room"))
    )
    slices = fitting.groupBy("of", "slice").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
    so_far = Window.partitionBy("of").orderBy("slice")
    filled = stored(slices.withColumn("words_so_far", F.sum("words").over(so_far)), "mix-slices")
    last = (
        filled.where(F.col("words_so_far") > F.col("room"))
        .groupBy(F.col("of").alias("last_of"))
        .agg(F.min(F.struct("slice", (F.col("words_so_far") - F.col("words")).alias("before"))).alias("cut"))
    )
    in_cut = fitting.join(
        F.broadcast(last), F.col("of").eqNullSafe(F.col("last_of")) & (F.col("slice") == F.col("cut.slice"))
    )
    in_order = Window.partitionBy("of").orderBy("at")
    over = F.col("words_so_far") > F.col("room")
    stops = (
        in_cut.withColumn("words_so_far", F.col("cut.before") + F.sum("size").over(in_order))
        .groupBy(F.col("of").alias("stop_of"))
        .agg(
            F.min(F.when(over, F.col("at"))).alias("stop"),
            F.max(F.when(over, F.col("cut.before")).otherwise(F.col("words_so_far"))).alias("used"),
        )
    )
    totals = filled.groupBy(F.col("of").alias("all_of")).agg(F.sum("words").alias("all_words"))
    more = F.struct(after.alias("after"), F.coalesce("stop", F.lit(2.0)).alias("stop"), F.col("missing").alias("room"))
    used = F.coalesce("used", "all_words", F.lit(0))
    return (
        cuts.join(stops, F.col("cut_of").eqNullSafe(F.col("stop_of")), "left")
        .join(totals, F.col("cut_of").eqNullSafe(F.col("all_of")), "left")
        .select(
            "cut_of",
            F.when(F.col("several"), F.array_append("stretches", more)).otherwise(F.col("stretches")).alias("stretches"),
            "extra",
            F.when(F.col("several"), F.col("missing") - used).otherwise(F.col("missing")).alias("missing"),
        )
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    preference: str | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
    into: str = "mix",
) -> DataFrame:
    """All columns of the documents, plus `mix` (or the name given): size, source_size, target, copies, words.

    `copies` is how many times the mix holds the document as a whole; no document is
    left out that would bring its source closer to the target. `words` are the words
    taken, repeats counted: `size * copies`, but for one document of each source, of
    which so many count that the source meets its target.

    preference: column of factors above 0 that scale a document's inclusion odds.
    Null text has no words, a null source is a source of its own, and an empty table
    gives an empty mix. Ids may be missing or repeated; rows with the same id and the
    same text are taken or left together, and share the words of a part evenly.
    """
    base = docs.select(
        _uniform(doc_id, text, seed).alias("u"),
        F.col(source).alias("source"),
        word_count(text).alias("size"),
        (F.col(preference).cast("double") if preference else F.lit(1.0)).alias("preference"),
    )
    # Rows that agree in id and text can't be told apart, so they are one unit of the sample.
    one = ["source", "u", "size", "preference"]
    units = base.groupBy(*one).agg(F.count("*").alias("twins"))
    sized = stored(units.withColumn("size", F.col("size") * F.col("twins")), "mix-sizes")
    targets = stored(source_targets(sized, weights, share, most), "mix-targets")
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    plan = targets.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.floor(expected).alias("whole"),
        (expected - F.floor(expected)).alias("part"),
    )

    ranked = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("part") > 0) & (F.col("size") > 0))
        .select(
            "of",
            "size",
            _pareto_order(F.col("u"), F.col("part"), F.col("preference")).alias("at"),
            (F.col("target") - F.col("whole") * F.col("source_size")).alias("room"),
        )
        .withColumn("slice", F.floor(F.col("at") * SLICES))
    )
    # Per source: the stretches of the order gone through, documents taken besides, and the words still missing.
    cuts = stored(
        plan.where("part > 0").select(
            F.col("of").alias("cut_of"),
            F.array().cast(STRETCHES).alias("stretches"),
            F.array().cast("array<struct<at:double,size:long>>").alias("extra"),
            (F.col("target") - F.col("whole") * F.col("source_size")).alias("missing"),
            F.lit(True).alias("several"),
        ),
        "mix-cuts",
    )
    while (still := cuts.agg(F.count("several").alias("open"), F.count_if("several").alias("several")).first())["open"]:
        if still["several"]:
            cuts = stored(_gone_through(ranked, cuts), "mix-cuts")
        left_out = ranked.join(F.broadcast(cuts), F.col("of").eqNullSafe(F.col("cut_of"))).where(
            ~_taken(F.col("at"), F.col("size"), F.col("stretches"), F.col("extra"))
            & (F.abs(F.col("missing") - F.col("size")) < F.abs(F.col("missing")))
        )
        best = left_out.groupBy(F.col("of").alias("best_of")).agg(
            F.min(
                F.struct(
                    (F.col("size") > F.col("missing")).alias("too_long"),
                    F.abs(F.col("missing") - F.col("size")).alias("off"),
                    "at",
                    "size",
                )
            ).alias("best"),
            F.max((F.col("at") > _reached()) & (F.col("size") <= F.col("missing"))).alias("more_to_come"),
        )
        several = (F.col("missing") > 2 * F.col("best.size")) & F.col("more_to_come")
        same = F.col("best").isNull() | several
        cuts = stored(
            cuts.join(best, F.col("cut_of").eqNullSafe(F.col("best_of")), "left").select(
                "cut_of",
                "stretches",
                F.when(same, F.col("extra"))
                .otherwise(F.array_append("extra", F.struct("best.at", "best.size")))
                .alias("extra"),
                F.when(same, F.col("missing")).otherwise(F.col("missing") - F.col("best.size")).alias("missing"),
                several.alias("several"),
            ),
            "mix-cuts",
        )

    # What a source still lacks is a part of its shortest document left out; what it has too much goes from the last taken.
    left_out = ranked.join(F.broadcast(cuts.where("missing > 0")), F.col("of").eqNullSafe(F.col("cut_of"))).where(
        ~_taken(F.col("at"), F.col("size"), F.col("stretches"), F.col("extra"))
    )
    shortest = left_out.groupBy(F.col("of").alias("part_of")).agg(F.min(F.struct("size", "at")).alias("shortest"))
    last = F.try_element_at("extra", F.lit(-1))
    of_last = F.struct(last["at"].alias("at"), last["size"].alias("size"), (last["size"] + F.col("missing")).alias("words"))
    of_shortest = F.struct("shortest.at", "shortest.size", F.col("missing").alias("words"))
    partly = F.when(F.col("missing") < 0, of_last).when(F.col("shortest").isNotNull(), of_shortest)
    cuts = cuts.join(shortest, F.col("cut_of").eqNullSafe(F.col("part_of")), "left").withColumn("partly", partly)
    rules = plan.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").select(
        F.struct("of", "source_size", "target", "whole", "part", "stretches", "extra", "partly").alias("_rule")
    )
    # One row per source, written so that its size is known: Spark then spares the texts a shuffle.
    rules = stored(rules, "mix-rules")
    # Only units of several rows are joined to the documents, which are none where ids are unique.
    twins = stored(sized.where("twins > 1").select(F.col("u").alias("_u"), F.col("source").alias("_of"), "twins").distinct(), "mix-twins")
    placed = docs.join(rules, F.col(source).eqNullSafe(F.col("_rule.of")))
    placed = placed.join(
        twins.select("_u", "_of", F.col("twins").alias("_twins")),
        (_uniform(doc_id, text, seed) == F.col("_u")) & docs[source].eqNullSafe(F.col("_of")),
        "left",
    )
    size, twins_here = word_count(text), F.coalesce("_twins", F.lit(1))
    factor = F.col(preference).cast("double") if preference else F.lit(1.0)
    at = _pareto_order(_uniform(doc_id, text, seed), F.col("_rule.part"), factor)
    taken = (F.col("_rule.part") > 0) & (
        (size == 0) | _taken(at, size * twins_here, F.col("_rule.stretches"), F.col("_rule.extra"))
    )
    partly = F.col("_rule.partly")
    in_part = (at == partly["at"]) & (size * twins_here == partly["size"]) & (size > 0)
    counted = F.when(in_part, F.round(partly["words"] / twins_here)).when(taken, size).otherwise(0)
    mix = F.struct(
        size.alias("size"),
        F.col("_rule.source_size").alias("source_size"),
        F.col("_rule.target").alias("target"),
        (F.col("_rule.whole") + F.when(taken, 1).otherwise(0)).cast("long").alias("copies"),
        (F.col("_rule.whole") * size + counted).cast("long").alias("words"),
    )
    return placed.select(*[docs[c] for c in docs.columns if c != into], mix.alias(into))
