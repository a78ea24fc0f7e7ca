"""Learned language labels for the videos the keyword rule leaves Unknown.

The keyword rule only fires when a language name appears in a title or its tags.
This module trains a multinomial Naive Bayes classifier on the videos the rule
does label, then labels the rest. So the model cannot simply re-learn the rule,
the rule's own keywords are removed from the text before training; what it
learns are the other signals that travel with a language: the channel, the
words around the name, and the Unicode script of the title (Devanagari, Tamil,
Telugu, ...).

Scale: features are hashed into a fixed-width vector, so the model's size (and
the broadcast that scores every row) is set by `num_features` and the number of
labels, never by the data. Training is one distributed aggregation pass per
label; scoring is a map-only projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.language import LANGUAGE_RULES, UNKNOWN_LANGUAGE, detect_language
from ..operators.cleaning import drop_zero_rows, rename_columns, trim_text
from ..schemas import SNAPSHOT_RENAMES
from ..session import checkpoint_root
from .videos import TRIMMED_COLUMNS, complete_rows

# Unicode scripts of the languages the rule knows, as Java regex script names.
SCRIPTS = (
    "Devanagari",
    "Tamil",
    "Telugu",
    "Malayalam",
    "Kannada",
    "Gurmukhi",
    "Bengali",
    "Gujarati",
    "Oriya",
)

# Every task holds this many counts for each language while training.
NUM_FEATURES = 1 << 14
HOLDOUT_BUCKETS = 5
# A video the rule cannot label gets the model's label only at a confidence at which
# this share of held-out labels is right, shown on at least so many videos.
MIN_PRECISION = 0.9
MIN_EVIDENCE = 30


def video_texts(raw: DataFrame) -> DataFrame:
    """Per video: title and tags of its latest snapshot, channel and the rule's language.

    The first/last choices match the videos table (earliest snapshot for the
    channel and language, latest for the title).
    """
    rows = rename_columns(trim_text(complete_rows(raw), TRIMMED_COLUMNS), SNAPSHOT_RENAMES)
    rows = drop_zero_rows(rows.withColumn("language", detect_language("video_title", "tags")), "view_count")
    per_video = rows.groupBy("video_id").agg(
        F.max(F.struct("trending_date", "view_count", "video_title", "tags")).alias("last"),
        F.min(
            F.struct("trending_date", "view_count", "published_at", "channel_title", "language")
        ).alias("first"),
    )
    return per_video.select(
        "video_id",
        F.col("last.video_title").alias("video_title"),
        F.col("last.tags").alias("tags"),
        F.col("first.channel_title").alias("channel_title"),
        F.col("first.language").alias("rule_language"),
    )


def _tokens() -> Column:
    """Word tokens of title and tags without the rule's keywords, plus script and channel tokens."""
    text = F.lower(F.concat_ws(" ", F.col("video_title"), F.col("tags")))
    words = F.filter(F.split(text, r"(?U)[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    for _, keywords in LANGUAGE_RULES:
        for k in keywords:
            words = F.filter(words, lambda w, k=k: ~w.contains(k))
    scripts = F.array_compact(
        F.array(
            *[
                F.when(F.col("video_title").rlike(rf"\p{{Is{s}}}"), F.lit(f"script:{s.lower()}"))
                for s in SCRIPTS
            ]
        )
    )
    channel = F.array(F.concat(F.lit("channel:"), F.col("channel_title")))
    return F.concat(words, scripts, channel)


def with_features(texts: DataFrame, materialize: bool = True) -> DataFrame:
    """Add the token array used as the model input.

    Fitting and scoring read the result several times; with `materialize` it is
    checkpointed once to the shared checkpoint folder, so the per-video texts
    are computed once.
    """
    featured = texts.withColumn("tokens", _tokens())
    if not materialize:
        return featured
    checkpoint_root(featured.sparkSession)
    return featured.checkpoint(eager=True)


def _holdout(videos: DataFrame) -> Column:
    """A stable fifth of the videos, chosen by a hash of the id, kept out of training."""
    return F.pmod(F.xxhash64("video_id"), F.lit(HOLDOUT_BUCKETS)) == 0


def train(labelled: DataFrame, num_features: int = NUM_FEATURES, smoothing: float = 1.0) -> PipelineModel:
    """Fit label indexing, feature hashing and Naive Bayes on rule-labelled videos."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="rule_language", outputCol="label", handleInvalid="keep"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipeline.fit(labelled)


def _decode(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """Label names for predictions, and the winning class probability as confidence."""
    labels = model.stages[0].labels
    out = IndexToString(inputCol="prediction", outputCol="model_language", labels=labels).transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def _scored_holdout(featured: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """A model trained on four fifths of the rule-labelled videos, and its labels for the other fifth."""
    labelled = featured.filter(F.col("rule_language") != UNKNOWN_LANGUAGE)
    model = train(labelled.filter(~_holdout(labelled)))
    return model, _decode(model, model.transform(labelled.filter(_holdout(labelled))))


def evaluate(texts: DataFrame) -> DataFrame:
    """Held-out accuracy: train on four fifths of the rule-labelled videos, test on the rest.

    Returns one row with the test size, the model's accuracy and the accuracy of
    always answering the most common training label (the baseline to beat).
    """
    model, scored = _scored_holdout(with_features(texts))
    majority = model.stages[0].labels[0]
    return scored.agg(
        F.count(F.lit(1)).alias("test_videos"),
        F.avg((F.col("model_language") == F.col("rule_language")).cast("double")).alias("accuracy"),
        F.avg((F.col("rule_language") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
    )


def _nines(confidence: Column) -> Column:
    """Confidence on a scale that still tells 0.999 from 0.9999, in steps of a tenth."""
    return F.round(-F.log10(1 - confidence + F.lit(1e-15)), 1)


def confidence_cut(scored: DataFrame, precision: float = MIN_PRECISION, evidence: int = MIN_EVIDENCE) -> float | None:
    """The lowest step of confidence from which up held-out labels reach the precision; None if no step does."""
    right = (F.col("model_language") == F.col("rule_language")).cast("long")
    steps = scored.groupBy(_nines(F.col("confidence")).alias("step")).agg(F.count("*").alias("n"), F.sum(right).alias("right"))
    cut, n, hits = None, 0, 0
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):
        n, hits = n + row["n"], hits + row["right"]
        if n >= evidence and hits >= precision * n:
            cut = row["step"]
    return cut


def language_model_backfill(texts: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame:
    """Every video with the rule's label, the model's label and confidence, and the final label.

    The final `language` keeps the rule's label where it has one. A video the rule
    leaves Unknown takes the model's label if labels of that confidence were right
    for `min_precision` of the held-out videos, and stays Unknown otherwise.
    """
    featured = with_features(texts)
    model, holdout = _scored_holdout(featured)
    cut = confidence_cut(holdout, min_precision)
    scored = _decode(model, model.transform(featured))
    sure = F.lit(False) if cut is None else _nines(F.col("confidence")) >= cut
    backfill = (F.col("rule_language") == UNKNOWN_LANGUAGE) & sure
    return scored.select(
        "video_id",
        "video_title",
        "rule_language",
        "model_language",
        "confidence",
        F.when(backfill, F.col("model_language")).otherwise(F.col("rule_language")).alias("language"),
    )
