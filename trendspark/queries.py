"""Ready-to-run queries: each takes (spark, folder) and returns a lazy DataFrame.

`folder` holds the input tables as Parquet: `trending_snapshots.parquet`,
`category_feed.parquet` and, for the merge, `snapshot_increment.parquet`.
Analyses over videos read the videos table built once per input version
(`plans.inputs.stored_videos`), as a warehouse query would read the table the
ETL wrote; `build_videos` and the pipeline-stage queries run the ETL itself.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from .functions import measures as M
from .functions import timestamps as TS
from .operators import cleaning as S
from .operators.lookup import category_lookup
from .operators.lookup import flatten_categories as _flatten
from .plans import analyses as A
from .plans import approx as X
from .plans import cube as C
from .plans import dashboard as D
from .plans import forecast as FC
from .plans import history as H
from .plans import profiles as P
from .plans import quality as Q
from .plans import reports as R
from .plans import summaries as SU
from .plans import topics as TO
from .plans import trends as T
from .plans.language_model import language_model_backfill as _backfill
from .plans.language_model import evaluate as _evaluate_language_model
from .plans.language_model import video_texts
from .plans.inputs import (
    SNAPSHOTS,
    category_document,
    clean_from,
    clean_with_zero_views_from,
    increment_snapshots,
    raw_snapshots,
    stored_snapshots,
    stored_videos,
    videos_from,
)
from .plans.jobs import export_videos_csv as _export_csv
from .plans.jobs import run_quarantine
from .plans.store import VideoStore
from .plans import videos as V
from .plans.videos import clean_snapshots as _clean
from .schemas import IGNORED_SNAPSHOT_COLUMNS, SNAPSHOT_RENAMES, VIDEO_SCHEMA
from .session import scratch_path
from .sources.sinks import write_table
from .sources.tables import conform, table_path

# --- the ETL and its stages --------------------------------------------------------


def build_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The videos table."""
    return videos_from(spark, folder)


def clean_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned snapshot rows."""
    return _clean(raw_snapshots(spark, folder))


def flatten_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened category lookup."""
    return _flatten(category_document(spark, folder))


# --- analyses over videos ----------------------------------------------------------


def overview_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.overview_row_count(stored_videos(spark, folder))


def overview_year_range(spark: SparkSession, folder: str) -> DataFrame:
    return A.overview_year_range(stored_videos(spark, folder))


def overview_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    return A.overview_cardinalities(stored_videos(spark, folder))


def category_video_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_video_count(stored_videos(spark, folder))


def category_total_views(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_total_views(stored_videos(spark, folder))


def category_average_views(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_average_views(stored_videos(spark, folder))


def category_interaction_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_interaction_rate(stored_videos(spark, folder))


def category_disabled_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_disabled_share(stored_videos(spark, folder))


def category_days_to_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_days_to_trend(stored_videos(spark, folder))


def channel_top_video_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_top_video_count(stored_videos(spark, folder))


def channel_top_total_views(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_top_total_views(stored_videos(spark, folder))


def channel_top_average_views(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_top_average_views(stored_videos(spark, folder))


def channel_top_interaction_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_top_interaction_rate(stored_videos(spark, folder))


def channel_top_category_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_top_category_diversity(stored_videos(spark, folder))


def video_top_views(spark: SparkSession, folder: str) -> DataFrame:
    return A.video_top_views(stored_videos(spark, folder))


def video_top_days_trending(spark: SparkSession, folder: str) -> DataFrame:
    return A.video_top_days_trending(stored_videos(spark, folder))


def video_top_interaction_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.video_top_interaction_rate(stored_videos(spark, folder))


def video_comments_disabled_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.video_comments_disabled_share(stored_videos(spark, folder))


def video_ratings_disabled_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.video_ratings_disabled_share(stored_videos(spark, folder))


def language_video_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.language_video_count(stored_videos(spark, folder))


def language_average_views(spark: SparkSession, folder: str) -> DataFrame:
    return A.language_average_views(stored_videos(spark, folder))


def language_interaction_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.language_interaction_rate(stored_videos(spark, folder))


def language_top_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.language_top_category(stored_videos(spark, folder))


def language_top_channel(spark: SparkSession, folder: str) -> DataFrame:
    return A.language_top_channel(stored_videos(spark, folder))


def language_category_views(spark: SparkSession, folder: str) -> DataFrame:
    return A.language_category_views(stored_videos(spark, folder))


def trending_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.trending_by_year(stored_videos(spark, folder))


def weekday_video_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekday_video_count(stored_videos(spark, folder))


def weekday_interaction_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekday_interaction_rate(stored_videos(spark, folder))


def weekday_category_rates(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekday_category_rates(stored_videos(spark, folder))


def average_days_to_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.average_days_to_trend(stored_videos(spark, folder))


def days_to_trend_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return A.days_to_trend_histogram(stored_videos(spark, folder))


def category_best_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_best_weekday(stored_videos(spark, folder))


def interaction_rate_by_dislike_era(spark: SparkSession, folder: str) -> DataFrame:
    return A.interaction_rate_by_dislike_era(stored_videos(spark, folder))


def category_year_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_year_report(stored_videos(spark, folder))


def top_videos_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_videos_per_category(stored_videos(spark, folder))


# --- dashboard datasets --------------------------------------------------------------

# The example slice: two trending years, two named categories and the unmatched ones.
REPORT_YEARS = (2022, 2023)
REPORT_CATEGORIES = ("Songs", "Shows", "Unknown Category")


def report_filter(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_filter(stored_videos(spark, folder), REPORT_YEARS, REPORT_CATEGORIES, ())


def report_overview(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_overview(stored_videos(spark, folder))


def report_categories(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_categories(stored_videos(spark, folder))


def report_channels(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_channels(stored_videos(spark, folder))


def report_languages(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_languages(stored_videos(spark, folder))


# --- profiles ------------------------------------------------------------------------


def profile_preview(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_preview(stored_videos(spark, folder))


def profile_describe(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_describe(stored_videos(spark, folder), materialize=False)


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_schema(stored_snapshots(spark, folder))


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_shape(
        raw_snapshots(spark, folder),
        _flatten(category_document(spark, folder)),
        videos_from(spark, folder),
    )


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_null_counts(raw_snapshots(spark, folder))


def profile_category_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the category lookup, before it is joined."""
    return P.profile_null_counts(_flatten(category_document(spark, folder)))


def profile_preview_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw snapshots as delivered."""
    return P.first_stored_rows(spark, table_path(folder, SNAPSHOTS))


def profile_preview_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The first five items of the category document, nested fields as columns."""
    return P.first_category_items(category_document(spark, folder))


def channel_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Channel measures per channel id instead of display name."""
    return T.channel_id_report(stored_videos(spark, folder), raw_snapshots(spark, folder))


def category_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Category measures for every month of the data, without gaps."""
    return T.category_month_trend(stored_videos(spark, folder))


def video_growth_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Growth in views between the trending days of each video."""
    return T.video_growth_rates(clean_from(spark, folder))


def profile_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_duplicate_count(raw_snapshots(spark, folder))


def profile_untrimmed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_untrimmed_counts(raw_snapshots(spark, folder))


def profile_value_shares(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_value_shares(clean_with_zero_views_from(spark, folder))


def profile_zero_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_zero_counts(clean_with_zero_views_from(spark, folder))


def profile_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_distinct_values(_flatten(category_document(spark, folder)))


# --- quality -------------------------------------------------------------------------


def quality_zero_view_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_zero_view_rows(clean_with_zero_views_from(spark, folder))


def quality_dislike_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_dislike_cutoff(clean_from(spark, folder))


def quality_zero_comment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_zero_comment_breakdown(clean_from(spark, folder))


def quality_timestamp_order(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_timestamp_order(clean_from(spark, folder))


def quality_midnight_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_midnight_check(clean_from(spark, folder))


def quality_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_date_order(clean_from(spark, folder))


def quality_engagement_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_engagement_bounds(clean_from(spark, folder))


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_audit(raw_snapshots(spark, folder), category_document(spark, folder))


def channel_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.channel_title_conflicts(raw_snapshots(spark, folder))


def counter_decreases(spark: SparkSession, folder: str) -> DataFrame:
    return Q.counter_decreases(clean_from(spark, folder))


def video_trending_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return Q.video_trending_streaks(clean_from(spark, folder))


# --- approximate variants ------------------------------------------------------------


def approx_overview_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_overview_cardinalities(stored_videos(spark, folder))


def approx_describe_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_describe_quantiles(stored_videos(spark, folder))


def approx_category_distinct_channels(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_category_distinct_channels(stored_videos(spark, folder))


# --- jobs that write their outputs --------------------------------------------------


def _run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's outputs under the session's shared checkpoint folder."""
    return scratch_path(spark, f"{job}-{uuid.uuid4().hex}")


def quarantine_bad_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Writes quarantined and accepted rows to a run folder; returns the quarantined rows."""
    out = _run_folder(spark, "quarantine")
    run_quarantine(raw_snapshots(spark, folder), f"{out}/quarantine", f"{out}/accepted")
    return spark.read.parquet(f"{out}/quarantine")


def export_videos_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the videos table as a CSV folder in a run folder; returns it as read back."""
    return _export_csv(videos_from(spark, folder), _run_folder(spark, "videos-csv"))


def merge_snapshot_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Builds a video store from the snapshots, merges the later delivery, returns the videos."""
    store = VideoStore(spark, _run_folder(spark, "video-store"))
    doc = category_document(spark, folder)
    store.merge_snapshots(raw_snapshots(spark, folder), doc)
    return store.merge_snapshots(increment_snapshots(spark, folder), doc)


def publish_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the later delivery as a new version of the stored videos table; returns the videos it changes."""
    store, doc = VideoStore(spark, _run_folder(spark, "published-videos")), category_document(spark, folder)
    store.merge_snapshots(raw_snapshots(spark, folder), doc)
    before = store.versions()[-1]
    store.merge_snapshots(increment_snapshots(spark, folder), doc)
    return store.changes(before)


def replace_trending_days(spark: SparkSession, folder: str) -> DataFrame:
    """Takes the later delivery as a correction that replaces whole trending days; returns the corrected videos."""
    store, doc = VideoStore(spark, _run_folder(spark, "corrected-videos")), category_document(spark, folder)
    store.merge_snapshots(raw_snapshots(spark, folder), doc)
    return store.replace_days(raw_snapshots(spark, folder), increment_snapshots(spark, folder), doc)


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the later delivery into a video store, rebuilds all dashboard datasets, returns their control totals."""
    root = _run_folder(spark, "dashboard")
    store, doc = VideoStore(spark, f"{root}/store"), category_document(spark, folder)
    store.merge_snapshots(raw_snapshots(spark, folder), doc)
    return D.refresh_dashboard(store, increment_snapshots(spark, folder), doc, f"{root}/datasets")


def forecast_peak_views(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast peak views of the newest videos, learned from how far earlier ones climbed."""
    return FC.forecast_peak_views(clean_from(spark, folder), stored_videos(spark, folder))


def estimate_hidden_dislikes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated dislikes of videos that trended around and after the end of published counts."""
    return FC.estimate_hidden_dislikes(stored_videos(spark, folder))


def language_model_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Videos with keyword-rule and learned language labels (Unknown ones backfilled)."""
    return _backfill(video_texts(raw_snapshots(spark, folder)))


def language_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the learned language labels against the majority-label baseline."""
    return _evaluate_language_model(video_texts(raw_snapshots(spark, folder)))


# --- pipeline stages, each as a table -----------------------------------------------


def sink_table(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the videos table as Parquet to a run folder (replacing it) and reads it back."""
    target = _run_folder(spark, "videos-table")
    write_table(videos_from(spark, folder), target)
    return spark.read.parquet(target)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw snapshots without the three columns the cleaning ignores."""
    return S.drop_columns(raw_snapshots(spark, folder), IGNORED_SNAPSHOT_COLUMNS)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 kept columns with both timestamps parsed (invalid text is null)."""
    return V.parsed_kept_rows(raw_snapshots(spark, folder))


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows without any null."""
    return V.complete_rows(raw_snapshots(spark, folder))


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows with identical copies removed."""
    return V.deduplicated_rows(raw_snapshots(spark, folder))


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct complete rows with spaces stripped from title and channel name."""
    return S.trim_text(V.deduplicated_rows(raw_snapshots(spark, folder)), V.TRIMMED_COLUMNS)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed rows under their clean column names."""
    return S.rename_columns(trim_text(spark, folder), SNAPSHOT_RENAMES)


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned snapshots with their keyword language, before zero-view rows are removed."""
    return clean_with_zero_views_from(spark, folder)


def filter_zero_views(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned snapshots without zero-view rows."""
    return clean_from(spark, folder)


def collapse_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per video from the cleaned snapshots, before day counts and category names."""
    state = V.video_state(V.collapsible_rows(raw_snapshots(spark, folder)))
    return V.finish_state(state).drop("days_to_trend", "days_trending")


def days_to_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: publication instant, first trending day and the UTC calendar days between."""
    return stored_videos(spark, folder).select("video_id", "published_at", "first_trending_date", "days_to_trend")


def days_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: first and last trending day and the inclusive span in days."""
    return stored_videos(spark, folder).select(
        "video_id", "first_trending_date", "last_trending_date", "days_trending"
    )


def cast_category_id(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened lookup with integer ids (text that is not an integer becomes null)."""
    return _flatten(category_document(spark, folder))


def join_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: its category id and the name the lookup gives it (null when unmatched)."""
    state = V.video_state(V.collapsible_rows(raw_snapshots(spark, folder)))
    videos = V.finish_state(state).select("video_id", "category_id")
    return videos.join(category_lookup(category_document(spark, folder)), on="category_id", how="left")


def fill_unknown_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: category name with unmatched ids named Unknown Category."""
    return stored_videos(spark, folder).select("video_id", "category_name")


def project_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 video columns in their fixed order."""
    return conform(videos_from(spark, folder), VIDEO_SCHEMA)


def interaction_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: interactions per 100 views, rounded half up (null for zero views)."""
    return stored_videos(spark, folder).select("video_id", M.interaction_rate().alias("interaction_rate"))


def flag_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Percentages of videos with comments and with ratings disabled."""
    return stored_videos(spark, folder).agg(
        M.flag_percentage("comments_disabled").alias("comments_disabled_percentage"),
        M.flag_percentage("ratings_disabled").alias("ratings_disabled_percentage"),
    )


def rounded_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean views and mean days to trend over all videos, to two decimals."""
    return stored_videos(spark, folder).agg(
        M.rounded_average("view_count").alias("average_views"),
        M.rounded_average("days_to_trend").alias("average_days_to_trend"),
    )


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: UTC year of publication and of the first trending day."""
    return stored_videos(spark, folder).select(
        "video_id",
        TS.utc_year("published_at").alias("published_year"),
        TS.utc_year("first_trending_date").alias("trending_year"),
    )


def weekday_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: full English weekday name of the publication instant in UTC."""
    return stored_videos(spark, folder).select("video_id", TS.weekday_name("published_at").alias("weekday"))


# --- history ---------------------------------------------------------------------------


def video_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of each video's title, channel name, category and flags."""
    return H.video_attribute_history(clean_from(spark, folder))


def tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reach and interaction of every tag that trending videos carry."""
    return H.tag_report(stored_videos(spark, folder), _tagged_snapshots(spark, folder))


def channel_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Channels that return to the trending list, by the month of their first appearance."""
    return H.channel_cohort_retention(stored_videos(spark, folder))


def reconcile_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """What a new delivery adds to, restates in or lacks of the snapshots held; rows per status are logged."""
    target = scratch_path(spark, f"reconciled-{uuid.uuid4().hex}")
    compared = H.reconcile_delivery(clean_from(spark, folder), _clean(increment_snapshots(spark, folder)))
    compared.write.parquet(target)
    compared = spark.read.schema(compared.schema).parquet(target)
    for row in compared.groupBy("status").count().orderBy("status").collect():
        logging.getLogger(__name__).info("%s: %d video days", row["status"], row["count"])
    return compared


def _tagged_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshots behind the videos, while they still have their tags."""
    return S.drop_zero_rows(V.complete_rows(raw_snapshots(spark, folder)), "view_count")


def title_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Views gained per day before and after each change of a video's title."""
    return H.title_change_effect(clean_from(spark, folder))


def category_trending_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long videos stay listed, by category, allowing for those still listed at the end."""
    return H.category_trending_survival(stored_videos(spark, folder))


def broken_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Trending days that list far fewer or more videos than the same weekday around them."""
    return Q.broken_delivery_days(clean_from(spark, folder))


def tag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that at least three videos carry together, and their lift over chance."""
    return TO.tag_pairs(stored_videos(spark, folder), _tagged_snapshots(spark, folder))


def topic_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Channels and tags closest to the topic of cricket."""
    return TO.topic_leaders(stored_videos(spark, folder), _tagged_snapshots(spark, folder), {"cricket"})


# --- summaries that are stored and then asked ------------------------------------------


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    path = _run_folder(spark, name)
    write_table(table, path)
    return spark.read.schema(table.schema).parquet(path)


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the totals of every choice of trending year, category and language, and reads them back."""
    return _written(spark, C.dashboard_cube(stored_videos(spark, folder)), "dashboard-cube")


def approx_channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Stores a summary of each month's channels and compares every two months by them."""
    return SU.channel_overlap(_written(spark, SU.monthly_channels(stored_videos(spark, folder)), "monthly-channels"))


def approx_rolling_view_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stores a summary of each day's views and merges them into quartiles over 28 days."""
    return SU.rolling_view_quartiles(_written(spark, SU.daily_views(stored_videos(spark, folder)), "daily-views"))
