"""Plain-SQL statements of the queries, for cross-checking the Spark plans with DuckDB.

Each constant is a complete DuckDB statement over the tables `trending_snapshots`
and `category_feed` (registered as views under those names) and computes the same
result as the Spark function of the same name. They restate the semantics
independently: the cleaning, the collapse and the exact half-up rounding are all
written out in SQL here.
"""

from __future__ import annotations

from ..functions.language import LANGUAGE_RULES, UNKNOWN_LANGUAGE
from ..operators.cleaning import UNICODE_WHITESPACE


def _ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
        f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END"
    )


def _language(title: str, tags: str) -> str:
    parts = []
    for label, keywords in LANGUAGE_RULES:
        cond = " OR ".join(
            f"coalesce(contains(lower({c}), '{k}'), false)" for k in keywords for c in (title, tags)
        )
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{UNKNOWN_LANGUAGE}' END"


def sql_round(num: str, den: str, factor: int = 1) -> str:
    """round(factor * num / den, 2) half away from zero from the exact quotient; null for den = 0."""
    scale = factor * 100
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
        f"((2 * {scale} * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100.0 END)"
    )


_WS = "".join(UNICODE_WHITESPACE).replace("'", "''")
_KEPT = [
    "video_id", "title", "publishedAt", "channelTitle", "categoryId", "trending_date", "tags",
    "view_count", "likes", "dislikes", "comment_count", "comments_disabled", "ratings_disabled",
]
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in _KEPT)

# Cleaning stages: kept/parsed raw rows, complete rows, distinct rows, K0 and K.
CLEANING_CTES = f"""
kept AS (
  SELECT video_id, title, {_ts('publishedAt')} AS publishedAt, channelTitle, categoryId,
         {_ts('trending_date')} AS trending_date, tags, view_count, likes, dislikes,
         comment_count, comments_disabled, ratings_disabled
  FROM trending_snapshots
),
complete AS (SELECT * FROM kept WHERE {_NOT_NULL}),
distinct_rows AS (SELECT DISTINCT * FROM complete),
k0 AS (
  SELECT video_id, trim(title, ' ') AS video_title, publishedAt AS published_at,
         trim(channelTitle, ' ') AS channel_title, categoryId AS category_id, trending_date,
         view_count, likes, dislikes, comment_count, comments_disabled, ratings_disabled,
         {_language('title', 'tags')} AS language
  FROM distinct_rows
),
k AS (SELECT * FROM k0 WHERE view_count <> 0)"""

LOOKUP_CTES = """
items AS (
  SELECT unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_feed
),
flat AS (
  SELECT CASE WHEN regexp_full_match(item.id, '[+-]?[0-9]+') THEN TRY_CAST(item.id AS INTEGER) END
           AS category_id,
         item.snippet.title AS category_name, pos
  FROM items
),
lookup AS (
  SELECT category_id, category_name FROM (
    SELECT *, row_number() OVER (
      PARTITION BY category_id ORDER BY category_name IS NULL, pos, category_name) AS rn
    FROM flat WHERE category_id IS NOT NULL)
  WHERE rn = 1
)"""

VIDEO_CTES = """
state AS (
  SELECT video_id,
    min({'t': trending_date, 'v': view_count, 'p': published_at, 'c': channel_title,
         'lang': language, 'g': category_id, 'cd': comments_disabled, 'rd': ratings_disabled}) AS fr,
    max({'t': trending_date, 'v': view_count, 'x': video_title}) AS lr,
    max(view_count) AS view_count, max(likes) AS likes, max(dislikes) AS dislikes,
    max(comment_count) AS comment_count,
    min(trending_date) AS first_trending_date, max(trending_date) AS last_trending_date
  FROM k GROUP BY video_id
),
v AS (
  SELECT s.video_id, s.lr.x AS video_title, s.fr.c AS channel_title,
    coalesce(lk.category_name, 'Unknown Category') AS category_name, s.fr.lang AS language,
    s.fr.p AS published_at, s.first_trending_date, s.last_trending_date,
    CAST(date_diff('day', CAST(s.fr.p AS DATE), CAST(s.first_trending_date AS DATE)) AS INTEGER)
      AS days_to_trend,
    CAST(date_diff('day', CAST(s.first_trending_date AS DATE), CAST(s.last_trending_date AS DATE)) + 1
      AS INTEGER) AS days_trending,
    s.view_count, s.likes, s.dislikes, s.comment_count,
    s.fr.cd AS comments_disabled, s.fr.rd AS ratings_disabled
  FROM state s LEFT JOIN lookup lk ON s.fr.g = lk.category_id
)"""

WITH_VIDEOS = "WITH " + CLEANING_CTES + "," + LOOKUP_CTES + "," + VIDEO_CTES + "\n"
WITH_CLEANING = "WITH " + CLEANING_CTES + "\n"
WITH_LOOKUP = "WITH " + LOOKUP_CTES + "\n"

_RATE = sql_round("sum(likes) + sum(dislikes) + sum(comment_count)", "sum(view_count)", 100)
_RATE_NO_DISLIKES = sql_round("sum(likes) + sum(comment_count)", "sum(view_count)", 100)
_AVG_VIEWS = sql_round("sum(view_count)", "count(*)")
_AVG_DAYS = sql_round("sum(days_to_trend)", "count(days_to_trend)")


def _pct(flag: str) -> str:
    return sql_round(f"count_if({flag})", f"count({flag})", 100)


_WEEKDAY = "dayname(published_at)"

BUILD_VIDEOS_SQL = WITH_VIDEOS + "SELECT * FROM v"
CLEAN_SNAPSHOTS_SQL = WITH_CLEANING + "SELECT * FROM k"
FLATTEN_CATEGORIES_SQL = (
    "SELECT CASE WHEN regexp_full_match(item.id, '[+-]?[0-9]+') THEN TRY_CAST(item.id AS INTEGER) END "
    "AS category_id, item.snippet.title AS category_name "
    "FROM (SELECT unnest(items) AS item FROM category_feed)"
)

OVERVIEW_ROW_COUNT_SQL = WITH_VIDEOS + "SELECT CAST(count(*) AS BIGINT) AS total_rows FROM v"
OVERVIEW_YEAR_RANGE_SQL = WITH_VIDEOS + (
    "SELECT CAST(min(year(published_at)) AS INTEGER) AS start_year, "
    "CAST(max(year(published_at)) AS INTEGER) AS end_year FROM v"
)
OVERVIEW_CARDINALITIES_SQL = WITH_VIDEOS + (
    "SELECT CAST(count(video_title) AS BIGINT) AS total_videos, "
    "CAST(count(DISTINCT channel_title) AS BIGINT) AS total_channels, "
    "CAST(count(DISTINCT category_name) AS BIGINT) AS total_categories, "
    "CAST(count(DISTINCT language) AS BIGINT) AS total_languages FROM v"
)

CATEGORY_VIDEO_COUNT_SQL = WITH_VIDEOS + (
    "SELECT category_name, CAST(count(*) AS BIGINT) AS total_trending_videos FROM v "
    "GROUP BY category_name ORDER BY total_trending_videos DESC NULLS LAST, category_name ASC NULLS FIRST"
)
CATEGORY_TOTAL_VIEWS_SQL = WITH_VIDEOS + (
    "SELECT category_name, CAST(sum(view_count) AS BIGINT) AS total_views FROM v "
    "GROUP BY category_name ORDER BY total_views DESC NULLS LAST, category_name ASC NULLS FIRST"
)
CATEGORY_AVERAGE_VIEWS_SQL = WITH_VIDEOS + (
    f"SELECT category_name, {_AVG_VIEWS} AS average_views FROM v "
    "GROUP BY category_name ORDER BY average_views DESC NULLS LAST, category_name ASC NULLS FIRST"
)
CATEGORY_INTERACTION_RATE_SQL = WITH_VIDEOS + (
    f"SELECT category_name, {_RATE} AS interaction_rate FROM v "
    "GROUP BY category_name ORDER BY interaction_rate DESC NULLS LAST, category_name ASC NULLS FIRST"
)
CATEGORY_DISABLED_SHARE_SQL = WITH_VIDEOS + (
    f"SELECT category_name, {_pct('comments_disabled')} AS comments_disabled_percentage, "
    f"{_pct('ratings_disabled')} AS ratings_disabled_percentage FROM v GROUP BY category_name "
    "ORDER BY comments_disabled_percentage DESC NULLS LAST, ratings_disabled_percentage DESC NULLS LAST, "
    "category_name ASC NULLS FIRST"
)
CATEGORY_DAYS_TO_TREND_SQL = WITH_VIDEOS + (
    f"SELECT category_name, {_AVG_DAYS} AS average_days_to_trend FROM v GROUP BY category_name "
    "ORDER BY average_days_to_trend ASC NULLS FIRST, category_name ASC NULLS FIRST"
)


def _channel_top(measure_sql: str, alias: str) -> str:
    return WITH_VIDEOS + (
        f"SELECT channel_title, {measure_sql} AS {alias} FROM v GROUP BY channel_title "
        f"ORDER BY {alias} DESC NULLS LAST, channel_title ASC NULLS FIRST LIMIT 10"
    )


CHANNEL_TOP_VIDEO_COUNT_SQL = _channel_top("CAST(count(*) AS BIGINT)", "total_trending_videos")
CHANNEL_TOP_TOTAL_VIEWS_SQL = _channel_top("CAST(sum(view_count) AS BIGINT)", "total_views")
CHANNEL_TOP_AVERAGE_VIEWS_SQL = _channel_top(_AVG_VIEWS, "average_views")
CHANNEL_TOP_INTERACTION_RATE_SQL = _channel_top(_RATE, "interaction_rate")
CHANNEL_TOP_CATEGORY_DIVERSITY_SQL = _channel_top(
    "CAST(count(DISTINCT category_name) AS BIGINT)", "total_categories"
)

VIDEO_TOP_VIEWS_SQL = WITH_VIDEOS + (
    "SELECT video_id, video_title, view_count FROM v "
    "ORDER BY view_count DESC NULLS LAST, video_id ASC NULLS FIRST LIMIT 10"
)
VIDEO_TOP_DAYS_TRENDING_SQL = WITH_VIDEOS + (
    "SELECT video_id, video_title, days_trending FROM v "
    "ORDER BY days_trending DESC NULLS LAST, video_id ASC NULLS FIRST LIMIT 10"
)
VIDEO_TOP_INTERACTION_RATE_SQL = WITH_VIDEOS + (
    "SELECT video_id, video_title, "
    f"{sql_round('likes + dislikes + comment_count', 'view_count', 100)} AS interaction_rate FROM v "
    "ORDER BY interaction_rate DESC NULLS LAST, video_id ASC NULLS FIRST LIMIT 10"
)
VIDEO_COMMENTS_DISABLED_SHARE_SQL = WITH_VIDEOS + (
    f"SELECT {_pct('comments_disabled')} AS comments_disabled_percentage FROM v"
)
VIDEO_RATINGS_DISABLED_SHARE_SQL = WITH_VIDEOS + (
    f"SELECT {_pct('ratings_disabled')} AS ratings_disabled_percentage FROM v"
)

LANGUAGE_VIDEO_COUNT_SQL = WITH_VIDEOS + (
    "SELECT language, CAST(count(*) AS BIGINT) AS total_trending_videos FROM v GROUP BY language "
    "ORDER BY total_trending_videos DESC NULLS LAST, language ASC NULLS FIRST"
)
LANGUAGE_AVERAGE_VIEWS_SQL = WITH_VIDEOS + (
    f"SELECT language, {_AVG_VIEWS} AS average_views FROM v GROUP BY language "
    "ORDER BY average_views DESC NULLS LAST, language ASC NULLS FIRST"
)
LANGUAGE_INTERACTION_RATE_SQL = WITH_VIDEOS + (
    f"SELECT language, {_RATE} AS interaction_rate FROM v GROUP BY language "
    "ORDER BY interaction_rate DESC NULLS LAST, language ASC NULLS FIRST"
)


def _best_per_language(other: str) -> str:
    return WITH_VIDEOS + (
        f"SELECT language, {other}, total_views FROM ("
        f"SELECT language, {other}, CAST(sum(view_count) AS BIGINT) AS total_views, "
        f"row_number() OVER (PARTITION BY language ORDER BY sum(view_count) DESC, {other} ASC) AS rn "
        f"FROM v GROUP BY language, {other}) WHERE rn = 1"
    )


LANGUAGE_TOP_CATEGORY_SQL = _best_per_language("category_name")
LANGUAGE_TOP_CHANNEL_SQL = _best_per_language("channel_title")

TRENDING_BY_YEAR_SQL = WITH_VIDEOS + (
    "SELECT CAST(year(first_trending_date) AS INTEGER) AS trending_year, "
    "CAST(count(*) AS BIGINT) AS total_trending_videos FROM v GROUP BY 1 ORDER BY 1"
)
WEEKDAY_VIDEO_COUNT_SQL = WITH_VIDEOS + (
    f"SELECT {_WEEKDAY} AS weekday, CAST(count(*) AS BIGINT) AS total_videos FROM v GROUP BY 1 "
    "ORDER BY total_videos DESC NULLS LAST, weekday ASC NULLS FIRST"
)
WEEKDAY_INTERACTION_RATE_SQL = WITH_VIDEOS + (
    f"SELECT {_WEEKDAY} AS weekday, {_RATE} AS interaction_rate FROM v GROUP BY 1 "
    "ORDER BY interaction_rate DESC NULLS LAST, weekday ASC NULLS FIRST"
)
AVERAGE_DAYS_TO_TREND_SQL = WITH_VIDEOS + f"SELECT {_AVG_DAYS} AS average_days_to_trend FROM v"

CATEGORY_BEST_WEEKDAY_SQL = WITH_VIDEOS + (
    "SELECT category_name, weekday, interaction_rate FROM ("
    f"SELECT category_name, {_WEEKDAY} AS weekday, {_RATE} AS interaction_rate, "
    "rank() OVER (PARTITION BY category_name ORDER BY "
    "CAST(sum(likes) + sum(dislikes) + sum(comment_count) AS DOUBLE) / "
    "nullif(CAST(sum(view_count) AS DOUBLE), 0) DESC NULLS LAST) AS rk "
    "FROM v GROUP BY category_name, weekday) WHERE rk = 1"
)

INTERACTION_RATE_BY_DISLIKE_ERA_SQL = WITH_VIDEOS + (
    "SELECT category_name, CASE WHEN first_trending_date < TIMESTAMP '2021-11-10 00:00:00' "
    "THEN 'before' ELSE 'after' END AS era, CAST(count(*) AS BIGINT) AS videos, "
    f"{_RATE} AS interaction_rate, {_RATE_NO_DISLIKES} AS rate_without_dislikes "
    "FROM v GROUP BY 1, 2"
)

PROFILE_PREVIEW_SQL = WITH_VIDEOS + "SELECT * FROM v ORDER BY video_id LIMIT 5"

REPORT_FILTER_SQL = WITH_VIDEOS + (
    "SELECT * FROM v WHERE year(first_trending_date) IN (2022, 2023) "
    "AND category_name IN ('Songs', 'Shows', 'Unknown Category')"
)
REPORT_OVERVIEW_SQL = WITH_VIDEOS + (
    "SELECT CAST(count(video_title) AS BIGINT) AS total_videos, "
    "CAST(count(DISTINCT channel_title) AS BIGINT) AS total_channels, "
    "CAST(count(DISTINCT category_name) AS BIGINT) AS total_categories, "
    "CAST(count(DISTINCT language) AS BIGINT) AS total_languages, "
    "CAST(sum(view_count) AS BIGINT) AS total_views, "
    f"{_RATE} AS interaction_rate, {_pct('comments_disabled')} AS comments_disabled_percentage, "
    f"{_pct('ratings_disabled')} AS ratings_disabled_percentage, "
    f"{_AVG_DAYS} AS average_days_to_trend FROM v"
)
REPORT_CATEGORIES_SQL = WITH_VIDEOS + (
    "SELECT category_name, CAST(count(*) AS BIGINT) AS total_trending_videos, "
    f"CAST(sum(view_count) AS BIGINT) AS total_views, {_AVG_VIEWS} AS average_views, "
    f"{_RATE} AS interaction_rate, {_pct('comments_disabled')} AS comments_disabled_percentage, "
    f"{_pct('ratings_disabled')} AS ratings_disabled_percentage, "
    f"{_AVG_DAYS} AS average_days_to_trend FROM v GROUP BY category_name"
)
REPORT_CHANNELS_SQL = WITH_VIDEOS + (
    "SELECT channel_title, CAST(count(*) AS BIGINT) AS total_trending_videos, "
    f"CAST(sum(view_count) AS BIGINT) AS total_views, {_AVG_VIEWS} AS average_views, "
    f"{_RATE} AS interaction_rate, CAST(count(DISTINCT category_name) AS BIGINT) AS total_categories "
    "FROM v GROUP BY channel_title"
)
REPORT_LANGUAGES_SQL = WITH_VIDEOS + (
    ", lead AS (SELECT language, category_name, total_views FROM ("
    "SELECT language, category_name, CAST(sum(view_count) AS BIGINT) AS total_views, "
    "row_number() OVER (PARTITION BY language ORDER BY sum(view_count) DESC, category_name) AS rn "
    "FROM v GROUP BY 1, 2) WHERE rn = 1) "
    "SELECT m.language, m.total_trending_videos, m.average_views, m.interaction_rate, "
    "lead.category_name AS top_category, lead.total_views AS top_category_views FROM ("
    "SELECT language, CAST(count(*) AS BIGINT) AS total_trending_videos, "
    f"{_AVG_VIEWS} AS average_views, {_RATE} AS interaction_rate FROM v GROUP BY language) m "
    "LEFT JOIN lead ON m.language = lead.language"
)
CATEGORY_YEAR_REPORT_SQL = WITH_VIDEOS + (
    "SELECT CAST(year(first_trending_date) AS INTEGER) AS trending_year, category_name, "
    "CAST(count(*) AS BIGINT) AS total_trending_videos, CAST(sum(view_count) AS BIGINT) AS total_views, "
    f"{_RATE} AS interaction_rate FROM v GROUP BY 1, 2"
)
LANGUAGE_CATEGORY_VIEWS_SQL = WITH_VIDEOS + (
    "SELECT language, category_name, CAST(count(*) AS BIGINT) AS videos, "
    "CAST(sum(view_count) AS BIGINT) AS total_views FROM v GROUP BY 1, 2"
)
WEEKDAY_CATEGORY_RATES_SQL = WITH_VIDEOS + (
    f"SELECT category_name, {_WEEKDAY} AS weekday, CAST(count(*) AS BIGINT) AS videos, "
    f"{_RATE} AS interaction_rate FROM v GROUP BY 1, 2"
)
TOP_VIDEOS_PER_CATEGORY_SQL = WITH_VIDEOS + (
    "SELECT category_name, CAST(position AS INTEGER) AS position, video_id, video_title, view_count "
    "FROM (SELECT category_name, video_id, video_title, view_count, row_number() OVER ("
    "PARTITION BY category_name ORDER BY view_count DESC, video_id) AS position FROM v) "
    "WHERE position <= 5"
)
DAYS_TO_TREND_HISTOGRAM_SQL = WITH_VIDEOS + (
    "SELECT days_to_trend, CAST(count(*) AS BIGINT) AS videos FROM v GROUP BY 1"
)

# --- profiles and quality checks ---------------------------------------------

_RAW_COLUMNS = [
    "video_id", "title", "publishedAt", "channelId", "channelTitle", "categoryId", "trending_date",
    "tags", "view_count", "likes", "dislikes", "comment_count", "thumbnail_link",
    "comments_disabled", "ratings_disabled", "description",
]

PROFILE_NULL_COUNTS_SQL = (
    "WITH parsed AS (SELECT * REPLACE ("
    f"{_ts('publishedAt')} AS publishedAt, {_ts('trending_date')} AS trending_date) "
    "FROM trending_snapshots) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(*) AS BIGINT) AS total_rows FROM parsed"
        for c in _RAW_COLUMNS
    )
)
PROFILE_DUPLICATE_COUNT_SQL = WITH_CLEANING + (
    "SELECT CAST((SELECT count(*) FROM complete) - (SELECT count(*) FROM distinct_rows) AS BIGINT) "
    "AS duplicate_rows"
)
PROFILE_UNTRIMMED_COUNTS_SQL = WITH_CLEANING + (
    f"SELECT 'title' AS column_name, CAST(count(*) FILTER (WHERE title <> trim(title, '{_WS}')) AS BIGINT) "
    "AS untrimmed FROM distinct_rows UNION ALL "
    f"SELECT 'channelTitle', CAST(count(*) FILTER (WHERE channelTitle <> trim(channelTitle, '{_WS}')) "
    "AS BIGINT) FROM distinct_rows"
)
PROFILE_VALUE_SHARES_SQL = WITH_CLEANING + (
    "SELECT language, CAST(count(*) AS BIGINT) AS snapshots, "
    "count(*) / sum(count(*)) OVER () AS share FROM k0 GROUP BY language "
    "ORDER BY share DESC, language ASC"
)
PROFILE_ZERO_COUNTS_SQL = WITH_CLEANING + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} = 0) AS BIGINT) AS zero_count, "
    f"{sql_round(f'count(*) FILTER (WHERE {c} = 0)', 'count(*)', 100)} AS zero_percentage FROM k0"
    for c in ["view_count", "likes", "dislikes", "comment_count"]
)
PROFILE_DISTINCT_VALUES_SQL = WITH_LOOKUP + (
    "SELECT category_id, CAST(count(*) AS BIGINT) AS items FROM flat GROUP BY category_id"
)
QUALITY_ZERO_VIEW_ROWS_SQL = WITH_CLEANING + (
    "SELECT video_id, video_title, channel_title, published_at, trending_date, likes, dislikes, "
    "comment_count FROM k0 WHERE view_count = 0"
)
QUALITY_DISLIKE_CUTOFF_SQL = WITH_CLEANING + (
    ", c AS (SELECT count(*) FILTER (WHERE trending_date >= TIMESTAMP '2021-11-10') AS post, "
    "count(*) FILTER (WHERE trending_date >= TIMESTAMP '2021-11-10' AND dislikes = 0) AS zpost, "
    "count(*) FILTER (WHERE dislikes = 0) AS z FROM k) "
    "SELECT CAST(post AS BIGINT) AS post_cutoff_rows, CAST(zpost AS BIGINT) AS zero_dislikes_after, "
    "CAST(z AS BIGINT) AS zero_dislike_rows, "
    f"{sql_round('zpost', 'post', 100)} AS pct_zero_of_post, "
    f"{sql_round('zpost', 'z', 100)} AS pct_post_of_zero FROM c"
)
QUALITY_ZERO_COMMENT_BREAKDOWN_SQL = WITH_CLEANING + (
    "SELECT comments_disabled, CAST(count(*) AS BIGINT) AS rows FROM k WHERE comment_count = 0 "
    "GROUP BY comments_disabled"
)
QUALITY_TIMESTAMP_ORDER_SQL = WITH_CLEANING + (
    "SELECT video_id, video_title, published_at, trending_date FROM k WHERE published_at > trending_date"
)
QUALITY_MIDNIGHT_CHECK_SQL = WITH_CLEANING + (
    "SELECT CAST(count(*) FILTER (WHERE trending_date <> date_trunc('day', trending_date)) AS BIGINT) "
    "AS not_midnight, count(*) FILTER (WHERE trending_date <> date_trunc('day', trending_date)) = 0 "
    "AS all_midnight FROM k"
)
QUALITY_DATE_ORDER_SQL = WITH_CLEANING + (
    "SELECT CAST(count(*) FILTER (WHERE CAST(published_at AS DATE) > CAST(trending_date AS DATE)) "
    "AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE published_at > trending_date) AS BIGINT) "
    "AS timestamp_violations FROM k"
)
QUALITY_ENGAGEMENT_BOUNDS_SQL = WITH_CLEANING + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE view_count < {c}) AS BIGINT) AS violations, "
    f"count(*) FILTER (WHERE view_count < {c}) = 0 AS holds FROM k"
    for c in ["likes", "comment_count", "dislikes"]
)
CHANNEL_TITLE_CONFLICTS_SQL = (
    "SELECT trim(channelTitle, ' ') AS channel_title, CAST(count(DISTINCT channelId) AS BIGINT) "
    "AS channel_ids, CAST(count(*) AS BIGINT) AS snapshots FROM trending_snapshots "
    "WHERE channelId IS NOT NULL AND channelTitle IS NOT NULL GROUP BY 1 "
    "HAVING count(DISTINCT channelId) >= 2"
)
APPROX_CATEGORY_DISTINCT_CHANNELS_SQL = WITH_VIDEOS + (
    "SELECT category_name, CAST(count(*) AS BIGINT) AS videos, "
    "CAST(count(DISTINCT channel_title) AS DOUBLE) AS channels_estimate FROM v GROUP BY 1"
)
APPROX_OVERVIEW_CARDINALITIES_SQL = WITH_VIDEOS + (
    "SELECT CAST(count(video_title) AS BIGINT) AS total_videos, "
    "CAST(count(DISTINCT channel_title) AS DOUBLE) AS channels_estimate, "
    "CAST(count(DISTINCT category_name) AS DOUBLE) AS categories_estimate, "
    "CAST(count(DISTINCT language) AS DOUBLE) AS languages_estimate FROM v"
)
VIDEO_TRENDING_STREAKS_SQL = WITH_CLEANING + (
    ", days AS (SELECT DISTINCT video_id, CAST(trending_date AS DATE) AS d FROM k), "
    "runs AS (SELECT video_id, d, date_diff('day', DATE '1970-01-01', d) - "
    "row_number() OVER (PARTITION BY video_id ORDER BY d) AS grp FROM days), "
    "lens AS (SELECT video_id, grp, count(*) AS len, min(d) AS lo, max(d) AS hi FROM runs GROUP BY 1, 2) "
    "SELECT video_id, CAST(sum(len) AS INTEGER) AS distinct_days, CAST(count(*) AS INTEGER) AS runs, "
    "CAST(max(len) AS INTEGER) AS longest_run, "
    "CAST(date_diff('day', min(lo), max(hi)) + 1 AS INTEGER) AS span_days FROM lens GROUP BY video_id"
)

# --- jobs -----------------------------------------------------------------------------

_KEPT_LIST = ", ".join(_KEPT)
_BAD_TS = " OR ".join(
    f"({c} IS NOT NULL AND ({_ts(c)}) IS NULL)" for c in ("publishedAt", "trending_date")
)
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _KEPT)

QUARANTINE_BAD_SNAPSHOTS_SQL = (
    f"WITH raw AS (SELECT {_KEPT_LIST} FROM trending_snapshots), "
    f"tagged AS (SELECT *, CASE WHEN {_BAD_TS} THEN 'bad_timestamp' "
    f"WHEN {_ANY_NULL} THEN 'missing_value' END AS reason FROM raw), "
    f"numbered AS (SELECT * EXCLUDE (reason), row_number() OVER (PARTITION BY {_KEPT_LIST}) AS copy "
    "FROM tagged WHERE reason IS NULL) "
    "SELECT * FROM tagged WHERE reason IS NOT NULL "
    f"UNION ALL SELECT {_KEPT_LIST}, 'duplicate' FROM numbered WHERE copy > 1 "
    f"UNION ALL SELECT {_KEPT_LIST}, 'zero_views' FROM numbered WHERE copy = 1 AND view_count = 0"
)

# The merge equals building the videos table over both deliveries together.
MERGE_SNAPSHOT_INCREMENT_SQL = BUILD_VIDEOS_SQL.replace(
    "FROM trending_snapshots",
    "FROM (SELECT * FROM trending_snapshots UNION ALL SELECT * FROM snapshot_increment)",
)

STREAM_DAILY_TRENDING_SQL = WITH_CLEANING + (
    "SELECT CAST(trending_date AS DATE) AS trending_day, "
    "CAST(count(DISTINCT video_id) AS BIGINT) AS videos, CAST(count(*) AS BIGINT) AS snapshots "
    "FROM k GROUP BY 1"
)

INGEST_SNAPSHOT_CSV_SQL = "SELECT * FROM trending_snapshots"
INGEST_CATEGORY_JSON_SQL = "SELECT * FROM category_feed"

# --- pipeline stages ----------------------------------------------------------------

SINK_TABLE_SQL = BUILD_VIDEOS_SQL
PROJECT_VIDEOS_SQL = BUILD_VIDEOS_SQL
CAST_CATEGORY_ID_SQL = FLATTEN_CATEGORIES_SQL
FILTER_ZERO_VIEWS_SQL = CLEAN_SNAPSHOTS_SQL
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (channelId, thumbnail_link, description) FROM trending_snapshots"
PARSE_TIMESTAMPS_SQL = WITH_CLEANING + "SELECT * FROM kept"
DROP_NULL_ROWS_SQL = WITH_CLEANING + "SELECT * FROM complete"
DROP_DUPLICATE_ROWS_SQL = WITH_CLEANING + "SELECT * FROM distinct_rows"
TRIM_TEXT_SQL = WITH_CLEANING + (
    "SELECT * REPLACE (trim(title, ' ') AS title, trim(channelTitle, ' ') AS channelTitle) "
    "FROM distinct_rows"
)
RENAME_COLUMNS_SQL = WITH_CLEANING + (
    "SELECT video_id, trim(title, ' ') AS video_title, publishedAt AS published_at, "
    "trim(channelTitle, ' ') AS channel_title, categoryId AS category_id, trending_date, tags, "
    "view_count, likes, dislikes, comment_count, comments_disabled, ratings_disabled FROM distinct_rows"
)
DETECT_LANGUAGE_SQL = WITH_CLEANING + "SELECT * FROM k0"
COLLAPSE_SNAPSHOTS_SQL = WITH_VIDEOS + (
    "SELECT video_id, fr.p AS published_at, fr.c AS channel_title, fr.lang AS language, "
    "fr.g AS category_id, fr.cd AS comments_disabled, fr.rd AS ratings_disabled, lr.x AS video_title, "
    "view_count, likes, dislikes, comment_count, first_trending_date, last_trending_date FROM state"
)
DAYS_TO_TREND_SQL = WITH_VIDEOS + "SELECT video_id, published_at, first_trending_date, days_to_trend FROM v"
DAYS_TRENDING_SQL = WITH_VIDEOS + (
    "SELECT video_id, first_trending_date, last_trending_date, days_trending FROM v"
)
JOIN_CATEGORIES_SQL = WITH_VIDEOS + (
    "SELECT s.fr.g AS category_id, s.video_id, lk.category_name "
    "FROM state s LEFT JOIN lookup lk ON s.fr.g = lk.category_id"
)
FILL_UNKNOWN_CATEGORY_SQL = WITH_VIDEOS + "SELECT video_id, category_name FROM v"
INTERACTION_RATE_SQL = WITH_VIDEOS + (
    f"SELECT video_id, {sql_round('likes + dislikes + comment_count', 'view_count', 100)} "
    "AS interaction_rate FROM v"
)
FLAG_PERCENTAGE_SQL = WITH_VIDEOS + (
    f"SELECT {_pct('comments_disabled')} AS comments_disabled_percentage, "
    f"{_pct('ratings_disabled')} AS ratings_disabled_percentage FROM v"
)
ROUNDED_AVERAGE_SQL = WITH_VIDEOS + (
    f"SELECT {sql_round('sum(view_count)', 'count(view_count)')} AS average_views, "
    f"{_AVG_DAYS} AS average_days_to_trend FROM v"
)
EXTRACT_YEAR_SQL = WITH_VIDEOS + (
    "SELECT video_id, CAST(year(published_at) AS INTEGER) AS published_year, "
    "CAST(year(first_trending_date) AS INTEGER) AS trending_year FROM v"
)
WEEKDAY_NAME_SQL = WITH_VIDEOS + f"SELECT video_id, {_WEEKDAY} AS weekday FROM v"

DASHBOARD_CUBE_SQL = WITH_VIDEOS + (
    "SELECT CAST(year(first_trending_date) AS INTEGER) AS trending_year, category_name, language, "
    "count(*) AS videos, count(DISTINCT channel_title) AS channels, CAST(sum(view_count) AS BIGINT) AS views, "
    "CAST(sum(likes + dislikes + comment_count) AS BIGINT) AS interactions, "
    "count(*) FILTER (comments_disabled) AS comments_disabled_videos, "
    "count(*) FILTER (ratings_disabled) AS ratings_disabled_videos, "
    "CAST(sum(days_to_trend) AS BIGINT) AS total_days_to_trend "
    "FROM v GROUP BY CUBE (year(first_trending_date), category_name, language)"
)

TITLE_CHANGE_EFFECT_SQL = WITH_CLEANING + f"""
, days AS (
    SELECT video_id, CAST(trending_date AS DATE) AS d, max(view_count) AS views,
           max({{'t': trending_date, 'v': view_count, 'title': trim(video_title, '{_WS}')}}).title AS title
    FROM k GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN title <> lag(title) OVER (PARTITION BY video_id ORDER BY d) THEN 1 ELSE 0 END AS changed FROM days
), numbered AS (
    SELECT *, sum(changed) OVER (PARTITION BY video_id ORDER BY d) AS run FROM marked
), runs AS (
    SELECT video_id, run, min(d) AS changed_on, any_value(title) AS title,
           (arg_max(views, d) - arg_min(views, d)) / nullif(max(d) - min(d), 0) AS rate
    FROM numbered GROUP BY ALL
)
SELECT now.video_id, now.changed_on, was.title AS old_title, now.title AS new_title,
       was.rate AS old_views_per_day, now.rate AS new_views_per_day
FROM runs AS now JOIN runs AS was ON was.video_id = now.video_id AND was.run = now.run - 1
"""

CATEGORY_TRENDING_SURVIVAL_SQL = WITH_VIDEOS + """
, stays AS (
    SELECT category_name, days_trending AS days,
           CAST(last_trending_date AS DATE) < (SELECT max(CAST(last_trending_date AS DATE)) FROM v) AS ended
    FROM v
), steps AS (
    SELECT a.category_name, a.days, (SELECT count(*) FROM stays b WHERE b.category_name = a.category_name AND b.days >= a.days) AS at_risk,
           count(*) FILTER (ended) AS ended
    FROM stays a GROUP BY ALL
)
SELECT *, (SELECT product(1 - b.ended / b.at_risk) FROM steps b WHERE b.category_name = a.category_name AND b.days <= a.days) AS survival
FROM steps a
"""

BROKEN_DELIVERY_DAYS_SQL = WITH_CLEANING + """
, counts AS (
    SELECT CAST(trending_date AS DATE) AS d, count(DISTINCT video_id) AS videos FROM k GROUP BY ALL
), days AS (
    SELECT CAST(r.d AS DATE) AS d, coalesce(videos, 0) AS videos
    FROM (SELECT unnest(range((SELECT min(d) FROM counts), (SELECT max(d) FROM counts) + 1, INTERVAL 1 DAY)) AS d) r
    LEFT JOIN counts ON counts.d = r.d
), expected AS (
    SELECT a.d, a.videos, median(b.videos) AS usual
    FROM days a LEFT JOIN days b ON a.d <> b.d AND (a.d - b.d) % 7 = 0 AND abs(a.d - b.d) <= 56 GROUP BY ALL
)
SELECT d AS trending_day, videos, usual AS expected_videos,
       coalesce(videos < usual / 2 OR videos > usual * 2, false) AS broken
FROM expected
"""

TAG_PAIRS_SQL = WITH_VIDEOS + """
, tags AS (
    SELECT DISTINCT video_id, trim(lower(unnest(string_split(tags, '|'))), ' "') AS tag FROM complete WHERE view_count <> 0
), carried AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS total FROM tags WHERE tag NOT IN ('', '[none]')
)
SELECT a.tag, b.tag AS other_tag, count(*) AS videos,
       count(*) * (SELECT count(*) FROM v) / (CAST(any_value(a.total) AS DOUBLE) * any_value(b.total)) AS lift
FROM carried a JOIN carried b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY ALL HAVING count(*) >= 3
"""

# A correction takes the place of all rows held for the days from its earliest to its latest cleaned one.
REPLACE_TRENDING_DAYS_SQL = BUILD_VIDEOS_SQL.replace(
    "FROM trending_snapshots",
    "FROM (SELECT * FROM snapshot_increment UNION ALL SELECT * FROM trending_snapshots WHERE "
    "(SELECT max(trending_date) FROM corrected) IS NULL "
    "OR left(trending_date, 10) < (SELECT left(min(trending_date), 10) FROM corrected) "
    "OR left(trending_date, 10) > (SELECT left(max(trending_date), 10) FROM corrected))",
).replace("WITH ", "WITH corrected AS (" + WITH_CLEANING.replace("trending_snapshots", "snapshot_increment")
    + "SELECT strftime(trending_date, '%Y-%m-%d') AS trending_date FROM k), ", 1)

PUBLISH_DELIVERY_SQL = (
    "SELECT new.*, CASE WHEN old.video_id IS NULL THEN 'inserted' ELSE 'updated' END AS change "
    f"FROM ({MERGE_SNAPSHOT_INCREMENT_SQL}) AS new LEFT JOIN ({BUILD_VIDEOS_SQL}) AS old ON old.video_id = new.video_id "
    "WHERE old IS DISTINCT FROM new"
)
STREAM_ARCHIVE_SNAPSHOTS_SQL = "SELECT * FROM trending_snapshots UNION SELECT * FROM snapshot_increment"
