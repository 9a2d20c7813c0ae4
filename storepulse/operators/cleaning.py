"""Cleaning jobs: landed records into the typed clean tables.

``clean_apps`` and ``clean_reviews`` keep every record (no de-duplication,
no range checks); ``latest_app_titles`` is the app ID to title lookup that
gives reviews their app name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.timestamps import normalize_timestamp_value
from storepulse.functions.values import float_from_json_text, int_from_json_text, int_from_variant
from storepulse.sources.review_lines import LINE_CHECKS_CTE, SQL_WHITESPACE

CLEAN_APP_COLUMNS = ["src_seq", "appId", "title", "developer", "score", "ratings", "installs", "genre", "price"]
CLEAN_REVIEW_COLUMNS = [
    "src_seq",
    "app_id",
    "app_name",
    "reviewId",
    "userName",
    "score",
    "content",
    "thumbsUpCount",
    "at",
]


def parse_int_values(parsed_reviews: DataFrame) -> DataFrame:
    """Star score and thumbs-up count of each parsed review as integers."""
    return parsed_reviews.select(
        "src_seq",
        int_from_variant(F.col("score")).alias("score"),
        int_from_variant(F.col("thumbsUpCount")).alias("thumbsUpCount"),
    )


def parse_float_values(listings: DataFrame) -> DataFrame:
    """Store score and price of each listing record as doubles."""
    return listings.select(
        "src_seq",
        float_from_json_text(F.col("score")).alias("score"),
        float_from_json_text(F.col("price")).alias("price"),
    )


def normalize_timestamps(parsed_reviews: DataFrame) -> DataFrame:
    """Each review's time as ``yyyy-MM-dd HH:mm:ss`` text, or as it came."""
    return parsed_reviews.select("src_seq", normalize_timestamp_value(F.col("at")).alias("at"))


def clean_apps(listings: DataFrame) -> DataFrame:
    """Every listing record projected into the eight typed columns."""
    return listings.select(
        "src_seq",
        "appId",
        "title",
        "developer",
        float_from_json_text(F.col("score")).alias("score"),
        int_from_json_text(F.col("ratings")).alias("ratings"),
        int_from_json_text(F.col("installs")).alias("installs"),
        "genre",
        float_from_json_text(F.col("price")).alias("price"),
    )


def latest_app_titles(listings: DataFrame) -> DataFrame:
    """One title per app ID: that of the ID's last landed record, even when
    it is null. Null and empty IDs are left out; IDs are exact text.

    Records are first reduced per (ID, title) by hash aggregation; only the
    distinct pairs reach the order-based step that picks the latest."""
    per_title = (
        listings.where(F.col("appId").isNotNull() & (F.col("appId") != ""))
        .groupBy("appId", "title")
        .agg(F.max("src_seq").alias("_seq"))
    )
    return per_title.groupBy("appId").agg(F.max(F.struct("_seq", "title"))["title"].alias("title"))


def attach_app_name(reviews: DataFrame, titles: DataFrame) -> DataFrame:
    """Left join on the exact app ID; reviews of unknown, null or empty IDs
    get a null name and the row count never changes. The planner broadcasts
    the lookup when its estimated size is under the broadcast threshold and
    shuffles both sides otherwise (AQE then splits a hot app's partition)."""
    names = titles.select(F.col("appId").alias("_name_app_id"), F.col("title").alias("app_name"))
    return reviews.join(names, reviews["app_id"] == names["_name_app_id"], "left").drop("_name_app_id")


def typed_reviews(parsed_reviews: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Every parsed review as a typed row, without its app's name; columns
    named in ``passthrough`` are carried along unchanged."""
    return parsed_reviews.select(
        "src_seq",
        F.col("appId").alias("app_id"),
        "reviewId",
        "userName",
        int_from_variant(F.col("score")).alias("score"),
        "content",
        int_from_variant(F.col("thumbsUpCount")).alias("thumbsUpCount"),
        normalize_timestamp_value(F.col("at")).alias("at"),
        *passthrough,
    )


def clean_reviews(parsed_reviews: DataFrame, titles: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Every parsed review as a typed clean row with its app's name;
    columns named in ``passthrough`` are carried along unchanged."""
    return attach_app_name(typed_reviews(parsed_reviews, passthrough), titles).select(*CLEAN_REVIEW_COLUMNS, *passthrough)


# DuckDB statements over the landed tables, for checking the jobs above.
def _sql_int(value: str) -> str:
    """The integer rule over a JSON value expression."""
    text = f"trim(replace(replace({value} ->> '$', ',', ''), '+', ''), {SQL_WHITESPACE})"
    return f"""CASE json_type({value})
        WHEN 'BOOLEAN' THEN CASE WHEN ({value} ->> '$') = 'true' THEN 1 ELSE 0 END
        WHEN 'UBIGINT' THEN TRY_CAST({value} ->> '$' AS BIGINT)
        WHEN 'BIGINT' THEN TRY_CAST({value} ->> '$' AS BIGINT)
        WHEN 'DOUBLE' THEN CASE WHEN isfinite(TRY_CAST({value} ->> '$' AS DOUBLE))
            THEN TRY_CAST(trunc(TRY_CAST({value} ->> '$' AS DOUBLE)) AS BIGINT) END
        WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END
    END"""


def sql_float(value: str) -> str:
    """The float rule over a JSON value expression."""
    text = f"trim(replace(replace({value} ->> '$', ',', ''), '+', ''), {SQL_WHITESPACE})"
    number = f"TRY_CAST({value} ->> '$' AS DOUBLE)"
    parsed = f"TRY_CAST({text} AS DOUBLE)"
    return f"""CASE json_type({value})
        WHEN 'BOOLEAN' THEN CASE WHEN ({value} ->> '$') = 'true' THEN 1.0 ELSE 0.0 END
        WHEN 'UBIGINT' THEN {number} WHEN 'BIGINT' THEN {number}
        WHEN 'DOUBLE' THEN CASE WHEN isfinite({number}) THEN {number} END
        WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({text}, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE]-?[0-9]+)?')
            AND isfinite({parsed}) THEN {parsed} END
    END"""


ISO_SQL = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"
    r"(?:[T ]((?:[0-9]{2}:[0-9]{2}:[0-9]{2}|[0-9]{6})(?:[.,][0-9]+)?|[0-9]{2}(?::?[0-9]{2})?)"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?)?$"
)


def _sql_time(value: str) -> str:
    """The review time rule over a JSON value expression, apart from week dates."""
    text = f"({value} ->> '$')"
    digits = f"rpad(regexp_replace(regexp_replace({text}, '{ISO_SQL}', '\\1\\2'), '[^0-9]', '', 'g'), 14, '0')"
    clock = f"regexp_replace({digits}, '^(....)(..)(..)(..)(..)(..)$', '\\1-\\2-\\3 \\4:\\5:\\6')"
    return f"""CASE json_type({value})
        WHEN 'VARCHAR' THEN CASE WHEN {text} = '' THEN NULL
            WHEN regexp_matches({text}, '{ISO_SQL}') AND TRY_CAST({clock} AS TIMESTAMP) IS NOT NULL THEN {clock}
            ELSE {text} END
        WHEN 'BOOLEAN' THEN CASE WHEN {text} = 'true' THEN 'true' END
        WHEN 'UBIGINT' THEN CASE WHEN TRY_CAST({text} AS DOUBLE) <> 0 THEN {text} END
        WHEN 'BIGINT' THEN CASE WHEN TRY_CAST({text} AS DOUBLE) <> 0 THEN {text} END
        WHEN 'DOUBLE' THEN CASE WHEN TRY_CAST({text} AS DOUBLE) <> 0 AND NOT isnan(TRY_CAST({text} AS DOUBLE)) THEN {text} END
        WHEN 'ARRAY' THEN CASE WHEN {text} <> '[]' THEN {text} END
        WHEN 'OBJECT' THEN CASE WHEN {text} <> '{{}}' THEN {text} END
    END"""


LATEST_APP_TITLES_CTE = """
latest_app_titles AS (
    SELECT appId, title FROM (
        SELECT appId, title, row_number() OVER (PARTITION BY appId ORDER BY src_seq DESC) AS k
        FROM app_listings WHERE appId IS NOT NULL AND appId <> ''
    ) WHERE k = 1
)"""

CLEAN_REVIEWS_CTE = (
    LINE_CHECKS_CTE
    + ","
    + LATEST_APP_TITLES_CTE
    + f"""
,
clean_reviews AS (
    SELECT o.src_seq, o.appId AS app_id, n.title AS app_name,
           o.j ->> 'reviewId' AS reviewId, o.j ->> 'userName' AS userName,
           {_sql_int("o.j -> 'score'")} AS score,
           o.j ->> 'content' AS content,
           {_sql_int("o.j -> 'thumbsUpCount'")} AS thumbsUpCount,
           {_sql_time("o.j -> 'at'")} AS "at",
           o.j ->> 'replyContent' AS replyContent, o.j ->> 'repliedAt' AS repliedAt,
           o.j ->> 'appVersion' AS appVersion,
           o.fetched_at
    FROM review_objects o LEFT JOIN latest_app_titles n ON o.appId = n.appId
)"""
)

CLEAN_REVIEWS_SQL = (
    "WITH "
    + CLEAN_REVIEWS_CTE
    + """
SELECT src_seq, app_id, app_name, reviewId, userName, score, content, thumbsUpCount, "at" FROM clean_reviews"""
)
LATEST_APP_TITLES_SQL = "WITH " + LATEST_APP_TITLES_CTE + "\nSELECT appId, title FROM latest_app_titles"
CLEAN_APPS_SQL = f"""
SELECT src_seq, appId, title, developer,
       {sql_float("TRY_CAST(score AS JSON)")} AS score,
       {_sql_int("TRY_CAST(ratings AS JSON)")} AS ratings,
       {_sql_int("TRY_CAST(installs AS JSON)")} AS installs,
       genre,
       {sql_float("TRY_CAST(price AS JSON)")} AS price
FROM app_listings"""
PARSE_FLOAT_VALUES_SQL = f"""
SELECT src_seq, {sql_float("TRY_CAST(score AS JSON)")} AS score, {sql_float("TRY_CAST(price AS JSON)")} AS price
FROM app_listings"""
PARSE_INT_VALUES_SQL = (
    "WITH "
    + LINE_CHECKS_CTE
    + f"""
SELECT src_seq, {_sql_int("j -> 'score'")} AS score, {_sql_int("j -> 'thumbsUpCount'")} AS thumbsUpCount
FROM review_objects"""
)
_AT_RULE = _sql_time("j -> 'at'")
NORMALIZE_TIMESTAMPS_SQL = "WITH " + LINE_CHECKS_CTE + f'\nSELECT src_seq, {_AT_RULE} AS "at" FROM review_objects'
