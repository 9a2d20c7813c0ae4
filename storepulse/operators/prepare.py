"""The analysis table of reviews, and the review lists built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storepulse.constants import LOW_RATING_MAX, NULL_TOKENS
from storepulse.functions.text import fold_null_token, strip_ws
from storepulse.functions.timestamps import wall_clock_timestamp
from storepulse.functions.values import count_from_text, number_from_text
from storepulse.operators.cleaning import CLEAN_REVIEWS_CTE
from storepulse.sources.review_lines import SQL_WHITESPACE

# The review columns the KPI stage needs, in their table order.
REVIEW_COLUMNS = ["app_id", "app_name", "reviewId", "userName", "score", "content", "thumbsUpCount", "at"]

PREPARED_COLUMNS = ["src_seq", *REVIEW_COLUMNS, "content_length", "at_dt"]


def conform_review_columns(reviews: DataFrame) -> DataFrame:
    """Adds each missing review column as an all-null text column."""
    missing = {c: F.lit(None).cast("string") for c in REVIEW_COLUMNS if c not in reviews.columns}
    return reviews.withColumns(missing) if missing else reviews


def prepare_reviews(
    reviews: DataFrame, fold_tokens: bool = True, passthrough: tuple[str, ...] = ()
) -> DataFrame:
    """Null tokens folded, types coerced, content length and time added.

    Text values equal to a null token become null (when ``fold_tokens``);
    ``score`` becomes a double and ``thumbsUpCount`` a long with null as 0,
    whether they arrive typed or as text; ``content`` turns null into '' and
    ``content_length`` counts its code points after stripping Unicode white
    space; ``at_dt`` is ``at`` read as a wall-clock ``yyyy-MM-dd HH:mm:ss``.
    Columns named in ``passthrough`` are carried along unchanged.
    """
    df = conform_review_columns(reviews)
    if "src_seq" not in df.columns:
        df = df.withColumn("src_seq", F.monotonically_increasing_id())
    types = dict(df.dtypes)

    def folded(name: str):
        col = F.col(name)
        if fold_tokens and isinstance(df.schema[name].dataType, StringType):
            return fold_null_token(col)
        return col

    def numeric(name: str):
        if types[name] == "string":
            return number_from_text(folded(name))
        return F.col(name).cast("double")

    thumbs = count_from_text(folded("thumbsUpCount")) if types["thumbsUpCount"] == "string" else F.col("thumbsUpCount").try_cast("long")
    content = F.coalesce(folded("content"), F.lit(""))
    at = folded("at").cast("string")
    return df.select(
        "src_seq",
        folded("app_id").cast("string").alias("app_id"),
        folded("app_name").cast("string").alias("app_name"),
        folded("reviewId").cast("string").alias("reviewId"),
        folded("userName").cast("string").alias("userName"),
        numeric("score").alias("score"),
        content.alias("content"),
        F.coalesce(thumbs, F.lit(0).cast("long")).alias("thumbsUpCount"),
        at.alias("at"),
        F.length(strip_ws(content)).alias("content_length"),
        wall_clock_timestamp(at).alias("at_dt"),
        *passthrough,
    )


def low_rated_reviews(prepared: DataFrame, max_score: int = LOW_RATING_MAX) -> DataFrame:
    """Reviews of ``max_score`` stars or fewer; a null score is not low."""
    return prepared.where(F.col("score") <= max_score).select(
        "src_seq", "app_id", "reviewId", "score", "content", "at_dt"
    )


def empty_reviews(clean: DataFrame) -> DataFrame:
    """Reviews without usable text: missing, blank, white space only or a
    null token, with the text as it was before null tokens were folded."""
    prepared = prepare_reviews(clean.withColumn("raw_content", F.col("content")), passthrough=("raw_content",))
    return prepared.where(F.col("content_length") == 0).select("src_seq", "app_id", "reviewId", "raw_content")


# DuckDB statements over the landed tables, for checking the jobs above.
def sql_fold(col: str) -> str:
    """A column with null tokens folded to NULL."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f'CASE WHEN "{col}" IN ({tokens}) THEN NULL ELSE "{col}" END'


PREPARED_REVIEWS_CTE = (
    CLEAN_REVIEWS_CTE
    + f""",
prepared AS (
    SELECT src_seq, {sql_fold("app_id")} AS app_id, {sql_fold("app_name")} AS app_name,
           {sql_fold("reviewId")} AS reviewId, {sql_fold("userName")} AS userName,
           CAST(score AS DOUBLE) AS score,
           coalesce({sql_fold("content")}, '') AS content,
           coalesce(thumbsUpCount, 0) AS thumbsUpCount,
           {sql_fold("at")} AS "at",
           length(trim(coalesce({sql_fold("content")}, ''), {SQL_WHITESPACE})) AS content_length,
           CASE WHEN regexp_full_match({sql_fold("at")}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN TRY_CAST({sql_fold("at")} AS TIMESTAMP) END AS at_dt,
           content AS raw_content, replyContent, repliedAt, appVersion
    FROM clean_reviews
)"""
)

PREPARE_REVIEWS_SQL = (
    "WITH "
    + PREPARED_REVIEWS_CTE
    + """
SELECT src_seq, app_id, app_name, reviewId, userName, score, content, thumbsUpCount, "at", content_length, at_dt
FROM prepared"""
)
LOW_RATED_REVIEWS_SQL = (
    "WITH " + PREPARED_REVIEWS_CTE + "\nSELECT src_seq, app_id, reviewId, score, content, at_dt FROM prepared WHERE score <= 2"
)
EMPTY_REVIEWS_SQL = (
    "WITH "
    + PREPARED_REVIEWS_CTE
    + "\nSELECT src_seq, app_id, reviewId, raw_content FROM prepared WHERE content_length = 0"
)
