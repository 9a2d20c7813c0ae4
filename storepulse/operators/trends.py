"""Per-app trends and developer replies over the prepared reviews.

``monthly_app_kpis`` is the per-app form of the daily trend: review count,
mean stars (null stars count as 0, as in the app table) and low-rating share
per app and calendar month of the review time. ``version_ratings`` gives the
same measures per app release. ``reply_activity`` measures how
developers answer: the share of reviews with a reply and the exact upper
median of the whole days from review to reply. Both group with hash
aggregation and map-side partial results, so a hot app is not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.constants import DEFAULT_DIGITS, LOW_RATING_MAX, RATING_DIGITS
from storepulse.functions.rounding import round_half_even
from storepulse.functions.text import fold_null_token, strip_ws
from storepulse.functions.timestamps import normalize_time_text, wall_clock_timestamp, whole_days_between
from storepulse.operators.cleaning import ISO_SQL
from storepulse.operators.prepare import PREPARED_REVIEWS_CTE, sql_fold, prepare_reviews
from storepulse.sources.review_lines import SQL_WHITESPACE


def monthly_app_kpis(prepared: DataFrame, low_max: int = LOW_RATING_MAX) -> DataFrame:
    """One row per (app_id, month) with dated reviews; month is yyyy-MM of
    the review's wall-clock time."""
    score = F.col("score")
    monthly = (
        prepared.groupBy("app_id", F.substring(F.col("at_dt").cast("date").cast("string"), 1, 7).alias("month"))
        .agg(
            F.count("at_dt").alias("n"),
            F.sum(score).alias("score_sum"),
            F.count_if(score <= low_max).alias("low_n"),
        )
        .where("n > 0")
    )
    n = F.col("n").cast("double")
    return monthly.select(
        "app_id",
        "month",
        F.col("n").alias("reviews_count"),
        round_half_even(F.coalesce(F.col("score_sum"), F.lit(0.0)) / n, RATING_DIGITS).alias("avg_rating"),
        round_half_even(F.col("low_n") / n * F.lit(100.0), DEFAULT_DIGITS).alias("low_rating_pct"),
    )


def version_ratings(prepared: DataFrame, low_max: int = LOW_RATING_MAX) -> DataFrame:
    """One row per (app_id, app_version), a null version being one group:
    review count, mean rating (null stars as 0), low-rating share and the
    first and last review date, to compare ratings across releases.
    ``prepared`` carries ``app_version`` with null tokens folded."""
    score = F.col("score")
    per_version = prepared.groupBy("app_id", "app_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(score).alias("score_sum"),
        F.count_if(score <= low_max).alias("low_n"),
        F.min("at_dt").alias("first_at"),
        F.max("at_dt").alias("last_at"),
    )
    n = F.col("n").cast("double")
    return per_version.select(
        "app_id",
        "app_version",
        F.col("n").alias("reviews_count"),
        round_half_even(F.coalesce(F.col("score_sum"), F.lit(0.0)) / n, RATING_DIGITS).alias("avg_rating"),
        round_half_even(F.col("low_n") / n * F.lit(100.0), DEFAULT_DIGITS).alias("low_rating_pct"),
        F.col("first_at").cast("date").cast("string").alias("first_review_date"),
        F.col("last_at").cast("date").cast("string").alias("last_review_date"),
    )


def with_app_version(clean: DataFrame) -> DataFrame:
    """Prepared clean reviews (which also carry ``appVersion``) with the
    version as ``app_version``, null tokens folded."""
    versioned = clean.withColumn("app_version", fold_null_token(F.col("appVersion")))
    return prepare_reviews(versioned, passthrough=("app_version",))


def reply_rows(clean: DataFrame) -> DataFrame:
    """Prepared clean reviews (which also carry ``replyContent`` and
    ``repliedAt``) with ``replied`` (the reply text is present and not blank
    or a null token) and ``reply_days`` (whole days from the review to the
    reply, when both are valid times and the reply is not earlier)."""
    reply_text = fold_null_token(F.col("replyContent"))
    reply_time = fold_null_token(F.col("repliedAt"))
    with_reply = clean.withColumn("_replied", F.coalesce(strip_ws(reply_text) != "", F.lit(False))).withColumn(
        "_replied_dt", wall_clock_timestamp(normalize_time_text(reply_time))
    )
    prepared = prepare_reviews(with_reply, passthrough=("_replied", "_replied_dt"))
    in_order = F.col("_replied") & (F.col("_replied_dt") >= F.col("at_dt"))
    days = whole_days_between(F.col("at_dt"), F.col("_replied_dt"))
    return prepared.select("app_id", F.col("_replied").alias("replied"), F.when(in_order, days).alias("reply_days"))


def reply_activity(replies: DataFrame) -> DataFrame:
    """Per app: reviews, replied reviews, their share in percent, and the
    exact upper median of reply delays in days (null without one)."""
    per_delay = replies.groupBy("app_id", "reply_days").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("replied")).alias("_replied")
    )
    ordered = Window.partitionBy("app_id").orderBy(F.col("reply_days").asc_nulls_last())
    timed = F.when(F.col("reply_days").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    running = F.sum(timed).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(timed).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    counted = per_delay.withColumn("_running", running).withColumn("_total", total)
    per_app = counted.groupBy("app_id").agg(
        F.sum("_n").alias("reviews_count"),
        F.sum("_replied").alias("replied_count"),
        F.min(
            F.when(F.col("reply_days").isNotNull() & (F.col("_running") > F.floor(F.col("_total") / 2)), F.col("reply_days"))
        ).alias("median_reply_days"),
    )
    return per_app.select(
        "app_id",
        "reviews_count",
        "replied_count",
        round_half_even(F.col("replied_count") / F.col("reviews_count") * F.lit(100.0), DEFAULT_DIGITS).alias(
            "reply_pct"
        ),
        F.col("median_reply_days").cast("long").alias("median_reply_days"),
    )


# DuckDB statements over the landed tables, for checking the jobs above.
MONTHLY_APP_KPIS_SQL = (
    "WITH "
    + PREPARED_REVIEWS_CTE
    + """
SELECT app_id, strftime(at_dt, '%Y-%m') AS month, count(*)::BIGINT AS reviews_count,
       round_even(coalesce(sum(score), 0) / count(*) * 10000, 0) / 10000 AS avg_rating,
       round_even(count(*) FILTER (WHERE score <= 2) / count(*) * 100 * 100, 0) / 100 AS low_rating_pct
FROM prepared WHERE at_dt IS NOT NULL GROUP BY 1, 2"""
)

_REPLIED = f"coalesce(trim({sql_fold('replyContent')}, {SQL_WHITESPACE}) <> '', false)"
_REPLY_CLOCK = f"rpad(regexp_replace({sql_fold('repliedAt')}, '{ISO_SQL}', '\\1 \\2'), 19, '00:00:00')"
_REPLIED_DT = f"""CASE WHEN regexp_matches({sql_fold('repliedAt')}, '{ISO_SQL}')
    THEN TRY_CAST({_REPLY_CLOCK} AS TIMESTAMP) END"""
REPLY_ACTIVITY_SQL = (
    "WITH "
    + PREPARED_REVIEWS_CTE
    + f""",
replies AS (
    SELECT app_id, replied,
           CASE WHEN replied AND replied_dt >= at_dt
                THEN (epoch_us(replied_dt) - epoch_us(at_dt)) // 86400000000 END AS reply_days
    FROM (SELECT app_id, at_dt, {_REPLIED} AS replied, {_REPLIED_DT} AS replied_dt FROM prepared)
)
SELECT app_id, count(*)::BIGINT AS reviews_count, count(*) FILTER (WHERE replied)::BIGINT AS replied_count,
       round_even(count(*) FILTER (WHERE replied) / count(*) * 100 * 100, 0) / 100 AS reply_pct,
       list_sort(list(reply_days) FILTER (WHERE reply_days IS NOT NULL))[count(reply_days) // 2 + 1]::BIGINT
           AS median_reply_days
FROM replies GROUP BY app_id"""
)

VERSION_RATINGS_SQL = (
    "WITH "
    + PREPARED_REVIEWS_CTE
    + f"""
SELECT app_id, {sql_fold('appVersion')} AS app_version, count(*)::BIGINT AS reviews_count,
       round_even(coalesce(sum(score), 0) / count(*) * 10000, 0) / 10000 AS avg_rating,
       round_even(count(*) FILTER (WHERE score <= 2) / count(*) * 100 * 100, 0) / 100 AS low_rating_pct,
       strftime(min(at_dt), '%Y-%m-%d') AS first_review_date, strftime(max(at_dt), '%Y-%m-%d') AS last_review_date
FROM prepared GROUP BY 1, 2"""
)
