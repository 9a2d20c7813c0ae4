"""Per-app and per-day review KPIs over the prepared reviews.

Every grouping keeps the null ``app_id`` as a group of its own. All sums,
counts, minima and maxima are combined map-side before the shuffle, so an
app holding a large share of the reviews costs one small partial row per
task, not a hot partition.

The exact upper median is computed without holding a group's values: rows
are first counted per (app, thumbs-up value), which is combined map-side as
well; a running count over each app's *distinct* values then finds the
smallest value whose running count exceeds ``n div 2``. The app KPI table
folds all other measures into that same first aggregation, so the whole
table takes two shuffles and no join. Every buffer of the first, large
aggregation is fixed-width, so Spark hash-aggregates the reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.constants import (
    APPROX_MEDIAN_RELATIVE_ERROR,
    DEFAULT_DIGITS,
    LENGTH_DIGITS,
    LOW_RATING_MAX,
    RATING_DIGITS,
    STD_DEV_DIGITS,
)
from storepulse.functions.rounding import round_half_even
from storepulse.functions.text import fold_null_token
from storepulse.functions.timestamps import whole_days_between
from storepulse.operators.prepare import PREPARED_REVIEWS_CTE

APP_KPI_COLUMNS = [
    "app_id",
    "app_name",
    "reviews_count",
    "avg_rating",
    "low_rating_pct",
    "first_review_date",
    "last_review_date",
    "total_thumbs_up",
    "avg_thumbs_up",
    "median_thumbs_up",
    "avg_review_length",
    "empty_review_pct",
    "rating_std_dev",
    "review_velocity",
]
# What the KPIs read of each review, if the table has it.
MEASURE_COLUMNS = ["src_seq", "app_id", "listing_id", "app_name", "score", "thumbsUpCount", "content_length", "at_dt"]
DAILY_KPI_COLUMNS = ["date", "daily_reviews", "daily_avg_rating"]


def _ratio(numerator: Column, n: Column) -> Column:
    return numerator.cast("double") / n.cast("double")


def _pct(count: Column, n: Column) -> Column:
    return _ratio(count, n) * F.lit(100.0)


def _date_text(ts: Column) -> Column:
    return ts.cast("date").cast("string")


def _spread_about_mean() -> Column:
    """Sum of squared distances from the app's mean score over partial rows, each
    of which has the variance about its own mean. Unlike a sum of squares this
    keeps its precision when scores are large."""
    own_mean = F.try_divide("_score_sum", "_score_n")
    return F.sum(F.col("_score_n") * (F.col("_score_var") + F.pow(own_mean - F.col("_mean"), F.lit(2.0))))


def velocity(n: Column, days: Column) -> Column:
    """Reviews per day over ``days`` whole days: 0 without dated reviews,
    ``n`` for a span under one day."""
    return (
        F.when(days.isNull(), F.lit(0.0))
        .when(days == 0, n.cast("double"))
        .otherwise(_ratio(n, days))
    )


def _partial_rows(prepared: DataFrame, titles: DataFrame | None, values: list[str], measures: list[Column]) -> DataFrame:
    """Measures per (app_id, app_name, values), with the arrival of the first row.

    The name is part of the key, so that every aggregation buffer is
    fixed-width and Spark can hash-aggregate the reviews instead of sorting
    them. With ``titles`` the key is the ID as landed (``listing_id``), and
    names are joined to the few partial rows instead of to the reviews.
    """
    named_by = "app_name" if titles is None else "listing_id"
    partial = prepared.groupBy("app_id", named_by, *values).agg(F.min("src_seq").alias("_name_seq"), *measures)
    if titles is None:
        return partial
    names = titles.select(F.col("appId").alias("listing_id"), fold_null_token(F.col("title")).alias("app_name"))
    return partial.join(names, "listing_id", "left")


def _with_running_counts(counts: DataFrame, value: str) -> DataFrame:
    """Rows with a value up to this one, and all rows, of each app (the
    range frame counts equal values under other names too)."""
    ordered = Window.partitionBy("app_id").orderBy(value)
    running = F.sum("_n").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_n").over(ordered.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.withColumns({"_running": running, "_total": total})


def _with_mean_score(partial: DataFrame) -> DataFrame:
    """Each app's mean score beside its partial rows."""
    app = Window.partitionBy("app_id")
    return partial.withColumn("_mean", F.try_divide(F.sum("_score_sum").over(app), F.sum("_score_n").over(app)))


def _upper_median(value: str) -> Column:
    """The value at 0-based index ``n div 2`` of the sorted values."""
    return F.min(F.when(F.col("_running") > F.floor(F.col("_total") / 2), F.col(value)))


def _first_name() -> Column:
    """The name of the earliest-arriving row that has one."""
    named = F.when(F.col("app_name").isNotNull(), F.struct(F.col("_name_seq"), F.col("app_name")))
    return F.min(named)["app_name"]


def app_kpis(prepared: DataFrame, low_max: int = LOW_RATING_MAX, titles: DataFrame | None = None) -> DataFrame:
    """One row per app_id with the fourteen KPI columns, rounded half to
    even: 4 digits for the rating, 3 for its deviation, 1 for length and 2
    for the others. A thumbs-up total beyond a long is null.

    Names are those of the reviews, or with ``titles`` (``appId``, ``title``)
    those found there for each review's ``listing_id``."""
    score = F.col("score")
    length = F.col("content_length")
    partial = _partial_rows(
        prepared,
        titles,
        ["thumbsUpCount"],
        [
            F.count(F.lit(1)).alias("_n"),
            F.sum(score).alias("_score_sum"),
            F.count(score).alias("_score_n"),
            F.var_pop(score).alias("_score_var"),
            F.count_if(score <= low_max).alias("_low_n"),
            F.sum(length).alias("_length_sum"),
            F.count_if(length == 0).alias("_empty_n"),
            F.min("at_dt").alias("_first_at"),
            F.max("at_dt").alias("_last_at"),
        ],
    )
    per_app = (
        _with_mean_score(_with_running_counts(partial, "thumbsUpCount"))
        .groupBy("app_id")
        .agg(
            F.sum("_n").alias("n"),
            F.sum("_score_sum").alias("score_sum"),
            F.sum("_score_n").alias("score_n"),
            _spread_about_mean().alias("score_spread"),
            F.sum("_low_n").alias("low_n"),
            F.sum("_length_sum").alias("length_sum"),
            F.sum("_empty_n").alias("empty_n"),
            F.sum(F.col("thumbsUpCount").cast("decimal(19,0)") * F.col("_n").cast("decimal(18,0)")).alias("thumbs_sum"),
            _upper_median("thumbsUpCount").alias("median_thumbs_up"),
            F.min("_first_at").alias("first_at"),
            F.max("_last_at").alias("last_at"),
            _first_name().alias("app_name"),
        )
    )
    return rounded_app_kpis(per_app)


def rounded_app_kpis(per_app: DataFrame) -> DataFrame:
    """The fourteen KPI columns from each app's sums, median, first and last time and name."""
    n = F.col("n")
    days = whole_days_between(F.col("first_at"), F.col("last_at"))
    return per_app.select(
        "app_id",
        "app_name",
        n.alias("reviews_count"),
        round_half_even(_ratio(F.coalesce(F.col("score_sum"), F.lit(0.0)), n), RATING_DIGITS).alias("avg_rating"),
        round_half_even(_pct(F.col("low_n"), n), DEFAULT_DIGITS).alias("low_rating_pct"),
        _date_text(F.col("first_at")).alias("first_review_date"),
        _date_text(F.col("last_at")).alias("last_review_date"),
        F.col("thumbs_sum").try_cast("long").alias("total_thumbs_up"),
        round_half_even(_ratio(F.col("thumbs_sum"), n), DEFAULT_DIGITS).alias("avg_thumbs_up"),
        F.col("median_thumbs_up").cast("long").alias("median_thumbs_up"),
        round_half_even(_ratio(F.coalesce(F.col("length_sum"), F.lit(0)), n), LENGTH_DIGITS).alias(
            "avg_review_length"
        ),
        round_half_even(_pct(F.col("empty_n"), n), DEFAULT_DIGITS).alias("empty_review_pct"),
        round_half_even(
            F.when(F.col("score_n") < 2, F.lit(0.0)).otherwise(F.sqrt(F.col("score_spread") / F.col("score_n"))),
            STD_DEV_DIGITS,
        ).alias("rating_std_dev"),
        round_half_even(velocity(n, days), DEFAULT_DIGITS).alias("review_velocity"),
    )


def sort_app_kpis(kpis: DataFrame) -> DataFrame:
    """The stored order of the app table: name, then ID, nulls last, by
    code point (so case-sensitive)."""
    return kpis.orderBy(F.asc_nulls_last("app_name"), F.asc_nulls_last("app_id"))


def daily_kpis(prepared: DataFrame) -> DataFrame:
    """Per calendar date of the review time (its own wall clock): review
    count and the score sum over that count, rounded to 4 digits. Undated
    reviews are left out and days without reviews have no row.

    Undated reviews form a group that goes after counting: a filter before it
    would be pushed down with a second copy of the time rules."""
    daily = (
        prepared.groupBy(F.col("at_dt").cast("date").alias("day"))
        .agg(F.count("at_dt").alias("n"), F.sum("score").alias("score_sum"))
        .where("n > 0")
    )
    return daily.select(
        F.col("day").cast("string").alias("date"),
        F.col("n").alias("daily_reviews"),
        round_half_even(_ratio(F.coalesce(F.col("score_sum"), F.lit(0.0)), F.col("n")), RATING_DIGITS).alias(
            "daily_avg_rating"
        ),
    )


def median_thumbs_up(prepared: DataFrame) -> DataFrame:
    """Exact upper median of thumbs-up counts per app, with the row count."""
    counts = prepared.groupBy("app_id", "thumbsUpCount").agg(F.count(F.lit(1)).alias("_n"))
    counted = _with_running_counts(counts, "thumbsUpCount")
    return counted.groupBy("app_id").agg(
        F.sum("_n").alias("reviews_count"),
        _upper_median("thumbsUpCount").cast("long").alias("median_thumbs_up"),
    )


def approx_median_thumbs_up(prepared: DataFrame, relative_error: float = APPROX_MEDIAN_RELATIVE_ERROR) -> DataFrame:
    """Approximate median per app from a mergeable quantile sketch whose
    memory is bounded by the accuracy, not by the group size. The result is
    one of the group's values within ``relative_error * n`` ranks."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return prepared.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("reviews_count"),
        F.percentile_approx("thumbsUpCount", 0.5, accuracy).cast("long").alias("approx_median_thumbs_up"),
    )


def rating_std_dev(prepared: DataFrame) -> DataFrame:
    """Population standard deviation of the non-null stars per app."""
    score = F.col("score")
    per_app = prepared.groupBy("app_id").agg(F.count(score).alias("rated_reviews"), F.stddev_pop(score).alias("_std"))
    std = F.when(F.col("rated_reviews") < 2, F.lit(0.0)).otherwise(F.col("_std"))
    return per_app.select("app_id", "rated_reviews", round_half_even(std, STD_DEV_DIGITS).alias("rating_std_dev"))


def review_velocity(prepared: DataFrame) -> DataFrame:
    """Reviews per day between each app's first and last dated review."""
    per_app = prepared.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("at_dt").alias("first_at"), F.max("at_dt").alias("last_at")
    )
    days = whole_days_between(F.col("first_at"), F.col("last_at"))
    return per_app.select(
        "app_id",
        days.cast("long").alias("days_active"),
        round_half_even(velocity(F.col("n"), days), DEFAULT_DIGITS).alias("review_velocity"),
    )


def first_app_name(prepared: DataFrame, titles: DataFrame | None = None) -> DataFrame:
    """Each app's display name: the first non-null name in arrival order.
    Names are first reduced per (app, name) with hash aggregation, so only
    the distinct pairs reach the final, order-based step."""
    pairs = _partial_rows(prepared, titles, [], [])
    return pairs.groupBy("app_id").agg(_first_name().alias("app_name"))


def review_date_range(prepared: DataFrame) -> DataFrame:
    """First and last review date of each app, null when none is dated."""
    return prepared.groupBy("app_id").agg(
        _date_text(F.min("at_dt")).alias("first_review_date"),
        _date_text(F.max("at_dt")).alias("last_review_date"),
    )


# DuckDB statements over the landed tables, for checking the jobs above.
def _sql_round(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"round_even(({expr}) * {scale}, 0) / {scale}"


APP_KPIS_CTE = (
    PREPARED_REVIEWS_CTE
    + f""",
app_kpis AS (
    SELECT app_id,
           arg_min(app_name, src_seq) FILTER (WHERE app_name IS NOT NULL) AS app_name,
           count(*)::BIGINT AS reviews_count,
           {_sql_round("coalesce(sum(score), 0) / count(*)", RATING_DIGITS)} AS avg_rating,
           {_sql_round("count(*) FILTER (WHERE score <= 2) / count(*) * 100", DEFAULT_DIGITS)} AS low_rating_pct,
           strftime(min(at_dt), '%Y-%m-%d') AS first_review_date,
           strftime(max(at_dt), '%Y-%m-%d') AS last_review_date,
           sum(thumbsUpCount)::BIGINT AS total_thumbs_up,
           {_sql_round("sum(thumbsUpCount) / count(*)", DEFAULT_DIGITS)} AS avg_thumbs_up,
           list_sort(list(thumbsUpCount))[count(*) // 2 + 1]::BIGINT AS median_thumbs_up,
           {_sql_round("sum(content_length) / count(*)", LENGTH_DIGITS)} AS avg_review_length,
           {_sql_round("count(*) FILTER (WHERE content_length = 0) / count(*) * 100", DEFAULT_DIGITS)} AS empty_review_pct,
           {_sql_round("CASE WHEN count(score) < 2 THEN 0.0 ELSE stddev_pop(score) END", STD_DEV_DIGITS)} AS rating_std_dev,
           count(score)::BIGINT AS rated_reviews,
           (epoch_us(max(at_dt)) - epoch_us(min(at_dt))) // 86400000000 AS days_active,
           {_sql_round('''CASE WHEN max(at_dt) IS NULL THEN 0.0
                WHEN (epoch_us(max(at_dt)) - epoch_us(min(at_dt))) // 86400000000 = 0 THEN count(*)
                ELSE count(*) / ((epoch_us(max(at_dt)) - epoch_us(min(at_dt))) // 86400000000) END''', DEFAULT_DIGITS)}
               AS review_velocity
    FROM prepared GROUP BY app_id
),
daily_kpis AS (
    SELECT strftime(at_dt, '%Y-%m-%d') AS date, count(*)::BIGINT AS daily_reviews,
           {_sql_round("coalesce(sum(score), 0) / count(*)", RATING_DIGITS)} AS daily_avg_rating
    FROM prepared WHERE at_dt IS NOT NULL GROUP BY 1
)"""
)

APP_KPIS_SQL = (
    "WITH "
    + APP_KPIS_CTE
    + """
SELECT app_id, app_name, reviews_count, avg_rating, low_rating_pct, first_review_date, last_review_date,
       total_thumbs_up, avg_thumbs_up, median_thumbs_up, avg_review_length, empty_review_pct,
       rating_std_dev, review_velocity
FROM app_kpis"""
)
DAILY_KPIS_SQL = "WITH " + APP_KPIS_CTE + "\nSELECT date, daily_reviews, daily_avg_rating FROM daily_kpis"
MEDIAN_THUMBS_UP_SQL = "WITH " + APP_KPIS_CTE + "\nSELECT app_id, reviews_count, median_thumbs_up FROM app_kpis"
RATING_STD_DEV_SQL = "WITH " + APP_KPIS_CTE + "\nSELECT app_id, rated_reviews, rating_std_dev FROM app_kpis"
REVIEW_VELOCITY_SQL = "WITH " + APP_KPIS_CTE + "\nSELECT app_id, days_active, review_velocity FROM app_kpis"
FIRST_APP_NAME_SQL = "WITH " + APP_KPIS_CTE + "\nSELECT app_id, app_name FROM app_kpis"
REVIEW_DATE_RANGE_SQL = (
    "WITH " + APP_KPIS_CTE + "\nSELECT app_id, first_review_date, last_review_date FROM app_kpis"
)
