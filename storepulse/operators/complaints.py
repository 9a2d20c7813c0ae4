"""What sets an app's reviews apart: words of complaints, and the date its ratings turned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.constants import BOARD_SIZE, LOW_RATING_MAX
from storepulse.operators.prepare import PREPARED_REVIEWS_CTE
from storepulse.operators.versions import over_current_reviews

# Longest runs of letters, combining marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Weights this close to the greatest, in proportion, count as equal to it.
SAME_WEIGHT = 1e-9


def complaint_words(prepared: DataFrame, k: int = BOARD_SIZE, low_max: int = LOW_RATING_MAX) -> DataFrame:
    """Per app, the ``k`` words whose share among its low-rated reviews exceeds that among its
    others the most, with both counts and the difference of the shares (``lead``).

    A review counts once per word; reviews without stars are among the others. Leads are
    compared as whole numbers over a common denominator, ties go by code point. Counting
    comes before any grouping by app, so a hot app is one row per word and task."""
    low = F.coalesce(F.col("score") <= low_max, F.lit(False))
    words = F.array_distinct(F.regexp_extract_all(F.lower("content"), F.lit(WORD), F.lit(0)))
    # The null word counts the review itself.
    rows = prepared.select("app_id", low.alias("low"), F.explode(F.concat(F.array(F.lit(None).cast("string")), words)).alias("word"))
    counts = rows.groupBy("app_id", "word").agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews"))
    totals = counts.where("word is null").select(F.col("app_id").alias("of_app"), F.col("low_reviews").alias("lows"), F.col("other_reviews").alias("others"))
    counts = counts.where("word is not null").join(totals.where("lows > 0"), F.col("app_id").eqNullSafe(F.col("of_app")))
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    ahead = F.when(F.col("others") == 0, whole("low_reviews").cast("decimal(37,0)")).otherwise(whole("low_reviews") * whole("others") - whole("other_reviews") * whole("lows"))
    share = F.when(F.col("others") == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("other_reviews"), F.col("others")))
    best = Window.partitionBy("app_id").orderBy(F.desc("ahead"), "word")
    ranked = counts.withColumn("ahead", ahead).where("ahead > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("app_id", "rank", "word", "low_reviews", "other_reviews", (F.col("low_reviews") / F.col("lows") - share).alias("lead"))


def rating_turning_points(prepared: DataFrame) -> DataFrame:
    """Per app, the date that splits its dated, rated reviews into two parts whose mean ratings
    differ most, weighed by the parts' sizes, with both counts and means.

    Of dates that tie the earliest is taken. Apps whose ratings never differ, or that have reviews
    of one date only, have no row. Reviews are summed up per date before an app's dates are ordered."""
    dated = prepared.groupBy("app_id", F.col("at_dt").cast("date").alias("date")).agg(F.count("score").alias("n"), F.sum("score").alias("total"))
    dated = dated.where("date is not null and n > 0")
    order = Window.partitionBy("app_id").orderBy("date")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    split = dated.select("app_id", "date", *[F.sum(c).over(w).alias(f"{c}_{name}") for c in ("n", "total") for name, w in (("before", earlier), ("after", later))])
    split = split.where("n_before is not null").select(
        "app_id", "date", "n_before", "n_after", (F.col("total_before") / F.col("n_before")).alias("before"), (F.col("total_after") / F.col("n_after")).alias("after")
    )
    weight = F.col("n_before").cast("double") * F.col("n_after") * F.pow(F.col("before") - F.col("after"), F.lit(2.0))
    split = split.withColumn("weight", weight).withColumn("most", F.max("weight").over(Window.partitionBy("app_id")))
    first = F.min(F.struct("date", "n_before", "n_after", "before", "after")).alias("turn")
    turns = split.where((F.col("most") > 0) & (F.col("weight") >= F.col("most") * (1 - SAME_WEIGHT))).groupBy("app_id").agg(first)
    return turns.select(
        "app_id", F.col("turn.date").cast("string").alias("turn_date"), F.col("turn.n_before").alias("reviews_before"),
        F.col("turn.n_after").alias("reviews_after"), F.col("turn.before").alias("rating_before"), F.col("turn.after").alias("rating_after"),
    )


# DuckDB statements over the landed tables, for checking the jobs above.
COMPLAINT_WORDS_SQL = (
    "WITH "
    + over_current_reviews(PREPARED_REVIEWS_CTE)
    + """,
totals AS (
    SELECT app_id, count(*) FILTER (WHERE score <= 2) AS lows, count(*) FILTER (WHERE score > 2 OR score IS NULL) AS others
    FROM prepared GROUP BY app_id
),
words AS (
    SELECT app_id, coalesce(score <= 2, false) AS low,
           unnest(list_distinct(regexp_extract_all(lower(content), '[\\p{L}\\p{M}\\p{Nd}]+'))) AS word
    FROM prepared
),
counts AS (SELECT app_id, word, count(*) FILTER (WHERE low) AS l, count(*) FILTER (WHERE NOT low) AS o FROM words GROUP BY app_id, word)
SELECT c.app_id, (row_number() OVER w)::INT AS rank, word, l AS low_reviews, o AS other_reviews,
       l / lows - CASE WHEN others = 0 THEN 0 ELSE o / others END AS lead
FROM counts c JOIN totals t ON c.app_id IS NOT DISTINCT FROM t.app_id
WHERE lows > 0 AND l * greatest(others, 1) - o * lows > 0
WINDOW w AS (PARTITION BY c.app_id ORDER BY l * greatest(others, 1) - o * lows DESC, word)
QUALIFY rank <= 10"""
)
RATING_TURNING_POINTS_SQL = (
    "WITH "
    + over_current_reviews(PREPARED_REVIEWS_CTE)
    + """,
dated AS (SELECT app_id, at_dt::DATE AS d, count(*) AS n, sum(score) AS s FROM prepared WHERE score IS NOT NULL AND at_dt IS NOT NULL GROUP BY ALL),
split AS (
    SELECT a.app_id, a.d, sum(b.n) FILTER (WHERE b.d < a.d) AS n1, sum(b.n) FILTER (WHERE b.d >= a.d) AS n2,
           sum(b.s) FILTER (WHERE b.d < a.d) / n1 AS m1, sum(b.s) FILTER (WHERE b.d >= a.d) / n2 AS m2
    FROM dated a JOIN dated b ON a.app_id IS NOT DISTINCT FROM b.app_id GROUP BY a.app_id, a.d
),
weighed AS (SELECT *, n1 * n2 * (m1 - m2) ** 2 AS weight, max(n1 * n2 * (m1 - m2) ** 2) OVER (PARTITION BY app_id) AS most FROM split WHERE n1 > 0)
SELECT app_id, strftime(d, '%Y-%m-%d') AS turn_date, n1::BIGINT AS reviews_before, n2::BIGINT AS reviews_after, m1 AS rating_before, m2 AS rating_after
FROM weighed WHERE most > 0 AND weight >= most * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY d) = 1"""
)
