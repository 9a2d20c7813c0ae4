"""Apps that store searches show side by side, with the ratings of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.constants import BOARD_SIZE
from storepulse.operators.kpis import APP_KPIS_SQL

# An overlap as two whole numbers of 18 digits each. They order fractions of counts below
# 10^18 exactly, where doubles would let close ones tie.
_SCALED = "cast({} as decimal(18,0)) * 1000000000000000000"
FIRST_DIGITS = f"({_SCALED.format('shared_searches')}) div either"
NEXT_DIGITS = f"({_SCALED.format(f'({_SCALED.format("shared_searches")}) % either')}) div either"


def shared_searches(hits: DataFrame) -> DataFrame:
    """Both orders of every two apps that some search finds (``appId``, ``competitor_id``), with the
    number of searches that find both (``shared_searches``) and either (``either``).

    Each pair is made once per search, of apps on one result page, and counted before it is
    turned round. Searches, not apps, are the join key, so an app that most of them find is
    spread over all tasks."""
    found = hits.where("appId is not null").select("query_id", "appId").distinct()
    searches = found.groupBy("appId").count()
    other = found.select(F.col("query_id").alias("same_query"), F.col("appId").alias("competitor_id"))
    pairs = found.join(other, (F.col("query_id") == F.col("same_query")) & (F.col("appId") < F.col("competitor_id")))
    counts = pairs.groupBy("appId", "competitor_id").agg(F.count(F.lit(1)).alias("shared_searches"))
    counts = counts.join(searches.withColumnRenamed("count", "own"), "appId")
    counts = counts.join(searches.select(F.col("appId").alias("competitor_id"), F.col("count").alias("others")), "competitor_id")
    turned = F.array(F.struct("appId", "competitor_id"), F.struct(F.col("competitor_id").alias("appId"), F.col("appId").alias("competitor_id")))
    either = F.col("own") + F.col("others") - F.col("shared_searches")
    return counts.select(F.inline(turned), "shared_searches", either.alias("either"))


def app_competitors(hits: DataFrame, kpis: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """For each app the ``k`` apps whose searches overlap most with its own: shared searches divided by
    those that find either. Ties go by code point. Ratings and review counts of both
    come from the per-app ``kpis`` and are null for apps without reviews."""
    best = Window.partitionBy("appId").orderBy(F.expr(FIRST_DIGITS).desc(), F.expr(NEXT_DIGITS).desc(), "competitor_id")
    ranked = shared_searches(hits).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    own = kpis.select(F.col("app_id").alias("appId"), "avg_rating", "reviews_count")
    others = kpis.select(
        F.col("app_id").alias("competitor_id"), F.col("avg_rating").alias("competitor_avg_rating"), F.col("reviews_count").alias("competitor_reviews_count")
    )
    return ranked.join(own, "appId", "left").join(others, "competitor_id", "left").select(
        "appId", "rank", "competitor_id", "shared_searches", (F.col("shared_searches") / F.col("either")).alias("overlap"),
        "avg_rating", "reviews_count", "competitor_avg_rating", "competitor_reviews_count",
    )


# DuckDB statement over the landed tables, for checking the job above.
APP_COMPETITORS_SQL = f"""WITH kpis AS ({APP_KPIS_SQL}),
found AS (SELECT DISTINCT query_id, appId FROM search_hits WHERE appId IS NOT NULL),
searches AS (SELECT appId, count(*) AS n FROM found GROUP BY appId),
pairs AS (
    SELECT a.appId, b.appId AS competitor_id, count(*) AS shared
    FROM found a JOIN found b ON a.query_id = b.query_id AND a.appId <> b.appId GROUP BY ALL
),
ranked AS (
    SELECT p.*, shared / (a.n + b.n - shared) AS overlap,
           (row_number() OVER (PARTITION BY p.appId ORDER BY shared / (a.n + b.n - shared) DESC, competitor_id))::INT AS rank
    FROM pairs p JOIN searches a ON a.appId = p.appId JOIN searches b ON b.appId = competitor_id
)
SELECT r.appId, rank, competitor_id, shared AS shared_searches, overlap, a.avg_rating, a.reviews_count,
       b.avg_rating AS competitor_avg_rating, b.reviews_count AS competitor_reviews_count
FROM ranked r LEFT JOIN kpis a ON a.app_id = r.appId LEFT JOIN kpis b ON b.app_id = competitor_id
WHERE rank <= 10"""
