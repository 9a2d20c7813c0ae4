"""For which stretches of time an app's reviews were fetched without a hole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.prepare import PREPARED_REVIEWS_CTE

CRAWL = ["appId", "crawl_id"]


def crawl_spans(lines: DataFrame, prepared: DataFrame) -> DataFrame:
    """The time that each crawl covers (``covered_from``, ``covered_to``), as a crawl fetches an app's reviews
    from the newest backwards: from its earliest review to its first fetch.

    ``lines`` are the landed lines, ``prepared`` their reviews with ``appId`` and ``crawl_id``. Reviews dated
    after the fetch don't count, and crawls without another dated review have no row."""
    # Review times have no zone; they are read as UTC.
    at = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("at_dt")).cast("timestamp")
    rows = lines.select(*CRAWL, "fetched_at").unionByName(prepared.select(*CRAWL, at.alias("at")), allowMissingColumns=True)
    crawls = rows.groupBy(*CRAWL).agg(F.min("at").alias("covered_from"), F.min("fetched_at").alias("covered_to"))
    # If the earliest review is dated after the fetch, all are.
    return crawls.where("covered_from <= covered_to").select(F.col("appId").alias("app_id"), "covered_from", "covered_to", F.lit(1).cast("long").alias("crawls"))


def joined_spans(spans: DataFrame, *key: str) -> DataFrame:
    """Spans of one ``key`` that overlap or touch made one, numbered in time order (``stretch``)."""
    order = Window.partitionBy(*key).orderBy("covered_from", "covered_to")
    reached = F.max("covered_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("covered_from") <= reached, 0).otherwise(1)
    numbered = spans.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    ends = [F.min("covered_from").alias("covered_from"), F.max("covered_to").alias("covered_to"), F.sum("crawls").alias("crawls")]
    return numbered.groupBy(*key, "stretch").agg(*ends)


def review_coverage(lines: DataFrame, prepared: DataFrame) -> DataFrame:
    """One row per app and stretch of covered time, with the number of crawls joined in it.

    Crawls are joined by app and day of their fetch first, so the crawls of an app that is fetched
    all the time are dealt to many tasks, and only each day's few stretches meet."""
    days = crawl_spans(lines, prepared).withColumn("day", F.to_date("covered_to"))
    joined = joined_spans(joined_spans(days, "app_id", "day").drop("stretch"), "app_id")
    return joined.select("app_id", "stretch", "covered_from", "covered_to", "crawls")


# DuckDB statement over the landed tables, for checking the job above.
REVIEW_COVERAGE_SQL = (
    "WITH "
    + PREPARED_REVIEWS_CTE
    + """,
starts AS (SELECT appId, crawl_id, min(fetched_at) AS until FROM review_lines GROUP BY ALL),
crawls AS (
    SELECT s.appId, s.crawl_id, min(p.at_dt) AS since, any_value(s.until) AS until
    FROM starts s JOIN review_lines l ON l.appId = s.appId AND l.crawl_id = s.crawl_id JOIN prepared p ON p.src_seq = l.src_seq
    WHERE p.at_dt <= s.until GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(since > max(until) OVER (PARTITION BY appId ORDER BY since, until, crawl_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS apart
    FROM crawls
),
numbered AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY appId ORDER BY since, until, crawl_id ROWS UNBOUNDED PRECEDING) AS stretch FROM marked)
SELECT appId AS app_id, stretch::INT AS stretch, min(since) AS covered_from, max(until) AS covered_to, count(*) AS crawls
FROM numbered GROUP BY appId, stretch"""
)
