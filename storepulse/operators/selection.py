"""Ingest-side selection: which apps a run covers and which review lines it
lands.

The store fetching itself is outside Spark; these jobs start from landed
search hits, listing records and review lines and reproduce what one run
keeps: the first hits of each search, the distinct app IDs, a pinned app,
the reviews of apps whose listing landed, and a cap per app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.constants import HITS_PER_SEARCH, PINNED_APP, REVIEWS_PER_APP_CAP
from storepulse.operators.ranking import number_by_sequence, number_rows


def top_search_hits(hits: DataFrame, k: int = HITS_PER_SEARCH) -> DataFrame:
    """The hits ranked ``k`` or better of each search that carry an app ID;
    a search logged twice counts once. IDs are kept as given."""
    return (
        hits.where((F.col("hit_rank") <= k) & F.col("appId").isNotNull())
        .select("query_id", "hit_rank", "appId", "searched_at")
        .distinct()
    )


def distinct_app_ids(top_hits: DataFrame) -> DataFrame:
    """Each app ID once, with its earliest (searched_at, query_id, hit_rank)
    position and ``seen_order``, the rank of that position among all IDs."""
    first = top_hits.groupBy("appId").agg(
        F.min(F.struct("searched_at", "query_id", "hit_rank")).alias("_first")
    )
    numbered = number_rows(
        first,
        [F.col("_first.searched_at"), F.col("_first.query_id"), F.col("_first.hit_rank")],
        name="seen_order",
    )
    return numbered.select(
        "appId",
        F.col("_first.query_id").alias("first_query_id"),
        F.col("_first.hit_rank").alias("first_hit_rank"),
        F.col("seen_order").cast("long").alias("seen_order"),
    )


def _pinned(spark: SparkSession, app_id: str) -> DataFrame:
    return spark.createDataFrame([(app_id,)], "appId string")


def pin_app_ids(ordered_ids: DataFrame, pinned: str) -> DataFrame:
    """The ID list with ``pinned`` in it: unchanged when present, else
    ``pinned`` first and every other ID one place down."""
    pin = _pinned(ordered_ids.sparkSession, pinned)
    absent = pin.join(ordered_ids.select("appId"), "appId", "left_anti").withColumn(
        "_order", F.lit(0).cast("long")
    )
    candidates = ordered_ids.select("appId", F.col("seen_order").cast("long").alias("_order")).unionByName(absent)
    numbered = number_rows(candidates, [F.col("_order")], name="position")
    return numbered.select("appId", F.col("position").cast("long").alias("position"))


def selected_app_ids(
    hits: DataFrame, k: int = HITS_PER_SEARCH, pinned: str | None = None, single: bool = False
) -> DataFrame:
    """The distinct app IDs one run covers: those of the top ``k`` hits of
    every search, plus ``pinned``; with ``single`` only ``pinned``."""
    if single:
        if pinned is None:
            raise ValueError("single-app runs need a pinned app ID")
        return _pinned(hits.sparkSession, pinned)
    ids = top_search_hits(hits, k).select("appId")
    if pinned is not None:
        ids = ids.unionByName(_pinned(hits.sparkSession, pinned))
    return ids.distinct()


def reviews_of_landed_apps(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Review lines whose app ID matches a listing record's ID exactly (a
    semi join, so repeated listings do not multiply lines)."""
    listed = listings.select("appId").where(F.col("appId").isNotNull())
    return lines.join(listed, "appId", "left_semi").select(*lines.columns)


def number_per_app(lines: DataFrame, cap: int | None = REVIEWS_PER_APP_CAP, position: str = "position") -> DataFrame:
    """Adds ``position`` (1, 2, ... by ``src_seq`` within each ``appId``)
    and keeps rows up to ``cap`` (all rows when ``cap`` is None)."""
    return number_by_sequence(lines, "appId", "src_seq", name=position, limit=cap)


def cap_reviews_per_app(lines: DataFrame, cap: int | None = REVIEWS_PER_APP_CAP) -> DataFrame:
    """The first ``cap`` review lines of each app in arrival order, blank and
    malformed lines included, with their position."""
    return number_per_app(lines.select("src_seq", "appId"), cap).select("src_seq", "appId", "position")


def page_progress(lines: DataFrame) -> DataFrame:
    """Lines per fetched page and the running total over the crawl's pages."""
    pages = lines.groupBy("crawl_id", "page").agg(
        F.min("appId").alias("appId"), F.count(F.lit(1)).alias("page_lines")
    )
    running = Window.partitionBy("crawl_id").orderBy("page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pages.select("crawl_id", "page", "appId", "page_lines", F.sum("page_lines").over(running).alias("running_lines"))


def ingest_counts(raw_apps: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Per landed app: its listing records and its landed review lines."""
    apps = raw_apps.groupBy("appId").agg(F.count(F.lit(1)).alias("listing_records"))
    reviews = raw_reviews.groupBy("appId").agg(F.count(F.lit(1)).alias("reviews"))
    return apps.join(reviews, "appId", "left").select(
        "appId", "listing_records", F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews")
    )


# DuckDB statements over the landed tables, for checking the jobs above.
TOP_SEARCH_HITS_CTE = f"""
top_search_hits AS (
    SELECT DISTINCT query_id, hit_rank, appId, searched_at FROM search_hits
    WHERE hit_rank <= {HITS_PER_SEARCH} AND appId IS NOT NULL
),
distinct_app_ids AS (
    SELECT appId, query_id AS first_query_id, hit_rank AS first_hit_rank,
           row_number() OVER (ORDER BY searched_at, query_id, hit_rank) AS seen_order
    FROM (
        SELECT *, row_number() OVER (PARTITION BY appId ORDER BY searched_at, query_id, hit_rank) AS k
        FROM top_search_hits
    ) WHERE k = 1
)"""
TOP_SEARCH_HITS_SQL = "WITH " + TOP_SEARCH_HITS_CTE + "\nSELECT query_id, hit_rank, appId, searched_at FROM top_search_hits"
DISTINCT_APP_IDS_SQL = (
    "WITH " + TOP_SEARCH_HITS_CTE + "\nSELECT appId, first_query_id, first_hit_rank, seen_order FROM distinct_app_ids"
)
PIN_APP_IDS_SQL = (
    "WITH "
    + TOP_SEARCH_HITS_CTE
    + """,
pinned AS (SELECT '""" + PINNED_APP + """' AS appId),
candidates AS (
    SELECT appId, seen_order AS o FROM distinct_app_ids
    UNION ALL
    SELECT appId, 0 FROM pinned WHERE appId NOT IN (SELECT appId FROM distinct_app_ids)
)
SELECT appId, row_number() OVER (ORDER BY o) AS position FROM candidates"""
)
REVIEWS_OF_LANDED_APPS_SQL = """
SELECT src_seq, appId, line FROM review_lines
WHERE appId IN (SELECT appId FROM app_listings WHERE appId IS NOT NULL)"""
CAP_REVIEWS_PER_APP_SQL = f"""
SELECT src_seq, appId, position FROM (
    SELECT src_seq, appId, row_number() OVER (PARTITION BY appId ORDER BY src_seq) AS position FROM review_lines
) WHERE position <= {REVIEWS_PER_APP_CAP}"""
PAGE_PROGRESS_SQL = """
SELECT crawl_id, page, appId, page_lines,
       sum(page_lines) OVER (PARTITION BY crawl_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS running_lines
FROM (SELECT crawl_id, page, min(appId) AS appId, count(*) AS page_lines FROM review_lines GROUP BY crawl_id, page)"""
RAW_LAYER_CTE = (
    TOP_SEARCH_HITS_CTE
    + f""",
raw_apps AS (
    SELECT * FROM app_listings WHERE appId IN (SELECT appId FROM top_search_hits)
),
raw_reviews AS (
    SELECT * EXCLUDE (position) FROM (
        SELECT *, row_number() OVER (PARTITION BY appId ORDER BY src_seq) AS position FROM review_lines
        WHERE appId IN (SELECT appId FROM raw_apps)
    ) WHERE position <= {REVIEWS_PER_APP_CAP}
)"""
)
INGEST_RAW_LAYER_SQL = "WITH " + RAW_LAYER_CTE + "\nSELECT src_seq, appId, line FROM raw_reviews"
INGEST_COUNTS_SQL = (
    "WITH "
    + RAW_LAYER_CTE
    + """
SELECT a.appId, a.listing_records, coalesce(r.reviews, 0) AS reviews
FROM (SELECT appId, count(*) AS listing_records FROM raw_apps GROUP BY appId) a
LEFT JOIN (SELECT appId, count(*) AS reviews FROM raw_reviews GROUP BY appId) r ON a.appId = r.appId"""
)
