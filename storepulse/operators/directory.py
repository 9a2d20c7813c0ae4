"""One list of all apps that searches, listings or reviews name."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import strip_ws
from storepulse.sources.review_lines import SQL_WHITESPACE


def app_key(app_id: Column) -> Column:
    """What all spellings of an app's ID have in common: no outer white space, A-Z as a-z."""
    return F.translate(strip_ws(app_id), ascii_uppercase, ascii_lowercase)


def app_directory(hits: DataFrame, listings: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per app, whichever table names it and however its ID is spelled.

    ``app_id`` is the spelling of most rows (ties: the last by code point). The title is that of
    the last listing that has one, else of the last search hit that has one; ``title_source`` says
    which. Rows are counted per spelling, and searches per app and search, before an app's
    few spellings meet, so no app is a hot key."""
    title = F.when(F.col("title") != "", F.col("title"))
    zero, no_title = F.lit(0).cast("long"), F.lit(None)
    rows = F.count(F.lit(1))

    def latest(*order: str) -> Column:
        return F.max(F.when(title.isNotNull(), F.struct(*order, "title")))

    searched = hits.groupBy("appId").agg(rows.alias("hits"), latest("searched_at", "query_id", "hit_rank").alias("hit"))
    listed = listings.groupBy("appId").agg(rows.alias("listing_records"), latest("src_seq").alias("listing"))
    reviewed = lines.groupBy("appId").agg(rows.alias("lines"))
    tables = [t.where("appId is not null") for t in (searched, listed, reviewed)]
    named = tables[0].unionByName(tables[1], allowMissingColumns=True).unionByName(tables[2], allowMissingColumns=True)
    measures = [F.coalesce(F.sum(c), zero).alias(c) for c in ("hits", "listing_records", "lines")]
    titles = [F.max(c).alias(c) for c in ("hit", "listing")]
    spelled = named.groupBy("appId").agg(*measures, *titles)
    trimmed = spelled.groupBy(app_key(F.col("appId")).alias("key"), strip_ws(F.col("appId")).alias("app_id")).agg(rows.alias("spellings"), *measures, *titles)
    common = F.max(F.struct(F.col("hits") + F.col("listing_records") + F.col("lines"), "app_id"))["app_id"]
    apps = trimmed.where("key <> ''").groupBy("key").agg(common.alias("app_id"), F.sum("spellings").alias("spellings"), *measures[1:], *titles)
    searches = hits.select(app_key(F.col("appId")).alias("key"), "query_id").distinct().groupBy("key").agg(rows.alias("searches"))
    source = F.when(F.col("listing").isNotNull(), "listing").when(F.col("hit").isNotNull(), "search").otherwise(no_title)
    return apps.join(searches, "key", "left").select(
        "app_id", F.coalesce("listing.title", "hit.title").alias("title"), source.alias("title_source"),
        "spellings", F.coalesce("searches", zero).alias("searches"), "listing_records", "lines",
    )


# DuckDB statement over the landed tables, for checking the job above.
APP_DIRECTORY_SQL = f"""WITH named AS (
    SELECT appId, query_id, NULL AS src_seq, 'search' AS kind, title, row(searched_at, query_id, hit_rank) AS place FROM search_hits
    UNION ALL SELECT appId, NULL, src_seq, 'listing', title, NULL FROM app_listings
    UNION ALL SELECT appId, NULL, src_seq, 'line', NULL, NULL FROM review_lines
),
keyed AS (
    SELECT *, trim(appId, {SQL_WHITESPACE}) AS trimmed,
           translate(trim(appId, {SQL_WHITESPACE}), '{ascii_uppercase}', '{ascii_lowercase}') AS key
    FROM named WHERE appId IS NOT NULL
),
common AS (
    SELECT key, trimmed FROM keyed WHERE key <> '' GROUP BY key, trimmed
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, trimmed DESC) = 1
),
apps AS (
    SELECT key, arg_max(title, src_seq) FILTER (WHERE kind = 'listing' AND title <> '') AS listed,
           arg_max(title, place) FILTER (WHERE kind = 'search' AND title <> '') AS searched,
           count(DISTINCT appId) AS spellings, count(DISTINCT query_id) AS searches,
           count(*) FILTER (WHERE kind = 'listing') AS listing_records, count(*) FILTER (WHERE kind = 'line') AS lines
    FROM keyed GROUP BY key
)
SELECT trimmed AS app_id, coalesce(listed, searched) AS title,
       CASE WHEN listed IS NOT NULL THEN 'listing' WHEN searched IS NOT NULL THEN 'search' END AS title_source,
       spellings, searches, listing_records, lines
FROM apps JOIN common USING (key)"""
