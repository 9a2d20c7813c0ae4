"""Leaderboards and the rating trend behind the dashboard panels.

The five boards rank the same app list in turn, and each board breaks its
ties by the previous board's keys, ending with the stored order of the app
table (name, then ID, nulls last). Each board is a top-k: Spark keeps the
best k rows per partition and merges them, so no task sees all apps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.constants import BOARD_SIZE
from storepulse.functions.text import count_caption, display_label
from storepulse.operators.kpis import APP_KPIS_CTE

# Panels in dashboard order, each with the KPI it ranks apps by.
BOARD_MEASURES = [
    ("volume", "reviews_count"),
    ("engagement", "avg_thumbs_up"),
    ("length", "avg_review_length"),
    ("polarization", "rating_std_dev"),
    ("velocity", "review_velocity"),
]


def name_order() -> list[Column]:
    """The stored order of the app table: name, then ID, nulls last."""
    return [F.asc_nulls_last("app_name"), F.asc_nulls_last("app_id")]


def board_order(panel: str) -> list[Column]:
    """Sort keys of a board: its measure, then the previous boards'
    measures (latest first), all descending, then name and ID ascending."""
    names = [p for p, _ in BOARD_MEASURES]
    upto = names.index(panel)
    measures = [m for _, m in BOARD_MEASURES[: upto + 1]][::-1]
    return [F.desc_nulls_last(m) for m in measures] + name_order()


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with their 1-based ``rank``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    )


def _label() -> Column:
    return display_label(F.col("app_name"), F.col("app_id")).alias("label")


def top_by_volume(kpis: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Apps with the most reviews, with their average rating (null as 0)."""
    return top_k(kpis, board_order("volume"), k).select(
        "rank",
        "app_id",
        _label(),
        F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"),
        "reviews_count",
        count_caption(F.col("reviews_count")).alias("caption"),
    )


def _measure_board(kpis: DataFrame, panel: str, k: int) -> DataFrame:
    measure = dict(BOARD_MEASURES)[panel]
    return top_k(kpis, board_order(panel), k).select("rank", "app_id", _label(), measure)


def top_by_engagement(kpis: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Apps whose reviews get the most thumbs-up on average."""
    return _measure_board(kpis, "engagement", k)


def top_by_review_length(kpis: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Apps with the longest reviews on average."""
    return _measure_board(kpis, "length", k)


def top_by_polarization(kpis: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Apps whose star ratings are most spread out."""
    return _measure_board(kpis, "polarization", k)


def top_by_velocity(kpis: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Apps that gather reviews fastest, in reviews per day."""
    return _measure_board(kpis, "velocity", k)


def best_worst_apps(kpis: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The k best and k worst apps by average rating, ties by name then ID."""
    boards = []
    for board, direction in (("best", F.desc_nulls_last), ("worst", F.asc_nulls_last)):
        ranked = top_k(kpis, [direction("avg_rating"), *name_order()], k)
        boards.append(
            ranked.select(
                F.lit(board).alias("board"),
                F.col("rank").cast("int").alias("rank"),
                "app_id",
                _label(),
                "avg_rating",
                "reviews_count",
            )
        )
    return boards[0].unionByName(boards[1])


def rating_trend(daily: DataFrame) -> DataFrame:
    """The daily rating series in date order (null rating as 0).

    The daily table has one row per calendar day that has reviews, so its
    size is bounded by the span of review dates (under 3,700 rows per decade
    of history), not by the number of reviews; numbering it in one ordered
    window is therefore safe at any review volume.
    """
    dated = daily.select("date", F.coalesce(F.col("daily_avg_rating"), F.lit(0.0)).alias("rating"))
    position = F.row_number().over(Window.orderBy("date")).cast("int")
    return dated.select(position.alias("position"), "date", "rating")


def dashboard_panels(kpis: DataFrame, daily: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The rows behind the six panels as (panel, rank, app_id, label, value,
    caption): five top-k boards and the rating trend."""
    panels = []
    for panel, measure in BOARD_MEASURES:
        board = top_k(kpis, board_order(panel), k)
        value = F.coalesce(F.col("avg_rating"), F.lit(0.0)) if panel == "volume" else F.col(measure)
        caption = count_caption(F.col("reviews_count")) if panel == "volume" else F.lit(None)
        panels.append(
            board.select(
                F.lit(panel).alias("panel"),
                F.col("rank").cast("int").alias("rank"),
                "app_id",
                _label(),
                value.cast("double").alias("value"),
                caption.cast("string").alias("caption"),
            )
        )
    trend = rating_trend(daily.where("date is not null")).select(
        F.lit("trend").alias("panel"),
        F.col("position").alias("rank"),
        F.lit(None).cast("string").alias("app_id"),
        F.col("date").alias("label"),
        F.col("rating").cast("double").alias("value"),
        F.lit(None).cast("string").alias("caption"),
    )
    out = panels[0]
    for p in panels[1:] + [trend]:
        out = out.unionByName(p)
    return out


# DuckDB statements over the landed tables, for checking the jobs above.
def _sql_order(panel: str) -> str:
    names = [p for p, _ in BOARD_MEASURES]
    measures = [m for _, m in BOARD_MEASURES[: names.index(panel) + 1]][::-1]
    return ", ".join(f"{m} DESC NULLS LAST" for m in measures) + ", app_name ASC NULLS LAST, app_id ASC NULLS LAST"


def _sql_board(panel: str, columns: str) -> str:
    return f"""SELECT {columns} FROM (
    SELECT row_number() OVER (ORDER BY {_sql_order(panel)}) AS rank, app_id,
           coalesce(nullif(app_name, ''), app_id) AS label, coalesce(avg_rating, 0.0) AS shown_rating,
           avg_rating, reviews_count, avg_thumbs_up, avg_review_length, rating_std_dev, review_velocity,
           CAST(reviews_count AS VARCHAR) || ' reviews' AS caption
    FROM app_kpis
) WHERE rank <= {BOARD_SIZE}"""


TOP_BY_VOLUME_SQL = "WITH " + APP_KPIS_CTE + "\n" + _sql_board(
    "volume", "rank, app_id, label, shown_rating AS avg_rating, reviews_count, caption"
)
TOP_BY_ENGAGEMENT_SQL = "WITH " + APP_KPIS_CTE + "\n" + _sql_board("engagement", "rank, app_id, label, avg_thumbs_up")
TOP_BY_REVIEW_LENGTH_SQL = "WITH " + APP_KPIS_CTE + "\n" + _sql_board("length", "rank, app_id, label, avg_review_length")
TOP_BY_POLARIZATION_SQL = "WITH " + APP_KPIS_CTE + "\n" + _sql_board("polarization", "rank, app_id, label, rating_std_dev")
TOP_BY_VELOCITY_SQL = "WITH " + APP_KPIS_CTE + "\n" + _sql_board("velocity", "rank, app_id, label, review_velocity")

_TREND_SQL = """SELECT row_number() OVER (ORDER BY date) AS position, date, coalesce(daily_avg_rating, 0.0) AS rating
    FROM daily_kpis WHERE date IS NOT NULL"""
RATING_TREND_SQL = "WITH " + APP_KPIS_CTE + "\n" + _TREND_SQL

BEST_WORST_APPS_SQL = (
    "WITH "
    + APP_KPIS_CTE
    + f"""
SELECT board, rank, app_id, label, avg_rating, reviews_count FROM (
    SELECT 'best' AS board, row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, app_name ASC NULLS LAST, app_id ASC NULLS LAST) AS rank,
           app_id, coalesce(nullif(app_name, ''), app_id) AS label, avg_rating, reviews_count FROM app_kpis
    UNION ALL
    SELECT 'worst', row_number() OVER (ORDER BY avg_rating ASC NULLS LAST, app_name ASC NULLS LAST, app_id ASC NULLS LAST),
           app_id, coalesce(nullif(app_name, ''), app_id), avg_rating, reviews_count FROM app_kpis
) WHERE rank <= {BOARD_SIZE}"""
)

_PANEL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{panel}' AS panel, rank, app_id, label, "
    + ("shown_rating" if panel == "volume" else measure)
    + " AS value, "
    + ("caption" if panel == "volume" else "CAST(NULL AS VARCHAR)")
    + " AS caption FROM ("
    + _sql_board(panel, "*")
    + ")"
    for panel, measure in BOARD_MEASURES
)
DASHBOARD_TABLES_SQL = (
    "WITH "
    + APP_KPIS_CTE
    + "\n"
    + _PANEL_SQL
    + "\nUNION ALL\nSELECT 'trend', position, CAST(NULL AS VARCHAR), date, rating, CAST(NULL AS VARCHAR) FROM ("
    + _TREND_SQL
    + ")"
)
