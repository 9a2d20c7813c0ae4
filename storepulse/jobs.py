"""Every job as a function of ``(spark, landing_dir)``.

``landing_dir`` holds the landed ``search_hits``, ``app_listings`` and
``review_lines`` tables. Each function runs its job over the whole landing
and returns the job's result as a DataFrame.

Jobs that write tables take ``out_dir``, the lasting folder of their output:
each call adds a run there (see :mod:`storepulse.sources.runs`), an upsert merges
with the last one, and a stream goes on where it stopped. Without it they write
into a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.constants import HITS_PER_SEARCH, PINNED_APP, REVIEWS_PER_APP_CAP
from storepulse.operators import audit, boards, cleaning, competitors, complaints, contradictions, coverage, directory, enrich, history
from storepulse.operators import kpis, prepare, selection, store_scores, trends, versions
from storepulse.plans import dashboard, ingest, refresh, serve, transform
from storepulse.session import work_dir
from storepulse.sources import landing, raw_layer, review_lines
from storepulse.sources.runs import new_run
from storepulse.streaming import landing as stream_landing
from storepulse.streaming import medians as stream_medians
from storepulse.streaming import refresh as stream_refresh


# Shared inputs -------------------------------------------------------------


def _parsed_reviews(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parsed review objects of the landing."""
    return review_lines.parse_review_lines(landing.review_lines(spark, landing_dir))


def _clean_review_rows(spark: SparkSession, landing_dir: str, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Clean review rows of the landing (not written)."""
    return cleaning.clean_reviews(_parsed_reviews(spark, landing_dir), _titles(spark, landing_dir), passthrough)


def _prepared_reviews(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The prepared analysis rows of the landing."""
    return prepare.prepare_reviews(_clean_review_rows(spark, landing_dir))


def _unnamed_reviews(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The prepared rows without app names, for measures that need none, or only
    beside their small result; ``listing_id`` is the app ID as landed."""
    typed = cleaning.typed_reviews(_parsed_reviews(spark, landing_dir)).withColumn("listing_id", F.col("app_id"))
    return prepare.prepare_reviews(typed, passthrough=("listing_id",))


def _titles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cleaning.latest_app_titles(landing.app_listings(spark, landing_dir))


def _app_kpi_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-app KPI rows of the landing (not written)."""
    return kpis.app_kpis(_unnamed_reviews(spark, landing_dir), titles=_titles(spark, landing_dir))


def _daily_kpi_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-day KPI rows of the landing (not written)."""
    return kpis.daily_kpis(_unnamed_reviews(spark, landing_dir))


def _run(spark: SparkSession, job: str, out_dir: str | None) -> AbstractContextManager[str]:
    """The folder for one run of a job that writes."""
    return new_run(spark, out_dir or work_dir(spark, job))


# Reading and cleaning --------------------------------------------------------


def parse_review_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Review objects of the landed lines, with their page's app ID."""
    return _parsed_reviews(spark, landing_dir)


def quarantine_bad_lines(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Non-blank landed lines that are not one JSON object, written to the
    quarantine table and returned from it."""
    with _run(spark, "quarantine_bad_lines", out_dir) as out:
        review_lines.quarantine_bad_lines(landing.review_lines(spark, landing_dir)).write.parquet(out)
    return spark.read.parquet(out)


def parse_int_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Star score and thumbs-up count of each review as integers."""
    return cleaning.parse_int_values(_parsed_reviews(spark, landing_dir))


def parse_float_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store score and price of each listing record as doubles."""
    return cleaning.parse_float_values(landing.app_listings(spark, landing_dir))


def normalize_timestamps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each review's time as wall-clock text."""
    return cleaning.normalize_timestamps(_parsed_reviews(spark, landing_dir))


def clean_apps(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every listing record as a typed clean row, written and read back."""
    with _run(spark, "clean_apps", out_dir) as out:
        cleaning.clean_apps(landing.app_listings(spark, landing_dir)).write.parquet(out)
    return spark.read.parquet(out)


def latest_app_titles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The app ID to title lookup: the last landed record of each ID wins."""
    return cleaning.latest_app_titles(landing.app_listings(spark, landing_dir))


def clean_reviews(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every parsed review as a typed clean row, written and read back."""
    with _run(spark, "clean_reviews", out_dir) as out:
        _clean_review_rows(spark, landing_dir).write.parquet(out)
    return spark.read.parquet(out)


def transform_clean_tables(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """The transform job over the whole landing; returns the clean reviews."""
    listings, lines = landing.app_listings(spark, landing_dir), landing.review_lines(spark, landing_dir)
    with _run(spark, "transform_clean_tables", out_dir) as out:
        return transform.transform_clean_tables(listings, lines, out)


def orphan_review_apps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Apps whose review lines landed without any listing record."""
    return audit.orphan_review_apps(landing.review_lines(spark, landing_dir), landing.app_listings(spark, landing_dir))


def duplicate_app_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """App IDs landed in more than one listing record."""
    return audit.duplicate_app_records(landing.app_listings(spark, landing_dir))


def latest_review_versions(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current version of each review, upserted into the keyed table at ``out_dir``."""
    table = out_dir or work_dir(spark, "latest_review_versions")
    rows = _clean_review_rows(spark, landing_dir, passthrough=("fetched_at",))
    merged = versions.upsert_review_versions(spark, table, rows)
    return merged.select(*cleaning.CLEAN_REVIEW_COLUMNS)


def review_history(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each review with its period, merged into the history at ``out_dir``."""
    rows = cleaning.typed_reviews(_parsed_reviews(spark, landing_dir), passthrough=("fetched_at",))
    return history.merge_history(spark, out_dir or work_dir(spark, "review_history"), rows)


def write_raw_jsonl(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw layer written as JSON Lines, in place of the last one, and read back."""
    with _run(spark, "write_raw_jsonl", out_dir) as out:
        raw_layer.write_raw_jsonl(landing.app_listings(spark, landing_dir), landing.review_lines(spark, landing_dir), out)
    return raw_layer.read_raw_jsonl(spark, out)


def profile_raw_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How often each raw field is missing or holds each JSON type."""
    return raw_layer.profile_raw_fields(landing.app_listings(spark, landing_dir), landing.review_lines(spark, landing_dir))


# Analysis table and KPIs -----------------------------------------------------


def prepare_reviews(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The analysis table: tokens folded, types coerced, length and time."""
    return _prepared_reviews(spark, landing_dir)


def low_rated_reviews(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reviews of two stars or fewer."""
    return prepare.low_rated_reviews(_unnamed_reviews(spark, landing_dir))


def empty_reviews(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reviews without usable text, with the text as it came."""
    return prepare.empty_reviews(cleaning.typed_reviews(_parsed_reviews(spark, landing_dir)))


def app_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-app review KPIs."""
    return _app_kpi_rows(spark, landing_dir)


def daily_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-day review count and mean rating."""
    return _daily_kpi_rows(spark, landing_dir)


def median_thumbs_up(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact upper median of thumbs-up counts per app."""
    return kpis.median_thumbs_up(_unnamed_reviews(spark, landing_dir))


def approx_median_thumbs_up(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate median of thumbs-up counts per app."""
    return kpis.approx_median_thumbs_up(_unnamed_reviews(spark, landing_dir))


def review_velocity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reviews per day per app."""
    return kpis.review_velocity(_unnamed_reviews(spark, landing_dir))


def rating_std_dev(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spread of star ratings per app."""
    return kpis.rating_std_dev(_unnamed_reviews(spark, landing_dir))


def first_app_name(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Display name of each reviewed app."""
    return kpis.first_app_name(_unnamed_reviews(spark, landing_dir), _titles(spark, landing_dir))


def review_date_range(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First and last review date of each app."""
    return kpis.review_date_range(_unnamed_reviews(spark, landing_dir))


def app_kpis_with_listing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """App KPIs beside each app's latest clean listing."""
    apps = cleaning.clean_apps(landing.app_listings(spark, landing_dir))
    return enrich.app_kpis_with_listing(_app_kpi_rows(spark, landing_dir), apps)


def _current_reviews(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The prepared current version of each review."""
    rows = cleaning.typed_reviews(_parsed_reviews(spark, landing_dir), passthrough=("fetched_at",))
    return prepare.prepare_reviews(versions.latest_review_versions(rows.withColumn("app_name", F.lit(None).cast("string"))))


def complaint_words(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The words that set each app's low-rated reviews apart from its others."""
    return complaints.complaint_words(_current_reviews(spark, landing_dir))


def rating_turning_points(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The date at which each app's ratings changed most."""
    return complaints.rating_turning_points(_current_reviews(spark, landing_dir))


def stars_against_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far each review's stars contradict its text."""
    return contradictions.stars_against_text(_current_reviews(spark, landing_dir))


def app_directory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per app that searches, listings or reviews name."""
    return directory.app_directory(*_landed(spark, landing_dir))


def app_competitors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For each app the apps that the same searches find, with the ratings of both."""
    return competitors.app_competitors(landing.search_hits(spark, landing_dir), kpis.app_kpis(_unnamed_reviews(spark, landing_dir)))


def review_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stretches of time for which each app's reviews were fetched without a hole."""
    rows = cleaning.typed_reviews(_parsed_reviews(spark, landing_dir), passthrough=("appId", "crawl_id"))
    prepared = prepare.prepare_reviews(rows, passthrough=("appId", "crawl_id"))
    return coverage.review_coverage(landing.review_lines(spark, landing_dir), prepared)


def score_at_fetch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every review beside the store score that its app's listing showed when it was fetched."""
    rows = cleaning.typed_reviews(_parsed_reviews(spark, landing_dir), passthrough=("fetched_at",))
    return store_scores.score_at_fetch(rows, landing.app_listings(spark, landing_dir))


def period_medians(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median thumbs-up counts per app and month, year and all time, from the summaries at
    ``out_dir``, to which new review lines are added first."""
    source, schema = _line_stream(spark, landing_dir)
    return stream_medians.period_medians(stream_medians.summarize_available(spark, source, out_dir or work_dir(spark, "period_medians"), schema))


def serve_kpi_tables(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """The serve job: writes both KPI tables, returns the app table."""
    with _run(spark, "serve_kpi_tables", out_dir) as out:
        return serve.serve_kpi_tables(_unnamed_reviews(spark, landing_dir), out, titles=_titles(spark, landing_dir))


def export_clean_csv(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean reviews exported as CSV and read back as text."""
    with _run(spark, "export_clean_csv", out_dir) as out:
        serve.export_reviews_csv(_clean_review_rows(spark, landing_dir), f"{out}/{serve.REVIEWS_CSV}")
    return serve.read_reviews_csv(spark, f"{out}/{serve.REVIEWS_CSV}")


def serve_from_csv_export(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """App KPIs computed from the CSV hand-off of the clean reviews."""
    with _run(spark, "serve_from_csv_export", out_dir) as out:
        return serve.serve_from_csv_export(_clean_review_rows(spark, landing_dir), out)


def monthly_app_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Review count, mean rating and low-rating share per app and month."""
    return trends.monthly_app_kpis(_unnamed_reviews(spark, landing_dir))


def version_ratings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Review count, mean rating and low-rating share per app and release."""
    clean = _clean_review_rows(spark, landing_dir, passthrough=("appVersion",))
    return trends.version_ratings(trends.with_app_version(clean))


def reply_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of reviews with a developer reply and the median reply delay."""
    clean = _clean_review_rows(spark, landing_dir, passthrough=("replyContent", "repliedAt"))
    return trends.reply_activity(trends.reply_rows(clean))


# Boards and dashboard --------------------------------------------------------


def top_by_volume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten apps with the most reviews, with their average rating."""
    return boards.top_by_volume(_app_kpi_rows(spark, landing_dir))


def top_by_engagement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten apps with the most thumbs-up per review."""
    return boards.top_by_engagement(_app_kpi_rows(spark, landing_dir))


def top_by_review_length(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten apps with the longest reviews on average."""
    return boards.top_by_review_length(_app_kpi_rows(spark, landing_dir))


def top_by_polarization(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten apps whose star ratings are most spread out."""
    return boards.top_by_polarization(_app_kpi_rows(spark, landing_dir))


def top_by_velocity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten apps that gather reviews fastest."""
    return boards.top_by_velocity(_app_kpi_rows(spark, landing_dir))


def best_worst_apps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten best and ten worst apps by average rating."""
    return boards.best_worst_apps(_app_kpi_rows(spark, landing_dir))


def rating_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The daily rating series in date order."""
    return boards.rating_trend(_daily_kpi_rows(spark, landing_dir))


def dashboard_tables(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serves the KPI tables, then reads them back into the panel rows."""
    with _run(spark, "dashboard_tables", out_dir) as out:
        serve.serve_kpi_tables(_unnamed_reviews(spark, landing_dir), out, titles=_titles(spark, landing_dir))
    return dashboard.dashboard_tables(spark, out)


# Ingest ----------------------------------------------------------------------


def top_search_hits(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The first hits of each logged search that carry an app ID."""
    return selection.top_search_hits(landing.search_hits(spark, landing_dir), HITS_PER_SEARCH)


def distinct_app_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The searched app IDs once each, in first-seen order."""
    return selection.distinct_app_ids(top_search_hits(spark, landing_dir))


def pin_app_ids(spark: SparkSession, landing_dir: str, pinned: str = PINNED_APP) -> DataFrame:
    """The ID list with a required app in it, put first if no search found it."""
    return selection.pin_app_ids(distinct_app_ids(spark, landing_dir), pinned)


def reviews_of_landed_apps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Review lines of apps whose listing landed."""
    lines = landing.read_landed(spark, landing_dir, landing.REVIEW_LINES, ["src_seq", "appId", "line"])
    return selection.reviews_of_landed_apps(lines, landing.app_listings(spark, landing_dir))


def cap_reviews_per_app(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The first review lines of each app, up to the cap."""
    return selection.cap_reviews_per_app(landing.review_lines(spark, landing_dir), REVIEWS_PER_APP_CAP)


def page_progress(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines per fetched page and the running total per crawl."""
    return selection.page_progress(landing.review_lines(spark, landing_dir).select("crawl_id", "page", "appId"))


def _landed(spark: SparkSession, landing_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = landing.search_hits, landing.app_listings, landing.review_lines
    return tuple(table(spark, landing_dir) for table in tables)


def ingest_raw_layer(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    k: int = HITS_PER_SEARCH,
    cap: int | None = REVIEWS_PER_APP_CAP,
    pinned: str | None = None,
    single: bool = False,
) -> DataFrame:
    """The ingest job; returns the raw reviews landed. It covers the apps among
    the first ``k`` hits of each search and ``pinned``, or with ``single`` only
    ``pinned``, with up to ``cap`` reviews each."""
    with _run(spark, "ingest_raw_layer", out_dir) as out:
        raw = ingest.ingest_raw_layer(*_landed(spark, landing_dir), out, k, cap, pinned, single)
    return raw.select("src_seq", "appId", "line")


def ingest_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    k: int = HITS_PER_SEARCH,
    cap: int | None = REVIEWS_PER_APP_CAP,
    pinned: str | None = None,
    single: bool = False,
) -> DataFrame:
    """Listing records and review lines per app landed by the ingest job, whose
    settings it takes."""
    with _run(spark, "ingest_counts", out_dir) as out:
        ingest.ingest_raw_layer(*_landed(spark, landing_dir), out, k, cap, pinned, single)
    return spark.read.parquet(f"{out}/{ingest.INGEST_COUNTS}")


def full_refresh(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    k: int = HITS_PER_SEARCH,
    cap: int | None = REVIEWS_PER_APP_CAP,
    pinned: str | None = None,
    single: bool = False,
) -> DataFrame:
    """Ingest, transform and serve in one run; returns the app KPIs. Takes the
    settings of the ingest job."""
    with _run(spark, "full_refresh", out_dir) as out:
        return refresh.full_refresh(*_landed(spark, landing_dir), out, k, cap, pinned, single)


def _line_stream(spark: SparkSession, landing_dir: str) -> tuple[str, StructType]:
    """Source pattern and schema for streaming the landed review lines."""
    table = landing.table_path(landing_dir, landing.REVIEW_LINES)
    # A pattern that only this name matches: streams take a table that is one
    # file by pattern only, and a table folder in the same way.
    return f"{table[:-1]}[{table[-1]}]", spark.read.parquet(table).schema


def land_reviews_incrementally(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the landed review lines into a raw log and returns the log."""
    out = out_dir or work_dir(spark, "land_reviews_incrementally")
    source, schema = _line_stream(spark, landing_dir)
    stream_landing.land_available(spark, source, f"{out}/raw_log", f"{out}/checkpoint", schema, max_files_per_trigger=1000)
    return stream_landing.read_raw_log(spark, f"{out}/raw_log")


def incremental_refresh(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the landed review lines into the current reviews and both KPI tables at
    ``out_dir``, in which a review counts once however often it was fetched; returns the
    per-app KPIs."""
    out = out_dir or work_dir(spark, "incremental_refresh")
    source, schema = _line_stream(spark, landing_dir)
    tables = stream_refresh.refresh_available(spark, source, landing.app_listings(spark, landing_dir), out, schema)
    return tables.read(stream_refresh.APP_KPIS, stream_refresh.APP_KPIS_SCHEMA)
