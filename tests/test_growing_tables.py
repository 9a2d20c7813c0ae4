"""Tables that grow with the landing: any way of cutting the input into batches gives the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from conftest import as_rows, assert_same_rows, landing
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.operators import cleaning, history, kpis, prepare, store_scores, versions
from storepulse.sources.parted import PartedTables
from storepulse.streaming import medians, refresh


def split_landing(spark, case, folder, parts):
    """The review lines of a landing dealt at random to several files."""
    lines = spark.read.parquet(f"{landing(case)}/review_lines.parquet")
    dealt = lines.withColumn("k", (F.rand(seed=parts) * parts).cast("int")).persist()
    for k in range(parts):
        dealt.where(F.col("k") == k).drop("k").coalesce(1).write.mode("append").parquet(f"{folder}/batch-{k}")
    return lines


@pytest.mark.parametrize("case", ["sf0.001", "odd"])
def test_refresh_in_batches_equals_one_pass(spark, case, tmp_out):
    lines = split_landing(spark, case, f"{tmp_out}/in", 4)
    listings = spark.read.parquet(f"{landing(case)}/app_listings.parquet")
    # Two batches, a restart with the other two, and a run that finds nothing new.
    out = f"{tmp_out}/out"
    for pattern in ("[01]", "[0123]", "[0123]"):
        tables = refresh.refresh_available(spark, f"{tmp_out}/in/batch-{pattern}", listings, out, lines.schema, max_files_per_trigger=1, parts=5)
    # A batch that a stop made Spark repeat.
    before = dict(tables.paths[refresh.APP_KPIS])
    refresh.refresh_batch(tables, spark.read.parquet(f"{tmp_out}/in/batch-1"), listings)

    path = landing(case)
    current = jobs.latest_review_versions(spark, path)
    prepared = prepare.prepare_reviews(current)
    assert_same_rows(as_rows(tables.read(versions.CURRENT_REVIEWS, versions.CURRENT_SCHEMA), current.columns), as_rows(current))
    assert_same_rows(as_rows(tables.read(refresh.APP_KPIS, refresh.APP_KPIS_SCHEMA)), as_rows(kpis.app_kpis(prepared)))
    assert_same_rows(as_rows(tables.read(refresh.DAILY_KPIS, refresh.DAILY_KPIS_SCHEMA)), as_rows(kpis.daily_kpis(prepared)))
    assert_same_rows(as_rows(tables.read(refresh.QUARANTINE, refresh.QUARANTINE_SCHEMA)), as_rows(jobs.quarantine_bad_lines(spark, path)))
    assert before == tables.paths[refresh.APP_KPIS]


def test_parts_that_a_change_leaves_out_stay(spark, tmp_out):
    tables = PartedTables(spark, tmp_out, parts=4)
    rows = spark.range(40)
    with tables.changing() as change:
        change.replace("ids", rows, ["id"], range(4))
    first = dict(tables.paths["ids"])
    with pytest.raises(ValueError), tables.changing() as change:
        change.replace("ids", rows.where("id < 0"), ["id"], range(4))
        raise ValueError
    tables = PartedTables(spark, tmp_out, parts=9)
    assert tables.parts == 4 and tables.paths["ids"] == first
    gone = rows.where(tables.part("id") == 2)
    with tables.changing() as change:
        change.replace("ids", gone.where("id < 0"), ["id"], tables.touched(gone, "id"))
    assert {k: v for k, v in first.items() if k != 2} == tables.paths["ids"]
    assert_same_rows(as_rows(tables.read("ids", "id long")), as_rows(rows.subtract(gone)))


@pytest.mark.parametrize("case", ["sf0.001", "odd"])
def test_history_in_any_order_equals_one_pass(spark, case, tmp_out):
    rows = jobs._parsed_reviews(spark, landing(case))
    rows = cleaning.typed_reviews(rows, passthrough=("fetched_at",)).withColumn("k", F.col("src_seq") % 3).persist()
    whole = as_rows(jobs.review_history(spark, landing(case)))
    for k in (2, 0, 1, 0):
        got = history.merge_history(spark, tmp_out, rows.where(F.col("k") == k))
    assert_same_rows(as_rows(got), whole)


def test_late_fetches_split_and_join_periods(spark, tmp_out):
    """Made-up fetches of one review: the time, the arrival and the stars."""
    schema = "reviewId string, fetched_at timestamp, src_seq long, score long, app_id string, userName string, content string, thumbsUpCount long, at string"
    day = lambda d: dt.datetime(2026, 1, d)

    def add(*fetches):
        rows = [("r", day(d), seq, score, "a", None, None, 0, None) for d, seq, score in fetches]
        found = history.merge_history(spark, tmp_out, spark.createDataFrame(rows, schema))
        return [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.score) for r in found.orderBy("version").collect()]

    assert add((1, 1, 5), (9, 2, 5)) == [(1, 1, None, 5)]
    assert add((4, 3, 2)) == [(1, 1, 4, 5), (2, 4, 9, 2), (3, 9, None, 5)]
    # A later arrival of the same fetch has other stars, which joins the periods again.
    assert add((4, 4, 5)) == [(1, 1, None, 5)]
    assert add((4, 2, 1), (12, 9, None)) == [(1, 1, 12, 5), (2, 12, None, None)]


@pytest.mark.parametrize("case", ["sf0.001", "odd"])
def test_period_medians_stay_within_their_rank_error(spark, case, tmp_out):
    lines = split_landing(spark, case, f"{tmp_out}/in", 3)
    for pattern in ("[0]", "[012]", "[012]"):
        found = medians.summarize_available(spark, f"{tmp_out}/in/batch-{pattern}", f"{tmp_out}/out", lines.schema, max_files_per_trigger=1)
    values = defaultdict(list)
    for r in jobs.prepare_reviews(spark, landing(case)).where("at_dt is not null").collect():
        for period in (f"{r.at_dt:%Y-%m}", f"{r.at_dt:%Y}", "all"):
            values[r.app_id, period].append(r.thumbsUpCount)
    got = {(r.app_id, r.period): r for r in medians.period_medians(found).collect()}
    assert set(got) == set(values)
    for key, own in values.items():
        own.sort()
        n, low, high = len(own), own.index(got[key].median_thumbs_up), len(own) - 1 - own[::-1].index(got[key].median_thumbs_up)
        allowed = max(1, math.ceil(0.01 * n))
        assert got[key].reviews_count == n and low - allowed <= n // 2 <= high + allowed


def test_store_score_of_the_last_listing_before_a_review(spark):
    """Made-up fetches of reviews and listings of two apps, months apart."""
    day = lambda month, d: dt.datetime(2026, month, d)
    listings = [(1, day(1, 5), "a", "4.0"), (2, day(1, 5), "a", "4.5"), (3, day(4, 1), "a", "null"), (4, day(2, 1), "b ", "3"), (5, day(1, 1), "", "1"), (6, day(9, 1), "a", "1")]
    reviews = [(1, "a", day(1, 4), 5), (2, "a", day(1, 5), 4), (3, "a", day(3, 31), None), (4, "a", day(4, 1), 3), (5, "b", day(8, 1), 2), (6, "", day(8, 1), 2), (7, None, day(8, 1), 2), (7, "a", day(8, 1), 1)]
    found = store_scores.score_at_fetch(
        spark.createDataFrame(reviews, "src_seq long, app_id string, fetched_at timestamp, score long"),
        spark.createDataFrame(listings, "src_seq long, fetched_at timestamp, appId string, score string"),
    )
    got = sorted((r.src_seq, r.score or 0, r.listing_seq, r.store_score) for r in found.collect())
    assert got == [(1, 5, None, None), (2, 4, 2, 4.5), (3, 0, 2, 4.5), (4, 3, 3, None), (5, 2, None, None), (6, 2, None, None), (7, 1, 3, None), (7, 2, None, None)]
