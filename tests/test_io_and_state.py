"""Files, streaming restarts, upserts, numbering and plan shape."""

from __future__ import annotations

import datetime as dt
import glob
import os

from conftest import as_rows, landing
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.operators import boards, kpis, prepare, selection, versions
from storepulse.operators.ranking import number_by_sequence, number_rows
from storepulse.plans import serve
from storepulse.plans.dashboard import dashboard_tables
from storepulse.sources.csv_export import read_csv_text, write_csv
from storepulse.sources.jsonl import append_jsonl, read_jsonl_lines
from storepulse.sources.review_lines import parse_review_lines
from storepulse.sources.runs import last_run, new_run
from storepulse.streaming.landing import land_available, read_raw_log

LINE_SCHEMA = "src_seq long, crawl_id long, appId string, page int, fetched_at timestamp, line string"


def _line_rows(start, n):
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(start, start + n):
        text = "   " if i % 5 == 0 else f'{{"reviewId": "r{i}", "score": {i % 6}}}'
        rows.append((i, i // 10, f"app{i % 3}", 1 + (i % 10) // 4, base + dt.timedelta(minutes=i), text))
    return rows


def test_streaming_landing_resumes_without_loss_or_repeats(spark, tmp_out):
    inbox, raw_log, checkpoint = f"{tmp_out}/inbox", f"{tmp_out}/raw_log", f"{tmp_out}/checkpoint"
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    spark.createDataFrame(_line_rows(0, 40), LINE_SCHEMA).repartition(4).write.parquet(f"{inbox}/part1")
    land_available(spark, f"{inbox}/*", raw_log, checkpoint, schema, max_files_per_trigger=1)
    first = read_raw_log(spark, raw_log).count()
    land_available(spark, f"{inbox}/*", raw_log, checkpoint, schema)
    assert read_raw_log(spark, raw_log).count() == first
    spark.createDataFrame(_line_rows(40, 35), LINE_SCHEMA).repartition(3).write.parquet(f"{inbox}/part2")
    land_available(spark, f"{inbox}/*", raw_log, checkpoint, schema, max_files_per_trigger=2)
    landed = sorted(r["src_seq"] for r in read_raw_log(spark, raw_log).collect())
    assert landed == [i for i in range(75) if i % 5 != 0]


def test_review_versions_upsert_is_idempotent_and_incremental(spark, tmp_out):
    t0 = dt.datetime(2026, 1, 1)
    cols = "fetched_at timestamp, src_seq long, app_id string, app_name string, reviewId string, userName string, score long, content string, thumbsUpCount long, at string"
    rows = [
        (t0, 1, "a", "A", "r1", "u", 5, "first", 0, "2025-01-01 00:00:00"),
        (t0 + dt.timedelta(days=2), 2, "a", "A", "r1", "u", None, None, None, None),
        (t0 + dt.timedelta(days=1), 3, "a", "A", "r1", "u", 3, "late older fetch", 1, None),
        (t0, 4, "a", "A", "r2", "u", 4, "same time", 0, None),
        (t0, 5, "a", "A", "r2", "u", 2, "same time, later arrival", 0, None),
        (t0, 6, "a", "A", None, "u", 1, "no id", 0, None),
    ]
    df = spark.createDataFrame(rows, cols)
    table = f"{tmp_out}/versions"
    once = as_rows(versions.upsert_review_versions(spark, table, df))
    twice = as_rows(versions.upsert_review_versions(spark, table, df))
    assert sorted(once, key=str) == sorted(twice, key=str)
    chosen = {r[versions.VERSION_COLUMNS.index("reviewId")]: r[1] for r in once}
    assert chosen == {"r1": 2, "r2": 5}
    table2 = f"{tmp_out}/versions_in_parts"
    for part in (df.where("src_seq in (3, 4)"), df.where("src_seq in (1, 5, 6)"), df.where("src_seq = 2")):
        versions.upsert_review_versions(spark, table2, part)
    assert sorted(as_rows(versions.stored_versions(spark, table2)), key=str) == sorted(once, key=str)


def test_csv_round_trip_keeps_text(spark, tmp_out):
    # Made-up review texts with quoting, padding, newlines and Unicode.
    texts = ['say "hi", ok', "  padded  ", "line1\nline2", "cr\r\nlf", "　wide ", "emoji \U0001F600", "", None, "N/A"]
    rows = [(f"app{i}", "Name, Inc.", f"r{i}", "u", i, t, i * 2, "2026-01-01 10:00:00") for i, t in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "app_id string, app_name string, reviewId string, userName string, score long, content string, thumbsUpCount long, at string"
    )
    path = f"{tmp_out}/csv"
    write_csv(df, path, prepare.REVIEW_COLUMNS)
    back = {r["reviewId"]: r for r in read_csv_text(spark, path).collect()}
    for i, t in enumerate(texts):
        r = back[f"r{i}"]
        assert r["content"] == (t if t else None)
        assert r["score"] == str(i) and r["thumbsUpCount"] == str(i * 2)
    files = glob.glob(f"{path}/*.csv")
    assert files and all(open(f, encoding="utf-8").readline().startswith("app_id,app_name,reviewId") for f in files if os.path.getsize(f))


def test_csv_hand_off_without_thumbs_column(spark, tmp_out):
    rows = [("a", "A", "r1", "u", "5", "x", "2026-01-01 00:00:00"), ("a", "A", "r2", "u", "x5", "", "2026-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "app_id string, app_name string, reviewId string, userName string, score string, content string, at string")
    df.write.options(header=True).csv(f"{tmp_out}/no_thumbs")
    k = kpis.app_kpis(prepare.prepare_reviews(serve.read_reviews_csv(spark, f"{tmp_out}/no_thumbs"))).collect()[0]
    assert (k["reviews_count"], k["avg_rating"], k["total_thumbs_up"], k["empty_review_pct"]) == (2, 2.5, 0, 50.0)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 30)), min_size=1, max_size=60), st.integers(1, 7))
def test_numbering_is_consecutive_under_any_partitioning(spark, pairs, parts):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(pairs)], "id long, g string, v long").repartition(parts)
    numbered = number_rows(df, [F.col("v"), F.col("id")], partition_by=["g"], name="n").collect()
    for g in {p[0] for p in pairs}:
        got = sorted((r["v"], r["id"], r["n"]) for r in numbered if r["g"] == g)
        assert [n for _, _, n in got] == list(range(1, len(got) + 1))
    overall = number_rows(df, [F.col("v"), F.col("id")], name="n").collect()
    assert sorted(r["n"] for r in overall) == list(range(1, len(pairs) + 1))
    assert [r["id"] for r in sorted(overall, key=lambda r: r["n"])] == [i for _, i in sorted((v, i) for i, (_, v) in enumerate(pairs))]


def test_cap_keeps_earliest_arrivals(spark):
    rows = [(i, "hot" if i % 3 else f"cold{i % 2}") for i in range(200)]
    df = spark.createDataFrame(rows, "src_seq long, appId string").repartition(5)
    capped = as_rows(selection.cap_reviews_per_app(df, 40))
    for app in ("hot", "cold0", "cold1"):
        first = [i for i, a in rows if a == app][:40]
        assert sorted((s, p) for s, a, p in capped if a == app) == [(s, i + 1) for i, s in enumerate(first)]
    uncapped = as_rows(selection.cap_reviews_per_app(df, None))
    assert len(uncapped) == 200
    for app in ("hot", "cold0", "cold1"):
        got = sorted((s, p) for s, a, p in uncapped if a == app)
        assert [p for _, p in got] == list(range(1, len(got) + 1))


def _rows_into_last_window(df):
    """Rows that reached the window that ends the plan, by Spark's own metrics."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.finalPhysicalPlan() if hasattr(plan, "finalPhysicalPlan") else plan
    while plan.nodeName() != "Sort":
        plan = plan.children().head()
    while not plan.metrics().contains("numOutputRows"):
        plan = plan.plan() if "QueryStage" in plan.nodeName() else plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_capping_a_hot_app_numbers_few_rows_however_many_tasks_read_it(spark):
    lines = spark.range(40_000).select(F.col("id").alias("src_seq"), F.lit("hot").alias("appId"))
    for parts in (2, 16):
        dealt = lines.repartition(parts)
        capped = number_by_sequence(dealt, "appId", "src_seq", bucket_width=500, limit=900)
        assert _rows_into_last_window(capped) == 1000
        assert capped.count() == 900


def test_numbering_by_sequence_across_buckets(spark):
    rows = [(i * 7, None if i % 4 == 0 else f"g{i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, g string").repartition(6)
    got = number_by_sequence(df, "g", "seq", name="n", bucket_width=50).collect()
    assert len(got) == 300
    for g in {g for _, g in rows}:
        mine = sorted((r["seq"], r["n"]) for r in got if r["g"] == g)
        assert [n for _, n in mine] == list(range(1, len(mine) + 1))


def test_pin_puts_a_missing_app_first(spark):
    ids = spark.createDataFrame([("x", 1, 1, 1), ("y", 1, 2, 2)], "appId string, first_query_id long, first_hit_rank int, seen_order long")
    assert sorted(as_rows(selection.pin_app_ids(ids, "p"))) == [("p", 1), ("x", 2), ("y", 3)]
    assert sorted(as_rows(selection.pin_app_ids(ids, "y"))) == [("x", 1), ("y", 2)]


def test_board_ties_fall_back_to_previous_keys(spark):
    cols = "app_id string, app_name string, reviews_count long, avg_rating double, avg_thumbs_up double, avg_review_length double, rating_std_dev double, review_velocity double"
    rows = [
        ("z1", "Same", 100, 4.0, 2.31, 10.0, 1.0, 5.0),
        ("a1", "Same", 100, 3.0, 2.31, 10.0, 1.0, 5.0),
        ("m", "iMemo", 100, None, 1.0, 10.0, 1.0, 5.0),
        ("w", "Wave", 100, 2.0, 2.31, 10.0, 1.0, 5.0),
        ("n", None, 100, 1.0, 3.0, 10.0, 1.0, 5.0),
        ("e", "", 50, 1.0, 2.31, 10.0, 1.0, 5.0),
    ]
    df = spark.createDataFrame(rows, cols)
    vol = [(r["app_id"], r["label"], r["avg_rating"], r["caption"]) for r in boards.top_by_volume(df, 10).orderBy("rank").collect()]
    assert vol == [("a1", "Same", 3.0, "100 reviews"), ("z1", "Same", 4.0, "100 reviews"), ("w", "Wave", 2.0, "100 reviews"),
                   ("m", "iMemo", 0.0, "100 reviews"), ("n", "n", 1.0, "100 reviews"), ("e", "e", 1.0, "50 reviews")]
    eng = [r["app_id"] for r in boards.top_by_engagement(df, 3).orderBy("rank").collect()]
    assert eng == ["n", "a1", "z1"]


def test_plans_hash_aggregate_and_avoid_python(spark):
    prepared = prepare.prepare_reviews(spark.createDataFrame(
        [(1, "a", "A", 5, "x", 0, "2026-01-01 00:00:00")],
        "src_seq long, app_id string, app_name string, score long, content string, thumbsUpCount long, at string",
    ))
    plan = kpis.app_kpis(prepared)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[app_id" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    board = boards.top_by_volume(kpis.app_kpis(prepared))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in board


def test_jsonl_files_round_trip_in_line_order(spark, tmp_out):
    # Made-up raw review records, landed as JSON Lines in two appends.
    first = spark.createDataFrame([(f"r{i}", i % 5, None, dt.datetime(2026, 1, 1, 0, i)) for i in range(30)],
                                  "reviewId string, score long, content string, at timestamp")
    append_jsonl(first.coalesce(1), f"{tmp_out}/raw")
    append_jsonl(first.selectExpr("'later ' || reviewId AS reviewId", "score", "content", "at").coalesce(1), f"{tmp_out}/raw")
    lines = read_jsonl_lines(spark, f"{tmp_out}/raw", app_id="app")
    rows = sorted(lines.collect(), key=lambda r: r["src_seq"])
    assert [r["src_seq"] for r in rows] == list(range(1, 61))
    assert '"content":null' in rows[0]["line"] and '"at":"2026-01-01 00:00:00"' in rows[0]["line"]
    assert ["later" in r["line"] for r in rows] == [False] * 30 + [True] * 30
    parsed = parse_review_lines(lines.withColumn("crawl_id", F.lit(1)).withColumn("page", F.lit(1)).withColumn("fetched_at", F.current_timestamp()))
    assert parsed.count() == 60


def test_kpi_tables_exported_as_csv_for_the_dashboard(spark, tmp_out):
    rows = [(i, f"a{i % 4}", f"App {i % 4}", 1 + i % 5, "text", i % 7, f"2026-01-0{1 + i % 3} 10:00:00") for i in range(40)]
    prepared = prepare.prepare_reviews(spark.createDataFrame(rows, "src_seq long, app_id string, app_name string, score long, content string, thumbsUpCount long, at string"))
    serve.serve_kpi_tables(prepared, f"{tmp_out}/kpis", csv_dir=f"{tmp_out}/kpis_csv")
    from_parquet = sorted(as_rows(dashboard_tables(spark, f"{tmp_out}/kpis")))
    from_csv = sorted(as_rows(dashboard_tables(spark, f"{tmp_out}/kpis_csv", fmt="csv")))
    assert from_parquet == from_csv and len(from_csv) == 4 * 5 + 3


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-1, 6) | st.none(), st.integers(0, 50),
                          st.sampled_from(["2026-01-01 10:00:00", "2026-01-03 09:00:00", "junk", None])), min_size=1, max_size=40),
       st.integers(1, 6))
def test_kpis_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(i, a, None, s, "x" * t, t, at) for i, (a, s, t, at) in enumerate(rows)],
                               "src_seq long, app_id string, app_name string, score long, content string, thumbsUpCount long, at string")
    one = sorted(as_rows(kpis.app_kpis(prepare.prepare_reviews(df.coalesce(1)))), key=str)
    many = sorted(as_rows(kpis.app_kpis(prepare.prepare_reviews(df.repartition(parts)))), key=str)
    assert one == many
    assert sum(r[2] for r in one) == len(rows)
    daily = as_rows(kpis.daily_kpis(prepare.prepare_reviews(df)))
    assert sum(r[1] for r in daily) == sum(1 for r in rows if r[3] and r[3] != "junk")


def test_serve_writes_an_empty_daily_table_with_its_columns(spark, tmp_out):
    rows = [(1, "a", "A", 5, "x", 0, "junk"), (2, "b", None, 4, "y", 1, None)]
    prepared = prepare.prepare_reviews(spark.createDataFrame(rows, "src_seq long, app_id string, app_name string, score long, content string, thumbsUpCount long, at string"))
    apps = serve.serve_kpi_tables(prepared, f"{tmp_out}/kpis")
    assert [r["app_id"] for r in apps.collect()] == ["a", "b"]
    daily = spark.read.parquet(f"{tmp_out}/kpis/daily_kpis")
    assert daily.columns == ["date", "daily_reviews", "daily_avg_rating"] and daily.count() == 0


def test_hot_app_is_combined_map_side(spark):
    # One app holds 95% of the rows, spread over many partitions.
    rows = [(i, "hot" if i % 20 else f"cold{i % 7}", None, 1 + i % 5, "x" * (i % 9), i % 13, f"2026-01-{1 + i % 28:02d} 10:00:00") for i in range(4000)]
    df = spark.createDataFrame(rows, "src_seq long, app_id string, app_name string, score long, content string, thumbsUpCount long, at string").repartition(16)
    table = kpis.app_kpis(prepare.prepare_reviews(df))
    got = {r["app_id"]: r for r in table.collect()}
    hot = [r for r in rows if r[1] == "hot"]
    thumbs = sorted(r[5] for r in hot)
    assert got["hot"]["reviews_count"] == len(hot)
    assert got["hot"]["median_thumbs_up"] == thumbs[len(thumbs) // 2]
    assert got["hot"]["total_thumbs_up"] == sum(thumbs)
    plan = table._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange hashpartitioning(app_id")
    assert "partial_count(1)" in plan[first_exchange:]


def test_a_failed_run_leaves_the_last_one_current(spark, tmp_out):
    with new_run(spark, f"{tmp_out}/table") as first:
        spark.range(3).write.parquet(first)
    try:
        with new_run(spark, f"{tmp_out}/table") as failed:
            spark.range(5).write.parquet(failed)
            raise OSError("made up: the run ends here")
    except OSError:
        pass
    assert last_run(spark, f"{tmp_out}/table") == first
    with new_run(spark, f"{tmp_out}/table") as third:
        spark.range(7).write.parquet(third)
    assert spark.read.parquet(last_run(spark, f"{tmp_out}/table")).count() == 7 and third > failed


def test_jobs_go_on_in_their_lasting_folder(spark, tmp_out):
    land = f"{tmp_out}/landing"
    listing = "src_seq long, fetched_at timestamp, appId string, title string, developer string, score string, ratings string, installs string, genre string, price string"
    spark.createDataFrame([(1, None, "app0", "Zero", "d", "4.5", "1", "1", "g", "0")], listing).write.parquet(f"{land}/app_listings.parquet")
    spark.createDataFrame([(1, "q", dt.datetime(2026, 1, 1), 1, "app0")], "query_id long, query string, searched_at timestamp, hit_rank int, appId string").write.parquet(f"{land}/search_hits.parquet")
    spark.createDataFrame(_line_rows(0, 40), LINE_SCHEMA).write.parquet(f"{land}/review_lines.parquet")
    runs = {job: f"{tmp_out}/{job.__name__}" for job in (jobs.land_reviews_incrementally, jobs.latest_review_versions, jobs.serve_kpi_tables, jobs.ingest_raw_layer)}
    sizes = [{job.__name__: job(spark, land, out_dir=out).count() for job, out in runs.items()} for _ in range(2)]
    assert sizes[0] == sizes[1] == {"land_reviews_incrementally": 32, "latest_review_versions": 32, "serve_kpi_tables": 3, "ingest_raw_layer": 14}
    spark.createDataFrame(_line_rows(40, 10), LINE_SCHEMA).write.mode("append").parquet(f"{land}/review_lines.parquet")
    assert {job.__name__: job(spark, land, out_dir=out).count() for job, out in runs.items()} == {
        "land_reviews_incrementally": 40, "latest_review_versions": 40, "serve_kpi_tables": 3, "ingest_raw_layer": 17}
    # A pinned app that no search found, alone: it has no listing, so nothing lands until one does.
    assert jobs.ingest_raw_layer(spark, land, pinned="app1", single=True).count() == 0
    assert jobs.ingest_raw_layer(spark, land, pinned="app0", single=True, cap=5).count() == 5


def test_names_are_joined_after_aggregation(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        plan = jobs.app_kpis(spark, landing("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        trend = jobs.rating_trend(spark, landing("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        table = jobs.app_kpis(spark, landing("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset(threshold)
    above = plan[: plan.index("partial_count(1)")]
    assert "SortMergeJoin" in above and "content#" not in above
    assert 0 < trend.count("regexp_replace") <= table.count("regexp_replace")


def test_spread_of_large_scores_and_totals_beyond_a_long(spark):
    # Made-up extreme values.
    rows = [(1, "a", 1000000001, 2**63 - 1), (2, "a", 1000000003, 2**63 - 1), (3, "b", 5, 1)]
    df = prepare.prepare_reviews(spark.createDataFrame(rows, "src_seq long, app_id string, score long, thumbsUpCount long"))
    found = {r["app_id"]: r for r in kpis.app_kpis(df).collect()}
    assert found["a"]["rating_std_dev"] == 1.0 and found["a"]["total_thumbs_up"] is None and found["b"]["total_thumbs_up"] == 1
    assert {r["app_id"]: r["rating_std_dev"] for r in kpis.rating_std_dev(df).collect()} == {"a": 1.0, "b": 0.0}


def test_csv_hand_off_keeps_arrival_order(spark, tmp_out):
    # Both IDs are null tokens, so the reviews form one group, named after its first review.
    rows = [(i, "NA" if i < 30 else "null", "First" if i < 30 else "Second", "r", "u", 5, "x", 0, None) for i in range(60)]
    df = spark.createDataFrame(rows, "src_seq long, app_id string, app_name string, reviewId string, userName string, score long, content string, thumbsUpCount long, at string")
    for parts in (1, 7):
        dealt = df.orderBy(F.desc("src_seq")).repartition(parts)
        assert as_rows(serve.serve_from_csv_export(dealt, f"{tmp_out}/{parts}")) == as_rows(kpis.app_kpis(prepare.prepare_reviews(df)))
