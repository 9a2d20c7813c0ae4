"""Truth tables of the value rules and hand-derived KPI results, on small
rows built here."""

from __future__ import annotations

import json

import pytest
from conftest import as_rows, landing
from pyspark.sql import functions as F

from storepulse.functions.rounding import round_half_even
from storepulse.functions.text import display_label, strip_ws
from storepulse.functions.timestamps import normalize_timestamp_value, wall_clock_timestamp
from storepulse.functions.values import float_from_json_text, int_from_json_text
from storepulse.operators import cleaning, kpis, prepare, trends
from storepulse.sources import review_lines

# JSON text of a value -> (integer rule, float rule).
VALUE_CASES = [
    ("null", None, None),
    ("true", 1, 1.0),
    ("false", 0, 0.0),
    ('"true"', None, None),
    ("5", 5, 5.0),
    ("4.7", 4, 4.7),
    ("-4.7", -4, -4.7),
    ('"4.7"', None, 4.7),
    ('"1,000,000+"', 1000000, 1000000.0),
    ('" 12 "', 12, 12.0),
    ('" 1,000+ "', 1000, 1000.0),
    ('"4,5"', 45, 45.0),
    ('"1e+3"', None, 1000.0),
    ('"+"', None, None),
    ('"$4.99"', None, None),
    ('"1d"', None, None),
    ('"0x10"', None, None),
    ('"nan"', None, None),
    ('"inf"', None, None),
    ('"1_000"', None, None),
    ('"many"', None, None),
    ('""', None, None),
    ('"\\u00a012\\u3000"', 12, 12.0),
    ("[1]", None, None),
    ('{"a": 1}', None, None),
    ("1e3", 1000, 1000.0),
    ("123456789012345678901234", None, 1.2345678901234568e23),
    ("9223372036854775807", 9223372036854775807, 9.223372036854776e18),
    ("0", 0, 0.0),
    ('"6"', 6, 6.0),
    ('"-3"', -3, -3.0),
    ('".5"', None, 0.5),
]


@pytest.fixture(scope="module")
def value_rows(spark):
    return spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(VALUE_CASES)], "i int, text string")


def test_integer_and_float_rules(spark, value_rows):
    got = {
        r["i"]: (r["as_int"], r["as_float"])
        for r in value_rows.select(
            "i",
            int_from_json_text(F.col("text")).alias("as_int"),
            float_from_json_text(F.col("text")).alias("as_float"),
        ).collect()
    }
    for i, (text, want_int, want_float) in enumerate(VALUE_CASES):
        assert got[i] == (want_int, want_float), text


# JSON value of a review's time -> normalized text.
TIME_CASES = [
    ("null", None),
    ('""', None),
    ("0", None),
    ("0.0", None),
    ("false", None),
    ("[]", None),
    ("{}", None),
    ('"2026-01-01"', "2026-01-01 00:00:00"),
    ('"2026-01-01 10:20:30"', "2026-01-01 10:20:30"),
    ('"2026-01-01T10:00:00.987Z"', "2026-01-01 10:00:00"),
    ('"2026-01-01T23:30:00-05:00"', "2026-01-01 23:30:00"),
    ('"2026-01-01T23:30:00+14:00"', "2026-01-01 23:30:00"),
    ('"2026-02-30"', "2026-02-30"),
    ('"2026-02-30 10:00:00"', "2026-02-30 10:00:00"),
    ('"2026-01-01 25:00:00"', "2026-01-01 25:00:00"),
    ('"2026-01-01 10:00:60"', "2026-01-01 10:00:60"),
    ('"2026"', "2026"),
    ('"2026-1-5"', "2026-1-5"),
    ('"junk"', "junk"),
    ('" 2026-01-01"', " 2026-01-01"),
    ('"2026-01-01T10:00:00+24:00"', "2026-01-01T10:00:00+24:00"),
    ("1700000000", "1700000000"),
    ("true", "true"),
    ("[1]", "[1]"),
]


def test_time_rule(spark):
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIME_CASES)], "i int, text string")
    got = {
        r["i"]: r["at"]
        for r in rows.select("i", normalize_timestamp_value(F.try_parse_json("text")).alias("at")).collect()
    }
    for i, (text, want) in enumerate(TIME_CASES):
        assert got[i] == want, text


def test_wall_clock_only_takes_the_exact_form(spark):
    cases = ["2026-01-01 10:00:00", "2026-01-01T10:00:00", "2026-01-01", "2026-02-30 10:00:00", "junk", None]
    rows = spark.createDataFrame([(c,) for c in cases], "at string")
    got = [r["ts"] for r in rows.select(wall_clock_timestamp(F.col("at")).alias("ts")).collect()]
    assert [g is not None for g in got] == [True, False, False, False, False, False]


def test_rounding_is_half_even_on_the_double(spark):
    # 3.545 and 1.105 are stored just below their decimal text.
    rows = spark.createDataFrame([(3.545, 2), (1.105, 2), (0.125, 2), (2.5, 0), (3.5, 0), (1.0005, 3)], "x double, d int")
    got = [r[0] for r in rows.select(*[round_half_even(F.col("x"), d).alias(f"r{d}") for d in (0, 2, 3)]).collect()]
    assert got[0] == 4.0 and got[1] == 1.0
    two = [r["r"] for r in rows.select(round_half_even(F.col("x"), 2).alias("r")).collect()]
    assert two[:3] == [3.54, 1.1, 0.12]
    zero = [r["r"] for r in rows.select(round_half_even(F.col("x"), 0).alias("r")).collect()]
    assert zero[3:5] == [2.0, 4.0]


def test_strip_and_labels(spark):
    rows = spark.createDataFrame(
        [("　 x\u0085 ", "n", "a"), ("\t\n", "", "b"), (None, None, "c")], "t string, name string, id string"
    )
    got = rows.select(F.length(strip_ws(F.col("t"))).alias("len"), display_label(F.col("name"), F.col("id")).alias("label")).collect()
    assert [(r["len"], r["label"]) for r in got] == [(1, "n"), (0, "b"), (None, "c")]


def _lines(spark, texts):
    rows = [(i + 1, 7, "app", 1, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "src_seq long, crawl_id long, appId string, page int, fetched_at timestamp, line string")


def test_line_classification(spark):
    # Lines made up for the test: blanks, objects, and text that is not one object.
    texts = [
        "",
        "   ",
        "　\t",
        '{"reviewId": "r1", "score": 5, "appId": "other"}',
        '  {"reviewId": "r2", "thumbsUpCount": NaN} ',
        '{"reviewId": "r3", "score": Infinity}',
        '{"reviewId": "r4", "content": "NaN, NaN: Infinity", "score": "4"}',
        '{"reviewId": "r5", "score": 1',
        "42",
        '"just text"',
        "[1, 2]",
        "null",
        '{"reviewId": "r6"} trailing',
        '{"reviewId": "r7"}{"reviewId": "r8"}',
        '{"reviewId": "r9"},{"reviewId": "r10"}',
        "{'reviewId': 'r11'}",
        '{"reviewId": "r12", "score": -NaN}',
        '{"reviewId": "r13", "reviewId": "r13b"}',
    ]
    lines = _lines(spark, texts)
    parsed = review_lines.parse_review_lines(lines)
    bad = review_lines.quarantine_bad_lines(lines)
    ids = sorted(r["reviewId"] for r in parsed.collect())
    assert ids == ["r1", "r13b", "r2", "r3", "r4"]
    assert sorted(r["src_seq"] for r in bad.collect()) == [8, 9, 10, 11, 12, 13, 14, 15, 16, 17]
    by_id = {r["reviewId"]: r for r in parsed.collect()}
    assert by_id["r1"]["appId"] == "app"
    assert json.loads(by_id["r2"]["thumbsUpCount"].toJson()) is None
    assert by_id["r4"]["content"] == "NaN, NaN: Infinity"
    assert by_id["r4"]["score"].toPython() == "4"


def test_latest_titles_and_name_lookup(spark):
    apps = spark.createDataFrame(
        [(1, "a", "Old"), (2, "a", "New"), (3, "b", "Beta"), (4, "b", None), (5, "", "Ghost"), (6, None, "Nobody"), (7, "a ", "Padded")],
        "src_seq long, appId string, title string",
    )
    titles = {r["appId"]: r["title"] for r in cleaning.latest_app_titles(apps).collect()}
    assert titles == {"a": "New", "b": None, "a ": "Padded"}
    reviews = spark.createDataFrame([(1, "a"), (2, "b"), (3, ""), (4, "zzz"), (5, None), (6, "A")], "src_seq long, app_id string")
    named = {r["src_seq"]: r["app_name"] for r in cleaning.attach_app_name(reviews, cleaning.latest_app_titles(apps)).collect()}
    assert named == {1: "New", 2: None, 3: None, 4: None, 5: None, 6: None}


KPI_INPUT = [
    (1, "a", None, 5, "  good  ", 0, "2026-01-01 23:00:00"),
    (2, "a", "Alpha", 1, "", 1, "2026-01-02 12:00:00"),
    (3, "a", "Alpha2", None, None, 4, "2026-01-03 01:00:00"),
    (4, "a", "Alpha", 2, "bad\n", 9, "junk"),
    (5, "b", "beta", 4, "ok", None, "2026-01-01 23:00:00"),
    (6, "b", "beta", 4, "a\U0001F600", 3, "2026-01-02 01:00:00"),
    (7, "c", "Zed", None, "N/A", 2, None),
    (8, None, None, 3, "x", 0, "2026-01-02 08:00:00"),
]
KPI_SCHEMA = (
    "src_seq long, app_id string, app_name string, score long, content string, thumbsUpCount long, at string"
)


def test_kpi_fixture(spark):
    prepared = prepare.prepare_reviews(spark.createDataFrame(KPI_INPUT, KPI_SCHEMA))
    got = {r[0]: tuple(r) for r in as_rows(kpis.app_kpis(prepared), kpis.APP_KPI_COLUMNS)}
    assert got["a"] == ("a", "Alpha", 4, 2.0, 50.0, "2026-01-01", "2026-01-03", 14, 3.5, 4, 1.8, 50.0, 1.7, 4.0)
    assert got["c"] == ("c", "Zed", 1, 0.0, 0.0, None, None, 2, 2.0, 2, 0.0, 100.0, 0.0, 0.0)
    assert got["b"] == ("b", "beta", 2, 4.0, 0.0, "2026-01-01", "2026-01-02", 3, 1.5, 3, 2.0, 0.0, 0.0, 2.0)
    assert got[None] == (None, None, 1, 3.0, 0.0, "2026-01-02", "2026-01-02", 0, 0.0, 0, 1.0, 0.0, 0.0, 1.0)
    daily = sorted(as_rows(kpis.daily_kpis(prepared)))
    assert daily == [("2026-01-01", 2, 4.5), ("2026-01-02", 3, 2.6667), ("2026-01-03", 1, 0.0)]
    order = [r["app_id"] for r in kpis.sort_app_kpis(kpis.app_kpis(prepared)).collect()]
    assert order == ["a", "c", "b", None]


def test_upper_median_and_deviation_edges(spark):
    rows = [(i, "two", None, 1, "x", t, "2026-01-01 00:00:00") for i, t in enumerate([1, 5])]
    rows += [(10 + i, "three", None, s, "x", t, "2026-01-01 00:00:00") for i, (s, t) in enumerate([(1, 1), (5, 2), (5, 9)])]
    rows += [(20, "one", None, None, "x", 7, None)]
    prepared = prepare.prepare_reviews(spark.createDataFrame(rows, KPI_SCHEMA))
    med = {r["app_id"]: r["median_thumbs_up"] for r in kpis.median_thumbs_up(prepared).collect()}
    assert med == {"two": 5, "three": 2, "one": 7}
    std = {r["app_id"]: (r["rated_reviews"], r["rating_std_dev"]) for r in kpis.rating_std_dev(prepared).collect()}
    assert std == {"two": (2, 0.0), "three": (3, 1.886), "one": (0, 0.0)}


def test_no_dated_review_gives_an_empty_daily_table(spark):
    rows = [(1, "a", "A", 5, "x", 0, "junk"), (2, "a", "A", 4, "y", 1, None)]
    daily = kpis.daily_kpis(prepare.prepare_reviews(spark.createDataFrame(rows, KPI_SCHEMA)))
    assert daily.columns == ["date", "daily_reviews", "daily_avg_rating"]
    assert daily.count() == 0


def test_prepare_folds_tokens_and_conforms_columns(spark):
    rows = spark.createDataFrame(
        [("NA", "None", " N/A", "-", "nan", "2026-01-01 00:00:00")], "app_id string, app_name string, content string, userName string, reviewId string, at string"
    )
    p = prepare.prepare_reviews(rows).collect()[0]
    assert p["app_id"] is None and p["app_name"] is None and p["reviewId"] is None
    assert p["content"] == " N/A" and p["content_length"] == 3 and p["userName"] == "-"
    assert p["score"] is None and p["thumbsUpCount"] == 0 and p["at_dt"] is not None


def test_reply_activity_edges(spark):
    # Made-up reviews and developer replies.
    rows = [
        (1, "a", "A", 5, "x", 0, "2026-01-01 10:00:00", "Thanks!", "2026-01-03 09:00:00"),
        (2, "a", "A", 4, "x", 0, "2026-01-01 10:00:00", "   ", "2026-01-02 10:00:00"),
        (3, "a", "A", 3, "x", 0, "2026-01-05 10:00:00", "Sorry", "2026-01-05 09:00:00"),
        (4, "a", "A", 2, "x", 0, "2026-01-01 10:00:00", "N/A", None),
        (5, "a", "A", 1, "x", 0, "2026-01-01 10:00:00", "Fixed", "2026-01-11T10:00:00Z"),
        (6, "b", "B", 1, "x", 0, None, "Hi", "2026-01-01 10:00:00"),
    ]
    clean = spark.createDataFrame(
        rows,
        "src_seq long, app_id string, app_name string, score long, content string, thumbsUpCount long, at string, replyContent string, repliedAt string",
    )
    got = {r["app_id"]: tuple(r) for r in trends.reply_activity(trends.reply_rows(clean)).collect()}
    assert got["a"] == ("a", 5, 3, 60.0, 10)
    assert got["b"] == ("b", 1, 1, 100.0, None)


def test_lines_and_values_with_trailing_parts(spark):
    """Made-up lines and values that are right but for what follows them."""
    from storepulse.functions.timestamps import normalize_time_text, wall_clock_timestamp
    from storepulse.functions.values import count_from_text, float_from_json_text
    from storepulse.sources.review_lines import parse_review_lines, quarantine_bad_lines

    texts = ['{"score":1}', '{"score":1}],[{"score":2}', '{"score":1} {}', '{"score":NaN}', '{"score":1', "[1]", "7", "", '{"score":1},']
    schema = "src_seq long, crawl_id long, appId string, page int, fetched_at timestamp, line string"
    lines = spark.createDataFrame([(i, 1, "a", 1, None, x) for i, x in enumerate(texts)], schema)
    assert sorted(r.src_seq for r in parse_review_lines(lines).collect()) == [0, 3]
    assert sorted(r.src_seq for r in quarantine_bad_lines(lines).collect()) == [1, 2, 4, 5, 6, 8]

    values = spark.createDataFrame([("2026-01-01 10:00:00\n", "4.7 junk", "9007199254740993", '"1E3"')], "at string, listed string, thumbs string, score string")
    row = values.select(
        normalize_time_text(F.col("at")).alias("at"), wall_clock_timestamp(F.col("at")).alias("clock"),
        float_from_json_text(F.col("listed")).alias("listed"), count_from_text(F.col("thumbs")).alias("thumbs"), float_from_json_text(F.col("score")).alias("score"),
    ).first()
    assert tuple(row) == (None, None, None, 9007199254740993, 1000.0)


def test_streams_only_the_named_table(spark, tmp_path):
    """A file whose name goes on after the table's is not landed."""
    import shutil

    from storepulse import jobs

    source = f"{landing('sf0.001')}/review_lines.parquet"
    for name in ("review_lines.parquet", "review_lines.parquet.old"):
        shutil.copy(source, tmp_path / name)
    expected = spark.read.parquet(source).where("trim(line) <> ''").count()
    assert jobs.land_reviews_incrementally(spark, str(tmp_path)).count() == expected
