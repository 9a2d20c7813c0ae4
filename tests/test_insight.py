"""Star estimates from text, fetched stretches of time and competing apps, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from storepulse.operators.competitors import app_competitors
from storepulse.operators.contradictions import stars_against_text
from storepulse.operators.coverage import review_coverage


def _estimates(spark, reviews):
    rows = [(i, "a", float(score), text, len(text)) for i, (score, text) in enumerate(reviews)]
    found = stars_against_text(spark.createDataFrame(rows, "src_seq long, app_id string, score double, content string, content_length int"), hashes=2**14)
    return {r.src_seq: r for r in found.collect()}


def _loss(found):
    return -sum(math.log(1 - r.contradiction) for r in found.values()) / len(found)


def test_text_that_tells_low_reviews_apart(spark):
    """Random words, and one word in all low reviews alone. Then the stars of one text are turned round."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    text = lambda: " ".join(draw.choices(vocabulary, k=draw.randint(3, 30)))
    reviews = [(1, f"{text()} Crashes! {text()}") if i % 20 == 0 else (5, text()) for i in range(1000)]
    found = _estimates(spark, reviews)
    right = sum(r.contradiction < 0.5 for r in found.values())
    assert len(found) == 1000 and right >= 950
    repeated = [(5, "nice crashes")] * 30
    before, after = _estimates(spark, reviews + repeated), _estimates(spark, reviews + [(1, t) for _, t in repeated])
    own = {before[i].low_probability for i in range(1000, 1030)}
    assert len(own) == 1 and math.isclose(own.pop(), after[1000].low_probability, rel_tol=1e-6)


def test_text_that_says_nothing_costs_little(spark):
    draw = random.Random(6)
    reviews = [(1 if i < 50 else 4, " ".join(draw.choices([f"w{i}" for i in range(500)], k=12))) for i in range(1000)]
    share = 0.05
    assert _loss(_estimates(spark, reviews)) <= 1.05 * -(share * math.log(share) + (1 - share) * math.log(1 - share))


def test_reviews_without_low_ones_or_text(spark):
    found = _estimates(spark, [(5, "good"), (4, "fine"), (3, "")])
    assert set(found) == {0, 1} and all(0 < r.low_probability < 1 for r in found.values())
    assert _estimates(spark, []) == {}


def test_stars_after_observed_metrics(spark):
    """Estimates also work in a session in which a query has observed metrics before."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    found = _estimates(spark, [(1, f"bad thing {i}") if i % 2 else (5, f"good thing {i}") for i in range(60)])
    assert seen.get == {"n": 3} and len(found) == 60
    assert all(r.contradiction < 0.5 for r in found.values())


def test_fetched_stretches_join_where_they_touch(spark):
    day = lambda d: dt.datetime(2026, 5, d)
    # App, crawl, fetch and review time; crawl 5 has only a review dated after it, crawl 6 none.
    rows = [("a", 1, day(9), day(5)), ("a", 1, day(10), day(7)), ("a", 2, day(12), day(9)), ("a", 3, day(20), day(13)), ("a", 4, day(19), day(14)),
            ("a", 5, day(25), day(26)), ("a", 6, day(28), None), ("A", 1, day(3), day(3)), ("a", 2, day(12), day(9))]
    lines = spark.createDataFrame(rows, "appId string, crawl_id long, fetched_at timestamp, at_dt timestamp_ntz")
    got = sorted(tuple(r) for r in review_coverage(lines, lines).collect())
    assert got == [("A", 1, day(3), day(3), 1), ("a", 1, day(5), day(12), 2), ("a", 2, day(13), day(20), 2)]


def test_competitors_of_equal_overlap_follow_code_points(spark):
    searches = {1: "abc", 2: "ab", 3: "ac", 4: "d", 5: "aab"}
    hits = spark.createDataFrame([(q, app) for q, apps in searches.items() for app in [*apps, None]], "query_id long, appId string")
    kpis = spark.createDataFrame([("b", 4.5, 7), (None, 1.0, 9)], "app_id string, avg_rating double, reviews_count long")
    got = {(r.appId, r["rank"]): (r.competitor_id, r.shared_searches, r.overlap, r.competitor_reviews_count) for r in app_competitors(hits, kpis, k=2).collect()}
    assert got == {
        ("a", 1): ("b", 3, 0.75, 7), ("a", 2): ("c", 2, 0.5, None), ("b", 1): ("a", 3, 0.75, None),
        ("b", 2): ("c", 1, 0.25, None), ("c", 1): ("a", 2, 0.5, None), ("c", 2): ("b", 1, 0.25, 7),
    }
