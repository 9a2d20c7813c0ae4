"""Review KPIs from counts of values, which reviews can be taken out of again.

A sum can be corrected when a review changes, a minimum or a median can't. So what is
kept of the reviews is how many of them have each value of each measure, per app and per
day. A new version of a review adds one to its own values and takes one from those of the
version it replaces; all KPIs follow from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.constants import LOW_RATING_MAX, RATING_DIGITS
from storepulse.functions.rounding import round_half_even
from storepulse.functions.text import fold_null_token
from storepulse.operators.kpis import rounded_app_kpis
from storepulse.operators.prepare import prepare_reviews

VALUE_COUNTS_SCHEMA = "app_id string, listing_id string, measure string, value long, n long"
DAY_COUNTS_SCHEMA = "date string, stars long, n long"
_START = "timestamp_ntz'1970-01-01 00:00:00'"


def signed_measures(added: DataFrame, removed: DataFrame) -> DataFrame:
    """The measures of clean reviews that come and of those that go, with ``sign`` 1 and -1."""
    both = added.withColumn("sign", F.lit(1)).unionByName(removed.withColumn("sign", F.lit(-1)))
    kept = both.withColumns({"listing_id": F.col("app_id"), "stars": F.col("score")})
    prepared = prepare_reviews(kept, passthrough=("listing_id", "stars", "sign"))
    return prepared.select("app_id", "listing_id", "stars", "thumbsUpCount", "content_length", "at_dt", "src_seq", "sign")


def value_counts(signed: DataFrame) -> DataFrame:
    """Changes of the counts per app, measure and value. The arrival of reviews matters
    only for those without an app, which may have different names."""
    seconds = F.timestamp_diff("SECOND", F.expr(_START), F.col("at_dt"))
    values = {"stars": F.col("stars"), "thumbs": F.col("thumbsUpCount"), "length": F.col("content_length"), "time": seconds, "arrival": F.col("src_seq")}
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("long").alias("value")) for name, value in values.items()])
    pairs = F.filter(pairs, lambda x: (x["measure"] != "arrival") | F.col("app_id").isNull())
    rows = signed.select("app_id", "listing_id", "sign", F.inline(pairs))
    return rows.groupBy("app_id", "listing_id", "measure", "value").agg(F.sum("sign").alias("n")).where("n <> 0")


def day_counts(signed: DataFrame) -> DataFrame:
    """Changes of the counts per calendar date and stars; undated reviews are left out."""
    rows = signed.select(F.col("at_dt").cast("date").cast("string").alias("date"), "stars", "sign")
    return rows.groupBy("date", "stars").agg(F.sum("sign").alias("n")).where("n <> 0 and date is not null")


def summed(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored counts with changes applied; values that no review has any more go."""
    keys = [c for c in stored.columns if c != "n"]
    return stored.unionByName(changes).groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")


def app_kpis_of_counts(counts: DataFrame, titles: DataFrame, low_max: int = LOW_RATING_MAX) -> DataFrame:
    """The rows of :func:`storepulse.operators.kpis.app_kpis` for the reviews that were counted."""
    value, n = F.col("value"), F.col("n")
    app = Window.partitionBy("app_id", "measure")
    upto = app.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(value.cast("double") * n).over(app)
    ranked = counts.where(F.col("measure").isin("stars", "thumbs") & value.isNotNull()).withColumns(
        {"_running": F.sum("n").over(upto), "_total": F.sum("n").over(app), "_mean": total / F.sum("n").over(app)}
    )
    rest = counts.where(~F.col("measure").isin("stars", "thumbs"))
    rows = ranked.unionByName(rest, allowMissingColumns=True)

    def of(measure: str, x):
        return F.when(F.col("measure") == measure, x)

    per_listing = rows.groupBy("app_id", "listing_id").agg(
        F.sum(of("thumbs", n)).alias("n"),
        F.sum(of("stars", value.cast("double") * n)).alias("score_sum"),
        F.sum(of("stars", n)).alias("score_n"),
        F.sum(of("stars", n * F.pow(value - F.col("_mean"), F.lit(2.0)))).alias("score_spread"),
        F.sum(of("stars", F.when(value <= low_max, n))).alias("low_n"),
        F.sum(of("length", value * n)).alias("length_sum"),
        F.sum(of("length", F.when(value == 0, n))).alias("empty_n"),
        F.sum(of("thumbs", value.cast("decimal(19,0)") * n.cast("decimal(18,0)"))).alias("thumbs_sum"),
        F.min(of("thumbs", F.when(F.col("_running") > F.floor(F.col("_total") / 2), value))).alias("median_thumbs_up"),
        F.min(of("time", value)).alias("first_at"),
        F.max(of("time", value)).alias("last_at"),
        F.min(of("arrival", value)).alias("arrival"),
    )
    names = titles.select(F.col("appId").alias("listing_id"), fold_null_token(F.col("title")).alias("name"))
    named = F.when(F.col("name").isNotNull(), F.struct("arrival", "name"))
    sums = ["n", "score_sum", "score_n", "score_spread", "low_n", "length_sum", "empty_n", "thumbs_sum"]
    per_app = per_listing.join(names, "listing_id", "left").groupBy("app_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums],
        F.min("median_thumbs_up").alias("median_thumbs_up"),
        *[F.timestamp_add("SECOND", f(c), F.expr(_START)).alias(c) for f, c in ((F.min, "first_at"), (F.max, "last_at"))],
        F.min(named)["name"].alias("app_name"),
    )
    return rounded_app_kpis(per_app)


def daily_kpis_of_counts(counts: DataFrame) -> DataFrame:
    """The rows of :func:`storepulse.operators.kpis.daily_kpis` for the reviews that were counted."""
    total = F.coalesce(F.sum(F.col("stars").cast("double") * F.col("n")), F.lit(0.0))
    rating = round_half_even(total / F.sum("n"), RATING_DIGITS)
    return counts.groupBy("date").agg(F.sum("n").alias("daily_reviews"), rating.alias("daily_avg_rating"))
