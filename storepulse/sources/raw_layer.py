"""The raw layer as JSON Lines: whole objects, with everything that the store returned.

Reviews keep all their keys, unknown and nested ones too; only ``appId`` is set to the app
that the line was fetched for. Objects are rewritten by way of VARIANT values, so that each
key stands once in a written object, with the last value it had.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.text import strip_ws
from storepulse.functions.values import json_value_of_text, variant_kind
from storepulse.session import checkpoint_root
from storepulse.sources.jsonl import read_jsonl_lines
from storepulse.sources.review_lines import JSON_OPTIONS, classify_lines
from storepulse.sources.landing import spread

APPS, REVIEWS = "apps", "reviews"
# Listing columns that hold the JSON text of a value.
JSON_TEXT_COLUMNS = ["score", "ratings", "installs", "price"]
# Columns that the landing adds to each listing.
LANDING_COLUMNS = ["src_seq", "fetched_at"]
# Everything up to a bare NaN or infinity, strings as a whole, and that number.
_NOT_A_NUMBER = r'\G((?:[^"NI+-]++|"(?:[^"\\]++|\\.)*+"|(?!NaN|[+-]?Infinity)[NI+-])*+)(?:NaN|[+-]?Infinity)'


@contextmanager
def repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Within the block, objects may repeat keys: the last value counts."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _review_objects(lines: DataFrame) -> DataFrame:
    """``src_seq``, ``appId`` and the stripped text of every line that is one JSON object."""
    return classify_lines(spread(lines)).where("_is_object").select("src_seq", "appId", F.col("_text").alias("text"))


def review_records(lines: DataFrame) -> DataFrame:
    """``src_seq`` and the whole object of each review line as JSON text, with the line's own app.
    Bare NaN and infinities become null."""
    text = F.col("text")
    text = F.when(text.rlike("NaN|Infinity"), F.regexp_replace(text, _NOT_A_NUMBER, "$1null")).otherwise(text)
    inside = strip_ws(F.substring(text, F.lit(2), F.length(text) - 2))
    app = F.to_json(F.struct("appId"), {"ignoreNullFields": "false"})
    whole = F.when(inside == "", app).otherwise(F.concat(F.lit("{"), inside, F.lit(","), F.substring(app, 2, 1 << 30)))
    return _review_objects(lines).select("src_seq", F.to_json(F.parse_json(whole)).alias("value"))


def listing_records(listings: DataFrame) -> DataFrame:
    """``src_seq`` and each listing as JSON text, nulls included. Columns of JSON text hold its value,
    or null where it has none."""
    columns = [json_value_of_text(F.col(c)).alias(c) if c in JSON_TEXT_COLUMNS else F.col(c) for c in listings.columns if c not in LANDING_COLUMNS]
    return listings.select("src_seq", F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("value"))


def write_raw_jsonl(listings: DataFrame, lines: DataFrame, out_dir: str) -> None:
    """Writes the ``apps`` and ``reviews`` file sets under ``out_dir``, each in arrival order."""
    with repeated_keys(listings.sparkSession):
        for name, records in ((APPS, listing_records(listings)), (REVIEWS, review_records(lines))):
            records.orderBy("src_seq").select("value").write.text(f"{out_dir}/{name}")


def read_raw_jsonl(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every written line: its ``file`` set, ``position`` there from 1 on, ``appId`` and ``record``."""
    record = F.parse_json("line")
    sets = [
        read_jsonl_lines(spark, f"{out_dir}/{name}").select(
            F.lit(name).alias("file"), F.col("src_seq").alias("position"), F.variant_get(record, "$.appId", "string").alias("appId"), record.alias("record")
        )
        for name in (APPS, REVIEWS)
    ]
    return sets[0].unionByName(sets[1])


_KINDS = ["missing", "strings", "numbers", "booleans", "arrays", "objects"]


def _kind(value: Column) -> Column:
    """The plural name of a JSON value's type."""
    name = F.regexp_extract(variant_kind(value), "^[A-Z]+", 0)
    named = {"VOID": "missing", "STRING": "strings", "BOOLEAN": "booleans", "ARRAY": "arrays", "OBJECT": "objects"}
    kind = F.lit("numbers")
    for type_name, plural in named.items():
        kind = F.when(name == type_name, plural).otherwise(kind)
    return F.when(value.isNull(), "missing").otherwise(kind)


def _last_of_each_key(entries: Column) -> Column:
    """Entries of an object without those whose key comes again."""
    keys = F.transform(entries, lambda x: x["key"])
    later = lambda x, i: F.array_contains(F.slice(keys, i + 2, F.size(keys)), x["key"])
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(F.filter(entries, lambda x, i: ~later(x, i)))


def profile_raw_fields(listings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per source (``apps``, ``reviews``) and top-level field: ``records`` of the source, and how many of them
    lack the field or hold null, a string, number, boolean, array or object in it."""
    spark = listings.sparkSession
    checkpoint_root(spark)
    whole = F.from_json(F.concat(F.lit("["), F.col("text"), F.lit("]")), "array<map<string, variant>>", JSON_OPTIONS)
    # The empty field stands for the object itself, so that one pass counts both.
    fields = F.transform(_last_of_each_key(F.map_entries(F.get(whole, F.lit(0)))), lambda x: F.struct(x["key"].alias("field"), _kind(x["value"]).alias("kind")))
    own = F.struct(F.lit(None).cast("string").alias("field"), F.lit("records").alias("kind"))
    reviews = _review_objects(lines).select(F.lit(REVIEWS).alias("source"), F.inline(F.concat(F.array(own), F.coalesce(fields, F.array()))))

    types = dict(listings.dtypes)
    plain = {"string": "strings", "boolean": "booleans", "array": "arrays", "struct": "objects", "map": "objects"}

    def listed(name: str) -> Column:
        column = F.col(name)
        if name in JSON_TEXT_COLUMNS:
            # As in the review lines, a bare NaN is a number.
            bare = F.trim(column).isin("NaN", "Infinity", "-Infinity")
            value = json_value_of_text(column)
            kind = F.when(column.isNull(), "missing").when(bare, "numbers").when(value.isNull(), "strings").otherwise(_kind(value))
        else:
            kind = F.when(column.isNull(), "missing").otherwise(plain.get(types[name].split("<")[0], "numbers"))
        return F.struct(F.lit(name).alias("field"), kind.alias("kind"))

    names = [c for c in listings.columns if c not in LANDING_COLUMNS]
    apps = listings.select(F.lit(APPS).alias("source"), F.inline(F.array(own, *map(listed, names))))
    with repeated_keys(spark):
        counts = reviews.unionByName(apps).groupBy("source", "field", "kind").count().checkpoint()
    records = counts.where("kind = 'records'").select("source", F.col("count").alias("records"))
    by_kind = counts.where("kind <> 'records'").groupBy("source", "field").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("count"))), F.lit(0)).alias(k) for k in _KINDS[1:]]
    )
    found = sum((F.col(k) for k in _KINDS[1:]), F.lit(0))
    return by_kind.join(records, "source").select("source", "field", "records", (F.col("records") - found).alias("missing"), *_KINDS[1:])
