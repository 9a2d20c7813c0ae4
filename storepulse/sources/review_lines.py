"""Reading landed review lines: one JSON object per line.

Each line is stripped of Unicode white space and parsed once with a declared
schema (``from_json``), never by inference. The fields whose JSON type varies
(``score``, ``thumbsUpCount``, ``at``) are read as VARIANT, so that the
cleaning rules can tell ``4.7`` from ``"4.7"``. A line counts as a review
only when it holds exactly one JSON object; a bare ``NaN`` inside it is a
number, as in Python's JSON reader, and becomes a JSON null.

Blank lines are skipped. Every other line that is not one object is a bad
line: :func:`quarantine_bad_lines` returns those, and together with
:func:`parse_review_lines` they cover every non-blank line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import strip_ws
from storepulse.functions.values import nan_to_null
from storepulse.sources.landing import spread

# Marks the end of a line where it is read as the first element of an array.
END_MARK = "_end_of_line"

# Keys read from each review object; all other keys are dropped.
REVIEW_OBJECT_SCHEMA = (
    "ARRAY<STRUCT<reviewId: STRING, userName: STRING, content: STRING, score: VARIANT, "
    "thumbsUpCount: VARIANT, at: VARIANT, replyContent: STRING, repliedAt: STRING, "
    f"appVersion: STRING, {END_MARK}: STRING>>"
)

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_blank``, ``_is_object`` and the parsed ``_doc`` struct.

    A line is parsed once, as an array of itself and an end mark: only one
    whole object gives two elements with the mark as the second.
    """
    checked = lines.withColumn("_text", strip_ws(F.coalesce(F.col("line"), F.lit(""))))
    marked = F.concat(F.lit("["), F.col("_text"), F.lit(f',{{"{END_MARK}":"1"}}]'))
    checked = checked.withColumn("_parsed", F.from_json(marked, REVIEW_OBJECT_SCHEMA, JSON_OPTIONS))
    t, parsed = F.col("_text"), F.col("_parsed")
    is_object = t.startswith("{") & t.endswith("}") & (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[END_MARK] == "1")
    return checked.withColumns(
        {"_doc": F.get(parsed, F.lit(0)), "_blank": t == "", "_is_object": F.coalesce(is_object, F.lit(False))}
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """One row per line holding one JSON object, stamped with the line's own
    ``appId`` (an ``appId`` key inside the object is ignored)."""
    return _rows_of_lines(lines, F.col("_is_object"))


def parse_all_lines(lines: DataFrame) -> DataFrame:
    """One row per line that is not blank, as in :func:`parse_review_lines`. Lines that are not
    one JSON object stand in ``bad_line`` and have no review fields. For jobs that need
    both kinds and write them once."""
    return _rows_of_lines(lines, ~F.col("_blank"), F.when(~F.col("_is_object"), F.col("line")).alias("bad_line"))


def _rows_of_lines(lines: DataFrame, keep: Column, *more: Column) -> DataFrame:
    """Each line yields zero or one row through a generator, so the JSON is parsed once
    per line and later filters on review fields are not pushed into (and repeated by) the
    parsing projection."""
    doc = F.when(F.col("_is_object"), F.col("_doc"))
    has_nan = F.col("_text").contains("NaN")

    def variant_field(name: str) -> Column:
        return F.when(has_nan, nan_to_null(doc[name])).otherwise(doc[name]).alias(name)

    review = F.struct(
        doc["reviewId"].alias("reviewId"),
        doc["userName"].alias("userName"),
        doc["content"].alias("content"),
        variant_field("score"),
        variant_field("thumbsUpCount"),
        variant_field("at"),
        doc["replyContent"].alias("replyContent"),
        doc["repliedAt"].alias("repliedAt"),
        doc["appVersion"].alias("appVersion"),
        *more,
    )
    zero_or_one = F.filter(F.array(review), lambda _: keep)
    return classify_lines(spread(lines)).select(
        "src_seq", "crawl_id", "page", "fetched_at", "appId", F.inline(zero_or_one)
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object: truncated text, bare
    scalars, arrays, or an object followed by more text."""
    return (
        classify_lines(spread(lines))
        .where(~F.col("_blank") & ~F.col("_is_object"))
        .select("src_seq", "crawl_id", "appId", "page", "line")
    )


# DuckDB statements over the landed ``review_lines`` table, for checking the
# jobs above. ``REVIEW_OBJECTS_CTE`` keeps each non-blank line that is one
# JSON object, with the object as ``j``.
SQL_WHITESPACE = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)"
    "||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)"
    "||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)"
    "||chr(8239)||chr(8287)||chr(12288)"
)
LINE_CHECKS_CTE = f"""
line_checks AS (
    SELECT src_seq, crawl_id, appId, page, fetched_at, line,
           trim(coalesce(line, ''), {SQL_WHITESPACE}) AS t
    FROM review_lines
),
classified_lines AS (
    SELECT *, t = '' AS is_blank,
           coalesce(t <> '' AND json_valid(t) AND json_type(TRY_CAST(t AS JSON)) = 'OBJECT', false) AS is_object
    FROM line_checks
),
review_objects AS (
    SELECT src_seq, crawl_id, appId, page, fetched_at, TRY_CAST(t AS JSON) AS j
    FROM classified_lines WHERE is_object
)"""

QUARANTINE_BAD_LINES_SQL = (
    "WITH "
    + LINE_CHECKS_CTE
    + """
SELECT src_seq, crawl_id, appId, page, line
FROM classified_lines WHERE NOT is_blank AND NOT is_object"""
)
