"""Review times: ISO text normalized to wall-clock text, and parsing of that
text into ``TIMESTAMP_NTZ`` without any zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.values import variant_kind

# ISO 8601 date (group 1), optionally followed by 'T' or ' ' and a time (group 2) of
# hours, minutes and seconds, with a fraction if it has seconds, and by 'Z' or an offset.
# Separators stand everywhere in a date or time, or nowhere.
ISO_DATE_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"
    r"(?:[T ]((?:[0-9]{2}:[0-9]{2}:[0-9]{2}|[0-9]{6})(?:[.,][0-9]+)?|[0-9]{2}(?::?[0-9]{2})?)"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?)?\z"
)
# Year, week and day of an ISO week date, and what follows it.
ISO_WEEK_DATE = r"^([0-9]{4})(?:-W([0-9]{2})(?:-([1-7]))?|W([0-9]{2})([1-7])?)((?:[T ].*)?)\z"
# Exactly 'yyyy-MM-dd HH:mm:ss'.
WALL_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _real_time(text: Column) -> Column:
    """True when wall-clock text names a real calendar time from year 1 on
    (so not 2026-02-30 or 25:00:00); the cast ignores the session zone."""
    return ~text.startswith("0000") & text.try_cast("timestamp_ntz").isNotNull()


def _calendar_text(text: Column) -> Column:
    """A week date as ``yyyy-MM-dd`` (without a day, its Monday) with what follows it, and null if
    the year has no such week; any other text as it is."""
    part = lambda *groups: F.concat(*[F.regexp_extract(text, ISO_WEEK_DATE, i) for i in groups])
    year, week = part(1), part(2, 4).try_cast("int")
    day = F.coalesce(part(3, 5).try_cast("int"), F.lit(1))
    # The fourth of January always lies in the first week.
    fourth = F.concat(year, F.lit("-01-04")).try_cast("date")
    date = F.date_add(fourth, (week - 1) * 7 + day - 1 - F.weekday(fourth))
    real = (week > 0) & (F.extract(F.lit("YEAROFWEEK"), date) == year.try_cast("int")) & (F.year(date) < 10000)
    return F.when(text.rlike(ISO_WEEK_DATE), F.when(real, F.concat(date.cast("string"), part(6)))).otherwise(text)


def normalize_time_text(text: Column) -> Column:
    """ISO date or date-time text as ``yyyy-MM-dd HH:mm:ss`` on its own wall
    clock (fraction and offset dropped, not converted; what is missing of the time is
    zero); null when the text is not a valid ISO time."""
    text = _calendar_text(text)
    digits = F.regexp_replace(F.regexp_replace(text, ISO_DATE_TIME, "$1$2"), "[^0-9]", "")
    clock = F.regexp_replace(F.rpad(digits, 14, "0"), "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:$6")
    return F.when(text.rlike(ISO_DATE_TIME) & _real_time(clock), clock)


def normalize_timestamp_value(v: Column) -> Column:
    """The review time rule over a JSON value.

    null, '', 0, false, [] and {} give null. A valid ISO string gives its
    wall-clock text; any other string passes through unchanged. Any other
    value gives its JSON text.
    """
    kind = variant_kind(v)
    text = F.variant_get(v, "$", "string")
    json_text = F.to_json(v)
    is_number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(kind == "STRING", F.when(text != "", F.coalesce(normalize_time_text(text), text)))
        .when(kind == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), F.lit("true")))
        .when(is_number, F.when(F.try_variant_get(v, "$", "double") != 0, json_text))
        .otherwise(F.when(~json_text.isin("[]", "{}"), json_text))
    )


def wall_clock_timestamp(text: Column) -> Column:
    """``TIMESTAMP_NTZ`` from text in exactly ``yyyy-MM-dd HH:mm:ss`` form,
    null for any other text or an impossible calendar time."""
    return F.when(text.rlike(WALL_CLOCK_TEXT) & ~text.startswith("0000"), text.try_cast("timestamp_ntz"))


def whole_days_between(first: Column, last: Column) -> Column:
    """Whole 24-hour periods from ``first`` to ``last``."""
    return F.timestamp_diff("DAY", first, last)
