"""Typed values out of mixed-type JSON fields.

Store records carry numbers as JSON numbers, as strings (``"1,000,000+"``),
as booleans or as nulls. The rules below turn such a VARIANT value into a
long or a double with built-in expressions only, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import strip_ws

# Text accepted by the integer rule: an optional minus and ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Text accepted by the float rule: plain decimal or exponent form.
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]-?[0-9]+)?\z"
# Text a CSV reader takes as a number (signs, padding and dots allowed).
NUMERIC_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"

_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOATING_TYPES = ("DOUBLE", "FLOAT")


def variant_kind(v: Column) -> Column:
    """The variant's type name, e.g. ``BIGINT``, ``DECIMAL(2,1)``,
    ``STRING``, ``BOOLEAN``, ``VOID``, ``ARRAY<...>`` or ``OBJECT<...>``."""
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL_TYPES, *_FLOATING_TYPES) | kind.startswith("DECIMAL")


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def _cleaned_text(v: Column) -> Column:
    """The string value with every ',' and '+' deleted, then stripped."""
    return strip_ws(F.translate(F.variant_get(v, "$", "string"), ",+", ""))


def int_from_variant(v: Column) -> Column:
    """Integer rule: null -> null; booleans -> 1/0; integers as they are;
    fractions truncated toward zero; NaN, infinities and values beyond 64
    bits -> null; strings lose ',' and '+', are stripped and must then be
    an optional '-' and ASCII digits; arrays and objects -> null."""
    kind = variant_kind(v)
    text = _cleaned_text(v)
    as_double = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("long"))
        .when(kind == "BOOLEAN", F.variant_get(v, "$", "boolean").cast("long"))
        .when(kind == "STRING", F.when(text.rlike(INTEGER_TEXT), text.try_cast("long")))
        .when(kind.isin(*_INTEGRAL_TYPES) | kind.startswith("DECIMAL"), F.try_variant_get(v, "$", "long"))
        .when(kind.isin(*_FLOATING_TYPES), _finite(as_double).try_cast("long"))
    )


def float_from_variant(v: Column) -> Column:
    """Float rule: null -> null; booleans -> 1.0/0.0; numbers as doubles,
    NaN and infinities -> null; strings lose ',' and '+', are stripped and
    must then be in plain decimal or exponent form; anything else -> null."""
    kind = variant_kind(v)
    text = _cleaned_text(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("double"))
        .when(kind == "BOOLEAN", F.variant_get(v, "$", "boolean").cast("long").cast("double"))
        .when(kind == "STRING", F.when(text.rlike(DECIMAL_TEXT), _finite(text.try_cast("double"))))
        .when(_is_number(kind), _finite(F.try_variant_get(v, "$", "double")))
    )


def json_value_of_text(text: Column) -> Column:
    """The one value that JSON text holds; null if more text follows it."""
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(F.try_variant_get(whole, "$[1]", "variant").isNull(), F.try_variant_get(whole, "$[0]", "variant"))


def int_from_json_text(text: Column) -> Column:
    """The integer rule applied to a column holding JSON text."""
    return int_from_variant(json_value_of_text(text))


def float_from_json_text(text: Column) -> Column:
    """The float rule applied to a column holding JSON text."""
    return float_from_variant(json_value_of_text(text))


def number_from_text(text: Column) -> Column:
    """A double from text as a CSV reader would take it; text that is not
    numeric, NaN and infinities give null."""
    return F.when(text.rlike(NUMERIC_TEXT), _finite(F.trim(text).try_cast("double")))


def count_from_text(text: Column) -> Column:
    """A long from numeric text: integers keep every digit, other numbers are cut
    toward zero."""
    whole = F.when(text.rlike(r"^\s*[-+]?[0-9]+\s*\z"), F.trim(text).try_cast("long"))
    return F.coalesce(whole, number_from_text(text).try_cast("long"))


def nan_to_null(v: Column) -> Column:
    """A variant holding a floating NaN becomes a JSON null; others pass."""
    is_nan = (variant_kind(v) == "DOUBLE") & F.isnan(F.try_variant_get(v, "$", "double"))
    return F.when(F.coalesce(is_nan, F.lit(False)), F.parse_json(F.lit("null"))).otherwise(v)
