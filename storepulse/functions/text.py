"""Text column expressions: Unicode-aware stripping, null tokens, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.constants import NULL_TOKENS, UNICODE_WHITESPACE


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim``
    only removes spaces)."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def is_blank(col: Column) -> Column:
    """True when the text is null or empty after stripping white space."""
    return F.coalesce(strip_ws(col) == F.lit(""), F.lit(True))


def fold_null_token(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the text equals one of the null tokens, exactly."""
    return F.when(~col.isin(*tokens), col)


def display_label(name: Column, app_id: Column) -> Column:
    """The name shown for an app: its name, or its ID when the name is
    null or empty."""
    return F.coalesce(F.nullif(name, F.lit("")), app_id)


def count_caption(count: Column) -> Column:
    """Caption of the volume board, e.g. ``'1000 reviews'``."""
    return F.format_string("%d reviews", count)
