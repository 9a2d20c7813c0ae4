"""Rounding of KPI doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Scale by ``10**digits``, round half to even, and scale back, all in
    doubles.

    This is the rounding of NumPy and pandas. Spark's ``round`` rounds half
    up and ``bround`` rounds the decimal text of the double, so both differ
    from it on values such as 3.545 (a double just below 3.545).
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
