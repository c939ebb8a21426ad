"""Metric expressions: currency units, activity tests and NULL-aware sums."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosschannel.functions import as_col

MICROS_PER_UNIT = 1_000_000


def micros_to_units(column) -> Column:
    """Cost in micros as currency units, a double; no rounding and no currency conversion."""
    return as_col(column) / F.lit(MICROS_PER_UNIT)


def null_to_zero(column) -> Column:
    """``column`` with NULL read as 0; the 0 takes the column's type."""
    c = as_col(column)
    return F.coalesce(c, F.lit(0).cast("bigint"))


def any_positive(metrics) -> Column:
    """True when any metric is above zero. NULL is never above zero."""
    return reduce(or_, [as_col(m) > 0 for m in metrics])


def month_start(column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(as_col(column), "month")
