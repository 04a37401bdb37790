"""Exact numeric helpers.

Spark's ``round`` rounds halves away from zero on decimals, which is the rounding
these jobs need. Means of integer or decimal columns are taken over decimals so that
they are exact before rounding, never over doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(col: Column | str, widen_to: str | None = "decimal(20,0)") -> Column:
    """Mean of non-null values as a decimal quotient ``sum / count`` (null when
    there are none). Integers are widened to decimals first, so the quotient keeps
    at least eight decimal places instead of passing through a double."""
    c = F.col(col) if isinstance(col, str) else col
    if widen_to:
        c = c.cast(widen_to)
    return F.try_divide(F.sum(c), F.count(c))


def exact_avg(col: Column | str, scale: int, precision: int) -> Column:
    """Mean as ``decimal(precision, scale)``, rounded once, half away from zero:
    the sum in units of the last place is divided in integer arithmetic. Values have
    at most ``scale`` decimal places."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum((c.cast(f"decimal(20,{scale})") * 10**scale).cast("decimal(26,0)"))
    count = F.count(c)
    units = F.call_function("div", F.abs(total) * 2 + count, F.nullif(count, F.lit(0)) * 2) * F.signum(total).cast("bigint")
    return (units.cast("decimal(20,0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def rounded_int_mean(total: Column, count: Column) -> Column:
    """Mean of non-negative integers rounded half away from zero, exactly:
    floor((2*sum + n) / (2*n)) in integer arithmetic."""
    return F.floor((total * 2 + count) / (count * 2)).cast("bigint")


def above_exact_mean(value: Column, total: Column, count: Column) -> Column:
    """``value > sum / n`` without rounding: compares ``value * n > sum``."""
    return value.cast("decimal(38,0)") * count > total.cast("decimal(38,0)")
