"""Exact measures: ratios, percentages and growth rounded half up to two places.

Money is ``decimal(12,2)`` and sums stay decimal.  Dividing decimals in Spark rounds the
quotient to six places first, and rounding that again to two places can go wrong
(0.004999975 becomes 0.005000 and then 0.01).  Doubles are worse: 23/160*100 is 14.375
exactly but 14.37 in floating point.  So every ratio here is computed on integers: both
operands are scaled to whole hundredths, and the quotient is rounded half away from zero with
an exact remainder.  Only the final value is cast to ``double``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT = "decimal(38,0)"


def _as_int(value: Column) -> Column:
    """Exact integer image (times 100) of a number with at most two decimals."""
    return (value * F.lit(100)).cast(INT)


def half_up_div(num: Column, den: Column) -> Column:
    """num/den for integral decimals, rounded half away from zero; NULL when den is 0 or NULL."""
    a_num, a_den = F.abs(num), F.abs(den)
    top = a_num * F.lit(2) + a_den
    bottom = a_den * F.lit(2)
    quotient = ((top - top % bottom) / bottom).cast(INT)
    negative = (num < 0) != (den < 0)
    return F.when(den != 0, F.when(negative, -quotient).otherwise(quotient))


def _hundredths(num: Column, den: Column, factor: int) -> Column:
    return half_up_div(_as_int(num) * F.lit(100 * factor), _as_int(den))


def ratio_dec(num: Column, den: Column) -> Column:
    """num/den rounded half up to 2 places, as an exact ``decimal(38,2)``."""
    return (_hundredths(num, den, 1) / F.lit(100)).cast("decimal(38,2)")


def ratio(num: Column, den: Column) -> Column:
    """num/den rounded half up to 2 places, as a double; NULL on a zero denominator."""
    return _hundredths(num, den, 1).cast("double") / F.lit(100)


def pct_dec(num: Column, den: Column) -> Column:
    """100·num/den rounded half up to 2 places, as an exact ``decimal(38,2)``."""
    return (_hundredths(num, den, 100) / F.lit(100)).cast("decimal(38,2)")


def pct(num: Column, den: Column) -> Column:
    """100·num/den rounded half up to 2 places, as a double; NULL on a zero denominator."""
    return _hundredths(num, den, 100).cast("double") / F.lit(100)


def growth(new: Column, old: Column) -> Column:
    """Percentage change from old to new, rounded half up to 2 places; NULL if old is 0 or NULL."""
    return pct(new - old, old)


def growth_dec(new: Column, old: Column) -> Column:
    return pct_dec(new - old, old)


# -- the three KPIs of an order set ------------------------------------------------------

def aov(price: str = "usd_price") -> Column:
    """Average order value: the sum of prices over the number of priced orders."""
    return ratio(F.sum(price), F.count(price))


def aov_dec(price: str = "usd_price") -> Column:
    return ratio_dec(F.sum(price), F.count(price))


def money(value: Column) -> Column:
    """Money totals are reported as ``decimal(22,2)``, the type of a sum of prices."""
    return value.cast("decimal(22,2)")
