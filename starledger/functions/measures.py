"""Measures shared by the KPI reports, each defined once.

Money sums stay decimal. Ratios of sums are rounded half away from zero; before
dividing, both sides are narrowed to 20 digits so the quotient keeps at least 14
decimal places and the final rounding is not distorted by an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(28,2)"
PERCENT = "decimal(18,2)"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_ratio(numerator: str | Column, denominator: str | Column, places: int = 2,
              out_type: str = PERCENT) -> Column:
    """round(numerator * 100 / denominator, places), null when the denominator is 0 or null."""
    n = _c(numerator).cast("decimal(20,2)")
    d = _c(denominator).cast("decimal(20,2)")
    return F.round(F.try_divide(n * 100, F.nullif(d, F.lit(0))), places).cast(out_type)


def margin_pct(total_profit: str | Column, total_sales: str | Column) -> Column:
    """Aggregate margin: total profit as a percentage of total sales at 2 places."""
    return pct_ratio(total_profit, total_sales)


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) * 100 / previous at 2 places; null if previous is 0 or null."""
    cur = _c(current).cast("decimal(20,2)")
    prev = _c(previous).cast("decimal(20,2)")
    return F.round(F.try_divide((cur - prev) * 100, F.nullif(prev, F.lit(0))), 2).cast(PERCENT)


def exact_mean(total: str | Column, count: str | Column, places: int, out_type: str,
               scale: int = 2) -> Column:
    """round(total / count, places) computed with enough digits to round exactly."""
    t = _c(total).cast(f"decimal(20,{scale})")
    n = _c(count).cast("decimal(20,0)")
    return F.round(F.try_divide(t, F.nullif(n, F.lit(0))), places).cast(out_type)


def truncated_mean(total: str | Column, count: str | Column) -> Column:
    """Integer mean truncated toward zero (the mean of -1 and -2 is -1); null if count is 0."""
    return F.expr(f"CAST(({_name(total)}) div nullif({_name(count)}, 0) AS INT)")


def _name(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("truncated_mean takes column names")
