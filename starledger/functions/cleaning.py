"""Row-level cleaning rules for sales line items.

Every function returns a ``Column`` so the whole cleaning step compiles into one
projection inside whole-stage codegen. Derived columns deliberately read the
*unrounded* inputs while the stored measures are rounded, which is why the
cleaning projection is a single ``select`` (see ``plans.clean.clean_sales``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text columns of the source, in source order.
TEXT_COLUMNS = (
    "Ship_Mode",
    "Customer_Name",
    "Segment",
    "Country",
    "City",
    "State",
    "Region",
    "Category",
    "Sub_Category",
    "Product_Name",
)

# Rows missing any of these cannot be reported on and are dropped by cleaning.
REQUIRED_COLUMNS = ("Order_Date", "Sales", "Quantity")

# Discount tier labels with their inclusive upper bounds; anything above the
# last bound (or a missing discount) is the high tier.
NO_DISCOUNT = "No Discount"
LOW_DISCOUNT = "Low (1-10%)"
MEDIUM_DISCOUNT = "Medium (11-30%)"
HIGH_DISCOUNT = "High (31%+)"

PROFITABLE = "Profitable"
BREAK_EVEN = "Break Even"
LOSS = "Loss"


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def round_money(c: str | Column) -> Column:
    """Round a money amount half away from zero to 2 places, as decimal(18,2)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2).cast("decimal(18,2)")


def round_rate(c: str | Column) -> Column:
    """Round a rate (such as a discount fraction) half away from zero to 4 places."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 4).cast("decimal(9,4)")


def days_to_ship(order_date: str = "Order_Date", ship_date: str = "Ship_Date") -> Column:
    """Ship date minus order date in days; negative when shipped early, null if either is null."""
    return F.datediff(F.col(ship_date), F.col(order_date)).cast("int")


def line_margin_pct(profit: str = "Profit", sales: str = "Sales") -> Column:
    """Line profit as a percentage of line sales at 2 places; 0 when sales is 0."""
    s = F.col(sales)
    return (
        F.when(s == 0, F.lit(Decimal("0.00")))
        .otherwise(F.round(F.col(profit) * 100 / s, 2))
        .cast("decimal(18,2)")
    )


def net_revenue(sales: str = "Sales", discount: str = "Discount") -> Column:
    """Sales after discount at 2 places; null when the discount is unknown."""
    return F.round(F.col(sales) * (F.lit(1) - F.col(discount)), 2).cast("decimal(18,2)")


def profit_status(profit: str = "Profit") -> Column:
    """Profitable above zero, Break Even at zero, Loss otherwise (a missing profit included)."""
    p = F.col(profit)
    return F.when(p > 0, PROFITABLE).when(p == 0, BREAK_EVEN).otherwise(LOSS)


def discount_tier(discount: str = "Discount") -> Column:
    """First matching tier of the discount fraction; a missing discount is the high tier."""
    d = F.col(discount)
    return (
        F.when(d == 0, NO_DISCOUNT)
        .when(d <= Decimal("0.10"), LOW_DISCOUNT)
        .when(d <= Decimal("0.30"), MEDIUM_DISCOUNT)
        .otherwise(HIGH_DISCOUNT)
    )


def has_required_values() -> Column:
    """True for rows that carry every required value (an ``isNotNull`` chain, pushed to the scan)."""
    cond = None
    for name in REQUIRED_COLUMNS:
        term = F.col(name).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def missing_required() -> Column:
    """Array naming each missing required column, in the fixed required-column order."""
    return F.array_compact(
        F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in REQUIRED_COLUMNS])
    )
