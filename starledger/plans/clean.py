"""Cleaning sales line items into the 27-column cleaned table.

The cleaning keeps every row that has an order date, a sales amount and a
quantity (repeats and reused Row_IDs stay), trims outer spaces from the ten text
columns, rounds money to 2 places and the discount to 4, and derives shipping
days, line margin, net revenue, order periods, profit status and discount tier.
Derived values read the unrounded inputs, so everything is one projection over
one filter: a single pipelined stage with the null filter pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import calendar as cal
from starledger.functions import cleaning as cl
from starledger.operators.keys import copies_together
from starledger.sources.schema import require_source_schema

CLEAN_COLUMNS = (
    "Row_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_Name", "Segment",
    "Country", "City", "State", "Region", "Category", "Sub_Category", "Product_Name",
    "Sales", "Quantity", "Discount", "Profit", "Days_To_Ship", "Profit_Margin_Pct",
    "Net_Revenue", "Order_Year", "Order_Month", "Order_YearMonth", "Order_Month_Name",
    "Order_Quarter", "Profit_Status", "Discount_Tier",
)


def order_periods() -> dict[str, Column]:
    """Year, month and quarter of the order by column name, from Order_Date alone."""
    od = F.col("Order_Date")
    return {"Order_Year": F.year(od), "Order_Month": F.month(od), "Order_YearMonth": cal.year_month(od),
            "Order_Month_Name": cal.month_name(od), "Order_Quarter": F.quarter(od)}


def cleaned_projection() -> list:
    """The 27 output columns as expressions over the raw 17 source columns."""
    return [
        F.col("Row_ID").cast("bigint").alias("Row_ID"),
        F.col("Order_Date"),
        F.col("Ship_Date").alias("Ship_Date"),
        *[cl.trim_spaces(c).alias(c) for c in cl.TEXT_COLUMNS],
        cl.round_money("Sales").alias("Sales"),
        F.col("Quantity").cast("int").alias("Quantity"),
        cl.round_rate("Discount").alias("Discount"),
        cl.round_money("Profit").alias("Profit"),
        cl.days_to_ship().alias("Days_To_Ship"),
        cl.line_margin_pct().alias("Profit_Margin_Pct"),
        cl.net_revenue().alias("Net_Revenue"),
        *[period.alias(name) for name, period in order_periods().items()],
        cl.profit_status().alias("Profit_Status"),
        cl.discount_tier().alias("Discount_Tier"),
    ]


def clean_sales(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Validate the source columns, drop rows missing a required value, clean the rest."""
    src = require_source_schema(raw) if validate else raw
    return src.where(cl.has_required_values()).select(*cleaned_projection())


def dropped_lines(raw: DataFrame) -> DataFrame:
    """The rows ``clean_sales`` drops, with the list of missing required columns.

    Cleaned rows plus these rows equal the raw rows, repeats included.
    """
    return raw.where(~cl.has_required_values()).select(
        F.col("Row_ID").cast("bigint").alias("Row_ID"),
        "Order_Date", "Sales", "Quantity",
        cl.missing_required().alias("Reasons"),
    )


def dedupe_then_clean(raw: DataFrame) -> DataFrame:
    """Rows identical in every column count once; then the cleaning applies."""
    return clean_sales(copies_together(raw).dropDuplicates())
