"""Optional preparation before cleaning: gap filling and outlier rules.

Groups are formed on the text with outer spaces removed, so padded spellings of a
group join it; the group column itself is returned as it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.cleaning import trim_spaces
from starledger.operators import fill, outliers


GROUP = "_group"


def fill_missing_discount(raw: DataFrame) -> DataFrame:
    """Missing discounts take the discrete median discount of the same trimmed sub-category."""
    base = raw.select(F.col("Row_ID").cast("bigint").alias("Row_ID"), "Sub_Category", "Discount",
                      trim_spaces("Sub_Category").alias(GROUP))
    filled = fill.fill_with_median(base, [GROUP], "Discount", "Discount_Filled")
    return filled.select("Row_ID", "Sub_Category", "Discount", "Discount_Filled")


def fill_missing_ship_mode(raw: DataFrame) -> DataFrame:
    """Missing ship modes take the most frequent ship mode of the same trimmed segment;
    ship modes are returned trimmed."""
    base = raw.select(F.col("Row_ID").cast("bigint").alias("Row_ID"), "Segment",
                      trim_spaces("Ship_Mode").alias("Ship_Mode"), trim_spaces("Segment").alias(GROUP))
    filled = fill.fill_with_mode(base, [GROUP], "Ship_Mode", "Ship_Mode_Filled")
    return filled.select("Row_ID", "Segment", "Ship_Mode", "Ship_Mode_Filled")


def _sales_by_group(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("Row_ID").cast("bigint").alias("Row_ID"), "Sub_Category", "Sales",
                      trim_spaces("Sub_Category").alias(GROUP))


def sales_outlier_limits(raw: DataFrame, k: float = 1.5, exact: bool = True) -> DataFrame:
    """Quartiles and outlier limits of line sales per trimmed sub-category."""
    lim = outliers.iqr_limits(_sales_by_group(raw), [GROUP], "Sales", k, exact)
    return lim.select(
        F.col(GROUP).alias("Sub_Category"),
        F.col("Q1").cast("decimal(18,4)"), F.col("Q3").cast("decimal(18,4)"),
        F.col("Lower_Limit").cast("decimal(28,4)"), F.col("Upper_Limit").cast("decimal(28,4)"),
    )


def drop_sales_outliers(raw: DataFrame, k: float = 1.5) -> DataFrame:
    """Lines whose sales are within their sub-category's limits (null sales stay)."""
    base = _sales_by_group(raw)
    lim = outliers.iqr_limits(base, [GROUP], "Sales", k)
    return outliers.drop_outliers(base, [GROUP], "Sales", lim).select("Row_ID", "Sub_Category", "Sales")


def flag_sales_outliers(raw: DataFrame, k: float = 1.5) -> DataFrame:
    """Every line with its sub-category's limits, an outlier flag and the capped sales."""
    base = _sales_by_group(raw)
    lim = outliers.iqr_limits(base, [GROUP], "Sales", k)
    flagged = outliers.flag_outliers(base, [GROUP], "Sales", lim, "Is_Outlier", "Capped_Sales")
    return flagged.select(
        "Row_ID", "Sub_Category", "Sales",
        F.col("Lower_Limit").cast("decimal(28,4)"), F.col("Upper_Limit").cast("decimal(28,4)"),
        "Is_Outlier", F.col("Capped_Sales").cast("decimal(28,4)"),
    )
