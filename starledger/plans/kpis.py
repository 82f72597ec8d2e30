"""KPI reports over the star schema.

Reports that need dimension attributes first roll the fact up to the grain of the
surrogate key (a map-side-combined aggregation, so a hot customer or product is
reduced inside each task), then join the much smaller rollup to the dimension and
finish the aggregation by attribute. The join therefore moves dimension-sized
data, never fact-sized data. Reports without dimension attributes aggregate the
fact directly. Sums and counts are merged from partial sums and counts, which
gives exactly the same totals as aggregating the joined rows.

Definitions shared by all reports: ``Total_Sales``/``Total_Profit`` are sums of the
stored (rounded) Sales/Profit skipping nulls; ``Total_Units`` sums Quantity;
``Order_Count``/``Total_Orders`` count non-null Row_ID (lines, not orders);
``Margin_Pct`` is total profit over total sales in percent at 2 places, null when
sales total 0 or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import measures as m
from starledger.operators.lookup import broadcast_limit
from starledger.plans.star import CALENDAR_END, CALENDAR_START, WEIGHT, calendar_days

def total(fact: DataFrame, column: str) -> Column:
    """Sum a column over the fact's rows, each as often as its weight says (see ``star.weighted_fact``)."""
    return F.sum(F.col(column) * F.col(WEIGHT)) if WEIGHT in fact.columns else F.sum(column)


def rows_where(fact: DataFrame, condition: Column) -> Column:
    """Count the fact's rows that meet a condition, each as often as its weight says."""
    if WEIGHT in fact.columns:
        return F.coalesce(F.sum(F.when(condition, F.col(WEIGHT))), F.lit(0))
    return F.count_if(condition)


# Partial measures computed at the finest grain and merged by summing.
_PARTIALS = {
    "_sales": lambda fact: total(fact, "Sales"),
    "_profit": lambda fact: total(fact, "Profit"),
    "_units": lambda fact: total(fact, "Quantity"),
    "_lines": lambda fact: rows_where(fact, F.col("Row_ID").isNotNull()),
    "_sales_n": lambda fact: rows_where(fact, F.col("Sales").isNotNull()),
    "_loss": lambda fact: rows_where(fact, F.col("Profit") < 0),
    "_rows": lambda fact: rows_where(fact, F.lit(True)),
}


def partial_rollup(fact: DataFrame, keys: list, extra: dict[str, Column] | None = None) -> DataFrame:
    """Fact rolled up to ``keys`` with the partial measures (and any ``extra`` aggregates)."""
    aggs = [f(fact).alias(n) for n, f in _PARTIALS.items()]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return fact.groupBy(*keys).agg(*aggs)


def merged(names=tuple(_PARTIALS)) -> list[Column]:
    """Aggregates that merge partial measures of finer rollups."""
    return [F.sum(n).alias(n) for n in names]


def finals(spec: list[str]) -> list[Column]:
    """Final report columns from merged partials, by report column name."""
    defs = {
        "Total_Sales": F.col("_sales").cast(m.MONEY_TOTAL),
        "Total_Profit": F.col("_profit").cast(m.MONEY_TOTAL),
        "Total_Units": F.col("_units").cast("bigint"),
        "Order_Count": F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint"),
        "Total_Orders": F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint"),
        "Margin_Pct": m.margin_pct("_profit", "_sales"),
        "Loss_Transactions": F.coalesce(F.col("_loss"), F.lit(0)).cast("bigint"),
        "Loss_Lines": F.coalesce(F.col("_loss"), F.lit(0)).cast("bigint"),
        "Line_Count": F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint"),
        "Avg_Order_Value": m.exact_mean("_sales", "_sales_n", 2, "decimal(28,2)"),
    }
    return [defs[name].alias(name) for name in spec]


def _join_dim(rollup: DataFrame, dim: DataFrame, key: str, attrs: list[str],
              how: str = "inner") -> DataFrame:
    """Attach dimension attributes to a key-grain rollup (null keys drop out of inner joins)."""
    return rollup.join(dim.select(key, *attrs), key, how)


# ---------------------------------------------------------------------------
# The ten published reports
# ---------------------------------------------------------------------------

def kpi_summary(fact: DataFrame) -> DataFrame:
    """Executive summary: one row of headline totals (one row even for empty input)."""
    totals = fact.agg(
        F.count_distinct("Row_ID").alias("Total_Orders"),
        F.count_distinct("Customer_Key").alias("Total_Customers"),
        total(fact, "Sales").alias("_sales"),
        total(fact, "Net_Revenue").alias("_net"),
        total(fact, "Profit").alias("_profit"),
        total(fact, "Quantity").alias("_units"),
        total(fact, "Days_To_Ship").alias("_days"),
        rows_where(fact, F.col("Days_To_Ship").isNotNull()).alias("_days_n"),
    )
    return totals.select(
        F.col("Total_Orders").cast("bigint"),
        F.col("Total_Customers").cast("bigint"),
        F.col("_sales").cast(m.MONEY_TOTAL).alias("Total_Revenue"),
        F.col("_net").cast(m.MONEY_TOTAL).alias("Total_Net_Revenue"),
        F.col("_profit").cast(m.MONEY_TOTAL).alias("Total_Profit"),
        m.margin_pct("_profit", "_sales").alias("Overall_Margin_Pct"),
        F.col("_units").cast("bigint").alias("Units_Sold"),
        m.truncated_mean("_days", "_days_n").alias("Avg_Days_To_Ship"),
    )


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Monthly trend for each order month that has lines, ordered by month."""
    keys = ["Order_Year", "Order_Month", "Order_Month_Name", "Order_YearMonth"]
    return (
        partial_rollup(fact, keys)
        .select(*keys, *finals(["Total_Sales", "Total_Profit", "Total_Units", "Total_Orders", "Margin_Pct"]))
        .orderBy("Order_YearMonth")
    )


def sales_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales, profit, units, lines and margin per category and sub-category."""
    attrs = ["Category", "Sub_Category"]
    by_key = partial_rollup(fact.where(F.col("Product_Key").isNotNull()), ["Product_Key"])
    return (
        _join_dim(by_key, dim_product, "Product_Key", attrs)
        .groupBy(*attrs).agg(*merged())
        .select(*attrs, *finals(["Total_Sales", "Total_Profit", "Total_Units", "Order_Count", "Margin_Pct"]))
        .orderBy(F.desc("Total_Sales"), *attrs)
    )


def sales_by_region(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Sales, profit, lines and margin per region, country and state."""
    attrs = ["Region", "Country", "State"]
    by_key = partial_rollup(fact.where(F.col("Location_Key").isNotNull()), ["Location_Key"])
    return (
        _join_dim(by_key, dim_location, "Location_Key", attrs)
        .groupBy(*attrs).agg(*merged())
        .select(*attrs, *finals(["Total_Sales", "Total_Profit", "Order_Count", "Margin_Pct"]))
        .orderBy(F.desc("Total_Sales"), *attrs)
    )


def sales_by_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers, lines, sales, profit, mean line value and margin per segment."""
    by_key = partial_rollup(fact.where(F.col("Customer_Key").isNotNull()), ["Customer_Key"])
    joined = _join_dim(by_key, dim_customer, "Customer_Key", ["Segment"])
    return (
        joined.groupBy("Segment")
        .agg(F.count("Customer_Key").alias("Customer_Count"), *merged())
        .select(
            "Segment",
            F.col("Customer_Count").cast("bigint"),
            *finals(["Order_Count", "Total_Sales", "Total_Profit", "Avg_Order_Value", "Margin_Pct"]),
        )
    )


def top_customers(fact: DataFrame, dim_customer: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers (name and segment) with the highest sales; ties break by name, segment."""
    attrs = ["Customer_Name", "Segment"]
    by_key = partial_rollup(fact.where(F.col("Customer_Key").isNotNull()), ["Customer_Key"])
    return (
        _join_dim(by_key, dim_customer, "Customer_Key", attrs)
        .select(*attrs, *finals(["Order_Count", "Total_Sales", "Total_Profit", "Margin_Pct"]))
        .orderBy(F.desc_nulls_last("Total_Sales"), F.asc_nulls_first("Customer_Name"),
                 F.asc_nulls_first("Segment"))
        .limit(n)
    )


def shipping_analysis(fact: DataFrame) -> DataFrame:
    """Lines, mean/shortest/longest days to ship, sales and profit per ship mode."""
    agg = fact.groupBy("Ship_Mode").agg(
        *[f(fact).alias(n) for n, f in _PARTIALS.items()],
        total(fact, "Days_To_Ship").alias("_days"),
        rows_where(fact, F.col("Days_To_Ship").isNotNull()).alias("_days_n"),
        F.min("Days_To_Ship").alias("Min_Days"),
        F.max("Days_To_Ship").alias("Max_Days"),
    )
    return agg.select(
        "Ship_Mode",
        *finals(["Order_Count"]),
        m.truncated_mean("_days", "_days_n").alias("Avg_Days_To_Ship"),
        F.col("Min_Days").cast("int"),
        F.col("Max_Days").cast("int"),
        *finals(["Total_Sales", "Total_Profit"]),
    )


def sales_by_ship_month(fact: DataFrame) -> DataFrame:
    """Shipping workload per month of shipping (``yyyy-MM`` of the ship date).

    Lines, sales and profit are counted in the month the goods left, not the month
    they were ordered, with the mean and longest days to ship and the lines ordered
    in an earlier month (work carried over). A missing ship date is a group of its own.
    """
    ship_month = F.date_format("Ship_Date", "yyyy-MM")
    agg = fact.groupBy(ship_month.alias("Ship_YearMonth")).agg(
        *[f(fact).alias(n) for n, f in _PARTIALS.items()],
        total(fact, "Days_To_Ship").alias("_days"),
        rows_where(fact, F.col("Days_To_Ship").isNotNull()).alias("_days_n"),
        F.max("Days_To_Ship").alias("Max_Days"),
        rows_where(fact, F.date_format("Order_Date", "yyyy-MM") < ship_month).alias("_carried"),
    )
    return agg.select(
        "Ship_YearMonth",
        *finals(["Order_Count", "Total_Sales", "Total_Profit"]),
        m.truncated_mean("_days", "_days_n").alias("Avg_Days_To_Ship"),
        F.col("Max_Days").cast("int"),
        F.col("_carried").cast("bigint").alias("Carried_Over_Lines"),
    )


def discount_impact(fact: DataFrame) -> DataFrame:
    """Lines, sales, profit, mean discount, margin and loss-making lines per discount tier."""
    agg = partial_rollup(
        fact, ["Discount_Tier"],
        {"_disc": total(fact, "Discount"), "_disc_n": rows_where(fact, F.col("Discount").isNotNull())},
    )
    return agg.select(
        "Discount_Tier",
        *finals(["Order_Count", "Total_Sales", "Total_Profit"]),
        m.exact_mean(F.col("_disc") * 100, "_disc_n", 1, "decimal(10,1)", scale=4).alias("Avg_Discount_Pct"),
        *finals(["Margin_Pct", "Loss_Transactions"]),
    )


def yoy_comparison(fact: DataFrame) -> DataFrame:
    """Yearly totals with the previous data year's sales and profit and the sales growth.

    The window runs over the yearly rollup (one row per year), never over lines.
    """
    yearly = partial_rollup(fact, ["Order_Year"]).select(
        "Order_Year", *finals(["Total_Sales", "Total_Profit", "Total_Units", "Total_Orders"])
    )
    w = Window.orderBy("Order_Year")
    return yearly.select(
        "*",
        F.lag("Total_Sales").over(w).alias("Prev_Year_Sales"),
        F.lag("Total_Profit").over(w).alias("Prev_Year_Profit"),
    ).withColumn("Sales_Growth_Pct", m.growth_pct("Total_Sales", "Prev_Year_Sales"))


def sales_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Dashboard category rollup: TotalSales, TotalProfit and ProfitMargin per category."""
    by_key = partial_rollup(fact.where(F.col("Product_Key").isNotNull()), ["Product_Key"])
    return (
        _join_dim(by_key, dim_product, "Product_Key", ["Category"])
        .groupBy("Category").agg(*merged(["_sales", "_profit"]))
        .select(
            "Category",
            F.col("_sales").cast(m.MONEY_TOTAL).alias("TotalSales"),
            F.col("_profit").cast(m.MONEY_TOTAL).alias("TotalProfit"),
            m.margin_pct("_profit", "_sales").alias("ProfitMargin"),
        )
    )


# ---------------------------------------------------------------------------
# Further reports of the analytics panels
# ---------------------------------------------------------------------------

def _product_rollup(fact: DataFrame, keys: list[str], dim_product: DataFrame,
                    attrs: list[str]) -> DataFrame:
    by_key = partial_rollup(fact.where(F.col("Product_Key").isNotNull()), ["Product_Key", *keys])
    return _join_dim(by_key, dim_product, "Product_Key", attrs)


def top_products(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest sales; ties break by name, category, sub-category."""
    attrs = ["Product_Name", "Category", "Sub_Category"]
    return (
        _product_rollup(fact, [], dim_product, attrs)
        .select(*attrs, *finals(["Order_Count", "Total_Units", "Total_Sales", "Total_Profit", "Margin_Pct"]))
        .orderBy(F.desc_nulls_last("Total_Sales"), *[F.asc_nulls_first(a) for a in attrs])
        .limit(n)
    )


def loss_making_products(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every product whose total profit is below zero, with its sales, loss and loss lines."""
    attrs = ["Product_Name", "Category", "Sub_Category"]
    return (
        _product_rollup(fact, [], dim_product, attrs)
        .where(F.col("_profit") < 0)
        .select(*attrs, *finals(["Order_Count", "Total_Sales", "Total_Profit", "Loss_Lines"]))
    )


def discount_tier_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines, sales, profit, margin and loss lines per category and discount tier."""
    return (
        _product_rollup(fact, ["Discount_Tier"], dim_product, ["Category"])
        .groupBy("Category", "Discount_Tier").agg(*merged())
        .select("Category", "Discount_Tier",
                *finals(["Order_Count", "Total_Sales", "Total_Profit", "Margin_Pct", "Loss_Transactions"]))
    )


def monthly_sales_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Monthly sales, profit, units, lines and margin per product category."""
    return (
        _product_rollup(fact, ["Order_YearMonth"], dim_product, ["Category"])
        .groupBy("Order_YearMonth", "Category").agg(*merged())
        .select("Order_YearMonth", "Category",
                *finals(["Total_Sales", "Total_Profit", "Total_Units", "Order_Count", "Margin_Pct"]))
    )


def yoy_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Yearly sales per category with the category's previous data year and the growth."""
    yearly = (
        _product_rollup(fact, ["Order_Year"], dim_product, ["Category"])
        .groupBy("Category", "Order_Year").agg(*merged(["_sales", "_profit"]))
        .select("Category", "Order_Year", *finals(["Total_Sales", "Total_Profit"]))
    )
    w = Window.partitionBy("Category").orderBy("Order_Year")
    return yearly.withColumn("Prev_Year_Sales", F.lag("Total_Sales").over(w)).withColumn(
        "Sales_Growth_Pct", m.growth_pct("Total_Sales", "Prev_Year_Sales")
    )


def sales_mom_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month growth over the monthly trend (previous month that has lines)."""
    w = Window.orderBy("Order_YearMonth")
    base = monthly.select("Order_YearMonth", "Total_Sales", "Total_Profit")
    return base.select(
        "*",
        F.lag("Total_Sales").over(w).alias("Prev_Month_Sales"),
        F.lag("Total_Profit").over(w).alias("Prev_Month_Profit"),
    ).select(
        "Order_YearMonth", "Total_Sales", "Total_Profit", "Prev_Month_Sales", "Prev_Month_Profit",
        m.growth_pct("Total_Sales", "Prev_Month_Sales").alias("Sales_Growth_Pct"),
        m.growth_pct("Total_Profit", "Prev_Month_Profit").alias("Profit_Growth_Pct"),
    )


def profit_status_summary(fact: DataFrame) -> DataFrame:
    """Lines, sales, profit and share of lines per profit status."""
    agg = partial_rollup(fact, ["Profit_Status"]).select(
        "Profit_Status", *finals(["Order_Count", "Total_Sales", "Total_Profit"])
    )
    total = F.sum("Order_Count").over(Window.partitionBy())
    return agg.withColumn(
        "Share_Pct", m.pct_ratio("Order_Count", total, 2, "decimal(10,2)")
    )


def ship_days_distribution(fact: DataFrame) -> DataFrame:
    """Line count per ship mode and days-to-ship value (nulls are values of their own)."""
    return fact.groupBy("Ship_Mode", "Days_To_Ship").agg(rows_where(fact, F.lit(True)).cast("bigint").alias("Line_Count"))


def customer_order_span(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """First and last order day, active days, lines and sales per customer."""
    by_key = fact.where(F.col("Customer_Key").isNotNull()).groupBy("Customer_Key").agg(
        F.min("Order_Date").alias("First_Order_Date"),
        F.max("Order_Date").alias("Last_Order_Date"),
        F.count_distinct("Order_Date").alias("Active_Days"),
        rows_where(fact, F.col("Row_ID").isNotNull()).alias("_lines"),
        total(fact, "Sales").alias("_sales"),
    )
    return _join_dim(by_key, dim_customer, "Customer_Key", ["Customer_Name", "Segment"]).select(
        "Customer_Name", "Segment", "First_Order_Date", "Last_Order_Date",
        F.col("Active_Days").cast("bigint"), *finals(["Order_Count", "Total_Sales"]),
    )


def segment_region_matrix(fact: DataFrame, dim_customer: DataFrame,
                          dim_location: DataFrame) -> DataFrame:
    """Sales, profit, lines and margin per customer segment and delivery region."""
    by_keys = partial_rollup(fact, ["Customer_Key", "Location_Key"])
    joined = (
        _join_dim(by_keys, dim_customer, "Customer_Key", ["Segment"], "left")
        .join(dim_location.select("Location_Key", "Region"), "Location_Key", "left")
    )
    return (
        joined.groupBy("Segment", "Region").agg(*merged())
        .select("Segment", "Region", *finals(["Order_Count", "Total_Sales", "Total_Profit", "Margin_Pct"]))
    )


def slice_kpis(fact: DataFrame, dims: dict[str, DataFrame], by: list[str],
               where: Column | None = None) -> DataFrame:
    """Standard measures for any dimension attributes ``by`` and an optional fact filter.

    ``dims`` maps a surrogate key column to its dimension. Only the dimensions that
    own an attribute in ``by`` are joined (left joins: a null key gives null
    attributes, which group together). The fact is rolled up to the needed keys
    before any join.
    """
    f = fact.where(where) if where is not None else fact
    needed, fact_attrs = {}, []
    for attr in by:
        owner = next((k for k, d in dims.items() if attr in d.columns and attr != k), None)
        if owner is None:
            fact_attrs.append(attr)
        else:
            needed.setdefault(owner, []).append(attr)
    rolled = partial_rollup(f, [*needed, *fact_attrs])
    for key, attrs in needed.items():
        rolled = rolled.join(dims[key].select(key, *attrs), key, "left")
    return (
        rolled.groupBy(*by).agg(*merged())
        .select(*by, *finals(["Total_Sales", "Total_Profit", "Total_Units", "Order_Count", "Margin_Pct"]))
    )


def slice_region_category_year(fact: DataFrame, dim_location: DataFrame,
                               dim_product: DataFrame, year: int) -> DataFrame:
    """Standard measures for one order year by delivery region and product category."""
    return slice_kpis(
        fact, {"Location_Key": dim_location, "Product_Key": dim_product},
        ["Region", "Category"], F.col("Order_Year") == year,
    )


# ---------------------------------------------------------------------------
# Calendar reports
# ---------------------------------------------------------------------------

def _with_calendar(fact: DataFrame, calendar: DataFrame, attrs: list[str],
                   days: int) -> DataFrame:
    """Daily rollup of the fact joined to calendar attributes (left: out-of-range days keep nulls).

    The calendar is broadcast only when its known size is under the broadcast limit.
    """
    daily = partial_rollup(fact, ["Order_Date"])
    cal = calendar.select(F.col("Date").alias("Order_Date"), *attrs)
    if days * 256 <= broadcast_limit(fact.sparkSession):
        cal = F.broadcast(cal)
    return daily.join(cal, "Order_Date", "left")


def sales_by_weekday(fact: DataFrame, calendar: DataFrame,
                     days: int = calendar_days(CALENDAR_START, CALENDAR_END)) -> DataFrame:
    attrs = ["Weekday_Number", "Weekday_Name", "Day_Type"]
    return (
        _with_calendar(fact, calendar, attrs, days).groupBy(*attrs).agg(*merged())
        .select(*attrs, *finals(["Order_Count", "Total_Sales", "Total_Profit", "Margin_Pct"]))
    )


def sales_by_week_number(fact: DataFrame, calendar: DataFrame,
                         days: int = calendar_days(CALENDAR_START, CALENDAR_END)) -> DataFrame:
    attrs = ["Year", "Week_Number"]
    return (
        _with_calendar(fact, calendar, attrs, days).groupBy(*attrs).agg(*merged())
        .select(*attrs, *finals(["Order_Count", "Total_Sales", "Total_Profit"]))
    )


def sales_by_quarter(fact: DataFrame, calendar: DataFrame,
                     days: int = calendar_days(CALENDAR_START, CALENDAR_END)) -> DataFrame:
    attrs = ["Year", "Quarter_Label"]
    return (
        _with_calendar(fact, calendar, attrs, days).groupBy(*attrs).agg(*merged())
        .select(*attrs, *finals(["Total_Sales", "Total_Profit", "Total_Units", "Order_Count", "Margin_Pct"]))
    )


def daily_sales_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar day with its line count, sales and profit (zeros on days without lines)."""
    daily = partial_rollup(fact, ["Order_Date"]).withColumnRenamed("Order_Date", "Date")
    zero = F.lit(0).cast(m.MONEY_TOTAL)
    return calendar.select("Date", "Day_Type").join(daily, "Date", "left").select(
        "Date", "Day_Type",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("Line_Count"),
        F.coalesce(F.col("_sales").cast(m.MONEY_TOTAL), zero).alias("Total_Sales"),
        F.coalesce(F.col("_profit").cast(m.MONEY_TOTAL), zero).alias("Total_Profit"),
    )


REPORTS = (
    "kpi_summary", "sales_by_month", "sales_by_category", "sales_by_region",
    "sales_by_segment", "top_customers", "shipping_analysis", "discount_impact",
    "yoy_comparison", "sales_performance",
)


def all_reports(star) -> dict[str, DataFrame]:
    """The ten published reports over a built star schema, by report name."""
    f = star.fact
    by_product = f if star.product_fact is None else star.product_fact
    by_location = f if star.location_fact is None else star.location_fact
    return {
        "kpi_summary": kpi_summary(f),
        "sales_by_month": sales_by_month(f),
        "sales_by_category": sales_by_category(by_product, star.dim_product),
        "sales_by_region": sales_by_region(by_location, star.dim_location),
        "sales_by_segment": sales_by_segment(f, star.dim_customer),
        "top_customers": top_customers(f, star.dim_customer),
        "shipping_analysis": shipping_analysis(f),
        "discount_impact": discount_impact(f),
        "yoy_comparison": yoy_comparison(f),
        "sales_performance": sales_performance(by_product, star.dim_product),
    }

