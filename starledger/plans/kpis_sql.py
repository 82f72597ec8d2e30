"""Check SQL (DuckDB) for the KPI reports, used by tests as an independent check."""

from starledger.plans.sql_text import growth, margin, money, round_ratio, trunc_mean
from starledger.plans.star_sql import CALENDAR_CTE, STAR_CTE, star_cte

_STD = (
    f"{money('sum(f.Sales)')} AS Total_Sales, {money('sum(f.Profit)')} AS Total_Profit"
)


def _kpi_summary(fact: str) -> str:
    return (
        "SELECT CAST(count(DISTINCT Row_ID) AS BIGINT) AS Total_Orders, "
        "CAST(count(DISTINCT Customer_Key) AS BIGINT) AS Total_Customers, "
        f"{money('sum(Sales)')} AS Total_Revenue, {money('sum(Net_Revenue)')} AS Total_Net_Revenue, "
        f"{money('sum(Profit)')} AS Total_Profit, {margin('sum(Profit)', 'sum(Sales)')} AS Overall_Margin_Pct, "
        "CAST(sum(Quantity) AS BIGINT) AS Units_Sold, "
        f"{trunc_mean('sum(Days_To_Ship)', 'count(Days_To_Ship)')} AS Avg_Days_To_Ship FROM {fact}"
    )


KPI_SUMMARY_SQL = STAR_CTE + _kpi_summary("fact_orders")

SALES_BY_MONTH_SQL = STAR_CTE + (
    "SELECT Order_Year, Order_Month, Order_Month_Name, Order_YearMonth, "
    f"{money('sum(Sales)')} AS Total_Sales, {money('sum(Profit)')} AS Total_Profit, "
    "CAST(sum(Quantity) AS BIGINT) AS Total_Units, CAST(count(Row_ID) AS BIGINT) AS Total_Orders, "
    f"{margin('sum(Profit)', 'sum(Sales)')} AS Margin_Pct FROM fact_orders "
    "GROUP BY ALL ORDER BY Order_YearMonth"
)

SALES_BY_CATEGORY_SQL = STAR_CTE + (
    f"SELECT d.Category, d.Sub_Category, {_STD}, CAST(sum(f.Quantity) AS BIGINT) AS Total_Units, "
    f"CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, {margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct "
    "FROM fact_orders f JOIN dim_product d ON f.Product_Key = d.Product_Key GROUP BY ALL"
)

SALES_BY_REGION_SQL = STAR_CTE + (
    f"SELECT d.Region, d.Country, d.State, {_STD}, CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, "
    f"{margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct "
    "FROM fact_orders f JOIN dim_location d ON f.Location_Key = d.Location_Key GROUP BY ALL"
)

SALES_BY_SEGMENT_SQL = STAR_CTE + (
    "SELECT d.Segment, CAST(count(DISTINCT f.Customer_Key) AS BIGINT) AS Customer_Count, "
    f"CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, {_STD}, "
    f"{round_ratio('sum(f.Sales)', 'count(f.Sales)', 2, out_type='DECIMAL(28,2)')} AS Avg_Order_Value, "
    f"{margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct "
    "FROM fact_orders f JOIN dim_customer d ON f.Customer_Key = d.Customer_Key GROUP BY ALL"
)

TOP_CUSTOMERS_SQL = STAR_CTE + (
    "SELECT d.Customer_Name, d.Segment, CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, "
    f"{_STD}, {margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct "
    "FROM fact_orders f JOIN dim_customer d ON f.Customer_Key = d.Customer_Key GROUP BY ALL "
    "ORDER BY Total_Sales DESC NULLS LAST, d.Customer_Name NULLS FIRST, d.Segment NULLS FIRST LIMIT 10"
)

SHIPPING_ANALYSIS_SQL = STAR_CTE + (
    "SELECT Ship_Mode, CAST(count(Row_ID) AS BIGINT) AS Order_Count, "
    f"{trunc_mean('sum(Days_To_Ship)', 'count(Days_To_Ship)')} AS Avg_Days_To_Ship, "
    "min(Days_To_Ship) AS Min_Days, max(Days_To_Ship) AS Max_Days, "
    f"{money('sum(Sales)')} AS Total_Sales, {money('sum(Profit)')} AS Total_Profit "
    "FROM fact_orders GROUP BY ALL"
)

SALES_BY_SHIP_MONTH_SQL = STAR_CTE + (
    "SELECT strftime(Ship_Date, '%Y-%m') AS Ship_YearMonth, CAST(count(Row_ID) AS BIGINT) AS Order_Count, "
    f"{money('sum(Sales)')} AS Total_Sales, {money('sum(Profit)')} AS Total_Profit, "
    f"{trunc_mean('sum(Days_To_Ship)', 'count(Days_To_Ship)')} AS Avg_Days_To_Ship, "
    "max(Days_To_Ship) AS Max_Days, "
    "CAST(count(*) FILTER (WHERE strftime(Order_Date, '%Y-%m') < strftime(Ship_Date, '%Y-%m')) AS BIGINT) "
    "AS Carried_Over_Lines FROM fact_orders GROUP BY ALL"
)

DISCOUNT_IMPACT_SQL = STAR_CTE + (
    "SELECT Discount_Tier, CAST(count(Row_ID) AS BIGINT) AS Order_Count, "
    f"{money('sum(Sales)')} AS Total_Sales, {money('sum(Profit)')} AS Total_Profit, "
    f"{round_ratio('sum(Discount)', 'count(Discount)', 1, factor=100, scale=4, out_type='DECIMAL(10,1)')} "
    "AS Avg_Discount_Pct, "
    f"{margin('sum(Profit)', 'sum(Sales)')} AS Margin_Pct, "
    "CAST(count(*) FILTER (WHERE Profit < 0) AS BIGINT) AS Loss_Transactions "
    "FROM fact_orders GROUP BY ALL"
)

_YEARLY = (
    "yearly AS (SELECT Order_Year, sum(Sales) AS s, sum(Profit) AS p, "
    "CAST(sum(Quantity) AS BIGINT) AS u, CAST(count(Row_ID) AS BIGINT) AS n FROM fact_orders GROUP BY ALL), "
    "lagged AS (SELECT *, lag(s) OVER (ORDER BY Order_Year) AS ps, "
    "lag(p) OVER (ORDER BY Order_Year) AS pp FROM yearly) "
)
YOY_COMPARISON_SQL = STAR_CTE + ", " + _YEARLY + (
    f"SELECT Order_Year, {money('s')} AS Total_Sales, {money('p')} AS Total_Profit, u AS Total_Units, "
    f"n AS Total_Orders, {money('ps')} AS Prev_Year_Sales, {money('pp')} AS Prev_Year_Profit, "
    f"{growth('s', 'ps')} AS Sales_Growth_Pct FROM lagged"
)

SALES_PERFORMANCE_SQL = STAR_CTE + (
    f"SELECT d.Category, {money('sum(f.Sales)')} AS TotalSales, {money('sum(f.Profit)')} AS TotalProfit, "
    f"{margin('sum(f.Profit)', 'sum(f.Sales)')} AS ProfitMargin "
    "FROM fact_orders f JOIN dim_product d ON f.Product_Key = d.Product_Key GROUP BY ALL"
)

TOP_PRODUCTS_SQL = STAR_CTE + (
    "SELECT d.Product_Name, d.Category, d.Sub_Category, CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, "
    f"CAST(sum(f.Quantity) AS BIGINT) AS Total_Units, {_STD}, "
    f"{margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct "
    "FROM fact_orders f JOIN dim_product d ON f.Product_Key = d.Product_Key GROUP BY ALL "
    "ORDER BY Total_Sales DESC NULLS LAST, d.Product_Name NULLS FIRST, d.Category NULLS FIRST, "
    "d.Sub_Category NULLS FIRST LIMIT 10"
)

LOSS_MAKING_PRODUCTS_SQL = STAR_CTE + (
    "SELECT d.Product_Name, d.Category, d.Sub_Category, CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, "
    f"{_STD}, CAST(count(*) FILTER (WHERE f.Profit < 0) AS BIGINT) AS Loss_Lines "
    "FROM fact_orders f JOIN dim_product d ON f.Product_Key = d.Product_Key GROUP BY ALL "
    "HAVING sum(f.Profit) < 0"
)

DISCOUNT_TIER_BY_CATEGORY_SQL = STAR_CTE + (
    "SELECT d.Category, f.Discount_Tier, CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, "
    f"{_STD}, {margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct, "
    "CAST(count(*) FILTER (WHERE f.Profit < 0) AS BIGINT) AS Loss_Transactions "
    "FROM fact_orders f JOIN dim_product d ON f.Product_Key = d.Product_Key GROUP BY ALL"
)

MONTHLY_SALES_BY_CATEGORY_SQL = STAR_CTE + (
    f"SELECT f.Order_YearMonth, d.Category, {_STD}, CAST(sum(f.Quantity) AS BIGINT) AS Total_Units, "
    f"CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, {margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct "
    "FROM fact_orders f JOIN dim_product d ON f.Product_Key = d.Product_Key GROUP BY ALL"
)

YOY_BY_CATEGORY_SQL = STAR_CTE + (
    ", cy AS (SELECT d.Category, f.Order_Year, sum(f.Sales) AS s, sum(f.Profit) AS p "
    "FROM fact_orders f JOIN dim_product d ON f.Product_Key = d.Product_Key GROUP BY ALL), "
    "lagged AS (SELECT *, lag(s) OVER (PARTITION BY Category ORDER BY Order_Year) AS ps FROM cy) "
    f"SELECT Category, Order_Year, {money('s')} AS Total_Sales, {money('p')} AS Total_Profit, "
    f"{money('ps')} AS Prev_Year_Sales, {growth('s', 'ps')} AS Sales_Growth_Pct FROM lagged"
)

SALES_MOM_GROWTH_SQL = STAR_CTE + (
    ", monthly AS (SELECT Order_YearMonth, CAST(sum(Sales) AS DECIMAL(28,2)) AS s, "
    "CAST(sum(Profit) AS DECIMAL(28,2)) AS p FROM fact_orders GROUP BY ALL), "
    "lagged AS (SELECT *, lag(s) OVER (ORDER BY Order_YearMonth) AS ps, "
    "lag(p) OVER (ORDER BY Order_YearMonth) AS pp FROM monthly) "
    "SELECT Order_YearMonth, s AS Total_Sales, p AS Total_Profit, ps AS Prev_Month_Sales, "
    f"pp AS Prev_Month_Profit, {growth('s', 'ps')} AS Sales_Growth_Pct, "
    f"{growth('p', 'pp')} AS Profit_Growth_Pct FROM lagged"
)

PROFIT_STATUS_SUMMARY_SQL = STAR_CTE + (
    ", st AS (SELECT Profit_Status, count(Row_ID) AS n, sum(Sales) AS s, sum(Profit) AS p "
    "FROM fact_orders GROUP BY ALL) "
    f"SELECT Profit_Status, CAST(n AS BIGINT) AS Order_Count, {money('s')} AS Total_Sales, "
    f"{money('p')} AS Total_Profit, "
    f"{round_ratio('n', '(SELECT sum(n) FROM st)', 2, factor=100, scale=0, out_type='DECIMAL(10,2)')} "
    "AS Share_Pct FROM st"
)

SHIP_DAYS_DISTRIBUTION_SQL = STAR_CTE + (
    "SELECT Ship_Mode, Days_To_Ship, CAST(count(*) AS BIGINT) AS Line_Count FROM fact_orders GROUP BY ALL"
)

CUSTOMER_ORDER_SPAN_SQL = STAR_CTE + (
    "SELECT d.Customer_Name, d.Segment, min(f.Order_Date) AS First_Order_Date, "
    "max(f.Order_Date) AS Last_Order_Date, CAST(count(DISTINCT f.Order_Date) AS BIGINT) AS Active_Days, "
    f"CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, {money('sum(f.Sales)')} AS Total_Sales "
    "FROM fact_orders f JOIN dim_customer d ON f.Customer_Key = d.Customer_Key GROUP BY ALL"
)

SEGMENT_REGION_MATRIX_SQL = STAR_CTE + (
    "SELECT c.Segment, l.Region, CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, "
    f"{_STD}, {margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct "
    "FROM fact_orders f LEFT JOIN dim_customer c ON f.Customer_Key = c.Customer_Key "
    "LEFT JOIN dim_location l ON f.Location_Key = l.Location_Key GROUP BY ALL"
)

SLICE_KPIS_REGION_CATEGORY_YEAR_SQL = STAR_CTE + (
    f"SELECT l.Region, p.Category, {_STD}, CAST(sum(f.Quantity) AS BIGINT) AS Total_Units, "
    f"CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, {margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct "
    "FROM fact_orders f LEFT JOIN dim_location l ON f.Location_Key = l.Location_Key "
    "LEFT JOIN dim_product p ON f.Product_Key = p.Product_Key WHERE f.Order_Year = 2014 GROUP BY ALL"
)

_CAL = STAR_CTE + ", " + CALENDAR_CTE + " "

SALES_BY_WEEKDAY_SQL = _CAL + (
    "SELECT c.Weekday_Number, c.Weekday_Name, c.Day_Type, CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, "
    f"{_STD}, {margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct "
    "FROM fact_orders f LEFT JOIN calendar c ON f.Order_Date = c.Date GROUP BY ALL"
)

SALES_BY_WEEK_NUMBER_SQL = _CAL + (
    "SELECT c.Year, c.Week_Number, CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, "
    f"{_STD} FROM fact_orders f LEFT JOIN calendar c ON f.Order_Date = c.Date GROUP BY ALL"
)

SALES_BY_QUARTER_SQL = _CAL + (
    f"SELECT c.Year, c.Quarter_Label, {_STD}, CAST(sum(f.Quantity) AS BIGINT) AS Total_Units, "
    f"CAST(count(f.Row_ID) AS BIGINT) AS Order_Count, {margin('sum(f.Profit)', 'sum(f.Sales)')} AS Margin_Pct "
    "FROM fact_orders f LEFT JOIN calendar c ON f.Order_Date = c.Date GROUP BY ALL"
)

DAILY_SALES_CALENDAR_SQL = _CAL + (
    "SELECT c.Date, c.Day_Type, CAST(count(f.Order_Date) AS BIGINT) AS Line_Count, "
    f"coalesce({money('sum(f.Sales)')}, 0) AS Total_Sales, "
    f"coalesce({money('sum(f.Profit)')}, 0) AS Total_Profit "
    "FROM calendar c LEFT JOIN fact_orders f ON f.Order_Date = c.Date GROUP BY ALL"
)

RECONCILE_SALES_TOTALS_SQL = STAR_CTE + (
    ", a AS (SELECT sum(Sales) AS s, sum(Profit) AS p, sum(Quantity) AS q FROM clean), "
    "b AS (SELECT sum(Sales) AS s, sum(Profit) AS p, sum(Quantity) AS q FROM fact_orders) "
    f"SELECT {money('a.s')} AS cleaned_sales, {money('b.s')} AS fact_sales, "
    f"{money('a.p')} AS cleaned_profit, {money('b.p')} AS fact_profit, "
    "CAST(a.q AS BIGINT) AS cleaned_units, CAST(b.q AS BIGINT) AS fact_units, "
    "(a.s IS NOT DISTINCT FROM b.s AND a.p IS NOT DISTINCT FROM b.p AND a.q IS NOT DISTINCT FROM b.q) "
    "AS totals_match FROM a, b"
)

_MERGED = (
    "(SELECT * EXCLUDE (Loaded_At) FROM retail_lines WHERE Row_ID NOT IN "
    "(SELECT Row_ID FROM line_changes) UNION ALL "
    "SELECT * EXCLUDE (change_id, change_op, changed_at, rk) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY Row_ID ORDER BY changed_at DESC, change_id DESC) AS rk FROM line_changes) "
    "WHERE rk = 1 AND change_op = 'upsert')"
)

KPI_SUMMARY_AFTER_CHANGES_SQL = star_cte(_MERGED) + _kpi_summary("fact_orders")

# Final state of the streaming running totals: the totals of the whole cleaned table.
STREAM_SALES_TOTALS_SQL = STAR_CTE + (
    "SELECT CAST(count(*) AS BIGINT) AS Lines, "
    f"{money('sum(Sales)')} AS Total_Sales, {money('sum(Net_Revenue)')} AS Total_Net_Revenue, "
    f"{money('sum(Profit)')} AS Total_Profit, CAST(sum(Quantity) AS BIGINT) AS Units_Sold FROM clean"
)

# Final state of the streaming monthly table.
STREAM_SALES_BY_MONTH_SQL = STAR_CTE + (
    f"SELECT Order_YearMonth, {money('sum(Sales)')} AS Total_Sales, {money('sum(Profit)')} AS Total_Profit, "
    "CAST(sum(Quantity) AS BIGINT) AS Total_Units, CAST(count(*) AS BIGINT) AS Lines FROM clean GROUP BY ALL"
)

KPI_CUBE_SQL = STAR_CTE + """, wide AS (
    SELECT f.*, l.Region, p.Category, c.Segment FROM fact_orders f LEFT JOIN dim_location l USING (Location_Key)
    LEFT JOIN dim_product p USING (Product_Key) LEFT JOIN dim_customer c USING (Customer_Key))
SELECT concat_ws('+', CASE WHEN grouping(Order_Year) = 0 THEN 'Order_Year' END, CASE WHEN grouping(Region) = 0 THEN 'Region' END,
                 CASE WHEN grouping(Category) = 0 THEN 'Category' END, CASE WHEN grouping(Segment) = 0 THEN 'Segment' END) AS Level,
       Order_Year, Region, Category, Segment, count(Row_ID), count(DISTINCT Customer_Key), sum(Sales) AS s, sum(Profit) AS p, sum(Quantity),
       round(sum(Profit)::DECIMAL(20,2) * 100 / nullif(sum(Sales), 0), 2)::DECIMAL(18,2)
FROM wide GROUP BY CUBE (Order_Year, Region, Category, Segment)"""
