"""Check SQL (DuckDB) for the dimensions and the fact, used by tests.

``STAR_CTE`` defines ``clean``, the three dimensions and both fact variants as
common table expressions; the report SQL builds on it. Keys number ties by all
attributes, nulls first, exactly as the Spark builder does.
"""

from starledger.plans.clean_sql import CLEANED_SELECT, REQUIRED

_FACT_COLS = (
    "s.Row_ID, c.Customer_Key, p.Product_Key, l.Location_Key, s.Order_Date, s.Ship_Date, "
    "s.Ship_Mode, s.Days_To_Ship, s.Sales, s.Quantity, s.Discount, s.Profit, s.Net_Revenue, "
    "s.Profit_Margin_Pct, s.Profit_Status, s.Discount_Tier, s.Order_Year, s.Order_Month, "
    "s.Order_YearMonth, s.Order_Month_Name, s.Order_Quarter"
)


def star_cte(source: str = "retail_lines") -> str:
    """CTEs clean, dim_customer, dim_product, dim_location, fact_orders, fact_full over ``source``."""
    return (
        f"WITH clean AS ({CLEANED_SELECT} FROM {source} WHERE {REQUIRED}), "
        "dim_customer AS (SELECT CAST(row_number() OVER (ORDER BY Customer_Name NULLS FIRST, "
        "Segment NULLS FIRST) AS BIGINT) AS Customer_Key, Customer_Name, Segment "
        "FROM (SELECT DISTINCT Customer_Name, Segment FROM clean)), "
        "dim_product AS (SELECT CAST(row_number() OVER (ORDER BY Product_Name NULLS FIRST, "
        "Category NULLS FIRST, Sub_Category NULLS FIRST) AS BIGINT) AS Product_Key, Product_Name, "
        "Category, Sub_Category FROM (SELECT DISTINCT Product_Name, Category, Sub_Category FROM clean)), "
        "dim_location AS (SELECT CAST(row_number() OVER (ORDER BY Country NULLS FIRST, State NULLS FIRST, "
        "City NULLS FIRST, Region NULLS FIRST) AS BIGINT) AS Location_Key, Country, State, City, Region "
        "FROM (SELECT DISTINCT Country, State, City, Region FROM clean)), "
        f"fact_orders AS (SELECT {_FACT_COLS} FROM clean s "
        "LEFT JOIN dim_customer c ON s.Customer_Name = c.Customer_Name AND s.Segment = c.Segment "
        "LEFT JOIN dim_product p ON s.Product_Name = p.Product_Name "
        "LEFT JOIN dim_location l ON s.City = l.City AND s.State = l.State), "
        f"fact_full AS (SELECT {_FACT_COLS} FROM clean s "
        "LEFT JOIN dim_customer c ON s.Customer_Name IS NOT DISTINCT FROM c.Customer_Name "
        "AND s.Segment IS NOT DISTINCT FROM c.Segment "
        "LEFT JOIN dim_product p ON s.Product_Name IS NOT DISTINCT FROM p.Product_Name "
        "AND s.Category IS NOT DISTINCT FROM p.Category AND s.Sub_Category IS NOT DISTINCT FROM p.Sub_Category "
        "LEFT JOIN dim_location l ON s.Country IS NOT DISTINCT FROM l.Country "
        "AND s.State IS NOT DISTINCT FROM l.State AND s.City IS NOT DISTINCT FROM l.City "
        "AND s.Region IS NOT DISTINCT FROM l.Region) "
    )


STAR_CTE = star_cte()

# Calendar days of the default range with the attributes the reports use.
CALENDAR_CTE = (
    "calendar AS (SELECT CAST(d AS DATE) AS Date, CAST(year(d) AS INTEGER) AS Year, "
    "'Q' || CAST(quarter(d) AS VARCHAR) AS Quarter_Label, "
    "CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS INTEGER) AS Week_Number, "
    "CAST(dayofweek(d) + 1 AS INTEGER) AS Weekday_Number, dayname(d) AS Weekday_Name, "
    "CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS Day_Type "
    "FROM range(DATE '2011-01-01', DATE '2016-01-01', INTERVAL 1 DAY) t(d))"
)

DIM_CUSTOMER_SQL = STAR_CTE + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = STAR_CTE + "SELECT * FROM dim_product"
DIM_LOCATION_SQL = STAR_CTE + "SELECT * FROM dim_location"
FACT_ORDERS_SQL = STAR_CTE + "SELECT * FROM fact_orders"
FACT_ORDERS_FULL_KEYS_SQL = STAR_CTE + "SELECT * FROM fact_full"
RECONCILE_ROWS_SQL = STAR_CTE + (
    "SELECT CAST((SELECT count(*) FROM clean) AS BIGINT) AS cleaned_rows, "
    "CAST((SELECT count(*) FROM fact_orders) AS BIGINT) AS fact_rows, "
    "(SELECT count(*) FROM clean) = (SELECT count(*) FROM fact_orders) AS rows_match"
)
