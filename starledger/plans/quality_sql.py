"""Check SQL (DuckDB) for the data-quality reports, used by tests."""

from starledger.plans.clean_sql import CLEANED_SELECT, REQUIRED
from starledger.plans.sql_text import money, round_ratio
from starledger.plans.star_sql import STAR_CTE

_CLEAN = f"WITH clean AS ({CLEANED_SELECT} FROM retail_lines WHERE {REQUIRED}) "
_SRC = ("Row_ID, Order_Date, Ship_Date, Ship_Mode, Customer_Name, Segment, Country, City, State, "
        "Region, Category, Sub_Category, Product_Name, Sales, Quantity, Discount, Profit")

DUPLICATE_LINES_SQL = (
    "SELECT Row_ID, Loaded_At, CAST(count(*) AS BIGINT) AS Copies FROM retail_lines "
    "GROUP BY ALL HAVING count(*) >= 2"
).replace("GROUP BY ALL", f"GROUP BY {_SRC}, Loaded_At")

ROW_ID_CONFLICTS_SQL = (
    f"SELECT Row_ID, CAST(count(*) AS BIGINT) AS Versions, CAST(sum(n) AS BIGINT) AS Rows "
    f"FROM (SELECT {_SRC}, count(*) AS n FROM retail_lines GROUP BY {_SRC}) "
    "GROUP BY Row_ID HAVING count(*) >= 2"
)

PRODUCT_NAME_COLLISIONS_SQL = _CLEAN + (
    "SELECT Product_Name, CAST(count(*) AS BIGINT) AS Variants, CAST(sum(n) AS BIGINT) AS Lines "
    "FROM (SELECT Product_Name, Category, Sub_Category, count(*) AS n FROM clean "
    "WHERE Product_Name IS NOT NULL GROUP BY ALL) GROUP BY Product_Name HAVING count(*) >= 2"
)

LOCATION_PAIR_COLLISIONS_SQL = _CLEAN + (
    "SELECT City, State, CAST(count(*) AS BIGINT) AS Variants, CAST(sum(n) AS BIGINT) AS Lines "
    "FROM (SELECT City, State, Country, Region, count(*) AS n FROM clean "
    "WHERE City IS NOT NULL AND State IS NOT NULL GROUP BY ALL) GROUP BY City, State HAVING count(*) >= 2"
)

CUSTOMERS_MULTI_SEGMENT_SQL = _CLEAN + (
    "SELECT Customer_Name, CAST(count(*) AS BIGINT) AS Segments, CAST(sum(n) AS BIGINT) AS Lines "
    "FROM (SELECT Customer_Name, Segment, count(*) AS n FROM clean "
    "WHERE Customer_Name IS NOT NULL GROUP BY ALL) GROUP BY Customer_Name HAVING count(*) >= 2"
)

NULL_PROFILE_SQL = (
    "SELECT name AS Column_Name, CAST(nulls AS BIGINT) AS Null_Count, CAST(total AS BIGINT) AS Row_Count "
    "FROM (UNPIVOT (SELECT count(*) AS total, "
    + ", ".join(f"count(*) - count({c}) AS {c}" for c in (_SRC + ", Loaded_At").split(", "))
    + " FROM retail_lines) ON COLUMNS(* EXCLUDE (total)) INTO NAME name VALUE nulls)"
)

SHIP_BEFORE_ORDER_SQL = _CLEAN + (
    "SELECT Row_ID, Order_Date, Ship_Date, Days_To_Ship FROM clean WHERE Days_To_Ship < 0"
)

UNMATCHED_FACT_ROWS_SQL = STAR_CTE + (
    "SELECT Row_ID, Sales, list_filter([CASE WHEN Customer_Key IS NULL THEN 'customer' END, "
    "CASE WHEN Product_Key IS NULL THEN 'product' END, CASE WHEN Location_Key IS NULL THEN 'location' END], "
    "lambda x: x IS NOT NULL) AS Missing FROM fact_orders "
    "WHERE Customer_Key IS NULL OR Product_Key IS NULL OR Location_Key IS NULL"
)

CASE_VARIANT_NAMES_SQL = _CLEAN + (
    "SELECT lower(Customer_Name) AS Name_Folded, list_sort(list(DISTINCT Customer_Name)) AS Spellings, "
    "CAST(count(*) AS BIGINT) AS Lines FROM clean WHERE Customer_Name IS NOT NULL "
    "GROUP BY lower(Customer_Name) HAVING count(DISTINCT Customer_Name) >= 2"
)

LATE_ARRIVALS_SQL = (
    "SELECT Row_ID, Order_Date, Loaded_At, "
    "CAST(date_diff('day', Order_Date, CAST(timezone('UTC', Loaded_At) AS DATE)) AS INTEGER) AS Lag_Days "
    "FROM retail_lines WHERE Order_Date IS NOT NULL "
    "AND date_diff('day', Order_Date, CAST(timezone('UTC', Loaded_At) AS DATE)) > 30"
)

LATE_RESTATEMENT_BY_MONTH_SQL = (
    "WITH l AS (SELECT strftime(Order_Date, '%Y-%m') AS ym, CAST(round(Sales, 2) AS DECIMAL(18,2)) AS s, "
    "CAST(timezone('UTC', Loaded_At) AS DATE) < CAST(date_trunc('month', Order_Date) + INTERVAL 2 MONTH AS DATE) "
    f"AS on_time FROM retail_lines WHERE {REQUIRED}), "
    "a AS (SELECT ym, sum(s) AS f, coalesce(sum(s) FILTER (WHERE on_time), 0) AS o, "
    "count(*) FILTER (WHERE NOT on_time) AS late FROM l GROUP BY ym) "
    f"SELECT ym AS Order_YearMonth, {money('f')} AS Final_Sales, {money('o')} AS On_Time_Sales, "
    f"CAST(late AS BIGINT) AS Late_Lines, {round_ratio('f - o', 'f', 2, factor=100)} AS Restated_Pct FROM a"
)

# The Unicode White_Space characters, spelled out (DuckDB's \s covers ASCII only).
_WS = r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TEXT = ("Ship_Mode", "Customer_Name", "Segment", "Country", "City", "State", "Region", "Category",
         "Sub_Category", "Product_Name")

WHITESPACE_ANOMALIES_SQL = " UNION ALL ".join(
    f"SELECT Row_ID, '{c}' AS Column_Name, {c} AS Raw_Value FROM retail_lines "
    f"WHERE {c} IS NOT NULL AND regexp_matches(trim({c}, ' '), '^{_WS}|{_WS}$')"
    for c in _TEXT
)

SOURCE_SCHEMA_CHECK_SQL = (
    "WITH expected(pos, Column_Name, Expected_Type) AS (VALUES "
    "(1, 'Row_ID', 'bigint'), (2, 'Order_Date', 'date'), (3, 'Ship_Date', 'date'), (4, 'Ship_Mode', 'string'), "
    "(5, 'Customer_Name', 'string'), (6, 'Segment', 'string'), (7, 'Country', 'string'), (8, 'City', 'string'), "
    "(9, 'State', 'string'), (10, 'Region', 'string'), (11, 'Category', 'string'), "
    "(12, 'Sub_Category', 'string'), (13, 'Product_Name', 'string'), (14, 'Sales', 'decimal(18,4)'), "
    "(15, 'Quantity', 'int'), (16, 'Discount', 'decimal(9,6)'), (17, 'Profit', 'decimal(18,4)')), "
    "found AS (SELECT column_name AS Column_Name, CASE "
    "WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'INTEGER' THEN 'int' "
    "WHEN column_type = 'DATE' THEN 'date' WHEN column_type = 'VARCHAR' THEN 'string' "
    "WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' "
    "WHEN column_type LIKE 'DECIMAL%' THEN lower(replace(column_type, ' ', '')) "
    "ELSE lower(column_type) END AS Found_Type FROM (DESCRIBE retail_lines)) "
    "SELECT coalesce(e.Column_Name, f.Column_Name) AS Column_Name, e.Expected_Type, f.Found_Type, "
    "CASE WHEN e.Column_Name IS NULL THEN 'extra' WHEN f.Column_Name IS NULL THEN 'missing' "
    "WHEN e.Expected_Type = f.Found_Type THEN 'ok' ELSE 'type_mismatch' END AS Status "
    "FROM expected e FULL OUTER JOIN found f ON e.Column_Name = f.Column_Name"
)

# Brute force: each cleaned line counts the product and location rows its partial-key
# joins would match (at least one fact row per line).
FACT_FAN_OUT_PROFILE_SQL = _CLEAN + (
    ", prod AS (SELECT DISTINCT Product_Name, Category, Sub_Category FROM clean), "
    "loc AS (SELECT DISTINCT City, State, Country, Region FROM clean), "
    "per_line AS (SELECT c.Sales, "
    "greatest((SELECT count(*) FROM prod p WHERE p.Product_Name = c.Product_Name), 1) AS pv, "
    "greatest((SELECT count(*) FROM loc l WHERE l.City = c.City AND l.State = c.State), 1) AS lv "
    "FROM clean c) "
    "SELECT CAST(pv AS BIGINT) AS Product_Variants, CAST(lv AS BIGINT) AS Location_Variants, "
    "CAST(pv * lv AS BIGINT) AS Fan_Out, CAST(count(*) AS BIGINT) AS Lines, "
    "CAST(sum(pv * lv) AS BIGINT) AS Fact_Rows, "
    f"{money('sum(Sales)')} AS Sales, {money('sum(Sales * pv * lv)')} AS Fact_Sales "
    "FROM per_line GROUP BY ALL"
)
