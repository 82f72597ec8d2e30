"""Check SQL (DuckDB) for the cleaning step, used by tests as an independent check."""

from starledger.plans.sql_text import round_ratio

_TEXT = ("Ship_Mode", "Customer_Name", "Segment", "Country", "City", "State", "Region",
         "Category", "Sub_Category", "Product_Name")

# The 27 cleaned columns over a table with the 17 source columns.
CLEANED_SELECT = (
    "SELECT Row_ID, Order_Date, Ship_Date, "
    + ", ".join(f"trim({c}, ' ') AS {c}" for c in _TEXT)
    + ", CAST(round(Sales, 2) AS DECIMAL(18,2)) AS Sales, Quantity,"
    " CAST(round(Discount, 4) AS DECIMAL(9,4)) AS Discount,"
    " CAST(round(Profit, 2) AS DECIMAL(18,2)) AS Profit,"
    " CAST(date_diff('day', Order_Date, Ship_Date) AS INTEGER) AS Days_To_Ship,"
    " CASE WHEN Sales = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE "
    + round_ratio("Profit", "Sales", 2, factor=100, scale=4)
    + " END AS Profit_Margin_Pct,"
    " CAST(round(CAST(Sales AS DECIMAL(28,4)) * (1 - Discount), 2) AS DECIMAL(18,2)) AS Net_Revenue,"
    " CAST(year(Order_Date) AS INTEGER) AS Order_Year, CAST(month(Order_Date) AS INTEGER) AS Order_Month,"
    " strftime(Order_Date, '%Y-%m') AS Order_YearMonth, monthname(Order_Date) AS Order_Month_Name,"
    " CAST(quarter(Order_Date) AS INTEGER) AS Order_Quarter,"
    " CASE WHEN Profit > 0 THEN 'Profitable' WHEN Profit = 0 THEN 'Break Even' ELSE 'Loss' END AS Profit_Status,"
    " CASE WHEN Discount = 0 THEN 'No Discount' WHEN Discount <= 0.10 THEN 'Low (1-10%)'"
    " WHEN Discount <= 0.30 THEN 'Medium (11-30%)' ELSE 'High (31%+)' END AS Discount_Tier"
)
REQUIRED = "Order_Date IS NOT NULL AND Sales IS NOT NULL AND Quantity IS NOT NULL"

CLEAN_SALES_LINES_SQL = f"{CLEANED_SELECT} FROM retail_lines WHERE {REQUIRED}"

QUARANTINE_DROPPED_LINES_SQL = (
    "SELECT Row_ID, Order_Date, Sales, Quantity, "
    "list_filter([CASE WHEN Order_Date IS NULL THEN 'Order_Date' END, "
    "CASE WHEN Sales IS NULL THEN 'Sales' END, CASE WHEN Quantity IS NULL THEN 'Quantity' END], "
    "lambda x: x IS NOT NULL) AS Reasons "
    f"FROM retail_lines WHERE NOT ({REQUIRED})"
)

DEDUPE_LINES_SQL = f"{CLEANED_SELECT} FROM (SELECT DISTINCT * FROM retail_lines) WHERE {REQUIRED}"
