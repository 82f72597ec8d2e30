"""Check SQL (DuckDB) for typed export ingestion and its parse-error report, used by tests."""

_DEC = r"^\s*(-?[0-9]+(\.[0-9]+)?)\s*$"
_INT = r"^\s*(-?[0-9]+)(\.0+)?\s*$"
_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _typed(c: str) -> str:
    if c in ("Order_Date", "Ship_Date"):
        return f"CASE WHEN regexp_full_match({c}, '{_DATE}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
    if c in ("Row_ID", "Quantity"):
        t = "BIGINT" if c == "Row_ID" else "INTEGER"
        return f"TRY_CAST(regexp_extract({c}, '{_INT}', 1) AS {t})"
    if c in ("Sales", "Profit"):
        return f"TRY_CAST(regexp_extract({c}, '{_DEC}', 1) AS DECIMAL(18,4))"
    if c == "Discount":
        return f"TRY_CAST(regexp_extract({c}, '{_DEC}', 1) AS DECIMAL(9,6))"
    return c


_COLS = ("Row_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_Name", "Segment", "Country", "City",
         "State", "Region", "Category", "Sub_Category", "Product_Name", "Sales", "Quantity", "Discount", "Profit")
_TYPED = ("Row_ID", "Order_Date", "Ship_Date", "Sales", "Quantity", "Discount", "Profit")

INGEST_SALES_EXPORT_SQL = "SELECT " + ", ".join(f"{_typed(c)} AS {c}" for c in _COLS) + " FROM retail_export"

EXPORT_PARSE_ERRORS_SQL = " UNION ALL ".join(
    f"SELECT Row_ID AS Row_Ref, '{c}' AS Column_Name, {c} AS Raw_Value FROM retail_export "
    f"WHERE {c} IS NOT NULL AND ({_typed(c)}) IS NULL"
    for c in _TYPED
)

COMBINE_SOURCES_SQL = (
    "SELECT * EXCLUDE (Loaded_At) FROM retail_lines UNION ALL (" + INGEST_SALES_EXPORT_SQL + ")"
)
