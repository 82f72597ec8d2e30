"""Monthly totals after a refresh and after a withdrawn load, each as a full build in SQL (used by tests)."""

_TOTALS = """SELECT strftime(Order_Date, '%Y-%m') AS Order_YearMonth, {lines} AS Lines,
    sum(round(Sales, 2)) {kept} AS Total_Sales, sum(round(Profit, 2)) {kept} AS Total_Profit, sum(Quantity) {kept} AS Total_Units, {changed}
FROM retail_lines WHERE Order_Date IS NOT NULL AND Sales IS NOT NULL AND Quantity IS NOT NULL GROUP BY 1"""

NIGHTLY_REFRESH_SQL = _TOTALS.format(
    lines="count(*)", kept="", changed="count(*) FILTER (WHERE Loaded_At >= TIMESTAMP '2015-12-01') AS New_Lines")

_STAYS = "FILTER (WHERE NOT (Loaded_At >= TIMESTAMP '2015-11-01' AND Loaded_At < TIMESTAMP '2015-12-01'))"
WITHDRAW_LOAD_SQL = _TOTALS.format(
    lines=f"count(*) {_STAYS}", kept=_STAYS,
    changed="count(*) FILTER (WHERE Loaded_At >= TIMESTAMP '2015-11-01' AND Loaded_At < TIMESTAMP '2015-12-01') AS Removed_Lines",
) + f" HAVING count(*) {_STAYS} > 0"
