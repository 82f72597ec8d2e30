"""Check SQL (DuckDB) for the preparation steps, used by tests."""

_LIMITS = (
    "WITH g AS (SELECT Row_ID, Sub_Category, trim(Sub_Category, ' ') AS grp, Sales FROM retail_lines), "
    "q AS (SELECT grp, quantile_disc(Sales, 0.25) AS q1, quantile_disc(Sales, 0.75) AS q3 "
    "FROM g WHERE Sales IS NOT NULL GROUP BY grp), "
    "lim AS (SELECT grp, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q) "
)

CLEAN_OUTLIERS_DROP_SQL = _LIMITS + (
    "SELECT g.Row_ID, g.Sub_Category, g.Sales FROM g LEFT JOIN lim USING (grp) "
    "WHERE g.Sales IS NULL OR NOT (g.Sales < lim.lo OR g.Sales > lim.hi)"
)

CLEAN_OUTLIERS_FLAG_SQL = _LIMITS + (
    "SELECT g.Row_ID, g.Sub_Category, g.Sales, CAST(lim.lo AS DECIMAL(28,4)) AS Lower_Limit, "
    "CAST(lim.hi AS DECIMAL(28,4)) AS Upper_Limit, "
    "CASE WHEN g.Sales IS NULL THEN NULL ELSE coalesce(g.Sales < lim.lo OR g.Sales > lim.hi, false) END "
    "AS Is_Outlier, CAST(CASE WHEN g.Sales < lim.lo THEN lim.lo WHEN g.Sales > lim.hi THEN lim.hi "
    "ELSE g.Sales END AS DECIMAL(28,4)) AS Capped_Sales FROM g LEFT JOIN lim USING (grp)"
)

FILL_MISSING_DISCOUNT_SQL = (
    "WITH g AS (SELECT Row_ID, Sub_Category, trim(Sub_Category, ' ') AS grp, Discount FROM retail_lines), "
    "m AS (SELECT grp, quantile_disc(Discount, 0.5) AS med FROM g "
    "WHERE Discount IS NOT NULL GROUP BY grp) "
    "SELECT g.Row_ID, g.Sub_Category, coalesce(g.Discount, m.med) AS Discount, "
    "(g.Discount IS NULL AND m.med IS NOT NULL) AS Discount_Filled FROM g LEFT JOIN m USING (grp)"
)

FILL_MISSING_SHIP_MODE_SQL = (
    "WITH g AS (SELECT Row_ID, Segment, trim(Segment, ' ') AS grp, trim(Ship_Mode, ' ') AS Ship_Mode "
    "FROM retail_lines), "
    "c AS (SELECT grp, Ship_Mode, count(*) AS n FROM g WHERE Ship_Mode IS NOT NULL GROUP BY ALL), "
    "m AS (SELECT grp, arg_min(Ship_Mode, (-n, Ship_Mode)) AS mode FROM c GROUP BY grp) "
    "SELECT g.Row_ID, g.Segment, coalesce(g.Ship_Mode, m.mode) AS Ship_Mode, "
    "(g.Ship_Mode IS NULL AND m.mode IS NOT NULL) AS Ship_Mode_Filled FROM g LEFT JOIN m USING (grp)"
)
