"""The profit bridge and the effect of discounts in SQL (used by tests)."""

from starledger.plans.clean_sql import CLEAN_SALES_LINES_SQL


def _bare(column: str) -> str:
    return rf"regexp_replace({column}, '^[\p{{Z}}\x09-\x0D\x{{85}}]+|[\p{{Z}}\x09-\x0D\x{{85}}]+$', '', 'g')"


PROFIT_BRIDGE_SQL = f"""WITH clean AS ({CLEAN_SALES_LINES_SQL}), sums AS (
    SELECT {_bare('Sub_Category')} AS g, {_bare('Product_Name')} AS product, Order_Year AS y, sum(Quantity)::DOUBLE AS q, coalesce(sum(Profit), 0) AS p
    FROM clean GROUP BY ALL
), years AS (SELECT DISTINCT g, y FROM sums), both_years AS (
    SELECT coalesce(b.g, a.g) AS g, coalesce(b.y, a.y + 1) AS y, coalesce(a.q, 0) AS q0, coalesce(b.q, 0) AS q1, coalesce(a.p, 0) AS p0, coalesce(b.p, 0) AS p1
    FROM sums a FULL JOIN sums b ON a.g = b.g AND a.product IS NOT DISTINCT FROM b.product AND a.y + 1 = b.y
), parts AS (
    SELECT g, y, sum(p0) AS before, sum(p1) AS now, sum(p0) FILTER (q0 > 0 AND q1 > 0) AS kept0,
           sum(p0) FILTER (q0 > 0 AND q1 > 0) * sum(q1) FILTER (q0 > 0 AND q1 > 0) / sum(q0) FILTER (q0 > 0 AND q1 > 0) AS even,
           sum(p0 * q1 / q0) FILTER (q0 > 0 AND q1 > 0) AS grown, sum(p1) FILTER (q0 > 0 AND q1 > 0) AS kept1,
           sum(p1 - p0) FILTER (NOT (q0 > 0 AND q1 > 0)) AS other
    FROM both_years GROUP BY g, y
)
SELECT p.g, p.y, before, coalesce(even - kept0, 0), coalesce(grown - even, 0), coalesce(kept1 - grown, 0), coalesce(other, 0)::DOUBLE, now
FROM parts p JOIN years b ON b.g = p.g AND b.y = p.y JOIN years a ON a.g = p.g AND a.y + 1 = p.y"""

DISCOUNT_EFFECT_SQL = f"""WITH clean AS ({CLEAN_SALES_LINES_SQL}), used AS (
    SELECT {_bare('Sub_Category')} AS g, {_bare('Product_Name')} AS product, Discount::DOUBLE AS d, Quantity::DOUBLE AS q, Profit::DOUBLE AS p
    FROM clean WHERE Product_Name IS NOT NULL AND Discount IS NOT NULL AND Profit IS NOT NULL
), own AS (
    SELECT g, product, d - avg(d) OVER w AS d, q - avg(q) OVER w AS q, p - avg(p) OVER w AS p, min(d) OVER w < max(d) OVER w AS varied
    FROM used WINDOW w AS (PARTITION BY g, product)
), slopes AS (
    SELECT g, count(*) AS n, count(DISTINCT product) AS products, sum(d * d) FILTER (varied) AS dd,
           sum(d * q) FILTER (varied) / dd AS bq, sum(d * p) FILTER (varied) / dd AS bp
    FROM own GROUP BY g
), rest AS (SELECT g, sum((q - bq * d) ** 2) AS q, sum((p - bp * d) ** 2) AS p FROM own JOIN slopes USING (g) GROUP BY g)
SELECT g, n, products, bq / 10, CASE WHEN n - products > 1 THEN sqrt(rest.q / (n - products - 1) / dd) / 10 END,
       bp / 10, CASE WHEN n - products > 1 THEN sqrt(rest.p / (n - products - 1) / dd) / 10 END
FROM slopes JOIN rest USING (g)"""
