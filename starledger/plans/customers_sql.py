"""Cohorts, shared baskets and master records in SQL (used by tests)."""

from starledger.plans.clean_sql import CLEAN_SALES_LINES_SQL
from starledger.sources.export_sql import COMBINE_SOURCES_SQL

CUSTOMER_COHORTS_SQL = f"""WITH clean AS ({CLEAN_SALES_LINES_SQL}), bought AS (
    SELECT Customer_Name, Segment, date_trunc('month', Order_Date) AS month, Sales,
           min(date_trunc('month', Order_Date)) OVER (PARTITION BY Customer_Name, Segment) AS cohort
    FROM clean WHERE Customer_Name IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT (Customer_Name, Segment)) AS size FROM bought GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m'), date_diff('month', cohort, month)::INT, size, count(DISTINCT (Customer_Name, Segment)) AS active,
       round(active::DECIMAL(20,2) * 100 / size, 2)::DECIMAL(18,2), sum(Sales)
FROM bought JOIN sizes USING (cohort) GROUP BY cohort, month, size"""

BOUGHT_TOGETHER_SQL = f"""WITH clean AS ({CLEAN_SALES_LINES_SQL}), held AS (
    SELECT DISTINCT Customer_Name, Segment, Order_Date, regexp_replace(Sub_Category, '^[\\s\\x{{A0}}]+|[\\s\\x{{A0}}]+$', '', 'g') AS g
    FROM clean WHERE Customer_Name IS NOT NULL
), singles AS (SELECT g, count(*) AS n FROM held GROUP BY g),
pairs AS (
    SELECT a.g AS a, b.g AS b, count(*) AS n FROM held a JOIN held b
    ON a.Customer_Name = b.Customer_Name AND a.Segment = b.Segment AND a.Order_Date = b.Order_Date AND a.g < b.g GROUP BY ALL
)
SELECT p.a, p.b, x.n, y.n, p.n,
       p.n::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT Customer_Name, Segment, Order_Date FROM held)) / (x.n::DOUBLE * y.n)
FROM pairs p JOIN singles x ON x.g = p.a JOIN singles y ON y.g = p.b"""

CUSTOMER_MASTER_SQL = f"""WITH received AS (
    SELECT Customer_Name AS spelling, 1 AS line, 0 AS account, Sales FROM ({COMBINE_SOURCES_SQL})
    UNION ALL SELECT Account_Name, 0, 1, NULL FROM accounts
), names AS (
    SELECT *, nfc_normalize(trim(regexp_replace(spelling, '[\\p{{Z}}\\x09-\\x0D\\x{{85}}]+', ' ', 'g'))) AS name FROM received
), customers AS (SELECT *, nfc_normalize(lower(name)) AS customer FROM names WHERE name <> ''),
usual AS (
    SELECT customer, name FROM customers GROUP BY customer, name
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY count(*) DESC, name) = 1
)
SELECT u.name, count(DISTINCT spelling), sum(line), sum(account), sum(Sales)
FROM customers c JOIN usual u USING (customer) GROUP BY customer, u.name"""
