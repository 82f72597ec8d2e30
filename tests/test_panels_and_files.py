"""Shared baskets, the forecast, and sales files in text form."""

import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans.clean import clean_sales
from starledger.plans.customers import bought_together
from starledger.plans.customers_sql import BOUGHT_TOGETHER_SQL
from starledger.plans.forecast import sales_forecast
from starledger.sources.ingest import import_sales_files
from tests.compare import duck
from tests.conftest import data_root


def test_bought_together_equals_the_check_sql(spark):
    folder = os.path.join(data_root(), "odd")
    found = {tuple(r)[:5]: r["Lift"] for r in jobs.bought_together(spark, folder).collect()}
    expected = {tuple(r[:5]): r[5] for r in duck(folder).execute(BOUGHT_TOGETHER_SQL).fetchall()}
    assert found == pytest.approx(expected) and len(found) > 50


def test_a_basket_with_every_group_counts_each_pair_once(spark):
    # Made up: one customer buys all groups on one day, many times over; others buy one or two.
    groups = [f"g{i:02d}" for i in range(20)]
    bought = [("all", "2014-01-01", g) for g in groups] * 30 + [("one", "2014-01-01", "g03 "), ("two", "2014-01-02", "g03"), ("two", "2014-01-02", "\tg04"), (None, "2014-01-02", "g05")]
    lines = spark.createDataFrame(bought, "Customer_Name string, Order_Date string, Sub_Category string").withColumns(
        {"Order_Date": F.col("Order_Date").cast("date"), "Segment": F.lit("Consumer")})
    baskets: dict = {}
    for name, day, group in bought:
        if name:
            baskets.setdefault((name, day), set()).add(group.strip())
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    single = Counter(g for b in baskets.values() for g in b)
    found = {tuple(r)[:5]: r["Lift"] for r in bought_together(lines).collect()}
    assert found == pytest.approx({(a, b, single[a], single[b], n): n * len(baskets) / (single[a] * single[b]) for (a, b), n in both.items()})


def test_forecast_beats_last_year_without_looking_ahead(spark):
    lines = jobs.lines(spark, os.path.join(data_root(), "sf0.01"))
    clean = clean_sales(lines)
    rows = {(r["Sub_Category"], r["Month"]): r for r in sales_forecast(clean).collect()}
    assert len(rows) == 24 * len({g for g, _ in rows})
    sold = {(r[0], r[1]): float(r[2]) for r in clean.groupBy(F.regexp_replace("Sub_Category", r"(?U)^\s+|\s+$", ""), "Order_YearMonth").agg(F.sum("Sales")).collect()}
    tested = {k: r for k, r in rows.items() if k[1] < "2016"}
    assert all(float(r["Actual_Sales"]) == pytest.approx(sold.get(k, 0)) for k, r in tested.items())
    assert all(r["Actual_Sales"] is None and r["Forecast_Sales"] > 0 for k, r in rows.items() if k[1] >= "2016")
    error = sum(abs(r["Forecast_Sales"] - sold.get(k, 0)) for k, r in tested.items())
    assert error < 0.8 * sum(abs(sold.get((g, f"2014{m[4:]}"), 0) - sold.get((g, m), 0)) for g, m in tested)
    changed = clean.where("Order_Year < 2015 or Row_ID % 3 = 0").withColumn("Sales", F.when(F.col("Order_Year") == 2015, F.col("Sales") * 7).otherwise(F.col("Sales")).cast("decimal(18,2)"))
    again = {(r["Sub_Category"], r["Month"]): r["Forecast_Sales"] for r in sales_forecast(changed).collect()}
    assert {k: again[k] for k in tested} == pytest.approx({k: r["Forecast_Sales"] for k, r in tested.items()})


def test_files_with_columns_in_another_order_and_line_breaks_in_cells(spark, scratch):
    export = jobs.export_table(spark, os.path.join(data_root(), "odd"))
    columns = export.columns
    # Made-up cells with everything that text files can get wrong.
    odd = ['a "b", c', "two\nlines", "\r\nstart", " outer ", "", None, "#no comment", "\\back\\", "1,5", '"']
    rows = [[f"{i}" if c == "Row_ID" else odd[i] if c in ("City", "Product_Name") else "x" for c in columns] for i in range(len(odd))]

    def cell(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"' if any(x in value for x in ',"\n\r') else value

    os.mkdir(os.path.join(scratch, "in"))
    for k, order in enumerate((columns, columns[::-1], sorted(columns))):
        part = rows[k::3]
        text = [",".join(c.replace("_", " " if k else "-") for c in order)] + [",".join(cell(r[columns.index(c)]) for c in order) for r in part]
        with open(os.path.join(scratch, "in", f"part{k}.csv"), "w", newline="", encoding="utf-8") as f:
            f.write("\n".join(text) + "\n")
    found = {r["Row_ID"]: (r["City"], r["Product_Name"], r["Segment"]) for r in import_sales_files(spark, os.path.join(scratch, "in")).collect()}
    assert found == {i: (v or None, v or None, "x") for i, v in enumerate(odd)}
