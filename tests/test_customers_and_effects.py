"""Master records, the profit bridge, the effect of discounts, and returning customers."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans.clean import clean_sales
from starledger.plans.customer_master import customer_master
from starledger.plans.effects import discount_effect, profit_bridge
from starledger.plans.effects_sql import DISCOUNT_EFFECT_SQL, PROFIT_BRIDGE_SQL
from starledger.plans.returning import customer_return_forecast
from starledger.sources.versions import Store, results_path
from tests.compare import duck
from tests.conftest import data_root


def _number(value):
    return None if value is None else float(value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, keys, tolerance", [
    (jobs.profit_bridge, PROFIT_BRIDGE_SQL, 2, 1e-3), (jobs.discount_effect, DISCOUNT_EFFECT_SQL, 1, 1e-6)])
def test_effects_equal_their_check_sql(spark, scale, job, sql, keys, tolerance):
    folder = os.path.join(data_root(), scale)
    found = {tuple(r)[:keys]: [_number(v) for v in tuple(r)[keys:]] for r in job(spark, folder).collect()}
    expected = {r[:keys]: [_number(v) for v in r[keys:]] for r in duck(folder).execute(sql).fetchall()}
    assert found.keys() == expected.keys() and len(found) > 10
    for key, values in found.items():
        assert values == pytest.approx(expected[key], abs=tolerance, rel=1e-9), key


def test_profit_bridge_by_hand(spark):
    # Made up: a and b go on, c leaves, d comes, a return cancels all of e's units, the product without a name goes on.
    rows = [("g", "a", 2013, 10, 100), ("g", "a ", 2014, 20, 150), ("g", "b", 2013, 10, 20), ("\tg", "b", 2014, 10, 30), ("g", "c", 2013, 5, 7),
            ("g", "d", 2014, 5, 9), ("g", "e", 2013, 3, 4), ("g", "e", 2013, -3, -1), ("g", "e", 2014, 2, None), ("g", None, 2013, 1, 1), ("g", None, 2014, 2, 1),
            ("g", "a", 2016, 1, 1), ("h", "a", 2013, 0, 5), ("h", "a", 2014, 1, 6)]
    found = {(r[0], r[1]): [float(v) for v in tuple(r)[2:]] for r in profit_bridge(
        spark.createDataFrame(rows, "Sub_Category string, Product_Name string, Order_Year int, Quantity int, Profit int")
        .withColumn("Profit", F.col("Profit").cast("decimal(18,2)"))).collect()}
    even, grown = 121 * 32 / 21, 100 * 2 + 20 + 1 * 2
    assert found.keys() == {("g", 2014), ("h", 2014)}
    assert found["g", 2014] == pytest.approx([131, even - 121, grown - even, 181 - grown, 9 - 7 - 3, 190])
    assert sum(found["g", 2014][:5]) == pytest.approx(190)
    assert found["h", 2014] == [5, 0, 0, 0, 1, 6]


def test_discount_effect_equals_a_fit_with_a_constant_for_each_product(spark):
    rng = np.random.default_rng(5)
    rows = [("g", f"p{i % 7}", float(rng.integers(0, 5)) / 10 if i % 7 else 0.3, int(rng.integers(1, 9)), round(float(rng.normal(50, 20)), 2)) for i in range(90)]
    rows += [("one discount", "a", 0.1, q, 1.0) for q in (1, 2, 3)] + [("no freedom", "a", 0.0, 4, 1.0), ("no freedom", "a", 0.5, 2, 2.0)]
    rows += [("g", None, 0.9, 99, 1.0), ("g", "p1", None, 99, 1.0), ("g", "p1", 0.9, 99, None)]
    lines = spark.createDataFrame(rows, "Sub_Category string, Product_Name string, Discount double, Quantity int, Profit double").withColumns(
        {"Discount": F.col("Discount").cast("decimal(10,4)"), "Profit": F.col("Profit").cast("decimal(18,2)")})
    found = {r[0]: tuple(r)[1:] for r in discount_effect(lines).collect()}

    used = rows[:90]
    x = np.array([[r[1] == f"p{k}" for k in range(7)] + [r[2]] for r in used], float)
    expected = []
    for column in (3, 4):
        y = np.array([r[column] for r in used], float)
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        variance = ((y - x @ fit) ** 2).sum() / (90 - 7 - 1)
        expected += [fit[-1] / 10, np.sqrt(variance * np.linalg.inv(x.T @ x)[-1, -1]) / 10]
    assert found["g"] == pytest.approx((90, 7, *expected))
    assert found["one discount"] == (3, 1, None, None, None, None)
    assert found["no freedom"] == (2, 1, pytest.approx(-0.4), None, pytest.approx(0.2), None)


def test_spellings_of_a_customer_become_one(spark):
    # Made-up names: white space of all kinds, letters in two parts, and one whose capital exists in two parts only.
    lines = [("Zoë  Hill", 1), (" Zoë Hill\t", 2), ("ZOË HILL", None), ("J̌an", 4), ("ǰan", 5), (" ", 6), (None, 7), ("Bo", None)]
    accounts = [("ZOË HILL",), ("zoë hill",), ("Ann",), (None,), ("",)]
    master, lookup = customer_master(
        spark.createDataFrame(lines, "Customer_Name string, Sales int").withColumn("Sales", F.col("Sales").cast("decimal(18,4)")),
        spark.createDataFrame(accounts, "Account_Name string"))
    assert {tuple(r) for r in master.collect()} == {
        ("ZOË HILL", 4, 3, 2, 3), ("J̌an", 2, 2, 0, 9), ("Bo", 1, 1, 0, None), ("Ann", 1, 0, 1, None)}
    assert {r[0]: r[1] for r in lookup.collect()} == {
        **dict.fromkeys(["Zoë  Hill", " Zoë Hill\t", "ZOË HILL", "zoë hill"], "ZOË HILL"), "J̌an": "J̌an", "ǰan": "J̌an", "Bo": "Bo", "Ann": "Ann"}


def test_master_and_lookup_are_replaced_together(spark):
    folder = os.path.join(data_root(), "sf0.001")
    first, again = jobs.customer_master(spark, folder).count(), jobs.customer_master(spark, folder).count()
    store = Store(spark, results_path(spark, "customer_master"))
    lookup = store.read("customer_spellings")
    assert first == again == store.read("customer_master").count() == lookup.select("Customer_Name").distinct().count()
    assert lookup.count() == lookup.select("Spelling").distinct().count() == store.read("customer_master").agg(F.sum("Spellings")).first()[0]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_return_forecast_beats_the_share_that_returned(spark, scale):
    clean = clean_sales(jobs.lines(spark, os.path.join(data_root(), scale))).where("Customer_Name is not null and Order_Date < '2016-01-01'").cache()
    rows = customer_return_forecast(clean).collect()
    tested = {(r["Customer_Name"], r["Segment"]): r for r in rows if r["Quarter"] == "2015-Q4"}
    coming = {(r["Customer_Name"], r["Segment"]): r for r in rows if r["Quarter"] == "2016-Q1"}
    assert len(tested) + len(coming) == len(rows)
    customers = {tuple(r)[:2]: (r["before"], r["back"]) for r in clean.groupBy("Customer_Name", "Segment").agg(
        F.bool_or(F.col("Order_Date") < "2015-10-01").alias("before"), F.bool_or(F.col("Order_Date") >= "2015-10-01").alias("back")).collect()}
    assert {k: r["Returned"] for k, r in tested.items()} == {k: back for k, (before, back) in customers.items() if before}
    assert coming.keys() == customers.keys() and all(r["Returned"] is None for r in coming.values())
    assert all(0 <= r["Return_Probability"] <= 1 for r in rows)
    share = np.mean([r["Returned"] for r in tested.values()])
    error = np.mean([(r["Return_Probability"] - r["Returned"]) ** 2 for r in tested.values()])
    assert error < 0.8 * share * (1 - share)

    # Without the quarter's own lines the forecast for it is the same.
    blind = {(r["Customer_Name"], r["Segment"]): r["Return_Probability"] for r in customer_return_forecast(clean.where("Order_Date < '2015-10-01'")).where("Quarter = '2015-Q4'").collect()}
    assert blind == pytest.approx({k: r["Return_Probability"] for k, r in tested.items()})


def test_first_customers_have_a_chance_as_well(spark):
    rows = spark.createDataFrame([("a", "Consumer", "1900-01-01"), ("b", None, "2015-11-01")], "Customer_Name string, Segment string, Order_Date string").withColumn("Order_Date", F.col("Order_Date").cast("date"))
    found = {tuple(r)[:4] for r in customer_return_forecast(rows).collect() if 0 <= r["Return_Probability"] <= 1}
    assert found == {("2015-Q4", "a", "Consumer", False), ("2016-Q1", "a", "Consumer", None), ("2016-Q1", "b", None, None)}
    assert customer_return_forecast(rows.limit(0)).count() == 0
