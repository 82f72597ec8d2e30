"""Checks of jobs whose results are approximate or are not stated in SQL."""

import os
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import duckdb
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans.quality import whitespace_anomalies
from starledger.sources.schema import SOURCE_FIELDS
from tests.conftest import data_root

TEXT = ("Ship_Mode", "Customer_Name", "Segment", "Country", "City", "State", "Region", "Category",
        "Sub_Category", "Product_Name")


def _folder(scale="sf0.01"):
    return os.path.join(data_root(), scale)


def test_whitespace_anomalies_brute_force(spark):
    folder = _folder("odd")
    raw = spark.read.parquet(os.path.join(folder, "retail_lines.parquet"))
    want = []
    for r in raw.select("Row_ID", *TEXT).collect():
        for c in TEXT:
            v = r[c]
            if v is None:
                continue
            t = v.strip(" ")
            if t and (t[0].isspace() or t[-1].isspace()):
                want.append((r["Row_ID"], c, v))
    got = [tuple(r) for r in whitespace_anomalies(raw).collect()]
    assert sorted(got) == sorted(want)
    assert want


def _rank_ok(values, v, p, tol=0.01):
    """True if v occurs in values and its rank range is within tol*n of the exact discrete percentile."""
    values = sorted(values)
    n = len(values)
    if v not in values:
        return False
    target = next(i for i in range(n) if (i + 1) >= p * n)
    lo = values.index(v)
    hi = n - 1 - values[::-1].index(v)
    return lo - tol * n <= target <= hi + tol * n


def test_approx_quantiles_within_rank_tolerance(spark):
    folder = _folder()
    q = jobs.approx_sales_quantiles(spark, folder).collect()
    clean = jobs.clean_sales_lines(spark, folder)
    groups = {}
    for r in clean.select("Sub_Category", "Sales").collect():
        groups.setdefault(r["Sub_Category"], []).append(r["Sales"])
    assert len(q) == len(groups)
    for r in q:
        vals = groups[r["Sub_Category"]]
        assert r["Lines"] == len(vals)
        assert _rank_ok(vals, r["Median_Sales"], 0.5)
        assert _rank_ok(vals, r["P90_Sales"], 0.9)


def test_approx_outlier_limits(spark):
    folder = _folder()
    lim = jobs.approx_outlier_limits(spark, folder).collect()
    raw = jobs.lines(spark, folder).select(F.trim("Sub_Category").alias("g"), "Sales").where("Sales is not null")
    groups = {}
    for r in raw.collect():
        groups.setdefault(r["g"], []).append(r["Sales"])
    for r in lim:
        vals = groups[r["Sub_Category"]]
        assert _rank_ok(vals, r["Q1"], 0.25) and _rank_ok(vals, r["Q3"], 0.75)
        iqr = r["Q3"] - r["Q1"]
        assert r["Lower_Limit"] == (r["Q1"] - D("1.5") * iqr).quantize(D("0.0001"), rounding=ROUND_HALF_UP)
        assert r["Upper_Limit"] == (r["Q3"] + D("1.5") * iqr).quantize(D("0.0001"), rounding=ROUND_HALF_UP)


def test_approx_distinct_counts(spark):
    folder = _folder()
    approx = jobs.kpi_distinct_counts_approx(spark, folder).first()
    exact = jobs.kpi_summary(spark, folder).first()
    assert abs(approx["Total_Orders"] - exact["Total_Orders"]) <= 0.02 * exact["Total_Orders"]
    assert abs(approx["Total_Customers"] - exact["Total_Customers"]) <= 0.02 * exact["Total_Customers"]


def test_source_schema_check(spark):
    rep = {r["Column_Name"]: r for r in jobs.source_schema_check(spark, _folder()).collect()}
    assert len(rep) == 18
    assert all(rep[n]["Status"] == "ok" for n, _ in SOURCE_FIELDS)
    assert rep["Loaded_At"]["Status"] == "extra"


def test_fan_out_profile_sizes_the_fact(spark):
    from starledger.plans.quality import fact_fan_out_profile, reconcile_sales_totals
    from starledger.plans.star import build_star

    folder = os.path.join(data_root(), "sf0.01")
    star = build_star(spark, jobs.clean_sales_lines(spark, folder))
    profile = fact_fan_out_profile(star.clean).agg(
        F.sum("Lines"), F.sum("Fact_Rows"), F.sum("Sales"), F.sum("Fact_Sales")
    ).first()
    totals = reconcile_sales_totals(star.clean, star.fact).first()
    assert profile[0] == star.clean.count()
    assert profile[1] == star.fact.count()
    assert (profile[2], profile[3]) == (totals["cleaned_sales"], totals["fact_sales"])
