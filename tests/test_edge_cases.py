"""Hand-checked cases on small rows built by the tests.

All names, places and amounts below are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.operators.keys import assign_dense_keys
from starledger.plans import kpis, prepare, quality
from starledger.plans.clean import clean_sales, dedupe_then_clean
from starledger.plans.star import build_star, dim_date
from starledger.sources.schema import SOURCE_SCHEMA, SchemaError, require_source_schema

d = dt.date

# Row_ID, Order_Date, Ship_Date, Ship_Mode, Customer_Name, Segment, Country, City, State, Region,
# Category, Sub_Category, Product_Name, Sales, Quantity, Discount, Profit  (made-up test rows)
EDGE = [
    (1, d(2011, 1, 1), d(2011, 1, 4), " Standard ", " Ann Lee ", "Consumer", "US", "Springfield", "Illinois",
     "Central", "Furniture", "Chairs", " Desk Chair", D("100.005"), 2, D("0"), D("20.005")),
    (2, d(2011, 1, 2), d(2011, 1, 6), "Standard", "Ann Lee", "Consumer", "US", "Springfield", "Ohio", "East",
     "Technology", "Phones", "Desk Phone", D("200"), 1, D("0.10"), D("0")),
    (3, d(2012, 2, 29), d(2012, 2, 28), "Express", "Bo Kim", "Corporate", "US", "Springfield", "Ohio", "East",
     "Furniture", "Chairs", "Desk Chair", D("50"), 5, D("0.30"), D("-10")),
    (4, d(2012, 12, 31), d(2012, 12, 29), "Express", "Ann Lee", "Corporate", "US", "Austin", "Texas", "Central",
     "Office", "Paper", "Notepad", D("0"), 1, D("0.80"), D("-5")),
    (5, d(2014, 6, 15), None, "Freight", "Bo Kim", "Corporate", "US", "Austin", "Texas", "Central",
     "Office", "Paper", "Notepad", D("80"), 4, None, None),
    (6, d(2014, 6, 16), d(2014, 6, 16), "Standard", None, "Consumer", "US", "Austin", "Texas", "Central",
     "Technology", "Phones", "Desk Phone", D("10"), 1, D("0.10004"), D("-0.004")),
    (7, d(2014, 7, 1), d(2014, 7, 2), "Standard", "Bo Kim", "Corporate", "US", None, "Texas", "Central",
     "Office", "Paper", None, D("40"), 3, D("-0.05"), D("8")),
    (8, None, d(2011, 1, 6), "Standard", "Cy Roy", "Consumer", "US", "Austin", "Texas", "Central",
     "Office", "Paper", "Notepad", D("5"), 1, D("0"), D("1")),
    (9, d(2011, 1, 2), d(2011, 1, 6), "Standard", "Cy Roy", "Consumer", "US", "Austin", "Texas", "Central",
     "Office", "Paper", "Notepad", None, 1, D("0"), D("1")),
    (10, d(2011, 1, 2), d(2011, 1, 6), "Standard", "Cy Roy", "Consumer", "US", "Austin", "Texas", "Central",
     "Office", "Paper", "Notepad", D("5"), None, D("0"), D("1")),
]


@pytest.fixture(scope="module")
def edge_star(spark):
    raw = spark.createDataFrame(EDGE, SOURCE_SCHEMA)
    return build_star(spark, clean_sales(raw))


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_edge_fact_rows(edge_star):
    got = {r["Row_ID"]: r for r in edge_star.fact.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    expect = {
        1: (2, 2, 1, 3, D("100.01"), D("0.0000"), D("20.01"), D("100.01"), D("20.00"), "Profitable", "No Discount"),
        2: (2, 3, 2, 4, D("200.00"), D("0.1000"), D("0.00"), D("180.00"), D("0.00"), "Break Even", "Low (1-10%)"),
        3: (4, 2, 2, -1, D("50.00"), D("0.3000"), D("-10.00"), D("35.00"), D("-20.00"), "Loss", "Medium (11-30%)"),
        4: (3, 4, 4, -2, D("0.00"), D("0.8000"), D("-5.00"), D("0.00"), D("0.00"), "Loss", "High (31%+)"),
        5: (4, 4, 4, None, D("80.00"), None, None, None, None, "Loss", "High (31%+)"),
        6: (None, 3, 4, 0, D("10.00"), D("0.1000"), D("0.00"), D("9.00"), D("-0.04"), "Loss", "Medium (11-30%)"),
        7: (4, None, None, 1, D("40.00"), D("-0.0500"), D("8.00"), D("42.00"), D("20.00"), "Profitable",
            "Low (1-10%)"),
    }
    cols = ("Customer_Key", "Product_Key", "Location_Key", "Days_To_Ship", "Sales", "Discount", "Profit",
            "Net_Revenue", "Profit_Margin_Pct", "Profit_Status", "Discount_Tier")
    for rid, want in expect.items():
        assert tuple(got[rid][c] for c in cols) == want, rid


def test_edge_summary(edge_star):
    r = kpis.kpi_summary(edge_star.fact).first()
    assert tuple(r) == (7, 3, D("480.01"), D("366.01"), D("13.01"), D("2.71"), 17, 0)


def test_edge_views(edge_star):
    f = edge_star.fact
    assert _rows(kpis.sales_by_category(f, edge_star.dim_product), "Category", "Total_Sales", "Margin_Pct") == [
        ("Furniture", D("150.01"), D("6.67")), ("Office", D("80.00"), D("-6.25")),
        ("Technology", D("210.00"), D("0.00"))]
    assert _rows(kpis.shipping_analysis(f), "Ship_Mode", "Order_Count", "Avg_Days_To_Ship", "Min_Days",
                 "Max_Days") == [("Express", 2, -1, -2, -1), ("Freight", 1, None, None, None),
                                 ("Standard", 4, 2, 0, 4)]
    assert _rows(kpis.discount_impact(f), "Discount_Tier", "Avg_Discount_Pct", "Margin_Pct", "Loss_Transactions") == [
        ("High (31%+)", D("80.0"), D("-6.25"), 1), ("Low (1-10%)", D("2.5"), D("3.33"), 0),
        ("Medium (11-30%)", D("20.0"), D("-16.67"), 1), ("No Discount", D("0.0"), D("20.01"), 0)]
    assert _rows(kpis.yoy_comparison(f), "Order_Year", "Prev_Year_Sales", "Sales_Growth_Pct") == [
        (2011, None, None), (2012, D("300.01"), D("-83.33")), (2014, D("50.00"), D("160.00"))]
    assert _rows(kpis.sales_by_segment(f, edge_star.dim_customer), "Segment", "Customer_Count", "Order_Count",
                 "Avg_Order_Value", "Margin_Pct") == [("Consumer", 1, 2, D("150.01"), D("6.67")),
                                                      ("Corporate", 2, 4, D("42.50"), D("-4.12"))]
    month = _rows(kpis.sales_by_month(f), "Order_YearMonth", "Margin_Pct")
    assert ("2012-12", None) in month


def test_fanout_modes(spark):
    base = list(EDGE[1])
    rows = []
    # (Row_ID, Product_Name, Category, Sub_Category, City, State, Region, Sales): made-up values
    for rid, prod, cat, sub, city, state, region, sales in [
        (1, "Clips", "Office", "Fasteners", "Portland", "Oregon", "West", D("10")),
        (2, "Clips", "Office", "Supplies", "Austin", "Texas", "Central", D("20")),
        (3, "Notepad", "Office", "Paper", "Austin", "Texas", "South", D("40")),
    ]:
        r = base.copy()
        r[0], r[12], r[10], r[11], r[7], r[8], r[9], r[13] = rid, prod, cat, sub, city, state, region, sales
        rows.append(tuple(r))
    clean = clean_sales(spark.createDataFrame(rows, SOURCE_SCHEMA))
    ref = build_star(spark, clean, "partial")
    full = build_star(spark, clean, "full")
    r = quality.reconcile_rows(clean, ref.fact).first()
    assert (r["fact_rows"], r["rows_match"]) == (8, False)
    s = kpis.kpi_summary(ref.fact).first()
    assert (s["Total_Orders"], s["Total_Revenue"]) == (3, D("180.00"))
    r = quality.reconcile_rows(clean, full.fact).first()
    assert (r["fact_rows"], r["rows_match"]) == (3, True)
    assert kpis.kpi_summary(full.fact).first()["Total_Revenue"] == D("70.00")
    assert quality.reconcile_sales_totals(clean, ref.fact).first()["totals_match"] is False
    assert quality.reconcile_sales_totals(clean, full.fact).first()["totals_match"] is True


def test_calendar_edges(spark):
    cal = dim_date(spark)
    assert cal.count() == 1826
    assert cal.where(F.col("Day_Type") == "Weekend").count() == 522
    wide = dim_date(spark, d(1995, 1, 1), d(2015, 12, 31))
    got = {r["Date"]: (r["Week_Number"], r["Weekday_Number"], r["Day_Type"]) for r in wide.collect()}
    assert got[d(2000, 12, 31)] == (54, 1, "Weekend")
    assert got[d(2011, 1, 1)] == (1, 7, "Weekend")
    assert got[d(2011, 1, 2)] == (2, 1, "Weekend")
    assert got[d(2012, 2, 29)] == (9, 4, "Weekday")
    assert got[d(2012, 12, 31)] == (53, 2, "Weekday")
    assert got[d(2015, 12, 31)] == (53, 5, "Weekday")
    # Week numbers agree with a day-by-day Sunday-start counter.
    week, year = 1, None
    for day in sorted(got):
        if day.year != year:
            week, year = 1, day.year
        elif day.isoweekday() == 7:
            week += 1
        assert got[day][0] == week, day
    row = cal.where(F.col("Date") == d(2013, 3, 5)).first()
    assert (row["Date_Key"], row["Quarter_Label"], row["Month_Name"], row["Weekday_Name"]) == (
        "20130305", "Q1", "March", "Tuesday")


def test_top_k_ties_and_empty(spark):
    base = list(EDGE[1])
    rows = []
    for i, sales in enumerate([120, 110, 100, 90, 80, 70, 60, 50, 40, 30, 30, 10], start=1):
        r = base.copy()
        r[0], r[4], r[13] = i, f"C{i:02d}", D(sales)  # made-up customers
        rows.append(tuple(r))
    star = build_star(spark, clean_sales(spark.createDataFrame(rows, SOURCE_SCHEMA)))
    names = [r["Customer_Name"] for r in kpis.top_customers(star.fact, star.dim_customer).collect()]
    assert names == [f"C{i:02d}" for i in range(1, 11)]

    empty = build_star(spark, clean_sales(spark.createDataFrame([], SOURCE_SCHEMA)))
    s = kpis.kpi_summary(empty.fact).collect()
    assert len(s) == 1 and s[0]["Total_Orders"] == 0 and s[0]["Total_Customers"] == 0
    assert s[0]["Total_Revenue"] is None and s[0]["Avg_Days_To_Ship"] is None
    assert kpis.sales_by_month(empty.fact).count() == 0
    assert kpis.top_customers(empty.fact, empty.dim_customer).count() == 0


def test_dense_keys_are_one_to_n(spark):
    # 5,000 made-up names spread over many range partitions.
    df = spark.range(5000).select(F.concat(F.lit("n"), (F.col("id") * 7919 % 5000).cast("string")).alias("name"))
    keyed = assign_dense_keys(df, ["name"], "k", partitions=16)
    rows = keyed.df.collect()
    assert keyed.rows == 5000
    assert sorted(r["k"] for r in rows) == list(range(1, 5001))
    assert [r["name"] for r in sorted(rows, key=lambda r: r["k"])] == sorted(r["name"] for r in rows)


def test_fill_and_outlier_rules(spark):
    vals = [10, 11, 12, 13, 14, 500, None]
    raw = spark.createDataFrame(
        [(i, "G", D(v) if v is not None else None) for i, v in enumerate(vals)],
        "Row_ID bigint, Sub_Category string, Sales decimal(18,4)",
    )
    lim = prepare.sales_outlier_limits(raw).first()
    assert (lim["Q1"], lim["Q3"], lim["Lower_Limit"], lim["Upper_Limit"]) == (D("11"), D("14"), D("6.5"), D("18.5"))
    kept = sorted(r["Row_ID"] for r in prepare.drop_sales_outliers(raw).collect())
    assert kept == [0, 1, 2, 3, 4, 6]
    flagged = {r["Row_ID"]: r for r in prepare.flag_sales_outliers(raw).collect()}
    assert flagged[5]["Is_Outlier"] is True and flagged[5]["Capped_Sales"] == D("18.5")
    assert flagged[6]["Is_Outlier"] is None and flagged[6]["Capped_Sales"] is None

    disc = spark.createDataFrame(
        [(i, " G ", D(v) if v is not None else None) for i, v in enumerate(vals)],
        "Row_ID bigint, Sub_Category string, Discount decimal(9,6)",
    )
    filled = {r["Row_ID"]: r for r in prepare.fill_missing_discount(disc).collect()}
    assert filled[6]["Discount"] == D("12") and filled[6]["Discount_Filled"] is True
    assert filled[0]["Discount_Filled"] is False

    modes = spark.createDataFrame([(1, "S", "b"), (2, "S", "a"), (3, "S", None), (4, "T", None)],
                                  "Row_ID bigint, Segment string, Ship_Mode string")
    got = {r["Row_ID"]: (r["Ship_Mode"], r["Ship_Mode_Filled"]) for r in prepare.fill_missing_ship_mode(modes).collect()}
    assert got == {1: ("b", False), 2: ("a", False), 3: ("a", True), 4: (None, False)}


def test_schema_validation(spark):
    good = spark.createDataFrame([], SOURCE_SCHEMA)
    require_source_schema(good.withColumn("extra", F.lit(1)))
    with pytest.raises(SchemaError):
        require_source_schema(good.drop("Sales"))
    with pytest.raises(SchemaError):
        require_source_schema(good.withColumn("Quantity", F.col("Quantity").cast("bigint")))


def test_headers_and_csv_round_trip(spark, scratch):
    from starledger.sources.ingest import normalize_header, read_sales_file, write_sales_csv

    assert [normalize_header(h) for h in ("Row ID", "Order Date", "Sub-Category", " Ship Mode ")] == [
        "Row_ID", "Order_Date", "Sub_Category", "Ship_Mode"]
    rows = [tuple(r) for r in EDGE]
    odd = list(rows[1])
    odd[0], odd[12] = 11, 'Desk, 48" wide'  # made-up product name with a comma and a quote
    rows.append(tuple(odd))
    src = spark.createDataFrame(rows, SOURCE_SCHEMA)
    path = os.path.join(scratch, "export_csv")
    write_sales_csv(src, path)
    back = read_sales_file(spark, path)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, src.collect()), key=lambda r: r[0])


def test_other_date_format(spark):
    from starledger.sources.ingest import format_columns

    cols = [f.name.replace("_", " ") if f.name != "Sub_Category" else "Sub-Category" for f in SOURCE_SCHEMA.fields]
    row = ["1", "2012-02-29", "2012-02-31", "a", "b", "c", "d", "e", "f", "g", "h", "i", "j",
           "n/a", "2.0", "0.1", "-3.5"]
    typed = format_columns(spark.createDataFrame([row], ", ".join(f"`{c}` string" for c in cols)), "yyyy-MM-dd")
    r = typed.first()
    assert typed.columns == [f.name for f in SOURCE_SCHEMA.fields]
    assert (r["Order_Date"], r["Ship_Date"], r["Sales"], r["Quantity"], r["Profit"]) == (
        d(2012, 2, 29), None, None, 2, D("-3.5"))


def test_fill_constant_mean_and_overall(spark):
    from starledger.operators import fill, outliers

    vals = [10, 11, 12, 13, 14, 500, None]
    df = spark.createDataFrame([(i, "G" if i % 2 else "H", D(v) if v is not None else None)
                                for i, v in enumerate(vals)], "Row_ID bigint, g string, x decimal(18,4)")
    got = {r["Row_ID"]: (r["x"], r["f"]) for r in fill.fill_with_constant(df, "x", 0, "f").collect()}
    assert got[6] == (D("0"), True) and got[0] == (D("10"), False)
    overall = {r["Row_ID"]: r["x"] for r in fill.fill_with_median(df, [], "x", "f").collect()}
    assert overall[6] == D("12")
    mean = {r["Row_ID"]: r["x"] for r in fill.fill_with_mean(df, [], "x", "f").collect()}
    assert mean[6] == D("93.3333")
    by_group = {r["Row_ID"]: r["x"] for r in fill.fill_with_mean(df, ["g"], "x", "f").collect()}
    assert by_group[6] == D("12")  # rows 0, 2, 4 (group H) hold 10, 12, 14
    lim = outliers.iqr_limits(df, [], "x")
    kept = sorted(r["Row_ID"] for r in outliers.drop_outliers(df, [], "x", lim).collect())
    assert kept == [0, 1, 2, 3, 4, 6]


def test_cluster_settings_scale_with_input():
    from starledger.session import cluster_settings

    small = cluster_settings(10 << 30, "hdfs:///shared/ckpt", 64)
    large = cluster_settings(100 << 40, "hdfs:///shared/ckpt", 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 200_000
    assert 128 << 20 <= int(large["spark.sql.files.maxPartitionBytes"]) <= 1 << 30
    assert large["spark.checkpoint.dir"] == "hdfs:///shared/ckpt"


def test_foreign_folder_is_never_replaced(spark, scratch):
    from starledger.sources.storage import NotOwnedError, materialize

    foreign = os.path.join(scratch, "not_ours")
    os.makedirs(foreign)
    keep = os.path.join(foreign, "keep.txt")
    with open(keep, "w") as fh:
        fh.write("made up content")
    with pytest.raises(NotOwnedError):
        materialize(spark.range(3), foreign)
    assert os.path.exists(keep)
    ours = os.path.join(scratch, "ours")
    materialize(spark.range(3), ours)
    materialize(spark.range(5), ours)
    assert spark.read.parquet(ours).count() == 5


def test_edge_sales_by_ship_month(spark):
    # One more made-up line, ordered in June and shipped in July (carried over).
    late = (11, d(2014, 6, 30), d(2014, 7, 3), "Standard", "Bo Kim", "Corporate", "US", "Austin", "Texas",
            "Central", "Office", "Paper", "Notepad", D("12.50"), 2, D("0"), D("2.5"))
    star = build_star(spark, clean_sales(spark.createDataFrame([*EDGE, late], SOURCE_SCHEMA)))
    got = {r["Ship_YearMonth"]: tuple(r)[1:] for r in kpis.sales_by_ship_month(star.fact).collect()}
    assert got == {
        "2011-01": (2, D("300.01"), D("20.01"), 3, 4, 0),
        "2012-02": (1, D("50.00"), D("-10.00"), -1, -1, 0),
        "2012-12": (1, D("0.00"), D("-5.00"), -2, -2, 0),
        "2014-06": (1, D("10.00"), D("0.00"), 0, 0, 0),
        "2014-07": (2, D("52.50"), D("10.50"), 2, 3, 1),
        None: (1, D("80.00"), None, None, None, 0),
    }


def _sent_twice(spark):
    """The test rows under ten sets of Row_IDs, each row loaded twice."""
    rows = spark.createDataFrame(EDGE, SOURCE_SCHEMA).withColumn("Loaded_At", F.lit(dt.datetime(2015, 1, 1)))
    many = rows.crossJoin(spark.range(10)).withColumn("Row_ID", F.col("Row_ID") + F.col("id") * 100).drop("id")
    return many.union(many)


def test_repeated_lines_are_found_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr("starledger.operators.keys.ROWS_TOGETHER", 20)
    found = quality.duplicate_lines(_sent_twice(spark)).withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r["Row_ID"], r["Copies"]) for r in found) == [(i * 100 + row[0], 2) for i in range(10) for row in EDGE]
    assert len({r["part"] for r in found}) > 1


def test_repeated_loads_are_dropped_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr("starledger.operators.keys.ROWS_TOGETHER", 20)
    found = dedupe_then_clean(_sent_twice(spark)).withColumn("part", F.spark_partition_id()).collect()
    assert sorted(r["Row_ID"] for r in found) == [i * 100 + n for i in range(10) for n in range(1, 8)]
    assert len({r["part"] for r in found}) > 1


def test_a_slice_repeats_lines_only_for_other_regions_and_categories(spark, scratch, monkeypatch):
    rows = []
    for i in range(24):  # made-up lines: one product name and one city under many countries and sub-categories
        row = list(EDGE[4])
        row[0], row[6], row[9], row[10], row[11] = i, f"Country {i}", ("East", "West")[i % 2], ("Office", "Technology", "Furniture")[i % 3], f"Group {i}"
        rows.append(tuple(row))
    rows += EDGE
    spark.createDataFrame(rows, SOURCE_SCHEMA).write.parquet(os.path.join(scratch, "retail_lines.parquet"))
    facts, plain = [], kpis.slice_region_category_year
    monkeypatch.setattr(kpis, "slice_region_category_year", lambda fact, *rest: facts.append(fact) or plain(fact, *rest))
    found = jobs.slice_kpis_region_category_year(spark, scratch, 2014)
    star = build_star(spark, clean_sales(jobs.lines(spark, scratch)))
    want = plain(star.fact, star.dim_location, star.dim_product, 2014)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    # Regions are East, West and Central, categories Office, Technology and Furniture.
    assert facts[0].groupBy("Row_ID").count().agg(F.max("count")).first()[0] <= 2 * 9
