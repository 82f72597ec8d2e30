"""Physical-plan properties and the large-data code paths, forced on small data."""

import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.operators.quantiles import discrete_percentiles
from starledger.plans import kpis
from starledger.plans.clean import clean_sales
from starledger.plans.star import build_dimensions, fact_orders
from tests.compare import rows_of_spark
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def tiny_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("mode", ["partial", "full"])
def test_salted_lookup_matches_broadcast(spark, mode, tiny_broadcast):
    clean = clean_sales(jobs.lines(spark, _folder()))
    dims = build_dimensions(clean)
    salted = fact_orders(clean, dims, mode)
    plan = _plan(salted)
    assert "BroadcastHashJoin" not in plan or "_salt" in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "104857600")
    broadcast = fact_orders(clean, dims, mode)
    assert rows_of_spark(salted) == rows_of_spark(broadcast)


def test_salted_lookup_spreads_null_keys(spark, tiny_broadcast):
    from starledger.operators.lookup import lookup_key

    clean = clean_sales(jobs.lines(spark, _folder()))
    dims = build_dimensions(clean)
    # A third of the lines lose their customer name, so one null key holds a third of all rows.
    facts = clean.withColumn(
        "Customer_Name",
        F.when(F.pmod(F.xxhash64("Row_ID", "Product_Name"), F.lit(3)) == 0, F.lit(None)).otherwise(F.col("Customer_Name")),
    )
    on = ["Customer_Name", "Segment"]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted = lookup_key(facts, dims.customer, on, "Customer_Key")
        nulls = salted.where(F.col("Customer_Name").isNull())
        per_part = [r["n"] for r in nulls.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
        assert sum(per_part) == facts.where(F.col("Customer_Name").isNull()).count()
        assert max(per_part) < sum(per_part) / 2
        assert nulls.where(F.col("Customer_Key").isNotNull()).count() == 0
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "104857600")
        broadcast = lookup_key(facts, dims.customer, on, "Customer_Key")
        assert rows_of_spark(salted) == rows_of_spark(broadcast)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_salted_group_stats_spread_hot_group(spark, tiny_broadcast):
    from starledger.operators.fill import fill_with_median
    from starledger.operators.outliers import flag_outliers, iqr_limits

    clean = clean_sales(jobs.lines(spark, _folder()))
    # A third of the lines move to one sub-category, and some lose their discount.
    third = F.pmod(F.xxhash64("Row_ID", "Product_Name"), F.lit(3)) == 0
    base = clean.select(
        "Row_ID", "Sales",
        F.when(third, F.lit("Hot")).otherwise(F.col("Sub_Category")).alias("Sub_Category"),
        F.when(F.pmod(F.col("Row_ID"), F.lit(5)) == 0, F.lit(None)).otherwise(F.col("Discount")).alias("Discount"),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        filled = fill_with_median(base, ["Sub_Category"], "Discount", "Discount_Filled")
        flagged = flag_outliers(base, ["Sub_Category"], "Sales", iqr_limits(base, ["Sub_Category"], "Sales"))
        assert "_salt" in _plan(filled) and "_salt" in _plan(flagged)
        hot = flagged.where(F.col("Sub_Category") == "Hot")
        per_part = [r["n"] for r in hot.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
        assert sum(per_part) == base.where(F.col("Sub_Category") == "Hot").count()
        assert max(per_part) < sum(per_part) / 2
        salted = (rows_of_spark(filled), rows_of_spark(flagged))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "104857600")
        filled_b = fill_with_median(base, ["Sub_Category"], "Discount", "Discount_Filled")
        flagged_b = flag_outliers(base, ["Sub_Category"], "Sales", iqr_limits(base, ["Sub_Category"], "Sales"))
        assert "_salt" not in _plan(filled_b)
        assert salted == (rows_of_spark(filled_b), rows_of_spark(flagged_b))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_cleaning_filter_reaches_scan(spark):
    clean = clean_sales(jobs.lines(spark, _folder()))
    plan = _plan(clean)
    assert "IsNotNull(Order_Date)" in plan and "IsNotNull(Sales)" in plan and "IsNotNull(Quantity)" in plan
    assert "Exchange" not in plan


def test_reports_stay_in_the_jvm(spark):
    folder = _folder()
    for name in ("kpi_summary", "sales_by_category", "top_customers", "yoy_comparison",
                 "fill_missing_discount", "apply_line_changes", "whitespace_anomalies"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert not any(n in plan for n in PYTHON_NODES), name


def test_top_k_without_full_sort(spark):
    plan = _plan(jobs.top_customers(spark, _folder()))
    assert "TakeOrderedAndProject" in plan


def test_report_reads_only_needed_columns(spark, scratch):
    clean = clean_sales(jobs.lines(spark, _folder()))
    fact = fact_orders(clean, build_dimensions(clean))
    fact.write.mode("overwrite").partitionBy("Order_Year").parquet(scratch)
    stored = spark.read.parquet(scratch)
    plan = _plan(kpis.shipping_analysis(stored))
    assert "Customer_Key" not in plan and "Order_YearMonth" not in plan
    sliced = _plan(kpis.slice_region_category_year(stored, spark.range(0).selectExpr(
        "cast(id as bigint) as Location_Key", "'x' as Region"), spark.range(0).selectExpr(
        "cast(id as bigint) as Product_Key", "'x' as Category"), 2014))
    assert "PartitionFilters: [isnotnull(Order_Year" in sliced and "(Order_Year" in sliced


def test_exact_percentiles_across_partitions(spark):
    rng = random.Random(7)
    rows = [(g, D(rng.randint(-500, 5000)) / 100) for g in ("a", "b", None) for _ in range(rng.randint(50, 400))]
    rows += [("a", None), ("c", D("1.00"))]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)").repartition(13)
    got = {r["g"]: (r["p25"], r["p50"], r["p90"], r["p100"]) for r in
           discrete_percentiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)

    def disc(vals, p):
        vals = sorted(vals)
        n = len(vals)
        return next(vals[i] for i in range(n) if (i + 1) >= p * n)

    want = {g: tuple(disc(v, p) for p in (0.25, 0.5, 0.9, 1.0)) for g, v in groups.items()}
    assert got == want


def test_hot_account_is_detected(spark):
    from starledger.operators.lookup import hot_keys

    clean = clean_sales(jobs.lines(spark, _folder()))
    hot = {r["Customer_Name"] for r in hot_keys(clean, ["Customer_Name", "Segment"]).collect()}
    top = clean.groupBy("Customer_Name").count().orderBy(F.desc("count")).first()["Customer_Name"]
    assert top in hot
    assert len(hot) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_exact_percentiles_salt_a_hot_group(spark, tiny_broadcast, monkeypatch):
    from starledger.operators import lookup

    def no_sample(*args, **kwargs):
        raise AssertionError("sampled the values; the group counts are known")

    # Group sizes are known from the bounds themselves, so no sample is taken.
    monkeypatch.setattr(lookup, "hot_keys", no_sample)
    clean = clean_sales(jobs.lines(spark, _folder()))
    # A third of the lines move to one sub-category, so its distinct sales values dominate.
    third = F.pmod(F.xxhash64("Row_ID", "Product_Name"), F.lit(3)) == 0
    base = clean.select("Sales", F.when(third, F.lit("Hot")).otherwise(F.col("Sub_Category")).alias("Sub_Category"))
    probs = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    salted = discrete_percentiles(base, ["Sub_Category"], "Sales", probs)
    assert "_salt" in _plan(salted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "104857600")
    broadcast = discrete_percentiles(base, ["Sub_Category"], "Sales", probs)
    assert "_salt" not in _plan(broadcast)
    assert rows_of_spark(salted) == rows_of_spark(broadcast)


def test_hot_keys_come_from_dimension_counts(spark, tiny_broadcast, monkeypatch):
    from starledger.operators import lookup
    from starledger.operators.lookup import hot_keys_from_counts

    clean = clean_sales(jobs.lines(spark, _folder()))
    dims = build_dimensions(clean)
    on = ["Customer_Name", "Segment"]
    hot = {tuple(r[c] for c in on) for r in hot_keys_from_counts(dims.customer.frequencies, on, "_lines").collect()}
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = clean.groupBy(*on).count()
    want = {tuple(r[c] for c in on) for r in counts.where(F.col("count") >= clean.count() // (2 * parts)).collect()}
    assert hot == want
    # The salted fact build reads its hot keys from the dimensions, never from a sample of the lines.
    def no_sample(*args, **kwargs):
        raise AssertionError("sampled the facts")

    monkeypatch.setattr(lookup, "hot_keys", no_sample)
    salted = fact_orders(clean, dims, "partial")
    assert "_salt" in _plan(salted)
    assert salted.count() > 0


def test_salted_mean_fill_uses_group_counts(spark, tiny_broadcast, monkeypatch):
    from starledger.operators import lookup
    from starledger.operators.fill import fill_with_mean

    clean = clean_sales(jobs.lines(spark, _folder()))
    third = F.pmod(F.xxhash64("Row_ID", "Product_Name"), F.lit(3)) == 0
    base = clean.select(
        "Row_ID",
        F.when(third, F.lit("Hot")).otherwise(F.col("Sub_Category")).alias("Sub_Category"),
        F.when(F.pmod(F.col("Row_ID"), F.lit(5)) == 0, F.lit(None)).otherwise(F.col("Discount")).alias("Discount"),
    )

    def no_sample(*args, **kwargs):
        raise AssertionError("sampled the lines; the group counts are known")

    with monkeypatch.context() as m:
        m.setattr(lookup, "hot_keys", no_sample)
        salted = fill_with_mean(base, ["Sub_Category"], "Discount", "Discount_Filled")
        assert "_salt" in _plan(salted)
        salted_rows = rows_of_spark(salted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "104857600")
    assert salted_rows == rows_of_spark(fill_with_mean(base, ["Sub_Category"], "Discount", "Discount_Filled"))
