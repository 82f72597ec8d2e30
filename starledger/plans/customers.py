"""How customers come back, and what they buy together, over cleaned lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import measures as m
from starledger.sources.storage import checkpoint_dir

CUSTOMER = ["Customer_Name", "Segment"]


def product_group(column: str = "Sub_Category") -> Column:
    """A product group's name without outer white space, tabs and no-break spaces included."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "")


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many are active, and what they spend, in each month since.

    Lines are first summed per customer and month, so that a large account is a few rows. All
    customers of a cohort are active in its first month, which gives the cohort's size.
    """
    month = F.trunc("Order_Date", "month")
    spent = clean.where("Customer_Name is not null").groupBy(*CUSTOMER, month.alias("month")).agg(F.sum("Sales").alias("sales"))
    cohort = F.min("month").over(Window.partitionBy(*CUSTOMER))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = spent.withColumn("cohort", cohort).groupBy("cohort", since.alias("Months_Since")).agg(
        F.count(F.lit(1)).alias("Active_Customers"), F.sum("sales").cast(m.MONEY_TOTAL).alias("Total_Sales"))
    size = F.max(F.when(F.col("Months_Since") == 0, F.col("Active_Customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("Cohort_Size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("Cohort_Month"), "Months_Since", "Cohort_Size", "Active_Customers",
        m.pct_ratio("Active_Customers", "Cohort_Size").alias("Retention_Pct"), "Total_Sales")


def bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of product groups in the same basket, with the lift over what chance would give.

    A basket is all that a customer orders on one day. Baskets with the same groups are counted
    together before any pair is formed, so pairs are formed once for each different set of groups,
    not once for each basket.
    """
    checkpoint_dir(clean.sparkSession)
    baskets = clean.where("Customer_Name is not null").groupBy(*CUSTOMER, "Order_Date").agg(F.array_sort(F.collect_set(product_group())).alias("groups"))
    kinds = baskets.groupBy("groups").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = kinds.agg(F.sum("n")).first()[0]
    single = kinds.select(F.explode("groups").alias("group"), "n").groupBy("group").agg(F.sum("n").alias("n"))
    later = F.transform("groups", lambda a, i: F.transform(F.slice("groups", i + 2, F.size("groups")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = kinds.select(F.inline(F.flatten(later)), "n").groupBy("a", "b").agg(F.sum("n").alias("both"))
    first, second = single.select(F.col("group").alias("a"), F.col("n").alias("n_a")), single.select(F.col("group").alias("b"), F.col("n").alias("n_b"))
    return pairs.join(first, "a").join(second, "b").select(
        F.col("a").alias("Sub_Category_A"), F.col("b").alias("Sub_Category_B"), F.col("n_a").alias("Baskets_A"), F.col("n_b").alias("Baskets_B"),
        F.col("both").alias("Baskets_Both"), (F.col("both").cast("double") * F.lit(total) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("Lift"))
