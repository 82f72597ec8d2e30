"""Monthly sales per product group for the coming year, tested on the last known one."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import measures as m
from starledger.operators.lookup import join_group_stats
from starledger.plans.customers import product_group
from starledger.sources.storage import checkpoint_dir

FIRST_YEAR, LAST_YEAR = 2011, 2015
# Sales beyond this share of a group's lines count as much as the line at that place.
USUAL = 0.99


def _expected(lines: DataFrame, counts: DataFrame, year: int) -> DataFrame:
    """Expected sales per group and month of ``year``, from the lines and counts of earlier years alone.

    A few very large sales make monthly sums jump, while the number of lines grows steadily. So the
    year's lines are forecast first, by the trend of all groups, and dealt over months by their usual
    season and over groups by their share. A group's lines then have its usual value.
    """
    past = counts.where(F.col("year") < year)
    by_year = {r["year"]: r["n"] for r in past.groupBy("year").agg(F.sum("n").alias("n")).collect()}
    by_month = {r["month"]: r["n"] for r in past.groupBy("month").agg(F.sum("n").alias("n")).collect()}
    total = sum(by_year.values())
    mean_year = sum(by_year) / max(len(by_year), 1)
    mean_log = sum(map(math.log, by_year.values())) / max(len(by_year), 1)
    spread = sum((y - mean_year) ** 2 for y in by_year)
    growth = sum((y - mean_year) * (math.log(n) - mean_log) for y, n in by_year.items()) / spread if spread else 0.0
    coming = math.exp(mean_log + growth * (year - mean_year)) if by_year else 0.0

    before = lines.where(F.col("year") < year)
    usual = before.groupBy("Sub_Category").agg(F.percentile_approx("Sales", USUAL, 10_000).alias("most"))
    value = join_group_stats(before, usual, ["Sub_Category"]).groupBy("Sub_Category").agg(
        F.avg(F.least("Sales", "most").cast("double")).alias("value"), F.count(F.lit(1)).alias("n"))
    season = F.array(*[F.struct(F.lit(i).alias("month"), F.lit(by_month.get(i, 0) / max(total, 1)).alias("share")) for i in range(1, 13)])
    return value.select("Sub_Category", "value", "n", F.inline(season)).select(
        "Sub_Category", F.lit(year).alias("year"), "month", (F.lit(coming) * F.col("share") * F.col("n") / F.lit(max(total, 1)) * F.col("value")).alias("Forecast_Sales"))


def sales_forecast(clean: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Forecasts for ``last``, next to what was sold, and for the year after it.

    Returns a row for each product group with lines before ``last`` and each of the 24 months. The
    forecast for ``last`` does not use that year's lines, so its error shows how far to trust the next.
    """
    checkpoint_dir(clean.sparkSession)
    lines = clean.where(F.year("Order_Date").between(first, last)).select(
        product_group().alias("Sub_Category"), F.year("Order_Date").alias("year"), F.month("Order_Date").alias("month"), "Sales")
    counts = lines.groupBy("Sub_Category", "year", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("Sales").cast(m.MONEY_TOTAL).alias("sold")).checkpoint()
    known = counts.where(F.col("year") < last).select("Sub_Category").distinct()
    expected = _expected(lines, counts, last).unionByName(_expected(lines, counts, last + 1)).join(known, "Sub_Category", "left_semi")
    sold = F.when(F.col("year") == last, F.coalesce("sold", F.lit(0).cast(m.MONEY_TOTAL)))
    return expected.join(counts.drop("n"), ["Sub_Category", "year", "month"], "left").select(
        "Sub_Category", F.format_string("%04d-%02d", "year", "month").alias("Month"), sold.alias("Actual_Sales"), "Forecast_Sales")
