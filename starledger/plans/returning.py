"""Which customers will order again next quarter, tested on the last known one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.plans.customers import CUSTOMER

# The quarter after the last known one, as (year, quarter).
NEXT = (2016, 1)
# Quarters of history that tell how regular a customer is, and earlier years whose same quarter shows what that meant.
HISTORY, YEARS = 8, 2
# Customers' worth of the overall share that each group's own share is mixed with, so that small groups are not taken at their word.
PRIOR = 5.0


def _quarter(date: str) -> Column:
    """Quarters numbered without gaps: four times the year, plus 0 to 3."""
    return F.year(date) * 4 + F.quarter(date) - 1


def customer_return_forecast(clean: DataFrame, coming: tuple[int, int] = NEXT) -> DataFrame:
    """The chance that each known customer orders in the ``coming`` quarter, and the same for the quarter before it, next to what happened.

    Customers are grouped by the number of recent quarters in which they ordered and by how many
    they could have. A group's chance is the share of like customers that came back in the same
    quarter of the two years before, so the season is part of it. A forecast uses no lines of its own
    quarter or of later ones. ``Returned`` is null for the coming quarter.
    """
    after = coming[0] * 4 + coming[1] - 1
    lines = clean.where("Customer_Name is not null and Order_Date is not null").select(*CUSTOMER, _quarter("Order_Date").alias("quarter")).where(F.col("quarter") < after)
    histories = lines.groupBy(*CUSTOMER).agg(F.collect_set("quarter").alias("active"))
    forecast = [after - 1, after]
    looked_at = sorted({q - 4 * y for q in forecast for y in range(YEARS + 1)})

    at = F.col("quarter")
    past = F.filter("active", lambda q: q < at)
    known = histories.select(*CUSTOMER, "active", F.explode(F.array(*map(F.lit, looked_at))).alias("quarter")).where(F.array_min("active") < at)
    panel = known.select(
        *CUSTOMER, "quarter", F.array_contains("active", at).alias("returned"),
        F.size(F.filter(past, lambda q: q >= at - HISTORY)).alias("regular"), F.least(at - F.array_min("active"), F.lit(HISTORY)).alias("age"))

    # At most one row for each quarter, count and age, however many customers there are.
    seen = panel.groupBy("quarter", "regular", "age").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("back"))
    used = seen.select("*", F.explode(F.array(*[at + 4 * y for y in range(1, YEARS + 1)])).alias("for")).where(F.col("for").isin(forecast))
    total = used.groupBy("for").agg(((F.sum("back") + 1) / (F.sum("n") + 2)).alias("usual"))
    groups = used.groupBy("for", "regular", "age").agg(F.sum("n").alias("n"), F.sum("back").alias("back"))
    rows = panel.where(at.isin(forecast)).withColumnRenamed("quarter", "for").join(F.broadcast(total), "for", "left").join(
        F.broadcast(groups), ["for", "regular", "age"], "left")
    usual = F.coalesce("usual", F.lit(0.5))
    return rows.select(
        F.format_string("%04d-Q%d", F.floor(F.col("for") / 4), F.col("for") % 4 + 1).alias("Quarter"), *CUSTOMER,
        F.when(F.col("for") < after, F.col("returned")).alias("Returned"),
        ((F.coalesce("back", F.lit(0)) + usual * PRIOR) / (F.coalesce("n", F.lit(0)) + PRIOR)).alias("Return_Probability"))
