"""Why profit changed, and what discounts do, per product group over cleaned lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import measures as m
from starledger.plans.customers import product_group

PRODUCT = ["Sub_Category", "Product_Name"]


def _products(clean: DataFrame, *columns: str) -> DataFrame:
    return clean.select(*[product_group(c).alias(c) for c in PRODUCT], *columns)


def profit_bridge(clean: DataFrame) -> DataFrame:
    """Each product group's profit of a year and the year before, with four effects that lead from one to the other.

    Volume: the units of all products together changed. Mix: dearer or cheaper products took a
    larger share of them. Unit profit: a unit of the same product earned more or less. These three
    compare products that sold units in both years; the range effect is the profit of all others.

    A year's sums of a product count once as the later and once, a year on, as the earlier ones, so
    the two years meet in an aggregation and not in a join.
    """
    sums = _products(clean, "Order_Year", "Quantity", "Profit").groupBy(*PRODUCT, "Order_Year").agg(
        F.sum("Quantity").alias("q"), F.coalesce(F.sum("Profit"), F.lit(0)).cast(m.MONEY_TOTAL).alias("p"))
    sides = sums.select(*PRODUCT, F.inline(F.array(
        F.struct((F.col("Order_Year") + 1).alias("Order_Year"), F.lit(True).alias("earlier"), "q", "p"),
        F.struct("Order_Year", F.lit(False).alias("earlier"), "q", "p"))))

    def side(value: str, earlier: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("earlier") == F.lit(earlier), F.col(value))), F.lit(0))

    both = sides.groupBy(*PRODUCT, "Order_Year").agg(
        side("q", True).alias("q0"), side("q", False).alias("q1"),
        side("p", True).cast(m.MONEY_TOTAL).alias("p0"), side("p", False).cast(m.MONEY_TOTAL).alias("p1"),
        F.bool_or("earlier").alias("before"), F.bool_or(~F.col("earlier")).alias("now"))
    goes_on = (F.col("q0") > 0) & (F.col("q1") > 0)

    def going_on(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(goes_on, value)), F.lit(0)).cast("double")

    grown = F.try_divide(F.col("p0").cast("double") * F.col("q1"), F.col("q0"))
    groups = both.groupBy("Sub_Category", "Order_Year").agg(
        F.sum("p0").cast(m.MONEY_TOTAL).alias("Prev_Profit"), F.sum("p1").cast(m.MONEY_TOTAL).alias("Profit"),
        *[going_on(F.col(c)).alias(c) for c in ("q0", "q1", "p0", "p1")], going_on(grown).alias("grown"),
        F.coalesce(F.sum(F.when(~goes_on, F.col("p1") - F.col("p0"))), F.lit(0)).cast("double").alias("Range_Effect"),
        F.bool_or("before").alias("before"), F.bool_or("now").alias("now")).where("before and now")
    even = F.coalesce(F.try_divide(F.col("p0") * F.col("q1"), F.col("q0")), F.lit(0.0))
    return groups.select(
        "Sub_Category", "Order_Year", "Prev_Profit", (even - F.col("p0")).alias("Volume_Effect"), (F.col("grown") - even).alias("Mix_Effect"),
        (F.col("p1") - F.col("grown")).alias("Unit_Profit_Effect"), "Range_Effect", "Profit")


def discount_effect(clean: DataFrame) -> DataFrame:
    """How units and profit per line change with ten more points of discount, each product compared only with itself.

    A least-squares fit with a constant for each product. Its slope needs only each product's
    squared deviations from its own means, which are gathered in one aggregation and added up per
    group. Effects are null where no product has two different discounts, and standard errors also
    where the constants and the slope use up all lines.
    """
    x = F.col("Discount").cast("double")
    lines = _products(clean.where("Product_Name is not null and Discount is not null and Profit is not null"), "Discount", "Quantity", "Profit")
    y = {c: F.col(c).cast("double") for c in ("Quantity", "Profit")}
    products = lines.groupBy(*PRODUCT).agg(
        F.count(F.lit(1)).alias("n"), (F.min("Discount") < F.max("Discount")).alias("varied"), F.regr_sxx(x, x).alias("xx"),
        *[F.regr_sxy(v, x).alias(f"{c}_xy") for c, v in y.items()], *[F.regr_syy(v, x).alias(f"{c}_yy") for c, v in y.items()])
    # Rounding may leave a product with one discount a deviation just above zero.
    groups = products.groupBy("Sub_Category").agg(
        F.sum("n").alias("Lines"), F.count(F.lit(1)).alias("Products"), F.sum(F.when(F.col("varied"), F.col("xx"))).alias("xx"),
        *[F.sum(F.when(F.col("varied"), F.col(f"{c}_xy"))).alias(f"{c}_xy") for c in y], *[F.sum(f"{c}_yy").alias(f"{c}_yy") for c in y])
    free = F.col("Lines") - F.col("Products") - 1

    def effect(c: str) -> Column:
        return F.col(f"{c}_xy") / F.col("xx") / 10

    def error(c: str) -> Column:
        left = F.greatest(F.col(f"{c}_yy") - F.col(f"{c}_xy") * F.col(f"{c}_xy") / F.col("xx"), F.lit(0.0))
        return F.when(free > 0, F.sqrt(left / F.when(free > 0, free) / F.col("xx")) / 10)

    return groups.select(
        "Sub_Category", "Lines", "Products", effect("Quantity").alias("Units_Effect"), F.when(F.col("xx").isNotNull(), error("Quantity")).alias("Units_Error"),
        effect("Profit").alias("Profit_Effect"), F.when(F.col("xx").isNotNull(), error("Profit")).alias("Profit_Error"))
