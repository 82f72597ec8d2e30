"""Data-quality and reconciliation reports over the raw, cleaned and fact tables.

Each report is one or two aggregations. Most use Spark's map-side combine; whole
rows, which hardly shrink that way, are dealt out in parts of bounded size first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import calendar as cal
from starledger.functions import cleaning as cl
from starledger.functions import measures as m
from starledger.operators.keys import copies_together
from starledger.operators.lookup import join_group_stats
from starledger.plans.star import WEIGHT
from starledger.sources.schema import SOURCE_COLUMNS

LATE_AFTER_DAYS = 30


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Each distinct full-row content (all columns) that occurs at least twice, with its count."""
    cols = raw.columns
    return (
        copies_together(raw).groupBy(*cols).agg(F.count(F.lit(1)).alias("Copies"))
        .where(F.col("Copies") >= 2)
        .select(F.col("Row_ID").cast("bigint"), "Loaded_At", F.col("Copies").cast("bigint"))
    )


def row_id_conflicts(raw: DataFrame) -> DataFrame:
    """Row_IDs whose rows carry at least two distinct contents (17 source columns).

    One shuffle: rows are hash-partitioned by Row_ID, which already satisfies both
    the per-content and the per-Row_ID aggregation.
    """
    contents = (
        raw.select(*SOURCE_COLUMNS)
        .repartition("Row_ID")
        .groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        contents.groupBy("Row_ID")
        .agg(F.count(F.lit(1)).alias("Versions"), F.sum("_n").alias("Rows"))
        .where(F.col("Versions") >= 2)
        .select(F.col("Row_ID").cast("bigint"), F.col("Versions").cast("bigint"), F.col("Rows").cast("bigint"))
    )


def _variants(clean: DataFrame, keys: list[str], variant: list[str], out: str) -> DataFrame:
    per = clean.groupBy(*keys, *variant).agg(F.count(F.lit(1)).alias("_n"))
    not_null = None
    for k in keys:
        term = F.col(k).isNotNull()
        not_null = term if not_null is None else not_null & term
    return (
        per.where(not_null).groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias(out), F.sum("_n").cast("bigint").alias("Lines"))
        .where(F.col(out) >= 2)
    )


def product_name_collisions(clean: DataFrame) -> DataFrame:
    """Product names listed under two or more (category, sub-category) pairs."""
    return _variants(clean, ["Product_Name"], ["Category", "Sub_Category"], "Variants")


def location_pair_collisions(clean: DataFrame) -> DataFrame:
    """(City, State) pairs seen with two or more (country, region) pairs."""
    return _variants(clean, ["City", "State"], ["Country", "Region"], "Variants")


def _variant_counts(clean: DataFrame, keys: list[str], variant: list[str], out: str) -> DataFrame:
    """Distinct ``variant`` tuples per non-null ``keys`` value (one row per key)."""
    not_null = None
    for k in keys:
        term = F.col(k).isNotNull()
        not_null = term if not_null is None else not_null & term
    return (
        clean.where(not_null).select(*keys, *variant).distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(out))
    )


def fact_fan_out_profile(clean: DataFrame) -> DataFrame:
    """How the partial-key fact joins multiply lines, and what that does to the totals.

    A line matches every product row sharing its name and every location row sharing
    its (City, State); a null in a join column matches nothing and keeps one fact
    row. Per (product variants, location variants) the profile gives the lines, the
    fact rows they become and their sales before and after multiplying. Lines are
    first rolled up to (name, city, state), so the variant counts are joined to that
    rollup, never to the line table.
    """
    by_key = clean.groupBy("Product_Name", "City", "State").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("Sales").alias("_sales")
    )
    with_p = join_group_stats(
        by_key, _variant_counts(clean, ["Product_Name"], ["Category", "Sub_Category"], "_pv"), ["Product_Name"]
    )
    with_l = join_group_stats(
        with_p, _variant_counts(clean, ["City", "State"], ["Country", "Region"], "_lv"), ["City", "State"]
    )
    rows = with_l.select(
        F.coalesce("_pv", F.lit(1)).alias("Product_Variants"),
        F.coalesce("_lv", F.lit(1)).alias("Location_Variants"),
        "_lines", "_sales",
    ).withColumn("Fan_Out", F.col("Product_Variants") * F.col("Location_Variants"))
    return rows.groupBy("Product_Variants", "Location_Variants", "Fan_Out").agg(
        F.sum("_lines").cast("bigint").alias("Lines"),
        F.sum(F.col("_lines") * F.col("Fan_Out")).cast("bigint").alias("Fact_Rows"),
        F.sum("_sales").cast(m.MONEY_TOTAL).alias("Sales"),
        F.sum(F.col("_sales") * F.col("Fan_Out")).cast(m.MONEY_TOTAL).alias("Fact_Sales"),
    )


def customers_multi_segment(clean: DataFrame) -> DataFrame:
    """Customer names seen in two or more segments."""
    return _variants(clean, ["Customer_Name"], ["Segment"], "Segments")


def null_profile(raw: DataFrame) -> DataFrame:
    """Null count of every column, with the total row count, in a single pass."""
    cols = raw.columns
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("Column_Name"), F.col(f"_n{i}").cast("bigint").alias("Null_Count"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.explode(entries).alias("e"), F.col("_rows").cast("bigint").alias("Row_Count")).select(
        "e.Column_Name", "e.Null_Count", "Row_Count"
    )


def ship_before_order(clean: DataFrame) -> DataFrame:
    """Cleaned lines that shipped before they were ordered."""
    return clean.where(F.col("Days_To_Ship") < 0).select("Row_ID", "Order_Date", "Ship_Date", "Days_To_Ship")


def unmatched_fact_rows(fact: DataFrame) -> DataFrame:
    """Fact rows missing a customer, product or location key, naming what is missing."""
    names = [("Customer_Key", "customer"), ("Product_Key", "product"), ("Location_Key", "location")]
    missing = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(n)) for k, n in names]))
    any_null = F.col("Customer_Key").isNull() | F.col("Product_Key").isNull() | F.col("Location_Key").isNull()
    return fact.where(any_null).select("Row_ID", "Sales", missing.alias("Missing"))


# Unicode white space at either end (Java's Unicode-aware \s).
_OUTER_WHITESPACE = r"(?U)^\s|\s$"


def whitespace_anomalies(raw: DataFrame) -> DataFrame:
    """Text cells that still start or end with white space after the space-only trim."""
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("Column_Name"),
            F.col(c).alias("Raw_Value"),
            F.coalesce(F.trim(F.col(c)).rlike(_OUTER_WHITESPACE), F.lit(False)).alias("bad"),
        )
        for c in cl.TEXT_COLUMNS
    ])
    # Only anomalous cells are turned into rows; clean rows produce nothing.
    return raw.select(
        F.col("Row_ID").cast("bigint").alias("Row_ID"), F.explode(F.filter(cells, lambda x: x["bad"])).alias("c")
    ).select("Row_ID", "c.Column_Name", "c.Raw_Value")


def case_variant_names(clean: DataFrame) -> DataFrame:
    """Customer names that differ only in letter case, grouped by their lower-case form.

    Names are first counted per exact spelling, so the second step only sees one
    row per distinct spelling.
    """
    spellings = (
        clean.where(F.col("Customer_Name").isNotNull())
        .groupBy("Customer_Name").agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        spellings.groupBy(F.lower("Customer_Name").alias("Name_Folded"))
        .agg(F.array_sort(F.collect_list("Customer_Name")).alias("Spellings"),
             F.sum("_n").cast("bigint").alias("Lines"))
        .where(F.size("Spellings") >= 2)
    )


def late_arrivals(raw: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lines that reached the source more than ``after_days`` days after their order date."""
    lag = F.datediff(cal.utc_date("Loaded_At"), F.col("Order_Date"))
    return (
        raw.where(F.col("Order_Date").isNotNull())
        .select(F.col("Row_ID").cast("bigint"), "Order_Date", "Loaded_At", lag.cast("int").alias("Lag_Days"))
        .where(F.col("Lag_Days") > after_days)
    )


def late_restatement_by_month(raw: DataFrame) -> DataFrame:
    """Per order month: final sales, sales known on time, late lines and the restated share.

    A line is on time when it loaded before 00:00 UTC on the first day of the
    second calendar month after its order month.
    """
    od = F.col("Order_Date")
    deadline = F.add_months(F.trunc(od, "month"), 2)
    on_time = cal.utc_date("Loaded_At") < deadline
    sales = cl.round_money("Sales")
    agg = raw.where(cl.has_required_values()).groupBy(cal.year_month(od).alias("Order_YearMonth")).agg(
        F.sum(sales).alias("_final"),
        F.sum(F.when(on_time, sales)).alias("_on_time"),
        F.count_if(~on_time).alias("_late"),
    )
    zero = F.lit(0).cast(m.MONEY_TOTAL)
    return agg.select(
        "Order_YearMonth",
        F.col("_final").cast(m.MONEY_TOTAL).alias("Final_Sales"),
        F.coalesce(F.col("_on_time").cast(m.MONEY_TOTAL), zero).alias("On_Time_Sales"),
        F.col("_late").cast("bigint").alias("Late_Lines"),
        m.pct_ratio(F.col("_final") - F.coalesce(F.col("_on_time"), zero), "_final").alias("Restated_Pct"),
    )


def reconcile_rows(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Cleaned and fact row counts and whether they match (one row).

    Both counts come from one scan each and are combined as a two-row union
    folded into one row, so no join is needed.
    """
    weight = F.col(WEIGHT) if WEIGHT in fact.columns else F.lit(1)
    counts = clean.select(F.lit(1).alias("_clean"), F.lit(0).alias("_fact")).unionByName(fact.select(F.lit(0).alias("_clean"), weight.alias("_fact")))
    row = counts.agg(
        F.coalesce(F.sum("_clean"), F.lit(0)).cast("bigint").alias("cleaned_rows"),
        F.coalesce(F.sum("_fact"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )
    return row.withColumn("rows_match", F.col("cleaned_rows") == F.col("fact_rows"))


def reconcile_sales_totals(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Sales, profit and units of the cleaned table and of the fact table, and whether they agree."""
    cols = ["Sales", "Profit", "Quantity"]
    weighted = [(F.col(c) * F.col(WEIGHT)).alias(c) for c in cols] if WEIGHT in fact.columns else cols
    both = clean.select(F.lit(0).alias("_side"), *cols).unionByName(fact.select(F.lit(1).alias("_side"), *weighted))

    def side_sum(c, s):
        return F.sum(F.when(F.col("_side") == s, F.col(c)))

    row = both.agg(
        side_sum("Sales", 0).cast(m.MONEY_TOTAL).alias("cleaned_sales"),
        side_sum("Sales", 1).cast(m.MONEY_TOTAL).alias("fact_sales"),
        side_sum("Profit", 0).cast(m.MONEY_TOTAL).alias("cleaned_profit"),
        side_sum("Profit", 1).cast(m.MONEY_TOTAL).alias("fact_profit"),
        side_sum("Quantity", 0).cast("bigint").alias("cleaned_units"),
        side_sum("Quantity", 1).cast("bigint").alias("fact_units"),
    )
    match = (
        F.col("cleaned_sales").eqNullSafe(F.col("fact_sales"))
        & F.col("cleaned_profit").eqNullSafe(F.col("fact_profit"))
        & F.col("cleaned_units").eqNullSafe(F.col("fact_units"))
    )
    return row.withColumn("totals_match", match)
