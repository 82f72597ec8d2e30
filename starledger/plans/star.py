"""The star schema: customer, product, location and calendar dimensions and the fact.

Dimensions hold each distinct attribute tuple of the cleaned lines with a dense
surrogate key (see ``operators.keys``). The fact replaces the descriptive text
columns with the three keys. Two join modes exist:

* ``"partial"``: customers match on name and segment, products on name only and
  locations on city and state only; nulls never match. A product name listed
  under several sub-categories (or a city/state pair under several regions)
  therefore repeats the line once per match - the established behaviour whose
  effect ``reconcile_rows`` and ``reconcile_sales_totals`` expose.
* ``"full"``: every dimension attribute takes part and null matches null, so each
  cleaned line yields exactly one fact row.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions import calendar as cal
from starledger.operators.keys import KeyedTable, assign_dense_keys, measure_bytes
from starledger.operators.lookup import attach_columns, fits_broadcast, hot_keys, join_group_stats, lookup_key
from starledger.plans.clean import order_periods
from starledger.sources.storage import read_table, scratch_path

CUSTOMER_ATTRS = ["Customer_Name", "Segment"]
PRODUCT_ATTRS = ["Product_Name", "Category", "Sub_Category"]
LOCATION_ATTRS = ["Country", "State", "City", "Region"]

# Join attributes per dimension in the partial-key join mode.
PARTIAL_JOIN = {
    "customer": ["Customer_Name", "Segment"],
    "product": ["Product_Name"],
    "location": ["City", "State"],
}

FACT_COLUMNS = (
    "Row_ID", "Customer_Key", "Product_Key", "Location_Key", "Order_Date", "Ship_Date",
    "Ship_Mode", "Days_To_Ship", "Sales", "Quantity", "Discount", "Profit", "Net_Revenue",
    "Profit_Margin_Pct", "Profit_Status", "Discount_Tier", "Order_Year", "Order_Month",
    "Order_YearMonth", "Order_Month_Name", "Order_Quarter",
)

# How many fact rows a row of a weighted fact stands for.
WEIGHT = "_weight"

# Columns whose hash deals the lines of a hot value over several tasks.
SALT = ["Row_ID", "Order_Date", "Sales", "Profit"]

# Default calendar range of the date dimension.
CALENDAR_START = dt.date(2011, 1, 1)
CALENDAR_END = dt.date(2015, 12, 31)


def build_dimension(clean: DataFrame, attrs: list[str], key: str) -> KeyedTable:
    """Distinct ``attrs`` tuples (null is a value) numbered 1..N in attribute order.

    The deduplicating aggregation also counts the lines of each tuple, at no extra
    scan; the counts travel with the dimension so lookups can find hot keys exactly.
    """
    counted = clean.groupBy(*attrs).agg(F.count(F.lit(1)).alias("_lines"))
    keyed = assign_dense_keys(counted, attrs, key)
    return KeyedTable(keyed.df.select(key, *attrs), keyed.rows, keyed.data_bytes,
                      keyed.df.select(*attrs, "_lines"))


def dim_customer(clean: DataFrame) -> KeyedTable:
    """Each distinct (name, segment) pair, keyed ascending by name then segment."""
    return build_dimension(clean, CUSTOMER_ATTRS, "Customer_Key")


def dim_product(clean: DataFrame) -> KeyedTable:
    """Each distinct (name, category, sub-category) tuple, keyed ascending by name."""
    return build_dimension(clean, PRODUCT_ATTRS, "Product_Key")


def dim_location(clean: DataFrame) -> KeyedTable:
    """Each distinct (country, state, city, region) tuple, keyed by country, state, city."""
    return build_dimension(clean, LOCATION_ATTRS, "Location_Key")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with 13 calendar attributes.

    Days are generated from ``spark.range`` so a long range is spread over tasks.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, max(days, 0)).select(d.alias("Date"))
    date = F.col("Date")
    return base.select(
        date,
        F.date_format(date, "yyyyMMdd").alias("Date_Key"),
        F.year(date).alias("Year"),
        F.quarter(date).alias("Quarter"),
        cal.quarter_label(date).alias("Quarter_Label"),
        F.month(date).alias("Month"),
        cal.month_name(date).alias("Month_Name"),
        cal.year_month(date).alias("YearMonth"),
        cal.week_number(date).alias("Week_Number"),
        cal.weekday_number(date).alias("Weekday_Number"),
        cal.weekday_name(date).alias("Weekday_Name"),
        F.dayofmonth(date).alias("Day_Of_Month"),
        cal.day_type(date).alias("Day_Type"),
    )


def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    """Number of rows of ``dim_date`` for the range (its proven size bound)."""
    return max((end - start).days + 1, 0)


@dataclass(frozen=True)
class Dimensions:
    """The three keyed dimensions; those that a weighted fact does without are None."""

    customer: KeyedTable | None = None
    product: KeyedTable | None = None
    location: KeyedTable | None = None


def build_dimensions(clean: DataFrame) -> Dimensions:
    """The three keyed dimensions; their numbering jobs are submitted concurrently so the
    small jobs of one dimension overlap with the others' instead of queueing."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = [pool.submit(f, clean) for f in (dim_customer, dim_product, dim_location)]
        return Dimensions(*[f.result() for f in futures])


def _all_keys(dim: KeyedTable, on: list[str], key: str) -> KeyedTable:
    """The dimension with one row for each value of ``on``, which lists the keys of all its members."""
    members = dim.df.dropna(subset=on).groupBy(*on).agg(F.collect_list(key).alias(key))
    return KeyedTable(members, None, dim.measured_bytes(), dim.frequencies)


def with_full_keys(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Cleaned lines with the key of the one customer, product and location that equals theirs in every attribute.

    Locations and products, whose texts are the longest, come first, and the order's periods are made
    from its date afterwards. So the later lookups, which move lines, move less of each.
    """
    f = lookup_key(lines, dims.location, LOCATION_ATTRS, "Location_Key", True, SALT, lines)
    f = lookup_key(f, dims.product, PRODUCT_ATTRS, "Product_Key", True, SALT, lines)
    return lookup_key(f, dims.customer, CUSTOMER_ATTRS, "Customer_Key", True, SALT, lines).withColumns(order_periods())


def _with_partial_keys(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Cleaned lines with their customer's key, repeated for each product and location that they match.

    A line carries the lists of its products' and locations' keys through all joins and is repeated
    only at the end, so no join moves more rows than there are lines.
    """
    f = lines
    for name in ("location", "product"):
        on, key = PARTIAL_JOIN[name], f"{name.capitalize()}_Key"
        f = lookup_key(f, _all_keys(getattr(dims, name), on, key), on, key, False, SALT)
    f = lookup_key(f, dims.customer, PARTIAL_JOIN["customer"], "Customer_Key", False, SALT)
    if fits_broadcast(lines.sparkSession, dims.customer.measured_bytes()):
        f = f.repartition(*SALT)  # a small file is read by few tasks, which would have to repeat all lines
    f = f.withColumns(order_periods()).select(*FACT_COLUMNS)
    return f.withColumn("Location_Key", F.explode_outer("Location_Key")).withColumn("Product_Key", F.explode_outer("Product_Key"))


def fact_orders(clean: DataFrame, dims: Dimensions, join_keys: str = "partial") -> DataFrame:
    """The 21-column fact: cleaned lines with customer, product and location keys."""
    if join_keys not in ("partial", "full"):
        raise ValueError(f"join_keys must be 'partial' or 'full', not {join_keys!r}")
    attach = _with_partial_keys if join_keys == "partial" else with_full_keys
    return attach(clean, dims).select(*FACT_COLUMNS)


@dataclass(frozen=True)
class Star:
    """A built star schema: cleaned lines, dimensions, calendar and fact.

    A fact whose rows have weights may need others for reports by product and by location.
    """

    clean: DataFrame
    dims: Dimensions
    calendar: DataFrame
    fact: DataFrame
    product_fact: DataFrame | None = None
    location_fact: DataFrame | None = None

    @property
    def dim_customer(self) -> DataFrame:
        return self.dims.customer.df

    @property
    def dim_product(self) -> DataFrame:
        return self.dims.product.df

    @property
    def dim_location(self) -> DataFrame:
        return self.dims.location.df


def build_star(spark: SparkSession, clean: DataFrame, join_keys: str = "partial",
               start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Star:
    """Dimensions, calendar and fact over ``clean`` (lazy apart from key numbering)."""
    dims = build_dimensions(clean)
    return Star(clean, dims, dim_date(spark, start, end), fact_orders(clean, dims, join_keys))


def _stand_ins(dim: KeyedTable, on: list[str], key: str, attribute: str) -> DataFrame:
    """For each value of ``on`` the dimension's ``attribute`` values, as the first key that has each, and their ``_members``."""
    first = dim.df.groupBy(attribute).agg(F.min(key).alias("_first"))
    members = join_group_stats(dim.df.dropna(subset=on).select(*on, attribute), first, [attribute])
    return members.groupBy(*on, F.col("_first").alias(key)).agg(F.count(F.lit(1)).alias("_members")).checkpoint()


def attach_weighted(lines: DataFrame, clean: DataFrame, members: DataFrame, on: list[str], column: str) -> DataFrame:
    """Add ``column`` of the ``members`` that a line matches on ``on``, and multiply its weight by their ``_members``.

    A line without any match keeps a null. Hot values are looked for in ``clean``, which has the
    same values of ``on`` as ``lines``, so that no earlier join runs again for them.
    """
    size = measure_bytes(members)
    hot = None if fits_broadcast(clean.sparkSession, size) else hot_keys(clean, on)
    found = attach_columns(lines, members, on, [column, "_members"], size, salt_key=SALT, hot=hot)
    return found.withColumn(WEIGHT, F.col(WEIGHT) * F.coalesce("_members", F.lit(1))).drop("_members")


def weighted_fact(spark: SparkSession, clean: DataFrame, *needed: str, **by: str) -> Star:
    """The partial-key fact for reports that need only some dimensions (``customer``, ``product``, ``location``).

    A line that matches several members of a dimension that is not needed stays one row, and its
    weight counts the fact rows that it stands for. Reports weigh their sums and counts, so totals
    equal those of ``fact_orders`` without its rows ever being built. Customers always match once.

    Reports that need a single attribute of a dimension name it, as in ``location="Region"``. The key
    is then that of the first member with the same attribute, so a line is repeated only for
    different values, and a rollup by key has no more groups than the attribute has values.
    """
    build = {"customer": dim_customer, "product": dim_product, "location": dim_location}
    dims = Dimensions(**{n: build[n](clean) for n in (*needed, *by)})
    fact, weight = clean, F.lit(1).cast("bigint")
    for name, attrs in (("product", PRODUCT_ATTRS), ("location", LOCATION_ATTRS)):
        if name not in needed and name not in by:
            on, count = PARTIAL_JOIN[name], f"_{name}s"
            members = clean.select(*attrs).distinct().dropna(subset=on)
            several = members.groupBy(*on).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1)
            fact, weight = join_group_stats(fact, several, on), weight * F.coalesce(count, F.lit(1))
    fact = fact.withColumn(WEIGHT, weight)
    for name, attribute in by.items():
        on, key = PARTIAL_JOIN[name], f"{name.capitalize()}_Key"
        fact = attach_weighted(fact, clean, _stand_ins(getattr(dims, name), on, key, attribute), on, key)
    for name in needed:
        fact = lookup_key(fact, getattr(dims, name), PARTIAL_JOIN[name], f"{name.capitalize()}_Key", False, SALT)
    return Star(clean, dims, dim_date(spark), fact.select(*[c for c in FACT_COLUMNS if c in fact.columns], WEIGHT))


def star_of_lines(star: Star) -> Star:
    """A star schema with the same reports as the partial-key one in ``star``, whose fact has one row for each cleaned line.

    Products of one name share a key, and so do locations of one city and state. Reports sum lines up
    by that key and only then join all members that have it. Elsewhere a line's weight counts the
    members that it matches. The lines are looked up and stored once for all reports.
    """
    spark, lines, dims, counts = star.clean.sparkSession, star.clean, {}, {}
    for name in ("location", "product"):
        on, key, count = PARTIAL_JOIN[name], f"{name.capitalize()}_Key", f"_{name}s"
        members = getattr(star.dims, name).df.dropna(subset=on).withColumn(key, F.min(key).over(Window.partitionBy(*on)))
        groups = members.groupBy(*on, key).agg(F.count(F.lit(1)).alias(count)).checkpoint()
        size = measure_bytes(groups)
        hot = None if fits_broadcast(spark, size) else hot_keys(star.clean, on)
        lines = attach_columns(lines, groups, on, [key, count], size, salt_key=SALT, hot=hot)
        dims[name], counts[name] = KeyedTable(members, None, None), F.coalesce(count, F.lit(1))
    lines = lookup_key(lines, star.dims.customer, PARTIAL_JOIN["customer"], "Customer_Key", False, SALT, star.clean)
    path = scratch_path(spark, "report_lines")
    lines.select(*FACT_COLUMNS, "_products", "_locations").write.parquet(path)
    stored = read_table(spark, path)
    return Star(star.clean, Dimensions(star.dims.customer, **dims), star.calendar, stored.withColumn(WEIGHT, counts["product"] * counts["location"]),
                stored.withColumn(WEIGHT, counts["location"]), stored.withColumn(WEIGHT, counts["product"]))
