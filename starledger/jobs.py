"""Ready-to-run jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(``retail_lines.parquet``, the line table; ``retail_export.parquet``, the
all-text spreadsheet export; ``line_changes.parquet``, the change feed) and
returns a DataFrame. Jobs that store tables put them into a folder of their own in
the session's warehouse, or into the output folder that they are given; a rerun
replaces what is there.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.changes import line_versions, merge_change_feed
from starledger.plans import customers, effects, kpis, prepare, quality, refresh, returning
from starledger.plans import cube as _cube
from starledger.plans import forecast as _forecast
from starledger.plans import pipeline as pl
from starledger.plans.clean import clean_sales, dedupe_then_clean, dropped_lines
from starledger.plans.customer_master import customer_master as _customer_master
from starledger.plans.star import (
    build_dimensions, build_star, calendar_days, dim_date, star_of_lines, weighted_fact,
)
from starledger.plans.star import dim_customer as _dim_customer
from starledger.plans.star import dim_location as _dim_location
from starledger.plans.star import dim_product as _dim_product
from starledger.plans.star import fact_orders as _fact_orders
from starledger.plans.views import DATABASE, VIEWS, publish_views
from starledger.sources.export import export_parse_errors as _export_parse_errors
from starledger.sources.export import ingest_export
from starledger.sources.ingest import import_sales_files, write_text_files
from starledger.sources.schema import schema_report, source_columns
from starledger.sources.storage import read_source
from starledger.sources.versions import Store, results_path

log = logging.getLogger(__name__)

LINES, EXPORT, CHANGES = "retail_lines", "retail_export", "line_changes"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line table of ``folder``."""
    return read_source(spark, folder, LINES)


def _clean(spark, folder):
    return clean_sales(lines(spark, folder))


def _star(spark, folder, join_keys="partial"):
    return build_star(spark, _clean(spark, folder), join_keys)


def _weighted(spark, folder, *needed, **by):
    return weighted_fact(spark, _clean(spark, folder), *needed, **by)


def _results(spark: SparkSession, out_dir: str | None, name: str) -> Store:
    """The store in ``out_dir``, or the one that this job's results always go to."""
    return Store(spark, out_dir or results_path(spark, name))


def _stored(name: str, rows: DataFrame) -> DataFrame:
    """Replace the stored result ``name`` by ``rows`` and return it as stored."""
    return _results(rows.sparkSession, None, name).replace(name, rows)


# --- cleaning and star schema ------------------------------------------------

def clean_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The 27-column cleaned line table the star schema is built from; logs its row count."""
    found = _stored("clean_sales_lines", _clean(spark, folder))
    log.info("clean_sales_lines: %d rows", found.count())
    return found


def quarantine_dropped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the cleaning drops, with the missing required columns, so none vanish silently."""
    return _stored("quarantine_dropped_lines", dropped_lines(lines(spark, folder)))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: distinct (name, segment) pairs with dense keys."""
    return _stored("dim_customer", _dim_customer(_clean(spark, folder)).df)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: distinct (name, category, sub-category) tuples with dense keys."""
    return _stored("dim_product", _dim_product(_clean(spark, folder)).df)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension: distinct (country, state, city, region) tuples with dense keys."""
    return _stored("dim_location", _dim_location(_clean(spark, folder)).df)


def calendar(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Date dimension over the default calendar range."""
    return dim_date(spark)


def _stored_fact(spark: SparkSession, folder: str, join_keys: str) -> DataFrame:
    """Replace a stored fact, split by order year, together with its dimensions; returns the fact."""
    store, clean = _results(spark, None, f"fact_orders_{join_keys}"), _clean(spark, folder)
    base, dims = store.current(), build_dimensions(clean)
    tables = {f"dim_{n}": store.write(f"dim_{n}", getattr(dims, n).df) for n in ("customer", "product", "location")}
    fact = store.write("fact_orders", _fact_orders(clean, dims, join_keys), F.col("Order_Year").cast("string"))
    return store.read("fact_orders", version=store.commit(base, tables | {"fact_orders": fact}))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item fact joined on partial keys (fan-out kept), as the KPI reports read it."""
    return _stored_fact(spark, folder, "partial")


def fact_orders_full_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item fact joined on every attribute: exactly one fact row per cleaned line."""
    return _stored_fact(spark, folder, "full")


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned versus fact row counts; a mismatch reveals join fan-out or lost lines."""
    star = _weighted(spark, folder)
    return quality.reconcile_rows(star.clean, star.fact)


def reconcile_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned versus fact sales, profit and units; a mismatch reveals fan-out."""
    star = _weighted(spark, folder)
    return quality.reconcile_sales_totals(star.clean, star.fact)


def build_star_schema(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole build: clean, dimensions, calendar and fact stored; returns the row reconciliation."""
    found = pl.build_star_schema(spark, lines(spark, folder), out_dir or results_path(spark, "star"))
    return spark.createDataFrame(found.collect(), found.schema)  # one row, which a later build must not change


REFRESH_FROM = dt.datetime(2015, 12, 1, tzinfo=dt.timezone.utc)
FAULTY_LOAD = (dt.datetime(2015, 11, 1, tzinfo=dt.timezone.utc), dt.datetime(2015, 12, 1, tzinfo=dt.timezone.utc))
MONTHLY = ("Order_YearMonth", "Lines", "Total_Sales", "Total_Profit", "Total_Units")


def nightly_refresh(spark: SparkSession, folder: str, out_dir: str | None = None, since: dt.datetime = REFRESH_FROM) -> DataFrame:
    """Store the star schema of all lines loaded before ``since``, then add the later ones; returns the monthly totals."""
    store, source = _results(spark, out_dir, "nightly_star"), lines(spark, folder)
    before = F.coalesce(F.col("Loaded_At") < F.lit(since), F.lit(False))
    refresh.build_from(store, source.where(before))
    done = refresh.refresh_with(store, source.where(~before))
    return store.read("monthly", version=done).select(*MONTHLY, "New_Lines")


def withdraw_load(spark: SparkSession, folder: str, out_dir: str | None = None, load: tuple[dt.datetime, dt.datetime] = FAULTY_LOAD) -> DataFrame:
    """Store the star schema of all lines, then take out those loaded from ``load[0]`` to before ``load[1]``; returns the monthly totals."""
    store = _results(spark, out_dir, "corrected_star")
    refresh.build_from(store, lines(spark, folder))
    done = refresh.withdraw(store, (F.col("Loaded_At") >= F.lit(load[0])) & (F.col("Loaded_At") < F.lit(load[1])))
    found = store.read("monthly", version=done)
    removed = F.col("Removed_Lines") if "Removed_Lines" in found.columns else F.lit(0).cast("long").alias("Removed_Lines")
    return found.select(*MONTHLY, removed)


def dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines with exact repeat loads counted once."""
    return dedupe_then_clean(lines(spark, folder))


# --- the ten KPI reports -----------------------------------------------------

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Executive summary: headline totals over the whole fact."""
    return kpis.kpi_summary(_weighted(spark, folder, "customer").fact)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trend of sales, profit, units, lines and margin."""
    return kpis.sales_by_month(_weighted(spark, folder).fact)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Which product categories and sub-categories make or lose money."""
    s = _weighted(spark, folder, "product")
    return kpis.sales_by_category(s.fact, s.dim_product)


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Regional breakdown at state grain."""
    s = _weighted(spark, folder, "location")
    return kpis.sales_by_region(s.fact, s.dim_location)


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segment breakdown with mean line value."""
    s = _weighted(spark, folder, "customer")
    return kpis.sales_by_segment(s.fact, s.dim_customer)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest sales."""
    s = _weighted(spark, folder, "customer")
    return kpis.top_customers(s.fact, s.dim_customer)


def shipping_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping performance per ship mode."""
    return kpis.shipping_analysis(_weighted(spark, folder).fact)


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit, margin and loss lines per discount tier."""
    return kpis.discount_impact(_weighted(spark, folder).fact)


def yoy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals with the previous data year and the sales growth."""
    return kpis.yoy_comparison(_weighted(spark, folder).fact)


def sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Category rollup for the dashboard sample view."""
    s = _weighted(spark, folder, "product")
    return kpis.sales_performance(s.fact, s.dim_product)


def publish_kpi_views(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the star schema once and publish the ten reports over it as session views and stored tables."""
    out = out_dir or results_path(spark, "reports")
    pl.build_star_schema(spark, lines(spark, folder), f"{out}/star")
    return pl.publish_kpi_views(spark, star_of_lines(pl.load_star(spark, f"{out}/star")), f"{out}/reports")


def dashboard_readback(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the star schema, publish ten lasting report views and read each by name from a session that registers nothing."""
    star = out_dir or results_path(spark, "dashboard_star")
    pl.build_star_schema(spark, lines(spark, folder), star)
    publish_views(spark, star)
    reader, rows = spark.newSession(), []
    for name in VIEWS:
        view = reader.table(f"{DATABASE}.{name}")
        sums = [next((F.sum(c) for c in view.columns if c in names), F.lit(None)) for names in
                (("Total_Revenue", "Total_Sales", "TotalSales"), ("Total_Profit", "TotalProfit"))]
        rows.append((name, *view.agg(F.count(F.lit(1)), *sums).first()))
    return spark.createDataFrame(rows, "View_Name string, Row_Count bigint, Sales decimal(38,2), Profit decimal(38,2)").withColumns(
        {c: F.col(c).cast("decimal(28,2)") for c in ("Sales", "Profit")})


# --- further reports ---------------------------------------------------------

def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest sales."""
    s = _weighted(spark, folder, "product")
    return kpis.top_products(s.fact, s.dim_product)


def loss_making_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every product whose total profit is negative."""
    s = _weighted(spark, folder, "product")
    return kpis.loss_making_products(s.fact, s.dim_product)


def discount_tier_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Discount impact split by product category."""
    s = _weighted(spark, folder, "product")
    return kpis.discount_tier_by_category(s.fact, s.dim_product)


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trend per product category."""
    s = _weighted(spark, folder, "product")
    return kpis.monthly_sales_by_category(s.fact, s.dim_product)


def yoy_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year sales growth within each category."""
    s = _weighted(spark, folder, "product")
    return kpis.yoy_by_category(s.fact, s.dim_product)


def sales_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month sales and profit growth on the monthly trend."""
    return kpis.sales_mom_growth(kpis.sales_by_month(_weighted(spark, folder).fact))


def profit_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales, profit and share per profit status."""
    return kpis.profit_status_summary(_weighted(spark, folder).fact)


def sales_by_ship_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales, profit, shipping days and carried-over lines per ship month."""
    return kpis.sales_by_ship_month(_weighted(spark, folder).fact)


def ship_days_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per ship mode and days-to-ship value."""
    return kpis.ship_days_distribution(_weighted(spark, folder).fact)


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order day, active days, lines and sales per customer."""
    s = _weighted(spark, folder, "customer")
    return kpis.customer_order_span(s.fact, s.dim_customer)


def segment_region_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Segment by region matrix of sales, profit and margin."""
    s = _weighted(spark, folder, customer="Segment", location="Region")
    return kpis.segment_region_matrix(s.fact, s.dim_customer, s.dim_location)


SLICE_YEAR = 2014


def slice_kpis_region_category_year(spark: SparkSession, folder: str, year: int = SLICE_YEAR) -> DataFrame:
    """Standard measures for one order year by region and category."""
    s = _weighted(spark, folder, location="Region", product="Category")
    return kpis.slice_region_category_year(s.fact, s.dim_location, s.dim_product, year)


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by day of the week through the calendar."""
    s = _weighted(spark, folder)
    return kpis.sales_by_weekday(s.fact, s.calendar, calendar_days())


def sales_by_week_number(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly trend by calendar year and Sunday-start week."""
    s = _weighted(spark, folder)
    return kpis.sales_by_week_number(s.fact, s.calendar, calendar_days())


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly trend by year and quarter label."""
    s = _weighted(spark, folder)
    return kpis.sales_by_quarter(s.fact, s.calendar, calendar_days())


def daily_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day with its lines, sales and profit (zeros on empty days)."""
    s = _weighted(spark, folder)
    return kpis.daily_sales_calendar(s.fact, s.calendar)


def kpi_distinct_counts_approx(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct line and customer counts (HyperLogLog++) for huge facts."""
    fact = _weighted(spark, folder, "customer").fact
    return fact.agg(
        F.approx_count_distinct("Row_ID", rsd).cast("double").alias("Total_Orders"),
        F.approx_count_distinct("Customer_Key", rsd).cast("double").alias("Total_Customers"),
    )


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line sales per sub-category."""
    clean = _clean(spark, folder)
    # One aggregation: the exact line count and a mergeable sketch (nulls are skipped by the sketch).
    sketch = F.percentile_approx(F.col("Sales"), [0.5, 0.9], 10000)
    return clean.groupBy("Sub_Category").agg(
        F.count(F.lit(1)).cast("bigint").alias("Lines"), sketch.alias("_p")
    ).select(
        "Sub_Category", "Lines",
        F.col("_p")[0].cast("decimal(18,2)").alias("Median_Sales"),
        F.col("_p")[1].cast("decimal(18,2)").alias("P90_Sales"),
    )


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's measures at every drill-down level of year, region, category and segment."""
    return _cube.kpi_cube(_clean(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month come back, and what they spend, in the months after."""
    return customers.customer_cohorts(_clean(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product groups that customers order on the same day, for cross-selling."""
    return customers.bought_together(_clean(spark, folder))


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's monthly sales per product group, with a test on the last known year."""
    return _forecast.sales_forecast(_clean(spark, folder))


# --- data quality ------------------------------------------------------------

def source_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Expected versus found column types of the line table."""
    return schema_report(spark, lines(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that arrive more than once, identical in every column."""
    return quality.duplicate_lines(lines(spark, folder))


def row_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Row_IDs carrying different line contents."""
    return quality.row_id_conflicts(lines(spark, folder))


def fact_fan_out_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, fact rows and sales per product and location variant count of the fact joins."""
    return quality.fact_fan_out_profile(_clean(spark, folder))


def product_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Product names under several category pairs (they multiply fact rows)."""
    return quality.product_name_collisions(_clean(spark, folder))


def location_pair_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """City/state pairs under several countries or regions (they multiply fact rows)."""
    return quality.location_pair_collisions(_clean(spark, folder))


def customers_multi_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names seen in more than one segment."""
    return quality.customers_multi_segment(_clean(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every column of the line table."""
    return quality.null_profile(lines(spark, folder))


def ship_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines shipped before they were ordered."""
    return quality.ship_before_order(_clean(spark, folder))


def unmatched_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows missing a dimension key, which vanish from joined reports."""
    return quality.unmatched_fact_rows(_star(spark, folder).fact)


def whitespace_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Text cells that keep tabs or no-break spaces after the space trim."""
    return quality.whitespace_anomalies(lines(spark, folder))


def case_variant_names(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names that differ only in letter case."""
    return quality.case_variant_names(_clean(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines loaded more than 30 days after their order date."""
    return quality.late_arrivals(lines(spark, folder))


def late_restatement_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How much late-loaded lines change each month's reported sales."""
    return quality.late_restatement_by_month(lines(spark, folder))


# --- preparation -------------------------------------------------------------

def fill_missing_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Missing discounts filled with the sub-category's discrete median."""
    return prepare.fill_missing_discount(lines(spark, folder))


def fill_missing_ship_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ship modes filled with the segment's most frequent mode."""
    return prepare.fill_missing_ship_mode(lines(spark, folder))


def clean_outliers_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without sales outliers (1.5 IQR rule per sub-category)."""
    return prepare.drop_sales_outliers(lines(spark, folder))


def clean_outliers_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its limits, an outlier flag and capped sales."""
    return prepare.flag_sales_outliers(lines(spark, folder))


def approx_outlier_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based quartiles and outlier limits per sub-category."""
    return prepare.sales_outlier_limits(lines(spark, folder), exact=False)


# --- sources and changes -----------------------------------------------------

def export_table(spark: SparkSession, folder: str) -> DataFrame:
    """The all-text spreadsheet export of ``folder``."""
    return read_source(spark, folder, EXPORT)


def changes_table(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of ``folder``."""
    return read_source(spark, folder, CHANGES)


def ingest_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export as a typed source table (strict parsing; bad cells become null)."""
    return _stored("ingest_sales_export", ingest_export(export_table(spark, folder)))


def export_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Export cells that hold a value but do not parse to their type."""
    return _stored("export_parse_errors", _export_parse_errors(export_table(spark, folder)))


def combine_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The line table and the typed export as one source table."""
    return source_columns(lines(spark, folder)).unionByName(ingest_export(export_table(spark, folder)))


def _changed_lines(spark, folder):
    return merge_change_feed(lines(spark, folder), changes_table(spark, folder))


def apply_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored line table after merging the change feed into it (latest change per line wins)."""
    return _stored("changed_lines", _changed_lines(spark, folder))


def line_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history of every line: all its versions, each with its period of validity."""
    return _stored("line_history", line_versions(lines(spark, folder), changes_table(spark, folder)))


def import_sales_file(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the export as comma-separated text files and load them as the stored source table."""
    path = f"{out_dir or results_path(spark, 'sales_files')}/text"
    write_text_files(export_table(spark, folder), path)
    return _stored("imported_lines", import_sales_files(spark, path))


def kpi_summary_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Executive summary recomputed after merging the change feed."""
    merged = _changed_lines(spark, folder)
    return kpis.kpi_summary(weighted_fact(spark, clean_sales(merged), "customer").fact)


def full_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole refresh: export, merge, changes, star schema and reports; returns reconciliation counts."""
    return pl.full_refresh(
        spark, lines(spark, folder), export_table(spark, folder), changes_table(spark, folder),
        out_dir or results_path(spark, "refresh"),
    )


def lines_with_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every booked line with the data of its account; lines of unknown accounts stay, with nulls.

    One account may hold a third of all lines: adaptive execution splits its share of the join, which
    needs no salting since the register has each account once.
    """
    accounts = read_source(spark, folder, "accounts").withColumn("Account_Found", F.lit(True))
    return read_source(spark, folder, "account_lines").join(accounts, "Account_ID", "left").select(
        "Line_ID", "Account_ID", "Order_Date", "Sales", F.coalesce("Account_Found", F.lit(False)).alias("Account_Found"),
        "Account_Name", "Segment", "Street", "City", "State", "Country", "Opened_On")


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """The stored master record of every customer, over all spellings of its name in lines, export and accounts.

    The lookup from each received spelling to its customer is stored beside it, in the same step.
    """
    master, lookup = _customer_master(combine_sources(spark, folder), read_source(spark, folder, "accounts"))
    store = _results(spark, None, "customer_master")
    base = store.current()
    tables = {"customer_master": store.write("customer_master", master), "customer_spellings": store.write("customer_spellings", lookup)}
    return store.read("customer_master", version=store.commit(base, tables))


def profit_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Why each product group's profit changed from one year to the next."""
    return effects.profit_bridge(_clean(spark, folder))


def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How units and profit per line change with the discount, each product compared with itself."""
    return effects.discount_effect(_clean(spark, folder))


def customer_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each customer orders again next quarter, tested on the last known one."""
    return returning.customer_return_forecast(_clean(spark, folder))
