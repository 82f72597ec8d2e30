"""What the joins of the fact move, and how its parts are written."""

import os

import pytest

from starledger.plans.clean import clean_sales
from starledger.plans.star import build_dimensions, fact_orders
from starledger.sources.schema import SOURCE_SCHEMA
from starledger.sources.storage import materialize
from tests.test_edge_cases import EDGE


@pytest.fixture()
def no_broadcasts(spark):
    """No table is small enough to be broadcast, as with large dimensions."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_lines_are_repeated_after_the_last_join(spark, no_broadcasts):
    clean = clean_sales(spark.createDataFrame(EDGE, SOURCE_SCHEMA))
    fact = fact_orders(clean, build_dimensions(clean))
    # A plan lists the last step first.
    kinds = [k for line in _plan(fact) for k in ("Generate", "Join") if k in line.split("[")[0].split("(")[0]]
    assert kinds[:3] == ["Generate", "Generate", "Join"]
    assert sorted(r[0] for r in fact.select("Row_ID").collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_product_texts_do_not_travel_to_the_customers(spark, no_broadcasts):
    clean = clean_sales(spark.createDataFrame(EDGE, SOURCE_SCHEMA))
    fact = fact_orders(clean, build_dimensions(clean), "full")
    last_join = next(line for line in _plan(fact) if "Join" in line)
    assert "Customer_Name" in last_join and "Product_Name" not in last_join
    assert fact.count() == 7 and fact.where("Product_Key is null or Location_Key is null or Customer_Key is null").count() == 0


def test_parts_are_written_without_a_sort(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "id % 3 as part")
    seen = []
    plain = type(rows.write).parquet
    try:
        type(rows.write).parquet = lambda self, path, *a, **k: (seen.append(spark.conf.get(setting)), plain(self, path, *a, **k))[1]
        materialize(rows, os.path.join(scratch, "parts"), ("part",))
    finally:
        type(rows.write).parquet = plain
    assert int(seen[0]) > 0 and spark.conf.get(setting) == before
    assert spark.read.parquet(os.path.join(scratch, "parts")).groupBy("part").count().count() == 3
