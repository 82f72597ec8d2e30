"""One master record for each customer, whatever spellings its name came in."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.sources.storage import checkpoint_dir

SALES_TOTAL = "decimal(28,4)"


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Texts in Unicode form NFC, for which Spark has no function of its own."""
    return text.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))


def tidied(name: str | Column) -> Column:
    """A name without outer white space, each inner run of it as one space; white space is Unicode's."""
    return F.trim(F.regexp_replace(name, r"(?U)\s+", " "))


def customer_spellings(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each name as received in ``lines`` or ``accounts``, with its tidied form, its customer's key, and its rows and sales.

    Rows are added up by name first, so names are only tidied once each and a large customer is a
    few rows. Letters are composed again after they are made small: some, such as a J with a caron,
    have a composed small form only. So a name in small letters always has the key of the name itself.
    """
    none = F.lit(0).cast("bigint")
    sold = lines.groupBy(F.col("Customer_Name").alias("Spelling")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Sales").cast(SALES_TOTAL).alias("sales")).withColumn("accounts", none)
    held = accounts.groupBy(F.col("Account_Name").alias("Spelling")).agg(F.count(F.lit(1)).alias("accounts")).withColumns(
        {"lines": none, "sales": F.lit(None).cast(SALES_TOTAL)})
    names = sold.unionByName(held).where(tidied("Spelling") != "").groupBy("Spelling").agg(
        *[F.sum(c).alias(c) for c in ("lines", "accounts")], F.sum("sales").cast(SALES_TOTAL).alias("sales"))
    return names.withColumn("name", composed(tidied("Spelling"))).withColumn("customer", composed(F.lower("name")))


def customer_master(lines: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The master table, and the lookup from every received spelling to its customer.

    A customer is called by its most frequent tidied name over lines and accounts together, the
    smallest one if several are. Null and blank names belong to no customer.
    """
    checkpoint_dir(lines.sparkSession)
    spellings = customer_spellings(lines, accounts).checkpoint()
    names = spellings.groupBy("customer", "name").agg(
        F.count(F.lit(1)).alias("spellings"), *[F.sum(c).alias(c) for c in ("lines", "accounts", "sales")])
    # The least of (rows below zero, name) is the most frequent name, and the smallest of those.
    usual = F.min(F.struct((-(F.col("lines") + F.col("accounts"))).alias("n"), "name"))["name"]
    found = names.groupBy("customer").agg(
        usual.alias("Customer_Name"), F.sum("spellings").alias("Spellings"), F.sum("lines").alias("Lines"),
        F.sum("accounts").alias("Accounts"), F.sum("sales").cast(SALES_TOTAL).alias("Total_Sales")).checkpoint()
    lookup = spellings.join(found, "customer").select("Spelling", "Customer_Name")
    return found.drop("customer"), lookup
