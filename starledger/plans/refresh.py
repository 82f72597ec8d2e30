"""A stored star schema that grows by each night's new lines instead of being rebuilt.

The star has one fact row for each cleaned line, looked up by all attributes of a dimension, and
monthly totals. A refresh reads only the new lines: it adds unknown members to the dimensions under
keys after the largest one, appends the new facts to their order years and adds their sums to the
totals. Order years without new lines keep their files.

All tables change in one step together with the list of loads that they contain. A load is known by
the number and the hashes of its rows, so that loading the same rows again, or running a stopped
refresh again, adds nothing. Facts keep the time they were loaded at, by which a faulty load can be
taken out again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import measures as m
from starledger.functions.cleaning import has_required_values
from starledger.operators.keys import KeyedTable, assign_dense_keys
from starledger.plans.clean import cleaned_projection
from starledger.plans.star import CUSTOMER_ATTRS, FACT_COLUMNS, LOCATION_ATTRS, PRODUCT_ATTRS, Dimensions, with_full_keys
from starledger.sources.storage import checkpoint_dir
from starledger.sources.versions import Store, Table, Version

DIMENSIONS = {"dim_customer": ("Customer_Key", CUSTOMER_ATTRS), "dim_product": ("Product_Key", PRODUCT_ATTRS),
              "dim_location": ("Location_Key", LOCATION_ATTRS)}
_MONTHLY = {"Lines": "bigint", "Total_Sales": m.MONEY_TOTAL, "Total_Profit": m.MONEY_TOTAL, "Total_Units": "bigint"}


def _year() -> Column:
    return F.col("Order_Year").cast("string")


def load_name(lines: DataFrame) -> str:
    """A name for a set of rows that does not depend on their order: their number and two sums of hashes."""
    hashed = F.xxhash64(*lines.columns)
    found = lines.agg(F.count(F.lit(1)).alias("n"), F.sum(hashed.cast("decimal(20,0)")).alias("s"), F.bit_xor(F.xxhash64(hashed)).alias("x")).first()
    return f"{found['n']}:{found['s'] or 0}:{found['x'] or 0}"


def _clean(lines: DataFrame) -> DataFrame:
    return lines.where(has_required_values()).select(*cleaned_projection(), "Loaded_At")


def _grown_dimension(store: Store, version: Version, name: str, clean: DataFrame) -> tuple[Table, DataFrame]:
    """A stored dimension with the members that only ``clean`` has, as to be stored and as rows."""
    key, attrs = DIMENSIONS[name]
    old = store.read(name, version=version) if name in version.tables else None
    members = clean.select(*attrs).distinct()
    top = 0
    if old is not None:
        top = old.agg(F.max(key)).first()[0] or 0
        known = old.select(*[F.col(a).alias(f"_{a}") for a in attrs])
        members = members.join(known, reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in attrs]), "left_anti")
    numbered = assign_dense_keys(members, attrs, key)
    if old is not None and not numbered.rows:
        return version.tables[name], old
    new = numbered.df.select((F.col(key) + top).alias(key), *attrs)
    table = store.write(name, new) if old is None else store.grown(name, new, F.lit("all"), version)
    if old is None:
        table = Table(table.schema, {"all": table.parts[""]})
    return table, store.read(name, version=Version(0, {name: table}))


def _facts(clean: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    dims = Dimensions(*[KeyedTable(dimensions[f"dim_{name}"], None, None) for name in ("customer", "product", "location")])
    return with_full_keys(clean, dims).select(*FACT_COLUMNS, "Loaded_At")


def _monthly(lines: DataFrame) -> DataFrame:
    sums = {"Lines": F.count(F.lit(1)), "Total_Sales": F.sum("Sales"), "Total_Profit": F.sum("Profit"), "Total_Units": F.sum("Quantity")}
    return lines.groupBy("Order_YearMonth").agg(*[sums[c].cast(t).alias(c) for c, t in _MONTHLY.items()])


def build_from(store: Store, lines: DataFrame) -> Version:
    """Store the star schema and monthly totals of ``lines`` (source columns and Loaded_At), replacing what is there."""
    base = store.current()
    return _add(store, Version(base.number), lines, base)


def refresh_with(store: Store, lines: DataFrame) -> Version:
    """Add newly loaded lines to the stored star schema and its monthly totals, unless they are part of it already."""
    base = store.current()
    return _add(store, base, lines, base)


def _add(store: Store, start: Version, lines: DataFrame, base: Version) -> Version:
    name = load_name(lines)
    loads = start.notes.get("loads", [])
    if name in loads:
        return base
    checkpoint_dir(store.spark)
    clean = _clean(lines)
    grown = {d: _grown_dimension(store, start, d, clean) for d in DIMENSIONS}
    facts = _facts(clean, {d: rows for d, (_, rows) in grown.items()})
    fact = store.grown("fact", facts, _year(), start) if "fact" in start.tables else store.write("fact", facts, _year())
    # Every cleaned line is one fact row, so the new lines' sums are those of the new facts.
    months = _monthly(clean)
    if "monthly" in start.tables:
        months = months.withColumn("New_Lines", F.col("Lines")).unionByName(
            store.read("monthly", version=start).withColumn("New_Lines", F.lit(0).cast("long"))).groupBy("Order_YearMonth").agg(
            *[F.sum(c).cast(t).alias(c) for c, t in _MONTHLY.items()], F.sum("New_Lines").alias("New_Lines"))
    else:
        months = months.withColumn("New_Lines", F.lit(0).cast("long"))
    tables = {d: table for d, (table, _) in grown.items()} | {"fact": fact, "monthly": store.write("monthly", months)}
    return store.commit(base, tables, {"loads": [*loads, name]})


def withdraw(store: Store, faulty: Column) -> Version:
    """Take the fact rows that match ``faulty`` (a condition such as on Loaded_At) out of the stored star.

    Only order years with such rows are written anew. Members that no fact uses any more leave their
    dimension, all others keep their keys. Without a matching row nothing changes.
    """
    base = store.current()
    facts = store.read("fact", version=base)
    is_faulty = F.coalesce(faulty, F.lit(False))
    years = [r[0] for r in facts.where(is_faulty).select(_year()).distinct().collect()]
    if not years:
        return base
    touched = store.read("fact", years, base)
    removed = touched.where(is_faulty)
    tables = {"fact": store.rewritten("fact", touched.where(~is_faulty), _year(), years, base)}
    left = store.read("fact", version=Version(0, tables))
    for name, (key, _) in DIMENSIONS.items():
        unused = removed.select(key).distinct().join(left.select(key), key, "left_anti")
        members = store.read(name, version=base).join(unused, key, "left_anti")
        tables[name] = store.write(name, members, F.lit("all"))
    # The months of untouched years keep their totals; all others are summed again from what is left.
    gone = removed.groupBy("Order_YearMonth").agg(F.count(F.lit(1)).alias("Removed_Lines"))
    again = _monthly(store.read("fact", years, Version(0, tables)))
    same = store.read("monthly", version=base).where(~F.left("Order_YearMonth", F.lit(4)).isin([f"{int(y):04d}" for y in years])).select(*again.columns)
    months = same.unionByName(again).join(gone, "Order_YearMonth", "left").withColumns(
        {"Removed_Lines": F.coalesce("Removed_Lines", F.lit(0).cast("long")), "New_Lines": F.lit(0).cast("long")})
    return store.commit(base, tables | {"monthly": store.write("monthly", months)})
