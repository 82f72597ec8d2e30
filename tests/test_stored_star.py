"""Versioned tables and the star schema that grows in them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans import refresh
from starledger.plans.refresh import DIMENSIONS, build_from, refresh_with, withdraw
from starledger.sources.versions import MAX_FOLDERS, Store
from tests.conftest import data_root


def star_rows(store, version=None):
    """The facts with the attributes that their keys name."""
    facts = store.read("fact", version=version)
    for name, (key, _) in DIMENSIONS.items():
        facts = facts.join(store.read(name, version=version), key)
    return sorted(tuple(map(str, r)) for r in facts.drop(*[key for key, _ in DIMENSIONS.values()]).collect())


def members(store, version=None):
    return {(name, *map(str, r)) for name in DIMENSIONS for r in store.read(name, version=version).collect()}


def test_a_refreshed_star_equals_a_full_build(spark, scratch):
    source = jobs.lines(spark, os.path.join(data_root(), "odd")).limit(1500).cache()
    day = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)
    store, whole = Store(spark, os.path.join(scratch, "grown")), Store(spark, os.path.join(scratch, "whole"))
    first = build_from(store, source.where(F.col("Loaded_At") < day))
    second = refresh_with(store, source.where(F.col("Loaded_At") >= day))
    build_from(whole, source)
    assert star_rows(store) == star_rows(whole)
    assert members(store, first) <= members(store, second)
    keys = [r[1] for r in sorted(members(store)) if r[0] == "dim_customer"]
    assert len(set(keys)) == len(keys)
    # The same rows again, in another order, are the same load.
    assert refresh_with(store, source.where(F.col("Loaded_At") >= day).repartition(5, "Sales")).number == second.number
    # An older version can still be read.
    assert len(star_rows(store, first)) < len(star_rows(store))


def test_years_without_new_lines_keep_their_files(spark, scratch):
    source = jobs.lines(spark, os.path.join(data_root(), "odd")).limit(900)
    store = Store(spark, os.path.join(scratch, "star"))
    first = build_from(store, source.where("year(Order_Date) <> 2013 or Row_ID % 2 = 0")).tables["fact"].parts
    second = refresh_with(store, source.where("year(Order_Date) = 2013 and Row_ID % 2 = 1")).tables["fact"].parts
    assert {y for y in second if second[y] != first[y]} == {"2013"} and second["2013"][:1] == first["2013"]
    third = withdraw(store, F.col("Order_Date").between("2011-01-01", "2011-06-30")).tables["fact"].parts
    assert {y for y in third if third[y] != second[y]} == {"2011"}
    assert withdraw(store, F.col("Order_Date").between("2011-01-01", "2011-06-30")).tables["fact"].parts == third


def test_a_stopped_refresh_leaves_the_last_version_and_can_run_again(spark, scratch, monkeypatch):
    source = jobs.lines(spark, os.path.join(data_root(), "odd")).limit(600)
    store = Store(spark, os.path.join(scratch, "star"))
    build_from(store, source.where("Row_ID % 3 > 0"))
    before = star_rows(store)
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "_monthly", lambda _: 1 / 0)  # after the facts were written
        with pytest.raises(ZeroDivisionError):
            refresh_with(store, source.where("Row_ID % 3 = 0"))
    # A version whose file was cut off does not count either.
    with open(os.path.join(store.root, "versions", f"{7:012d}"), "w") as f:
        f.write('{"tables": {')
    assert star_rows(store) == before
    refresh_with(store, source.where("Row_ID % 3 = 0"))
    expected = source.where("Order_Date is not null and Sales is not null and Quantity is not null").count()
    assert len(star_rows(store)) == expected and store.read("monthly").agg(F.sum("Lines")).first()[0] == expected


def test_withdrawn_members_leave_and_others_keep_their_keys(spark, scratch):
    source = jobs.lines(spark, os.path.join(data_root(), "odd")).limit(1200)
    store, clean = Store(spark, os.path.join(scratch, "star")), Store(spark, os.path.join(scratch, "clean"))
    first = build_from(store, source)
    withdraw(store, F.col("Loaded_At") < "2012-01-01")
    build_from(clean, source.where("Loaded_At >= '2012-01-01'"))
    assert star_rows(store) == star_rows(clean)
    assert members(store) < members(store, first)
    assert {m[:1] + m[2:] for m in members(store)} == {m[:1] + m[2:] for m in members(clean)}


def test_parts_with_many_folders_are_written_anew(spark, scratch):
    store = Store(spark, os.path.join(scratch, "small"))
    rows = spark.range(4)
    version = store.commit(store.current(), {"t": store.write("t", rows, F.col("id") % 2)})
    for _ in range(MAX_FOLDERS + 1):
        version = store.commit(version, {"t": store.grown("t", rows.where("id = 1"), F.col("id") % 2, version)})
    assert len(version.tables["t"].parts["0"]) == 1 and len(version.tables["t"].parts["1"]) < 4
    assert store.read("t").count() == 4 + MAX_FOLDERS + 1
    with pytest.raises(RuntimeError, match="meanwhile"):
        store.commit(store.current().__class__(1), {})
