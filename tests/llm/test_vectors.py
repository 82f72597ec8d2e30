"""Near-duplicate embeddings and exact search against plain versions of their rules."""

import math

import numpy as np

from starledger.llm.embedding_dedup import near_duplicate_vectors
from starledger.llm.pivot_search import top_inner_products
from tests.llm import brute

SCHEMA = "vec_id long, embedding array<double>, label string, size int"


def vectors():
    """Made-up vectors around a few centres, with copies and odd rows."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 20))
    rows = [(centres[i % 6] + rng.normal(size=20) * (0, 0.1, 0.2, 0.4)[i % 4]).tolist() for i in range(200)]
    rows += [rows[0], rows[0], [2 * x for x in rows[1]], None, [], [0.0] * 20, [math.nan] * 20, [math.inf] * 20, [None] * 20, [1.0, 2.0], [1.0, 2.0]]
    return [(i * 5, v, ("a", "b", None)[0 if i % 7 else i % 3]) for i, v in enumerate(rows)]


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr("starledger.llm.embedding_dedup.TILE", 16)
    rows = vectors()
    found = near_duplicate_vectors(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect()
    assert {tuple(r) for r in found} == brute.near_vectors(rows) and len(found) == len(rows)


def test_search(spark):
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in vectors() if v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for q, x in rows:
        if q % 50 == 0:
            others = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(others[:5], 1)]
    df = spark.createDataFrame([(*r, 1) for r in vectors()], SCHEMA)
    assert sorted(tuple(r) for r in top_inner_products(df, df["vec_id"] % 50 == 0).collect()) == sorted(want)


def test_search_over_many_small_annuli(spark, monkeypatch):
    for name, size in (("ANNULUS", 4), ("QUERIES", 2), ("ANNULI", 3)):
        monkeypatch.setattr(f"starledger.llm.pivot_search.{name}", size)
    test_search(spark)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).collect() == []
    assert top_inner_products(none, none["vec_id"] % 50 == 0).collect() == []
