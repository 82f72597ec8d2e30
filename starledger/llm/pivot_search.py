"""Exact top-k inner-product search through a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it, and the sorted vectors are
packed into annuli: vectors of one pivot within a range of distances. By the triangle inequality
a query at distance ``t`` from the pivot is at least ``low - t`` and at least ``t - high`` away
from all vectors of an annulus, which bounds their inner products with the query. Queries first
search the annuli around their own pivots; the k-th best score found there then rules out every
annulus whose bound is lower, and the others are searched from the highest bound down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.embedding_dedup import consecutive, finite
from starledger.llm.frames import frozen, stored

PIVOTS = 64
# Vectors of one annulus, queries that are searched together, and annuli that one task searches for them.
ANNULUS, QUERIES, ANNULI = 1024, 2048, 32
SCALE = 256
# Below every score; its negative is a number as well.
_NONE = np.iinfo(np.int64).min + 1


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T, 0))


def _keyed(pivots: dict[int, np.ndarray]):
    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add each vector's nearest pivot and its distance."""
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].str.len()):
                far = _distances(np.stack(rows["vector"].to_list()).astype(float), pivots[size])
                yield rows.assign(size=size, pivot=far.argmin(axis=1), distance=far.min(axis=1))

    return key


def _annuli(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in consecutive(batches, ["size", "pivot"], ANNULUS):
        x = np.stack(rows["vector"].to_list()).astype(np.int64)
        yield pd.DataFrame({
            "size": [rows["size"].iat[0]], "pivot": [rows["pivot"].iat[0]], "block": [rows["vec_id"].iat[0]],
            "low": [rows["distance"].min()], "high": [rows["distance"].max()],
            "longest": [np.sqrt((x.astype(float) ** 2).sum(1).max())],
            "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [x.tobytes()],
        })


def _query_blocks(pivots: dict[int, np.ndarray]):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pack queries, with their least and largest distance to every pivot."""
        for rows in consecutive(batches, ["size", "chunk"], 2 * QUERIES):
            x = np.stack(rows["vector"].to_list()).astype(np.int64)
            far = _distances(x.astype(float), pivots[int(rows["size"].iat[0])])
            yield pd.DataFrame({
                "size": [rows["size"].iat[0]], "queries": [rows["vec_id"].iat[0]], "own": [rows["pivot"].unique().tolist()],
                "near": [far.min(axis=0).tolist()], "far": [far.max(axis=0).tolist()],
                "norm": [np.sqrt((x.astype(float) ** 2).sum(1).max())],
                "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [x.tobytes()],
            })

    return pack


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k highest scores, ties to the smaller id."""
    if scores.shape[1] > k:
        # All that reach the k-th score compete, so that ties are settled by id.
        kth = np.partition(scores, -k, axis=1)[:, -k]
        most = int((scores >= kth[:, None]).sum(axis=1).max())
        part = np.argpartition(scores, -most, axis=1)[:, -most:]
        scores, ids = np.take_along_axis(scores, part, 1), np.take_along_axis(ids, part, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(pivots: dict[int, np.ndarray], k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Search annuli for a block of queries, which comes first, and give each query's best."""
        ids = None

        def found() -> pd.DataFrame:
            real = best != _NONE
            return pd.DataFrame({"query_id": np.repeat(ids, real.sum(1)), "vec_id": best_ids[real], "score": best[real]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                block = np.frombuffer(row.vectors, np.int64).reshape(-1, row.size)
                if row.is_query:
                    if ids is not None:
                        yield found()
                    ids, x = np.frombuffer(row.ids, np.int64), block.astype(float)
                    squares, far = (x * x).sum(1), _distances(x, pivots[row.size])
                    floor = -np.inf if pd.isna(row.floor) else row.floor
                    best = np.full((len(ids), k), _NONE)
                    best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
                    continue
                t = far[:, row.pivot]
                gap = np.maximum(np.maximum(row.low - t, t - row.high), 0)
                bound = (squares + row.longest**2 - gap**2) / 2
                going = np.nonzero(bound * (1 + 1e-9) + 1 >= np.maximum(best[:, -1], floor))[0]
                if not len(going):
                    continue
                exact = np.sqrt(squares.max()) * row.longest < 2.0**52
                scores = (x[going] @ block.T.astype(float)).astype(np.int64) if exact else x[going].astype(np.int64) @ block.T
                others = np.broadcast_to(np.frombuffer(row.ids, np.int64), scores.shape)
                scores[others == ids[going, None]] = _NONE
                top, top_ids = best_of(scores, others, k)
                best[going], best_ids[going] = best_of(np.hstack([best[going], top]), np.hstack([best_ids[going], top_ids]), k)
        if ids is not None:
            yield found()

    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest integer inner product.

    ``vectors`` needs vec_id (long) and embedding (array of numbers); other columns are ignored.
    Components x are turned into floor(256 * x), and scores must fit into 64 bits. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a query with
    fewer than ``k`` other rows gets them all.

    The pivots are the 64 vectors whose ids have the smallest hashes. They only steer the search:
    every row is indexed and the result is exact. Vectors that are null or hold null or
    non-finite components, and rows without vec_id, take no part; vectors of different length
    are not compared.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    usable = vectors.where(finite(F.col("embedding")) & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()).select(
        "vec_id", whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sizes = [r[0] for r in usable.select(F.size("vector")).distinct().collect()]
    chosen = [np.array(r[0], float) for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()]
    pivots = {n: np.stack([p for p in chosen if len(p) == n] or [np.zeros(n)]) for n in sizes}
    keyed = stored(usable.mapInPandas(_keyed(pivots), "vec_id long, vector array<long>, is_query boolean, size int, pivot int, distance double"), "keyed")
    order = ["size", "pivot", "distance", "vec_id"]
    annuli = stored(
        keyed.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInPandas(_annuli, "size int, pivot int, block long, low double, high double, longest double, ids binary, vectors binary"), "annuli")

    # Queries of neighbouring pivots share a block; those of a crowded pivot go into several.
    queries = keyed.where("is_query")
    chunk, filled, place = 0, 0, F.lit(0)
    for size, pivot, n in sorted(queries.groupBy("size", "pivot").count().collect()):
        if filled and filled + n > QUERIES:
            chunk, filled = chunk + 1, 0
        parts = -(-n // QUERIES)
        place = F.when((F.col("size") == size) & (F.col("pivot") == pivot), chunk + F.pmod(F.xxhash64("vec_id"), F.lit(parts))).otherwise(place)
        chunk, filled = chunk + parts - 1, filled + n if parts == 1 else QUERIES
    blocks = stored(
        queries.withColumn("chunk", place).repartition("size", "chunk").sortWithinPartitions("size", "chunk", "vec_id")
        .mapInPandas(_query_blocks(pivots), "size int, queries long, own array<int>, near array<double>, far array<double>, norm double, ids binary, vectors binary"), "queries")

    ranges = annuli.select("size", "pivot", "block", "low", "high", "longest")
    parts = -(-max(ranges.count(), 1) // ANNULI)
    gap = F.greatest(F.col("low") - F.col("far"), F.col("near") - F.col("high"), F.lit(0.0))
    bound = (F.col("norm") ** 2 + F.col("longest") ** 2 - gap**2) / 2
    # One row for each block of queries and pivot, with the range of their distances.
    around = blocks.select("size", "queries", "own", "norm", F.posexplode(F.arrays_zip("near", "far")).alias("pivot", "range")).select(
        "size", "queries", "own", "norm", "pivot", "range.near", "range.far")

    def pairs(at_pivots: DataFrame) -> DataFrame:
        """The annuli of these pivots, with the bound on their inner products with the block."""
        return at_pivots.join(ranges, ["size", "pivot"]).withColumn("bound", bound).withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)))

    def searched(wanted: DataFrame) -> DataFrame:
        """Give each task a block of queries and its part of the wanted annuli, the best bounds first."""
        a = wanted.select("queries", "part", "block", "bound", "floor").join(annuli, "block").select(
            "queries", "part", "bound", "floor", F.lit(False).alias("is_query"), "size", "pivot", "low", "high", "longest", "ids", "vectors")
        none = F.lit(0.0)
        q = wanted.select("queries", "part", "floor").distinct().join(blocks, "queries").select(
            "queries", "part", F.lit(float("inf")).alias("bound"), "floor", F.lit(True).alias("is_query"), "size", F.lit(0).alias("pivot"),
            none.alias("low"), none.alias("high"), none.alias("longest"), "ids", "vectors")
        rows = a.union(q).repartition("queries", "part").sortWithinPartitions("queries", "part", F.desc("is_query"), F.desc("bound"))
        best = rows.drop("part", "bound").mapInPandas(_search(pivots, k), "query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return best.withColumn("rank", rank).where(F.col("rank") <= k)

    first = searched(pairs(around.where(F.array_contains("own", F.col("pivot")))).withColumn("floor", F.lit(None).cast("double")))
    # The lowest k-th score of a block's queries rules out annuli for the whole block.
    kth = first.groupBy("query_id").agg(F.min(F.when(F.col("rank") == k, F.col("score"))).alias("kth"))
    members = queries.select("vec_id", "size", place.alias("chunk")).join(kth, F.col("vec_id") == F.col("query_id"), "left")
    floors = members.groupBy("size", "chunk").agg(
        F.min("vec_id").alias("queries"), F.when(F.count("kth") == F.count(F.lit(1)), F.min("kth")).cast("double").alias("floor"))
    reached = "floor is null or bound * (1 + 1e-9) + 1 >= floor"
    # Whole pivots are ruled out first, by the range over all their annuli.
    extents = ranges.groupBy("size", "pivot").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("longest").alias("longest"))
    near = around.join(floors.select("queries", "floor"), "queries", "left").join(extents, ["size", "pivot"]).withColumn("bound", bound).where(reached)
    wanted = frozen(pairs(near.drop("low", "high", "longest", "bound")).where(reached))
    return searched(wanted).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
