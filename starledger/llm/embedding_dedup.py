"""Near-duplicate embeddings by comparing tiles of vectors in principal-component order.

Unit vectors are rotated so that the directions of largest variance come first. A tile
comparison adds up products of the leading components first; what the others can still add
is at most the product of the two remaining norms, so a pair is dropped, mostly after a few
components, once it cannot reach the threshold. A rotation keeps every cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.components import connected_components
from starledger.llm.frames import frozen, stored

COSINE = 0.98
# Vectors of one tile, and how many components are added before pairs are dropped again.
TILE, STEP = 1024, 8
# Rounding of the rotation; pairs this close to the threshold are decided on the given vectors.
_SLACK = 1e-9


def finite(embedding: Column) -> Column:
    """Whether an array is not null and has only finite components."""
    plain = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & F.coalesce(plain, F.lit(False))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A partition's sums of products of components, one row for each pair of components."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, rows in batch.groupby(batch["embedding"].str.len())["embedding"]:
            x = np.stack(rows.to_list())
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            sums[size] = sums.get(size, 0) + x.T @ x
    for size, total in sums.items():
        i, j = np.divmod(np.arange(size * size), size)
        yield pd.DataFrame({"size": size, "i": i, "j": j, "total": total.ravel()})


def principal_rotations(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the rotation that puts directions of large variance first.

    All vectors count. Only one matrix for each length reaches the driver, whatever the rows.
    """
    moments = vectors.select("embedding").mapInPandas(_moments, "size int, i int, j int, total double")
    rows = moments.groupBy("size", "i", "j").agg(F.sum("total").alias("total")).toPandas()
    out = {}
    for size, part in rows.groupby("size"):
        matrix = np.zeros((size, size))
        matrix[part["i"], part["j"]] = part["total"]
        out[int(size)] = np.linalg.eigh(matrix)[1][:, ::-1]
    return out


def _unit(blob: bytes, size: int) -> np.ndarray:
    x = np.frombuffer(blob).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def similar_pairs(a: np.ndarray, b: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Indices (i, j) of the unit vectors in ``a`` and ``b`` whose cosine reaches the threshold."""
    ra, rb = a @ rotation, b @ rotation
    # Norms of what lies beyond each component.
    rest_a, rest_b = (np.sqrt(np.maximum(np.cumsum(r[:, ::-1] ** 2, axis=1)[:, ::-1], 0)) for r in (ra, rb))
    size = a.shape[1]
    dots = ra[:, :STEP] @ rb[:, :STEP].T
    left = dots + (rest_a[:, STEP, None] * rest_b[:, STEP] if size > STEP else 0) >= COSINE - _SLACK
    i, j = np.nonzero(left)
    dots = dots[i, j]
    for start in range(STEP, size, STEP):
        end = min(start + STEP, size)
        dots = dots + np.einsum("nd,nd->n", ra[i, start:end], rb[j, start:end])
        keep = dots + (rest_a[i, end] * rest_b[j, end] if end < size else 0) >= COSINE - _SLACK
        i, j, dots = i[keep], j[keep], dots[keep]
    close = np.abs(dots - COSINE) <= _SLACK
    dots[close] = np.einsum("nd,nd->n", a[i[close]], b[j[close]])
    keep = dots >= COSINE
    return np.stack([i[keep], j[keep]])


def consecutive(batches: Iterator[pd.DataFrame], keys: list[str], most: int) -> Iterator[pd.DataFrame]:
    """Cut sorted rows into runs of equal keys with at most ``most`` rows each."""
    rest = None
    for batch in batches:
        rest = batch if rest is None or not len(rest) else pd.concat([rest, batch], ignore_index=True)
        while len(rest):
            same = (rest[keys] == rest[keys].iloc[0]).all(axis=1).to_numpy()
            n = len(same) if same.all() else int(same.argmin())
            if n == len(rest) and n < most:
                break  # the run may go on in the next batch
            yield rest.iloc[: min(n, most)]
            rest = rest.iloc[min(n, most) :].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack consecutive vectors of one label into tiles, with the range of the first component."""
    for rows in consecutive(batches, ["label", "size"], TILE):
        yield pd.DataFrame({
            "label": [rows["label"].iat[0]], "size": [rows["size"].iat[0]], "tile": [rows["vec_id"].iat[0]],
            "low": [rows["first"].min()], "high": [rows["first"].max()],
            "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
            "vectors": [np.stack(rows["embedding"].to_list()).astype(np.float64).tobytes()],
        })


def _compare(rotations: dict[int, np.ndarray]):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For two tiles: how many vectors each vector links with, and a forest of the links."""
        for batch in batches:
            for t in batch.itertuples(index=False):
                own, other = np.frombuffer(t.ids, np.int64), np.frombuffer(t.other_ids, np.int64)
                i, j = similar_pairs(_unit(t.vectors, t.size), _unit(t.other_vectors, t.size), rotations[t.size])
                same = t.tile == t.other_tile
                if same:
                    i, j = i[i != j], j[i != j]
                links = np.bincount(i, np.frombuffer(t.other_copies, np.int64)[j], len(own)).astype(np.int64)
                nodes, counts = [own], [links]
                if not same:
                    nodes.append(other)
                    counts.append(np.bincount(j, np.frombuffer(t.copies, np.int64)[i], len(other)).astype(np.int64))
                ids, counts = np.concatenate(nodes), np.concatenate(counts)
                j = j if same else j + len(own)
                root = np.arange(len(ids))
                while True:  # every vector takes the smallest id among those it reaches
                    before = root.copy()
                    np.minimum.at(root, i, before[j])
                    np.minimum.at(root, j, before[i])
                    root = root[root]
                    if (root == before).all():
                        break
                linked = counts > 0
                yield pd.DataFrame({"vec_id": ids[linked], "links": counts[linked], "root": ids[root[linked]]})

    return compare


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link embeddings of equal label whose cosine is 0.98 or more, and group them.

    ``vectors`` needs vec_id (long), embedding (array of numbers) and label; other columns are
    ignored. Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable, itself included), kept (vec_id = component_id).

    Equal vectors are compared once and counted as often as they occur. The others are sorted by
    label and first principal component and packed into tiles. Unit vectors with a cosine of 0.98
    are at most 0.2 apart, so only tiles whose first components come that close are compared.

    Vectors that are null, zero or hold null or non-finite components, and those without label,
    link with nothing, and so do vectors of different length. A row without vec_id has no
    component and is kept.
    """
    e = F.col("embedding")
    used = finite(e) & F.exists(e, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Two 64-bit hashes stand for a vector wherever only equality counts.
    keyed = vectors.select("vec_id", "label", e.cast("array<double>").alias("embedding"),
                           *[F.when(used, F.xxhash64(F.lit(i), e)).alias(f"key_{i}") for i in (1, 2)])
    usable = keyed.where("key_1 is not null")
    rotations = principal_rotations(usable)
    groups = stored(
        usable.groupBy("label", "key_1", "key_2").agg(
            F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding")), "vectors")
    first = F.lit(0.0)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    for size, rotation in rotations.items():
        axis = F.array(*[F.lit(float(x)) for x in rotation[:, 0]])
        along = F.aggregate(F.zip_with("embedding", axis, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) / norm
        first = F.when(F.col("size") == size, along).otherwise(first)
    ordered = groups.select("label", "size", first.alias("first"), F.col("rep").alias("vec_id"), "copies", "embedding")
    label = vectors.schema["label"].dataType.simpleString()
    tiles = stored(
        ordered.repartitionByRange("label", "size", "first", "vec_id").sortWithinPartitions("label", "size", "first", "vec_id")
        .mapInPandas(_pack, f"label {label}, size int, tile long, low double, high double, ids binary, copies binary, vectors binary"), "tiles")
    reach = float(np.sqrt(2 - 2 * COSINE)) + _SLACK
    ranges = tiles.select("label", "size", "tile", "low", "high")
    other = ranges.select("label", "size", *[F.col(c).alias(f"other_{c}") for c in ("tile", "low", "high")])
    near = ranges.join(other, ["label", "size"]).where(
        (F.col("tile") <= F.col("other_tile")) & (F.col("low") <= F.col("other_high") + reach) & (F.col("other_low") <= F.col("high") + reach)
    ).select("tile", "other_tile")
    payload = tiles.select("tile", "size", "ids", "copies", "vectors")
    meeting = near.join(payload, "tile").join(
        tiles.select(*[F.col(c).alias(f"other_{c}") for c in ("tile", "ids", "copies", "vectors")]), "other_tile"
    ).repartition("tile", "other_tile")
    found = stored(meeting.mapInPandas(_compare(rotations), "vec_id long, links long, root long"), "links")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    labelled = frozen(
        groups.join(counts, F.col("rep") == F.col("vec_id"), "left").join(components, F.col("rep") == F.col("node"), "left")
        .select("label", "key_1", "key_2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id")))
    return keyed.select("vec_id", "label", "key_1", "key_2").join(labelled, ["label", "key_1", "key_2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))
