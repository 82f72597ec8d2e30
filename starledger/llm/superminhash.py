"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

A SuperMinHash signature gives each set element one rank in every slot, and the ranks of an
element are correlated: they form a random permutation. Estimates therefore vary less than
with independent minima, and an element's later ranks need not be computed once every slot
holds a smaller value, which for most documents is after one or two ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starledger.llm.components import connected_components
from starledger.llm.frames import frozen, mix, stored, text_slices
from starledger.llm.shingles import common, shingle_set

# 40 bands of 5 slots: a pair at similarity 0.75 shares no band with probability 2e-5.
BANDS, ROWS = 40, 5
SIMILARITY_PCT = 75
# Elements whose permutations are held in memory at once.
_ELEMENTS = 100_000
# Shingles of one block of a group; two blocks are compared in a task. Comparing a document takes memory
# however short it is, so each counts as some more shingles: a block holds 5,000 documents at most.
BLOCK_SHINGLES, DOCUMENT_SHINGLES = 1_000_000, 200
_TILE = 2048


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures (one row per set) of sets of distinct 64-bit hashes."""
    lowest = np.full((len(sets), slots), float(slots))
    start = 0
    while start < len(sets):
        end, size = start, 0
        while end < len(sets) and (end == start or size + len(sets[end]) <= _ELEMENTS):
            size += len(sets[end])
            end += 1
        if end == start + 1:  # one set, however large, goes in parts
            for i in range(0, max(size, 1), _ELEMENTS):
                _lower(lowest[start:end], [sets[start][i : i + _ELEMENTS]], slots)
        else:
            _lower(lowest[start:end], sets[start:end], slots)
        start = end
    return lowest


def _lower(lowest: np.ndarray, sets: list[np.ndarray], slots: int) -> None:
    """Lower the slots of each set's signature to the ranks of its elements."""
    flat = lowest.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    state = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(state), 1))
    for rank in range(slots):
        if not len(state):
            return
        rows = np.arange(len(state))
        state = mix(state)
        # The next entry of each element's own permutation, by one step of a shuffle.
        pick = rank + ((state >> np.uint64(40)) % np.uint64(slots - rank)).astype(np.int64)
        slot = order[rows, pick]
        order[rows, pick] = order[:, rank]
        value = rank + (mix(state) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        np.minimum.at(flat, owner * slots + slot, value)
        # A set is done once all its slots are below any later rank.
        going = lowest.max(axis=1) >= rank + 1
        if not going.all():
            keep = going[owner]
            owner, state, order = owner[keep], state[keep], order[keep]


_SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch, texts in text_slices(batches):
        sets = [shingle_set(t) for t in texts]
        slots = signatures(sets, BANDS * ROWS).view(np.uint64).reshape(len(sets), BANDS, ROWS)
        keys = mix((mix(slots) * weights).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([k.view(np.int64) if len(s) else None for k, s in zip(keys, sets, strict=True)], pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_key", "bands"],
        )


def _links_within(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Compare all sets exactly; return each linked document with the smallest one of its group."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1  # only these add to an intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    width = int(column.max()) + 1 if len(column) else 0
    label = np.arange(len(sets))
    for top in range(0, len(sets), _TILE):
        rows = slice(top, min(top + _TILE, len(sets)))
        both = np.zeros((rows.stop - top, len(sets)), np.float32)
        for left in range(0, width, _TILE):
            here = (column >= left) & (column < left + _TILE)
            marks = np.zeros((len(sets), min(_TILE, width - left)), np.float32)
            marks[owner[here], column[here] - left] = 1
            both += marks[rows] @ marks.T
        linked = 100 * both >= SIMILARITY_PCT * (sizes[rows, None] + sizes - both)
        for i, row in enumerate(linked, top):
            near = np.unique(np.append(label[row], label[i]))
            if len(near) > 1:
                label[np.isin(label, near)] = near[0]
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return [(a, int(b)) for a, b in zip(ids, least[label], strict=True) if a != b]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirm links within each (lead, i, j) group; the rows of a group follow each other."""
    group, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        found = _links_within(ids, sets) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch, texts in text_slices(batches):
        keys = zip(*(batch.column(c).to_pylist() for c in ("lead", "i", "j")), strict=True)
        for key, doc, text in zip(keys, batch.column("doc_id").to_pylist(), texts, strict=True):
            if key != group:
                if len(ids) > 1:
                    yield links()
                group, ids, sets = key, [], []
            ids.append(doc)
            sets.append(shingle_set(text))
    yield links()


def _compare_with_lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link documents with the lead of their group, whose row comes before theirs."""
    lead, known = None, np.empty(0, np.uint64)
    for batch, texts in text_slices(batches):
        found = []
        for group, doc, text in zip(batch.column("lead").to_pylist(), batch.column("doc_id").to_pylist(), texts, strict=True):
            words = shingle_set(text)
            if doc == group:
                lead, known = doc, words
                continue
            both = common(words, known)
            if 100 * both >= SIMILARITY_PCT * (len(words) + len(known) - both):
                found.append((doc, lead))
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def _linked(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar documents of each group; ``members`` has lead, doc_id and n (shingles).

    A group that fits into one block is compared as it is. In a larger one, all are first compared
    with the lead alone, which settles most copies. Those left are then compared with each other
    and with the settled ones, two blocks at a time; settled ones need not meet again.
    """
    texts = documents.select("doc_id", "text")
    hashed, weight = F.xxhash64("doc_id"), F.col("n") + DOCUMENT_SHINGLES

    def blocks(of: Column) -> Column:
        return F.coalesce(F.ceil(F.sum(F.when(of, weight)) / F.lit(BLOCK_SHINGLES)), F.lit(0)).cast("int")

    sized = frozen(members.join(members.groupBy("lead").agg(blocks(F.lit(True)).alias("blocks")), "lead"))
    is_lead = F.col("doc_id") == F.col("lead")
    part = F.when(is_lead, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(hashed, F.col("blocks")).cast("int")))
    dealt = sized.where("blocks > 1").select("lead", "doc_id", is_lead.alias("first"), F.explode(part).alias("part"))
    near = stored(
        dealt.join(texts, "doc_id").repartition("lead", "part").sortWithinPartitions("lead", "part", F.desc("first"))
        .select("lead", "doc_id", "text").mapInArrow(_compare_with_lead, "a long, b long"), "near")

    settled = (F.col("blocks") > 1) & (is_lead | F.col("near").isNotNull())
    marked = sized.join(near.select(F.col("a").alias("doc_id"), F.col("b").alias("lead"), F.lit(True).alias("near")), ["lead", "doc_id"], "left").select(
        "lead", "doc_id", "n", settled.alias("settled"))
    # Blocks of open documents come first, then those of settled ones, which only meet the open ones.
    counts = marked.groupBy("lead").agg(blocks(~F.col("settled")).alias("open"), blocks(F.col("settled")).alias("done")).where("open > 0")
    own = F.when(F.col("settled"), F.col("open") + F.pmod(hashed, F.greatest("done", F.lit(1)))).otherwise(F.pmod(hashed, F.col("open"))).cast("int")
    last = F.col("open") - 1 + F.when(F.col("settled"), 0).otherwise(F.col("done"))
    placed = marked.join(counts, "lead").select("lead", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    together = placed.join(texts, "doc_id").select("lead", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "text")
    rest = together.repartition("lead", "i", "j").sortWithinPartitions("lead", "i", "j").mapInArrow(_compare, "a long, b long")
    return near.union(rest)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of 0.75 or more.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one
    row per document: doc_id, n_shingles (size of its set), component_id (smallest doc_id
    reachable over links, itself included) and kept (doc_id = component_id).

    Documents with equal sets count as one from the start. The others meet in buckets, one for
    each band of their signatures; all that share a bucket with its smallest document form one
    group, and each group is compared exactly on full sets. Large groups are first compared with
    that document, and only what is left block by block, so no task holds a whole group and no
    pairs are written out.

    Null, empty and blank texts have no shingles and link with nothing. A text of fewer than
    five words is one shingle. A row without doc_id is kept and has no component.
    """
    sketch = stored(documents.select("doc_id", "text").mapInArrow(_sketch, _SKETCH), "sketches")
    unique = frozen(sketch.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("rep")))
    bands = sketch.join(unique.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", F.explode("bands").alias("band"))
    leads = bands.groupBy("band").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last")
    members = frozen(bands.join(leads.select("band", "lead"), "band").groupBy("lead", "doc_id").agg(F.max("n_shingles").alias("n")))
    groups = connected_components(_linked(members, documents))
    labelled = frozen(unique.join(groups, unique["rep"] == groups["node"], "left").select(
        "set_key", F.coalesce("component", "rep").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketch.select("doc_id", "n_shingles", "set_key").join(labelled, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
