"""How differently the sources of a language use its words.

Each source of a language gets a smoothed share for every word that the language uses often enough,
and two sources differ by the sum of the absolute differences of their shares. The vocabulary is put
into an order in which words with equal counts lie together, so that a source's column of counts is a
few runs of equal values. A pair of sources is then compared run by run, not word by word: where the
runs of both overlap, one difference counts as many times as the overlap is long.

Shares are whole parts of a billion and all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.frames import stored

MIN_DOCUMENTS, TOP_TERMS = 30, 50
_PRIOR, _UNIT = 5, 1_000_000_000
# Different terms that a task counts before it hands them on, and bytes of text that it splits at once.
_HELD_TERMS, _PART_BYTES = 300_000, 4 << 20
# A-Z become a-z, other ASCII characters than letters become spaces.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in bytes(range(256)).lower())


def _parts(data: bytes) -> Iterator[list[bytes]]:
    """The terms of a folded text, some megabytes at a time and never cut."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PART_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def count_terms(documents: DataFrame) -> DataFrame:
    """Count terms per lang, source and task: lang, source, term, n (occurrences) and docs (documents).

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z lower-cased. Null text, lang
    and source count as empty. Each group of documents also has a row without term, so that groups
    without any term are known.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, uses, within = set(), {}, {}

        def rows() -> Iterator[pa.RecordBatch]:
            for group, used in uses.items():
                terms = list(used)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group[0]] * len(terms), pa.string()), pa.array([group[1]] * len(terms), pa.string()),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(used.values(), pa.int64()),
                     pa.array(map(within[group].__getitem__, terms), pa.int64())], names=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for group, text in zip(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True), texts, strict=True):
                if group not in seen:
                    seen.add(group)
                    yield pa.RecordBatch.from_pylist([{"lang": group[0], "source": group[1], "term": None, "n": 0, "docs": 0}],
                                                     pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())]))
                used, held = uses.setdefault(group, Counter()), within.setdefault(group, Counter())
                distinct = set()
                for terms in _parts(text.as_py().translate(_FOLD)):
                    used.update(terms)
                    distinct.update(terms)
                held.update(distinct)
            if sum(map(len, uses.values())) > _HELD_TERMS:
                yield from rows()
                uses, within = {}, {}
        yield from rows()

    kept = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return kept.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Each count's smoothed share in parts of a billion; different counts are few, and exact as Python numbers."""
    values, which = np.unique(counts, return_inverse=True)
    return np.array([1 + _UNIT * (n + _PRIOR) // (total + _PRIOR * terms) for n in values.tolist()], np.int64)[which]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its value."""
    starts = np.flatnonzero(np.diff(values, prepend=values[0] - 1))
    return starts, values[starts]


def _difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], ends: np.ndarray) -> int:
    """Sum the absolute differences of two columns of runs; ``ends`` has the terms before each place."""
    starts = np.union1d(a[0], b[0])
    apart = np.abs(a[1][np.searchsorted(a[0], starts, "right") - 1] - b[1][np.searchsorted(b[0], starts, "right") - 1])
    return int(apart @ np.diff(ends[starts], append=ends[-1]))


def _compared(shapes: DataFrame, totals: dict[str, list[int]], terms: dict[str, int]) -> DataFrame:
    """Sum the differences of every pair of a language's sources over ordered rows of (lang, counts, alike)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            counts, alike = batch.column("counts"), batch.column("alike").to_numpy()
            for lang in dict.fromkeys(langs.tolist()):
                here = np.flatnonzero(langs == lang)
                ends = np.concatenate([[0], np.cumsum(alike[here])])
                part = counts.take(pa.array(here))
                row = np.repeat(np.arange(len(here)), part.value_lengths().to_numpy())
                flat = part.flatten()
                place, n = flat.field("place").to_numpy(), flat.field("n").to_numpy()
                order = np.argsort(place, kind="stable")
                bounds = np.searchsorted(place[order], np.arange(len(totals[lang]) + 1))
                columns = []
                for i, total in enumerate(totals[lang]):
                    column, its = np.zeros(len(here), np.int64), order[bounds[i] : bounds[i + 1]]
                    column[row[its]] = n[its]
                    starts, values = _runs(column)
                    columns.append((starts, _share(values, total, terms[lang])))
                for a, b in combinations(range(len(columns)), 2):
                    sums[lang, a, b] += _difference(columns[a], columns[b], ends)
        if sums:
            lang, a, b = zip(*sums, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(sums.values(), pa.int64())],
                                             names=["lang", "a", "b", "value"])

    return shapes.mapInArrow(compare, "lang string, a int, b int, value long")


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the word use of a language's sources with each other and with the whole language.

    ``documents`` needs text, lang and source. A language's vocabulary are the terms (see
    ``count_terms``) in at least ``min_documents`` of its documents. A term used n times has the share
    1 + floor(10^9 (n + 5) / (N + 5 V)), where N counts all uses of the vocabulary and V its terms.

    Returns lang, source, part, item, value and rank (from 1 for each source and part; equal values by
    item). Rows of part ``pair`` have another source of the language as item, and as value the summed
    absolute difference of all shares, 0 where there is no vocabulary. Rows of part ``term`` have the
    ``top`` terms that the source uses more than its language does, with the difference of the shares.
    """
    spark = documents.sparkSession
    counted = stored(count_terms(documents), "terms")
    # The result has a row for each pair of a language's sources, so the sources themselves are few.
    sizes = counted.groupBy("lang", "source").agg(F.sum("n").alias("n")).collect()
    sources: dict[str, list[str]] = {}
    for r in sorted(sizes, key=lambda r: (r["lang"], r["n"], r["source"])):
        sources.setdefault(r["lang"], []).append(r["source"])
    placed = spark.createDataFrame([(lang, s, i) for lang, names in sources.items() for i, s in enumerate(names)], "lang string, source string, place int")

    # Both groupings keep the partitioning by lang and term, so counts move once.
    uses = counted.where("term is not null").join(placed, ["lang", "source"]).repartition("lang", "term")
    by_source = uses.groupBy("lang", "term", "place").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    vocabulary = stored(by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "n"))).alias("counts"),
    ).where(F.col("docs") >= min_documents).drop("docs"), "vocabulary")
    flat = vocabulary.select("lang", "term", F.col("n").alias("all_n"), F.inline("counts"))
    terms = {lang: 0 for lang in sources} | {r["lang"]: r["count"] for r in vocabulary.groupBy("lang").count().collect()}
    totals = {lang: [0] * len(names) for lang, names in sources.items()}
    for r in flat.groupBy("lang", "place").agg(F.sum("n").alias("n")).collect():
        totals[r["lang"]][r["place"]] = r["n"]

    # Small sources come first in ``counts``; they have the fewest different counts and so the longest runs.
    shapes = vocabulary.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("alike"))
    apart = _compared(shapes.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts"), totals, terms)
    pairs = spark.createDataFrame([(lang, a, b, 0) for lang, names in sources.items() for a, b in combinations(range(len(names)), 2)],
                                  "lang string, a int, b int, value long")
    summed = pairs.union(apart).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = summed.select("lang", F.col("a").alias("place"), F.col("b").alias("other"), "value").union(summed.select("lang", "b", "a", "value"))
    names = placed.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pair_rows = both.join(placed, ["lang", "place"]).join(names, ["lang", "other"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    # Decimals hold any count a billion times over.
    size = spark.createDataFrame([(lang, s, i, totals[lang][i], sum(totals[lang]), terms[lang]) for lang, names in sources.items() for i, s in enumerate(names)],
                                 "lang string, source string, place int, total long, all_total long, terms long")
    def share(n: str, total: str) -> str:
        return f"1 + (cast({_UNIT} as decimal(10,0)) * cast({n} + {_PRIOR} as decimal(20,0))) div cast({total} + {_PRIOR} * terms as decimal(20,0))"

    excess = F.expr(f"({share('n', 'total')}) - ({share('all_n', 'all_total')})").cast("long")
    term_rows = flat.join(size, ["lang", "place"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pair_rows.withColumn("rank", place).union(term_rows.withColumn("rank", place).where(F.col("rank") <= top))
