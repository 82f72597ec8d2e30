"""Text quality by a generalised additive model with pairwise interactions.

A text is measured by a few features, each feature is cut into bins, and the model is one lookup
table per feature plus one small table for each chosen pair of features. The tables are learnt
by cyclic boosting: shallow trees over the bins take turns, one feature after the other, each
correcting a little of what all tables together still get wrong. A score is the sum of the
looked-up values, so every feature's effect can be read from its table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.frames import text_slices

# A text is accepted if its chance of being good is at least this.
ACCEPT = 0.3
# Labelled texts that a model is fitted on at most; those with the smallest id hashes are taken.
FIT_ROWS = 50_000

FEATURES = ("bytes", "words", "word_length", "distinct_words", "repeated_words", "line_length", "distinct_lines",
            "upper", "digit", "sentence_marks", "bang", "bar", "brackets", "other_marks", "spaces", "non_ascii")
_BINS, _PAIR_BINS, _PAIRS = 32, 8, 6
_ROUNDS, _RATE, _SMOOTHING = 150, 0.15, 5.0

# Byte classes, in the order of the last nine features; 0 is the rest.
_CLASS = np.zeros(256, np.int64)
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-", b"!", b"|", b"()[]{}<>", b"#$%&*+/=@\\^_`~", b" \t\r\n"), 1):
    _CLASS[list(_chars)] = _i
_CLASS[128:] = 9


def measure(texts: list[bytes]) -> np.ndarray:
    """One row of features per text; shares are 0 where a text has nothing to count."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(out, texts, strict=True):
        if not text:
            continue
        words, lines = text.split(), text.split(b"\n")
        n = max(len(words), 1)
        row[:7] = (np.log1p(len(text)), np.log1p(len(words)), len(text) / n, len(set(words)) / n,
                   sum(map(eq, words, words[1:])) / n, np.log1p(len(text) / len(lines)), len(set(lines)) / len(lines))
        row[7:] = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=10)[1:] / len(text)
    return out


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The step of a tree of depth two over ordered bins, as a value for each bin."""
    step = np.zeros(len(gradient))

    def grow(low: int, high: int, depth: int) -> None:
        g, w = gradient[low:high].cumsum(), weight[low:high].cumsum()
        if depth and high - low > 1:
            left = g[:-1] ** 2 / (w[:-1] + _SMOOTHING)
            gain = left + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + _SMOOTHING) - g[-1] ** 2 / (w[-1] + _SMOOTHING)
            if gain.max() > 1e-9:
                cut = low + int(gain.argmax()) + 1
                grow(low, cut, depth - 1)
                grow(cut, high, depth - 1)
                return
        step[low:high] = g[-1] / (w[-1] + _SMOOTHING)

    grow(0, len(gradient), 2)
    return step


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree that cuts both features of a pair once: its step for each cell, and its gain."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    i = np.arange(1, len(gradient))[:, None]
    j = np.arange(1, gradient.shape[1])
    parts = [[x[i, j], x[i, -1] - x[i, j], x[-1, j] - x[i, j], x[-1, -1] - x[i, -1] - x[-1, j] + x[i, j]] for x in (g, w)]
    gain = sum(a**2 / (b + _SMOOTHING) for a, b in zip(*parts, strict=True))
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    values = [x[a, b] / (y[a, b] + _SMOOTHING) for x, y in zip(*parts, strict=True)]
    step = np.empty(gradient.shape)
    step[: a + 1, : b + 1], step[: a + 1, b + 1 :], step[a + 1 :, : b + 1], step[a + 1 :, b + 1 :] = values
    return step, float(gain[a, b])


@dataclass
class QualityModel:
    """Bin edges and lookup tables; ``pairs`` maps two features to a table over their coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance that each text is good: looked-up values, added up."""
        total = np.full(len(features), self.base)
        for f, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, features[:, f], "right")]
        for (a, b), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.pair_edges[f], features[:, f], "right") for f in (a, b))]
        return 1 / (1 + np.exp(-total))


def fit_tables(features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Learn a model from feature rows and their labels (1: good). Without rows, all texts score 0.5."""
    def cuts(n: int) -> list[np.ndarray]:
        if not len(features):
            return [np.empty(0) for _ in FEATURES]
        return [np.unique(np.quantile(x, np.arange(1, n) / n)) for x in features.T]

    share = (good.sum() + 1) / (len(good) + 2)
    edges, coarse = cuts(_BINS), cuts(_PAIR_BINS)
    model = QualityModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, {})
    if not len(features):
        return model
    bins = [np.searchsorted(e, x, "right") for e, x in zip(edges, features.T, strict=True)]
    total = np.full(len(good), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(_ROUNDS):
        for table, b in zip(model.tables, bins, strict=True):
            rest, weight = residuals()
            step = _RATE * _shallow_tree(np.bincount(b, rest, len(table)), np.bincount(b, weight, len(table)))
            table += step
            total += step[b]

    cells = {}
    for a, b in combinations(range(len(FEATURES)), 2):
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        if min(shape) > 1:
            cells[a, b] = shape, np.ravel_multi_index([np.searchsorted(coarse[f], features[:, f], "right") for f in (a, b)], shape)

    def tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        shape, cell = cells[pair]
        return _quadrants(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in residuals()))

    chosen = sorted(cells, key=lambda pair: -tree(pair)[1])[:_PAIRS]
    model.pairs = {pair: np.zeros(cells[pair][0]) for pair in chosen}
    for _ in range(_ROUNDS // 3):
        for pair, table in model.pairs.items():
            step = _RATE * tree(pair)[0]
            table += step
            total += step.ravel()[cells[pair][1]]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Fit a model on the ``documents`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    At most ``rows`` labelled ids are used, those with the smallest hashes. An id with
    contradicting labels counts as bad; other labels and null ids are ignored.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            values = pa.array(measure(texts).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), values], names=["quality", "features"])

    # The sample's size is bounded by ``rows``, so it can be sent to all executors.
    found = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text").mapInArrow(
        features, "quality int, features array<double>").orderBy("features", "quality").toPandas()
    values = np.array(found["features"].tolist()).reshape(-1, len(FEATURES))
    return fit_tables(values, found["quality"].to_numpy(float))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and score (0 to 1, higher: better) for each row; a null text counts as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(measure(texts)))], names=["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def accepted(documents: DataFrame, model: QualityModel, least: float = ACCEPT) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose text scores ``least`` or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield batch.filter(pa.array(model.score(measure(texts)) >= least))

    return documents.mapInArrow(keep, documents.schema)
