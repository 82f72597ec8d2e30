"""The language of each word, and so of each text, by a linear-chain conditional random field.

A text may change its language midway, so the model labels words, not texts. A word speaks for a
language by its beginnings and endings, the character sequences within it and the lexicons that hold
it; learnt transitions say how rarely neighbours differ in language. Forward and backward sums over
the whole text give every word's chance to be of each language, and a text gets the language that
most of its words are expected to have.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.frames import text_slices

UNKNOWN = "und"
# The model is fitted on about this many texts of at most so many characters, as many of each language.
TRAIN_TEXTS, TRAIN_CHARS = 1600, 20_000
# Character sequences of up to this length count, with marks for a word's ends; their weights share this many places.
_LONGEST, _PLACES = 4, 1 << 17
# Fitting goes over all texts so often, and makes so many steps at least.
_ROUNDS, _STEPS, _CHAIN, _CHAINS_AT_ONCE, _RATE = 4, 150, 64, 256, 0.3
_PICKS = 1 << 40
# Bytes of text that a task labels at once, and the most numbers in the matrices of a step.
_BLOCK_BYTES, _MATRIX_CELLS = 2 << 20, 1 << 20
_LEAST = -50.0
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """A text's words in lower case: runs of letters."""
    return _WORD.findall(text.lower())


def _sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The places of all character sequences of marked words, a row for each length, and where each word starts."""
    codes = np.frombuffer(("\2" + "\3\2".join(words) + "\3").encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(codes))
    places = np.full((_LONGEST, len(codes)), _PLACES, np.int64)
    hashes = np.zeros(len(codes), np.uint64)
    for n in range(_LONGEST):
        hashes = (hashes[: len(codes) - n] + codes[n:] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        whole = np.flatnonzero(left[: len(hashes)] > n)
        places[n, whole] = hashes[whole] % np.uint64(_PLACES)
    return places, np.append(0, ends[:-1])


def _forward(chances: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Forward sums of many chains in a row, each scaled to 1; ``first`` marks where a chain begins.

    The row is cut into equal pieces. What a piece does to any state before it is a small matrix, so
    all pieces advance together, word by word, once the states between them are known.
    """
    n, labels = chances.shape
    pieces = max(min(-(-n // _CHAIN), _MATRIX_CELLS // labels**2), 1)
    length = -(-n // pieces)
    padded = np.ones((pieces * length, labels))
    padded[:n] = chances
    starts = np.ones(pieces * length, bool)
    starts[:n] = first
    padded, starts = padded.reshape(pieces, length, labels), starts.reshape(pieces, length)

    def advance(states: np.ndarray, i: int) -> np.ndarray:
        begun = starts[:, i].reshape(-1, *[1] * (states.ndim - 1))
        states = np.where(begun, states.sum(axis=-1, keepdims=True), states @ change)
        states = states * (padded[:, i] if states.ndim == 2 else padded[:, i, None])
        return states / states.sum(axis=tuple(range(1, states.ndim)), keepdims=True)

    effect = np.broadcast_to(np.eye(labels), (pieces, labels, labels))
    for i in range(length):
        effect = advance(effect, i)
    state, before = np.full(labels, 1 / labels), np.empty((pieces, labels))
    for p in range(pieces):
        before[p] = state
        state = state @ effect[p]
        state = state / state.sum()
    out = np.empty_like(padded)
    for i in range(length):
        before = out[:, i] = advance(before, i)
    return out.reshape(-1, labels)[:n]


@dataclass
class LanguageModel:
    """Weights of character sequences and lexicons per language, and of changes between languages."""

    languages: list[str]
    lexicon: dict[str, int]
    known: np.ndarray
    sequence_weights: np.ndarray
    lexicon_weights: np.ndarray
    changes: np.ndarray

    def scores(self, words: list[str], places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much each word speaks for each language, and the lexicons that hold it."""
        known = self.known[[self.lexicon.get(w, -1) for w in words]]
        total = sum(self.sequence_weights[row] for row in places)
        return np.add.reduceat(total, starts, axis=0) + known @ self.lexicon_weights, known

    def sums(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward sums of each word, and its chances to be of each language."""
        chances = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), _LEAST))
        change = np.exp(self.changes)
        forward = _forward(chances, first, change)
        backward = _forward(chances[::-1], np.append(first[1:], True)[::-1], change.T)[::-1]
        both = forward * backward / chances
        return forward, backward, both / both.sum(axis=1, keepdims=True)

    def word_chances(self, texts: list[list[str]]) -> np.ndarray:
        """The chances of all words of all texts in a row to be of each language."""
        distinct = {w: i for i, w in enumerate(set().union(*texts))}
        if not distinct:
            return np.zeros((0, len(self.languages)))
        words = list(distinct)
        scores, _ = self.scores(words, *_sequences(words))
        first = np.zeros(sum(map(len, texts)) + 1, bool)
        first[np.cumsum([0, *map(len, texts)])] = True
        return self.sums(scores[[distinct[w] for t in texts for w in t]], first[:-1])[2]


def _learnt(texts: list[list[str]], labels: list[int], languages: list[str]) -> LanguageModel:
    """Fit a model to texts of one language each, by gradient steps on the chance of their labels.

    Changes of language are learnt from chains spliced from short runs of words of different texts.
    """
    held = Counter((w, label) for words, label in zip(texts, labels, strict=True) for w in set(words))
    listed = sorted(key for key, n in held.items() if n > 1)
    lexicon = {w: i for i, w in enumerate(dict.fromkeys(w for w, _ in listed))}
    known = np.zeros((len(lexicon) + 1, len(languages)))
    known[[lexicon[w] for w, _ in listed], [label for _, label in listed]] = 1
    n = len(languages)
    model = LanguageModel(languages, lexicon, known, np.zeros((_PLACES + 1, n)), np.zeros((n, n)), np.zeros((n, n)))
    random = np.random.default_rng(0)
    squares = [np.full_like(w, 1e-8) for w in (model.sequence_weights, model.lexicon_weights, model.changes)]
    steps = sum(map(len, texts)) // (_CHAIN * _CHAINS_AT_ONCE) + 1
    for _ in range(max(_ROUNDS, -(-_STEPS // steps))):
        runs = []
        for words, label in zip(texts, labels, strict=True):
            cuts = np.cumsum(random.integers(1, _CHAIN, len(words) // 8 + 2))
            runs += [(words[a:b], label) for a, b in zip([0, *cuts.tolist()], cuts.tolist(), strict=False) if a < len(words)]
        runs = [runs[i] for i in random.permutation(len(runs))]
        chain = [w for words, _ in runs for w in words]
        truth = np.repeat([label for _, label in runs], [len(words) for words, _ in runs])
        for at in range(0, len(chain), _CHAIN * _CHAINS_AT_ONCE):
            part, true = chain[at : at + _CHAIN * _CHAINS_AT_ONCE], truth[at : at + _CHAIN * _CHAINS_AT_ONCE]
            distinct = {w: i for i, w in enumerate(dict.fromkeys(part))}
            words = list(distinct)
            which = np.array([distinct[w] for w in part])
            places, starts = _sequences(words)
            scores, inside = model.scores(words, places, starts)
            first = np.arange(len(part)) % _CHAIN == 0
            forward, backward, chances = model.sums(scores[which], first)
            missed = np.eye(n)[true] - chances
            by_word = np.stack([np.bincount(which, missed[:, k], len(words)) for k in range(n)], axis=1)
            by_place = np.repeat(by_word, np.diff(starts, append=places.shape[1]), axis=0)
            sequences = np.stack([sum(np.bincount(row, by_place[:, k], _PLACES + 1) for row in places) for k in range(n)], axis=1)
            sequences[_PLACES] = 0
            change, on = np.exp(model.changes), np.flatnonzero(~first)
            seen = np.zeros((n, n))
            np.add.at(seen, (true[on - 1], true[on]), 1)
            weight = ((forward[on - 1] @ change) * backward[on]).sum(axis=1)
            expected = change * (forward[on - 1].T @ (backward[on] / weight[:, None]))
            for w, square, gradient in zip((model.sequence_weights, model.lexicon_weights, model.changes), squares,
                                           (sequences, inside.T @ by_word, seen - expected), strict=True):
                gradient = gradient / len(part)
                square += gradient * gradient
                w += _RATE * gradient / np.sqrt(square)
    return model


def fit_languages(documents: DataFrame, texts: int = TRAIN_TEXTS) -> LanguageModel:
    """Learn the languages in ``lang`` from the texts of ``documents`` (text, lang), about ``texts`` of them in all.

    Rows without text or lang teach nothing. Without any, every text's language will be unknown.
    """
    labelled = documents.select("text", "lang").where(F.col("lang").isNotNull() & F.length("text").between(1, TRAIN_CHARS))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], {}, np.zeros((1, 0)), np.zeros((_PLACES + 1, 0)), np.zeros((0, 0)), np.zeros((0, 0)))
    each = -(-texts // len(languages))
    # Languages are few; their bounds travel inside the expression, so that no text moves to be picked.
    bounds = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(each / n, 1) * _PICKS))])
    # Equal texts are picked together and count once.
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(_PICKS)) < F.element_at(bounds, F.col("lang"))).select("lang", "text").distinct()
    rows = sorted((r["lang"], r["text"]) for r in picked.collect())
    return _learnt([words_of(t) for _, t in rows], [languages.index(lang) for lang, _ in rows], languages)


def identify_languages(documents: DataFrame, model: LanguageModel, spans: bool = False) -> DataFrame:
    """Add lang_pred, the language that most words of each text are expected to have, and score, their share.

    ``documents`` needs text. A text that is null or has no letter is ``und`` with score 0. With
    ``spans``, a third column has the runs of words with the same likeliest language: lang, and start
    and end in characters of the text (end excluded).
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch, texts in text_slices(batches, _BLOCK_BYTES):
            decoded = [t.decode() for t in texts]
            words = [words_of(t) for t in decoded]
            # Some number signs pass for parts of words; a text of such signs alone has no letter.
            words = [w if known.languages and any(c.isalpha() for x in w for c in x) else [] for w in words]
            chances = known.word_chances(words)
            ends = np.cumsum([0, *map(len, words)])
            sums = np.concatenate([np.zeros((1, chances.shape[1])), np.cumsum(chances, axis=0)])
            shares = np.column_stack([sums[ends[1:]] - sums[ends[:-1]], np.zeros(len(words))]) / np.maximum(np.diff(ends), 1)[:, None]
            best = np.where(np.diff(ends) > 0, shares[:, :-1].argmax(axis=1) if known.languages else 0, len(names) - 1)
            columns = {"row": batch.column("row"), "lang_pred": pa.array(names[best], pa.string()),
                       "score": pa.array(np.clip(shares[np.arange(len(words)), best], 0, 1))}
            if spans:
                likely = chances.argmax(axis=1) if len(chances) else np.zeros(0, int)
                columns["spans"] = pa.array([_runs(t, names[likely[a:b]]) for t, a, b in zip(decoded, ends[:-1], ends[1:], strict=True)],
                                            pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_pydict(columns)

    new = ["lang_pred", "score", *["spans"] * spans]
    rows = documents.select(F.struct(*[c for c in documents.columns if c not in new]).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(label, f"row {kind}, lang_pred string, score double" + ", spans array<struct<lang: string, start: int, end: int>>" * spans).select("row.*", *new)


def _runs(text: str, languages: np.ndarray) -> list[dict]:
    """Neighbouring words of one language as one span of the text."""
    out: list[dict] = []
    for found, lang in zip(_WORD.finditer(text), languages.tolist(), strict=False):
        if out and out[-1]["lang"] == lang:
            out[-1]["end"] = found.end()
        else:
            out.append({"lang": lang, "start": found.start(), "end": found.end()})
    return out
