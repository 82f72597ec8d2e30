"""SentencePiece encodings sampled without replacement, and decoding.

A text can be cut into pieces of a vocabulary in many ways, which form a lattice. Each cut has a
probability, and the k cuts with the largest sum of log-probability and Gumbel noise are a sample
without replacement. They are found by a search from the top: a set of cuts gets one noisy maximum,
drawn from its whole probability; the best set gives its best cut, and what is left of it is split
into the sets of cuts that first differ from that one at each of its pieces. Sets that never come
first are never looked into.

No piece holds a space behind another character, so a lattice is a row of word lattices, and those
of all distinct words of a block of texts are built at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starledger.llm.frames import mix, text_slices

SAMPLES = 2
# Bytes of text whose lattices a task holds at once; they take about 120 bytes of memory for each character.
BLOCK_BYTES = 1 << 20
# The vocabulary's sign for a space, and a number beyond all characters that stands for that sign in a text.
_SPACE, _LITERAL = 0x2581, 0x110000
_BITS = 21
# Sets the seeds of a text's noise apart from those of its words, which are numbered from the text's own seed.
_NOISE = np.uint64(0x5851F42D4C957F2D)


class Vocabulary:
    """Pieces of a SentencePiece model with a weight each, and a tree of their characters.

    Pieces are weighted by one over their rank in the model, which suits models that only rank
    their pieces. A character that is no piece becomes the pieces of its UTF-8 bytes, which the
    model must have.
    """

    def __init__(self, model: bytes) -> None:
        sp = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.bytes_at = next(i for i in range(size) if sp.is_byte(i))
        plain = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        ranked = sorted(plain, key=lambda i: (-sp.get_score(i), i))
        log_all = np.log((1 / np.arange(1, size + 1)).sum())
        self.written = [b""] * size
        self.written[self.bytes_at : self.bytes_at + 256] = [bytes([b]) for b in range(256)]
        self.rare = -np.log(size) - log_all
        tree, ids, weights = {}, [-1], [0.0]
        for rank, i in enumerate(ranked, 1):
            piece, state = sp.id_to_piece(i), 0
            self.written[i] = piece.replace(chr(_SPACE), " ").encode()
            for c in piece:
                state = tree.setdefault(state << _BITS | ord(c), len(ids))
                if state == len(ids):
                    ids.append(-1)
                    weights.append(0.0)
            ids[state], weights[state] = i, -np.log(rank) - log_all
        self.keys = np.array(sorted(tree), np.int64)
        self.next = np.array([tree[k] for k in self.keys.tolist()], np.int64)
        self.ids, self.weights = np.array(ids, np.int32), np.array(weights)

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Follow one character from each state; -1 where no piece goes on like this."""
        wanted = states << _BITS | chars
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.next[at], -1)

    def spelled(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without piece, given as negative numbers, by the ids of their bytes; also the ids for each."""
        size = np.ones(len(pieces), np.int64)
        other = np.flatnonzero(pieces < 0)
        if not len(other):
            return pieces, size
        codes, which = np.unique(-1 - pieces[other], return_inverse=True)
        written = [chr(_SPACE if c == _LITERAL else c).encode() for c in codes.tolist()]
        size[other] = np.array([len(b) for b in written])[which]
        out, at = np.repeat(pieces, size), (np.cumsum(size) - size)[other]
        table = np.array([list(b.ljust(4, b"\0")) for b in written], np.int32)
        for i in range(4):
            here = size[other] > i
            out[at[here] + i] = self.bytes_at + table[which[here], i]
        return out, size

    def decode(self, ids: list[int]) -> bytes:
        """The text that was encoded to ``ids``, in UTF-8."""
        return b"".join(map(self.written.__getitem__, ids))[1:]


class WordLattices:
    """The lattices of many words. A node is a place in a word, an edge the piece that is taken there.

    ``first`` is each word's first node, ``start`` each node's first edge, and ``running`` the sum of
    the chances of a node's edges as far as each of them.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary) -> None:
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        chars[chars == _SPACE] = _LITERAL
        chars[chars == ord(" ")] = _SPACE
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begin, end = np.cumsum(sizes) - sizes, np.cumsum(sizes)
        left = np.repeat(end, sizes) - np.arange(len(chars))
        # Nodes nearest to their word's end get the smallest numbers, since the others build on their sums.
        ordered = np.argsort(left, kind="stable")
        number = np.empty(len(chars), np.int32)
        number[ordered] = np.arange(len(chars))
        self.first, self.end = number[begin], len(chars)

        at, states = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.int64)
        edges = [(at[:0], at[:0], at[:0], np.empty(0))]  # there may be no word at all
        for length in range(1, len(chars) + 1):
            states = vocabulary.step(states, chars[at + length - 1])
            at, states = at[states >= 0], states[states >= 0]
            piece = vocabulary.ids[states]
            ends = piece >= 0
            edges.append((at[ends], np.full(ends.sum(), length, np.int32), piece[ends], vocabulary.weights[states[ends]]))
            if length == 1:
                other = np.ones(len(chars), bool)
                other[at[ends]] = False
                other = np.flatnonzero(other).astype(np.int32)
                edges.append((other, np.ones(len(other), np.int32), -1 - chars[other].astype(np.int32), np.full(len(other), vocabulary.rare)))
            more = left[at] > length
            at, states = at[more], states[more]
            if not len(at):
                break
        at, length, piece, weight = map(np.concatenate, zip(*edges, strict=True))
        node = number[at]
        order = np.argsort(node * np.int64(length.max(initial=0) + 1) - length)  # by node, long pieces first
        self.node, self.piece, weight = node[order], piece[order], weight[order]
        at, length = at[order], length[order]
        self.to = np.where(length == left[at], np.int32(self.end), number[np.minimum(at + length, len(chars) - 1)])
        counts = np.bincount(self.node, minlength=len(chars))
        self.start = np.concatenate([[0], np.cumsum(counts)])
        levels = np.flatnonzero(np.diff(left[ordered], prepend=0, append=np.iinfo(np.int64).max))
        total = np.zeros(len(chars) + 1)
        for a, b in zip(levels[:-1].tolist(), levels[1:].tolist(), strict=True):
            low, high = self.start[a], self.start[b]
            weight[low:high] += total[self.to[low:high]]
            here = self.start[a:b] - low
            top = np.maximum.reduceat(weight[low:high], here)
            total[a:b] = top + np.log(np.add.reduceat(np.exp(weight[low:high] - np.repeat(top, counts[a:b])), here))
        self.log_chance = weight - total[self.node]
        self.chance = np.exp(self.log_chance)
        self.running = np.cumsum(self.chance)
        self.running -= np.repeat((self.running - self.chance)[self.start[:-1]], counts)
        self.running[self.start[1:] - 1] = 1.0  # every node has an edge
        self.alone = counts == 1

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw pieces from each node to its word's end: the index of the start, and the edge, of each piece."""
        who, taken, owner = np.arange(len(nodes)), [], []
        while len(who):
            seeds = mix(seeds)
            edge, draw = self.start[nodes], uniform(seeds)
            behind = np.flatnonzero(self.running[edge] <= draw)
            while len(behind):
                edge[behind] += 1
                behind = behind[self.running[edge[behind]] <= draw[behind]]
            taken.append(edge)
            owner.append(who)
            nodes = self.to[edge]
            on = nodes < self.end
            who, seeds, nodes = who[on], seeds[on], nodes[on]
        return (np.concatenate(owner), np.concatenate(taken)) if taken else (who, who)


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Numbers from 0 to below 1."""
    return (hashes >> np.uint64(11)).astype(np.float64) * 2.0**-53


def noisy_maximum(log_chance: np.ndarray, most: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Draw the largest noisy value of a set of cuts with this log-probability, given that it is below ``most``."""
    exponential = -np.log(((hashes >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
    return -np.logaddexp(-most, np.log(exponential) - log_chance)


class _Cut:
    """One cut of each text of a block: the word and the edge of every piece, in order.

    ``rest`` holds, for each piece, the noisy maximum of the cuts that agree with this one up to
    there and go on with another piece.
    """

    def __init__(self, lattices: WordLattices, owner: np.ndarray, edge: np.ndarray, text_of: np.ndarray, seeds: np.ndarray, most: np.ndarray) -> None:
        order = np.argsort(owner, kind="stable")
        self.owner, self.edge = owner[order], edge[order]
        text = text_of[self.owner]
        self.bounds = np.searchsorted(text, np.arange(len(seeds) + 1))
        start = self.bounds[text]
        logs = np.concatenate([[0.0], np.cumsum(lattices.log_chance[self.edge])])
        self.total = logs[self.bounds[1:]] - logs[self.bounds[:-1]]
        self.before = logs[:-1] - logs[start]
        hashes = mix(seeds[text] + (np.arange(len(text)) - start).astype(np.uint64))
        others = np.log(np.maximum(1 - lattices.chance[self.edge], 1e-300))
        others[lattices.alone[lattices.node[self.edge]]] = -np.inf
        self.rest = noisy_maximum(self.before + others, most[text], hashes)

    def best_rest(self) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the largest value in ``rest`` and where it is."""
        best, at = np.full(len(self.bounds) - 1, -np.inf), np.zeros(len(self.bounds) - 1, np.int64)
        full = np.flatnonzero(np.diff(self.bounds))
        if len(full):
            best[full] = np.maximum.reduceat(self.rest, self.bounds[full])
            hit = np.flatnonzero(self.rest == np.repeat(best[full], np.diff(self.bounds)[full]))
            at[full] = hit[np.searchsorted(hit, self.bounds[full])]
        return best, at


def _words(text: str) -> list[str]:
    """A text's words, each with the spaces before it but for one; a text begins with a space of its own."""
    spaced = f" {text}"
    return [w[1:] for w in re.findall(" +[^ ]*", spaced)] if "  " in spaced else text.split(" ")


def sample_cuts(texts: list[str], seeds: np.ndarray, vocabulary: Vocabulary, k: int) -> list[tuple[np.ndarray, ...]]:
    """Draw up to ``k`` different cuts of each text, the noisily best first.

    Returns for each rank: which texts have so many cuts, the log-probability and the inclusion
    score of each, all their ids in a row, and where each text's ids end. The inclusion score is
    the chance that a cut is among those drawn, given the best noisy value that was not.
    """
    words = [_words(t) if t else [] for t in texts]
    index = {w: i for i, w in enumerate(set().union(*words))}
    lattices = WordLattices([f" {w}" for w in index], vocabulary)
    counts = np.fromiter(map(len, words), np.int64, len(words))
    first = lattices.first[np.fromiter(map(index.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))]
    text_of = np.repeat(np.arange(len(texts)), counts)
    word_end = np.cumsum(counts)
    word_seeds = mix(seeds[text_of] + np.arange(len(text_of), dtype=np.uint64) - (word_end - counts)[text_of].astype(np.uint64))

    # All cuts of a text together have probability 1, so the largest noisy value needs no bound.
    noise_seeds = mix(seeds ^ _NOISE)
    value = noisy_maximum(np.zeros(len(texts)), np.full(len(texts), np.inf), mix(noise_seeds))
    owner, edge = lattices.walk(first, word_seeds)
    cuts = [_Cut(lattices, owner, edge, text_of, mix(noise_seeds + np.uint64(1)), value)]
    there, drawn = np.arange(len(texts)), [np.arange(len(texts))]
    tried: dict[tuple[int, int], list[int]] = {}
    while True:
        values, places = zip(*(c.best_rest() for c in cuts), strict=True)
        source = np.argmax(values, axis=0)
        value, place = np.max(values, axis=0), np.array(places)[source, np.arange(len(texts))]
        there = np.flatnonzero(value > -np.inf)
        if len(cuts) == k or not len(there):
            break
        rank_seeds = mix(noise_seeds + np.uint64(2 * len(cuts)))
        owners, edges, begun, ends, remaining = [], [], [], [], []
        for t, c, i, draw in zip(there.tolist(), source[there].tolist(), place[there].tolist(), uniform(rank_seeds[there]).tolist(), strict=True):
            cut = cuts[c]
            used = tried.setdefault((c, i), [int(cut.edge[i])])
            node = lattices.node[used[0]]
            free = np.setdiff1d(np.arange(lattices.start[node], lattices.start[node + 1]), used)
            chance = np.cumsum(lattices.chance[free])
            new = int(free[min(np.searchsorted(chance, draw * chance[-1], "right"), len(free) - 1)])
            used.append(new)
            remaining.append(cut.before[i] + np.log(max(chance[-1] - lattices.chance[new], 1e-300)) if len(free) > 1 else -np.inf)
            start = cut.bounds[t]
            owners.append(np.append(cut.owner[start:i], cut.owner[i]))
            edges.append(np.append(cut.edge[start:i], new))
            begun.append(i - start + 1)
            # What follows is drawn afresh: the rest of this word and all words after it.
            ends.append((cut.owner[i], lattices.to[new]))
        rest = noisy_maximum(np.array(remaining), value[there], mix(noise_seeds[there] + np.uint64(2 * len(cuts) + 1)))
        for c, cut in enumerate(cuts):
            cut.rest[place[there][source[there] == c]] = rest[source[there] == c]
        word, node = np.array(ends).T
        fresh = np.arange(len(text_of)) > _spread(word, there, len(texts), len(text_of))[text_of]
        starts = np.concatenate([word[node < lattices.end], np.flatnonzero(fresh)])
        owner, edge = lattices.walk(np.concatenate([node[node < lattices.end], first[fresh]]), mix(word_seeds[starts] + np.uint64(len(cuts))))
        cut = _Cut(lattices, np.concatenate([*owners, starts[owner]]), np.concatenate([*edges, edge]), text_of, rank_seeds, value)
        kept = np.zeros(len(cut.rest) + 1, np.int64)
        np.add.at(kept, cut.bounds[there], 1)
        np.add.at(kept, cut.bounds[there] + begun, -1)
        cut.rest[np.cumsum(kept[:-1]) > 0] = -np.inf  # these sets belong to the cut that this one came from
        cuts.append(cut)
        drawn.append(there)
    out = []
    for cut, rows in zip(cuts, drawn, strict=True):
        ids, size = vocabulary.spelled(lattices.piece[cut.edge])
        ends = np.concatenate([[0], np.cumsum(size)])[cut.bounds[1:]]
        inclusion = -np.expm1(-np.exp(np.minimum(cut.total - value, 700.0)))
        out.append((rows, cut.total[rows], inclusion[rows], ids, ends[rows]))
    return out


def _spread(values: np.ndarray, at: np.ndarray, size: int, other: int) -> np.ndarray:
    """An array of ``size`` with ``values`` at the places ``at`` and ``other`` elsewhere."""
    out = np.full(size, other)
    out[at] = values
    return out


def encode_samples(documents: DataFrame, model_file: str, k: int = SAMPLES, decoded: bool = False) -> DataFrame:
    """Draw ``k`` different encodings of each text of ``documents`` (doc_id, text) without replacement.

    Returns doc_id, sample (from 1), log_probability, inclusion (see ``sample_cuts``) and ids.
    A text with fewer encodings gets them all; a null or empty one has one, without ids. The draw
    depends on doc_id and text alone, so rows that agree in both get equal samples. A text's lattice is
    held whole, so a text of 50 MB needs about 6 GB of memory for its task.

    With ``decoded``, every encoding is decoded where it is made, which moves no ids. Two more columns
    are text_sha256, the digest of the text that the ids stand for, and restored, whether that is the
    document's text.
    """
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.value)
        for batch, texts in text_slices(batches, BLOCK_BYTES):
            seeds = mix(batch.column("seed").to_numpy().view(np.uint64))
            for sample, (rows, total, inclusion, ids, ends) in enumerate(sample_cuts([t.decode() for t in texts], seeds, vocabulary, k), 1):
                bounds = np.append(0, ends)
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(rows)), "sample": pa.array(np.full(len(rows), sample, np.int32)), "log_probability": pa.array(total),
                    "inclusion": pa.array(inclusion), "ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))}
                if decoded:
                    digests, restored = [], []
                    for row, (a, b) in zip(rows.tolist(), pairwise(bounds.tolist()), strict=True):
                        text = vocabulary.decode(ids[a:b].tolist())
                        digests.append(sha256(text).hexdigest())
                        restored.append(text == texts[row])
                    columns |= {"text_sha256": pa.array(digests, pa.string()), "restored": pa.array(restored, pa.bool_())}
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("seed"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, sample int, log_probability double, inclusion double, ids array<int>"
    return rows.mapInArrow(encode, schema + ", text_sha256 string, restored boolean" * decoded)


def decode_samples(encoded: DataFrame, model_file: str) -> DataFrame:
    """Replace the ids of ``encoded`` by the text that they stand for."""
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())
    names = [c for c in encoded.columns if c != "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.value)
        for batch in batches:
            texts = pa.array([vocabulary.decode(ids).decode() for ids in batch.column("ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), texts], names=[*names, "text"])

    kinds = [f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in names]
    return encoded.mapInArrow(decode, ", ".join([*kinds, "text string"]))
