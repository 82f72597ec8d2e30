"""Removing byte strings that the corpus holds already, by sorting suffixes.

Every 100-byte string that also starts earlier is cut out. Equal strings begin equal suffixes, so they
are neighbours once suffixes are sorted. Sorting the suffix at every byte would move the corpus a
hundred times, so only some are sorted: of the 50-byte grams inside a string, the one with the smallest
hash is its anchor. Equal strings have equal anchors in equal places, neighbouring strings mostly share
one, and anchors that occur once are left out.

The rest is a distributed merge sort. Each task sorts the suffixes at its anchors and sends them as
front-coded runs, in which a suffix is written without what it has in common with the one before. The
runs are merged by loser trees that know these common prefixes and never compare them again. Suffixes
with the first 50 bytes in common are one group of the result, within which strings are compared.

Where a passage begins or ends that many documents share, an anchor has as many surroundings as there
are documents. Such groups are never formed: the 100-byte strings around very common anchors are dealt
out by their digests, each task sending a string once, and the first of equal digests stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.frames import mix, stored, text_slices

LENGTH, GRAM = 100, 50
# Suffixes that a task sorts at once, and those whose runs are merged at once.
RUN, PART = 300_000, 25_000
# The most occurrences of an anchor whose surroundings are compared in one place, and those of commoner ones that a task cuts up at once.
COMMON, CUT = 10_000, 20_000
_PLACE = np.uint64((1 << 30) - 1)
_BYTES = mix(np.arange(256, dtype=np.uint64))
_ODD = np.uint64(0x9FB21C651E98DF25)
# A suffix in a run: bytes shared with the one before, further bytes, bytes before the anchor, and where those start.
_ENTRY = np.dtype([("common", "u1"), ("rest", "u1"), ("left", "u1"), ("doc_id", "<i8"), ("start", "<i8")])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = left * _ODD + right
    x ^= x >> np.uint64(29)
    x *= _ODD
    return x


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the 50-byte grams at each place, from those of 2, 4, 8, 16 and 32 bytes."""
    h, size = _BYTES[data], 1
    while size < 32:
        h, size = _joined(h[:-size], h[size:]), 2 * size
    return _joined(h[: len(h) - GRAM + size], h[GRAM - size :])


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The anchors of all 100-byte strings of some texts.

    Returns for each anchor its hash, its text, its place there, and the first and last place at
    which a string with this anchor starts.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none, none
    grams = gram_hashes(data)
    # The smallest hash of 51 neighbours, the leftmost of equal ones, with its place in the low bits.
    least, size = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), 1
    while size < 32:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    width = LENGTH - GRAM + 1
    least = np.minimum(least[: len(least) - width + size], least[width - size :])
    ends = np.cumsum([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[: len(least)]
    valid = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends[text])
    at = (least[valid] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(text[valid], prepend=-1))
    first, last = valid[new], valid[np.append(new[1:], len(valid))[: len(new)] - 1]
    begin = (ends - [len(t) for t in texts])[text[first]]
    return grams[at[new]], text[first], at[new] - begin, first - begin, last - begin


def _spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All anchors, with their number in a slice. One of equal ones there has ``deal`` 0; the others are dealt out at random."""
    for batch, texts in text_slices(batches):
        anchor, text, at, first, last = anchors(texts)
        _, one, which, n = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
        deal = (mix(anchor + np.arange(len(anchor), dtype=np.uint64)) >> np.uint64(49)).astype(np.int32) + 1
        deal[one] = 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(deal, pa.int32()), pa.array(n[which]), batch.column("doc_id").take(pa.array(text)), pa.array(first << 14 | (last - first) << 7 | (at - first))],
            names=["anchor", "deal", "copies", "doc_id", "spot"])


def _packed(documents: DataFrame) -> DataFrame:
    """doc_id and compressed text, which is moved to where it is needed."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(compress, texts), pa.binary())], names=["doc_id", "packed"])

    return documents.select("doc_id", "text").mapInArrow(pack, "doc_id long, packed binary")


def _ranges(found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Join overlapping (doc_id, low, high)."""
    last = None
    for doc_id, low, high in sorted(found):
        if last and last[0] == doc_id and low <= last[2]:
            last = doc_id, last[1], max(high, last[2])
        else:
            if last:
                yield last
            last = doc_id, low, high
    if last:
        yield last


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes two strings have in common, if it is at least ``known``."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])).bit_length() + 7) // 8


def write_run(suffixes: list[tuple[bytes, bytes, int, int]]) -> tuple[bytes, bytes]:
    """Front-code sorted (suffix, bytes before it, doc_id, start of those): entries and contents, compressed."""
    entries, contents, before = [], [], b""
    for suffix, left, doc_id, start in suffixes:
        common = shared_prefix(before, suffix)
        entries.append((common, len(suffix) - common, len(left), doc_id, start))
        contents += suffix[common:], left
        before = suffix
    compress = zstandard.ZstdCompressor().compress
    return compress(np.array(entries, _ENTRY).tobytes()), compress(b"".join(contents))


def read_run(entries: bytes, contents: bytes) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """The suffixes of a run, each after the number of bytes that it shares with the one before."""
    entries, contents = map(zstandard.ZstdDecompressor().decompress, (entries, contents))
    at, suffix = 0, b""
    for common, rest, left, doc_id, start in np.frombuffer(entries, _ENTRY).tolist():
        suffix = suffix[:common] + contents[at : at + rest]
        at += rest + left
        yield common, suffix, contents[at - left : at], doc_id, start


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple[int, tuple]]:
    """Merge runs by a loser tree: each suffix, after the number of bytes that it shares with the one before.

    All suffixes in the tree carry what they share with the last winner. Who shares more comes first;
    only between equals are bytes compared, and only those behind the shared ones.
    """
    done = (-1, b"", b"", 0, 0)
    losers: list = [None] * len(runs)

    def play(common: int, entry: tuple, run: int) -> tuple:
        """Go up from a run's leaf; losers stay where they lost."""
        node = (run + len(runs)) // 2
        while node:
            other = losers[node]
            if other is None:  # the tree is being filled
                losers[node] = common, entry, run
                return ()
            if other[0] > common:
                losers[node], (common, entry, run) = (common, entry, run), other
            elif other[0] == common >= 0:
                a, b = entry[1], other[1][1]
                both = shared_prefix(a, b, common)
                if b[both:] < a[both:]:
                    losers[node], (common, entry, run) = (both, entry, run), other
                else:
                    losers[node] = both, other[1], other[2]
            node //= 2
        return common, entry, run

    winner: tuple = ()
    for i, run in enumerate(runs):
        first = next(run, done)
        winner = play(min(first[0], 0), first, i) or winner
    while winner and winner[0] >= 0:
        common, entry, i = winner
        yield common, entry
        following = next(runs[i], done)
        winner = play(following[0], following, i)


def first_strings(strings: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Of strings, given as rows of two halves of a digest, doc_id and start, the first of equal ones, and the ranges of the others."""
    strings = strings[np.lexsort(strings.T[::-1])]
    new = np.ones(len(strings), bool)
    new[1:] = (strings[1:, :2] != strings[:-1, :2]).any(axis=1)
    firsts = strings[new]
    later = (strings[:, 2:] != firsts[np.cumsum(new) - 1, 2:]).any(axis=1)
    return firsts, [(doc_id, start, start + LENGTH) for doc_id, start in strings[later, 2:].tolist()]


def _runs(parts: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes at anchors into one run for each part. Of equal surroundings, only the first are sent.

        Those of very common anchors, whose spots are inverted, are sent as digests of their strings.
        """
        decompress = zstandard.ZstdDecompressor().decompress
        found: list[tuple[bytes, bytes, int, int]] = []
        common: list[tuple[bytes, bytes, int, int]] = []

        def different(suffixes: list[tuple], again: list[tuple[int, int, int]]) -> Iterator[tuple]:
            """The first of equal surroundings; the ranges of the others are added to ``again``."""
            suffixes.sort()
            for (suffix, left), copies in groupby(suffixes, itemgetter(0, 1)):
                first = next(copies)
                again += ((c[2], c[3], c[3] + len(left) + len(suffix)) for c in copies if c[2:] != first[2:])
                yield first

        def sorted_out() -> pa.RecordBatch:
            kept, again = [[] for _ in range(parts)], []
            for first in different(found, again):
                kept[crc32(first[0][:GRAM]) % parts].append(first)
            return sent([(i, *write_run(run)) for i, run in enumerate(kept) if run], found, again)

        def cut_up() -> pa.RecordBatch:
            digests, places, again = [], [], []
            for suffix, left, doc_id, start in different(common, again):
                around = left + suffix
                for i in range(len(around) - LENGTH + 1):
                    digests.append(blake2b(around[i : i + LENGTH], digest_size=16).digest())
                    places.append((doc_id, start + i))
            firsts, later = first_strings(np.hstack([np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2), np.array(places, "<i8")]))
            part = (firsts[:, 0].view(np.uint64) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            numbers, begin = np.unique(part[order], return_index=True)
            rows = [(i, None, strings.T.tobytes()) for i, strings in zip(numbers.tolist(), np.split(firsts[order], begin[1:]), strict=True)]
            return sent(rows, common, again + later)

        def sent(rows: list[tuple], suffixes: list[tuple], again: list[tuple[int, int, int]]) -> pa.RecordBatch:
            rows.append((crc32(repr(suffixes[0][2:]).encode()) % parts, np.array(list(_ranges(again)), "<i8").tobytes(), None))
            suffixes.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                                              names=["part", "entries", "contents"])

        for batch in batches:
            for doc_id, packed, spots in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "packed", "spots")), strict=True):
                text = decompress(packed)
                for spot in spots:
                    suffixes, spot = (common, ~spot) if spot < 0 else (found, spot)
                    first = spot >> 14
                    at = first + (spot & 127)
                    end = first + (spot >> 7 & 127) + LENGTH
                    if end <= len(text):  # always so, unless texts share a doc_id
                        suffixes.append((text[at:end], text[first:at], doc_id, first))
                    if len(common) >= CUT:
                        yield cut_up()
                if len(found) >= RUN:
                    yield sorted_out()
        if found:
            yield sorted_out()
        if common:
            yield cut_up()

    return sort


def _again(group: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """Ranges of the strings that started earlier, from all surroundings of one anchor."""
    known, seen, later = set(), set(), []
    place = None
    for _, suffix, left, doc_id, start in sorted(group, key=itemgetter(3, 4)):
        if place == (doc_id, start):
            continue
        place, around = (doc_id, start), left + suffix
        if around in known:
            yield doc_id, start, start + len(around)
            continue
        if known:  # only different surroundings are cut into strings
            seen.update(x[i : i + LENGTH] for x in later for i in range(len(x) - LENGTH + 1))
            later = []
            yield from ((doc_id, start + i, start + i + LENGTH) for i in range(len(around) - LENGTH + 1) if around[i : i + LENGTH] in seen)
        known.add(around)
        later.append(around)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each part, which follow each other, and return the ranges of repeated strings."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("part", "entries", "contents")), strict=True)

    def written(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        table = np.array(list(_ranges(found)), np.int64).reshape(-1, 3)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in table.T], names=["doc_id", "low", "high"])

    for _, part in groupby(rows(), itemgetter(0)):
        runs, strings, found, group = [], [], [], []
        for _, entries, contents in part:
            if entries is None:
                strings.append(np.frombuffer(contents, "<i8").reshape(4, -1).T)
            elif contents is None:
                found += map(tuple, np.frombuffer(entries, "<i8").reshape(-1, 3).tolist())
            else:
                runs.append(read_run(entries, contents))
        if strings:
            found += first_strings(np.concatenate(strings))[1]
        for common, entry in merge_runs(runs):
            if common < GRAM:
                if len(group) > 1:
                    found += _ranges(list(_again(group)))
                group = []
            group.append(entry)
            if len(found) > RUN:
                yield written(found)
                found = []
        if len(group) > 1:
            found += _again(group)
        yield written(found)


def sorted_runs(documents: DataFrame) -> DataFrame:
    """What is to be compared in each part: runs of suffixes, digests of strings (without entries) and ranges found already (without contents)."""
    texts = documents.where("doc_id is not null and length(text) > 0")
    spots = texts.select("doc_id", "text").mapInArrow(_spots, "anchor long, deal int, copies long, doc_id long, spot long")
    counted = spots.withColumn("n", F.sum("copies").over(Window.partitionBy("anchor", "deal"))).where("n > 1")
    repeated = stored(counted.select("anchor", "doc_id", "spot", ((F.col("deal") == 0) & (F.col("n") > COMMON)).alias("common")), "anchors")
    # They grow with the corpus, so Spark decides by their measured size whether each task gets them all.
    common = repeated.where("common").select("anchor").distinct().withColumn("cut", F.lit(True))
    spot = F.when(F.col("cut"), F.bitwise_not("spot")).otherwise(F.col("spot"))
    by_document = repeated.join(common, "anchor", "left").groupBy("doc_id").agg(F.collect_list(spot).alias("spots"))
    parts = repeated.count() // PART + 1
    return by_document.join(_packed(texts), "doc_id").select("doc_id", "packed", "spots").mapInArrow(_runs(parts), "part int, entries binary, contents binary")


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, low, high) of ``documents`` (doc_id, text) that are covered by 100-byte strings which also start earlier.

    Ranges of one document may overlap. Earlier means a smaller doc_id, or the same document and
    an earlier start. Rows without doc_id are left out; those that share one count as one document.
    """
    return stored(sorted_runs(documents).repartition("part").sortWithinPartitions("part").mapInArrow(_merge, "doc_id long, low long, high long"), "repeats")


def without_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Cut all repeated ranges out of ``documents`` (doc_id long, text).

    Returns doc_id, n_bytes (of the whole text), n_removed, n_spans (ranges cut out, as long as
    possible) and kept_sha256, the lower-case hexadecimal digest of the bytes that stay. A null
    text counts as empty.
    """
    ranges = repeated_ranges(documents).groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc_id, packed, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "packed", "ranges")), strict=True):
                text = decompress(packed)
                kept, at, spans = [], 0, 0
                for r in sorted(found or [], key=lambda r: r["low"]):
                    if r["low"] > at or not spans:
                        kept.append(text[at : r["low"]])
                        spans += 1
                    at = max(at, r["high"])
                kept.append(text[at:])
                left = b"".join(kept)
                rows.append((doc_id, len(text), len(text) - len(left), spans, sha256(left).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            kinds = [*[pa.int64()] * 4, pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return _packed(documents).join(ranges, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
