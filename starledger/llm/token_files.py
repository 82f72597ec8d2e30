"""Token ids as compressed binary shards with access to single documents.

All documents' ids are laid out in ascending doc_id order. A shard is one row of a Parquet table:
the documents' id arrays (little-endian unsigned integers), each compressed on its own, one after
the other, and an index with every document's id, token count and offset. Short arrays compress
badly alone, so all share one zstandard dictionary, trained on arrays of the corpus; it lies in a
table beside the shards, which carry its hash.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm.frames import stored, text_slices

END_ID = 2
# The dictionary is trained on about this many different texts of at most so many characters, picked by hash.
TRAIN_TEXTS, TRAIN_CHARS, DICTIONARY_BYTES = 2000, 4000, 64 << 10
SHARD_BYTES = 4 << 20
# Bytes of text that a task encodes at once, and words whose ids it remembers.
_BLOCK_BYTES, _CACHED_WORDS = 1 << 20, 200_000
_PICKS = 1 << 40

_SHARD = ("part int, before long, tokens long, first_id long, last_id long, width int, dictionary string, "
          "doc_ids binary, n_tokens binary, ends binary, payload binary")


class TextEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer into packed little-endian ids.

    Such a tokenizer never joins a space to what stands before it, unless that is white space too,
    so the ids of a text are those of its words, each with the space before it, and words can be
    remembered. Texts in which white space meets white space beside a space go to the tokenizer whole.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes | None] = {}

    def _packed(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, without an end id."""
        split = [t.split(" ") for t in texts]
        if len(self.words) > _CACHED_WORDS:
            self.words = {}
        new = list(set().union(*(s[1:] for s in split)).difference(self.words))
        self.words.update(zip(new, self._packed([f" {w}" for w in new]), strict=True))
        self.words.update((w, None) for w in new if not w or w.isspace())
        heads = self._packed([s[0] for s in split])
        out = []
        for text, head, (_, *rest) in zip(texts, heads, split, strict=True):
            try:
                out.append(head + b"".join(map(self.words.__getitem__, rest)))
            except TypeError:  # a word that is only white space
                out.extend(self._packed([text]))
        return out


def _dictionary(samples: list[bytes]) -> bytes:
    """Train a dictionary; too few samples give an empty one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_tokens(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode each text of ``documents`` (doc_id long, text) and write all ids below ``path``.

    Special tokens written out in a text get their own ids; none are added but ``end_id`` after
    every document. A null text counts as empty. Rows without doc_id come first; repeated ids stay
    side by side.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    encoder = TextEncoder(tokenizer)
    end, width = np.array([end_id], encoder.dtype).tobytes(), encoder.dtype.itemsize
    short = documents.select("text").where(F.length("text").between(1, TRAIN_CHARS))
    share = min(TRAIN_TEXTS / max(short.count(), 1), 1)
    picked = short.where(F.pmod(F.xxhash64("text"), F.lit(_PICKS)) < int(share * _PICKS)).distinct()
    sample = sorted(r["text"] for r in picked.collect())
    dictionary = _dictionary([ids + end for ids in encoder.encode(sample)])
    name = hashlib.sha256(dictionary).hexdigest()
    sent = spark.sparkContext.broadcast((tokenizer, dictionary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = TextEncoder(sent.value[0])
        compress = zstandard.ZstdCompressor(dict_data=_shared(sent.value[1])).compress
        for batch, texts in text_slices(batches, _BLOCK_BYTES):
            ids = [x + end for x in text_encoder.encode([t.decode() for t in texts])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // width for x in ids], pa.int64()), pa.array(map(compress, ids), pa.binary())],
                names=["doc_id", "n", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, docs = TaskContext.get().partitionId(), 0, []

        def shard() -> pa.RecordBatch:
            ids, counts, payload = zip(*docs, strict=True)
            known = [i for i in ids if i is not None]
            # A missing id is stored as the smallest number.
            row = (part, before, sum(counts), min(known, default=None), max(known, default=None), width, name,
                   np.array([np.iinfo(np.int64).min if i is None else i for i in ids], "<i8").tobytes(), np.array(counts, "<i8").tobytes(),
                   np.cumsum([len(p) for p in payload]).astype("<i8").tobytes(), b"".join(payload))
            kinds = [pa.int32(), *[pa.int64()] * 4, pa.int32(), pa.string(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)],
                                              names=[c.split()[0] for c in _SHARD.split(", ")])

        size = 0
        for batch in batches:
            for doc in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if docs and size + len(doc[2]) > SHARD_BYTES:
                    yield shard()
                    before, docs, size = before + sum(d[1] for d in docs), [], 0
                docs.append(doc)
                size += len(doc[2])
        if docs:
            yield shard()

    encoded = stored(documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n long, ids binary"), "encoded")
    ordered = encoded.repartitionByRange("doc_id", "n", "ids").sortWithinPartitions("doc_id", "n", "ids")
    ordered.mapInArrow(pack, _SHARD).write.parquet(os.path.join(path, "shards"))
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1).write.parquet(os.path.join(path, "dictionary"))


def read_tokens(spark: SparkSession, path: str, digest: Callable[[np.ndarray], int] | None = None,
                doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents back: doc_id, start (ids of all documents before), n_tokens and ids.

    With ``digest``, ids holds the number that it returns for a document's id array. With
    ``doc_ids``, only shards that can hold these documents are read, and only the documents'
    own bytes are decompressed.
    """
    dictionaries = {r["hash"]: bytes(r["dictionary"]) for r in spark.read.parquet(os.path.join(path, "dictionary")).collect()}
    shards = spark.read.schema(_SHARD).parquet(os.path.join(path, "shards"))
    # One number for each partition of the written table.
    totals = shards.groupBy("part").agg(F.sum("tokens").alias("n")).orderBy("part").collect()
    starts, at = {}, 0
    for r in totals:
        starts[r["part"]], at = at, at + r["n"]
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        hit = F.lit(False)
        for i in wanted:
            hit = hit | F.lit(i).between(F.col("first_id"), F.col("last_id"))
        shards = shards.where(hit)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                decompress = zstandard.ZstdDecompressor(dict_data=_shared(dictionaries[r["dictionary"]])).decompress
                ids, counts, ends = (np.frombuffer(r[c], "<i8") for c in ("doc_ids", "n_tokens", "ends"))
                start = starts[r["part"]] + r["before"] + np.cumsum(counts) - counts
                take = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, list(wanted)))
                found = []
                for i in take:
                    packed = r["payload"][ends[i - 1] if i else 0 : ends[i]]
                    array = np.frombuffer(decompress(packed), f"<u{r['width']}")
                    found.append(digest(array) if digest else array.astype(np.int64))
                missing = ids[take] == np.iinfo(np.int64).min
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[take], mask=missing), pa.array(start[take]), pa.array(counts[take]), pa.array(found, pa.int64() if digest else pa.list_(pa.int64()))],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return shards.mapInArrow(unpack, f"doc_id long, start long, n_tokens long, ids {'long' if digest else 'array<long>'}")
