"""Ready-to-run corpus jobs over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.embedding_dedup import near_duplicate_vectors
from starledger.llm.embedding_whitening import fit_whitening, identity_error, whiten
from starledger.llm.language_id import fit_languages, identify_languages
from starledger.llm.line_dedup import without_repeated_lines
from starledger.llm.piece_sampling import encode_samples
from starledger.llm.pivot_search import top_inner_products
from starledger.llm.quality_model import ACCEPT, fit_quality, score_quality
from starledger.llm.repeated_bytes import without_repeated_bytes
from starledger.llm.source_divergence import source_divergence
from starledger.llm.source_mix import mixed
from starledger.llm.superminhash import near_duplicate_groups
from starledger.llm.token_files import read_tokens, write_tokens
from starledger.sources.storage import read_source, scratch_path


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say nearly the same, and the one of each group to keep."""
    return near_duplicate_groups(read_source(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings of one label point almost the same way, and the one of each group to keep."""
    return near_duplicate_vectors(read_source(spark, folder, "embeddings"))


def most_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest other vectors of every fiftieth vector, by exact integer inner product."""
    return top_inner_products(read_source(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is, by a model that never saw a fifth of the labelled documents."""
    documents, labels = (read_source(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(documents, labels.where(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with small sources repeated and large ones thinned out, shuffled."""
    return mixed(read_source(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids start in the corpus, how many they are, and their checksum."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_source(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_tokens(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes())).withColumnRenamed("ids", "ids_crc32")


def sampled_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Two different encodings of each document, drawn without replacement by their probability, and whether each decodes to its text."""
    return encode_samples(read_source(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), decoded=True)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that match an earlier line of the corpus."""
    return without_repeated_lines(read_source(spark, folder, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left once every 100-byte string that the corpus holds already is cut out."""
    return without_repeated_bytes(read_source(spark, folder, "documents"))


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are in the words they use, and which words set each apart."""
    return source_divergence(read_source(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's first eight principal components with variance 1, and how well the components explain all embeddings.

    Entries become whole numbers in steps of 1/1024, offset so that common values are positive.
    Embeddings that are null or hold null or non-finite entries are left out.
    """
    entry = F.col("embedding").cast("array<double>")
    usable = ~F.exists(entry, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_source(spark, folder, "embeddings").where(usable).select(
        "vec_id", F.transform(entry, lambda x: F.floor(x * 1024) + 100_000).alias("vector"))
    model = fit_whitening(vectors)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.get(explained, "place").alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language that most words of each document have, by a model that never saw a quarter of the documents."""
    documents = read_source(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
