"""Prepare a text corpus for training: from raw documents to sampled token ids.

Five stages, each a function of (spark, docs, folder) that works on what the stage before it kept:
drop texts of poor quality, cut out lines that the corpus already has, keep one document of each
group of near copies, mix the sources to target weights, and encode every text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starledger.llm.frames import stored
from starledger.llm.line_dedup import without_repeated_lines
from starledger.llm.piece_sampling import encode_samples
from starledger.llm.quality_model import accepted, fit_quality
from starledger.llm.source_mix import mixed
from starledger.llm.superminhash import near_duplicate_groups
from starledger.sources.storage import read_source


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, rejects."""
    return accepted(docs, fit_quality(docs, read_source(spark, folder, "labels")))


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out lines that match an earlier one; documents without any other words go."""
    return without_repeated_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, thin out large ones, and shuffle."""
    return mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled encodings of every text, decoded again to compare, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode_samples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), decoded=True)


STAGES = [
    ("good_texts", good_texts),
    ("new_lines", new_lines),
    ("one_of_each", one_of_each),
    ("balanced", balanced),
    ("encoded", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is stored before the next one reads it."""
    docs = read_source(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
