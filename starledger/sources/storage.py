"""Reading and writing tables, and publishing named views.

Stored tables are Parquet written with overwrite semantics, so a rerun replaces a
table as a whole and never appends. The fact table is partitioned by order year,
which lets period filters prune files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table (file or folder)."""
    return spark.read.parquet(path)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


# Suffix of the marker file, kept next to each folder this library writes.
MARKER_SUFFIX = ".starledger"


class NotOwnedError(RuntimeError):
    """Raised instead of replacing a folder that this library did not write."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder; errors of the storage are raised."""
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def claim_folder(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as written by this library, or raise if it exists without the mark.

    The mark is a small file next to the folder (``<path>.starledger``), created before
    anything is written, so a write interrupted half-way can still be replaced later.
    """
    fs, p = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(p.getParent(), p.getName() + MARKER_SUFFIX)
    if fs.exists(marker):
        return
    if fs.exists(p):
        raise NotOwnedError(f"{path} exists and was not written by starledger; not replacing it")
    fs.create(marker, True).close()


# Parts of a table that a task writes side by side; with more, it sorts the rest of its rows by part.
OPEN_PARTS = 16


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks write the parts of a table side by side, so that no row is sorted by its part first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_PARTS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` with the rows of ``df`` (overwrite, never append).

    Only folders this library wrote (see ``claim_folder``) are replaced; any other
    existing folder raises ``NotOwnedError`` and is left untouched.
    """
    claim_folder(df.sparkSession, path)
    writer = df.write.mode("overwrite")
    if not partition_by:
        return writer.parquet(path)
    with side_by_side(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def publish_view(df: DataFrame, name: str) -> None:
    """Create or replace a session view named ``name``."""
    df.createOrReplaceTempView(name)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session.

    Reliable checkpoints and lineage cuts go there. The library never invents a
    machine-local folder: it uses ``spark.checkpoint.dir`` (or the folder given to
    ``SparkContext.setCheckpointDir``) and, when neither is set, a folder inside
    the session's warehouse folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        # Fall back to the warehouse folder, the session's shared table storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_checkpoints")
        d = spark.sparkContext.getCheckpointDir()
    return d


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")
