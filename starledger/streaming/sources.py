"""Streaming sources for the line table and the change feed.

Both read Parquet files as they land in a folder. A table that is a folder of its own
(``<folder>/retail_lines.parquet/``) is streamed from there; otherwise ``pattern`` selects
the files of one table inside a folder shared with other tables. A micro-batch takes a
bounded number of files, so a backlog of any size is worked off in steps that survive a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starledger.sources.schema import CHANGE_FIELDS, SOURCE_FIELDS
from starledger.sources.storage import is_folder

FILES_PER_BATCH = 1000

LINE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in SOURCE_FIELDS]
    + [T.StructField("Loaded_At", T.TimestampType(), True)]
)
CHANGE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in CHANGE_FIELDS]
    + [T.StructField(n, t, True) for n, t in SOURCE_FIELDS if n != "Row_ID"]
)


def _stream(spark: SparkSession, folder: str, table: str, pattern: str | None, schema: T.StructType,
            max_files_per_trigger: int) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    own = os.path.join(folder, f"{table}.parquet")
    if pattern is None and is_folder(spark, own):
        return reader.parquet(own)
    return reader.option("pathGlobFilter", pattern or f"{table}*.parquet").parquet(folder)


def line_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Line items arriving as Parquet files in ``folder``."""
    return _stream(spark, folder, "retail_lines", pattern, LINE_SCHEMA, max_files_per_trigger)


def change_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                  max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Change-feed rows arriving as Parquet files in ``folder``."""
    return _stream(spark, folder, "line_changes", pattern, CHANGE_SCHEMA, max_files_per_trigger)
