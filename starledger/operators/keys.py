"""Dense surrogate keys 1..N in a global order, computed in parallel.

A plain ``row_number() over (order by ...)`` plans as a single partition, so one
task would number the whole dimension. Here the rows are range-partitioned on the
order, sorted within partitions and checkpointed (range boundaries come from a
sample, so the layout must be frozen before it is read twice). Each row's key is
its position inside its partition plus the row count of all earlier partitions.
Only the per-partition counts (one row per partition) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.sources.storage import checkpoint_dir

_RECORD_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


@dataclass(frozen=True)
class KeyedTable:
    """A numbered table with its exact row count and its data size (None when unknown).

    ``frequencies``, when known, holds the table's attribute columns with ``_lines``,
    the number of source rows carrying each tuple; lookups use it to find hot keys.
    """

    df: DataFrame
    rows: int | None
    data_bytes: int | None
    frequencies: DataFrame | None = None

    def measured_bytes(self) -> int:
        """The data size, measured with one aggregation over the table when unknown."""
        if self.data_bytes is not None:
            return self.data_bytes
        return measure_bytes(self.df)


def measure_bytes(df: DataFrame) -> int:
    """Approximate data size of ``df`` (string bytes plus 8 per other field), by aggregation."""
    total = df.agg(F.sum(_row_bytes(df))).first()[0]
    return int(total or 0)


def _row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory size of a row: string bytes plus 8 per other field."""
    parts = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 8)
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def _by_range(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Rows dealt out by ranges of their order.

    Without a number of partitions, adaptive execution joins neighbouring ranges by their measured size,
    so a small table doesn't become as many tasks and files as the session has shuffle partitions.
    """
    return df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)


def assign_dense_keys(df: DataFrame, order_cols: list[str], key_name: str,
                      partitions: int | None = None) -> KeyedTable:
    """Number the rows of ``df`` 1..N ascending by ``order_cols`` (nulls first).

    ``df`` should already be distinct on the columns that identify a row. The key is
    placed first, followed by the columns of ``df`` in their order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    cols = df.columns
    frozen = _by_range(df, order, partitions).sortWithinPartitions(*order).checkpoint(eager=True)
    positioned = frozen.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
        *cols,
    )
    counts = (
        positioned.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(frozen.select(*cols))).alias("b"))
        .collect()
    )
    offsets, running, total_bytes = [], 0, 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["n"]
        total_bytes += row["b"] or 0
    if offsets:
        offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
        keyed = positioned.join(F.broadcast(offset_df), "_part").select(
            (
                F.col("_offset")
                + F.col("_mid")
                - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
                + 1
            ).alias(key_name),
            *cols,
        )
    else:
        keyed = positioned.select(F.lit(None).cast("long").alias(key_name), *cols)
    return KeyedTable(keyed, running, total_bytes)


# Rows that a task compares at a time when rows are compared in all columns.
ROWS_TOGETHER = 50_000


def copies_together(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out so that equal ones meet in one partition.

    The number of partitions follows the number of rows, so a task that then groups whole rows
    needs the same memory however large the table is.
    """
    return rows.repartition(rows.count() // ROWS_TOGETHER + 1, *rows.columns)


def running_total(df: DataFrame, order_cols: list[str], weight_col: str, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the running sum of ``weight_col`` in the global order of ``order_cols``.

    Rows are range-partitioned and frozen with a checkpoint; each partition sums its
    own rows in order and adds the totals of all earlier partitions. The order must
    be unique per row for the result to be well defined.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    frozen = (
        _by_range(df, order, partitions)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = frozen.groupBy("_part").agg(F.sum(weight_col).alias("t")).collect()
    offsets, running = [], 0
    for row in sorted(totals, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["t"] or 0
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    from pyspark.sql import Window

    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        frozen.join(F.broadcast(offset_df), "_part")
        .withColumn(out_col, F.col("_offset") + F.sum(weight_col).over(w))
        .drop("_part", "_offset")
    )
