"""Filling missing values from per-group statistics.

Statistics are computed per group with distributed aggregations and joined back
(the statistics table has one row per group; see ``lookup.join_group_stats``). A
value is filled only when it is null and the group offers a statistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.lookup import join_group_stats
from starledger.operators.quantiles import discrete_percentiles


def _attach(df: DataFrame, stats: DataFrame, group_cols: list[str], value_col: str,
            stat_col: str, flag_col: str, count_col: str | None = None) -> DataFrame:
    extra = [count_col] if count_col else []
    out = join_group_stats(df, stats.select(*group_cols, stat_col, *extra), group_cols, count_col)
    filled: Column = F.coalesce(F.col(value_col), F.col(stat_col))
    return out.select(
        *[filled.alias(c) if c == value_col else F.col(c) for c in df.columns],
        (F.col(value_col).isNull() & F.col(stat_col).isNotNull()).alias(flag_col),
    )


def fill_with_median(df: DataFrame, group_cols: list[str], value_col: str,
                     flag_col: str) -> DataFrame:
    """Replace nulls in ``value_col`` with the group's discrete median."""
    med = discrete_percentiles(df, group_cols, value_col, {"_median": 0.5})
    return _attach(df, med, group_cols, value_col, "_median", flag_col)


def fill_with_constant(df: DataFrame, value_col: str, value, flag_col: str) -> DataFrame:
    """Replace nulls in ``value_col`` with a constant of the column's type."""
    dtype = df.schema[value_col].dataType
    fill = F.lit(value).cast(dtype)
    return df.select(
        *[F.coalesce(F.col(c), fill).alias(c) if c == value_col else F.col(c) for c in df.columns],
        (F.col(value_col).isNull() & fill.isNotNull()).alias(flag_col),
    )


def fill_with_mean(df: DataFrame, group_cols: list[str], value_col: str, flag_col: str) -> DataFrame:
    """Replace nulls in ``value_col`` with the group's mean (kept in the column's type)."""
    dtype = df.schema[value_col].dataType
    # Every group keeps its row count (a group without values gets a null mean, which
    # fills nothing), so hot groups are known exactly without sampling ``df``.
    means = df.groupBy(*group_cols).agg(
        F.avg(value_col).cast(dtype).alias("_mean"), F.count(F.lit(1)).alias("_rows")
    )
    return _attach(df, means, group_cols, value_col, "_mean", flag_col, "_rows")


def fill_with_mode(df: DataFrame, group_cols: list[str], value_col: str,
                   flag_col: str) -> DataFrame:
    """Replace nulls in ``value_col`` with the group's most frequent value.

    Ties go to the smallest value. Counting is a map-side-combined aggregation per
    (group, value); picking the winner is a second aggregation over those counts.
    """
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    mode = counts.groupBy(*group_cols).agg(
        F.min_by(F.col(value_col), F.struct(-F.col("_n"), F.col(value_col))).alias("_mode")
    )
    return _attach(df, mode, group_cols, value_col, "_mode", flag_col)
