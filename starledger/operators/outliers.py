"""Interquartile-range outlier rules per group.

Limits are Q1 - k * IQR and Q3 + k * IQR. Quartiles come either from the exact
discrete percentile operator or from a mergeable sketch for very large tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.lookup import join_group_stats
from starledger.operators.quantiles import approx_percentiles, discrete_percentiles


def iqr_limits(df: DataFrame, group_cols: list[str], value_col: str, k: float = 1.5,
               exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row per group with values: ``Q1``, ``Q3``, ``Lower_Limit``, ``Upper_Limit``.

    Limits are exact decimals computed from the reported quartiles.
    """
    probs = {"Q1": 0.25, "Q3": 0.75}
    q = (discrete_percentiles(df, group_cols, value_col, probs) if exact
         else approx_percentiles(df, group_cols, value_col, probs, accuracy))
    kk = F.lit(Decimal(str(k)))
    iqr = F.col("Q3") - F.col("Q1")
    return q.select(
        *group_cols, "Q1", "Q3",
        (F.col("Q1") - kk * iqr).alias("Lower_Limit"),
        (F.col("Q3") + kk * iqr).alias("Upper_Limit"),
    )


def _with_limits(df: DataFrame, limits: DataFrame, group_cols: list[str]) -> DataFrame:
    return join_group_stats(df, limits.select(*group_cols, "Lower_Limit", "Upper_Limit"), group_cols)


def drop_outliers(df: DataFrame, group_cols: list[str], value_col: str,
                  limits: DataFrame) -> DataFrame:
    """Rows of ``df`` except those whose value is outside their group's limits.

    Null values and values on a limit stay.
    """
    v = F.col(value_col)
    out = _with_limits(df, limits, group_cols)
    outside = (v < F.col("Lower_Limit")) | (v > F.col("Upper_Limit"))
    return out.where(~F.coalesce(outside, F.lit(False))).select(*df.columns)


def flag_outliers(df: DataFrame, group_cols: list[str], value_col: str,
                  limits: DataFrame, flag_col: str = "Is_Outlier",
                  capped_col: str = "Capped_Value") -> DataFrame:
    """Adds the limits, an outlier flag (null for a null value) and the value capped to the limits."""
    v = F.col(value_col)
    lo, hi = F.col("Lower_Limit"), F.col("Upper_Limit")
    out = _with_limits(df, limits, group_cols)
    flag = F.when(v.isNotNull(), F.coalesce((v < lo) | (v > hi), F.lit(False)))
    capped = F.when(v < lo, lo).when(v > hi, hi).otherwise(v)
    return out.select(*df.columns, "Lower_Limit", "Upper_Limit", flag.alias(flag_col), capped.alias(capped_col))
