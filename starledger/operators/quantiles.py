"""Exact discrete and approximate percentiles per group.

The exact discrete percentile at p is the smallest value whose cumulative share of
the group's non-null values (repeats counted) reaches p. It is computed without
sending any group to one task: values are first counted per (group, value) with
map-side combining, the compact counts get a running total in the global
(group, value) order (see ``operators.keys.running_total``), and each group's
answer is the smallest value whose within-group running count reaches p * n.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.keys import running_total
from starledger.operators.lookup import join_group_stats


def discrete_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                         probs: dict[str, float | str]) -> DataFrame:
    """One row per group with a non-null value: ``group_cols`` plus one column per prob.

    ``probs`` maps an output column name to a probability in (0, 1]. Values keep the
    type of ``value_col``. A null group value is a group of its own.
    """
    weighted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    ranked = running_total(weighted, [*group_cols, value_col], "_w", "_cum")
    ranked = ranked.withColumn("_before", F.col("_cum") - F.col("_w"))
    if group_cols:
        # One row per group, attached without sending a group's values to one task.
        bounds = ranked.groupBy(*group_cols).agg(
            F.min("_before").alias("_start"), F.sum("_w").alias("_n"), F.count(F.lit(1)).alias("_k")
        )
        joined = join_group_stats(ranked, bounds, group_cols, "_k").select(
            *group_cols, value_col, (F.col("_cum") - F.col("_start")).alias("_rank"), "_n",
        )
    else:
        # One overall group: its start is 0 and its size is the last running total.
        n = ranked.agg(F.sum("_w")).first()[0] or 0
        joined = ranked.select(value_col, F.col("_cum").alias("_rank"), F.lit(n).cast("long").alias("_n"))
    aggs = []
    for name, p in probs.items():
        target = F.col("_n").cast("decimal(38,0)") * F.lit(Decimal(str(p)))
        aggs.append(F.min(F.when(F.col("_rank") >= target, F.col(value_col))).alias(name))
    return joined.groupBy(*group_cols).agg(*aggs)


def approx_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                       probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per group with a mergeable sketch (bounded memory per group).

    The rank error is at most ``1 / accuracy`` of the group's count; returned values
    occur in the data.
    """
    names = list(probs)
    pcts = F.percentile_approx(F.col(value_col), [float(probs[n]) for n in names], accuracy)
    out = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(pcts.alias("_p"))
    )
    return out.select(*group_cols, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
