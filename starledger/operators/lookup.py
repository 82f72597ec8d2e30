"""Dimension lookups: attach surrogate keys to facts by matching attributes.

A lookup broadcasts the dimension only when its measured size (known exactly from
numbering it) is under the broadcast limit. Otherwise it runs a shuffle join in
which the few hot key values - found from a small sample of the facts - are
spread over many salt buckets, and the matching dimension rows are replicated to
each bucket. Cold keys keep salt 0, so the dimension grows only by the hot rows.
Joins never drop or cap fact rows; a key matching several dimension rows yields
one fact row per match, and an unmatched fact keeps a null key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.keys import KeyedTable, measure_bytes
from starledger.sources.storage import checkpoint_dir

# In-memory hash relations take a few times the raw data size.
_HASH_OVERHEAD = 3
SALT_BUCKETS = 64
HOT_SAMPLE_FRACTION = 0.01


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes (0 disables broadcasting)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    value = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if value.endswith(suffix) and value[: -len(suffix)].strip().lstrip("-").isdigit():
            n = int(value[: -len(suffix)]) * units[suffix]
            return max(n, 0)
    n = int(value)
    return max(n, 0)


def fits_broadcast(spark, measured_bytes: int) -> bool:
    """Whether a table of ``measured_bytes`` raw bytes may be broadcast as a hash relation."""
    return measured_bytes * _HASH_OVERHEAD <= broadcast_limit(spark)


def _match(left: DataFrame, right: DataFrame, on: list[str], null_safe: bool) -> Column:
    def eq(c):
        return left[c].eqNullSafe(right[c]) if null_safe else left[c] == right[c]

    return reduce(lambda a, b: a & b, [eq(c) for c in on])


def lookup_key(facts: DataFrame, dim: KeyedTable, on: list[str], key: str,
               null_safe: bool = False, salt_key: list[str] | None = None, source: DataFrame | None = None) -> DataFrame:
    """Left-join ``facts`` to the dimension on ``on`` and add the dimension's ``key``.

    With ``null_safe`` a null attribute matches a null attribute; otherwise a null
    never matches and the fact keeps a null key. ``salt_key`` names fact columns
    hashed to pick a salt bucket for hot keys (defaults to all fact columns). A dimension
    without line counts has its hot keys looked for in ``source``, the rows that ``facts``
    were made from, so that no earlier lookup runs again for them.
    """
    right = dim.df.select(*on, key)
    spark = facts.sparkSession
    hot, size = None, dim.measured_bytes()
    if not fits_broadcast(spark, size):
        if dim.frequencies is not None:
            hot = hot_keys_from_counts(dim.frequencies, on, "_lines")
        elif source is not None:
            hot = hot_keys(source, on)
    return attach_columns(facts, right, on, [key], size, null_safe, salt_key, hot)


def attach_columns(facts: DataFrame, right: DataFrame, on: list[str], value_cols: list[str],
                   right_bytes: int, null_safe: bool = False,
                   salt_key: list[str] | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Left-join ``facts`` to ``right`` on ``on`` and add ``right``'s ``value_cols``.

    ``right_bytes`` is the measured size of ``right``: under the broadcast limit it is
    broadcast, otherwise the join is a shuffle join with hot keys salted. ``hot`` is the
    hot-key table when already known (see ``hot_keys_from_counts``); otherwise it is
    found from a sample of ``facts``. The result has the columns of ``facts`` followed
    by ``value_cols``.
    """
    spark = facts.sparkSession
    salt_cols = salt_key or facts.columns
    if fits_broadcast(spark, right_bytes):
        r = F.broadcast(right.select(*[F.col(c).alias(f"_d_{c}") for c in on],
                                     *[F.col(v).alias(f"_v_{v}") for v in value_cols]))
        out = facts.join(r, _renamed_match(on, null_safe), "left")
    else:
        out = _salted_join(facts, right, on, value_cols, null_safe, salt_cols, hot)
    return out.select(*[F.col(c) for c in facts.columns], *[F.col(f"_v_{v}").alias(v) for v in value_cols])


def _renamed_match(on: list[str], null_safe: bool) -> Column:
    """Fact attribute ``c`` against the dimension's renamed ``_d_c``.

    Renaming keeps the join unambiguous when facts and dimension derive from the
    same table.
    """
    def eq(c):
        left, right = F.col(c), F.col(f"_d_{c}")
        return left.eqNullSafe(right) if null_safe else left == right

    return reduce(lambda a, b: a & b, [eq(c) for c in on])


def hot_keys(facts: DataFrame, on: list[str]) -> DataFrame:
    """Key values holding at least half a partition's share of a 1% sample, as a fixed table.

    The sample is counted per key in one pass over ``facts`` and checkpointed, and the
    hot values are picked from those counts (see ``hot_keys_from_counts``), so both
    join sides see the same list even if an executor is lost.
    """
    checkpoint_dir(facts.sparkSession)
    sampled = (
        facts.select(*on).sample(fraction=HOT_SAMPLE_FRACTION, seed=17)
        .groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint(eager=True)
    )
    return hot_keys_from_counts(sampled, on, "_n")


def hot_keys_from_counts(counts: DataFrame, on: list[str], count_col: str) -> DataFrame:
    """Key values holding at least half a partition's share of all rows, from exact counts.

    ``counts`` has one row per (finer) tuple with its row count in ``count_col``, such as
    a dimension with the number of lines of each tuple; no pass over the facts is
    needed. At most ``2 * shuffle partitions`` values can pass, so the list is
    collected once and turned into a literal table, like ``hot_keys``.
    """
    spark = counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_key = counts.groupBy(*on).agg(F.sum(count_col).alias("_n"))
    total = per_key.agg(F.sum("_n")).first()[0] or 0
    threshold = max(1, total // (2 * parts))
    hot = per_key.where(F.col("_n") >= threshold).collect()
    rows = [tuple(r[c] for c in on) + (True,) for r in hot]
    schema = counts.select(*on).schema.add("_hot", "boolean", False)
    return spark.createDataFrame(rows, schema)


def _salted_join(facts: DataFrame, right: DataFrame, on: list[str], value_cols: list[str],
                 null_safe: bool, salt_cols: list[str], hot: DataFrame | None = None) -> DataFrame:
    if hot is None:
        hot = hot_keys(facts, on)
    hot_b = F.broadcast(hot).alias("_h")

    # Facts with a null attribute cannot match when nulls are not equal, so they are
    # spread over the buckets too instead of all hashing to one partition.
    spread = hot_b["_hot"]
    if not null_safe:
        spread = spread | reduce(lambda a, b: a | b, [facts[c].isNull() for c in on])
    f = facts.join(hot_b, _match(facts, hot_b, on, null_safe), "left").select(
        facts["*"],
        F.when(spread, F.pmod(F.xxhash64(*[facts[c] for c in salt_cols]), F.lit(SALT_BUCKETS)))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("_salt"),
    )
    hot_d = F.broadcast(hot).alias("_h2")
    d = right.join(hot_d, _match(right, hot_d, on, null_safe), "left").select(
        *[right[c].alias(f"_d_{c}") for c in on],
        *[right[v].alias(f"_v_{v}") for v in value_cols],
        F.explode(
            F.when(hot_d["_hot"], F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))).otherwise(F.array(F.lit(0)))
        ).alias("_d_salt"),
    )
    cond = _renamed_match(on, null_safe) & (F.col("_salt") == F.col("_d_salt"))
    return f.join(d, cond, "left")


def join_group_stats(df: DataFrame, stats: DataFrame, group_cols: list[str],
                     count_col: str | None = None) -> DataFrame:
    """Left-join per-group statistics to ``df`` (null group values match each other).

    The statistics are checkpointed to the shared checkpoint folder, which computes
    them once and gives their exact size: they are broadcast when small, and
    otherwise joined with hot groups salted, so a group holding a large share of
    the rows never lands in a single task. ``count_col``, when given, is a statistic
    holding each group's number of ``df`` rows; hot groups are then read from it
    instead of from a sample of ``df``. It is not attached to ``df``.
    """
    if not group_cols:
        # Overall statistics are a single row: attach its values as literals.
        row = stats.first()
        values = row.asDict() if row is not None else {c: None for c in stats.columns}
        fields = {f.name: f.dataType for f in stats.schema.fields}
        kept = [c for c in stats.columns if c != count_col]
        return df.select("*", *[F.lit(values[c]).cast(fields[c]).alias(c) for c in kept])
    checkpoint_dir(df.sparkSession)
    frozen = stats.checkpoint(eager=True)
    value_cols = [c for c in stats.columns if c not in group_cols and c != count_col]
    size = measure_bytes(frozen)
    hot = None
    if count_col is not None and not fits_broadcast(df.sparkSession, size):
        hot = hot_keys_from_counts(frozen, group_cols, count_col)
    return attach_columns(df, frozen.drop(*([count_col] if count_col else [])), group_cols, value_cols,
                          size, null_safe=True, hot=hot)
