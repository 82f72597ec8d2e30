"""Mixing sources to target weights by Poisson replication.

A source that should fill a larger share of the corpus than it does is repeated, one that should
fill less is thinned out: each document occurs as often as a Poisson draw whose mean is its
source's repetition rate. The draw inverts the distribution function at a uniform number hashed
from the document, so a rerun gives the same mix, and no document depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.frames import stored, unused

# Without given weights, a source's target share is proportional to this power of its size.
FLATTENING = 0.5
# A rate is drawn for in parts of at most this mean, which keeps every term within double precision.
_PART = 16
# More copies than this from one part are less likely than the step between two uniform numbers.
_MOST = 76


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """Mean number of copies of each source's documents: columns source and rate.

    A source's share of the mix, counted in characters, becomes its weight's share of all weights;
    the mix has ``size`` times the characters of ``documents``. Sources that ``weights`` doesn't
    name get weight 0. Documents without source are one source of their own.
    """
    chars = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("double")
    weight = F.pow("chars", F.lit(FLATTENING))
    if weights is not None:
        weight = F.lit(0.0)
        for source, w in weights.items():
            weight = F.when(F.col("source") == source, float(w)).otherwise(weight)
    sources = stored(documents.groupBy("source").agg(F.sum(chars).alias("chars")).withColumn("weight", weight), "sources")
    totals = sources.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    factor = size * totals["chars"] / totals["weight"] if totals["weight"] else 0.0
    return sources.select("source", (F.col("weight") / F.col("chars") * factor).alias("rate"))


def poisson_count(rate: Column, uniform: Column) -> Column:
    """Invert the Poisson distribution function with mean ``rate`` (16 at most) at ``uniform`` (0 to 1)."""
    start = F.struct(F.exp(-rate).alias("term"), F.exp(-rate).alias("below"), F.lit(0).alias("n"))

    def step(s: Column, i: Column) -> Column:
        term = s["term"] * rate / i
        return F.when(s["below"] > uniform, s).otherwise(F.struct(term.alias("term"), (s["below"] + term).alias("below"), i.alias("n")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_MOST)), start, step)["n"]


def mixed(documents: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat or thin out ``documents`` (doc_id, text, source, any others) to the target weights.

    Returns the same columns, each document as often as drawn, in an order shuffled over the whole
    table. Null and empty texts count as one character. Rows that agree in doc_id and text share
    one draw.
    """
    source, rate, row, copies, place = unused(documents, "of_source", "rate", "row", "copies", "place")
    # The few sources are stored first, so Spark knows their size and broadcasts them only if they are small.
    rates = repetition_rates(documents, weights, size).select(F.col("source").alias(source), F.col("rate").alias(rate))

    def drawn(part: Column) -> Column:
        """One part's count; independent parts add up to a count of the whole rate."""
        uniform = F.shiftrightunsigned(F.xxhash64(part, row), 11) * F.lit(2.0**-53)
        return poisson_count(F.least(F.col(rate) - part * _PART, F.lit(float(_PART))), uniform)

    parts = F.sequence(F.lit(0), F.floor(F.col(rate) / _PART).cast("int"))
    drawn_often = (
        documents.join(rates, F.col("source").eqNullSafe(F.col(source)))
        .withColumn(row, F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn(copies, F.aggregate(F.transform(parts, drawn), F.lit(0), lambda a, b: a + b))
        .where(F.col(copies) > 0)
        .withColumn(place, F.explode(F.transform(F.sequence(F.lit(1), F.col(copies)), lambda copy: F.xxhash64(F.lit("place"), copy, row))))
    )
    return drawn_often.select(*documents.columns, place).repartition(place).sortWithinPartitions(place).drop(place)
