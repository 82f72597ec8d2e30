"""Removing lines that repeat an earlier line of the corpus, nearly or exactly.

An exact set-similarity join. A line is the set of its 5-word shingles. Two sets with a Jaccard
similarity of 0.75 or more share a token among the first few of each, whatever order all tokens are
put in. A first join over the hashes' own order drops lines that no other line can match, without
counting tokens. The few that are left are ordered by rarity, so that lines meet only over tokens
that hardly any line has; prefix, length and position bounds drop most pairs before the
similarity of the others is computed on whole sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.frames import stored, unused

WIDTH = 5
# Similarity as a fraction of whole numbers, so that bounds are exact.
PART, WHOLE = 3, 4
# Comparisons with one earlier line per token before those with all; the result doesn't depend on it.
ROUNDS = 3


def line_tokens(line: Column) -> Column:
    """A line's distinct shingles as hashes; null for a line without words, one for a line of fewer than five."""
    words = F.array_remove(F.split(F.translate(F.lower(line), "\t\r\f\v", "    "), " "), "")

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WIDTH)
        return F.when(F.size(w) >= WIDTH, F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WIDTH)])))).when(
            F.size(w) > 0, F.array(F.xxhash64(w)))

    # Through arrays of one element, so that the words are split and hashed once.
    hashed = F.transform(F.array(words), lambda w: F.transform(w, lambda x: F.xxhash64(x)))
    return F.transform(hashed, shingles)[0]


def _ceil(numerator: Column, denominator: int) -> Column:
    return F.floor((numerator + (denominator - 1)) / denominator).cast("int")


def _lines(documents: DataFrame) -> DataFrame:
    return documents.select("known", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """The lines of ``documents`` (doc_id long, text) that match an earlier one: doc_id and line (from 0).

    A line is earlier if its doc_id is smaller, or its place in the same document. Lines without
    words match nothing, and lines of fewer than five words only their equals. Rows without doc_id
    come before all others; their lines are never returned.
    """
    def start(tokens: Column) -> Column:
        return F.slice(tokens, F.lit(1), F.size(tokens) - _ceil(F.size(tokens) * PART, WHOLE) + 1)

    # Rows without doc_id are told apart by their texts; those with equal texts count as one.
    documents = documents.select(F.col("doc_id").isNotNull().alias("known"), F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text")
    # Applied to the elements of an array of one, so that the tokens are made and sorted once.
    sketch = F.transform(F.array(F.sort_array(line_tokens(F.col("words")))), lambda t: F.struct(
        F.xxhash64(t).alias("key"), F.xxhash64(F.lit(1), t).alias("check"), start(t).alias("prefix")))
    lines = stored(
        _lines(documents).where(F.trim(F.translate("words", "\t\r\f\v", "    ")) != "")
        .select("known", "doc_id", "line", F.inline(sketch)), "lines")
    at = F.struct("known", "doc_id", "line")
    firsts = stored(lines.groupBy("key", "check").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("copies")), "firsts")
    hot = firsts.where("copies > 1").select("key", "check", "first")
    copies = lines.select("known", "doc_id", "line", "key", "check").join(hot, ["key", "check"]).where(at != F.col("first")).select("known", "doc_id", "line")

    # Tokens that start two different lines, in the order of the hashes, and the lines that they start.
    # Dealt out by token here, they move once for both the count and the join.
    starts = lines.select("key", F.explode("prefix").alias("token")).repartition("token")
    shared = starts.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("token")
    close = starts.join(shared, "token", "left_semi").select("key").distinct()
    wanted = stored(firsts.join(close, "key", "left_semi").select("first.*"), "wanted")
    by_document = wanted.groupBy("known", "doc_id").agg(F.collect_set("line").alias("wanted"))
    texts = documents.join(by_document, ["known", "doc_id"])
    chosen = texts.select("known", "doc_id", "wanted", F.posexplode(F.split("text", "\n")).alias("line", "words")).where(F.array_contains("wanted", F.col("line")))
    similar = similar_to_earlier(stored(chosen.select(at.alias("id"), line_tokens(F.col("words")).alias("tokens")), "sets"))
    return copies.union(similar.select("id.*")).where("known").select("doc_id", "line").distinct()


def possible_pairs(pairs: DataFrame) -> DataFrame:
    """Those ``pairs`` of sets that can be similar, each once: id and other.

    A row is a token that both sets have, with the sets' sizes (size, other_size) and the token's
    places in them (at, other_at). Similar sets meet at their first common token too. All others come
    after it in both, so a pair is possible only from a token that leaves enough places in both.
    """
    size, other = F.col("size"), F.col("other_size")
    left = F.least(size - F.col("at"), other - F.col("other_at"))
    return pairs.where((size * WHOLE >= other * PART) & (other * WHOLE >= size * PART) & (left >= _ceil((size + other) * PART, PART + WHOLE))).select(
        "id", "other").distinct()


def similar_to_earlier(sets: DataFrame) -> DataFrame:
    """The ids of ``sets`` (id, tokens: distinct hashes) that have a Jaccard similarity of 0.75 or more with a smaller id.

    Each set is first compared with the smallest id at each of its rare tokens, then those that are
    still open with the smallest open one, and so on. That settles most of a group of near copies;
    only what is left after a few rounds is compared with all others. Equal rows count as one set.
    """
    spread = sets.select("id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    # A token of a single set leads to no pair, so its place among the rarest is all that counts.
    counts = spread.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = spread.join(counts, "token").groupBy("id", "size").agg(F.sort_array(F.collect_set(F.struct("n", "token"))).alias("ranked"))
    at = F.col("size") - F.size("ranked") + F.col("at")
    starts = stored(
        ranked.select("id", "size", "ranked", F.posexplode("ranked.token").alias("at", "token")).select("id", "size", at.alias("at"), "token")
        .where(F.col("at") < F.col("size") - _ceil(F.col("size") * PART, WHOLE) + 1), "starts")

    def similar(pairs: DataFrame) -> DataFrame:
        """The ids of those pairs that are similar as whole sets."""
        both = possible_pairs(pairs).join(sets.select("id", F.col("tokens").alias("x")), "id").join(
            sets.select(F.col("id").alias("other"), F.col("tokens").alias("y")), "other")
        common = F.size(F.array_intersect("x", "y"))
        return both.where(common * WHOLE >= (F.size("x") + F.size("y") - common) * PART).select("id").distinct()

    settled, still_open = [], starts
    for _ in range(ROUNDS):
        first = still_open.groupBy("token").agg(F.min(F.struct("id", "size", "at")).alias("first")).select(
            "token", F.col("first.id").alias("other"), F.col("first.size").alias("other_size"), F.col("first.at").alias("other_at"))
        settled.append(stored(similar(still_open.join(first, "token").where("other < id")), "settled"))
        still_open = still_open.join(settled[-1], "id", "left_anti")
    earlier = starts.select("token", F.col("id").alias("other"), F.col("size").alias("other_size"), F.col("at").alias("other_at"))
    return reduce(DataFrame.union, settled, similar(still_open.join(earlier, "token").where("other < id")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with all repeated lines cut out of their texts; other columns stay.

    A document that loses lines and has nothing but white space left goes; null and empty texts stay.
    """
    cut, left = unused(documents, "cut", "left")
    repeated = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("line").alias(cut))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(cut, i))
    joined = documents.join(repeated, "doc_id", "left").withColumn(left, F.when(F.col(cut).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    gone = F.col(cut).isNotNull() & ~F.col(left).rlike(r"(?U)\S")
    return joined.where(~gone).withColumn("text", F.col(left)).select(*documents.columns)
