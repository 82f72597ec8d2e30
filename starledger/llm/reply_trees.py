"""Chat training texts from trees of replies.

Messages name the message that they answer, so a discussion is a tree and every path from its root
to a leaf reads as one conversation. Paths are found with self-joins that double their reach each
time: a path of n messages takes about log n joins, and no row ever holds more than one message.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.frames import stored

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree, one row per message on a path.

    ``messages`` needs tree (any type that can be compared), node and parent (long; null for a
    root) and score (double). A path's rank is by the sum of its messages' scores, then its
    length, then the smallest leaf. Returns tree, branch (from 1), position (from 0) and node.
    A message whose parent is missing from its tree starts a path of its own, and so does every
    further root; messages that answer each other in a circle are on no path.
    """
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    up = F.when(F.col("known"), F.col("parent"))
    steps = [stored(messages.join(known, ["tree", "parent"], "left").select(
        "tree", "node", up.alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).alias("length")), "replies")]
    answered = steps[0].where("up is not null").select("tree", F.col("up").alias("node"))
    # Each round doubles how far ``up`` points; ``total`` and ``length`` cover the messages passed.
    # Trees whose messages have all reached their root stay out of later rounds.
    largest, settled = steps[0].count(), []
    while 2 ** len(settled) <= largest and not steps[-1].where("up is not null").isEmpty():
        now = steps[-1]
        tall = now.where("up is not null").select("tree").distinct()
        settled.append(now.join(tall, "tree", "left_anti"))
        now = now.join(tall, "tree", "left_semi")
        above = now.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("length").alias("further"))
        steps.append(stored(now.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("length") + F.coalesce("further", F.lit(0))).alias("length")), "replies"))
    ended = reduce(DataFrame.union, [*settled, steps[-1].where("up is null")])
    leaves = ended.join(answered, ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("length"), "node"))
    best = leaves.withColumn("branch", rank).where(F.col("branch") <= branches)
    paths = [stored(best.select("tree", "branch", "node", (F.col("length") - 1).alias("position")), "paths")]
    # Back from the longest steps to single ones, each message on a path adds the one that far above it.
    # Every round's additions are stored, so that no plan holds more than one round.
    for i in range(len(steps) - 2, -1, -1):
        jump = steps[i].where("up is not null").select("tree", "node", "up")
        paths.append(stored(reduce(DataFrame.union, paths).join(jump, ["tree", "node"]).select(
            "tree", "branch", F.col("up").alias("node"), (F.col("position") - 2**i).alias("position")), "paths"))
    return reduce(DataFrame.union, paths)


def _escaped(text: str) -> str:
    """Keep a text from forming control strings: ``<|`` gains a backslash, ``<\\|`` one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def _unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def formatted(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """One training text for (role, text) turns, and the ranges of it that a model learns to write."""
    parts, learnt, at = [], [], 0
    for role, text in turns:
        name = _escaped(role or "").replace("\\", "\\\\").replace("\n", "\\n")
        head, body = f"{START}{name}\n", _escaped(text or "")
        at += len(head)
        if role == LEARNT_ROLE:
            learnt.append((at, at + len(body)))
        parts += head, body, f"{END}\n"
        at += len(body) + len(END) + 1
    return "".join(parts), learnt


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted training text."""
    turns = []
    for part in text.split(START)[1:]:
        name, body = part[: -len(END) - 1].split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
        turns.append((_unescaped(role), _unescaped(body)))
    return turns


def learnt_text(text: str, learnt: list[tuple[int, int]]) -> str:
    """Everything under the loss mask, as it was written."""
    return "".join(_unescaped(text[start:end]) for start, end in learnt)


def format_replies(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best paths of reply trees as conversations.

    ``messages`` needs tree, node, parent and score, as in ``best_paths``, and role and text.
    Returns tree, branch, text and loss_mask (start and end of each range under the loss, in code
    points, end excluded). A null text counts as empty, a null role as an empty one.
    """
    kept = messages.select("tree", "node", "parent", "score", "role", "text")
    lines = best_paths(kept.drop("role", "text"), branches).join(kept.select("tree", "node", "role", "text"), ["tree", "node"])
    turns = lines.groupBy("tree", "branch").agg(F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("turns"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [formatted([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            yield pd.DataFrame({"id": batch["id"], "branch": batch["branch"], "text": [t for t, _ in done],
                                "loss_mask": [[{"start": a, "end": b} for a, b in m] for _, m in done]})

    kind = kept.schema["tree"].dataType.simpleString()
    return turns.withColumnRenamed("tree", "id").mapInPandas(
        write, f"id {kind}, branch int, text string, loss_mask array<struct<start: int, end: int>>").withColumnRenamed("id", "tree")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Turn linear conversations (conv_id, turn, role, text) into messages, each answering the one before.

    Rows that share a turn follow each other by role and text. Rows without conv_id are one
    conversation.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    # A struct compares equal to another even where its field is null.
    return conversations.select(F.struct("conv_id").alias("tree"), place.alias("node"), "role", "text").withColumns(
        {"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations, read them back, and return counts and SHA-256 digests of what was read.

    Columns: conv_id, n_turns, turns_sha256 (role and text, each followed by a line break),
    loss_chars and loss_sha256 (the text under the loss mask) and formatted_chars.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, mask in zip(batch["conv_id"], batch["text"], batch["loss_mask"], strict=True):
                turns, learnt = read_turns(text), learnt_text(text, [(m["start"], m["end"]) for m in mask])
                whole = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((conv_id, len(turns), sha256(whole.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    texts = format_replies(thread_messages(conversations)).select("tree.conv_id", "text", "loss_mask")
    return texts.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
