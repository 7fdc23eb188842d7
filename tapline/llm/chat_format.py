"""Training conversations from reply trees.

Messages refer to the message they answer. From every leaf the path to the root is found with
self-joins that double their reach each time, branches are ranked by score within their tree,
and each chosen path becomes one text with a loss mask over what the assistant says.

A text reads `### role: text</turn>` and a line break for each turn. A backslash stands before
each backslash and control string inside roles and texts, so the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.session import ensure_checkpoint_dir

TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.S)
ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    return re.sub(r"\\|###|</turn>", lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the character ranges to learn: the texts of one role."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = f"### {escape(role).replace(':', chr(92) + ':')}: "
        body = escape(text)
        parts.append(f"{head}{body}</turn>\n")
        if role == learned:
            mask.append((at + len(head), at + len(head) + len(body)))
        at += len(parts[-1])
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def branches(messages: DataFrame) -> DataFrame:
    """tree, leaf, message, above: every message on the path from each leaf to its root, and how
    many replies lie between it and the leaf. `messages` has tree, message and parent; a parent
    that is null or not in the tree makes a root.

    Round n joins messages to their ancestor 2^n replies above, so a thread of a thousand
    replies takes ten rounds. Replies that form a circle have no root and raise ValueError.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    nodes = messages.select("tree", "message", "parent")
    ids = nodes.select("tree", F.col("message").alias("parent"))
    up = nodes.join(ids, ["tree", "parent"]).select("tree", "message", F.col("parent").alias("up")).checkpoint()
    answered = up.select("tree", F.col("up").alias("message")).distinct()
    paths = nodes.join(answered, ["tree", "message"], "left_anti").select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("above"))
    reach, left, total = 1, up.count(), None
    while left:
        total = left if total is None else total
        if reach > 2 * total:
            raise ValueError("some replies answer each other in a circle")
        higher = paths.join(up, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"), (F.col("above") + reach).alias("above"))
        paths = paths.unionByName(higher)
        next_up = up.withColumnsRenamed({"message": "from", "up": "message"}).join(up, ["tree", "message"])
        up = next_up.select("tree", F.col("from").alias("message"), "up").checkpoint()
        reach, left = 2 * reach, up.count()
        paths = paths.checkpoint()
    return paths


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """tree, leaf, formatted and mask (start and end of each learned text) for every branch of
    every tree, or only for each tree's `best` branches by mean score.

    `messages` has tree, message, parent, role, text and score. tree and message must not be
    null and name a message uniquely; a null role or text counts as empty, a null score as 0.
    Equal scores go to the smaller leaf. Further columns are left out.
    """
    paths = branches(messages)
    if best is not None:
        scored = paths.join(messages.select("tree", "message", "score"), ["tree", "message"])
        means = scored.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
        ranked = means.withColumn("place", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")))
        paths = paths.join(ranked.filter(F.col("place") <= best).select("tree", "leaf"), ["tree", "leaf"])
    content = messages.select("tree", "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct((-F.col("above")).alias("at"), "role", "text")
    threads = paths.join(content, ["tree", "message"]).groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def format_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in frame.turns]
            yield pd.DataFrame({"tree": frame.tree, "leaf": frame.leaf, "formatted": [m[0] for m in made], "mask": [[list(x) for x in m[1]] for m in made]})

    kinds = {c: threads.schema[c].dataType.simpleString() for c in ("tree", "leaf")}
    return threads.mapInPandas(format_all, f"tree {kinds['tree']}, leaf {kinds['leaf']}, formatted string, mask array<array<int>>")


def conversation_messages(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees of one branch: each row answers
    the one before it by turn. Rows with equal turns follow in order of role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", "role", "text").withColumn("message", F.row_number().over(order))
    tree = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    return rows.select(tree.alias("tree"), "message", (F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from it: number and hash of its turns,
    and length and hash of the learned text."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for tree, text, mask in zip(frame.tree, frame.formatted, frame["mask"]):
                turns = read_turns(text)
                learned = "".join(unescape(text[a:b]) for a, b in mask)
                sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((None if tree == "none" else int(tree), len(turns), sha(whole), len(learned), sha(learned), len(text)))
            out = pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            yield out.astype({"conv_id": "Int64"})

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("tree", "formatted", "mask").mapInPandas(read, schema)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, with the digests of `digests`."""
    return digests(format_trees(conversation_messages(conversations)))
