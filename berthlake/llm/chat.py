"""Formatting reply trees as chat texts for training, one for each chosen path from a root to a leaf.

A turn reads ``<|turn|>role<|says|>text<|end|>``. Inside roles and texts every
``<|`` gets a backslash in between, and every ``<\\|`` one more, so that no text
can pass for a control string and ``unescape`` gives back exactly what was said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from berthlake.operators.components import cut

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text) as trees without branches.

    Turns follow each other by ``turn``; equal turns by role, then text, so
    that repeated rows are all kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("n")).select(
        F.col("conv_id").alias("tree_id"), F.struct("conv_id", "n").alias("message_id"),
        F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message on every path that ends in a leaf: leaf_id, message_id, and steps up from the leaf.

    Joins the messages with themselves: each round knows the ancestor 1, 2, 4,
    ... steps up from every message, and extends all paths found so far by that
    many steps. Rounds grow with the logarithm of the longest path. Messages
    whose parent doesn't exist are roots; leaves whose chain of parents runs in
    a circle have no path.
    """
    ids = messages.select("message_id").where("message_id is not null").distinct()
    up = cut(messages.select("message_id", F.col("parent_id").alias("above")).where("message_id is not null").distinct()
             .join(ids.withColumnRenamed("message_id", "above"), "above", "left_semi").select("message_id", "above"))
    leaves = ids.join(up.select(F.col("above").alias("message_id")), "message_id", "left_anti")
    paths = cut(leaves.select(F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("up")))
    steps, most = 1, ids.count()
    while steps <= most and not up.isEmpty():
        further = (paths.join(up, "message_id").select("leaf_id", F.col("above").alias("message_id"),
                                                       (F.col("up") + steps).alias("up")))
        paths = cut(paths.select("leaf_id", "message_id", "up").union(further))
        up = cut(up.join(up.select(F.col("message_id").alias("above"), F.col("above").alias("top")), "above")
                 .select("message_id", F.col("top").alias("above")))
        steps *= 2
    return paths.join(up.select(F.col("message_id").alias("leaf_id")), "leaf_id", "left_anti")


def format_conversations(messages: DataFrame, branches: int | None = 1, learn_from: str = "assistant") -> DataFrame:
    """The best ``branches`` paths of each reply tree (all, if None), each formatted as one conversation.

    ``messages`` has tree_id, message_id (unique), parent_id (null for a root),
    role, text and score. Paths rank by the mean score of their messages, null
    counting as 0; equal ones by leaf. Null roles and texts read as empty. Other
    columns are left out.

    Result: tree_id, leaf_id, branch (1 is the best), formatted, and loss_spans,
    the start and length in characters of each text of the role ``learn_from``
    in it, escapes included.
    """
    own = messages.select("tree_id", "message_id", "score", escape("role").alias("role"), escape("text").alias("text"),
                          F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"))
    before = F.length("role") + len(TURN + SAYS)
    turns = (reply_paths(messages).join(own, "message_id")
             .withColumn("size", before + F.length("text") + len(END)))
    down = Window.partitionBy("leaf_id").orderBy(F.desc("up"))
    turns = turns.withColumn("start", F.sum("size").over(down) - F.col("size") + before)
    paths = turns.groupBy("tree_id", "leaf_id").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("rank_by"),
        F.array_sort(F.collect_list(F.struct("start", F.length("text").cast("long").alias("length"), "learn", F.concat(
            F.lit(TURN), "role", F.lit(SAYS), "text", F.lit(END)).alias("turn")))).alias("turns"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("rank_by"), "leaf_id")
    paths = paths.withColumn("branch", F.row_number().over(best))
    if branches is not None:
        paths = paths.where(F.col("branch") <= branches)
    return paths.select(
        "tree_id", "leaf_id", "branch", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.learn), lambda t: F.struct(t.start.alias("start"), t.length.alias("length")))
        .alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
        unescape(F.substring_index(t, SAYS, -1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """Everything under the loss mask, as it was said."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and describe what can be read back from each.

    Result: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for each turn), loss_chars and loss_sha256 (of the text under the loss mask)
    and formatted_chars.
    """
    turns = F.array_join(F.transform(read_back(F.col("formatted")), lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (format_conversations(reply_chains(conversations))
            .withColumn("learned", loss_text(F.col("formatted"), F.col("loss_spans")))
            .select(F.col("tree_id").alias("conv_id"), F.size(read_back(F.col("formatted"))).cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars")))
