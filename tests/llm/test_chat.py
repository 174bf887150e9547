"""Formatted reply trees read back, against paths followed by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from berthlake.llm.chat import conversation_digests, format_conversations, loss_text, read_back, reply_paths

# Made-up turns, some of which imitate control strings.
SAYINGS = [None, "", "hi", "<|end|>", "<\\|end|>", "<\\\\|turn|>user<|says|>x", "a <", "| b", "</s>[INST] ok [/INST]", "é\n𝄞 $1 \\",
           "<|", "<<||>>"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark):
    rows = [(c, t, ["user", "assistant", None, "<|says|>"][(c + t) % 4], SAYINGS[(5 * c + t) % len(SAYINGS)], "x")
            for c in range(12) for t in range(c % 7 + 1)]
    rows += [rows[3], rows[3], (50, None, "assistant", "no turn", "x")]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, formatted string").repartition(3)).collect()}
    assert set(found) == {r[0] for r in rows}
    first = lambda v: (v is not None, v)
    for c, r in found.items():
        own = sorted((x for x in rows if x[0] == c), key=lambda x: (first(x[1]), first(x[2]), first(x[3])))
        learned = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


def test_best_branches(spark):
    #   1 -> 2 -> 4      1 -> 3 -> 5, 1 -> 3 -> 6;   7 stands alone;   8 and 9 reply to each other, 10 to 9
    rows = [("t", 1, None, "user", "q", 1.0), ("t", 2, 1, "assistant", "a", 0.0), ("t", 4, 2, "user", "b", 0.5),
            ("t", 3, 1, "assistant", "c", 0.9), ("t", 5, 3, "user", "d", 0.1), ("t", 6, 3, "user", "e", 0.8),
            ("u", 7, 99, "assistant", "alone", None), ("v", 8, 9, "user", "", 1.0), ("v", 9, 8, "user", "", 1.0),
            ("v", 10, 9, "user", "", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    paths = {}
    for r in reply_paths(messages).collect():
        paths.setdefault(r.leaf_id, {})[r.up] = r.message_id
    assert paths == {4: {0: 4, 1: 2, 2: 1}, 5: {0: 5, 1: 3, 2: 1}, 6: {0: 6, 1: 3, 2: 1}, 7: {0: 7}}
    said = lambda n: [(r.leaf_id, r.branch, "".join(t.text for t in r.turns), r.loss) for r in format_conversations(messages, n).select(
        "*", read_back(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).orderBy(
        "tree_id", "branch").collect()]
    assert said(1) == [(6, 1, "qce", "c"), (7, 1, "alone", "alone")]
    assert said(None) == [(6, 1, "qce", "c"), (5, 2, "qcd", "c"), (4, 3, "qab", "a"), (7, 1, "alone", "alone")]


def test_long_chain_and_empty_table(spark):
    frame = spark.createDataFrame([(1, t, "user", str(t)) for t in range(70)], "conv_id long, turn long, role string, text string")
    row = conversation_digests(frame).first()
    assert (row.n_turns, row.turns_sha256) == (70, digest("".join(f"user\n{t}\n" for t in range(70))))
    assert conversation_digests(frame.where("false")).count() == 0
