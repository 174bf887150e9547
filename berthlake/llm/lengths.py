"""How many tokens a corpus holds under every context limit, from one exact histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from berthlake.operators.components import cut

from .tokens import token_table
from .words import chunks


def encoded_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``tokens``, the number of ids of each whole text; 0 for a null or empty text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(tokenizer)
        for chunk in chunks(batches):
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(table.lengths(chunk["text"]), pa.int64())],
                                             ["doc_id", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, tokens long")


def length_histogram(lengths: DataFrame, block: int = 1024) -> DataFrame:
    """A row for each length that occurs, answering what a context limit of that length means.

    ``lengths`` has a row per document with ``tokens``; null counts as 0. An
    empty table gives no rows. Result: context_limit, documents of exactly that
    length, documents_over (longer ones), quantile (share of documents no
    longer), tokens_total (of all documents), tokens_kept (if each document is
    cut to the limit) and tokens_lost.

    Documents are counted by length first, so the sums from the longest length
    down run over distinct lengths only: within blocks of neighbouring lengths
    in parallel, then over the totals of the blocks.
    """
    counts = (cut(lengths.groupBy(F.coalesce("tokens", F.lit(0)).alias("context_limit"))
                  .agg(F.count(F.lit(1)).alias("documents")))
              .withColumn("tokens", F.col("documents") * F.col("context_limit"))
              .withColumn("block", F.floor(F.col("context_limit") / block)))
    longer = Window.partitionBy("block").orderBy(F.desc("context_limit"))
    inside = counts.select("*", *(F.sum(c).over(longer).alias(f"{c}_from") for c in ("documents", "tokens")))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("block", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in "dt"),
                      *(F.sum(c).over(whole).alias(f"{c}_all") for c in "dt")))
    over = F.col("documents_from") + F.col("d_after") - F.col("documents")
    over_tokens = F.col("tokens_from") + F.col("t_after") - F.col("tokens")
    lost = over_tokens - over * F.col("context_limit")
    return inside.join(blocks, "block").select(
        "context_limit", "documents", over.alias("documents_over"), (1 - over / F.col("d_all")).alias("quantile"),
        F.col("t_all").alias("tokens_total"), (F.col("t_all") - lost).alias("tokens_kept"), lost.alias("tokens_lost"))


def at_limits(histogram: DataFrame, limits: DataFrame) -> DataFrame:
    """The histogram's answers for any ``context_limit`` of ``limits``, lengths that don't occur included.

    Between two lengths that occur, the tokens kept grow by one for each longer
    document. A limit below the shortest document keeps the limit from each.
    """
    h = histogram.select(F.col("context_limit").alias("length"), "documents", "documents_over", "tokens_total",
                         "tokens_kept")
    per_limit = (limits.select("context_limit").distinct().join(h, F.col("length") <= F.col("context_limit"), "left")
                 .groupBy("context_limit").agg(F.max(F.struct("length", "documents_over", "tokens_kept")).alias("h")))
    whole = h.agg(F.max("tokens_total").alias("tokens_total"), F.sum("documents").alias("n"))
    over, kept = F.coalesce("h.documents_over", "n"), F.coalesce("h.tokens_kept", F.lit(0))
    return per_limit.crossJoin(F.broadcast(whole)).select(
        "context_limit", over.alias("documents_over"), (1 - over / F.col("n")).alias("quantile"), "tokens_total",
        (kept + over * (F.col("context_limit") - F.coalesce("h.length", F.lit(0)))).alias("tokens_kept"))
