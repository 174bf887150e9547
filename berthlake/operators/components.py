"""Connected components of large graphs, and cutting the lineage of jobs that iterate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthlake.session import work_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors cost no earlier step."""
    work_root(df.sparkSession)
    return df.checkpoint()


def connected(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for every id in ``edges`` (columns a and b).

    Alternates two steps until no edge changes: every id tells its larger
    neighbours of its smallest one, then its smaller neighbours. That halves
    long chains, and each step is a grouped minimum and a join, so ids with
    many edges are combined before the shuffle.
    """
    edges = cut(edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                .where("low < high").distinct())
    state = None
    while True:
        both = edges.select(F.col("low").alias("u"), F.col("high").alias("v")).union(edges.select("high", "low"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (edges.select(F.col("low").alias("u"), F.col("high").alias("v")).join(least, "u")
                 .select(F.col("m").alias("low"), F.col("v").alias("high")).where("low < high").distinct())
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = (large.join(least, "high").select(F.explode(F.array(
            F.struct(F.col("m").alias("low"), F.col("low").alias("high")), F.struct(F.col("m").alias("low"), "high")
        )).alias("e")).select("e.low", "e.high").where("low < high").distinct())
        edges = cut(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
