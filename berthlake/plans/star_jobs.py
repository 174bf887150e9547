"""Both facts as a star schema for a reporting database.

Each dimension holds the distinct pairs of values that its two columns take in
the facts, and the facts are written with one key in place of each pair::

    <root>/star/<dimension>/   first_value, second_value, member_key
    <root>/star/<fact>/        the fact with <dimension>_key columns
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthlake.plans.facts_jobs import BERTHING_FACT, CARGO_FACT
from berthlake.session import work_root
from berthlake.sources.versions import current_version, read_version, write_version

DIMENSIONS = {
    "port": ("porto_atracacao", "sguf"),
    "period": ("ano", "mes"),
    "vessel": ("numero_do_imo", "numero_da_capitania"),
    "commodity": ("cd_mercadoria", "natureza_da_carga"),
}
FACT_DIMENSIONS = {BERTHING_FACT: ("port", "period", "vessel"), CARGO_FACT: ("port", "period", "commodity")}
MEMBER_SCHEMA = "first_value string, second_value string, member_key bigint"


def star_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/star/{name}"


def member_hash(attempt: int) -> Column:
    """A key made from a member's values alone; NULL differs from every text."""
    parts = [part for c in ("first_value", "second_value") for part in (F.isnull(c), F.col(c))]
    return F.xxhash64(F.lit(attempt), *parts)


def _same_member(a: DataFrame, b: DataFrame) -> Column:
    return a.first_value.eqNullSafe(b.first_value) & a.second_value.eqNullSafe(b.second_value)


def add_members(known: DataFrame, pairs: DataFrame, key=member_hash) -> DataFrame:
    """``known`` members with their keys as they are, and those of ``pairs`` that are new with keys of their own.

    A new member's key is a hash of its values, so it is the same wherever the
    dimension is built first. Where two members want one key, the known or
    smaller one has it and the other tries the next hash.
    """
    work_root(pairs.sparkSession)
    new = pairs.distinct().join(known, _same_member(pairs, known), "left_anti").checkpoint()
    attempt = 0
    while not new.isEmpty():
        tried = new.withColumn("member_key", key(attempt))
        values = F.struct(F.isnotnull("first_value"), "first_value", F.isnotnull("second_value"), "second_value")
        first = tried.groupBy("member_key").agg(F.min(values).alias("v")).select(
            F.col("v.first_value").alias("first_value"), F.col("v.second_value").alias("second_value"), "member_key")
        added = first.join(known, "member_key", "left_anti").select("first_value", "second_value", "member_key").checkpoint()
        new = new.join(added, _same_member(new, added), "left_anti").checkpoint()
        known = known.unionByName(added).checkpoint()
        attempt += 1
    return known


def with_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The fact with ``<dimension>_key`` in place of each dimension's pair of columns."""
    for name, members in dimensions.items():
        first, second = DIMENSIONS[name]
        keys = members.select(F.col("first_value").alias("_first"), F.col("second_value").alias("_second"),
                              F.col("member_key").alias(f"{name}_key"))
        fact = (fact.join(keys, F.col(first).eqNullSafe(F.col("_first")) & F.col(second).eqNullSafe(F.col("_second")), "left")
                .drop("_first", "_second", first, second))
    return fact


def write_star_schema(facts: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the dimensions and both facts, given by name; returns each member with its rows in either fact.

    Members written by an earlier run under ``root`` stay and keep their keys,
    whether or not the facts still hold them.
    """
    spark = next(iter(facts.values())).sparkSession
    dimensions = {}
    for name, columns in DIMENSIONS.items():
        pairs = reduce(DataFrame.union, [facts[f].select(*columns).distinct() for f, used in FACT_DIMENSIONS.items() if name in used])
        before = current_version(spark, star_path(root, name))
        known = (read_version(spark, before, spark.createDataFrame([], MEMBER_SCHEMA).schema) if before
                 else spark.createDataFrame([], MEMBER_SCHEMA))
        members = add_members(known, pairs.toDF("first_value", "second_value"))
        dimensions[name] = read_version(spark, write_version(members, star_path(root, name)), members.schema)
    counts = []
    for fact, used in FACT_DIMENSIONS.items():
        keyed = with_keys(facts[fact], {name: dimensions[name] for name in used})
        stored = read_version(spark, write_version(keyed, star_path(root, fact)), keyed.schema)
        for name in used:
            counts.append(stored.groupBy(F.lit(name).alias("dimension"), F.col(f"{name}_key").alias("member_key")).agg(
                *[(F.count(F.lit(1)) if f == fact else F.lit(0).cast("long")).alias(f) for f in FACT_DIMENSIONS]))
    rows = reduce(DataFrame.union, counts).groupBy("dimension", "member_key").agg(*[F.sum(f).alias(f) for f in FACT_DIMENSIONS])
    members = reduce(DataFrame.union, [df.select(F.lit(name).alias("dimension"), "first_value", "second_value", "member_key")
                                       for name, df in dimensions.items()])
    return members.join(rows, ["dimension", "member_key"], "left").select(
        "dimension", "first_value", "second_value", "member_key",
        *[F.coalesce(f, F.lit(0)).alias(c) for f, c in ((BERTHING_FACT, "berthing_rows"), (CARGO_FACT, "cargo_rows"))])
