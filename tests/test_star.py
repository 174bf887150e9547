"""The star schema: facts come back from it whole, and members keep their keys."""

from pyspark.sql import functions as F

from berthlake.operators.facts import berthing_fact_frame, cargo_fact_frame
from berthlake.plans import star_jobs
from berthlake.plans.facts_jobs import BERTHING_FACT, CARGO_FACT
from berthlake.sources.tables import read_table
from berthlake.sources.versions import require_version


def test_facts_come_back_and_keys_last(spark, sf0001, tmp_path):
    t = lambda name: read_table(spark, sf0001, name)
    facts = {BERTHING_FACT: berthing_fact_frame(t("berthings"), t("berthing_times")).checkpoint(),
             CARGO_FACT: cargo_fact_frame(t("cargo_moves"), t("berthings"), t("container_lines")).checkpoint()}
    root = str(tmp_path)
    some = {name: df.where("porto_atracacao > 'M'") for name, df in facts.items()}
    keys = lambda found: {tuple(r)[:3]: r.member_key for r in found.collect()}
    before = keys(star_jobs.write_star_schema(some, root))
    after = star_jobs.write_star_schema(facts, root).checkpoint()
    assert 0 < len(before) < after.count() and before.items() <= keys(after).items()
    assert after.groupBy("dimension", "member_key").count().where("count > 1 OR member_key IS NULL").isEmpty()
    for name, fact in facts.items():
        back = spark.read.parquet(require_version(spark, star_jobs.star_path(root, name)).path)
        for dimension in star_jobs.FACT_DIMENSIONS[name]:
            first, second = star_jobs.DIMENSIONS[dimension]
            assert not {first, second} & set(back.columns)
            members = after.where(F.col("dimension") == dimension).select(
                F.col("member_key").alias(f"{dimension}_key"), F.col("first_value").alias(first), F.col("second_value").alias(second))
            back = back.join(members, f"{dimension}_key")
        back = back.select(*fact.columns)
        assert back.exceptAll(fact).isEmpty() and fact.exceptAll(back).isEmpty()


def test_members_that_want_the_same_key(spark):
    values = [(None, None), (None, "a"), ("a", None), ("a", "b"), ("ab", ""), ("", "ab"), ("a", "b")]
    known = spark.createDataFrame([("old", "one", 1)], star_jobs.MEMBER_SCHEMA)
    found = star_jobs.add_members(known, spark.createDataFrame(values, "first_value string, second_value string"),
                                  lambda attempt: F.lit(attempt).cast("long")).collect()
    assert sorted(r.member_key for r in found) == list(range(7))
    assert {tuple(r)[:2] for r in found} == {*values, ("old", "one")}
    assert [r.member_key for r in found if r.first_value == "old"] == [1]
