"""Sampled and approximate reports against their exact counterparts."""

import math

from pyspark.sql import functions as F

from berthlake.operators import tonnage
from berthlake.operators.times import wait_pairs
from berthlake.plans import queries


def test_sample_estimate_rows_exact_and_sizes_plausible(spark, sf001):
    est = queries.tonnage_sample_estimate(spark, sf001)
    cargo = spark.read.parquet(f"{sf001}/cargo_moves.parquet")
    berthings = spark.read.parquet(f"{sf001}/berthings.parquet")
    exact = (tonnage.tonnage_base(cargo, berthings, []).groupBy("porto_atracacao", "year")
             .agg(F.count(F.lit(1)).alias("rows")))
    joined = est.join(exact, ["porto_atracacao", "year"], "full").collect()
    assert all(r.rows is not None and r.sampled_rows is not None for r in joined)
    for r in joined:
        sd = math.sqrt(r.rows * 0.1 * 0.9) or 1.0
        assert abs(r.sampled_rows - 0.1 * r.rows) <= 5 * sd


def test_distinct_vessels_approx_close_to_exact(spark, sf001):
    approx = queries.distinct_vessels_approx(spark, sf001)
    b = spark.read.parquet(f"{sf001}/berthings.parquet")
    from berthlake.functions import month_number, to_int
    exact = (b.select("porto_atracacao", F.trim("numero_do_imo").alias("v"), to_int("ano").alias("year"),
                      month_number("mes").alias("month"))
             .where("year is not null and month is not null")
             .groupBy("porto_atracacao", "year", "month").agg(F.countDistinct("v").alias("n")))
    rows = approx.join(exact, ["porto_atracacao", "year", "month"], "full").collect()
    assert all(r.n is not None and r.approx_vessels is not None for r in rows)
    for r in rows:
        assert abs(r.approx_vessels - r.n) <= max(0.15 * r.n, 0) + (0 if r.n == 0 else 1e-9) or r.n == 0
        if r.n == 0:
            assert r.approx_vessels == 0


def test_wait_quantiles_within_rank_tolerance(spark, sf001):
    b = spark.read.parquet(f"{sf001}/berthings.parquet")
    t = spark.read.parquet(f"{sf001}/berthing_times.parquet")
    values = {}
    for r in wait_pairs(b, t).collect():
        values.setdefault((r.porto_atracacao, r.year), []).append(r.wait)
    for r in queries.wait_time_quantiles_approx(spark, sf001).collect():
        vals = sorted(values[(r.porto_atracacao, r.year)])
        n = len(vals)
        assert r.calls == n
        for p, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
