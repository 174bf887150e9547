"""Exact percentiles against numpy, over values made up for the test."""

import random

import numpy as np

from berthlake.operators.stats import exact_percentiles


def test_percentiles_match_numpy(spark):
    pick = random.Random(3)
    groups = {
        "wide": [pick.lognormvariate(2, 3) for _ in range(3000)],
        "signed": [pick.gauss(0, 5) for _ in range(500)] + [0.0, -0.0],
        "ties": [1.5] * 40 + [2.5] * 41,
        "single": [7.0],
        "pair": [1.0, 2.0],
        None: [3.0, 9.0, 4.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("wide", None), ("empty", None)]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v double")
    fractions = {"low": 0.25, "mid": 0.5, "high": 0.99, "top": 1.0}
    found = {r.g: tuple(r)[1:] for r in exact_percentiles(df, ["g"], "v", fractions).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        np.testing.assert_allclose(found[g], np.quantile(values, list(fractions.values())), rtol=1e-12, atol=1e-12)


def test_whole_numbers_and_no_rows(spark):
    df = spark.range(101).selectExpr("1 as g", "id as v")
    assert exact_percentiles(df, ["g"], "v", {"mid": 0.5}).collect() == [(1, 50.0)]
    assert exact_percentiles(df.where("v < 0"), ["g"], "v", {"mid": 0.5}).collect() == []
