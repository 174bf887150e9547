"""Parsing helpers on hand-built values, in both ANSI modes."""

import datetime

import pytest
from pyspark.sql import functions as F

from berthlake.functions import month_number, occupancy_day, parse_duration, parse_timestamp, parse_weight


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", old)


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


def test_weights(spark, ansi):
    assert one(spark, parse_weight, "12,5") == 12.5
    assert one(spark, parse_weight, ",5") == 0.5
    assert one(spark, parse_weight, "1,5E-2") == 0.015
    assert one(spark, parse_weight, "  7,25 ") == 7.25
    assert one(spark, parse_weight, "12.5") == 12.5
    for bad in ["1.234,56", "", "x", "-", "n/a", None]:
        assert one(spark, parse_weight, bad) is None


def test_durations_round_as_float(spark, ansi):
    assert one(spark, parse_duration, "2,0625") == pytest.approx(2.063, abs=1e-6)
    assert one(spark, parse_duration, "-2,0625") == pytest.approx(-2.063, abs=1e-6)
    assert one(spark, parse_duration, "1,0005") == 1.0
    assert one(spark, parse_duration, "n/a") is None


def test_timestamps_exact_form_only(spark, ansi):
    assert one(spark, parse_timestamp, "05/03/2023 14:07:09") == datetime.datetime(2023, 3, 5, 14, 7, 9)
    for bad in ["31/02/2023 00:00:00", "05/03/2023", "5/3/2023 14:07:09", "2023-03-05 14:07:09", "n/a", None,
                "24/01/2023 24:00:00"]:
        assert one(spark, parse_timestamp, bad) is None


def test_timestamps_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        v = spark.createDataFrame([("04/11/2018 00:30:00",)], "v string").select(
            F.unix_timestamp(parse_timestamp(F.col("v"))).alias("u")).first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert v == 1541291400


def test_months_and_days(spark):
    assert one(spark, month_number, "dez") == 12
    assert one(spark, month_number, "Dez") is None
    df = spark.createDataFrame([("29", "2", "2024"), ("29", "2", "2023"), ("x", "1", "2023")], "d string, m string, y string")
    got = [r.r for r in df.select(occupancy_day("d", "m", "y").alias("r")).collect()]
    assert got == [datetime.date(2024, 2, 29), None, None]
