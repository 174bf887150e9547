"""Port-call reports and commodity weights on small made-up rows with expected results."""

from datetime import date

from berthlake.operators import calls, facts
from berthlake.plans.refresh import complete_years


def test_queue_counts_touching_waits_apart_and_goes_on_overnight(spark):
    rows = [("P", "1", "01/01/2024 22:00:00", "02/01/2024 03:00:00"), ("P", "1", "01/01/2024 22:00:00", "02/01/2024 03:00:00"),
            ("P", "2", "02/01/2024 03:00:00", "02/01/2024 04:00:00"), ("P", "3", "n/a", "02/01/2024 04:00:00")]
    df = spark.createDataFrame(rows, "porto_atracacao string, id_atracacao string, data_chegada string, data_atracacao string")
    assert sorted(map(tuple, calls.port_queue_daily(df).collect())) == [
        ("P", date(2024, 1, 1), 1, 1, 2.0), ("P", date(2024, 1, 2), 2, 1, 4.0)]


def test_mixed_cargo_weighs_apart(spark):
    rows = [("a", "1", 5.0), ("a", "1", 5.0), ("a", "2", 7.0), ("b", "2", 7.0), (None, "3", None)]
    df = spark.createDataFrame([(c, i, w, "2024", "jan", "Conteinerizada") for c, i, w in rows] + [("a", "4", 9.0, "2024", "jan", "Solta")],
                               "cd_mercadoria string, id_carga string, peso_liquido_da_carga double, ano string, mes string, "
                               "carga_geral_acondicionamento string")
    got = {r.cd_mercadoria: tuple(r)[3:] for r in calls.commodity_month_weights(df).collect()}
    assert got == {"a": (2, 5.0, 7.0), "b": (1, 0.0, 7.0), None: (1, 0.0, 0.0)}


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_region_counts_each_call_and_duration_once(spark):
    """Call 1 has rows in two states and two waits; only such calls are searched for repeats."""
    berthings = spark.createDataFrame([(i, s, "SE", "2024", "jan", *[None] * 5) for i, s in (("1", "SP"), ("1", "RJ"), ("2", "SP"), ("2", "SP"))],
                                      ", ".join(f"{c} string" for c in ["id_atracacao", "sguf", "regiao_geografica", "ano", "mes", *facts.MILESTONES]))
    times = spark.createDataFrame([(i, *[w if d == "tespera_atracacao" else "1" for d in facts.DURATIONS]) for i, w in (("1", "2"), ("1", "4"), ("2", "6"))],
                                  ", ".join(f"{c} string" for c in ["id_atracacao", *facts.DURATIONS]))
    report = calls.regional_call_report(berthings, times)
    assert {(r.level, r.place): (r.calls, r.mean_wait_hours, r.mean_berthed_hours) for r in report.collect()} == {
        ("state", "SP"): (2, 4.0, 1.0), ("state", "RJ"): (1, 3.0, 1.0), ("region", "SE"): (2, 4.0, 1.0), ("country", "all"): (2, 4.0, 1.0)}
    assert "Filter NOT (" in optimized(report)


def test_wait_of_several_days_meets_each_stay_once(spark):
    """Calls a and b overlap in the berth while w waits for three days; rows aren't kept apart by day."""
    rows = [("w", "B", "01/01/2024 12:00:00", "04/01/2024 12:00:00", "05/01/2024 00:00:00"),
            ("a", "B", None, "31/12/2023 00:00:00", "03/01/2024 00:00:00"), ("b", "B", None, "02/01/2024 00:00:00", "03/01/2024 12:00:00"),
            ("b", "B", None, "04/01/2024 00:00:00", "04/01/2024 06:00:00"), ("c", "C", None, "01/01/2024 00:00:00", "05/01/2024 00:00:00")]
    df = spark.createDataFrame(rows, "id_atracacao string, id_berco string, data_chegada string, data_atracacao string, data_desatracacao string")
    causes = calls.berth_wait_causes(df)
    assert [tuple(r)[:2] + tuple(r)[4:] for r in causes.collect()] == [("w", "B", 72.0, 54.0, 18.0, 2)]
    windows = [line for line in optimized(causes).splitlines() if "Window [" in line]
    assert windows and not any("day#" in line for line in windows)


def test_years_before_a_date():
    assert complete_years("2025-03-01") == [2024, 2023, 2022]
