"""Facts and their steps: reference SQL at scale, and small hand-built cases."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from berthlake.operators import facts
from berthlake.plans import queries
from berthlake.reference_sql import reference_sql
from conftest import assert_same_rows, duck

CARGO_COLS = ["id_carga", "id_atracacao", "cd_mercadoria", "carga_geral_acondicionamento", "vl_peso_carga_bruta"]


def test_cargo_fact_matches_reference_sql(spark, sf001):
    df = queries.cargo_fact(spark, sf001)
    assert len(df.columns) == 34
    expected = duck(sf001).execute(reference_sql("cargo_fact")).fetchall()
    assert_same_rows(df.collect(), expected)


def test_berthing_fact_matches_reference_sql(spark, sf001):
    df = queries.berthing_fact(spark, sf001)
    assert len(df.columns) == 34
    expected = duck(sf001).execute(reference_sql("berthing_fact")).fetchall()
    assert_same_rows(df.collect(), expected, digits=3)


def test_cargo_rules_on_built_rows(spark):
    # Berthing 1 once, berthing 2 twice, berthing 9 missing.
    berthings = spark.createDataFrame(
        [("1", "2023", "jan", "P", "SP"), ("2", "2023", "fev", "P", "SP"), ("2", "2023", "fev", "P", "SP")],
        "id_atracacao string, ano string, mes string, porto_atracacao string, sguf string")
    cargo = spark.createDataFrame([
        ("10", "1", "OWN", "Conteinerizada", "100,5"), ("11", "1", "OWN", "Conteinerizada", "100,5"),
        ("12", "1", "OWN", "Solta", "100,5"), ("13", "1", "OWN", None, "100,5"),
        ("14", "9", "OWN", "Conteinerizada", "100,5"), ("15", "2", "OWN", "Conteinerizada", "100,5"),
        ("16", "1", "OWN", "conteinerizada", "100,5"), (None, "1", "OWN", "Conteinerizada", "100,5")],
        ", ".join(f"{c} string" for c in CARGO_COLS))
    lines = spark.createDataFrame([
        ("10", "10,5", "A"), ("10", "20,25", "B"), ("13", "1", "A"), ("13", "2", "B"), ("14", "5", "A"),
        ("14", "x", "B"), ("15", "4", "A"), ("16", "4", "A"), (None, "7", "A")],
        "id_carga string, vl_peso_carga_conteinerizada string, cd_mercadoria_conteinerizada string")
    rows = facts.cargo_fact_frame(cargo, berthings, lines).select(
        "id_carga", "cd_mercadoria", "peso_liquido_da_carga", "ano").collect()
    got = sorted((r.id_carga or "", r.cd_mercadoria or "", r.peso_liquido_da_carga, r.ano) for r in rows)
    expected = sorted([
        ("10", "A", 30.75, "2023"), ("10", "B", 30.75, "2023"), ("11", "", None, "2023"),
        ("12", "OWN", 100.5, "2023"), ("13", "OWN", 100.5, "2023"), ("13", "OWN", 100.5, "2023"),
        ("14", "A", 5.0, None), ("14", "B", 5.0, None), ("15", "A", 8.0, "2023"), ("15", "A", 8.0, "2023"),
        ("16", "OWN", 100.5, "2023"), ("", "", None, "2023")])
    assert got == expected


def test_container_weight_sum_equals_join_then_group(spark, sf001):
    cargo = spark.read.parquet(f"{sf001}/cargo_moves.parquet")
    berthings = spark.read.parquet(f"{sf001}/berthings.parquet")
    lines = spark.read.parquet(f"{sf001}/container_lines.parquet")
    j3 = facts.join_cargo_containers(facts.join_cargo_berthing(cargo, berthings), lines)
    from berthlake.functions import parse_weight
    from pyspark.sql import functions as F
    brute = (j3.where(F.col("id_carga").isNotNull()).groupBy("id_carga")
             .agg(F.sum(parse_weight("vl_peso_carga_conteinerizada")).alias("s")))
    fast = queries.container_weight_sum(spark, sf001)
    assert_same_rows(fast.collect(), brute.collect())


def test_fact_rewrite_drops_stale_partitions(spark, tmp_path):
    from berthlake.sources.lake import read_written_fact, write_fact
    path = str(tmp_path / "fact")
    write_fact(spark.createDataFrame([Row(x=1, ano="2023", mes="jan"), Row(x=2, ano="2024", mes="fev")]), path)
    last = spark.createDataFrame([Row(x=3, ano="2024", mes="fev")])
    write_fact(last, path)
    back = read_written_fact(spark, path, last.schema).collect()
    assert [r.x for r in back] == [3]


def test_cargo_fact_with_half_of_all_rows_under_one_id(spark, sf0001):
    """Half of the cargo gets one id and a tenth none: rows as by definition, and no step that needs an id in one task."""
    from berthlake.functions import parse_weight
    from berthlake.operators.facts import attach_group_total, cargo_fact_frame, join_cargo_berthing, join_cargo_containers
    from berthlake.sources.tables import read_table

    cargo, berthings, lines = (read_table(spark, sf0001, t) for t in ("cargo_moves", "berthings", "container_lines"))
    share = F.pmod(F.xxhash64("id_carga"), F.lit(10))
    cargo = cargo.withColumn("id_carga", F.when(share < 5, "heavy").when(share > 5, F.col("id_carga")))
    lines = lines.union(spark.createDataFrame([("heavy", w, "8") for w in ("1,5", "2,25", "n/a")], lines.select(
        "id_carga", "vl_peso_carga_conteinerizada", "cd_mercadoria_conteinerizada").schema).select(*lines.columns))
    joined = join_cargo_berthing(cargo.select("id_carga", "id_atracacao"), berthings)
    columns = ["id_carga", "id_atracacao", "cd_mercadoria_conteinerizada"]
    totals = (join_cargo_containers(joined, lines).groupBy("id_carga")
              .agg(F.sum(parse_weight("vl_peso_carga_conteinerizada")).alias("soma_peso_conteinerizada")))
    wanted = join_cargo_containers(joined, lines).join(totals.where("id_carga is not null"), "id_carga", "left")
    found = attach_group_total(joined, lines)
    assert_same_rows(found.select(*columns, "soma_peso_conteinerizada").collect(),
                     wanted.select(*columns, "soma_peso_conteinerizada").collect())
    assert "Window" not in cargo_fact_frame(cargo, berthings, lines)._jdf.queryExecution().optimizedPlan().toString()


def test_copied_columns_travel_as_one_text(spark):
    """Texts made up for the test come back unchanged, and no shuffle of a fact to be written has a column for each."""
    texts = [None, "", "null", ' a"b\\,[] ', "x\r\ny\t\x00\x1f", "é😀"]
    columns = [f"c{i}" for i in range(len(texts))]
    strings = lambda names: ", ".join(f"{c} string" for c in names)
    cargo = spark.createDataFrame([("10", "1", "OWN", "Solta", "1,5", *texts), ("11", "9", "OWN", "Conteinerizada", "2", *texts[::-1])],
                                  strings([*CARGO_COLS, *columns]))
    berthings = spark.createDataFrame([("1", "2023", "jan", "P", "SP")], strings(facts.BERTHING_LOOKUP))
    lines = spark.createDataFrame([("11", "4", "A"), ("11", "5", "B")],
                                  strings(["id_carga", "vl_peso_carga_conteinerizada", "cd_mercadoria_conteinerizada"]))
    fact = facts.cargo_fact_frame(cargo, berthings, lines, ("ano", "mes"))
    assert sorted(tuple(r[c] for c in columns) == tuple(texts) for r in fact.collect()) == [False, False, True]
    assert_same_rows(fact.collect(), facts.cargo_fact_frame(cargo, berthings, lines).collect())
    plan = fact._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")[1]
    assert "_folded" in plan.split("\n")[1] and not any(f"{c}#" in plan.split("\n")[1] for c in columns)


def test_combinations_of_traits_travel_as_a_number(spark, sf0001, monkeypatch):
    """The texts that classify a cargo stay out of its shuffles, unless there are too many combinations; rows are the same."""
    from berthlake.sources.tables import read_table

    cargo, berthings, lines = (read_table(spark, sf0001, t) for t in ("cargo_moves", "berthings", "container_lines"))
    cargo = cargo.withColumn("sentido", F.when(F.col("sentido") != "Embarcados", F.col("sentido")))
    wanted = facts.cargo_fact_frame(cargo, berthings, lines).collect()
    for most in (facts.MOST_COMBINATIONS, 1):
        monkeypatch.setattr(facts, "MOST_COMBINATIONS", most)
        fact = facts.cargo_fact_frame(cargo, berthings, lines, ("ano", "mes"))
        assert_same_rows(fact.collect(), wanted)
        plan = fact._jdf.queryExecution().optimizedPlan().toString()
        folded = [line for line in plan.split("\n") if "AS _folded#" in line][-1]
        assert ("tipo_navegacao#" in folded) == (most == 1)


def test_rows_of_some_years_need_no_other_cargo_in_the_joins(spark, sf0001, monkeypatch):
    """One cargo id in several years keeps its whole total, and most cargo of other years never reaches a shuffle."""
    from berthlake.sources.tables import read_table

    cargo, berthings, lines = (read_table(spark, sf0001, t) for t in ("cargo_moves", "berthings", "container_lines"))
    shared = F.when(F.pmod(F.xxhash64("id_carga"), F.lit(10)) > 0, F.col("id_carga")).otherwise("shared")
    cargo = cargo.withColumn("id_carga", shared).checkpoint()
    lines = lines.withColumn("id_carga", shared).where("id_carga != 'shared'").union(
        lines.limit(2).withColumn("id_carga", F.lit("shared"))).checkpoint()
    wanted = facts.cargo_fact_frame(cargo, berthings, lines).where("ano in ('2022', '2024')").collect()
    listed = berthings.where("ano in ('2022', '2024')")
    exact = cargo.join(listed, "id_atracacao", "left_semi").count()
    assert exact <= facts.possibly_among(cargo, listed, "id_atracacao").count() < exact + cargo.count() // 100
    for places in (facts.BITMAP_PLACES, 1 << 5):  # with 32 places, all cargo is let through
        monkeypatch.setattr(facts, "BITMAP_PLACES", places)
        assert_same_rows(facts.cargo_fact_frame(cargo, berthings, lines, ("ano", "mes"), ["2022", "2024"]).collect(), wanted)


def test_folded_columns_take_one_character_between_values(spark):
    """Plain values cost no more than that, and texts made up of the marks themselves come back."""
    rows = [("1", "BRSSZ", "35,050", "0"), ("2", None, "", "\\n"), ("3", "\\", "\t", "\\t"), ("4", "\\b\t\\", "\\\\n", "\t\t"), ("5", "", "", "")]
    folded = facts.fold_columns(spark.createDataFrame(rows, "id string, a string, b string, c string"), ["id"])
    assert {r.id: r._folded for r in folded.collect()}["1"] == "BRSSZ\t35,050\t0"
    assert sorted(tuple(r) for r in facts.unfold_columns(folded, ["a", "b", "c"]).collect()) == rows
