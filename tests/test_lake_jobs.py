"""Trusted tables, quarantine and year refresh, against plain Python over the same rows."""

import csv
import io
import os
import zipfile
from collections import Counter

import pytest

from berthlake.contracts import CONTRACTS
from berthlake.operators import facts
from berthlake.plans import facts_jobs, lake_jobs, quality_jobs, queries
from berthlake.sources import lake
from berthlake.sources.tables import read_table
from conftest import assert_same_rows


def published_rows(spark, tables_dir):
    """Rows of each table as its contract names them, from the latest download of each member."""
    latest = {}
    for r in sorted(spark.read.parquet(f"{tables_dir}/archives.parquet").collect(), key=lambda r: (r.fetched_at, r.archive_id)):
        with zipfile.ZipFile(io.BytesIO(r.content)) as zf:
            latest |= {m: zf.read(m).decode("utf-8-sig") for m in zf.namelist() if m.endswith(".txt")}
    tables = {name: Counter() for name in CONTRACTS}
    for member, text in latest.items():
        header, *rows = csv.reader([line for line in text.splitlines() if line.strip()], delimiter=";")
        table = member[4:-4]
        at = {h.lower(): i for i, h in enumerate(header)}
        places = [at.get(h.lower()) for h in CONTRACTS[table].headers]
        tables[table].update(tuple(row[i] or None if i is not None and i < len(row) else None for i in places) for row in rows)
    return tables


def test_every_trusted_table(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    lake_jobs.land_archives(read_table(spark, sf0001, "archives"), root, str(tmp_path / "staging"))
    lake_jobs.build_trusted(spark, root)
    for table, wanted in published_rows(spark, sf0001).items():
        found = lake.read_trusted(spark, root, table, CONTRACTS[table].schema())
        assert found.columns == list(CONTRACTS[table].names)
        assert Counter(map(tuple, found.collect())) == wanted, table
    os.remove(f"{lake.trusted_versions(spark, root)['Carga'].path.removeprefix('file:')}/_version.json")
    with pytest.raises(FileNotFoundError):
        lake.read_trusted(spark, root, "Carga", CONTRACTS["Carga"].schema())


def test_quarantine_gives_every_reason(spark, sf0001, tmp_path):
    """Cargo rows changed for the test, so that each reason occurs."""
    berthings = read_table(spark, sf0001, "berthings")
    some = read_table(spark, sf0001, "cargo_moves").where("id_atracacao = '10000000'").limit(1).drop(
        "id_carga", "id_atracacao", "carga_geral_acondicionamento", "vl_peso_carga_bruta")
    cases = [("1", "10000000", "Conteinerizada", "1,5", []), ("1", "10000000", "Conteinerizada", "1,5", []),
             ("2", None, "Solta", "2", ["null_berthing"]), ("3", "no such", None, None, ["unknown_berthing"]),
             ("4", "10000000", "conteinerizada ", "n/a", ["bad_weight", "packaging_variant"])]
    changed = spark.createDataFrame([c[:4] for c in cases], "id_carga string, id_atracacao string, "
                                    "carga_geral_acondicionamento string, vl_peso_carga_bruta string")
    root = str(tmp_path / "split")
    found = quality_jobs.quarantine_cargo(changed.crossJoin(some), berthings, root).collect()
    assert sorted(map(tuple, found)) == sorted((c[0], c[4], not c[4]) for c in cases)
    assert spark.read.parquet(f"{root}/cargo_accepted").count() == 2


def test_year_refresh_replaces_only_that_year(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    b, t, c, lines = (read_table(spark, sf0001, x) for x in ("berthings", "berthing_times", "cargo_moves", "container_lines"))
    facts_jobs.write_berthing_fact(b, t, root)
    facts_jobs.write_cargo_fact(c, b, lines, root)
    counts = lambda: {tuple(r)[:3]: r.row_count for r in facts_jobs.partition_counts(spark, root).collect()}
    before = counts()
    kept = b.where("not (ano = '2024' and mes = 'jan') and not ano = '2023'")  # 2023 isn't refreshed and so stays
    facts_jobs.refresh_fact_years(kept, t, c, lines, root, ["2024"])
    after = counts()
    assert {k: n for k, n in before.items() if k[1] != "2024"} == {k: n for k, n in after.items() if k[1] != "2024"}
    wanted = {("atracacao_fato", r.ano, r.mes): r["count"] for r in
              facts.berthing_fact_frame(kept, t).where("ano = '2024'").groupBy("ano", "mes").count().collect()}
    assert {k: n for k, n in after.items() if k[0] == "atracacao_fato" and k[1] == "2024"} == wanted


def test_commodity_rule(spark, sf0001):
    rows = queries.cargo_commodity_weight(spark, sf0001)
    fact = queries.cargo_fact_rows(spark, sf0001)
    columns = ["id_carga", "cd_mercadoria", "peso_liquido_da_carga"]
    assert_same_rows(rows.select(*columns).collect(), fact.select(*columns).collect())
    assert {r.rule for r in rows.select("rule").distinct().collect()} == {"own", "container_lines", "container_no_lines"}
