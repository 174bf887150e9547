"""Reports on what deliveries hold and change, on archives made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

from berthlake.contracts import CONTRACTS
from berthlake.operators.facts import cargo_fact_frame
from berthlake.plans import lake_jobs, lineage_jobs
from berthlake.sources import archives, lake
from berthlake.sources.tables import read_table
from test_archives import archives_df, made_up_archive

FIRST = "IDCarga;Rio;Obs\n1;A;x\n1;A;y\n2;B;\n"
SECOND = "rio;ValorMovimentado;IDCarga\nA;5;1\nC;6;3\nC;6;3\n"


def deliveries(spark):
    return archives_df(spark, [(1, 2020, made_up_archive({"2020Carga_Rio.txt": FIRST, "2020Carga.txt": "IDCarga\n1\n"})),
                               (2, 2021, made_up_archive({"2020Carga_Rio.txt": SECOND})),
                               (3, 2022, made_up_archive({"2020Carga_Rio.txt": SECOND, "2021Carga_Rio.txt": "IDCarga;;Rio\n"}))])


def test_changes_of_each_new_download(spark):
    found = sorted(map(tuple, archives.revision_diff(deliveries(spark)).collect()))
    # Shared columns are the id and the river: (1, A) twice and (2, B) became (1, A) and twice (3, C).
    assert found == [("Carga_Rio", "2020Carga_Rio", 1, 2, 1, 2, 2, ["Obs"], ["ValorMovimentado"]),
                     ("Carga_Rio", "2020Carga_Rio", 2, 3, 3, 0, 0, [], [])]


def test_landed_columns(spark, tmp_path):
    root = str(tmp_path / "lake")
    landed = lake_jobs.land_archives(deliveries(spark), root, str(tmp_path / "staging"))
    found = {(r.batch, r.position): tuple(r)[4:] for r in lake_jobs.landing_dictionary(landed, root).collect()}
    assert found == {
        ("2020Carga", 0): ("IDCarga", 1, 1, 1, "1", "1"),
        ("2020Carga_Rio", 0): ("rio", 3, 3, 2, "A", "C"), ("2020Carga_Rio", 1): ("ValorMovimentado", 3, 3, 2, "5", "6"),
        ("2020Carga_Rio", 2): ("IDCarga", 3, 3, 2, "1", "3"),
        **{("2021Carga_Rio", i): (name, 0, 0, 0, None, None) for i, name in enumerate(("IDCarga", "_c1", "Rio"))}}
    drift = {r.column_name: tuple(r)[2:] for r in lake_jobs.schema_drift_report(spark, root).where("table_name = 'Carga_Rio'").collect()}
    both = ["2020Carga_Rio", "2021Carga_Rio"]
    assert drift == {"IDCarga": (True, both, []), "Rio": (True, both[1:], both[:1]), "rio": (False, both[:1], both[1:]),
                     "ValorMovimentado": (True, both[:1], both[1:]), "_c1": (False, both[1:], both[:1])}


def test_versions_of_a_row(spark):
    # Made-up editions of one batch: a row that changes its copies, one that leaves and returns, one that stays.
    editions = ["1;A\n1;A\n2;B\n3;C\n", "1;A\n1;A\n3;C\n", "1;A\n2;B\n3;C\n"]
    downloads = archives_df(spark, [(i, 2019 + i, made_up_archive({"2020Carga_Rio.txt": "IDCarga;RIO\n" + text}))
                                    for i, text in enumerate(editions, 1)])
    found = sorted(tuple(r)[:3] + tuple(r)[4:] for r in lineage_jobs.row_versions(downloads, "Carga_Rio").collect())
    batch = "2020Carga_Rio"
    key = lambda r: tuple((x is None, x or 0) if not isinstance(x, str) else (False, x) for x in r)
    assert sorted(found, key=key) == sorted([(batch, "1", "A", 2, 1, 3), (batch, "1", "A", 1, 3, None), (batch, "2", "B", 1, 1, 2),
                                             (batch, "2", "B", 1, 3, None), (batch, "3", "C", 1, 1, None)], key=key)


def test_versions_give_back_every_edition(spark, sf0001):
    downloads = read_table(spark, sf0001, "archive_deliveries")
    columns = CONTRACTS["Carga"].columns
    names = [name for _, name in columns]
    history = lineage_jobs.row_versions(downloads, "Carga").checkpoint()
    members = archives.routed_members(downloads).where("table_name = 'Carga'").checkpoint()
    rows = archives.named_rows(members, columns).checkpoint()
    for batch, group in _by_batch(members).items():
        for i, edition in enumerate(group):
            place = lambda c: F.coalesce(F.array_position(F.lit(group), F.col(c)), F.lit(len(group) + 1))
            covering = history.where((F.col("batch") == batch) & (place("added_by") <= i + 1) & (place("replaced_by") > i + 1))
            again = covering.select(*names, F.explode(F.expr("sequence(1, copies)"))).select(*names)
            own = rows.where((F.col("archive_id") == edition) & (F.col("batch") == batch)).select(*names)
            assert own.count() > 0 and again.exceptAll(own).isEmpty() and own.exceptAll(again).isEmpty()


def _by_batch(members):
    found = {}
    for r in members.orderBy("fetched_at", "archive_id").collect():
        found.setdefault(r.batch, []).append(r.archive_id)
    return found


def test_sources_of_the_cargo_fact(spark, sf0001, tmp_path):
    staged = archives.located_archives(read_table(spark, sf0001, "archives"))
    found = lineage_jobs.fact_provenance(staged).checkpoint()
    assert found.count() == found.select(found.columns[3:]).distinct().count() > 0
    root, tables = str(tmp_path / "lake"), ("Carga", "Atracacao", "Carga_Conteinerizada")
    lake_jobs.land_archives(staged, root, str(tmp_path / "staging"), set(tables))
    lake_jobs.build_trusted(spark, root, set(tables))
    fact = cargo_fact_frame(*[lake.read_trusted(spark, root, t, CONTRACTS[t].schema()) for t in tables])
    rounded = lambda df: Counter((r[0], r[1], None if r[2] is None else f"{r[2]:.6g}")
                                 for r in df.select("id_carga", "cd_mercadoria", "peso_liquido_da_carga").collect())
    assert rounded(found) == rounded(fact)
