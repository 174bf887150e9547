"""Deliveries checked before they change the lake, on archives made up for the test."""

from berthlake.contracts import CONTRACTS
from berthlake.plans import gated_jobs, lake_jobs
from berthlake.sources import lake
from berthlake.sources.versions import read_version
from test_archives import archives_df, made_up_archive


def member(table, *rows, without=()):
    headers = [h for h in CONTRACTS[table].headers if h not in without]
    return "\n".join([";".join(headers), *[";".join([row] + ["1"] * (len(headers) - 1)) for row in rows]])


def test_deliveries_are_published_whole_or_held_back(spark, tmp_path):
    first = {"2020Carga.txt": member("Carga", "1", "2"), "2020Atracacao.txt": member("Atracacao", "1")}
    last = {"2020Carga.txt": member("Carga", "1", "2", "3"), "2020TemposAtracacao.txt": member("TemposAtracacao", "1", "1"),
            "2020Carga_Conteinerizada.txt": member("Carga_Conteinerizada", "7")}
    contents = [
        made_up_archive(first), b"not an archive", made_up_archive({"../2020Carga.txt": member("Carga")}),
        made_up_archive({"2020Carga_Rio.txt": member("Carga_Rio", "1", without=["Rio"]), "2020Navio.txt": "A\n1"}),
        # Berthings alone may lack a header that an earlier batch has.
        made_up_archive({"2021Atracacao.txt": member("Atracacao", "9", without=["Terminal"])}), made_up_archive(last)]
    deliveries = archives_df(spark, [(i, 2015 + i, content) for i, content in enumerate(contents, 1)])
    root = str(tmp_path / "lake")
    found = gated_jobs.gated_refresh(deliveries.where("archive_id < 6"), root, str(tmp_path / "staging"))
    assert sorted(map(tuple, found.collect())) == [
        (1, True, [], 0, 0), (2, False, ["unreadable"], 0, 0), (3, False, ["unreadable"], 0, 0),
        (4, False, ["missing:Carga_Rio.Rio", "unknown_table:Navio"], 0, 0), (5, True, [], 0, 0)]
    seen = gated_jobs.released(spark, root)
    assert {n for n in seen if n.startswith("trusted")} == {"trusted/Carga", "trusted/Atracacao"}

    # Landed but not yet released: readers still see the release before.
    lake_jobs.land_archives(deliveries.where("archive_id = 6"), root, str(tmp_path / "other"))
    assert gated_jobs.released(spark, root) == seen
    found = gated_jobs.gated_refresh(deliveries, root, str(tmp_path / "staging"))
    assert [tuple(r) for r in found.where("archive_id = 6").collect()] == [(6, True, [], 3, 3)]

    alone = str(tmp_path / "alone")
    lake_jobs.land_archives(deliveries.where("archive_id IN (1, 5, 6)"), alone, str(tmp_path / "third"))
    lake_jobs.build_trusted(spark, alone)
    now = gated_jobs.released(spark, root)
    assert {"business/atracacao_fato", "business/carga_fato"} < now.keys()
    for table, version in lake.trusted_versions(spark, alone).items():
        a, b = read_version(spark, version), read_version(spark, now[f"trusted/{table}"])
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
