"""Archive unpacking and landing, checked against a plain-Python reading of the same ZIPs."""

import csv
import datetime
import io
import zipfile

import pytest

from berthlake.contracts import CONTRACTS
from berthlake.plans import lake_jobs
from berthlake.plans import queries
from berthlake.sources import archives as A
from berthlake.sources import lake


def python_members(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/archives.parquet").select("archive_id", "content").collect()
    for r in rows:
        with zipfile.ZipFile(io.BytesIO(r.content)) as zf:
            for info in zf.infolist():
                yield r.archive_id, info.filename, zf.read(info.filename)


def test_lines_match_python_split(spark, sf001):
    expected = []
    for aid, name, data in python_members(spark, sf001):
        if name.endswith(".txt"):
            for i, line in enumerate(data.decode("utf-8").splitlines(), start=1):
                expected.append((aid, name, i, line))
    got = [tuple(r) for r in queries.archive_lines(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_delimited_scan_matches_csv_module(spark, sf001):
    expected = []
    for aid, name, data in python_members(spark, sf001):
        if not name.endswith(".txt"):
            continue
        lines = [ln for ln in data.decode("utf-8").splitlines() if ln not in ("", "﻿")]
        header = next(csv.reader([lines[0].lstrip("﻿")], delimiter=";", quotechar='"'))
        header = [h or f"_c{i}" for i, h in enumerate(header)]
        for row_no, line in enumerate(lines[1:], start=1):
            fields = next(csv.reader([line], delimiter=";", quotechar='"'))
            fields = (fields + [None] * len(header))[:len(header)]
            for col, val in zip(header, fields):
                expected.append((aid, name, row_no, col, val if val != "" else None))
    got = [tuple(r) for r in queries.delimited_scan(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_members_and_routing(spark, sf001):
    members = queries.archive_members(spark, sf001).collect()
    assert any(m.member.endswith(".TXT") and not m.landed for m in members)
    assert any(m.member.endswith(".pdf") and not m.landed for m in members)
    routes = queries.member_routing(spark, sf001).collect()
    for r in routes:
        assert r.batch == r.member[:-4]
        assert not r.table_name[:1].isdigit()
    # The two downloads of one year: only the later one keeps its batches.
    by_batch = {}
    for r in routes:
        by_batch.setdefault(r.batch, []).append(r)
    assert any(len(v) == 2 and sum(not x.replaced for x in v) == 1 for v in by_batch.values())


def test_year_window(spark, sf001):
    rows = queries.year_window(spark, sf001).collect()
    assert {r.year for r in rows} <= {2022, 2023, 2024}
    assert all(r.rank_in_window == 2025 - r.year for r in rows)


def made_up_archive(members: dict) -> bytes:
    # Made-up archive content for the test.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def archives_df(spark, items):
    return spark.createDataFrame(
        [(i, f"ea/txt/{y}.zip", y, datetime.datetime(y + 1, 2, 1), c) for i, y, c in items],
        "archive_id bigint, archive_path string, year int, fetched_at timestamp, content binary")


def test_landing_rules_and_contract_errors(spark, tmp_path):
    first = made_up_archive({
        "2022Carga_Rio.txt": "﻿IDCarga;Rio;ValorMovimentado\r\n1;\"Rio; A\";\"1,5\"\r\n\r\n2;;\n3;\"x\"\"y\";2;extra\n",
        "2022Carga_Rio.TXT": "ignored",
        "notes.pdf": "ignored",
    })
    second = made_up_archive({"2023Carga_Rio.txt": "ValorMovimentado;IDCarga\n9;4\n"})
    df = archives_df(spark, [(1, 2022, first), (2, 2023, second)])
    root = str(tmp_path / "lake")
    landed = {r.batch: r for r in lake_jobs.land_archives(df, root, str(tmp_path / "staging")).collect()}
    assert set(landed) == {"2022Carga_Rio", "2023Carga_Rio"}
    assert landed["2022Carga_Rio"].row_count == 3
    assert landed["2022Carga_Rio"].column_names == ["IDCarga", "Rio", "ValorMovimentado"]
    batch = lake.read_batch(spark, root, "Carga_Rio", "2022Carga_Rio").collect()
    assert sorted(tuple(r) for r in batch) == sorted([("1", "Rio; A", "1,5"), ("2", None, None), ("3", 'x"y', "2")])
    report = lake_jobs.build_trusted(spark, root).collect()
    assert [(r.table_name, r.row_count, r.column_count) for r in report] == [("Carga_Rio", 4, 3)]
    trusted = lake.read_trusted(spark, root, "Carga_Rio", CONTRACTS["Carga_Rio"].schema()).collect()
    assert ("4", None, "9") in [tuple(r) for r in trusted]

    unknown = made_up_archive({"2022Desconhecida.txt": "A;B\n1;2\n"})
    root2 = str(tmp_path / "lake2")
    lake_jobs.land_archives(archives_df(spark, [(3, 2022, unknown)]), root2, str(tmp_path / "st2"))
    problems = lake_jobs.contract_check(spark, root2).collect()
    assert [(p.table_name, p.problem) for p in problems] == [("Desconhecida", "unknown_table")]
    with pytest.raises(ValueError):
        lake_jobs.build_trusted(spark, root2)
    assert lake.list_committed_children(spark, f"{root2}/trusted") == []


def test_unsafe_member_name_fails(spark, tmp_path):
    bad = made_up_archive({"../2022Carga.txt": "IDCarga\n1\n"})
    with pytest.raises(ValueError):
        lake_jobs.land_archives(archives_df(spark, [(1, 2022, bad)]), str(tmp_path / "l"), str(tmp_path / "s"))


def test_relanding_keeps_other_batches(spark, tmp_path):
    root = str(tmp_path / "lake")
    a22 = made_up_archive({"2022Carga_Rio.txt": "IDCarga;Rio;ValorMovimentado\n1;A;1\n"})
    a23 = made_up_archive({"2023Carga_Rio.txt": "IDCarga;Rio;ValorMovimentado\n2;B;2\n"})
    lake_jobs.land_archives(archives_df(spark, [(1, 2022, a22), (2, 2023, a23)]), root, str(tmp_path / "s1"))
    a23b = made_up_archive({"2023Carga_Rio.txt": "IDCarga;Rio;ValorMovimentado\n3;C;3\n4;D;4\n"})
    lake_jobs.land_archives(archives_df(spark, [(3, 2023, a23b)]), root, str(tmp_path / "s2"))
    inv = sorted(tuple(r) for r in lake.landing_inventory(spark, root).collect())
    assert inv == [("Carga_Rio", "2022Carga_Rio"), ("Carga_Rio", "2023Carga_Rio")]
    assert lake.read_batch(spark, root, "Carga_Rio", "2023Carga_Rio").count() == 2
    assert lake.read_batch(spark, root, "Carga_Rio", "2022Carga_Rio").count() == 1
