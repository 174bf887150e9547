"""Archives with irregular members, made up here, against Spark's own CSV reader."""

import io
import zipfile
from datetime import datetime

import pytest

from berthlake.operators.quality import late_reported_berthings
from berthlake.operators.times import stoppage_hours_by_reason
from berthlake.plans import lake_jobs
from berthlake.sources import archives, lake

MEMBERS = {
    "txt/2019Carga_Rio.txt": "\ufeffIDCarga;;Rio;ValorMovimentado\n1;x;R;5\n   \n2;;\"a;b\";6\n\t\n",
    "2019Carga_Hidrovia.txt": "IDCarga;Hidrovia;HIDROVIA;ValorMovimentado;\r\n1;a;b;3;z\r\n\r\n2;c\r\n",
}


@pytest.fixture()
def archive(spark):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        for name, text in MEMBERS.items():
            z.writestr(name, text.encode())
    return spark.createDataFrame([(1, datetime(2020, 1, 1), bytearray(content.getvalue()))],
                                 "archive_id long, fetched_at timestamp, content binary")


def test_landed_rows_match_the_csv_reader(spark, archive, tmp_path):
    root = str(tmp_path / "lake")
    lake_jobs.land_archives(archive, root, str(tmp_path / "staging"))
    assert {tuple(r) for r in lake.landing_inventory(spark, root).collect()} == {
        ("Carga_Rio", "2019Carga_Rio"), ("Carga_Hidrovia", "2019Carga_Hidrovia")}
    for name, text in MEMBERS.items():
        batch = name.split("/")[-1][:-4]
        (tmp_path / f"{batch}.txt").write_bytes(text.encode())
        expected = spark.read.csv(str(tmp_path / f"{batch}.txt"), sep=";", header=True)
        landed = lake.read_batch(spark, root, batch[4:], batch)
        assert landed.columns == expected.columns
        assert sorted(landed.collect(), key=str) == sorted(expected.collect(), key=str)


def test_lines_read_in_pieces(monkeypatch):
    text = "a\r\nb\rc\n\nd\x85e\u2028f\r\n"
    for size in range(1, 9):
        monkeypatch.setattr(archives, "PIECE", size)
        assert list(archives._member_lines(io.StringIO(text, newline=""))) == text.splitlines()


def test_trusted_needs_landed_batches(spark, tmp_path):
    with pytest.raises(ValueError, match="no committed landing batches"):
        lake_jobs.build_trusted(spark, str(tmp_path))


def test_years_and_months_in_another_time_zone(spark):
    stoppages = spark.createDataFrame([("1", "chuva", "01/01/2024 01:00:00", "01/01/2024 03:00:00")],
                                      "id_tempos_descontos string, descricao_tempo_desconto string, dtinicio string, dttermino string")
    berthings = spark.createDataFrame([("1", "2024", "jan", "01/01/2024 01:00:00"), ("2", "2024", "fev", "31/01/2024 23:00:00")],
                                      "id_atracacao string, ano string, mes string, data_inicio_operacao string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert [tuple(r) for r in stoppage_hours_by_reason(stoppages).collect()] == [("chuva", 2024, 1, 1, 2.0)]
        assert [tuple(r) for r in late_reported_berthings(berthings).collect()] == [("2", 2024, 2, 2024, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
