"""Downloads that succeed, break off, or are refused. All answers are made up for the test."""

import io
import zipfile
from urllib.error import HTTPError

import pytest

from berthlake.sources import archives, fetch

BODY = bytes(range(256)) * 40


class Answer(io.BytesIO):
    def __init__(self, body, status=200, **headers):
        super().__init__(body)
        self.status, self.headers = status, {k.replace("_", "-"): v for k, v in headers.items()}


def publisher(*steps):
    """Answer requests in turn: (bytes sent before the connection ends, whether byte ranges are honoured, edition)."""
    steps, asked = list(steps), []

    def open_url(request):
        sent, ranges, edition = steps.pop(0)
        start = int(request.get_header("Range", "bytes=0-")[6:-1])
        asked.append(start)
        if ranges and start:
            return Answer(BODY[start:start + sent], 206, Content_Range=f"bytes {start}-{len(BODY) - 1}/{len(BODY)}", ETag=edition)
        return Answer(BODY[:sent], Content_Length=str(len(BODY)), ETag=edition)
    return open_url, asked


def test_a_broken_download_goes_on_where_it_stopped():
    for ranges in (True, False):
        open_url, asked = publisher((5000, ranges, "a"), (5100 if not ranges else 100, ranges, "a"), (10**6, ranges, "a"))
        assert b"".join(fetch.download("http://ports/2024.zip", open_url)) == BODY
        assert asked == [0, 5000, 5100]


def test_downloads_that_cannot_be_completed_fail(monkeypatch):
    monkeypatch.setattr(fetch.time, "sleep", lambda seconds: None)
    with pytest.raises(ValueError, match="5000 of 10240 bytes"):
        list(fetch.download("http://ports/2024.zip", publisher((5000, True, "a"), *[(0, True, "a")] * 9)[0]))
    with pytest.raises(ValueError, match="changed"):
        list(fetch.download("http://ports/2024.zip", publisher((5000, True, "a"), (10**6, True, "b"))[0]))

    def refuse(request):
        raise HTTPError(request.full_url, 404, "Not Found", {}, None)
    with pytest.raises(ValueError, match="answer 404"):
        list(fetch.download("http://ports/2024.zip", refuse))
    with pytest.raises(ValueError, match="answer 204"):
        list(fetch.download("http://ports/2024.zip", lambda request: Answer(b"", 204)))


def test_fetched_archives_can_be_read(spark, tmp_path):
    (tmp_path / "site").mkdir()
    for year in (2021, 2022):
        with zipfile.ZipFile(tmp_path / "site" / f"{year}.zip", "w") as z:
            z.writestr(f"{year}Carga_Rio.txt", "IDCarga;Rio;ValorMovimentado\n1;A;1\n")
    years = spark.createDataFrame([(2021,), (2022,), (2022,)], "year int")
    fetched = fetch.fetch_archives(years, f"file://{tmp_path}/site", str(tmp_path / "staged"), 7).collect()
    assert sorted((r.year, r.status) for r in fetched) == [(2021, 200), (2022, 200)]
    staged = archives.read_staged_archives(spark, f"{tmp_path}/staged/*.zip")
    assert "content" not in staged.columns
    assert sorted((r.archive_id, r.member) for r in archives.archive_members(staged).collect()) == [
        (7, "2021Carga_Rio.txt"), (7, "2022Carga_Rio.txt")]
    with pytest.raises(Exception, match="2023 can't be downloaded"):
        fetch.fetch_archives(spark.createDataFrame([(2023,)], "year int"), f"file://{tmp_path}/site", str(tmp_path / "s"), 7).collect()
