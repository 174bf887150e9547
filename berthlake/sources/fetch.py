"""Download yearly archives from the publisher into a staging folder.

A manifest of years becomes one task per year (``mapInArrow``): each task
GETs ``<base_url>/<year>.zip`` and streams the body into
``<staging>/<id>_<year>.zip`` through ``pyarrow.fs``, which writes to local, HDFS
or object storage alike. Any answer other than success fails the job. A download
that breaks off goes on where it stopped, and only one that has the length the
publisher announced gets its final name. The staged files are then read with
:func:`berthlake.sources.archives.read_staged_archives`.
"""

from __future__ import annotations

import sys
import time
import uuid
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from berthlake.sources.files import file_system

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "year int, url string, staged_path string, size_bytes bigint, status int"
CHUNK = 1 << 20
#: Seconds without an answer after which a connection counts as broken.
TIMEOUT = 300
#: Connections in a row that may break without bringing anything new.
ATTEMPTS = 4


def download(url: str, open_url):
    """The body at ``url`` in pieces, connecting again for the rest whenever it breaks off.

    A later connection asks for the missing byte range. If the publisher sends
    everything again, what is known is skipped; if the file has changed in
    between, the download fails, as it does after ``ATTEMPTS`` fruitless tries.
    """
    size, total, edition, fruitless = 0, None, None, 0
    while True:
        before = size
        try:
            with open_url(Request(url, headers={"Range": f"bytes={size}-"} if size else {})) as answer:
                status = answer.status or (200 if url.startswith("file:") else None)
                if status != 200 and not (size and status == 206):
                    raise ValueError(f"answer {status}")
                now = answer.headers.get("ETag") or answer.headers.get("Last-Modified")
                if not size:
                    total, edition = answer.headers.get("Content-Length"), now
                if now != edition or (status == 206 and not answer.headers.get("Content-Range", "").startswith(f"bytes {size}-")):
                    raise ValueError("the file changed during the download")
                known = size if status == 200 else 0
                while piece := answer.read(CHUNK):
                    new = piece[known:]
                    known -= len(piece) - len(new)
                    size += len(new)
                    yield new
            if total is None or size == int(total):
                return
            broken = f"{size} of {total} bytes came"
        except HTTPError as refusal:
            raise ValueError(f"answer {refusal.code}") from refusal
        except (OSError, HTTPException) as error:
            broken = f"{error} after {size} bytes"
        fruitless = 0 if size > before else fruitless + 1
        if fruitless == ATTEMPTS or (total is not None and size > int(total)):
            raise ValueError(broken)
        time.sleep(fruitless)


def _fetcher(base_url: str, staging: str, run_id: int, opener=None):
    def run(batches):
        open_url = opener or (lambda request: urlopen(request, timeout=TIMEOUT))
        files, root = file_system(staging)
        files.create_dir(root, recursive=True)
        for batch in batches:
            out = {"year": [], "url": [], "staged_path": [], "size_bytes": [], "status": []}
            for year in batch.column("year").to_pylist():
                url = f"{base_url.rstrip('/')}/{year}.zip"
                path = f"{root}/{run_id}_{year}.zip"
                # Only a whole download gets its final name, whatever happens to this attempt or another one.
                partial = f"{root}/_{uuid.uuid4().hex}"
                size = 0
                try:
                    with files.open_output_stream(partial) as sink:
                        for piece in download(url, open_url):
                            sink.write(piece)
                            size += len(piece)
                except ValueError as error:
                    raise IOError(f"the archive of {year} can't be downloaded from {url}: {error}") from error
                files.move(partial, path)
                for k, v in zip(out, (year, url, path, size, 200)):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("year", pa.int32()), ("url", pa.string()), ("staged_path", pa.string()),
                ("size_bytes", pa.int64()), ("status", pa.int32())]))
    return run


def fetch_archives(manifest: DataFrame, base_url: str, staging: str, run_id: int, opener=None) -> DataFrame:
    """Download ``<base_url>/<year>.zip`` for every ``year`` of ``manifest``, one task per year.

    ``opener`` replaces :func:`urllib.request.urlopen`, for publishers that need
    other ways to connect. Lazy: the downloads run when the result is evaluated.
    """
    years = manifest.select("year").distinct()
    n = max(1, years.count())
    return years.repartitionByRange(n, "year").mapInArrow(_fetcher(base_url, staging, run_id, opener), FETCH_SCHEMA)
