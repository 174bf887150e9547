"""Tables that are replaced as a whole: readers see the last finished version until the next one is whole.

::

    <table>/v000001-5f3a9c01/              Parquet files of one version
    <table>/v000001-5f3a9c01/_version.json written last; without it the version was never finished

``_version.json`` names the columns, counts the rows and says what the version
was made from, so that a rerun can tell what is already done. Nothing is ever
deleted: ``outdated`` lists the folders that no reader needs any more.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_FILE = "_version.json"
THREADS = 16
# Partition folders that one task writes to at once.
OPEN_FOLDERS = 16


@dataclass(frozen=True)
class Part:
    """A folder of the table with rows of a version, without those whose first partition column is in ``without``."""

    folder: str
    without: tuple[str, ...] = ()


@dataclass(frozen=True)
class Version:
    path: str
    columns: tuple[str, ...]
    rows: int
    made_from: str = ""
    parts: tuple[Part, ...] = field(default=())


def hadoop_path(spark: SparkSession, path: str):
    """A path's file system and the path, as Hadoop objects."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def load_version(spark: SparkSession, folder: str) -> Version:
    """The finished version in a folder."""
    fs, path = hadoop_path(spark, f"{folder}/{VERSION_FILE}")
    stream = fs.open(path)
    try:
        found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    parts = tuple(Part(p["folder"], tuple(p["without"])) for p in found["parts"])
    return Version(folder, tuple(found["columns"]), found["rows"], found["made_from"], parts)


def _save(spark: SparkSession, version: Version) -> Version:
    """Make a version visible, by a rename once its file is whole."""
    fs, target = hadoop_path(spark, f"{version.path}/{VERSION_FILE}")
    draft = hadoop_path(spark, f"{version.path}/_{uuid.uuid4().hex}")[1]
    out = fs.create(draft)
    out.write(json.dumps({k: v for k, v in asdict(version).items() if k != "path"}).encode())
    out.close()
    if not fs.rename(draft, target):
        raise OSError(f"{target} can't be written")
    return version


def current_versions(spark: SparkSession, tables: str) -> dict[str, Version]:
    """The last finished version of every table that a glob matches, by the table's path."""
    fs, pattern = hadoop_path(spark, f"{tables.rstrip('/')}/v*/{VERSION_FILE}")
    newest: dict[str, str] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().getParent()
        table = folder.getParent().toString()
        newest[table] = max(newest.get(table, ""), folder.toString())
    with ThreadPoolExecutor(THREADS) as pool:
        return dict(zip(newest, pool.map(lambda folder: load_version(spark, folder), newest.values())))


def current_version(spark: SparkSession, table: str) -> Version | None:
    """The last finished version of one table, or None."""
    fs, path = hadoop_path(spark, table)
    if not fs.exists(path):
        return None
    folders = sorted((s.getPath().toString() for s in fs.listStatus(path)
                      if s.isDirectory() and s.getPath().getName().startswith("v")), reverse=True)
    whole = (f for f in folders if fs.exists(hadoop_path(spark, f"{f}/{VERSION_FILE}")[1]))
    newest = next(whole, None)
    return load_version(spark, newest) if newest else None


def _next_folder(spark: SparkSession, table: str) -> str:
    fs, path = hadoop_path(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    last = max((int(n[1:7]) for n in names if n[:1] == "v" and n[1:7].isdigit()), default=0)
    return f"{fs.makeQualified(path).toString()}/v{last + 1:06d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def open_folders(spark: SparkSession) -> Iterator[None]:
    """Meanwhile a task writes to several partition folders at once, and sorts its rows by folder only beyond ``OPEN_FOLDERS``.

    It would sort whole rows, which take many times the memory of the files'
    own buffers and are spilled where that isn't enough.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_version(df: DataFrame, table: str, made_from: str = "", partition_by: Iterable[str] = (),
                  replaces: Iterable[str] | None = None) -> Version:
    """Write ``df`` as the next version of ``table``; readers get it only when it is whole.

    With ``replaces``, values of the first partition column, ``df`` takes the
    place of the rows with those values and all other rows stay.
    """
    spark = df.sparkSession
    folder = _next_folder(spark, table)
    before = current_version(spark, table) if replaces is not None else None
    counted = Observation()
    if df.columns:
        with open_folders(spark) if partition_by else nullcontext():
            df.observe(counted, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partition_by).parquet(folder)
    rows = counted.get["rows"] if df.columns else 0
    kept = tuple(Part(p.folder, tuple(sorted({*p.without, *replaces}))) for p in before.parts) if before else ()
    return _save(spark, Version(folder, tuple(df.columns), rows, made_from, (*kept, Part(folder.rsplit("/", 1)[1]))))


def require_version(spark: SparkSession, table: str) -> Version:
    """The last finished version; an error if there is none."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"{table} was never written to its end; run the job that writes it")
    return version


def read_version(spark: SparkSession, version: Version, schema: T.StructType | None = None,
                 partition_by: str | None = None) -> DataFrame:
    """The rows of a version; without ``schema`` all its columns are strings. ``partition_by`` is the first partition column."""
    schema = schema or T.StructType([T.StructField(c, T.StringType()) for c in version.columns])
    table, frames = version.path.rsplit("/", 1)[0], []
    for part in version.parts:
        rows = spark.read.schema(schema).parquet(f"{table}/{part.folder}").select(*[F.col(f"`{c.replace('`', '``')}`") for c in schema.fieldNames()])
        if part.without:
            rows = rows.where(~F.coalesce(F.col(partition_by).isin(*part.without), F.lit(False)))
        frames.append(rows)
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def outdated(spark: SparkSession, table: str) -> list[str]:
    """Folders of a table that its last finished version doesn't need: older versions, and unfinished ones before it."""
    version = require_version(spark, table)
    fs, path = hadoop_path(spark, table)
    needed = {part.folder for part in version.parts}
    return sorted(s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory()
                  and s.getPath().getName() < version.path.rsplit("/", 1)[1] and s.getPath().getName() not in needed)
