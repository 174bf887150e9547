"""Yearly archives: members, decoded lines and delimited parsing.

An archive is a ZIP of ``<year><Table>.txt`` members, each UTF-8 text with
``;``-separated fields and one header line. Archives are rows with an
``archive_id``, a ``fetched_at`` time and either ``location``, the path of the
file (see :func:`read_staged_archives`), or ``content``, its bytes, which are
first written to a file.

A ZIP file has its directory at the end, so tasks read archives by position:
listing touches only the directory, and each member is decoded by a task of its
own that reads just that member's bytes, a piece at a time. Archives may be of
any size, and the members of one archive are read side by side. Everything after
decoding, the field split included, is Spark's own CSV parser and DataFrame
operators.
"""

from __future__ import annotations

import sys
import uuid
import zipfile
import zlib
from io import BufferedReader, TextIOWrapper

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthlake.session import new_work_dir, work_root
from berthlake.sources.files import file_system

# The functions below run inside Python workers; ship them with each task
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_BATCH = 65536
# ``at`` is a member's place in the directory of its archive.
MEMBER_SCHEMA = "archive_id bigint, location string, at int, member string, size_bytes bigint, checksum bigint, landed boolean"
# Lines with their position among data rows: the header is row 0, blank lines have none.
ROW_SCHEMA = "archive_id bigint, member string, line_no bigint, line string, row_no bigint"
# Characters that alone make no data row: the CSV reader skips lines of nothing else.
BLANKS = "".join(map(chr, range(33)))
PIECE = 1 << 20
BOM = "﻿"


def is_landed_name(name: str) -> bool:
    """Members land when their name ends in ``.txt``, case-sensitively."""
    return name.endswith(".txt")


def landed_name(c: Column | str = "member") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.endswith(".txt")


def check_member_name(name: str) -> None:
    """Reject member names that would escape the landing folder."""
    parts = name.replace("\\", "/").split("/")
    if name.startswith(("/", "\\")) or (len(name) > 1 and name[1] == ":") or ".." in parts:
        raise ValueError(f"unsafe archive member name {name!r}")


def read_staged_archives(spark: SparkSession, staging_glob: str) -> DataFrame:
    """Staged ZIP files as archive rows; only their names and times are read.

    Files are named ``<archive_id>_<anything>.zip``; ``fetched_at`` is the
    file's modification time.
    """
    files = spark.read.format("binaryFile").load(staging_glob)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.select(F.regexp_extract(name, r"^([0-9]+)_", 1).cast("long").alias("archive_id"),
                        F.regexp_extract(name, r"([0-9]{4})\.zip$", 1).cast("int").alias("year"),
                        F.col("modificationTime").alias("fetched_at"), F.col("path").alias("location"))


def _kept(df: DataFrame) -> DataFrame:
    """A small table written to the shared work folder, so that later steps don't open the archives again for it."""
    work_root(df.sparkSession)
    return df.checkpoint()


def _write_contents(folder: str):
    """Executor function: write each archive's bytes to a file and give its path instead."""
    def run(batches):
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        for batch in batches:
            paths = []
            for content in batch.column("content"):
                name = f"{uuid.uuid4().hex}.zip"
                with files.open_output_stream(f"{root}/{name}") as out:
                    out.write(content.as_buffer() if content.is_valid else b"")
                paths.append(f"{folder}/{name}")
            yield batch.drop_columns(["content"]).append_column("location", pa.array(paths, pa.string()))
    return run


def located_archives(archives: DataFrame) -> DataFrame:
    """Archives by ``location``; bytes in ``content`` are written to files in the shared work folder first."""
    if "location" in archives.columns:
        return archives
    fields = [f for f in archives.schema if f.name != "content"]
    folder = new_work_dir(archives.sparkSession, "archives")
    return _kept(archives.mapInArrow(_write_contents(folder), T.StructType([*fields, T.StructField("location", T.StringType())])))


def _open_archive(location: str) -> zipfile.ZipFile:
    files, path = file_system(location)
    return zipfile.ZipFile(BufferedReader(files.open_input_file(path), PIECE))


def _list_members(batches):
    for batch in batches:
        found = []
        for aid, location in zip(batch.column("archive_id").to_pylist(), batch.column("location").to_pylist()):
            with _open_archive(location) as archive:
                found += [(aid, location, at, m.filename, m.file_size, m.CRC, is_landed_name(m.filename))
                          for at, m in enumerate(archive.infolist()) if not m.is_dir()]
        columns = list(zip(*found)) or [()] * 7
        kinds = (pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["archive_id", "location", "at", "member", "size_bytes", "checksum", "landed"])


def _members(archives: DataFrame) -> DataFrame:
    """Every member with its place, size and checksum, from the archives' directories."""
    return located_archives(archives).select("archive_id", "location").mapInArrow(_list_members, MEMBER_SCHEMA)


def archive_members(archives: DataFrame) -> DataFrame:
    """Every member of every archive with its size and whether it would land.

    Only the ZIP directory is read. A corrupt archive fails the job.
    """
    return _members(archives).select("archive_id", "member", "size_bytes", "landed")


def _member_lines(member):
    """Lines of an open text member, read in pieces so that memory doesn't grow with its size."""
    rest = ""
    for piece in iter(lambda: member.read(PIECE), ""):
        # The last line may go on, or its break may have a second character.
        *whole, rest = (rest + piece).splitlines(keepends=True)
        yield from "".join(whole).splitlines()
    yield from rest.splitlines()


def _decode_rows(header_only: bool):
    """Executor function: decode members into numbered lines, or just up to their header."""
    def run(batches):
        kinds = {"archive_id": pa.int64(), "member": pa.string(), "line_no": pa.int64(), "line": pa.string(), "row_no": pa.int64()}
        buf = {c: [] for c in kinds}

        def flush():
            out = pa.RecordBatch.from_arrays([pa.array(buf[c], k) for c, k in kinds.items()], names=list(kinds))
            for c in kinds:
                buf[c] = []
            return out

        for batch in batches:
            for aid, location, at, name in zip(*(batch.column(c).to_pylist() for c in ("archive_id", "location", "at", "member"))):
                with _open_archive(location) as archive, archive.open(archive.infolist()[at]) as member:
                    row_no = -1
                    for i, line in enumerate(_member_lines(TextIOWrapper(member, encoding="utf-8", errors="strict", newline="")), start=1):
                        filled = bool(line.removeprefix(BOM).strip(BLANKS))
                        row_no += filled
                        for c, value in zip(kinds, (aid, name, i, line, row_no if filled else None)):
                            buf[c].append(value)
                        if filled and header_only:
                            break
                        if len(buf["line"]) >= LINE_BATCH:
                            yield flush()
        if buf["line"]:
            yield flush()
    return run


def landed_members(archives: DataFrame) -> DataFrame:
    """The members that land, as a small table that says where each one lies."""
    return _kept(_members(archives).where("landed"))


def member_rows(members: DataFrame, header_only: bool = False, tasks: int | None = None) -> DataFrame:
    """Decoded lines of ``landed_members``, each member read by a task of its own.

    Adds ``row_no`` to archive_id, member, line_no and line: 0 for the header,
    1.. for data rows, NULL for blank lines. With ``header_only`` just the start
    of each member is read, up to its header. ``tasks`` spares counting the members.
    """
    tasks = tasks or max(1, members.count())
    return members.repartitionByRange(tasks, "archive_id", "at").mapInArrow(_decode_rows(header_only), ROW_SCHEMA)


def archive_lines(archives: DataFrame) -> DataFrame:
    """Every landed member decoded into numbered lines.

    Strict UTF-8 (invalid bytes fail the job); lines split at LF, CR, CRLF,
    VT, FF, FS, GS, RS, NEL, U+2028 and U+2029 without keeping the break;
    ``line_no`` is 1-based and counts blank lines; the text is exact, a BOM
    on line 1 included; a final line break adds no empty line.
    """
    return member_rows(landed_members(archives)).drop("row_no")


def _failing(check):
    """Executor function: the archives of those rows in which ``check`` meets corrupt, unsafe or undecodable content."""
    def run(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                try:
                    check(row)
                except (zipfile.BadZipFile, zlib.error, EOFError, ValueError):
                    found.append(row["archive_id"])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["archive_id"])
    return run


def _check_directory(row: dict) -> None:
    with _open_archive(row["location"]) as archive:
        for name in archive.namelist():
            check_member_name(name)


def _check_text(row: dict) -> None:
    with _open_archive(row["location"]) as archive, archive.open(archive.infolist()[row["at"]]) as member:
        text = TextIOWrapper(member, encoding="utf-8", errors="strict", newline="")
        while text.read(PIECE):
            pass


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """``archive_id`` of archives that can't land: corrupt, with an unsafe member name, or with text that isn't UTF-8."""
    archives = located_archives(archives).select("archive_id", "location")
    torn = _kept(archives.mapInArrow(_failing(_check_directory), "archive_id bigint"))
    members = landed_members(archives.join(torn, "archive_id", "left_anti"))
    garbled = (members.repartitionByRange(max(1, members.count()), "archive_id", "at")
               .mapInArrow(_failing(_check_text), "archive_id bigint"))
    return torn.union(garbled).distinct()


def routed_members(archives: DataFrame) -> DataFrame:
    """``landed_members`` with the table and batch of each, and whether a later download replaces it.

    The batch is the file name without ``.txt``, the table is the batch without
    leading ASCII digits. Folders inside an archive don't count, unless one of the
    archives has the same file name in several folders: then the folder comes first
    in that batch's name (``north/2022Carga.txt`` is batch ``north.2022Carga`` of
    table ``Carga``), so that none takes the place of another. Of several
    downloads holding one batch, the one with the latest ``fetched_at`` (then the
    largest ``archive_id``, then the later member) wins.
    """
    archives = located_archives(archives)
    name = F.regexp_replace("member", r"^.*[/\\]|\.txt$", "")
    folder = F.translate(F.regexp_extract("member", r"^(.*[/\\])?", 1), "/\\", "..")
    routed = (landed_members(archives).join(archives.select("archive_id", "fetched_at"), "archive_id")
              .withColumns({"name": name, "folder": folder}))
    folders = Window.partitionBy("archive_id", "name")
    apart = F.min("folder").over(folders) != F.max("folder").over(folders)
    routed = routed.withColumn("apart", apart).withColumn("apart", F.max("apart").over(Window.partitionBy("name")))
    batch = F.when(F.col("apart"), F.concat("folder", "name")).otherwise(F.col("name"))
    routed = routed.withColumns({"batch": batch, "table_name": F.regexp_replace("name", r"^[0-9]+", "")})
    latest = Window.partitionBy("table_name", "batch").orderBy(F.desc("fetched_at"), F.desc("archive_id"), F.desc("at"))
    return routed.withColumn("replaced", F.row_number().over(latest) > 1).drop("name", "folder", "apart")


def member_routing(archives: DataFrame) -> DataFrame:
    """Table and batch of each landed member, and whether a later download replaces it (``routed_members``)."""
    return routed_members(archives).select("archive_id", "member", "table_name", "batch", "replaced")


def csv_fields(line: Column | str, width: int) -> Column:
    """``;``-separated fields of a line as an array of ``width`` strings.

    Double quotes group a field (``;`` inside is kept) and are removed; a
    doubled quote inside them is one quote; empty and ``""`` fields are
    NULL; missing fields are NULL and fields past ``width`` are dropped; no
    trimming.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(F.col(line) if isinstance(line, str) else line, schema,
                        {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def delimited_scan(archives: DataFrame) -> DataFrame:
    """Every landed member parsed by its own header, in long form.

    One row per data row and header column: ``archive_id, member, row_no,
    column_name, value``. The header line of each member is parsed with the
    same rules and its BOM removed. Headers are read first, from the start of each
    member, so that every member is unzipped once.
    """
    members = landed_members(archives)
    head = _kept(member_headers(member_rows(members, header_only=True)))
    joined = member_rows(members).where("row_no >= 1").join(F.broadcast(head), ["archive_id", "member"])
    pairs = F.arrays_zip(F.col("column_names").alias("n"),
                         F.slice(csv_fields("line", _max_width(head)), 1, F.size("column_names")).alias("v"))
    return (joined.select("archive_id", "member", "row_no", F.explode(pairs).alias("p"))
            .select("archive_id", "member", "row_no", F.col("p.n").alias("column_name"), F.col("p.v").alias("value")))


def member_headers(rows: DataFrame) -> DataFrame:
    """Header names of each member: ``archive_id, member, column_names``.

    One row per member (metadata), parsed like data rows; the BOM is removed
    from the first name. As in Spark's CSV reader, an unnamed column is called
    ``_c`` and its place from 0, and names that differ at most in case get their
    place appended, so every value keeps a column of its own. The parse width is the largest field count of any
    header line, an upper bound read first with a cheap split.
    """
    head = rows.where(F.col("row_no") == 0).select(
        "archive_id", "member", F.regexp_replace("line", "^" + BOM, "").alias("line"))
    width = head.agg(F.max(F.size(F.split("line", ";")))).first()[0] or 1
    own_width = F.size(F.split(F.regexp_replace("line", '"[^"]*"', ""), ";"))
    head = head.select("archive_id", "member", F.slice(csv_fields("line", int(width)), 1, own_width).alias("names"))
    alike = lambda x: F.size(F.filter("names", lambda y: F.lower(y) == F.lower(x)))
    return head.select("archive_id", "member", F.transform("names", lambda x, i: F.when(
        F.coalesce(x, F.lit("")) == "", F.concat(F.lit("_c"), i)).when(alike(x) > 1, F.concat(x, i)).otherwise(x)
    ).alias("column_names"))


def named_rows(members: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Data rows of ``routed_members`` with the wanted columns: ``archive_id, batch, row_no``, then one column per pair.

    ``columns`` pairs a header with the name to give it. Headers match ignoring
    case; those a member lacks are NULL. Each member is unzipped once.
    """
    source = ["archive_id", "member"]
    head = _kept(member_headers(member_rows(members, header_only=True)))
    lower = F.transform("column_names", F.lower)
    places = F.array(*[F.array_position(lower, header.lower()).cast("int") for header, _ in columns])
    known = members.select(*source, "batch").join(head.select(*source, places.alias("places")), source)
    return (member_rows(members).where("row_no >= 1").join(F.broadcast(known), source)
            .select("archive_id", "batch", "row_no", csv_fields("line", _max_width(head)).alias("fields"), "places")
            .select("archive_id", "batch", "row_no", F.transform("places", lambda at: F.get("fields", at - 1)).alias("row"))
            .select("archive_id", "batch", "row_no", *[F.col("row")[i].alias(name) for i, (_, name) in enumerate(columns)]))


def revision_diff(archives: DataFrame) -> DataFrame:
    """What each further download of a batch changed against the one before it.

    Rows compare, repeats counted, over the columns that both downloads have
    (names match ignoring case). Equal rows meet by a grouped count, so no
    download is ever held whole. Returns the batch, both archives, the rows
    kept, removed and added, and the names of columns lost and gained.
    """
    members = _kept(routed_members(archives))
    head = _kept(member_headers(member_rows(members, header_only=True)))
    source = ["archive_id", "member"]
    names = F.coalesce("column_names", F.array().cast("array<string>"))
    order = Window.partitionBy("table_name", "batch").orderBy("fetched_at", "archive_id", "at")
    before = lambda c: F.lag(c).over(order)
    pairs = (members.join(head, source, "left").withColumn("new_names", names)
             .select("table_name", "batch", F.col("archive_id").alias("new_archive_id"), F.col("member").alias("new_member"),
                     "new_names", before("archive_id").alias("old_archive_id"), before("member").alias("old_member"),
                     before("new_names").alias("old_names")).where(F.col("old_archive_id").isNotNull()))
    lower = lambda c: F.transform(c, F.lower)
    pairs = pairs.withColumn("shared", F.array_intersect(lower("old_names"), lower("new_names")))
    only = lambda c: F.array_sort(F.filter(c, lambda name: ~F.array_contains("shared", F.lower(name))))
    key = ["batch", "new_archive_id", "new_member"]
    pairs = _kept(pairs)

    def side(which: str) -> DataFrame:
        places = F.transform("shared", lambda name: F.array_position(lower(f"{which}_names"), name).cast("int"))
        return pairs.select(F.col("batch"), F.col("new_archive_id"), F.col("new_member"), F.col(f"{which}_archive_id").alias("archive_id"),
                            F.col(f"{which}_member").alias("member"), places.alias("places"),
                            F.lit(int(which == "old")).alias("old"), F.lit(int(which == "new")).alias("new"))

    # A download in the middle is the new one of one pair and the old one of the next; its rows are read once for both.
    compared = member_rows(members).where("row_no >= 1").join(F.broadcast(side("old").union(side("new"))), source).select(
        *key, "old", "new", csv_fields("line", _max_width(head)).alias("fields"), "places").select(
        *key, "old", "new", F.transform("places", lambda at: F.get("fields", at - 1)).alias("row"))
    counted = compared.groupBy(*key, "row").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    both = F.least("old", "new")
    changes = counted.groupBy(*key).agg(F.sum(both).alias("kept"), F.sum(F.col("old") - both).alias("removed"),
                                        F.sum(F.col("new") - both).alias("added"))
    return pairs.join(changes, key, "left").select(
        "table_name", "batch", "old_archive_id", "new_archive_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("kept", "removed", "added")],
        only("old_names").alias("columns_lost"), only("new_names").alias("columns_gained"))


def _max_width(headers: DataFrame) -> int:
    """Widest header among members; a small metadata aggregate."""
    value = headers.agg(F.max(F.size("column_names"))).first()[0]
    return max(int(value or 0), 1)


def year_window(archives: DataFrame, as_of: str = "2025-03-01", years: int = 3) -> DataFrame:
    """Archives of the ``years`` complete calendar years before ``as_of``, newest first.

    ``rank_in_window`` is 1 for the year before ``as_of``'s year. A plain
    range predicate on ``year``, so it prunes a partitioned staging table.
    """
    y = F.year(F.to_date(F.lit(as_of)))
    return (archives.where(F.col("year").between(y - years, y - 1))
            .select("archive_id", "year", (y - F.col("year")).cast("int").alias("rank_in_window")))
