"""Jobs that move archives through the landing and trusted layers.

Landing keeps each member of each archive as its own raw batch, with the
member's own header names, so years whose headers differ in order or
content stay readable. Trusted stacks every batch of a table by column name
and conforms it to the table's fixed contract.

The per-batch and per-table steps loop over metadata only (the member list and
what each version of a batch or table says about itself); every row of data
moves through Spark jobs. Each version also says what it was made from. A batch
or table whose sources are the same as before isn't written again, so a job that
was stopped, or runs again, does only what is unfinished or changed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthlake.contracts import CONTRACTS
from berthlake.sources import lake
from berthlake.sources.archives import check_member_name, csv_fields, member_headers, member_rows, routed_members
from berthlake.sources.versions import Version, read_version

WRITE_THREADS = 8

LANDED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("batch", T.StringType()),
    T.StructField("archive_id", T.LongType()), T.StructField("row_count", T.LongType()),
    T.StructField("column_names", T.ArrayType(T.StringType())),
])


def _parallel(fn, items):
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        return list(pool.map(fn, items))


def land_archives(archives: DataFrame, root: str, staging: str, tables: set[str] | None = None,
                  batches: set[tuple[int, str]] | None = None) -> DataFrame:
    """Unpack archives and land every ``.txt`` member as a raw all-string batch.

    Batch = member's file name without ``.txt``; table = batch without leading
    digits (:func:`~berthlake.sources.archives.routed_members` has the details).
    When two downloads hold one batch, the one fetched later lands. Decoded lines
    are written once to ``staging`` (outside the lake, in the shared work folder)
    partitioned by batch; each batch is then parsed by its own header and replaces
    only the batch of its name under ``<root>/landing/<table>/<batch>``. Unsafe
    member names, invalid UTF-8 and corrupt archives fail the job before anything
    lands.

    ``tables`` limits landing to some tables, ``batches`` to some
    ``(archive_id, batch)`` pairs. Returns one row per landed batch, those that
    were up to date included: table, batch, source archive, data row count and
    header names in member order.
    """
    spark = archives.sparkSession
    members = routed_members(archives).checkpoint()
    routes = members.drop("location", "landed").collect()
    for r in routes:
        check_member_name(r.member)
    source = {(r.table_name, r.batch): r for r in routes
              if not r.replaced and (tables is None or r.table_name in tables)
              and (batches is None or (r.archive_id, r.batch) in batches)}
    made_from = {unit: f"archive {r.archive_id}, {r.member}, {r.size_bytes} bytes, checksum {r.checksum}, {r.fetched_at}"
                 for unit, r in source.items()}
    landed = {unit: v for unit, v in lake.landed_versions(spark, root).items() if made_from.get(unit) == v.made_from}
    missing = [unit for unit in source if unit not in landed]
    if missing:
        wanted = spark.createDataFrame([(source[u].archive_id, source[u].at, i) for i, u in enumerate(missing)],
                                       "archive_id bigint, at int, unit int")
        due = members.join(F.broadcast(wanted), ["archive_id", "at"])
        lines_path = f"{staging.rstrip('/')}/lines"
        (member_rows(due, tasks=len(missing)).where(F.col("row_no").isNotNull())
         .join(F.broadcast(due.select("archive_id", "member", "unit")), ["archive_id", "member"])
         .write.mode("overwrite").partitionBy("unit").parquet(lines_path))
        staged = spark.read.schema("archive_id bigint, member string, line_no bigint, line string, row_no bigint, unit int").parquet(lines_path)
        head = staged.where("row_no = 0")
        headers = {r.unit: r.column_names for r in member_headers(head).join(
            head.select("archive_id", "member", "unit"), ["archive_id", "member"]).select("unit", "column_names").collect()}

        def land_one(i: int) -> Version:
            columns = headers.get(i, [])
            fields = csv_fields("line", max(len(columns), 1))
            rows = staged.where((F.col("unit") == i) & (F.col("row_no") >= 1))
            return lake.write_batch(rows.select(*[fields[k].alias(c) for k, c in enumerate(columns)]), root, *missing[i],
                                    made_from[missing[i]])

        landed |= dict(zip(missing, _parallel(land_one, range(len(missing)))))
    return spark.createDataFrame([(*unit, source[unit].archive_id, v.rows, list(v.columns)) for unit, v in sorted(landed.items())],
                                 LANDED_SCHEMA)


@dataclass(frozen=True)
class BatchSchema:
    table: str
    batch: str
    columns: tuple[str, ...]


def landed_batches(spark: SparkSession, root: str) -> list[BatchSchema]:
    """Landed batches with their header names."""
    return [BatchSchema(*unit, version.columns) for unit, version in lake.landed_versions(spark, root).items()]


def contract_problems(batches: list[BatchSchema]) -> list[tuple]:
    """``(table_name, column_name, problem, batch)`` for every contract violation."""
    problems = []
    by_table: dict[str, list[BatchSchema]] = {}
    for b in batches:
        by_table.setdefault(b.table, []).append(b)
    for table, group in sorted(by_table.items()):
        contract = CONTRACTS.get(table)
        if contract is None:
            problems.append((table, None, "unknown_table", None))
            continue
        for header in contract.headers:
            missing = [b.batch for b in group if header.lower() not in {c.lower() for c in b.columns}]
            if len(missing) == len(group):
                problems.append((table, header, "missing_everywhere", None))
            else:
                problems += [(table, header, "missing_in_batch", m) for m in missing]
    return problems


def contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Contract violations of the landed tables; no rows means every table conforms."""
    return spark.createDataFrame(contract_problems(landed_batches(spark, root)),
                                 "table_name string, column_name string, problem string, batch string")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column name: in the contract, and which batches have it or lack it."""
    batches = landed_batches(spark, root)
    rows = []
    by_table: dict[str, list[BatchSchema]] = {}
    for b in batches:
        by_table.setdefault(b.table, []).append(b)
    for table, group in by_table.items():
        contract = CONTRACTS.get(table)
        in_contract = set(contract.headers) if contract else set()
        names = {c for b in group for c in b.columns} | in_contract
        all_batches = sorted(b.batch for b in group)
        for name in sorted(names):
            having = sorted(b.batch for b in group if name in b.columns)
            rows.append((table, name, name in in_contract, having,
                         [b for b in all_batches if b not in having]))
    return spark.createDataFrame(rows, "table_name string, column_name string, in_contract boolean, "
                                       "batches_with array<string>, batches_without array<string>")


def landing_dictionary(landed: DataFrame, root: str) -> DataFrame:
    """Position, name, fill and range of values of every column of the batches in ``landed``.

    ``landed`` is what :func:`land_archives` returned for ``root``. Values
    compare as exact text, by code point.
    """
    spark = landed.sparkSession
    columns = landed.select("table_name", "batch", "archive_id", F.posexplode("column_names").alias("position", "column_name"),
                            "row_count")
    frames = []
    for table, batch, width in landed.select("table_name", "batch", F.size("column_names")).collect():
        rows = lake.read_batch(spark, root, table, batch) if width else None
        if rows is not None:
            values = F.array(*[F.col("`" + c.replace("`", "``") + "`") for c in rows.columns])
            frames.append(rows.select(F.lit(batch).alias("batch"), F.posexplode(values).alias("position", "value")))
    if not frames:
        frames = [spark.createDataFrame([], "batch string, position int, value string")]
    value = F.col("value")
    found = union_batches(frames).groupBy("batch", "position").agg(
        F.count(value).alias("filled"), F.count_distinct(value).alias("distinct_values"), F.min(value).alias("min_value"),
        F.max(value).alias("max_value"))
    return columns.join(found, ["batch", "position"], "left").select(
        "table_name", "batch", "archive_id", "position", "column_name", "row_count",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("filled", "distinct_values")], "min_value", "max_value")


def conform_columns(df: DataFrame, table: str) -> DataFrame:
    """Contract columns of a batch in contract order under their trusted names.

    Headers match case-insensitively; a contract column the batch lacks is
    NULL; other columns are dropped.
    """
    contract = CONTRACTS[table]
    present = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(f"`{present[h.lower()]}`") if h.lower() in present else F.lit(None))
                       .cast("string").alias(n) for h, n in contract.columns])


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; repeated rows stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def build_trusted(spark: SparkSession, root: str, tables: set[str] | None = None) -> DataFrame:
    """Conform every landed table into an all-string trusted table.

    All tables are checked against their contracts before any is written;
    an unknown table or a contract column missing from every batch is an
    error. Each trusted table replaces ``<root>/trusted/<table>``.
    Returns ``table_name, row_count, column_count``.
    """
    landed = {unit: v for unit, v in lake.landed_versions(spark, root).items() if tables is None or unit[0] in tables}
    if not landed:
        raise ValueError(f"no committed landing batches under {root}")
    fatal = [p for p in contract_problems([BatchSchema(*unit, v.columns) for unit, v in landed.items()])
             if p[2] in ("unknown_table", "missing_everywhere")]
    if fatal:
        raise ValueError(f"landed tables break their contracts: {fatal}")
    by_table: dict[str, list[Version]] = {}
    for (table, _), version in landed.items():
        by_table.setdefault(table, []).append(version)
    written = lake.trusted_versions(spark, root)

    def build_one(table: str) -> tuple[str, int, int]:
        group = [v for v in by_table[table] if v.columns]
        made_from = ", ".join(v.path.split("/landing/")[-1] for v in by_table[table])
        version = written.get(table)
        if version is None or version.made_from != made_from:
            frames = [conform_columns(read_version(spark, v), table) for v in group]
            version = lake.write_trusted(union_batches(frames), root, table, made_from)
        return (table, version.rows, len(version.columns))

    return spark.createDataFrame(_parallel(build_one, sorted(by_table)), "table_name string, row_count bigint, column_count int")
