"""Deliveries that are checked against the lake first, then published whole or held back.

A release names the version of every landing batch, trusted table and fact that
belong together::

    <root>/releases/     name and folder of each table; one version per release
    <root>/deliveries/   what became of each delivery, with the problems of those held back

Tables are written first and the release last. Versions stay in place, so readers
that go by the release see all layers change at once, and a run that stopped
half-way leaves the last release as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthlake.plans import facts_jobs, lake_jobs, refresh
from berthlake.sources import lake
from berthlake.sources.archives import located_archives, member_headers, member_rows, routed_members, unreadable_archives
from berthlake.sources.versions import Version, current_version, current_versions, load_version, read_version, write_version

DELIVERY_SCHEMA = "archive_id bigint, published boolean, problems array<string>, berthing_rows bigint, cargo_rows bigint"


def delivery_problems(delivery: DataFrame, root: str) -> list[str]:
    """Why the lake can't take a delivery, or nothing.

    ``unreadable``, or else ``unknown_table:<table>`` and ``missing:<table>.<header>``
    for what would be wrong with all batches together once the delivery's are in.
    """
    if not unreadable_archives(delivery).isEmpty():
        return ["unreadable"]
    spark = delivery.sparkSession
    members = routed_members(delivery).where("NOT replaced").checkpoint()
    heads = members.join(member_headers(member_rows(members, header_only=True)), ["archive_id", "member"], "left")
    columns = {unit: version.columns for unit, version in lake.landed_versions(spark, root).items()}
    columns |= {(r.table_name, r.batch): tuple(r.column_names or ()) for r in heads.select("table_name", "batch", "column_names").collect()}
    found = lake_jobs.contract_problems([lake_jobs.BatchSchema(*unit, names) for unit, names in columns.items()])
    return sorted({f"unknown_table:{table}" if problem == "unknown_table" else f"missing:{table}.{header}"
                   for table, header, problem, _ in found if problem in ("unknown_table", "missing_everywhere")})


def publish(spark: SparkSession, root: str) -> None:
    """Make the current version of every table of the lake the one that readers see."""
    layers = [f"{lake.landing_dir(root)}/*/*", f"{lake.trusted_dir(root)}/*", f"{lake.business_dir(root)}/*"]
    tables = [(table, version.path) for layer in layers for table, version in current_versions(spark, layer).items()]
    base = len(current_root(spark, root)) + 1
    write_version(spark.createDataFrame([(table[base:], folder) for table, folder in tables], "name string, folder string"),
                  f"{root}/releases")


def current_root(spark: SparkSession, root: str) -> str:
    """The root as file systems spell it in full."""
    fs, path = lake.hadoop_path(spark, root)
    return fs.makeQualified(path).toString()


def released(spark: SparkSession, root: str) -> dict[str, Version]:
    """The tables of the last release, by name (like ``trusted/Carga`` or ``business/carga_fato``)."""
    release = current_version(spark, f"{root}/releases")
    return {r.name: load_version(spark, r.folder) for r in read_version(spark, release).collect()} if release else {}


def gated_refresh(archives: DataFrame, root: str, staging: str) -> DataFrame:
    """Take each delivery in order of ``fetched_at``, then ``archive_id``: publish it up to both facts, or hold it back.

    A delivery with problems changes nothing and isn't tried again, not by a
    later run either. Returns a row per delivery: whether it was published, its
    problems, and the rows of both facts after it (0 while a fact can't be built).
    """
    spark = archives.sparkSession
    archives = located_archives(archives)
    before = current_version(spark, f"{root}/deliveries")
    schema = spark.createDataFrame([], DELIVERY_SCHEMA).schema
    log = [tuple(r) for r in read_version(spark, before, schema).collect()] if before else []
    handled = {row[0] for row in log}
    for archive_id, _ in archives.select("archive_id", "fetched_at").distinct().orderBy("fetched_at", "archive_id").collect():
        if archive_id in handled:
            continue
        delivery = archives.where(F.col("archive_id") == archive_id)
        problems = delivery_problems(delivery, root)
        if not problems:
            lake_jobs.land_archives(delivery, root, f"{staging.rstrip('/')}/{archive_id}")
            if lake.landed_versions(spark, root):
                lake_jobs.build_trusted(spark, root)
                refresh.refresh_facts(spark, root, where_possible=True)
                publish(spark, root)
        facts = [current_version(spark, facts_jobs.fact_path(root, name)) for name in (facts_jobs.BERTHING_FACT, facts_jobs.CARGO_FACT)]
        log.append((archive_id, not problems, problems, *[fact.rows if fact else 0 for fact in facts]))
        write_version(spark.createDataFrame(log, schema), f"{root}/deliveries")
    return spark.createDataFrame(log, schema)
