"""The whole refresh: staged archives to landing, trusted and both facts.

Rerunnable and restartable. Every landing batch, trusted table and fact is
published as a version once it is whole, and says what it was made from. A run
stopped at any point therefore leaves every reader with the last good version.
A rerun writes only what is missing or whose sources changed since, and ends with
exactly the layers of an uninterrupted run. Staged decoded lines live outside the
lake in the shared work folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthlake.contracts import CONTRACTS
from berthlake.plans import facts_jobs, lake_jobs
from berthlake.sources import lake
from berthlake.sources.archives import located_archives, read_staged_archives, year_window
from berthlake.sources.fetch import fetch_archives
from berthlake.sources.versions import current_version


def complete_years(as_of: str, years: int = 3) -> list[int]:
    """The ``years`` complete calendar years before a date (``yyyy-MM-dd``), newest first."""
    this = date.fromisoformat(as_of).year
    return list(range(this - 1, this - 1 - years, -1))


def scheduled_refresh(spark: SparkSession, as_of: str, base_url: str, root: str, staging: str, run_id: int = 1) -> DataFrame:
    """Download the three complete years before ``as_of``, then refresh every layer up to both facts.

    Each year comes from ``<base_url>/<year>.zip``. All downloads finish before
    anything in the lake changes, so a year that can't be downloaded fails the
    job and leaves the lake as it was. Batches landed earlier stay and reach
    the facts. ``staging`` is a fresh folder of this run. Returns the rows of
    each written fact partition.
    """
    years = complete_years(as_of)
    downloads = f"{staging.rstrip('/')}/downloads"
    manifest = spark.createDataFrame([(year,) for year in years], "year int")
    fetch_archives(manifest, base_url, downloads, run_id).write.format("noop").mode("overwrite").save()
    # A run downloads each year once, so run and year together tell archives apart.
    archives = read_staged_archives(spark, f"{downloads}/*.zip").withColumn(
        "archive_id", F.col("archive_id") * 10_000 + F.col("year"))
    full_refresh(archives, root, f"{staging.rstrip('/')}/landing", as_of)
    return facts_jobs.partition_counts(spark, root)


def full_refresh(archives: DataFrame, root: str, staging: str, as_of: str = "2025-03-01") -> DataFrame:
    """Land every archive, build every trusted table, then write both facts.

    ``as_of`` only names the three complete years before it, the years a
    scheduled refresh downloads; every archive present is processed, older
    years included. Returns the year window.
    """
    spark = archives.sparkSession
    archives = located_archives(archives)
    lake_jobs.land_archives(archives, root, staging)
    lake_jobs.build_trusted(spark, root)
    refresh_facts(spark, root)
    return year_window(archives, as_of).select("year", "rank_in_window").distinct().orderBy(F.desc("year"))


def refresh_facts(spark: SparkSession, root: str, where_possible: bool = False) -> None:
    """Write each fact from the trusted tables, unless it was made from their current versions.

    With ``where_possible``, a fact waits while a trusted table that it needs doesn't exist.
    """
    versions = lake.trusted_versions(spark, root)
    for name, write, inputs in ((facts_jobs.BERTHING_FACT, facts_jobs.write_berthing_fact, ("Atracacao", "TemposAtracacao")),
                                (facts_jobs.CARGO_FACT, facts_jobs.write_cargo_fact, ("Carga", "Atracacao", "Carga_Conteinerizada"))):
        if where_possible and not versions.keys() >= set(inputs):
            continue
        tables = [lake.read_trusted(spark, root, table, CONTRACTS[table].schema()) for table in inputs]
        made_from = ", ".join(versions[table].path.split("/trusted/")[-1] for table in inputs)
        written = current_version(spark, facts_jobs.fact_path(root, name))
        if written is None or written.made_from != made_from:
            write(*tables, root, made_from)
