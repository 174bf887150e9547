"""Readers for the trusted tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Trusted tables in a table folder, as ``<folder>/<name>.parquet``.
TRUSTED_TABLES = (
    "berthings", "berthing_times", "cargo_moves", "container_lines", "cargo_waterways",
    "cargo_regions", "cargo_rivers", "berth_occupancy", "berth_occupancy_cargo",
    "berth_occupancy_operation", "berthing_stoppages",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a table folder. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_glob(tables_dir: str, name: str) -> str:
    """A glob that matches exactly one table file, for the file stream source.

    The stream source watches folders or globs, not single files; a
    one-character class makes the file's own name a glob.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
