"""Layout of the lake and the writers for each layer.

::

    <root>/landing/<Table>/<batch>/   raw all-string batch, published headers
    <root>/trusted/<Table>/           conformed all-string table
    <root>/business/<fact>/           typed facts, partitioned by ano and mes

Each of these folders is a table with versions (:mod:`berthlake.sources.versions`):
a write adds a version, which readers see only once it is whole, so a job
stopped half-way leaves the version before it in place. The incremental jobs
keep plain folders of their own, which count as written when Spark's commit
marker is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from berthlake.sources.versions import (Version, current_versions, hadoop_path, read_version, require_version, write_version)

SUCCESS = "_SUCCESS"
PERIOD = ("ano", "mes")


def landing_dir(root: str) -> str:
    return f"{root.rstrip('/')}/landing"


def trusted_dir(root: str) -> str:
    return f"{root.rstrip('/')}/trusted"


def business_dir(root: str) -> str:
    return f"{root.rstrip('/')}/business"


def batch_path(root: str, table: str, batch: str) -> str:
    return f"{landing_dir(root)}/{table}/{batch}"


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a job output whose commit completed."""
    fs, jpath = hadoop_path(spark, f"{path.rstrip('/')}/{SUCCESS}")
    return bool(fs.exists(jpath))


def list_committed_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed sub-folders of ``path`` (metadata only)."""
    fs, jpath = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            if committed(spark, status.getPath().toString()):
                names.append(name)
    return sorted(names)


def landed_versions(spark: SparkSession, root: str) -> dict[tuple[str, str], Version]:
    """The current version of every landed batch, by table and batch."""
    found = current_versions(spark, f"{landing_dir(root)}/*/*")
    return {tuple(path.rsplit("/", 2)[1:]): version for path, version in sorted(found.items())}


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed batches as ``(table_name, batch)``; those whose write never finished aren't listed."""
    return spark.createDataFrame(list(landed_versions(spark, root)), "table_name string, batch string")


def write_batch(df: DataFrame, root: str, table: str, batch: str, made_from: str = "") -> Version:
    """Replace one landing batch, leaving every other batch alone."""
    return write_version(df, batch_path(root, table, batch), made_from)


def read_batch(spark: SparkSession, root: str, table: str, batch: str) -> DataFrame:
    return read_version(spark, require_version(spark, batch_path(root, table, batch)))


def trusted_path(root: str, table: str) -> str:
    return f"{trusted_dir(root)}/{table}"


def trusted_versions(spark: SparkSession, root: str) -> dict[str, Version]:
    """The current version of every trusted table."""
    return {path.rsplit("/", 1)[1]: version for path, version in current_versions(spark, f"{trusted_dir(root)}/*").items()}


def write_trusted(df: DataFrame, root: str, table: str, made_from: str = "") -> Version:
    """Replace one trusted table, an unpartitioned Parquet folder."""
    return write_version(df, trusted_path(root, table), made_from)


def read_trusted(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    return read_version(spark, require_version(spark, trusted_path(root, table)), schema)


def write_fact(df: DataFrame, path: str, made_from: str = "", together: bool = False) -> Version:
    """Replace a whole fact, partitioned by year and month.

    Rows are rebalanced by the partition columns first, unless they are
    ``together`` already, so each month is written by a few large files instead
    of one small file per task, while adaptive execution still splits a month
    that is much larger than the others.
    """
    return write_version(df if together else df.hint("rebalance", *PERIOD), path, made_from, PERIOD)


def replace_fact_years(df: DataFrame, path: str, years: list[str], together: bool = False) -> Version:
    """Replace the rows of the listed years of a fact by those in ``df``; all other rows, without a year too, stay."""
    rows = df.where(df[PERIOD[0]].isin(*years))
    return write_version(rows if together else rows.hint("rebalance", *PERIOD), path, partition_by=PERIOD, replaces=years)


def read_written_fact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current version of a fact. Partition values are text, and NULL where they were."""
    return read_version(spark, require_version(spark, path), schema, PERIOD[0])


def read_fact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A plain partitioned folder read back with its written schema and column order.

    Partition values are kept as text (``ano`` would otherwise be inferred
    as a number) and the NULL partition reads as NULL.
    """
    return (spark.read.schema(schema)
            .option("basePath", path)
            .parquet(path)
            .select(*schema.fieldNames()))
