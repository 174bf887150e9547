"""Jobs that build the typed facts from trusted tables and write them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthlake.operators.facts import berthing_fact_frame, cargo_fact_frame
from berthlake.sources.lake import PERIOD, business_dir, read_written_fact, replace_fact_years, write_fact

BERTHING_FACT = "atracacao_fato"
CARGO_FACT = "carga_fato"


def fact_path(root: str, name: str) -> str:
    return f"{business_dir(root)}/{name}"


def write_berthing_fact(berthings: DataFrame, times: DataFrame, root: str, made_from: str = "") -> DataFrame:
    """Build ``atracacao_fato``, replace it under ``root`` and return it as stored."""
    df = berthing_fact_frame(berthings, times, PERIOD)
    write_fact(df, fact_path(root, BERTHING_FACT), made_from, together=True)
    return read_written_fact(df.sparkSession, fact_path(root, BERTHING_FACT), df.schema)


def write_cargo_fact(cargo: DataFrame, berthings: DataFrame, lines: DataFrame, root: str, made_from: str = "") -> DataFrame:
    """Build ``carga_fato``, replace it under ``root`` and return it as stored.

    Cargo without a berthing has NULL ``ano`` and ``mes`` and is stored in the
    NULL partition.
    """
    df = cargo_fact_frame(cargo, berthings, lines, PERIOD)
    write_fact(df, fact_path(root, CARGO_FACT), made_from, together=True)
    return read_written_fact(df.sparkSession, fact_path(root, CARGO_FACT), df.schema)


def partition_counts(spark: SparkSession, root: str, names=(BERTHING_FACT, CARGO_FACT)) -> DataFrame:
    """Rows per written partition of each fact: ``fact_name, ano, mes, row_count``.

    Only the partition columns are read, so the count touches Parquet
    footers and row-group metadata, not the data pages.
    """
    frames = []
    for name in names:
        part = read_written_fact(spark, fact_path(root, name), T.StructType.fromDDL("ano string, mes string"))
        frames.append(part.groupBy("ano", "mes").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("fact_name"), "ano", "mes", "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refresh_fact_years(berthings: DataFrame, times: DataFrame, cargo: DataFrame, lines: DataFrame,
                       root: str, years: list[str]) -> None:
    """Rebuild both facts only for the listed ``ano`` values.

    The listed years are recomputed from the current trusted tables and
    their partitions replaced, months that no longer have rows included;
    every other partition stays as it is.
    """
    replace_fact_years(berthing_fact_frame(berthings, times, PERIOD), fact_path(root, BERTHING_FACT), years, together=True)
    replace_fact_years(cargo_fact_frame(cargo, berthings, lines, PERIOD, years), fact_path(root, CARGO_FACT), years, together=True)
