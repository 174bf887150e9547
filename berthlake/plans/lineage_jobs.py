"""Where rows come from: every version of a table's rows, and the archive rows behind the cargo fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthlake.contracts import CONTRACTS
from berthlake.functions import parse_weight
from berthlake.operators.facts import attach_group_total, commodity_code, net_weight
from berthlake.session import work_root
from berthlake.sources.archives import named_rows, routed_members
from berthlake.sources.versions import read_version, write_version


def row_versions(archives: DataFrame, table: str) -> DataFrame:
    """Every version of the rows of ``table``: the editions of its batch that hold it equally often, one after another.

    A batch's editions are its downloads by ``fetched_at``, then ``archive_id``.
    Rows are counted per edition before their editions are compared, so a row
    repeated any number of times is one row per edition by then.

    Returns batch, the contract's columns, ``copies`` (how often each of these
    editions holds the row), ``added_by`` (archive of the first of them) and
    ``replaced_by`` (archive of the edition after the last, NULL if none).
    """
    columns = CONTRACTS[table].columns
    members = routed_members(archives).where(F.col("table_name") == table).checkpoint()
    order = Window.partitionBy("batch").orderBy("fetched_at", "archive_id")
    editions = (members.groupBy("batch", "archive_id").agg(F.max("fetched_at").alias("fetched_at"))
                .select("batch", "archive_id", F.row_number().over(order).alias("edition"),
                        F.lead("archive_id").over(order).alias("next_archive")))
    row = CONTRACTS[table].names
    held = (named_rows(members, columns).groupBy("batch", "archive_id", *row).agg(F.count(F.lit(1)).alias("copies"))
            .join(F.broadcast(editions), ["batch", "archive_id"]))
    # Editions that follow each other with equal copies keep the same distance to their rank among these.
    alike = Window.partitionBy("batch", *row, "copies").orderBy("edition")
    return (held.withColumn("run", F.col("edition") - F.row_number().over(alike))
            .groupBy("batch", *row, "copies", "run")
            .agg(F.min_by("archive_id", "edition").alias("added_by"), F.max_by("next_archive", "edition").alias("replaced_by"))
            .select("batch", *row, "copies", "added_by", "replaced_by"))


def write_row_versions(archives: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``row_versions`` as a table and return it as stored."""
    work_root(archives.sparkSession)
    history = row_versions(archives, table)
    return read_version(history.sparkSession, write_version(history, path), history.schema)


def fact_provenance(archives: DataFrame) -> DataFrame:
    """Each row of the cargo fact with the archive, batch and row number of its cargo, berthing and container line.

    Only batches that no later download replaces count, as in the lake. Parts
    that found no match have no source. The rows of each table are written
    once, since the fact reads some of them twice.
    """
    work_root(archives.sparkSession)
    members = routed_members(archives).where("NOT replaced").checkpoint()

    def rows(table: str, prefix: str, wanted: list[str]) -> DataFrame:
        columns = [pair for pair in CONTRACTS[table].columns if pair[1] in wanted]
        source = [F.col(c).alias(f"{prefix}_{name}") for c, name in (("archive_id", "archive_id"), ("batch", "batch"), ("row_no", "row"))]
        return named_rows(members.where(F.col("table_name") == table), columns).select(*wanted, *source).checkpoint()

    cargo = rows("Carga", "cargo", ["id_carga", "id_atracacao", "cd_mercadoria", "carga_geral_acondicionamento", "vl_peso_carga_bruta"])
    berthings = rows("Atracacao", "berthing", ["id_atracacao"])
    lines = rows("Carga_Conteinerizada", "line", ["id_carga", "vl_peso_carga_conteinerizada", "cd_mercadoria_conteinerizada"])
    packaging = F.col("carga_geral_acondicionamento")
    return attach_group_total(cargo.join(berthings, "id_atracacao", "left"), lines).select(
        "id_carga", commodity_code(packaging, F.col("cd_mercadoria"), F.col("cd_mercadoria_conteinerizada")).alias("cd_mercadoria"),
        net_weight(packaging, F.col("soma_peso_conteinerizada"), parse_weight("vl_peso_carga_bruta")).alias("peso_liquido_da_carga"),
        *[f"{part}_{name}" for part in ("cargo", "berthing", "line") for name in ("archive_id", "batch", "row")])
