"""Jobs that split input rows by quality before they feed the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthlake.operators.quality import quarantine_reasons


def quarantine_cargo(cargo: DataFrame, berthings: DataFrame, root: str) -> DataFrame:
    """Write accepted cargo rows unchanged and quarantined rows with their reasons.

    The reasons are computed once and checkpointed to the shared work
    folder, so both writes read the same rows. Returns one row per input
    row, read back from the two written tables: ``id_carga, reasons,
    accepted``.
    """
    spark = cargo.sparkSession
    columns = cargo.columns
    flagged = quarantine_reasons(cargo, berthings).checkpoint(eager=True)
    accepted_path = f"{root.rstrip('/')}/cargo_accepted"
    quarantined_path = f"{root.rstrip('/')}/cargo_quarantined"
    flagged.where("accepted").select(*columns).write.mode("overwrite").parquet(accepted_path)
    flagged.where(~F.col("accepted")).select(*columns, "reasons").write.mode("overwrite").parquet(quarantined_path)
    accepted = spark.read.parquet(accepted_path).select(
        "id_carga", F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("accepted"))
    held = spark.read.parquet(quarantined_path).select("id_carga", "reasons", F.lit(False).alias("accepted"))
    return accepted.unionByName(held)
