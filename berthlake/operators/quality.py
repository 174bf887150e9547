"""Data-quality reports: parse failures, orphans, duplicates, timelines,
container reconciliation, weight outliers, quarantine and late filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthlake.functions import (month_number, parse_number, parse_timestamp, parse_weight, timestamp_month,
                                 timestamp_year, to_int)
from berthlake.operators.facts import CONTAINERISED, DURATIONS
from berthlake.operators.stats import exact_percentiles

# Berthing milestones in the order they must happen.
TIMELINE = ["data_chegada", "data_atracacao", "data_inicio_operacao", "data_termino_operacao", "data_desatracacao"]


def _failures(df: DataFrame, table: str, columns: list[str], parser) -> DataFrame:
    """Long-form ``(table_name, column_name, value, failed)`` for the given columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                          parser(F.col(c)).alias("parsed")) for c in columns]))
    long = df.select(pairs.alias("p")).select(F.lit(table).alias("table_name"), "p.column_name", "p.value", "p.parsed")
    return long


def parse_failure_report(berthings: DataFrame, times: DataFrame, cargo: DataFrame, lines: DataFrame) -> DataFrame:
    """Per checked column: present values, those failing to parse and the smallest failing text."""
    def number_ok(c):
        return parse_number(c).isNotNull()

    def ts_ok(c):
        return parse_timestamp(c).isNotNull()

    parts = [
        _failures(berthings, "berthings", TIMELINE, ts_ok),
        _failures(times, "berthing_times", DURATIONS, number_ok),
        _failures(cargo, "cargo_moves", ["vl_peso_carga_bruta"], number_ok),
        _failures(lines, "container_lines", ["vl_peso_carga_conteinerizada"], number_ok),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    failed = F.col("value").isNotNull() & ~F.col("parsed")
    return long.groupBy("table_name", "column_name").agg(
        F.count("value").alias("non_null"), F.count(F.when(failed, 1)).alias("failed"),
        F.min(F.when(failed, F.col("value"))).alias("example"))


# Child table, key column, parent table, parent key.
RELATIONS = [
    ("cargo_moves", "id_atracacao", "berthings", "id_atracacao"),
    ("berthing_times", "id_atracacao", "berthings", "id_atracacao"),
    ("berthing_stoppages", "id_atracacao", "berthings", "id_atracacao"),
    ("container_lines", "id_carga", "cargo_moves", "id_carga"),
    ("cargo_waterways", "id_carga", "cargo_moves", "id_carga"),
    ("cargo_regions", "id_carga", "cargo_moves", "id_carga"),
    ("cargo_rivers", "id_carga", "cargo_moves", "id_carga"),
]


def orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per child/parent relation: child rows, NULL keys, rows and keys without a parent."""
    out = None
    for child, key, parent, pkey in RELATIONS:
        parents = tables[parent].select(F.col(pkey).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
            .withColumn("_found", F.lit(True))
        rows = tables[child].select(F.col(key).alias("_k"))
        joined = rows.join(parents, "_k", "left")
        missing = F.col("_k").isNotNull() & F.col("_found").isNull()
        agg = joined.agg(F.count(F.lit(1)).alias("child_rows"), F.count(F.when(F.col("_k").isNull(), 1)).alias("null_key"),
                         F.count(F.when(missing, 1)).alias("missing_parent"),
                         F.countDistinct(F.when(missing, F.col("_k"))).alias("missing_keys"))
        part = agg.select(F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# Key columns per trusted table; detail tables have none.
KEYS = {
    "berthings": ["id_atracacao"],
    "berthing_times": ["id_atracacao"],
    "cargo_moves": ["id_carga"],
    "container_lines": [],
    "cargo_waterways": [],
    "cargo_regions": [],
    "cargo_rivers": [],
    "berth_occupancy": ["id_berco", "dia_taxa_ocupacao", "mes_taxa_ocupacao", "ano_taxa_ocupacao"],
    "berth_occupancy_cargo": ["id_berco", "dia_taxa_ocupacao", "mes_taxa_ocupacao", "ano_taxa_ocupacao"],
    "berth_occupancy_operation": ["id_berco", "dstipo_operacao_atracacao_taxa_ocupacao", "dia_taxa_ocupacao",
                                  "mes_taxa_ocupacao", "ano_taxa_ocupacao"],
    "berthing_stoppages": ["id_tempos_descontos"],
}


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per trusted table: rows, distinct rows, exact repeats and keys with conflicting rows.

    One pipeline per table: rows are counted per distinct row, distinct rows
    are counted per key, and a final aggregate adds both up, so no table is
    scanned twice and no result is joined back.
    """
    out = None
    for name, keys in KEYS.items():
        df = tables[name]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
        if keys:
            per_key = per_row.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d"), F.sum("_m").alias("_m"))
            key_ok = F.lit(True)
            for k in keys:
                key_ok = key_ok & F.col(k).isNotNull()
            conflict = F.count(F.when(key_ok & (F.col("_d") >= 2), 1))
        else:
            per_key = per_row.select(F.lit(1).cast("long").alias("_d"), "_m")
            conflict = F.lit(0).cast("long")
        part = per_key.agg(F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("rows"),
                           F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("distinct_rows"),
                           conflict.alias("keys_with_conflict"))
        part = part.select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                           (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "keys_with_conflict")
        out = part if out is None else out.unionByName(part)
    return out


def berthing_timeline_violations(berthings: DataFrame) -> DataFrame:
    """Berthings with missing, unparseable or out-of-order milestones, one row per problem."""
    rows = berthings.select("id_atracacao", *TIMELINE).dropDuplicates()
    parsed = {c: parse_timestamp(c) for c in TIMELINE}
    problems = []
    for c in TIMELINE:
        problems.append(F.when(F.col(c).isNull(), F.lit(f"missing:{c}")))
        problems.append(F.when(F.col(c).isNotNull() & parsed[c].isNull(), F.lit(f"unparsed:{c}")))
    for early, late in zip(TIMELINE, TIMELINE[1:]):
        problems.append(F.when(parsed[early] > parsed[late], F.lit(f"order:{early}>{late}")))
    found = rows.select("id_atracacao", F.explode(F.array_compact(F.array(*problems))).alias("problem"))
    return found.dropDuplicates()


def container_weight_reconciliation(cargo: DataFrame, lines: DataFrame) -> DataFrame:
    """Per containerised cargo id: gross weight against the sum of its container lines."""
    c = (cargo.where(F.col("carga_geral_acondicionamento") == CONTAINERISED).dropDuplicates()
         .groupBy("id_carga").agg(F.min(parse_number("vl_peso_carga_bruta")).alias("gross")))
    lsum = (lines.where(F.col("id_carga").isNotNull()).dropDuplicates()
            .groupBy("id_carga").agg(F.count(F.lit(1)).alias("lines"),
                                     F.sum(parse_number("vl_peso_carga_conteinerizada")).alias("line_total")))
    j = c.join(lsum, "id_carga", "left")
    ratio = F.when(F.col("gross").isNotNull() & (F.col("gross") != 0), F.col("line_total") / F.col("gross"))
    return j.select("id_carga", "gross", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
                    "line_total", (F.col("gross") - F.col("line_total")).alias("difference"), ratio.alias("ratio"))


def commodity_weight_outliers(cargo: DataFrame, fence: float = 3.0) -> DataFrame:
    """Cargo rows whose gross weight exceeds its commodity's q3 + fence x (q3 - q1)."""
    w = parse_weight("vl_peso_carga_bruta")
    rows = (cargo.dropDuplicates().select("id_carga", "cd_mercadoria", w.alias("weight"))
            .where(F.col("cd_mercadoria").isNotNull() & F.col("weight").isNotNull()
                   & ~F.isnan("weight") & (F.abs(F.col("weight")) != float("inf"))))
    q = exact_percentiles(rows, ["cd_mercadoria"], "weight", {"q1": 0.25, "q3": 0.75})
    return (rows.join(q, "cd_mercadoria")
            .where(F.col("weight") > F.col("q3") + F.lit(fence) * (F.col("q3") - F.col("q1")))
            .select("id_carga", "cd_mercadoria", "weight", "q1", "q3"))


def quarantine_reasons(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Every cargo row with the sorted list of reasons to hold it back (empty when accepted)."""
    known = berthings.select(F.col("id_atracacao").alias("_b")).where(F.col("_b").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    j = cargo.join(known, cargo.id_atracacao == known._b, "left").drop("_b")
    pack = F.col("carga_geral_acondicionamento")
    raw = F.col("vl_peso_carga_bruta")
    reasons = F.array_compact(F.array(
        F.when(F.col("id_atracacao").isNull(), F.lit("null_berthing")),
        F.when(F.col("id_atracacao").isNotNull() & F.col("_known").isNull(), F.lit("unknown_berthing")),
        F.when(raw.isNotNull() & parse_number(raw).isNull(), F.lit("bad_weight")),
        F.when((pack != CONTAINERISED) & (F.lower(F.trim(pack)) == CONTAINERISED.lower()), F.lit("packaging_variant")),
    ))
    return (j.withColumn("reasons", F.array_sort(reasons)).drop("_known")
            .withColumn("accepted", F.size("reasons") == 0))


def late_reported_berthings(berthings: DataFrame) -> DataFrame:
    """Berthings filed under a year and month other than the month their operation started."""
    rows = berthings.dropDuplicates().select(
        "id_atracacao", to_int("ano").alias("filed_year"), month_number("mes").alias("filed_month"),
        timestamp_year("data_inicio_operacao").alias("actual_year"),
        timestamp_month("data_inicio_operacao").alias("actual_month"))
    typed = rows.where(F.col("filed_year").isNotNull() & F.col("filed_month").isNotNull() & F.col("actual_year").isNotNull())
    late = (F.col("filed_year") * 12 + F.col("filed_month")) - (F.col("actual_year") * 12 + F.col("actual_month"))
    return typed.withColumn("months_late", late.cast("int")).where(F.col("months_late") != 0)
