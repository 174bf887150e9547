"""Tonnage reports over cargo and its berthings.

All reports share one base: each distinct cargo row (exact repeats count
once) joined to every distinct berthing attribute combination of its
berthing id, with the berthing's year and month parsed. Cargo without a
berthing, a non-integer year or an unknown month is left out. Gross tonnes
are the parsed gross weight, where NULL, NaN and unreadable text add
nothing.

Every report is a grouped aggregation whose partial aggregation runs before
the shuffle, so a port, commodity or berthing holding a large share of the
rows is combined on the map side and never lands whole in one task. The
cargo/berthing join is a keyed join that adaptive execution splits when one
berthing id carries an outsized share of cargo.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthlake.functions import month_number, parse_number, to_int

# Fraction of distinct cargo rows kept by the sample estimate, and its seed.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240101


def tonnage_base(cargo: DataFrame, berthings: DataFrame, cargo_cols: list[str],
                 berthing_cols: tuple[str, ...] = ("porto_atracacao",),
                 need_month: bool = True, dedupe: bool = True) -> DataFrame:
    """Distinct cargo rows joined to distinct berthing attributes, typed.

    Returns ``cargo_cols`` plus ``berthing_cols``, ``year``, ``month`` and
    ``tonnes`` (NULL when the weight does not parse or is NaN). Pass
    ``dedupe=False`` when ``cargo`` is already distinct.
    """
    distinct_cargo = cargo.dropDuplicates() if dedupe else cargo
    keep = sorted(set(cargo_cols) | {"id_carga", "id_atracacao", "vl_peso_carga_bruta"})
    c = distinct_cargo.select(*keep)
    b_cols = ["id_atracacao", *berthing_cols, "ano", "mes"]
    b = (berthings.select(*dict.fromkeys(b_cols)).dropDuplicates()
         .withColumn("year", to_int("ano"))
         .withColumn("month", month_number("mes"))
         .where(F.col("year").isNotNull()))
    if need_month:
        b = b.where(F.col("month").isNotNull())
    joined = c.join(b.drop("ano", "mes"), "id_atracacao", "inner")
    return joined.withColumn("tonnes", parse_number("vl_peso_carga_bruta"))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _tonnage_aggs() -> list[Column]:
    return [F.countDistinct("id_carga").alias("cargo_count"), _sum0(F.col("tonnes")).alias("gross_tonnes")]


def port_monthly_tonnage(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Gross tonnes, cargo count and TEU per port, year, month and direction."""
    base = tonnage_base(cargo, berthings, ["sentido", "teu"])
    return (base.groupBy("porto_atracacao", "year", "month", "sentido")
            .agg(*_tonnage_aggs(),
                 F.coalesce(F.sum(F.col("teu").try_cast("int").cast("long")), F.lit(0).cast("long")).alias("teu")))


def commodity_monthly_tonnage(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Gross tonnes and cargo count per own commodity code, year and month."""
    base = tonnage_base(cargo, berthings, ["cd_mercadoria"])
    return base.groupBy("cd_mercadoria", "year", "month").agg(*_tonnage_aggs())


def port_year_tonnage(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Gross tonnes per non-NULL port and year, over all months and directions."""
    base = tonnage_base(cargo, berthings, []).where(F.col("porto_atracacao").isNotNull())
    return base.groupBy("porto_atracacao", "year").agg(_sum0(F.col("tonnes")).alias("gross_tonnes"))


def top_ports_by_tonnage(cargo: DataFrame, berthings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` ports by gross tonnes in each year (ties by name)."""
    per = port_year_tonnage(cargo, berthings)
    w = Window.partitionBy("year").orderBy(F.desc("gross_tonnes"), F.asc("porto_atracacao"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("year", "rank", "porto_atracacao", "gross_tonnes"))


def top_commodities_per_port(cargo: DataFrame, berthings: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` commodities by gross tonnes at each port and year, with their share."""
    base = (tonnage_base(cargo, berthings, ["cd_mercadoria"])
            .where(F.col("porto_atracacao").isNotNull() & F.col("cd_mercadoria").isNotNull()))
    per = base.groupBy("porto_atracacao", "year", "cd_mercadoria").agg(_sum0(F.col("tonnes")).alias("gross_tonnes"))
    port_year = Window.partitionBy("porto_atracacao", "year")
    ranked = Window.partitionBy("porto_atracacao", "year").orderBy(F.desc("gross_tonnes"), F.asc("cd_mercadoria"))
    total = F.sum("gross_tonnes").over(port_year)
    return (per.withColumn("rank", F.row_number().over(ranked))
            .withColumn("share", F.when(total != 0, F.col("gross_tonnes") / total))
            .where(F.col("rank") <= top)
            .select("porto_atracacao", "year", "rank", "cd_mercadoria", "gross_tonnes", "share"))


def navigation_mix(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Share of each port's yearly gross tonnes by navigation type."""
    base = tonnage_base(cargo, berthings, ["tipo_navegacao"])
    per = base.groupBy("porto_atracacao", "year", "tipo_navegacao").agg(
        _sum0(F.col("tonnes")).alias("gross_tonnes"), F.countDistinct("id_carga").alias("cargo_count"))
    total = F.sum("gross_tonnes").over(Window.partitionBy("porto_atracacao", "year"))
    return per.withColumn("share", F.when(total != 0, F.col("gross_tonnes") / total))


def origin_destination_flows(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Gross tonnes and cargo count per origin, destination and year."""
    base = tonnage_base(cargo, berthings, ["origem", "destino"])
    return base.groupBy("origem", "destino", "year").agg(*_tonnage_aggs())


def tonnage_rollup(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Gross tonnes rolled up from port to state to year to the grand total."""
    base = tonnage_base(cargo, berthings, [], berthing_cols=("porto_atracacao", "sguf"))
    # One row per finest group and cargo id first, so the grouping sets
    # expand far fewer rows; the distinct count stays exact at every level.
    base = base.groupBy("year", "sguf", "porto_atracacao", "id_carga").agg(F.sum("tonnes").alias("tonnes"))
    agg = base.rollup("year", "sguf", "porto_atracacao").agg(
        *_tonnage_aggs(), F.grouping_id("year", "sguf", "porto_atracacao").alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return agg.select(level.cast("int").alias("level"), "year", "sguf", "porto_atracacao",
                      "cargo_count", "gross_tonnes")


def direction_pivot(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Loaded, unloaded and other gross tonnes side by side per port and year."""
    base = tonnage_base(cargo, berthings, ["sentido"])
    t = F.coalesce(F.col("tonnes"), F.lit(0.0))
    emb = F.col("sentido") == "Embarcados"
    des = F.col("sentido") == "Desembarcados"
    other = F.coalesce(~(emb | des), F.lit(True))
    return (base.groupBy("porto_atracacao", "year").agg(
        F.sum(F.when(emb, t).otherwise(0.0)).alias("embarcados_tonnes"),
        F.sum(F.when(des, t).otherwise(0.0)).alias("desembarcados_tonnes"),
        F.sum(F.when(other, t).otherwise(0.0)).alias("other_tonnes"))
        .withColumn("total_tonnes", F.col("embarcados_tonnes") + F.col("desembarcados_tonnes") + F.col("other_tonnes")))


def port_yoy_growth(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Each port's yearly gross tonnes with the previous calendar year's and the growth."""
    per = port_year_tonnage(cargo, berthings)
    prev = per.select("porto_atracacao", (F.col("year") + 1).alias("year"), F.col("gross_tonnes").alias("prev_tonnes"))
    out = per.join(prev, ["porto_atracacao", "year"], "left")
    growth = F.when(F.col("prev_tonnes").isNotNull() & (F.col("prev_tonnes") != 0),
                    F.col("gross_tonnes") / F.col("prev_tonnes") - 1)
    return out.select("porto_atracacao", "year", "gross_tonnes", "prev_tonnes", growth.alias("growth"))


def port_running_tonnage(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Monthly gross tonnes per port with the year-to-date running total."""
    base = tonnage_base(cargo, berthings, [])
    per = base.groupBy("porto_atracacao", "year", "month").agg(_sum0(F.col("tonnes")).alias("month_tonnes"))
    w = (Window.partitionBy("porto_atracacao", "year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.withColumn("ytd_tonnes", F.sum("month_tonnes").over(w))


def cargo_nature_cube(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Gross tonnes per year over all subsets of direction, navigation and nature."""
    dims = ["sentido", "tipo_navegacao", "natureza_da_carga"]
    base = (tonnage_base(cargo, berthings, dims)
            .groupBy("year", *dims, "id_carga").agg(F.sum("tonnes").alias("tonnes")))
    sets = [["year", *[d for i, d in enumerate(dims) if mask & (4 >> i) == 0]] for mask in range(8)]
    agg = base.groupingSets(sets, "year", *dims).agg(
        *_tonnage_aggs(),
        (F.grouping("sentido") * 4 + F.grouping("tipo_navegacao") * 2 + F.grouping("natureza_da_carga")).alias("grouping_id"))
    return agg.select("year", F.col("grouping_id").cast("int").alias("grouping_id"), *dims,
                      "cargo_count", "gross_tonnes")


def inland_route_tonnage(waterways: DataFrame, regions: DataFrame, rivers: DataFrame,
                         cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Amounts moved per waterway, hydrographic region and river, per year."""
    details = (waterways.dropDuplicates().select(F.lit("waterway").alias("kind"), F.col("hidrovia").alias("name"),
                                                 "id_carga", "valor_movimentado")
               .unionByName(regions.dropDuplicates().select(F.lit("region").alias("kind"),
                                                            F.col("regiao_hidrografica").alias("name"),
                                                            "id_carga", "valor_movimentado"))
               .unionByName(rivers.dropDuplicates().select(F.lit("river").alias("kind"), F.col("rio").alias("name"),
                                                           "id_carga", "valor_movimentado")))
    cargo_ids = cargo.select("id_carga", "id_atracacao").dropDuplicates()
    berth_years = (berthings.select("id_atracacao", "ano").dropDuplicates()
                   .withColumn("year", to_int("ano")).where(F.col("year").isNotNull()).drop("ano"))
    cargo_years = cargo_ids.join(berth_years, "id_atracacao").select("id_carga", "year")
    joined = details.join(cargo_years, "id_carga")
    return joined.groupBy("kind", "name", "year").agg(
        F.countDistinct("id_carga").alias("cargo_count"),
        _sum0(parse_number("valor_movimentado")).alias("amount"))


def tonnage_sample_estimate(cargo: DataFrame, berthings: DataFrame,
                            fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Yearly gross tonnes per port estimated from a Bernoulli sample of cargo rows.

    A distinct cargo row is kept when a seeded hash of its whole content
    falls below ``fraction``; the choice is a pure function of the row, so a
    recomputed partition after a lost executor samples the same rows. Every
    port and year with cargo gets a row, 0 when nothing was sampled.
    """
    distinct_cargo = cargo.dropDuplicates()
    u = (F.xxhash64(F.lit(seed), *[F.col(c) for c in distinct_cargo.columns])
         .bitwiseAND(F.lit(0x7FFFFFFF).cast("long")) / F.lit(float(1 << 31)))
    flagged = distinct_cargo.withColumn("_sampled", u < F.lit(fraction))
    base = tonnage_base(flagged, berthings, ["_sampled"], dedupe=False)
    sampled = F.col("_sampled")
    return base.groupBy("porto_atracacao", "year").agg(
        F.sum(F.when(sampled, 1).otherwise(0)).cast("long").alias("sampled_rows"),
        (F.coalesce(F.sum(F.when(sampled, F.col("tonnes"))), F.lit(0.0)) / F.lit(fraction)).alias("est_tonnes"))


__all__ = [
    "tonnage_base", "port_monthly_tonnage", "commodity_monthly_tonnage", "port_year_tonnage",
    "top_ports_by_tonnage", "top_commodities_per_port", "navigation_mix", "origin_destination_flows",
    "tonnage_rollup", "direction_pivot", "port_yoy_growth", "port_running_tonnage", "cargo_nature_cube",
    "inland_route_tonnage", "tonnage_sample_estimate",
]
