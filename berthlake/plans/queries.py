"""Ready-to-run reports and jobs over a folder of trusted tables.

Every function takes a session and the folder holding the tables as
``<folder>/<table>.parquet`` and returns a DataFrame. Jobs that write (the
facts, the lake layers) write into a fresh folder under the session's
shared work folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthlake.operators import calls, facts, quality, times, tonnage, vessels
from berthlake.contracts import CONTRACTS
from berthlake.plans import facts_jobs, gated_jobs, lake_jobs, lineage_jobs, quality_jobs, refresh, star_jobs
from berthlake.sources import archives, lake
from berthlake.session import new_work_dir
from berthlake.sources.tables import TRUSTED_TABLES, read_table, table_glob
from berthlake.sources.versions import read_version, write_version


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- facts and their steps -------------------------------------------------

def cargo_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cargo fact written partitioned by year and month, as stored."""
    root = new_work_dir(spark, "lake")
    return facts_jobs.write_cargo_fact(_t(spark, tables_dir, "cargo_moves"), _t(spark, tables_dir, "berthings"),
                                       _t(spark, tables_dir, "container_lines"), root)


def berthing_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed berthing fact written partitioned by year and month, as stored."""
    root = new_work_dir(spark, "lake")
    return facts_jobs.write_berthing_fact(_t(spark, tables_dir, "berthings"),
                                          _t(spark, tables_dir, "berthing_times"), root)


def cargo_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cargo fact's rows without writing them."""
    return facts.cargo_fact_frame(_t(spark, tables_dir, "cargo_moves"), _t(spark, tables_dir, "berthings"),
                                  _t(spark, tables_dir, "container_lines"))


def star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both facts written as a star schema; one row per dimension member with its rows in each fact."""
    return star_jobs.write_star_schema({facts_jobs.BERTHING_FACT: berthing_fact(spark, tables_dir),
                                        facts_jobs.CARGO_FACT: cargo_fact(spark, tables_dir)}, new_work_dir(spark, "lake"))


def container_weight_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    cargo = _t(spark, tables_dir, "cargo_moves").select("id_carga", "id_atracacao")
    j2 = facts.join_cargo_berthing(cargo, _t(spark, tables_dir, "berthings"))
    return facts.container_weight_sum(j2, _t(spark, tables_dir, "container_lines"))


def cargo_port_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.cargo_port_period(_t(spark, tables_dir, "cargo_moves"), _t(spark, tables_dir, "berthings"))


def parse_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.parse_durations(_t(spark, tables_dir, "berthing_times"))


def parse_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.parse_weights(_t(spark, tables_dir, "cargo_moves"), _t(spark, tables_dir, "container_lines"))


def parse_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.parse_milestones(_t(spark, tables_dir, "berthings"))


def berthing_with_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.berthing_with_times(_t(spark, tables_dir, "berthings"), _t(spark, tables_dir, "berthing_times"))


def cargo_commodity_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.cargo_commodity_weight(_t(spark, tables_dir, "cargo_moves"), _t(spark, tables_dir, "berthings"),
                                        _t(spark, tables_dir, "container_lines"))


# --- tonnage ----------------------------------------------------------------

def _cb(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, tables_dir, "cargo_moves"), _t(spark, tables_dir, "berthings")


def port_monthly_tonnage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.port_monthly_tonnage(*_cb(spark, tables_dir))


def commodity_monthly_tonnage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.commodity_monthly_tonnage(*_cb(spark, tables_dir))


def top_ports_by_tonnage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.top_ports_by_tonnage(*_cb(spark, tables_dir))


def top_commodities_per_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.top_commodities_per_port(*_cb(spark, tables_dir))


def navigation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.navigation_mix(*_cb(spark, tables_dir))


def origin_destination_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.origin_destination_flows(*_cb(spark, tables_dir))


def tonnage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.tonnage_rollup(*_cb(spark, tables_dir))


def direction_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.direction_pivot(*_cb(spark, tables_dir))


def port_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.port_yoy_growth(*_cb(spark, tables_dir))


def port_running_tonnage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.port_running_tonnage(*_cb(spark, tables_dir))


def cargo_nature_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.cargo_nature_cube(*_cb(spark, tables_dir))


def tonnage_sample_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.tonnage_sample_estimate(*_cb(spark, tables_dir))


def inland_route_tonnage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tonnage.inland_route_tonnage(
        _t(spark, tables_dir, "cargo_waterways"), _t(spark, tables_dir, "cargo_regions"),
        _t(spark, tables_dir, "cargo_rivers"), *_cb(spark, tables_dir))


# --- occupancy ---------------------------------------------------------------


# --- times -------------------------------------------------------------------

def _bt(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, tables_dir, "berthings"), _t(spark, tables_dir, "berthing_times")


def port_wait_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return times.port_wait_time_stats(*_bt(spark, tables_dir))


def wait_time_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return times.wait_time_quantiles_approx(*_bt(spark, tables_dir))


def stay_time_by_navigation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return times.stay_time_by_navigation(*_bt(spark, tables_dir))


def stoppage_hours_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return times.stoppage_hours_by_reason(_t(spark, tables_dir, "berthing_stoppages"))


def net_operating_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return times.net_operating_time(*_bt(spark, tables_dir), _t(spark, tables_dir, "berthing_stoppages"))


# --- port calls ---------------------------------------------------------------

def port_queue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls.port_queue_daily(_t(spark, tables_dir, "berthings"))


def berth_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls.berth_idle_gaps(_t(spark, tables_dir, "berthings"))


def berth_wait_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls.berth_wait_causes(_t(spark, tables_dir, "berthings"))


def vessel_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls.vessel_turnaround(_t(spark, tables_dir, "berthings"))


def regional_call_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls.regional_call_report(*_bt(spark, tables_dir))


def cargo_fact_by_commodity_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cargo fact, read it back and weigh its containerised commodities per month."""
    return calls.commodity_month_weights(cargo_fact(spark, tables_dir))


# --- vessels and the port network --------------------------------------------

def distinct_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessels.distinct_vessels(_t(spark, tables_dir, "berthings"))


def distinct_vessels_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessels.distinct_vessels_approx(_t(spark, tables_dir, "berthings"))


def vessel_port_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessels.vessel_port_calls(_t(spark, tables_dir, "berthings"))


def vessel_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every berthing with a lasting vessel identity, then sum up each vessel."""
    identified = vessels.identified_berthings(_t(spark, tables_dir, "berthings"))
    version = write_version(identified, f"{new_work_dir(spark, 'lake')}/identified_berthings")
    return vessels.vessel_register(read_version(spark, version))


def vessel_itinerary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessels.vessel_itinerary(_t(spark, tables_dir, "berthings"))


def port_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessels.port_transition_counts(_t(spark, tables_dir, "berthings"))


def port_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessels.port_network_rank(_t(spark, tables_dir, "berthings"))


def port_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessels.port_network_components(_t(spark, tables_dir, "berthings"))


# --- data quality --------------------------------------------------------------

def _all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: _t(spark, tables_dir, name) for name in TRUSTED_TABLES}


def parse_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.parse_failure_report(*_bt(spark, tables_dir), _t(spark, tables_dir, "cargo_moves"),
                                        _t(spark, tables_dir, "container_lines"))


def orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_report(_all_tables(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_key_report(_all_tables(spark, tables_dir))


def berthing_timeline_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.berthing_timeline_violations(_t(spark, tables_dir, "berthings"))


def container_weight_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.container_weight_reconciliation(_t(spark, tables_dir, "cargo_moves"),
                                                   _t(spark, tables_dir, "container_lines"))


def commodity_weight_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.commodity_weight_outliers(_t(spark, tables_dir, "cargo_moves"))


def late_reported_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_reported_berthings(_t(spark, tables_dir, "berthings"))


def quarantine_cargo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and quarantined cargo written as two tables; one row per cargo row."""
    root = new_work_dir(spark, "quarantine")
    return quality_jobs.quarantine_cargo(_t(spark, tables_dir, "cargo_moves"), _t(spark, tables_dir, "berthings"),
                                         root)


# --- archives, landing and trusted layers -------------------------------------

def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "archives")


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_members(_archives(spark, tables_dir))


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_lines(_archives(spark, tables_dir))


def member_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.member_routing(_archives(spark, tables_dir))


def delimited_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.delimited_scan(_archives(spark, tables_dir))


def year_window(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-01") -> DataFrame:
    return archives.year_window(_archives(spark, tables_dir), as_of)


def _land(spark: SparkSession, tables_dir: str, tables: set[str] | None = None) -> tuple[str, DataFrame]:
    root = new_work_dir(spark, "lake")
    landed = lake_jobs.land_archives(_archives(spark, tables_dir), root, new_work_dir(spark, "staging"), tables)
    return root, landed


def land_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every staged archive; one row per landed batch."""
    return _land(spark, tables_dir)[1]


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, _ = _land(spark, tables_dir)
    return lake.landing_inventory(spark, root)


def contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, _ = _land(spark, tables_dir)
    return lake_jobs.contract_check(spark, root)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, _ = _land(spark, tables_dir)
    return lake_jobs.schema_drift_report(spark, root)


def landing_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land irregular deliveries and describe every landed column."""
    root = new_work_dir(spark, "lake")
    landed = lake_jobs.land_archives(_t(spark, tables_dir, "archive_deliveries"), root, new_work_dir(spark, "staging"))
    return lake_jobs.landing_dictionary(landed, root)


def archive_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns that each repeated delivery of a batch changed."""
    return archives.revision_diff(_t(spark, tables_dir, "archive_deliveries"))


def cargo_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of each cargo row, with the downloads that brought and replaced it."""
    return lineage_jobs.write_row_versions(_t(spark, tables_dir, "archive_deliveries"), "Carga",
                                           f"{new_work_dir(spark, 'lake')}/cargo_history")


def fact_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive rows behind each row of the cargo fact."""
    return lineage_jobs.fact_provenance(_archives(spark, tables_dir))


def build_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, _ = _land(spark, tables_dir)
    return lake_jobs.build_trusted(spark, root)


def trusted_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Land and conform one published table; return the trusted table as stored."""
    root, _ = _land(spark, tables_dir, {table})
    lake_jobs.build_trusted(spark, root, {table})
    return lake.read_trusted(spark, root, table, CONTRACTS[table].schema())


def trusted_berthing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "Atracacao")


def trusted_cargo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "Carga")


def trusted_container_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "Carga_Conteinerizada")


def trusted_cargo_waterway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "Carga_Hidrovia")


def trusted_cargo_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "Carga_Regiao")


def trusted_cargo_river(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "Carga_Rio")


def trusted_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "TaxaOcupacao")


def trusted_occupancy_cargo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "TaxaOcupacaoComCarga")


def trusted_occupancy_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "TaxaOcupacaoTOAtracacao")


def trusted_occupancy_operation_alt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "TaxaOcupacaoTOAatracacao")


def trusted_berthing_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "TemposAtracacao")


def trusted_stoppages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_table(spark, tables_dir, "TemposAtracacaoParalisacao")


def full_refresh(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-01") -> DataFrame:
    """Archives to both facts in one rerunnable job; rows per written fact partition.

    ``in_window`` marks the three complete calendar years before ``as_of``.
    """
    root = new_work_dir(spark, "lake")
    refresh.full_refresh(_archives(spark, tables_dir), root, new_work_dir(spark, "staging"), as_of)
    window = [str(year) for year in refresh.complete_years(as_of)]
    return facts_jobs.partition_counts(spark, root).withColumn(
        "in_window", F.coalesce(F.col("ano").isin(window), F.lit(False)))


def gated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each delivery in turn and publish it whole or hold it back."""
    return gated_jobs.gated_refresh(_t(spark, tables_dir, "archive_deliveries"), new_work_dir(spark, "lake"),
                                    new_work_dir(spark, "staging"))


def refresh_fact_years(spark: SparkSession, tables_dir: str, years: tuple[str, ...] = ("2024",)) -> DataFrame:
    """Build both facts, then rebuild only the listed years; rows per partition afterwards."""
    root = new_work_dir(spark, "lake")
    b, t = _bt(spark, tables_dir)
    c, lines = _t(spark, tables_dir, "cargo_moves"), _t(spark, tables_dir, "container_lines")
    facts_jobs.write_berthing_fact(b, t, root)
    facts_jobs.write_cargo_fact(c, b, lines, root)
    facts_jobs.refresh_fact_years(b, t, c, lines, root, list(years))
    counts = facts_jobs.partition_counts(spark, root)
    return counts.withColumn("rewritten", F.coalesce(F.col("ano").isin(list(years)), F.lit(False)))


# --- incremental jobs ------------------------------------------------------------


# --- learned reports ------------------------------------------------------------
