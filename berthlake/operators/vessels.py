"""Vessel reports and the port network built from vessel movements.

A vessel is the IMO number text with surrounding blanks removed; berthings
without one are not vessel calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthlake.functions import hours_between, month_number, parse_timestamp, to_int
from berthlake.operators.components import connected, cut
from berthlake.operators.stats import exact_percentiles

DAMPING = 0.85


def vessel(c: Column | str = "numero_do_imo") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c)


def distinct_vessels(berthings: DataFrame) -> DataFrame:
    """Exact distinct vessels and calls per port and year."""
    b = (berthings.select("porto_atracacao", "id_atracacao", vessel().alias("v"), to_int("ano").alias("year"))
         .where(F.col("year").isNotNull()))
    return b.groupBy("porto_atracacao", "year").agg(F.countDistinct("v").alias("vessels"),
                                                    F.countDistinct("id_atracacao").alias("calls"))


def distinct_vessels_approx(berthings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vessels per port and month with a HyperLogLog++ sketch.

    Sketches merge on the map side, so the cost per group is a few kilobytes
    whatever its size. With ``rsd`` 0.01 the typical error is about 1 %.
    """
    b = (berthings.select("porto_atracacao", vessel().alias("v"), to_int("ano").alias("year"),
                          month_number("mes").alias("month"))
         .where(F.col("year").isNotNull() & F.col("month").isNotNull()))
    return b.groupBy("porto_atracacao", "year", "month").agg(
        F.approx_count_distinct("v", rsd).alias("approx_vessels"))


def vessel_port_calls(berthings: DataFrame) -> DataFrame:
    """Per vessel: calls, distinct ports and first and last parsed arrival."""
    b = (berthings.select(vessel().alias("numero_do_imo"), "id_atracacao", "porto_atracacao",
                          parse_timestamp("data_chegada").alias("arrival"))
         .where(F.col("numero_do_imo").isNotNull()))
    return b.groupBy("numero_do_imo").agg(
        F.countDistinct("id_atracacao").alias("calls"), F.countDistinct("porto_atracacao").alias("ports"),
        F.min("arrival").alias("first_arrival"), F.max("arrival").alias("last_arrival"))


def _number(c: str) -> Column:
    """A vessel's number without surrounding blanks; NULL where nothing is left."""
    return F.nullif(F.trim(F.col(c)), F.lit(""))


def identified_berthings(berthings: DataFrame) -> DataFrame:
    """Every berthing with a ``vessel_id`` that also covers calls without an IMO number.

    That is the IMO number, or else the only one that berthings with the same
    captaincy number show, or else the captaincy number; NULL without either.
    """
    imo, captaincy = _number("numero_do_imo"), _number("numero_da_capitania")
    shown = (berthings.select(captaincy.alias("captaincy"), imo.alias("imo")).where("captaincy IS NOT NULL")
             .groupBy("captaincy").agg(F.min("imo").alias("only"), F.max("imo").alias("last")).where("only = last"))
    vessel_id = F.coalesce(F.concat(F.lit("imo:"), F.coalesce(imo, F.col("only"))), F.concat(F.lit("capitania:"), captaincy))
    return (berthings.join(shown, captaincy == F.col("captaincy"), "left")
            .withColumn("vessel_id", vessel_id).select(*berthings.columns, "vessel_id"))


def vessel_register(identified: DataFrame) -> DataFrame:
    """Each vessel of ``identified_berthings``: captaincy numbers, calls, calls known only by these numbers, and arrivals."""
    arrival = parse_timestamp("data_chegada")
    return (identified.where(F.col("vessel_id").isNotNull()).groupBy("vessel_id")
            .agg(F.array_sort(F.collect_set(_number("numero_da_capitania"))).alias("capitania_numbers"),
                 F.countDistinct("id_atracacao").alias("calls"),
                 F.countDistinct(F.when(_number("numero_do_imo").isNull(), F.col("id_atracacao"))).alias("inferred_calls"),
                 F.min(arrival).alias("first_arrival"), F.max(arrival).alias("last_arrival")))


def vessel_calls(berthings: DataFrame) -> DataFrame:
    """Distinct vessel calls with parsed arrival and the latest parsed departure of their id."""
    calls = (berthings.select(vessel().alias("numero_do_imo"), "id_atracacao", "porto_atracacao",
                              parse_timestamp("data_chegada").alias("arrival"))
             .where(F.col("numero_do_imo").isNotNull() & F.col("arrival").isNotNull())
             .dropDuplicates())
    departure = (berthings.select("id_atracacao", parse_timestamp("data_desatracacao").alias("d"))
                 .groupBy("id_atracacao").agg(F.max("d").alias("departure")))
    return calls.join(departure, "id_atracacao", "left")


def vessel_itinerary(berthings: DataFrame) -> DataFrame:
    """Each vessel call with its sequence number, previous port and hours since leaving it."""
    calls = vessel_calls(berthings)
    w = Window.partitionBy("numero_do_imo").orderBy("arrival", "id_atracacao", "porto_atracacao")
    return calls.select(
        "numero_do_imo", "id_atracacao", "porto_atracacao", "arrival",
        F.row_number().over(w).cast("int").alias("seq"),
        F.lag("porto_atracacao").over(w).alias("prev_port"),
        hours_between(F.col("arrival"), F.lag("departure").over(w)).alias("hours_since_prev_departure"))


def port_transitions(berthings: DataFrame) -> DataFrame:
    """Consecutive calls of one vessel at two different non-NULL ports."""
    calls = vessel_calls(berthings)
    w = Window.partitionBy("numero_do_imo").orderBy("arrival", "id_atracacao", "porto_atracacao")
    steps = calls.select("numero_do_imo", F.lag("porto_atracacao").over(w).alias("from_port"),
                         F.col("porto_atracacao").alias("to_port"),
                         hours_between(F.col("arrival"), F.lag("arrival").over(w)).alias("gap_hours"))
    return steps.where(F.col("from_port").isNotNull() & F.col("to_port").isNotNull()
                       & (F.col("from_port") != F.col("to_port")))


def port_transition_counts(berthings: DataFrame) -> DataFrame:
    """Weighted edges of the port network: transitions, vessels and median gap per port pair."""
    steps = port_transitions(berthings)
    g = ["from_port", "to_port"]
    counts = steps.groupBy(*g).agg(F.count(F.lit(1)).alias("transitions"),
                                   F.countDistinct("numero_do_imo").alias("vessels"))
    med = exact_percentiles(steps, g, "gap_hours", {"median_gap_hours": 0.5})
    return counts.join(med, g, "left").select(*g, "transitions", "vessels", "median_gap_hours")


def port_network_rank(berthings: DataFrame, tol: float = 1e-12, steps: int = 10) -> DataFrame:
    """Weighted PageRank of ports over the vessel-movement network.

    Each step gives every port an even start plus the damped share of its
    neighbours' scores. Ports without out-edges spread their rank evenly, which
    scales all scores alike, so it is left out of the steps and made up for by
    scaling the scores to a sum of 1 at the end. Scores are checkpointed every
    ``steps`` steps, until these change them by less than ``tol`` in all.
    """
    edges = cut(port_transition_counts(berthings).select("from_port", "to_port", "transitions"))
    out = edges.groupBy("from_port").agg(F.sum("transitions").alias("out"))
    shares = cut(edges.join(out, "from_port").select(F.col("from_port").alias("port"), F.col("to_port").alias("next"),
                                                      (DAMPING * F.col("transitions") / F.col("out")).alias("share")))
    ports = edges.select(F.explode(F.array("from_port", "to_port")).alias("port")).distinct()
    start = cut(ports.select("port", (1 / F.count(F.lit(1)).over(Window.partitionBy())).alias("score")))
    scores, change = start, tol
    while change >= tol:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(steps):
            passed = scores.join(shares, "port").select(F.col("next").alias("port"), (F.col("score") * F.col("share")).alias("score"))
            scores = start.union(passed).groupBy("port").agg(F.sum("score").alias("score"))
        scores = cut(scores)
        change = scores.join(before, "port").agg(F.coalesce(F.sum(F.abs(F.col("score") - F.col("before"))), F.lit(0.0))).first()[0]
    rank = F.col("score") / F.sum("score").over(Window.partitionBy())
    return (scores.select(F.col("port").alias("porto_atracacao"), rank.alias("rank_value"))
            .withColumn("position", F.row_number().over(Window.orderBy(F.desc("rank_value"), "porto_atracacao")).cast("int")))


def port_network_components(berthings: DataFrame) -> DataFrame:
    """Connected components of the port network, named by their smallest port.

    Ports that no vessel links with another are components of their own. Long
    chains of ports are halved in each step, so wide networks need few steps.
    """
    ports = berthings.select(F.col("porto_atracacao").alias("port")).where(F.col("port").isNotNull()).distinct()
    groups = connected(port_transitions(berthings).select(F.col("from_port").alias("a"), F.col("to_port").alias("b")))
    labels = ports.join(groups, ports.port == groups.id, "left").select("port", F.coalesce("component", "port").alias("label"))
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(size, "label").select(F.col("port").alias("porto_atracacao"),
                                             F.col("label").alias("component"), "component_size")
