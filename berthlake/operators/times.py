"""Waiting, operating, stay and stoppage time reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthlake.functions import hours_between, parse_number, parse_timestamp, timestamp_year, to_int
from berthlake.operators.stats import exact_percentiles


def parse_hours(c: Column | str) -> Column:
    """Decimal-comma hours as a double; NULL, unreadable, NaN or negative give NULL."""
    v = parse_number(c)
    return F.when(v >= 0, v)


def wait_pairs(berthings: DataFrame, times: DataFrame) -> DataFrame:
    """``(porto_atracacao, year, wait)``: each distinct berthing with each distinct wait of its id."""
    b = (berthings.select("id_atracacao", "porto_atracacao", "ano").dropDuplicates()
         .withColumn("year", to_int("ano")).where(F.col("year").isNotNull()))
    w = (times.select("id_atracacao", parse_hours("tespera_atracacao").alias("wait"))
         .where(F.col("wait").isNotNull()).dropDuplicates())
    return b.join(w, "id_atracacao").select("porto_atracacao", "year", "wait")


def port_wait_time_stats(berthings: DataFrame, times: DataFrame) -> DataFrame:
    """Count, mean, exact median and maximum waiting hours per port and year."""
    pairs = wait_pairs(berthings, times)
    g = ["porto_atracacao", "year"]
    stats = pairs.groupBy(*g).agg(F.count(F.lit(1)).alias("calls"), F.avg("wait").alias("mean_wait"),
                                  F.max("wait").alias("max_wait"))
    med = exact_percentiles(pairs, g, "wait", {"median_wait": 0.5})
    return (stats.join(med, [stats[c].eqNullSafe(med[c]) for c in g])
            .select(stats["porto_atracacao"], stats["year"], "calls", "mean_wait", "median_wait", "max_wait"))


def wait_time_quantiles_approx(berthings: DataFrame, times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile waits per port and year.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so
    partial sketches combine on the map side and a hot group costs no more
    memory than any other. Its rank error is at most 1/``accuracy`` of the
    group size.
    """
    pairs = wait_pairs(berthings, times)
    q = F.percentile_approx("wait", [0.5, 0.9, 0.99], accuracy)
    return (pairs.groupBy("porto_atracacao", "year").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("porto_atracacao", "year", "calls", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def stay_time_by_navigation(berthings: DataFrame, times: DataFrame) -> DataFrame:
    """Mean operating and total stay hours per navigation type and year."""
    nav = "tipo_de_navegacao_da_atracacao"
    b = (berthings.select("id_atracacao", nav, "ano").dropDuplicates()
         .withColumn("year", to_int("ano")).where(F.col("year").isNotNull()))
    t = times.dropDuplicates().select("id_atracacao", parse_hours("toperacao").alias("op"),
                                      parse_hours("testadia").alias("stay"))
    return (b.join(t, "id_atracacao").groupBy(nav, "year")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("op").alias("mean_operation_hours"),
                 F.avg("stay").alias("mean_stay_hours")))


def normalised_reason(c: Column | str) -> Column:
    """Stoppage reason without surrounding white space, lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def stoppage_hours_by_reason(stoppages: DataFrame) -> DataFrame:
    """Number of stoppages, valid ones and their hours per normalised reason and year."""
    s = stoppages.dropDuplicates().select(
        normalised_reason("descricao_tempo_desconto").alias("reason"),
        timestamp_year("dtinicio").alias("year"), parse_timestamp("dtinicio").alias("start"),
        parse_timestamp("dttermino").alias("end"))
    s = s.where(F.col("start").isNotNull())
    valid = F.col("end").isNotNull() & (F.col("end") >= F.col("start"))
    return s.groupBy("reason", "year").agg(
        F.count(F.lit(1)).alias("stoppages"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.coalesce(F.sum(F.when(valid, hours_between(F.col("end"), F.col("start")))), F.lit(0.0)).alias("hours"))


def net_operating_time(berthings: DataFrame, times: DataFrame, stoppages: DataFrame) -> DataFrame:
    """Per berthing: operating hours, stoppage hours inside the window and net hours.

    Stoppage intervals of one berthing are clipped to its operation window
    and merged where they overlap (a running maximum of interval ends opens
    a new merged interval whenever a start passes it), so overlapping
    stoppages count once.
    """
    b = (berthings.select("id_atracacao", parse_timestamp("data_inicio_operacao").alias("s"),
                          parse_timestamp("data_termino_operacao").alias("e"))
         .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") >= F.col("s")))
         .groupBy("id_atracacao").agg(F.min("s").alias("ws"), F.max("e").alias("we")))
    st = (stoppages.dropDuplicates()
          .select("id_atracacao", parse_timestamp("dtinicio").alias("a"), parse_timestamp("dttermino").alias("z"))
          .where(F.col("a").isNotNull() & F.col("z").isNotNull() & (F.col("z") >= F.col("a"))))
    clipped = (st.join(b, "id_atracacao")
               .select("id_atracacao", F.greatest("a", "ws").alias("a"), F.least("z", "we").alias("z"))
               .where(F.col("z") > F.col("a")))
    order = Window.partitionBy("id_atracacao").orderBy("a", "z")
    prev_end = F.max("z").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (clipped.withColumn("_new", F.when(prev_end.isNull() | (F.col("a") > prev_end), 1).otherwise(0))
               .withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    merged = (islands.groupBy("id_atracacao", "_island").agg(F.min("a").alias("a"), F.max("z").alias("z"))
              .groupBy("id_atracacao").agg(F.sum(hours_between(F.col("z"), F.col("a"))).alias("stoppage_hours")))
    reported = (times.select("id_atracacao", parse_hours("toperacao").alias("op"))
                .groupBy("id_atracacao").agg(F.min("op").alias("reported_operation")))
    op_hours = hours_between(F.col("we"), F.col("ws"))
    return (b.join(merged, "id_atracacao", "left").join(reported, "id_atracacao", "left")
            .select("id_atracacao", op_hours.alias("operation_hours"),
                    F.coalesce(F.col("stoppage_hours"), F.lit(0.0)).alias("stoppage_hours"),
                    (op_hours - F.coalesce(F.col("stoppage_hours"), F.lit(0.0))).alias("net_hours"),
                    "reported_operation"))
