"""Reports on port calls over time: queues, idle berths, turnaround and regional comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthlake.functions import hours_between, month_number, parse_timestamp, to_int
from berthlake.operators.facts import berthing_fact_frame
from berthlake.operators.intervals import by_day, newly_covered
from berthlake.operators.occupancy import berth_stays
from berthlake.operators.stats import exact_percentiles

DAY_SECONDS = 86_400


def port_queue_daily(berthings: DataFrame) -> DataFrame:
    """Vessels waiting for a berth per port and UTC day: how many, the most at once, and their hours.

    A wait lasts from arrival up to, but not including, berthing. It is cut
    into days; arrivals into and departures from the queue are then summed per
    second before a running total finds the peak, so the window of a port's day
    never holds more than one row per second.
    """
    seconds = lambda c: F.unix_seconds(parse_timestamp(c))
    waits = (berthings.where(F.col("porto_atracacao").isNotNull())
             .select("porto_atracacao", "id_atracacao", seconds("data_chegada").alias("a"),
                     seconds("data_atracacao").alias("z"))
             .where("z > a").dropDuplicates())
    days = F.sequence(F.floor(F.col("a") / DAY_SECONDS), F.floor((F.col("z") - 1) / DAY_SECONDS))
    parts = waits.withColumn("n", F.explode(days)).select(
        "porto_atracacao", "n", F.greatest("a", F.col("n") * DAY_SECONDS).alias("a"),
        F.least("z", (F.col("n") + 1) * DAY_SECONDS).alias("z"))
    moments = F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("change"), (F.col("z") - F.col("a")).alias("waited")),
                      F.struct(F.col("z").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("waited")))
    changes = (parts.select("porto_atracacao", "n", F.explode(moments).alias("m"))
               .groupBy("porto_atracacao", "n", "m.at")
               .agg(F.sum("m.change").alias("change"), F.count(F.when(F.col("m.change") > 0, 1)).alias("waits"),
                    F.sum("m.waited").alias("waited")))
    so_far = Window.partitionBy("porto_atracacao", "n").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.withColumn("waiting", F.sum("change").over(so_far)).groupBy("porto_atracacao", "n")
            .agg(F.sum("waits").alias("waits"), F.max("waiting").alias("peak_waiting"),
                 (F.sum("waited") / 3600.0).alias("waiting_hours"))
            .select("porto_atracacao", F.date_add(F.lit("1970-01-01").cast("date"), F.col("n").cast("int")).alias("day"),
                    "waits", "peak_waiting", "waiting_hours"))


def berth_idle_gaps(berthings: DataFrame) -> DataFrame:
    """Stretches between a berth's first and last berthing in which no vessel occupies it.

    Berthings that start in the same second are combined first. A gap opens
    where a start lies after every earlier end.
    """
    stays = (berthings.where(F.col("id_berco").isNotNull())
             .select("id_berco", parse_timestamp("data_atracacao").alias("start"),
                     parse_timestamp("data_desatracacao").alias("end"))
             .where(F.col("end") >= F.col("start")).groupBy("id_berco", "start").agg(F.max("end").alias("end")))
    earlier = Window.partitionBy("id_berco").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (stays.select("id_berco", F.max("end").over(earlier).alias("idle_start"), F.col("start").alias("idle_end"))
            .where(F.col("idle_end") > F.col("idle_start"))
            .withColumn("idle_hours", hours_between(F.col("idle_end"), F.col("idle_start"))))


def vessel_turnaround(berthings: DataFrame) -> DataFrame:
    """Hours from arrival to unberthing of each distinct call, against the median of its port."""
    calls = (berthings.select("id_atracacao", "numero_do_imo", "porto_atracacao", parse_timestamp("data_chegada").alias("arrival"),
                              parse_timestamp("data_desatracacao").alias("unberthing"))
             .where(F.col("unberthing") >= F.col("arrival")).dropDuplicates()
             .withColumn("turnaround_hours", hours_between(F.col("unberthing"), F.col("arrival"))))
    medians = (exact_percentiles(calls, ["porto_atracacao"], "turnaround_hours", {"port_median_hours": 0.5})
               .withColumnRenamed("porto_atracacao", "port"))
    return (calls.join(medians, F.col("porto_atracacao").eqNullSafe(F.col("port"))).drop("port")
            .withColumn("excess_hours", F.col("turnaround_hours") - F.col("port_median_hours")))


def regional_call_report(berthings: DataFrame, times: DataFrame) -> DataFrame:
    """Monthly calls, mean waiting and mean berthed hours per state, region and country, beside the year before.

    A call counts once, and so does each distinct duration of a call, however
    often its rows repeat. Only calls with several different rows have to be
    searched for repeats; all others are summed as they are.
    """
    rows = (berthing_fact_frame(berthings, times)
            .select("id_atracacao", "sguf", "regiao_geografica", to_int("ano").alias("year"), month_number("mes").alias("month"),
                    "tespera_atracacao", "tatracado")
            .where(F.col("year").isNotNull() & F.col("month").isNotNull()).dropDuplicates())
    place = lambda level, name: F.struct(F.lit(level).alias("level"), name.alias("place"))
    figure = lambda name, value: F.struct(F.lit(name).alias("name"), value.cast("double").alias("value"))
    key = ["level", "place", "year", "month"]
    placed = (rows.withColumn("alone", F.count(F.lit(1)).over(Window.partitionBy("id_atracacao")) == 1)
              .withColumn("p", F.explode(F.array(place("state", F.col("sguf")), place("region", F.col("regiao_geografica")),
                                                 place("country", F.lit("all"))))))
    repeated = (placed.where("not alone")
                .withColumn("f", F.explode(F.array(figure("call", F.lit(None)), figure("wait", F.col("tespera_atracacao")),
                                                   figure("berthed", F.col("tatracado")))))
                .select("p.*", "year", "month", "id_atracacao", "f.*").dropDuplicates())
    value_of = lambda name: F.when(F.col("name") == name, F.col("value"))
    counted = (placed.where("alone").select("p.*", "year", "month", F.col("id_atracacao").alias("call"),
                                            F.col("tespera_atracacao").cast("double").alias("wait"),
                                            F.col("tatracado").cast("double").alias("berthed"))
               .unionByName(repeated.select(*key, F.when(F.col("name") == "call", F.col("id_atracacao")).alias("call"),
                                            value_of("wait").alias("wait"), value_of("berthed").alias("berthed"))))
    mean = lambda name: F.avg(F.when(~F.isnan(name), F.col(name)))
    monthly = counted.groupBy(*key).agg(F.count("call").alias("calls"), mean("wait").alias("mean_wait_hours"),
                                        mean("berthed").alias("mean_berthed_hours"))
    year_before = Window.partitionBy("level", "place", "month").orderBy("year").rangeBetween(-1, -1)
    return monthly.select("*", F.first("calls").over(year_before).alias("calls_prev_year"),
                          F.first("mean_wait_hours").over(year_before).alias("mean_wait_prev_year"),
                          F.first("mean_berthed_hours").over(year_before).alias("mean_berthed_prev_year"))


def commodity_month_weights(cargo_fact: DataFrame) -> DataFrame:
    """Net weight of containerised cargo per commodity and month, each cargo counted once.

    The fact repeats a cargo's net weight on every line. Cargoes that hold one
    commodity only are summed apart from mixed ones, whose weight can't be split.
    """
    period = ["ano", "mes"]
    cargoes = (cargo_fact.where(F.col("carga_geral_acondicionamento") == "Conteinerizada")
               .groupBy("cd_mercadoria", *period, "id_carga").agg(F.max("peso_liquido_da_carga").alias("weight"))
               .withColumn("mixed", F.count(F.lit(1)).over(Window.partitionBy(*period, "id_carga")) > 1))
    total = lambda mixed: F.coalesce(F.sum(F.when((F.col("mixed") == mixed) & ~F.isnan("weight"), F.col("weight"))), F.lit(0.0))
    return cargoes.groupBy("cd_mercadoria", *period).agg(
        F.count("id_carga").alias("cargo_count"), total(False).alias("sole_net_weight"), total(True).alias("mixed_net_weight"))


def berth_wait_causes(berthings: DataFrame) -> DataFrame:
    """How long each call waited while other calls took its berth, and how long while the berth stood free.

    Waits and stays meet by berth and UTC day, so a berth with a long history
    isn't compared with all of it. A pair that shares several days counts on
    the first of them.
    """
    wait = ["id_atracacao", "id_berco", "arrival", "berthing"]
    waits = (berthings.where(F.col("id_berco").isNotNull())
             .select("id_atracacao", "id_berco", parse_timestamp("data_chegada").alias("arrival"),
                     parse_timestamp("data_atracacao").alias("berthing"))
             .where("berthing > arrival").dropDuplicates()
             .withColumns({"a": F.unix_seconds("arrival"), "z": F.unix_seconds("berthing")}))
    on_days = lambda df, *columns: by_day(df.withColumns({"first": F.col("a"), "last": F.col("z")})).select(*columns, "day", "first", "last")
    stays = on_days(berth_stays(berthings, "id_atracacao"), "id_berco", "id_atracacao").toDF("berth", "other", "on", "from", "to")
    start = F.greatest("first", "from")
    blocked = (on_days(waits, *wait)
               .join(stays, (F.col("id_berco") == F.col("berth")) & (F.col("day") == F.col("on"))
                     & ~F.col("id_atracacao").eqNullSafe(F.col("other")) & (F.col("from") < F.col("last")) & (F.col("to") > F.col("first"))
                     & (F.unix_date("day") == F.floor(start / DAY_SECONDS)))
               .select(*wait, "other", start.alias("a"), F.least("last", "to").alias("z")))
    none = F.lit(None).cast("long")
    nothing = waits.select(*wait, F.lit(None).cast("string").alias("other"), none.alias("a"), none.alias("z"))
    return (newly_covered(blocked.unionByName(nothing), *wait).groupBy(*wait)
            .agg((F.sum("seconds") / 3600.0).alias("blocked_hours"), F.countDistinct("other").alias("blocking_calls"))
            .withColumn("wait_hours", hours_between(F.col("berthing"), F.col("arrival")))
            .select(*wait, "wait_hours", "blocked_hours", (F.col("wait_hours") - F.col("blocked_hours")).alias("free_hours"),
                    "blocking_calls"))
