"""Berthing and cargo facts and the operators they are built from.

Grain of the cargo fact: one row per cargo row, berthing row and container
line that join. A containerised cargo with three lines gives three rows, each
carrying the cargo's gross weight and the same net weight, so summing weights
over the fact over-counts; this is the published fact's definition and is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthlake.functions import parse_duration, parse_timestamp, parse_weight
from berthlake.session import work_root

# Packaging text that marks containerised cargo; the test is exact.
CONTAINERISED = "Conteinerizada"

MILESTONES = ["data_atracacao", "data_chegada", "data_desatracacao",
              "data_inicio_operacao", "data_termino_operacao"]
DURATIONS = ["tespera_atracacao", "tespera_inicio_op", "toperacao",
             "tespera_desatracacao", "tatracado", "testadia"]
LOCATION_COLUMNS = ["coordenadas", "regiao_hidrografica", "instalacao_portuaria_em_rio"]
BERTHING_LOOKUP = ["id_atracacao", "ano", "mes", "porto_atracacao", "sguf"]

# Columns that classify a cargo, and those that describe a berth: many rows share each combination of their values.
CARGO_TRAITS = ["tipo_operacao_da_carga", "carga_geral_acondicionamento", "conteiner_estado", "tipo_navegacao",
                "flag_autorizacao", "flag_cabotagem", "flag_cabotagem_movimentacao", "flag_conteiner_tamanho",
                "flag_longo_curso", "flag_mc_operacao_carga", "flag_offshore", "flag_transporte_via_interior",
                "percurso_transporte_em_vias_interiores", "percurso_transporte_interiores", "st_natureza_carga",
                "natureza_da_carga", "sentido"]
BERTH_TRAITS = ["cdtup", "id_berco", "berco", "porto_atracacao", "apelido_instalacao_portuaria", "complexo_portuario",
                "tipo_da_autoridade_portuaria", "municipio", "uf", "sguf", "regiao_geografica"]
# Up to this many combinations are numbered; they are broadcast, at a few hundred bytes each.
MOST_COMBINATIONS = 100_000
# Places in the bitmap of wanted ids, which every task gets: 16 MB, however many ids there are.
BITMAP_PLACES = 1 << 27


# --- small table operators -------------------------------------------------

def drop_location_columns(berthings: DataFrame) -> DataFrame:
    """Berthings without coordinates, hydrographic region and river flag."""
    return berthings.drop(*LOCATION_COLUMNS)


def berthing_lookup(berthings: DataFrame) -> DataFrame:
    """The berthing columns cargo needs: id, period, port and state. No dedup."""
    return berthings.select(*BERTHING_LOOKUP)


def period_columns(df: DataFrame) -> DataFrame:
    """Copies of ``ano`` and ``mes`` as the operation-start period columns."""
    return df.withColumns({"ano_data_inicio_operacao": F.col("ano"),
                           "mes_data_inicio_operacao": F.col("mes")})


def is_containerised(packaging: Column) -> Column:
    """True only for the exact packaging text; NULL packaging is not containerised."""
    return F.coalesce(packaging == F.lit(CONTAINERISED), F.lit(False))


def commodity_code(packaging: Column, own: Column, line: Column) -> Column:
    """Containerised cargo takes its container line's commodity, other cargo its own."""
    return F.when(is_containerised(packaging), line).otherwise(own)


def net_weight(packaging: Column, line_total: Column, gross: Column) -> Column:
    """Containerised cargo takes the container-line total, other cargo its gross weight."""
    return F.when(is_containerised(packaging), line_total).otherwise(gross)


# --- copied columns ----------------------------------------------------------

def as_one_text(columns: Sequence[str]) -> Column:
    """Text columns as one text, with a tab between values.

    Most values are short, so longer separators, as in JSON, would count. A
    backslash in a value becomes a backslash and b, a tab a backslash and t;
    NULL is a backslash and n.
    """
    escaped = [F.replace(F.replace(F.col(c), F.lit("\\"), F.lit("\\b")), F.lit("\t"), F.lit("\\t")) for c in columns]
    return F.concat_ws("\t", *[F.coalesce(text, F.lit("\\n")) for text in escaped])


def fold_columns(df: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, and all others, which are text, as one text in ``_folded``.

    A shuffled row takes at least 16 bytes for each text column, however short.
    Rows that are shuffled several times before anything needs their other
    columns are about half as large with these in one text.
    """
    return df.select(*keep, as_one_text([c for c in df.columns if c not in keep]).alias("_folded"))


def unfold_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``fold_columns`` put together, named in the same order, in place of ``_folded``."""
    texts = df.withColumn("_folded", F.split("_folded", "\t", -1))
    plain = lambda text: F.replace(F.replace(text, F.lit("\\t"), F.lit("\t")), F.lit("\\b"), F.lit("\\"))
    return texts.withColumns({c: F.when(F.col("_folded")[i] != F.lit("\\n"), plain(F.col("_folded")[i]))
                              for i, c in enumerate(columns)}).drop("_folded")


def numbered_combinations(df: DataFrame, columns: list[str]) -> DataFrame | None:
    """The distinct combinations of ``columns``, with a number in ``_traits`` and all texts as one in ``_texts``.

    None where numbers wouldn't pay: without any columns, or with more than ``MOST_COMBINATIONS``.
    """
    if not columns:
        return None
    work_root(df.sparkSession)
    texts = df.select(as_one_text(columns).alias("_texts")).distinct().limit(MOST_COMBINATIONS + 1).coalesce(1)
    found = (unfold_columns(texts.withColumn("_folded", F.col("_texts")), columns)
             .withColumn("_traits", F.monotonically_increasing_id()).checkpoint())
    return found if found.count() <= MOST_COMBINATIONS else None


def number_traits(df: DataFrame, combinations: DataFrame) -> DataFrame:
    """``df`` with the number of their combination, as text, in place of the columns of ``combinations``."""
    columns = [c for c in combinations.columns if c in df.columns]
    known = combinations.select("_texts", F.col("_traits").cast("string"))
    return (df.withColumn("_texts", as_one_text(columns)).join(F.broadcast(known), "_texts", "left")
            .select(*[c for c in df.columns if c not in columns], "_traits"))


def joined_whole(df: DataFrame, keep: list[str], join: Callable[[DataFrame], DataFrame], together: Sequence[str],
                 traits: Sequence[str] = ()) -> DataFrame:
    """``join(df)``, with rows that have the same values of the columns ``together`` brought together for a partitioned write.

    All columns but ``keep`` travel folded, and the ``traits`` among them as the
    number of their combination. Without ``together`` they don't, so that a
    report which needs only some of them reads no others.
    """
    if not together:
        return join(df)
    combinations = numbered_combinations(df, [c for c in traits if c in df.columns])
    slim = number_traits(df, combinations) if combinations else df
    whole = unfold_columns(join(fold_columns(slim, keep)).hint("rebalance", *together), [c for c in slim.columns if c not in keep])
    if not combinations:
        return whole
    return whole.withColumn("_traits", F.col("_traits").cast("long")).join(
        F.broadcast(combinations.drop("_texts")), "_traits", "left").drop("_traits")


# --- joins -----------------------------------------------------------------

def possibly_among(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` occurs in ``ids``, and a few others, found without a shuffle of ``df``.

    Hashes of the ids are marked in a bitmap. An id whose hash meets another's
    mark is let through, so a join has to decide about the rows that are left.
    """
    place = F.pmod(F.xxhash64(column), F.lit(BITMAP_PLACES))
    marks = (ids.select(F.shiftright(place, 15).alias("_block"), place.bitwiseAND(F.lit(32767)).alias("_bit"))
             .groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_marks")))
    byte = F.conv(F.hex(F.expr("substring(_marks, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("long")
    return (df.withColumns({"_block": F.shiftright(place, 15), "_bit": place.bitwiseAND(F.lit(32767))})
            .join(F.broadcast(marks), "_block")
            .where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
            .select(*df.columns))


def join_berthing_times(berthings: DataFrame, times: DataFrame) -> DataFrame:
    """Every berthing with its durations row(s); berthings without one keep NULLs."""
    return berthings.join(times, "id_atracacao", "left")


def join_cargo_berthing(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Cargo with its berthing's period, port and state; orphans keep NULLs.

    A berthing id with k rows gives k rows. The join is a plain keyed outer
    join: adaptive execution splits the partition of a berthing that carries
    an outsized share of cargo, and turns the join into a broadcast only when
    the berthing side measures small at run time.
    """
    return cargo.join(berthing_lookup(berthings), "id_atracacao", "left")


def join_cargo_containers(cargo_berthing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per container line of each cargo row; cargo without lines stays once."""
    return cargo_berthing.join(lines, "id_carga", "left")


def container_weight_sum(cargo_berthing: DataFrame, lines: DataFrame) -> DataFrame:
    """Line weight summed per cargo over the rows of the cargo/line join.

    Equals grouping the joined rows by ``id_carga`` and summing the parsed line
    weight, including its multiplication by repeated cargo and berthing rows,
    without building that join: the joined rows of one cargo are every
    cargo/berthing row of it times every line of it, so the sum is
    (cargo/berthing rows) x (sum of its line weights). Both factors are
    grouped aggregations with map-side combining, so a cargo id that holds a
    large share of the rows never lands whole in one task. NULL when no line
    of the cargo has a readable weight.
    """
    multiplicity = (cargo_berthing.where(F.col("id_carga").isNotNull())
                    .groupBy("id_carga").agg(F.count(F.lit(1)).alias("_rows")))
    line_sums = (lines.where(F.col("id_carga").isNotNull())
                 .groupBy("id_carga")
                 .agg(F.sum(parse_weight("vl_peso_carga_conteinerizada")).alias("_line_sum")))
    return (multiplicity.join(line_sums, "id_carga", "left")
            .select("id_carga", (F.col("_rows") * F.col("_line_sum")).alias("soma_peso_conteinerizada")))


def attach_group_total(cargo_berthing: DataFrame, lines: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """``join_cargo_containers`` with each cargo's ``container_weight_sum`` on its rows.

    Where ``cargo_berthing`` holds only some of the rows, ``counted`` has the
    ``id_carga`` of all that the sums are taken over.

    The sums are grouped first, over just the columns they need, and reach the
    rows with the container lines, as cargo without lines has none. Nothing but
    that join needs the rows of one id together, so however many rows have the
    same id or none, adaptive execution can split them.
    """
    totals = container_weight_sum((counted or cargo_berthing).select("id_carga"), lines)
    return join_cargo_containers(cargo_berthing, lines.join(totals, "id_carga", "left"))


# --- facts -----------------------------------------------------------------

def berthing_fact_frame(berthings: DataFrame, times: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Typed berthing fact, 34 columns, one row per berthing/durations pair.

    Rows with the same values of the columns ``together`` (of ``ano`` and
    ``mes``) are brought together for a partitioned write.
    """
    slim = drop_location_columns(berthings)
    joined = joined_whole(slim, ["id_atracacao", "ano", "mes"], lambda df: join_berthing_times(df, times), together, BERTH_TRAITS)
    columns = [c for c in slim.columns + times.columns if c != "id_atracacao"]
    typed = joined.select("id_atracacao", *columns).withColumns({**{m: parse_timestamp(m) for m in MILESTONES},
                                                                 **{d: parse_duration(d) for d in DURATIONS}})
    return period_columns(typed)


def cargo_fact_frame(cargo: DataFrame, berthings: DataFrame, lines: DataFrame, together: Sequence[str] = (),
                     years: Sequence[str] | None = None) -> DataFrame:
    """Typed cargo fact, 34 columns, one row per cargo/berthing/container-line match.

    Rows with the same values of the columns ``together`` (of ``ano`` and
    ``mes``) are brought together for a partitioned write. With ``years``, only
    the rows of these ``ano`` values are made, the same as in the whole fact.
    """
    cargo_cols = cargo.columns
    counted = None
    if years is not None:
        counted = join_cargo_berthing(cargo.select("id_carga", "id_atracacao"), berthings)
        berthings = berthings.where(F.col("ano").isin(*years))
        cargo = possibly_among(cargo, berthings, "id_atracacao")
    j3 = joined_whole(cargo, ["id_carga", "id_atracacao"],
                      lambda df: attach_group_total(join_cargo_berthing(df, berthings), lines, counted), together, CARGO_TRAITS)
    if years is not None:
        j3 = j3.where(F.col("ano").isin(*years))
    packaging = F.col("carga_geral_acondicionamento")
    gross = parse_weight("vl_peso_carga_bruta")
    out = []
    for c in cargo_cols:
        if c == "cd_mercadoria":
            out.append(commodity_code(packaging, F.col(c), F.col("cd_mercadoria_conteinerizada")).alias(c))
        elif c == "vl_peso_carga_bruta":
            out.append(gross.alias(c))
        else:
            out.append(F.col(c))
    out += [F.col("ano"), F.col("mes"), F.col("porto_atracacao"), F.col("sguf"),
            net_weight(packaging, F.col("soma_peso_conteinerizada"), gross).alias("peso_liquido_da_carga"),
            F.col("ano").alias("ano_data_inicio_operacao"), F.col("mes").alias("mes_data_inicio_operacao")]
    return j3.select(*out)


# --- single-step reports ---------------------------------------------------

def parse_durations(times: DataFrame) -> DataFrame:
    """Each durations row with its six durations as rounded 32-bit floats."""
    return times.select("id_atracacao", *[parse_duration(d).alias(d) for d in DURATIONS])


def parse_weights(cargo: DataFrame, lines: DataFrame) -> DataFrame:
    """Gross cargo weights and container-line weights parsed to doubles, in one long table."""
    gross = cargo.select(F.lit("gross").alias("source"), "id_carga",
                         F.col("vl_peso_carga_bruta").alias("raw"))
    line = lines.select(F.lit("line").alias("source"), "id_carga",
                        F.col("vl_peso_carga_conteinerizada").alias("raw"))
    both = gross.unionByName(line)
    return both.withColumn("weight", parse_weight("raw"))


def parse_milestones(berthings: DataFrame) -> DataFrame:
    """Each berthing row with its five milestones as UTC timestamps."""
    order = ["data_chegada", "data_atracacao", "data_inicio_operacao",
             "data_termino_operacao", "data_desatracacao"]
    return berthings.select("id_atracacao", *[parse_timestamp(m).alias(m) for m in order])


def berthing_with_times(berthings: DataFrame, times: DataFrame) -> DataFrame:
    """Berthings with their duration texts; berthings without durations keep NULLs."""
    slim = berthings.select("id_atracacao", "porto_atracacao", "ano", "mes")
    return join_berthing_times(slim, times.select("id_atracacao", *DURATIONS))


def cargo_port_period(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Cargo rows with their berthing's year, month, port and state."""
    j = join_cargo_berthing(cargo.select("id_carga", "id_atracacao"), berthings)
    return j.select("id_carga", "id_atracacao", "ano", "mes", "porto_atracacao", "sguf")


def cargo_commodity_weight(cargo: DataFrame, berthings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per cargo-fact row: which rule chose its commodity and net weight, and the result."""
    slim = cargo.select("id_carga", "id_atracacao", "cd_mercadoria",
                        "carga_geral_acondicionamento", "vl_peso_carga_bruta")
    marked = lines.withColumn("_line", F.lit(True))
    j3 = attach_group_total(join_cargo_berthing(slim, berthings), marked)
    packaging = F.col("carga_geral_acondicionamento")
    rule = (F.when(~is_containerised(packaging), F.lit("own"))
            .when(F.col("_line").isNotNull(), F.lit("container_lines"))
            .otherwise(F.lit("container_no_lines")))
    return j3.select(
        "id_carga", rule.alias("rule"),
        commodity_code(packaging, F.col("cd_mercadoria"), F.col("cd_mercadoria_conteinerizada")).alias("cd_mercadoria"),
        net_weight(packaging, F.col("soma_peso_conteinerizada"),
                   parse_weight("vl_peso_carga_bruta")).alias("peso_liquido_da_carga"))
