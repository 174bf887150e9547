"""Exact order statistics per group without sorting a group in one task.

Values are first counted per ``(group, value)`` (a partially aggregated
shuffle, so repeated values of a hot group collapse on the map side). Slices
of neighbouring values, about 0.4 % wide, are then counted, which tells the
slice that holds each requested rank. Only the values of those slices are
sorted, so a group that holds most of all rows is still spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slice_of(value: Column) -> Column:
    """A number that never falls as the value grows: fine near zero, relative further out; NaN stays last."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * 256)


def _value_at(rank: Column) -> Column:
    """The value whose cumulative position range holds ``rank`` (1-based)."""
    return F.min(F.when((F.col("_cum") - F.col("_c") < rank) & (rank <= F.col("_cum")), F.col("_v")))


def exact_percentiles(df: DataFrame, groups: list[str], value: str,
                      fractions: dict[str, float]) -> DataFrame:
    """Per group, percentiles with linear interpolation between closest ranks.

    For fraction p over n sorted values the position is p x (n - 1)
    (0-based); the result interpolates between the values at the floor and
    ceiling of that position. p = 0.5 is the median, the mean of the two
    middle values when n is even. NULL values are ignored; a NULL group is a
    group like any other.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*groups, _slice_of(F.col(value)).alias("_slice"), F.col(value).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    positions = {name: F.lit(p) * (F.col("_n") - 1) for name, p in fractions.items()}
    ranks = F.array(*(end(at) + 1 for at in positions.values() for end in (F.floor, F.ceil)))
    whole = Window.partitionBy(*groups)
    upto = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = (counted.groupBy(*groups, "_slice").agg(F.sum("_c").alias("_in"))
              .withColumns({"_upto": F.sum("_in").over(upto), "_n": F.sum("_in").over(whole)})
              .where(F.exists(ranks, lambda r: (r > F.col("_upto") - F.col("_in")) & (r <= F.col("_upto"))))
              .select(*(F.col(c).alias(f"_of_{c}") for c in [*groups, "_slice"]),
                      (F.col("_upto") - F.col("_in")).alias("_before"), "_n"))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*groups, "_slice"]))
    ordered = (Window.partitionBy(*groups, "_slice").orderBy("_v")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pos = counted.join(slices, same).withColumn("_cum", F.col("_before") + F.sum("_c").over(ordered))
    aggs = []
    for name, at in positions.items():
        aggs += [_value_at(F.floor(at) + 1).alias(f"_{name}_lo"), _value_at(F.ceil(at) + 1).alias(f"_{name}_hi"),
                 F.first(at - F.floor(at)).alias(f"_{name}_f")]
    picked = pos.groupBy(*groups).agg(*aggs)
    out = [F.col(g) for g in groups]
    for name in fractions:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append((lo + (hi - lo) * f).alias(name))
    return picked.select(*out)
