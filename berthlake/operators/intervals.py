"""Stretches of time, given in seconds from ``a`` to ``z``: cutting them into days and counting overlaps once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def by_day(df: DataFrame) -> DataFrame:
    """Each stretch cut at midnight UTC, with the ``day`` of every part. Stretches of no length are left out."""
    days = F.sequence(F.floor(F.col("a") / DAY_SECONDS), F.floor((F.col("z") - 1) / DAY_SECONDS))
    start = F.col("n") * DAY_SECONDS
    return (df.where("z > a").withColumn("n", F.explode(days))
            .withColumns({"a": F.greatest("a", start), "z": F.least("z", start + DAY_SECONDS),
                          "day": F.date_from_unix_date(F.col("n").cast("int"))}).drop("n"))


def newly_covered(df: DataFrame, *group: str) -> DataFrame:
    """Adds ``seconds``, the part of each stretch that no earlier one of its group covers.

    Their sum is the time covered by the group, overlaps counted once.
    """
    earlier = Window.partitionBy(*group).orderBy("a", "z").rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("seconds", F.greatest(F.lit(0), F.col("z") - F.greatest("a", F.max("z").over(earlier))))
