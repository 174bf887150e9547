"""Column helpers that turn published text into typed values.

Everything here is a ``Column -> Column`` built from Spark's own
expressions, so it stays inside whole-stage code generation and never raises
on bad input, whatever the session's ANSI setting: text that does not parse
becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first milestone format of the published files.
TIMESTAMP_PATTERN = "dd/MM/yyyy HH:mm:ss"
_TIMESTAMP_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Portuguese month abbreviations as published in the ``Mes`` column, January first.
MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma(c: Column | str) -> Column:
    """Blanks around the text removed and every comma turned into a point."""
    return F.translate(F.trim(_col(c)), ",", ".")


def parse_weight(c: Column | str) -> Column:
    """Decimal-comma text as a double, unrounded; unreadable text is NULL.

    ``12,5`` gives 12.5, ``1,5E-2`` 0.015 and ``NaN`` NaN; ``1.234,56``,
    ``x``, ``-`` and the empty string give NULL.
    """
    return decimal_comma(c).try_cast("double")


def parse_number(c: Column | str) -> Column:
    """Like :func:`parse_weight`, but NaN also becomes NULL."""
    v = parse_weight(c)
    return F.when(~F.isnan(v), v)


def parse_duration(c: Column | str, scale: int = 3) -> Column:
    """Decimal-comma text as a 32-bit float rounded half up to ``scale`` places.

    The value narrows to float before rounding, so ``1,0005`` gives 1.0.
    """
    return F.round(decimal_comma(c).try_cast("float"), scale)


def parse_timestamp(c: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text as that wall-clock time in UTC.

    Only the exact two-digit form of a valid date and time parses; any other
    text, such as ``5/3/2023 14:07:09``, ``2023-03-05 14:07:09``,
    ``31/02/2023 00:00:00`` or ``n/a``, gives NULL. The explicit zone offset
    makes the result independent of the session time zone.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(TIMESTAMP_PATTERN + "XXX"))
    return F.when(c.rlike(_TIMESTAMP_SHAPE), parsed)


def timestamp_year(c: Column | str) -> Column:
    """Year written in a valid timestamp text, whatever the session time zone; else NULL."""
    return F.when(parse_timestamp(c).isNotNull(), F.substring(_col(c), 7, 4).cast("int"))


def timestamp_month(c: Column | str) -> Column:
    """Month written in a valid timestamp text, whatever the session time zone; else NULL."""
    return F.when(parse_timestamp(c).isNotNull(), F.substring(_col(c), 4, 2).cast("int"))


def month_number(c: Column | str) -> Column:
    """``jan``..``dez`` as 1..12; anything else NULL."""
    c = _col(c)
    expr = None
    for i, name in enumerate(MONTHS, start=1):
        expr = (F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i)))
    return expr.cast("int")


def to_int(c: Column | str) -> Column:
    """Integer text as an int; anything else NULL."""
    return _col(c).try_cast("int")


def hours_between(end: Column, start: Column) -> Column:
    """Hours from ``start`` to ``end`` (timestamps), negative when reversed."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def occupancy_day(day: Column | str, month: Column | str, year: Column | str) -> Column:
    """Date from integer day, month and year texts; invalid dates give NULL."""
    d, m, y = to_int(day), to_int(month), to_int(year)
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    ok = d.isNotNull() & m.isNotNull() & y.between(1, 9999) & d.between(1, 31) & m.between(1, 12)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))
