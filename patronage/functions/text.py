"""Column expressions for raw text: white-space stripping, strict number, date and flag parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters stripped from both ends of every text value: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Accepted date-time layouts: yyyy-MM-dd, or yyyy-MM-dd HH:mm:ss.
STRICT_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-5][0-9]))?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space; empty text stays empty, null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_plain_decimal(c) -> Column:
    """True when the (already stripped) text is a plain decimal number."""
    return col_of(c).rlike(PLAIN_DECIMAL)


def to_double(c, dtype: T.DataType | None = None) -> Column:
    """Numeric parse: numeric types cast directly; text must be a plain decimal, else null.

    NaN is turned into null so that it never sorts above numbers or passes comparisons.
    """
    column = col_of(c)
    if dtype is not None and isinstance(dtype, T.NumericType):
        value = column.cast("double")
    else:
        value = F.when(is_plain_decimal(column), column.cast("double"))
    return F.when(~F.isnan(value), value)


def to_timestamp_strict(c) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` naming a real calendar date and time, else null.

    One regular-expression test checks the shape; the fields then sit at fixed positions."""
    column = col_of(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(column, pos, length).cast("int")

    has_time = F.length(column) == 19
    built = F.try_make_timestamp_ntz(
        years=part(1, 4), months=part(6, 2), days=part(9, 2),
        hours=F.when(has_time, part(12, 2)).otherwise(F.lit(0)),
        mins=F.when(has_time, part(15, 2)).otherwise(F.lit(0)),
        secs=F.when(has_time, part(18, 2)).otherwise(F.lit(0)).cast("decimal(8,6)"))
    return F.when(column.rlike(STRICT_DATETIME), built)


def yes_no_flag(c) -> Column:
    """1 for exactly ``Yes``, 0 for exactly ``No``, null for anything else (case-sensitive)."""
    column = col_of(c)
    return (F.when(column == "Yes", F.lit(1)).when(column == "No", F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def _seconds_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c) + F.date_format(c, "SSSSSS").cast("int") / 1e6


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` rounded down, for timestamp_ntz values.

    Calendar days minus one when the end's time of day is earlier than the start's; no time
    zone enters, so daylight-saving changes never shorten a day.
    """
    s, e = col_of(start), col_of(end)
    whole = F.datediff(F.to_date(e), F.to_date(s))
    return (whole - F.when(_seconds_of_day(e) < _seconds_of_day(s), 1).otherwise(0)).cast("int")


def ntz_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz value, with no time zone applied,
    so the order of the values is kept exactly (for sort keys that must be negated)."""
    v = col_of(c)
    micros_of_day = ((F.hour(v) * 3600 + F.minute(v) * 60 + F.second(v)).cast("long") * 1_000_000
                     + F.date_format(v, "SSSSSS").cast("long"))
    return F.datediff(F.to_date(v), F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000 \
        + micros_of_day


def clip(c, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; null stays null."""
    column = col_of(c)
    return F.when(column.isNull(), column).otherwise(F.least(F.greatest(column, F.lit(lo)), F.lit(hi)))


def round_half_up(c, digits: int = 2) -> Column:
    """Round half up on the decimal representation (Spark ``round``)."""
    return F.round(col_of(c), digits)
