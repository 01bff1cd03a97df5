"""Parsing text into numbers and dates, with null on failure rather than an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from effectlab.functions.text import col_, trim_whitespace

# Java regular expressions anchored with \A and \z: `$` would also match before a final
# newline, so "12\n" would pass.
#: An unsigned decimal number made only of digits and at most one dot: 12.5, .5 and 7.
UNSIGNED_DECIMAL = r"\A(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
#: The same with an optional leading minus sign.
SIGNED_DECIMAL = r"\A-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
#: An integer: an optional minus and digits.
INTEGER = r"\A-?[0-9]+\z"
#: Microseconds of a day in UTC.
DAY_MICROS = 86_400_000_000
#: Date layouts accepted for event days.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def parse_decimal(c: Column | str, pattern: str = UNSIGNED_DECIMAL) -> Column:
    """Text to double when the whole text matches `pattern`, else null."""
    x = col_(c)
    return F.when(x.rlike(pattern), x.try_cast("double"))


def parse_coordinate(c: Column | str, limit: float, signed: bool = True) -> Column:
    """Trimmed text to a coordinate within [-limit, limit], else null."""
    v = parse_decimal(trim_whitespace(c), SIGNED_DECIMAL if signed else UNSIGNED_DECIMAL)
    return F.when(v.between(-limit, limit), v)


def parse_integer(c: Column | str, dtype: str = "int") -> Column:
    """Text made of an optional minus and digits to an integer type, else null."""
    x = col_(c)
    return F.when(x.rlike(INTEGER), x.try_cast(dtype))


def parse_event_day(c: Column | str) -> Column:
    """Day from text ``YYYY-MM-DD`` or ``DD/MM/YYYY`` after trimming spaces; null if impossible."""
    x = F.trim(col_(c))
    return (F.when(x.rlike(ISO_DATE), F.try_to_date(x, "yyyy-MM-dd"))
             .when(x.rlike(DMY_DATE), F.try_to_date(x, "dd/MM/yyyy")))
