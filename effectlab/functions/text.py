"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed from both ends of a field: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"

#: Tokens that mean "missing" once a field is trimmed.
MISSING_TOKENS = ("", "NA")

#: The four event-type spelling fixes of the analysis, applied in this order to every
#: occurrence, case-sensitively: (text to find, replacement).
LABEL_FIXES = (
    ("Strategic development", "Strategic Development"),
    ("Violence against civilians", "Violence Against Civilians"),
    ("Battle-no change of territory", "Battle-No change of territory"),
    ("Remote violence", "Remote Violence"),
)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c: Column | str) -> Column:
    """Strip space, tab, CR and LF from both ends (Spark's ``trim`` strips spaces only)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Trim, then make the missing tokens (empty text, ``NA``) null."""
    t = trim_whitespace(c)
    return F.when(~t.isin(*tokens), t)


def is_blank(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True for a non-null value that is a missing token after trimming."""
    return col_(c).isNotNull() & trim_whitespace(c).isin(*tokens)


def normalize_labels(c: Column | str, fixes: tuple[tuple[str, str], ...] = LABEL_FIXES) -> Column:
    """Apply literal, case-sensitive replacements of every occurrence, in order."""
    out = col_(c)
    for find, repl in fixes:
        out = F.replace(out, F.lit(find), F.lit(repl))
    return out
