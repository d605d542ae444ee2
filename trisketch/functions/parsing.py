"""Strict text-to-integer parsing as native column expressions.

A valid integer token is, after removing ASCII white space (space, tab, CR,
LF, FF, VT) at both ends, an optional ``+`` or ``-`` followed by one or more
ASCII digits whose value fits a signed 64-bit integer.  Leading zeros are
allowed.  Anything else (decimals, exponents, hex, words, non-ASCII digits or
spaces, empty text, values beyond 64 bits) is not an integer.

Everything is a trim, one regular expression and ``try_cast``, evaluated in the
JVM, so parsing never leaves whole-stage code generation and never raises on bad
input unless a strict caller asks it to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed around a token: space, tab, LF, VT, FF, CR.
_WS = " \t\n\x0b\f\r"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def trim_ascii(c: Column) -> Column:
    """Remove ASCII white space at both ends; other characters stay."""
    return F.btrim(c, F.lit(_WS))


def is_integer_token(trimmed: Column) -> Column:
    """True when an already trimmed text is a sign and ASCII digits."""
    return F.coalesce(trimmed.rlike(_INTEGER_PATTERN), F.lit(False))


def parse_int64(c: Column) -> Column:
    """The text's 64-bit value, or null when it is not a valid integer."""
    t = trim_ascii(c)
    return F.when(is_integer_token(t), _to_long(t))


def _to_long(trimmed: Column) -> Column:
    # try_cast returns null on overflow; the pattern has already excluded
    # everything that is not a sign followed by digits.
    return trimmed.try_cast("long")


def edge_line_fields(line: Column) -> dict[str, Column]:
    """Columns describing one ``u,v`` line, in the order rules apply.

    Returns ``blank``, ``n_fields``, ``first``/``second`` (trimmed text),
    ``src``/``dst`` (parsed values or null) and ``reason``: null for a valid
    line, else the first of ``blank``, ``field_count``, ``not_integer``,
    ``out_of_range`` that applies.
    """
    whole = trim_ascii(line)
    parts = F.split(line, ",", -1)
    n_fields = F.size(parts)
    first = trim_ascii(F.get(parts, 0))
    second = trim_ascii(F.get(parts, 1))
    first_ok = is_integer_token(first)
    second_ok = is_integer_token(second)
    src = F.when(first_ok, _to_long(first))
    dst = F.when(second_ok, _to_long(second))
    reason = (
        F.when(F.length(whole) == 0, F.lit("blank"))
        .when(n_fields != 2, F.lit("field_count"))
        .when(~(first_ok & second_ok), F.lit("not_integer"))
        .when(src.isNull() | dst.isNull(), F.lit("out_of_range"))
    )
    return {"n_fields": n_fields, "src": src, "dst": dst, "reason": reason}
