"""Reading raw text cells as numbers or category tokens.

A cell is first stripped of leading and trailing characters at or below U+0020
(the same set the JVM's String.trim removes; SQL `trim` only removes spaces).
The rest is a number when it is a Java floating-point literal: a decimal with
optional sign, point, exponent and f/F/d/D suffix, a hexadecimal floating
literal, or exactly NaN / Infinity with an optional sign. Spark's own cast also
accepts `nan`, `inf` and `infinity` in any case, so the literal is checked by
pattern before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000..U+0020, which are stripped from both ends of a cell.
EDGE_CONTROL = "".join(map(chr, range(0x21)))

# Java floating-point literal grammar (decimal, hexadecimal, NaN, Infinity).
NUMBER_PATTERN = (
    r"^[+-]?(NaN|Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020; null stays null."""
    return F.btrim(_col(c), F.lit(EDGE_CONTROL))


def parse_numeric(c: Column | str) -> Column:
    """The number a raw cell spells, else null."""
    s = strip_control(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def cell_number(c: Column | str) -> Column:
    """Number side of a cell; a null cell is the empty text, so never a number."""
    return parse_numeric(c)


def cell_token(c: Column | str) -> Column:
    """Token side of a cell: the stripped text when it is not a number, '' for null."""
    s = F.coalesce(strip_control(c), F.lit(""))
    return F.when(~s.rlike(NUMBER_PATTERN), s)
