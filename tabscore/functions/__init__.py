"""Column expressions shared by the operators."""

from tabscore.functions.cells import (
    NUMBER_PATTERN,
    cell_number,
    cell_token,
    parse_numeric,
    strip_control,
)
from tabscore.functions.hashing import unit_hash

__all__ = [
    "NUMBER_PATTERN",
    "cell_number",
    "cell_token",
    "parse_numeric",
    "strip_control",
    "unit_hash",
]
