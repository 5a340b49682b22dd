"""Reading raw site and application ids as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is an optional sign and ASCII digits once surrounding white space is trimmed.
INT_ID_PATTERN = r"^[+-]?[0-9]+$"
_ASCII_SPACE = " \t\n\x0b\f\r"


def strip_space(col: Column | str) -> Column:
    """Trim ASCII white space (spaces, tabs, line breaks) from both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_ASCII_SPACE))


def parse_int_id(col: Column | str) -> Column:
    """Read a raw id as INT: trimmed, optional sign, ASCII digits, in INT range.

    ``"020"`` and ``" 20"`` read as 20; ``"12.0"``, ``"abc"``, ``""``,
    full-width digits, out-of-range numbers and NULL read as NULL.
    """
    text = strip_space(col)
    return F.when(text.rlike(INT_ID_PATTERN), text.try_cast("int"))


def is_valid_int_id(col: Column | str) -> Column:
    """True when :func:`parse_int_id` gives a value; NULL input is invalid."""
    return parse_int_id(col).isNotNull()
