"""Parsing of numbers stored as decimal text (the flights feed arrives as CSV text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Decimal text, perhaps with an exponent and white space around it.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(text: Column | str) -> Column:
    """Decimal text to double. Empty, ``NaN``, null or unparsable text gives null.

    ``NaN`` must become null rather than a floating NaN: in Spark ``NaN > 1000`` is true
    and NaN sorts above every number, so a NaN distance would pass a distance filter.
    ``Infinity`` text is not a decimal number either.
    """
    value = F.when(_col(text).rlike(DECIMAL), _col(text).try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def is_unparsable_number(text: Column | str) -> Column:
    """True for non-empty text other than ``NaN`` that is not a decimal number."""
    raw = _col(text)
    return (
        raw.isNotNull()
        & (raw != F.lit(""))
        & (raw != F.lit("NaN"))
        & (~raw.rlike(DECIMAL) | (F.abs(raw.try_cast("double")) == F.lit(float("inf"))))
    )
