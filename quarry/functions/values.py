"""Value coercion for text fields that came from CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.schemas import PRICE

# Text that CSV readers conventionally treat as missing, besides the empty string.
NULL_MARKERS = ("NA", "N/A", "null", "NULL", "NaN", "nan")

# A plain decimal number: optional minus, digits, optional point with one or two decimals.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def empty_to_null(text: Column) -> Column:
    """The empty string becomes null; anything else is unchanged."""
    return F.when(text != F.lit(""), text)


def markers_to_null(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Null for the empty string or exactly one of the markers; case and spaces count."""
    missing = (text == F.lit("")) | text.isin(list(markers))
    return F.when(~missing, text)


def plain_price(text: Column) -> Column:
    """``DECIMAL(18,2)`` from a plain decimal number; null for anything else."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(PRICE))
