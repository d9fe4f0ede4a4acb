"""Small column helpers shared by the function modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def try_int(col) -> Column:
    """Cast to INT, NULL instead of an error for bad or too large text."""
    return as_col(col).try_cast("int")


def try_double(col) -> Column:
    """Cast to DOUBLE, NULL instead of an error."""
    return as_col(col).try_cast("double")
