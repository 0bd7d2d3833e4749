"""Text formatting used by the fixed-width report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the department-name column of the report.
NAME_WIDTH = 25


def pad_name(col: Column, width: int = NAME_WIDTH) -> Column:
    """Right-pad with spaces to ``width`` characters, never cutting longer text."""
    return F.rpad(col, F.greatest(F.lit(width), F.length(col)), " ")


def thousands(col: Column) -> Column:
    """Whole number with comma thousands separators, e.g. ``18,887``."""
    return F.format_number(col.cast("long"), 0)
