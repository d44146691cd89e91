"""Column expressions for binary class labels."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, get, isnan, lit, when

from swaymeter.study import ALCOHOL_LIMIT, CLASS_NAMES


def threshold_label(
    reading_col: str = "tac_reading", limit: float = ALCOHOL_LIMIT
) -> Column:
    """Return 1 if the reading is at least ``limit``, or 0 if it is lower, null or NaN."""
    return when((col(reading_col) >= limit) & ~isnan(reading_col), 1).otherwise(0)


def is_binary_label(col_name: str) -> Column:
    """Check whether the column is 0 or 1. The result is never null."""
    return expr(f"(`{col_name}` IN (0, 1)) IS TRUE")


def class_name(label_col: str) -> Column:
    return get(array(*map(lit, CLASS_NAMES)), col(label_col))
