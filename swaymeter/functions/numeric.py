"""Arithmetic with explicit handling of NaN, infinity and zero or null denominators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nanvl, try_divide


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double(`{name}`)) < double('inf')"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinity with null."""
    return expr(f"CASE WHEN {_is_finite_sql(name)} THEN double(`{name}`) END")


def all_finite(*names: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return expr(f"({' AND '.join(map(_is_finite_sql, names))}) IS TRUE")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zero_if_undefined(value: Column) -> Column:
    return coalesce(nanvl(value, lit(0.0)), lit(0.0))
