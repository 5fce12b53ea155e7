"""Expressions for signed points and for aggregates that default to zero instead of null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    when,
)


def points_earned() -> Column:
    """Return ``points`` if positive (earned), otherwise 0."""
    return greatest(col("points"), lit(0))


def points_spent() -> Column:
    """Return ``points`` if negative (spent), otherwise 0. The sign is preserved."""
    return least(col("points"), lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return sum_or_zero(when(condition, col(value) if isinstance(value, str) else value))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division of non-negative numbers, rounding down."""
    return call_function("div", dividend, lit(divisor))
