"""Exact ranks and quantiles of integer values, without sorting the input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, shiftright

from pointsmith.operators.slices import (
    SLICE_COLUMN,
    apply_sliced_window,
    running_sum,
    total_sum,
)

# Values that differ only in this many low bits share a slice, capping it at 65,536 distinct values.
_SLICE_BITS = 16


def cumulative_histogram(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return one row per distinct non-null pair of ``group_col`` and integer ``value_col``.

    ``frequency`` is the number of rows with that value, ``up_to`` is the cumulative count up to and
    including it, and ``population`` is the number of rows in the group with a non-null value.
    """
    counts_df = (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col, value_col)
        .agg(count("*").alias("frequency"))
        .withColumn(SLICE_COLUMN, shiftright(value_col, _SLICE_BITS))
    )
    frequency = col("frequency")
    return apply_sliced_window(
        counts_df,
        group_col,
        [value_col],
        up_to=running_sum(frequency),
        population=total_sum(frequency),
    ).drop(SLICE_COLUMN)
