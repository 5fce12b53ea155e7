"""Rank labels by frequency.

All rankings sort by count descending. Ties are broken by each label column in turn, nulls first
and then in byte order, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import asc_nulls_first, desc, expr, row_number


def frequency_sort_order(count_col: str, label_cols: Sequence[str]) -> list[Column]:
    """Return sort expressions for count descending, then labels ascending with nulls first."""
    return [desc(count_col), *(asc_nulls_first(label) for label in label_cols)]


def rank_by_count(
    partition_cols: Sequence[str], count_col: str, label_cols: Sequence[str]
) -> Column:
    """Rank the rows in each group, starting at 1. Expects one row per label in each group."""
    window = Window.partitionBy(*partition_cols).orderBy(
        *frequency_sort_order(count_col, label_cols)
    )
    return row_number().over(window).cast("bigint")


def most_frequent(count_col: str, label_cols: Sequence[str], result_col: str) -> Column:
    """Return an aggregate for the top-ranked row's ``result_col`` label, without a full ranking."""
    return expr(f"min(struct(-{count_col}, {', '.join(label_cols)})).{result_col}")


def most_frequent_among(
    column: str, values: Sequence[str | None], weight: str, where: str
) -> Column:
    """Return an aggregate for the most frequent of ``values``, using one counter per value.

    Only rows matching the SQL predicate ``where`` are counted, weighted by ``weight``. The values
    are inlined into SQL without escaping, so they must be plain words.
    """
    literals = (
        "CAST(NULL AS STRING)" if value is None else f"'{value}'" for value in values
    )
    candidates = (
        f"struct(-sum(if({where} AND {column} <=> {literal}, {weight}, 0)), {literal} AS label)"
        for literal in literals
    )
    return expr(f"least({', '.join(candidates)}).label")
