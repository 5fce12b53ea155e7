"""Range predicates that prune a large, sorted table to the rows a batch may need.

The predicates compare a column with literals, so they are pushed down to the Parquet scan to skip
row groups and pages. They are only a pre-filter: they may keep extra rows, but never drop a
required one. Building them takes two small jobs, which is not worthwhile for a table small enough
to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnull, shiftright, unix_date
from pyspark.sql.types import IntegralType

from pointsmith.operators.joins import filter_by_keys
from pointsmith.operators.sizing import will_be_broadcast
from pointsmith.sources.store import Commit, Store

_MAX_DAY_RANGES = 8
_MAX_KEY_RANGES = 32
_MAX_CELLS = 2_048


def build_key_range_predicate(batch_df: DataFrame, column: str) -> str:
    """Build a SQL predicate covering all of the batch's values in ``column``.

    Non-integral columns, such as string IDs, are not pruned.
    """
    if not isinstance(batch_df.schema[column].dataType, IntegralType):
        return "true"
    min_key, max_key, has_null = batch_df.agg(
        F.min(column), F.max(column), bool_or(isnull(column))
    ).first()
    key_ranges = [] if min_key is None else [(min_key, max_key)]
    if key_ranges and max_key - min_key > _MAX_CELLS:
        bucket = shiftright(column, ((max_key - min_key) // _MAX_CELLS).bit_length())
        buckets_df = (
            batch_df.dropna(subset=column)
            .groupBy(bucket)
            .agg(F.min(column), F.max(column))
        )
        key_ranges = [row[1:] for row in buckets_df.collect()]
    merged_ranges = _coalesce_ranges(key_ranges, _MAX_KEY_RANGES)
    predicates = [
        f"({column} >= {start} AND {column} <= {end})" for start, end in merged_ranges
    ]
    return _combine_with_or(
        [*predicates, f"{column} IS NULL"] if has_null else predicates
    )


def build_date_range_predicate(
    batch_df: DataFrame, date_col: Column, start_col: str, end_col: str, margin: int = 0
) -> str:
    """Build a SQL predicate covering date ranges within ``margin`` days of any batch date."""
    epoch_days = batch_df.select(unix_date(date_col)).distinct().collect()
    return _combine_with_or(
        f"({end_col} >= date_from_unix_date({start - margin})"
        f" AND {start_col} <= date_from_unix_date({end + margin}))"
        for start, end in _coalesce_ranges(
            [(day, day) for (day,) in epoch_days], _MAX_DAY_RANGES
        )
    )


def read_matching_rows(
    store: Store | Commit,
    table_name: str,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Read the rows matching the batch's keys from a table sorted by the first key column."""
    stored_df = store.read(table_name)
    if not will_be_broadcast(stored_df):
        stored_df = store.read(
            table_name, build_key_range_predicate(batch_df, key_cols[0])
        )
    return filter_by_keys(stored_df, batch_df, key_cols, nulls_match=nulls_match)


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge disjoint ranges into at most ``max_ranges`` covering ranges.

    Splits fall at the widest gaps, so a single outlier does not inflate a range.
    """
    sorted_ranges = sorted(ranges)
    if not sorted_ranges:
        return []
    gaps = [(left[1], right[0]) for left, right in pairwise(sorted_ranges)]
    widest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [sorted_ranges[0][0], *chain(*widest_gaps), sorted_ranges[-1][1]]
    return list(zip(bounds[::2], bounds[1::2]))


def _combine_with_or(predicates: Iterable[str]) -> str:
    return " OR ".join(predicates) or "false"
