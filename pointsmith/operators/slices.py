"""Ordered window calculations over keys of any size.

``Window.partitionBy(key)`` sends all of a key's rows to one task. Here a heavy key is first cut
into consecutive slices. The window runs inside each slice, a much smaller window runs over one
summary row per slice, and the two are combined. The result is that of the plain window::

    sliced = cut_heavy_keys(entries, "customer_id", ["created_at", "transaction_id"])
    over_slices(sliced, "customer_id", ["created_at", "transaction_id"],
                balance=running_sum(F.col("points")))

Keys must not be null, and the order columns must tell a key's rows apart. Nulls sort first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    from_json,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from pointsmith.operators.sizing import sample_slices

# Never falls along a key's rows, and is null for keys that are left whole.
SLICE_COLUMN = "_slice"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation in parts that can be computed slice by slice.

    ``inside`` is its value within a slice. ``summary`` aggregates a slice, given each row's
    position. ``carried`` turns the summaries into what the other slices contribute, and
    ``combine`` adds that, which may be null, to the value inside.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowCalculation:
    """The sum of a non-null value up to and including each row."""
    return _build_running_calculation(F.sum, _add_carry, value)


def running_min(value: Column) -> WindowCalculation:
    """The least non-null value up to and including each row."""
    return _build_running_calculation(F.min, least, value)


def running_max(value: Column) -> WindowCalculation:
    """The greatest non-null value up to and including each row."""
    return _build_running_calculation(F.max, greatest, value)


def total_sum(value: Column) -> WindowCalculation:
    """The sum of a non-null value over all rows of the key."""
    return WindowCalculation(
        inside=lambda rows: F.sum(value).over(rows.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda position: F.sum(value),
        carried=lambda summary, slices: (
            F.sum(summary).over(slices.rowsBetween(*_UNBOUNDED_FRAME)) - summary
        ),
        combine=_add_carry,
    )


def previous_value(value: Column) -> WindowCalculation:
    """A non-null value as it is on the row before; null on the key's first row."""
    return WindowCalculation(
        inside=lambda rows: lag(value).over(rows),
        summary=lambda position: max_by(value, position),
        carried=lambda summary, slices: lag(summary).over(slices),
        combine=coalesce,
    )


def next_value(value: Column) -> WindowCalculation:
    """A non-null value as it is on the row after; null on the key's last row."""
    return WindowCalculation(
        inside=lambda rows: lead(value).over(rows),
        summary=lambda position: min_by(value, position),
        carried=lambda summary, slices: lead(summary).over(slices),
        combine=coalesce,
    )


def split_skewed_keys(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add :data:`SLICE`, cutting each heavy key into runs of about equal size.

    The cuts are taken from a sample of the whole sort position, so they are even wherever the
    rows crowd: in one month, in one second, or among those without a time. They enter the plan as
    constants, at most one per slice, so every retry of a task sees the same ones.
    """
    whole = rows.withColumn(SLICE_COLUMN, lit(None).cast("int"))
    sample = sample_slices(rows.select(key, *order))
    if sample is None:
        return whole
    # Keys of any type are told by their hash. A collision only cuts a key that had no need of it.
    key_hash = xxhash64(key)
    position = struct(key, *order)
    place = row_number().over(Window.partitionBy(key).orderBy(*order))
    heavy_keys, cut_count, encoded_cuts = (
        sample.rows.withColumn("_place", place)
        .filter(col("_place") % sample.per_slice == 0)
        .agg(collect_set(key_hash), F.count("*"), to_json(collect_list(position)))
        .first()
    )
    if not heavy_keys:
        return whole
    cuts = sort_array(from_json(lit(encoded_cuts), ArrayType(sample.rows.schema)))
    # With a number known not to be null, a filter on having a slice tests only the key.
    number = coalesce(_bisect_right(cuts, cut_count, position), lit(0))
    return rows.withColumn(SLICE_COLUMN, when(key_hash.isin(heavy_keys), number))


def apply_sliced_window(
    sliced: DataFrame, key: str, order: Sequence[str], **calculations: WindowCalculation
) -> DataFrame:
    """Add one column per calculation, as if computed over each whole key in ``order``.

    The rows are shuffled once; the join to the slice summaries reuses that partitioning.
    """
    rows = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order)
    slices = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    parts = calculations.items()
    carried = (
        sliced.filter(col(SLICE_COLUMN).isNotNull())
        .groupBy(key, SLICE_COLUMN)
        .agg(*(part.summary(struct(*order)).alias(name) for name, part in parts))
        .select(
            key,
            SLICE_COLUMN,
            *(
                part.carried(col(name), slices).alias(f"_carried_{name}")
                for name, part in parts
            ),
        )
    )
    return (
        sliced.withColumns({name: part.inside(rows) for name, part in parts})
        .join(carried, [key, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: part.combine(col(name), col(f"_carried_{name}"))
                for name, part in parts
            }
        )
        .drop(*(f"_carried_{name}" for name in calculations))
    )


def over_keys(
    rows: DataFrame, key: str, order: Sequence[str], **calculations: WindowCalculation
) -> DataFrame:
    """:func:`cut_heavy_keys` and :func:`over_slices` in one step.

    ``rows`` is read several times, so it should be a scan and not the result of a shuffle.
    """
    return apply_sliced_window(
        split_skewed_keys(rows, key, order), key, order, **calculations
    ).drop(SLICE_COLUMN)


def _build_running_calculation(
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
) -> WindowCalculation:
    return WindowCalculation(
        inside=lambda rows: aggregate(value).over(rows.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda position: aggregate(value),
        carried=lambda summary, slices: aggregate(summary).over(
            slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine,
    )


def _add_carry(inside: Column, carried: Column) -> Column:
    return inside + coalesce(carried, lit(0))


def _bisect_right(ascending: Column, size: int, value: Column) -> Column:
    """The number of array elements that do not exceed ``value``, by binary search."""
    steps = [2**bit for bit in reversed(range(size.bit_length()))]

    def search(sought: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            is_passed = try_element_at(ascending, count + step) <= sought
            return when(is_passed, count + step).otherwise(count)

        return F.aggregate(lit(steps), lit(0), advance)

    # As the argument of a lambda, the value is computed once and not at every step.
    return transform(array(value), search)[0]
