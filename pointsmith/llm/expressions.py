"""Helpers for composing per-row expressions from built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(numbers: Column, data_type: str = "double") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive cumulative sum of an integer array.

    Appending to an array copies it, so the sums are built in chunks, each with its own offset.
    """

    def split_into_chunks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _CHUNK_SIZE))

    def accumulate_chunks(chunks: Column) -> Column:
        offsets = _running_totals_from(
            lit(0), transform(chunks, lambda chunk: array_sum(chunk, "int"))
        )
        return flatten(
            zip_with(
                chunks,
                F.slice(offsets, 1, size(chunks)),
                lambda chunk, offset: F.slice(
                    _running_totals_from(offset, chunk), 2, _CHUNK_SIZE
                ),
            )
        )

    return let(let(numbers, split_into_chunks), accumulate_chunks)


def _running_totals_from(initial: Column, numbers: Column) -> Column:
    def append_total(totals: Column, number: Column) -> Column:
        return concat(totals, array(element_at(totals, -1) + number))

    return aggregate(numbers, array(initial), append_total)
