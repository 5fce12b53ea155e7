"""Dashboard totals for every combination of month, source system, weekday and period.

Sums roll up from the finest grain, but distinct customer counts do not, and a plain cube would
shuffle every customer once per cell and grouping set. Weekday and period have low cardinality, so
their 45 combinations, totals included, fit in one 64-bit mask. Each customer is shuffled once per
month and source with a bitmask of the combinations they appear in, and the bits are then counted.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    getbit,
    grouping_id,
    inline,
    lit,
    struct,
)

from pointsmith.functions.calendar import (
    DAY_PERIODS,
    WEEKDAY_CODES,
    day_period,
    month_start,
    weekday_code,
)
from pointsmith.functions.measures import points_earned, points_spent, sum_columns
from pointsmith.sources.store import publish
from pointsmith.sources.tables import Location, open_source

DIMENSIONS = ("month_start", "source_system", "weekday_code", "day_period")
_ADDITIVE_MEASURES = ("transactions", "points_in", "points_out")

_TOTAL = "total"
_WEEKDAY_SLOTS = (_TOTAL, *WEEKDAY_CODES, None)
_PERIOD_SLOTS = (_TOTAL, *DAY_PERIODS)


def activity_dashboard_cube(
    spark: SparkSession, source: Location, *, output_dir: str | None = None
) -> DataFrame:
    """Publish transactions, exact distinct customers and points for every dashboard filter.

    ``rolled_up`` is the grouping id, which distinguishes totals from null dimension values. Bit
    values 8, 4, 2 and 1 mark month, source, weekday and period, respectively, as rolled up.
    """
    facts = open_source(spark, source).transactions.select(
        month_start("created_day").alias("month_start"),
        "source_system",
        weekday_code("created_at").alias("weekday_code"),
        day_period("created_at").alias("day_period"),
        "customer_id",
        lit(1).alias("transactions"),
        points_earned().alias("points_in"),
        points_spent().alias("points_out"),
    )
    totals = (
        facts.groupBy(*DIMENSIONS)
        .agg(*sum_columns(*_ADDITIVE_MEASURES))
        .cube(*DIMENSIONS)
        .agg(grouping_id().alias("rolled_up"), *sum_columns(*_ADDITIVE_MEASURES))
    )
    cube = (
        totals.unionByName(_count_distinct_customers(facts), allowMissingColumns=True)
        .groupBy("rolled_up", *DIMENSIONS)
        .agg(*sum_columns("transactions", "customers", "points_in", "points_out"))
        .fillna(0, "customers")
    )
    return publish(cube, output_dir, "activity_dashboard_cube")


def _count_distinct_customers(facts: DataFrame) -> DataFrame:
    coarse_dims = ("month_start", "source_system")
    grouping_sets = [
        ["customer_id", *dims]
        for dims in (coarse_dims, coarse_dims[:1], coarse_dims[1:], ())
    ]
    cell_counts = [
        _count_cell(bit_index, weekday, period)
        for bit_index, (weekday, period) in enumerate(
            product(_WEEKDAY_SLOTS, _PERIOD_SLOTS)
        )
    ]
    return (
        facts.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", *coarse_dims)
        .agg(bit_or(_cell_bitmask()).alias("cells"))
        .groupingSets(grouping_sets, "customer_id", *coarse_dims)
        .agg(grouping_id().alias("coarse_level"), bit_or("cells").alias("cells"))
        .groupBy("coarse_level", *coarse_dims)
        .agg(array(*cell_counts).alias("counts"))
        .select("coarse_level", *coarse_dims, inline("counts"))
        .filter(col("customers") > 0)
        .select(
            (col("coarse_level") * 4 + col("fine_level")).alias("rolled_up"),
            *DIMENSIONS,
            "customers",
        )
    )


def _cell_bitmask() -> Column:
    """Return the bitmask for a row's (weekday, period) cell, both subtotals and the grand total."""
    weekday_index = coalesce(
        array_position(lit(list(WEEKDAY_CODES)), col("weekday_code")),
        lit(_WEEKDAY_SLOTS.index(None)),
    )
    period_index = array_position(lit(list(DAY_PERIODS)), col("day_period"))
    period_mask = _shift_left(lit(1), period_index).bitwiseOR(1)
    return _shift_left(period_mask, weekday_index * len(_PERIOD_SLOTS)).bitwiseOR(
        period_mask
    )


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value.cast("bigint"), num_bits.cast("int"))


def _count_cell(bit_index: int, weekday: str | None, period: str) -> Column:
    return struct(
        lit(2 * (weekday == _TOTAL) + (period == _TOTAL)).alias("fine_level"),
        lit(None if weekday == _TOTAL else weekday)
        .cast("string")
        .alias("weekday_code"),
        lit(None if period == _TOTAL else period).cast("string").alias("day_period"),
        F.sum(getbit("cells", lit(bit_index))).alias("customers"),
    )
