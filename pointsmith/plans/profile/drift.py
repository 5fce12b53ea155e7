"""Distribution drift of each profile metric between consecutive month-end snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_add,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    lit,
    size,
    struct,
    when,
)

from pointsmith.clock import PERIOD_END, PERIOD_START, month_ends
from pointsmith.functions.measures import sum_where
from pointsmith.operators.slices import over_keys, running_sum, total_sum
from pointsmith.plans.profile.history import profile_month_end_backfill
from pointsmith.plans.profile.snapshots import AS_OF_DATE
from pointsmith.sources.scratch import materialize
from pointsmith.sources.tables import Location
from pointsmith.sources.transactions import filter_identified

_NUM_BINS = 10
_MIN_BIN_SHARE = 0.0001
_SERIES_KEY = [AS_OF_DATE, "metric"]


def profile_drift_report(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    first_date: date = PERIOD_START,
    last_date: date = PERIOD_END.date(),
) -> DataFrame:
    """Measure each metric's monthly drift, to detect when segments and models need review.

    ``psi`` is the population stability index against the previous month end. Numeric values are
    binned at the previous snapshot's exact deciles; null and each distinct string get their own
    bin. Snapshots that ``profile_month_end_backfill`` has stored under ``output_dir`` are reused.
    """
    snapshots = profile_month_end_backfill(
        spark, source, output_dir=output_dir, first_date=first_date, last_date=last_date
    )
    return compute_stability_indices(
        filter_identified(snapshots).drop("customer_id"), first_date, last_date
    )


def compute_stability_indices(
    snapshots: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return one PSI row per metric column of ``snapshots`` for each month end after the first."""
    metrics = [(name, dtype) for name, dtype in snapshots.dtypes if name != AS_OF_DATE]
    unpivoted = snapshots.select(
        AS_OF_DATE,
        inline(array(*(_build_metric_struct(*metric) for metric in metrics))),
    )
    histogram = materialize(
        unpivoted.groupBy(*_SERIES_KEY, "value").count(), "histogram"
    )
    next_month_end = last_day(date_add(AS_OF_DATE, 1))
    baseline = histogram.withColumns(
        {AS_OF_DATE: next_month_end, "is_earlier": lit(True)}
    )

    is_numeric = col("value").isNotNull() & col("value.string").isNull()
    edges_below = F.filter(coalesce("cuts", array()), lambda edge: edge < col("value"))
    bins = (
        baseline.unionByName(histogram.withColumn("is_earlier", lit(False)))
        # Safe to broadcast: one row of bin edges per month and metric, for any number of customers.
        .join(
            broadcast(_compute_deciles(baseline.filter(is_numeric))),
            _SERIES_KEY,
            "left",
        )
        .groupBy(*_SERIES_KEY, "value.string", when(is_numeric, size(edges_below)))
        .agg(
            sum_where(col("is_earlier"), "count").alias("before"),
            sum_where(~col("is_earlier"), "count").alias("after"),
        )
    )

    def bin_share(count_col: str) -> Column:
        total = F.sum(count_col).over(Window.partitionBy(*_SERIES_KEY))
        return when(total > 0, greatest(col(count_col) / total, lit(_MIN_BIN_SHARE)))

    psi = (
        bins.withColumns({"p": bin_share("before"), "q": bin_share("after")})
        .groupBy(*_SERIES_KEY)
        .agg(
            F.sum("before").alias("customers_before"),
            F.sum("after").alias("customers"),
            expr("sum((p - q) * ln(p / q)) AS psi"),
        )
    )
    dates = month_ends(first_date, last_date)[1:]
    grid = _build_date_metric_grid(
        snapshots.sparkSession, dates, [name for name, _ in metrics]
    )
    return grid.join(psi, _SERIES_KEY, "left").fillna(
        0, ["customers_before", "customers"]
    )


def _build_metric_struct(metric: str, dtype: str) -> Column:
    """Build a struct of a metric's name and value. One field per type keeps large integers exact."""
    fields = (
        (col(metric) if field_type == dtype else lit(None).cast(field_type)).alias(
            field_type
        )
        for field_type in ("bigint", "double", "string")
    )
    value = when(col(metric).isNotNull(), struct(*fields))
    return struct(lit(metric).alias("metric"), value.alias("value"))


def _compute_deciles(histogram: DataFrame) -> DataFrame:
    """Compute the distinct decile boundaries of each series from its cumulative counts."""
    count = col("count")
    series = histogram.withColumn("series", concat_ws(" ", *_SERIES_KEY))
    cumulative = over_keys(
        series, "series", ["value"], up_to=running_sum(count), n=total_sum(count)
    )
    is_decile = f"least({_NUM_BINS - 1}, up_to * {_NUM_BINS} DIV n) > (up_to - count) * {_NUM_BINS} DIV n"
    return (
        cumulative.filter(is_decile)
        .groupBy(*_SERIES_KEY)
        .agg(collect_list("value").alias("cuts"))
    )


def _build_date_metric_grid(
    spark: SparkSession, dates: Sequence[date], metrics: Sequence[str]
) -> DataFrame:
    exploded_dates = explode(lit(dates).cast("array<date>")).alias(AS_OF_DATE)
    return (
        spark.range(1)
        .select(exploded_dates)
        .withColumn("metric", explode(lit(metrics)))
    )
