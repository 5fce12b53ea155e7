"""Active customer counts over time and transitions between active and lapsed states.

Transactions are deduplicated to each customer's active days or months before any window function
runs, so the size of a window partition is bounded by the date range.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from pointsmith.clock import (
    MAX_WINDOW_DAYS,
    PERIOD_END,
    PERIOD_START,
    RECENT_DAYS,
    WINDOW_DAYS,
)
from pointsmith.functions.calendar import (
    LAPSED,
    month_start,
    calendar_months_between,
    recency_band,
)
from pointsmith.functions.measures import sum_where
from pointsmith.operators.calendars import build_date_spine, build_month_spine
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified

STATES = (*(f"d{days}" for days in sorted(WINDOW_DAYS)), LAPSED)


def monthly_lifecycle_counts(
    spark: SparkSession,
    source: Location,
    *,
    first_date: date = PERIOD_START,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Count each month's first-time, retained, returned and lapsed customers."""
    previous_active_month = lag("month_start").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    months_since_active = col("months_away")
    counts_df = (
        filter_by_date(
            filter_identified(open_source(spark, source).transactions),
            last=as_of.date(),
        )
        .select("customer_id", month_start("created_day").alias("month_start"))
        .distinct()
        .withColumn(
            "months_away", calendar_months_between("month_start", previous_active_month)
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("active"),
            count_if(months_since_active.isNull()).alias("first_time"),
            count_if(months_since_active == 1).alias("retained"),
            count_if(months_since_active > 1).alias("returned"),
        )
    )
    first_month = first_date.replace(day=1)
    previous_active_count = lag("active").over(Window.orderBy("month_start"))
    return (
        build_month_spine(
            spark, first_month - timedelta(days=1), as_of.date(), "month_start"
        )
        .join(counts_df, "month_start", "left")
        .fillna(0)
        .withColumn("lapsed", previous_active_count - col("retained"))
        .filter(col("month_start") >= first_month)
    )


def rolling_active_customers(
    spark: SparkSession,
    source: Location,
    *,
    first_date: date = PERIOD_START,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Count distinct customers over the trailing 1, 7, 14, 28 and 56 days for each date.

    On each date, a customer is counted once, based on their most recent active day. Active days
    are grouped by date and days until the next activity before being exploded across report dates,
    so the explode applies to aggregated counts rather than customer rows.
    """
    lookback_start = first_date - timedelta(days=MAX_WINDOW_DAYS - 1)
    next_active_day = lead("created_day").over(
        Window.partitionBy("customer_id").orderBy("created_day")
    )
    recency_counts_df = (
        filter_by_date(
            filter_identified(open_source(spark, source).transactions),
            lookback_start,
            as_of.date(),
        )
        .select("customer_id", "created_day")
        .distinct()
        .withColumn(
            "lasts",
            least(datediff(next_active_day, "created_day"), lit(MAX_WINDOW_DAYS)),
        )
        .groupBy("created_day", "lasts")
        .agg(F.count("*").alias("customers"))
        .withColumn("idle_days", explode(sequence(lit(0), col("lasts") - 1)))
        .withColumn("report_date", date_add("created_day", "idle_days"))
    )
    counts_df = recency_counts_df.groupBy("report_date").agg(
        *(
            sum_where(col("idle_days") < days, "customers").alias(f"active_d{days}")
            for days in (1, *sorted(WINDOW_DAYS))
        )
    )
    return (
        build_date_spine(spark, first_date, as_of.date(), "report_date")
        .join(counts_df, "report_date", "left")
        .fillna(0)
        .withColumn("stickiness", try_divide("active_d1", "active_d28"))
    )


def lifecycle_state_forecast(
    spark: SparkSession,
    source: Location,
    *,
    as_of: datetime = PERIOD_END,
    steps: int = 13,
) -> DataFrame:
    """Forecast customer counts per recency state with a Markov chain, in 28-day steps.

    Transition probabilities are estimated from the previous ``steps`` periods. Spark counts the
    transitions in one pass; the forecast runs on the driver with a 5x5 transition matrix.
    """
    state_index = {state: index for index, state in enumerate(STATES)}
    transition_counts, state_counts = np.zeros((len(STATES), len(STATES))), np.zeros(
        len(STATES)
    )
    transactions_df = filter_identified(open_source(spark, source).transactions)
    for state, next_state, count in _count_transitions(
        transactions_df, as_of.date(), steps
    ).collect():
        if next_state is None:
            state_counts[state_index[state]] = count
        else:
            transition_counts[state_index[state], state_index[next_state]] = count

    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = []
    for step in range(steps + 1):
        rows += [
            {"step": step, "state": state, "expected_customers": float(expected)}
            for state, expected in zip(STATES, state_counts)
        ]
        state_counts = state_counts @ transition_matrix
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _count_transitions(
    transactions_df: DataFrame, last_date: date, steps: int
) -> DataFrame:
    """Count customers by state and next state. The next state is null at the last snapshot date."""
    snapshot_dates = [
        last_date - timedelta(days=RECENT_DAYS * offset)
        for offset in range(steps, -1, -1)
    ]
    day = col("created_day")
    states = (
        recency_band(
            datediff(lit(snapshot_date), F.max(when(day <= snapshot_date, day))),
            WINDOW_DAYS,
        )
        for snapshot_date in snapshot_dates
    )
    return (
        filter_by_date(transactions_df, last=last_date)
        .groupBy("customer_id")
        .agg(array(*states).alias("states"))
        .select("states", posexplode("states").alias("index", "state"))
        .filter(col("state").isNotNull())
        .groupBy("state", get("states", col("index") + 1))
        .count()
    )
