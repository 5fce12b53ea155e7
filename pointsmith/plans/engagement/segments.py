"""Rule-based customer segmentation and campaign holdout sampling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    lit,
    shiftright,
    when,
    xxhash64,
)

from pointsmith.clock import PERIOD_END
from pointsmith.functions.calendar import recency_band
from pointsmith.functions.measures import points_earned, integer_divide
from pointsmith.operators.histogram import cumulative_histogram
from pointsmith.operators.slices import (
    SLICE_COLUMN,
    apply_sliced_window,
    running_sum,
    total_sum,
)
from pointsmith.sources.scratch import materialize
from pointsmith.sources.store import publish
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified

_NUM_GRADES = 5

# Exclusive upper bounds, in days since last activity, of a campaign's recency bands.
_STRATUM_LIMITS = (7, 28, 56)

# Sampling hashes are uniform, so their leading bits split each stratum into 4,096 even slices.
_LOTTERY_SLICE_BITS = 12


def rfm_segments(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Grade customers from 1 to 5 by recency, frequency and points earned.

    Grades are quintiles based on the share of customers with a strictly worse value, so ties get
    the same grade. Exact thresholds are computed from histograms and applied as literals, which
    avoids a global sort and a join.
    """
    customers_df = materialize(
        filter_by_date(
            filter_identified(open_source(spark, source).transactions),
            last=as_of.date(),
        )
        .groupBy("customer_id")
        .agg(
            _days_since_last_activity(as_of).alias("recency_days"),
            count("*").alias("frequency"),
            F.sum(points_earned()).alias("points_in"),
        ),
        "rfm",
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("points_in"),
    }
    thresholds = _compute_grade_thresholds(customers_df, metrics).collect()

    def compute_grade(name: str) -> Column:
        qualifying_grades = (
            when(metrics[name] >= min_value, grade)
            for score_name, grade, min_value in thresholds
            if score_name == name
        )
        return array_max(array(lit(1), *qualifying_grades)).cast("bigint")

    graded_df = customers_df.withColumns(
        {name: compute_grade(name) for name in metrics}
    )
    return graded_df.withColumn("segment", concat_ws("", *metrics))


def campaign_holdout_sample(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
    percent: int = 10,
    campaign: str = "default",
) -> DataFrame:
    """Hold out exactly ``percent`` of each recency band, rounded up, as a control group.

    Customers are ranked by a hash of their ID and the ``campaign`` name, and those with the lowest
    hashes are held out. The sample is deterministic, and independent across campaigns.
    """
    tables = open_source(spark, source)
    bands_df = (
        filter_by_date(tables.transactions, last=as_of.date())
        .groupBy("customer_id")
        .agg(
            recency_band(_days_since_last_activity(as_of), _STRATUM_LIMITS).alias(
                "band"
            )
        )
    )
    sampling_hash = xxhash64(lit(campaign), "customer_id")
    hashed_df = tables.customers.join(bands_df, "customer_id", "left").select(
        "customer_id",
        coalesce("band", lit("never")).alias("stratum"),
        sampling_hash.alias("lot"),
        shiftright(sampling_hash, 64 - _LOTTERY_SLICE_BITS).alias(SLICE_COLUMN),
    )
    calculations = {"place": running_sum(lit(1)), "size": total_sum(lit(1))}
    ranked_df = apply_sliced_window(
        hashed_df, "stratum", ["lot", "customer_id"], **calculations
    )
    is_holdout = (col("place") - 1) * 100 < col("size") * percent
    assignments_df = ranked_df.select(
        "customer_id", "stratum", is_holdout.alias("holdout")
    )
    return publish(assignments_df, output_dir, "campaign_holdout")


def _days_since_last_activity(as_of: datetime) -> Column:
    """Return an aggregate for the days from a customer's last active day to the as-of date."""
    return datediff(lit(as_of.date()), F.max("created_day")).cast("bigint")


def _compute_grade_thresholds(
    customers_df: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Return the minimum metric value for each score and grade."""
    metrics_df = customers_df.select(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    count_below = col("up_to") - col("frequency")
    return (
        cumulative_histogram(
            metrics_df.unpivot([], None, "score", "merit"), "score", "merit"
        )
        .groupBy(
            "score", integer_divide(count_below * _NUM_GRADES, col("population")) + 1
        )
        .agg(F.min("merit"))
    )
