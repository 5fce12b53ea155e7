"""Four-week forecasts, made 28 days before the as-of date and backtested against actuals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    nullifzero,
    percentile,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from pointsmith.clock import PERIOD_END
from pointsmith.functions.calendar import DAY_PERIODS, day_period
from pointsmith.plans.models.training import (
    HORIZON_DAYS,
    PREDICTORS,
    examples_by_cut_off,
    fit_and_save,
)
from pointsmith.sources.scratch import materialize
from pointsmith.sources.store import open_store
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_by_date

POINTS_STORE = "future_points_forecast"


def future_points_forecast(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Predict the points that each recently active customer earns in the next 28 days.

    A ridge regression on ln(1 + points) is trained on all earlier periods, saved, and applied at
    the cut-off. The predictions are published with their test error.

    Back-transformed predictions estimate a typical outcome rather than the mean, so their sum
    substantially underestimates the total. The ``budget`` metric corrects this bias with a
    calibration factor from earlier periods. For per-customer means, see ``customer_outlook``.
    """
    cut_off = as_of.date() - timedelta(days=HORIZON_DAYS)
    transactions = open_source(spark, source).transactions
    examples = examples_by_cut_off(transactions, cut_off)
    examples = examples.withColumn("label", log1p("next_points"))
    is_test = col("cut_off") == cut_off

    store = open_store(spark, output_dir, POINTS_STORE)
    with store.commit(cut_off=cut_off.isoformat(), predictors=PREDICTORS) as commit:
        estimator = LinearRegression(regParam=0.02, solver="normal")
        model = fit_and_save(
            estimator, examples.filter(~is_test), len(PREDICTORS), commit
        )
        predictions = model.transform(examples.filter(is_test)).select(
            "customer_id",
            col("points_in_d28").alias("previous_points"),
            col("next_points").alias("actual_points"),
            predicted_points(),
        )
        commit.replace("predictions", predictions)
        calibration_factor = _compute_calibration_factor(
            model.transform(examples.filter(~is_test))
        )
        commit.replace(
            "metrics",
            _compute_test_metrics(commit.read("predictions"), calibration_factor),
        )
    return store.read("predictions")


def predicted_points() -> Column:
    """Convert the model's log-scale prediction back to points, clipped at zero."""
    return expm1(greatest("prediction", lit(0.0))).alias("predicted_points")


def daily_volume_forecast(
    spark: SparkSession,
    source: Location,
    *,
    as_of: datetime = PERIOD_END,
    half_life: int = 26,
) -> DataFrame:
    """Forecast transaction counts per day and period, with the last observed week as a baseline.

    The forecast is a weekly level times the seasonal share of the weekday and period. The level is
    the linear trend of weekly totals evaluated at the cut-off. The share is a median, so it is
    robust to outages and spikes. Both use every observed week that has transactions, with weights
    that halve every ``half_life`` weeks, so an outlier date from decades ago has negligible weight.
    """
    cut_off = as_of.date() - timedelta(days=HORIZON_DAYS)
    counts = (
        filter_by_date(open_source(spark, source).transactions, last=as_of.date())
        .groupBy(
            col("created_day").alias("report_date"),
            day_period("created_at").alias("day_period"),
        )
        .agg(count("*").alias("actual"))
    )
    # From here on there are four rows per date. Week 0 ends on the cut-off.
    counts = materialize(counts, "daily-volume")
    week, total = col("week"), col("known_total")
    active_weeks = counts.select(ceil(datediff("report_date", lit(cut_off)) / 7))
    weeks = (
        spark.range(HORIZON_DAYS // 7 + 1).toDF("week").union(active_weeks).distinct()
    )
    last_day = date_add(lit(cut_off), (7 * week).cast("int"))
    global_window = Window.partitionBy()
    seasonal_window = Window.partitionBy(dayofweek("report_date"), "day_period")
    weight = when(total.isNotNull(), F.pow(2, week / half_life))

    def mean(value: Column) -> Column:
        return try_divide(
            *(F.sum(term).over(global_window) for term in (weight * value, weight))
        )

    # Add 1 to the variance of the week index to shrink the slope when there is little history.
    variance = mean(week * week) - mean(week) ** 2 + 1
    level = (
        mean(total)
        - mean(week) * (mean(week * total) - mean(week) * mean(total)) / variance
    )
    frequency = coalesce(ceil(1e6 * weight), lit(0))
    share = percentile(col("actual") / total, 0.5, frequency).over(seasonal_window)
    return (
        weeks.withColumn(
            "report_date", explode(sequence(date_sub(last_day, 6), last_day))
        )
        .withColumn("day_period", explode(lit(list(DAY_PERIODS))))
        .join(counts, ["report_date", "day_period"], "left")
        .fillna(0)
        .withColumn("week_total", F.sum("actual").over(Window.partitionBy(week)))
        .withColumn("known_total", when(week <= 0, nullifzero("week_total")))
        .select(
            "report_date",
            "day_period",
            "actual",
            F.max(when(week == 0, col("actual")))
            .over(seasonal_window)
            .alias("baseline"),
            greatest(level * share, lit(0.0)).alias("forecast"),
        )
        .filter(col("report_date") > cut_off)
    )


def _compute_calibration_factor(scored: DataFrame) -> float:
    """Return the size-weighted median ratio of actual to predicted points across periods.

    The median is robust to outliers caused by incorrectly recorded points.
    """
    ratio = try_divide(F.sum("next_points"), F.sum("predicted_points"))
    period_ratios = (
        scored.select("cut_off", "next_points", predicted_points())
        .groupBy("cut_off")
        .agg(ratio.alias("ratio"), count("*").alias("size"))
    )
    return period_ratios.agg(percentile("ratio", 0.5, col("size"))).first()[0] or 1.0


def _compute_test_metrics(
    predictions: DataFrame, calibration_factor: float
) -> DataFrame:
    log_actual = log1p("actual_points")

    def rmsle(column: str) -> Column:
        return sqrt(avg((log1p(column) - log_actual) ** 2))

    return predictions.agg(
        count("*").alias("customers"),
        rmsle("predicted_points").alias("error"),
        rmsle("previous_points").alias("error_of_previous"),
        stddev_pop(log_actual).alias("error_of_constant"),
        (F.sum("predicted_points") * calibration_factor).alias("budget"),
        F.sum("actual_points").alias("actual_points"),
    )
