"""Cohort retention, activation funnel and customer survival analysis."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    median,
    product,
    sequence,
    when,
)

from pointsmith.clock import PERIOD_END, RECENT_DAYS, window_start
from pointsmith.functions.calendar import month_start, calendar_months_between
from pointsmith.sources.tables import Location, Source, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified


def cohort_retention(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Compute the share of each monthly cohort that is active in each month since registration."""
    tables = open_source(spark, source)
    cohorts_df = _assign_cohorts(tables, as_of)
    active_counts_df = (
        filter_by_date(tables.transactions, last=as_of.date())
        .select("customer_id", month_start("created_day").alias("month"))
        .distinct()
        .join(cohorts_df, "customer_id")
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
    )
    month_offsets = sequence(
        lit(0), calendar_months_between(lit(as_of.date()), "cohort_month")
    )
    return (
        cohorts_df.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn("months_since", explode(month_offsets))
        .join(active_counts_df, ["cohort_month", "months_since"], "left")
        .fillna(0, "active_customers")
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def activation_funnel(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Compute each registration cohort's funnel: first credit, second earning day, redemption.

    A stage counts only if it occurs on or after the previous stage.
    """
    tables = open_source(spark, source)
    day = col("created_day")
    points = col("points")
    daily_activity_df = (
        filter_by_date(tables.transactions, last=as_of.date())
        .groupBy("customer_id", day)
        .agg(bool_or(points > 0).alias("earns"), bool_or(points < 0).alias("spends"))
    )

    def first_day_where(condition: Column) -> Column:
        return F.min(when(condition, day)).over(Window.partitionBy("customer_id"))

    def median_days_to(stage_col: str) -> Column:
        return median(datediff(stage_col, "registered_day"))

    redeemed_after_return = col("spends") & (day >= col("returned_on"))
    return (
        _assign_cohorts(tables, as_of)
        .join(daily_activity_df, "customer_id", "left")
        .withColumn(
            "earned_on", first_day_where(col("earns") & (day >= col("registered_day")))
        )
        .withColumn(
            "returned_on", first_day_where(col("earns") & (day > col("earned_on")))
        )
        .groupBy(
            "customer_id", "cohort_month", "registered_day", "earned_on", "returned_on"
        )
        .agg(F.min(when(redeemed_after_return, day)).alias("redeemed_on"))
        .groupBy("cohort_month")
        .agg(
            count("*").alias("registered"),
            count("earned_on").alias("earned"),
            count("returned_on").alias("returned"),
            count("redeemed_on").alias("redeemed"),
            median_days_to("earned_on").alias("median_days_to_earn"),
            median_days_to("redeemed_on").alias("median_days_to_redeem"),
        )
    )


def customer_survival_curve(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Estimate the customer survival curve using the Kaplan-Meier method.

    A lifetime runs from the first to the last active day. Customers active in the last 28 days
    have not churned and are right-censored at their observed lifetime.
    """
    is_churned = F.max("created_day") < window_start(as_of, RECENT_DAYS)
    lifetime = datediff(F.max("created_day"), F.min("created_day")).cast("bigint")
    lifetimes_df = (
        filter_by_date(
            filter_identified(open_source(spark, source).transactions),
            last=as_of.date(),
        )
        .groupBy("customer_id")
        .agg(lifetime.alias("lifetime_days"), is_churned.alias("gone"))
        .groupBy("lifetime_days")
        .agg(
            count_if("gone").alias("churned"), count_if(~col("gone")).alias("censored")
        )
    )
    # These unpartitioned windows stay small because there is one row per distinct lifetime.
    desc_window = Window.orderBy(desc("lifetime_days"))
    asc_window = Window.orderBy("lifetime_days")
    at_risk = F.sum(col("churned") + col("censored")).over(desc_window)
    survival = product(1 - col("churned") / col("at_risk")).over(asc_window)
    return lifetimes_df.withColumn("at_risk", at_risk).select(
        "lifetime_days", "at_risk", "churned", "censored", survival.alias("survival")
    )


def _assign_cohorts(tables: Source, as_of: datetime) -> DataFrame:
    registered_df = tables.customers.filter(col("registered_day") <= as_of.date())
    cohort_month = month_start("registered_day").alias("cohort_month")
    return registered_df.select("customer_id", "registered_day", cohort_month)
