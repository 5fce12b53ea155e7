"""Reports on customer registration, activity and connected platforms."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from pointsmith.clock import PERIOD_END
from pointsmith.functions.measures import sum_or_zero, sum_where
from pointsmith.functions.programme import (
    PLATFORM_FLAGS,
    PLATFORMS,
    normalise_platform_flags,
)
from pointsmith.functions.timestamps import age_in_days
from pointsmith.plans.profile.details import customer_summary
from pointsmith.sources.tables import Location, open_source


def inactive_customers(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """List the registered customers with no transactions, who are excluded from the profile."""
    tables = open_source(spark, source)
    active_customers = tables.transactions.select("customer_id").distinct()
    return tables.customers.join(active_customers, "customer_id", "left_anti").select(
        "customer_id",
        "stored_points",
        "registered_day",
        age_in_days("registered_day", as_of).alias("tenure_days"),
    )


def customer_coverage(spark: SparkSession, source: Location) -> DataFrame:
    """Return a one-row summary comparing registered customers with those in the transaction log."""
    tables = open_source(spark, source)
    transaction_counts = tables.transactions.groupBy("customer_id").agg(
        count("*").alias("transactions")
    )
    registered_customers = tables.customers.select(
        "customer_id", lit(True).alias("is_registered")
    )

    is_registered = col("is_registered").isNotNull()
    is_active = col("transactions").isNotNull()
    is_anonymous = col("customer_id").isNull()
    return registered_customers.join(transaction_counts, "customer_id", "full").agg(
        count_if(is_registered).alias("registered"),
        count_if(is_registered & is_active).alias("active"),
        count_if(~is_active).alias("inactive"),
        try_divide(count_if(~is_active), count_if(is_registered)).alias(
            "inactive_share"
        ),
        count_if(~is_registered & ~is_anonymous).alias("unregistered"),
        sum_where(is_anonymous, "transactions").alias("anonymous_transactions"),
    )


def platform_flag_rates(spark: SparkSession, source: Location) -> DataFrame:
    """Report the share of customers connected to each platform."""

    def build_platform_stats(platform: str, flag_col: str) -> Column:
        connected_count = count_if(col(flag_col) == 1)
        return struct(
            lit(platform).alias("platform"),
            count("*").alias("customers"),
            connected_count.alias("connected"),
            count_if(col(flag_col).isNull()).alias("unknown_flags"),
            try_divide(connected_count, count("*")).alias("share"),
        )

    rates = array(*map(build_platform_stats, PLATFORMS, PLATFORM_FLAGS))
    return (
        open_source(spark, source)
        .customers.agg(rates.alias("rates"))
        .select(inline("rates"))
    )


def engagement_by_platform_mix(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Compare activity and engagement across combinations of connected platforms."""
    customers = open_source(spark, source).customers.select(
        "customer_id", *normalise_platform_flags()
    )
    return (
        customers.join(
            customer_summary(spark, source, as_of=as_of), "customer_id", "left"
        )
        .groupBy(*PLATFORM_FLAGS)
        .agg(
            count("*").alias("customers"),
            count("tx_life").alias("active_life"),
            count_if(col("tx_d28") > 0).alias("active_d28"),
            (sum_or_zero("tx_life") / count("*")).alias("mean_tx_life"),
            avg("engagement_d28_life").alias("mean_engagement"),
        )
    )
