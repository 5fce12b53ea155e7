"""Profile metrics and their aggregation into one row per customer.

Counts, points, recency, weekday and period all come from a single aggregation by customer. The top
product for each of the five windows comes from a second one over per-product counts. Both use
map-side partial aggregation, so even a customer with a third of the log shuffles few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from pointsmith.clock import RECENT_DAYS, WINDOWS, window_start
from pointsmith.functions.calendar import DAY_PERIODS, WEEKDAY_CODES
from pointsmith.functions.programme import PLATFORM_FLAGS
from pointsmith.functions.timestamps import age_in_days
from pointsmith.operators.products import with_products
from pointsmith.operators.ranking import most_frequent, most_frequent_among
from pointsmith.plans.profile.facts import build_activity_facts, build_usage_facts
from pointsmith.sources.tables import Source
from pointsmith.sources.transactions import filter_identified

# Default day period published for customers with no recent activity.
NO_PERIOD = "Sem Informação"

COUNT_COLUMNS = tuple(f"tx_{window}" for window in WINDOWS)
FLOW_COLUMNS = tuple(
    f"points_{direction}_{window}" for direction in ("in", "out") for window in WINDOWS
)
SUMMARY_COLUMNS = (*COUNT_COLUMNS, "days_since_last", "points_balance", *FLOW_COLUMNS)


@dataclass(frozen=True)
class ProfileOptions:
    """Options that define a profile variant."""

    # Rank products by (name, category) and include each top product's category in the output.
    with_categories: bool = False
    with_platforms: bool = False
    # One row per registered customer instead of one per customer in the log.
    all_customers: bool = False
    # Default weekday for customers with no recent timestamped activity.
    no_weekday: str = "-1"

    @property
    def product_labels(self) -> dict[str, str]:
        """Mapping from each product grouping column to its output column prefix."""
        labels = {"product_name": "top_product"}
        return labels | {"category": "top_category"} if self.with_categories else labels


DEFAULT_OPTIONS = ProfileOptions()
WITH_CATEGORIES = ProfileOptions(with_categories=True, no_weekday="N/A")
WITH_PLATFORMS = replace(WITH_CATEGORIES, with_platforms=True)
ALL_CUSTOMERS = replace(WITH_CATEGORIES, all_customers=True)


def build_profile(
    tables: Source, as_of: datetime, options: ProfileOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the profile from the full transaction log, with ages relative to ``as_of``."""
    transactions = tables.transactions
    activity = build_activity_facts(transactions, window_start(as_of, RECENT_DAYS))
    usage = build_usage_facts(
        with_products(filter_identified(transactions), tables.lines, tables.products)
    )
    return build_profile_from_facts(activity, usage, tables.customers, as_of, options)


def build_profile_from_facts(
    activity: DataFrame,
    usage: DataFrame,
    customers: DataFrame,
    as_of: datetime,
    options: ProfileOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the profile from activity and usage facts.

    Transactions with a null customer ID are aggregated into a separate row, which has no top
    product, weekday or period.
    """
    age = age_in_days("created_day", as_of)
    customer_metrics = (
        activity.withColumn("age_days", age)
        .groupBy("customer_id")
        .agg(*summary_metrics(), *habit_metrics(options))
        .join(
            _get_top_products(usage.withColumn("age_days", age), options),
            "customer_id",
            "left",
        )
    )
    if options.all_customers:
        balance = when(col("tx_life").isNull(), 0).otherwise(col("points_balance"))
        profile = (
            customers.join(customer_metrics, "customer_id", "left")
            .withColumn("points_balance", balance)
            .fillna(0, [*COUNT_COLUMNS, *FLOW_COLUMNS])
            .fillna(
                {"top_weekday_d28": options.no_weekday, "top_period_d28": NO_PERIOD}
            )
        )
    else:
        profile = customer_metrics.join(customers, "customer_id", "left")
    return profile.select(
        *profile_columns(age_in_days("registered_day", as_of), options)
    )


def profile_columns(tenure: Column, options: ProfileOptions) -> list[Column | str]:
    """Return the ordered output columns to select from metrics joined with the customers table."""
    prefixes = options.product_labels.values()
    flags = PLATFORM_FLAGS if options.with_platforms else ()
    return [
        "customer_id",
        *SUMMARY_COLUMNS,
        tenure.alias("tenure_days"),
        *(f"{prefix}_{window}" for window in WINDOWS for prefix in prefixes),
        "top_weekday_d28",
        "top_period_d28",
        engagement_ratio(),
        *(coalesce(flag, lit(0)).alias(flag) for flag in flags),
    ]


def summary_metrics() -> list[Column]:
    """Return the :data:`SUMMARY_COLUMNS` aggregates for activity facts with ``age_days``."""
    balance = when(F.sum("scored") > 0, F.sum("points_in") + F.sum("points_out"))
    return [
        *windowed_sums("transactions", "tx"),
        F.min("age_days").alias("days_since_last"),
        balance.alias("points_balance"),
        *windowed_sums("points_in", "points_in"),
        *windowed_sums("points_out", "points_out"),
    ]


def habit_metrics(options: ProfileOptions) -> list[Column]:
    """Return the top recent weekday and period aggregates for activity facts with ``age_days``."""
    is_recent = _window_predicate(RECENT_DAYS)
    is_active_customer = col("customer_id").isNotNull() & (
        F.min("age_days") <= RECENT_DAYS
    )

    def get_mode_or_default(
        column: str, values: Sequence[str | None], default: str
    ) -> Column:
        mode = most_frequent_among(
            column, values, weight="transactions", where=is_recent
        )
        return coalesce(when(is_active_customer, mode), lit(default))

    weekday = get_mode_or_default(
        "weekday_code", (None, *WEEKDAY_CODES), options.no_weekday
    )
    period = get_mode_or_default("day_period", DAY_PERIODS, NO_PERIOD)
    return [weekday.alias("top_weekday_d28"), period.alias("top_period_d28")]


def windowed_sums(measure: str, prefix: str) -> list[Column]:
    """Sum ``measure`` over each window, aliased ``<prefix>_life``, ``<prefix>_d56`` and so on."""
    return [
        expr(f"sum(if({_window_predicate(days)}, {measure}, 0)) AS {prefix}_{window}")
        for window, days in WINDOWS.items()
    ]


def engagement_ratio() -> Column:
    """Return the ratio of 28-day to lifetime transactions, or null if the customer has none."""
    return try_divide("tx_d28", "tx_life").alias("engagement_d28_life")


def _get_top_products(usage: DataFrame, options: ProfileOptions) -> DataFrame:
    """Return each customer's most-used product per window, from usage facts with ``age_days``.

    Every product the customer has ever used is ranked in every window, so a window with no
    activity still has a top product: the first in tie-break order.
    """
    labels = options.product_labels
    counts = usage.groupBy("customer_id", *labels).agg(*windowed_sums("uses", "uses"))
    top_product_aggs = (
        most_frequent(f"uses_{window}", list(labels), label).alias(f"{prefix}_{window}")
        for window in WINDOWS
        for label, prefix in labels.items()
    )
    return (
        counts.filter(col("uses_life") > 0)
        .groupBy("customer_id")
        .agg(*top_product_aggs)
    )


def _window_predicate(days: int | None) -> str:
    """Return a window's SQL predicate. Future rows match all windows, undated rows only lifetime."""
    return "true" if days is None else f"age_days <= {days}"
