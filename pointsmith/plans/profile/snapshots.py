"""Jobs that publish one profile snapshot per as-of date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pointsmith.clock import PERIOD_END, utc_now
from pointsmith.plans.profile.metrics import (
    ALL_CUSTOMERS,
    DEFAULT_OPTIONS,
    WITH_CATEGORIES,
    WITH_PLATFORMS,
    ProfileOptions,
    build_profile,
)
from pointsmith.plans.profile.names import with_source_names
from pointsmith.sources.store import open_store
from pointsmith.sources.tables import Location, open_source

AS_OF_DATE = "as_of_date"


def publish_profile(
    spark: SparkSession,
    source: Location,
    output_dir: str | None,
    as_of: datetime | None = None,
    options: ProfileOptions = DEFAULT_OPTIONS,
    table: str = "customer_profile",
    source_names: bool = False,
) -> DataFrame:
    """Write and return the snapshot for the date of ``as_of`` (default: the current UTC time).

    A rerun overwrites only that date's partition. With ``source_names``, the columns use their
    Portuguese names.
    """
    as_of = as_of or utc_now()
    profile = build_profile(open_source(spark, source), as_of, options)
    if source_names:
        profile = with_source_names(profile)
    store = open_store(spark, output_dir, table)
    with store.commit() as commit:
        snapshot = profile.withColumn(AS_OF_DATE, lit(as_of.date()))
        commit.replace_partitions(table, snapshot, AS_OF_DATE, [as_of.date()])
    return store.read(table).filter(col(AS_OF_DATE) == as_of.date()).drop(AS_OF_DATE)


def customer_profile(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Aggregate the points log into one row of behavioural metrics per customer.

    Metrics include transaction count, points earned, points spent and most-used product over the
    lifetime and the last 56, 28, 14 and 7 days; recency, tenure and balance; the most active weekday
    and period of the last 28 days; and the ratio of 28-day to lifetime transactions.
    """
    return publish_profile(spark, source, output_dir, as_of)


def customer_profile_with_categories(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Build the profile with the category of each most-used product.

    A name that occurs in two categories counts as two products, so the top products can differ
    from those in the default profile.
    """
    table = "customer_profile_with_categories"
    return publish_profile(spark, source, output_dir, as_of, WITH_CATEGORIES, table)


def customer_profile_with_platforms(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Build the profile with categories and the five platform flags. Null flags default to 0."""
    table = "customer_profile_with_platforms"
    return publish_profile(spark, source, output_dir, as_of, WITH_PLATFORMS, table)


def customer_profile_all_customers(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Build the profile with categories for every registered customer, including inactive ones.

    Customers without transactions get zero counts and points, and null recency and top products.
    """
    table = "customer_profile_all_customers"
    return publish_profile(spark, source, output_dir, as_of, ALL_CUSTOMERS, table)


def customer_profile_source_names(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
    categories: bool = False,
) -> DataFrame:
    """Build the profile with Portuguese column names, optionally including ``categories``."""
    options = WITH_CATEGORIES if categories else DEFAULT_OPTIONS
    table = "customer_profile_source_names" + "_with_categories" * categories
    return publish_profile(
        spark, source, output_dir, as_of, options, table, source_names=True
    )
