"""Checks for referential integrity, allowed values, formats and change feed latency."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from pointsmith.clock import PERIOD_END
from pointsmith.functions.programme import PLATFORM_FLAGS, SOURCE_SYSTEMS, is_item
from pointsmith.functions.timestamps import (
    SECONDS_PER_DAY,
    epoch_seconds,
    parse_timestamp,
)
from pointsmith.operators.histogram import cumulative_histogram
from pointsmith.operators.joins import join_lookup
from pointsmith.operators.products import (
    join_catalogue,
    get_product_transactions,
    with_products,
)
from pointsmith.sources.schemas import INSERT
from pointsmith.sources.store import publish
from pointsmith.sources.tables import Location, Source, open_source


def source_integrity_audit(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Count the source rows that fail each of eleven checks, before building a profile.

    The primary key and check name of every violation are published to ``audit_findings``.
    """
    tables = open_source(spark, source)
    audits = [
        (
            tables.transactions,
            "transaction_id",
            *_build_transaction_checks(tables, as_of),
        ),
        (tables.lines, "line_id", *_build_line_checks(tables)),
        (tables.customers, "customer_id", *_build_customer_checks(tables)),
    ]
    findings, row_counts = [], []
    for source_df, primary_key, audit_df, checks in audits:
        failed_checks = array(
            *(when(is_violation, name) for name, is_violation in checks.items())
        )
        findings.append(
            audit_df.select(
                col(primary_key).alias("row_key"),
                explode(failed_checks).alias("check_name"),
            ).filter(col("check_name").isNotNull())
        )
        row_counts.append(
            source_df.agg(count("*").alias("checked")).select(
                explode(lit(list(checks))).alias("check_name"), "checked"
            )
        )
    published_findings = publish(
        reduce(DataFrame.unionByName, findings), output_dir, "audit_findings"
    )
    violations = published_findings.groupBy("check_name").agg(
        count("*").alias("violations")
    )
    return (
        reduce(DataFrame.unionByName, row_counts)
        .join(violations, "check_name", "left")
        .fillna(0)
    )


def product_join_coverage(spark: SparkSession, source: Location) -> DataFrame:
    """Count the transaction rows that match a product, and the unmatched rows by reason."""
    tables = open_source(spark, source)
    joined = with_products(
        tables.transactions,
        tables.lines.withColumn("has_line", lit(True)),
        tables.products.withColumn("has_product", lit(True)),
    )
    outcome = (
        when(col("has_line").isNull(), "no_line")
        .when(col("has_product"), "matched")
        .when(coalesce("product_id", lit("")) == "", "empty_id")
        .otherwise("unknown_id")
    )

    def aggregate_outcome(name: str) -> Column:
        row_count = count_if(col("outcome") == name)
        return struct(
            lit(name).alias("outcome"),
            row_count.alias("row_count"),
            try_divide(row_count, count("*")).alias("share"),
        )

    outcome_stats = array(
        *map(aggregate_outcome, ("no_line", "matched", "empty_id", "unknown_id"))
    )
    return (
        joined.select(outcome.alias("outcome"))
        .agg(outcome_stats.alias("all"))
        .select(inline("all"))
    )


def redeem_rule_violations(spark: SparkSession, source: Location) -> DataFrame:
    """Return the lines that redeem a game item in a transaction that spends no points."""
    tables = open_source(spark, source)
    unpaid_transactions = tables.transactions.filter(col("points") >= 0)
    return get_product_transactions(
        tables.products.filter(is_item()), unpaid_transactions, tables.lines
    ).select(
        "line_id", "transaction_id", "customer_id", "points", "product_name", "category"
    )


def change_lateness_report(spark: SparkSession, source: Location) -> DataFrame:
    """Report the arrival delay of inserted transactions, in seconds, per change log day.

    Percentiles are exact, and changes delivered more than once are deduplicated.
    """
    logged_at = col("logged_at")
    delay = col("delay")
    inserts = (
        open_source(spark, source)
        .changes.filter(col("operation") == INSERT)
        .select(
            "change_id",
            logged_at.cast("date").alias("log_date"),
            (
                epoch_seconds(logged_at)
                - epoch_seconds(parse_timestamp("created_text"))
            ).alias("delay"),
        )
        .distinct()
    )
    counts = inserts.groupBy("log_date").agg(
        count("*").alias("inserts"),
        count_if(delay.isNull()).alias("untimed"),
        count_if(delay < 0).alias("early"),
        count_if(delay > 3600).alias("over_hour"),
        count_if(delay > SECONDS_PER_DAY).alias("over_day"),
        count_if(delay > 7 * SECONDS_PER_DAY).alias("over_week"),
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = col("up_to") * 100 >= col("population") * percent
        return F.min(when(meets_threshold, delay)).alias(f"delay_p{percent}")

    delay_stats = (
        cumulative_histogram(inserts, "log_date", "delay")
        .groupBy("log_date")
        .agg(
            compute_percentile(50),
            compute_percentile(99),
            F.max(delay).alias("delay_max"),
        )
    )
    return counts.join(delay_stats, "log_date", "left")


def _build_transaction_checks(
    tables: Source, as_of: datetime
) -> tuple[DataFrame, dict[str, Column]]:
    customers = tables.customers.select(
        "customer_id", "registered_day", lit(True).alias("found")
    )
    joined = join_lookup(
        tables.transactions,
        customers,
        "customer_id",
        "left",
        spread_by="transaction_id",
    )
    customer_id = col("customer_id")
    day = col("created_day")
    return joined, {
        "tx_null_customer": customer_id.isNull(),
        "tx_unknown_customer": customer_id.isNotNull() & col("found").isNull(),
        "tx_null_points": col("points").isNull(),
        "tx_no_day": day.isNull(),
        "tx_day_without_time": day.isNotNull() & col("created_at").isNull(),
        "tx_future": day > as_of.date(),
        "tx_before_registration": day < col("registered_day"),
        "tx_bad_source": _is_null_or_not_in("source_system", SOURCE_SYSTEMS),
    }


def _build_line_checks(tables: Source) -> tuple[DataFrame, dict[str, Column]]:
    products = tables.products.select("product_id", lit(True).alias("product_found"))
    transactions = tables.transactions.select(
        "transaction_id", lit(True).alias("found")
    )
    lines = join_catalogue(tables.lines, products, "left", spread_by="line_id")
    return join_lookup(
        lines, transactions, "transaction_id", "left", spread_by="line_id"
    ), {
        "line_unknown_transaction": col("found").isNull(),
        "line_unknown_product": col("product_found").isNull(),
    }


def _build_customer_checks(tables: Source) -> tuple[DataFrame, dict[str, Column]]:
    has_invalid_flag = greatest(
        *(_is_null_or_not_in(flag, (0, 1)) for flag in PLATFORM_FLAGS)
    )
    return tables.customers, {"customer_bad_flag": has_invalid_flag}


def _is_null_or_not_in(column: str, allowed_values: tuple[object, ...]) -> Column:
    return col(column).isNull() | ~col(column).isin(*allowed_values)
