"""Reconciliation checks on redundant source values, and duplicate transaction detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from pointsmith.functions.measures import sum_or_zero
from pointsmith.functions.timestamps import parse_timestamp
from pointsmith.operators.joins import join_aggregates
from pointsmith.operators.slices import over_keys, running_min, total_sum
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_identified

# Line values are floating point, so differences up to this many points are not mismatches.
LINE_VALUE_TOLERANCE = 0.005


def balance_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """List the customers whose stored balance is null or differs from their transaction total."""
    tables = open_source(spark, source)
    ledger = tables.transactions.groupBy("customer_id").agg(
        F.sum("points").alias("ledger_points"), count("*").alias("transactions")
    )
    stored_points = col("stored_points")
    ledger_points = col("ledger_points")
    difference = (stored_points - ledger_points).alias("difference")
    return (
        tables.customers.join(ledger, "customer_id", "left")
        .fillna(0, ["ledger_points", "transactions"])
        .filter(~stored_points.eqNullSafe(ledger_points))
        .select("customer_id", stored_points, ledger_points, difference, "transactions")
    )


def line_value_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """List the transactions whose points do not reconcile with their line total.

    The ``reason`` is ``no_points``, ``unpriced`` (a line has no finite value) or ``mismatch``.
    """
    tables = open_source(spark, source)
    line_value = col("quantity") * col("unit_value")
    finite_value = when(F.abs(line_value) < math.inf, line_value)
    totals = join_aggregates(
        tables.transactions.select("transaction_id", "points"),
        tables.lines,
        "transaction_id",
        count("*").alias("line_count"),
        count_if(finite_value.isNull()).alias("unpriced_lines"),
        sum_or_zero(finite_value).alias("line_total"),
    )
    reason = (
        when(col("points").isNull(), "no_points")
        .when(col("unpriced_lines") > 0, "unpriced")
        .when(
            F.abs(col("points") - col("line_total")) > LINE_VALUE_TOLERANCE, "mismatch"
        )
    )
    return totals.withColumn("reason", reason).filter(col("reason").isNotNull())


def double_posted_transactions(spark: SparkSession, source: Location) -> DataFrame:
    """List the transactions that duplicate an earlier one in every column except the id.

    Only transactions with a customer and a valid timestamp are compared. Timestamps are matched
    on their raw text.
    """
    transaction_id = col("transaction_id")
    dedup_key = struct("customer_id", "points", "source_system", "created_text").alias(
        "posting"
    )
    grouped = over_keys(
        filter_identified(open_source(spark, source).transactions).select(
            transaction_id, dedup_key
        ),
        "posting",
        ["transaction_id"],
        original_id=running_min(transaction_id),
        postings=total_sum(lit(1)),
    )
    # Duplicates are rare, so parse timestamps only for those rows.
    duplicate_timestamp = when(
        transaction_id > col("original_id"), parse_timestamp("posting.created_text")
    )
    return grouped.filter(duplicate_timestamp.isNotNull()).select(
        transaction_id,
        "original_id",
        "posting.customer_id",
        "posting.points",
        "postings",
    )
