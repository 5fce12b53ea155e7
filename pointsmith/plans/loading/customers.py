"""Incrementally update the stored customers table from source deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from pointsmith.functions.programme import normalise_platform_flags
from pointsmith.functions.timestamps import parse_timestamp
from pointsmith.operators.changes import get_latest_per_key
from pointsmith.operators.joins import filter_by_keys
from pointsmith.operators.slices import (
    split_skewed_keys,
    next_value,
    apply_sliced_window,
    previous_value,
)
from pointsmith.plans.loading import TABLES_STORE
from pointsmith.sources.schemas import CUSTOMER_DELIVERIES, CUSTOMERS
from pointsmith.sources.scratch import materialize
from pointsmith.sources.store import Commit, open_store, publish
from pointsmith.sources.tables import Location, Source, open_source


def upsert_customers(
    spark: SparkSession, source: Location, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered customer rows into the stored table and return the result.

    Keeps the latest version by update timestamp, then by delivery ID. Missing or unparseable
    timestamps rank lowest, and delivered rows take precedence over the snapshot row on ties.
    """
    with open_store(spark, output_dir, TABLES_STORE).commit() as commit:
        customers = apply_deliveries(commit, open_source(spark, source))
    return customers


def apply_deliveries(commit: Commit, tables: Source) -> DataFrame:
    """Upsert the customers changed by the deliveries and return the full updated table.

    If the store has no customers table, it is initialised from the snapshot.
    """
    deliveries = tables.raw(CUSTOMER_DELIVERIES)
    store = commit.store
    current = (
        store.read(CUSTOMERS.name)
        if store.has(CUSTOMERS.name)
        else tables.raw(CUSTOMERS)
    )

    def get_latest_versions(existing: DataFrame) -> DataFrame:
        version_order = struct(parse_timestamp("updated_text"), "delivery_id")
        latest = get_latest_per_key(
            _union_customer_versions(existing, deliveries), "customer_id", version_order
        )
        return CUSTOMER_DELIVERIES.to_source_names(latest)

    if CUSTOMER_DELIVERIES.key in current.columns:
        matched = filter_by_keys(current, deliveries, [CUSTOMERS.key])
        commit.upsert(
            CUSTOMERS.name,
            get_latest_versions(matched).exceptAll(matched),
            [CUSTOMERS.key],
        )
    else:
        commit.replace(CUSTOMERS.name, get_latest_versions(current))
    customers = CUSTOMER_DELIVERIES.to_job_names(commit.read(CUSTOMERS.name))
    return customers.select(*(field.alias for field in CUSTOMERS.fields), "delivery_id")


def customer_platform_history(
    spark: SparkSession, source: Location, *, output_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each customer's connected platforms.

    Each period runs from one flag change to the next; the current one has a null ``valid_to``.
    Versions with a missing or unparseable timestamp are excluded.
    """
    tables = open_source(spark, source)
    states = (
        _union_customer_versions(tables.raw(CUSTOMERS), tables.raw(CUSTOMER_DELIVERIES))
        .groupBy("customer_id", parse_timestamp("updated_text").alias("valid_from"))
        .agg(
            max_by(struct(*normalise_platform_flags()), struct("delivery_id")).alias(
                "flags"
            )
        )
        .filter(col("valid_from").isNotNull())
    )
    window_args = ("customer_id", ["valid_from"])
    sliced = split_skewed_keys(materialize(states, "platform-states"), *window_args)
    changes = apply_sliced_window(
        sliced, *window_args, before=previous_value(col("flags"))
    ).filter(~col("flags").eqNullSafe(col("before")))
    periods = apply_sliced_window(
        changes, *window_args, valid_to=next_value(col("valid_from"))
    )
    history = periods.select("customer_id", "valid_from", "valid_to", "flags.*")
    return publish(history, output_dir, "customer_platform_history")


def _union_customer_versions(customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union both tables and apply job column names. Snapshot rows have a null ``delivery_id``."""
    versions = deliveries.unionByName(customers, allowMissingColumns=True)
    return CUSTOMER_DELIVERIES.to_job_names(versions)
