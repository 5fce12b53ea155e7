"""Streaming per-customer metrics: activity summary, points balance and most-used product."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from pointsmith.clock import MAX_WINDOW_DAYS, PERIOD_END, utc_now, window_start
from pointsmith.functions.measures import sum_columns
from pointsmith.functions.timestamps import age_in_days
from pointsmith.operators.changes import upsert_totals, record_changes, to_signed_deltas
from pointsmith.operators.joins import filter_by_keys
from pointsmith.operators.products import join_catalogue
from pointsmith.operators.ranges import build_key_range_predicate, read_matching_rows
from pointsmith.operators.ranking import most_frequent
from pointsmith.plans.profile.facts import ACTIVITY_MEASURES, activity_measures
from pointsmith.plans.profile.metrics import engagement_ratio, summary_metrics
from pointsmith.sources.schemas import LINES, TRANSACTION_CHANGES, TRANSACTIONS
from pointsmith.sources.store import Commit, Store, open_store
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_identified, with_parsed_times
from pointsmith.streaming.runner import (
    BACKLOG_BATCHES,
    read_as_stream,
    start_stream_to_store,
)

SUMMARY_TABLE = "summary"
BALANCES_TABLE = "balances"
TOP_PRODUCTS_TABLE = "top_products"

_ORIGINALS_TABLE = "original_transactions"
_OWNERS_TABLE = "transaction_owners"
_PENDING_LINES_TABLE = "waiting_lines"
_CUSTOMER_KEY = ["customer_id"]
_TRANSACTION_KEY = ["transaction_id"]
_PRODUCT_KEY = ["product_name", "category"]


def stream_customer_summary(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Update each customer's windowed counts, recency and points from new transactions."""
    store = open_store(spark, output_dir, "live_customer_summary")
    transactions = read_as_stream(
        open_source(spark, source), TRANSACTIONS, store, batches
    )
    start_customer_summary(transactions, store, lambda: as_of).awaitTermination()
    return read_customer_summary(store, as_of)


def start_customer_summary(
    transactions: DataFrame,
    store: Store,
    clock: Callable[[], datetime] = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts summaries for each batch's customers, as of ``clock()``.

    Each stored row also holds the customer's daily totals within the longest window, plus one
    rollup of all older days. This is the only state, and it lets the windows advance without
    rereading the transaction history.
    """

    def upsert_customers(batch_df: DataFrame, commit: Commit) -> None:
        as_of = clock()
        _validate_as_of(store, as_of)
        facts = with_parsed_times(batch_df).select(
            "customer_id", "created_day", *activity_measures()
        )
        new_facts = commit.keep(_compact_daily_facts(facts, as_of))
        daily_facts = new_facts
        if store.has(SUMMARY_TABLE):
            existing_df = read_matching_rows(
                store, SUMMARY_TABLE, new_facts, _CUSTOMER_KEY, nulls_match=True
            )
            daily_facts = _compact_daily_facts(
                _explode_stored_days(existing_df).unionByName(new_facts), as_of
            )
        commit.upsert(SUMMARY_TABLE, _summarise(daily_facts, as_of), _CUSTOMER_KEY)
        commit.notes["as_of"] = as_of.isoformat()

    return start_stream_to_store(transactions, store, upsert_customers, interval)


def read_customer_summary(store: Store, as_of: datetime) -> DataFrame:
    """Return the summary recomputed at ``as_of`` for all customers, including inactive ones."""
    _validate_as_of(store, as_of)
    return _summarise(_explode_stored_days(store.read(SUMMARY_TABLE)), as_of).drop(
        "days"
    )


def stream_balances_from_changes(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Update balances from the change log, retracting corrected or cancelled transactions."""
    tables = open_source(spark, source)
    store = open_store(spark, output_dir, "live_balances")
    changes = read_as_stream(tables, TRANSACTION_CHANGES, store, batches)
    start_balances_from_changes(changes, tables.transactions, store).awaitTermination()
    balance = when(col("scored") > 0, col("points_in") + col("points_out"))
    totals = store.read(BALANCES_TABLE)
    return totals.select("customer_id", "transactions", balance.alias("points_balance"))


def start_balances_from_changes(
    changes: DataFrame, snapshot: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Bootstrap balances from ``snapshot``, then apply each change as a new-minus-old delta.

    The snapshot is read only once. Its customer IDs and points are stored sorted by transaction
    ID, so each batch scans only the ID ranges it references.
    """
    value_columns = ["customer_id", "points"]
    if not store.has(_ORIGINALS_TABLE):
        with store.commit() as commit:
            originals = snapshot.select("transaction_id", *value_columns)
            commit.replace_ordered(_ORIGINALS_TABLE, originals, "transaction_id")
            if not store.has(BALANCES_TABLE):
                facts = filter_identified(commit.read(_ORIGINALS_TABLE)).select(
                    *_CUSTOMER_KEY, *activity_measures()
                )
                totals = facts.groupBy("customer_id").agg(
                    *sum_columns(*ACTIVITY_MEASURES)
                )
                commit.replace_ordered(BALANCES_TABLE, totals, "customer_id")

    def update_balances(batch_df: DataFrame, commit: Commit) -> None:
        change_records = record_changes(
            commit, batch_df, store.read(_ORIGINALS_TABLE), value_columns
        )
        deltas = filter_identified(to_signed_deltas(change_records)).select(
            "customer_id", *activity_measures(col("sign"))
        )
        upsert_totals(
            commit, BALANCES_TABLE, deltas, _CUSTOMER_KEY, count="transactions"
        )

    projected_changes = changes.select(
        "change_id", "operation", "transaction_id", "customer_id", "points"
    )
    return start_stream_to_store(projected_changes, store, update_balances, interval)


def stream_top_product(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Join the transaction and line streams to update each customer's most-used product."""
    tables = open_source(spark, source)
    store = open_store(spark, output_dir, "live_top_product")
    transactions = read_as_stream(tables, TRANSACTIONS, store, batches)
    lines = read_as_stream(tables, LINES, store, batches)
    start_top_product(transactions, lines, tables.products, store).awaitTermination()
    return store.read(TOP_PRODUCTS_TABLE).drop("products")


def start_top_product(
    transactions: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that joins lines to transactions and upserts each customer's top product.

    Either side can arrive arbitrarily late, and a stream-stream join without a watermark would
    hold both streams in executor state indefinitely. Instead, each transaction's customer ID is
    appended to a narrow table, and a line is buffered only until its transaction arrives. Each
    batch reads and writes only its own transaction IDs in both tables.
    """
    combined_stream = filter_identified(
        transactions.select("transaction_id", "customer_id")
    ).unionByName(
        lines.select("line_id", "transaction_id", "product_id").dropna(
            subset="transaction_id"
        ),
        allowMissingColumns=True,
    )

    def match_lines(batch_df: DataFrame, commit: Commit) -> None:
        new_lines = (
            join_catalogue(batch_df, products, "left_semi", spread_by="line_id")
            .groupBy("transaction_id", "product_id")
            .agg(count("*").alias("uses"))
        )
        owners = filter_identified(batch_df).select("transaction_id", "customer_id")
        owners = commit.append(_OWNERS_TABLE, owners, order_by="transaction_id")
        unmatched_lines = new_lines.withColumn("has_waited", lit(False))
        if store.has(_OWNERS_TABLE):
            range_predicate = build_key_range_predicate(batch_df, "transaction_id")
            owners = owners.union(
                filter_by_keys(
                    store.read(_OWNERS_TABLE, range_predicate),
                    batch_df,
                    _TRANSACTION_KEY,
                )
            )
            pending_lines = filter_by_keys(
                store.read(_PENDING_LINES_TABLE, range_predicate),
                batch_df,
                _TRANSACTION_KEY,
            )
            unmatched_lines = unmatched_lines.union(
                pending_lines.withColumn("has_waited", lit(True))
            )
        is_pending = col("customer_id").isNull()
        pending_key = when(is_pending | col("has_waited"), col("transaction_id"))
        joined_df = commit.keep(
            unmatched_lines.join(owners, "transaction_id", "left")
            .groupBy("customer_id", pending_key.alias("transaction_id"), "product_id")
            .agg(*sum_columns("uses"))
        )
        pending_updates = joined_df.dropna(subset="transaction_id").withColumn(
            "is_matched", ~is_pending
        )
        commit.upsert(
            _PENDING_LINES_TABLE,
            pending_updates.drop("customer_id"),
            _TRANSACTION_KEY,
            remove="is_matched",
        )
        matched_lines = joined_df.filter(~is_pending)
        usage_df = join_catalogue(
            matched_lines, products, "inner", spread_by="customer_id"
        )
        _upsert_top_products(
            commit, usage_df.select("customer_id", *_PRODUCT_KEY, "uses")
        )

    return start_stream_to_store(combined_stream, store, match_lines, interval)


def _compact_daily_facts(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Sum facts by customer and day; days before the longest window roll up to their max date."""
    day = col("created_day")
    return (
        facts.groupBy(
            "customer_id", when(day >= window_start(as_of, MAX_WINDOW_DAYS), day)
        )
        .agg(F.max(day).alias("created_day"), *sum_columns(*ACTIVITY_MEASURES))
        .select(*facts.columns)
    )


def _summarise(daily_facts: DataFrame, as_of: datetime) -> DataFrame:
    state = collect_list(struct("created_day", *ACTIVITY_MEASURES)).alias("days")
    return (
        daily_facts.withColumn("age_days", age_in_days("created_day", as_of))
        .groupBy("customer_id")
        .agg(*summary_metrics(), state)
        .select("*", engagement_ratio())
    )


def _explode_stored_days(summary: DataFrame) -> DataFrame:
    return summary.select("customer_id", inline("days"))


def _validate_as_of(store: Store, as_of: datetime) -> None:
    if as_of.isoformat() < store.notes.get("as_of", ""):
        raise ValueError(f"The stored summary has moved on to {store.notes['as_of']}.")


def _upsert_top_products(commit: Commit, usage_df: DataFrame) -> None:
    """Add ``usage_df`` to each customer's stored product counts and recompute their top product."""
    if commit.store.has(TOP_PRODUCTS_TABLE):
        existing_df = read_matching_rows(
            commit.store, TOP_PRODUCTS_TABLE, usage_df, _CUSTOMER_KEY
        )
        usage_df = usage_df.unionByName(
            existing_df.select("customer_id", inline("products"))
        )
    top_products = (
        usage_df.groupBy("customer_id", *_PRODUCT_KEY)
        .agg(*sum_columns("uses"))
        .groupBy("customer_id")
        .agg(
            *(
                most_frequent("uses", _PRODUCT_KEY, column).alias(column)
                for column in _PRODUCT_KEY
            ),
            F.max("uses").alias("uses"),
            F.sum("uses").alias("total_uses"),
            collect_list(struct(*_PRODUCT_KEY, "uses")).alias("products"),
        )
    )
    commit.upsert(TOP_PRODUCTS_TABLE, top_products, _CUSTOMER_KEY)
