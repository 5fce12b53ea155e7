"""Incremental refresh of the stored profile from the feeds, without rescanning all transactions.

In addition to the profile, the store holds:

* ``activity`` and ``usage``: rollups from which the profile can be computed for any later time.
  Only days inside the longest window keep daily granularity, which bounds the rows per customer;
* ``active_days``: used to recompute recency when a customer's latest transaction is retracted;
* ``originals``: the snapshot's transactions with their products, sorted by ID;
* ``journal``: the net effect of every change batch applied so far;
* the latest version of each customer record.

Applying a batch only appends to the journal, and reads the originals in its own ID ranges.
Publishing merges the new journal entries into the rollups and recomputes the full profile from
them, because the windows advance for every customer, including unchanged ones.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)

from pointsmith.clock import (
    FEED_CUTOFF,
    MAX_WINDOW_DAYS,
    PERIOD_END,
    RECENT_DAYS,
    window_start,
)
from pointsmith.functions.measures import sum_columns
from pointsmith.functions.timestamps import parse_date, timestamp_literal
from pointsmith.operators.changes import JOURNAL_TABLE, record_changes, to_signed_deltas
from pointsmith.operators.products import join_catalogue
from pointsmith.operators.ranges import build_key_range_predicate, read_matching_rows
from pointsmith.plans.loading.customers import apply_deliveries
from pointsmith.plans.profile.facts import ACTIVITY_MEASURES, build_activity_facts
from pointsmith.plans.profile.metrics import build_profile_from_facts
from pointsmith.sources.scratch import materialize
from pointsmith.sources.store import Commit, Store, open_store
from pointsmith.sources.tables import Location, Source, open_source
from pointsmith.sources.transactions import filter_identified, with_parsed_times

PROFILE_TABLE = "profile"
ACTIVITY_TABLE = "activity"
USAGE_TABLE = "usage"
ACTIVE_DAYS_TABLE = "active_days"
ORIGINALS_TABLE = "originals"

_JOURNAL_FIELDS = ("customer_id", "points", "created_text", "products")
_CUSTOMER_KEY = ["customer_id"]


def profile_incremental_refresh(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = FEED_CUTOFF,
    snapshot_as_of: datetime = PERIOD_END,
    publish_daily: bool = False,
) -> DataFrame:
    """Incrementally refresh the stored profile from the change log and the customer deliveries.

    The first run bootstraps from the snapshot and is the only one that reads the transactions and
    their lines. Every run applies the new days of the change log, one commit per day, and
    publishes a profile identical to a full rebuild. A run that catches up on several days publishes
    once, or after each day with ``publish_daily``. The as-of time must not move backwards.
    """
    state = ProfileState(
        open_source(spark, source), open_store(spark, output_dir, "live_profile")
    )
    if not state.store.has(ORIGINALS_TABLE):
        state.start(min(snapshot_as_of, as_of))
    if pending := state.pending_days():
        originals = state.originals(changed_since=min(pending))
        for day, row_count in sorted(pending.items()):
            state.apply_day(day, row_count, originals)
            if publish_daily and state.as_of.date() < day < as_of.date():
                state.publish(datetime.combine(day, as_of.time()))
    return state.publish(as_of)


class ProfileState:
    """Incremental refresh state. Each step is one commit, so a run can resume after any step."""

    def __init__(self, tables: Source, store: Store) -> None:
        self.tables = tables
        self.store = store

    @property
    def as_of(self) -> datetime:
        """The stored profile's as-of time, which is also the earliest time the rollups support."""
        return datetime.fromisoformat(self.store.notes["as_of"])

    def start(self, as_of: datetime) -> None:
        """Run the initial load: store the snapshot, build the rollups and publish the profile."""
        products = (
            self.tables.lines.groupBy("transaction_id", "product_id")
            .agg(F.count("*").alias("uses"))
            .groupBy("transaction_id")
            .agg(collect_list(struct("product_id", "uses")).alias("products"))
        )
        joined = self.tables.transactions.join(products, "transaction_id", "left")
        with self.store.commit(applied_rows={}) as commit:
            commit.forget(JOURNAL_TABLE)
            originals = joined.select("transaction_id", *_JOURNAL_FIELDS)
            commit.replace_ordered(ORIGINALS_TABLE, originals, "transaction_id")
            deltas = with_parsed_times(commit.read(ORIGINALS_TABLE)).withColumn(
                "sign", lit(1)
            )
            commit.replace_ordered(
                ACTIVE_DAYS_TABLE, _aggregate_active_days(deltas), "customer_id"
            )
            activity = _compact_activity(_build_activity_deltas(deltas, as_of), as_of)
            commit.replace_ordered(ACTIVITY_TABLE, activity, "customer_id")
            commit.replace_ordered(
                USAGE_TABLE,
                _compact_usage(_build_usage_deltas(deltas), as_of),
                "customer_id",
            )
            self._write_profile(commit, self.tables.customers, as_of)

    def pending_days(self) -> dict[date, int]:
        """Return the row count of each change log day that is new or has grown since last applied.

        Days before the last applied day are scanned only if the log's total row count, which
        comes from Parquet metadata alone, shows that rows were added to them.
        """
        applied_counts = self.store.notes["applied_rows"]
        changes = self.tables.changes

        def find_changed_days(df: DataFrame) -> dict[date, int]:
            daily_counts = df.groupBy(col("logged_at").cast("date")).count().collect()
            return {
                day: count
                for day, count in daily_counts
                if applied_counts.get(str(day)) != count
            }

        if applied_counts:
            watermark = _start_of_day(date.fromisoformat(max(applied_counts)))
            recent_counts = find_changed_days(
                changes.filter(col("logged_at") >= watermark)
            )
            known_counts = applied_counts | {
                str(day): count for day, count in recent_counts.items()
            }
            if sum(known_counts.values()) == changes.count():
                return recent_counts
        return find_changed_days(changes)

    def originals(self, changed_since: date) -> DataFrame:
        """Return the snapshot version of each transaction changed on or after ``changed_since``.

        Each is needed only on its ``first_changed`` day; after that its state is in the journal.
        """
        changes = self.tables.changes.filter(
            col("logged_at") >= _start_of_day(changed_since)
        )
        first_changed = F.min("logged_at").cast("date").alias("first_changed")
        changed_keys = materialize(
            changes.groupBy("transaction_id").agg(first_changed), "changed"
        )
        candidates = self.store.read(
            ORIGINALS_TABLE, build_key_range_predicate(changed_keys, "transaction_id")
        )
        return materialize(candidates.join(changed_keys, "transaction_id"), "originals")

    def apply_day(self, day: date, row_count: int, originals: DataFrame) -> None:
        """Record one day of the change log in the journal. This operation is idempotent."""
        logged_at = col("logged_at")
        products = transform(
            "lines",
            lambda line: struct(
                line["idproduto"].alias("product_id"),
                lit(1).cast("bigint").alias("uses"),
            ),
        )
        batch = self.tables.changes.filter(
            (logged_at >= _start_of_day(day))
            & (logged_at < _start_of_day(day + timedelta(days=1)))
        ).withColumn("products", products)
        applied_counts = {
            **self.store.notes["applied_rows"],
            day.isoformat(): row_count,
        }
        batch_originals = originals.filter(col("first_changed") == day)
        with self.store.commit(applied_rows=applied_counts) as commit:
            record_changes(commit, batch, batch_originals, _JOURNAL_FIELDS)

    def publish(self, as_of: datetime) -> DataFrame:
        """Merge new changes into the rollups and customers, then overwrite the stored profile."""
        if as_of < self.as_of:
            raise ValueError(f"The stored profile has moved on to {self.as_of}.")
        with self.store.commit() as commit:
            if self.store.version > self.store.notes["published_version"]:
                self._fold_journal(commit, as_of)
            customers = apply_deliveries(commit, self.tables)
            self._write_profile(
                commit,
                customers.withColumn("registered_day", parse_date("created_text")),
                as_of,
            )
        return self.store.read(PROFILE_TABLE)

    def _fold_journal(self, commit: Commit, as_of: datetime) -> None:
        """Merge new journal entries into the rollups, upserting only the affected customers."""
        is_new = col("version") > self.store.notes["published_version"]
        deltas = commit.keep(
            with_parsed_times(
                to_signed_deltas(self.store.read(JOURNAL_TABLE).filter(is_new))
            )
        )
        commit.append(ACTIVE_DAYS_TABLE, _aggregate_active_days(deltas))

        def union_with_stored(facts: DataFrame, table: str) -> DataFrame:
            stored = read_matching_rows(
                commit, table, deltas, _CUSTOMER_KEY, nulls_match=True
            )
            return stored.unionByName(facts)

        activity = _compact_activity(
            union_with_stored(_build_activity_deltas(deltas, as_of), ACTIVITY_TABLE),
            as_of,
        )
        retractions = deltas.filter((col("sign") < 0) & ~_is_in_longest_window(as_of))
        activity = _recompute_recency(activity, retractions, commit, as_of)
        usage = _compact_usage(
            union_with_stored(_build_usage_deltas(deltas), USAGE_TABLE), as_of
        )
        for table, rollup, count_col in (
            (ACTIVITY_TABLE, activity, "transactions"),
            (USAGE_TABLE, usage, "uses"),
        ):
            updates = rollup.withColumn("is_empty", col(count_col) == 0)
            commit.upsert(table, updates, _CUSTOMER_KEY, remove="is_empty")

    def _write_profile(
        self, commit: Commit, customers: DataFrame, as_of: datetime
    ) -> None:
        products = self.tables.products
        usage = join_catalogue(
            commit.read(USAGE_TABLE), products, "left", spread_by="customer_id"
        )
        commit.replace(
            PROFILE_TABLE,
            build_profile_from_facts(
                commit.read(ACTIVITY_TABLE), usage, customers, as_of
            ),
        )
        commit.notes.update(
            as_of=as_of.isoformat(), published_version=self.store.version + 1
        )


def _build_activity_deltas(deltas: DataFrame, as_of: datetime) -> DataFrame:
    return build_activity_facts(deltas, window_start(as_of, RECENT_DAYS), col("sign"))


def _build_usage_deltas(deltas: DataFrame) -> DataFrame:
    signed_uses = (coalesce("uses", lit(1)) * col("sign")).alias("uses")
    lines = filter_identified(deltas).select("*", inline_outer("products"))
    return lines.select("customer_id", "product_id", "created_day", signed_uses)


def _aggregate_active_days(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("customer_id", "created_day").agg(
        F.sum("sign").alias("transactions")
    )


def _is_in_longest_window(as_of: datetime) -> Column:
    return (col("created_day") >= window_start(as_of, MAX_WINDOW_DAYS)).eqNullSafe(True)


def _compact_activity(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Sum facts, collapsing those outside the longest window into one row with their latest date."""
    day = col("created_day")
    habits = when(
        day >= window_start(as_of, RECENT_DAYS), struct("weekday_code", "day_period")
    )
    return (
        facts.groupBy(
            "customer_id",
            when(_is_in_longest_window(as_of), day),
            habits.alias("habits"),
        )
        .agg(F.max(day).alias("created_day"), *sum_columns(*ACTIVITY_MEASURES))
        .select("customer_id", "created_day", "habits.*", *ACTIVITY_MEASURES)
    )


def _recompute_recency(
    activity: DataFrame, retractions: DataFrame, commit: Commit, as_of: datetime
) -> DataFrame:
    """Recompute the compacted row's date where a retraction may have removed its latest transaction."""
    is_outside_window = ~_is_in_longest_window(as_of)
    latest_days = (
        read_matching_rows(
            commit, ACTIVE_DAYS_TABLE, retractions, _CUSTOMER_KEY, nulls_match=True
        )
        .filter(is_outside_window)
        .groupBy("customer_id", "created_day")
        .agg(*sum_columns("transactions"))
        .groupBy(col("customer_id").alias("owner"))
        .agg(
            expr(
                "struct(max(if(transactions > 0, created_day, NULL)) AS day) AS latest"
            )
        )
    )
    updated_day = when(is_outside_window & col("latest").isNotNull(), col("latest.day"))
    return (
        activity.join(latest_days, expr("customer_id <=> owner"), "left")
        .withColumn("created_day", updated_day.otherwise(col("created_day")))
        .select(*activity.columns)
    )


def _compact_usage(usage: DataFrame, as_of: datetime) -> DataFrame:
    """Sum uses by customer, product and day, grouping days outside the longest window as null."""
    day = when(_is_in_longest_window(as_of), col("created_day")).alias("created_day")
    return usage.groupBy("customer_id", "product_id", day).agg(*sum_columns("uses"))


def _start_of_day(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time.min))
