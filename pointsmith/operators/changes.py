"""Reduce a change log with duplicate and out-of-order records to its net changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from pointsmith.functions.measures import sum_columns
from pointsmith.operators.joins import filter_by_keys
from pointsmith.operators.ranges import build_key_range_predicate, read_matching_rows
from pointsmith.operators.sizing import will_be_broadcast
from pointsmith.sources.schemas import DELETE
from pointsmith.sources.store import Commit

JOURNAL_TABLE = "journal"


def get_latest_per_key(df: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, using map-side aggregation."""
    value_cols = [column for column in df.columns if column != key]
    latest_df = df.groupBy(key).agg(max_by(struct(*value_cols), order).alias("_newest"))
    return latest_df.select(key, "_newest.*").select(*df.columns)


def record_changes(
    commit: Commit, changes_df: DataFrame, snapshot_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Append a batch's net changes to the store's journal and return the new entries.

    Each entry holds ``before`` and ``after`` images of a transaction's ``fields`` (null if the
    transaction does not exist at that point) and the store ``version`` that recorded it.
    ``snapshot_df`` holds the transactions before any change; if it is stored sorted by id, only id
    ranges near the batch's ids are read. A change is applied only if it is newer than every journal
    entry for its transaction, so replaying a batch is idempotent.
    """
    row = struct(*fields)
    incoming_df = changes_df.select(
        "transaction_id",
        "change_id",
        when(col("operation") != DELETE, row).alias("after"),
    )
    existing_df = snapshot_df.select(
        "transaction_id",
        lit(None).cast("bigint").alias("change_id"),
        row.alias("after"),
    ).unionByName(
        commit.store.read_or_empty(JOURNAL_TABLE, incoming_df).select(
            *incoming_df.columns
        )
    )
    if not will_be_broadcast(existing_df):
        existing_df = existing_df.filter(
            build_key_range_predicate(changes_df, "transaction_id")
        )

    # Ordering by a struct ranks the snapshot row's null change id lowest instead of ignoring it.
    state = struct("change_id", "after")
    order = struct("change_id")
    entries_df = (
        filter_by_keys(existing_df, incoming_df, ["transaction_id"])
        .withColumn("arrived", lit(False))
        .unionByName(incoming_df.withColumn("arrived", lit(True)))
        .groupBy("transaction_id")
        .agg(
            max_by(state, when(col("arrived"), order)).alias("new"),
            max_by(state, when(~col("arrived"), order)).alias("old"),
        )
        .filter(
            col("old.change_id").isNull()
            | (col("new.change_id") > col("old.change_id"))
        )
        .select(
            "transaction_id",
            "new.change_id",
            col("old.after").alias("before"),
            "new.after",
            lit(commit.store.version + 1).alias("version"),
        )
    )
    return commit.append(JOURNAL_TABLE, entries_df, order_by="transaction_id")


def to_signed_deltas(entries_df: DataFrame) -> DataFrame:
    """Convert journal entries to retractions (``sign`` -1) and additions (``sign`` 1)."""
    deltas = array(
        struct(lit(-1).alias("sign"), col("before").alias("row")),
        struct(lit(1).alias("sign"), col("after").alias("row")),
    )
    return (
        entries_df.select(inline(deltas))
        .filter(col("row").isNotNull())
        .select("sign", "row.*")
    )


def upsert_totals(
    commit: Commit, table: str, deltas_df: DataFrame, keys: Sequence[str], count: str
) -> None:
    """Add ``deltas_df`` to a stored table of totals, deleting keys whose ``count`` drops to zero."""
    measure_cols = [column for column in deltas_df.columns if column not in keys]
    if commit.store.has(table):
        existing_df = read_matching_rows(
            commit.store, table, deltas_df, keys, nulls_match=True
        )
        deltas_df = existing_df.unionByName(deltas_df)
    totals_df = deltas_df.groupBy(*keys).agg(*sum_columns(*measure_cols))
    commit.upsert(
        table,
        totals_df.withColumn("is_empty", col(count) == 0),
        keys,
        remove="is_empty",
    )
