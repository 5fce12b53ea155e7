"""Incrementally update the stored transactions from batch files and the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    posexplode_outer,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    when,
    xxhash64,
)

from pointsmith.operators.changes import get_latest_per_key
from pointsmith.operators.joins import filter_by_keys, join_lookup
from pointsmith.plans.loading import TABLES_STORE
from pointsmith.sources.schemas import (
    DELETE,
    LINES,
    TRANSACTION_FILES,
    TRANSACTIONS,
    Table,
)
from pointsmith.sources.scratch import materialize
from pointsmith.sources.store import Commit, Store, open_store
from pointsmith.sources.tables import Location, Source, open_source

# The latest change applied to each transaction. Deletes are retained as tombstones, so that a
# late-arriving older change cannot restore a deleted transaction.
APPLIED_CHANGES_TABLE = "decided_changes"
QUARANTINE_TABLE = "quarantined_lines"
INGEST_REPORT_TABLE = "ingest_report"

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_REJECTED_STATUSES = ("bad_shape", "bad_number")
_CHANGE_BITS, _PLACE_BITS = 46, 16


def ingest_transaction_files(
    spark: SparkSession, source: Location, *, output_dir: str | None = None
) -> DataFrame:
    """Validate raw file lines, append the new transactions and report each line's status.

    Malformed lines are quarantined with a rejection reason. A valid line is ``known`` if its
    transaction ID is already stored or was deleted by a merged change, ``repeat`` if an earlier
    line has the same ID, and ``accepted`` otherwise. The job is idempotent: a rerun marks every
    valid line as ``known`` and appends nothing.
    """
    tables = open_source(spark, source)
    store = _bootstrap_store(tables, output_dir, TRANSACTIONS)
    stored_ids = TRANSACTIONS.to_job_names(store.read(TRANSACTIONS.name)).select(
        "transaction_id"
    )
    stored_ids = stored_ids.union(
        store.read_or_empty(APPLIED_CHANGES_TABLE, stored_ids).select("transaction_id")
    )
    parsed = materialize(
        parse_file_lines(tables.read(TRANSACTION_FILES)), "parsed-lines"
    )

    rejected = parsed.filter(col("fault").isin(*_REJECTED_STATUSES)).select(
        "line_id", "file_name", "raw_text", col("fault").alias("reason")
    )
    quarantined = store.read_or_empty(QUARANTINE_TABLE, rejected)
    with store.commit() as commit:
        commit.replace(INGEST_REPORT_TABLE, _with_ingest_status(parsed, stored_ids))
        accepted = commit.read(INGEST_REPORT_TABLE).filter(col("status") == "accepted")
        commit.append(TRANSACTIONS.name, TRANSACTIONS.to_source_names(accepted))
        commit.append(
            QUARANTINE_TABLE, rejected.join(quarantined, "line_id", "left_anti")
        )
    return store.read(INGEST_REPORT_TABLE)


def parse_file_lines(file_lines: DataFrame) -> DataFrame:
    """Parse raw lines against the transaction schema, recording any parse error in ``fault``.

    Invalid lines keep their ``raw_text`` and have null fields. Valid lines have parsed fields and
    a null ``raw_text``.
    """
    parts = col("parts")
    raw_values = {
        field: nullif(get(parts, position), lit(""))
        for position, field in enumerate(TRANSACTIONS.fields)
    }
    typed_values = {
        field: (
            raw_value
            if field.type == "string"
            else when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast(field.type))
        )
        for field, raw_value in raw_values.items()
    }
    has_invalid_number = typed_values[TRANSACTIONS.fields[0]].isNull()
    for field, raw_value in raw_values.items():
        has_invalid_number |= raw_value.isNotNull() & typed_values[field].isNull()
    parse_error = (
        when(coalesce("raw_text", lit("")) == "", "blank")
        .when(get(parts, 0) == TRANSACTIONS.key, "header")
        .when(size(parts) != len(raw_values), "bad_shape")
        .when(has_invalid_number, "bad_number")
    )
    is_valid = col("fault").isNull()
    return (
        file_lines.withColumn("parts", split("raw_text", ";"))
        .withColumn("fault", parse_error)
        .select(
            "line_id",
            "file_name",
            "fault",
            when(~is_valid, col("raw_text")).alias("raw_text"),
            *(
                when(is_valid, value).alias(field.alias)
                for field, value in typed_values.items()
            ),
        )
    )


def merge_transaction_changes(
    spark: SparkSession, source: Location, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored transactions and lines, and return the transactions.

    For each transaction the highest ``change_id`` wins, regardless of which run delivers it. Only
    changed rows are written, and both tables are updated in one commit. Lines in the change log
    have no ID, so each gets a negative surrogate key derived from the change ID and its position.
    """
    tables = open_source(spark, source)
    store = _bootstrap_store(tables, output_dir, TRANSACTIONS, LINES)
    with store.commit() as commit:
        _apply_changes(commit, tables.changes)

    line_counts = (
        LINES.to_job_names(store.read(LINES.name))
        .groupBy("transaction_id")
        .agg(count("*").alias("line_count"))
    )
    return (
        TRANSACTIONS.to_job_names(store.read(TRANSACTIONS.name))
        .join(line_counts, "transaction_id", "left")
        .fillna(0, "line_count")
        .join(store.read(APPLIED_CHANGES_TABLE), "transaction_id", "left")
    )


def _bootstrap_store(
    tables: Source, output_dir: str | None, *required_tables: Table
) -> Store:
    """Open the store and initialise any missing required tables from the source."""
    store = open_store(tables.spark, output_dir, TABLES_STORE)
    if missing := [table for table in required_tables if not store.has(table.name)]:
        with store.commit() as commit:
            for table in missing:
                commit.replace(table.name, tables.raw(table))
    return store


def _with_ingest_status(parsed: DataFrame, stored_ids: DataFrame) -> DataFrame:
    valid_lines = parsed.filter(col("fault").isNull())
    first_lines = valid_lines.groupBy("transaction_id").agg(
        F.min("line_id").alias("first_line")
    )
    existing_ids = filter_by_keys(stored_ids, valid_lines, ["transaction_id"])
    new_lines = first_lines.join(existing_ids, "transaction_id", "left_anti")
    status = (
        when(col("fault").isNotNull(), col("fault"))
        .when(col("first_line").isNull(), "known")
        .when(col("first_line") < col("line_id"), "repeat")
        .otherwise("accepted")
    )
    return join_lookup(
        parsed, new_lines, "transaction_id", "left", spread_by="line_id"
    ).select(
        "line_id",
        "file_name",
        status.alias("status"),
        *(field.alias for field in TRANSACTIONS.fields),
    )


def _apply_changes(commit: Commit, changes: DataFrame) -> None:
    latest = get_latest_per_key(changes, "transaction_id", "change_id")
    all_applied = commit.store.read_or_empty(
        APPLIED_CHANGES_TABLE, latest.select("transaction_id", "change_id")
    )
    applied = filter_by_keys(all_applied, changes, ["transaction_id"]).toDF(
        "transaction_id", "applied_id"
    )
    is_newer = col("applied_id").isNull() | (col("change_id") > col("applied_id"))
    pending = commit.keep(
        latest.join(applied, "transaction_id", "left").filter(is_newer)
    )
    is_delete = col("operation") == DELETE
    transactions = TRANSACTIONS.to_source_names(
        pending.withColumn("gone", is_delete), "gone"
    )
    exploded_lines = posexplode_outer(when(~is_delete, col("lines"))).alias(
        "place", "line"
    )
    lines = pending.select("transaction_id", "change_id", exploded_lines).select(
        _derive_change_line_id(col("change_id"), col("place")).alias(LINES.key),
        col("transaction_id").alias(TRANSACTIONS.key),
        "line.*",
        col("place").isNull().alias("gone"),
    )
    commit.upsert(TRANSACTIONS.name, transactions, [TRANSACTIONS.key], remove="gone")
    commit.upsert(
        LINES.name, lines, [TRANSACTIONS.key], remove="gone", spread_by=LINES.key
    )
    commit.upsert(
        APPLIED_CHANGES_TABLE,
        pending.select("transaction_id", "change_id"),
        ["transaction_id"],
    )


def _derive_change_line_id(change_id: Column, position: Column) -> Column:
    """Bit-pack the change ID and line position into a negative surrogate key.

    The rare values that do not fit are hashed into a range below all packed keys.
    """
    is_packable = change_id.between(0, 2**_CHANGE_BITS - 1) & (
        position < 2**_PLACE_BITS
    )
    hashed = shiftrightunsigned(xxhash64(change_id, position), 2) + 2**62
    return -1 - when(
        is_packable, shiftleft(change_id, _PLACE_BITS) + position
    ).otherwise(hashed)
