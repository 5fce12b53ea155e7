"""Tests that jobs joining transactions to line items keep the row count per task bounded."""

from __future__ import annotations

from datetime import date

import pytest

from pointsmith.jobs import JOBS
from pointsmith.operators.products import with_lines
from pointsmith.operators.sizing import JOIN_TASK_ROWS_SETTING, MIN_SLICE_ROWS_SETTING
from pointsmith.plans.loading.snapshot import load_snapshot
from pointsmith.sources.tables import open_source
from tests.builders import (
    make_customer,
    make_line,
    make_product,
    track_max_shuffle_rows,
    collect_sorted_rows,
    make_transaction,
    write_tables,
)

ROWS = 20_000
TASK_ROWS = 1_000
# Allow headroom: each task reads both sides of the join, and hash partitioning is slightly uneven.
MAX_SHUFFLE_ROWS = 3 * TASK_ROWS
SKEWED_LINES = [make_line(ROWS + n, 0, "0") for n in range(ROWS // 2)]


@pytest.fixture(autouse=True)
def small_tasks(spark, as_if_large):
    spark.conf.set(MIN_SLICE_ROWS_SETTING, TASK_ROWS)
    spark.conf.set(JOIN_TASK_ROWS_SETTING, TASK_ROWS)
    yield
    spark.conf.unset(JOIN_TASK_ROWS_SETTING)


def write_log(path, extra_transactions=(), extra_lines=()):
    """Write same-day transactions for one customer, each with one line for one of two products."""
    transactions = [
        make_transaction(n, created="2025-05-31 10:00:00") for n in range(ROWS)
    ]
    return write_tables(
        path,
        transactions=[*transactions, *extra_transactions],
        lines=[*(make_line(n, n, str(n % 2)) for n in range(ROWS)), *extra_lines],
        products=[
            make_product("0", "chat", "talk"),
            make_product("1", "sword", "item"),
        ],
    )


def write_many_customers(path):
    """Write one transaction per customer, worth their ID in points, plus many more for customer 0."""
    customer_ids = [*range(ROWS), *[0] * (ROWS // 2)]
    transactions = [
        make_transaction(n, cid, cid, "2025-05-31 10:00:00")
        for n, cid in enumerate(customer_ids)
    ]
    return write_tables(
        path,
        transactions=transactions,
        lines=[make_line(n, n, "0") for n in range(len(transactions))],
        customers=[make_customer(n, "2025-05-01") for n in range(ROWS)],
        products=[make_product("0", "chat", "talk")],
    )


def test_top_products_task_size_is_bounded(spark, tmp_path):
    with track_max_shuffle_rows(spark) as shuffle_rows:
        rows = collect_sorted_rows(
            JOBS["top_products_overall"](spark, write_log(tmp_path))
        )
    rows_per_product = ROWS // 2
    assert rows == [
        (1, "chat", "talk", rows_per_product, rows_per_product),
        (2, "sword", "item", rows_per_product, rows_per_product),
    ]
    assert 0 < max(shuffle_rows) < MAX_SHUFFLE_ROWS


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_task_size_is_bounded_with_skewed_transaction(spark, tmp_path, how):
    edge_cases = [make_transaction(None), make_transaction(-1), make_transaction(5)]
    tables = open_source(
        spark,
        write_log(tmp_path, edge_cases, [*SKEWED_LINES, make_line(-1, None, "0")]),
    )
    columns = ("transaction_id", "line_id")
    with track_max_shuffle_rows(spark) as shuffle_rows:
        rows = collect_sorted_rows(
            with_lines(tables.transactions, tables.lines, how), *columns
        )
    assert rows == collect_sorted_rows(
        tables.transactions.join(tables.lines, "transaction_id", how), *columns
    )
    assert 0 < max(shuffle_rows) < MAX_SHUFFLE_ROWS


def test_large_bucketed_tables_join_without_shuffle(spark, tmp_path):
    load_snapshot(
        spark, write_log(tmp_path / "source"), output_dir=str(tmp_path), buckets=4
    )
    tables = open_source(spark, tmp_path / "tables")
    joined_df = with_lines(tables.transactions, tables.lines)
    with track_max_shuffle_rows(spark) as shuffle_rows:
        assert len(collect_sorted_rows(joined_df, "line_id")) == ROWS
    assert max(shuffle_rows) == 0


def test_drift_task_size_is_bounded(spark, tmp_path):
    with track_max_shuffle_rows(spark) as shuffle_rows:
        rows = JOBS["profile_drift_report"](spark, write_log(tmp_path)).collect()
    june_psi = {
        row.metric: row.psi for row in rows if str(row.as_of_date) == "2025-06-30"
    }
    assert len(rows) == 442
    assert june_psi["tx_life"] == 0 < june_psi["days_since_last"]
    assert 0 < max(shuffle_rows) < MAX_SHUFFLE_ROWS


def test_drift_task_size_is_bounded_with_many_customers(spark, tmp_path):
    transactions = [
        make_transaction(n, n, created="2025-05-31 10:00:00") for n in range(ROWS)
    ]
    lines = [make_line(n, n, "0") for n in range(ROWS)]
    source = write_tables(tmp_path, transactions=transactions, lines=lines)
    with track_max_shuffle_rows(spark) as shuffle_rows:
        rows = JOBS["profile_drift_report"](
            spark, source, first_date=date(2025, 5, 1)
        ).collect()
    june_psi = {row.metric: row.psi for row in rows}
    assert [(row.customers_before, row.customers) for row in rows] == [
        (ROWS, ROWS)
    ] * 26
    assert june_psi["tx_life"] == 0 < june_psi["days_since_last"]
    assert 0 < max(shuffle_rows) < MAX_SHUFFLE_ROWS


def test_backfill_task_size_is_bounded(spark, tmp_path):
    with track_max_shuffle_rows(spark) as shuffle_rows:
        history_df = JOBS["profile_month_end_backfill"](spark, write_log(tmp_path))
    rows = collect_sorted_rows(history_df, "tx_d28", "tx_life", "top_product_life")
    assert rows == [(0, ROWS, "chat"), (ROWS, ROWS, "chat")]
    assert 0 < max(shuffle_rows) < MAX_SHUFFLE_ROWS


def test_backfill_task_size_is_bounded_with_many_customers(spark, tmp_path):
    source = write_many_customers(tmp_path)
    with track_max_shuffle_rows(spark) as shuffle_rows:
        history_df = JOBS["profile_month_end_backfill"](
            spark, source, first_date=date(2025, 5, 1)
        )
    columns = (
        "customer_id",
        "tenure_days",
        "tx_life",
        "points_balance",
        "top_product_life",
    )
    assert collect_sorted_rows(history_df, *columns) == [
        (customer_id, tenure, 1 if customer_id else 1 + ROWS // 2, customer_id, "chat")
        for customer_id in range(ROWS)
        for tenure in (30.75, 60.75)
    ]
    assert 0 < max(shuffle_rows) < MAX_SHUFFLE_ROWS


def test_backfill_task_size_is_bounded_with_skewed_transaction(spark, tmp_path):
    lines = [make_line(ROWS + n, -1, "1") for n in range(ROWS // 2)]
    source = write_log(
        tmp_path, [make_transaction(-1, customer=2)], [*lines, make_line(-1, -1, "0")]
    )
    with track_max_shuffle_rows(spark) as shuffle_rows:
        history_df = JOBS["profile_month_end_backfill"](
            spark, source, first_date=date(2025, 6, 1)
        )
    rows = collect_sorted_rows(history_df, "customer_id", "tx_life", "top_product_life")
    assert rows == [(1, ROWS, "chat"), (2, 1, "sword")]
    assert 0 < max(shuffle_rows) < MAX_SHUFFLE_ROWS


@pytest.mark.parametrize("extra", [1, len(SKEWED_LINES)], ids=["even", "heavy"])
def test_line_reconciliation_task_size_is_bounded(spark, tmp_path, extra):
    transactions = [
        make_transaction(None),
        make_transaction(-1),
        make_transaction(5),
        make_transaction(6, points=None),
    ]
    lines = [
        *SKEWED_LINES[:extra],
        make_line(-1, None, "0"),
        make_line(-2, 5, "0", value=None),
    ]
    source = write_log(tmp_path, transactions, lines)
    with track_max_shuffle_rows(spark) as shuffle_rows:
        rows = collect_sorted_rows(JOBS["line_value_reconciliation"](spark, source))
    assert rows == [
        (0, 1, extra + 1, 0, extra + 1, "mismatch"),
        (5, 1, 2, 1, 1, "unpriced"),
        (5, 1, 2, 1, 1, "unpriced"),
        (6, None, 1, 0, 1, "no_points"),
    ]
    assert 0 < max(shuffle_rows) < MAX_SHUFFLE_ROWS
