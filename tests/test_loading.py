"""Tests for the jobs that maintain stored tables, including reruns and interrupted commits."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest

from pointsmith.plans.loading.customers import (
    customer_platform_history,
    upsert_customers,
)
from pointsmith.plans.loading.published import clean_transactions
from pointsmith.plans.loading.snapshot import export_snapshot, load_snapshot
from pointsmith.plans.loading.transactions import (
    QUARANTINE_TABLE,
    ingest_transaction_files,
    merge_transaction_changes,
)
from pointsmith.plans.quality.integrity import source_integrity_audit
from pointsmith.plans.reports import daily
from pointsmith.sources.schemas import CUSTOMERS, LINES, SNAPSHOT_TABLES, TRANSACTIONS
from pointsmith.sources.store import Store
from pointsmith.sources.tables import open_source
from pointsmith.statements import get_job_statement
from tests.awkward import generate_edge_case_rows
from tests.builders import (
    add_rows,
    make_change,
    make_customer,
    make_line,
    make_product,
    collect_sorted_rows,
    stopped_at_commit,
    make_transaction,
    write_tables,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table, store="tables": Store(spark, tmp_path / store).read(table)


def test_snapshot_round_trips_after_interrupted_load(spark, awkward, tmp_path, stored):
    export = export_snapshot(spark, awkward, str(tmp_path / "export"))
    load = partial(load_snapshot, spark, export, output_dir=str(tmp_path))
    load()
    with stopped_at_commit(1):
        load()
    assert_matches_sql(load(), awkward, get_job_statement(load_snapshot))
    for table in SNAPSHOT_TABLES:
        assert (
            stored(table.name)
            .exceptAll(open_source(spark, awkward).raw(table))
            .isEmpty()
        )


@pytest.mark.parametrize("second_id", [1, None])
def test_primary_key_violation_publishes_no_tables(spark, tmp_path, second_id):
    source = write_tables(
        tmp_path / "source", customers=[make_customer(1), make_customer(second_id)]
    )
    with pytest.raises(ValueError, match="clientes.idcliente"):
        load_snapshot(spark, source, output_dir=str(tmp_path))
    assert Store(spark, tmp_path / "tables").table_names == []


def test_ingest_appends_and_quarantines_each_line_once(spark, tmp_path, stored):
    # Synthetic CSV lines, some deliberately malformed.
    header = ";".join(TRANSACTIONS.columns)
    raw_lines = [
        header,
        "1;1;1;;",
        "2;5;9;soon;x",
        "02;6;9;;",
        "3;x;1;;",
        "4,1,1,,",
        None,
    ]
    source = write_tables(
        tmp_path / "source",
        transactions=[make_transaction(1)],
        file_lines=[(line_id, "a.csv", text) for line_id, text in enumerate(raw_lines)],
    )
    ingest = partial(ingest_transaction_files, spark, source, output_dir=str(tmp_path))
    with stopped_at_commit(2):
        ingest()
    statuses = [
        status for _, status in collect_sorted_rows(ingest(), "line_id", "status")
    ]
    assert statuses == [
        "header",
        "known",
        "accepted",
        "repeat",
        "bad_number",
        "bad_shape",
        "blank",
    ]

    add_rows(source, file_lines=[(10, "b.csv", "5;7;1;;")])
    assert collect_sorted_rows(ingest().filter("status = 'accepted'"), "line_id") == [
        (10,)
    ]
    stored_ids = collect_sorted_rows(
        stored(TRANSACTIONS.name), "idtransacao", "idcliente"
    )
    assert stored_ids == [(1, 1), (2, 5), (5, 7)]
    assert collect_sorted_rows(stored(QUARANTINE_TABLE)) == [
        (4, "a.csv", "3;x;1;;", "bad_number"),
        (5, "a.csv", "4,1,1,,", "bad_shape"),
    ]


def test_merge_replaces_lines_and_does_not_reinsert_deleted_transaction(
    spark, tmp_path, stored
):
    source = write_tables(
        tmp_path / "source",
        transactions=[make_transaction(1), make_transaction(2), make_transaction(3)],
        lines=[make_line(1, 1, "old"), make_line(2, 2, "old"), make_line(3, 3, "old")],
        changes=[
            make_change(10, "D", make_transaction(1)),
            make_change(11, "U", make_transaction(2, 9), "ab"),
        ],
    )
    merge = partial(merge_transaction_changes, spark, source, output_dir=str(tmp_path))
    with stopped_at_commit(2):
        merge()
    assert collect_sorted_rows(stored(LINES.name), "idproduto") == [("old",)] * 3

    merge()
    add_rows(source, changes=[make_change(9, "I", make_transaction(1), "c")])
    merged = collect_sorted_rows(merge(), "transaction_id", "customer_id", "change_id")
    assert merged == [(2, 9, 11), (3, 1, None)]
    lines = collect_sorted_rows(stored(LINES.name), "idtransacao", "idproduto")
    assert lines == [(2, "a"), (2, "b"), (3, "old")]


def test_reingestion_does_not_reinsert_deleted_transaction(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        file_lines=[(1, "a.csv", "7;1;5;;")],
        changes=[make_change(10, "D", make_transaction(7))],
    )
    for status in ("accepted", "known"):
        report_df = ingest_transaction_files(spark, source, output_dir=str(tmp_path))
        assert collect_sorted_rows(report_df, "status") == [(status,)]
        assert (
            collect_sorted_rows(
                merge_transaction_changes(spark, source, output_dir=str(tmp_path))
            )
            == []
        )


def test_merge_assigns_unique_line_ids(spark, tmp_path, stored):
    changes = [
        make_change(change_id, "I", make_transaction(change_id), "ab")
        for change_id in (0, 1, 2**62, -4)
    ]
    source = write_tables(
        tmp_path / "source", lines=[make_line(0, 9, "old")], changes=changes
    )
    merge_transaction_changes(spark, source, output_dir=str(tmp_path))
    line_ids = [
        line_id for (line_id,) in collect_sorted_rows(stored(LINES.name), LINES.key)
    ]
    assert len(set(line_ids)) == 9 and max(line_ids) == 0


@pytest.mark.parametrize(
    ("job", "feed"),
    [(merge_transaction_changes, "changes"), (upsert_customers, "deliveries")],
)
def test_incremental_load_is_independent_of_batch_boundaries(
    spark, tmp_path, job, feed
):
    rows = generate_edge_case_rows(seed=2)
    feed_rows = rows.pop(feed)
    source = write_tables(tmp_path / "source", **rows)
    for batch in (feed_rows[::2], feed_rows[1::2], []):
        result_df = job(
            spark, add_rows(source, **{feed: batch}), output_dir=str(tmp_path)
        )
        assert_matches_sql(result_df, source, get_job_statement(job))


def test_interrupted_upsert_leaves_customers_readable(spark, tmp_path, stored):
    source = write_tables(tmp_path / "source", customers=[make_customer(1, points=5)])
    upsert = partial(upsert_customers, spark, source, output_dir=str(tmp_path))
    upsert()
    add_rows(source, deliveries=[(1, *make_customer(1, points=6))])
    with stopped_at_commit(1):
        upsert()
    assert collect_sorted_rows(stored(CUSTOMERS.name), "qtdepontos") == [(5,)]
    assert collect_sorted_rows(upsert(), "stored_points", "delivery_id") == [(6, 1)]


def test_platform_history_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        periods_df = customer_platform_history(spark, awkward, output_dir=str(tmp_path))
    assert_matches_sql(
        periods_df, awkward, get_job_statement(customer_platform_history)
    )


def test_cleaned_transactions_are_partitioned_by_month(spark, tmp_path, stored):
    transactions = [make_transaction(1), make_transaction(2, created="")]
    source = write_tables(tmp_path / "source", transactions=transactions)
    for _ in range(2):
        clean_transactions(spark, source, output_dir=str(tmp_path))
    cleaned_df = stored("clean_transactions", "clean_transactions")
    assert collect_sorted_rows(cleaned_df, "created_month", "transaction_id") == [
        (None, 2),
        (date(2025, 6, 1), 1),
    ]
    assert all("/created_month=" in file for file in cleaned_df.inputFiles())


def test_restatement_corrects_stored_report_idempotently(spark, tmp_path, stored):
    source = write_tables(
        tmp_path / "source",
        transactions=[
            make_transaction(day, created=f"2025-06-0{day}") for day in (1, 2, 3, 5)
        ],
        changes=[make_change(1, "U", make_transaction(2, created="2025-06-04"))],
    )
    restate = partial(
        daily.daily_report_restatement, spark, source, output_dir=str(tmp_path)
    )

    def read_report():
        return [
            (day.day, *counts)
            for day, *counts in collect_sorted_rows(stored(daily.REPORT, daily.REPORT))
        ]

    corrected = [(1, 1, 1), (3, 1, 2), (4, 1, 3), (5, 1, 4)]
    for _ in range(2):
        daily.daily_cumulative_report(spark, source, output_dir=str(tmp_path))
        assert [
            day.day for (day,) in collect_sorted_rows(restate(), "report_date")
        ] == [2, 3, 4]
        assert read_report() == corrected
        assert [
            day.day for (day,) in collect_sorted_rows(restate(), "report_date")
        ] == [2, 3, 4]
        assert read_report() == corrected


def test_recent_customers_age_out_of_stored_table(spark, tmp_path, stored):
    transactions = [
        make_transaction(1, 1, created="2025-06-05"),
        make_transaction(2, 2),
    ]
    source = write_tables(tmp_path / "source", transactions=transactions)
    run_job = partial(
        daily.recent_customers_d28, spark, source, output_dir=str(tmp_path)
    )
    assert collect_sorted_rows(run_job()) == [(1, 1), (2, 1)]
    run_job(as_of=datetime(2025, 7, 10))
    assert collect_sorted_rows(
        stored("recent_customers_d28", "recent_customers_d28")
    ) == [(2, 1)]


def test_audit_stores_key_of_each_failing_row(spark, tmp_path, stored):
    source = write_tables(
        tmp_path / "source",
        transactions=[make_transaction(1), make_transaction(2, 8, None)],
        lines=[make_line(3, 1, "a"), make_line(4, 1, "b")],
        products=[make_product("a", "A", "c")],
        customers=[make_customer(1), make_customer(5, flags=(1, 0, 0, 0, 2))],
    )
    source_integrity_audit(spark, source, output_dir=str(tmp_path))
    assert collect_sorted_rows(stored("audit_findings", "audit_findings")) == [
        (2, "tx_null_points"),
        (2, "tx_unknown_customer"),
        (4, "line_unknown_product"),
        (5, "customer_bad_flag"),
    ]
