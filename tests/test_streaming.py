"""The streaming jobs across stops, late rows and a moving clock."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from pointsmith.jobs import SUBJECTS
from pointsmith.plans.profile.details import customer_summary
from pointsmith.sources.folder import Folder
from pointsmith.sources.schemas import TRANSACTIONS
from pointsmith.sources.store import Store
from pointsmith.sources.tables import open_source
from pointsmith.statements import get_job_statement
from pointsmith.streaming import accounts, reports, spells
from pointsmith.streaming.runner import MAX_BATCH_BYTES_SETTING, read_as_stream
from tests.awkward import generate_edge_case_rows
from tests.builders import (
    add_rows,
    make_line,
    make_product,
    collect_sorted_rows,
    stopped_at_commit,
    make_transaction,
    write_tables,
)
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("job", SUBJECTS["streaming"], ids=lambda job: job.__name__)
def test_stops_before_and_after_a_commit_neither_lose_nor_double(spark, tmp_path, job):
    rows = generate_edge_case_rows(seed=3)
    of_changes = (
        accounts.stream_balances_from_changes,
        reports.stream_category_activity,
    )
    followed = ["changes"] if job in of_changes else ["transactions", "lines"]
    feeds = {name: rows.pop(name) for name in followed}
    source = write_tables(tmp_path / "source", **rows)
    add_rows(source, **{name: feed[0::3] for name, feed in feeds.items()})
    run = partial(job, spark, source, output_dir=str(tmp_path), batches=1)
    assert_matches_sql(run(), source, get_job_statement(job))

    add_rows(source, **{name: feed[1::3] for name, feed in feeds.items()})
    with stopped_at_commit(1):
        run()

    def commit_and_stop(*arguments, commit=Folder.create):
        commit(*arguments)
        raise OSError("simulated stop")

    with patch.object(Folder, "create", commit_and_stop):
        with pytest.raises(Exception, match="simulated stop"):
            run()

    add_rows(source, **{name: feed[2::3] for name, feed in feeds.items()})
    assert_matches_sql(run(), source, get_job_statement(job))


def test_a_running_report_reopens_a_past_day(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", transactions=[make_transaction(1, created="2025-08-01")]
    )
    store = Store(spark, tmp_path / "report")
    transactions = read_as_stream(
        open_source(spark, source), TRANSACTIONS, store, batches=1
    )
    query = reports.start_daily_report(transactions, store, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(store.read(reports.REPORT)) == [
            (date(2025, 8, 1), 1, 1)
        ]
        add_rows(source, transactions=[make_transaction(2, created="2024-01-01")])
        query.processAllAvailable()
    finally:
        query.stop()
    reopened = [(date(2024, 1, 1), 1, 1), (date(2025, 8, 1), 1, 2)]
    assert collect_sorted_rows(store.read(reports.REPORT)) == reopened


def test_a_single_file_is_replayed_in_several_batches_and_only_once(
    spark, small, tmp_path
):
    for _ in range(2):
        report = reports.stream_daily_report(spark, small, output_dir=str(tmp_path))
    assert Store(spark, tmp_path / "live_daily_report").notes["batch_id"] == 2
    assert_matches_sql(report, small, get_job_statement(reports.stream_daily_report))


def test_a_batch_is_bounded_in_bytes_however_much_is_waiting(spark, tmp_path):
    for number in range(4):
        add_rows(tmp_path, transactions=[make_transaction(number)])
    spark.conf.set(MAX_BATCH_BYTES_SETTING, 100)
    try:
        reports.stream_daily_report(
            spark, tmp_path, output_dir=str(tmp_path), batches=1
        )
    finally:
        spark.conf.unset(MAX_BATCH_BYTES_SETTING)
    assert Store(spark, tmp_path / "live_daily_report").notes["batch_id"] == 3


def test_a_store_that_is_ahead_of_its_checkpoint_is_refused(spark, awkward, tmp_path):
    with Store(spark, tmp_path / "live_daily_report").commit(batch_id=5):
        pass
    with pytest.raises(StreamingQueryException, match="its store at 5"):
        reports.stream_daily_report(spark, awkward, output_dir=str(tmp_path))


@pytest.mark.parametrize("job", SUBJECTS["streaming"], ids=lambda job: job.__name__)
def test_compaction_between_batches_changes_no_result(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("pointsmith.sources.store.MAX_FOLDERS", 2)
    for part in range(4):
        add_rows(
            tmp_path,
            **{
                name: rows[part::4]
                for name, rows in generate_edge_case_rows(seed=5).items()
            },
        )
    assert_matches_sql(
        job(spark, tmp_path, batches=4), tmp_path, get_job_statement(job)
    )


def test_a_replayed_table_that_has_grown_is_refused(spark, tmp_path):
    def report(*rows):
        source = {TRANSACTIONS.name: spark.createDataFrame(rows, TRANSACTIONS.schema)}
        return reports.stream_daily_report(spark, source, output_dir=str(tmp_path))

    report(make_transaction(1))
    with pytest.raises(ValueError, match="folder of Parquet files"):
        report(make_transaction(1), make_transaction(2))


def test_late_rows_bridge_and_extend_stored_sessions(spark, tmp_path):
    source = write_tables(tmp_path / "source")

    def sessions_after(*clocks):
        add_rows(
            source,
            transactions=[
                make_transaction(1, created=f"2025-06-01 {at}") for at in clocks
            ],
        )
        found = spells.stream_sessions(
            spark, source, output_dir=str(tmp_path), batches=1
        )
        spans = collect_sorted_rows(
            found, "session_start", "session_end", "transactions"
        )
        return [(f"{start:%H:%M}", f"{end:%H:%M}", size) for start, end, size in spans]

    assert sessions_after("10:00", "11:00") == [
        ("10:00", "10:00", 1),
        ("11:00", "11:00", 1),
    ]
    assert sessions_after("10:30") == [("10:00", "11:00", 3)]
    assert sessions_after("09:30", "11:30:01") == [
        ("09:30", "11:00", 4),
        ("11:30", "11:30", 1),
    ]


def test_alerts_fall_due_with_the_clock_and_are_withdrawn_by_late_rows(spark, tmp_path):
    visits = [
        make_transaction(0, created="2025-01-01"),
        make_transaction(1, created="2025-02-10"),
    ]
    source = write_tables(tmp_path / "source", transactions=visits)

    def alerts_on(month, day):
        as_of = datetime(2025, month, day)
        found = spells.stream_lapse_alerts(
            spark, source, output_dir=str(tmp_path), as_of=as_of
        )
        return collect_sorted_rows(found, "alert_date", "returned_on")

    assert alerts_on(1, 28) == []
    assert alerts_on(1, 29) == [(date(2025, 1, 29), None)]
    assert alerts_on(2, 10) == [(date(2025, 1, 29), date(2025, 2, 10))]
    add_rows(source, transactions=[make_transaction(2, created="2025-01-20")])
    assert alerts_on(3, 10) == [(date(2025, 3, 10), None)]
    with pytest.raises(ValueError, match="moved on"):
        alerts_on(3, 9)


def test_the_summary_moves_on_with_the_clock(spark, tmp_path):
    transactions = generate_edge_case_rows(seed=4)["transactions"]
    source = write_tables(tmp_path / "source")
    summarise = partial(
        accounts.stream_customer_summary, spark, source, output_dir=str(tmp_path)
    )
    for as_of, arrivals in [
        (datetime(2025, 5, 1, 12), transactions[20:]),
        (datetime(2025, 7, 1), transactions[:20]),
        (datetime(2025, 8, 9, 6), []),
    ]:
        add_rows(source, transactions=arrivals)
        rebuilt = customer_summary(spark, source, as_of=as_of)
        assert collect_sorted_rows(summarise(as_of=as_of)) == collect_sorted_rows(
            rebuilt
        )
    with pytest.raises(ValueError, match="moved on"):
        summarise(as_of=datetime(2025, 1, 1))


def test_lines_wait_for_their_transaction(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        transactions=[make_transaction(1)],
        lines=[make_line(1, 2, "b"), make_line(2, 2, "b")],
        products=[make_product("a", "A", "c"), make_product("b", "B", "c")],
    )
    top = partial(accounts.stream_top_product, spark, source, output_dir=str(tmp_path))
    assert collect_sorted_rows(top()) == []
    add_rows(source, lines=[make_line(3, 1, "a")])
    assert collect_sorted_rows(top()) == [(1, "A", "c", 1, 1)]
    add_rows(source, transactions=[make_transaction(2)])
    assert collect_sorted_rows(top()) == [(1, "B", "c", 2, 3)]
