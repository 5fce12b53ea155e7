"""Tests for customer profile rules on small hand-written datasets, and for updates across runs."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise
from math import ceil, log

import pytest
from pyspark.sql.functions import month

from pointsmith.clock import FEED_CUTOFF
from pointsmith.plans.loading.customers import upsert_customers
from pointsmith.plans.loading.snapshot import load_snapshot
from pointsmith.plans.loading.transactions import merge_transaction_changes
from pointsmith.plans.profile import history, snapshots
from pointsmith.plans.profile.drift import (
    profile_drift_report,
    compute_stability_indices,
)
from pointsmith.plans.profile.names import CATEGORY_COLUMN_NAMES, DEFAULT_COLUMN_NAMES
from pointsmith.plans.profile.refresh import (
    ACTIVITY_TABLE,
    PROFILE_TABLE,
    ProfileState,
    profile_incremental_refresh,
)
from pointsmith.sources.schemas import FEEDS, PRODUCTS
from pointsmith.sources.store import Store
from pointsmith.sources.tables import open_source
from pointsmith.statements import get_job_statement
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
from tests.comparison import assert_matches_sql, assert_same_rows

EDGE, FUTURE, UNDATED, NO_CLOCK, TIED, NAMELESS, SPLIT, IDLE, STRANGER, SILENT = range(
    1, 11
)


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    products_by_tx = {7: "BBAA", 8: "A?", 9: "XXZZYYY", 10: "BBA"}
    line_items = [
        (tx_id, item) for tx_id, items in products_by_tx.items() for item in items
    ]
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        transactions=[
            make_transaction(1, EDGE, 10, "2025-06-02 23:59:59"),
            make_transaction(2, EDGE, -4, "2025-06-03T12:59:00.500+09:00"),
            make_transaction(3, FUTURE, 0, "2025-07-06 19:00"),
            make_transaction(4, UNDATED, None, "2025-6-30"),
            make_transaction(5, NO_CLOCK, 1, "2025-06-30 99:00:00"),
            make_transaction(6, None, 3),
            make_transaction(7, TIED),
            make_transaction(8, NAMELESS),
            make_transaction(9, SPLIT),
            make_transaction(10, IDLE, 1, "2025-05-20"),
            make_transaction(11, STRANGER),
        ],
        lines=[
            make_line(0, 6, "A"),
            *(make_line(n, *pair, quantity=n) for n, pair in enumerate(line_items, 1)),
        ],
        products=[
            *(make_product(name, name, "first") for name in "ABXY"),
            make_product("Z", "X", "second"),
        ],
        customers=[
            make_customer(customer_id, "2025-06-20 08:00", flags=(1, None, 2, 0, 0))
            for customer_id in range(1, 11)
            if customer_id != STRANGER
        ],
    )


def collect_by_customer(df):
    return {row.customer_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def plain(spark, cases):
    return collect_by_customer(snapshots.customer_profile(spark, cases))


def test_window_covers_28_dates_and_ignores_timezone_offsets(plain):
    row = plain[EDGE]
    assert (row.tx_d56, row.tx_d28, row.tx_d14, row.engagement_d28_life) == (
        2,
        1,
        0,
        0.5,
    )
    assert (row.points_in_d56, row.points_in_d28, row.points_out_d28) == (10, 0, -4)
    assert row.points_balance == 6
    assert (row.days_since_last, row.tenure_days) == (27.75, 10.75)
    assert (row.top_weekday_d28, row.top_period_d28) == ("2", "Manhã")


def test_window_includes_extra_date_when_as_of_is_midnight(spark, cases):
    row = collect_by_customer(
        snapshots.customer_profile(spark, cases, as_of=datetime(2025, 6, 30))
    )[EDGE]
    assert (row.tx_d28, row.days_since_last, row.top_weekday_d28) == (2, 27.0, "1")


def test_future_dated_rows_count_in_every_window(plain):
    row = plain[FUTURE]
    assert (row.tx_d7, row.days_since_last, row.top_weekday_d28) == (1, -5.25, "0")
    assert row.points_balance == 0


def test_undated_rows_count_only_in_lifetime_and_null_points_give_null_balance(plain):
    row = plain[UNDATED]
    assert (row.tx_life, row.tx_d56, row.days_since_last) == (1, 0, None)
    assert (row.points_balance, row.points_in_life) == (None, 0)


def test_date_with_invalid_time_has_period_but_no_weekday(plain):
    row = plain[NO_CLOCK]
    assert (row.tx_d7, row.top_weekday_d28, row.top_period_d28) == (
        1,
        "-1",
        "Madrugada",
    )


def test_null_customer_transactions_are_counted_but_have_no_top_values(plain):
    row = plain[None]
    assert (row.tx_d7, row.points_balance, row.top_product_life) == (1, 3, None)
    assert (row.top_weekday_d28, row.top_period_d28) == ("-1", "Sem Informação")


def test_top_product_counts_each_line_once_and_breaks_ties_by_name(plain):
    assert (plain[TIED].tx_life, plain[TIED].top_product_life) == (1, "A")
    assert plain[NAMELESS].top_product_life is None


def test_empty_window_has_top_product_but_no_top_weekday_or_period(plain):
    row = plain[IDLE]
    assert (row.top_product_d56, row.top_product_d28) == ("B", "A")
    assert (row.top_weekday_d28, row.top_period_d28) == ("-1", "Sem Informação")


def test_includes_unregistered_customers_and_excludes_those_without_transactions(plain):
    assert plain[STRANGER].tenure_days is None
    assert SILENT not in plain


def test_groups_products_by_name_and_category_and_defaults_flags_to_zero(
    spark, cases, plain
):
    rows = collect_by_customer(snapshots.customer_profile_with_platforms(spark, cases))
    assert plain[SPLIT].top_product_life == "X"
    assert (rows[SPLIT].top_product_life, rows[SPLIT].top_category_life) == (
        "Y",
        "first",
    )
    assert rows[IDLE].top_weekday_d28 == "N/A"
    assert (rows[EDGE][-5:], rows[STRANGER][-5:]) == ((1, 0, 2, 0, 0), (0, 0, 0, 0, 0))


def test_all_customers_profile_contains_exactly_the_registered_customers(spark, cases):
    rows = collect_by_customer(snapshots.customer_profile_all_customers(spark, cases))
    assert set(rows) == set(range(1, 11)) - {STRANGER}
    inactive = rows[SILENT]
    assert (
        inactive.tx_life,
        inactive.points_balance,
        inactive.engagement_d28_life,
    ) == (0, 0, None)
    assert rows[UNDATED].points_balance is None


@pytest.mark.parametrize(
    ("job", "categories", "names"),
    [
        (snapshots.customer_profile, False, DEFAULT_COLUMN_NAMES),
        (snapshots.customer_profile_with_categories, True, CATEGORY_COLUMN_NAMES),
    ],
)
def test_source_names_profile_renames_all_columns_and_preserves_values(
    spark, cases, job, categories, names
):
    renamed_df = snapshots.customer_profile_source_names(
        spark, cases, categories=categories
    )
    assert renamed_df.columns == list(names.values())
    assert_matches_sql(renamed_df.toDF(*names), cases, get_job_statement(job))


def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path):
    source = write_tables(tmp_path / "source", transactions=[make_transaction(1)])
    publish = partial(snapshots.publish_profile, spark, source, str(tmp_path))
    publish(datetime(2025, 7, 1, 6))
    publish(datetime(2025, 7, 2, 6))
    add_rows(source, transactions=[make_transaction(2)])
    publish(datetime(2025, 7, 2, 18))
    stored_df = Store(spark, tmp_path / "customer_profile").read("customer_profile")
    counts = collect_sorted_rows(stored_df, "as_of_date", "tx_life")
    assert counts == [(date(2025, 7, 1), 1), (date(2025, 7, 2), 2)]


def test_backfill_resumes_after_failure_and_rebuilds_single_dates(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", transactions=[make_transaction(1, created="2025-02-10")]
    )
    backfill = partial(
        history.profile_month_end_backfill,
        spark,
        source,
        output_dir=str(tmp_path),
        first_date=date(2025, 1, 1),
        last_date=date(2025, 4, 30),
        dates_per_commit=2,
    )

    def backfill_and_collect_counts():
        return collect_sorted_rows(backfill().select(month("as_of_date"), "tx_life"))

    with stopped_at_commit(2):
        backfill()
    add_rows(source, transactions=[make_transaction(2, created="2025-01-10")])
    assert backfill_and_collect_counts() == [(2, 1), (3, 2), (4, 2)]

    add_rows(source, transactions=[make_transaction(3, created="2025-01-10")])
    backfill(first_date=date(2025, 3, 31), last_date=date(2025, 3, 31), rebuild=True)
    assert backfill_and_collect_counts() == [(2, 1), (3, 3), (4, 2)]


def test_profile_changes_export_is_idempotent_and_partitioned_by_date(
    spark, cases, tmp_path
):
    for _ in range(2):
        changes_df = history.profile_snapshot_changes(
            spark, cases, output_dir=str(tmp_path)
        )
    stored_df = Store(spark, tmp_path / history.CHANGES_TABLE).read(
        history.CHANGES_TABLE
    )
    assert stored_df.count() == changes_df.distinct().count() > 0
    assert all("/as_of_date=2025-06-30/" in file for file in stored_df.inputFiles())


def test_refresh_resumes_after_failure_and_ignores_replayed_day(
    spark, awkward, tmp_path
):
    refresh = partial(
        profile_incremental_refresh, spark, awkward, output_dir=str(tmp_path)
    )
    with stopped_at_commit(3):
        refresh()
    state = ProfileState(
        open_source(spark, awkward), Store(spark, tmp_path / "live_profile")
    )
    assert sorted(state.pending_days()) == [date(2025, 7, 2), date(2025, 7, 3)]
    snapshot_sql = get_job_statement(snapshots.customer_profile)
    assert_matches_sql(state.store.read(PROFILE_TABLE), awkward, snapshot_sql)

    state.apply_day(date(2025, 7, 1), 0, state.originals(date(2025, 7, 1)))
    refresh_sql = get_job_statement(profile_incremental_refresh)
    assert_matches_sql(refresh(publish_daily=True), awkward, refresh_sql)
    assert_matches_sql(refresh(), awkward, refresh_sql)


def test_refresh_handles_reassignments_deletes_and_stale_changes_across_runs(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "source",
        transactions=[
            make_transaction(1, 1, 5, "2024-03-01"),
            make_transaction(2, 1),
            make_transaction(3, 2),
        ],
        lines=[make_line(1, 1, "B"), make_line(2, 2, "A"), make_line(3, 2, "A")],
        products=[make_product("A", "A", "c"), make_product("B", "B", "c")],
        changes=[make_change(10, "U", make_transaction(2, 3, 7), "B")],
    )

    def refresh_and_collect(day):
        as_of = datetime(2025, 7, day)
        profile_df = profile_incremental_refresh(
            spark, source, output_dir=str(tmp_path), as_of=as_of
        )
        columns = ("customer_id", "points_balance", "days_since_last", "top_product_d7")
        return collect_sorted_rows(profile_df, *columns)

    assert refresh_and_collect(2) == [
        (1, 5, 488.0, "B"),
        (2, 1, 2.0, None),
        (3, 7, 2.0, "B"),
    ]
    add_rows(
        source,
        changes=[
            make_change(9, "U", make_transaction(2, 1)),
            make_change(11, "D", make_transaction(3)),
        ],
    )
    assert refresh_and_collect(3) == [(1, 5, 489.0, "B"), (3, 7, 3.0, "B")]


def test_refresh_keeps_compact_state_and_does_not_rescan_transactions(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(300)]
    source = write_tables(
        tmp_path / "source",
        transactions=[make_transaction(n, 1, 1, str(d)) for n, d in enumerate(days)],
    )
    profile_incremental_refresh(spark, source, output_dir=str(tmp_path))
    assert Store(spark, tmp_path / "live_profile").read(ACTIVITY_TABLE).count() == 1

    add_rows(
        source,
        changes=[make_change(n, "D", make_transaction(n)) for n in (299, 298, 0)],
    )
    tables = open_source(spark, source)
    feeds_and_products = {table.name: tables.raw(table) for table in (*FEEDS, PRODUCTS)}
    profile_df = profile_incremental_refresh(
        spark, feeds_and_products, output_dir=str(tmp_path)
    )
    days_since_last = (FEED_CUTOFF.date() - days[297]).days + 0.75
    assert collect_sorted_rows(profile_df, "tx_life", "days_since_last") == [
        (297, days_since_last)
    ]


def test_source_names_profile_stores_one_snapshot_per_date(spark, tmp_path):
    source = write_tables(tmp_path, transactions=[make_transaction(1)])
    table = "customer_profile_source_names"
    for day in (1, 2, 2):
        as_of = datetime(2025, 7, day)
        snapshots.customer_profile_source_names(
            spark, source, output_dir=source, as_of=as_of
        )
    stored_df = Store(spark, tmp_path / table).read(table)
    assert collect_sorted_rows(stored_df, "as_of_date", "Saldo_Pontos") == [
        (date(2025, 7, d), 1) for d in (1, 2)
    ]


def reference_stability_index(before, after):
    numeric_values = sorted(value for value in before if isinstance(value, int | float))
    bin_edges = [
        numeric_values[ceil(decile * len(numeric_values) / 10) - 1]
        for decile in range(1, 10)
        if numeric_values
    ]

    def compute_bin_proportions(values):
        bins = (
            bisect_left(bin_edges, v) if isinstance(v, int | float) else v
            for v in values
        )
        return {key: count / len(values) for key, count in Counter(bins).items()}

    distributions = compute_bin_proportions(before), compute_bin_proportions(after)
    pairs = (
        [max(dist.get(key, 0), 0.0001) for dist in distributions]
        for key in distributions[0] | distributions[1]
    )
    return sum((p - q) * log(p / q) for p, q in pairs) if before and after else None


def test_drift_matches_reference_implementation(spark, as_if_large, tiny, tmp_path):
    job_kwargs = {"first_date": date(2025, 3, 1), "output_dir": str(tmp_path)}
    drift_df = profile_drift_report(spark, tiny, **job_kwargs)
    stored_df = Store(spark, tmp_path / "profile_history").read("profile_history")
    rows_by_date = defaultdict(list)
    for row in stored_df.filter("customer_id IS NOT NULL").collect():
        rows_by_date[row.as_of_date].append(row)
    expected = []
    for previous_date, current_date in pairwise(sorted(rows_by_date)):
        for metric in stored_df.drop("as_of_date", "customer_id").columns:
            before, after = (
                [row[metric] for row in rows_by_date[day]]
                for day in (previous_date, current_date)
            )
            psi = reference_stability_index(before, after)
            expected.append((current_date, metric, len(before), len(after), psi))
    assert len(expected) == 3 * 26
    assert_same_rows(drift_df.collect(), expected)


def test_drift_handles_empty_identical_and_all_null_snapshots(spark):
    balances_by_date = {
        date(2025, 2, 28): [None],
        date(2025, 3, 31): [1, 2],
        date(2025, 4, 30): [1, 2],
    }
    rows = [
        (day, balance)
        for day, balances in balances_by_date.items()
        for balance in balances
    ]
    snapshots_df = spark.createDataFrame(rows, "as_of_date date, balance long")
    actual = collect_sorted_rows(
        compute_stability_indices(snapshots_df, date(2024, 12, 1), date(2025, 4, 30))
    )
    expected_psi = pytest.approx(reference_stability_index([None], [1, 2]))
    assert [row[2:] for row in actual] == [
        (0, 0, None),
        (0, 1, None),
        (1, 2, expected_psi),
        (2, 2, 0),
    ]


def test_full_rebuild_from_merged_tables_matches_incremental_refresh(
    spark, awkward, tmp_path
):
    for job in (load_snapshot, merge_transaction_changes, upsert_customers):
        job(spark, awkward, output_dir=str(tmp_path))
    rebuilt_df = snapshots.customer_profile(
        spark, tmp_path / "tables", as_of=FEED_CUTOFF
    )
    assert_matches_sql(
        rebuilt_df, awkward, get_job_statement(profile_incremental_refresh)
    )
