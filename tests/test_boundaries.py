"""Test both sides of each window boundary with hand-computed values, independent of the SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from pointsmith.plans.engagement.retention import activation_funnel
from pointsmith.plans.engagement.winback import winback_bonus_response
from pointsmith.plans.ledger.statements import profile_at_redemption
from pointsmith.plans.profile.snapshots import customer_profile
from pointsmith.plans.quality.bursts import burst_accounts
from pointsmith.plans.reports.dashboard import activity_dashboard_cube
from tests.builders import (
    make_customer,
    make_line,
    make_product,
    collect_sorted_rows,
    make_transaction,
    write_tables,
)

# The last day inside and the first day outside each window, counted back from its end.
BOUNDARY_DAYS = (6, 7, 13, 14, 27, 28, 55, 56)
WINDOWS = ("d7", "d14", "d28", "d56", "life")


def make_boundary_transactions(end: date) -> list[tuple]:
    return [
        make_transaction(days_ago, created=f"{end - timedelta(days=days_ago)} 12:00")
        for days_ago in BOUNDARY_DAYS
    ]


@pytest.mark.parametrize(
    ("second", "counts"), [(0, (2, 4, 6, 8, 8)), (1, (1, 3, 5, 7, 8))]
)
def test_profile_windows_drop_oldest_day_one_second_after_midnight(
    spark, tmp_path, second, counts
):
    source = write_tables(
        tmp_path, transactions=make_boundary_transactions(date(2025, 6, 30))
    )
    profile = customer_profile(spark, source, as_of=datetime(2025, 6, 30, 0, 0, second))
    for measure in ("tx", "points_in"):
        assert collect_sorted_rows(
            profile, *(f"{measure}_{window}" for window in WINDOWS)
        ) == [counts]


def test_profile_history_ends_one_second_before_redemption(spark, tmp_path):
    transactions = [
        *make_boundary_transactions(date(2025, 6, 30)),
        make_transaction(100, 1, 10, "2025-06-30 08:59:59"),
        make_transaction(101, 1, 100, "2025-06-30 09:00:00"),
        make_transaction(102, 1, -5, "2025-06-30 09:00:00.900"),
    ]
    (row,) = profile_at_redemption(
        spark, write_tables(tmp_path, transactions=transactions)
    ).collect()
    assert [row[f"tx_{window}"] for window in WINDOWS] == [2, 4, 6, 8, 9]
    assert (row.balance_before, row.earlier_redemptions, row.seconds_since_last) == (
        18,
        0,
        1,
    )


def test_burst_requires_ten_transactions_within_59_seconds(spark, tmp_path):
    times_by_customer = {
        1: ["10:00:00"] * 9 + ["10:00:59"],
        2: ["10:00:00"] * 9 + ["10:01:00"],
    }
    transactions = [
        make_transaction(100 * customer_id + i, customer_id, 3, f"2025-06-30 {time}")
        for customer_id, times in times_by_customer.items()
        for i, time in enumerate(times)
    ]
    bursts_df = burst_accounts(spark, write_tables(tmp_path, transactions=transactions))
    assert collect_sorted_rows(bursts_df) == [
        (1, 10, datetime(2025, 6, 30, 10, 0, 59), 1, 3)
    ]


def test_bonus_response_compares_days_1_to_28_before_and_after(spark, tmp_path):
    bonus_date = date(2025, 6, 2)
    offsets = (-29, -28, -1, 0, 1, 28, 29)
    transactions = [
        make_transaction(100 + n, created=str(bonus_date + timedelta(days=n)))
        for n in offsets
    ]
    transactions += [
        make_transaction(1, created="2025-06-02"),
        make_transaction(2, created="2025-06-03"),
    ]
    source = write_tables(
        tmp_path,
        transactions=[*transactions, make_transaction(3, 2, created="2025-01-01")],
        lines=[
            make_line(line_id, transaction_id, "b")
            for line_id, transaction_id in enumerate((1, 1, 2, 3))
        ],
        products=[make_product("b", "Bonus", "retorno")],
    )
    assert collect_sorted_rows(winback_bonus_response(spark, source)) == [
        ("b", 2, 2, 2, 1, 0.5, 1.0)
    ]


def test_funnel_requires_distinct_days_only_for_earning_stages(spark, tmp_path):
    activity_by_customer = {
        1: [("06-10", 1), ("06-11", 1), ("06-11", -1)],
        2: [("06-09", 1), ("06-13", 1), ("06-13", 1), ("06-14", -1), ("07-01", 1)],
        3: [("06-20", 1), ("06-29", -1), ("06-30", 1)],
    }
    transactions = [
        make_transaction(10 * customer_id + i, customer_id, points, f"2025-{day}")
        for customer_id, activity in activity_by_customer.items()
        for i, (day, points) in enumerate(activity)
    ]
    customers = [
        make_customer(customer_id, "2025-06-10 23:00") for customer_id in (1, 2, 3, 4)
    ]
    source = write_tables(
        tmp_path,
        transactions=transactions,
        customers=[*customers, make_customer(5, "2025-07-01")],
    )
    assert collect_sorted_rows(activation_funnel(spark, source)) == [
        (date(2025, 6, 1), 4, 3, 2, 1, 3.0, 1.0)
    ]


def test_dashboard_splits_periods_on_the_hour_and_separates_nulls_from_rollups(
    spark, tmp_path
):
    times = (
        "06:59:59",
        "07:00:00",
        "12:59:59",
        "13:00:00",
        "18:59:59",
        "19:00:00",
        "23:59:59",
    )
    transactions = [
        make_transaction(n, n % 2, 2**n, f"2025-06-01 {time}")
        for n, time in enumerate(times)
    ]
    source = write_tables(
        tmp_path,
        transactions=[*transactions, make_transaction(9, None, -4, None, None)],
    )
    cube = activity_dashboard_cube(spark, source)
    measures = ("transactions", "customers", "points_in", "points_out")
    assert collect_sorted_rows(
        cube.filter("rolled_up = 14"), "day_period", *measures
    ) == [
        ("Madrugada", 2, 1, 1, -4),
        ("Manhã", 2, 2, 6, 0),
        ("Noite", 2, 2, 96, 0),
        ("Tarde", 2, 2, 24, 0),
    ]
    assert collect_sorted_rows(
        cube.filter("rolled_up IN (13, 15)"), "rolled_up", "weekday_code", *measures
    ) == [
        (13, None, 1, 0, 0, -4),
        (13, "0", 7, 2, 127, 0),
        (15, None, 8, 2, 127, -4),
    ]
