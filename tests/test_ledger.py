"""Tests for the ledger jobs, mostly against a replay of one large, frequently overdrawn account."""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from datetime import date
from itertools import chain, groupby, repeat
from math import inf
from random import Random
from unittest.mock import patch

import pytest

from pointsmith.plans.ledger import overdrafts
from pointsmith.plans.ledger.balances import balance_concentration
from pointsmith.plans.ledger.expiry import points_expiry_cost
from pointsmith.plans.ledger.statements import points_fifo_allocation
from tests.builders import collect_sorted_rows, make_transaction, write_tables
from tests.comparison import select

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(
    params=[
        (3, 4, 10, -7, -11, -40),
        (1, -130, -130),
        (9, 14, -20, -50),
        (5, 9, 30, -6, -37),
    ],
    ids=["always-short", "one-price", "prices-in-tens", "breaking-even"],
)
def account(request, tmp_path):
    """Return one account's ordered point amounts (all at one timestamp) and its source tables."""
    points = Random(0).choices(request.param, k=3000)
    transactions = [
        make_transaction(txn_id, 1, amount) for txn_id, amount in enumerate(points)
    ]
    return points, write_tables(tmp_path, transactions=transactions[::-1])


def test_refused_redemptions_match_sequential_replay_within_four_passes(spark, account):
    points, source = account
    balance, expected = 0, []
    for txn_id, amount in enumerate(points):
        if balance + amount < 0:
            expected.append((txn_id, 1, amount, balance, -amount - balance))
        else:
            balance += amount
    with patch.object(
        overdrafts, "_try_openings", wraps=overdrafts._try_openings
    ) as replay_spy:
        assert (
            expected
            and collect_sorted_rows(overdrafts.refused_redemptions(spark, source))
            == expected
        )
    assert replay_spy.call_count <= 4


def test_refused_redemptions_plan_has_no_python_udfs(spark, tiny, capsys):
    overdrafts.refused_redemptions(spark, tiny).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def reference_expiry_replay(tables, rule, lifetime_days):
    """Yield expected monthly expiry totals using a FIFO queue of credits per customer."""
    as_of = date(2025, 6, 30)
    monthly_totals = defaultdict(Counter)
    affected_customers = defaultdict(set)
    entries = select(
        tables,
        "SELECT customer_id, day, month, points FROM history WHERE points != 0 "
        "ORDER BY customer_id, day, moment NULLS FIRST, transaction_id",
    )
    for customer_id, customer_entries in groupby(entries, key=lambda entry: entry[0]):
        credits = deque()
        for _, day, month, points in [*customer_entries, (customer_id, as_of, None, 0)]:
            while credits and (day - credits[0][0]).days >= lifetime_days:
                _, earned_month, remaining = credits.popleft()
                monthly_totals[earned_month]["expired"] += remaining
                affected_customers[earned_month].add(customer_id)
            if points > 0:
                credits.append((day, month, points))
                monthly_totals[month]["earned"] += points
            while points < 0 and credits:
                earned_date, earned_month, remaining = credits.popleft()
                monthly_totals[earned_month]["spent"] += min(remaining, -points)
                if remaining > -points:
                    credits.appendleft((earned_date, earned_month, remaining + points))
                points = min(points + remaining, 0)
            if month:
                monthly_totals[month]["uncovered"] -= min(points, 0)
        for _, earned_month, remaining in credits:
            monthly_totals[earned_month]["unspent"] += remaining
    for month, totals in monthly_totals.items():
        amounts = (
            totals[metric] for metric in ("earned", "spent", "expired", "unspent")
        )
        yield rule, month, *amounts, len(affected_customers[month]), totals["uncovered"]


@pytest.mark.parametrize("name", ["awkward", "odd", "empty"])
def test_expiry_matches_fifo_reference(spark, request, name):
    tables = request.getfixturevalue(name)
    rules = {"d90": 90, "d180": 180, "d365": 365, "never": inf}
    expected = [
        row for rule in rules.items() for row in reference_expiry_replay(tables, *rule)
    ]
    assert collect_sorted_rows(points_expiry_cost(spark, tables)) == sorted(expected)


def test_points_expire_at_start_of_expiry_date(spark, tmp_path):
    transactions = [
        make_transaction(1, 1, 10, "2025-01-01 23:59:59"),
        make_transaction(2, 1, -3, "2025-03-31 23:59:59"),
        make_transaction(3, 1, -5, "2025-04-01 00:00:00"),
        make_transaction(4, 1, 20, "2025-04-01 00:00:01"),
        make_transaction(5, 1, 40, "2025-04-02 00:00:00"),
    ]
    result_df = points_expiry_cost(
        spark, write_tables(tmp_path, transactions=transactions)
    )
    assert [
        row[2:] for row in collect_sorted_rows(result_df.where("expiry_rule = 'd90'"))
    ] == [
        (10, 3, 7, 0, 1, 0),
        (0, 0, 0, 0, 0, 0),
        (60, 0, 20, 40, 1, 5),
    ]


def test_redemptions_are_allocated_to_credits_in_fifo_order(spark, account):
    points, source = account
    earned = [txn_id for txn_id, amount in enumerate(points) for _ in range(amount)]
    spent = [txn_id for txn_id, amount in enumerate(points) for _ in range(-amount)]
    actual = collect_sorted_rows(
        points_fifo_allocation(spark, source), "redemption_id", "credit_id", "points"
    )
    assert len(actual) == len({row[:2] for row in actual})
    assert {row[:2]: row[2] for row in actual} == Counter(
        zip(spent, chain(earned, repeat(None)))
    )


def test_balance_concentration_splits_ties_and_omits_empty_bands(spark, tmp_path):
    transactions = [
        make_transaction(i, i, points) for i, points in enumerate((5, 5, 10, 0))
    ]
    bands = collect_sorted_rows(
        balance_concentration(spark, write_tables(tmp_path, transactions=transactions))
    )
    assert bands == [(34, 1, 10, 10, 0.5), (67, 1, 5, 5, 0.75), (100, 1, 5, 5, 1.0)]
