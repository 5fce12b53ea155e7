from __future__ import annotations

import numpy as np
import pytest

from pointsmith.plans.quality.rings import linked_account_rings
from pointsmith.statements import get_job_statement
from tests.builders import (
    make_line,
    make_product,
    collect_sorted_rows,
    make_transaction,
    write_tables,
)
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("crowd_size", [1, 1000], ids=["all-crowds", "all-pairs"])
def test_both_linking_strategies_match_sql(spark, awkward, crowd_size):
    rings_df = linked_account_rings(spark, awkward, crowd_size=crowd_size)
    assert_matches_sql(rings_df, awkward, get_job_statement(linked_account_rings))


def test_counts_a_billion_links_without_materializing_pairs(spark, tmp_path):
    customers_by_day = {
        "2025-01-01": range(40_000),
        "2025-02-01": range(50_000),
        "2025-03-01": range(30_000, 60_000),
    }
    redemptions = [
        (customer_id, day)
        for day, customer_ids in customers_by_day.items()
        for customer_id in customer_ids
    ]
    source = write_tables(
        tmp_path,
        transactions=[
            make_transaction(n, customer_id, -5, day)
            for n, (customer_id, day) in enumerate(redemptions)
        ],
        lines=[make_line(n, n, "1") for n in range(len(redemptions))],
        products=[make_product("1", "Sword", "item_lamina")],
    )
    counts_df = (
        linked_account_rings(spark, source)
        .groupBy("ring_id", "ring_size", "links")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 50_000, 19_999, 10_000),
        (0, 50_000, 39_999, 30_000),
        (0, 50_000, 49_999, 10_000),
    ]


def test_link_counts_for_overlapping_groups_match_brute_force(spark, tmp_path):
    membership = np.random.default_rng(0).random((2_500, 20)) < np.linspace(
        0.02, 0.4, 20
    )
    event_times = [
        f"2025-01-{day:02} {hour}:00" for day in range(1, 11) for hour in (10, 11)
    ]
    redemptions = [
        (customer_id, event_times[event])
        for customer_id, event in np.argwhere(membership).tolist()
    ]
    source = write_tables(
        tmp_path,
        transactions=[
            make_transaction(n, customer_id, -5, ts)
            for n, (customer_id, ts) in enumerate(redemptions)
        ],
        lines=[make_line(n, n, "1") for n in range(len(redemptions))],
        products=[make_product("1", "Sword", "item_lamina")],
    )
    membership_by_date = (
        membership.astype(np.float32).reshape(len(membership), 10, 2).transpose(1, 0, 2)
    )
    adjacency = (
        sum((events @ events.T > 0).astype(np.int8) for events in membership_by_date)
        >= 2
    )
    np.fill_diagonal(adjacency, False)
    expected = [
        (customer_id, degree)
        for customer_id, degree in enumerate(adjacency.sum(axis=1))
        if degree
    ]
    assert (
        collect_sorted_rows(linked_account_rings(spark, source), "customer_id", "links")
        == expected
    )
