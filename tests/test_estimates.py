"""Test that estimates stay within their error bounds and samples have the expected sizes."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from pointsmith.plans.engagement.segments import campaign_holdout_sample
from pointsmith.plans.estimates import audiences, distributions
from pointsmith.sources.store import Store
from tests.awkward import generate_edge_case_rows
from tests.builders import (
    make_line,
    make_product,
    collect_sorted_rows,
    make_transaction,
    write_tables,
)
from tests.comparison import select


def make_high_cardinality_rows():
    """Build rows whose daily customers exceed sketch capacity, with a few near the 1% threshold."""
    customer_ids = [*range(1000, 121_000), *[1] * 1300, *[2] * 900, *[3] * 590]
    return [
        make_transaction(i, customer_id, customer_id % 977, f"2025-06-{10 + i % 3 * 5}")
        for i, customer_id in enumerate(customer_ids)
    ]


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    line_items = [
        (i, str(step)) for step in (2, 3, 500) for i in range(0, 120_000, step)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        transactions=make_high_cardinality_rows(),
        lines=[make_line(line_id, *pair) for line_id, pair in enumerate(line_items)],
        products=[
            make_product(str(step), "P", f"every {step}") for step in (2, 3, 500, 7)
        ],
    )


@pytest.fixture(params=["small", "awkward", "crowd", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_active_customers(spark, tables):
    daily_rows = select(
        tables, "SELECT day, count(*), list(customer_id) FROM history GROUP BY day"
    )
    actual = collect_sorted_rows(audiences.approx_active_customers(spark, tables))
    dates = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(547)]
    assert [row[:2] for row in actual] == [
        (end, size) for end in dates for size in (7, 14, 28, 56)
    ]
    for end, window, transactions, estimate in actual:
        window_rows = [row for row in daily_rows if 0 <= (end - row[0]).days < window]
        customer_count = len(set().union(*(row[2] for row in window_rows)))
        assert transactions == sum(row[1] for row in window_rows)
        assert abs(estimate - customer_count) <= 0.03 * customer_count


def test_daily_sketches_have_bounded_size_and_ignore_duplicates(spark, crowd, tmp_path):
    rows = make_high_cardinality_rows()
    duplicated_source = write_tables(
        tmp_path / "source", transactions=rows[::-1] + rows[::2]
    )
    baseline_df, duplicated_df = (
        audiences.approx_active_customers(spark, source, output_dir=str(tmp_path))
        for source in (crowd, duplicated_source)
    )
    assert collect_sorted_rows(baseline_df.drop("transactions")) == collect_sorted_rows(
        duplicated_df.drop("transactions")
    )
    stored_df = Store(spark, tmp_path / "daily_customer_sketches").read(
        "daily_customer_sketches"
    )
    assert max(len(row.customers) for row in stored_df.collect()) <= 129 * 1024


def test_category_overlap(spark, tables):
    customers_by_category = dict(
        select(
            tables,
            "SELECT category, list(customer_id) FROM product_rows "
            "WHERE category IS NOT NULL AND customer_id IS NOT NULL GROUP BY category",
        )
    )
    actual = collect_sorted_rows(audiences.approx_category_overlap(spark, tables))
    assert [row[:2] for row in actual] == list(
        combinations(sorted(customers_by_category), 2)
    )
    for left, right, approx_union, approx_intersection in actual:
        exact_union = len({*customers_by_category[left], *customers_by_category[right]})
        assert abs(approx_union - exact_union) <= 0.05 * exact_union
        assert (
            abs(
                approx_intersection
                - len(
                    set(customers_by_category[left]) & set(customers_by_category[right])
                )
            )
            <= 0.05 * exact_union
        )
        assert 0 <= approx_intersection <= approx_union


def test_profile_quantiles(spark, tables):
    columns = ", ".join(distributions.METRICS)
    exact = select(
        tables,
        f"SELECT {columns} FROM ($customer_summary) WHERE customer_id IS NOT NULL",
    )
    actual = collect_sorted_rows(distributions.approx_profile_quantiles(spark, tables))
    assert len({row[:2] for row in actual}) == len(actual) == 30
    for metric, percentile, customer_count, estimate in actual:
        index = distributions.METRICS.index(metric)
        values = sorted(row[index] for row in exact if row[index] is not None)
        assert customer_count == len(values)
        assert estimate in (values or [None])
        if values:
            target_rank = customer_count * percentile / 100
            tolerance = 0.002 * customer_count + 1
            assert bisect_left(values, estimate) + 1 - tolerance <= target_rank
            assert target_rank <= bisect_right(values, estimate) + tolerance


def test_heavy_customers(spark, tables):
    counts = defaultdict(Counter)
    for month, customer, count in select(
        tables,
        "SELECT month, customer_id, count(*) FROM transactions "
        "WHERE day IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL",
    ):
        counts[month][customer] = count
    totals = {month: customers.total() for month, customers in counts.items()}
    actual = collect_sorted_rows(distributions.approx_heavy_customers(spark, tables))
    for month, customer, total, estimate in actual:
        assert total == totals[month]
        assert (
            counts[month][customer]
            >= 0.005 * total
            >= abs(estimate - counts[month][customer])
        )
    assert {row[:2] for row in actual} >= {
        (month, customer)
        for month, customers in counts.items()
        for customer, count in customers.items()
        if count >= 0.01 * totals[month]
    }


@pytest.mark.parametrize("name", ["medium", "awkward"])
def test_holdout_samples_ten_percent_of_each_stratum_uniformly(spark, request, name):
    tables = request.getfixturevalue(name)
    actual = collect_sorted_rows(campaign_holdout_sample(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        select(
            tables,
            "SELECT customer_id, CASE WHEN min(age) < 7 THEN 'd7' WHEN min(age) < 28 THEN 'd28' "
            "WHEN min(age) < 56 THEN 'd56' WHEN count(age) > 0 THEN 'lapsed' ELSE 'never' END "
            "FROM customers LEFT JOIN history USING (customer_id) GROUP BY customer_id",
        )
    )
    sizes = Counter(stratum for _, stratum, _ in actual)
    holdout_sizes = Counter(stratum for _, stratum, holdout in actual if holdout)
    assert holdout_sizes == {
        stratum: math.ceil(size / 10) for stratum, size in sizes.items()
    }
    flags = np.array([holdout for _, _, holdout in actual])
    for chunk in np.array_split(flags, 4):
        assert abs(chunk.mean() - flags.mean()) <= 1.5 / math.sqrt(len(chunk))


def test_holdout_depends_on_campaign_but_not_row_order(spark, awkward, tmp_path):
    reversed_rows = {
        name: rows[::-1] for name, rows in generate_edge_case_rows(seed=1).items()
    }
    reversed_source = write_tables(tmp_path, **reversed_rows)
    baseline = collect_sorted_rows(campaign_holdout_sample(spark, awkward))
    assert (
        collect_sorted_rows(campaign_holdout_sample(spark, reversed_source)) == baseline
    )
    assert (
        collect_sorted_rows(campaign_holdout_sample(spark, awkward, campaign="autumn"))
        != baseline
    )
