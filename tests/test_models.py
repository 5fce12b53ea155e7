"""Tests for the models against brute-force implementations and held-out outcomes."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pointsmith.plans.items.recommendations import item_recommendations
from pointsmith.plans.models import forecasts, geometry
from pointsmith.sources.store import Store
from tests.awkward import generate_edge_case_rows
from tests.builders import (
    add_rows,
    make_customer,
    make_line,
    make_product,
    collect_sorted_rows,
    make_transaction,
    write_tables,
)
from tests.comparison import select


@pytest.fixture(params=["medium", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def compute_scaled_features(tables, cutoff_date="2025-06-30", having="true"):
    """Return sorted customer IDs and their five standardised features."""
    rows = select(
        tables,
        f"SELECT customer_id, count(*), count(*) FILTER (DATE '{cutoff_date}' - day < 28), "
        f"DATE '{cutoff_date}' - max(day) AS idle, sum(greatest(points, 0)), -sum(least(points, 0)) "
        f"FROM history WHERE day <= DATE '{cutoff_date}' GROUP BY customer_id HAVING {having}",
    )
    log_features = np.log1p(np.array([row[1:] for row in sorted(rows)], dtype=float))
    return sorted(row[0] for row in rows), (
        log_features - log_features.mean(axis=0)
    ) / log_features.std(axis=0)


def columns_by_customer(df, expected_ids):
    actual_ids, *columns = zip(*collect_sorted_rows(df))
    assert list(actual_ids) == expected_ids
    return [np.array(column) for column in columns]


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def k_means_cost(points, seed):
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 5:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    while True:
        labels = squared_distances(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
        if np.array_equal(new_centroids, centroids):
            return squared_distances(points, centroids).min(axis=1).sum()
        centroids = new_centroids


def area_under_roc(scores, labels):
    num_positives = labels.sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (
        (rank_sum - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_principal_components_match_svd(spark, tables, tmp_path):
    ids, features = compute_scaled_features(tables)
    _, singular_values, components = np.linalg.svd(features, full_matrices=False)
    components = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in components[:2]]
    )
    result_df = geometry.profile_principal_components(
        spark, tables, output_dir=str(tmp_path)
    )
    assert np.allclose(
        columns_by_customer(result_df, ids), components @ features.T, atol=1e-8
    )
    _, loadings, variance_ratios = zip(
        *collect_sorted_rows(
            Store(spark, tmp_path / "principal_components").read("axes")
        )
    )
    assert np.allclose(loadings, components)
    assert np.allclose(
        variance_ratios, singular_values[:2] ** 2 / (singular_values**2).sum()
    )


def test_outlier_scores_match_squared_mahalanobis_distance(spark, tables):
    ids, features = compute_scaled_features(tables)
    precision = np.linalg.inv(np.cov(features.T, bias=True) + 0.001 * np.eye(5))
    expected = (features @ precision * features).sum(axis=1)
    scores, flags = columns_by_customer(geometry.unusual_customers(spark, tables), ids)
    assert np.allclose(scores, expected, rtol=1e-9)
    assert np.array_equal(flags, expected > 20)


def test_lookalikes_are_exact_nearest_neighbours(spark, as_if_large, tables):
    ids, features = compute_scaled_features(tables)
    actual = np.array(
        collect_sorted_rows(geometry.lookalike_customers(spark, tables))
    ).reshape(len(ids), 5, 4)
    for customer_id, vector, neighbours in zip(ids, features, actual):
        query_ids, ranks, neighbour_ids, distances = neighbours.T
        all_distances = np.linalg.norm(features - vector, axis=1)
        assert set(query_ids) == {customer_id} and list(ranks) == [1, 2, 3, 4, 5]
        assert len(set(neighbour_ids) - {customer_id}) == 5
        assert np.allclose(distances, np.sort(all_distances)[1:6])
        assert np.allclose(
            distances, all_distances[np.searchsorted(ids, neighbour_ids)]
        )


def compute_customer_outcomes(tables):
    """Return IDs, recency, churn, and pre- and post-cutoff points for recently active customers."""
    rows = select(
        tables,
        "SELECT customer_id, DATE '2025-06-02' - max(day) FILTER (age > 28) AS idle, "
        "min(age) > 28, sum(greatest(points, 0) * (age BETWEEN 28 AND 56)::INTEGER), "
        "sum(greatest(points, 0) * (age < 28)::INTEGER) "
        "FROM history GROUP BY customer_id HAVING idle < 56",
    )
    ids, *columns = zip(*sorted(rows))
    return list(ids), *map(np.array, columns)


def test_points_forecast_beats_naive_and_constant_baselines(spark, medium, tmp_path):
    ids, _, _, points_before, points_after = compute_customer_outcomes(medium)
    forecast_df = forecasts.future_points_forecast(
        spark, medium, output_dir=str(tmp_path)
    )
    previous, actual, predicted = columns_by_customer(forecast_df, ids)
    assert np.array_equal(previous, points_before) and np.array_equal(
        actual, points_after
    )

    def rmsle(predictions):
        return np.sqrt(((np.log1p(predictions) - np.log1p(actual)) ** 2).mean())

    assert predicted.min() >= 0
    assert rmsle(predicted) < min(rmsle(previous), 0.95 * np.log1p(actual).std())
    metrics = Store(spark, tmp_path / "future_points_forecast").read("metrics").first()
    assert metrics.error == pytest.approx(rmsle(predicted))
    assert metrics.budget == pytest.approx(actual.sum(), rel=0.25)


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (forecasts.future_points_forecast, "predicted_points"),
    ],
)
def test_training_includes_outcomes_older_than_one_year(
    spark, awkward, tmp_path, job, prediction
):
    rows = generate_edge_case_rows(seed=1)
    for txn_id in range(5000, 5400):
        created = date(2023, 1, 1) + timedelta(days=txn_id % 20 * 15)
        rows["transactions"].append(
            make_transaction(txn_id, txn_id // 20 + 1000, 500, str(created))
        )

    def sum_predictions(source):
        return (
            job(spark, source)
            .where("customer_id < 1000")
            .agg({prediction: "sum"})
            .first()[0]
        )

    assert sum_predictions(write_tables(tmp_path, **rows)) != pytest.approx(
        sum_predictions(awkward), rel=1e-3
    )


def test_volume_forecast_uses_old_weeks_but_ignores_outlier_date(spark, tmp_path):
    def append_and_forecast(*days):
        add_rows(
            tmp_path,
            transactions=[make_transaction(1, created=str(day)) for day in days],
        )
        return (
            forecasts.daily_volume_forecast(spark, tmp_path)
            .agg({"forecast": "sum"})
            .first()[0]
        )

    weekly_dates = [
        date(2025, 6, 2) - timedelta(weeks=weeks_ago) for weeks_ago in range(60)
    ]
    assert append_and_forecast(*weekly_dates) == pytest.approx(4)
    assert append_and_forecast(*[date(1970, 1, 1)] * 50) == pytest.approx(4)
    assert append_and_forecast(*weekly_dates[55:] * 3) < 3.9


@pytest.mark.parametrize(("name", "margin"), [("small", 1.0), ("medium", 0.95)])
def test_volume_forecast_beats_seasonal_naive_baseline(spark, request, name, margin):
    tables = request.getfixturevalue(name)
    count_rows = select(
        tables, "SELECT day, day_period, count(*) FROM transactions GROUP BY ALL"
    )
    counts = Counter({(day, period): count for day, period, count in count_rows})
    forecast_rows = forecasts.daily_volume_forecast(spark, tables).collect()
    assert len({row[:2] for row in forecast_rows}) == len(forecast_rows) == 112
    for day, period, actual, baseline, _ in forecast_rows:
        same_weekday = date(2025, 5, 27) + timedelta(
            days=(day - date(2025, 5, 27)).days % 7
        )
        assert (actual, baseline) == (counts[day, period], counts[same_weekday, period])
    total_abs_error = sum(abs(row.forecast - row.actual) for row in forecast_rows)
    assert total_abs_error < margin * sum(
        abs(row.baseline - row.actual) for row in forecast_rows
    )


@pytest.mark.parametrize(
    ("name", "margin"), [("awkward", 0), ("small", 1.2), ("medium", 1.2)]
)
def test_recommendations_exclude_owned_items_and_beat_popularity(
    spark, request, tmp_path, name, margin
):
    tables = request.getfixturevalue(name)
    owned_items = defaultdict(set)
    holdout_pairs = set()
    for customer_id, item, day in select(
        tables,
        "SELECT customer_id, product_id, day FROM product_rows "
        "WHERE starts_with(category, 'item_') AND customer_id IS NOT NULL AND age > 0",
    ):
        if day <= date(2025, 3, 31):
            owned_items[customer_id].add(item)
        else:
            holdout_pairs.add((customer_id, item))
    owner_counts = Counter(item for items in owned_items.values() for item in items)
    popular_items = sorted(owner_counts, key=lambda item: (-owner_counts[item], item))

    recommendations = defaultdict(list)
    for customer_id, *entry in collect_sorted_rows(
        item_recommendations(spark, tables, output_dir=str(tmp_path))
    ):
        recommendations[customer_id].append(entry)
    hits = baseline_hits = 0
    for customer_id, items in owned_items.items():
        candidates = [item for item in popular_items if item not in items]
        ranks, recommended_items, scores = (
            zip(*recommendations.pop(customer_id)) if candidates else ((), (), ())
        )
        assert list(ranks) == list(range(1, len(candidates[:5]) + 1))
        assert len(set(recommended_items) & set(candidates)) == len(recommended_items)
        assert list(scores) == sorted(scores, reverse=True)
        hits += sum((customer_id, item) in holdout_pairs for item in recommended_items)
        baseline_hits += sum(
            (customer_id, item) in holdout_pairs for item in candidates[:5]
        )
    assert not recommendations
    assert hits >= margin * baseline_hits
    assert (
        Store(spark, tmp_path / "item_recommendations").read("metrics").first().hits
        == hits
    )


@pytest.mark.parametrize(
    ("job", "key", "prediction"),
    [
        (forecasts.future_points_forecast, ["customer_id"], "predicted_points"),
        (forecasts.daily_volume_forecast, ["report_date", "day_period"], "forecast"),
        (item_recommendations, ["customer_id", "product_id"], "score"),
    ],
)
def test_post_cutoff_and_undated_rows_do_not_leak_into_predictions(
    spark, awkward, tmp_path, job, key, prediction
):
    rows = generate_edge_case_rows(seed=1)
    for txn_id in range(5000, 5200):
        created = ("2025-06-03", "2025-06-30 20:00", "2025-6-1", None)[txn_id % 4]
        rows["transactions"].append(make_transaction(txn_id, txn_id % 25, 500, created))
        rows["lines"].append(make_line(txn_id, txn_id, "12"))
    before, after = (
        {
            row[:-1]: row[-1]
            for row in collect_sorted_rows(job(spark, source), *key, prediction)
        }
        for source in (awkward, write_tables(tmp_path, **rows))
    )
    assert before and after == pytest.approx(before, rel=1e-6)
