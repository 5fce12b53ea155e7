"""The five behavioural features used for segmentation, outlier detection and lookalike search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    covar_pop,
    datediff,
    lit,
    log1p,
    when,
)

from pointsmith.clock import RECENT_DAYS
from pointsmith.functions.measures import points_earned, points_spent, sum_where
from pointsmith.sources.scratch import materialize
from pointsmith.sources.transactions import filter_by_date, filter_identified

FEATURES = ("tx_life", "tx_d28", "recency", "points_in", "points_out")


def feature_aggregates(cut_off: date) -> list[Column]:
    """Return the non-negative aggregates for :data:`FEATURES`, using days up to ``cut_off``."""
    day = col("created_day")
    is_observed = day <= cut_off
    return [
        count_if(is_observed).alias("tx_life"),
        count_if(is_observed & (day > cut_off - timedelta(days=RECENT_DAYS))).alias(
            "tx_d28"
        ),
        datediff(lit(cut_off), F.max(when(is_observed, day))).alias("recency"),
        sum_where(is_observed, points_earned()).alias("points_in"),
        sum_where(is_observed, -points_spent()).alias("points_out"),
    ]


def build_customer_features(transactions: DataFrame, cut_off: date) -> DataFrame:
    """Compute raw features for every customer active by ``cut_off``, materialized for reuse."""
    by_customer = filter_by_date(filter_identified(transactions), last=cut_off).groupBy(
        "customer_id"
    )
    return materialize(by_customer.agg(*feature_aggregates(cut_off)), "features")


@dataclass(frozen=True)
class FeatureScaler:
    """Standardises log1p of each feature to zero mean and unit variance, or to 0 if constant."""

    means: np.ndarray
    deviations: np.ndarray
    # The population covariance of the scaled features.
    covariance: np.ndarray

    @classmethod
    def fit(cls, features: DataFrame) -> FeatureScaler:
        """Compute the means, standard deviations and covariance in a single aggregation."""
        log_cols = [log1p(name) for name in FEATURES]
        has_variance, means, log_cov = features.agg(
            array(*(F.min(name) < F.max(name) for name in FEATURES)),
            array(*map(avg, log_cols)),
            array(*(covar_pop(x, y) for x in log_cols for y in log_cols)),
        ).first()
        has_variance = np.array(has_variance, dtype=bool)
        log_cov = np.nan_to_num(np.array(log_cov, dtype=float)).reshape(
            len(log_cols), -1
        )
        stddevs = np.sqrt(np.diag(log_cov) * has_variance)
        scale_factors = np.divide(
            1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0
        )
        covariance = log_cov * np.outer(scale_factors, scale_factors)
        return cls(np.nan_to_num(np.array(means, dtype=float)), stddevs, covariance)

    @classmethod
    def from_table(cls, table: DataFrame) -> FeatureScaler:
        """Load a scaler from a DataFrame produced by :meth:`to_table`."""
        rows = sorted(table.collect(), key=lambda row: FEATURES.index(row.feature))
        columns = ("mean", "deviation", "covariance")
        return cls(*(np.array([row[column] for row in rows]) for column in columns))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaler's parameters as a DataFrame with one row per feature."""
        columns = {
            "feature": FEATURES,
            "mean": self.means,
            "deviation": self.deviations,
            "covariance": self.covariance.tolist(),
        }
        return spark.createDataFrame(pa.table(columns))

    def apply(self, features: DataFrame) -> DataFrame:
        """Add the scaled features as the array column ``vector``."""
        scaled = (
            (log1p(name) - float(mean)) / float(stddev) if stddev else lit(0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        )
        return features.withColumn("vector", array(*scaled))


def projection(axis: Sequence[float]) -> Column:
    """Return the dot product of the ``vector`` column and ``axis``."""
    return sum(
        col("vector")[index] * float(weight) for index, weight in enumerate(axis)
    )


def squared_distance(point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance between the ``vector`` column and ``point``."""
    return sum(
        (col("vector")[index] - float(value)) ** 2 for index, value in enumerate(point)
    )
