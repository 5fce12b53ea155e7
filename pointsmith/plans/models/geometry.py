"""PCA, outlier detection and nearest-neighbour search on customer features."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pointsmith.clock import PERIOD_END
from pointsmith.operators.neighbours import find_nearest_neighbours
from pointsmith.plans.models.features import (
    FeatureScaler,
    build_customer_features,
    projection,
)
from pointsmith.sources.store import open_store
from pointsmith.sources.tables import Location, open_source

# Added to each eigenvalue, so that the covariance is invertible even if a feature is constant.
_RIDGE = 0.001


def profile_principal_components(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Project customer features onto two principal components, and save the scaler and axes."""
    features = build_customer_features(
        open_source(spark, source).transactions, as_of.date()
    )
    scaler = FeatureScaler.fit(features)
    eigenvalues, eigenvectors = np.linalg.eigh(scaler.covariance)
    names = ["pc1", "pc2"]
    axes = [_normalize_sign(axis) for axis in eigenvectors.T[::-1][: len(names)]]
    variance_ratios = eigenvalues[::-1][: len(names)] / (eigenvalues.sum() or 1.0)

    with open_store(spark, output_dir, "principal_components").commit() as commit:
        commit.replace("scaling", scaler.to_table(spark))
        axes_table = pa.table(
            {"component": names, "weights": axes, "variance_share": variance_ratios}
        )
        commit.replace("axes", spark.createDataFrame(axes_table))
    coordinates = (projection(axis).alias(name) for name, axis in zip(names, axes))
    return scaler.apply(features).select("customer_id", *coordinates)


def unusual_customers(
    spark: SparkSession,
    source: Location,
    *,
    as_of: datetime = PERIOD_END,
    threshold: float = 20,
) -> DataFrame:
    """Score customers by squared Mahalanobis distance and flag outliers above ``threshold``."""
    features = build_customer_features(
        open_source(spark, source).transactions, as_of.date()
    )
    scaler = FeatureScaler.fit(features)
    eigenvalues, eigenvectors = np.linalg.eigh(scaler.covariance)
    whitened_axes = (eigenvectors / np.sqrt(eigenvalues + _RIDGE)).T
    score = sum(projection(axis) ** 2 for axis in whitened_axes)
    scored = scaler.apply(features).select("customer_id", score.alias("score"))
    return scored.withColumn("unusual", col("score") > threshold)


def lookalike_customers(
    spark: SparkSession,
    source: Location,
    *,
    as_of: datetime = PERIOD_END,
    neighbours: int = 5,
) -> DataFrame:
    """Find each customer's exact nearest neighbours in the scaled feature space."""
    features = build_customer_features(
        open_source(spark, source).transactions, as_of.date()
    )
    scaled = FeatureScaler.fit(features).apply(features)
    vectors = scaled.select(col("customer_id").alias("id"), "vector")
    return find_nearest_neighbours(vectors, neighbours).withColumnRenamed(
        "id", "customer_id"
    )


def _normalize_sign(axis: np.ndarray) -> list[float]:
    """Orient the axis so that its largest-magnitude weight (the first, if tied) is positive."""
    magnitudes = np.abs(axis)
    dominant_weight = axis[
        np.isclose(magnitudes, magnitudes.max(), rtol=0, atol=1e-12)
    ][0]
    return (axis * np.sign(dominant_weight)).tolist()
