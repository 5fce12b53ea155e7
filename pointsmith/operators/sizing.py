"""DataFrame size estimates for broadcast decisions, partition counts and skew detection."""

from __future__ import annotations

import re
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, grouping

# A key is split when its row count exceeds the slice size: a quarter of an average shuffle
# partition, with this setting as the minimum.
MIN_SLICE_ROWS_SETTING = "spark.pointsmith.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 10_000
_SLICES_PER_PARTITION = 4

# These limits cap the sample size and the number of skewed keys, regardless of input size.
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 32

# A large join, sort or aggregate gets at least one task for this many rows.
JOIN_TASK_ROWS_SETTING = "spark.pointsmith.joinTaskRows"
_DEFAULT_JOIN_TASK_ROWS = 500_000


class Sample(NamedTuple):
    """A uniform sample in which ``per_slice`` rows represent one slice of the input."""

    rows: DataFrame
    per_slice: int


class KeySizes(NamedTuple):
    """The estimated row count (``total``) and :func:`find_skewed_keys` result (``heavy``)."""

    total: int
    heavy: DataFrame | None


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def will_be_shuffled(df: DataFrame, key: str) -> bool:
    """Return whether Spark adds a shuffle on ``key`` to compute ``df``. Does not trigger a job."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(
        re.search(rf"hashpartitioning\({re.escape(key)}#.*ENSURE_REQUIREMENTS", plan)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_join_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for a join, or ``None`` if all rows fit in one task."""
    rows_per_task = _get_rows_per_task(spark)
    return (
        max(ceil(row_count / rows_per_task), get_shuffle_partitions(spark))
        if row_count > rows_per_task
        else None
    )


def compute_bounded_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that caps rows per task and uses all cores, given enough slices."""
    min_slice_rows, _ = _get_slice_limits(spark)
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // min_slice_rows
    )
    return max(ceil(row_count / _get_rows_per_task(spark)), parallelism, 1)


def sample_slices(df: DataFrame) -> Sample | None:
    """Sample just enough of ``df`` to size its slices, or return ``None`` if it fits in one."""
    min_slice_rows, max_slices = _get_slice_limits(df.sparkSession)
    row_count = df.count()
    if row_count <= min_slice_rows:
        return None
    slice_rows = max(row_count // max_slices, min_slice_rows)
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    return Sample(
        df.sample(fraction=samples_per_slice / slice_rows, seed=0), samples_per_slice
    )


def find_skewed_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the keys larger than one slice with their salt counts, or ``None`` if there are none.

    Each slice gets several salts to even out their random assignment to tasks. One pass over the
    key column finds both the total and the skewed keys, of which there are fewer than slices.
    The keys are collected to the driver so that both sides of a join use the same list, even when
    tasks are retried.
    """
    return estimate_key_sizes(df, key).heavy


def estimate_key_sizes(df: DataFrame, key: str) -> KeySizes:
    """Estimate the row count and skewed keys from a single sample of the key column.

    The count is reported as zero unless the estimate exceeds the minimum slice size.
    """
    min_slice_rows, max_slices = _get_slice_limits(df.sparkSession)
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
    top_keys = (
        df.select(col(key).alias("key"))
        .sample(fraction=samples_per_slice / min_slice_rows, seed=0)
        .rollup("key")
        .agg(count("*").alias("sampled"), grouping("key").alias("is_total"))
        .filter(col("sampled") > samples_per_slice)
        .orderBy(desc("is_total"), desc("sampled"))
        .limit(max_slices + 1)
        .toArrow()
    )
    sample_counts = top_keys["sampled"].to_numpy()
    slices_per_key = sample_counts[1:] / max(
        sample_counts[:1].sum() / max_slices, samples_per_slice
    )
    salt_counts = np.ceil(slices_per_key * samples_per_slice).astype(np.int64)
    skewed_keys = pa.table({"key": top_keys["key"][1:], "salts": salt_counts}).filter(
        slices_per_key > 1
    )
    estimated_rows = int(sample_counts[:1].sum()) * min_slice_rows // samples_per_slice
    return KeySizes(
        estimated_rows,
        df.sparkSession.createDataFrame(skewed_keys) if skewed_keys.num_rows else None,
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(JOIN_TASK_ROWS_SETTING, str(_DEFAULT_JOIN_TASK_ROWS)))


def _get_slice_limits(spark: SparkSession) -> tuple[int, int]:
    """Return the minimum rows per slice and the maximum number of slices."""
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    return min_slice_rows, min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES
    )
