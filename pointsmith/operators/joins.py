"""Skew-aware one-to-many joins, where a single key may account for most rows on the many side.

Skew is harmless when Spark broadcasts the other side. Otherwise, skewed keys are detected by
sampling and salted, with the number of salts depending on each key's size. Only the matching rows
on the other side are replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pointsmith.functions import measures
from pointsmith.operators.sizing import (
    KeySizes,
    compute_bounded_partitions,
    find_skewed_keys,
    compute_join_partitions,
    estimate_key_sizes,
    will_be_broadcast,
    will_be_shuffled,
)

_SALT = "_salt"
_SALTS = "_salts"


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, *, spread_by: str
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, or far fewer rows per key than ``df``.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. ``spread_by`` is a column of ``df`` that
    varies within a key. Salts are derived from it, so they are deterministic across task retries.
    """
    skewed_keys_df = None if will_be_broadcast(lookup_df) else find_skewed_keys(df, key)
    if skewed_keys_df is None:
        return df.join(lookup_df, key, how)
    replicated_df = _replicate_per_salt(lookup_df, skewed_keys_df, key).drop(_SALTS)
    return (
        _add_salt(df, skewed_keys_df, key, spread_by)
        .join(replicated_df, [key, _SALT], how)
        .drop(_SALT)
    )


def join_details(
    df: DataFrame, details_df: DataFrame, key: str, how: str, *, spread_by: str
) -> DataFrame:
    """Join ``df``, which has one row per key, to its detail rows. ``how`` is 'inner' or 'left'.

    Adaptive query execution (AQE) cannot split the nullable side of an outer join, so skewed keys
    are salted here. The partition count scales with ``details_df``, which also bounds the size of
    any aggregation that runs in the same tasks.
    """
    details_df = details_df.filter(col(key).isNotNull())
    if will_be_broadcast(details_df):
        return df.join(details_df, key, how)
    total_rows, skewed_keys_df = estimate_key_sizes(details_df, key)
    if skewed_keys_df is None:
        return _join_with_sized_partitions(df, details_df, [key], how, total_rows)
    salted_df = _add_salt(details_df, skewed_keys_df, key, spread_by).withColumn(
        "_matched", lit(True)
    )
    joined_df = _join_with_sized_partitions(
        _replicate_per_salt(df, skewed_keys_df, key),
        salted_df,
        [key, _SALT],
        how,
        total_rows,
    )
    # A skewed key always has detail rows, so its unmatched replicas are salting artifacts.
    return joined_df.filter(col("_matched") | col(_SALTS).isNull()).drop(
        _SALT, _SALTS, "_matched"
    )


def join_aggregates(
    df: DataFrame, details_df: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate ``details_df`` by ``key`` with ``agg_exprs`` and inner join the result to ``df``.

    When most keys have one detail row, map-side aggregation saves little and holds a whole file in
    memory. Only skewed keys are therefore pre-aggregated; the rest are aggregated in the join tasks.
    """

    def aggregate_by_key(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(key).agg(*agg_exprs)

    details_df = details_df.filter(col(key).isNotNull())
    default_join_df = df.join(aggregate_by_key(details_df), key)
    if will_be_broadcast(details_df) or not will_be_shuffled(default_join_df, key):
        return default_join_df
    total_rows, skewed_keys_df = estimate_key_sizes(details_df, key)
    num_partitions = compute_join_partitions(df.sparkSession, total_rows)
    if num_partitions is None:
        return default_join_df
    if skewed_keys_df is None:
        agg_df = aggregate_by_key(details_df.repartition(num_partitions, key))
    else:
        flagged_df = _with_salt_count(details_df, skewed_keys_df, key)
        is_unskewed = col(_SALTS).isNull()
        pre_agg_df = aggregate_by_key(flagged_df.filter(~is_unskewed)).repartition(
            num_partitions, key
        )
        agg_df = aggregate_by_key(
            flagged_df.filter(is_unskewed).repartition(num_partitions, key)
        ).unionByName(pre_agg_df)
    return df.repartition(num_partitions, key).join(agg_df.hint("merge"), key)


def filter_by_keys(
    df: DataFrame,
    filter_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Semi-join ``df``, which has few rows per key, to ``filter_df``, which may repeat keys.

    Pre-filtering a large table this way avoids shuffling it when it is joined to a small batch.
    """
    keys_df = filter_df.selectExpr(
        *(f"{column} AS _wanted_{column}" for column in keys)
    )
    equality_op = "<=>" if nulls_match else "="
    conditions = [expr(f"{column} {equality_op} _wanted_{column}") for column in keys]
    return df.join(
        keys_df if will_be_broadcast(keys_df) else keys_df.distinct(),
        conditions,
        "left_semi",
    )


def partition_by_key(
    df: DataFrame, num_partitions: int, key: str, *, spread_by: str
) -> DataFrame:
    """Repartition by ``key``, spreading skewed keys across all partitions."""
    skewed_keys_df = find_skewed_keys(df, key)
    if skewed_keys_df is None:
        return df.repartition(num_partitions, key)
    partition_key = when(col(_SALTS).isNull(), col(key)).otherwise(col(spread_by))
    return (
        _with_salt_count(df, skewed_keys_df, key)
        .repartition(num_partitions, partition_key)
        .drop(_SALTS)
    )


def colocate_facts(
    facts_df: DataFrame, key: str, additive_cols: Sequence[str], key_sizes: KeySizes
) -> DataFrame:
    """Co-locate each key's facts in one partition while keeping partition sizes bounded.

    Rows of a skewed key that differ only in ``additive_cols`` are pre-aggregated. All other rows
    are shuffled unchanged, since aggregating them map-side would hold a whole file in memory.
    """
    if key_sizes.heavy is not None:
        flagged_df = _with_salt_count(facts_df, key_sizes.heavy, key)
        is_unskewed = col(_SALTS).isNull()
        group_cols = facts_df.drop(*additive_cols).columns
        pre_agg_df = (
            flagged_df.filter(~is_unskewed)
            .groupBy(*group_cols)
            .agg(*measures.sum_columns(*additive_cols))
        )
        facts_df = flagged_df.filter(is_unskewed).drop(_SALTS).unionByName(pre_agg_df)
    return facts_df.repartition(
        compute_bounded_partitions(facts_df.sparkSession, key_sizes.total), key
    )


def _join_with_sized_partitions(
    df: DataFrame, details_df: DataFrame, keys: list[str], how: str, total_rows: int
) -> DataFrame:
    """Join with partitions sized for ``total_rows``, unless bucketing or a broadcast avoids a shuffle.

    AQE sizes partitions by compressed bytes. Narrow rows are about twenty times larger in memory,
    so it would assign millions of them to each task.
    """
    default_join_df = df.join(details_df, keys, how)
    num_partitions = compute_join_partitions(df.sparkSession, total_rows)
    if num_partitions is None or not will_be_shuffled(default_join_df, keys[0]):
        return default_join_df
    left_df, right_df = (
        side_df.repartition(num_partitions, *keys) for side_df in (df, details_df)
    )
    # Without the hint, a side pruned to just its join key can look small enough to broadcast.
    return left_df.join(right_df.hint("merge"), keys, how)


def _with_salt_count(df: DataFrame, skewed_keys_df: DataFrame, key: str) -> DataFrame:
    is_skewed = col(key).eqNullSafe(col("_heavy_key"))
    salt_counts_df = broadcast(skewed_keys_df.toDF("_heavy_key", _SALTS))
    return df.join(salt_counts_df, is_skewed, "left").drop("_heavy_key")


def _add_salt(
    df: DataFrame, skewed_keys_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    salt = coalesce(pmod(xxhash64(spread_by), _SALTS), lit(0))
    return (
        _with_salt_count(df, skewed_keys_df, key).withColumn(_SALT, salt).drop(_SALTS)
    )


def _replicate_per_salt(
    df: DataFrame, skewed_keys_df: DataFrame, key: str
) -> DataFrame:
    salts = sequence(lit(0), coalesce(col(_SALTS) - 1, lit(0)))
    return _with_salt_count(df, skewed_keys_df, key).withColumn(_SALT, explode(salts))
