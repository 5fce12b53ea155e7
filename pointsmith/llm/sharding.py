"""Shuffle rows uniformly into exact-size shards using a hypergeometric communication matrix.

Implements Gustedt's method ("Randomized permutations in a coarse grained parallel environment",
2003). The number of rows that each part (a logical partition of the input) sends to each shard is
sampled up front, from the distribution a uniform permutation would give. Each part is permuted and
split by those counts, and then each shard is permuted again. No global sort is needed, and rows
are processed only by built-in Spark functions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from pointsmith.llm.literals import MAX_CONSTANT_ROWS, broadcast_integers
from pointsmith.operators.sizing import get_shuffle_partitions

_ROWS_PER_PART = 250_000
_MIN_PARTS = 512
_MIN_DUPLICATES_TO_SPLIT = 100


class ShardAssignment(NamedTuple):
    """Assigns the rows of a permuted part with ranks in ``[first_rank, end_rank)`` to ``shard``."""

    route_part: int
    first_rank: int
    end_rank: int
    shard: int


def shuffle_into_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard sizes differ by at most one row. Parts and permutations are derived from a hash of the
    seed and the entire row, so the result is independent of input partitioning and task retries,
    and no source or text becomes a hot key. Nulls are treated as ordinary values. Duplicate rows
    each get their own slot and are spread across tasks and shards, however many there are. Empty
    input produces empty output. All columns are preserved, but existing ``shard`` and ``slot``
    columns are replaced.
    """
    if not 1 <= num_shards <= MAX_CONSTANT_ROWS // _MIN_PARTS:
        raise ValueError(
            f"There must be 1 to {MAX_CONSTANT_ROWS // _MIN_PARTS} shards."
        )
    # The matrix and the cell offsets are broadcast. These limits bound their sizes at any scale.
    num_rows = df.count()
    num_groups = min(
        max(ceil(num_rows / _ROWS_PER_PART), _MIN_PARTS), MAX_CONSTANT_ROWS
    )
    num_parts = min(num_groups, MAX_CONSTANT_ROWS // num_shards)
    num_cells = ceil(num_groups / num_shards)
    hashed_df, part_sizes = _assign_random_parts(
        df.drop("shard", "slot"), num_rows, num_parts, seed
    )
    assignments = list(
        sample_shard_assignments(part_sizes, num_shards, np.random.default_rng(seed))
    )
    assignments_df = broadcast_integers(
        df.sparkSession, assignments, *ShardAssignment._fields
    )

    # Duplicate rows share a hash, so permute by row number, which is unique within the part.
    part_window = Window.partitionBy("part")
    numbered_df = hashed_df.withColumn(
        "number", row_number().over(part_window.orderBy("draw"))
    )
    permutation_window = part_window.orderBy(xxhash64(lit(seed), "number", "part"))
    ranked_df = numbered_df.withColumn(
        "rank", row_number().over(permutation_window).cast("long") - 1
    )
    join_condition = expr(
        "part = route_part AND rank >= first_rank AND rank < end_rank"
    )
    assigned_df = _rehash_into_cells(
        ranked_df.join(assignments_df, join_condition), seed, num_cells
    )

    # A shard is too large for one task, so it is permuted in cells. The second hash depends only
    # on a row's part and rank, so cell sizes can be derived from the matrix without a data scan.
    ranks = explode(sequence("first_rank", col("end_rank") - 1))
    positions_df = _rehash_into_cells(
        assignments_df.repartition("route_part").withColumn("rank", ranks),
        seed,
        num_cells,
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    cell_offsets_df = (
        positions_df.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", (cumulative_count - col("count")).alias("first_slot"))
    )
    rank_in_cell = row_number().over(
        Window.partitionBy("shard", "cell").orderBy("draw")
    )
    return assigned_df.join(broadcast(cell_offsets_df), ["shard", "cell"]).select(
        "row.*",
        col("shard").cast("int"),
        (col("first_slot") + rank_in_cell - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _assign_random_parts(
    df: DataFrame, num_rows: int, num_parts: int, seed: int
) -> tuple[DataFrame, Counter[int]]:
    """Return each ``row`` with its hash (``draw``) and ``part``, along with the part sizes.

    Hashing cannot separate identical rows. To avoid skew, a group of duplicates larger than a part
    is collapsed to one row and a count, then expanded again across several parts. There are fewer
    such groups than parts.
    """
    hashed_df = (
        df.select(struct("*").alias("row"))
        .withColumn("draw", xxhash64(lit(seed), col("row").cast("string")))
        .withColumn("part", _hash_bucket(num_parts, "draw"))
    )
    max_copies = max(ceil(num_rows / num_parts), _MIN_DUPLICATES_TO_SPLIT)
    hash_counts_df = hashed_df.groupBy("draw").count()
    grouped = hash_counts_df.groupBy(
        _hash_bucket(num_parts, "draw"), when(col("count") > max_copies, col("draw"))
    )
    part_sizes: Counter[int] = Counter()
    hot_keys = []
    for part, hot_key, size in grouped.agg(F.sum("count")).collect():
        if hot_key is None:
            part_sizes[part] = size
        else:
            hot_keys.append([hot_key])
    if not hot_keys:
        return hashed_df, part_sizes

    # Distinct rows can cast to the same string and share a hash, so group by the row as well.
    hot_keys_df = broadcast_integers(df.sparkSession, hot_keys, "draw")
    duplicate_counts_df = (
        hashed_df.join(hot_keys_df, "draw").groupBy("draw", "row").count()
    )
    chunks_df = duplicate_counts_df.selectExpr(
        "*", f"explode(sequence(0, count - 1, {max_copies})) AS earlier"
    ).select(
        "row",
        "draw",
        (
            (_hash_bucket(num_parts, "draw") + expr(f"earlier DIV {max_copies}"))
            % num_parts
        ).alias("part"),
        least(col("count") - col("earlier"), lit(max_copies)).alias("copies"),
    )
    part_sizes.update(dict(chunks_df.groupBy("part").agg(F.sum("copies")).collect()))
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), "part"
    )
    expanded_df = repartitioned_df.selectExpr("*", "explode(sequence(1, copies))")
    unskewed_df = hashed_df.join(hot_keys_df, "draw", "left_anti")
    return unskewed_df.unionByName(expanded_df.select(*hashed_df.columns)), part_sizes


def _rehash_into_cells(df: DataFrame, seed: int, num_cells: int) -> DataFrame:
    rehashed_df = df.withColumn("draw", xxhash64(lit(seed), "route_part", "rank"))
    return rehashed_df.withColumn("cell", _hash_bucket(num_cells, "draw"))


def _hash_bucket(num_buckets: int, column: str) -> Column:
    return pmod(xxhash64(column), lit(num_buckets))


def sample_shard_assignments(
    part_sizes: Mapping[int, int], num_shards: int, rng: np.random.Generator
) -> Iterator[ShardAssignment]:
    """Assign each part's rows to shards by sampling the remaining slots without replacement."""
    unassigned = sum(part_sizes.values())
    free_slots = [
        unassigned // num_shards + (shard < unassigned % num_shards)
        for shard in range(num_shards)
    ]
    for part, size in sorted(part_sizes.items()):
        rank, free_in_later_shards = 0, unassigned
        for shard in range(num_shards):
            free_in_later_shards -= free_slots[shard]
            assigned = hypergeometric(
                free_slots[shard], free_in_later_shards, size - rank, rng
            )
            if assigned:
                yield ShardAssignment(part, rank, rank + assigned, shard)
            free_slots[shard] -= assigned
            rank += assigned
        unassigned -= size


def hypergeometric(good: int, bad: int, draws: int, rng: np.random.Generator) -> int:
    """Sample the number of good items in ``draws``. NumPy's sampler is limited to a billion items."""
    lower = max(0, draws - bad)
    upper = min(draws, good)
    if lower == upper:
        return lower
    mean = draws * good / (good + bad)
    # Truncate the tails: the total probability beyond this radius is below double precision.
    radius = 10 * sqrt(mean) + 30
    outcomes = np.arange(
        max(lower, int(mean - radius)), min(upper, int(mean + radius)) + 1
    )
    k = outcomes[:-1].astype(float)
    log_ratios = np.log((good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1)))
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return int(outcomes[np.searchsorted(cum_weights, rng.random() * cum_weights[-1])])
