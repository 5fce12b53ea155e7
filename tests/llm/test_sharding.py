"""Test sharding for exact sizes, uniform distribution and independence from input partitioning."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import comb, sqrt
from zlib import crc32

import numpy as np
import pytest

from pointsmith.llm import queries, sharding
from pointsmith.llm.sharding import (
    sample_shard_assignments,
    hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def assert_exact_shards(rows, num_shards):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    for shard in range(num_shards):
        size = len(rows) // num_shards + (shard < len(rows) % num_shards)
        assert sorted(slots[shard]) == list(range(size))


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    frequencies = Counter(hypergeometric(6, 4, 7, rng) for _ in range(5_000))
    for successes in range(8):
        probability = comb(6, successes) * comb(4, 7 - successes) / comb(10, 7)
        assert frequencies[successes] / 5_000 == pytest.approx(probability, abs=0.02)


def test_hypergeometric_handles_large_population():
    rng = np.random.default_rng(0)
    samples = [hypergeometric(10**10, 9 * 10**10, 10**6, rng) for _ in range(500)]
    assert np.mean(samples) == pytest.approx(10**5, abs=50)
    assert np.std(samples) == pytest.approx(sqrt(10**6 * 0.1 * 0.9), rel=0.1)


def test_assignments_match_partition_and_shard_sizes():
    sizes = {0: 1_000, 3: 1, 4: 57}
    partition_totals = Counter()
    shard_totals = Counter()
    for partition, start, end, shard in sample_shard_assignments(
        sizes, 7, np.random.default_rng(0)
    ):
        assert start == partition_totals[partition]
        partition_totals[partition] = end
        shard_totals[shard] += end - start
    assert (partition_totals, sorted(shard_totals.values())) == (
        sizes,
        [151] * 6 + [152],
    )


def test_shuffle_is_uniform_and_depends_only_on_rows_and_seed(spark):
    df = spark.range(12_000)
    rows = sorted(shuffle_into_shards(df, 6).collect())
    assert_exact_shards(rows, 6)
    cell_counts = Counter((row.id // 2_000, row.shard, row.slot // 500) for row in rows)
    expected = len(rows) / 144
    assert len(cell_counts) == 144
    assert (
        70
        < sum((count - expected) ** 2 / expected for count in cell_counts.values())
        < 170
    )
    assert sorted(shuffle_into_shards(df.repartition(3), 6).collect()) == rows
    assert sorted(shuffle_into_shards(df, 6, seed=1).collect()) != rows


def test_duplicate_rows_are_distributed_across_partitions_and_shards(spark):
    # NULL and the string "null" have the same string representation, so their hashes collide.
    texts = [None] * 2_000 + ["null"] * 2_000 + [str(i) for i in range(2_000)] * 4
    docs = make_documents(spark, texts).selectExpr(
        "text", "map('source', 'web') AS tags"
    )
    _, sizes = sharding._assign_random_parts(docs, len(texts), 64, 0)
    assert (
        sum(sizes.values()) == len(texts) and max(sizes.values()) < 4 * len(texts) / 64
    )
    rows = shuffle_into_shards(docs, 8).collect()
    assert_exact_shards(rows, 8)
    assert Counter(row.text for row in rows) == Counter(texts)
    text_shard_pairs = {
        (row.text, row.shard) for row in rows if row.text not in (None, "null")
    }
    assert len(text_shard_pairs) / 2_000 == pytest.approx(
        8 * (1 - (7 / 8) ** 4), abs=0.15
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    sharded = shuffle_into_shards(
        with_conflicting_columns(docs, "shard", "row", "part", "rank", "draw"), 5
    )
    write_shards(sharded, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_exact_shards(rows, 5)
    assert Counter(row.text for row in rows) == Counter(EDGE_CASE_TEXTS * 2)
    assert {(row.row, row.part, row.rank, row.draw) for row in rows} == {
        ("theirs",) * 4
    }


@pytest.mark.parametrize("rows", [0, 3])
def test_fewer_rows_than_shards(spark, rows):
    sharded = shuffle_into_shards(make_documents(spark, ["a"] * rows), 24).collect()
    assert sorted((row.shard, row.slot) for row in sharded) == [
        (n, 0) for n in range(rows)
    ]


def test_report_uses_only_native_operators(spark, tiny, prose, capsys):
    report = queries.shard_layout(spark, tiny)
    report.explain()
    assert not re.search("Python|Arrow|RDD|SinglePartition", capsys.readouterr().out)
    rows = sorted(report.collect())
    assert_exact_shards(rows, 24)
    encoded = [text.encode() for text in prose]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(e) + 8, crc32(e)) for e in encoded
    ]
