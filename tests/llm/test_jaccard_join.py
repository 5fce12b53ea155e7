"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import duckdb
import pytest

from pointsmith.llm import queries
from pointsmith.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from pointsmith.llm.statements import JACCARD_COMPONENTS
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    compute_component_labels,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text, size):
    words = split_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold_percent):
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            yield i, j


def expected_components(texts, shingle_size, threshold_percent):
    sets = [make_shingles(text, shingle_size) for text in texts]
    labels = compute_component_labels(
        len(sets), find_similar_pairs(sets, threshold_percent)
    )
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


def generate_near_duplicates(count):
    """Generate texts by repeated copying with small edits, so many pairs are near any threshold."""
    rng = random.Random(1)
    texts = [
        [f"w{rng.randrange(300)}" for _ in range(size)] for size in (6, 30, 60, 120)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = ["w0"] * rng.randrange(2)
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_finds_all_edges_when_every_posting_list_is_split(spark, as_if_large):
    texts = (
        generate_near_duplicates(250)
        + EDGE_CASE_TEXTS
        + [EDGE_CASE_TEXTS[-1] + " end", "TWO\twords", "two"]
    )
    docs = with_conflicting_columns(
        make_documents(spark, texts), "key", "size", "node"
    ).repartition(3)
    join = JaccardJoin(docs, words=3, threshold=0.85, fragments=5, block_rows=4)
    assert sorted(map(tuple, join.components().collect())) == expected_components(
        texts, 3, 85
    )

    sets = [make_shingles(text, 3) for text in texts]
    nodes = dict(join.members().collect())
    expected = {
        tuple(sorted((nodes[a], nodes[b]))): len(sets[a] & sets[b])
        / len(sets[a] | sets[b])
        for a, b in find_similar_pairs(sets, 85)
        if sets[a] != sets[b]
    }
    edges = join.links().collect()
    assert len(edges) == len(expected) > 100
    assert {(row.one, row.other): row.jaccard for row in edges} == pytest.approx(
        expected
    )


def test_large_cluster_needs_few_candidate_pairs_despite_dissimilar_first_pivot(spark):
    words = [f"w{i}" for i in range(100)]
    cluster = [" ".join([*words, f"own{i}"]) for i in range(400)]
    # These have few rare words, so they sort first in the posting lists, but miss the threshold.
    near_misses = [
        " ".join(words[:gap] + words[gap + 10 :]) for gap in range(0, 100, 10)
    ]
    join = JaccardJoin(
        make_documents(spark, cluster + near_misses),
        words=1,
        threshold=0.9,
        block_rows=16,
    )
    with patch.object(join, "_linked", wraps=join._linked) as verify_spy:
        actual = [row.component_id for row in sorted(join.components().collect())]
    assert actual == [0] * 400 + list(range(400, 410))
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 3 * len(
        cluster
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    join = JaccardJoin(
        make_documents(spark, texts), words=1, threshold=0.9, fragments=1
    )
    assert [row.component_id for row in sorted(join.components().collect())] == [
        0,
        0,
        2,
        3,
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    texts = ["a b c", "A B C", "d e", "d e", None, "", "f", "f"]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [2, 1, 3, 3, 4, 5, None, None]), "key", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, "A B C"), (3, "d e"), (4, None), (5, ""), (None, "f")]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, tiny, prose):
    report = sorted(map(tuple, queries.jaccard_components(spark, tiny).collect()))
    assert report == expected_components(prose, 3, 90)


def test_report_matches_reference_sql(spark, small):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = conn.sql(JACCARD_COMPONENTS).fetchall()
    assert sorted(queries.jaccard_components(spark, small).collect()) == sorted(
        expected
    )
