"""Test best-two-fit packing against a naive reference and by reconstructing the documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pointsmith.llm import queries
from pointsmith.llm.best_two_fit import plan_packing_patterns
from pointsmith.llm.corpus import get_tokenizer_path
from pointsmith.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from pointsmith.llm.tokenizing import TextEncoder, load_tokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

TOKENIZER = "word_bpe_49k.json"


def reference_token_ids(texts, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def planned_bins(lengths, capacity):
    plan = plan_packing_patterns(Counter(lengths), capacity)
    return sorted(
        sorted(Counter(items).elements())
        for items, num_bins in plan
        for _ in range(num_bins)
    )


def reference_bin_packing(lengths, capacity):
    unpacked, bins = list(lengths), []
    while unpacked:
        current_bin = []
        for length in sorted(unpacked, reverse=True):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        pairs = [
            p
            for p in combinations(unpacked, 2)
            if current_bin[-1] < sum(p) <= free_space
        ]
        if pairs:
            unpacked.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                unpacked.remove(length)
        bins.append(sorted(current_bin))
    return sorted(bins)


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= capacity


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=40))
def test_histogram_plan_matches_reference_packing(lengths):
    assert planned_bins(lengths, 24) == reference_bin_packing(lengths, 24)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert planned_bins([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def test_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(0).integers(10**8, 10**10, 2048)
    assert (
        len(list(plan_packing_patterns(dict(enumerate(counts.tolist(), 1)), 2048)))
        < 3 * 2048
    )


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    encoder = TextEncoder(load_tokenizer(get_tokenizer_path(name)))
    assert encoder.by_word == by_word
    encoded = encoder.encode(pa.array([text or "" for text in EDGE_CASE_TEXTS]))
    assert encoded.to_pylist() == reference_token_ids(EDGE_CASE_TEXTS, name)


def test_encoder_fast_paths_match_reference_tokenizer(prose):
    rng, latin = random.Random(0), "aaaeeinnrstAEé"
    alphabets = [
        latin,
        latin + punctuation,
        [chr(code_point) for code_point in range(0x600)],
        "a",
    ]
    synthetic_texts = [
        " ".join(
            "".join(rng.choices(alphabet, k=size)) for size in (1, 2, 3, 5, 9, 32, 33)
        )
        for alphabet in alphabets * 500
    ]
    encoder = TextEncoder(load_tokenizer(get_tokenizer_path(TOKENIZER)))
    for texts in (prose, synthetic_texts, ["1"], []):
        assert encoder.encode(
            pa.array(texts, pa.string())
        ).to_pylist() == reference_token_ids(texts)


def test_edge_case_documents_round_trip_through_sequences(spark):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "length", "ids", "piece"
    )
    pieces = split_into_pieces(docs, get_tokenizer_path(TOKENIZER), capacity=64)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces, "offset", "rank", "row", "order"), capacity=64
    )
    rows = packed_df.collect()
    assert_contiguous_packing(rows, 64)
    assert {(row.rank, row.row, row.order) for row in rows} == {("theirs",) * 3}
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    reconstructed_ids = [[] for _ in EDGE_CASE_TEXTS]
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.start == len(reconstructed_ids[row.doc_id]) == 64 * row.piece
        ids = np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        )
        reconstructed_ids[row.doc_id] += ids.tolist()
    assert reconstructed_ids == [
        [*ids, 0] for ids in reference_token_ids(EDGE_CASE_TEXTS)
    ]


def test_duplicate_and_null_keys_get_distinct_positions(spark):
    docs = make_documents(spark, ["a b"] * 9, [7] * 6 + [None] * 3)
    rows = pack_pieces(
        split_into_pieces(docs, get_tokenizer_path(TOKENIZER)), capacity=9
    ).collect()
    assert_contiguous_packing(rows, 9)
    assert Counter(row.sequence_id for row in rows) == {0: 3, 1: 3, 2: 3}


def test_empty_table(spark):
    pieces = split_into_pieces(make_documents(spark, []), get_tokenizer_path(TOKENIZER))
    assert pack_pieces(pieces).collect() == []


def test_packing_report_is_correct_and_near_optimal(spark, tiny, prose):
    rows = queries.packed_pieces(spark, tiny).collect()
    ids = reference_token_ids(prose)
    assert_contiguous_packing(rows, 2048)
    for row in rows:
        piece = [*ids[row.doc_id], 0][row.start : row.start + 2048]
        assert (row.length, row.ids_crc32) == (
            len(piece),
            crc32(np.array(piece, "<u4")),
        )
    total_tokens = sum(len(document) + 1 for document in ids)
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) <= ceil(total_tokens / 2048) + 1
