"""Build each document's set of word shingles, in a global order from rare to frequent."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pointsmith.llm import arrays
from pointsmith.llm.ngram_counts import NgramCounts, count_ngrams
from pointsmith.llm.word_blocks import (
    CorpusSplit,
    WordBlock,
    extend_ngrams,
    store_word_blocks,
)

PARITY_WORDS = 16

# A hash collision here only overestimates a frequency, which costs time but not correctness.
_FREQUENCY_KEY_BYTES = 4
# A shingle's sort key is the bit length of its frequency, followed by its hash.
_HASH_BITS = 57


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction, key: str, text: str
) -> DataFrame:
    """Return each document's ``key`` with its shingle set's ``size`` and 128-bit digest (``node``).

    Shingles unique to one document cannot contribute to an overlap and sort first. ``shared`` holds
    the sort keys of the remaining shingles in ascending order. ``parity`` is a bitmap with one bit
    per hash bucket, set if the bucket holds an odd number of them. Both are empty when too few
    shingles are shared to reach the threshold, and for most duplicates of a set. ``node`` is null
    for an empty set.
    """
    blocks = store_word_blocks(docs, key, text, lit(CorpusSplit.RETAINED.value))
    corpus = count_ngrams(
        blocks,
        lambda block: [_hash_shingles(block, shingle_size)],
        [_FREQUENCY_KEY_BYTES],
    )
    key_type = docs.select(key).dtypes[0][1]
    return corpus.map(
        lambda block, counts: _build_set_signatures(
            block, counts[0], shingle_size, threshold
        ),
        f"key {key_type}, size long, node binary, shared array<long>, parity array<long>",
    )


def _shingle_counts(block: WordBlock, shingle_size: int) -> np.ndarray:
    lengths = np.diff(block.offsets)
    return np.maximum(lengths - shingle_size + 1, lengths > 0)


def _hash_shingles(block: WordBlock, shingle_size: int) -> np.ndarray:
    """Hash every shingle. A non-empty text shorter than ``shingle_size`` words is one shingle."""
    shingles_per_doc = _shingle_counts(block, shingle_size)
    doc_indices = arrays.segment_ids(shingles_per_doc)
    starts = (
        np.arange(len(doc_indices))
        + (block.offsets - arrays.lengths_to_offsets(shingles_per_doc))[doc_indices]
    )
    doc_ends = block.offsets[doc_indices + 1]
    hashes = block.words[starts]
    for step in range(1, shingle_size):
        extended = extend_ngrams(hashes, block.words.take(starts + step, mode="clip"))
        hashes = np.where(starts + step < doc_ends, extended, hashes)
    return hashes


def _build_set_signatures(
    block: WordBlock, counts: NgramCounts, shingle_size: int, threshold: Fraction
) -> pa.Table:
    num_docs = len(block.keys)
    doc_shingle_pairs = (
        arrays.segment_ids(_shingle_counts(block, shingle_size)) << 32
        | counts.occurrences
    )
    unique_pairs, counts_in_doc = np.unique(doc_shingle_pairs, return_counts=True)
    doc_indices = unique_pairs >> 32
    shingle_indices = unique_pairs & 0xFFFFFFFF
    hashes, frequencies = (
        counts.hashes[shingle_indices],
        counts.counted[shingle_indices],
    )
    sizes = np.bincount(doc_indices, minlength=num_docs)
    offsets = arrays.lengths_to_offsets(sizes)
    digests = np.stack(
        [arrays.segment_sums(h, offsets) for h in (hashes, arrays.mix_bits(hashes))], 1
    )
    nodes = arrays.to_binary_array(digests.ravel(), 2 * np.arange(num_docs + 1))

    is_shared = frequencies > counts_in_doc
    shared_sizes = arrays.segment_sums(is_shared, offsets)
    is_candidate = np.zeros(num_docs, bool)
    is_candidate[np.unique(digests, axis=0, return_index=True)[1]] = True
    is_candidate &= shared_sizes * threshold.denominator >= np.maximum(
        sizes * threshold.numerator, 1
    )

    in_signature = is_shared & is_candidate[doc_indices]
    doc_indices, hashes = doc_indices[in_signature], (
        hashes[in_signature] >> 64 - _HASH_BITS
    ).astype(np.int64)
    sort_keys = (
        np.frexp(frequencies[in_signature])[1].astype(np.int64) << _HASH_BITS | hashes
    )
    parity = np.zeros((num_docs, PARITY_WORDS), np.int64)
    np.bitwise_xor.at(
        parity, (doc_indices, (hashes >> 6) % PARITY_WORDS), 1 << (hashes & 63)
    )
    return pa.table(
        {
            "key": block.keys,
            "size": sizes,
            "node": pc.if_else(sizes > 0, nodes, None),
            "shared": arrays.to_list_array(
                sort_keys[np.lexsort((sort_keys, doc_indices))],
                arrays.lengths_to_offsets(shared_sizes * is_candidate),
            ),
            "parity": arrays.to_list_array(
                parity[is_candidate].ravel(),
                arrays.lengths_to_offsets(PARITY_WORDS * is_candidate),
            ),
        }
    )
