"""Tokenize a corpus once and store it in blocks that a single task can process as arrays.

Text is split into words on ASCII whitespace, and only the letters A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from pointsmith.llm import arrays
from pointsmith.llm.corpus import text_or_empty
from pointsmith.llm.workers import distribute_package
from pointsmith.sources.scratch import materialize

# Makes the n-gram hash depend on word order. Any odd number works.
_HISTORY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CorpusSplit(IntEnum):
    """How a block's documents contribute to the corpus counts."""

    UNCOUNTED = 0
    RETAINED = 1
    DELETED = 2


class WordBlock(NamedTuple):
    """A block of tokenized documents: their keys, word hashes and start offsets."""

    part: CorpusSplit
    keys: pa.Array
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_row(cls, blocks: pa.Table | pa.RecordBatch, row_idx: int) -> WordBlock:
        lexicon, codes = (
            zstandard.decompress(blocks[name][row_idx].as_buffer())
            for name in ("lexicon", "codes")
        )
        hashes = arrays.hash_strings(
            pc.split_pattern(pa.array([lexicon]), " ").flatten()
        )
        indices = (
            np.frombuffer(codes, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
        )
        keys = blocks["keys"][row_idx].values
        offsets = blocks["offsets"][row_idx].values.to_numpy()
        return cls(
            CorpusSplit(blocks["part"][row_idx].as_py()), keys, hashes[indices], offsets
        )


def store_word_blocks(
    docs_df: DataFrame, key: str, text_col: str, split: Column
) -> DataFrame:
    """Tokenize documents and materialize them in the shared scratch folder, one row per ``block``.

    Each block holds whole documents from one corpus split (the ``part`` column). The table is about
    a third of the size of the raw text and fixes the block boundaries for all downstream steps.
    """
    distribute_package(docs_df.sparkSession)
    texts_df = docs_df.select(
        col(key).alias("key"),
        split.alias("part"),
        text_or_empty(text_col).alias("text"),
    )
    schema = (
        f"part long, keys array<{texts_df.dtypes[0][1]}>, offsets array<long>, "
        "documents long, words long, lexicon binary, codes binary"
    )
    blocks_df = texts_df.mapInArrow(_build_word_blocks, schema)
    return materialize(
        blocks_df.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )


def extend_ngrams(history_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hashes of the n-grams formed by appending one word to each history."""
    return arrays.mix_bits(history_hashes * _HISTORY_MULTIPLIER + word_hashes)


def _build_word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in pc.unique(batch["part"]).to_pylist():
            keys, _, texts = batch.filter(pc.equal(batch["part"], split)).columns
            for chunk in arrays.iter_chunk_slices(texts):
                yield _build_block_row(split, keys[chunk], texts[chunk])


def _build_block_row(split: int, keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    text_or_null = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    word_ids, lexicon = arrays.dictionary_encode_lists(
        pc.ascii_split_whitespace(text_or_null)
    )
    offsets = arrays.list_offsets(word_ids)
    # Byte-shuffle the indices (group bytes by significance) so they compress to near their entropy.
    codes = word_ids.flatten().to_numpy().astype("<i4").view(np.uint8).reshape(-1, 4).T
    return pa.record_batch(
        {
            "part": [split],
            "keys": arrays.to_list_array(keys, np.array([0, len(keys)])),
            "offsets": [offsets],
            "documents": [len(keys)],
            "words": offsets[-1:],
            "lexicon": [
                zstandard.compress(" ".join(arrays.to_python_list(lexicon)).encode())
            ],
            "codes": [zstandard.compress(codes.tobytes(), 1)],
        }
    )
