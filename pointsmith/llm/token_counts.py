"""Compute exact token counts with a map-side two-tier lookup.

The token count of a text is the sum over its pre-tokens. Counts for frequent pre-tokens are
broadcast in a compact hash table. All other pre-tokens are encoded on demand and cached per
worker. Neither texts nor pre-tokens are ever shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, left, lit
from tokenizers import Tokenizer

from pointsmith.llm import arrays
from pointsmith.llm.corpus import text_or_empty
from pointsmith.llm.perfect_hash import ABSENT, PerfectHash
from pointsmith.llm.pretokens import split_pretokens
from pointsmith.llm.tokenizing import encode_in_batches, load_tokenizer
from pointsmith.llm.workers import WorkerCache, broadcast_object

# The sample only selects the pre-tokens for the broadcast table. It does not affect the counts.
_SAMPLE_ROWS = 2_000
_SAMPLE_CHARACTERS_PER_ROW = 4_000
_LENGTH_CACHE_SIZE = 500_000


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text: str = "text",
    table_size: int = 1 << 16,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text under a byte-level ``tokenizer.json``.

    No BOS or EOS token is added, and nothing is truncated or padded. A special token that appears
    in a text counts as one token. A null or empty text has zero tokens. Each input row, including
    duplicates, produces one output row. Other columns are preserved, but an existing ``n_tokens``
    column is replaced. The broadcast holds the tokenizer and at most ``table_size`` pre-tokens.
    """
    counter = TokenCounter(
        load_tokenizer(tokenizer_path), _sample_texts(docs, text), table_size
    )
    broadcast_counter = broadcast_object(docs.sparkSession, counter)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return arrays.map_in_chunks(broadcast_counter.value.count, texts)

    return docs.withColumn("n_tokens", count(text_or_empty(text)))


def _sample_texts(docs: DataFrame, text: str) -> pa.Array:
    sample_df = docs.sample(
        fraction=min(1.0, _SAMPLE_ROWS / max(docs.count(), 1)), seed=0
    )
    excerpts_df = sample_df.select(
        left(text_or_empty(text), lit(_SAMPLE_CHARACTERS_PER_ROW))
    )
    return pa.array([excerpt for (excerpt,) in excerpts_df.collect()], pa.string())


class TokenCounter:
    """Counts tokens using precomputed lengths for the most frequent pre-tokens in a sample."""

    def __init__(self, tokenizer: Tokenizer, sample: pa.Array, table_size: int) -> None:
        self._tokenizer = tokenizer
        self._added_tokens = _build_added_token_pattern(tokenizer)
        pretoken_ids, pretokens = split_pretokens(sample)
        frequencies = np.bincount(pretoken_ids.flatten().to_numpy())
        frequent = pretokens.take(np.argsort(-frequencies, kind="stable")[:table_size])
        self._frequent = PerfectHash(frequent)
        self._frequent_lengths = np.fromiter(
            self._encoded_lengths(_decode_pretokens(frequent)), np.int32
        )
        self._rare_lengths: WorkerCache[str, int] = WorkerCache(_LENGTH_CACHE_SIZE)

    def count(self, texts: pa.Array) -> pa.Array:
        if not self._added_tokens:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(texts, self._added_tokens)
        # Every segment of a text except the last is followed by an added token.
        counts = self._count_ordinary(segments.flatten()) + 1
        return pa.array(arrays.segment_sums(counts, arrays.list_offsets(segments)) - 1)

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretoken_ids, pretokens = split_pretokens(texts)
        table_indices = self._frequent.find(pretokens)
        is_miss = table_indices == ABSENT
        lengths = np.empty(len(pretokens), np.int64)
        lengths[~is_miss] = self._frequent_lengths[table_indices[~is_miss]]
        rare = _decode_pretokens(pretokens.filter(is_miss))
        lengths[is_miss] = self._rare_lengths.values(rare, self._encoded_lengths)
        return arrays.segment_sums(
            lengths[pretoken_ids.flatten().to_numpy()],
            arrays.list_offsets(pretoken_ids),
        )

    def _encoded_lengths(self, pretokens: list[str]) -> Iterator[int]:
        return map(len, encode_in_batches(self._tokenizer, pretokens))


def _decode_pretokens(pretokens: pa.Array) -> list[str]:
    return arrays.to_python_list(pretokens.cast(pa.string()))


def _build_added_token_pattern(tokenizer: Tokenizer) -> str:
    """Validate that the tokenizer is plain byte-level and return a regex for its added tokens."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    is_context_sensitive = any(
        t[option]
        for t in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    )
    if (
        config["normalizer"]
        or is_context_sensitive
        or not expected.items() <= pre_tokenizer.items()
    ):
        raise ValueError("Counting by pre-tokens needs a plain byte-level tokenizer.")
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return "|".join(
        "".join(f"\\x{{{ord(char):x}}}" for char in token) for token in longest_first
    )
