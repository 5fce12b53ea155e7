"""Vectorized byte-level BPE: apply the merges of a ``tokenizer.json`` to batches of short words."""

from __future__ import annotations

from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa

from pointsmith.llm import arrays


class WordMerger:
    """Batch encoder for words of one pre-token each, several times faster than one call per word."""

    def __init__(self, model: dict[str, Any]) -> None:
        """Load the tokenizer's ``model`` section. Raises ``KeyError`` if it is not byte-level BPE."""
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner_bytes = np.array(
            [vocab[char] for char in _build_byte_alphabet()], np.int32
        )
        self._last_bytes = np.array(
            [vocab[char + suffix] for char in _build_byte_alphabet()], np.int32
        )
        pairs = np.array(
            [(vocab[a], vocab[b]) for a, b in model["merges"]], np.int32
        ).reshape(-1, 2)
        self._pairs = pd.Index(_pair_keys(*pairs.T))
        self._merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int32)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty.

        Words with the same token count form the columns of a matrix. Each iteration merges the
        lowest-ranked pair in every word, then adds the words that are one byte shorter.
        """
        data, offsets = arrays.raw_bytes(words)
        ids = self._inner_bytes[data]
        lengths = np.diff(offsets)
        ids[offsets[1:] - 1] = self._last_bytes[data[offsets[1:] - 1]]
        initial_ranks = self._ranks(ids[:-1], ids[1:])
        is_token = np.zeros(len(ids), bool)
        max_length = lengths.max(initial=1)
        starts = np.empty(0, np.int64)
        tokens = np.empty((max_length, 0), np.int32)
        ranks = np.empty((max_length - 1, 0), np.uint32)
        for length in range(max_length, 0, -1):
            positions = np.arange(length)[:, None]
            new_starts = offsets[:-1][lengths == length]
            starts = np.concatenate([starts, new_starts])
            tokens = np.hstack([tokens, ids[new_starts + positions]])
            ranks = np.hstack([ranks, initial_ranks[new_starts + positions[:-1]]])

            can_merge = ranks.min(axis=0, initial=len(self._merged)) < len(self._merged)
            finished = starts[~can_merge] + positions
            ids[finished], is_token[finished] = tokens[:, ~can_merge], True
            starts = starts[can_merge]
            tokens, ranks = self._merge_best(
                tokens.compress(can_merge, 1), ranks.compress(can_merge, 1)
            )
        return arrays.to_list_array(
            ids[is_token].view(np.uint32), arrays.lengths_to_offsets(is_token)[offsets]
        )

    def _merge_best(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not tokens.size:
            return tokens[1:], ranks[1:]
        best = ranks.argmin(axis=0)
        word_indices = np.arange(tokens.shape[1])
        is_before = np.arange(len(ranks))[:, None] < best
        tokens = np.where(is_before, tokens[:-1], tokens[1:])
        tokens[best, word_indices] = self._merged[ranks[best, word_indices]]
        ranks = np.where(is_before[:-1], ranks[:-1], ranks[1:])
        if len(ranks):
            adjacent = (
                np.clip([best - 1, best], 0, len(ranks) - 1) * len(word_indices)
                + word_indices
            )
            ranks.put(
                adjacent,
                self._ranks(
                    tokens.take(adjacent), tokens.take(adjacent + len(word_indices))
                ),
            )
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge rule."""
        return self._pairs.get_indexer(_pair_keys(left, right).ravel()).astype(
            np.uint32
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * 0x9E3779B1 + right


def _build_byte_alphabet() -> list[str]:
    """Map visible Latin-1 bytes to themselves and all others to consecutive code points from 256."""
    fallback_codes = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if is_visible else next(fallback_codes))
        for byte, is_visible in enumerate(visible)
    ]
