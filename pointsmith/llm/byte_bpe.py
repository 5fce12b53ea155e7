"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary token. The rest are
merged using a heap over a linked list of bytes, which is O(n log n) even for multi-megabyte
pre-tokens. Only the vocabulary is broadcast, and no shuffle is required.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pointsmith.llm import arrays
from pointsmith.llm.corpus import text_or_empty, with_struct_fields
from pointsmith.llm.perfect_hash import ABSENT, PerfectHash
from pointsmith.llm.pretokens import split_pretokens
from pointsmith.llm.workers import WorkerCache, broadcast_object

_MERGE_CACHE_SIZE = 300_000


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, *, text: str = "text"
) -> DataFrame:
    """Tokenize the full text into a ``token_ids`` column, matching tiktoken's output.

    Null or empty text produces no tokens, and special-token strings are encoded as ordinary text.
    On rank ties, the leftmost pair is merged first. Each input row produces one output row,
    including duplicates. An existing ``token_ids`` column is replaced; other columns are preserved.
    """
    codec_bc = broadcast_object(docs.sparkSession, codec)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return arrays.map_in_chunks(codec_bc.value.encode, texts)

    return docs.withColumn("token_ids", encode(text_or_empty(text)))


def decode_tokens(
    df: DataFrame, codec: BytePairCodec, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or replacing the ``decoded`` column.

    A null list is treated as empty. A list containing a null or unknown id decodes to null.
    """
    codec_bc = broadcast_object(df.sparkSession, codec)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec_bc.value.decode(id_lists)

    return df.withColumn("decoded", decode(ids))


def round_trip(
    docs: DataFrame, codec: BytePairCodec, *, text: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in a single Python UDF pass."""
    codec_bc = broadcast_object(docs.sparkSession, codec)

    def round_trip_chunk(texts: pa.Array) -> pa.Array:
        ids = codec_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec_bc.value.decode(ids)], ["token_ids", "decoded"]
        )

    @arrow_udf("token_ids array<int>, decoded binary")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        return arrays.map_in_chunks(round_trip_chunk, texts)

    return with_struct_fields(docs, encode_and_decode(text_or_empty(text)))


class BytePairCodec:
    """Byte-level BPE codec in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each single byte."
            )
        self._ranks = dict(ranks)
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._ids = np.fromiter(ranks.values(), "<i4")
        self._whole_tokens = PerfectHash(self._tokens)
        self._merged: WorkerCache[bytes, bytes] = WorkerCache(_MERGE_CACHE_SIZE)

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairCodec:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretoken_index_lists, pretokens = split_pretokens(texts)
        lookup_indices = self._whole_tokens.find(pretokens)
        is_oov = lookup_indices == ABSENT
        merged = self._merged.values(
            arrays.to_python_list(pretokens.filter(is_oov)), self._merge
        )
        data, offsets = arrays.raw_bytes(pa.array(merged, pa.binary()))
        # Build one lookup table of id lists: vocabulary tokens first, then merged pre-tokens.
        vocab_ids = arrays.to_list_array(self._ids, np.arange(len(self._ids) + 1))
        lookup = pa.concat_arrays(
            [vocab_ids, arrays.to_list_array(data.view("<i4"), offsets // 4)]
        )
        lookup_indices[is_oov] = np.arange(len(vocab_ids), len(lookup))
        return arrays.substitute(pretoken_index_lists, lookup.take(lookup_indices))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(id_lists.flatten(), pa.array(self._ids)))
        return pc.binary_join(
            arrays.to_list_array(tokens, arrays.list_offsets(id_lists)), b""
        )

    def _merge(self, pretokens: list[bytes]) -> Iterator[bytes]:
        for pretoken in pretokens:
            ids = merge_bytes(pretoken, self._ranks)
            yield pack(f"<{len(ids)}i", *ids)


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply all possible BPE merges (lowest rank first, leftmost on ties) and return token ids."""
    size, get_rank = len(pretoken), ranks.get
    # Linked list of symbols indexed by start offset. A removed symbol's next pointer is ``size``.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(pretoken[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids
