"""Compute corpus-wide n-gram counts for every block of a corpus.

A join with one row per occurrence would shuffle many times the size of the text. Instead, each
block pre-aggregates its n-grams and sends each shard one request row of packed hashes and counts.
The shard sums over all blocks and responds in the same order, so responses need no keys. An n-gram
is sent once per block regardless of frequency, and no count table is ever broadcast or collected.

With very many shards, request rows would shrink to single n-grams, and a shard with a hot key
would receive a row from every block. In that case requests are tree-aggregated through relays. A
relay merges the requests of a subset of blocks for one hash range, forwards the merged request,
and routes the responses back. This keeps rows large and groups small at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pointsmith.llm import arrays
from pointsmith.llm.word_blocks import CorpusSplit, WordBlock
from pointsmith.operators.sizing import get_shuffle_partitions
from pointsmith.sources.scratch import materialize

# Returns the hash of every occurrence for each n-gram family (e.g. all n-grams of one length).
NgramExtractor = Callable[[WordBlock], Sequence[np.ndarray]]

_MAX_SHARD_SIZE = 1_000_000
_MIN_SHARD_SIZE = 10_000
_SHARDS_PER_PARTITION = 4
# Maximum number of shards per sender. Relays are needed from about 50 GB of text.
_FAN_OUT = 8192
_HASH_BYTES = 8

# Most counts fit in a byte. The maximum byte value means "read the next entry of `large`".
_PACKED_COUNTS_TYPE = "struct<small: binary, large: array<long>>"
_OVERFLOW_MARKER = 255
_ROUTING_SCHEMA = "block long, part long, family long, shard long"
_REQUEST_SCHEMA = f"{_ROUTING_SCHEMA}, ngrams binary, counts {_PACKED_COUNTS_TYPE}"
_RESPONSE_SCHEMA = f"{_ROUTING_SCHEMA}, distinct_ngrams long, counted {_PACKED_COUNTS_TYPE}, retained {_PACKED_COUNTS_TYPE}"


class NgramCounts(NamedTuple):
    """Counts of a block's distinct n-grams in one family, with each occurrence's index into them.

    ``counted`` sums the retained and deleted splits. ``retained`` is only set for deleted blocks.
    """

    hashes: np.ndarray
    occurrences: np.ndarray
    counted: np.ndarray
    retained: np.ndarray


class _ShuffleStage(NamedTuple):
    """The number of hash ranges in one shuffle, and the number of bytes sent per hash."""

    shards: int
    key_bytes: int


@dataclass(frozen=True)
class CountedCorpus:
    blocks: DataFrame
    answers: DataFrame
    ngrams_of: NgramExtractor

    def distinct_ngrams(self, family: int) -> int:
        """Return the number of distinct n-grams of a family in the counted splits."""
        family_responses = self.answers.filter(col("family") == family)
        return family_responses.agg(F.sum("distinct_ngrams")).first()[0] or 0

    def only(self, part: CorpusSplit) -> CountedCorpus:
        in_split = col("part") == part.value
        return CountedCorpus(
            self.blocks.filter(in_split), self.answers.filter(in_split), self.ngrams_of
        )

    def map(
        self, function: Callable[[WordBlock, list[NgramCounts]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply a function to each block and its per-family n-gram counts."""
        extract_ngrams = self.ngrams_of

        def apply_with_counts(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = WordBlock.of_row(block_rows, 0)
            sorted_responses = responses.sort_by("shard")
            counts = []
            for family, ngrams in enumerate(extract_ngrams(block)):
                family_rows = sorted_responses.filter(
                    sorted_responses["family"].to_numpy() == family
                )
                distinct = np.unique(ngrams, return_inverse=True)
                counts.append(
                    NgramCounts(
                        *distinct,
                        _unpack_counts(family_rows["counted"]),
                        _unpack_counts(family_rows["retained"]),
                    )
                )
            return function(block, counts)

        responses = self.answers.withColumnRenamed("block", "asker")
        cogrouped = self.blocks.groupBy("block").cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(apply_with_counts, schema)


def count_ngrams(
    blocks: DataFrame, extract_ngrams: NgramExtractor, key_bytes: Sequence[int]
) -> CountedCorpus:
    """Count all n-grams in materialized word blocks.

    The high bits of a hash select the shard, and the lowest ``key_bytes`` bytes identify a family's
    n-grams within it. Shards grow in number rather than size, so the collision probability per
    n-gram is one million in 256 ** ``key_bytes``, subject to the 64-bit limit of the hash.
    """
    estimated_ngrams = (
        blocks.agg(F.sum(col("words") + col("documents"))).first()[0] or 1
    )
    target_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(blocks.sparkSession)
    num_shards = max(
        ceil(estimated_ngrams / _MAX_SHARD_SIZE),
        min(target_shards, ceil(estimated_ngrams / _MIN_SHARD_SIZE)),
    )
    responses = (
        _count_family(
            blocks, extract_ngrams, family, _plan_shuffle_stages(num_shards, key_width)
        )
        for family, key_width in enumerate(key_bytes)
    )
    return CountedCorpus(blocks, reduce(DataFrame.union, responses), extract_ngrams)


def _plan_shuffle_stages(num_shards: int, key_bytes: int) -> list[_ShuffleStage]:
    """Plan the fewest stages that reach ``num_shards``. Relays need full hashes for routing."""
    num_stages = max(ceil(log(num_shards, _FAN_OUT)), 1)
    fan_out = ceil(num_shards ** (1 / num_stages))
    relay_stages = [
        _ShuffleStage(fan_out**depth, _HASH_BYTES) for depth in range(1, num_stages)
    ]
    return [*relay_stages, _ShuffleStage(fan_out**num_stages, key_bytes)]


def _count_family(
    blocks: DataFrame,
    extract_ngrams: NgramExtractor,
    family: int,
    stages: Sequence[_ShuffleStage],
) -> DataFrame:
    """Count one n-gram family. Its shuffle files are freed before the next family's are written."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                block = WordBlock.of_row(batch, row_index)
                sender = {"block": block_id, "part": block.part.value, "family": family}
                hashes, counts = np.unique(
                    extract_ngrams(block)[family], return_counts=True
                )
                yield _build_requests(
                    sender,
                    hashes,
                    counts * (block.part != CorpusSplit.UNCOUNTED),
                    stages[0],
                )

    return _fetch_counts(blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA), stages)


def _fetch_counts(questions: DataFrame, stages: Sequence[_ShuffleStage]) -> DataFrame:
    """Route the requests through all shuffle stages and materialize one response per request."""
    stage, *remaining_stages = stages
    if not remaining_stages:
        by_shard = questions.groupBy("shard")
        responses = by_shard.applyInArrow(
            lambda rows: _aggregate_requests(rows, stage.key_bytes), _RESPONSE_SCHEMA
        )
        return materialize(responses, "ngram-counts")

    sender_bucket = pmod(xxhash64("block"), lit(stages[-1].shards // stage.shards))
    relay_id = (sender_bucket * stage.shards + col("shard")) * len(CorpusSplit) + col(
        "part"
    )
    by_relay = materialize(
        questions.withColumn("relay", relay_id), "ngram-questions"
    ).groupBy("relay")
    merged_requests = by_relay.applyInArrow(
        lambda rows: _forward_requests(rows, remaining_stages[0]), _REQUEST_SCHEMA
    )
    responses_by_relay = _fetch_counts(merged_requests, remaining_stages).groupBy(
        "block"
    )
    return materialize(
        by_relay.cogroup(responses_by_relay).applyInArrow(
            _relay_responses, _RESPONSE_SCHEMA
        ),
        "ngram-counts",
    )


def _build_requests(
    sender: dict, hashes: np.ndarray, counts: np.ndarray, stage: _ShuffleStage
) -> pa.RecordBatch:
    shard_ids, sizes = np.unique(
        (hashes >> 32) * np.uint64(stage.shards) >> 32, return_counts=True
    )
    offsets = arrays.lengths_to_offsets(sizes)
    keys = (
        hashes.astype("<u8")
        .view(np.uint8)
        .reshape(-1, _HASH_BYTES)[:, : stage.key_bytes]
        .ravel()
    )
    return pa.record_batch(
        {name: np.full(len(shard_ids), value) for name, value in sender.items()}
        | {
            "shard": shard_ids.astype(np.int64),
            "ngrams": arrays.to_binary_array(keys, offsets * stage.key_bytes),
            "counts": _pack_counts(counts, offsets),
        }
    )


def _deduplicate_request_keys(
    questions: pa.Table, key_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the inverse indices and the number of keys per request."""
    data, byte_offsets = arrays.raw_bytes(questions["ngrams"].combine_chunks())
    keys = np.pad(data.reshape(-1, key_bytes), [(0, 0), (0, _HASH_BYTES - key_bytes)])
    return (
        *np.unique_inverse(keys.view("<u8").ravel()),
        np.diff(byte_offsets) // key_bytes,
    )


def _aggregate_requests(questions: pa.Table, key_bytes: int) -> pa.Table:
    _, indices, sizes = _deduplicate_request_keys(questions, key_bytes)
    counts = _unpack_counts(questions["counts"])
    is_retained = np.repeat(questions["part"].to_numpy() == CorpusSplit.RETAINED, sizes)
    counted = np.bincount(indices, counts).astype(np.int64)
    retained = np.bincount(indices, counts * is_retained).astype(np.int64)
    return _build_responses(
        questions, indices, sizes, counted, retained, np.count_nonzero(counted)
    )


def _forward_requests(questions: pa.Table, stage: _ShuffleStage) -> pa.Table:
    hashes, indices, _ = _deduplicate_request_keys(questions, _HASH_BYTES)
    counts = np.bincount(indices, _unpack_counts(questions["counts"])).astype(np.int64)
    relay_id, part, family = (
        questions[name][0].as_py() for name in ("relay", "part", "family")
    )
    sender = {"block": relay_id, "part": part, "family": family}
    return pa.Table.from_batches([_build_requests(sender, hashes, counts, stage)])


def _relay_responses(questions: pa.Table, replies: pa.Table) -> pa.Table:
    _, indices, sizes = _deduplicate_request_keys(questions, _HASH_BYTES)
    sorted_responses = replies.sort_by("shard")
    num_distinct = replies["distinct_ngrams"].to_numpy().sum()
    counted = _unpack_counts(sorted_responses["counted"])
    retained = _unpack_counts(sorted_responses["retained"])
    return _build_responses(questions, indices, sizes, counted, retained, num_distinct)


def _build_responses(
    questions: pa.Table,
    indices: np.ndarray,
    sizes: np.ndarray,
    counted: np.ndarray,
    retained: np.ndarray,
    num_distinct: int,
) -> pa.Table:
    """Build one response row per request. Only the first row carries ``num_distinct``."""
    is_deleted_request = questions["part"].to_numpy() == CorpusSplit.DELETED
    is_deleted_key = np.repeat(is_deleted_request, sizes)
    return pa.table(
        {name: questions[name] for name in ("block", "part", "family", "shard")}
        | {
            "distinct_ngrams": (np.arange(len(sizes)) == 0) * num_distinct,
            "counted": _pack_counts(counted[indices], arrays.lengths_to_offsets(sizes)),
            "retained": _pack_counts(
                retained[indices[is_deleted_key]],
                arrays.lengths_to_offsets(sizes * is_deleted_request),
            ),
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    is_large = counts >= _OVERFLOW_MARKER
    small = arrays.to_binary_array(
        np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
    )
    large = arrays.to_list_array(
        counts[is_large], arrays.lengths_to_offsets(is_large)[offsets]
    )
    return pa.StructArray.from_arrays([small, large], ["small", "large"])


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    small, large = packed.combine_chunks().flatten()
    counts = arrays.raw_bytes(small)[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = large.flatten().to_numpy()
    return counts
