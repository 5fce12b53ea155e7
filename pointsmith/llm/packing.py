"""Pack documents into fixed-length training sequences using best-two-fit bin packing.

Packing is global across the corpus. Spark computes a histogram of piece lengths, a packing plan is
built from it, and each piece is assigned a slot by its rank among pieces of the same length. Only
the histogram, at most one row per length, is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from pointsmith.llm import arrays
from pointsmith.llm.best_two_fit import PackingPattern, plan_packing_patterns
from pointsmith.llm.corpus import text_or_empty
from pointsmith.llm.literals import broadcast_integers
from pointsmith.llm.tokenizing import TextEncoder, load_tokenizer
from pointsmith.llm.workers import broadcast_object
from pointsmith.operators.sizing import get_shuffle_partitions
from pointsmith.sources.scratch import materialize

_SALTS_PER_PARTITION = 8


class _SlotRange(NamedTuple):
    """The slots a packing pattern reserves for pieces of one length, assigned in rank order."""

    seat_length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns the key, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32); all other columns are dropped. A null or empty text yields
    one piece containing only ``end_id``. Rows with null or duplicate keys are also processed.
    """
    encoder = broadcast_object(
        docs.sparkSession, TextEncoder(load_tokenizer(tokenizer_path))
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.columns
            for chunk in arrays.iter_chunk_slices(texts):
                doc_indices, *piece_columns = _split_token_ids(
                    encoder.value.encode(texts[chunk]), capacity, end_id
                )
                columns = [keys[chunk].take(doc_indices), *piece_columns]
                yield pa.record_batch(columns, [key, "piece", "start", "length", "ids"])

    texts = docs.select(key, text_or_empty(text).alias(text))
    schema = (
        f"`{key}` {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return texts.mapInArrow(encode_and_split, schema)


def _split_token_ids(id_lists: pa.ListArray, capacity: int, end_id: int) -> tuple:
    offsets = arrays.list_offsets(id_lists)
    token_ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = arrays.segment_ids(piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - arrays.lengths_to_offsets(piece_counts)[doc_indices]
    )
    starts = piece_indices * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    piece_bytes = arrays.to_binary_array(token_ids, arrays.lengths_to_offsets(lengths))
    return doc_indices, piece_indices.astype(np.int32), starts, lengths, piece_bytes


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, key: str = "doc_id"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have the key, ``piece`` and ``length`` columns. Other columns pass through, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are ordered
    deterministically by a hash of their key and index. Pieces with a null or zero length are
    dropped; a length over ``capacity`` is an error. Empty input returns no rows.
    """
    non_empty = pieces.drop("sequence_id", "offset").filter(col("length") > 0)
    sort_key = xxhash64(key, "piece").alias("order")
    materialized = materialize(
        non_empty.select(struct("*").alias("row"), "length", sort_key), "pieces"
    )
    capped_length = least("length", lit(capacity + 1))
    histogram = dict(materialized.groupBy(capped_length).count().collect())
    plan = list(_allocate_slots(plan_packing_patterns(histogram, capacity)))
    slot_ranges = broadcast_integers(pieces.sparkSession, plan, *_SlotRange._fields)
    join_condition = expr(
        "length = seat_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(materialized, histogram)
        .join(slot_ranges, join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def _allocate_slots(patterns: Iterable[PackingPattern]) -> Iterator[_SlotRange]:
    allocated: Counter[int] = Counter()
    sequence_id = 0
    for length_counts, num_bins in patterns:
        offset = 0
        for length, count in length_counts.items():
            first_rank = allocated[length]
            allocated[length] += count * num_bins
            yield _SlotRange(
                length, first_rank, allocated[length], count, sequence_id, offset
            )
            offset += count * length
        sequence_id += num_bins


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based rank within each length, salting lengths in proportion to their counts."""
    target_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(pieces.sparkSession)
    rows_per_salt = sum(histogram.values()) // target_salts + 1
    salts_by_length = [
        histogram.get(n, 0) // rows_per_salt + 1
        for n in range(max(histogram, default=0) + 1)
    ]
    num_salts = from_json(lit(str(salts_by_length)), "array<int>")[
        col("length").cast("int")
    ]
    salted = pieces.withColumn("salt", pmod("order", num_salts))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    rank_offsets = counts.select(
        "length", "salt", (running_total - col("count")).alias("earlier")
    )
    rank_in_salt = row_number().over(
        Window.partitionBy("length", "salt").orderBy("order")
    )
    return salted.join(rank_offsets, ["length", "salt"]).withColumn(
        "rank", col("earlier") + rank_in_salt - 1
    )


def assemble_sequences(packed_pieces: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence: ``length``, ``ids``, and its pieces' ``keys`` and ``offsets``.

    The offsets are the document boundaries needed for an attention mask. Group size is bounded by
    the sequence capacity.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", col(key).alias("key"), "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.key").alias("keys"),
        col("parts.offset").alias("offsets"),
    )
