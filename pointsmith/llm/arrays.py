"""Whole-array helpers for the lists, strings and hashes that tasks work on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working memory is a multiple of the text at hand, so batches are worked off in portions.
CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers in each run. Unsigned 64-bit values wrap around."""
    totals = np.insert(np.cumsum(values), 0, 0)
    return np.diff(totals[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The offsets of lists within their flattened values. A null list is empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each run of ``data``, without copying them."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * data.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of strings or binaries, none of them null, and their offsets."""
    wide = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def dictionary_encode_lists(lists: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """The lists with each element as an index, and the distinct elements that those refer to."""
    coded = pc.dictionary_encode(lists.flatten())
    return to_list_array(coded.indices, list_offsets(lists)), coded.dictionary


def substitute(lists: pa.ListArray, table: pa.ListArray) -> pa.ListArray:
    """Replace each index in ``lists`` by all elements of that list of ``table``."""
    found = table.take(lists.flatten())
    return to_list_array(found.flatten(), list_offsets(found)[list_offsets(lists)])


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive slices of whole texts, each of about :data:`PORTION_BYTES`."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy(zero_copy_only=False))[
        :-1
    ]
    cuts = np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1
    return (
        slice(first, end) for first, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def map_in_chunks(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Apply a function that gives one value per text, a portion at a time."""
    return pa.concat_arrays(
        [function(texts[portion]) for portion in iter_chunk_slices(texts)]
    )


def to_python_list(strings: pa.Array) -> list:
    """Strings or binaries as Python objects, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes, the same in every process."""
    values = to_python_list(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Permute the unsigned 64-bit numbers so that every bit depends on all others."""
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
