"""Represent text batches as flat arrays with offsets for vectorized byte and word operations."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len(texts) + 1`` offsets, treating nulls as empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, byte_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(byte_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the lengths, with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the list offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.fill_null(lists.value_lengths(), 0).to_numpy()
    )


def iter_lists(lists: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over numeric lists as NumPy arrays."""
    values, offsets = flatten_lists(lists)
    numpy_values = values.to_numpy()
    return (numpy_values[start:end] for start, end in pairwise(offsets.tolist()))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and per-text offsets."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word).cast(pa.binary()),
        lengths_to_offsets(is_word)[offsets],
    )


def iter_slice_bounds(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split all items into ``(start, end)`` slices of about ``target_size`` plus one item."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])
