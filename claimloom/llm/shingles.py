"""Hash word shingles to 56 bits and find the shingles shared by multiple texts."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimloom.llm.runtime import Batches, choose_group_count
from claimloom.llm.texts import (
    flatten_bytes,
    split_words,
    list_array,
    lengths_to_offsets,
    iter_slice_bounds,
)

SHINGLE_BITS = 56

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_BUCKET, _MAX_BUCKET = 50_000, 1_000_000
# Splitting and hashing words uses many times the input size in memory, so process texts in slices.
_BYTES_PER_SLICE = 2**20


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of hashes and text indices.

    A text with fewer than ``width`` words yields one shingle. A text with no words yields none.
    """
    shingles = [np.empty(0, np.int64)]
    text_indices = [np.empty(0, np.int64)]
    for start, end in iter_slice_bounds(flatten_bytes(texts)[1], _BYTES_PER_SLICE):
        slice_shingles, slice_text_indices = _shingle_slice(texts[start:end], width)
        shingles.append(slice_shingles)
        text_indices.append(slice_text_indices + start)
    return np.concatenate(shingles), np.concatenate(text_indices)


def _shingle_slice(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    lengths = np.diff(offsets)
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    pad_offsets = np.arange(len(lengths)) * width
    padded = np.zeros(len(words) + (len(lengths) + 1) * width, np.uint64)
    padded[np.arange(len(words)) + np.repeat(pad_offsets, lengths)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes ^= hashes >> np.uint64(29)
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER

    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    bounds = lengths_to_offsets(counts)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = (
        np.arange(len(text_indices))
        + (offsets[:-1] + pad_offsets - bounds[:-1])[text_indices]
    )
    shingles = (hashes[starts] >> np.uint64(64 - SHINGLE_BITS)).view(np.int64)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = (np.diff(shingles, prepend=-1) != 0) | (
        np.diff(text_indices, prepend=-1) != 0
    )
    return shingles[is_first], text_indices[is_first]


def shingle_count(text: Column | str, width: int) -> Column:
    """Return the number of distinct shingles in a text."""

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(shingle_sets(texts, width)[1], minlength=len(texts))
        )

    return arrow_udf(count_shingles, "long")(text)


def shared_shingles(texts_df: DataFrame, width: int) -> DataFrame:
    """Return ``(node, shingle)`` rows for shingles that occur in more than one text.

    Most shingles occur once. They are shuffled only here, packed in arrays, into buckets of
    bounded size. Each batch sends one occurrence of a shingle to that shingle's bucket, flagged
    if the batch contains duplicates. The duplicates are bucketed by node instead, so frequent
    shingles do not cause skew.

    ``texts_df`` has the columns ``(node, text, size)``. It must be materialized so that a retried
    task sees the same batches.
    """
    total_shingles = texts_df.agg(F.sum("size")).first()[0] or 0
    buckets = choose_group_count(
        texts_df.sparkSession, total_shingles, _MIN_BUCKET, _MAX_BUCKET
    )
    bucketed_df = texts_df.select("node", "text").mapInArrow(
        partial(_bucket_shingles, width=width, buckets=buckets),
        "bucket long, nodes array<long>, entries array<long>",
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        _filter_shared_shingles, "node long, shingle long"
    )


def _bucket_shingles(batches: Batches, width: int, buckets: int) -> Batches:
    """Pack shingles by bucket, appending a low bit that flags those shared within the batch."""
    for batch in batches:
        shingles, text_indices = shingle_sets(batch["text"], width)
        nodes = batch["node"].to_numpy()[text_indices]
        is_duplicate, is_shared = _duplicate_masks(shingles)
        node_hashes = (nodes.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)).view(
            np.int64
        )
        bucket_ids = np.where(is_duplicate, node_hashes, shingles) % buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        bucket_ids = bucket_ids[order]
        bounds = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=buckets))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bounds[:-1]],
                "nodes": list_array(nodes[order], bounds),
                "entries": list_array((shingles << 1 | is_shared)[order], bounds),
            }
        )


def _filter_shared_shingles(bucket: pa.Table) -> pa.Table:
    nodes, entries = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("nodes", "entries")
    )
    shingles = entries >> 1
    is_shared = _duplicate_masks(shingles)[1] | (entries & 1 == 1)
    return pa.table({"node": nodes[is_shared], "shingle": shingles[is_shared]})


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicated values: all but one occurrence, and every occurrence."""
    order = np.argsort(values)
    match_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[match_indices + 1]] = True
    is_shared = is_duplicate.copy()
    is_shared[order[match_indices]] = True
    return is_duplicate, is_shared
