"""Byte-level BPE encoding and decoding using a table of merge ranks.

Each pre-token is stored as a linked list of bytes. Candidate merges are queued in one bucket per
rank, and a hierarchical bitmap finds the lowest non-empty bucket in a few steps. Merges never
rescan the list, so a million-byte pre-token costs about as much per byte as a short word.
"""

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from claimloom.llm.runtime import prepare_workers
from claimloom.llm.segments import SegmentEncoder
from claimloom.llm.texts import binary_array, flatten_bytes, flatten_lists

# The pre-tokenization pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRE_TOKEN = regex.compile(SPLIT_PATTERN)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteLevelBpe:
    """Column functions backed by a broadcast vocabulary. A token's ID is its rank.

    All functions are row-wise and need no shuffle. Nulls are treated as empty strings or lists,
    and special token names are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        prepare_workers(spark)
        self._codec = spark.sparkContext.broadcast(Codec(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs."""
        codec = self._codec
        return arrow_udf(lambda texts: codec.value.encode(texts), "array<int>")(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to bytes. An out-of-vocabulary ID fails the job."""
        codec = self._codec
        return arrow_udf(lambda id_lists: codec.value.decode(id_lists), "binary")(
            token_ids
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a text's ``token_ids`` and their ``decoded`` bytes in a single UDF call."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            fields = [ids, codec.value.decode(ids)]
            # Workers are reused across tasks and would otherwise retain this memory in later jobs.
            pa.default_memory_pool().release_unused()
            return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

        return arrow_udf(encode_and_decode, "token_ids array<int>, decoded binary")(
            text
        )


class RankQueue:
    """Priority queue of positions, ordered by lowest rank and then by leftmost position.

    Each bit in the first bitmap level marks a non-empty bucket. Each bit in a higher level marks
    a non-zero 64-bit word in the level below.
    """

    def __init__(self, num_ranks: int) -> None:
        self._buckets: dict[int, list[int]] = defaultdict(list)
        self._levels = [[0] * -(-num_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def push(self, rank: int, position: int) -> None:
        """Add a position to the bucket for ``rank``."""
        heappush(self._buckets[rank], position)
        bit = rank
        for words in self._levels:
            old_word = words[bit >> 6]
            words[bit >> 6] = old_word | 1 << (bit & 63)
            if old_word:
                return
            bit >>= 6

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop ``(rank, position)`` pairs until empty, including any pushed during iteration."""
        buckets = self._buckets
        levels = self._levels
        levels_top_down = self._levels[::-1]
        while levels_top_down[0][0]:
            rank = 0
            for words in levels_top_down:
                word = words[rank]
                rank = (rank << 6) + (word & -word).bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                bit = rank
                for words in levels:
                    words[bit >> 6] = remaining_bits = words[bit >> 6] ^ 1 << (bit & 63)
                    if remaining_bits:
                        break
                    bit >>= 6
            yield rank, position


class Codec(SegmentEncoder):
    """BPE encoder and decoder for a task's Arrow batches."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("The ranks must count from 0 without a gap")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte needs a rank")
        self._ranks = ranks
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.large_binary())
        self._queue = RankQueue(len(ranks))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids, list_offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_bytes(self._tokens.take(ids))
        return binary_array(data, byte_offsets[list_offsets]).cast(pa.binary())

    def encode_segments(self, segments: pa.Array) -> pa.LargeBinaryArray:
        """Pre-tokenize segments and apply BPE merges. Invalid UTF-8 bytes are preserved."""
        ids, offsets = array("i"), [0]
        for segment in segments.to_numpy(zero_copy_only=False):
            for pre_token in _PRE_TOKEN.findall(
                segment.decode("utf-8", "surrogateescape")
            ):
                ids.extend(self.merge(pre_token.encode("utf-8", "surrogateescape")))
            offsets.append(len(ids))
        return binary_array(np.array(ids), 4 * np.array(offsets))

    def merge(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token IDs."""
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(pre_token)
        if pre_token in self._ranks:
            return [self._ranks[pre_token]]
        ids: list[int | None] = [self._byte_ids[byte] for byte in pre_token]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        # Merge rank of each token with its successor. Queue entries with any other rank are stale.
        pair_ranks = [
            get_rank(pre_token[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, start)
        for rank, start in self._queue.drain():
            if pair_ranks[start] != rank:
                continue
            removed_pos = next_pos[start]
            left = prev_pos[start]
            right = next_pos[removed_pos]
            ids[start], next_pos[start], prev_pos[right] = rank, right, start
            ids[removed_pos] = pair_ranks[removed_pos] = pair_ranks[start] = None
            if left >= 0:
                pair_ranks[left] = rank = get_rank(pre_token[left:right])
                if rank is not None:
                    push(rank, left)
            if right < size:
                pair_ranks[start] = rank = get_rank(pre_token[start : next_pos[right]])
                if rank is not None:
                    push(rank, start)
        return [token_id for token_id in ids if token_id is not None]
