"""Elias-Fano coding: ``n`` sorted integers below ``u`` take about ``2 + log2(u / n)`` bits each.

The low bits of the values are packed contiguously. Value ``i`` with high bits ``h`` sets bit
``h + i`` of a bit vector, so a select query (finding the ``i``-th set bit) recovers the high bits.
A rank directory stores the number of set bits before each block, so only one block is searched.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Header fields: first value, number of values, number of blocks, and low bits per value.
_HEADER = struct.Struct("<qIIB")
_BLOCK_BYTES = 64

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BYTE_BITS.sum(axis=1, dtype=np.uint8)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """A non-empty, non-decreasing sequence of 64-bit integers with random access."""

    first: int
    size: int
    low_width: int
    low: np.ndarray
    blocks: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, sorted array of integers."""
        values = np.asarray(values, np.int64)
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError("Expected at least one value, in ascending order")
        offsets = (values - values[0]).view(np.uint64)
        low_width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        offset_bytes = offsets.astype("<u8").view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(offset_bytes, axis=1, bitorder="little")[:, :low_width]
        set_positions = (offsets >> np.uint64(low_width)).view(np.int64) + np.arange(
            len(values)
        )
        bit_vector = np.zeros(
            (set_positions[-1] // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES), bool
        )
        bit_vector.flat[set_positions] = True
        directory = np.searchsorted(
            set_positions, np.arange(len(bit_vector)) * 8 * _BLOCK_BYTES
        ).astype("<u4")
        low = np.packbits(low_bits, bitorder="little")
        blocks = np.packbits(bit_vector, axis=1, bitorder="little")
        return cls(int(values[0]), len(values), low_width, low, blocks, directory)

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize one sequence written by ``to_bytes``, without reading past its end."""
        first, size, num_blocks, low_width = _HEADER.unpack(stream.read(_HEADER.size))
        low = np.frombuffer(stream.read(-(-size * low_width // 8)), np.uint8)
        blocks = np.frombuffer(
            stream.read(num_blocks * _BLOCK_BYTES), np.uint8
        ).reshape(num_blocks, -1)
        directory = np.frombuffer(stream.read(4 * num_blocks), "<u4", num_blocks)
        return cls(first, size, low_width, low, blocks, directory)

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, bit vector and rank directory, all little-endian."""
        header = _HEADER.pack(self.first, self.size, len(self.blocks), self.low_width)
        return (
            header
            + self.low.tobytes()
            + self.blocks.tobytes()
            + self.directory.tobytes()
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"The sequence has {self.size} values")
        values = (self._select(indices) - indices) << self.low_width
        for bit in range(self.low_width):
            bit_offset = indices * self.low_width + bit
            values |= (self.low[bit_offset >> 3] >> (bit_offset & 7) & 1) << bit
        return values + self.first

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.directory, ranks, "right") - 1
        rank_in_block = ranks - self.directory[block]
        row = np.arange(len(ranks))
        cumulative_popcount = np.cumsum(
            _BYTE_POPCOUNT[self.blocks[block]], axis=1, dtype=np.int16
        )
        byte_offset = (cumulative_popcount <= rank_in_block[:, None]).sum(axis=1)
        byte = self.blocks[block, byte_offset]
        rank_in_byte = (
            rank_in_block - cumulative_popcount[row, byte_offset] + _BYTE_POPCOUNT[byte]
        )
        return (block * _BLOCK_BYTES + byte_offset) * 8 + _SELECT_IN_BYTE[
            byte, rank_in_byte
        ]
