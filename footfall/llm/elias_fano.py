"""Elias-Fano encoding of non-decreasing integer sequences (Vigna, *Quasi-Succinct Indices*, 2013).

For n values up to u, the low log2(u / n) bits of each are stored verbatim. The high bits are stored in a single bit
vector, where value i sets bit ``high + i``. This takes about 2 + log2(u / n) bits per value. Random access uses
*select*, which locates the i-th set bit by scanning from the nearest preceding sampled position.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from footfall.tasks import register_pickle_by_value

SAMPLE_STEP = 256
HEADER_FORMAT = (
    "<IIB"  # value count, 64-bit words in the high vector, low bits per value
)


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2**30 unsigned 64-bit integers."""
        values, count = np.asarray(values, np.uint64), len(values)
        if count >= 1 << 30 or (values[1:] < values[:-1]).any():
            raise ValueError(
                "Elias-Fano coding needs fewer than 2**30 numbers in non-decreasing order"
            )
        max_value = int(values[-1]) if count else 0
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low = np.zeros((count, low_bits), np.uint8)
        for bit in range(low_bits):
            low[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
        bit_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            count
        )
        high = np.zeros((((max_value >> low_bits) + count) // 64 + 1) * 64, np.uint8)
        high[bit_positions] = 1
        packed_low, packed_high = (
            np.packbits(bits, bitorder="little") for bits in (low, high)
        )
        return cls(
            count,
            low_bits,
            packed_low,
            packed_high.view("<u8"),
            bit_positions[::SAMPLE_STEP].astype("<u4"),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"Only {self.count} numbers are stored")
        values = (self._set_bits(indices) - indices).astype(np.uint64) << np.uint64(
            self.low_bits
        )
        for bit in range(self.low_bits):
            offsets = indices * self.low_bits + bit
            values |= ((self.low[offsets >> 3] >> (offsets & 7)) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def count_below(self, value: int) -> int:
        """Count the stored values strictly less than ``value``."""
        low, high = 0, self.count
        while low < high:
            middle = (low + high) // 2
            low, high = (
                (middle + 1, high)
                if int(self.select([middle])[0]) < value
                else (low, middle)
            )
        return low

    def _set_bits(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the i-th set bit in the high vector for each i in ``indices``."""
        sample_positions = self.samples[indices // SAMPLE_STEP].astype(np.int64)
        to_skip = indices % SAMPLE_STEP
        word_index = sample_positions >> 6
        shift = (sample_positions & 63).astype(np.uint64)
        word = self.high[word_index] >> shift << shift
        while len(pending := np.flatnonzero(np.bitwise_count(word) <= to_skip)):
            to_skip[pending] -= np.bitwise_count(word[pending])
            word_index[pending] += 1
            word[pending] = self.high[word_index[pending]]
        bits = np.unpackbits(
            word.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return word_index * 64 + (
            bits.cumsum(axis=1, dtype=np.uint8) <= to_skip[:, None]
        ).sum(axis=1)

    def to_bytes(self) -> bytes:
        header = struct.pack(HEADER_FORMAT, self.count, len(self.high), self.low_bits)
        return (
            header + self.high.tobytes() + self.samples.tobytes() + self.low.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, num_words, low_bits = struct.unpack_from(HEADER_FORMAT, data)
        body = data[struct.calcsize(HEADER_FORMAT) :]
        high = np.frombuffer(body, "<u8", num_words)
        samples = np.frombuffer(body, "<u4", -(-count // SAMPLE_STEP), high.nbytes)
        return cls(
            count,
            low_bits,
            np.frombuffer(body[high.nbytes + samples.nbytes :], np.uint8),
            high,
            samples,
        )


register_pickle_by_value(__name__)
