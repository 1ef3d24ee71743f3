"""Vectorized word splitting and hashing. Words are offsets into one byte buffer, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Splitter = Callable[[pa.Array], "Words"]

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32
# The increment and the two multipliers of the SplitMix64 generator.
_ODD, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between the code points of ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE) | in_char_range(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits."""
    return in_char_range(data | np.uint8(0x20), "a", "z") | in_char_range(
        data, "0", "9"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which every input bit affects every output bit."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= _FIRST_MULTIPLIER
    bits ^= bits >> 27
    bits *= _SECOND_MULTIPLIER
    bits ^= bits >> 31
    return bits.view(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    offsets += np.arange(len(offsets))
    return offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one UTF-8 buffer. Text ``i`` and a trailing space span ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """Copy a string or binary Arrow array into a new batch. The array must not contain nulls."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, space
        )
        offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy()) + 1
        # Pad both ends so that a word's neighbouring bytes can be read without bounds checks.
        data = np.full(offsets[-1] + 8, SPACE, np.uint8)
        data[1 : offsets[-1]] = np.frombuffer(
            delimited.buffers()[2], np.uint8, offsets[-1] - 1
        )
        return cls(data, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            self.data
            + in_char_range(self.data, "A", "Z").view(np.uint8) * np.uint8(0x20),
            self.offsets,
        )

    def whole(self) -> Words:
        """Return each text as a single span."""
        return Words(self, self.offsets[:-1], self.offsets[1:] - 1)

    def words(self) -> Words:
        """Split the texts on whitespace."""
        return self.runs_of(~is_whitespace(self.data))

    def terms(self) -> Words:
        """Return the runs of ASCII alphanumeric and non-ASCII characters, with ASCII letters lowercased."""
        return self.lowered().runs_of(is_alphanumeric(self.data) | (self.data >= 0x80))

    def runs_of(self, mask: np.ndarray) -> Words:
        """Return the runs of bytes where ``mask`` is true. The mask must be false for spaces."""
        boundaries = np.flatnonzero(mask[1:] != mask[:-1])
        return Words(self, boundaries[::2] + 1, boundaries[1::2] + 1)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each ``[start, end)`` range."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


@dataclass(frozen=True)
class Words:
    """Sorted byte ranges into ``texts``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def firsts(self) -> np.ndarray:
        """The word offset at which each text starts, followed by the total word count."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, stable across processes."""
        lengths = self.lengths
        hashes = mix64(
            self._eight_bytes(self.starts, lengths) + lengths.view(np.uint64) * _ODD
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = self._eight_bytes(self.starts[pending] + offset, remaining_bytes)
            hashes[pending] = mix64(hashes[pending] ^ chunks.view(np.int64))
            pending = pending[remaining_bytes > 8]
        if len(pending):
            long_words = self.texts.slices(self.starts[pending], self.ends[pending])
            hashes[pending] = np.fromiter(
                map(xxhash.xxh3_64_intdigest, long_words), np.uint64
            ).view(np.int64)
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of each n-gram of ``size`` words that lies within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - size + 1, 0))

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` words in the batch, including those that cross text boundaries."""
        combined = np.zeros(max(len(self) - size + 1, 0), np.uint64)
        for shift in range(size):
            combined *= _ODD
            combined += self.hashes.view(np.uint64)[shift : shift + len(combined)]
        return mix64(combined)

    def shortened(self, max_bytes: int) -> Words:
        """Truncate each word to at most ``max_bytes`` bytes."""
        return Words(
            self.texts, self.starts, np.minimum(self.ends, self.starts + max_bytes)
        )

    def single_spaced(self) -> Words:
        """Copy whitespace-delimited words into a new batch holding only the words, each followed by one space."""
        is_space = is_whitespace(self.texts.data)
        keep_mask = np.concatenate([[True], ~(is_space[1:] & is_space[:-1])])
        data = np.concatenate([self.texts.data[keep_mask], np.full(8, SPACE, np.uint8)])
        starts = lengths_to_offsets(self.lengths + 1) + 1
        data[starts[1:] - 1] = SPACE
        return Words(TextBatch(data, starts[self.firsts]), starts[:-1], starts[1:] - 1)

    def _eight_bytes(
        self, starts: np.ndarray, available_bytes: np.ndarray
    ) -> np.ndarray:
        data = self.texts.data
        unaligned_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        return unaligned_view[starts] & _LOW_BYTE_MASKS.take(
            available_bytes, mode="clip"
        )
