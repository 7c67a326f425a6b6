"""Vectorized word tokenization of text batches into flat arrays, without allocating Python strings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is `data[starts[i]:ends[i]]`. Text t starts at byte `offsets[t]` and word `first[t]`."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Lowercase A-Z and split on ASCII whitespace. In `data`, each word is followed by a single space."""
        data, offsets = _to_terminated_buffer(pc.ascii_lower(texts))
        is_space = (data == 32) | (data - 9 < 5)
        is_extra_space = is_space & np.r_[True, is_space[:-1]]
        data = np.where(is_space, 32, data)[~is_extra_space]
        return cls._marked(
            data,
            offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
            data != 32,
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and split on whitespace and punctuation."""
        data, offsets = _to_terminated_buffer(pc.utf8_lower(texts))
        word_mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 128)
        lead_offsets = np.flatnonzero(data >= 0xC2)
        prefixes = data[lead_offsets].astype(np.uint16) << 8 | data[lead_offsets + 1]
        # Match UTF-8 prefixes of the symbols U+0080 to U+00BF and the punctuation U+2000 to U+207F and U+3000 to U+303F.
        for width, is_separator in (
            (2, prefixes < 0xC300),
            (3, np.isin(prefixes, (0xE280, 0xE281, 0xE380))),
        ):
            word_mask[lead_offsets[is_separator, None] + np.arange(width)] = False
        return cls._marked(data, offsets, word_mask)

    @classmethod
    def _marked(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def characters(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges `[first, end)` to zero-based start and end code point offsets within their texts."""
        byte_offsets = np.stack(
            [self.offsets[self.text_of(first)], self.starts[first], self.ends[end - 1]]
        )
        text_start, start, stop = byte_offsets - np.searchsorted(
            np.flatnonzero(self.data >> 6 == 2), byte_offsets
        )
        return start - text_start, stop - text_start

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = np.clip(self.ends - self.starts, 1, max_bytes)
        n_blocks = (lengths + 7) >> 3
        word, block = ragged_indices(n_blocks)
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1
        )
        blocks = (
            uint64_view[self.starts[word] + 8 * block]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - 8 * block, 8)]
        )
        prefix_sums = np.cumsum(
            _mix(blocks + (block + 1).view(np.uint64) * _GOLDEN_RATIO)
        )
        return np.diff(prefix_sums[np.cumsum(n_blocks) - 1], prepend=np.uint64(0))

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Hash the `size`-word shingle starting at each word. Shingles near the end of a text extend into the next."""
        word_hashes = self.hashes()
        shingles = word_hashes
        for shift in range(1, size):
            shingles = shingles * _GOLDEN_RATIO + np.roll(word_hashes, -shift)
        return _mix(shingles)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `(i, j)` with `0 <= j < lengths[i]`, in row-major order."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices],
    )


def hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits."""
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of 64 bits into hashes; the inverse of `hash_bits`."""
    return np.packbits(bits).view(np.uint64)


class HashTable:
    """A lookup table keyed by distinct 64-bit hashes. A bitmap filter rejects most missing keys without a search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order]
        self._used = np.zeros(16 << len(hashes).bit_length(), bool)
        self._used[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._used) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` present in the table, and their values."""
        candidates = np.flatnonzero(self._used[self._slots(hashes)])
        positions = np.searchsorted(self._hashes, hashes[candidates], "right") - 1
        found = self._hashes[positions] == hashes[candidates]
        return candidates[found], self._values[positions[found]]


def _to_terminated_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of all texts, each terminated by a space, and their boundary offsets."""
    joined = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
