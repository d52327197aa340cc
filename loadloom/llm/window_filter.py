"""A Bloom filter of word n-grams, used to skip texts that contain none of them.

There are no false negatives: a text containing an indexed n-gram always passes. An undersized filter produces
more false positives, which slows the downstream exact search but does not change its results.
"""

from collections.abc import Collection, Iterator, Sequence
from itertools import chain

import numpy as np
import xxhash

MIN_BYTES, MAX_BYTES = 1 << 10, 128 << 20
NUM_PROBES = 12
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Texts = Sequence[Sequence[bytes]]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 32)) * _MULTIPLIER


def _hash_windows(
    texts: Texts, lengths: Collection[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the hashes of all word n-grams of that length and the indices of their source texts."""
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, chain.from_iterable(texts)), np.uint64
    )
    text_idx = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64))
    hashes = np.zeros_like(word_hashes)
    for length in range(1, max(lengths, default=0) + 1):
        end_text_idx = text_idx[length - 1 :]
        hashes = _mix_hashes(hashes[: len(end_text_idx)]) + word_hashes[length - 1 :]
        if length in lengths:
            is_same_text = text_idx[: len(end_text_idx)] == end_text_idx
            yield hashes[is_same_text], end_text_idx[is_same_text]


class WindowFilter:
    """Bloom filter for n-grams of multiple lengths, using ``size`` bytes, capped at :data:`MAX_BYTES`.

    When ``size`` matches the byte size of the added texts, the false positive rate per n-gram is below 1e-6.
    """

    def __init__(self, size: int):
        self.bits = np.zeros(min(max(size, MIN_BYTES), MAX_BYTES), np.uint8)
        self.lengths: set[int] = set()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 16) % len(self.bits), (1 << (hashes >> 61)).astype(np.uint8)

    def add(self, texts: Texts, length: int) -> None:
        """Add every n-gram of ``length`` words in the texts to the filter."""
        self.lengths.add(length)
        for hashes, _ in _hash_windows(texts, [length]):
            for _ in range(NUM_PROBES):
                hashes = _mix_hashes(hashes)
                np.bitwise_or.at(self.bits, *self._places(hashes))

    def passes(self, texts: Texts) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an indexed n-gram."""
        is_candidate = np.zeros(len(texts), bool)
        for hashes, text_idx in _hash_windows(texts, self.lengths):
            for _ in range(NUM_PROBES):
                hashes = _mix_hashes(hashes)
                byte_offsets, bit_masks = self._places(hashes)
                is_set = self.bits[byte_offsets] & bit_masks != 0
                hashes = hashes[is_set]
                text_idx = text_idx[is_set]
            is_candidate[text_idx] = True
        return is_candidate
