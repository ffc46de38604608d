"""Hashes of words and of runs of words as arrays of unsigned 64-bit numbers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class WordHashes(dict):
    """Hash of each word, remembered between texts; forgets all words when it holds ``limit``."""

    def __init__(self, seed: int = 0, limit: int = 1_000_000):
        super().__init__()
        self.seed, self.limit = seed, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word, self.seed)
        return value

    def array(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words; a single word's hash is the word's own."""
    n = len(words) - width + 1
    if width == 1 or n <= 0:
        return words[:max(n, 0)]
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    total = words[:n] * factors[0]
    for k in range(1, width):
        total += words[k:k + n] * factors[k]
    return mix(total)
