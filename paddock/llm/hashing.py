"""64-bit hashes of words and of runs of consecutive words.

Words are what ASCII white space separates, as ``bytes.split`` does. Used
inside tasks; equal word sequences have equal hashes on every executor.
"""

from __future__ import annotations

import numpy as np
import xxhash

KNOWN_WORDS = 150_000  # bounds the memory of a task's word cache


class WordHashes(dict):
    """Word (bytes) to its 64-bit hash, computed once per task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes, in order."""
    n = max(0, len(words) - width + 1)
    out = np.full(n, 0x243F6A8885A308D3, dtype=np.uint64)
    for k in range(width):
        out ^= words[k:k + n]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out
