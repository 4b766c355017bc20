"""Hashed words and word shingles of texts, for use inside Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_CACHE_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of words, remembered while a task runs; emptied when it holds half a million."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the text's words: A-Z lower-cased, split at ASCII white space. Null has none."""
        words = text.encode().lower().split() if text else []
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; a shorter text that has words is one run."""
    size = min(size, len(words))
    if size == 0:
        return words
    count = len(words) - size + 1
    out = words[:count].copy()
    for step in range(1, size):
        out = mix(out * _MIX + words[step : step + count])
    return mix(out + np.uint64(size))
