"""Words and word shingles of texts as 64-bit hashes, computed inside tasks."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

SHINGLE_WORDS = 5

WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
"""For bytes.translate: lower-cases A-Z and blanks whatever cannot be in a word."""


def word_hashes(words: list[bytes]) -> np.ndarray:
    return hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads hashes evenly over all 64 bits, without collisions."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of every ``width`` words in a row, by position; a shorter text is one shingle, an empty one has none."""
    if 0 < len(words) < width:
        return mixed(shingle_hashes(words, len(words)) + np.uint64(len(words)))
    hashes = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for at in range(width if len(hashes) else 0):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[at : at + len(hashes)]
    return mixed(hashes)
