"""Word shingling and Jaccard similarity."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def hash_sequences(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash per sequence, where ``columns[i]`` holds the i-th 64-bit value of every sequence."""
    hashes = np.uint64(len(columns))
    for values in columns:
        hashes = (hashes ^ values) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(31)
    return hashes


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingles of ``words`` words have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size forms a single
    shingle, and a text without words has none.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = np.sort(hash_sequences(self._places(word_hashes)))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def holds(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether two texts meet the threshold, comparing their full shingle sets without hashing."""
        left, right = (
            set(zip(*self._places(text.lower().split())))
            for text in (left_text, right_text)
        )
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _places(self, words: Sequence) -> list[Sequence]:
        width = min(self.words, len(words))
        return [
            words[offset : len(words) - width + 1 + offset] for offset in range(width)
        ]
