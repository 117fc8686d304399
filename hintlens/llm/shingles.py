"""Computes 64-bit hashes of words and word shingles, one batch of texts at a time."""

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from hintlens.llm.batches import lengths_to_offsets, concat_ranges

SHINGLE_WORDS = 5

# 2**64 divided by the golden ratio, the usual multiplier for hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The result is indexed by start position."""
    hashes = np.full(max(len(values) - width + 1, 0), width, np.uint64) * MULTIPLIER
    for offset in range(width):
        hashes ^= values[offset : offset + len(hashes)]
        hashes *= MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


class Words(NamedTuple):
    """The flattened words of a batch of texts, with the word count of each text."""

    words: list[bytes]
    counts: np.ndarray

    @classmethod
    def split(cls, texts: Iterable[bytes]) -> "Words":
        """Lowercase A-Z and split on ASCII whitespace."""
        by_text = [text.lower().split() for text in texts]
        return cls(
            list(chain.from_iterable(by_text)), np.fromiter(map(len, by_text), np.int64)
        )

    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.words), np.uint64, len(self.words)
        )

    def lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self.words), np.int64, len(self.words))

    def shingle_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each shingle contained in one text, and the count per text."""
        shingle_counts = np.maximum(self.counts - width + 1, 0)
        return (
            concat_ranges(lengths_to_offsets(self.counts)[:-1], shingle_counts),
            shingle_counts,
        )


def shingle_sets(texts: Iterable[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = Words.split(texts)
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    sets = []
    for start, count in zip(
        lengths_to_offsets(words.counts).tolist(), words.counts.tolist()
    ):
        if count < width:
            sets.append(window_hashes(hashes[start : start + count], max(count, 1)))
        else:
            sorted_shingles = np.sort(shingles[start : start + count - width + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return sets
