"""Split text into words on ASCII whitespace, hash the words, and build word shingles."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lapwright.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    concat_ranges,
    splitmix64,
)

WHITE_SPACE = r"\x20\x09-\x0D"
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class HashedWords:
    """The byte offset, byte length and hash of each word in a batch, plus the word offsets that delimit each text."""

    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and byte length of each word in a buffer of concatenated texts."""
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 4)
    is_continuation = is_word_byte[:-1] & is_word_byte[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~is_continuation)
    return starts, np.flatnonzero(is_word_byte[:-1] & ~is_continuation) - starts


def hash_words(data: np.ndarray, offsets: np.ndarray) -> HashedWords:
    """Find and hash the words in a buffer of concatenated texts, ignoring ASCII case."""
    starts, sizes = find_words(data, offsets)
    # Hash each word in 8-byte blocks. Each block is mixed on its own, then with the word's remaining byte count.
    lowercased = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    block_counts = (sizes + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining_bytes = (np.repeat(sizes, block_counts) - block_offsets).astype(np.uint64)
    blocks = sliding_uint64(lowercased)[np.repeat(starts, block_counts) + block_offsets]
    blocks <<= np.uint64(64) - np.uint64(8) * np.minimum(remaining_bytes, np.uint64(8))
    hashes = np.add.reduceat(
        splitmix64(splitmix64(blocks) ^ remaining_bytes * _HASH_MULTIPLIER),
        sizes_to_offsets(block_counts)[:-1],
    )
    return HashedWords(
        starts, sizes, splitmix64(hashes), np.searchsorted(starts, offsets)
    )


def build_shingle_sets(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, and the offsets of each set.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(word_counts))
    padded_hashes = np.zeros(
        len(words.hashes) + width * (len(word_counts) + 1), np.uint64
    )
    padded_hashes[concat_ranges(starts, word_counts)] = words.hashes
    rolling_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
    for position in range(width):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER
            + padded_hashes[position : position + len(rolling_hashes)]
        )

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = splitmix64(rolling_hashes[concat_ranges(starts, shingle_counts)]).view(
        np.int64
    )
    offsets = sizes_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        sizes_to_offsets(is_first_occurrence[:-1])[offsets],
    )
