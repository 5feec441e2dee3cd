"""Select the subset of suffixes that must be sorted to find every repeated byte window.

A window's anchor is the start of its n-gram with the smallest hash (a minimizer; Roberts et al., 2004). It
depends only on the window's bytes, so identical windows have their anchors at the same offset, and sorting only
the suffixes that start at anchors misses no duplicates. Consecutive windows usually share an anchor.
"""

from collections.abc import Iterator

import numpy as np

from lapwright.llm.arrays import sliding_uint64, find_run_offsets, splitmix64

# An anchor covers the windows that start between `least` and `most` bytes before its `position`. The high bits of
# `mark` are a fingerprint of its n-gram, and the low bits are a fingerprint of the surrounding bytes.
ANCHOR_DTYPE = np.dtype(
    [("position", "i8"), ("least", "i8"), ("most", "i8"), ("mark", "u8")]
)
CONTEXT_BITS = np.uint64(16)

_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def get_ngram_size(window_size: int) -> int:
    """Return the largest power of two that is at most a third of the window size, with a minimum of 8."""
    return max(8, 1 << (window_size // 3).bit_length() - 1)


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[np.ndarray]:
    """Yield the anchors of concatenated texts, one chunk at a time. Every window within a text has exactly one."""
    max_offset = window_size - get_ngram_size(window_size)
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        hashes = _hash_ngrams(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_size - 1],
            get_ngram_size(window_size),
        )
        minimizers = _sliding_minimum(
            hashes * _HASH_MULTIPLIER & ~_POSITION_MASK
            | np.arange(len(hashes), dtype=np.uint64),
            max_offset + 1,
        )
        run_offsets = find_run_offsets(minimizers)
        positions = (minimizers[run_offsets[:-1]] & _POSITION_MASK).astype(np.int64)

        text_end_idx = np.searchsorted(offsets, chunk_start + positions, "right")
        first = np.maximum(run_offsets[:-1], offsets[text_end_idx - 1] - chunk_start)
        last = np.minimum(
            run_offsets[1:] - 1, offsets[text_end_idx] - window_size - chunk_start
        )
        positions, first, last = (
            values[first <= last] for values in (positions, first, last)
        )

        context_hashes = np.zeros(len(positions), np.uint64)
        for shift in range(0, window_size + max_offset, get_ngram_size(window_size)):
            context_hashes = (
                context_hashes * _HASH_MULTIPLIER
                + hashes[np.minimum(first + shift, last + max_offset)]
            )
        anchors = np.empty(len(positions), ANCHOR_DTYPE)
        anchors["position"], anchors["least"], anchors["most"] = (
            chunk_start + positions,
            positions - last,
            positions - first,
        )
        anchors["mark"] = splitmix64(hashes[positions]) << CONTEXT_BITS | splitmix64(
            context_hashes
        ) >> (np.uint64(64) - CONTEXT_BITS)
        yield anchors


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = sliding_uint64(data)[:-7] * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    span = 8
    while span < ngram_size:
        hashes = (
            hashes[:-span] * np.uint64(pow(int(_HASH_MULTIPLIER), span // 8, 1 << 64))
            + hashes[span:]
        )
        span *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
