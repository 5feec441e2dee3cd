"""Split texts into passages and extract byte frequency and word repetition features."""

import numpy as np

from lapwright.llm import arrays
from lapwright.llm.words import hash_words

PASSAGE_BYTES = 512
# Minimum denominators for frequencies, so that a single full stop in a very short text doesn't get an inflated value.
_FEWEST_BYTES, _FEWEST_WORDS = 128, 20
_MAX_WORD_LENGTH = 24
_REPEAT_DISTANCES = (1, 2, 3)
_REPEAT_NGRAM_SIZES = (1, 2, 4)
NUM_FEATURES = (
    256 + _MAX_WORD_LENGTH + len(_REPEAT_DISTANCES) + len(_REPEAT_NGRAM_SIZES) + 1
)


def split_passages(text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages. Returns the passages' byte offsets and the texts' offsets into the passages.

    An empty text produces one empty passage.
    """
    text_sizes = np.diff(text_offsets)
    passage_counts = np.maximum(-(-text_sizes // PASSAGE_BYTES), 1)
    bag_offsets = arrays.sizes_to_offsets(passage_counts)
    text_ids = arrays.offsets_to_group_ids(bag_offsets)
    return (
        np.append(
            text_offsets[text_ids]
            + arrays.concat_ranges(0, passage_counts)
            * text_sizes[text_ids]
            // passage_counts[text_ids],
            text_offsets[-1],
        ),
        bag_offsets,
    )


def extract_passage_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` features for each passage of ``data`` delimited by ``offsets``.

    The features are the square roots of: byte frequencies, word length frequencies, the fractions of words repeated
    at short distances, the fractions of duplicate word n-grams, and the passage length relative to ``PASSAGE_BYTES``.
    """
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    num_passages = len(offsets) - 1
    passage_sizes = np.diff(offsets)
    words = hash_words(data, offsets)
    passage_ids = arrays.offsets_to_group_ids(words.bounds)

    def build_histograms(
        group_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            group_ids * num_bins + values, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    word_counts = [
        build_histograms(
            passage_ids, np.minimum(words.sizes, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH
        )
    ]
    for distance in _REPEAT_DISTANCES:
        is_repeat = (words.hashes[distance:] == words.hashes[:-distance]) & (
            passage_ids[distance:] == passage_ids[:-distance]
        )
        word_counts.append(
            np.bincount(passage_ids[distance:][is_repeat], minlength=num_passages)
        )
    for ngram_size in _REPEAT_NGRAM_SIZES:
        starts = np.flatnonzero(
            passage_ids[ngram_size - 1 :]
            == passage_ids[: max(len(passage_ids) - ngram_size + 1, 0)]
        )
        ngram_hashes = sum(
            words.hashes[starts + i] * np.uint64(2 * i + 1) for i in range(ngram_size)
        )
        keys = np.sort(
            passage_ids[starts] << 32 | (ngram_hashes >> np.uint64(32)).astype(np.int64)
        )
        word_counts.append(
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages)
        )

    byte_freqs = (
        build_histograms(arrays.offsets_to_group_ids(offsets), data, 256)
        / np.maximum(passage_sizes, _FEWEST_BYTES)[:, None]
    )
    word_freqs = (
        np.column_stack(word_counts)
        / np.maximum(np.diff(words.bounds), _FEWEST_WORDS)[:, None]
    )
    return np.sqrt(
        np.column_stack([byte_freqs, word_freqs, passage_sizes / PASSAGE_BYTES]),
        dtype=np.float32,
    )
