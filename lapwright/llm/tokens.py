"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from lapwright.llm import arrays
from lapwright.llm.words import find_words

TOKEN_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 1 << 17
_WORDS_PER_CALL = 512
_MAX_CACHED_WORD_BYTES = 16
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer, with its end-of-document token id and the smallest dtype that fits every token id."""

    shared: Broadcast
    end_id: int
    by_word: bool
    id_type: np.dtype

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        by_word: bool = False,
    ) -> "SharedTokenizer":
        """Read a ``tokenizers`` file once on the driver and broadcast it.

        With ``by_word``, each worker caches token ids per word. This is several times faster and produces the
        same ids as long as the tokenizer discards whitespace.
        """
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        return cls(
            spark.sparkContext.broadcast({"file": tokenizer_json}),
            end_id,
            by_word,
            np.min_scalar_type(max_token_id),
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` in sub-batches, appending ``end_id`` to each document.

        Yields each sub-batch with its flattened token ids and the token count of each row.
        """
        # Workers reuse a broadcast value across tasks, so an encoder cached in it is reused too.
        worker_cache = self.shared.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = (
                _CachedWordEncoder if self.by_word else _TextEncoder
            )(worker_cache["file"])
        for batch in arrays.split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
            token_ids, offsets = worker_cache["encoder"].encode(
                batch["text"].fill_null("")
            )
            yield batch, np.insert(token_ids, offsets[1:], self.end_id), np.diff(
                offsets
            ) + 1


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split documents longer than ``max_length`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Other input columns are ignored. A null or empty text
    produces only ``end_id``. Every row is treated as a document, even if its id is null or duplicated. Empty input
    produces empty output.
    """
    tokenizer = SharedTokenizer.read(docs.sparkSession, tokenizer_file, end_id, by_word)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_lengths in tokenizer.encode(batches):
            yield _split_into_chunks(
                batch["doc_id"], token_ids, doc_lengths, max_length
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class _TextEncoder:
    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        encodings = (
            self.tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[
                0
            ]
            for text in texts
        )
        ids_per_text = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        return np.concatenate(
            [np.zeros(0, TOKEN_DTYPE), *ids_per_text]
        ), arrays.sizes_to_offsets([len(ids) for ids in ids_per_text])


class _CachedWordEncoder(_TextEncoder):
    """An encoder that caches token ids per word in a fixed-size hash table and tokenizes only cache misses.

    Each slot stores the exact bytes of a short word, so a hash collision never causes a false hit. Slots point into
    a pool of token ids, and the whole cache is cleared when the pool fills up.
    """

    def __init__(self, tokenizer_json: str, slots: int = 1 << 22) -> None:
        super().__init__(tokenizer_json)
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.slots = np.zeros(
            slots, [("head", "u8"), ("tail", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self.pool = np.zeros(4 * slots, TOKEN_DTYPE)
        self.used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(texts)
        starts, sizes = find_words(data, offsets)
        if self.used > 3 * len(self.slots):
            self.slots[:], self.used = 0, 0
        # Words never contain a space, so after XOR with the space byte, a zero byte in a key can only be padding.
        windows = arrays.sliding_uint64(
            np.append(data, np.zeros(8, np.uint8)) ^ np.uint8(ord(" "))
        )
        head, tail = (
            windows[starts + skip] & _BYTE_MASKS.take(sizes - skip, mode="clip")
            for skip in (0, 8)
        )
        slot_indices = (
            arrays.splitmix64(arrays.splitmix64(tail) ^ head)
            % np.uint64(len(self.slots))
        ).view(np.int64)
        entries = self.slots.take(slot_indices)
        is_cacheable = sizes <= _MAX_CACHED_WORD_BYTES

        misses = np.flatnonzero(
            (entries["head"] != head) | (entries["tail"] != tail) | ~is_cacheable
        )
        entries["head"], entries["tail"] = head, tail
        entries["start"][misses], entries["size"][misses] = self._learn(
            data, starts[misses], sizes[misses]
        )
        cacheable_misses = misses[is_cacheable[misses]]
        self.slots[slot_indices[cacheable_misses]] = entries[cacheable_misses]
        token_ids = self.pool[arrays.concat_ranges(entries["start"], entries["size"])]
        return (
            token_ids,
            arrays.sizes_to_offsets(entries["size"])[np.searchsorted(starts, offsets)],
        )

    def _learn(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words, append their ids to the pool, and return each word's pool offset and token count.

        Words are deduplicated and tokenized in batches, with a newline token terminating each word.
        """
        word_bytes = data.take(arrays.concat_ranges(starts, sizes + 1), mode="clip")
        offsets = arrays.sizes_to_offsets(sizes + 1)
        word_bytes[offsets[1:] - 1] = ord("\n")
        words = arrays.to_binary_array(word_bytes, offsets).dictionary_encode()
        distinct_bytes, offsets = arrays.flatten_bytes(words.dictionary)
        word_batches = arrays.to_binary_array(
            distinct_bytes, np.append(offsets[::_WORDS_PER_CALL], len(distinct_bytes))
        )
        token_ids, _ = super().encode(word_batches.cast(pa.string()))
        newline_positions = self.used + np.flatnonzero(
            token_ids == self.tokenizer.token_to_id("\n")
        )
        token_counts = np.diff(newline_positions, prepend=self.used - 1) - 1

        if self.used + len(token_ids) > len(self.pool):
            self.pool = np.resize(self.pool, self.used + len(token_ids))
        self.pool[self.used : self.used + len(token_ids)] = token_ids
        self.used += len(token_ids)
        word_indices = words.indices.to_numpy()
        return (newline_positions - token_counts)[word_indices], token_counts[
            word_indices
        ]


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = arrays.offsets_to_group_ids(arrays.sizes_to_offsets(chunk_counts))
    chunk_indices = arrays.concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": chunk_lengths,
            "ids": arrays.to_binary_array(
                token_ids.view(np.uint8),
                arrays.sizes_to_offsets(chunk_lengths) * TOKEN_DTYPE.itemsize,
            ),
        }
    )
