"""Zstandard's seekable format: independent frames, then a skippable frame that lists their sizes.

Any Zstandard decoder can read such a file sequentially. The seek table adds random access to individual frames.
"""

import struct
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_HAS_CHECKSUMS = 0x80


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Serialize the trailing seek table from the compressed and decompressed size of each frame."""
    entries = b"".join(struct.pack(_ENTRY, *entry) for entry in frame_sizes)
    body = entries + struct.pack(_FOOTER, len(frame_sizes), 0, _SEEKABLE_MAGIC)
    return struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(body)) + body


class SeekableReader:
    """Reads individual frames from an open file. A corrupt seek table or frame raises an error."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = file.size() - struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), footer_start)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file doesn't end in a seek table")
        entry_size = struct.calcsize(_ENTRY) + 4 * bool(flags & _HAS_CHECKSUMS)
        seek_table = file.read_at(
            num_frames * entry_size, footer_start - num_frames * entry_size
        )
        compressed_sizes = (
            struct.unpack_from(_ENTRY, seek_table, index * entry_size)[0]
            for index in range(num_frames)
        )
        self._file = file
        self._bounds = [0, *accumulate(compressed_sizes)]

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, stop = self._bounds[index : index + 2]
        return zstandard.decompress(self._file.read_at(stop - start, start))
