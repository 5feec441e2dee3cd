"""Sorted runs of suffixes: sorting, front coding, loser tree merging, and duplicate detection.

The merge follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from lapwright.llm.anchors import get_ngram_size
from lapwright.llm.arrays import sizes_to_offsets, find_run_offsets


def suffix_record_dtype(window: int) -> np.dtype:
    """Return the structured dtype of the metadata stored with each suffix.

    ``doc``, ``block`` and ``position`` locate the suffix in the corpus. It represents the windows that start from
    ``least`` to ``most`` bytes earlier, and ``before`` holds those preceding bytes in reverse order. ``route`` is
    its routing key, and ``shared`` is the length of its longest common prefix (LCP) with the previous sorted suffix.
    """
    scalar_fields = {
        "doc": "i8",
        "block": "u4",
        "position": "u4",
        "route": "u4",
        "least": "u2",
        "most": "u2",
        "shared": "u2",
    }
    return np.dtype(
        [*scalar_fields.items(), ("before", "u1", (window - get_ngram_size(window),))]
    )


@dataclass(frozen=True)
class Run:
    """Sorted, front-coded suffixes truncated to ``window`` bytes. ``tails`` holds each one's bytes after its LCP."""

    window: int
    records: np.ndarray
    tails: bytes

    @classmethod
    def sort(cls, records: np.ndarray, suffixes: np.ndarray) -> "Run":
        """Sort suffixes, given as the rows of a matrix, and front-code them."""
        order, lcp = _sort_rows_with_lcp(suffixes)
        return cls._front_code(records[order], suffixes[order], lcp)

    @classmethod
    def unpack(cls, packed: bytes, window: int) -> "Run":
        """Deserialize a run produced by ``pack``."""
        raw = zstandard.decompress(packed)
        records = np.frombuffer(
            raw, suffix_record_dtype(window), int.from_bytes(raw[:8], "little"), 8
        )
        return cls(window, records, raw[8 + records.nbytes :])

    def pack(self) -> bytes:
        """Serialize and compress the run into a single binary value for shuffling."""
        return zstandard.compress(
            len(self.records).to_bytes(8, "little")
            + self.records.tobytes()
            + self.tails,
            1,
        )

    def subsets(self, selections: Sequence[np.ndarray]) -> list["Run"]:
        """Return a run for each ascending array of row indices, deriving its LCPs from those of this run."""
        lcp = np.append(self.records["shared"], 0)
        tail_mask = np.arange(self.window) >= lcp[:-1, None]
        suffixes = np.zeros(tail_mask.shape, np.uint8)
        suffixes[tail_mask] = np.frombuffer(self.tails, np.uint8)
        for column, is_stored in zip(suffixes.T, tail_mask.T):
            column[:] = np.repeat(
                column[is_stored],
                np.diff(np.flatnonzero(is_stored), append=len(column)),
            )

        def build_subset(rows: np.ndarray) -> Run:
            subset_lcp = np.minimum.reduceat(lcp, rows + 1)[:-1]
            return self._front_code(
                self.records[rows], suffixes[rows], np.append(0, subset_lcp)
            )

        return [build_subset(rows) for rows in selections]

    @classmethod
    def _front_code(
        cls, records: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray
    ) -> "Run":
        window = suffixes.shape[1]
        records["shared"] = lcp
        return cls(
            window, records, suffixes[np.arange(window) >= lcp[:, None]].tobytes()
        )


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge non-empty runs with an LCP-aware loser tree, which never compares known common prefixes.

    Each candidate is stored as the bytes remaining after its LCP with the suffix that it last lost to. Along the
    winner's path to the root that suffix is the same for all candidates, so the one with the shorter remainder
    sorts first, and only remainders of equal length are compared. The output is already front-coded.
    """
    window, num_runs = runs[0].window, len(runs)
    records = np.concatenate([run.records for run in runs])
    input_tails = b"".join(run.tails for run in runs)
    tail_offsets = sizes_to_offsets(window - records["shared"]).tolist()
    run_starts = sizes_to_offsets(np.array([len(run.records) for run in runs])).tolist()
    masks = [(1 << 8 * size) - 1 for size in range(window + 1)]
    exhausted_size = window + 1

    # Leaf `num_runs` is a sentinel that wins every comparison. It fills the tree until every run has been inserted.
    losers = [num_runs] * num_runs
    sizes = [0] * num_runs + [-1]
    remainders = [0] * (num_runs + 1)
    cursors = run_starts[:-1]
    order, tails = [], []
    winner = num_runs
    for step in range(num_runs + len(records) - 1):
        winner = step if step < num_runs else winner
        row = cursors[winner]
        if row < run_starts[winner + 1]:
            tail = input_tails[tail_offsets[row] : tail_offsets[row + 1]]
            sizes[winner], remainders[winner] = len(tail), int.from_bytes(tail, "big")
        else:
            sizes[winner] = exhausted_size
        size = sizes[winner]
        node = (num_runs + winner) >> 1
        while node:
            opponent = losers[node]
            if sizes[opponent] < size:
                losers[node], winner, size = winner, opponent, sizes[opponent]
            elif sizes[opponent] == size and 0 < size < exhausted_size:
                if remainders[opponent] < remainders[winner]:
                    losers[node], winner, opponent = winner, opponent, winner
                sizes[opponent] = (
                    (remainders[winner] ^ remainders[opponent]).bit_length() + 7
                ) >> 3
                remainders[opponent] &= masks[sizes[opponent]]
            node >>= 1
        if winner < num_runs:
            order.append(cursors[winner])
            tails.append(remainders[winner].to_bytes(size, "big"))
            cursors[winner] += 1

    merged = records[order]
    merged["shared"] = window - np.fromiter(map(len, tails), np.int64, len(tails))
    return Run(window, merged, b"".join(tails))


@dataclass(frozen=True)
class DuplicateSpans:
    """Byte ranges covered by duplicate windows, and a mask of the rows that still hold a window's first occurrence."""

    blocks: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    undecided: np.ndarray


def find_duplicate_spans(run: Run) -> DuplicateSpans:
    """Find the windows that duplicate another window of the same run at an earlier corpus position.

    Two windows that start ``offset`` bytes before their suffixes are equal if the suffixes share the rest of
    the window, which puts them in the same LCP interval of the sorted order, and the preceding bytes also match.
    """
    shares_ngram = np.append(run.records["shared"] >= get_ngram_size(run.window), False)
    candidate_rows = np.flatnonzero(shares_ngram[:-1] | shares_ngram[1:])
    records = run.records[candidate_rows]
    num_candidates = len(candidate_rows)
    before_order, before_lcp = _sort_rows_with_lcp(records["before"])
    corpus_order = np.lexsort((records["position"], records["block"], records["doc"]))
    before_rank = np.argsort(before_order)[corpus_order]
    suffix_lcp = records["shared"].copy()
    min_offset, max_offset = (
        records[name][corpus_order].astype(np.int16) for name in ("least", "most")
    )

    duplicate_counts, min_duplicate_offset, max_duplicate_offset = np.zeros(
        (3, num_candidates), np.int64
    )
    for offset in range(int(max_offset.max(initial=-1)) + 1):
        active_rows = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        interval_ids = np.cumsum(suffix_lcp < run.window - offset)[
            corpus_order[active_rows]
        ]
        window_keys = (
            interval_ids * (num_candidates + 1)
            + np.cumsum(before_lcp < offset)[before_rank[active_rows]]
        )
        key_order = np.argsort(window_keys)
        duplicate_rows = np.delete(
            active_rows,
            np.minimum.reduceat(
                key_order, find_run_offsets(window_keys[key_order])[:-1]
            ),
        )
        min_duplicate_offset[duplicate_rows[duplicate_counts[duplicate_rows] == 0]] = (
            offset
        )
        max_duplicate_offset[duplicate_rows] = offset
        duplicate_counts[duplicate_rows] += 1

    undecided = np.ones(len(run.records), bool)
    undecided[candidate_rows[corpus_order]] = (
        duplicate_counts <= max_offset - min_offset
    )
    has_duplicate = duplicate_counts > 0
    positions = records["position"][corpus_order][has_duplicate].astype(np.int64)
    blocks = records["block"][corpus_order][has_duplicate].astype(np.int64)
    return DuplicateSpans(
        blocks,
        positions - max_duplicate_offset[has_duplicate],
        positions - min_duplicate_offset[has_duplicate] + run.window,
        undecided,
    )


def _sort_rows_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows, and each sorted row's LCP length with the previous one."""
    width = rows.shape[1]
    order = np.argsort(
        np.ascontiguousarray(rows).view(f"V{width}").ravel(), kind="stable"
    )
    sorted_rows = rows[order]
    mismatches = np.ones((len(rows), width + 1), bool)
    mismatches[1:, :width] = sorted_rows[1:] != sorted_rows[:-1]
    return order, mismatches.argmax(axis=1)
