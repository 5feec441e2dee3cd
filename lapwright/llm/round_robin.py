"""Deficit round-robin (Shreedhar and Varghese, 1996) over token queues, in closed form so tasks can start at any offset.

In each round every queue is credited its quantum and sends as many whole tokens as its deficit covers. The remaining
deficit carries over to the next round. After any number of rounds a queue has therefore sent the floor of its
cumulative credit, so a task can compute the initial deficits of its partition directly, and its output matches
a sequential pass over the whole corpus exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lapwright.llm import arrays

# Credit is fixed-point, with this many units per token, so that rounding is identical across tasks.
UNIT = 1 << 16


@dataclass(frozen=True)
class RoundRobin:
    """A schedule that drains queues of the given ``sizes``, split into phases that each end when a queue empties.

    ``credits`` holds each queue's cumulative credit at the start of each phase, and ``quanta`` its credit per round.
    """

    sizes: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def over(
        cls,
        sizes: Sequence[int],
        weights: Sequence[float],
        tokens_per_round: int,
        min_quantum: int,
    ) -> "RoundRobin":
        """Build a schedule that splits each round among non-empty queues by weight. Zero-weight queues drain last."""
        required_credit = np.array([size * UNIT for size in sizes], np.int64)
        first_round = 0
        credit = np.zeros_like(required_credit)
        phases = []
        while (is_pending := credit < required_credit).any():
            shares = np.where(is_pending, weights, 0.0)
            shares = shares if shares.any() else is_pending.astype(float)
            is_active = shares > 0
            quanta = (
                np.ceil(
                    np.maximum(tokens_per_round * shares / shares.sum(), min_quantum)
                    * UNIT
                ).astype(np.int64)
                * is_active
            )
            phases.append((first_round, credit, quanta))
            num_rounds = int(
                -((credit - required_credit)[is_active] // quanta[is_active]).max()
            )
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quanta
        return cls(required_credit // UNIT, *map(np.array, zip(*phases)))

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token ranges of the queues into one segment per round.

        Returns each segment's input range index, length, and offset in the interleaved output.
        """
        start_rounds = self._round_sending(queues, starts)
        round_counts = self._round_sending(queues, stops - 1) - start_rounds + 1
        range_ids = arrays.offsets_to_group_ids(arrays.sizes_to_offsets(round_counts))
        rounds = arrays.concat_ranges(start_rounds, round_counts)
        phase = np.searchsorted(self.first_rounds, rounds, "right") - 1
        queue = queues[range_ids]
        elapsed = rounds - self.first_rounds[phase]

        head = self._sent(queue, phase, elapsed)
        next_head = self._sent(queue, phase, elapsed + 1)
        start = np.maximum(head, starts[range_ids])
        stop = np.minimum(next_head, stops[range_ids])
        turn_offset = sum(
            self._sent(other, phase, elapsed + (other < queue))
            for other in range(len(self.sizes))
        )
        return range_ids, stop - start, turn_offset + start - head

    def _sent(
        self, queue: np.ndarray | int, phase: np.ndarray, rounds: np.ndarray
    ) -> np.ndarray:
        """Return the cumulative number of tokens a queue has sent after ``rounds`` rounds of ``phase``."""
        return np.minimum(
            (self.credits[phase, queue] + rounds * self.quanta[phase, queue]) // UNIT,
            self.sizes[queue],
        )

    def _round_sending(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the round in which the token at each queue offset is sent."""
        required_credit = (offsets + 1) * UNIT
        phase = (self.credits[:, queues] < required_credit).sum(axis=0) - 1
        return (
            self.first_rounds[phase]
            + (required_credit - self.credits[phase, queues] - 1)
            // self.quanta[phase, queues]
        )
