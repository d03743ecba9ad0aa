"""Sample positions so that any two copies of a long passage share a sample.

A difference cover is a set of remainders whose pairwise differences take every value modulo the
period. For any shift between two passages, each span of one period contains an offset at which
both positions are in the cover. The cover needs only about sqrt(period) remainders.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

# The periods up to 133 that have a perfect difference set, in which no difference occurs twice.
_PERFECT_DIFFERENCE_SETS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}


class DifferenceCover(NamedTuple):
    """The set of positions whose remainder modulo `period` is in `remainders`."""

    period: int
    remainders: Sequence[int]

    @classmethod
    def modulo(cls, period: int) -> "DifferenceCover":
        """Return a known perfect difference set for `period`, or else a baby-step giant-step cover."""
        step = math.isqrt(period - 1) + 1
        remainders = sorted(
            {*range(step), *(n % period for n in range(0, period // 2 + step, step))}
        )
        return cls(period, _PERFECT_DIFFERENCE_SETS.get(period, remainders))

    def positions(self, end: int) -> list[int]:
        """Return the sampled positions in `[0, end)`, in no particular order."""
        return [
            position
            for remainder in self.remainders
            for position in range(remainder, end, self.period)
        ]


def choose_period(window_size: int) -> int:
    """Choose a sparse period with anchors longer than a third of `window_size`, to limit collisions."""
    max_period = max(2 * window_size // 3, 1)
    return max(
        (period for period in _PERFECT_DIFFERENCE_SETS if period <= max_period),
        default=max_period,
    )
