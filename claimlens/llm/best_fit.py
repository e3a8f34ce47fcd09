"""Best-fit decreasing bin packing, computed from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are windows with equal remaining capacity. The
algorithm can therefore assign ranges of pieces to ranges of windows, with the same result as
placing each piece individually. Each length creates at most three new ranges, so the plan size
depends on the window size rather than the corpus size.
"""

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``pieces`` pieces of one ``length`` to consecutive windows.

    Piece ranks start at ``first_rank`` and window indices at ``first_window``. Each window
    receives ``per_window`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_window: int
    per_window: int
    first_offset: int


class OpenWindows:
    """Window ranges indexed by remaining capacity, with a max segment tree for best-fit lookup."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = {}

    def add(self, capacity: int, windows: range) -> None:
        """Add a window range to the index, unless it is empty or has no capacity left."""
        if capacity and windows:
            self._runs.setdefault(capacity, []).append(windows)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(capacity, windows)`` for ``length``, or return ``None`` if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        windows = self._runs[capacity].pop()
        self._update(capacity)
        return capacity, windows

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    length_counts: Mapping[int, int], window: int
) -> list[Placement]:
    """Assign each piece, longest first, to its best-fit window, opening a new one if none fits."""
    open_windows = OpenWindows(window)
    n_windows = 0
    plan = []
    for length in sorted(length_counts, reverse=True):
        n_placed = 0
        while n_remaining := length_counts[length] - n_placed:
            best_fit = open_windows.take_tightest(length)
            capacity, windows = best_fit or (
                window,
                range(n_windows, n_windows + n_remaining),
            )
            # A window that receives a piece remains the best fit as long as another piece fits.
            per_window = min(capacity // length, n_remaining)
            used_windows = windows[: n_remaining // per_window]
            n_pieces = len(used_windows) * per_window
            plan.append(
                Placement(
                    length,
                    n_placed,
                    n_pieces,
                    used_windows[0],
                    per_window,
                    window - capacity,
                )
            )
            n_placed += n_pieces
            open_windows.add(capacity - per_window * length, used_windows)
            if best_fit:
                open_windows.add(capacity, windows[len(used_windows) :])
            else:
                n_windows += len(used_windows)
    return plan
