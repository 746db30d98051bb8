"""Banded alignment of two integer sequences. Runtime scales with edit distance rather than the full DP matrix size."""

import numpy as np

_UNREACHED = -(1 << 40)
_COMPARISON_BATCH_SIZE = 1 << 18


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Return whether the sequences differ by at most ``max_edits`` insertions, deletions and substitutions."""
    if abs(len(first) - len(second)) > max_edits:
        return False
    if _single_gap_distance(first, second) <= max_edits:
        return True
    if (
        max(len(first), len(second)) - _multiset_intersection_size(first, second)
        > max_edits
    ):
        return False
    return banded_edit_distance(first, second, max_edits) <= max_edits


def banded_edit_distance(first: np.ndarray, second: np.ndarray, max_edits: int) -> int:
    """Return the edit distance, capped at ``max_edits + 1``.

    Follows Ukkonen, "Algorithms for Approximate String Matching" (1985): for each number of edits, track the
    furthest row reached on every diagonal from which the last cell is still reachable within ``max_edits``.
    """
    end_diag = len(second) - len(first)
    centre = max_edits + 1
    if abs(end_diag) > max_edits:
        return max_edits + 1
    furthest_rows = np.full(2 * max_edits + 3, _UNREACHED)
    furthest_rows[centre] = -1
    for edits in range(max_edits + 1):
        edits_left = max_edits - edits
        diagonals = np.arange(
            max(-edits, end_diag - edits_left, -len(first)),
            min(edits, end_diag + edits_left, len(second)) + 1,
        )
        band = centre + diagonals
        stops = np.minimum(len(first), len(second) - diagonals)
        rows = np.maximum(
            np.maximum(furthest_rows[band], furthest_rows[band + 1]) + 1,
            furthest_rows[band - 1],
        )
        furthest_rows[band] = _extend_diagonals(
            first, second, np.minimum(rows, stops), diagonals, stops
        )
        if furthest_rows[centre + end_diag] == len(first):
            return edits
    return max_edits + 1


def _extend_diagonals(
    first: np.ndarray,
    second: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Advance each row along its diagonal while the sequences match."""
    active, stride = np.flatnonzero(rows < stops), 2
    while len(active):
        lookahead = rows[active, None] + np.arange(stride)
        matches = first.take(lookahead, mode="clip") == second.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        matches &= lookahead < stops[active, None]
        all_match = matches.all(1)
        rows[active] += np.where(all_match, stride, matches.argmin(1))
        active = active[all_match]
        stride = min(stride * 64, 2 + _COMPARISON_BATCH_SIZE // (len(active) + 1))
    return rows


def _single_gap_distance(first: np.ndarray, second: np.ndarray) -> int:
    """Return the cost of the best alignment with a single contiguous gap, an upper bound on the edit distance."""
    shorter, longer = sorted((first, second), key=len)
    gap = len(longer) - len(shorter)
    prefix_mismatches = shorter != longer[: len(shorter)]
    suffix_mismatches = shorter != longer[gap:]
    return (
        gap
        + suffix_mismatches.sum()
        + np.cumsum(prefix_mismatches.astype(np.int64) - suffix_mismatches).min(
            initial=0
        )
    )


def _multiset_intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the matches in any alignment."""
    values, counts = np.unique(first, return_counts=True)
    sorted_second = np.sort(second)
    return np.minimum(
        counts,
        np.searchsorted(sorted_second, values, "right")
        - np.searchsorted(sorted_second, values),
    ).sum()
