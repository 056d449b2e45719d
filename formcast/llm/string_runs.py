"""Front coding and LCP-aware loser tree merging for sorted runs of short byte strings.

Strings are stored as rows of a byte matrix, padded with `END_SENTINEL`, which never occurs in UTF-8.
A run's `lcp` array holds the length of each string's longest common prefix (LCP) with the previous
one. The merge follows Bingmann, Eberle and Sanders, "Engineering parallel string sorting" (2017).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from formcast.llm.arrays import sizes_to_offsets, read_uint64_windows

END_SENTINEL = 0xFF

# A merge partitions its key range into lanes, whose trees advance together in vectorized operations.
_MAX_LANES = 2048
_STRINGS_PER_LEAF = 2
_SAMPLES_PER_LANE = 16
_EXHAUSTED = -1


def slice_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Extract substrings of `data` into a padded byte matrix with `width` columns."""
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows |= (_suffix_masks(width) * np.uint8(END_SENTINEL)).take(lengths, axis=0)
    return rows


def sort_keys(rows: np.ndarray) -> np.ndarray:
    """Return each row as a fixed-width byte string that sorts lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length of each string's longest common prefix with the previous string."""
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(rows), np.int16)
    lcp[1:] = np.minimum(mismatches.argmax(axis=1), lengths[1:])
    return lcp


def front_encode(
    rows: np.ndarray, lengths: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    """Concatenate the strings, omitting the first `lcp` bytes of each."""
    masks = _suffix_masks(rows.shape[1])
    return rows[masks.take(lcp, axis=0) ^ masks.take(lengths, axis=0)]


def front_decode(
    encoded: np.ndarray, lengths: np.ndarray, lcp: np.ndarray, width: int
) -> np.ndarray:
    """Decode the output of `front_encode` for one run or several concatenated runs."""
    starts = sizes_to_offsets(lengths - lcp)[:-1] - lcp
    rows = slice_strings(encoded, starts, lengths, width)
    pending, column = np.flatnonzero(lcp), 0
    while len(pending):
        is_consecutive = np.diff(pending, prepend=-1) == 1
        rows[pending, column] = rows[
            np.maximum.accumulate(np.where(is_consecutive, 0, pending - 1)), column
        ]
        column += 1
        pending = pending[lcp[pending] > column]
    return rows


def merge_runs(
    rows: np.ndarray, lengths: np.ndarray, lcp: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs delimited by `run_offsets`, returning the row order and its LCP array."""
    boundaries = _lane_boundaries(sort_keys(rows), run_offsets)
    lane_offsets = sizes_to_offsets((boundaries[1:] - boundaries[:-1]).sum(axis=1))
    trees = LoserTrees(rows, lengths, lcp, boundaries)
    order = np.empty(len(rows), np.int64)
    merged_lcp = np.empty(len(rows), np.int16)
    for step in range(np.diff(lane_offsets).max()):
        lane, winner, winner_lcp = trees.pop()
        order[lane_offsets[lane] + step], merged_lcp[lane_offsets[lane] + step] = (
            winner,
            winner_lcp,
        )
    lane_starts = lane_offsets[(lane_offsets > 0) & (lane_offsets < len(rows))]
    merged_lcp[lane_starts] = trees.compare(
        order[lane_starts - 1], order[lane_starts], np.zeros(len(lane_starts))
    )[0]
    return order, merged_lcp


class LoserTrees:
    """Vectorized LCP-aware loser trees, one per lane.

    Lane `i` covers rows `boundaries[i, r]` to `boundaries[i + 1, r]` of run `r`.

    Each node stores the loser of its comparison and that loser's LCP with the winner. Along the
    path of the last popped string, all LCPs are relative to that string, so the candidate with the
    longer LCP is the smaller and no bytes need to be read. On a tie, bytes are compared starting
    from the end of the known common prefix.
    """

    def __init__(
        self,
        rows: np.ndarray,
        lengths: np.ndarray,
        lcp: np.ndarray,
        boundaries: np.ndarray,
    ):
        self._bytes = rows.ravel()
        self._width = rows.shape[1]
        self._lengths = np.ascontiguousarray(lengths)
        self._loads = read_uint64_windows(self._bytes)
        sentinel, (n_lanes, n_runs) = len(rows), boundaries[1:].shape
        is_nonempty = boundaries[:-1] < boundaries[1:]
        self._shared = np.append(lcp, np.int16(_EXHAUSTED))
        self._successor = np.arange(1, len(rows) + 1)
        self._successor[boundaries[1:][is_nonempty] - 1] = sentinel
        self._height = (n_runs - 1).bit_length()
        n_leaves = 1 << self._height
        self._leaf = np.repeat(
            n_leaves + np.arange(n_runs), boundaries[-1] - boundaries[0]
        )

        winner = np.full((n_lanes, n_leaves), sentinel)
        winner[:, :n_runs][is_nonempty] = boundaries[:-1][is_nonempty]
        winner_lcp = np.where(winner == sentinel, _EXHAUSTED, 0).astype(np.int16)
        losers = np.empty_like(winner)
        loser_lcps = np.empty_like(winner_lcp)
        winner = winner.ravel()
        winner_lcp = winner_lcp.ravel()
        for level in reversed(range(self._height)):
            winner, winner_lcp, loser, loser_lcp = self._play(
                winner[::2], winner_lcp[::2], winner[1::2], winner_lcp[1::2]
            )
            losers[:, 1 << level : 2 << level] = loser.reshape(n_lanes, -1)
            loser_lcps[:, 1 << level : 2 << level] = loser_lcp.reshape(n_lanes, -1)
        self._losers = losers.ravel()
        self._losers_known = loser_lcps.ravel()
        self._front = np.arange(n_lanes), winner, winner_lcp

    def pop(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pop each active lane's smallest string, returning its lane, row and LCP with its predecessor."""
        is_active = self._front[2] != _EXHAUSTED
        lane, popped, popped_lcp = (values[is_active] for values in self._front)
        winner = self._successor[popped]
        node = self._leaf[popped]
        tree_offset = lane << self._height
        winner_lcp = self._shared[winner]
        for _ in range(self._height):
            node >>= 1
            slot = tree_offset + node
            winner, winner_lcp, self._losers[slot], self._losers_known[slot] = (
                self._play(
                    winner, winner_lcp, self._losers[slot], self._losers_known[slot]
                )
            )
        self._front = lane, winner, winner_lcp
        return lane, popped, popped_lcp

    def compare(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's full LCP and whether `right` is smaller, given `lcp` matching leading bytes."""
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        left = left * self._width
        right = right * self._width
        lcp = lcp.astype(np.int64)
        pending = np.arange(len(lcp))
        while len(pending):
            offset = lcp[pending]
            difference = (
                self._loads[left[pending] + offset]
                ^ self._loads[right[pending] + offset]
            )
            lcp[pending] = offset = offset + (
                np.bitwise_count(~difference & (difference - 1)) >> 3
            )
            pending = pending[(difference == 0) & (offset < max_lcp[pending])]
        lcp = np.minimum(lcp, max_lcp)
        return lcp, self._bytes[right + lcp] < self._bytes[left + lcp]

    def _play(
        self,
        left: np.ndarray,
        left_lcp: np.ndarray,
        right: np.ndarray,
        right_lcp: np.ndarray,
    ):
        """Return winners, their LCPs with the last popped string, losers, and their LCPs with the winners."""
        right_wins = right_lcp > left_lcp
        loser_lcp = np.minimum(left_lcp, right_lcp)
        tied = np.flatnonzero((left_lcp == right_lcp) & (left_lcp != _EXHAUSTED))
        loser_lcp[tied], right_wins[tied] = self.compare(
            left[tied], right[tied], loser_lcp[tied]
        )
        winner = np.where(right_wins, right, left)
        return winner, np.maximum(left_lcp, right_lcp), left + right - winner, loser_lcp


def _lane_boundaries(keys: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Partition every run at the same sampled splitter keys, giving lanes of roughly equal size."""
    n_lanes = int(
        np.clip(len(keys) // (_STRINGS_PER_LEAF * len(run_offsets)), 1, _MAX_LANES)
    )
    sample_indices = np.random.default_rng(0).integers(
        len(keys), size=n_lanes * _SAMPLES_PER_LANE
    )
    splitters = np.sort(keys[sample_indices])[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE]
    split_points = [
        start + np.searchsorted(keys[start:end], splitters)
        for start, end in zip(run_offsets, run_offsets[1:])
    ]
    return np.vstack([run_offsets[:-1], np.transpose(split_points), run_offsets[1:]])


def _suffix_masks(width: int) -> np.ndarray:
    """Return a boolean matrix whose row `i` is true from column `i` onward."""
    return np.arange(width) >= np.arange(width + 1)[:, None]
