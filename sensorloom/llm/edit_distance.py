"""Exact, vectorised edit similarity checks for pairs of lines, using Ukkonen's diagonal algorithm.

For each diagonal of a pair's dynamic programming (DP) matrix, only the furthest cell reachable with a given number of
edits is stored. The cost is thus quadratic in the number of edits rather than in the line length, and all pairs advance
together, one edit at a time. An n-gram filter prunes most dissimilar pairs first, because one line has more unshared
n-grams than the allowed edits could account for. Repetitive lines have few distinct n-grams, so n-gram counts are
compared as well. For long lines that differ only in a short middle section, just that section is compared, one DP
column at a time, using Myers' bit-vector algorithm.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sensorloom.llm.arrays import lengths_to_offsets, bounded_spans, ragged_indices

_CELLS_PER_BATCH = 1 << 14
_MAX_STRIDE = 1024
# Minimum edit budget at which the linear-time word-level bound is worth trying first. Does not affect the result.
_MANY_EDITS = 64
# The equivalent threshold for the n-gram bound, the n-gram size, and the minimum bits per n-gram in a line's bitmap.
_SOME_EDITS, _GRAM, _BITS_PER_GRAM = 8, 5, 8
_BITS_PER_BATCH = 1 << 20
# N-gram sizes used by the count filter, and log2 of the number of hash bins for each size.
_COUNTED_GRAMS, _BIN_POWER = (1, 2, 4), 8
# The bit-vector algorithm is worthwhile when the trimmed lines have at most this many characters per allowed edit.
_CHARACTERS_PER_EDIT = 5


def _bit_parallel_distance(shorter: str, longer: str) -> int:
    """Compute edit distance with Myers' algorithm. ``vp`` and ``vn`` flag a DP column's +1 and -1 vertical deltas."""
    match_masks: dict[str, int] = {}
    for i, char in enumerate(longer):
        match_masks[char] = match_masks.get(char, 0) | 1 << i
    vp = mask = (1 << len(longer)) - 1
    vn = 0
    for char in shorter:
        d0 = match_masks.get(char, 0) | vn
        d0 |= (d0 & vp) + vp ^ vp
        hp = (vn | (d0 | vp) ^ mask) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | (d0 | hp) ^ mask) & mask
        vn = hp & d0 & mask
    return len(shorter) + vp.bit_count() - vn.bit_count()


def _count_characters(words: list[str]) -> int:
    return sum(map(len, words)) + len(words)


def _find_resync_point(
    left: list[str], right: list[str], i: int, j: int
) -> tuple[int, int]:
    """Return the nearest positions after a mismatch at ``i`` and ``j`` where both lines have the same word bigram."""
    seen_left: dict[tuple[str, ...], int] = {}
    seen_right: dict[tuple[str, ...], int] = {}
    while True:
        bigrams = tuple(left[i : i + 2]), tuple(right[j : j + 2])
        seen_left.setdefault(bigrams[0], i)
        seen_right.setdefault(bigrams[1], j)
        for bigram in bigrams:
            if bigram in seen_left and bigram in seen_right:
                return seen_left[bigram], seen_right[bigram]
        i, j = i + 1, j + 1


def _word_edit_upper_bound(left: list[str], right: list[str]) -> int:
    """Compute an upper bound on the edit distance in linear time by replacing whole words."""
    i = j = cost = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            i, j = i + 1, j + 1
        else:
            next_i, next_j = _find_resync_point(left, right, i, j)
            cost += max(
                _count_characters(left[i:next_i]), _count_characters(right[j:next_j])
            )
            i, j = next_i, next_j
    return cost + _count_characters(left[i:]) + _count_characters(right[j:])


def _advance_diagonals(frontier: np.ndarray) -> np.ndarray:
    """Advance the frontier by one deletion, substitution or insertion, adding a diagonal on each side."""
    next_frontier = np.zeros((len(frontier), frontier.shape[1] + 2), np.int64)
    next_frontier[:, :-2] = advanced = frontier + 1
    np.maximum(next_frontier[:, 1:-1], advanced, out=next_frontier[:, 1:-1])
    np.maximum(next_frontier[:, 2:], frontier, out=next_frontier[:, 2:])
    return next_frontier


class LineComparer:
    """Find line pairs whose edit distance is at most ``100 - percent`` percent of the longer line's code points."""

    def __init__(self, lines: list[str], percent: int) -> None:
        self._lines, self._percent = lines, percent
        self._lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self._ends = lengths_to_offsets(self._lengths + 1)[1:] - 1
        code_points = np.frombuffer(
            " ".join([*lines, " " * _MAX_STRIDE]).encode("utf-32-le"), "<i4"
        )
        # Each side uses a different end-of-line sentinel, so a match cannot run past the end of a line.
        self._left = code_points.copy()
        self._right = code_points.copy()
        self._left[self._ends], self._right[self._ends] = -1, -2
        self._left_ahead = sliding_window_view(self._left, _MAX_STRIDE)
        self._right_ahead = sliding_window_view(self._right, _MAX_STRIDE)

    def are_similar(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the similar pairs, where each pair is given as two line indices."""
        left_lengths = self._lengths[left_ids]
        right_lengths = self._lengths[right_ids]
        max_edits = (
            np.maximum(left_lengths, right_lengths) * (100 - self._percent) // 100
        )
        is_candidate = np.abs(left_lengths - right_lengths) <= max_edits
        is_similar = np.zeros(len(left_ids), bool)
        to_filter = np.flatnonzero(is_candidate & (max_edits >= _SOME_EDITS))
        is_candidate[to_filter] = (
            self._unshared_grams(left_ids[to_filter], right_ids[to_filter])
            <= _GRAM * max_edits[to_filter]
        )
        # Counting costs about as much as comparing two short lines, so it only helps those that appear in several pairs.
        if len(to_filter := to_filter[is_candidate[to_filter]]) <= len(
            np.union1d(left_ids[to_filter], right_ids[to_filter])
        ):
            to_filter = to_filter[max_edits[to_filter] >= _MANY_EDITS]
        for n in _COUNTED_GRAMS:
            if len(to_filter := to_filter[is_candidate[to_filter]]):
                is_candidate[to_filter] = (
                    self._surplus_grams(left_ids[to_filter], right_ids[to_filter], n)
                    <= n * max_edits[to_filter]
                )
        for i in np.flatnonzero(is_candidate & (max_edits >= _MANY_EDITS)).tolist():
            shorter, longer = self._middles(left_ids[i], right_ids[i])
            if len(longer) <= _CHARACTERS_PER_EDIT * max_edits[i]:
                is_candidate[i] = is_similar[i] = (
                    len(longer) <= max_edits[i]
                    or _bit_parallel_distance(shorter, longer) <= max_edits[i]
                )
            else:
                is_similar[i] = (
                    _word_edit_upper_bound(shorter.split(" "), longer.split(" "))
                    <= max_edits[i]
                )

        undecided = np.flatnonzero(is_candidate & ~is_similar)
        undecided = undecided[np.argsort(max_edits[undecided])]
        for start, stop in bounded_spans(
            lengths_to_offsets(max_edits[undecided] + 1), _CELLS_PER_BATCH
        ):
            pairs = undecided[start:stop]
            is_similar[pairs] = self._are_within(
                left_ids[pairs], right_ids[pairs], max_edits[pairs]
            )
        return is_similar

    def _middles(self, left_id: int, right_id: int) -> list[str]:
        """Return both lines, shorter first, with their common prefix and suffix trimmed. This preserves the distance."""
        left, right = (
            self._left[self._ends[i] - self._lengths[i] : self._ends[i]]
            for i in (left_id, right_id)
        )
        min_len = min(len(left), len(right))
        prefix_len = int(np.append(left[:min_len] == right[:min_len], False).argmin())
        suffix_len = int(
            np.append(
                left[::-1][: min_len - prefix_len]
                == right[::-1][: min_len - prefix_len],
                False,
            ).argmin()
        )
        return sorted(
            (
                self._lines[i][prefix_len : self._lengths[i] - suffix_len]
                for i in (left_id, right_id)
            ),
            key=len,
        )

    @cached_property
    def _grams(self) -> np.ndarray:
        """The hash of the n-gram starting at each position."""
        hashes = np.zeros(len(self._left) - _GRAM, np.uint32)
        for offset in range(_GRAM):
            hashes += self._left[offset : offset + len(hashes)].view(np.uint32)
            hashes *= np.uint32(0x9E3779B1)
        return hashes

    def _gram_marks(self, line_ids: np.ndarray, hash_width: int) -> np.ndarray:
        """Build a bitmap of ``2 ** hash_width`` bits per line, setting the bit for each of its n-gram hashes."""
        bitmaps = []
        for chunk in np.array_split(
            line_ids,
            min(len(line_ids), 1 + (len(line_ids) << hash_width) // _BITS_PER_BATCH),
        ):
            row_indices, positions = ragged_indices(
                np.maximum(self._lengths[chunk] - _GRAM + 1, 0)
            )
            positions += (self._ends[chunk] - self._lengths[chunk])[row_indices]
            bits = np.zeros(len(chunk) << hash_width, bool)
            bits[
                row_indices << hash_width
                | self._grams[positions] >> np.uint32(32 - hash_width)
            ] = True
            bitmaps.append(np.packbits(bits).view(np.uint64).reshape(len(chunk), -1))
        return np.concatenate(bitmaps)

    def _unshared_grams(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound per pair on the number of distinct n-grams found in one line but not the other."""
        max_lengths = np.maximum(self._lengths[left_ids], self._lengths[right_ids])
        hash_widths = np.frexp(_BITS_PER_GRAM * max_lengths)[1].clip(6, 32)
        unshared = np.zeros(len(left_ids), np.int64)
        for hash_width in np.unique(hash_widths).tolist():
            pairs = np.flatnonzero(hash_widths == hash_width)
            batch_size = 1 + (_BITS_PER_BATCH >> hash_width)
            line_ids, inverse = np.unique(
                [left_ids[pairs], right_ids[pairs]], return_inverse=True
            )
            bitmaps = self._gram_marks(line_ids, hash_width)
            unshared[pairs] = np.bitwise_count(bitmaps).sum(axis=1)[inverse].max(axis=0)
            for start in range(0, len(pairs), batch_size):
                left, right = bitmaps[inverse[:, start : start + batch_size]]
                unshared[pairs[start : start + batch_size]] -= np.bitwise_count(
                    left & right
                ).sum(axis=1, dtype=np.int64)
        return unshared

    def _surplus_grams(
        self, left_ids: np.ndarray, right_ids: np.ndarray, n: int
    ) -> np.ndarray:
        """Return a lower bound per pair on the number of unmatched n-grams in the longer line, counting repeats."""
        line_ids, inverse = np.unique([left_ids, right_ids], return_inverse=True)
        counts = np.zeros((len(line_ids), 1 << _BIN_POWER), np.int32)
        for row, end, length in zip(
            counts, self._ends[line_ids].tolist(), self._lengths[line_ids].tolist()
        ):
            code_points = self._left[end - length : end].view(np.uint32)
            hashes = np.uint32(0)
            for offset in range(n):
                hashes = (
                    hashes + code_points[offset : offset + max(length - n + 1, 0)]
                ) * np.uint32(0x9E3779B1)
            row[:] = np.bincount(
                hashes >> np.uint32(32 - _BIN_POWER), minlength=len(row)
            )
        unmatched = counts.sum(axis=1)[inverse].max(axis=0)
        batch_size = _CELLS_PER_BATCH >> _BIN_POWER
        for start in range(0, len(left_ids), batch_size):
            unmatched[start : start + batch_size] -= np.minimum(
                *counts[inverse[:, start : start + batch_size]]
            ).sum(axis=1)
        return unmatched

    def _are_within(
        self, left_ids: np.ndarray, right_ids: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check which pairs are at most ``max_edits`` edits apart. Their lengths must not differ by more than that."""
        is_within = np.zeros(len(left_ids), bool)
        target_diag = self._lengths[right_ids] - self._lengths[left_ids]
        left_starts, right_starts = (
            self._ends[ids] - self._lengths[ids] for ids in (left_ids, right_ids)
        )
        pairs = np.array(
            [
                np.arange(len(left_ids)),
                max_edits,
                target_diag,
                right_starts - left_starts,
                self._ends[left_ids],
                self._ends[right_ids],
            ]
        )
        # The frontier holds the furthest left-line position reachable with the edits so far, per pair and diagonal.
        frontier = left_starts[:, None]
        min_diag = 0
        max_diag = 0
        edits = 0
        while True:
            pair_ids, max_edits, target_diag, shift, left_ends, right_ends = pairs
            right_positions = frontier + np.arange(min_diag, max_diag + 1)
            right_positions += shift[:, None]
            np.minimum(right_positions, right_ends[:, None], out=right_positions)
            self._follow_matches(
                frontier.ravel(),
                np.minimum(frontier, left_ends[:, None]).ravel(),
                right_positions.ravel(),
            )

            nearest_diag = np.minimum(np.maximum(target_diag, min_diag), max_diag)
            is_within[pair_ids] = reached_end = (nearest_diag == target_diag) & (
                frontier[np.arange(len(target_diag)), nearest_diag - min_diag]
                >= left_ends
            )
            active = ~reached_end & (max_edits > edits)
            if not active.any():
                return is_within
            if not active.all():
                pairs = pairs[:, active]
                frontier = frontier[active]
                max_edits = max_edits[active]
                target_diag = target_diag[active]

            # Prune diagonals from which no pair can reach its target diagonal within the remaining edit budget.
            edits, base_diag = edits + 1, min_diag - 1
            min_diag = max(min_diag - 1, (target_diag - max_edits).min() + edits)
            max_diag = min(max_diag + 1, (target_diag + max_edits).max() - edits)
            frontier = np.ascontiguousarray(
                _advance_diagonals(frontier)[
                    :, min_diag - base_diag : max_diag - base_diag + 1
                ]
            )

    def _follow_matches(
        self,
        frontier: np.ndarray,
        left_positions: np.ndarray,
        right_positions: np.ndarray,
    ) -> None:
        """Advance ``frontier`` in place by the length of the common prefix at each pair of left and right positions."""
        active = (
            self._left.take(left_positions) == self._right.take(right_positions)
        ).nonzero()[0]
        matched = 1
        stride = 1
        while len(active):
            stride_budget = _CELLS_PER_BATCH // len(active)
            stride = min(
                max(4 * stride, stride_budget // 4), 1 + 16 * stride_budget, _MAX_STRIDE
            )
            left = left_positions[active] + matched
            right = right_positions[active] + matched
            is_equal = (
                self._left_ahead[left, :stride] == self._right_ahead[right, :stride]
            )
            first_mismatch = is_equal.argmin(axis=1)
            is_full_match = is_equal[:, 0] & (first_mismatch == 0)
            frontier[active] += np.where(is_full_match, 0, matched + first_mismatch)
            active = active[is_full_match]
            matched = matched + stride
