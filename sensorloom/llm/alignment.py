"""Text alignment: find the passages of an excerpt that are near-duplicates of passages in an earlier source text.

A passage starts and ends with a shingle that also occurs in the matching source passage. In between, only the Jaccard
similarity of the two shingle sets matters, not the length of an edit or the order of the shared parts. Shingles are
identified by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sensorloom.llm.arrays import lengths_to_offsets, iter_value_slices
from sensorloom.llm.words import shingle, split_words

# Number of candidate (start, end) pairs whose upper bounds are computed in one batch.
_SPANS_PER_BATCH = 1 << 12
# An index uses about 12 times the memory of its text, plus a small fixed overhead.
_INDEXED_BYTES, _BYTES_PER_INDEX = 3 << 20, 128
_BYTES_PER_BATCH = 1 << 18
# Sentinel id for a shingle that is not in the source, chosen so that _MISSING + 1 is not a valid id.
_MISSING = -2
_INT64_MIN = np.iinfo(np.int64).min

# Start, exclusive end and similarity.
Passage = tuple[int, int, float]
# The hashes, start byte offsets and end byte offsets of a text's shingles.
Shingles = tuple[np.ndarray, ...]


def _build_shingles(texts: list[bytes], width: int) -> list[Shingles]:
    words = split_words(pa.array(texts, pa.large_binary()))
    *columns, offsets = shingle(words, width)
    spans = zip(pairwise(offsets.tolist()), (np.diff(words.borders) >= width).tolist())
    return [
        tuple(col[low : high if is_long else low].copy() for col in columns)
        for (low, high), is_long in spans
    ]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    sums[1:] = values
    return sums.cumsum(out=sums)


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of True in a boolean mask."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    edges = (padded[1:] != padded[:-1]).nonzero()[0]
    return edges[::2], edges[1::2]


def _similarity_of_runs(
    runs: list[tuple[int, int]], size: int, min_pct: int
) -> float | None:
    """Fast path of :meth:`SourceIndex._similarity` for when no shingle repeats, so run lengths equal set sizes.

    ``runs`` holds the source position ranges of the shared parts of a passage of ``size`` shingles.
    """
    sorted_runs = sorted(runs)
    first, last = sorted((sorted_runs.index(runs[0]), sorted_runs.index(runs[-1])))
    low = sorted_runs[first][0]
    high = sorted_runs[last][1]
    intersection = sum(stop - start for start, stop in sorted_runs[first : last + 1])
    source_size = high - low
    for outer_runs in (sorted_runs[:first][::-1], sorted_runs[last + 1 :]):
        matched, best = 0, (0, 0, 0)
        for start, stop in outer_runs:
            matched = matched + stop - start
            extension = max(low - start, stop - high)
            if (gain := 100 * matched - min_pct * (extension - matched)) > best[0]:
                best = gain, matched, extension
        intersection = intersection + best[1]
        source_size = source_size + best[2]
    union = size + source_size - intersection
    return intersection / union if 100 * intersection >= min_pct * union else None


class SourceIndex:
    """Index of a text's ``width``-word shingles. A shingle's id is the position of its first occurrence."""

    def __init__(self, text: bytes, width: int, shingles: Shingles | None = None):
        self._text, self._width = text, width
        self._hashes, self._starts, self._ends = (
            shingles or _build_shingles([text], width)[0]
        )
        size = len(self._hashes)
        order = self._hashes.argsort()
        self._sorted = self._hashes[order]
        self._ids = np.arange(size)
        # Positions of each shingle's previous and next occurrence; out of range if there is none.
        self._earlier = np.full(size, -1, np.int32)
        self._later = np.full(size, size, np.int32)
        # For each position, the exclusive end of the longest span from there with no duplicate shingles.
        self._plain_until = self._later
        if len(duplicates := (self._sorted[1:] == self._sorted[:-1]).nonzero()[0]):
            order = self._hashes.argsort(kind="stable")
            prev_pos = order[duplicates]
            next_pos = order[duplicates + 1]
            self._earlier[next_pos], self._later[prev_pos] = prev_pos, next_pos
            self._ids[next_pos] = order[
                self._sorted.searchsorted(self._sorted[duplicates])
            ]
            self._plain_until = np.minimum.accumulate(self._later[::-1])[::-1]
        self._order, self._is_single, self._repeats = (
            order,
            (self._earlier < 0) & (self._later == size),
            len(duplicates),
        )

    @property
    def keys_by_place(self) -> np.ndarray:
        """The shingle hashes in text order."""
        return self._hashes.view(np.int64)

    @cached_property
    def keys(self) -> np.ndarray:
        """The distinct hashes of this text's shingles."""
        return self._sorted[self._earlier[self._order] < 0].view(np.int64)

    def passages(
        self, excerpt: bytes, min_words: int, min_pct: int
    ) -> Iterator[Passage]:
        """Yield the byte offsets and similarity of passages of at least ``min_words`` words that match this source.

        Similarity is the Jaccard similarity of the two passages' shingle sets. The result covers every verbatim match.
        """
        query = SourceIndex(excerpt, self._width)
        for start, stop, similarity in self.spans_in(query, min_words, min_pct):
            yield *query.in_bytes(start, stop), similarity

    def in_bytes(self, start: int, stop: int) -> tuple[int, int]:
        """Convert a span of shingle positions to byte offsets."""
        return int(self._starts[start]), int(self._ends[stop - 1])

    def spans_in(
        self, query: SourceIndex, min_words: int, min_pct: int
    ) -> list[Passage]:
        """Return the :meth:`passages` of an already indexed excerpt, as shingle positions."""
        min_shingles = min_words - self._width + 1
        if len(query._ids) < min_shingles or not len(self._ids):
            return []
        ranks = self._sorted[:-1].searchsorted(query._sorted)
        ids = ~query._ids
        matches = (self._sorted[ranks] == query._sorted).nonzero()[0]
        if not len(matches) or 100 * len(matches) < min_pct * (
            min_shingles - query._repeats
        ):
            return []
        positions = query._order[matches]
        ids[positions], start = self._order[ranks[matches]], int(positions.min())
        run = ids[start : start + len(positions)]
        # Fast path: most duplicates are one contiguous run of shingles unique in the source, which needs no scoring.
        if (run[1:] - run[:-1] == 1).all() and self._is_single[run].all():
            return [(start, start + len(run), 1.0)] if len(run) >= min_shingles else []
        found = list(self._chains(query, ids, min_shingles, min_pct))
        return found + self._missed_repeats(query, ids, found, min_shingles)

    def _chains(
        self, query: SourceIndex, ids: np.ndarray, min_shingles: int, min_pct: int
    ) -> Iterator[Passage]:
        """Yield passages by chaining each run of shared shingles to the furthest run that still meets the threshold.

        Shingles missing from the source have negative ids. Upper bounds prune most ends without building any set.
        """
        positions = (ids >= 0).nonzero()[0]
        shared_ids = ids[positions]
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (positions[1:] - positions[:-1] != 1) | (
            shared_ids[1:] - shared_ids[:-1] != 1
        )
        offsets = is_boundary.nonzero()[0]
        starts = positions[offsets[:-1]]
        head_ids = shared_ids[offsets[:-1]]
        sizes = offsets[1:] - offsets[:-1]
        stops, (gap_sizes, unmatched) = starts + sizes, self._lacking(shared_ids)
        # The source passage either includes the gap before a run or drops the run. Only its first run has no penalty.
        penalties = np.minimum(
            min_pct * gap_sizes[head_ids] * query._is_single[starts], 100 * sizes
        )
        gains = (100 - min_pct) * sizes - penalties
        end_scores = gains.cumsum() - min_pct * (
            query._is_single & (ids < 0)
        ).nonzero()[0].searchsorted(starts)
        start_scores = end_scores - gains
        runs = list(zip(head_ids.tolist(), (head_ids + sizes).tolist()))
        repeat_counts = (
            (~self._is_single[shared_ids]).nonzero()[0].searchsorted(offsets)
        )
        covered_end, rejected = 0, set()

        def find_longest(first: int, last_runs: np.ndarray) -> Passage | None:
            start = int(starts[first])
            head_id = runs[first][0]
            ends = stops[last_runs]
            span = slice(start, ends[0])
            tail_ids = ids[ends - 1]
            is_new = query._earlier[span] < start
            gaps = np.maximum(
                unmatched[0][tail_ids] - unmatched[1][head_id],
                unmatched[0][head_id] - unmatched[1][tail_ids],
            )
            scores = _prefix_sums(is_new * (100 * (ids[span] >= 0) - min_pct))[
                ends - start
            ]
            hash_sums = None
            for last in last_runs[scores >= min_pct * np.maximum(gaps, 0)].tolist():
                stop = int(stops[last])
                no_repeats = (
                    stop <= query._plain_until[start]
                    and repeat_counts[first] == repeat_counts[last + 1]
                )
                if (
                    no_repeats
                    and max(chain := runs[first : last + 1])[1]
                    <= self._plain_until[min(chain)[0]]
                ):
                    similarity = _similarity_of_runs(chain, stop - start, min_pct)
                else:
                    # The result depends only on the shingle set and its endpoints, which often recur in repetitive text.
                    hash_sums = (
                        _prefix_sums(is_new * query._hashes[span].view(np.int64))
                        if hash_sums is None
                        else hash_sums
                    )
                    signature = int(hash_sums[stop - start]), head_id, runs[last][1]
                    if signature in rejected:
                        continue
                    similarity = self._similarity(
                        ids[start:stop],
                        np.count_nonzero(is_new[: stop - start]),
                        min_pct,
                    )
                    if not similarity:
                        rejected.add(signature)
                if similarity:
                    return start, stop, similarity
            return None

        # When one shingle repeats consecutively, later starts only produce sets already tried from the first.
        is_seed = np.ones(len(starts), bool)
        is_seed[1:] = (starts[1:] - starts[:-1] > 1) | (head_ids[1:] != head_ids[:-1])
        seeds = is_seed.nonzero()[0]
        batch_size = 1 + _SPANS_PER_BATCH // len(starts)
        for offset in range(0, len(seeds), batch_size):
            batch = seeds[offset : offset + batch_size, None]
            low = int(seeds[offset])
            lengths = stops[low:] - starts[batch]
            max_penalty = np.maximum.accumulate(penalties[low:] * (lengths > 0), axis=1)
            candidates = stops[low:] * (
                (end_scores[low:] + max_penalty >= start_scores[batch])
                & (lengths >= min_shingles)
            )
            for row, max_stop in enumerate(candidates.max(axis=1).tolist()):
                if max_stop <= covered_end:
                    continue
                if passage := find_longest(
                    int(seeds[offset + row]),
                    low + (candidates[row] > covered_end).nonzero()[0][::-1],
                ):
                    yield passage
                    if (covered_end := passage[1]) == stops[-1]:
                        return

    def _marks(self, ids: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(self._ids), bool)
        mask[ids] = True
        return mask

    def _lacking(
        self, shared_ids: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Count the source shingles that occur exactly once and are not in ``shared_ids``.

        Returns, per id, the count directly before it (0 if it repeats) and the totals before its first and last position.
        """
        is_shared = self._marks(shared_ids)[self._ids]
        unmatched = _prefix_sums(self._is_single & ~is_shared)[1:]
        before_last = unmatched.copy()
        last_pos = ((self._earlier >= 0) & (self._later == len(unmatched))).nonzero()[0]
        before_last[self._ids[last_pos]] = unmatched[last_pos]
        gap_sizes = unmatched.copy()
        positions = is_shared.nonzero()[0]
        gap_sizes[positions[1:]] -= unmatched[positions[:-1]]
        return gap_sizes * self._is_single, (unmatched, before_last)

    def _lacking_before(
        self, starts: np.ndarray, stops: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Count the shingles before each position that occur exactly once and fall outside all the given spans.

        All positions refer to this source tiled end to end, with one padding slot after each copy.
        """
        totals = _prefix_sums(self._is_single)
        order = starts.argsort()
        gap_starts = np.append(0, np.maximum.accumulate(stops[order]))
        gap_ends = np.append(
            np.maximum(starts[order], gap_starts[:-1]), positions.max() + 1
        )

        def count_unique(ends: np.ndarray) -> np.ndarray:
            tiles, remainder = np.divmod(ends, len(totals))
            return tiles * totals[-1] + totals[remainder]

        gaps = gap_starts.searchsorted(positions, "right") - 1
        base = count_unique(gap_starts)
        return (_prefix_sums(count_unique(gap_ends) - base)[:-1] - base)[
            gaps
        ] + count_unique(np.minimum(positions, gap_ends[gaps]))

    def _similarity(self, ids: np.ndarray, size: int, min_pct: int) -> float | None:
        """Return a passage's Jaccard similarity to a source span that contains its first and last shingle.

        Returns None if no span meets the threshold. ``size`` is the number of distinct shingles in the passage.
        """
        if size == 1:
            return 1.0
        in_query = self._marks(ids[ids >= 0])
        starts, stops = _runs(in_query[self._ids])
        heads, tails = (
            np.unique(stops.searchsorted((self._ids == end).nonzero()[0], "right"))
            for end in ids[[0, -1]]
        )
        for head, next_tail in zip(heads.tolist(), tails.searchsorted(heads).tolist()):
            for tail in tails[max(next_tail - 1, 0) : next_tail + 1][::-1].tolist():
                low = starts[min(head, tail)]
                high = stops[max(head, tail)]
                in_span = self._marks(self._ids[low:high])
                left = slice(starts[0], low)
                right = slice(high, stops[-1])
                sides = (
                    self._ids[left][self._later[left] >= low][::-1],
                    self._ids[right][self._earlier[right] < high],
                )
                for outer_ids in sides:
                    if len(outer_ids := outer_ids[~in_span[outer_ids]]):
                        in_span[
                            outer_ids[
                                : _prefix_sums(
                                    np.where(in_query[outer_ids], 100, -min_pct)
                                ).argmax()
                            ]
                        ] = True
                intersection = np.count_nonzero(in_span & in_query)
                union = size + np.count_nonzero(in_span) - intersection
                if 100 * intersection >= min_pct * union:
                    return float(intersection / union)
        return None

    def _missed_repeats(
        self,
        query: SourceIndex,
        ids: np.ndarray,
        found: list[Passage],
        min_shingles: int,
    ) -> list[Passage]:
        """Find verbatim matches that chaining missed, which can happen when the source has repeated shingles."""
        missed: list[Passage] = []
        is_candidate = np.zeros(len(ids), bool)
        for start, stop in zip(*(edges.tolist() for edges in _runs(ids >= 0))):
            if stop - start >= min_shingles:
                is_candidate[start : stop - min_shingles + 1] = True
        for start, stop, _ in found:
            is_candidate[start : stop - min_shingles + 1] = False
        if candidates := is_candidate.nonzero()[0].tolist():
            words = query._text.lower().split()
            normalized_source = b" ".join([b"", *self._text.lower().split(), b""])
            for pos in candidates:
                if (
                    b" ".join(
                        [b"", *words[pos : pos + min_shingles + self._width - 1], b""]
                    )
                    in normalized_source
                ):
                    extends_previous = (
                        missed and missed[-1][1] == pos + min_shingles - 1
                    )
                    missed.append(
                        (
                            missed.pop()[0] if extends_previous else pos,
                            pos + min_shingles,
                            1.0,
                        )
                    )
        return missed


class ExcerptBatch:
    """Texts and their known passages, concatenated so that a source can be compared with many in one vectorized step.

    ``known`` lists each text's passages as (start byte, end byte, source id), sorted and with none nested in another.
    """

    def __init__(
        self,
        texts: list[SourceIndex],
        known: list[list[tuple[int, int, int]]],
        min_words: int,
        min_pct: int,
    ):
        self._percent = min_pct
        self._sizes = np.array([len(text._ids) + 1 for text in texts])
        self._origins = lengths_to_offsets(self._sizes)
        self._hashes, inverse = np.unique(
            np.concatenate([text._hashes for text in texts]), return_inverse=True
        )
        # End each text with a sentinel shingle that matches no source, so that runs cannot cross into the next text.
        self._numbers = [
            np.append(chunk, -1)
            for chunk in np.split(inverse, lengths_to_offsets(self._sizes - 1)[1:-1])
        ]
        self._losses = [
            np.append(-min_pct * (text._earlier < 0), 0).astype(np.int8)
            for text in texts
        ]
        self._ids = np.full(len(self._hashes) + 1, _MISSING, np.int32)
        self._shortest, self._rivals = np.hstack(
            [self._to_beat(*pair, min_words) for pair in zip(texts, known)]
        )

    @staticmethod
    def _to_beat(
        text: SourceIndex, known: list[tuple[int, int, int]], min_words: int
    ) -> np.ndarray:
        """Return, per position, the minimum passage length not nested in a known one, and the source of one starting there."""
        starts, ends, source_ids = np.array([(-1, 0, _INT64_MIN), *known], np.int64).T
        preceding = starts.searchsorted(text._starts, "right") - 1
        min_lengths = (
            text._ends.searchsorted(ends[preceding], "right")
            + 1
            - np.arange(len(preceding))
        )
        thresholds = np.zeros((2, len(preceding) + 1), np.int64)
        thresholds[0, :-1] = np.maximum(min_lengths, min_words - text._width + 1)
        thresholds[1, :-1] = np.where(
            starts[preceding] == text._starts, source_ids[preceding], _INT64_MIN
        )
        return thresholds

    def may_gain(
        self, candidates: np.ndarray, source: SourceIndex, source_id: int
    ) -> np.ndarray:
        """Filter ``candidates`` to the texts where ``source`` might add a passage or lower a known one's source id.

        Every passage satisfies a bound that is the difference of two prefix sums, one at its start and one at its end.
        Each start is therefore checked only against the best-scoring end that is far enough away.
        """
        ranks = self._hashes[:-1].searchsorted(source._sorted)
        matches = (self._hashes[ranks] == source._sorted).nonzero()[0]
        self._ids[ranks[matches]] = source._ids[source._order[matches]]
        ids = self._ids.take(
            np.concatenate([self._numbers[i] for i in candidates.tolist()])
        )
        self._ids[ranks[matches]] = _MISSING

        is_shared = ids >= 0
        is_boundary = np.ones(len(ids) + 1, bool)
        is_boundary[1:-1] = ids[1:] != ids[:-1] + 1
        starts = (is_shared & is_boundary[:-1]).nonzero()[0]
        stops = (is_shared & is_boundary[1:]).nonzero()[0] + 1
        if not len(starts):
            return candidates[:0]
        offsets = lengths_to_offsets(self._sizes[candidates])
        text_idx = offsets.searchsorted(starts, "right") - 1
        heads = ids[starts]
        tails = ids[stops - 1]
        penalties = np.concatenate([self._losses[i] for i in candidates.tolist()])
        score_sums = _prefix_sums(
            np.where(is_shared, np.int8(100 - self._percent), penalties)
        )

        # Give each text its own range of source positions, and offset scores so no span across texts meets the bound.
        shifts = text_idx * (len(source._ids) + 1)
        last_heads = source._order[
            source._sorted.searchsorted(source._hashes[heads], "right") - 1
        ]
        unmatched = source._lacking_before(
            shifts + heads, shifts + tails + 1, shifts + np.array([last_heads, tails])
        )
        score_offsets = text_idx * (400 * (len(ids) + len(source._ids)))
        start_scores, end_scores = (
            score_sums[np.array([starts, stops])]
            - self._percent * unmatched
            - score_offsets
        )

        positions = starts + (self._origins[candidates] - offsets[:-1])[text_idx]
        min_stops = (
            starts + self._shortest[positions] - (source_id < self._rivals[positions])
        )
        suffix_max = np.maximum.accumulate(np.append(end_scores, _INT64_MIN)[::-1])[
            ::-1
        ]
        block_ends = stops[np.append(starts[1:] != stops[:-1], True)]
        meets_bound = suffix_max[stops.searchsorted(min_stops)] >= start_scores
        return candidates[
            np.unique(
                text_idx[
                    meets_bound
                    | (block_ends[block_ends.searchsorted(stops)] >= min_stops)
                ]
            )
        ]


class TextIndexCache:
    """Per-task LRU cache of text indexes, since a text is often compared with many others."""

    def __init__(self, width: int):
        self._width, self._bytes = width, 0
        self._indexes: dict[bytes, SourceIndex] = {}

    def index(self, texts: Iterable[bytes]) -> dict[bytes, SourceIndex]:
        """Return the index of each text, building all cache misses in one batch."""
        indexes = {text: self._indexes.pop(text, None) for text in dict.fromkeys(texts)}
        if misses := [text for text, index in indexes.items() if index is None]:
            for text, shingles in zip(misses, _build_shingles(misses, self._width)):
                indexes[text] = SourceIndex(text, self._width, shingles)
                self._bytes += len(text) + _BYTES_PER_INDEX
        self._indexes |= indexes
        while self._bytes > _INDEXED_BYTES:
            del self._indexes[oldest := next(iter(self._indexes))]
            self._bytes -= len(oldest) + _BYTES_PER_INDEX
        return indexes

    def in_turn(
        self, arrays: Iterable[pa.Array]
    ) -> Iterator[tuple[bytes, SourceIndex]]:
        """Yield each text with its index, building the indexes lazily in small batches."""
        for batch in iter_value_slices(arrays, _BYTES_PER_BATCH):
            indexes = self.index(texts := batch.to_pylist())
            yield from ((text, indexes[text]) for text in texts)
