"""Cross-document near-duplicate passage detection using compact windows, based on Peng, Wang and Deng.

Tokens are word shingles. For a given hash function, each node of the Cartesian tree over a text's token hashes
represents all subsequences that contain its token and stay within its subtree, which share a min-hash. Only nodes wide
enough for a passage are kept, about one per half passage length. Each window is matched to the earliest document with
the same min-hash. An interval join then finds the subsequences where enough hash functions agree on the source
document, and that document pair is verified.

This resolves most duplicates, but the earliest document with a min-hash may be only a partial match that masks the
real source. Wherever previously seen shingles remain uncovered and are dense enough to form a passage, the other
documents containing them are also compared, in growing samples, until the shingles are covered or no candidates
remain. The rarest shingles are probed first, so a common phrase does not pair up every document that contains it.

In a cluster of near duplicates any document could be the source, so these pairs are never materialized. Instead,
unresolved documents are grouped into blocks, and each candidate source is sent once to every block that probes for it,
unless it shares too few shingles to form a passage. Within a block, a bound prunes most pairs, and nested passages
are dropped.

In column names, ``holders`` are the documents that contain a shingle and ``crowd`` is its document frequency. A shingle
is open if it occurs in an earlier document and is not yet covered by a passage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.alignment import ExcerptBatch, TextIndexCache, SourceIndex
from sensorloom.llm.arrays import (
    lengths_to_offsets,
    bounded_spans,
    unflatten_bytes,
    flatten_bytes,
    group_indices,
    ragged_indices,
    rehash,
    releases_memory,
    iter_row_slices,
    run_borders,
    stable_argsort,
)
from sensorloom.llm.documents import (
    broadcast_if_small,
    select_id_and_text,
    select_texts_by_id,
)
from sensorloom.llm.holdings import (
    build_shared_key_index,
    build_posting_lists,
    iter_shared_postings,
)
from sensorloom.llm.postings import Postings, map_reduce_postings
from sensorloom.llm.words import shingle, split_words
from sensorloom.operators.joins import join_dimension
from sensorloom.session import get_shuffle_partitions
from sensorloom.sources.scratch import brief_shuffles, materialize, scope

# Break hash ties by position times this odd number, which keeps the tree shallow even for repetitive text.
_TIE_BREAK_MULTIPLIER = 0x9E3779B1
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# The low bits of a window's key store the index of its hash function.
_FUNCTION_MASK = 0x1F
# ``first`` and ``stop`` are shingle offsets; ``start`` and ``end`` are byte offsets.
_PASSAGES_SCHEMA = "doc_id bigint, start int, end int, source_id bigint, similarity double, first int, stop int"
_PASSAGE_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
    }
    | {"similarity": pa.float64(), "first": pa.int32(), "stop": pa.int32()}
)
# Record layout used to pack a document's shared shingles into a single binary value.
_ENTRY_DTYPE = np.dtype(
    [("at", "<i4"), ("key", "<i8"), ("crowd", "<i8"), ("is_seen", "?")]
)
# ``marks`` has one integer per position: twice the document frequency if it is a probe, plus one if it is open.
_MARK = np.dtype("<u4")
_LARGEST_MARKED_CROWD = (1 << 31) - 1
_UNRESOLVED_SCHEMA = (
    "doc_id bigint, size bigint, known array<array<bigint>>, family bigint, entries binary, "
    "crowd bigint, busiest bigint, seen array<bigint>, probes array<bigint>, marks binary, heavy array<array<bigint>>"
)
# Lower bound on the total weight of the distinct shingles in any passage.
_PASSAGE_WEIGHT = 1 << 20
# Approximate initial sample size per shingle (also its growth factor per pass), and the number of sampling buckets.
_HANDFUL, _LOTS = 16, 1 << 24
# Target bytes per tile: unresolved documents, which are indexed together, and candidate sources, which are streamed.
_BLOCK_BYTES, _HOLDER_BYTES = 4 << 20, 12 << 20
# Per-document overhead counted toward those targets. It bounds the number of documents, and thus pairs, per tile.
_BYTES_PER_DOCUMENT = 3072
# The full shingle postings are several times larger than the text, so they are joined in multiple passes.
_SHINGLE_PASSES = 2
# Bloom filter sizing for unresolved shingles: keys per 64-bit slot, and bits set per key.
_KEYS_PER_SLOT, _BITS_PER_KEY = 6, 3
# Minimum number of texts for which batch pruning pays off before pairwise comparison. Does not affect results.
_SEVERAL_TEXTS = 2
# Maximum runs in a repetitive segment for checking every span. Longer segments stay unresolved in full.
_WEIGHED_RUNS = 512
_BYTES_PER_WORD = 6
# Hashing makes many passes over the words, so process text in chunks that fit in the CPU cache.
_CACHED_BYTES = 1 << 18


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_width: int
) -> np.ndarray:
    """Return (left, centre, exclusive right) rows for the Cartesian tree nodes spanning at least ``min_width``.

    Each pair of consecutive offsets delimits one tree. All trees are split at their minima together, level by level.
    """
    tie_breakers = (
        np.arange(len(hashes), dtype=np.uint64) * np.uint64(_TIE_BREAK_MULTIPLIER)
        & _LOW_32_MASK
    )
    sort_keys = np.append(hashes & ~_LOW_32_MASK | tie_breakers, np.uint64(0))
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    nodes = [np.empty((0, 3), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= min_width]):
        minima = np.minimum.reduceat(sort_keys[: spans[-1, 1] + 1], spans.ravel())[::2]
        centres = (
            minima * np.uint64(pow(_TIE_BREAK_MULTIPLIER, -1, 2**32)) & _LOW_32_MASK
        ).view(np.int64)
        nodes.append(np.column_stack([spans[:, 0], centres, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], centres, centres + 1, spans[:, 1]]
        ).reshape(-1, 2)
    windows = np.concatenate(nodes)
    return windows[np.argsort(windows[:, 1])]


def _distinct(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[run_borders(sorted_keys)[:-1]]


def _drop_nested_passages(passages: Iterable[tuple]) -> list[tuple]:
    """Sort (start, end, source, ...) passages and drop nested ones. For equal spans, keep the smallest tuple."""
    outermost: list[tuple] = []
    for passage in sorted(passages, key=lambda p: (p[0], -p[1], p[2:])):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost


class _ShingleIndex:
    """Inverted index from shingle key to document index and document frequency."""

    def __init__(
        self,
        num_docs: int,
        keys: np.ndarray,
        doc_indices: np.ndarray,
        doc_freqs: np.ndarray,
    ):
        order = keys.argsort()
        self._documents = num_docs
        self._owners = doc_indices[order]
        self._crowds = doc_freqs[order]
        self._borders = run_borders(keys[order])
        self._keys = keys[order[self._borders[:-1]]]
        self._is_taken = np.zeros(8 << len(keys).bit_length(), bool)
        self._is_taken[self._keys & len(self._is_taken) - 1] = True

    def meet(self, keys: np.ndarray, max_doc_freq: int | None = None) -> np.ndarray:
        """Return a mask of the documents indexed under any of ``keys``, ignoring shingles above ``max_doc_freq``."""
        keys = keys[self._is_taken.take(keys & len(self._is_taken) - 1)]
        has_match = np.zeros(self._documents, bool)
        ranks = self._keys[:-1].searchsorted(keys)
        ranks = ranks[self._keys[ranks] == keys]
        starts = self._borders[ranks]
        counts = self._borders[ranks + 1] - starts
        hits = np.arange(counts.sum()) + np.repeat(
            starts + counts - counts.cumsum(), counts
        )
        has_match[
            self._owners[
                (
                    hits
                    if max_doc_freq is None
                    else hits[self._crowds[hits] <= max_doc_freq]
                )
            ]
        ] = True
        return has_match


def _index_probe_and_open_shingles(
    texts: list[SourceIndex], packed: list[bytes]
) -> tuple[_ShingleIndex, _ShingleIndex]:
    """Build the probe and open shingle indexes from packed marks, deduplicating shingles within each text."""
    per_doc = []
    for doc_idx, (text, content) in enumerate(zip(texts, packed)):
        marks = np.frombuffer(content, _MARK)[: len(text.keys_by_place)]
        places = np.flatnonzero(marks)
        places = places[text.keys_by_place[places].argsort()]
        starts = run_borders(text.keys_by_place[places])[:-1]
        merged = np.bitwise_or.reduceat(marks[places] & 1, starts), np.maximum.reduceat(
            marks[places] >> 1, starts
        )
        per_doc.append(
            np.stack(
                [
                    text.keys_by_place[places[starts]],
                    np.full(len(starts), doc_idx),
                    *merged,
                ]
            )
        )
    keys, doc_indices, is_open, doc_freqs = np.hstack(per_doc)
    return tuple(
        _ShingleIndex(len(texts), keys[mask], doc_indices[mask], doc_freqs[mask])
        for mask in (doc_freqs > 0, is_open > 0)
    )


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria for duplicate passages.

    A duplicate has at least ``min_words`` words and shares ``percent`` of its shingles with a passage in an earlier
    document. The first source tried is one where ``agreeing`` out of ``hashes`` min-hashes collide. These two settings
    affect only performance, since anything they miss is looked up shingle by shingle.
    """

    min_words: int = 50
    percent: int = 75
    shingle_words: int = 5
    hashes: int = 4
    agreeing: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.agreeing <= self.hashes <= _FUNCTION_MASK + 1
            and 1 <= self.shingle_words <= self.min_words
        ):
            raise ValueError(f"{self} cannot be met")

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        """Yield (key, doc_id, start, slack) postings for the compact windows of each text.

        A window is represented by its minimum-length passages, since longer ones are composed of those. The first
        begins at byte ``start`` and the last begins ``slack`` bytes later.
        """
        width = self.min_words - self.shingle_words + 1
        for batch in iter_row_slices(batches, "text"):
            tokens = shingle(split_words(batch["text"]), self.shingle_words)
            for hash_idx in range(self.hashes):
                hashes = rehash(tokens.hashes, hash_idx)
                left, centre, right = compact_windows(hashes, tokens.borders, width).T
                first = np.maximum(left, centre - width + 1)
                last = np.minimum(centre, right - width)
                keys = tokens.hashes[centre].view(np.int64) & ~_FUNCTION_MASK | hash_idx
                starts = tokens.starts[first]
                ids = batch["doc_id"].to_numpy()[
                    np.searchsorted(tokens.borders, centre, "right") - 1
                ]
                yield np.stack([keys, ids, starts, tokens.starts[last] - starts])

    def shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        """Yield (key, doc_id, position) postings for every shingle of each text."""
        for batch in iter_row_slices(batches, "text", _CACHED_BYTES):
            tokens = shingle(split_words(batch["text"]), self.shingle_words)
            doc_indices, places = ragged_indices(np.diff(tokens.borders))
            yield np.stack(
                [
                    tokens.hashes.view(np.int64),
                    batch["doc_id"].to_numpy()[doc_indices],
                    places,
                ]
            )

    def dense_until(self, places: np.ndarray, exempt_counts: np.ndarray) -> np.ndarray:
        """For each shared shingle, return the last index reached by a qualifying span starting at or before it, or -1.

        A span qualifies if it is long and dense enough for a passage. ``exempt_counts`` is the cumulative number of
        positions that do not count against a span's density.
        """
        scores = (100 - self.percent) * np.arange(len(places)) - self.percent * (
            places - exempt_counts
        )
        suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
        last = np.searchsorted(-suffix_max, 100 - self.percent - scores, "right") - 1
        is_long = places[last] - places >= self.min_words - self.shingle_words
        return np.maximum.accumulate(np.where(is_long, last, -1))

    def _in_question(
        self,
        places: np.ndarray,
        previous: np.ndarray,
        remaining: np.ndarray,
        is_open: np.ndarray,
    ) -> np.ndarray:
        """Filter ``remaining`` to shingles in segments that contain an open shingle and are dense enough for a passage.

        The other arrays cover all of a text's shared shingles. ``previous`` is the index of each shingle's previous
        occurrence, or -1. A repeat may add nothing to the shingle set, so the initial density check does not penalize it.
        """
        is_exempt = previous >= 0
        is_exempt[remaining] = False
        ranks = np.arange(len(remaining))
        span_ends = self.dense_until(
            places[remaining], ranks + is_exempt.cumsum()[remaining]
        )
        segment_ids = np.cumsum(np.append(-1, span_ends[:-1]) < ranks)
        is_candidate = (span_ends >= ranks) & (
            np.bincount(segment_ids, is_open[remaining])[segment_ids] > 0
        )
        mask = np.zeros(len(places), bool)
        remaining = remaining[is_candidate]
        mask[remaining] = True
        for start, stop in pairwise(run_borders(segment_ids[is_candidate]).tolist()):
            span = slice(remaining[start], remaining[stop - 1] + 1)
            if (previous[span] >= span.start).any():
                mask[span] = self._weighed(
                    places[span], previous[span] - span.start, mask[span], is_open[span]
                )
        return np.flatnonzero(mask)

    def _weighed(
        self,
        places: np.ndarray,
        previous: np.ndarray,
        is_remaining: np.ndarray,
        is_open: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the remaining shingles that could still form a passage when repeats are counted once.

        A span must be long enough, contain an open shingle and have enough of its distinct shingles remaining. A word
        repeated forty times counts as one shingle, so it does not make every other text containing it a candidate.
        """
        run_starts = np.flatnonzero(
            np.append(
                True,
                (previous[1:] != np.arange(len(places) - 1)) | (np.diff(places) > 1),
            )
        )
        if len(run_starts) > _WEIGHED_RUNS:
            return is_remaining
        run_lengths = np.diff(run_starts, append=len(places))
        runs = np.arange(len(run_starts))
        ends = np.flatnonzero(is_remaining[run_starts])
        starts = ends[:, None]
        is_new = (runs >= starts) & (previous[run_starts] < run_starts[starts])
        scores = (
            is_new * (100 * is_remaining[run_starts] - self.percent).astype(np.int32)
        ).cumsum(axis=1, dtype=np.int32)
        unshared_counts = places[run_starts] - run_starts
        open_counts = lengths_to_offsets(
            np.logical_or.reduceat(is_open & is_remaining, run_starts)
        )
        is_passage = (
            (
                scores[:, ends]
                >= self.percent * (unshared_counts[ends] - unshared_counts[starts])
            )
            & (
                (places[run_starts] + run_lengths)[ends] - places[run_starts[starts]]
                > self.min_words - self.shingle_words
            )
            & (open_counts[ends + 1] > open_counts[starts])
        )
        is_inside = np.zeros(len(run_starts), bool)
        is_inside[ends] = (
            np.maximum.accumulate(np.where(is_passage, ends, -1).max(axis=1)) >= ends
        )
        return np.repeat(is_inside, run_lengths)

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Select each document's probe shingles, such that any source covering another open shingle must contain one.

        The rarest shingles are selected first. Any source not reached by them lacks them, so the search continues
        without them. The output contains all unresolved shingles, with ``is_probe`` set on the probes and ``is_open``
        on those that could still be covered. Finding more passages never makes another shingle unresolved.
        """
        for batch in filter(len, batches):
            rows = pa.RecordBatch.from_struct_array(batch["shared"].flatten())
            places, keys, doc_freqs, is_seen = (
                np.asarray(rows[name]) for name in ("at", "key", "crowd", "is_seen")
            )
            sizes = batch["shared"].value_lengths().to_numpy()
            is_open, (is_probe, is_coverable, is_unresolved) = is_seen.copy(), np.zeros(
                (3, len(rows)), bool
            )
            for (low, high), cuts in zip(
                pairwise(lengths_to_offsets(sizes).tolist()), batch["cuts"].to_pylist()
            ):
                doc_places = places[low:high]
                for cut in cuts or ():
                    is_open[low:high][slice(*doc_places.searchsorted(cut))] = False
                if not is_open[low:high].any():
                    continue
                by_key = np.argsort(keys[low:high], kind="stable")
                previous = np.full(high - low, -1)
                previous[by_key[1:]] = np.where(
                    np.diff(keys[low + by_key]) == 0, by_key[:-1], -1
                )
                remaining = low + np.flatnonzero(is_seen[low:high])
                while is_open[remaining].any():
                    if len(
                        remaining := low
                        + self._in_question(
                            doc_places, previous, remaining - low, is_open[low:high]
                        )
                    ):
                        is_coverable[remaining], is_unresolved[remaining] = (
                            is_open[remaining],
                            True,
                        )
                        is_rarest = (
                            doc_freqs[remaining] < 2 * doc_freqs[remaining].min()
                        )
                        is_probe[remaining[is_rarest]], remaining = (
                            True,
                            remaining[~is_rarest],
                        )
            columns = {
                "row": ragged_indices(sizes)[0],
                "at": places,
                "key": keys,
                "crowd": doc_freqs,
            }
            yield pa.record_batch(
                columns | {"is_probe": is_probe, "is_open": is_coverable}
            ).filter(is_unresolved)

    def weight(self, repeats: np.ndarray | int = 0) -> np.ndarray:
        """Return the weight of one distinct shingle in a minimum-length passage with ``repeats`` repeated shingles."""
        return -(
            -_PASSAGE_WEIGHT
            // np.maximum(self.min_words - self.shingle_words + 1 - repeats, 1)
        )

    def heavy_shingles(self, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return (key, :meth:`weight`) rows for a text's shared shingles near repeats, by descending weight.

        A source with ``percent`` of a passage's distinct shingles then has at least that share of a passage's weight.
        """
        width, (order, _) = self.min_words - self.shingle_words + 1, group_indices(
            keys, singles=False
        )
        before = places[order[:-1]]
        after = places[order[1:]]
        is_near = (
            (keys[order[:-1]] == keys[order[1:]])
            & (before < after)
            & (after - before < width)
        )
        if not is_near.any():
            return np.empty((0, 2), np.int64)
        # Each span of ``width`` positions is indexed by its last position.
        size = places[-1] + width
        repeats = (
            np.bincount(after[is_near], None, size)
            - np.bincount(before[is_near] + width, None, size)
        ).cumsum()
        max_repeats = sliding_window_view(repeats, width).max(axis=1)[places]
        by_weight = np.argsort(-max_repeats)[: np.count_nonzero(max_repeats)]
        by_weight = by_weight[np.sort(np.unique(keys[by_weight], return_index=True)[1])]
        return np.column_stack([keys[by_weight], self.weight(max_repeats[by_weight])])

    def questions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per unresolved document, that is, per document that has :meth:`probes`.

        Each row includes the probes, the most frequent probe (``busiest``) and its document frequency (``crowd``), all
        shingles ``seen`` in earlier documents, and the :meth:`heavy_shingles`.
        """
        for batch in _unpack_entries(batches):
            for probe_batch in filter(len, self.probes(iter([batch]))):
                rows, places, keys, doc_freqs, is_probe, is_open = map(
                    np.asarray, probe_batch.columns
                )
                offsets = run_borders(rows)
                probe_freqs = doc_freqs * is_probe
                records = []
                encoded_freqs = (
                    2 * np.minimum(probe_freqs, _LARGEST_MARKED_CROWD)
                ).astype(_MARK)
                docs = batch.select(
                    ["doc_id", "size", "known", "family", "entries"]
                ).take(rows[offsets[:-1]])
                for span, content in zip(
                    starmap(slice, pairwise(offsets.tolist())),
                    docs["entries"].to_pylist(),
                ):
                    marks = np.zeros(places[span][-1] + 1, _MARK)
                    top_probe = span.start + probe_freqs[span].argmax()
                    np.maximum.at(marks, places[span], encoded_freqs[span])
                    marks[places[span][is_open[span]]] |= 1
                    entries = np.frombuffer(content, _ENTRY_DTYPE)
                    seen = _distinct(entries["key"][entries["is_seen"]])
                    probes = _distinct(keys[span][is_probe[span]])
                    key_weights = self.heavy_shingles(
                        entries["at"], entries["key"]
                    ).tolist()
                    records.append(
                        (
                            doc_freqs[top_probe],
                            keys[top_probe],
                            seen,
                            probes,
                            marks.tobytes(),
                            key_weights,
                        )
                    )
                *columns, key_weights = zip(*records)
                columns = [
                    *map(pa.array, columns),
                    pa.array(key_weights, pa.list_(pa.list_(pa.int64()))),
                ]
                names = [
                    *docs.column_names,
                    "crowd",
                    "busiest",
                    "seen",
                    "probes",
                    "marks",
                    "heavy",
                ]
                yield pa.record_batch([*docs.columns, *columns], names=names)

    @releases_memory
    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the passages of each target text (``own``) that match its source's ``text``."""
        cache = TextIndexCache(self.shingle_words)
        for batch in batches:
            matches = []
            sizes = flatten_bytes(batch["own"])[1] + flatten_bytes(batch["text"])[1]
            for low, high in bounded_spans(sizes, _CACHED_BYTES):
                pairs = (
                    batch[low:high]
                    .select(["doc_id", "source_id", "own", "text"])
                    .to_pydict()
                )
                indexes = cache.index(pairs["own"] + pairs["text"])
                for doc_id, source_id, target, source in zip(*pairs.values()):
                    for first, stop, similarity in indexes[source].spans_in(
                        indexes[target], self.min_words, self.percent
                    ):
                        matches.append(
                            (
                                doc_id,
                                *indexes[target].in_bytes(first, stop),
                                source_id,
                                similarity,
                                first,
                                stop,
                            )
                        )
            yield pa.RecordBatch.from_struct_array(
                pa.array(matches, _PASSAGE_ARROW_TYPE)
            )

    def further_passages(self, tile: pa.Table) -> pa.Table:
        """Return the passages that a tile's candidate sources add to the ``known`` passages of its documents.

        Sources are the rows with non-null ``firsts``. Each is compared with the later documents with which it shares
        both an open shingle and an eligible probe. A probe is eligible if its document frequency is at most the source's
        ``largest_crowd``, or if it is in ``firsts``, meaning it first occurs in that source. A document's ``marks`` and
        known passages arrive in a separate row from its text.
        """
        states, sources = (
            tile.filter(tile[name].is_valid()).sort_by("doc_id")
            for name in ("marks", "firsts")
        )
        block = tile.filter(pc.and_(tile["marks"].is_null(), tile["firsts"].is_null()))
        states = states.take(
            states["doc_id"].to_numpy().searchsorted(block["doc_id"].to_numpy())
        )
        cache = TextIndexCache(self.shingle_words)
        ids = block["doc_id"].to_numpy()
        targets = [index for _, index in cache.in_turn(block["text"].chunks)]
        known = [
            _drop_nested_passages(map(tuple, passages or ()))
            for passages in states["known"].to_pylist()
        ]
        probe_index, open_index = _index_probe_and_open_shingles(
            targets, states["marks"].to_pylist()
        )
        excerpts = ExcerptBatch(targets, known, self.min_words, self.percent)
        # Among sources with identical text, a document only needs the eligible one with the lowest id.
        matches, pending_by_text = defaultdict(list), {}
        source_rows = zip(
            *sources.select(["doc_id", "largest_crowd", "firsts"]).to_pydict().values()
        )
        for (text, source), (source_id, max_doc_freq, first_keys) in zip(
            cache.in_turn(sources["text"].chunks), source_rows
        ):
            if text not in pending_by_text:
                pending_by_text[text] = open_index.meet(source.keys)
            is_pending = pending_by_text[text]
            is_pending &= ids > source_id
            if not is_pending.any():
                continue
            is_eligible = probe_index.meet(source.keys, max_doc_freq)
            if first_keys:
                is_eligible |= probe_index.meet(np.array(first_keys, np.int64))
            eligible = np.flatnonzero(is_pending & is_eligible)
            is_pending[eligible] = False
            for i in (
                excerpts.may_gain(eligible, source, source_id)
                if len(eligible) >= _SEVERAL_TEXTS
                else eligible
            ).tolist():
                for first, stop, similarity in source.spans_in(
                    targets[i], self.min_words, self.percent
                ):
                    matches[i].append(
                        (
                            *targets[i].in_bytes(first, stop),
                            source_id,
                            similarity,
                            first,
                            stop,
                        )
                    )
        new_rows = [
            (int(ids[i]), *p)
            for i in matches
            for p in {*_drop_nested_passages(known[i] + matches[i])} - {*known[i]}
        ]
        return pa.Table.from_struct_array(pa.array(new_rows, _PASSAGE_ARROW_TYPE))


def _sort_by_document_position(
    postings: Postings,
) -> tuple[Postings, np.ndarray, np.ndarray]:
    """Group (doc_id, position, ...) postings by document and sort each group by position.

    Return the sorted postings, each posting's zero-based document index, and the group offsets.
    """
    order, offsets = group_indices(postings[0])
    doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = order[
        stable_argsort(doc_indices * (postings[1].max() + 1) + postings[1].take(order))
    ]
    return postings.take(order, axis=1), doc_indices, offsets


def _group_shingles_by_document(
    index: DataFrame, expected: int, passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Collect the ordered shared shingles of each document that ``passages`` may not fully resolve.

    Uses the bound from :meth:`PassageRule._in_question`, treating every shingle not seen before as a repeat. Passages
    are shuffled along with the postings, encoded with a document frequency of zero and ``stop`` in the key field.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        for batch in batches:
            cuts = batch.select(["doc_id", "first", "stop"]).drop_null()
            yield np.vstack(
                [*map(np.asarray, cuts.columns), np.zeros((2, len(cuts)), np.int64)]
            )
            for keys, sources, doc_freqs, ids, places in iter_shared_postings(
                [batch.filter(batch["members"].is_valid())]
            ):
                yield np.stack([ids, places, keys, doc_freqs, sources < ids])

    def pack_entries(raw_postings: Postings) -> pa.Table:
        postings, doc_indices, offsets = _sort_by_document_position(raw_postings)
        is_entry = postings[3] > 0
        seen = np.flatnonzero(postings[4])
        global_places = doc_indices << 32 | postings[1]
        places = global_places[seen]
        ranks = np.arange(len(seen))
        cuts = np.flatnonzero(~is_entry)
        covered_until = np.maximum.accumulate(
            np.append(0, doc_indices[cuts] << 32 | postings[2, cuts])
        )
        is_open = (
            covered_until[global_places[cuts].searchsorted(places, "right")] <= places
        )
        is_pending = np.zeros(len(offsets) - 1, bool)
        is_pending[
            doc_indices[
                seen[
                    is_open
                    & (rule.dense_until(places, is_entry.cumsum()[seen]) >= ranks)
                ]
            ]
        ] = True
        selected = np.flatnonzero(is_entry & is_pending[doc_indices])
        content = np.rec.fromarrays(
            postings[1:].take(selected, axis=1), _ENTRY_DTYPE
        ).view(np.uint8)
        entries = unflatten_bytes(
            content, run_borders(doc_indices[selected]) * _ENTRY_DTYPE.itemsize
        )
        return pa.table(
            {"doc_id": postings[0, offsets[:-1][is_pending]], "entries": entries}
        )

    rows = index.unionByName(
        passages.select("doc_id", "first", "stop"), allowMissingColumns=True
    )
    return map_reduce_postings(
        rows,
        emit_postings,
        pack_entries,
        "doc_id bigint, entries binary",
        expected=expected,
    )


def _unpack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each document's binary ``entries`` into a new list column, ``shared``."""
    for batch in iter_row_slices(batches, "entries"):
        content, offsets = flatten_bytes(batch["entries"])
        entries = pa.StructArray.from_arrays(
            [content.view(_ENTRY_DTYPE)[name].copy() for name in _ENTRY_DTYPE.names],
            _ENTRY_DTYPE.names,
        )
        yield batch.append_column(
            "shared",
            pa.LargeListArray.from_arrays(offsets // _ENTRY_DTYPE.itemsize, entries),
        )


def _join_intervals(index: DataFrame, expected: int, rule: PassageRule) -> DataFrame:
    """Sweep each document's matched windows and pair it with the sources that enough overlapping windows agree on."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        for keys, sources, _, ids, starts, slacks in iter_shared_postings(batches):
            sort_keys = starts * rule.hashes + (keys & _FUNCTION_MASK)
            yield np.stack([ids, sort_keys, slacks, sources]).compress(
                sources < ids, axis=1
            )

    def sweep_windows(raw_postings: Postings) -> pa.Table:
        (ids, sort_keys, slacks, sources), doc_indices, offsets = (
            _sort_by_document_position(raw_postings)
        )
        (starts, hash_indices), votes = np.divmod(sort_keys, rule.hashes), np.zeros(
            len(ids), np.int64
        )
        for hash_idx in range(rule.hashes):
            latest = np.maximum.accumulate(
                np.where(hash_indices == hash_idx, np.arange(len(ids)), -1)
            )
            is_active = (latest >= offsets[doc_indices]) & (
                (starts + slacks)[latest] >= starts
            )
            votes += is_active & (sources[latest] == sources)
        candidates = np.stack([ids, sources]).compress(votes >= rule.agreeing, axis=1)
        pairs = np.unique(
            candidates[:, np.union1d(*map(run_borders, candidates))[:-1]], axis=1
        )
        return pa.table({"doc_id": pairs[0], "source_id": pairs[1]})

    return map_reduce_postings(
        index,
        emit_postings,
        sweep_windows,
        "doc_id bigint, source_id bigint",
        expected=expected,
    )


def _verify_pairs(docs: DataFrame, pairs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the passages that each ``doc_id`` shares with its ``source_id``."""
    targets = (
        select_id_and_text(docs)
        .toDF("doc_id", "own")
        .join(broadcast_if_small(pairs, 2), "doc_id")
    )
    paired = join_dimension(
        targets,
        select_texts_by_id(docs, pairs.select("source_id")),
        {"source_id": "doc_id"},
        "inner",
    )
    return paired.mapInArrow(rule.verify, _PASSAGES_SCHEMA)


def _required_block_count(block_bytes: int) -> Column:
    """Return an aggregate for the number of blocks needed to hold the documents, based on their ``size``."""
    return F.ceil(F.sum(F.col("size") + _BYTES_PER_DOCUMENT) / block_bytes).alias(
        "blocks"
    )


def _assign_blocks(unresolved: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition unresolved documents into blocks, co-locating those with the same earliest source."""
    keyed = unresolved.select(
        "doc_id",
        "size",
        "known",
        "probes",
        "marks",
        F.coalesce("family", "busiest").alias("family"),
    )
    with_counts = join_dimension(
        keyed,
        keyed.groupBy("family").agg(_required_block_count(_BLOCK_BYTES)),
        "family",
    )
    block = F.pmod(
        F.hash("family") + F.pmod(F.xxhash64("doc_id"), "blocks"), F.lit(num_blocks)
    )
    return materialize(
        with_counts.select(block.alias("block"), "doc_id", "known", "probes", "marks")
    )


def _build_tiles(
    docs: DataFrame,
    targets: DataFrame,
    shared: DataFrame,
    sizes: DataFrame,
    sample_size: int,
) -> DataFrame:
    """Build tiles that pair each ``block`` of ``targets`` with each ``part`` of the sources eligible for its probes."""
    # Sample by document id so that all shingles of a passage select the same few sources.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_LOTS))
    is_sampled = F.col("crowd") * bucket < sample_size * _LOTS
    postings = shared.select(
        "key", "source_id", "crowd", F.explode("holders").alias("doc_id")
    )
    eligible = postings.filter(is_sampled | (F.col("source_id") == F.col("doc_id")))
    probes = (
        targets.withColumn("key", F.explode("probes"))
        .groupBy("block", "key")
        .agg(F.max("doc_id").alias("latest"))
    )
    sources = materialize(
        join_dimension(
            eligible.select(
                "key", "doc_id", F.when(~is_sampled, F.col("key")).alias("first")
            ),
            probes,
            "key",
            "inner",
        )
        .filter("doc_id < latest")
        .select("block", "doc_id", "first")
        .distinct()
        .join(sizes, "doc_id")
        .groupBy("block", "doc_id", "size")
        .agg(F.collect_list("first").alias("firsts"))
    )
    part_counts = sources.groupBy("block").agg(_required_block_count(_HOLDER_BYTES))
    target_assignments = join_dimension(targets, part_counts, "block", "inner").select(
        "block",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
        "doc_id",
        "marks",
        "known",
    )
    source_assignments = join_dimension(sources, part_counts, "block", "inner").select(
        "block",
        F.pmod(F.xxhash64("block", "doc_id"), "blocks").alias("part"),
        "doc_id",
        "firsts",
        F.floor(F.try_divide(F.lit(sample_size * _LOTS - 1), bucket)).alias(
            "largest_crowd"
        ),
    )
    assignments = target_assignments.drop("marks", "known").unionByName(
        source_assignments, allowMissingColumns=True
    )
    texts = docs.join(
        broadcast_if_small(
            assignments, 5 + F.coalesce(F.array_size("firsts"), F.lit(0))
        ),
        "doc_id",
    )
    tiles = texts.unionByName(target_assignments, allowMissingColumns=True)
    return tiles.repartition(get_shuffle_partitions(docs.sparkSession), "block", "part")


def _find_unresolved(
    pending: DataFrame, sizes: DataFrame, passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the ``pending`` documents that ``passages`` leave unresolved. See :meth:`PassageRule.questions`."""
    passages_by_doc = passages.groupBy("doc_id").agg(
        F.collect_set(F.array("first", "stop")).alias("cuts"),
        F.collect_set(F.array("start", "end", "source_id")).alias("known"),
        F.min("source_id").alias("family"),
    )
    values_per_row = 3 + 6 * F.coalesce(F.array_size("known"), F.lit(0))
    states = broadcast_if_small(
        sizes.join(passages_by_doc, "doc_id", "left"), values_per_row
    )
    return pending.join(states, "doc_id").mapInArrow(rule.questions, _UNRESOLVED_SCHEMA)


def _filter_posting_lists(shared: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Filter the posting lists to shingles that unresolved documents share with earlier ones.

    Uses a Bloom filter, which admits a few false positives but can be broadcast when the key list is far too large.
    """
    keys = unresolved.select(F.explode("seen").alias("key"))
    num_slots = (
        1 + keys.agg(F.approx_count_distinct("key")).first()[0] // _KEYS_PER_SLOT
    )
    slot = F.pmod(F.shiftright("key", 6 * _BITS_PER_KEY), F.lit(num_slots))
    key_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {6 * bit}) & 63))"
            for bit in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = broadcast_if_small(
        keys.groupBy(slot.alias("slot")).agg(F.bit_or(key_mask).alias("bits")), 2
    )
    matched = (
        shared.withColumn("slot", slot)
        .join(bloom_filter, "slot")
        .filter(F.col("bits").bitwiseAND(key_mask) == key_mask)
    )
    return matched.select(*shared.columns)


def _find_candidate_sources(
    shared: DataFrame, unresolved: DataFrame, sizes: DataFrame, rule: PassageRule
) -> DataFrame:
    """Filter ``sizes`` to sources that share enough shingle weight, across all unresolved documents, for a passage.

    Most documents share only a boilerplate line or a coincidental phrase, so their texts need not be fetched.
    """
    weight_pairs = unresolved.select(F.explode("heavy").alias("pair"))
    weights = weight_pairs.groupBy(F.col("pair")[0].alias("key")).agg(
        F.max(F.col("pair")[1]).alias("weight")
    )
    candidates = (
        shared.join(broadcast_if_small(weights, 2), "key", "left")
        .select(
            F.explode("holders").alias("doc_id"),
            F.coalesce("weight", F.lit(int(rule.weight()))).alias("weight"),
        )
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("weight"))
        .filter(100 * F.col("weight") >= rule.percent * _PASSAGE_WEIGHT)
    )
    return broadcast_if_small(sizes.join(candidates, "doc_id", "left_semi"), 2)


def _add_passages_from_other_sources(
    docs: DataFrame,
    sizes: DataFrame,
    estimated_words: int,
    passages: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Add passages matched in the other documents that share shingles, unless they are nested in known passages."""
    with scope(docs.sparkSession) as keep:
        index, num_postings = build_shared_key_index(
            docs,
            rule.shingles,
            fields=3,
            expected=estimated_words,
            turns=_SHINGLE_PASSES,
        )
        pending = materialize(
            _group_shingles_by_document(index, num_postings, passages, rule)
        )
        unresolved = keep(_find_unresolved(pending, sizes, passages, rule))
        shared = keep(_filter_posting_lists(build_posting_lists(index), unresolved))
    sample_size = _HANDFUL
    while True:
        max_doc_freq, num_blocks = unresolved.agg(
            F.max("crowd"), _required_block_count(_BLOCK_BYTES)
        ).first()
        if max_doc_freq is None:
            return passages
        sources = _find_candidate_sources(shared, unresolved, sizes, rule)
        tiles = _build_tiles(
            docs, _assign_blocks(unresolved, num_blocks), shared, sources, sample_size
        ).groupBy("block", "part")
        passages = passages.union(
            materialize(
                tiles.applyInArrow(
                    lambda tile: rule.further_passages(tile), _PASSAGES_SCHEMA
                )
            )
        )
        if max_doc_freq <= sample_size:
            return passages
        remaining = unresolved.filter(F.col("crowd") > sample_size)
        pending = remaining.select("doc_id", "entries")
        unresolved = materialize(
            _find_unresolved(
                pending, remaining.select("doc_id", "size"), passages, rule
            )
        )
        shared = materialize(_filter_posting_lists(shared, unresolved))
        sample_size *= _HANDFUL


def _find_ordered_passages(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the rows of :func:`find_duplicate_passages` plus ``reached``, the maximum end of preceding passages."""
    valid_docs = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    with brief_shuffles(docs.sparkSession):
        sizes = materialize(
            valid_docs.groupBy("doc_id").agg(F.sum(F.length("text")).alias("size"))
        )
        estimated_words = (sizes.agg(F.sum("size")).first()[0] or 0) // _BYTES_PER_WORD
        estimated_windows = (
            2
            * rule.hashes
            * estimated_words
            // (rule.min_words - rule.shingle_words + 1)
        )
        with scope(docs.sparkSession) as keep:
            index, num_postings = build_shared_key_index(
                valid_docs, rule.windows, fields=4, expected=estimated_windows
            )
            passages = keep(
                _verify_pairs(
                    valid_docs,
                    materialize(_join_intervals(index, num_postings, rule)),
                    rule,
                )
            )
        passages = _add_passages_from_other_sources(
            valid_docs, sizes, estimated_words, passages, rule
        )
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), "source_id", "similarity"
    )
    max_prev_end = F.coalesce(
        F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    return (
        passages.drop("first", "stop")
        .withColumn("reached", max_prev_end)
        .filter("end > reached")
    )


def find_duplicate_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``source_id`` and ``similarity`` for passages found in earlier documents.

    Offsets are zero-based UTF-8 byte positions with an exclusive end. Passages may overlap but are never nested.
    """
    return _find_ordered_passages(docs, rule).drop("reached")


def _remove_passages(text: Column, passages: Column) -> Column:
    """Remove ``passages`` from ``text``. They must be sorted and carry ``reached``, the maximum preceding end offset."""
    content = text.cast("binary")

    def extract_gap_before(passage: Column) -> Column:
        return F.substring(
            content, passage["reached"] + 1, passage["start"] - passage["reached"]
        ).cast("string")

    tail = F.substring(
        content, F.array_max(passages["end"]) + 1, F.length(content)
    ).cast("string")
    return F.concat(F.array_join(F.transform(passages, extract_gap_before), ""), tail)


def drop_duplicate_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove the passages found by :func:`find_duplicate_passages` from ``text`` and list them in ``passages``.

    All rows are returned. The lowest ``doc_id`` keeps each passage, repeats within a document are preserved, and nested
    passages are not listed. Null, empty or too-short texts and rows with a null id are unchanged. Rows that share an id
    are treated as one document and get the same text. Other columns pass through, and an existing ``passages`` column
    is replaced.
    """
    fields = ("start", "end", "source_id", "similarity")
    passages_by_doc = (
        _find_ordered_passages(docs, rule)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*fields, "reached"))).alias("passages")
        )
    )
    passages = F.col("passages")
    cleaned_text = F.when(passages.isNull(), F.col("text")).otherwise(
        _remove_passages(F.col("text"), passages)
    )
    removed_passages = F.coalesce(
        F.transform(passages, lambda passage: passage.dropFields("reached")), F.array()
    )
    return (
        docs.drop("passages")
        .join(
            broadcast_if_small(passages_by_doc, 1 + 5 * F.size(passages)),
            "doc_id",
            "left",
        )
        .withColumns({"text": cleaned_text, "passages": removed_passages})
    )
