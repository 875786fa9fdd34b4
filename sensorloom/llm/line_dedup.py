"""Fuzzy line deduplication: SimHash character n-grams, join on blocking keys, and verify by edit distance.

Each line is normalised by lowercasing it and collapsing non-alphanumeric ASCII to single spaces. Its features are its
circular n-grams of four code points. An edit changes at most four n-grams, so lines that are 90% similar share at
least 60% of them, regardless of length, script or word count.

If a blocking key ("block") were a majority vote over all features, those edits would flip a bit in every block.
Instead, each block is anchored at one n-gram, which samples one n-gram (a "voter") from each of the next few windows
of the line. The block is unchanged if the edits miss these n-grams, and it rarely collides with unrelated lines of any
length. Each line keeps its smallest blocks, so near-duplicates select the same ones. A block's position shifts by at
most the number of edits, which rules out most accidental collisions. The remaining candidate pairs are filtered by a
SimHash over all features and then compared exactly.

The blocks are several times larger than the text. Since only lines of similar length can match, the join runs over
overlapping length bands, and only one band's blocks are materialized at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.arrays import (
    GOLDEN_GAMMA,
    decode_utf8,
    lengths_to_offsets,
    bounded_spans,
    unflatten_bytes,
    flatten_bytes,
    pack_rows,
    ragged_indices,
    rehash,
    iter_row_slices,
    run_borders,
    mix64,
    stable_argsort,
)
from sensorloom.llm.components import label_components, with_component
from sensorloom.llm.documents import bind, broadcast_if_small, select_id_and_text
from sensorloom.llm.edit_distance import LineComparer
from sensorloom.llm.linking import PairVerifier, PairMatcher, link_groups
from sensorloom.llm.postings import (
    HOT_KEY_THRESHOLD,
    Postings,
    map_reduce_shared_postings,
)
from sensorloom.llm.words import SPACE, Spans, split_at_spaces, translate
from sensorloom.operators.joins import join_dimension
from sensorloom.sources.scratch import brief_shuffles, materialize, scope

# Must be a power of two, because n-gram hashes are built by repeated doubling.
_NGRAM_SIZE = 4
# Each voter is sampled from a window of this many n-grams, so it tolerates insertions and deletions before it.
_STRETCH = 8
_STRIDE = _STRETCH + _NGRAM_SIZE
# Windows overlap in short lines, so one edit can change several voters. Short lines get more blocks to compensate.
_SHORT_LINE, _SHORT_LINE_FACTOR = 48, 3
# Blocks are sorted with their ring index (one ring per pass over a line) in the high bits. Rings never outnumber n-grams.
_BLOCK_BITS = 48
_RING_BITS = 16
_GRAMS_AT_ONCE = 12_000
_SKETCH_WORDS = 8
# A band holds one block per this many characters of total text, which keeps it smaller than the text. It must still
# be large enough to justify a scan of all lines.
_CHARACTERS_PER_BLOCK = 14
_FEWEST_BAND_BLOCKS = 1 << 22
# Wildcard position for a block that occurs more than once in a line. Other positions are 1-based.
_ANY_POSITION = 0
# Lines are treated as exact duplicates if two order-sensitive 64-bit hashes of their words match.
_LINE_KEY_COLUMNS = ("wording_0", "wording_1")
_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_LOWEST_BITS = np.uint64(0x0101010101010101)
# Fingerprinting makes many passes over the words. Slices of this size keep them in the CPU cache.
_CACHED_BYTES = 1 << 18


def simhash(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each segment of 64-bit hashes. Segments must be non-empty.

    Eight bits are counted at a time in one-byte counters, so segments are summed in chunks of at most 255.
    """
    sizes = np.diff(offsets)
    chunk_counts = -(-sizes // 255)
    segment_idx, chunk_idx = ragged_indices(chunk_counts)
    starts = offsets[segment_idx] + 255 * chunk_idx
    sums = [
        np.add.reduceat(features >> np.uint64(bit) & _LOWEST_BITS, starts)
        for bit in range(8)
    ]
    chunk_votes = np.stack(
        [total.view(np.uint8).reshape(-1, 8) for total in sums], axis=2
    ).reshape(-1, 64)
    votes = chunk_votes[lengths_to_offsets(chunk_counts)[:-1]].astype(np.int32)
    extra_chunks = np.flatnonzero(chunk_idx)
    flat_idx = 64 * segment_idx[extra_chunks, None] + np.arange(64)
    np.add.at(
        votes.ravel(),
        flat_idx.ravel(),
        chunk_votes[extra_chunks].astype(np.int32).ravel(),
    )
    # The first feature breaks ties, which would otherwise leave short lines with mostly zeros.
    tie_bits = np.unpackbits(
        features[offsets[:-1]].view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    return np.packbits(
        4 * votes + tie_bits > 2 * sizes[:, None].astype(np.int32), bitorder="little"
    ).view("<i8")


def _majority_bits(votes: np.ndarray) -> np.ndarray:
    """Return the bitwise majority across a small, odd number of rows."""
    if len(votes) == 3:
        return votes[0] & votes[1] | votes[2] & (votes[0] | votes[1])
    at_least = [~np.uint64(0)] + [np.uint64(0)] * (len(votes) // 2 + 1)
    for vote in votes:
        at_least[1:] = [
            current | previous & vote for previous, current in pairwise(at_least)
        ]
    return at_least[-1]


def _circular_ngrams(
    lines: list[str], lookahead: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return circular n-gram hashes, padded by ``lookahead`` per line, and the indices that exclude the padding."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    padding = lookahead + _NGRAM_SIZE - 1
    padded_text = "".join(
        line + (line * -(-padding // len(line)))[:padding] for line in lines
    )
    ngrams = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(np.uint64)
    for size in (1 << step for step in range(_NGRAM_SIZE.bit_length() - 1)):
        ngrams = (
            ngrams[:-size] * np.uint64(pow(int(GOLDEN_GAMMA), size, 2**64))
            + ngrams[size:]
        )
    return mix64(ngrams), np.arange(lengths.sum()) + np.repeat(
        padding * np.arange(len(lines)), lengths
    )


def fingerprint(lines: list[str]) -> np.ndarray:
    """Return one row per normalised line: its length, then the SimHash of its n-grams. Lines must be non-empty."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    features = np.take(*_circular_ngrams(lines))
    offsets = lengths_to_offsets(lengths)
    return np.column_stack(
        [
            lengths,
            *(
                simhash(rehash(features, seed), offsets)
                for seed in range(_SKETCH_WORDS)
            ),
        ]
    )


def _compute_blocks(lines: list[str], seeds: np.ndarray, num_voters: int) -> np.ndarray:
    """Compute the block anchored at each n-gram, sampling voters with each line's seed."""
    lookahead = num_voters * _STRIDE
    ngrams, anchor_idx = _circular_ngrams(lines, lookahead)
    ngrams ^= np.repeat(
        mix64(seeds), [len(line) + lookahead + _NGRAM_SIZE - 1 for line in lines]
    )[: len(ngrams)]
    hashes = ngrams.astype(np.uint32)
    multipliers = (ngrams[:-lookahead] >> np.uint64(32)).astype(np.uint32) | np.uint32(
        1
    )
    min_hashes = np.full((num_voters, len(multipliers)), ~np.uint32(0))
    for window, window_min in enumerate(min_hashes, 1):
        for offset in range(window * _STRIDE - _STRETCH, window * _STRIDE):
            np.minimum(
                window_min,
                hashes[offset : offset + len(multipliers)] * multipliers,
                out=window_min,
            )
        multipliers *= np.uint32(0x9E3779B1)
    return _majority_bits(
        mix64(min_hashes.take(anchor_idx, axis=1).astype(np.uint64))
    ) >> np.uint64(_RING_BITS)


def _block_counts(lengths: np.ndarray, count: int) -> np.ndarray:
    return np.where(lengths < _SHORT_LINE, _SHORT_LINE_FACTOR * count, count)


def _min_blocks_per_ring(
    blocks: np.ndarray, sizes: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each ring's smallest distinct blocks, and whether each block repeats within its ring."""
    sorted_blocks = np.sort(blocks)
    offsets = lengths_to_offsets(sizes)
    duplicate_idx = 1 + np.flatnonzero(sorted_blocks[1:] == sorted_blocks[:-1])
    distinct = np.delete(sorted_blocks, duplicate_idx)
    offsets = offsets - duplicate_idx.searchsorted(offsets)
    is_selected = blocks <= np.repeat(
        distinct[np.minimum(offsets[:-1] + limits, offsets[1:]) - 1], sizes
    )
    is_repeated = np.zeros(len(blocks), bool)
    if len(duplicate_idx):
        candidate_idx = np.flatnonzero(
            is_selected & np.repeat(np.diff(offsets) < sizes, sizes)
        )
        candidate_idx = candidate_idx[blocks[candidate_idx].argsort()]
        tie_idx = np.flatnonzero(np.diff(blocks[candidate_idx]) == 0)
        is_repeated[candidate_idx[tie_idx]], is_selected[candidate_idx[tie_idx + 1]] = (
            True,
            False,
        )
    selected_idx = np.flatnonzero(is_selected)
    return selected_idx, is_repeated[selected_idx]


def select_min_blocks(
    lines: list[str], num_voters: int, count: int
) -> Iterator[Postings]:
    """Yield postings (block, line index, line length, position) for each line's ``count`` smallest blocks.

    Short lines get more blocks. A line with too few n-grams is traversed several times, with a new seed for each pass.
    """
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    counts = _block_counts(lengths, count)
    line_idx, pass_idx = ragged_indices(-(-counts // lengths))
    sizes = lengths[line_idx]
    limits = counts[line_idx] - pass_idx * sizes
    for start, stop in bounded_spans(lengths_to_offsets(sizes), _GRAMS_AT_ONCE):
        blocks = _compute_blocks(
            [lines[i] for i in line_idx[start:stop]],
            pass_idx[start:stop].view(np.uint64),
            num_voters,
        )
        blocks |= np.repeat(
            np.arange(stop - start, dtype=np.uint64) << np.uint64(_BLOCK_BITS),
            sizes[start:stop],
        )
        ngram_idx, is_repeated = _min_blocks_per_ring(
            blocks, sizes[start:stop], limits[start:stop]
        )
        ring_idx = (blocks[ngram_idx] >> np.uint64(_BLOCK_BITS)).view(np.int64)
        positions = 1 + ngram_idx - lengths_to_offsets(sizes[start:stop])[ring_idx]
        positions[is_repeated] = _ANY_POSITION
        ring_idx += start
        yield np.stack(
            [
                blocks[ngram_idx].view(np.int64) & (1 << _BLOCK_BITS) - 1,
                line_idx[ring_idx],
                sizes[ring_idx],
                positions,
            ]
        )


def _join_words(text_bytes: np.ndarray, words: Spans, offsets: np.ndarray) -> pa.Array:
    """Join the words between consecutive offsets with single spaces."""
    lengths = words.ends - words.starts + 1
    keep_mask = np.append(text_bytes != SPACE, False)
    lengths[offsets[1:] - 1] -= 1
    keep_mask[np.delete(words.ends, offsets[1:] - 1)] = True
    return unflatten_bytes(
        text_bytes[keep_mask[:-1]], lengths_to_offsets(lengths)[offsets]
    )


def _explode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per line that contains a word, with its normalised ``content`` and that content's ``length``."""
    for batch in iter_row_slices(batches, "text", _CACHED_BYTES):
        content, doc_offsets = flatten_bytes(pc.utf8_lower(decode_utf8(batch["text"])))
        line_offsets = np.union1d(doc_offsets, np.flatnonzero(content == ord("\n")) + 1)
        words = split_at_spaces(
            text_bytes := translate(content, _ALPHANUMERIC), line_offsets
        )
        line_idx = np.flatnonzero(np.diff(words.borders))
        if not len(line_idx):
            continue
        doc_idx = np.searchsorted(doc_offsets, line_offsets[line_idx], "right") - 1
        offsets = np.append(words.borders[line_idx], len(words.hashes))
        positional_hashes = (
            words.hashes
            + ragged_indices(np.diff(offsets))[1].view(np.uint64) * GOLDEN_GAMMA
        )
        keys = (
            np.add.reduceat(rehash(positional_hashes, seed), offsets[:-1]).view(
                np.int64
            )
            for seed in range(len(_LINE_KEY_COLUMNS))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "line": (
                    line_idx - np.searchsorted(line_offsets, doc_offsets)[doc_idx]
                ).astype(np.int32),
                **dict(zip(_LINE_KEY_COLUMNS, keys)),
                "content": (normalised := _join_words(text_bytes, words, offsets)),
                "length": pc.utf8_length(decode_utf8(normalised)),
            }
        )


@dataclass(frozen=True)
class LineSimilarityRule:
    """Criteria for matching two distinct lines as near-duplicates.

    Lines match if their edit similarity is at least ``percent``. They are only compared if they share one of their
    ``blocks`` and their fingerprints differ in at most ``distance`` of 512 bits. More blocks improve recall near the
    threshold. More ``voters`` per block (must be odd) greatly reduce accidental collisions but require more blocks.
    """

    percent: int = 90
    distance: int = 200
    voters: int = 3
    blocks: int = 128

    def _lengths_allow(
        self, left_lengths: np.ndarray, right_lengths: np.ndarray
    ) -> np.ndarray:
        return 100 * np.minimum(
            left_lengths, right_lengths
        ) >= self.percent * np.maximum(left_lengths, right_lengths)

    def tier(self, length: Column) -> Column:
        """Bin lengths into logarithmic tiers just wide enough that matching lines are at most one tier apart."""
        return F.floor(
            F.log(length)
            / (math.log(100.01 / self.percent) if self.percent else math.inf)
        )

    def bands(
        self, lengths: np.ndarray, line_counts: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (min length, max length, block count) bands such that any two lines that could match share a band.

        ``line_counts`` is the number of lines for each of the ascending ``lengths``. A band is closed only once it has
        twice as many new blocks as it shares with the next band, so the overlaps add at most 50% more work.
        """
        offsets = lengths_to_offsets(line_counts * _block_counts(lengths, self.blocks))
        capacity = max(
            _FEWEST_BAND_BLOCKS, int(lengths @ line_counts) // _CHARACTERS_PER_BLOCK
        )
        bands, start, prev_end = [], 0, 0
        for i, overlap_start in enumerate(
            np.searchsorted(100 * lengths, self.percent * lengths).tolist()
        ):
            can_split = i > prev_end and offsets[i] - offsets[prev_end] >= 2 * (
                offsets[i] - offsets[overlap_start]
            )
            if can_split and offsets[i + 1] - offsets[start] > capacity:
                bands.append(
                    (
                        int(lengths[start]),
                        int(lengths[i - 1]),
                        int(offsets[i] - offsets[start]),
                    )
                )
                start, prev_end = overlap_start, i
        remaining_lengths = lengths[start:].tolist() or [0]
        return [
            *bands,
            (
                remaining_lengths[0],
                remaining_lengths[-1],
                int(offsets[-1] - offsets[start]),
            ),
        ]

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        """Yield postings (block, line id, line length, position), skipping lines too short to allow any edit."""
        for batch in iter_row_slices(batches, "content"):
            lines = decode_utf8(batch["content"]).to_pylist()
            lengths = np.fromiter(map(len, lines), np.int64, len(lines))
            eligible_idx = np.flatnonzero(self._lengths_allow(lengths, lengths + 1))
            ids = batch["id"].to_numpy()[eligible_idx]
            for postings in select_min_blocks(
                [lines[i] for i in eligible_idx], self.voters, self.blocks
            ):
                postings[1] = ids[postings[1]]
                yield postings

    def meetings(self, postings: Postings) -> pa.Table:
        """Bucket the lines that share a block at positions consistent with the allowed number of edits.

        Returns ``bucket``, ``id`` and ``crowd`` (the bucket size). The bucket key is a hash of the member ids, so the
        same lines form one bucket however many blocks they share. A hot block becomes a bucket without filtering.
        """
        sizes = np.diff(run_borders(postings[0]))
        key_counts = np.repeat(sizes, sizes)
        hot_postings = postings.compress(key_counts > HOT_KEY_THRESHOLD, axis=1)
        cold_idx = np.flatnonzero(key_counts <= HOT_KEY_THRESHOLD)
        sort_keys = (
            np.repeat(np.arange(len(sizes)) * (postings[2].max(initial=0) + 1), sizes)
            + postings[2]
        )
        blocks, ids, lengths, positions = postings.take(
            cold_idx[stable_argsort(sort_keys[cold_idx])], axis=1
        )
        labels = np.arange(len(ids))
        left = np.arange(len(ids))
        for step in range(1, HOT_KEY_THRESHOLD):
            left = left[left + step < len(ids)]
            is_candidate = (blocks[left] == blocks[left + step]) & self._lengths_allow(
                lengths[left], lengths[left + step]
            )
            if not len(left := left[is_candidate]):
                break
            shorter = left[labels[left] != labels[left + step]]
            longer = shorter + step
            shift = positions[longer] - positions[shorter]
            min_edits = np.abs(shift) + np.abs(
                lengths[longer] - lengths[shorter] - shift
            )
            min_edits[
                (positions[shorter] == _ANY_POSITION)
                | (positions[longer] == _ANY_POSITION)
            ] = 0
            if (
                is_aligned := 100 * min_edits <= (100 - self.percent) * lengths[longer]
            ).any():
                labels = label_components(
                    len(ids), labels[np.stack([shorter, longer])[:, is_aligned]]
                )[labels]
        bucket_keys = np.zeros(len(ids), np.int64)
        bucket_sizes = np.bincount(labels)[labels]
        np.add.at(bucket_keys, labels, rehash(ids.view(np.uint64), 0).view(np.int64))
        members = np.stack([bucket_keys[labels], ids, bucket_sizes])[
            :, bucket_sizes > 1
        ]
        columns = np.hstack(
            [
                members,
                np.vstack(
                    [hot_postings[:2], key_counts[key_counts > HOT_KEY_THRESHOLD]]
                ),
            ]
        )
        return pa.table(dict(zip(("bucket", "id", "crowd"), columns)))

    def sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each line's fingerprint as ``sketch``."""
        for batch in iter_row_slices(batches, "content", _CACHED_BYTES):
            yield batch.append_column(
                "sketch",
                pack_rows(fingerprint(decode_utf8(batch["content"]).to_pylist())),
            )

    def screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the fingerprint pairs that pass the length and Hamming distance thresholds."""
        left_words = left.view(np.uint64)[:, None]
        right_words = right.view(np.uint64)
        is_close = (
            np.bitwise_count(left_words[..., 1:] ^ right_words[:, 1:]).sum(axis=2)
            <= self.distance
        )
        return is_close & self._lengths_allow(left_words[..., 0], right_words[:, 0])

    def prepare(self, lines: pa.Array) -> PairVerifier:
        """Build an edit similarity verifier for the given normalised lines."""
        return LineComparer(decode_utf8(lines).to_pylist(), self.percent).are_similar


def _find_bucket_members(
    lines: DataFrame, distinct_lines: DataFrame, rule: LineSimilarityRule
) -> DataFrame:
    """Return ``bucket``, ``id`` and ``crowd`` for distinct lines that share a bucket, one length band at a time."""
    length_histogram = np.array(
        sorted(distinct_lines.groupBy("length").count().collect()), np.int64
    ).reshape(-1, 2)
    duplicate_ids = broadcast_if_small(
        lines.select("id").join(distinct_lines, "id", "left_anti")
    )
    schema = "bucket bigint, id bigint, crowd bigint"
    band_results = []
    for min_length, max_length, num_blocks in rule.bands(*length_histogram.T):
        band = lines.filter(F.col("length").between(min_length, max_length)).select(
            "id", "content"
        )
        band = band.join(duplicate_ids, "id", "left_anti")
        members = map_reduce_shared_postings(
            band, rule.postings, rule.meetings, schema, fields=4, expected=num_blocks
        )
        band_results.append(materialize(members.distinct()))
    return (
        band_results[0]
        if len(band_results) == 1
        else reduce(DataFrame.union, band_results).distinct()
    )


def _find_candidate_lines(
    docs: DataFrame, rule: LineSimilarityRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the occurrences of repeated or bucketed lines, the bucket members, and the members' contents.

    Exact duplicates share one ``id``. All other lines are as large as the corpus, so they are released before comparing.
    """
    key_schema = ", ".join(f"{name} bigint" for name in _LINE_KEY_COLUMNS)
    schema = f"doc_id bigint, line int, {key_schema}, content binary, length int"
    docs_with_id = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    with scope(docs.sparkSession) as keep:
        lines = materialize(
            docs_with_id.mapInArrow(_explode_lines, schema).withColumn(
                "id", F.monotonically_increasing_id()
            )
        )
        min_exprs = (F.min(name).alias(name) for name in ("id", "length"))
        distinct_lines = materialize(
            lines.groupBy(*_LINE_KEY_COLUMNS).agg(
                F.count("*").alias("copies"), *min_exprs
            )
        )

        members = keep(_find_bucket_members(lines, distinct_lines, rule))
        candidates = broadcast_if_small(
            members.select("id", F.lit(True).alias("is_candidate")).distinct(), 2
        )
        id_lookup = (
            distinct_lines.join(candidates, "id", "left")
            .filter("is_candidate OR copies > 1")
            .select(*_LINE_KEY_COLUMNS, "id")
        )
        occurrences = join_dimension(
            lines.drop("id"), id_lookup, _LINE_KEY_COLUMNS, "inner"
        ).select("doc_id", "line", "id")
        return (
            keep(occurrences),
            members,
            keep(
                lines.select("id", "length", "content").join(
                    candidates, "id", "left_semi"
                )
            ),
        )


def find_duplicate_lines(
    docs: DataFrame,
    rule: LineSimilarityRule = LineSimilarityRule(),
    *,
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and 0-based ``line`` for each duplicate to remove, with ``kept_doc_id`` and ``kept_line``.

    Each connected component of exact and near-duplicates retains its first line in the smallest ``doc_id``.
    """
    with brief_shuffles(docs.sparkSession), scope(docs.sparkSession) as keep:
        occurrences, members, contents = _find_candidate_lines(docs, rule)
        tiered = contents.select(
            "id", rule.tier(F.col("length")).alias("tier"), "content"
        )
        items = tiered.mapInArrow(
            rule.sketches, "id bigint, tier bigint, content binary, sketch binary"
        )
        components = link_groups(
            members,
            items,
            PairMatcher(rule.screen, rule.prepare),
            block_size=block_size,
        )
        labelled = keep(with_component(occurrences, components))

    location = F.struct("doc_id", "line")
    return (
        join_dimension(
            labelled,
            labelled.groupBy("component").agg(F.min(location).alias("kept")),
            "component",
            "inner",
        )
        .filter(location != F.col("kept"))
        .select(
            "doc_id",
            "line",
            F.col("kept.doc_id").alias("kept_doc_id"),
            F.col("kept.line").alias("kept_line"),
        )
    )


def drop_duplicate_lines(
    docs: DataFrame,
    rule: LineSimilarityRule = LineSimilarityRule(),
    *,
    block_size: int = 256,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and record their line numbers in ``removed_lines``.

    Lines are split on line feeds. Lines without a letter or digit, null and empty texts, and rows without an id are
    always preserved. Rows that share an id are treated as one document and get the same text. Other columns pass
    through, and an existing ``removed_lines`` column is replaced.
    """
    duplicates = find_duplicate_lines(docs, rule, block_size=block_size)
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")
    )
    removed = F.col("removed_lines")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(line_numbers, lambda i: F.get(lines, i)), "\n")

    cleaned = F.when(removed.isNull(), F.col("text")).otherwise(
        bind(F.split("text", "\n"), join_remaining_lines)
    )
    return (
        docs.drop("removed_lines")
        .join(broadcast_if_small(removed_by_doc, 1 + F.size(removed)), "doc_id", "left")
        .withColumns(
            {
                "text": cleaned,
                "removed_lines": F.coalesce(removed, F.array().cast("array<int>")),
            }
        )
    )
