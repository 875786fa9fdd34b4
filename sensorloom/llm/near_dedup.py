"""Near-duplicate detection with SetSketch: LSH banding, likelihood-based similarity estimates, exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.arrays import (
    lengths_to_offsets,
    pack_rows,
    ragged_indices,
    releases_memory,
    iter_row_slices,
    run_borders,
)
from sensorloom.llm.components import with_component
from sensorloom.llm.documents import (
    select_id_and_text,
    filter_kept_documents,
    select_texts_by_id,
)
from sensorloom.llm.linking import (
    PairVerifier,
    PairMatcher,
    link_groups,
    prune_singleton_buckets,
)
from sensorloom.llm.set_sketch import estimate_similarity, sketch_sets
from sensorloom.llm.words import distinct_hashes, shingle, split_words
from sensorloom.operators.joins import join_dimension
from sensorloom.sources.schemas import to_ddl
from sensorloom.sources.scratch import materialize

_SKETCH_COLUMNS = {
    "doc_id": "bigint",
    "n_shingles": "bigint",
    "digest": "binary",
    "sketch": "binary",
}
# Serialized sketch layout: four bytes for the set size, followed by two bytes per register.
_SIZE_BYTES = 4
# Pairs whose estimate is at most this many standard errors below the threshold are still verified.
_MARGIN = 5


@dataclass(frozen=True)
class NearDuplicateRule:
    """Match two texts if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``%.

    With the default bands, the probability that a pair shares no band is five in a million exactly at the threshold,
    and less than one in ten billion at 85% similarity.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    band_registers: int = 4

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers

    @releases_memory
    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's distinct shingle count, sketch, and text digest for exact deduplication."""
        for batch in iter_row_slices(batches, "text"):
            shingles = shingle(split_words(batch["text"]), self.words)
            hashes, offsets = distinct_hashes(shingles.hashes, shingles.borders)
            sizes = np.diff(offsets)
            registers = sketch_sets(hashes, offsets, self.registers)
            sketches = pack_rows(
                np.hstack([sizes.astype("<u4")[:, None].view("<u2"), registers])
            )
            digests = pa.array(
                [hashlib.sha256(text).digest() for text in batch["text"].to_pylist()],
                pa.binary(),
            )
            yield pa.record_batch(
                [batch["doc_id"], sizes, digests, sketches], list(_SKETCH_COLUMNS)
            )

    def screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of sketch pairs with compatible set sizes and an estimate near or above the threshold."""
        left_sizes, right_sizes = (
            side[:, :_SIZE_BYTES].view("<u4")[:, 0].astype(np.int64)
            for side in (left, right)
        )
        left_registers, right_registers = (
            side[:, _SIZE_BYTES:].view("<u2") for side in (left, right)
        )
        n_higher = (left_registers[:, None] > right_registers).sum(axis=2)
        n_lower = (left_registers[:, None] < right_registers).sum(axis=2)
        is_candidate = 100 * np.minimum.outer(
            left_sizes, right_sizes
        ) >= self.percent * np.maximum.outer(left_sizes, right_sizes)
        if is_candidate.any():
            left_fraction = left_sizes[:, None] / np.add.outer(left_sizes, right_sizes)
            estimate = estimate_similarity(
                n_higher[is_candidate],
                n_lower[is_candidate],
                self.registers,
                left_fraction[is_candidate],
            )
            threshold = self.percent / 100
            standard_error = np.sqrt(
                max(threshold * (1 - threshold), 0.01) / self.registers
            )
            is_candidate[is_candidate] = (
                estimate >= threshold - _MARGIN * standard_error
            )
        return is_candidate

    def prepare(self, texts: pa.Array) -> PairVerifier:
        """Build an exact Jaccard verifier for ``texts``, dictionary-encoding the shingles to avoid hash collisions."""
        tokens = pa.array(
            [text.lower().split() for text in texts.to_pylist()], pa.list_(pa.binary())
        )
        token_ids = np.append(
            tokens.flatten().dictionary_encode().indices.to_numpy(), np.int32(-1)
        )
        token_offsets = tokens.offsets.to_numpy()
        shingle_counts = np.maximum(np.diff(token_offsets) - self.words + 1, 1)
        doc_indices, positions = ragged_indices(shingle_counts)
        token_indices = (token_offsets[doc_indices] + positions)[:, None] + np.arange(
            self.words
        )
        shingles = pc.dictionary_encode(
            pack_rows(
                token_ids[
                    np.where(
                        token_indices < token_offsets[doc_indices + 1, None],
                        token_indices,
                        -1,
                    )
                ]
            )
        )
        shingle_ids, set_offsets = distinct_hashes(
            shingles.indices.to_numpy(), lengths_to_offsets(shingle_counts)
        )
        shingle_sets = np.split(shingle_ids, set_offsets[1:-1])
        sizes = np.diff(set_offsets)
        in_left_set = np.zeros(len(shingles.dictionary), np.int32)

        def verify_candidates(left_index: int, right_indices: np.ndarray) -> np.ndarray:
            in_left_set[shingle_sets[left_index]] = 1
            hits = in_left_set.take(
                np.concatenate(
                    [
                        shingle_sets[right_index]
                        for right_index in right_indices.tolist()
                    ]
                )
            )
            in_left_set[shingle_sets[left_index]] = 0
            intersection_sizes = np.add.reduceat(
                hits, lengths_to_offsets(sizes[right_indices])[:-1], dtype=np.int64
            )
            return 100 * intersection_sizes >= self.percent * (
                sizes[left_index] + sizes[right_indices] - intersection_sizes
            )

        def verify_pairs(
            left_indices: np.ndarray, right_indices: np.ndarray
        ) -> np.ndarray:
            runs = pairwise(run_borders(left_indices).tolist())
            return np.concatenate(
                [
                    verify_candidates(left_indices[start], right_indices[start:stop])
                    for start, stop in runs
                ]
            )

        return verify_pairs


def find_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    *,
    block_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the document's connected component. A text shorter than the shingle length
    forms a single shingle. Null, empty and blank texts have no shingles; like rows with a null id, they are never
    matched and always kept. Rows with the same id are treated as one document and get the same result. Other columns
    are ignored. Identical texts are deduplicated before the search.
    """
    sketches_df = materialize(
        select_id_and_text(docs).mapInArrow(rule.sketch, to_ddl(_SKETCH_COLUMNS))
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sketches_df = sketches_df.withColumn("digest", F.when(is_eligible, F.col("digest")))
    distinct_df = materialize(
        sketches_df.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"))
    )

    band_bytes = 2 * rule.band_registers
    offsets = range(_SIZE_BYTES, _SIZE_BYTES + rule.bands * band_bytes, band_bytes)
    band_hashes = (
        F.xxhash64(F.lit(offset), F.substring("sketch", offset + 1, band_bytes))
        for offset in offsets
    )
    buckets_df = prune_singleton_buckets(
        distinct_df.select(F.explode(F.array(*band_hashes)).alias("bucket"), "id")
    )
    texts_df = (
        select_texts_by_id(docs, buckets_df.select("id"))
        .toDF("id", "content")
        .dropDuplicates(["id"])
    )
    candidates_df = texts_df.join(distinct_df.drop("digest"), "id")
    components_df = link_groups(
        buckets_df,
        candidates_df,
        PairMatcher(rule.screen, rule.prepare),
        block_size=block_size,
    )

    labels_df = with_component(distinct_df.drop("sketch"), components_df).drop("id")
    component_id = F.coalesce("component", "doc_id")
    return join_dimension(sketches_df.drop("sketch"), labels_df, "digest").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates` with all columns. Duplicate rows are returned once."""
    return filter_kept_documents(docs, find_near_duplicates(docs, rule))
