"""An inverted index of keys that occur more than once, stored in packed rows rather than one row per posting.

When a task is guaranteed to see all of a key's postings, it aggregates that key locally and packs many such keys into
one row. For a hot key, each task emits a separate partial row, and those rows are aggregated to get the key's totals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.arrays import lengths_to_offsets, iter_row_slices, run_borders
from sensorloom.llm.postings import (
    HOT_KEY_THRESHOLD,
    PostingsMapper,
    Postings,
    pack_postings,
    map_reduce_shared_postings,
    unpack_postings,
)
from sensorloom.operators.joins import join_dimension
from sensorloom.sources.scratch import materialize

# ``heads`` packs each key with its posting count, ``members`` packs the postings, and ``count`` is their total.
_INDEX_SCHEMA = (
    "key bigint, source_id bigint, count bigint, heads binary, members binary"
)
_KEYS_PER_ROW = 1024
_BYTES_PER_BATCH = 1 << 18


def _build_index_rows(postings: Postings) -> pa.Table:
    counts = np.diff(run_borders(postings[0]))
    postings = postings.take(
        np.repeat(counts > HOT_KEY_THRESHOLD, counts).argsort(kind="stable"), axis=1
    )
    key_offsets = run_borders(postings[0])
    num_complete_keys = np.count_nonzero(counts <= HOT_KEY_THRESHOLD)
    row_offsets = np.append(
        np.arange(0, num_complete_keys, _KEYS_PER_ROW),
        np.arange(num_complete_keys, len(key_offsets)),
    )
    starts = key_offsets[row_offsets[:-1]]
    is_complete = row_offsets[:-1] < num_complete_keys
    return pa.table(
        {
            "key": pa.array(postings[0, starts], mask=is_complete),
            "source_id": pa.array(
                np.minimum.reduceat(postings[1], starts), mask=is_complete
            ),
            "count": np.diff(key_offsets[row_offsets]),
            "heads": pack_postings(
                np.stack([postings[0, key_offsets[:-1]], np.diff(key_offsets)]),
                row_offsets,
            ),
            "members": pack_postings(postings[1:], key_offsets[row_offsets]),
        }
    )


def build_shared_key_index(
    docs: DataFrame,
    mapper: PostingsMapper,
    *,
    fields: int,
    expected: int,
    turns: int = 1,
) -> tuple[DataFrame, int]:
    """Index the postings whose key occurs more than once, and return the index and its total posting count.

    Each posting consists of a key, a document id and any additional fields. Keys are split into ``turns`` shards, and
    only one shard's postings exist at a time.
    """

    def index_shard(shard_id: int) -> DataFrame:
        def map_shard_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
            return (
                chunk.compress(chunk[0] - chunk[0] // turns * turns == shard_id, axis=1)
                for chunk in mapper(batches)
            )

        return materialize(
            map_reduce_shared_postings(
                docs,
                map_shard_postings,
                _build_index_rows,
                _INDEX_SCHEMA,
                fields=fields,
                expected=expected // turns,
            )
        )

    index_rows = reduce(DataFrame.union, map(index_shard, range(turns)))
    partial_rows = index_rows.filter(F.col("key").isNotNull())
    hot_key_totals = partial_rows.groupBy("key").agg(
        F.min("source_id").alias("source_id"), F.sum("count").alias("crowd")
    )
    hot_key_rows = materialize(
        join_dimension(partial_rows.drop("source_id"), hot_key_totals, "key", "inner")
    )
    index = index_rows.filter(F.col("key").isNull()).unionByName(
        hot_key_rows, allowMissingColumns=True
    )
    return index.drop("key", "count"), index_rows.agg(F.sum("count")).first()[0] or 0


def _unpack_index_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, Postings]]:
    """Yield each slice's headers (key, minimum id, total posting count), local posting counts, and postings."""
    for batch in iter_row_slices(batches, "members", _BYTES_PER_BATCH):
        (keys, counts), postings = unpack_postings(batch["heads"]), unpack_postings(
            batch["members"]
        )
        headers = np.stack(
            [
                keys,
                np.minimum.reduceat(postings[0], lengths_to_offsets(counts)[:-1]),
                counts,
            ]
        )
        headers[1:, counts > HOT_KEY_THRESHOLD] = [
            batch[name].drop_null().to_numpy() for name in ("source_id", "crowd")
        ]
        yield headers, counts, postings


def iter_shared_postings(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Unpack index rows into per-posting arrays: the key, its minimum id, its posting count, then the other fields."""
    return (
        (*np.repeat(headers, counts, axis=1), *postings)
        for headers, counts, postings in _unpack_index_rows(batches)
    )


def build_posting_lists(index: DataFrame) -> DataFrame:
    """Return ``key``, ``source_id`` (minimum id), ``crowd`` (total posting count) and ``holders`` (document ids).

    ``holders`` may contain duplicate ids. A hot key spans multiple rows.
    """

    def to_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for headers, counts, (doc_ids, *_) in _unpack_index_rows(batches):
            offsets = lengths_to_offsets(counts)
            is_run_start = np.append(True, doc_ids[1:] != doc_ids[:-1])
            is_run_start[offsets[:-1]] = True
            posting_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(is_run_start)[offsets].astype(np.int32),
                doc_ids[is_run_start],
            )
            yield pa.record_batch(
                [*headers, posting_lists],
                names=["key", "source_id", "crowd", "holders"],
            )

    return index.mapInArrow(
        to_posting_lists,
        "key bigint, source_id bigint, crowd bigint, holders array<bigint>",
    )
