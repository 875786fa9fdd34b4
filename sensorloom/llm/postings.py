"""Group postings by key when there are too many to shuffle as individual rows.

Most keys have a single posting, so postings are shuffled as packed binary values, one per batch and hash partition,
and converted to rows only after filtering. Hot keys can be salted to spread them across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from sensorloom.llm.arrays import (
    lengths_to_offsets,
    group_indices,
    ragged_indices,
    releases_memory,
    run_borders,
    mix64,
)
from sensorloom.session import get_shuffle_partitions

# A key with more postings than this is a hot key.
HOT_KEY_THRESHOLD = 128
_POSTINGS_PER_BATCH = 1 << 19

# A 64-bit integer array of shape (field, posting). Row 0 holds the keys.
Postings = np.ndarray
PostingsMapper = Callable[[Iterator[pa.RecordBatch]], Iterable[Postings]]


def _batch_postings(postings: Iterable[Postings]) -> Iterator[Postings]:
    buffer, count = [], 0
    for chunk in postings:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= _POSTINGS_PER_BATCH:
            yield np.concatenate(buffer, axis=1)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer, axis=1)


def _assign_partitions(
    postings: Postings, num_partitions: int, spread: bool
) -> np.ndarray:
    """Return the hash partition ID of each posting.

    With ``spread``, a very frequent key keeps ``HOT_KEY_THRESHOLD + 1`` postings in its own partition, so it still
    counts as hot there, and the rest are salted.
    """
    keys = postings[0]
    hashes = mix64(keys.view(np.uint64))
    if spread:
        bins = (hashes >> np.uint64(50)).view(np.int64)
        candidates = np.flatnonzero(
            (np.bincount(bins) > 2 * HOT_KEY_THRESHOLD + 1).take(bins)
        )
        order, offsets = group_indices(keys[candidates])
        group_ids, ranks = ragged_indices(sizes := np.diff(offsets))
        overflow = candidates[
            order[
                (sizes[group_ids] > 2 * HOT_KEY_THRESHOLD + 1)
                & (ranks > HOT_KEY_THRESHOLD)
            ]
        ]
        hashes[overflow] += mix64(postings[:, overflow].view(np.uint64)).sum()
    hashes >>= np.uint64(32)
    hashes *= np.uint64(num_partitions)
    hashes >>= np.uint64(32)
    return hashes.astype(np.min_scalar_type(num_partitions))


def pack_postings(postings: Postings, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of postings between consecutive offsets as a binary value. Slices must be non-empty.

    Data is stored as byte planes, which compress well. All-zero planes are omitted, and a header lists those present.
    """
    byte_mask = np.bitwise_or.reduce(postings, axis=1).view(np.uint8) > 0
    byte_mask[0] = True
    header, (field, byte) = bytes([len(postings), *np.packbits(byte_mask)]), np.divmod(
        np.flatnonzero(byte_mask), 8
    )
    planes = (
        np.ascontiguousarray(postings)
        .view(np.uint8)
        .reshape(*postings.shape, 8)[field, :, byte]
    )
    spans = pairwise(offsets.tolist())
    return pa.array(
        [b"".join([header, planes[:, start:stop].copy()]) for start, stop in spans],
        pa.binary(),
    )


def _read_byte_planes(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the byte positions used by any packed value, and one byte plane per used position."""
    values = packed.to_pylist()
    header_size = 1 + values[0][0]
    headers = np.frombuffer(
        b"".join(value[1:header_size] for value in values), np.uint8
    ).reshape(len(values), -1)
    masks = np.unpackbits(headers, axis=1).view(bool)
    byte_mask = masks.any(axis=0)
    offsets = lengths_to_offsets(
        (np.fromiter(map(len, values), np.int64) - header_size) // masks.sum(axis=1)
    )
    planes = np.zeros((byte_mask.sum(), offsets[-1]), np.uint8)
    for value, plane_mask, (start, stop) in zip(
        values, masks[:, byte_mask], pairwise(offsets.tolist())
    ):
        planes[plane_mask, start:stop] = np.frombuffer(
            value, np.uint8, offset=header_size
        ).reshape(-1, stop - start)
    return byte_mask, planes


def _numbers(byte_mask: np.ndarray, planes: np.ndarray) -> Postings:
    field, byte = np.divmod(np.flatnonzero(byte_mask), 8)
    buffer = np.zeros((len(byte_mask) // 8, planes.shape[1], 8), np.uint8)
    buffer[field, :, byte] = planes[: len(field)]
    return buffer.view(np.int64)[..., 0]


def unpack_postings(packed: pa.Array | pa.ChunkedArray) -> Postings:
    """Deserialize and concatenate one or more values produced by :func:`pack_postings`."""
    return _numbers(*_read_byte_planes(packed))


def _shuffle_postings(
    df: DataFrame, mapper: PostingsMapper, expected: int, spread: bool
) -> GroupedData:
    """Map rows to packed postings and group them by hash partition.

    Each batch emits one packed value per partition, so the number of partitions per task is kept to a minimum.
    """
    num_tasks = get_shuffle_partitions(df.sparkSession)
    num_partitions = num_tasks * (1 + expected // (num_tasks * _POSTINGS_PER_BATCH))

    @releases_memory
    def map_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _batch_postings(mapper(batches)):
            partition_ids = _assign_partitions(postings, num_partitions, spread)
            order = np.argsort(partition_ids, kind="stable")
            offsets = run_borders(partition_ids := partition_ids.take(order))
            packed = pack_postings(postings.take(order, axis=1), offsets)
            yield pa.record_batch(
                {"part": partition_ids[offsets[:-1]].astype(np.int32), "pack": packed}
            )

    return (
        df.mapInArrow(map_and_pack, "part int, pack binary")
        .repartitionById(num_tasks, "part")
        .groupBy("part")
    )


def map_reduce_postings(
    df: DataFrame,
    mapper: PostingsMapper,
    reducer: Callable[[Postings], pa.Table],
    schema: str,
    *,
    expected: int,
) -> DataFrame:
    """Map ``df`` to postings, shuffle them by key and apply ``reducer`` to each partition.

    All postings for a key reach the same ``reducer`` call, in no particular order.
    """
    return _shuffle_postings(df, mapper, expected, spread=False).applyInArrow(
        lambda table: reducer(unpack_postings(table["pack"])), schema
    )


def map_reduce_shared_postings(
    df: DataFrame,
    mapper: PostingsMapper,
    reducer: Callable[[Postings], pa.Table],
    schema: str,
    *,
    fields: int,
    expected: int,
) -> DataFrame:
    """Map ``df`` to postings and apply ``reducer`` to those whose key occurs more than once.

    ``reducer`` receives the first ``fields`` fields of the postings, grouped by key. Each call sees either all
    postings for a key or more than ``HOT_KEY_THRESHOLD`` of them. ``expected`` is the estimated total number of
    postings and only affects partition sizing.
    """

    def reduce_partition(table: pa.Table) -> pa.Table:
        byte_mask, planes = _read_byte_planes(table["pack"])
        order, _ = group_indices(_numbers(byte_mask[:8], planes)[0], singles=False)
        return reducer(_numbers(byte_mask[: 8 * fields], planes.take(order, axis=1)))

    return _shuffle_postings(df, mapper, expected, spread=True).applyInArrow(
        reduce_partition, schema
    )
