"""Array helpers used inside Spark tasks: size-bounded slices of Arrow batches, ragged ranges and hashing."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def releases_memory(work: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Release unused memory to the OS when a task ends. Otherwise idle Python workers stay at their peak usage."""

    @wraps(work)
    def wrapper(*args: object) -> Iterator:
        yield from work(*args)
        gc.collect()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and the n + 1 value offsets of a string or binary array without nulls."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_utf8(texts: pa.Array) -> pa.Array:
    """Decode binary values to strings. Invalid UTF-8, which Spark allows in strings, is replaced with U+FFFD."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return unflatten_bytes(
        matrix, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def unpack_rows(values: pa.Array) -> np.ndarray:
    """Unpack a non-empty array of equal-length binary values into the rows of a byte matrix."""
    return flatten_bytes(values)[0].reshape(len(values), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run, given the run lengths."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_borders(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative int64 values, using a plain sort if indices fit in the low bits."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)) >> 63 - index_bits:
        return values.argsort(kind="stable")
    return (
        np.sort(values << index_bits | np.arange(len(values))) & (1 << index_bits) - 1
    )


def group_indices(
    keys: np.ndarray, *, singles: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of 64-bit keys, grouped by key and ascending within each group, and the group offsets.

    Sorts key hashes with the indices packed into their low bits, which is several times faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys.view(np.uint64) * GOLDEN_GAMMA
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    is_boundary = np.ones(len(keys) + 1, bool)
    np.greater(packed[1:] ^ packed[:-1], index_mask, out=is_boundary[1:-1])
    packed &= index_mask
    order = packed.view(np.int64)
    duplicates = np.flatnonzero(~is_boundary)
    if (keys.take(order[duplicates]) != keys.take(order[duplicates - 1])).any():
        order = keys.argsort(kind="stable")
        is_boundary[1:-1] = np.diff(keys[order]) != 0
    if singles:
        return order, np.flatnonzero(is_boundary)
    non_singletons = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
    return order[non_singletons], np.append(
        np.flatnonzero(is_boundary[non_singletons]), len(non_singletons)
    )


def bounded_spans(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Group consecutive runs into spans of at most ``limit`` elements. A longer run gets its own span."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def iter_value_slices(
    arrays: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` bytes without splitting values, to bound a task's working memory."""
    for values in arrays:
        for start, stop in bounded_spans(flatten_bytes(values)[1], limit):
            yield values.slice(start, stop - start)


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield record batch slices that each hold about ``limit`` bytes of ``column``."""
    for batch in batches:
        for start, stop in bounded_spans(flatten_bytes(batch[column])[1], limit):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``key`` so that no key spans two batches, and yield each batch with its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = run_borders(rows[key].to_numpy())
        pending = [rows.slice(offsets[-2])]
        if len(offsets) > 2:
            yield rows.slice(0, offsets[-2]), offsets[:-1]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Rehash existing hashes; ``seed`` selects one of a family of independent hash functions."""
    return mix64(hashes + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        block_counts = (lengths[long_spans] - 1) // 8
        run_ids, positions = ragged_indices(block_counts)
        spans = long_spans[run_ids]
        byte_offsets = 8 * (positions + 1)
        blocks = (
            windows[starts[spans] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - byte_offsets, 8)]
        )
        block_hashes = mix64(
            mix64(blocks) + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(block_counts)[:-1]
        )
    return hashes
