"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition sorts its text digests into runs. In every round, groups of ``fan_in`` neighbouring nodes
exchange runs, and each node merges one subrange of the group's digest range. The groups grow as in a binomial tree
while the ranges narrow, so no node holds more than about one partition's worth of digests, and a text takes one entry
per run regardless of how many duplicates it has.

Entries are merged only if their length and a second, independent hash also match. Finally, every dropped text is
compared byte by byte with the retained text to rule out hash collisions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    pack_rows,
    iter_row_slices,
    run_borders,
)
from sensorloom.llm.documents import (
    select_id_and_text,
    filter_kept_documents,
    select_texts_by_id,
)
from sensorloom.llm.words import WHITE_SPACE
from sensorloom.operators.joins import join_dimension
from sensorloom.sources.scratch import materialize

# A key is the SHA-256 of the normalised text, followed by its length and its XXH3 hash (8 bytes each).
_DIGEST_BYTES, _KEY_BYTES = 32, 48
_ENTRY_DTYPE = np.dtype(
    [
        ("key", f"S{_KEY_BYTES}"),
        ("characters", "<i8"),
        ("doc_id", "<i8"),
        ("copies", "<i8"),
    ]
)
_RUNS_SCHEMA = "origin bigint, part bigint, run binary"


def _key(normalised: bytes) -> bytes:
    return (
        hashlib.sha256(normalised).digest()
        + len(normalised).to_bytes(8, "big")
        + xxhash.xxh3_64_digest(normalised)
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches, "text", 4 << 20):
        texts = batch["text"].to_pylist()
        keys = pa.array(
            [_key(text.translate(None, WHITE_SPACE)) for text in texts], pa.binary()
        )
        char_counts = pa.array(
            [len(text.decode(errors="replace")) for text in texts], pa.int64()
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "key": keys, "characters": char_counts}
        )


def _key_bytes(entries: np.ndarray) -> np.ndarray:
    return entries.view(np.uint8).reshape(len(entries), _ENTRY_DTYPE.itemsize)[
        :, :_KEY_BYTES
    ]


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs into one, keeping a single entry per key and summing ``copies``.

    NumPy's stable sort detects and merges the runs. The entry with the most characters is kept, with ties broken by
    the lowest id.
    """
    entries = entries[np.argsort(entries["key"], kind="stable")]
    offsets = run_borders(entries["key"])
    group_starts = offsets[:-1]
    merged = entries[group_starts]
    merged["characters"] = np.maximum.reduceat(entries["characters"], group_starts)
    is_longest = entries["characters"] == np.repeat(
        merged["characters"], np.diff(offsets)
    )
    merged["doc_id"] = np.minimum.reduceat(
        np.where(is_longest, entries["doc_id"], np.iinfo(np.int64).max), group_starts
    )
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return merged


def _range_partition_run(
    run: np.ndarray, origin: int, num_partitions: int
) -> pa.RecordBatch:
    """Split a sorted run at the boundaries of ``num_partitions`` equal-width digest ranges."""
    key_prefixes = np.ascontiguousarray(_key_bytes(run)[:, :4]).view(">u4").ravel()
    partition_ids = (key_prefixes.astype(np.int64) * num_partitions) >> 32
    offsets = run_borders(partition_ids)
    runs = unflatten_bytes(run.view(np.uint8), offsets * _ENTRY_DTYPE.itemsize)
    return pa.record_batch(
        {
            "origin": np.full(len(runs), origin),
            "part": partition_ids[offsets[:-1]],
            "run": runs,
        }
    )


def _build_leaf_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.ones(len(batch), _ENTRY_DTYPE)
            entries["key"] = flatten_bytes(batch["key"])[0].view(_ENTRY_DTYPE["key"])
            entries["characters"], entries["doc_id"] = (
                batch["characters"],
                batch["doc_id"],
            )
            origins = batch["origin"].to_numpy()
            for origin in np.unique(origins).tolist():
                yield _range_partition_run(
                    merge_runs(entries[origins == origin]), origin // fan_in, fan_in
                )

    return digests.filter(F.col("doc_id").isNotNull()).mapInArrow(
        sort_batches, _RUNS_SCHEMA
    )


def _merge_round(runs: DataFrame, fan_in: int, num_partitions: int) -> DataFrame:
    def merge_node(node: pa.Table) -> pa.Table:
        run = merge_runs(np.frombuffer(b"".join(node["run"].to_pylist()), _ENTRY_DTYPE))
        return pa.table(
            _range_partition_run(
                run, node["origin"][0].as_py() // fan_in, num_partitions
            )
        )

    return runs.groupBy("origin", "part").applyInArrow(merge_node, _RUNS_SCHEMA)


def _find_duplicate_groups(node: pa.Table) -> pa.Table:
    run = merge_runs(np.frombuffer(b"".join(node["run"].to_pylist()), _ENTRY_DTYPE))
    run = run[run["copies"] > 1]
    return pa.table(
        {
            "key": pack_rows(_key_bytes(run)),
            "keep_id": run["doc_id"],
            "group_size": run["copies"],
        }
    )


def _tree_merge(digests: DataFrame, fan_in: int) -> DataFrame:
    """Return ``key``, ``keep_id`` and ``group_size`` for every text that occurs more than once."""
    num_input_partitions = 1 + (digests.agg(F.max("origin")).first()[0] or 0)
    runs = _build_leaf_runs(digests, fan_in)
    num_partitions = fan_in
    while num_partitions < num_input_partitions:
        num_partitions *= fan_in
        runs = _merge_round(runs, fan_in, num_partitions)
    schema = "key binary, keep_id bigint, group_size bigint"
    return runs.groupBy("origin", "part").applyInArrow(_find_duplicate_groups, schema)


def _verify_duplicates(
    docs: DataFrame, digests: DataFrame, duplicate_groups: DataFrame
) -> None:
    """Raise on a hash collision rather than drop a distinct text. Only texts with duplicates are shuffled."""

    def normalise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "text"):
            texts = [
                text.translate(None, WHITE_SPACE) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": list(map(_key, texts)),
                    "text": texts,
                }
            )

    duplicate_ids = join_dimension(
        digests, duplicate_groups, "key", "left_semi"
    ).select("doc_id")
    texts = select_texts_by_id(docs, duplicate_ids).mapInArrow(
        normalise_batches, "doc_id bigint, key binary, text binary"
    )
    distinct_texts = texts.groupBy("key", "text").agg(F.min("doc_id").alias("doc_id"))
    counts_by_key = distinct_texts.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("texts")
    )
    collisions = counts_by_key.filter("texts > 1")
    if (doc_id := collisions.agg(F.min("doc_id")).first()[0]) is not None:
        raise ValueError(f"Document {doc_id} shares its digests with a different text")


def find_exact_duplicates(docs: DataFrame, *, fan_in: int = 4) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (binary SHA-256) for every row.

    Full texts are compared after removing ASCII whitespace, so null, empty and blank texts are all equal. Each
    duplicate group keeps the text with the most code points, with ties broken by the lowest id. Repeated rows each
    count towards ``group_size`` and get the same result. Rows with a null id are never compared and are always kept.
    Other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2")
    hashed_docs = select_id_and_text(docs).mapInArrow(
        _digest_batches, "doc_id bigint, key binary, characters bigint"
    )
    digests = materialize(hashed_docs.withColumn("origin", F.spark_partition_id()))
    duplicate_groups = materialize(_tree_merge(digests, fan_in))
    _verify_duplicates(docs, digests, duplicate_groups)

    with_join_key = digests.withColumn(
        "own_key", F.when(F.col("doc_id").isNotNull(), F.col("key"))
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return join_dimension(with_join_key, duplicate_groups, {"own_key": "key"}).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.substring("key", 1, _DIGEST_BYTES).alias("digest"),
    )


def drop_exact_duplicates(docs: DataFrame, *, fan_in: int = 4) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns. Repeated rows appear once."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, fan_in=fan_in))
