"""Approximate nearest neighbour search with a permutation index, based on Amato and Savino's metric inverted file.

Each vector is represented by a permutation: its nearest pivots, ordered by distance. The vector is added to the
posting list of each of those pivots, along with the pivot's position in the permutation. A query scans the posting
lists of its own nearest pivots to compute the Spearman footrule distance between its permutation and each vector's.
The top candidates are then reranked by exact distance.

The index is hash-partitioned by id into shards of bounded size, so hot pivots and heavily duplicated vectors do not
cause task skew. Queries run against the shards in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.arrays import lengths_to_offsets
from sensorloom.operators.joins import join_dimension
from sensorloom.sources.scratch import materialize

_SHARDS_SCHEMA = "dimensions int, shard int, ids binary, vectors binary, file_borders binary, posted binary, places binary"
_QUERY_BLOCKS_SCHEMA = "dimensions int, query_ids binary, queries binary, orders binary"


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``dimensions`` for rows with a non-null id and a finite, non-zero vector."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(F.col("vec_id").cast("bigint"), vector, F.size(vector)).toDF(
        "vec_id", "vector", "dimensions"
    )


def _assign_groups(
    vectors_df: DataFrame, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition the vectors of each dimensionality into groups of about ``group_size`` rows.

    Return the vectors with a ``group`` column, and the number of ``groups`` per dimensionality.
    """
    counts_df = materialize(
        vectors_df.groupBy("dimensions").agg(
            F.ceil(F.count("*") / group_size).cast("int").alias("groups")
        )
    )
    group_id = F.pmod(F.xxhash64("vec_id"), F.col("groups")).cast("int")
    return (
        join_dimension(vectors_df, counts_df, "dimensions", "inner")
        .withColumn("group", group_id)
        .drop("groups"),
        counts_df,
    )


def _group_to_matrix(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's distinct ids in ascending order, and the matrix of their vectors.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    ids = group["vec_id"].to_numpy()
    vectors = (
        group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    sort_order = (
        np.lexsort([*vectors.T[::-1], ids])
        if len(np.unique(ids)) < len(ids)
        else np.argsort(ids)
    )
    distinct_ids, first_indices = np.unique(ids[sort_order], return_index=True)
    return distinct_ids, vectors[sort_order[first_indices]]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest pivots, nearest first, comparing shared dimensions only."""
    shared_dims = min(vectors.shape[1], pivots.shape[1])
    with np.errstate(over="ignore", invalid="ignore"):
        distances = (
            np.square(pivots[:, :shared_dims]).sum(axis=1)
            - 2 * vectors[:, :shared_dims] @ pivots[:, :shared_dims].T
        )
    nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
    sort_order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
    return np.take_along_axis(nearest, sort_order, axis=1).astype(np.int32)


def build_inverted_index(
    permutations: np.ndarray, num_pivots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build concatenated posting lists, returning their offsets and each posting's vector index and pivot position."""
    sort_order = np.argsort(permutations.ravel(), kind="stable")
    postings, positions = np.divmod(sort_order, permutations.shape[1])
    return (
        lengths_to_offsets(np.bincount(permutations.ravel(), minlength=num_pivots)),
        postings.astype(np.int32),
        positions.astype(np.int16),
    )


def footrule_distances(
    permutation: np.ndarray,
    offsets: np.ndarray,
    postings: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Compute the Spearman footrule distance from ``permutation`` to every indexed permutation.

    A pivot missing from a permutation of length n is assigned position n, so two disjoint permutations are n(n + 1)
    apart. Each shared pivot reduces the distance by 2(n - p), where p is the larger of its two positions, so only the
    posting lists of the query's own pivots are scanned.
    """
    length = len(permutation)
    list_sizes = offsets[permutation + 1] - offsets[permutation]
    posting_indices = np.repeat(
        offsets[permutation] - lengths_to_offsets(list_sizes)[:-1], list_sizes
    ) + np.arange(list_sizes.sum())
    reductions = length - np.maximum(
        positions[posting_indices],
        np.repeat(np.arange(length, dtype=np.int16), list_sizes),
    )
    return length * (length + 1) - 2 * np.bincount(
        postings[posting_indices], reductions, len(postings) // length
    ).astype(np.int64)


def rerank_until_stable(
    query: np.ndarray,
    vectors: np.ndarray,
    ranking: np.ndarray,
    k: int,
    initial_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rerank a prefix of ``ranking`` by exact distance and return the indices and distances of the ``k`` nearest.

    The prefix starts at ``initial_size`` candidates and doubles while any of the top ``k`` falls in its second half.
    This keeps near-duplicates at the top of the ranking from displacing other candidates.
    """
    distances = np.empty(0)
    while True:
        next_candidates = ranking[
            len(distances) : max(initial_size, 2 * len(distances))
        ]
        distances = np.append(
            distances, np.sqrt(np.square(vectors[next_candidates] - query).sum(axis=1))
        )
        nearest = np.lexsort([ranking[: len(distances)], distances])[:k]
        if len(distances) == len(ranking) or 2 * nearest.max() < len(distances):
            return ranking[nearest], distances[nearest]


def _to_single_row_table(**cells: int | np.ndarray) -> pa.Table:
    return pa.table(
        {
            name: [cell.tobytes()] if np.ndim(cell) else np.int32([cell])
            for name, cell in cells.items()
        }
    )


def _search_shard(batch: pa.RecordBatch, k: int, rerank: int) -> pa.RecordBatch:
    """Search one shard for the ``k`` nearest neighbours of each query in a block."""

    def decode_array(column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(batch[column][0].as_py(), dtype)

    ids = decode_array("ids", np.int64)
    query_ids = decode_array("query_ids", np.int64)
    vectors = decode_array("vectors", np.float64).reshape(len(ids), -1)
    queries = decode_array("queries", np.float64).reshape(len(query_ids), -1)
    inverted_index = (
        decode_array("file_borders", np.int64),
        decode_array("posted", np.int32),
        decode_array("places", np.int16),
    )

    neighbours, scores = [], []
    for query_id, query, permutation in zip(
        query_ids, queries, decode_array("orders", np.int32).reshape(len(query_ids), -1)
    ):
        ranking = np.argsort(
            footrule_distances(permutation, *inverted_index), kind="stable"
        )
        nearest, distances = rerank_until_stable(
            query, vectors, ranking[ids[ranking] != query_id], k, rerank
        )
        neighbours.append(ids[nearest])
        scores.append(distances)
    repeated_query_ids = np.repeat(query_ids, list(map(len, scores)))
    return pa.record_batch(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(neighbours),
            "score": np.concatenate(scores),
        }
    )


@dataclass(frozen=True)
class PermutationIndex:
    """An index over the ``vec_id`` and ``embedding`` columns of a DataFrame; other columns are ignored.

    Rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite component, are
    excluded from both candidates and queries. Rows are deduplicated by id. Only vectors of the same dimensionality
    are compared.
    """

    pivots: Broadcast
    order_length: int
    shards: DataFrame
    shard_counts: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        pivots: int = 1024,
        order_length: int = 96,
        shard_size: int = 4096,
    ) -> PermutationIndex:
        """Index all valid rows, sampling at most ``pivots`` of them as pivots by a hash of the id."""
        vectors_df = _select_valid_vectors(df)
        sampled_vectors = [
            row.vector
            for row in vectors_df.orderBy(F.xxhash64(F.lit("pivot"), "vec_id"))
            .limit(pivots)
            .collect()
        ]
        max_dims = max(map(len, sampled_vectors), default=0)
        pivot_matrix = np.unique(
            [vector + [0.0] * (max_dims - len(vector)) for vector in sampled_vectors]
            or [[0.0]],
            axis=0,
        )
        broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivot_matrix)
        permutation_length = min(order_length, len(pivot_matrix))

        def build_shard(group: pa.Table) -> pa.Table:
            ids, matrix = _group_to_matrix(group)
            offsets, postings, positions = build_inverted_index(
                nearest_pivots(matrix, broadcast_pivots.value, permutation_length),
                len(broadcast_pivots.value),
            )
            shard_key = {
                "dimensions": matrix.shape[1],
                "shard": group["group"][0].as_py(),
            }
            return _to_single_row_table(
                **shard_key,
                ids=ids,
                vectors=matrix,
                file_borders=offsets,
                posted=postings,
                places=positions,
            )

        bucketed_df, shard_counts_df = _assign_groups(vectors_df, shard_size)
        shards_df = bucketed_df.groupBy("dimensions", "group").applyInArrow(
            build_shard, _SHARDS_SCHEMA
        )
        return cls(
            broadcast_pivots,
            permutation_length,
            materialize(shards_df),
            shard_counts_df,
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        *,
        rerank: int = 320,
        block_size: int = 1024,
    ) -> DataFrame:
        """Return the ``k`` approximate nearest neighbours of each query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (Euclidean distance).

        In each shard, at least the top ``rerank`` candidates by footrule distance are reranked by exact distance.
        A query's own id is excluded, and ties are broken by ascending id. The result is empty if there are no queries
        or no candidates.
        """
        broadcast_pivots = self.pivots
        permutation_length = self.order_length

        def build_query_block(group: pa.Table) -> pa.Table:
            ids, matrix = _group_to_matrix(group)
            permutations = nearest_pivots(
                matrix, broadcast_pivots.value, permutation_length
            )
            return _to_single_row_table(
                dimensions=matrix.shape[1],
                query_ids=ids,
                queries=matrix,
                orders=permutations,
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield _search_shard(
                        batch.slice(row_index, 1), k, max(rerank, 2 * k)
                    )

        bucketed_df, _ = _assign_groups(_select_valid_vectors(queries_df), block_size)
        blocks_df = bucketed_df.groupBy("dimensions", "group").applyInArrow(
            build_query_block, _QUERY_BLOCKS_SCHEMA
        )
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
        replicated_blocks_df = blocks_df.join(
            self.shard_counts, "dimensions"
        ).withColumn("shard", shard_ids)
        joined_df = replicated_blocks_df.join(
            self.shards.hint("merge"), ["dimensions", "shard"]
        )
        candidates_df = joined_df.mapInArrow(
            search_partition, "query_id bigint, vec_id bigint, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)
