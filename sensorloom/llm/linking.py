"""Build connected components of verified matches from hash buckets, without enumerating all pairs in a bucket.

Each item is first compared with the best-connected items (leaders) of its buckets, which links a cluster of any size
in linear time. Buckets that still span several components are then merged into regions keyed by their largest
component. Within a region, items outside that component ("open" items) are compared with all others. A candidate pair
is skipped only if its items are already connected, were already compared, or are too many tiers apart to match.

Each region is partitioned into blocks of bounded size, and a task processes one pair of blocks (a tile) at a time.
A tile's pairs are prefiltered using small sketches. Content is fetched for exact verification only for pairs that pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.arrays import (
    SLICE_BYTES,
    bounded_spans,
    flatten_bytes,
    ragged_indices,
    releases_memory,
    run_borders,
    unpack_rows,
    rebatch_by_key,
)
from sensorloom.llm.components import (
    connected_components,
    label_components,
    with_component,
)
from sensorloom.operators.joins import join_dimension
from sensorloom.sources.scratch import materialize

_MAX_CANDIDATE_LEADERS = 2
# An item occupies one extra slot in its block per this many bytes of content.
_BYTES_PER_PLACE = 16_384
# Per-row overhead counted towards a slice's size. This bounds the number of rows, and therefore pairs, per slice.
_BYTES_PER_ROW = 128
# Small tiles are prefiltered together in batches of up to this many rows.
_ROWS_PER_BATCH = 24
# Each item is compared across three tiers, so splitting a region with at most that many blocks saves no work.
_TIERS_COMPARED = 3

# Takes the left and right item indices of candidate pairs, sorted by left index, and returns a mask of the matches.
PairVerifier = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PairMatcher:
    """``screen`` masks the candidate pairs of two sketch byte matrices. ``prepare`` builds a verifier from contents."""

    screen: Callable[[np.ndarray, np.ndarray], np.ndarray]
    prepare: Callable[[pa.Array], PairVerifier]


def prune_singleton_buckets(postings: DataFrame) -> DataFrame:
    """Drop most postings (``bucket``, ``id``) in singleton buckets and add the approximate bucket size as ``crowd``.

    Postings are range-partitioned and sorted, so a hot bucket is spread over many tasks. Buckets at a batch boundary
    are always retained, since they may continue in another batch.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buckets = batch["bucket"].to_numpy()
            run_lengths = np.diff(run_borders(buckets))
            bucket_sizes = np.repeat(run_lengths, run_lengths)
            keep_mask = (
                (buckets == buckets[0]) | (buckets == buckets[-1]) | (bucket_sizes > 1)
            )
            yield pa.record_batch(
                {"bucket": buckets, "id": batch["id"], "crowd": bucket_sizes}
            ).filter(keep_mask)

    sorted_postings = postings.repartitionByRange("bucket", "id").sortWithinPartitions(
        "bucket"
    )
    return materialize(
        sorted_postings.mapInArrow(
            prune_batches, "bucket bigint, id bigint, crowd bigint"
        )
    )


def _split_regions_by_tier(region_items: DataFrame, block_size: int) -> DataFrame:
    """Split large regions by tier, so open items are compared only with items in the same or an adjacent tier.

    Open items from two adjacent tiers are compared in the lower tier's region.
    """
    large_regions = (
        region_items.groupBy("region")
        .agg(F.sum("places").alias("taken"))
        .filter(F.col("taken") > _TIERS_COMPARED * block_size)
    )
    tier = F.col("tier")
    target_tier = F.col("met")
    is_open = F.col("is_open")
    tier_range = F.when(
        F.col("taken").isNotNull(),
        F.sequence(tier - 1, F.when(is_open, tier).otherwise(tier + 1)),
    )
    return materialize(
        join_dimension(region_items, large_regions, "region")
        .withColumn("met", F.explode_outer(tier_range))
        .withColumns(
            {
                "region": F.xxhash64("region", target_tier),
                "is_open": is_open & (F.coalesce(target_tier, tier) == tier),
            }
        )
    )


def _assign_tiles(
    region_members: DataFrame, items: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each item to every tile that pairs its block with itself or another, if either block is open."""
    region_items = materialize(
        join_dimension(region_members, items.drop("content"), "id", "inner")
    )
    if "tier" in items.columns:
        region_items = _split_regions_by_tier(region_items, block_size)
    is_open = F.col("is_open")
    block_counts = region_items.groupBy("region").agg(
        (F.sum("places") <= block_size).alias("is_one_tile"),
        F.ceil(F.sum(F.when(is_open, F.col("places")).otherwise(0)) / block_size).alias(
            "open_blocks"
        ),
        F.ceil(
            F.sum(F.when(~is_open, F.col("places")).otherwise(0)) / block_size
        ).alias("closed_blocks"),
    )
    id_hash = F.xxhash64("id")
    num_open = F.col("open_blocks")
    num_closed = F.col("closed_blocks")
    block = F.col("block")
    other_block = F.col("other")
    is_one_tile = F.col("is_one_tile")
    assigned_block = (
        F.when(is_one_tile, 0)
        .when(is_open, F.pmod(id_hash, num_open))
        .otherwise(num_open + F.pmod(id_hash, num_closed))
    )
    num_tiles = (
        F.when(is_one_tile, 1).when(is_open, num_open + num_closed).otherwise(num_open)
    )
    return (
        join_dimension(
            region_items, block_counts.filter(num_open > 0), "region", "inner"
        )
        .withColumn("block", assigned_block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            F.xxhash64(
                "region", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            (is_open & (block <= other_block)).alias("is_left"),
            (block >= other_block).alias("is_right"),
            "id",
            "component",
            "sketch",
        )
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, test: PairMatcher
) -> np.ndarray:
    """Return a 2 x N array of row indices for the candidate pairs within each tile delimited by ``offsets``."""
    sketches = unpack_rows(batch["sketch"])
    tiles = ragged_indices(np.diff(offsets))[0]
    pairs = [np.empty((2, 0), np.int64)]
    is_left, is_right, components = (
        np.asarray(batch[name]) for name in ("is_left", "is_right", "component")
    )
    for start_tile, stop_tile in bounded_spans(offsets, _ROWS_PER_BATCH):
        start = offsets[start_tile]
        stop = offsets[stop_tile]
        left = start + is_left[start:stop].nonzero()[0]
        right = start + is_right[start:stop].nonzero()[0]
        pair_mask = (tiles[left, None] == tiles[right]) & (
            components[left, None] != components[right]
        )
        pair_mask &= ~is_left[right] | (left[:, None] < right)
        if pair_mask.any():
            left_idx, right_idx = (
                pair_mask & test.screen(sketches[left], sketches[right])
            ).nonzero()
            pairs.append(np.array([left[left_idx], right[right_idx]]))
    return np.concatenate(pairs, axis=1)


def _iter_tile_slices(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of whole tiles with their offsets, sized by the bytes in ``column`` plus a per-row overhead."""
    for batch, offsets in rebatch_by_key(batches, "tile"):
        cumulative_bytes = (
            flatten_bytes(batch[column])[1][offsets] + _BYTES_PER_ROW * offsets
        )
        for start, stop in bounded_spans(cumulative_bytes, SLICE_BYTES):
            yield batch[offsets[start] : offsets[stop]], offsets[
                start : stop + 1
            ] - offsets[start]


def _find_spanning_links(
    components: np.ndarray, pairs: np.ndarray, verify: PairVerifier
) -> pa.RecordBatch:
    """Return spanning edges by verifying each row's pairs in growing batches, skipping pairs already connected."""
    ids, component_idx = np.unique(components, return_inverse=True)
    roots, pairs_per_row = np.arange(len(ids)), 1
    while (pairs := pairs[:, np.not_equal(*roots[component_idx][pairs])]).size:
        in_batch = ragged_indices(np.diff(run_borders(pairs[0])))[1] < pairs_per_row
        batch_pairs = pairs[:, in_batch]
        pairs = pairs[:, ~in_batch]
        pairs_per_row = pairs_per_row * 8
        roots = label_components(
            len(ids), roots[component_idx][batch_pairs[:, verify(*batch_pairs)]]
        )[roots]
    is_merged = roots != np.arange(len(ids))
    return pa.record_batch({"one": ids[is_merged], "other": ids[roots[is_merged]]})


def _find_links_in_regions(
    region_members: DataFrame, items: DataFrame, test: PairMatcher, block_size: int
) -> DataFrame:
    """Return verified edges between components by comparing each region's open items with all of its items."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_tile_slices(batches, "sketch"):
            is_candidate = np.zeros(len(batch), bool)
            is_candidate[_find_candidate_pairs(batch, offsets, test)] = True
            yield batch.filter(is_candidate)

    @releases_memory
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_tile_slices(batches, "content"):
            pairs = _find_candidate_pairs(batch, offsets, test)
            yield _find_spanning_links(
                batch["component"].to_numpy(), pairs, test.prepare(batch["content"])
            )

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile")

    tiles = _assign_tiles(region_members, items, block_size)
    candidates = join_dimension(
        partition_by_tile(tiles).mapInArrow(filter_candidates, tiles.schema),
        items.select("id", "content"),
        "id",
        "inner",
    )
    return partition_by_tile(candidates).mapInArrow(
        verify_candidates, "one bigint, other bigint"
    )


def _select_candidate_leaders(members: DataFrame) -> DataFrame:
    """Pair each ``id`` with its top leaders as ``region``. A bucket's leader has the largest sum of bucket sizes."""
    scored_members = members.withColumn(
        "standing", F.sum("crowd").over(Window.partitionBy("id"))
    )
    leaders = scored_members.groupBy("bucket").agg(
        F.max(F.struct("standing", "id")).alias("leader")
    )
    top_leaders = F.slice(
        F.sort_array(F.collect_set("leader"), asc=False), 1, _MAX_CANDIDATE_LEADERS
    )
    return (
        join_dimension(members, leaders, "bucket", "inner")
        .filter(F.col("id") != F.col("leader.id"))
        .groupBy("id")
        .agg(top_leaders.alias("leaders"))
        .select("id", F.explode("leaders.id").alias("region"))
    )


def _build_leader_regions(leader_pairs: DataFrame) -> DataFrame:
    """Build one region per leader, containing the leader and the items to compare with it."""
    return (
        leader_pairs.select("region", F.explode(F.array("id", "region")).alias("id"))
        .distinct()
        .withColumns(
            {"component": F.col("id"), "is_open": F.col("id") == F.col("region")}
        )
    )


def _build_largest_component_regions(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Merge buckets that span several components into regions keyed by each bucket's largest component."""
    labelled = materialize(with_component(members.drop("crowd"), components))
    mixed_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("region"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    region_members = (
        join_dimension(labelled, mixed_buckets, "bucket", "inner")
        .select("region", "id", "component")
        .distinct()
    )
    return region_members.withColumn("is_open", F.col("component") != F.col("region"))


def _filter_untested_regions(
    region_members: DataFrame, leader_pairs: DataFrame
) -> DataFrame:
    """Drop regions that contain only an already compared item-leader pair, which covers most accidental collisions."""
    region_stats = region_members.groupBy("region").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("items")
    )
    tested_pairs = leader_pairs.select(
        F.least("id", "region").alias("low"), F.greatest("id", "region").alias("high")
    )
    tested_regions = region_stats.filter("items = 2").join(
        tested_pairs, ["low", "high"], "left_semi"
    )
    return join_dimension(
        region_members, tested_regions.select("region"), "region", "left_anti"
    )


def link_groups(
    members: DataFrame, items: DataFrame, test: PairMatcher, *, block_size: int = 256
) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest connected id) for every item where the two differ.

    ``members`` has the output schema of :func:`prune_singleton_buckets`. For each member id, ``items`` must provide a
    fixed-length ``sketch`` and the ``content``, both binary. It may also have an integer ``tier``, which must differ by
    at most one between matching items.
    """
    items = materialize(
        items.withColumn("places", 1 + F.floor(F.length("content") / _BYTES_PER_PLACE))
    )
    leader_pairs = materialize(_select_candidate_leaders(members))
    components = connected_components(
        _find_links_in_regions(
            _build_leader_regions(leader_pairs), items, test, block_size
        )
    )
    untested_regions = _filter_untested_regions(
        materialize(_build_largest_component_regions(members, components)), leader_pairs
    )
    extra_edges = _find_links_in_regions(untested_regions, items, test, block_size)
    return connected_components(components.union(extra_edges))
