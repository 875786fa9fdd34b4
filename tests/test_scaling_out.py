"""Scalability tests for large and skewed data: scan pruning, broadcast checks and hot key splitting."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sensorloom.operators.joins import join_dimension
from sensorloom.operators.lifetimes import remaining_life
from sensorloom.operators.ordering import (
    RANGE_BLOCK_COL,
    number_within,
    with_range_block,
)
from sensorloom.operators.windows import WindowTensors, build_sliding_windows
from sensorloom.plans.demand import queries as demand
from sensorloom.plans.drives import queries as drives
from sensorloom.plans.motion import queries as motion
from sensorloom.plans.places import queries as places
from sensorloom.plans.records import queries as records
from sensorloom.sources.tables import load_table
from sensorloom.streaming.records import DEMAND_SCHEMA, decode_unique_valid_records
from tests.building import settings
from tests.comparing import get_physical_plan

ROWS = 600_000
# Lower Spark's size thresholds so that the small test tables are treated as large.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def create_skewed_df(spark):
    """Create a DataFrame in which one key has half the rows. ``at`` is the zero-based row index per key."""
    is_hot_key = F.col("id") < ROWS // 2
    return spark.range(ROWS, numPartitions=16).select(
        F.when(is_hot_key, 0).otherwise(F.floor(F.col("id") / 100)).alias("key"),
        F.when(is_hot_key, F.col("id")).otherwise(F.col("id") % 100).alias("at"),
        F.sin("id").alias("value"),
        F.date_from_unix_date(F.hash("id") % 10_000).alias("day"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: join_dimension(df, df.groupBy("key").count(), "key"), id="lookup"
        ),
        pytest.param(
            lambda df: remaining_life(df, "key", "day", F.col("value") > 0),
            id="remaining_life",
        ),
        pytest.param(
            lambda df: number_within(df, ["key"], "at", "place"), id="number_within"
        ),
        pytest.param(
            lambda df: number_within(
                df.withColumn("at", df.at * 10**9), ["key"], "at", "n"
            ),
            id="sparse",
        ),
        pytest.param(
            lambda df: build_sliding_windows(
                df, ["key"], "at", 3, collect={"all": "value"}
            ),
            id="windows",
        ),
        pytest.param(
            lambda df: WindowTensors.over(
                df, ["key"], "at", F.array("value"), 3
            ).blocks,
            id="tensors",
        ),
    ],
)
def test_hot_key_is_split_across_partitions(spark, operator):
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = operator(create_skewed_df(spark))
        partitions = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max(F.hash("*")))
            .collect()
        )
    assert max(partition.rows for partition in partitions) < 0.35 * ROWS


def test_hot_key_with_sparse_counters_splits_into_few_balanced_blocks(spark):
    blocks_df = with_range_block(
        create_skewed_df(spark).withColumn("at", F.col("at") * 10**9), ["key"], ["at"]
    )
    block_sizes = [
        size
        for _, size in blocks_df.filter("key = 0")
        .groupBy(RANGE_BLOCK_COL)
        .count()
        .collect()
    ]
    assert len(block_sizes) <= 8 and max(block_sizes) < 0.2 * ROWS


def test_plans_prune_columns_push_down_filters_and_decode_once(spark, rough_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        balance_plan = get_physical_plan(
            drives.drive_class_balance(spark, rough_tables)
        )
        crime_plan = get_physical_plan(places.crime_type_counts(spark, rough_tables))
        decode_plan = get_physical_plan(
            decode_unique_valid_records(
                load_table(spark, rough_tables, "stream_records"), DEMAND_SCHEMA
            )
        )
        motion_plan = get_physical_plan(
            motion.motion_series_slices(spark, rough_tables)
        )
    assert "StringStartsWith(source_path,sit_5/)" in motion_plan
    assert "ReadSchema: struct<date:string,failure:string>" in balance_plan
    assert "GreaterThanOrEqual(year,2013)" in crime_plan
    assert "EqualTo(stream_name,demand)" in decode_plan
    assert decode_plan.count("from_json") == decode_plan.count("unbase64") == 1


def test_widest_schema_decodes_without_codegen_fallback(spark, rough_tables):
    with settings(spark, {"spark.sql.codegen.fallback": "false"}):
        assert drives.drive_history_union(spark, rough_tables).count()


@pytest.mark.parametrize("query", [demand.demand_series_fill])
def test_plan_branches_reuse_one_file_scan(spark, rough_tables, query):
    result_df = query(spark, rough_tables)
    result_df.collect()
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
