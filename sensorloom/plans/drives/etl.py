"""Batch jobs that build the disk tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.columns import find_non_null_columns, union_by_name
from sensorloom.plans.drives.reports import (
    DRIVE_DAY_KEY,
    parse_reports,
    label_reports,
    get_measure_columns,
    parse_measures,
    read_report_files,
)
from sensorloom.sources.catalog import append_to_table
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import load_table
from sensorloom.sources.versions import publish_dataset
from sensorloom.streaming.records import (
    DRIVE_SCHEMA,
    PayloadField,
    decode_unique_valid_records,
)

# SMART attributes excluded from the training table even when every failed drive reports them.
EXCLUDED_MEASURES = (
    "smart_4_normalized",
    "smart_5_normalized",
    "smart_7_raw",
    "smart_10_normalized",
    "smart_10_raw",
    "smart_12_normalized",
    "smart_188_raw",
    "smart_197_normalized",
    "smart_198_normalized",
    "smart_198_raw",
    "smart_199_normalized",
    "smart_240_raw",
    "smart_241_raw",
    "smart_242_raw",
)
STREAM_ONLY_MEASURES = ("smart_22_raw",)


def select_complete_training_data(
    raw_df: DataFrame, excluded: tuple[str, ...] = ()
) -> tuple[DataFrame, list[str]]:
    """Return the labelled reports of failed drives, keeping only measures with no nulls, and those measures' names."""
    candidates = [
        name
        for name in get_measure_columns(raw_df)
        if name not in ("failure", *excluded)
    ]
    # Parse SMART attributes only after filtering out healthy drives, which make up most of a fleet.
    labelled = label_reports(parse_reports(raw_df)).select(
        *DRIVE_DAY_KEY, *candidates, "useful_life"
    )
    parsed = materialize(parse_measures(labelled, candidates))
    non_null_measures = find_non_null_columns(parsed, candidates)
    return (
        parsed.select(*DRIVE_DAY_KEY, *non_null_measures, "useful_life"),
        non_null_measures,
    )


def load_life_table(spark: SparkSession, report_files: str, table: str) -> DataFrame:
    """Append the labelled reports of failed drives to a catalog table, keeping only measures with no nulls."""
    labelled, _ = select_complete_training_data(
        read_report_files(spark, report_files), EXCLUDED_MEASURES
    )
    append_to_table(labelled, table)
    return spark.table(table)


def pack_measures_into_arrays(life_table: DataFrame) -> DataFrame:
    """Pack measures into name and value arrays so the schema does not depend on which were selected."""
    measures = [
        name
        for name in life_table.columns
        if name not in (*DRIVE_DAY_KEY, "useful_life")
    ]
    names = F.lit(measures).cast("array<string>")
    values = F.array(*measures).cast("array<double>")
    return life_table.select(
        *DRIVE_DAY_KEY,
        "useful_life",
        names.alias("kept_columns"),
        values.alias("kept_values"),
    )


def union_sources(history: DataFrame, streamed: DataFrame) -> DataFrame:
    """Union historical and streamed reports, tagged by ``source``, keeping all report columns from both."""
    sources = {
        "history": history,
        "landed": streamed.drop("sequence_number", "arrived_at"),
    }
    return union_by_name(
        df.select(F.lit(source).alias("source"), "*") for source, df in sources.items()
    )


def build_report_union(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Publish historical and streamed reports as one table with all measures from both.

    Payload fields are selected by name, which drops the unnamed index field that producers include.
    """
    raw_df = load_table(spark, data_dir, "drive_days")
    measures = get_measure_columns(raw_df)
    optional = [
        name
        for name in (*measures, *STREAM_ONLY_MEASURES)
        if name not in DRIVE_SCHEMA.columns
    ]
    schema = replace(
        DRIVE_SCHEMA,
        fields=(
            *DRIVE_SCHEMA.fields,
            *(PayloadField(name, "double", required=False) for name in optional),
        ),
    )
    streamed = decode_unique_valid_records(
        load_table(spark, data_dir, "stream_records"), schema
    )
    return publish_dataset(
        union_sources(parse_reports(raw_df, measures), streamed), output
    )
