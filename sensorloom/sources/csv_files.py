"""Read and write folders of CSV files whose headers may differ between files.

Headers are read on the executors, and only the distinct ones are collected. The data is then scanned once. A file
that fits in one input split is read in multiline mode, so its fields may contain line breaks. A larger file is split
across tasks by line, and a line break inside one of its fields fails the job.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from sensorloom.functions.values import as_column, quoted
from sensorloom.operators.columns import cast_columns, with_columns_evaluated_once
from sensorloom.operators.joins import join_dimension
from sensorloom.session import get_max_partition_bytes
from sensorloom.sources.schemas import to_ddl
from sensorloom.sources.scratch import materialize
from sensorloom.sources.task_files import TaskFolder, flat_map_rows, percent_decode

SOURCE_FILE = "source_file"

# RFC 4180 quoting, and no whitespace trimming on read or write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_LOOKUP_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.{csv,csv.gz}"}


def csv_reader(spark: SparkSession, multiline: bool = False) -> DataFrameReader:
    """Return a reader for all CSV files under a folder.

    ``multiline`` allows line breaks inside quoted fields, but makes files non-splittable.
    """
    return spark.read.options(**_DIALECT, **_CSV_LOOKUP_OPTIONS, multiLine=multiline)


def source_file_from_path(path: Column) -> Column:
    """Derive the ``source_file`` column from a file's path relative to the input folder.

    A file too large for one writer may be a ``source_file=<name>`` folder of part files, which
    :func:`write_csv` creates when partitioning by that column. All its part files map to that name.
    """
    partition = F.substr(F.substring_index(path, "/", 1), F.lit(len(SOURCE_FILE) + 2))
    return (
        F.when(path.startswith(f"{SOURCE_FILE}="), percent_decode(partition))
        .otherwise(path)
        .alias(SOURCE_FILE)
    )


def source_file(spark: SparkSession, folder: str) -> Column:
    """Return a column with the source file name of each row scanned from ``folder``."""
    return source_file_from_path(TaskFolder.at(spark, folder).scanned_path())


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``size`` and header ``names`` for each CSV file under a folder. Empty files have no names."""
    root = TaskFolder.at(spark, folder)

    def read_header(path: str, size: int) -> list[tuple[str, int, list[str]]]:
        with io.TextIOWrapper(
            root.open(path), "utf-8-sig", "replace", newline=""
        ) as lines:
            return [(path, size, next(filter(None, csv.reader(lines)), []))]

    return flat_map_rows(
        root.files(spark, (".csv", ".csv.gz")),
        read_header,
        "path string, size bigint, names array<string>",
    )


class _HeaderLayout(NamedTuple):
    """A distinct header, with the first path and the largest size among the files that use it."""

    names: list[str]
    first_file: str
    largest: int


def _collect_header_layouts(headers: DataFrame) -> list[_HeaderLayout]:
    layout_rows = (
        headers.where(F.size("names") > 0)
        .groupBy("names")
        .agg(F.min("path"), F.max("size"))
        .collect()
    )
    return sorted(
        map(_HeaderLayout._make, layout_rows), key=lambda layout: layout.first_file
    )


def _scan_csv(
    spark: SparkSession,
    folder: str,
    layouts: list[_HeaderLayout],
    num_cols: int,
    *extra_cols: Column,
    **options: str,
) -> DataFrame:
    """Read the first ``num_cols`` fields of every row as the string columns ``_c0``, ``_c1`` and so on."""
    cols = [f"_c{i}" for i in range(num_cols)]
    max_bytes = get_max_partition_bytes(spark)
    schema = to_ddl(dict.fromkeys(cols, "string"))
    multiline_df = (
        csv_reader(spark, multiline=True).options(**options).schema(schema).csv(folder)
    )
    if all(layout.largest <= max_bytes for layout in layouts):
        return multiline_df.select(*cols, *extra_cols)

    line_scan = csv_reader(spark).options(**options, columnNameOfCorruptRecord="ragged")
    line_scan = line_scan.schema(f"{schema}, ragged string").csv(folder)
    message = "A cell holds a line break; raise spark.sql.files.maxPartitionBytes to the size of its file:"
    # Spark only detects a row with the wrong field count if no columns are pruned.
    error = F.raise_error(
        F.concat_ws(" ", F.lit(message), "_metadata.file_path", *cols)
    )
    is_valid = F.when(F.regexp_count("ragged", F.lit('"')) % 2 == 1, error).otherwise(
        True
    )
    fits_split = F.col("_metadata.file_size") <= max_bytes
    return (
        multiline_df.where(fits_split)
        .select(*cols, *extra_cols)
        .union(line_scan.where(~fits_split & is_valid).select(*cols, *extra_cols))
    )


def read_csv_by_name(
    spark: SparkSession,
    folder: str,
    required: Sequence[str],
    *,
    infer_types: bool = False,
    provenance: bool = False,
) -> DataFrame:
    """Read and union all CSV files under a folder, matching columns by header name.

    Spark would apply one file's header to all others by position, so each row is joined to the column positions of its
    own file. Unnamed index columns are dropped, and columns missing from a file are null.

    Args:
        required: Columns that every file must have; otherwise a ``ValueError`` identifies the file.
        infer_types: Cast all-numeric columns to numeric types instead of reading everything as strings.
        provenance: Add ``source_file`` and ``line_no``, a sort key for the row order within that file.
    """
    headers = read_headers(spark, folder)
    layouts = _collect_header_layouts(headers) or [_HeaderLayout(list(required), "", 0)]
    for layout in layouts:
        if missing_cols := [name for name in required if name not in layout.names]:
            raise ValueError(
                f"{folder}/{layout.first_file} lacks the columns {missing_cols}"
            )
    names = list(
        dict.fromkeys(
            name
            for layout in layouts
            for name in layout.names
            if not _is_index_column(name)
        )
    )
    num_cols = max(len(layout.names) for layout in layouts)

    row_order = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    provenance_exprs = (
        [source_file(spark, folder), row_order.alias("line_no")] if provenance else []
    )
    df = _scan_csv(
        spark,
        folder,
        layouts,
        num_cols,
        *provenance_exprs,
        TaskFolder.at(spark, folder).scanned_path(),
    )
    data_cols = df.columns[:num_cols]
    provenance_cols = df.columns[num_cols:-1]
    if len(layouts) == 1:
        projection = [F.col(data_cols[layouts[0].names.index(name)]) for name in names]
    else:
        positions = F.transform(
            F.lit(names), lambda name: (F.array_position("names", name) - 1).cast("int")
        )
        joined_df = join_dimension(
            df,
            materialize(headers.select("path", positions.alias("places"))),
            "path",
            "inner",
        )
        df = with_columns_evaluated_once(joined_df, cells=F.array(*data_cols))
        projection = [F.get("cells", F.col("places")[i]) for i in range(len(names))]
    aligned_df = df.select(
        *(col.alias(name) for col, name in zip(projection, names)), *provenance_cols
    )
    return (
        cast_columns(aligned_df, _infer_numeric_types(aligned_df, names))
        if infer_types
        else aligned_df
    )


def _infer_numeric_types(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer ``bigint``, or else ``double``, for each string column whose non-null values all cast to that type."""
    candidates = [(name, dtype) for name in names for dtype in ("double", "bigint")]
    checks = df.agg(
        *(
            F.count(as_column(name).try_cast(dtype)) == F.count(as_column(name))
            for name, dtype in candidates
        )
    )
    return {
        name: dtype
        for (name, dtype), is_castable in zip(candidates, checks.first())
        if is_castable
    }


def read_typed_csv(
    spark: SparkSession, folder: str, types: Mapping[str, str]
) -> DataFrame:
    """Read and cast the given columns from all CSV files under a folder. Values that fail to cast become null."""
    return cast_columns(
        read_csv_by_name(spark, folder, list(types)).select(*map(quoted, types)), types
    )


def read_csv_by_position(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Read all CSV files under a folder as strings, assigning ``names`` by position and ignoring header names.

    Adds ``source_file``. Raises a ``ValueError`` identifying the file if a header has the wrong number of columns.
    """
    layouts = _collect_header_layouts(read_headers(spark, folder))
    for layout in layouts:
        if len(layout.names) != len(names):
            raise ValueError(
                f"{folder}/{layout.first_file} has {len(layout.names)} columns instead of {len(names)}"
            )
    df = _scan_csv(
        spark, folder, layouts, len(names), source_file(spark, folder), mode="FAILFAST"
    )
    return df.toDF(*names, SOURCE_FILE)


def _is_index_column(name: str) -> bool:
    """Return whether a header name denotes an exported pandas-style index."""
    return name == "" or name.startswith("Unnamed: ")


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with a header into a folder that must not exist yet."""
    timestamp_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    output_df = df.withColumns(
        {name: as_column(name).cast("string") for name in timestamp_cols}
    )
    output_df.write.options(**_DIALECT).partitionBy(*partition_by).csv(folder)


def read_exported_csv(
    spark: SparkSession, folder: str, types: Mapping[str, str], *extra_cols: Column
) -> DataFrame:
    """Read :func:`write_csv` output that has exactly the given columns, without validating headers."""
    # Each file was written by a single task, so reading it in a single task is safe.
    raw_df = (
        csv_reader(spark, multiline=True)
        .schema(to_ddl(dict.fromkeys(types, "string")))
        .csv(folder)
    )
    return raw_df.select(
        *(as_column(name).cast(dtype).alias(name) for name, dtype in types.items()),
        *extra_cols,
    )


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as CSV and read it back to avoid recomputing it."""
    write_csv(df, folder)
    return read_exported_csv(df.sparkSession, folder, dict(df.dtypes))
