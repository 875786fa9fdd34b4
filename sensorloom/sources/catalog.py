"""Write to tables in the Spark session catalog."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sensorloom.operators.columns import union_by_name
from sensorloom.operators.ordering import sort_for_output
from sensorloom.sources.schemas import to_ddl
from sensorloom.sources.tables import create_empty_df

log = logging.getLogger(__name__)


def append_to_table(
    df: DataFrame,
    table: str,
    *,
    order: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> int:
    """Append a DataFrame to a Parquet table, creating the table if needed, and return the number of rows written.

    Columns are matched by name. New columns are added to the table schema, and missing ones are filled with null.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        existing_cols = {name.lower() for name in spark.table(table).columns}
        if new_cols := {
            name: dtype
            for name, dtype in df.dtypes
            if name.lower() not in existing_cols
        }:
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({to_ddl(new_cols)})",
                {"table": table},
            )
        df = union_by_name([create_empty_df(spark, spark.table(table).schema), df])
    if order:
        df = sort_for_output(df, order)
    metrics = Observation()
    writer = df.observe(metrics, F.count("*").alias("rows")).write
    writer.saveAsTable(
        table, format="parquet", mode="append", partitionBy=list(partition_by) or None
    )
    row_count = metrics.get["rows"]
    log.info("Appended %d rows to %s", row_count, table)
    return row_count
