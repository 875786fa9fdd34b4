"""Read Parquet input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sensorloom.functions.values import quoted
from sensorloom.sources.schemas import ENVELOPE_TABLES, TABLES, to_ddl


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a Parquet table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table without cleaning it, so filters can be pushed down to the scan."""
    return spark.read.schema(to_ddl(TABLES[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table and normalize its missing values to null."""
    return clean_table(read_raw_table(spark, data_dir, table_name), table_name)


def clean_table(df: DataFrame, table_name: str) -> DataFrame:
    """Normalize missing values to null in a raw batch or streaming table. Envelope tables are left unchanged."""
    return df if table_name in ENVELOPE_TABLES else blanks_to_null(df)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings, NaN and infinity with null, including inside structs."""
    return df.selectExpr(
        *(_blanks_to_null_sql(quoted(field.name), field) for field in df.schema)
    )


def _blanks_to_null_sql(expr: str, field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        cleaned_expr = f"if({expr} = '', NULL, {expr})"
    elif isinstance(field.dataType, DoubleType):
        cleaned_expr = f"if(abs({expr}) < double('inf'), {expr}, NULL)"
    elif isinstance(field.dataType, StructType):
        subfield_exprs = ", ".join(
            _blanks_to_null_sql(f"{expr}.{quoted(subfield.name)}", subfield)
            for subfield in field.dataType
        )
        cleaned_expr = f"if({expr} IS NULL, NULL, struct({subfield_exprs}))"
    else:
        # A redundant alias can prevent Spark from reusing a scan across two branches of a plan.
        return expr
    return f"{cleaned_expr} AS {quoted(field.name)}"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from a plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, column_types: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals, such as manual fixes. Spark knows its size and runs no Python task."""
    if not rows:
        return create_empty_df(spark, to_ddl(column_types))
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<struct<{to_ddl(column_types)}>>"))
    )
