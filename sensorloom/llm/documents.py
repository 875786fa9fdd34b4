"""Shared helpers for corpus operators: reading text, looking up documents by id, and applying keep/drop decisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.values import quoted
from sensorloom.sources.scratch import materialize

# Maximum size of the broadcast side of a join, in 8-byte values.
MAX_BROADCAST_VALUES = 2_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` unless already configured, and return ``df`` unchanged.

    Text data fills Spark's default 64 MB batches, and each task holds several copies of a batch off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once. Spark does not share subexpressions across lambdas."""
    return F.transform(F.array(value), func)[0]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text``, so input columns cannot collide with an operator's own columns."""
    return limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), utf8_bytes("text").alias("text")
    )


def broadcast_if_small(df: DataFrame, values_per_row: Column | int = 1) -> DataFrame:
    """Materialize a narrow DataFrame and broadcast it if it fits the size limit; otherwise the join shuffles."""
    materialized = materialize(df)
    num_values = materialized.agg(F.sum(F.lit(values_per_row))).first()[0] or 0
    return (
        F.broadcast(materialized)
        if num_values <= MAX_BROADCAST_VALUES
        else materialized
    )


def select_texts_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and binary ``text`` for the documents listed in the single-column DataFrame ``ids``."""
    return select_id_and_text(docs).join(
        broadcast_if_small(ids.toDF("doc_id").distinct()), "doc_id", "left_semi"
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row per ``doc_id`` marked as ``kept`` in ``decisions``, plus all rows with a null id."""
    dropped_or_repeated = materialize(
        decisions.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    kept_docs = docs.join(
        broadcast_if_small(dropped_or_repeated.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = dropped_or_repeated.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text"))
        deduplicated = (
            docs.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(longest_row.alias("row"))
        )
        kept_docs = kept_docs.unionByName(deduplicated.select("row.*"))
    return kept_docs.select(*map(quoted, docs.columns))
