"""Inspect payloads that do not match the expected schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions import payloads
from sensorloom.operators.columns import with_columns_evaluated_once
from sensorloom.streaming.records import decode, deduplicate_records

# Payload field that identifies the device on each stream.
DEVICE_FIELDS = {"demand": "zip", "drive": "serial_number", "motion": "subject_id"}


def _decode_distinct_records(records: DataFrame) -> DataFrame:
    return decode(
        deduplicate_records(records.select("sequence_number", "stream_name", "data"))
    )


def flatten_payloads(records: DataFrame) -> DataFrame:
    """Flatten JSON objects to one row per leaf, keyed by dotted path, so nested and flat payloads are comparable."""
    leaves = _decode_distinct_records(records).select(
        "sequence_number", "stream_name", F.inline(payloads.flatten_fields("fields"))
    )
    return leaves.withColumn(
        "value", payloads.parsed_scalar_text(F.col("value"))
    ).withColumnRenamed("key", "field")


def unwrap_requests(records: DataFrame) -> DataFrame:
    """Extract the ``request`` from each record and report its payload format in ``shape``.

    Producers send an object, an array whose first element is an object, or such an array encoded as a JSON string.
    """

    def parse_first_object(marked_json: Column) -> Column:
        return payloads.object_fields(payloads.first_element(marked_json))

    non_object_json = F.when(F.col("fields").isNull(), F.col("marked"))
    candidates = with_columns_evaluated_once(
        _decode_distinct_records(records),
        array=parse_first_object(non_object_json),
        quoted=parse_first_object(
            payloads.mark_scalars(payloads.parse_scalar_document(non_object_json))
        ),
    ).withColumnRenamed("fields", "object")
    shapes = ("object", "array", "quoted")
    shape = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in shapes), F.lit("other")
    )
    request = F.coalesce(*shapes)
    return candidates.select(
        "sequence_number", "stream_name", shape.alias("shape"), request.alias("request")
    )


def describe_requests(requests: DataFrame) -> DataFrame:
    """Replace each ``request`` with its field count and device ID."""
    device_exprs = [
        F.when(
            F.col("stream_name") == stream_name, payloads.field_text("request", field)
        )
        for stream_name, field in DEVICE_FIELDS.items()
    ]
    summary_cols = {
        "field_count": F.array_size(F.map_keys("request")),
        "device": F.coalesce(*device_exprs),
    }
    return requests.withColumns(summary_cols).drop("request")
