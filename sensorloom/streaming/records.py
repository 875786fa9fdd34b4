"""Deduplication, payload decoding and validation of device records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions import payloads
from sensorloom.functions.values import any_of, quoted, read_as
from sensorloom.operators.columns import with_columns_evaluated_once
from sensorloom.session import run_concurrently
from sensorloom.sources.schemas import DRIVE_FEATURES, SENSOR_FIELDS
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.redeliveries import for_each_deduplicated_batch
from sensorloom.streaming.sinks import append_parquet

QUARANTINE_SCHEMA = (
    "sequence_number bigint, stream_name string, reason string, data string"
)


@dataclass(frozen=True)
class PayloadField:
    """A top-level payload field with its target column and data type."""

    column: str
    data_type: str
    required: bool = True
    sent_as: str | None = None

    @property
    def name(self) -> str:
        """The field's name in the payload."""
        return self.sent_as or self.column


@dataclass(frozen=True)
class StreamSchema:
    """The payload schema of a stream. A record is *valid* if all required fields are present and parseable."""

    stream_name: str
    fields: tuple[PayloadField, ...]

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns."""
        return [field.column for field in self.fields]

    @property
    def names(self) -> list[str]:
        """The names of the fields in the payload."""
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[PayloadField]:
        """The fields that a valid record must have."""
        return [field for field in self.fields if field.required]


DEMAND_SCHEMA = StreamSchema(
    "demand",
    (
        PayloadField("start_time", "timestamp_ntz"),
        PayloadField("zip", "string"),
        PayloadField("trips", "bigint"),
    ),
)
DRIVE_SCHEMA = StreamSchema(
    "drive",
    (
        PayloadField("date", "date"),
        PayloadField("serial_number", "string"),
        PayloadField("model", "string"),
        PayloadField("failure", "double", required=False),
        *(PayloadField(name, "double") for name in DRIVE_FEATURES),
    ),
)
MOTION_SCHEMA = StreamSchema(
    "motion",
    (
        PayloadField("subject_id", "bigint"),
        PayloadField("test_trial_number", "bigint"),
        PayloadField("tick_num", "bigint"),
        PayloadField("test_type", "string", required=False),
        PayloadField("time_series_data", "timestamp_ntz", required=False),
        *(
            PayloadField(sensor, "double", sent_as=name)
            for sensor, name in SENSOR_FIELDS.items()
        ),
    ),
)
STREAM_SCHEMAS = (DEMAND_SCHEMA, DRIVE_SCHEMA, MOTION_SCHEMA)


def deduplicate_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate stored records. Redeliveries are exact duplicates with the same ``sequence_number``."""
    return records_df.distinct()


def with_json_fields(
    documents_df: DataFrame, field_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``marked`` and, if ``text`` is a JSON object, its ``fields``, limited to ``field_names`` if given."""
    marked_df = with_columns_evaluated_once(
        documents_df, marked=payloads.mark_scalars("text")
    )
    return with_columns_evaluated_once(
        marked_df, fields=payloads.object_fields("marked", field_names)
    )


def decode(records_df: DataFrame, field_names: Sequence[str] = ()) -> DataFrame:
    """Decode the payload into ``text``, ``marked`` and ``fields``. Each is null if its or an earlier step failed."""
    return with_json_fields(
        with_columns_evaluated_once(
            records_df, text=payloads.decode_base64_text("data")
        ),
        field_names,
    )


def decoding_error() -> Column:
    """Return the error code for a payload that does not decode to a JSON object, or null if it does."""
    return (
        F.when(F.col("fields").isNotNull(), None)
        .when(~payloads.is_base64("data"), "bad_base64")
        .when(payloads.is_json("marked"), "not_object")
        .otherwise("bad_json")
    )


def _group_fields_by_type(
    fields: Sequence[PayloadField],
) -> dict[str, list[PayloadField]]:
    return {
        field.data_type: [
            other for other in fields if other.data_type == field.data_type
        ]
        for field in fields
    }


def _raw_field_array(fields: Sequence[PayloadField]) -> Column:
    return F.array(*(f"fields.{quoted(field.name)}" for field in fields))


def _typed_field_array(data_type: str, fields: Sequence[PayloadField]) -> Column:
    """Parse fields of the same type as one array, which keeps the query plan small for any number of fields."""
    return F.transform(
        _raw_field_array(fields),
        lambda value: read_as(payloads.non_empty_text(value), data_type),
    )


def field_validation_error(schema: StreamSchema) -> Column:
    """Return the error code for a missing or unparseable required field, or null if the record is valid."""
    has_missing_field = F.exists(_raw_field_array(schema.required), payloads.is_missing)
    has_invalid_value = any_of(
        F.exists(_typed_field_array(*group), F.isnull)
        for group in _group_fields_by_type(schema.required).items()
    )
    return F.when(has_missing_field, "missing_field").when(
        has_invalid_value, "bad_value"
    )


def with_typed_fields(decoded_df: DataFrame, schema: StreamSchema) -> DataFrame:
    """Add a typed column for each schema field. Missing or unparseable values become null."""
    fields_by_type = _group_fields_by_type(schema.fields)
    typed_arrays = {
        f"_{data_type}": _typed_field_array(data_type, fields)
        for data_type, fields in fields_by_type.items()
    }
    column_exprs = (
        f"_{data_type}[{index}] AS {quoted(field.column)}"
        for data_type, fields in fields_by_type.items()
        for index, field in enumerate(fields)
    )
    return with_columns_evaluated_once(decoded_df, **typed_arrays).selectExpr(
        *map(quoted, decoded_df.columns), *column_exprs
    )


def select_valid_records(decoded_df: DataFrame, schema: StreamSchema) -> DataFrame:
    """Return ``sequence_number``, ``arrived_at`` and the typed fields of each valid decoded record."""
    valid_df = with_typed_fields(decoded_df, schema).dropna(
        subset=[field.column for field in schema.required]
    )
    return valid_df.select("sequence_number", "arrived_at", *schema.columns)


def filter_by_stream(records_df: DataFrame, schema: StreamSchema) -> DataFrame:
    """Filter records to the schema's stream and drop ``shard_key``."""
    return records_df.filter(F.col("stream_name") == schema.stream_name).drop(
        "shard_key"
    )


def decode_valid_records(records_df: DataFrame, schema: StreamSchema) -> DataFrame:
    """Return a stream's valid records as typed columns, including redelivered duplicates."""
    return select_valid_records(
        decode(filter_by_stream(records_df, schema), schema.names), schema
    )


def decode_unique_valid_records(
    records_df: DataFrame, schema: StreamSchema
) -> DataFrame:
    """Decode and deduplicate a stream's valid records. Only typed values are shuffled, not raw payloads."""
    return deduplicate_records(decode_valid_records(records_df, schema))


def consume_with_quarantine(
    source: Feed,
    records_df: DataFrame,
    validate_fn: Callable[[DataFrame], DataFrame],
    columns: list[str],
    quarantine_dir: str | None,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Deduplicate and validate each micro-batch, and pass ``columns`` of the valid records to ``batch_handler``.

    Records for which ``validate_fn`` sets a ``reason`` are written to ``quarantine_dir``. Pass None if another
    consumer of the stream already quarantines them.
    """
    rejection = F.when(
        F.col("reason").isNotNull(),
        F.struct("sequence_number", "stream_name", "reason", "data"),
    )
    is_rejected = F.col("rejection").isNotNull()

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        actions = [
            lambda: batch_handler(
                batch_df.filter(~is_rejected).drop("rejection"), batch_id
            )
        ]
        if quarantine_dir:
            actions.append(
                lambda: append_parquet(
                    batch_df.filter(is_rejected).select("rejection.*"),
                    quarantine_dir,
                    batch_id,
                )
            )
        run_concurrently(batch_df.sparkSession, *actions)

    for_each_deduplicated_batch(
        source,
        records_df,
        route_batch,
        lambda new_df: validate_fn(new_df).select(
            *columns, rejection.alias("rejection")
        ),
    )


def consume_valid_records(
    spark: SparkSession,
    source: Feed,
    schema: StreamSchema,
    quarantine_dir: str | None,
    batch_handler: Callable[[DataFrame, int], None],
    with_text: bool = False,
) -> None:
    """Run ``batch_handler`` on each batch of a stream's valid, typed records; invalid ones go to ``quarantine_dir``.

    Batches contain ``sequence_number``, ``arrived_at``, the schema's columns and, if ``with_text`` is set, ``text``.
    """
    is_invalid = F.expr(
        " OR ".join(f"{quoted(field.column)} IS NULL" for field in schema.required)
    )
    reason = F.when(
        is_invalid, F.coalesce(decoding_error(), field_validation_error(schema))
    )

    def validate_records(records_df: DataFrame) -> DataFrame:
        return with_typed_fields(decode(records_df, schema.names), schema).withColumn(
            "reason", reason
        )

    columns = [
        "sequence_number",
        "arrived_at",
        *schema.columns,
        *(["text"] if with_text else []),
    ]
    consume_with_quarantine(
        source,
        filter_by_stream(source.read(spark, "stream_records"), schema),
        validate_records,
        columns,
        quarantine_dir,
        batch_handler,
    )
