"""Read JSON documents from landing folders. A document is an object or an array of objects."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from sensorloom.operators.columns import with_columns_evaluated_once
from sensorloom.operators.joins import anti_join
from sensorloom.sources import storage
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import create_empty_df
from sensorloom.sources.task_files import TaskFolder, flat_map_rows, repartition_by_path

log = logging.getLogger(__name__)

JSON_LOOKUP_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
# Multiline arrays are parsed in chunks of about this size, so that no task holds a whole array in memory.
CHUNK_BYTES = 1 << 20
_WHITESPACE = b" \t\r\n"
# Matches up to the next bracket outside a string, or up to an unterminated string. Spark also accepts single quotes.
_NON_BRACKET_PATTERN = (
    rb"""(?:[^][{}"']++|"(?:[^"\\\n]++|\\.)*+"|'(?:[^'\\\n]++|\\.)*+')*+"""
)
_NEXT_BRACKET_PATTERN = re.compile(rb"(%s)([][{}])?" % _NON_BRACKET_PATTERN)


def read_json_folder(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read ``.json`` files written by this library, one row per object. The result is empty if there are none yet.

    Each line holds one document. A schema mismatch fails the job, since it would otherwise silently produce
    a row of nulls. For folders written by external producers, see :func:`read_and_validate_json`.
    """
    if not storage.exists(spark, folder):
        return create_empty_df(spark, schema)
    return (
        spark.read.options(**JSON_LOOKUP_OPTIONS, mode="FAILFAST")
        .schema(schema)
        .json(folder)
    )


class JsonReadResult(NamedTuple):
    """The objects parsed from valid files, each with its source ``path``, and the ``path`` of each unreadable file."""

    objects: DataFrame
    unreadable: DataFrame


def _parse_json_objects(text: Column, schema: StructType) -> Column:
    """Parse a string into an array of objects, or null unless it is exactly one document matching the schema.

    Spark's parser ignores trailing content, so the string is wrapped in an object that ends with a sentinel field.
    """
    is_array = text.rlike(r"\A\s*\[")
    prefix, suffix = (F.when(is_array, "").otherwise(bracket) for bracket in "[]")
    wrapper_schema = (
        StructType()
        .add("objects", ArrayType(schema))
        .add("ends", BooleanType())
        .add("fault", StringType())
    )
    wrapped = F.concat(
        F.lit('{"objects":'), prefix, text, suffix, F.lit(',"ends":true}')
    )
    parsed = F.from_json(
        wrapped, wrapper_schema, {"columnNameOfCorruptRecord": "fault"}
    )

    def is_valid(result: Column) -> Column:
        objects = result["objects"]
        is_single_document = (
            result["fault"].isNull()
            & result["ends"]
            & (is_array | (F.size(objects) == 1))
        )
        return is_single_document & F.forall(objects, F.isnotnull)

    return F.get(F.filter(F.array(parsed), is_valid), 0)["objects"]


def _pieces(stream: BinaryIO, chunk_size: int = CHUNK_BYTES) -> Iterator[bytes | None]:
    """Split a JSON array at object boundaries into smaller arrays, which are all valid if and only if the input is.

    A top-level object is not split. Yields None and stops reading on detecting that the input is not a single document.
    """
    buffer = bytearray(stream.read(3).removeprefix(b"\xef\xbb\xbf"))
    pos = 0
    depth = 0
    root_bracket = None
    prev_bracket = None
    while block := stream.read(max(chunk_size, len(buffer) - pos)):
        buffer += block
        while bracket := (match := _NEXT_BRACKET_PATTERN.match(buffer, pos))[2]:
            gap = match[1].strip(_WHITESPACE)
            start = pos
            pos = match.end()
            is_opening = bracket in b"[{"
            prev_char = gap[-1:] or prev_bracket
            if prev_char and (depth <= 0 or is_opening and prev_char not in b"[,:"):
                yield None
                return
            if start >= chunk_size and (
                root_bracket,
                depth,
                prev_bracket,
                gap,
                bracket,
            ) == (b"[", 1, b"}", b",", b"{"):
                yield bytes(buffer[:start]) + b"]"
                buffer[:pos], pos = b"[{", 2
            depth = depth + (1 if is_opening else -1)
            root_bracket = root_bracket or bracket
            prev_bracket = bracket
        if (
            buffer.find(b"\n", match.end()) >= 0
            or depth <= 0
            and buffer[pos:].strip(_WHITESPACE)
        ):
            yield None
            return
    yield bytes(buffer)


def read_and_validate_json(
    spark: SparkSession, folder: str, schema: str
) -> JsonReadResult:
    """Read ``.json`` files that contain either JSON Lines or a single multiline document.

    The format is detected from the content. A file that is malformed or does not match the schema yields no objects.
    All files are first validated and read as splittable JSON Lines. Only those that fail are retried as multiline JSON.
    """
    struct_type = StructType.fromDDL(schema)
    if not storage.exists(spark, folder):
        return JsonReadResult(
            create_empty_df(spark, f"{schema}, path string"),
            create_empty_df(spark, "path string"),
        )
    root = TaskFolder.at(spark, folder)
    line = F.col("value")
    lines = spark.read.options(**JSON_LOOKUP_OPTIONS).text(folder)
    invalid_lines = lines.filter(
        line.rlike(r"\S") & _parse_json_objects(line, struct_type).isNull()
    )
    non_jsonl_files = materialize(invalid_lines.select(root.scanned_path()).distinct())

    jsonl_df = (
        spark.read.options(**JSON_LOOKUP_OPTIONS)
        .schema(struct_type)
        .json(folder)
        .select("*", root.scanned_path())
    )
    if non_jsonl_files.isEmpty():
        return JsonReadResult(jsonl_df, non_jsonl_files)

    def read_chunks(path: str) -> Iterator[tuple[str, bytes | None]]:
        with root.open(path) as stream:
            yield from ((path, chunk) for chunk in _pieces(stream))

    chunks = flat_map_rows(
        repartition_by_path(non_jsonl_files),
        read_chunks,
        "path string, content binary",
        rows_at_once=4,
    )
    objects = _parse_json_objects(
        F.try_validate_utf8(F.col("content").cast("string")), struct_type
    )
    # Emit one row per object, and a null object for each invalid chunk.
    exploded = F.explode(F.coalesce("objects", F.array(F.lit(None)))).alias("object")
    parsed_df = materialize(
        with_columns_evaluated_once(chunks, objects=objects).select("path", exploded)
    )
    unreadable = parsed_df.filter(F.col("object").isNull()).select("path").distinct()
    multiline_df = anti_join(parsed_df, unreadable, "path").select("object.*", "path")
    return JsonReadResult(
        anti_join(jsonl_df, non_jsonl_files, "path").unionByName(multiline_df),
        unreadable,
    )


def read_valid_json(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Return the objects from :func:`read_and_validate_json`. Unreadable files are logged and left in place."""
    objects, unreadable = read_and_validate_json(spark, folder, schema)
    unreadable_count, first_path = unreadable.agg(F.count("*"), F.min("path")).first()
    if unreadable_count:
        log.warning(
            "Passed over %d unreadable files in %s, such as %s",
            unreadable_count,
            folder,
            first_path,
        )
    return objects.drop("path")
