"""Queries that run each corpus operator with production settings on a full table in a Parquet data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import (
    bpe,
    exact_dedup,
    extraction,
    language,
    line_dedup,
    mixing,
    near_dedup,
    passage_dedup,
    pii,
)
from sensorloom.llm.neighbours import PermutationIndex
from sensorloom.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, which has at least ``doc_id``, ``text``, ``lang`` and ``source``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to measure language identification accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), bpe.load_ranks(spark), packed=True
    ).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of text in an earlier document."""
    deduped_df = passage_dedup.drop_duplicate_passages(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        F.size("passages").cast("bigint").alias("n_passages"),
        "passages",
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking texts that share 75% of their five-word shingles."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose ID is divisible by 100, excluding self-matches."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    return PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter(F.col("vec_id") % 100 == 0), 10
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    duplicates_df = exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts_df = extraction.extract_main_text(
        spark.read.parquet(table_path(data_dir, "pages"))
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near-duplicates of an earlier line from each document."""
    deduped_df = line_dedup.drop_duplicate_lines(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
        "text",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest for the four base kinds, plus all spans."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents outside the holdout set."""
    docs_df = read_documents(spark, data_dir)
    predictions_df = language.identify_languages(
        docs_df, language.fit_languages(docs_df.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, cycling source weights 5, 2, 1."""
    return mixing.plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
