"""Corpus pipeline from raw documents to training tokens: language ID, exact and near dedup, source mixing, tokenization.

Each stage consumes the full output of the previous one. All stages but the last return rows of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import bpe, exact_dedup, language, mixing, near_dedup
from sensorloom.llm.queries import SOURCE_WEIGHTS, read_documents
from sensorloom.sources.scratch import new_scratch_path, scope

# Typical text in a language the model was fitted on has a surprise score of about 1.
MAX_SURPRISE = 1.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents that match no known language.

    This removes texts with no letters and texts that score poorly even for the closest language: unknown
    languages, gibberish and texts split evenly between two languages.
    """
    return language.filter_by_language_score(
        docs, language.fit_languages(docs), max_surprise=MAX_SURPRISE
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids and flag whether they decode to the original text."""
    return bpe.round_trip(docs, bpe.load_ranks(spark)).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each output in shared scratch space.

    The first stage drops texts that are null, empty or have no letters, and drops all rows if no document has a
    ``lang``. The second stage removes duplicate rows. Rows with a null id are never treated as duplicates, a null
    source is sampled like any other, and extra columns pass through until the last stage. Empty input produces
    empty output.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        # Release a stage's intermediate data as soon as its output is written.
        with scope(spark):
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(output_path)
        docs = spark.read.schema(output_df.schema).parquet(output_path)
    return docs
