"""Main text extraction for web pages, using a per-host template inferred from all of the host's pages.

A token's occurrence vector across a host's pages is never materialized. It is represented as the XOR of one hash per
page, which is aggregated map-side, so a host shuffles one row per token and task regardless of its page count.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.arrays import decode_utf8, iter_row_slices
from sensorloom.llm.documents import (
    broadcast_if_small,
    limit_arrow_batch_size,
    utf8_bytes,
)
from sensorloom.llm.markup import read_page
from sensorloom.llm.templates import (
    MIN_PAGES,
    Template,
    Token,
    infer_template,
    main_text,
    page_tokens,
)
from sensorloom.operators.joins import join_dimension
from sensorloom.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def _with_host(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
    page_id = F.col("page_id").cast("bigint")
    return (
        limit_arrow_batch_size(pages)
        .select(page_id, url, utf8_bytes("html"), host)
        .toDF("page_id", "url", "html", "host")
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches, "html"):
        tokens_by_page = [
            page_tokens(read_page(html))
            for html in decode_utf8(batch["html"]).to_pylist()
        ]
        page_keys = batch.select(["host", "page_id"]).take(
            np.repeat(np.arange(len(batch)), list(map(len, tokens_by_page)))
        )
        token_columns = np.array(
            [token for tokens in tokens_by_page for token in tokens], np.int64
        ).T
        yield pa.record_batch(
            [*page_keys.columns, *token_columns],
            [*page_keys.column_names, *Token._fields],
        )


def _infer_template_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates = (
            infer_template(Token(**token) for token in tokens.as_py())
            for tokens in batch["tokens"]
        )
        json_templates = pa.array(
            (template and json.dumps(template._asdict()) for template in templates),
            pa.string(),
        )
        yield pa.record_batch({"host": batch["host"], "template": json_templates})


def infer_templates(pages: DataFrame, *, min_share: float = 0.2) -> DataFrame:
    """Return ``host`` and its JSON-encoded ``template`` for each host with enough pages.

    A token is frequent if it appears in at least ``min_share`` of its host's pages. Regardless of page count, a host's
    number of frequent tokens is therefore bounded by its average tokens per page divided by ``min_share``.
    """
    schema = "host string, page_id bigint, " + ", ".join(
        f"{name} bigint" for name in Token._fields
    )
    recurring_tokens = materialize(
        _with_host(pages)
        .dropna(subset=["host"])
        .mapInArrow(_tokenize_batches, schema)
        .groupBy("host", "token", "parent", "kind", "depth")
        .agg(
            F.bit_xor(F.xxhash64("page_id", "most")).alias("vector"),
            F.min("fewest").alias("fewest"),
            F.max("most").alias("most"),
            *(F.sum(name).alias(name) for name in ("pages", "position", "prose")),
        )
        .filter(F.col("pages") >= MIN_PAGES)
    )
    page_counts = recurring_tokens.filter("depth = 0").select(
        "host", F.col("pages").alias("host_pages")
    )
    frequent_tokens = join_dimension(
        recurring_tokens, page_counts, "host", "inner"
    ).filter(F.col("pages") >= min_share * F.col("host_pages"))
    tokens_by_host = frequent_tokens.groupBy("host").agg(
        F.collect_list(F.struct(*Token._fields)).alias("tokens")
    )
    return tokens_by_host.mapInArrow(
        _infer_template_batches, "host string, template string"
    ).dropna()


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches, "html"):
        json_templates = batch["template"].to_pylist()
        templates = {
            encoded: encoded and Template(**json.loads(encoded))
            for encoded in set(json_templates)
        }
        pages = map(read_page, decode_utf8(batch["html"]).to_pylist())
        texts = [
            main_text(page, templates[encoded])
            for page, encoded in zip(pages, json_templates)
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article's blocks in page order, one per line) for every row.

    Character references are decoded, and whitespace within a block is collapsed to a single space. The text is empty
    if ``html`` is null or empty, or the page has no article. If a page has no host, or its host has too few distinct
    pages, extraction falls back to the page's own structure. Duplicate rows and rows with a null id are processed
    normally. Other columns are ignored. Pass ``templates`` to reuse the output of :func:`infer_templates` from an
    earlier crawl.
    """
    templates = infer_templates(pages) if templates is None else templates
    template_lookup = broadcast_if_small(
        templates, F.length(F.concat("host", "template")) / 8
    )
    return (
        _with_host(pages)
        .join(template_lookup, "host", "left")
        .mapInArrow(_extract_text_batches, "page_id bigint, url string, text string")
    )
