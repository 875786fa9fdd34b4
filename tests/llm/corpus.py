"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    *(
        "id",
        "key",
        "row",
        "kept",
        "size",
        "score",
        "start",
        "end",
        "component",
        "place",
        "copies",
        "rank",
        "host",
    ),
    *(
        "lot",
        "digest",
        "token_ids",
        "decoded",
        "pii",
        "passages",
        "removed_lines",
        "prediction",
        "row_key",
        "a.b",
    ),
)


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unique with high probability."""
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Return a copy of ``words`` with ``count`` randomly chosen words replaced."""
    positions = set(rng.sample(range(len(words)), count))
    return [
        generate_random_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with ``num_partitions`` partitions."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' own columns, to test for name collisions."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> dict:
    """Map each node to the smallest node in its component by running label propagation to convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unresolved_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unresolved_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
