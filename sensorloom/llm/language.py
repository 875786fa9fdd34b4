"""Language identification using Ziv-Merhav cross-parsing.

A text is greedily parsed into the longest phrases that occur in a language's reference text, using a suffix automaton
that takes one transition per byte. Encoding a phrase costs log2 of the reference length in bits, so the total cost of
the phrases per byte estimates the cross-entropy. The language with the lowest estimate is predicted.

Fitting collects a bounded sample to the driver. Prediction runs in the scan stage, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.arrays import (
    decode_utf8,
    flatten_bytes,
    ragged_indices,
    releases_memory,
    iter_value_slices,
)
from sensorloom.llm.documents import limit_arrow_batch_size, utf8_bytes
from sensorloom.llm.words import SPACE, translate
from sensorloom.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Force a phrase boundary at every multiple of this many bytes, so parsing can be vectorised across a slice's lanes.
LANE_BYTES = 256

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_CHARACTERS = 250
_PADDING = 0
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)
# Log odds per bit of cost difference. Phrase counts overstate the evidence, so this is far below ln 2.
_ODDS_PER_BIT = 0.08
# Hold out every nth passage to estimate the cost of unseen text, provided the holdout set reaches the minimum size.
_HELD_BACK, _FEWEST_HELD_BACK = 4, 10
# The cost of a short text is mostly noise, so every text is allowed this many phrases above its expected count.
_SPARE_PHRASES = 8


class LanguageModel(NamedTuple):
    """A suffix automaton for one language, over that language's alphabet.

    Entry ``state + symbols[byte]`` of :meth:`table` holds twice the next state, plus 1 if the byte starts a phrase.
    Most entries are the default transitions shared by all states (``restarts``), so only the others are stored, as
    indices (``places``) and values (``moves``). ``usual_phrases`` is the expected number of phrases per byte of unseen
    text in the language, or infinity if unknown.
    """

    language: str
    symbols: np.ndarray
    restarts: np.ndarray
    places: np.ndarray
    moves: np.ndarray
    start: int
    bits_per_phrase: float
    usual_phrases: float = np.inf

    def table(self) -> np.ndarray:
        """Build the dense, flattened transition table. Its last state is ``start``."""
        table = np.tile(self.restarts, self.start // len(self.restarts) + 1)
        table[self.places] = self.moves
        return table


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of ASCII non-letters to one space. Return the bytes and offsets."""
    content, offsets = flatten_bytes(pc.utf8_lower(texts))
    content = translate(content, _LETTERS_ONLY)
    is_space = content == SPACE
    drop_mask = np.zeros(len(content) + 1, bool)
    drop_mask[1:-1] = is_space[1:] & is_space[:-1]
    drop_mask[offsets] = False
    return content[~drop_mask[:-1]], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _build_suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton, whose paths from state 0 are exactly the substrings of ``text``."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = transitions[state][symbol]
        if lengths[next_state] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[next_state]),
                suffix_links[next_state],
                lengths[state] + 1,
            )
            while state >= 0 and transitions[state].get(symbol) == next_state:
                transitions[state][symbol] = clone
                state = suffix_links[state]
            suffix_links[next_state] = suffix_links[last] = clone
    return transitions


def compile_language_model(language: str, text: str) -> LanguageModel:
    """Compile a reference text into an automaton where a byte that cannot extend the current phrase starts a new one."""
    content, _ = normalise(pa.array([text], pa.string()))
    alphabet = np.unique(content)
    unknown_symbol = len(alphabet)
    padding_symbol = len(alphabet) + 1
    num_symbols = len(alphabet) + 2
    symbols = np.full(256, unknown_symbol, np.uint8)
    symbols[alphabet], symbols[_PADDING] = np.arange(len(alphabet)), padding_symbol

    automaton = _build_suffix_automaton(symbols[content].tolist())
    restart_state = len(automaton)
    restarts = np.int32(
        [
            2 * num_symbols * automaton[0].get(symbol, restart_state) + 1
            for symbol in range(num_symbols)
        ]
    )
    restarts[padding_symbol] = 2 * num_symbols * restart_state
    indices = np.int32(
        [
            num_symbols * state + symbol
            for state, edges in enumerate(automaton)
            for symbol in edges
        ]
    )
    transitions = np.int32(
        [
            2 * num_symbols * next_state
            for edges in automaton
            for next_state in edges.values()
        ]
    )
    return LanguageModel(
        language,
        symbols,
        restarts,
        indices,
        transitions,
        num_symbols * restart_state,
        float(np.log2(len(content) + 256)),
    )


def count_phrases(
    content: np.ndarray, offsets: np.ndarray, references: list[LanguageModel]
) -> np.ndarray:
    """Count the longest-match phrases in each text (rows) against each reference model (columns)."""
    text_indices, lane_indices = ragged_indices(-(-np.diff(offsets) // LANE_BYTES))
    starts = offsets[text_indices] + lane_indices * LANE_BYTES
    padded = np.concatenate([content, np.zeros(LANE_BYTES, np.uint8)])
    lanes = np.lib.stride_tricks.sliding_window_view(padded, LANE_BYTES)[starts]
    lanes[np.arange(LANE_BYTES) >= (offsets[text_indices + 1] - starts)[:, None]] = (
        _PADDING
    )
    bytes_by_step = np.ascontiguousarray(lanes.T)

    phrase_counts = np.empty((len(offsets) - 1, len(references)))
    for column, model in enumerate(references):
        states = np.full(len(starts), model.start, np.int32)
        counts = np.zeros(len(starts), np.int32)
        table = model.table()
        for symbols in translate(bytes_by_step, model.symbols.tobytes()).reshape(
            bytes_by_step.shape
        ):
            states = table.take(states + symbols)
            counts += states & 1
            states >>= 1
        phrase_counts[:, column] = np.bincount(text_indices, counts, len(phrase_counts))
    return phrase_counts


def _fit_calibrated_model(language: str, passages: list[str]) -> LanguageModel:
    """Fit a model on all passages, calibrated with a holdout set's median phrases per byte against the other passages."""
    model = compile_language_model(language, " ".join(passages))
    holdout = passages[::_HELD_BACK]
    if len(holdout) < _FEWEST_HELD_BACK:
        return model
    calibration_model = compile_language_model(
        language,
        " ".join(passage for i, passage in enumerate(passages) if i % _HELD_BACK),
    )
    content, offsets = normalise(pa.array(holdout, pa.string()))
    phrases_per_byte = count_phrases(content, offsets, [calibration_model])[
        :, 0
    ] / np.diff(offsets)
    return model._replace(usual_phrases=float(np.median(phrases_per_byte)))


def _sample_per_language(df: DataFrame, column: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct ``column`` values per language by lowest hash, with their rank as ``place``.

    A prefilter keeps only about four times that many values, so ranking does not send a whole language to one task.
    """
    distinct_values = materialize(df.select("lang", column).distinct())
    language_counts = materialize(distinct_values.groupBy("lang").count())
    if language_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"There are over {MAX_LANGUAGES} languages")
    hash_fraction = F.pmod(F.xxhash64(column), F.lit(2**53)) / 2**53
    candidates = distinct_values.join(F.broadcast(language_counts), "lang").filter(
        hash_fraction * F.col("count") < 4 * sample_size + 32
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction, column)
    )
    return candidates.select("lang", rank.alias("place"), column).filter(
        F.col("place") <= sample_size
    )


def fit_languages(
    labelled: DataFrame, *, sample_rows: int = 500, sample_characters: int = 80_000
) -> list[LanguageModel]:
    """Fit one reference model per ``lang`` value from ``text``, and return them in code point order of the labels.

    For each language, at most ``sample_rows`` distinct texts are sampled, then at most ``sample_characters``
    characters of passages from anywhere in those texts. Both samples are hash-based, so partitioning and duplicate
    rows do not affect them. Rows with a null label or no letters are ignored. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` labels.
    """
    texts = labelled.select(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "text"))
    )
    texts = texts.filter(F.col("lang").isNotNull()).withColumn(
        "lot", F.xxhash64("text")
    )
    sampled_hashes = _sample_per_language(
        texts.filter(F.col("text").rlike(_LETTER_PATTERN)), "lot", sample_rows
    )

    passage_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}"), 0
    )
    sampled_texts = texts.join(
        F.broadcast(sampled_hashes), ["lang", "lot"], "left_semi"
    )
    passages = sampled_texts.select("lang", F.explode(passage_array).alias("passage"))
    passages_by_language: dict[str, list[str]] = {}
    sampled_passages = _sample_per_language(
        passages, "passage", max(1, sample_characters // _PASSAGE_CHARACTERS)
    )
    for language, _, passage in sorted(sampled_passages.collect()):
        passages_by_language.setdefault(language, []).append(passage)
    return [
        _fit_calibrated_model(language, sample)
        for language, sample in passages_by_language.items()
    ]


def _predict(texts: pa.Array, references: list[LanguageModel]) -> pa.Array:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    surprises = np.zeros(len(texts))
    if references and has_letters.any():
        content, offsets = normalise(texts)
        phrase_counts = count_phrases(content, offsets, references)[has_letters]
        bits = phrase_counts * [model.bits_per_phrase for model in references]
        best_indices = bits.argmin(axis=1)
        languages[has_letters] = np.array(
            [model.language for model in references], object
        )[best_indices]
        scores[has_letters] = 1 / np.exp(
            _ODDS_PER_BIT * (bits.min(axis=1, keepdims=True) - bits)
        ).sum(axis=1)
        expected_counts = (
            np.diff(offsets)[has_letters]
            * np.array([model.usual_phrases for model in references])[best_indices]
        )
        surprises[has_letters] = (
            phrase_counts[np.arange(len(best_indices)), best_indices] - _SPARE_PHRASES
        ) / expected_counts
    columns = [pa.array(languages, pa.string()), pa.array(scores), pa.array(surprises)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "surprise"])


@releases_memory
def _predict_batches(
    batches: Iterator[pa.Array], references: list[LanguageModel]
) -> Iterator[pa.Array]:
    for texts in iter_value_slices(batches, 4 << 20):
        yield _predict(decode_utf8(texts), references)


def _with_prediction(docs: DataFrame, references: list[LanguageModel]) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``prediction``."""
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in references]
    )

    @F.arrow_udf("struct<lang_pred: string, score: double, surprise: double>")
    def prediction(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _predict_batches(
            batches, [LanguageModel(*fields) for fields in broadcast_models.value]
        )

    # Mark the UDF as nondeterministic to block pushdown of filters on its result, which would parse every text twice.
    prediction_col = prediction.asNondeterministic()(utf8_bytes("text"))
    return limit_arrow_batch_size(docs).select(
        F.struct("*").alias("row"), prediction_col.alias("prediction")
    )


def identify_languages(docs: DataFrame, references: list[LanguageModel]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its full ``text``.

    The score is the predicted language's likelihood normalised over all languages. Ties go to the first reference
    model. The result is ``und`` with score 0 if the text is null or has no letters, or if ``references`` is empty.
    Duplicate rows and rows with a null id are processed normally. Other columns are ignored.
    """
    return _with_prediction(docs, references).select(
        "row.doc_id", "prediction.lang_pred", "prediction.score"
    )


def filter_by_language_score(
    docs: DataFrame,
    references: list[LanguageModel],
    min_score: float = 0.0,
    max_surprise: float = np.inf,
) -> DataFrame:
    """Return the unchanged rows for which :func:`identify_languages` predicts a language scoring at least ``min_score``.

    The score is relative to the known languages, so it can be high for a text in none of them. Such texts are detected
    by their surprise: the ratio of the observed to the expected phrase count in the predicted language. A model fitted
    on fewer than about 40 passages is uncalibrated, so ``max_surprise`` rejects nothing for that language.
    """
    is_confident = (F.col("prediction.lang_pred") != UNDETERMINED) & (
        F.col("prediction.score") >= min_score
    )
    is_in_distribution = F.col("prediction.surprise") <= max_surprise
    return (
        _with_prediction(docs, references)
        .filter(is_confident & is_in_distribution)
        .select("row.*")
    )
