"""Byte-level BPE: encoding with a lazily determinised transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own
bytes. The merges thus define a nondeterministic transducer that hypothesises token boundaries and checks each pair.
Its deterministic states are built only when the input reaches them. A token is emitted once all hypotheses agree on
it, so the lookahead depends on the vocabulary and not on the length of the text.

Encoding and decoding both run row by row in the scan stage, with no shuffle.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.arrays import (
    GOLDEN_GAMMA,
    decode_utf8,
    bounded_spans,
    unflatten_bytes,
    flatten_bytes,
    pack_rows,
    releases_memory,
    iter_value_slices,
)
from sensorloom.llm.documents import limit_arrow_batch_size, utf8_bytes
from sensorloom.llm.words import SPACE, WHITE_SPACE
from sensorloom.sources import storage

# Pre-tokenizes text into separately encoded pieces: contractions, letters, digits, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*WHITE_SPACE, 0xC2, 0xE1, 0xE2, 0xE3])
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_END = 256
_NO_RANK = 1 << 29
_LONG_PIECE = 64
_CACHE_BITS = 21
_ENCODE_BYTES = 4 << 20
_DECODE_TOKENS = 1 << 18
_FEED_TOKENS = 4096
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# A tokenization hypothesis: the complete tokens not yet emitted, and the bytes of the current partial token.
Guess = tuple[tuple[int, ...], bytes]


def load_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. Defaults to the file in ``TOKENIZER_DIR``."""
    path = (
        path or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS}"
    )
    lines = map(bytes.split, storage.read_bytes(spark, path).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(byte not in ranks for byte in _SINGLE_BYTES):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def _concatenate(
    values: pa.Array, indices: pa.Array | np.ndarray, group_offsets: np.ndarray
) -> pa.Array:
    """Take the binary values at ``indices`` and concatenate each group delimited by ``group_offsets``."""
    data, offsets = flatten_bytes(values.take(indices))
    return unflatten_bytes(data, offsets[group_offsets])


class BpeTransducer:
    """Encodes pieces as packed token ids. Cached states are cleared once there are over ``max_transitions`` transitions.

    A transition's key is its state id times 512, plus the input byte or the end-of-piece symbol.
    """

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 400_000):
        self._ranks = ranks
        self._max_moves = max_transitions
        self._spelling = {rank: token for token, rank in ranks.items()}
        prefixes = {token[: end + 1] for token in ranks for end in range(len(token))}
        # Intern the prefixes so that hypotheses with the same partial token share one bytes object.
        self._prefixes = {prefix: prefix for prefix in prefixes}
        self._tokens = pa.array(ranks, pa.binary())
        self._packed_ranks = pack_rows(np.array(list(ranks.values()), "<i4")[:, None])
        self._forget()

    def _forget(self) -> None:
        self._states: list[tuple[Guess, ...]] = [(((), b""),)]
        self._numbers = {self._states[0]: 0}
        self._allowed: dict[tuple[int, ...], bool] = {}
        self._moves, self._keys, self._targets, self._emitted = (
            {_END: 0},
            array("q", [_END]),
            array("q", [0]),
            [b""],
        )
        # Direct-mapped cache of the last transition used for each key hash, which allows vectorized lookups.
        self._recent = np.zeros(1 << _CACHE_BITS, np.int32)

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece. A piece that is in the vocabulary maps directly to its token."""
        indices = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy().copy()
        is_long = pc.binary_length(pieces).to_numpy() > _LONG_PIECE
        short = np.flatnonzero((indices < 0) & ~is_long)
        long = np.flatnonzero((indices < 0) & is_long)
        indices[np.concatenate([short, long])] = len(self._tokens) + np.arange(
            len(short) + len(long)
        )
        short_encoded = map(
            self._run_together, iter_value_slices([pieces.take(short)], self._max_moves)
        )
        long_encoded = pa.array(
            map(self._run_alone, pieces.take(long).to_pylist()), pa.binary()
        )
        return pa.concat_arrays(
            [self._packed_ranks, *short_encoded, long_encoded]
        ).take(indices)

    def _run_alone(self, piece: bytes) -> bytes:
        state, emitted = 0, []
        for symbol in chain(piece, [_END]):
            if len(self._moves) > self._max_moves:
                hypotheses = self._states[state]
                self._forget()
                state = self._number(hypotheses)
            transition = self._move(state << 9 | symbol)
            state = self._targets[transition]
            emitted.append(self._emitted[transition])
        return b"".join(emitted)

    def _run_together(self, pieces: pa.Array) -> pa.Array:
        """Encode all pieces in lockstep, one byte per vectorized step."""
        if len(self._moves) > self._max_moves:
            self._forget()
        data, offsets = flatten_bytes(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        trace = np.empty(len(symbols), np.int32)
        pos = offsets[:-1]
        states = np.zeros(len(pieces), np.int64)
        while len(pos):
            inputs = symbols[pos]
            trace[pos] = transitions = self._moves_for(states << 9 | inputs)
            pos = pos[inputs != _END] + 1
            states = np.frombuffer(self._targets, np.int64)[transitions[inputs != _END]]
        return _concatenate(pa.array(self._emitted, pa.binary()), trace, offsets)

    def _moves_for(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        transitions = self._recent[slots]
        misses = np.flatnonzero(
            np.frombuffer(self._keys, np.int64)[transitions] != keys
        )
        unique, inverse = np.unique(keys[misses], return_inverse=True)
        self._recent[slots[misses]] = transitions[misses] = np.fromiter(
            map(self._move, unique.tolist()), np.int32
        )[inverse]
        return transitions

    def _move(self, key: int) -> int:
        transition = self._moves.setdefault(key, len(self._keys))
        if transition == len(self._keys):
            target, emitted = self._determinise(self._states[key >> 9], key & 511)
            self._keys.append(key)
            self._targets.append(target)
            self._emitted.append(
                struct.pack(f"<{len(emitted)}I", *emitted) if emitted else b""
            )
        return transition

    def _number(self, hypotheses: tuple[Guess, ...]) -> int:
        state_id = self._numbers.setdefault(hypotheses, len(self._states))
        if state_id == len(self._states):
            self._states.append(hypotheses)
        return state_id

    def _determinise(
        self, hypotheses: tuple[Guess, ...], symbol: int
    ) -> tuple[int, tuple[int, ...]]:
        """Return the next state and tokens to emit. Exactly one hypothesis can end its token here; it is listed last."""
        if symbol == _END:
            return 0, hypotheses[-1][0]
        byte = _SINGLE_BYTES[symbol]
        active = [
            (pending, prefix)
            for pending, partial in hypotheses
            if (prefix := self._prefixes.get(partial + byte))
        ]
        for pending, partial in active:
            token = self._ranks.get(partial)
            if token is not None and self._is_encoding(pending[-1:] + (token,)):
                active.append((pending + (token,), b""))
                break

        common_prefix = active[0][0]
        if common_prefix:
            for pending, _ in active:
                while pending[: len(common_prefix)] != common_prefix:
                    common_prefix = common_prefix[:-1]
            active = [
                (pending[len(common_prefix) :], partial) for pending, partial in active
            ]
        return self._number(tuple(active)), common_prefix

    def _is_encoding(self, tokens: tuple[int, ...]) -> bool:
        """Check whether one or two tokens are the BPE encoding of their bytes, merging lowest rank, then leftmost."""
        if tokens not in self._allowed:
            token_bytes = [self._spelling[token] for token in tokens]
            parts = [_SINGLE_BYTES[byte] for byte in b"".join(token_bytes)]
            get_rank = self._ranks.get
            ranks = [
                get_rank(left + right, _NO_RANK) for left, right in pairwise(parts)
            ] + [_NO_RANK]
            while (min_rank := min(ranks)) < _NO_RANK:
                i = ranks.index(min_rank)
                parts[i] += parts.pop(i + 1)
                del ranks[i]
                if i + 1 < len(parts):
                    ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_RANK)
                if i:
                    ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_RANK)
            self._allowed[tokens] = parts == token_bytes
        return self._allowed[tokens]


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers a character split across a token boundary.

    The state is the bytes of the incomplete character and the number still missing. Invalid bytes become U+FFFD.
    """

    def __init__(self) -> None:
        self._open, self._lacking = b"", 0

    def _step(self, byte: int) -> None:
        if self._lacking > 1 and 0x80 <= byte <= 0xBF:
            self._open, self._lacking = self._open + bytes((byte,)), self._lacking - 1
        elif 0xC2 <= byte <= 0xF4:
            self._open, self._lacking = bytes((byte,)), 1 + (byte >= 0xE0) + (
                byte >= 0xF0
            )
        else:
            self._open, self._lacking = b"", 0

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters it completes."""
        buffered = self._open + data
        # A UTF-8 character is at most four bytes, so the last three determine the state.
        for byte in data[-3:]:
            self._step(byte)
        return buffered[: len(buffered) - len(self._open)].decode(errors="replace")

    def close(self) -> str:
        """Flush any buffered bytes at the end of the stream and reset the decoder."""
        remaining, self._open, self._lacking = self._open, b"", 0
        return remaining.decode(errors="replace")


def encode_texts(texts: pa.Array, transducer: BpeTransducer) -> pa.Array:
    """Return the packed token ids of each text.

    A space followed by non-whitespace always starts a piece. Texts are split into segments there and deduplicated, so
    each distinct segment goes through the split pattern once, and each distinct piece through the transducer once.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary[spaces[~_MAY_START_SPACE[data[spaces + 1]]]] = is_boundary[offsets] = (
        True
    )
    segment_offsets = np.flatnonzero(is_boundary)
    segments = unflatten_bytes(data, segment_offsets).dictionary_encode()

    matches = map(
        regex.compile(SPLIT_PATTERN).findall,
        decode_utf8(segments.dictionary).to_numpy(zero_copy_only=False),
    )
    pieces = pa.array(matches, pa.list_(pa.binary()), size=len(segments.dictionary))
    distinct = pieces.flatten().dictionary_encode()
    encoded_segments = _concatenate(
        transducer.encode(distinct.dictionary),
        distinct.indices,
        pieces.offsets.to_numpy(),
    )
    return _concatenate(
        encoded_segments, segments.indices, np.searchsorted(segment_offsets, offsets)
    )


def _flatten_ids(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(rows.type):
        offsets = rows.offsets.to_numpy().astype(np.int64)
        return rows.flatten().fill_null(-1).to_numpy(), offsets - offsets[0]
    data, offsets = flatten_bytes(rows)
    if (offsets % 4).any():
        raise ValueError("Packed token ids must have four bytes each")
    return data.view("<i4"), offsets // 4


@releases_memory
def _encode_batches(
    batches: Iterator[pa.Array], ranks: dict[bytes, int], packed: bool
) -> Iterator[pa.Array]:
    transducer = BpeTransducer(ranks)
    for texts in iter_value_slices(batches, _ENCODE_BYTES):
        encoded = encode_texts(texts, transducer)
        ids, offsets = _flatten_ids(encoded)
        yield (
            encoded
            if packed
            else pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        )


def _spelling(ranks: dict[bytes, int]) -> pa.Array:
    """Build the lookup table from token id to bytes. The last entry is the replacement for unknown ids."""
    by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [by_rank.get(rank, _REPLACEMENT) for rank in range(max(by_rank) + 2)],
        pa.large_binary(),
    )


def _decode_rows(rows: pa.Array, vocab: pa.Array) -> pa.Array:
    (ids, row_offsets), unknown_id = _flatten_ids(rows), len(vocab) - 1
    decoder, texts = Utf8StreamDecoder(), []
    for start_row, stop_row in bounded_spans(row_offsets, _DECODE_TOKENS):
        batch = ids[row_offsets[start_row] : row_offsets[stop_row]]
        data, offsets = flatten_bytes(
            vocab.take(np.where((batch >= 0) & (batch < unknown_id), batch, unknown_id))
        )
        for start, stop in pairwise(
            (row_offsets[start_row : stop_row + 1] - row_offsets[start_row]).tolist()
        ):
            chunks = pairwise([*offsets[start:stop:_FEED_TOKENS], offsets[stop]])
            texts.append(
                "".join(
                    [
                        *(
                            decoder.feed(data[low:high].tobytes())
                            for low, high in chunks
                        ),
                        decoder.close(),
                    ]
                )
            )
    return pa.array(texts, pa.string())


def _ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def encode(
    docs: DataFrame, ranks: dict[bytes, int], *, packed: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of the full ``text``, without special tokens.

    The ids are an integer array or, if ``packed``, one binary value of little-endian 32-bit integers, the format
    that training data loaders memory-map. Null and empty texts produce no ids. Each row is encoded independently,
    including duplicates. Other columns pass through, and an existing ``token_ids`` column is replaced.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(_ids_type(packed))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, broadcast_ranks.value, packed)

    return limit_arrow_batch_size(docs).withColumn(
        "token_ids", encode_udf(utf8_bytes("text"))
    )


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, accepting either format that :func:`encode` writes.

    Null or empty ``token_ids`` decode to an empty string. Unknown ids, null ids and invalid bytes become U+FFFD.
    Other columns pass through, and an existing ``decoded`` column is replaced.
    """
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = _spelling(broadcast_ranks.value)
        for ids in batches:
            yield _decode_rows(ids, vocab)

    is_packed = df.select("token_ids").dtypes[0][1] == "binary"
    empty_ids = F.lit(b"") if is_packed else F.array().cast("array<int>")
    return limit_arrow_batch_size(df).withColumn(
        "decoded", decode_udf(F.coalesce("token_ids", empty_ids))
    )


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], *, packed: bool = False
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in one pass, using one Python worker per task instead of two."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(f"struct<token_ids: {_ids_type(packed)}, decoded: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = _spelling(broadcast_ranks.value)
        for ids in _encode_batches(batches, broadcast_ranks.value, packed):
            yield pa.StructArray.from_arrays(
                [ids, _decode_rows(ids, vocab)], ["token_ids", "decoded"]
            )

    result = round_trip_udf(utf8_bytes("text"))
    return limit_arrow_batch_size(docs).withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )
