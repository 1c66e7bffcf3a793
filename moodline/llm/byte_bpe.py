"""Byte-level BPE using a SentencePiece model serialised directly from a rank file.

Each byte maps to one character, each token becomes a piece scored by its negative rank, and normalisation is
disabled. SentencePiece merges the highest-scoring pair first, leftmost on ties, which matches byte-level BPE.
Pre-tokens are encoded separately, so merges never cross the boundaries set by the split pattern.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from moodline.llm.batches import Kernel, with_kernel_columns
from moodline.llm.hashing import to_list_array
from moodline.llm.vocabularies import PieceCache, read_vocabulary
from moodline.sources.scratch import scratch_broadcast

# Pre-tokenisation pattern used by the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches characters unassigned in Arrow's Unicode tables. Newer tables disagree on which are letters or digits.
_RECENT_CHARACTER = r"[^\pL\pM\pN\pP\pS\pZ\pC]"

# Bytes map to the letters starting at U+0100, none of which has special meaning in SentencePiece.
_BYTE_LETTERS = "".join(chr(0x100 + byte) for byte in range(256))
_LETTER_BYTES = {ord(letter): byte for byte, letter in enumerate(_BYTE_LETTERS)}
# Scores are 32-bit floats, which represent integers exactly up to this limit.
_MAX_RANK = 1 << 24

# Field numbers and enum values from the SentencePiece model protobuf, grouped by message.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALISER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALISER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _bytes_to_letters(raw: bytes) -> str:
    return codecs.charmap_decode(raw, "strict", _BYTE_LETTERS)[0]


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model with one piece per token, followed by the required ``<unk>`` piece."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    if not 0 <= min(ranks.values()) <= max(ranks.values()) < _MAX_RANK:
        raise ValueError(f"ranks must lie between 0 and {_MAX_RANK}")
    pieces = [
        _encode_field(_PIECE_TEXT, _bytes_to_letters(token).encode())
        + _encode_field(_PIECE_SCORE, -float(ranks[token]))
        for token in sorted(ranks, key=ranks.get)
    ]
    pieces.append(
        _encode_field(_PIECE_TEXT, b"<unk>") + _encode_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_flags = (
        _encode_field(option, 0)
        for option in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    return (
        b"".join(_encode_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _TYPE_BPE))
        + _encode_field(
            _MODEL_NORMALISER,
            _encode_field(_NORMALISER_NAME, b"identity") + b"".join(disabled_flags),
        )
    )


@dataclass(frozen=True)
class ByteBpe:
    """A serialised BPE model and its pre-tokenisation pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        lines = (
            line.split(b" ") for line in read_vocabulary(path).splitlines() if line
        )
        return cls(
            serialise_model(
                {base64.b64decode(token): int(rank) for token, rank in lines}
            ),
            pattern,
        )


class PreTokeniser:
    """Splits texts into pre-tokens by regex, using the same Unicode letter and digit classes as tiktoken.

    The ``regex`` package is fast but uses a newer Unicode version. Texts with recently assigned characters fall back
    to the slower ``tokenizers`` engine, whose Unicode tables match tiktoken's.
    """

    def __init__(self, pattern: str):
        self._fast = regex.compile(pattern)
        self._exact = Split(Regex(pattern), "removed", invert=True)

    def _split_one(self, text: str, needs_fallback: bool) -> list[str]:
        if needs_fallback:
            return [pre_token for pre_token, _ in self._exact.pre_tokenize_str(text)]
        return self._fast.findall(text, concurrent=False)

    def split(self, texts: pa.Array) -> list[list[str]]:
        """Return the pre-tokens of each text. Texts must not be null."""
        needs_fallback = pc.match_substring_regex(texts, _RECENT_CHARACTER)
        return list(map(self._split_one, texts.to_pylist(), needs_fallback.to_pylist()))


class _Codec:
    """Per-task encoder and decoder. A token's id is its rank, recovered from the piece's score."""

    def __init__(self, model: bytes, pattern: str):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pre_tokeniser = PreTokeniser(pattern)
        self._memo = PieceCache(self._merge)
        piece_ids = list(range(self._processor.unk_id()))
        pieces = self._processor.id_to_piece(piece_ids)
        ranks = [int(-score) for score in self._processor.get_score(piece_ids)]
        self._packed = [struct.pack("<I", rank) for rank in ranks]
        self._whole = dict(zip(pieces, self._packed))
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (ranks[-1] + 2)
        for rank, piece in zip(ranks, pieces):
            tokens[rank] = codecs.charmap_encode(piece, "strict", _LETTER_BYTES)[0]
        self._tokens = pa.array(tokens, pa.binary())

    def _merge(self, pre_tokens: list[str]) -> list[bytes]:
        """Apply BPE merges. An in-vocabulary pre-token becomes one token, even if no merge sequence produces it."""
        words = [_bytes_to_letters(pre_token.encode()) for pre_token in pre_tokens]
        merged = self._processor.encode(words, num_threads=1)
        pack = self._packed.__getitem__
        return [
            self._whole.get(word) or b"".join(map(pack, piece_ids))
            for word, piece_ids in zip(words, merged)
        ]

    def encode(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        packed = [
            b"".join(parts)
            for parts in self._memo.look_up(self._pre_tokeniser.split(texts))
        ]
        counts = np.array([len(ids) // 4 for ids in packed], np.int64)
        token_ids = to_list_array(np.frombuffer(b"".join(packed), "<i4"), counts)
        return {
            "n_tokens": counts,
            "token_ids": token_ids,
            "packed_ids": pa.array(packed, pa.binary()),
        }

    def decode(self, token_ids: pa.ListArray) -> dict[str, pa.Array]:
        unk_id = len(self._tokens) - 1
        ids = token_ids.flatten().fill_null(unk_id).to_numpy()
        tokens = self._tokens.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        return {
            "decoded": pc.binary_join(
                to_list_array(tokens, token_ids.value_lengths().to_numpy()), b""
            )
        }

    def round_trip(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["token_ids"])


def _apply_codec(
    df: DataFrame,
    source: str,
    bpe: ByteBpe,
    get_kernel: Callable[[_Codec], Kernel],
    schema: str,
) -> DataFrame:
    broadcast_model = scratch_broadcast(df.sparkSession, bpe.model)
    pattern = bpe.pattern
    return with_kernel_columns(
        df, source, lambda: get_kernel(_Codec(broadcast_model.value, pattern)), schema
    )


def encode(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """Tokenise each text, adding or replacing the ``n_tokens`` and ``token_ids`` columns.

    A null or empty text has no tokens, and long texts are never truncated. Special-token strings are treated as
    ordinary text. Rows are encoded independently, without a shuffle.
    """
    return _apply_codec(
        docs,
        text_col,
        bpe,
        lambda codec: codec.encode,
        "n_tokens BIGINT, token_ids ARRAY<INT>",
    )


def decode(df: DataFrame, bpe: ByteBpe, ids_col: str = "token_ids") -> DataFrame:
    """Decode token ids to bytes, adding or replacing the ``decoded`` column. The bytes may end mid-character.

    A null or empty list decodes to empty bytes. A null or out-of-vocabulary id decodes to the bytes of U+FFFD.
    """
    return _apply_codec(df, ids_col, bpe, lambda codec: codec.decode, "decoded BINARY")


def round_trip(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, for verifying that a vocabulary encodes a corpus losslessly.

    Adds or replaces ``n_tokens``, ``decoded`` and ``packed_ids`` (the ids as little-endian unsigned 32-bit integers).
    """
    schema = "n_tokens BIGINT, packed_ids BINARY, decoded BINARY"
    return _apply_codec(docs, text_col, bpe, lambda codec: codec.round_trip, schema)
