"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs about 100 times a text's size in memory and runs on a single core, so large texts are split into
overlapping chunks that are encoded in parallel with offsets. A chunk's first and last tokens may be wrong, but after
a *stable* boundary tokenisation does not depend on the preceding text. Where two adjacent chunks share a stable
boundary, the tokens before it come from the left chunk and those after it from the right chunk.
If an overlap has no such boundary, the text is retried with larger overlaps, in the worst case as a single chunk.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodline.llm.batches import Kernel, text_digest, with_kernel_columns
from moodline.llm.hashing import mix64, counts_to_offsets
from moodline.llm.vocabularies import read_vocabulary
from moodline.operators.joins import Lookup
from moodline.session import shuffle_partitions
from moodline.sources.scratch import scratch_broadcast, stage

DEFAULT_CHUNK_CHARS = 1 << 15
DEFAULT_OVERLAP_CHARS = 256

_OVERLAP_GROWTH_FACTOR = 8
_MAX_CHARS = (1 << 30) - 1
_CACHE_SLOTS = 1 << 21
_KEY_BYTES = 24
# Cache key padding for each piece length. The padding byte never occurs in UTF-8.
_KEY_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.int64
)
# Unicode whitespace characters.
_ASCII_SPACES = "\t\n\x0b\x0c\r "
_WIDE_SPACES = "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
_SPACES = _ASCII_SPACES + _WIDE_SPACES
_WIDE_SPACE_ENDINGS = [int.from_bytes(space.encode()[-2:]) for space in _WIDE_SPACES]
_PUNCTUATION = '.,;:!?)"'
_WORD_END = f"(?<=[^{_SPACES}])(?=[{_SPACES}])"
_WHOLE_WORDS = re.compile(f"(?s){_WORD_END}.*{_WORD_END}")
_BEFORE_SPACE_MARK = re.compile("(.)(?=\N{LOWER ONE EIGHTH BLOCK})")


def _ascii_mask(data: bytes, ascii_characters: str) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(chr(byte) in ascii_characters for byte in range(256))),
        bool,
    )


def _split_after_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning a flat array and each text's start offset in it, plus the final end offset.

    A piece ends where ASCII whitespace follows non-whitespace, or a ``_PUNCTUATION`` character follows an ASCII letter.
    """
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    starts = counts_to_offsets([len(text) for text in encoded])
    values = np.frombuffer(data, np.uint8)
    is_space = _ascii_mask(data, _ASCII_SPACES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        _ascii_mask(data, string.ascii_letters)[:-1]
        & _ascii_mask(data, _PUNCTUATION)[1:]
    )
    spaces = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_boundary[spaces] = ~np.isin(
        values[spaces - 2].astype(np.int32) << 8 | values[spaces - 1],
        _WIDE_SPACE_ENDINGS,
    )
    is_boundary[starts] = True
    offsets = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(offsets, starts)


class _TokenCountCache:
    """A 50 MB direct-mapped cache of token counts for short pieces. Keys are stored in full; collisions evict."""

    def __init__(self):
        self._keys = np.tile(_KEY_PADDING[0], (_CACHE_SLOTS, 1))
        self._counts = np.zeros(_CACHE_SLOTS, np.uint8)

    def look_up(
        self, pieces: pa.Array, count_fn: Callable[[list[str]], np.ndarray]
    ) -> np.ndarray:
        """Return token counts for pieces from ``_split_after_words``. Distinct cache misses are counted in one call."""
        _, offsets_buffer, data = pieces.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)
        padded = data.to_pybytes() + bytes(_KEY_BYTES)
        lengths = np.diff(offsets)
        byte_windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
        keys = _KEY_PADDING.take(lengths, axis=0, mode="clip")
        keys |= byte_windows[offsets[:-1]].view(np.int64).reshape(keys.shape)
        slots = mix64(reduce(lambda acc, part: mix64(acc) ^ part, keys.T)) & (
            _CACHE_SLOTS - 1
        )
        counts = self._counts[slots].astype(np.int64)
        is_long = lengths > _KEY_BYTES
        misses = np.flatnonzero(
            reduce(np.logical_or, (self._keys.take(slots, axis=0) != keys).T, is_long)
        )
        if len(misses):
            distinct = pieces.take(misses).dictionary_encode()
            counts[misses] = count_fn(distinct.dictionary.to_pylist())[
                distinct.indices.to_numpy()
            ]
            cacheable = misses[~is_long[misses]]
            write_slots, first_idx = np.unique(slots[cacheable], return_index=True)
            self._keys[write_slots], self._counts[write_slots] = (
                keys[cacheable[first_idx]],
                counts[cacheable[first_idx]],
            )
        return counts


class _JsonCounter:
    """Token counter for a ``tokenizers`` model. Pre-tokens are encoded independently, so their starts are stable."""

    def __init__(self, file: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(file) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        added_tokens = config.get("added_tokens") or []
        self._longest_added = max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        self._memo = (
            _TokenCountCache()
            if self._always_cuts_after_words(config, added_tokens)
            else None
        )

    @staticmethod
    def _always_cuts_after_words(config: dict, added_tokens: list[dict]) -> bool:
        """Check for a plain byte-level pre-tokenizer, which splits wherever ``_split_after_words`` does."""
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        spans_boundaries = any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in added_tokens
        )
        return is_plain and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or spans_boundaries
        )

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        encoded = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(pieces))

    def count(self, texts: list[str]) -> list[int]:
        if self._memo:
            pieces, starts = _split_after_words(texts)
            return np.diff(
                counts_to_offsets(self._memo.look_up(pieces, self._count_pieces))[
                    starts
                ]
            ).tolist()
        return [
            len(encoded)
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def stable_places(
        self, chunk: str, head_end: int, tail_start: int
    ) -> tuple[int, list[tuple[int, int]]]:
        """Return the token count and the stable boundaries in both overlaps as (offset, preceding token count).

        Chunks are only aligned within the overlaps, so the whole words between them are counted without offsets.
        """
        inner = self._memo and _WHOLE_WORDS.search(chunk, head_end, tail_start)
        if not inner:
            return self._all_stable_places(chunk)
        (start, end), (n_inner,) = inner.span(), self.count([inner[0]])
        n_outer, boundaries = self._all_stable_places(chunk[:start] + chunk[end:])
        return n_outer + n_inner, [
            (pos, n) if pos < start else (pos + end - start, n + n_inner)
            for pos, n in boundaries
        ]

    def _all_stable_places(self, chunk: str) -> tuple[int, list[tuple[int, int]]]:
        encoded = self._tokenizer.encode(chunk, add_special_tokens=False)
        offsets = encoded.offsets
        word_starts = (np.flatnonzero(np.diff(encoded.word_ids)) + 1).tolist()
        # Chunking may have truncated a special token and changed the two pre-tokens before it.
        safe_end = len(chunk) - self._longest_added
        boundaries = [
            (offsets[i][0], i)
            for i in word_starts
            if offsets[i - 1][1] <= offsets[i][0] <= safe_end
        ]
        return len(encoded), boundaries[:-2]


class _SentencePieceCounter:
    """Token counter for a SentencePiece model. A space after a letter is a stable boundary if no piece spans both."""

    def __init__(self, file: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._joined_to_space = {
            letter for piece in pieces for letter in _BEFORE_SPACE_MARK.findall(piece)
        }

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]

    def stable_places(
        self, chunk: str, head_end: int, tail_start: int
    ) -> tuple[int, list[tuple[int, int]]]:
        """Return the token count and the stable boundaries in both overlaps as (offset, preceding token count)."""
        offsets = self._processor.encode_as_offset_mapping(chunk)["offsets"]
        spaces = {
            match.end()
            for match in re.finditer(r"\w(?= \w)", chunk)
            if match[0] not in self._joined_to_space
        }
        spaces = {pos for pos in spaces if not head_end <= pos < tail_start}
        return len(offsets), [
            (start, i)
            for i, (start, end) in enumerate(offsets)
            if start in spaces and start < end
        ]


@dataclass
class _TokenizerFile:
    """Tokenizer broadcast payload. A worker retains it, along with its counter's cache, while its tasks use it."""

    kind: type[_JsonCounter | _SentencePieceCounter]
    content: bytes

    @cached_property
    def counter(self) -> _JsonCounter | _SentencePieceCounter:
        return self.kind(self.content)


CounterFactory = Callable[[], _JsonCounter | _SentencePieceCounter]


def _count_in_chunks(
    texts: DataFrame, make_counter: CounterFactory, stride: int, overlap: int
) -> DataFrame:
    """Return ``digest, n_tokens`` per distinct text. The count is null if any overlap has no shared stable boundary."""

    def make_kernel() -> Kernel:
        counter = make_counter()

        def encode(chunks: pa.Array) -> dict[str, pa.Array]:
            totals, boundaries = zip(
                *(
                    counter.stable_places(chunk, overlap, stride)
                    for chunk in chunks.to_pylist()
                )
            )
            heads = [
                {pos: n for pos, n in chunk_boundaries if pos < overlap}
                for chunk_boundaries in boundaries
            ]
            tails = [
                {pos - stride: n for pos, n in chunk_boundaries if pos >= stride}
                for chunk_boundaries in boundaries
            ]
            map_type = pa.map_(pa.int32(), pa.int32())
            return {
                "n": pa.array(totals, pa.int64()),
                "head": pa.array(heads, map_type),
                "tail": pa.array(tails, map_type),
            }

        return encode

    # A single regex extracts all chunks in linear time, whereas each substring call would rescan from the start.
    chunk_array = F.regexp_extract_all(
        "text", F.lit(f"(?s)(?=(.{{1,{stride + overlap}}}+)).{{1,{stride}}}+"), 1
    )
    n_chunks = F.greatest(F.ceil((F.length("text") - overlap) / stride), F.lit(1)).cast(
        "int"
    )
    chunks = texts.select(
        "digest",
        F.posexplode(F.slice(chunk_array, 1, n_chunks)).alias("chunk_no", "chunk"),
    )
    deduped = chunks.dropDuplicates(["digest", "chunk_no"]).repartition(
        shuffle_partitions(texts.sparkSession)
    )
    encoded = with_kernel_columns(
        deduped,
        "chunk",
        make_kernel,
        "n BIGINT, head MAP<INT, INT>, tail MAP<INT, INT>",
    )

    aligned = encoded.withColumn(
        "next_head",
        F.lead("head").over(Window.partitionBy("digest").orderBy("chunk_no")),
    )
    aligned = aligned.withColumn(
        "place",
        F.expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
    )
    partial_counts = aligned.selectExpr(
        "digest", "if(next_head IS NULL, n, tail[place] - next_head[place]) AS share"
    )
    return partial_counts.groupBy("digest").agg(
        F.expr("if(count(share) = count(*), sum(share), NULL) AS n_tokens")
    )


def _count_large_texts(
    texts: DataFrame, make_counter: CounterFactory, stride: int, overlap: int
) -> DataFrame:
    """Return ``digest, n_tokens`` per distinct text, retrying with larger overlaps where chunks do not align."""
    results, pending = [], texts
    while True:
        counts = stage(
            _count_in_chunks(pending, make_counter, max(stride, overlap), overlap),
            "token-counts",
        )
        results.append(counts.filter("n_tokens IS NOT NULL"))
        unaligned = counts.filter("n_tokens IS NULL").select("digest")
        if unaligned.isEmpty():
            return reduce(DataFrame.union, results)
        pending = Lookup(unaligned, "digest").join(texts)
        overlap = min(overlap * _OVERLAP_GROWTH_FACTOR, _MAX_CHARS)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = DEFAULT_CHUNK_CHARS,
    overlap_chars: int = DEFAULT_OVERLAP_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_bytes`` in UTF-8 and ``n_tokens``.

    The tokenizer is a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file. The count matches what that
    library returns for the whole text, without BOS/EOS tokens, truncation or padding. Chunks start every
    ``chunk_chars`` characters and overlap by ``overlap_chars``. Neither setting changes the result.

    A null text is treated as empty. Duplicate rows and null ids are counted like any other rows, and large texts are
    deduplicated before encoding. Other columns are not read.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    counter_cls = {".json": _JsonCounter, ".model": _SentencePieceCounter}.get(
        os.path.splitext(tokenizer_path)[1]
    )
    if counter_cls is None:
        raise ValueError("the tokenizer must be a .json or a .model file")
    broadcast = scratch_broadcast(
        docs.sparkSession, _TokenizerFile(counter_cls, read_vocabulary(tokenizer_path))
    )

    def make_kernel() -> Kernel:
        counter = broadcast.value.counter
        return lambda texts: {
            "n_tokens": np.array(counter.count(texts.to_pylist()), np.int64)
        }

    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_one_chunk = F.col("n_bytes") <= chunk_chars + overlap_chars
    small_counts = with_kernel_columns(
        texts.filter(is_one_chunk), "text", make_kernel, "n_tokens BIGINT"
    )
    large_texts = texts.filter(~is_one_chunk).withColumn("digest", text_digest("text"))
    large_counts = Lookup(
        _count_large_texts(
            large_texts, lambda: broadcast.value.counter, chunk_chars, overlap_chars
        ),
        "digest",
    ).join(large_texts)
    columns = (F.col("id").alias(id_col), "n_bytes", "n_tokens")
    return small_counts.select(*columns).union(large_counts.select(*columns))
