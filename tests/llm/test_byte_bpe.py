"""Tests for the serialised byte-level BPE model: parity with tiktoken and lossless round trips."""

import base64
import hashlib
import random
import struct
import sys

import pyarrow as pa
import pytest
import tiktoken

from moodline.llm import queries
from moodline.llm.byte_bpe import ByteBpe, PreTokeniser, decode, encode, serialise_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    sample_documents,
    table,
    tiktoken_encoding,
    with_conflicting_columns,
)
from tests.support import sample_data

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    chars = [
        *map(chr, [*range(0x500), *range(0x2000, 0x2070), *range(0x4E00, 0x4E40)]),
        *" e't\n😀" * 150,
    ]
    fuzz_texts = ["".join(rng.choices(chars, k=300)) for _ in range(200)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *fuzz_texts, random_text(100_000, 1, 10**9)]),
        (None, "twice"),
        (None, "twice"),
    ]
    bpe = ByteBpe.from_rank_file(name)
    reference = tiktoken_encoding(name)
    docs_df = with_conflicting_columns(table(spark, rows), "token_ids Decoded computed")
    decoded_rows = decode(encode(docs_df, bpe), bpe).toArrow().to_pylist()
    assert sort_rows((row["doc_id"], row["text"]) for row in decoded_rows) == sort_rows(
        rows
    )
    for row in decoded_rows:
        ids = reference.encode_ordinary(row["text"] or "")
        assert (row["token_ids"], row["n_tokens"], row["computed"]) == (
            ids,
            len(ids),
            "own",
        )
        assert row["decoded"] == (row["text"] or "").encode()


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    reference = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=SINGLE_BYTES, special_tokens={}
    )
    texts = pa.array([all_chars[i : i + 4] for i in range(0, len(all_chars), 4)])
    matched = "".join(map("".join, PreTokeniser(kind).split(texts)))
    assert set(matched) == set(reference.decode(reference.encode_ordinary(all_chars)))


def test_splitting_matches_tiktoken_for_recently_assigned_code_points(spark):
    # "'s" is a single token after a letter; otherwise the apostrophe is grouped with the preceding character.
    texts = [
        f"a{chr(cp)}'s 1{chr(cp)}'ll  go"
        for cp in (0x088F, 0x1C89, 0xA7CE, 0x11DE0, 0x323B0, 0x50000)
    ]
    reference = tiktoken_encoding(queries.RANK_FILE)
    encoded_df = encode(
        table(spark, enumerate(texts)), ByteBpe.from_rank_file(queries.RANK_FILE)
    )
    assert [row.token_ids for row in sorted(encoded_df.collect())] == list(
        map(reference.encode_ordinary, texts)
    )


def test_ranks_determine_merge_order_and_allow_gaps(spark, tmp_path):
    ranks = SINGLE_BYTES | {b"bc": 300, b"ab": 400, b"aa": 500, b"xyz": 600}
    (tmp_path / "own.tiktoken").write_text(
        "".join(f"{base64.b64encode(t).decode()} {r}\n" for t, r in ranks.items())
    )
    bpe = ByteBpe.from_rank_file(f"{tmp_path}/own.tiktoken")
    encoded_df = encode(table(spark, enumerate(["abc", "aaa", "xyz", "xyzz"])), bpe)
    assert [row.token_ids for row in sorted(encoded_df.collect())] == [
        [97, 300],
        [500, 97],
        [600],
        [120, 121, 122, 122],
    ]

    ids_df = spark.createDataFrame(
        [(None,), ([],), ([195],), ([400, None, -1, 299, 9999],)],
        "token_ids ARRAY<INT>",
    )
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    assert [row.decoded for row in decode(ids_df, bpe).collect()] == [
        b"",
        b"",
        b"\xc3",
        b"ab" + replacement * 4,
    ]
    assert decode(encode(table(spark, []), bpe), bpe).count() == 0


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="256 single bytes"):
        serialise_model({b"a": 0})


def test_query_digests_match_tiktoken_ids_and_original_text(spark):
    reference = tiktoken_encoding(queries.RANK_FILE)
    expected = []
    for doc_id, text in sample_documents():
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(raw).hexdigest()
            for raw in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sort_rows(
        queries.encode_documents(spark, sample_data("sf0.001"))
    ) == sort_rows(expected)
