"""Test chunked token counts against each tokenizer library's count for the full text."""

import json
import random
from pathlib import Path
from unittest.mock import Mock

import pytest
import sentencepiece
from tokenizers import Tokenizer

from moodline.llm import queries
from moodline.llm.token_counts import _JsonCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    sample_documents,
    table,
    vocabulary_file,
    with_conflicting_columns,
)
from tests.support import sample_data

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def reference_token_counts(tokenizer_name: str, rows: list[tuple]) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    if tokenizer_name.endswith(".json"):
        encoded = Tokenizer.from_file(vocabulary_file(tokenizer_name)).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encoded = sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_file(tokenizer_name)
        ).encode(texts)
    return sort_rows(
        (row[0], len(text.encode()), len(tokens))
        for row, text, tokens in zip(rows, texts, encoded)
    )


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_arbitrary_chunk_boundaries_preserve_token_count(spark, name):
    rng = random.Random(5)
    fragments = [
        *"a'l \n😀é漢!\xa0",
        " the",
        "ing",
        "'ll",
        "  ",
        "12",
        "<|endoftext|>",
        " x",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 400))) for _ in range(300)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *fuzz_texts, random_text(500, 1)]))
    counts = count_tokens(table(spark, rows), name, chunk_chars=53, overlap_chars=40)
    assert sort_rows(counts) == reference_token_counts(name, rows)


def test_default_chunk_size_handles_edge_cases_large_texts_and_duplicates(spark):
    large_text = random_text(200_000, 2)
    long_word_text = f"{random_text(5000, 3)}{'ab' * 6000} {random_text(9000, 4)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, large_text),
        (20, large_text),
        (None, large_text),
        (20, long_word_text),
        (None, "x"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(table(spark, rows), "id digest n_tokens n_bytes")
    assert sort_rows(
        count_tokens(docs, BYTE_LEVEL_TOKENIZER)
    ) == reference_token_counts(BYTE_LEVEL_TOKENIZER, rows)


@pytest.mark.parametrize("chunk_chars", [90, 5000])
def test_splits_at_punctuation_and_unicode_whitespace_preserve_token_count(
    spark, chunk_chars
):
    rng = random.Random(6)
    unicode_spaces = map(
        chr, [0x85, 0xA0, 0x1680, 0x2000, 0x200A, 0x2028, 0x202F, 0x205F, 0x3000]
    )
    fragments = [
        *"as'1 \n\r\0\x1c.,;:!?)\"éàß😀",
        *unicode_spaces,
        " the",
        "  ",
        "<|endoftext|>",
        " " + "long" * 5 + "er",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 400)))
        for doc_id in range(800)
    ]
    counts = count_tokens(
        table(spark, rows), BYTE_LEVEL_TOKENIZER, chunk_chars, overlap_chars=40
    )
    assert sort_rows(counts) == reference_token_counts(BYTE_LEVEL_TOKENIZER, rows)


def test_word_is_encoded_once_regardless_of_trailing_punctuation_or_chunking():
    counter = _JsonCounter(Path(vocabulary_file(BYTE_LEVEL_TOKENIZER)).read_bytes())
    tokenizer_spy = counter._tokenizer = Mock(wraps=counter._tokenizer)
    text = (
        "a b c d e f g h" + " seldom. seldom, seldom! seldom" * 500 + " a b c d e f g h"
    )
    [(_, _, n_tokens)] = reference_token_counts(BYTE_LEVEL_TOKENIZER, [(1, text)])

    def count_word_encodings() -> int:
        return sum(
            "".join(call.args[0]).count("seldom")
            for call in tokenizer_spy.encode.call_args_list
        )

    assert (counter.count([text]), count_word_encodings()) == ([n_tokens], 1)
    assert (
        counter.stable_places(text, 10, len(text) - 10)[0],
        count_word_encodings(),
    ) == (n_tokens, 1)


def test_ignores_truncation_in_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(vocabulary_file(BYTE_LEVEL_TOKENIZER)).read_text())
    config["truncation"] = {
        "direction": "Right",
        "max_length": 4,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "cutting.json").write_text(json.dumps(config))
    rows = [(1, "unsplittablewordofmanytokens")]
    assert sort_rows(
        count_tokens(table(spark, rows), f"{tmp_path}/cutting.json")
    ) == reference_token_counts(BYTE_LEVEL_TOKENIZER, rows)


def test_handles_empty_input(spark):
    assert count_tokens(table(spark, []), BYTE_LEVEL_TOKENIZER).count() == 0


def test_query_counts_tokens_for_every_document(spark):
    expected = [
        (*row, row[2] > 1024)
        for row in reference_token_counts(
            BYTE_LEVEL_TOKENIZER, sample_documents("sf0.01")
        )
    ]
    assert (
        sort_rows(queries.count_document_tokens(spark, sample_data("sf0.01")))
        == expected
    )
