"""Tests for word and n-gram hashing, and for batch slicing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodline.llm.batches import SLICE_LENGTH, iter_slices
from moodline.llm.hashing import TextBytes, find_runs
from tests.llm.corpora import words_of


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00é \n", max_size=40), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    text_bytes = TextBytes(pa.array(["skipped", *texts])[1:])
    hashed = text_bytes.tokens(*find_runs(text_bytes.in_words())).ngrams(n).per_text()
    ngrams = [
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for words in map(words_of, texts)
    ]
    pairs = {
        pair
        for grams, hashes in zip(ngrams, hashed, strict=True)
        for pair in zip(grams, hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_word_hashes_depend_on_block_order_and_length():
    text_bytes = TextBytes(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaa aaaaaaaa\x00"])
    )
    assert len(set(text_bytes.tokens(*find_runs(text_bytes.in_words())).hashes)) == 4


def test_slices_preserve_order_without_splitting_texts():
    texts = [None, "x" * (3 * SLICE_LENGTH), "", *["y" * (SLICE_LENGTH // 3)] * 10]
    slices = list(iter_slices([pa.array([], pa.string()), pa.array(texts)]))
    assert [text for batch_slice in slices for text in batch_slice.to_pylist()] == [
        text or "" for text in texts
    ]
    assert len(slices) > 3
