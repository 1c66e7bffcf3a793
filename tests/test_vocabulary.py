"""Tests that compare vocabulary estimates with exact counts."""

import pytest

from moodline.operators.vocabulary import frequent_words, vocabulary_growth
from moodline.plans import vocabulary, vocabulary_sql
from tests.support import assert_same_rows, to_sorted_rows, run_sql


def test_small_vocabulary_is_counted_exactly(spark, data_dir):
    exact = run_sql(data_dir, vocabulary_sql.EXACT_VOCABULARY_SIZE)
    assert_same_rows(vocabulary.vocabulary_size_approx(spark, data_dir), exact)


def test_large_vocabulary_estimate_is_accurate_and_ignores_duplicates(spark):
    texts = spark.range(200_000).selectExpr(
        "id div 100000 AS day", "array(string(id % 150000)) AS tokens"
    )
    estimates = to_sorted_rows(vocabulary_growth(texts).drop("n_tokens"))
    assert estimates == [
        pytest.approx(row, rel=0.03)
        for row in [(0, 100_000, 100_000), (1, 100_000, 150_000)]
    ]
    texts_with_duplicates = texts.union(texts.where("tokens[0] LIKE '%7'")).repartition(
        3
    )
    assert (
        to_sorted_rows(vocabulary_growth(texts_with_duplicates).drop("n_tokens"))
        == estimates
    )


def test_frequent_feed_words_match_exact_counts(spark, data_dir):
    exact = run_sql(data_dir, vocabulary_sql.EXACT_WORD_COUNTS).to_pandas()
    result = (
        vocabulary.frequent_words_approx(spark, data_dir)
        .toPandas()
        .sort_values("word_rank")
    )
    for prediction, words in exact.groupby("prediction"):
        top_words = result[result.prediction == prediction]
        counts = words.set_index("word").n
        assert list(top_words.word_rank) == list(range(1, 51)) and set(
            top_words.n_tokens
        ) == {counts.sum()}
        assert (
            list(top_words.n_estimated)
            == list(counts[top_words.word])
            == list(counts.nlargest(50))
        )


@pytest.mark.parametrize(
    "word",
    ["if(id % 2 = 0, -(id % 10), id)", "id"],
    ids=["five stand out", "none stands out"],
)
def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, word):
    texts = spark.range(100_000).selectExpr(
        "0 AS side", f"array(string({word})) AS tokens"
    )
    exact = dict(texts.groupBy(texts["tokens"][0]).count().collect())
    top_words = frequent_words(texts, ["side"], 5).collect()
    assert len({row.word for row in top_words}) == 5
    for row in top_words:
        assert (
            exact[row.word] == max(exact.values())
            and abs(row.n_estimated - exact[row.word]) <= 50
        )
