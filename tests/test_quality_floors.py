"""Minimum quality checks for trained models and approximate search on the largest sample (30,000 labelled tweets)."""

import numpy as np
import pytest

from moodline.models.knn import index_tweets, with_vote
from moodline.models.scoring import Scorer
from moodline.models.tfidf import fit_tfidf, score_tfidf
from moodline.operators.cleaning import with_tokens
from moodline.operators.neighbours import DEFAULT_RECALL
from moodline.sources.csv_files import accepted_lines
from moodline.sources.feeds import read_feed
from moodline.sources.tables import read_labelled, read_stop_words
from tests.support import sample_data

PREDICTIONS = ("pred_logreg", "pred_forest", "pred_knn")


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_data("sf0.1")


def test_tfidf_weights_are_close_to_exact_minimiser(spark, folder):
    """The L2 penalty makes the loss 0.01-strongly convex, so weight error is at most 100 times the gradient norm."""
    tokens = with_tokens(read_labelled(spark, folder), read_stop_words(spark, folder))
    model = fit_tfidf(tokens)
    scored = score_tfidf(tokens, model, "item_id").join(tokens, "item_id")
    errors = scored.selectExpr("score - label AS error", "explode(tokens) AS word")
    error_sums = errors.groupBy("word").sum("error").toDF("word", "total")
    gradient = (
        error_sums.join(model, "word")
        .selectExpr(f"total * idf / {tokens.count()} + 0.01 * weight")
        .toArrow()[0]
    )
    assert np.linalg.norm(gradient) < 2e-5


def test_approximate_search_meets_recall_and_vote_agreement_on_distinct_texts(
    spark, folder
):
    scorer = Scorer.pretrained(spark, folder, classifiers=())
    tweets = read_labelled(spark, folder)
    approx_index = index_tweets(tweets, scorer, recall=DEFAULT_RECALL)
    exact_index = index_tweets(tweets, scorer)
    texts = scorer.embed(
        read_feed(spark, folder).select("text").distinct().repartition(4)
    )
    ground_truth = with_vote(
        exact_index.search(texts).selectExpr(
            "*", "array_min(neighbours.similarity) AS worst"
        ),
        "true_vote",
    )
    result = approx_index.search(ground_truth).selectExpr(
        "*", "size(filter(neighbours, one -> one.similarity >= worst)) AS n_hits"
    )
    metrics = with_vote(result).selectExpr(
        "sum(n_hits) / sum(n_neighbours)", "avg(int(prediction != true_vote))"
    )
    recall, mismatch_rate = metrics.first()
    assert (
        recall >= DEFAULT_RECALL
        and mismatch_rate <= 0.01
        and approx_index.n_visits < len(approx_index.centres) / 3
    )
