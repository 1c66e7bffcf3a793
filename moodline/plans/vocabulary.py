"""Vocabulary statistics for the corpus and the feed, including coverage by the pretrained embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.functions.clock import utc_day
from moodline.functions.columns import named_exprs
from moodline.models.scoring import Scorer
from moodline.models.word2vec import MIN_COUNT
from moodline.operators.cleaning import with_tokens
from moodline.operators.vocabulary import (
    count_known_tokens,
    count_words,
    frequent_words,
    vocabulary_growth,
    word_statistics,
)
from moodline.sources.feeds import read_feed
from moodline.sources.tables import read_stop_words, read_table, read_tweets


def _daily_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = with_tokens(read_feed(spark, data_dir), read_stop_words(spark, data_dir))
    return lines_df.select(
        "line_id", utc_day(lines_df["received_at"]).alias("day"), "tokens"
    )


def vocabulary_counts(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the corpus words frequent enough to embed, with their counts and share of positive labels."""
    tweets_df = with_tokens(
        read_tweets(spark, data_dir), read_stop_words(spark, data_dir)
    )
    word_stats_df = word_statistics(
        tweets_df, n_tweets="true", n_positive="label = 1", n_negative="label = 0"
    )
    positive_share_expr = (
        "try_divide(n_positive, n_positive + n_negative) AS positive_share"
    )
    return word_stats_df.filter(f"n_occurrences >= {min_count}").selectExpr(
        "*", positive_share_expr
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of feed tokens that have a word vector, and count lines with no in-vocabulary tokens."""
    token_counts_df = count_known_tokens(
        _daily_tokens(spark, data_dir),
        read_table(spark, data_dir, "word_vectors"),
        "day",
        "line_id",
    )
    return token_counts_df.groupBy("day").agg(
        *named_exprs(
            n_lines="count(*)",
            n_tokens="sum(n_tokens)",
            n_known="sum(n_known)",
            coverage="try_divide(sum(n_known), sum(n_tokens))",
            n_without_tokens="count_if(n_tokens = 0)",
            n_all_unknown="count_if(n_tokens > 0 AND n_known = 0)",
        )
    )


def unknown_words(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return frequent out-of-vocabulary feed words, flagging those that retraining on the corpus would add."""
    stop_words = read_stop_words(spark, data_dir)
    feed_counts_df = word_statistics(
        with_tokens(read_feed(spark, data_dir), stop_words), n_lines="true"
    )
    frequent_df = feed_counts_df.withColumnRenamed("n_occurrences", "n_feed").filter(
        f"n_feed >= {min_count}"
    )
    oov_df = frequent_df.join(
        read_table(spark, data_dir, "word_vectors"), "word", "left_anti"
    )
    corpus_counts_df = count_words(
        with_tokens(read_tweets(spark, data_dir), stop_words)
    )
    corpus_count_expr = "coalesce(n_occurrences, 0)"
    return oov_df.join(corpus_counts_df, "word", "left").selectExpr(
        "word",
        "n_feed",
        "n_lines",
        f"{corpus_count_expr} AS n_corpus",
        f"{corpus_count_expr} >= {min_count} AS learnable",
    )


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's daily vocabulary growth to help size the next embedding."""
    return vocabulary_growth(_daily_tokens(spark, data_dir))


def frequent_words_approx(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Estimate the ``n`` most frequent feed words for each class predicted by the logistic regression model."""
    scored_df = Scorer.pretrained(spark, data_dir, ["logreg"]).score(
        read_feed(spark, data_dir)
    )
    return frequent_words(
        scored_df.selectExpr("pred_logreg AS prediction", "tokens"), ["prediction"], n
    )
