"""Jobs that clean and profile the labelled corpus before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions import sampling
from moodline.functions.columns import named_exprs
from moodline.operators.cleaning import (
    FLAGS,
    count_removals_by_step,
    with_cleaning_steps,
    with_joined_tokens,
    with_tokens,
)
from moodline.sources.scratch import scratch_path
from moodline.sources.tables import read_stop_words, read_table, read_tweets
from moodline.sources.versions import store_table


def _read_cleaned_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tokens(
        read_tweets(spark, data_dir), read_stop_words(spark, data_dir), flags=True
    )


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's label, tokens and three style flags, which are the input to all models."""
    return with_joined_tokens(_read_cleaned_tweets(spark, data_dir)).select(
        "item_id", "label", "tokens", *FLAGS
    )


def project_token_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as the token table used for training, with tokens as an array, and return the stored rows."""
    tokens = _read_cleaned_tweets(spark, data_dir).selectExpr(
        "item_id AS id", "label", "tokens", *FLAGS
    )
    return with_joined_tokens(
        store_table(tokens, output or scratch_path(spark, "tokens"))
    )


def cleaned_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's text without HTML entities, links, mentions or repeated letters, along with all its words."""
    steps = with_cleaning_steps(read_tweets(spark, data_dir))
    return steps.selectExpr(
        "item_id",
        "cleaned",
        "array_join(words, ' ') AS words",
        "size(words) AS n_words",
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets, matches and characters affected by each cleaning step."""
    return count_removals_by_step(
        read_tweets(spark, data_dir), read_stop_words(spark, data_dir)
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` tweets with the lowest ids, both raw and cleaned. The limit is applied before cleaning."""
    first_rows = (
        read_table(spark, data_dir, "labelled_tweets").orderBy("item_id").limit(n)
    )
    cleaned = with_joined_tokens(
        with_tokens(first_rows, read_stop_words(spark, data_dir), flags=True)
    )
    row_no = "row_number() OVER (ORDER BY item_id) AS row_no"
    return cleaned.selectExpr(
        "item_id", row_no, "sentiment AS label", "text", "tokens", *FLAGS
    )


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's share of the corpus, token count statistics and style flag rates."""
    aggregates = named_exprs(
        n_rows="count(*)",
        n_without_tokens="count_if(n_tokens = 0)",
        mean_tokens="avg(n_tokens)",
        max_tokens="max(n_tokens)",
        **{f"{flag}_rate": f"avg({flag})" for flag in FLAGS},
    )
    label_stats = (
        _read_cleaned_tweets(spark, data_dir)
        .withColumn("n_tokens", F.size("tokens"))
        .groupBy("label")
        .agg(*aggregates)
    )
    n_tweets = (
        read_table(spark, data_dir, "labelled_tweets").selectExpr("count(*)").scalar()
    )
    return label_stats.select(
        "label",
        "n_rows",
        (F.col("n_rows") / n_tweets).alias("share"),
        *label_stats.columns[2:],
    )


def split_train_test(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Assign tweets to a 70/30 train/test split. The split is deterministic, depending only on the id and seed."""
    tweets = read_table(spark, data_dir, "labelled_tweets").withColumnRenamed(
        "sentiment", "label"
    )
    return tweets.select(
        "item_id", "label", sampling.side(tweets["item_id"], seed=seed).alias("side")
    )
