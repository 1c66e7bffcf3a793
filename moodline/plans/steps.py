"""Individual preprocessing steps applied to a whole table, for debugging how a text is transformed.

Each cleaning step runs on the output of the preceding steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.functions.clock import utc_stamp
from moodline.functions.text import remove_stop_words
from moodline.operators.cleaning import with_cleaning_steps, with_flags
from moodline.sources.feeds import filter_nonempty_lines
from moodline.sources.tables import read_stop_words, read_table, read_tweets


def _read_with_cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_flags(with_cleaning_steps(read_tweets(spark, data_dir)))


def strip_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet with HTML entities removed."""
    return _read_with_cleaning_steps(spark, data_dir).selectExpr(
        "item_id", "without_entities AS text"
    )


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet with URLs removed."""
    return _read_with_cleaning_steps(spark, data_dir).selectExpr(
        "item_id", "without_links AS text"
    )


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet with mentions removed and a flag indicating whether it had any."""
    return _read_with_cleaning_steps(spark, data_dir).selectExpr(
        "item_id", "without_mentions AS text", "alias"
    )


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet with repeated letters collapsed and a flag indicating whether it had any."""
    return _read_with_cleaning_steps(spark, data_dir).selectExpr(
        "item_id", "cleaned AS text", "repetition"
    )


def flag_exclamation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tweets that contain an exclamation mark after cleaning."""
    return _read_with_cleaning_steps(spark, data_dir).select("item_id", "exclamation")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned tweet into one row per word with its 1-based position, including stop words."""
    words_df = _read_with_cleaning_steps(spark, data_dir).selectExpr(
        "item_id", "posexplode_outer(words) AS (place, word)"
    )
    return words_df.filter("word IS NOT NULL").selectExpr(
        "item_id", "place + 1 AS word_no", "word"
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's tokens after stop word removal and the number of words removed."""
    tokens_df = _read_with_cleaning_steps(spark, data_dir).withColumn(
        "kept", remove_stop_words("words", read_stop_words(spark, data_dir))
    )
    return tokens_df.selectExpr(
        "item_id",
        "array_join(kept, ' ') AS tokens",
        "size(words) - size(kept) AS n_removed",
    )


def filter_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines to classify, excluding null and empty lines."""
    return filter_nonempty_lines(read_table(spark, data_dir, "tweet_stream")).select(
        "line_id", "text"
    )


def format_scored_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each feed line's ``received_at`` as the timestamp used in scored output."""
    feed_df = read_table(spark, data_dir, "tweet_stream")
    return feed_df.select(
        "line_id", utc_stamp(feed_df["received_at"]).alias("scored_at")
    )
