"""Streaming jobs that archive the raw or cleaned feed using Spark's built-in file sink. No model is required."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from moodline.operators.cleaning import FLAGS, with_tokens
from moodline.sources.csv_files import merge_csv, read_csv, write_options
from moodline.sources.feeds import filter_nonempty_lines
from moodline.streaming.runs import Run, until_caught_up


def capture_texts(
    feed_df: DataFrame, path: str, checkpoint_dir: str, run: Run = until_caught_up
) -> DataFrame:
    """Append non-empty lines to ``path`` as headerless, single-column CSV files and read the output back."""
    df = filter_nonempty_lines(feed_df).select("text")
    run(
        df.writeStream.format("csv").options(
            path=path, checkpointLocation=checkpoint_dir, **write_options(df)
        )
    )
    return read_csv(feed_df.sparkSession, path, df.schema)


def capture_and_merge(
    feed_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    run: Run = until_caught_up,
    n_files: int = 1,
) -> DataFrame:
    """Capture to ``path/batches``, stop, compact into ``n_files`` files in ``path/final`` and return the result."""
    return merge_csv(
        capture_texts(feed_df, f"{path}/batches", checkpoint_dir, run),
        f"{path}/final",
        n_files,
    )


def capture_tokens(
    feed_df: DataFrame,
    stop_words: Collection[str],
    path: str,
    checkpoint_dir: str,
    run: Run = until_caught_up,
) -> DataFrame:
    """Clean and tokenise a captured feed's non-empty lines, append them to a Parquet table and read it back."""
    cleaned_df = with_tokens(filter_nonempty_lines(feed_df), stop_words, flags=True)
    tokens_df = cleaned_df.select("line_id", "received_at", "tokens", *FLAGS)
    run(
        tokens_df.writeStream.format("parquet").options(
            path=path, checkpointLocation=checkpoint_dir
        )
    )
    return feed_df.sparkSession.read.schema(tokens_df.schema).parquet(path)
