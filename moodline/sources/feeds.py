"""Batch and streaming readers for the tweet feed.

A feed has the raw line in ``value`` and its arrival timestamp in ``received_at``. A captured feed also has
``line_id`` and ``posted_at``.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from moodline.functions.text import has_text
from moodline.sources import files
from moodline.sources.tables import (
    SCHEMAS,
    is_table,
    read_table,
    repartition_small_scan,
    table_path,
)

# Limit each micro-batch to one full input split per core, so a restart reprocesses little of a backlog.
BATCH_BYTES_PER_CORE = 128 << 20


def filter_nonempty_lines(feed_df: DataFrame) -> DataFrame:
    """Drop null and empty lines, and rename ``value`` to ``text``."""
    return feed_df.filter(has_text(F.col("value"))).withColumnRenamed("value", "text")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-empty lines of the captured feed in ``data_dir`` as a batch DataFrame."""
    return filter_nonempty_lines(
        repartition_small_scan(read_table(spark, data_dir, "tweet_stream"))
    )


def replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured feed in ``data_dir`` as a streaming DataFrame."""
    return captured_stream(spark, table_path(data_dir, "tweet_stream"))


def is_socket(location: str) -> bool:
    """Return whether a feed location has the form ``socket://HOST:PORT``."""
    return urlsplit(location).scheme == "socket"


def open_feed(spark: SparkSession, location: str) -> DataFrame:
    """Stream from ``socket://HOST:PORT``, a captured feed ending in ``.parquet``, or otherwise plain text files."""
    if is_socket(location):
        address = urlsplit(location)
        return socket_stream(spark, address.hostname, address.port)
    return (
        captured_stream(spark, location)
        if is_table(location)
        else text_stream(spark, location)
    )


def captured_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a captured feed from a single Parquet file or a directory of incoming Parquet files."""
    reader = spark.readStream.format("parquet").schema(SCHEMAS["tweet_stream"])
    return _stream_files(spark, reader, path, files_per_batch)


def text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream plain text files, one tweet per line. Has the same schema as ``socket_stream`` but is replayable."""
    return _with_received_at(
        _stream_files(spark, spark.readStream.format("text"), path, files_per_batch)
    )


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. The source is not replayable, so lines sent while the job is down are lost."""
    return _with_received_at(
        spark.readStream.format("socket").options(host=host, port=port).load()
    )


def _with_received_at(lines_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``received_at``. Spark checkpoints it, so it is stable across replays."""
    return lines_df.withColumn("received_at", F.current_timestamp())


def _stream_files(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    files_per_batch: int | None,
) -> DataFrame:
    n_cores = spark.sparkContext.defaultParallelism
    # By default Spark ignores files whose modification time is over a week older than that of the latest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * n_cores)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    lines_df = reader.load(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )
    needs_repartition = (files_per_batch or files.count_files(spark, path)) < n_cores
    return lines_df.repartition(n_cores) if needs_repartition else lines_df
