"""Parquet table readers. Each table is a ``NAME.parquet`` file or directory, read with an explicit schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.sources import files

RAW_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
TREE_NODE_SCHEMA = "feature_no INT, threshold DOUBLE, left_pos INT, right_pos INT, n_negative BIGINT, n_positive BIGINT"

SCHEMAS = {
    "labelled_tweets": "item_id BIGINT, sentiment INT, text STRING",
    "tweet_stream": "line_id BIGINT, received_at TIMESTAMP, posted_at TIMESTAMP, value STRING",
    "audited_tweets": "text STRING, pred_logreg INT, pred_forest INT, pred_knn INT, true_label INT",
    "corpus_lines": RAW_LINES_SCHEMA,
    "sheet_lines": RAW_LINES_SCHEMA,
    "output_lines": RAW_LINES_SCHEMA,
    "score_pairs": "model STRING, score DOUBLE, label INT",
    "fold_predictions": "item_id BIGINT, model STRING, setting STRING, fold INT, probability ARRAY<DOUBLE>",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "stop_words": "word STRING",
    "word_vectors": "word STRING, vector ARRAY<FLOAT>",
    "logreg_weights": "feature_no BIGINT, weight DOUBLE",
    "forest_trees": f"tree_id BIGINT, nodes ARRAY<STRUCT<{TREE_NODE_SCHEMA}>>",
}

MAX_STOP_WORDS = 50_000

_SPLIT_BYTES = 128 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def is_table(location: str) -> bool:
    """Return whether a location refers to a Parquet table rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side records."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Parquet files with a single row group are each read by one task, regardless of split size. A scan that
    already has a file per core, or more than two full splits per core, is returned without a shuffle.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(paths) >= n_cores
        or sum(files.total_bytes(spark, unquote(p)) for p in paths)
        > 2 * n_cores * _SPLIT_BYTES
    ):
        return df
    return df.repartition(n_cores)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a fixed-size table to the driver. Raise if it exceeds ``max_rows``, which indicates the wrong input."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"{description} may have at most {max_rows} rows")
    return rows


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Collect the stop words so they can be inlined in the text cleaning expression."""
    rows = collect_bounded(
        read_table(spark, data_dir, "stop_words"), MAX_STOP_WORDS, "a stop list"
    )
    return [row.word for row in rows]


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, label, text`` of the whole corpus, whatever the label."""
    return repartition_small_scan(
        read_table(spark, data_dir, "labelled_tweets")
    ).withColumnRenamed("sentiment", "label")


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, label, text`` of the corpus rows that are labelled 0 or 1."""
    return read_tweets(spark, data_dir).where("label IN (0, 1)")


def read_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``text, label`` for audited rows with a manual label of 0 or 1."""
    audited_df = read_table(spark, data_dir, "audited_tweets")
    return audited_df.where("true_label IN (0, 1)").selectExpr(
        "text", "true_label AS label"
    )
