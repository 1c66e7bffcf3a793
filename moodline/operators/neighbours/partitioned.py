"""Search a corpus of any size with a small set of broadcast queries.

Queries have the columns ``query_key, features, cells, reach``, and the corpus has ``features``, ``cell`` and metadata
columns. A task holds one corpus block of bounded size at a time and returns at most ``k`` neighbours per query from it.
The result has the columns ``query_key, neighbours``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from moodline.functions.columns import named_exprs
from moodline.operators.arrow import to_matrix
from moodline.operators.neighbours.blocks import Ranking, make_block, search_block
from moodline.sources.scratch import scratch_broadcast

BLOCK_ROWS = 1 << 17
MERGE_FAN_IN = 256


def neighbours_type(corpus: DataFrame) -> ArrayType:
    """Return the Spark data type of a neighbour list for this corpus."""
    metadata = [
        StructField(field.name, field.dataType)
        for field in corpus.drop("features", "cell").schema
    ]
    return ArrayType(
        StructType(
            [
                StructField("distance", DoubleType()),
                *metadata,
                StructField("similarity", DoubleType()),
            ]
        )
    )


def _result_schema(corpus: DataFrame) -> StructType:
    return (
        StructType()
        .add("query_key", "string")
        .add("neighbours", neighbours_type(corpus))
    )


def _search_block(
    queries: pa.Table, corpus: pa.Table, k: int, ranking: Ranking
) -> pa.Table:
    """Search one block, excluding each query's ``cells``, and return the non-empty neighbour lists."""
    vectors = to_matrix(queries["features"])
    cells = to_matrix(queries["cells"])
    neighbours = search_block(
        make_block(corpus, k), vectors, cells, k, ranking, queries["reach"].to_numpy()
    )
    return pa.table(
        {"query_key": queries["query_key"], "neighbours": neighbours}
    ).filter(neighbours.value_lengths().cast("bool"))


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Combine a partition's record batches into tables of about ``block_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= block_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def merge_neighbour_lists(
    partials_df: DataFrame, n_blocks: int, k: int, fan_in: int = MERGE_FAN_IN
) -> DataFrame:
    """Merge each query's lists from blocks 0 to ``n_blocks - 1``, using tree aggregation to bound group sizes."""
    top_k_exprs = named_exprs(
        neighbours=f"slice(sort_array(flatten(collect_list(neighbours))), 1, {k})"
    )
    while n_blocks > fan_in:
        partials_df = partials_df.groupBy(
            "query_key", *named_exprs(block=f"block div {fan_in}")
        ).agg(*top_k_exprs)
        n_blocks = math.ceil(n_blocks / fan_in)
    return partials_df.groupBy("query_key").agg(*top_k_exprs)


def search_by_scan(
    queries: pa.Table,
    corpus: DataFrame,
    k: int,
    ranking: Ranking,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Broadcast a small set of queries and scan each corpus partition, without shuffling the corpus."""
    broadcast_queries = scratch_broadcast(corpus.sparkSession, queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, block_rows):
            yield from _search_block(
                broadcast_queries.value, block, k, ranking
            ).to_batches()

    partials_df = corpus.mapInArrow(
        search_partition, _result_schema(corpus)
    ).withColumn("block", F.spark_partition_id())
    return merge_neighbour_lists(partials_df, corpus.rdd.getNumPartitions(), k)
