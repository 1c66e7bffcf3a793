"""Shared operator utilities: vectorised kernels over size-bounded Arrow slices, document keys and a skew join."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.functions.columns import evaluate_once
from moodline.sources.scratch import stage

Kernel = Callable[[pa.Array], dict[str, np.ndarray | pa.Array]]

# Kernels use about 30x their input size in memory, so slices are kept small enough to stay in the CPU cache.
SLICE_LENGTH = 1 << 18

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit. This does not affect results.

    By default a batch of documents can reach 64 MB, and each task holds several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def iter_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield string or list arrays in order, in slices of about ``SLICE_LENGTH`` bytes or elements.

    Nulls become empty values, and no value is split across slices.
    """
    for batch in filter(len, batches):
        is_list = pa.types.is_list(batch.type)
        filled = batch.fill_null([] if is_list else "") if batch.null_count else batch
        lengths = (pc.list_value_length if is_list else pc.binary_length)(
            filled
        ).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // SLICE_LENGTH))
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(filled)]):
            yield filled[start:end]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_kernel_columns(
    df: DataFrame, source: Column | str, make_kernel: Callable[[], Kernel], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns with the same names.

    Each task calls ``make_kernel`` once and applies the kernel to every slice of ``source``. No other column is sent
    to Python.
    """
    use_small_batches(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch_slice in iter_slices(batches):
            columns = kernel(batch_slice)
            yield pa.StructArray.from_arrays([columns[name] for name in names], names)

    result_col = unique_column_name(df, "computed")
    computed = df.withColumn(
        result_col, evaluate_once(F.arrow_udf(compute, return_type)(source))
    )
    return computed.withColumns({name: F.col(result_col)[name] for name in names}).drop(
        result_col
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite document key that tolerates null or duplicate ids. Keys sort by id, nulls first."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def text_digest(text_col: str) -> Column:
    """Return 128 bits of the text's SHA-256, to deduplicate without shuffling text. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text_col, F.lit("")), 256), 1, 32))


def skew_join_aggregate(df: DataFrame, agg_df: DataFrame, *keys: str) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing Spark to split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle, so the aggregate is materialised first.
    """
    return df.join(stage(agg_df, "summary"), list(keys))
