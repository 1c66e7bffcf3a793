"""Joins that broadcast based on measured table size and otherwise salt skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from moodline.session import shuffle_partitions
from moodline.sources.scratch import stage

BROADCAST_LIMIT_KEY = "spark.moodline.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20

_KEY_BUCKETS = 1 << 16
# Per-row overhead of a broadcast join's hash table: a copy of the key, lengths, and slots at a 0.5 load factor.
_HASHED_ROW_BYTES = 96


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def _bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's uncompressed size in bytes, including offset overhead."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24L + 8L * coalesce(array_size({value_sql}), 0)"
    if isinstance(data_type, ArrayType):
        return f"24L + coalesce(aggregate({value_sql}, 0L, (n, item) -> n + {_bytes_sql('item', data_type.elementType)}), 0)"
    return "8L"


def row_bytes_sql(df: DataFrame) -> str:
    """Build SQL that estimates a row's uncompressed size in bytes."""
    return " + ".join(
        _bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )


def measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and uncompressed size in bytes. This triggers a job, so ``df`` should be cheap to scan."""
    return tuple(
        df.selectExpr("count(*)", f"coalesce(sum({row_bytes_sql(df)}), 0)").first()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast limit."""
    return measure_size(df)[1] <= broadcast_limit(df.sparkSession)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left shuffle join, salting the skewed keys of ``df`` in proportion to their row counts.

    Rows are counted per hash bucket of the join key, which avoids shuffling the keys themselves. Only lookup rows
    in skewed buckets are replicated. The salt is derived from the input partition ID, which is stable across task
    retries and also spreads exact duplicates. ``df`` is scanned twice.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    bucket_counts_df = stage(df.groupBy(bucket.alias("_bucket")).count(), "key-sizes")
    rows_per_task = (
        bucket_counts_df.agg(F.sum("count")).first()[0] or 1
    ) / shuffle_partitions(df.sparkSession)
    # Safe to broadcast: there are always fewer skewed buckets than shuffle partitions.
    skewed_buckets_df = F.broadcast(
        bucket_counts_df.selectExpr(
            "_bucket", f"ceil(count / {rows_per_task}D) AS _ways"
        ).filter("_ways > 1")
    )

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        bucketed_df = input_df.withColumn("_bucket", bucket).join(
            skewed_buckets_df, "_bucket", "left"
        )
        return bucketed_df.withColumn("_salt", F.expr(salt_sql)).drop(
            "_bucket", "_ways"
        )

    salted_df = add_salt(df, "spark_partition_id() % coalesce(_ways, 1)")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_ways, 1) - 1))"
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


class Lookup:
    """A lookup table with few rows per key, materialised and measured once for joins with large DataFrames."""

    def __init__(self, lookup_df: DataFrame, *keys: str):
        self.keys = list(keys)
        self.table = stage(lookup_df, "lookup")
        n_rows, n_bytes = measure_size(self.table)
        self.is_small = n_bytes + n_rows * _HASHED_ROW_BYTES <= broadcast_limit(
            lookup_df.sparkSession
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Inner, left or anti join ``df`` to the table, using a broadcast join if it fits and a salted join otherwise."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def with_row_id(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Prepend a unique ID column. The IDs are non-deterministic, so materialise the result before using them."""
    return df.selectExpr(f"monotonically_increasing_id() AS {id_col}", "*")
