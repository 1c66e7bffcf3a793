"""Grouped aggregations that remain efficient on skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from moodline.functions.columns import named_exprs
from moodline.session import shuffle_partitions


def aggregate_variants(
    df: DataFrame,
    variant_col: str,
    variants: Mapping[str | int | float, Mapping[str, str]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and variant, using a single aggregation that does not explode the input rows.

    ``variants`` maps each value of ``variant_col`` to its aggregates, given as ``{column name: SQL expression}``.
    Without ``keys``, every variant produces a row even if the input is empty.
    """

    def build_struct_sql(
        variant: str | int | float, aggregates: Mapping[str, str]
    ) -> str:
        fields = {
            variant_col: (
                f"{variant!r}D" if isinstance(variant, float) else repr(variant)
            ),
            **aggregates,
        }
        return f"struct({', '.join(f'{sql} AS {column}' for column, sql in fields.items())})"

    structs_sql = ", ".join(
        build_struct_sql(variant, aggregates)
        for variant, aggregates in variants.items()
    )
    return (
        df.groupBy(*keys)
        .agg(*named_exprs(variants=f"array({structs_sql})"))
        .selectExpr(*keys, "inline(variants)")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group by the SQL expression ``order_by``, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit within each input partition before the shuffle.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", row_number_sql).filter(f"{rank_col} <= {n}")


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add their occurrence count as ``n_rows``, so a repeated text is classified only once.

    Classification is expensive relative to the data size, so the result is repartitioned to a fixed number of
    partitions that adaptive query execution will not coalesce.
    """
    spark = df.sparkSession
    n_partitions = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return (
        df.groupBy(*df.columns)
        .agg(*named_exprs(n_rows="count(*)"))
        .repartition(n_partitions)
    )
