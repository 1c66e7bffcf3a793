"""Two-level sketch aggregation, so that no single task has to merge a sketch from every input partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from moodline.functions.columns import named_exprs

_FIRST_LEVEL_GROUPS = 1024


def aggregate_in_two_levels(
    df: DataFrame,
    keys: Sequence[str],
    build: Mapping[str, str],
    merge: Mapping[str, str],
) -> DataFrame:
    """Aggregate by ``keys``: run the ``build`` SQL aggregates per bucket of partitions, then ``merge`` the results."""
    partition_bucket = named_exprs(
        _share=f"spark_partition_id() % {_FIRST_LEVEL_GROUPS}"
    )
    return (
        df.select("*", *partition_bucket)
        .groupBy(*keys, "_share")
        .agg(*named_exprs(**build))
        .groupBy(*keys)
        .agg(*named_exprs(**merge))
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    size: int,
) -> DataFrame:
    """Return ``n_values`` and the ``quantiles`` of a double column at the given probabilities, per non-empty group.

    Each quantile is one of the input values. With high probability, its normalised rank error is below 4 / ``size``.
    It is exact for groups of up to ``size`` values. The maximum size is 65,535.
    """
    build = {
        "n_values": "count(*)",
        "sketch": f"kll_sketch_agg_double({column}, {size})",
    }
    merge = {
        "n_values": "sum(n_values)",
        "sketch": f"kll_merge_agg_double(sketch, {size})",
    }
    probabilities_sql = ", ".join(f"{probability!r}D" for probability in probabilities)
    merged = aggregate_in_two_levels(df, keys, build, merge).filter("n_values > 0")
    return merged.selectExpr(
        *keys,
        "n_values",
        f"kll_sketch_get_quantile_double(sketch, array({probabilities_sql})) AS quantiles",
    )
