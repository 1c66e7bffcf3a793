"""Threshold curves, AUC metrics and threshold selection for ``score`` and ``label`` pairs.

A curve has one row per group and score. ``n_positive`` and ``n_negative`` count the pairs with exactly that score,
``tp`` and ``fp`` those at or above it, and ``all_positive`` and ``all_negative`` those in the whole group. Groups
are defined by the ``keys`` columns, which must not contain nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.columns import named_exprs
from moodline.functions.scores import (
    TIE_DECIMALS,
    count_below,
    is_valid_label,
    is_valid_score,
    nearest_threshold,
)
from moodline.operators.confusion import with_quality_metrics
from moodline.operators.joins import Lookup
from moodline.operators.sketches import quantiles
from moodline.session import shuffle_partitions
from moodline.sources.scratch import stage

APPROX_CURVE_POINTS = 1000

_SLICES_PER_TASK = 4
_MAX_SLICES = 16_000

# Trapezoidal rule terms. The previous point is this point's cumulative counts minus its own, so no lag is needed.
_PRECISION = "tp / (tp + fp)"
_PREVIOUS_PRECISION = f"coalesce(try_divide(tp - n_positive, tp + fp - n_positive - n_negative), {_PRECISION})"
_PR_TRAPEZOID = f"n_positive * ({_PRECISION} + {_PREVIOUS_PRECISION}) / 2"
_ROC_TRAPEZOID = "n_negative * (tp - n_positive / 2)"

_AUC_EXPRS = {
    "pr_area": "try_divide(sum(pr_strip), max(all_positive))",
    "roc_area": "try_divide(sum(roc_strip), double(max(all_positive)) * max(all_negative))",
}


def filter_valid_pairs(pairs_df: DataFrame) -> DataFrame:
    """Keep pairs with a score between 0 and 1 and a label of 0 or 1."""
    return pairs_df.filter(
        is_valid_score(pairs_df["score"]) & is_valid_label(pairs_df["label"])
    )


def count_classes(pairs_df: DataFrame, *keys: str) -> DataFrame:
    """Count positive and negative labels per group as ``n_positive`` and ``n_negative``."""
    return pairs_df.groupBy(*keys).agg(
        *named_exprs(n_positive="count_if(label = 1)", n_negative="count_if(label = 0)")
    )


def _sum_class_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    return counts_df.groupBy(*keys).agg(
        *named_exprs(n_positive="sum(n_positive)", n_negative="sum(n_negative)")
    )


def _window_sum_sql(
    column: str, partition_cols: Sequence[str], order_desc_col: str | None = None
) -> str:
    frame = (
        f"ORDER BY {order_desc_col} DESC ROWS UNBOUNDED PRECEDING"
        if order_desc_col
        else ""
    )
    return f"sum({column}) OVER (PARTITION BY {', '.join(partition_cols)} {frame})"


def _score_range_id(counts_df: DataFrame) -> Column:
    """Assign each score a quantile range ID. The boundaries affect only load balancing, never the result."""
    n_ranges = min(
        _SLICES_PER_TASK * shuffle_partitions(counts_df.sparkSession), _MAX_SLICES
    )
    quantiles_row = quantiles(
        counts_df, [], "score", [i / n_ranges for i in range(1, n_ranges)], 4 * n_ranges
    ).first()
    boundaries = sorted({0.0, *(quantiles_row.quantiles if quantiles_row else ())})
    return count_below(
        f"array({', '.join(f'{boundary!r}D' for boundary in boundaries)})",
        "score",
        len(boundaries),
    )


def exact_curve(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a curve with a point at every distinct score. ``pairs_df`` is scanned once."""
    return curve_from_counts(count_classes(pairs_df, *keys, "score"), keys)


def curve_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a curve from ``n_positive`` and ``n_negative`` counts with one row per group and score.

    A cumulative sum over a whole group would sort the largest model's scores in one task. Instead, scores are
    range-partitioned by quantile, summed cumulatively within each range, and offset by the totals of higher ranges.
    """
    counts_df = stage(counts_df, "score-counts")
    bucketed_df = counts_df.withColumn("slice", _score_range_id(counts_df))
    partition_cols = [*keys, "slice"]
    offsets_df = _sum_class_counts(bucketed_df, *partition_cols).selectExpr(
        *partition_cols,
        f"{_window_sum_sql('n_positive', keys, 'slice')} - n_positive AS positive_above",
        f"{_window_sum_sql('n_negative', keys, 'slice')} - n_negative AS negative_above",
        f"{_window_sum_sql('n_positive', keys)} AS all_positive",
        f"{_window_sum_sql('n_negative', keys)} AS all_negative",
    )
    return bucketed_df.join(offsets_df, partition_cols).selectExpr(
        *keys,
        "score",
        "n_positive",
        "n_negative",
        f"positive_above + {_window_sum_sql('n_positive', partition_cols, 'score')} AS tp",
        f"negative_above + {_window_sum_sql('n_negative', partition_cols, 'score')} AS fp",
        "all_positive",
        "all_negative",
    )


def approximate_curve(
    pairs_df: DataFrame, keys: Sequence[str], n_points: int = APPROX_CURVE_POINTS
) -> DataFrame:
    """Build a curve with about ``n_points`` boundaries per group, for AUC only. Individual scores are not shuffled.

    Boundaries are quantiles of the group's positive scores, so recall rises by about ``1 / n_points`` between them
    even if scores are concentrated or positives are rare. Each boundary also gets its own bucket, which keeps the
    step at a heavily tied score exact. The output ``score`` is the bucket index. ``pairs_df`` is scanned twice.
    """
    quantiles_df = quantiles(
        pairs_df.filter("label = 1"),
        keys,
        "score",
        [i / n_points for i in range(n_points + 1)],
        4 * n_points,
    )
    boundary_lookup = Lookup(
        quantiles_df.selectExpr(*keys, "array_distinct(quantiles) AS cuts"), *keys
    )
    bucketed_df = boundary_lookup.join(pairs_df, "left").withColumn("below", F.lit(0))
    # A lambda-free binary search shares the join's codegen stage, which avoids copying the boundaries to every row.
    for step in (1 << bit for bit in reversed(range((n_points + 1).bit_length()))):
        bucketed_df = bucketed_df.withColumn(
            "below",
            F.expr(f"if(get(cuts, below + {step - 1}) < score, below + {step}, below)"),
        )
    bucketed_df = bucketed_df.selectExpr(
        *keys, "label", "2 * below + int(get(cuts, below) <=> score) AS score"
    )
    return count_classes(bucketed_df, *keys, "score").selectExpr(
        "*",
        f"{_window_sum_sql('n_positive', keys, 'score')} AS tp",
        f"{_window_sum_sql('n_negative', keys, 'score')} AS fp",
        f"{_window_sum_sql('n_positive', keys)} AS all_positive",
        f"{_window_sum_sql('n_negative', keys)} AS all_negative",
    )


def with_rates(curve_df: DataFrame) -> DataFrame:
    """Add classification metrics and AUC terms, using each point's score as an inclusive threshold."""
    return curve_df.selectExpr(
        "*",
        "all_positive - tp AS fn",
        "all_negative - fp AS tn",
        f"{_PRECISION} AS precision",
        "try_divide(tp, all_positive) AS recall",
        "try_divide(fp, all_negative) AS false_positive_rate",
        "2 * tp / (tp + fp + all_positive) AS f1",
        f"{_PR_TRAPEZOID} AS pr_strip",
        f"{_ROC_TRAPEZOID} AS roc_strip",
    )


def compute_auc(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs``, ``n_positive``, ``n_negative``, ``pr_area`` and ``roc_area`` per group.

    ``pr_area`` is null when there are no positives, and ``roc_area`` is null when either class is absent.
    """
    count_exprs = named_exprs(
        n_pairs="max(all_positive + all_negative)",
        n_positive="max(all_positive)",
        n_negative="max(all_negative)",
    )
    return (
        with_rates(curve_df)
        .groupBy(*keys)
        .agg(*count_exprs, *named_exprs(**_AUC_EXPRS))
    )


def _bucket_by_threshold(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to at most 101 buckets per group. ``tp`` and ``fp`` count the pairs strictly above ``threshold``."""
    return (
        with_rates(curve_df)
        .withColumn("threshold", nearest_threshold(curve_df["score"]))
        .groupBy(*keys, "threshold", "all_positive", "all_negative")
        .agg(
            *named_exprs(
                n_scores="count(*)",
                mean_f1="avg(f1)",
                tp="min(tp - n_positive) + sum(if(score > threshold, n_positive, 0))",
                fp="min(fp - n_negative) + sum(if(score > threshold, n_negative, 0))",
                pr_strip="sum(pr_strip)",
                roc_strip="sum(roc_strip)",
            )
        )
    )


def f1_buckets(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``threshold, n_scores, mean_f1`` per group, bucketing scores to the nearest 0.01 and omitting bucket 0."""
    return (
        _bucket_by_threshold(curve_df, keys)
        .filter("threshold > 0")
        .select(*keys, "threshold", "n_scores", "mean_f1")
    )


def evaluate_at_best_threshold(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Evaluate each group at the threshold with the highest mean F1, breaking ties by the lowest threshold.

    Scores strictly above the threshold are predicted as 1. Returns one row per group with a bucket above 0:
    ``threshold``, ``mean_f1``, the confusion counts, ``precision``, ``recall``, ``f1`` and both AUCs. All are derived
    from the curve, which avoids joining the threshold back to the pairs.
    """
    best_bucket_sql = (
        "max_by(struct(threshold, mean_f1, tp, fp, all_positive - tp AS fn, all_negative - fp AS tn), "
        f"struct(round(mean_f1, {TIE_DECIMALS}), -threshold)) FILTER (WHERE threshold > 0)"
    )
    best_df = (
        _bucket_by_threshold(curve_df, keys)
        .groupBy(*keys)
        .agg(*named_exprs(best=best_bucket_sql, **_AUC_EXPRS))
        .filter("best IS NOT NULL")
    )
    return with_quality_metrics(best_df.select(*keys, "best.*", *_AUC_EXPRS))


def count_other_folds(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts over all other folds per group, ``fold`` and score: the total minus the fold's own counts."""
    fold_lookup = Lookup(
        counts_df.groupBy(*keys).agg(*named_exprs(folds="collect_set(fold)")), *keys
    )
    fold_counts_sql = (
        "map_from_entries(collect_list(struct(fold, struct(n_positive, n_negative))))"
    )
    totals_df = counts_df.groupBy(*keys, "score").agg(
        *named_exprs(
            positive="sum(n_positive)", negative="sum(n_negative)", own=fold_counts_sql
        )
    )
    other_fold_exprs = (
        f"{class_name} - coalesce(own[fold].n_{class_name}, 0) AS n_{class_name}"
        for class_name in ("positive", "negative")
    )
    per_fold_df = fold_lookup.join(totals_df).selectExpr("*", "explode(folds) AS fold")
    return per_fold_df.selectExpr(*keys, "fold", "score", *other_fold_exprs).filter(
        "n_positive + n_negative > 0"
    )
