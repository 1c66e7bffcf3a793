"""Evaluation curves, AUC and decision thresholds computed from exported scores. No model is needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodline.functions.columns import named_exprs
from moodline.functions.scores import (
    DEFAULT_THRESHOLD,
    TIE_DECIMALS,
    nearest_threshold,
    positive_score,
    predict,
)
from moodline.operators import curves
from moodline.operators.confusion import (
    OUTCOMES,
    QUALITY_METRICS,
    count_outcomes,
    with_quality_metrics,
)
from moodline.operators.joins import Lookup
from moodline.operators.sketches import quantiles
from moodline.sources.scratch import stage
from moodline.sources.tables import read_table

CANDIDATE_THRESHOLDS = (0.3, 0.4, 0.5, 0.6)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_MODEL = ["model"]
_SETTING = ["model", "setting"]
_FOLD = ["model", "setting", "fold"]


def _read_valid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.filter_valid_pairs(read_table(spark, data_dir, "score_pairs"))


def _compute_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.exact_curve(_read_valid_pairs(spark, data_dir), _MODEL)


def round_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count score-label pairs per model and threshold bucket, rounding scores to the nearest 0.01."""
    pairs_df = _read_valid_pairs(spark, data_dir)
    threshold = nearest_threshold(pairs_df["score"]).alias("threshold")
    return pairs_df.groupBy("model", threshold).agg(
        *named_exprs(n_pairs="count(*)", n_positive="count_if(label = 1)")
    )


def precision_recall_f1(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute each model's confusion counts, precision, recall and F1 at each candidate threshold."""
    prediction_exprs = {
        float(threshold): f"int(score > {threshold!r}D)" for threshold in thresholds
    }
    return with_quality_metrics(
        count_outcomes(
            _read_valid_pairs(spark, data_dir), prediction_exprs, "threshold", _MODEL
        ).drop("n_missing")
    )


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics with every distinct score as the threshold, predicting 1 at or above it."""
    metric_cols = ["precision", "recall", "false_positive_rate", "f1"]
    return curves.with_rates(_compute_curve(spark, data_dir)).selectExpr(
        "model", "score AS threshold", *OUTCOMES, *metric_cols
    )


def f1_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's F1 curve into threshold buckets of width 0.01."""
    return curves.f1_buckets(_compute_curve(spark, data_dir), _MODEL)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the highest mean F1 for each model."""
    return curves.evaluate_at_best_threshold(
        _compute_curve(spark, data_dir), _MODEL
    ).select("model", "threshold", "mean_f1")


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's threshold on its holdout scores and report the metrics at that threshold."""
    metrics_df = curves.evaluate_at_best_threshold(
        _compute_curve(spark, data_dir), _MODEL
    )
    return metrics_df.selectExpr(
        "model", "threshold", "mean_f1 AS curve_f1", *OUTCOMES, *QUALITY_METRICS
    )


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's precision-recall curve."""
    return curves.compute_auc(_compute_curve(spark, data_dir), _MODEL).select(
        "model", "n_pairs", "n_positive", "pr_area"
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's ROC curve."""
    return curves.compute_auc(_compute_curve(spark, data_dir), _MODEL).select(
        "model", "n_positive", "n_negative", "roc_area"
    )


def ranking_areas_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and PR AUC from a downsampled curve, for datasets where a full sort is too expensive."""
    approx_curve_df = curves.approximate_curve(
        _read_valid_pairs(spark, data_dir), _MODEL
    )
    return curves.compute_auc(approx_curve_df, _MODEL).select(
        "model", "n_pairs", "roc_area", "pr_area"
    )


def score_quantiles_approx(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate score percentiles per model and true class, with a rank error of at most 0.1%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = quantiles(
        _read_valid_pairs(spark, data_dir),
        ["model", "label"],
        "score",
        probabilities,
        size=4000,
    )
    explode_expr = f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), quantiles)) AS (percentile, score)"
    return quantiles_df.selectExpr("*", explode_expr).selectExpr(
        "model", "label", "percentile", "n_values AS n_pairs", "score"
    )


def positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated positive-class scores from saved out-of-fold predictions. Invalid scores become null."""
    predictions_df = read_table(spark, data_dir, "fold_predictions")
    return predictions_df.select(
        "item_id", *_FOLD, positive_score(predictions_df["probability"]).alias("score")
    ).distinct()


def apply_threshold(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Convert each out-of-fold score to a binary prediction using ``threshold``."""
    scores_df = positive_probability(spark, data_dir)
    return scores_df.withColumn("prediction", predict(scores_df["score"], threshold))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid out-of-fold scores to their tweet labels."""
    tweets_df = read_table(spark, data_dir, "labelled_tweets")
    labels_df = tweets_df.filter("sentiment IN (0, 1)").selectExpr(
        "item_id", "sentiment AS label"
    )
    return (
        positive_probability(spark, data_dir)
        .filter("score IS NOT NULL")
        .join(labels_df, "item_id")
    )


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ROC AUC across folds for each saved hyperparameter setting and flag each model's best setting."""
    fold_auc_df = curves.compute_auc(
        curves.exact_curve(attach_labels(spark, data_dir), _FOLD), _FOLD
    )
    setting_metrics_df = fold_auc_df.groupBy(*_SETTING).agg(
        *named_exprs(
            n_pairs="sum(n_pairs)",
            n_folds="int(count(roc_area))",
            mean_roc_area="avg(roc_area)",
            min_roc_area="min(roc_area)",
            max_roc_area="max(roc_area)",
        )
    )
    rank_expr = f"row_number() OVER (PARTITION BY model ORDER BY round(mean_roc_area, {TIE_DECIMALS}) DESC, setting)"
    return setting_metrics_df.selectExpr(
        "*", f"n_folds > 0 AND {rank_expr} = 1 AS is_best"
    )


def threshold_cross_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each fold at a threshold tuned on the other folds to avoid data leakage."""
    counts_df = stage(
        curves.count_classes(attach_labels(spark, data_dir), *_FOLD, "score"),
        "fold-counts",
    )
    other_folds_curve_df = curves.curve_from_counts(
        curves.count_other_folds(counts_df, _SETTING), _FOLD
    )
    thresholds = Lookup(
        curves.evaluate_at_best_threshold(other_folds_curve_df, _FOLD).select(
            *_FOLD, "threshold"
        ),
        *_FOLD,
    )
    confusion_exprs = named_exprs(
        tp="sum(if(score > threshold, n_positive, 0))",
        fp="sum(if(score > threshold, n_negative, 0))",
        fn="sum(if(score > threshold, 0, n_positive))",
        tn="sum(if(score > threshold, 0, n_negative))",
    )
    return with_quality_metrics(
        thresholds.join(counts_df).groupBy(*_FOLD, "threshold").agg(*confusion_exprs)
    )
