"""Confusion matrix counts and derived classification metrics. Class 1 is the positive class."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.operators.groups import aggregate_variants

# The (prediction, label) pair for each confusion matrix cell.
OUTCOMES = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
QUALITY_METRICS = ("precision", "recall", "f1")
ALL_MODELS = ("logreg", "forest", "knn")


def _conditional_sum_sql(weight: str, condition: str) -> str:
    return f"coalesce(sum({weight}) FILTER (WHERE {condition}), 0L)"


def count_outcomes(
    df: DataFrame,
    predictions: Mapping[str | int | float, str],
    variant_col: str = "model",
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute confusion counts for several predictions against the ``label`` column in one aggregation.

    ``predictions`` maps each prediction's identifier to its SQL expression. The result has one row per group and
    prediction, even for empty input if there is no grouping: ``by``, ``variant_col``, ``n_missing``, ``tp``, ``fp``,
    ``fn`` and ``tn``. ``n_missing`` counts the rows whose prediction or label is null. Each row counts ``weight``
    times, so the input may be pre-aggregated.
    """

    def build_count_exprs(prediction_sql: str) -> dict[str, str]:
        conditions = {"n_missing": f"({prediction_sql}) IS NULL OR label IS NULL"}
        conditions |= {
            outcome: f"({prediction_sql}) = {predicted} AND label = {actual}"
            for outcome, (predicted, actual) in OUTCOMES.items()
        }
        return {
            column: _conditional_sum_sql(weight, condition)
            for column, condition in conditions.items()
        }

    return aggregate_variants(
        df,
        variant_col,
        {variant: build_count_exprs(sql) for variant, sql in predictions.items()},
        by,
    )


def count_changes(
    df: DataFrame, predictions: Mapping[str, tuple[str, str]], weight: str = "1"
) -> DataFrame:
    """Count correct, improved and regressed rows per ``model``, given its (stored, new) prediction expressions."""

    def build_count_exprs(stored_sql: str, new_sql: str) -> dict[str, str]:
        conditions = {
            "n_rows": "true",
            "stored_right": f"{stored_sql} = label",
            "fresh_right": f"{new_sql} = label",
            "n_gained": f"{new_sql} = label AND {stored_sql} != label",
            "n_lost": f"{new_sql} != label AND {stored_sql} = label",
        }
        return {
            column: _conditional_sum_sql(weight, condition)
            for column, condition in conditions.items()
        }

    return aggregate_variants(
        df,
        "model",
        {
            model: build_count_exprs(*sql_pair)
            for model, sql_pair in predictions.items()
        },
    )


def prediction_columns(*models: str) -> dict[str, str]:
    """Map each model to its ``pred_MODEL`` column, for use as the ``predictions`` argument."""
    return {model: f"pred_{model}" for model in models}


def with_quality_metrics(counts_df: DataFrame) -> DataFrame:
    """Add precision and recall (null when the denominator is 0) and F1 (null when ``tp`` is 0)."""
    return counts_df.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(2 * nullif(tp, 0), 2 * tp + fp + fn) AS f1",
    )


def resolve_manual_labels(annotations_df: DataFrame) -> DataFrame:
    """Resolve 0/1 annotations to one ``label`` per ``text`` by majority vote, dropping ties and null texts."""
    vote_margins_df = (
        annotations_df.filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.expr("sum(2 * label - 1) AS lead"))
    )
    return vote_margins_df.filter("lead != 0").selectExpr(
        "text", "int(lead > 0) AS label"
    )
