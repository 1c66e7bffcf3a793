"""Jobs that evaluate saved predictions against manual labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline import ingest
from moodline.functions.columns import named_exprs
from moodline.operators.confusion import (
    ALL_MODELS,
    count_outcomes,
    resolve_manual_labels,
    prediction_columns,
    with_quality_metrics,
)
from moodline.operators.joins import Lookup, with_row_id
from moodline.sources import csv_files
from moodline.sources.lines import read_line_table
from moodline.sources.scratch import scratch_path
from moodline.sources.tables import read_judged, read_table
from moodline.sources.versions import store_table

_PREDICTIONS = prediction_columns(*ALL_MODELS)
_VERDICTS = [*_PREDICTIONS.values(), "true_label"]


def _read_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the audited tweets, replacing any prediction or label other than 0 or 1 with null."""
    validated_columns = (
        f"if({name} IN (0, 1), {name}, NULL) AS {name}" for name in _VERDICTS
    )
    return read_table(spark, data_dir, "audited_tweets").selectExpr(
        "text", *validated_columns
    )


def assign_row_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add a surrogate key to the audited tweets and write them out, so that the ids are stable across reads."""
    tweets_with_ids = with_row_id(read_table(spark, data_dir, "audited_tweets"))
    return store_table(tweets_with_ids, output or scratch_path(spark, "numbered"))


def compare_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the three models on manually labelled spreadsheet exports. Unlabelled lines are quarantined."""
    lines = read_line_table(spark, data_dir, "sheet_lines")
    return ingest.audit_sheets(lines, output or scratch_path(spark, "audit"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts for the three models on the audited tweets that have a manual label."""
    labelled = (
        _read_audited(spark, data_dir)
        .withColumnRenamed("true_label", "label")
        .filter("label IS NOT NULL")
    )
    return count_outcomes(labelled, _PREDICTIONS)


def audit_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of the three predictions and the manual label, to show where model errors overlap."""
    audited = _read_audited(spark, data_dir)
    counts = audited.groupBy(*_VERDICTS).agg(
        *named_exprs(n_rows="count(*)", n_texts="count(DISTINCT text)")
    )
    return counts.withColumn(
        "share", F.col("n_rows") / audited.selectExpr("count(*)").scalar()
    )


def audit_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of each model, and of their majority vote, with an always-positive baseline."""
    complete_rows = (
        _read_audited(spark, data_dir)
        .dropna(subset=_VERDICTS)
        .withColumnRenamed("true_label", "label")
    )
    predictions = {
        **_PREDICTIONS,
        "majority": "int(pred_logreg + pred_forest + pred_knn >= 2)",
        "always_positive": "1",
    }
    # The always-positive baseline is correct on exactly the tp + fn positive rows.
    return with_quality_metrics(
        count_outcomes(complete_rows, predictions).drop("n_missing")
    ).selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "tp + tn > tp + fn AS beats_baseline",
    )


def audit_saved_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per scoring run and model, over the saved lines whose text has a manual label."""
    valid_lines = csv_files.accepted_lines(
        csv_files.parse_scored(read_line_table(spark, data_dir, "output_lines"))
    )
    labelled = Lookup(resolve_manual_labels(read_judged(spark, data_dir)), "text").join(
        csv_files.with_run(valid_lines), "left"
    )
    counts = count_outcomes(labelled, _PREDICTIONS, by=["run"])
    return with_quality_metrics(counts.withColumnRenamed("n_missing", "n_unjudged"))
