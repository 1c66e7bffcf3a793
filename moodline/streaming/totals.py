"""Streaming jobs that persist running aggregates: hourly counts, mentions per handle and model quality."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import utc_day
from moodline.functions.columns import evaluate_once
from moodline.functions.text import handles
from moodline.models.scoring import Scorer
from moodline.operators.confusion import (
    OUTCOMES,
    count_outcomes,
    resolve_manual_labels,
    prediction_columns,
    with_quality_metrics,
)
from moodline.operators.joins import Lookup
from moodline.session import cached
from moodline.sources.feeds import filter_nonempty_lines
from moodline.streaming.runs import Run, until_caught_up
from moodline.streaming.sinks import TotalsTable, append_batch, each_batch

LATE_AFTER_MINUTES = 10

# Maps each hourly count column to the SQL expression for its per-row increment.
_HOURLY_COUNTS = {
    "n_lines": "1",
    "n_positive_logreg": "pred_logreg",
    "n_positive_forest": "pred_forest",
    "n_disagree": "pred_logreg != pred_forest",
}


def _counts_table(
    spark: SparkSession, path: str, key_schema: str, count_cols: Collection[str]
) -> TotalsTable:
    schema = ", ".join([key_schema, *(f"{name} BIGINT" for name in count_cols)])
    return TotalsTable(spark, path, schema, dict.fromkeys(count_cols, "sum"))


def hourly_table(spark: SparkSession, path: str) -> TotalsTable:
    """Return the table maintained by ``count_by_hour``. Like all totals tables, it is readable during streaming."""
    return _counts_table(spark, path, "hour_start TIMESTAMP", _HOURLY_COUNTS)


def handle_table(spark: SparkSession, path: str) -> TotalsTable:
    """Return the table maintained by ``total_by_handle``."""
    schema = "handle STRING, n_lines BIGINT, n_positive BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"
    aggregations = {
        "n_lines": "sum",
        "n_positive": "sum",
        "first_seen": "min",
        "last_seen": "max",
    }
    return TotalsTable(spark, path, schema, aggregations)


def audit_table(spark: SparkSession, path: str) -> TotalsTable:
    """Return the table maintained by ``audit_by_day``."""
    return _counts_table(
        spark, path, "day DATE, model STRING", ["n_unjudged", *OUTCOMES]
    )


def count_by_hour(
    feed_df: DataFrame,
    scorer: Scorer,
    path: str,
    checkpoint_dir: str,
    run: Run = until_caught_up,
    late_after_minutes: int = LATE_AFTER_MINUTES,
) -> DataFrame:
    """Maintain counts of lines, positive predictions and model disagreements per UTC hour in ``path/hourly``.

    Event time is ``posted_at``, falling back to ``received_at``. Lines delayed by more than ``late_after_minutes``
    are appended to ``path/late`` instead. A watermark would make lateness depend on arrival order, whereas
    comparing each line's own timestamps keeps the result deterministic across replays.
    """
    spark = feed_df.sparkSession
    totals = hourly_table(spark, f"{path}/hourly")
    event_time = "coalesce(posted_at, received_at)"
    is_late = f"unix_micros(received_at) - unix_micros({event_time}) > {late_after_minutes * 60_000_000}L"
    hour_start = f"timestamp_seconds(floor(unix_seconds({event_time}) / 3600) * 3600) AS hour_start"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as df:
            append_batch(
                spark, f"{path}/late", batch_id, df.filter(is_late).write.parquet
            )
            scored_df = scorer.score(df.filter(f"NOT ({is_late})"))
            count_exprs = (
                f"bigint({expr}) AS {name}" for name, expr in _HOURLY_COUNTS.items()
            )
            totals.add(batch_id, scored_df.selectExpr(hour_start, *count_exprs))

    run(each_batch(filter_nonempty_lines(feed_df), checkpoint_dir, process_batch))
    return totals.read()


def total_by_handle(
    feed_df: DataFrame,
    scorer: Scorer,
    path: str,
    checkpoint_dir: str,
    run: Run = until_caught_up,
) -> DataFrame:
    """Maintain line counts, logistic regression positives and first/last seen times per mentioned handle."""
    totals = handle_table(feed_df.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handles_df = batch_df.withColumn(
            "handles", evaluate_once(handles(batch_df["text"]))
        ).filter("size(handles) > 0")
        mentions_df = scorer.score(handles_df).selectExpr(
            "explode(handles) AS handle",
            "1L AS n_lines",
            "bigint(pred_logreg) AS n_positive",
            "received_at AS first_seen",
            "received_at AS last_seen",
        )
        totals.add(batch_id, mentions_df)

    run(
        each_batch(
            filter_nonempty_lines(feed_df).filter(F.col("text").contains("@")),
            checkpoint_dir,
            process_batch,
        )
    )
    return totals.read()


def audit_by_day(
    feed_df: DataFrame,
    labels_df: DataFrame,
    scorer: Scorer,
    path: str,
    checkpoint_dir: str,
    run: Run = until_caught_up,
) -> DataFrame:
    """Maintain a confusion matrix per classifier and UTC arrival date for lines whose text is in ``labels_df``."""
    label_lookup = Lookup(resolve_manual_labels(labels_df), "text")
    totals = audit_table(feed_df.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = label_lookup.join(
            batch_df.select(utc_day(batch_df["received_at"]).alias("day"), "text"),
            "left",
        )
        # Lines without a manual label are only counted, so null out their text to skip cleaning.
        scored_df = scorer.score(
            labelled_df.selectExpr(
                "day", "label", "if(label IS NULL, NULL, text) AS text"
            )
        )
        outcomes_df = count_outcomes(
            scored_df, prediction_columns(*scorer.classifiers), by=["day"]
        )
        totals.add(batch_id, outcomes_df.withColumnRenamed("n_missing", "n_unjudged"))

    run(each_batch(filter_nonempty_lines(feed_df), checkpoint_dir, process_batch))
    return with_quality_metrics(totals.read())
