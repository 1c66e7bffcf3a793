"""Jobs that parse and ingest raw CSV files, and maintain the output files of scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline import ingest
from moodline.functions.columns import named_exprs
from moodline.models.scoring import Scorer
from moodline.operators.cleaning import FLAGS, with_joined_tokens, with_tokens
from moodline.sources import csv_files
from moodline.sources.lines import read_line_table
from moodline.sources.scratch import scratch_path
from moodline.sources.tables import read_stop_words

# A run with constant predictions over at least this many distinct texts is assumed to be ignoring its input.
STUCK_FROM_TEXTS = 10


def scan_labelled_csv(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each data line of the labelled CSV files into typed fields, or report why it is invalid.

    With ``strict``, an invalid line fails the job.
    """
    return csv_files.parse_labelled(
        read_line_table(spark, data_dir, "corpus_lines"), strict
    ).drop("line")


def scan_text_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the texts to classify from the first column of each data line in the spreadsheet exports."""
    return csv_files.parse_texts(read_line_table(spark, data_dir, "sheet_lines"))


def clean_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the texts in the spreadsheet exports with the same steps as the training corpus."""
    cleaned = with_tokens(
        scan_text_csv(spark, data_dir), read_stop_words(spark, data_dir), flags=True
    )
    return with_joined_tokens(cleaned).select("file_name", "line_no", "tokens", *FLAGS)


def ingest_labelled_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid lines of the labelled CSV files to a token table, quarantine the rest, and return the table."""
    lines = read_line_table(spark, data_dir, "corpus_lines")
    stop_words = read_stop_words(spark, data_dir)
    return with_joined_tokens(
        ingest.ingest_corpus(lines, stop_words, output or scratch_path(spark, "corpus"))
    )


def compact_output(
    spark: SparkSession, data_dir: str, output: str | None = None, n_files: int = 1
) -> DataFrame:
    """Compact the small files of earlier scoring runs, quarantine truncated lines, and return the compacted rows."""
    lines = read_line_table(spark, data_dir, "output_lines")
    return ingest.compact_scored(
        lines, output or scratch_path(spark, "merged"), n_files
    )


def output_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and truncated lines of each scoring run, and flag runs whose predictions are constant."""
    parsed = csv_files.with_run(
        csv_files.parse_scored(read_line_table(spark, data_dir, "output_lines"))
    )
    # Three binary predictions have eight possible patterns, so the observed set fits in a bitmask.
    pattern_bit = "shiftleft(1, 4 * pred_logreg + 2 * pred_forest + pred_knn)"
    run_stats = parsed.groupBy("run").agg(
        *named_exprs(
            n_files="count(DISTINCT file_name)",
            n_lines="count(*)",
            n_broken="count_if(status != 'ok')",
            n_texts="count(DISTINCT if(status = 'ok', text, NULL))",
            n_stamps="count(DISTINCT if(status = 'ok', scored_at, NULL))",
            n_patterns=f"coalesce(bit_count(bit_or(if(status = 'ok', {pattern_bit}, NULL))), 0)",
        )
    )
    return run_stats.selectExpr(
        "*", f"n_texts >= {STUCK_FROM_TEXTS} AND n_patterns = 1 AS stuck"
    )


def rescore_saved_output(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load saved output into a result table, recompute both classifiers' predictions, and flag the changed rows."""
    results_path = output or scratch_path(spark, "results")
    results = ingest.load_results(
        read_line_table(spark, data_dir, "output_lines"), results_path
    )
    corrected = ingest.correct_results(
        results, Scorer.pretrained(spark, data_dir), results_path
    )
    return corrected.drop("saved_logreg", "saved_forest")
