"""From raw documents to token ids: filter by quality, delete repeated lines, drop near copies and leaks, encode.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns,
including extra columns of any name. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import byte_bpe
from moodline.llm.decontamination import Decontaminator
from moodline.llm.jaccard import JaccardJoin
from moodline.llm.line_dedup import delete_repeated_runs
from moodline.llm.quality import score_quality
from moodline.llm.queries import RANK_FILE, fit_quality_model, read_documents
from moodline.llm.tables import read_table
from moodline.session import build_session
from moodline.sources.scratch import stage_job_result


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the full row in ``original`` so that added columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    scored = score_quality(
        _wrap_documents(docs), fit_quality_model(spark, docs, sf_dir)
    )
    return scored.filter("kept").select("original.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and update ``n_chars``.

    A document is dropped only if deduplication leaves it blank. Documents with no deleted lines pass through
    unchanged, even if their text is null or empty. Rows with the same id and text get the same result.
    """
    is_unchanged = F.col("n_deleted_lines") == 0
    deduped = delete_repeated_runs(_wrap_documents(docs)).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    updated = (
        F.col("original")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return deduped.select(
        F.when(is_unchanged, F.col("original")).otherwise(updated).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates. Texts without words are kept."""
    return JaccardJoin().keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Null and empty texts are kept."""
    return Decontaminator().remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` for every row. A null or empty text has no tokens."""
    encoded = byte_bpe.encode(docs, byte_bpe.ByteBpe.from_rank_file(RANK_FILE))
    return encoded.select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder.

    Each stage's output is materialised as Parquet in the shared folder and deleted once the next one is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_documents(spark, sf_dir)
        name, transform = STAGES[n_stages - 1]
        return stage_job_result(
            spark, name, lambda: transform(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
