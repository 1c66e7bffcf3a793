"""Classify the sentiment of short texts with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moodline import app, ingest
from moodline.models.mllib_import import import_mllib_models
from moodline.models.store import ModelStore
from moodline.plans import (
    audits,
    corpus,
    deliveries,
    neighbours,
    scoring,
    steps,
    streams,
    thresholds,
    training,
    vocabulary,
)
from moodline.session import build_session
from moodline.sources.lines import open_lines
from moodline.sources.scratch import short_lived_scratch
from moodline.sources.tables import create_small_table
from moodline.sources.versions import store_table

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        corpus,
        steps,
        deliveries,
        training,
        scoring,
        neighbours,
        thresholds,
        audits,
        vocabulary,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_HELP = {
    "corpus": "labelled CSV files with a header and the fields id, label, text",
    "feed": "socket://HOST:PORT, a folder of text files, or a captured feed ending in .parquet",
    "texts": "CSV files with a header and the texts in their first column",
    "source": "the CSV files to read",
    "word2vec": "a saved Word2VecModel",
    "logreg": "a saved LogisticRegressionModel, or a CrossValidatorModel that chose one",
    "forest": "a saved RandomForestClassificationModel, or a CrossValidatorModel that chose one",
    "models": "the folder in which models are kept",
    "output": "the folder for results",
    "progress": "the folder in which the stream records its progress",
}


def _run_app(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = (args.corpus, args.feed, args.models, args.output, args.progress)
    return app.run_application(
        spark, *paths, seconds=args.seconds, recall=args.recall, n_files=args.files
    )


def _run_record(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return app.record_feed(
        spark, args.feed, args.output, args.progress, args.seconds, args.files
    )


def _run_classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return app.classify_saved_texts(
        spark, args.texts, args.corpus, args.models, args.output, recall=args.recall
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest.compact_scored(
        open_lines(spark, args.source), args.output, args.files
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest.audit_sheets(open_lines(spark, args.source), args.output)


def _run_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    models = import_mllib_models(
        ModelStore(spark, args.models), args.word2vec, args.logreg, args.forest
    )
    return create_small_table(
        spark, [vars(model) for model in models], "kind STRING, folder STRING"
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.name]
    job_params = inspect.signature(job).parameters
    if args.models and "models" not in job_params:
        raise SystemExit(f"{args.name} takes no model folder")
    options = {
        name: getattr(args, name) for name in ("output", "models") if name in job_params
    }
    if not args.output:
        return job(spark, args.data, **options)
    with short_lived_scratch(spark):
        return store_table(job(spark, args.data, **options), f"{args.output}/report")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, summary: str, *paths: str, **options: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **options
        )
        subparser.set_defaults(run=run)
        for path_arg in paths:
            subparser.add_argument(f"--{path_arg}", required=True, help=_HELP[path_arg])
        return subparser

    path_args = ("corpus", "feed", "models", "output", "progress")
    app_cmd = add_command(
        "app",
        _run_app,
        "train or load the models, classify a feed and merge the output",
        *path_args,
    )
    record_cmd = add_command(
        "record",
        _run_record,
        "keep a feed's texts for later",
        "feed",
        "output",
        "progress",
    )
    path_args = ("texts", "corpus", "models", "output")
    classify_cmd = add_command(
        "classify", _run_classify, "classify saved texts with stored models", *path_args
    )
    compact_cmd = add_command(
        "compact",
        _run_compact,
        "merge the small files of scoring runs",
        "source",
        "output",
    )
    add_command(
        "audit",
        _run_audit,
        "report the models' quality on hand-judged exports",
        "source",
        "output",
    )
    path_args = ("word2vec", "logreg", "forest", "models")
    add_command(
        "import",
        _run_import,
        "take models that MLlib saved into a model folder",
        *path_args,
    )
    for cmd in (app_cmd, record_cmd):
        cmd.add_argument("--seconds", type=float, help="how long to follow the feed")
    for cmd in (app_cmd, classify_cmd):
        cmd.add_argument(
            "--recall",
            type=float,
            help="search neighbours approximately, finding this share",
        )
    for cmd in (app_cmd, record_cmd, compact_cmd):
        cmd.add_argument(
            "--files",
            type=int,
            default=1,
            help="the number of merged files (default: 1)",
        )

    job_list = "\n".join(
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    help_options = {
        "epilog": f"jobs:\n{job_list}",
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    job_cmd = add_command(
        "job", _run_job, "run one job on a folder of Parquet tables", **help_options
    )
    job_cmd.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of the jobs below"
    )
    job_cmd.add_argument("--data", required=True, help="the folder with the tables")
    job_cmd.add_argument(
        "--output", help="where to keep the result and whatever the job stores"
    )
    job_cmd.add_argument(
        "--models",
        help="a model folder to use instead of the data folder's pretrained tables",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings={"spark.log.level": "WARN"}
    )
    args.run(spark, args).show(truncate=60)
