"""I/O for the three CSV formats: labelled corpora, manually labelled spreadsheet exports and scored output.

The parsers take a DataFrame of raw lines (``file_name, line_no, line``), as returned by ``read_lines``. Records
never span lines, so parsing is a single projection with no shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from moodline.functions import csv
from moodline.functions.columns import evaluate_once
from moodline.functions.csv import BACKSLASH_QUOTING, DOUBLED_QUOTING, Quoting
from moodline.sources import files
from moodline.sources.joined_files import join_files, mounted_path
from moodline.sources.versions import publish_version

log = logging.getLogger(__name__)

# Fields are matched by position, and header names are ignored. Every INT field is a label or prediction: 0 or 1.
_TEXT = StructField("text", StringType())
_PREDICTIONS = [
    StructField(name, IntegerType())
    for name in ("pred_logreg", "pred_forest", "pred_knn")
]

TEXT_SCHEMA = StructType([_TEXT])
LABELLED_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("label", IntegerType()), _TEXT]
)
SHEET_SCHEMA = StructType(
    [_TEXT, *_PREDICTIONS, StructField("true_label", IntegerType())]
)
SCORED_SCHEMA = StructType(
    [StructField("scored_at", StringType()), _TEXT, *_PREDICTIONS]
)

# Spark trims whitespace on write by default. Its default quoting already matches BACKSLASH_QUOTING.
WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def parse_fields(
    lines_df: DataFrame, schema: StructType, quoting: Quoting
) -> DataFrame:
    """Parse the ``line`` column into the schema's fields. Missing, empty or invalid fields become null.

    Also adds ``n_fields``, the number of well-formed fields at the start of the line; ``cut``, whether a field with
    malformed quoting follows them; and ``broken``, whether that field is part of the schema.
    """
    split_df = lines_df.withColumn(
        "record", csv.drop_carriage_return(F.col("line"))
    ).withColumn("fields", evaluate_once(csv.raw_fields(F.col("record"), quoting)))
    fields = F.col("fields")
    columns = {
        field.name: _parse_value(F.get(fields, i), field, quoting)
        for i, field in enumerate(schema)
    }
    columns |= {
        "n_fields": F.size(fields),
        "cut": csv.is_broken(F.col("record"), fields),
    }
    parsed_df = split_df.withColumns(columns).drop("record", "fields")
    return parsed_df.withColumn("broken", F.expr(f"cut AND n_fields < {len(schema)}"))


def _parse_value(raw_value: Column, field: StructField, quoting: Quoting) -> Column:
    if field.dataType == LongType():
        return csv.id_value(raw_value)
    if field.dataType == IntegerType():
        return csv.label_value(raw_value)
    return csv.text_value(raw_value, quoting)


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop each file's header and any lines that are empty or contain only spaces."""
    return lines_df.filter(
        (F.col("line_no") != 1) & ~F.col("line").rlike(r"\A *+\r?\z")
    )


def parse_labelled(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Read a labelled corpus: ``file_name, line_no, line, status, id, label, text``.

    ``status`` is ``ok`` or the first thing wrong with the line: ``bad_quoting``, ``bad_id`` or ``bad_label``. The
    fields of a bad line are null. With ``strict``, a bad line fails the job instead, and is named in the error.
    """
    status = F.expr(
        "CASE WHEN broken THEN 'bad_quoting' WHEN id IS NULL THEN 'bad_id' "
        "WHEN label IS NULL THEN 'bad_label' ELSE 'ok' END"
    )
    parsed_df = parse_fields(
        filter_data_lines(lines_df), LABELLED_SCHEMA, BACKSLASH_QUOTING
    ).withColumn("status", status)
    if strict:
        # Apply the assertion as a filter so that column pruning cannot remove it.
        parsed_df = parsed_df.filter(
            "assert_true(status = 'ok', concat(file_name, ':', line_no, ': ', status)) IS NULL"
        )
    field_exprs = [
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in LABELLED_SCHEMA.names
    ]
    return parsed_df.selectExpr("file_name", "line_no", "line", "status", *field_exprs)


def parse_texts(lines_df: DataFrame) -> DataFrame:
    """Parse the first column of spreadsheet exports, returning ``file_name, line_no, text, broken``."""
    parsed_df = parse_fields(filter_data_lines(lines_df), TEXT_SCHEMA, DOUBLED_QUOTING)
    return parsed_df.select("file_name", "line_no", "text", "broken")


def parse_sheets(lines_df: DataFrame) -> DataFrame:
    """Parse manually labelled exports. ``status`` is ``ok``, ``bad_quoting`` or ``unjudged`` (no manual label)."""
    parsed_df = parse_fields(filter_data_lines(lines_df), SHEET_SCHEMA, DOUBLED_QUOTING)
    status = "CASE WHEN broken THEN 'bad_quoting' WHEN true_label IS NULL THEN 'unjudged' ELSE 'ok' END AS status"
    return parsed_df.selectExpr(
        "file_name", "line_no", "line", status, *SHEET_SCHEMA.names
    )


def parse_scored(lines_df: DataFrame) -> DataFrame:
    """Parse headerless scored output.

    ``status`` is ``ok`` for a valid line, otherwise ``bad_quoting``, ``bad_field_count`` or ``bad_prediction``. Empty
    predictions are valid because k-NN makes no prediction for a text with no in-vocabulary words.
    """
    has_valid_predictions = F.substring_index(F.col("line"), ",", -3).rlike(
        r'\A(?:("?)[01]?\1(?:,|\r?\z)){3}\z'
    )
    status = (
        F.when(F.col("cut"), "bad_quoting")
        .when(F.col("n_fields") != len(SCORED_SCHEMA), "bad_field_count")
        .when(~has_valid_predictions, "bad_prediction")
        .otherwise("ok")
    )
    parsed_df = parse_fields(lines_df, SCORED_SCHEMA, BACKSLASH_QUOTING).withColumn(
        "status", status
    )
    return parsed_df.select(
        "file_name", "line_no", "line", "status", *SCORED_SCHEMA.names
    )


def with_run(lines_df: DataFrame) -> DataFrame:
    """Add a ``run`` column to scored output, extracted from file names of the form ``RUN/FILE``."""
    return lines_df.selectExpr("*", "substring_index(file_name, '/', 1) AS run")


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records whose status is ``ok``."""
    return parsed_df.filter("status = 'ok'").drop("status", "line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return lines whose status is not ``ok``, in the quarantine schema: ``file_name, line_no, reason, line``."""
    return parsed_df.filter("status != 'ok'").selectExpr(
        "file_name", "line_no", "status AS reason", "line"
    )


def write_options(df: DataFrame, quote_all: bool = False) -> dict[str, str]:
    """Return CSV write options that preserve text exactly.

    Single-column output is always quoted so that whitespace-only values are not read as blank lines.
    """
    return {**WRITE_OPTIONS, "quoteAll": str(quote_all or len(df.columns) == 1)}


def has_leading_bom(df: DataFrame) -> bool:
    """Return whether any value in the first column starts with a byte order mark (U+FEFF).

    Readers strip this character at the start of a file unless the value is quoted.
    """
    return not df.filter(df[0].startswith("\N{ZERO WIDTH NO-BREAK SPACE}")).isEmpty()


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write headerless CSV files to a new directory."""
    df.write.options(**write_options(df, quote_all)).csv(path)


def read_csv(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    """Recursively read a directory of CSV files written by ``write_csv`` or a streaming query."""
    return spark.read.schema(schema).csv(
        input_dir, mode="FAILFAST", lineSep="\n", recursiveFileLookup=True
    )


def merge_csv(
    df: DataFrame, output_dir: str, n_files: int = 1, quote_all: bool = False
) -> DataFrame:
    """Write ``df`` as ``n_files`` CSV files to a new version of ``output_dir`` and read the result back.

    A single file on a mounted filesystem is written by all tasks in parallel. Otherwise each file is written by one
    task, so increase ``n_files`` for large outputs. In that case ``repartition`` keeps reading and parsing parallel
    across all cores, whereas ``coalesce`` would collapse them into the write tasks.
    """
    spark = df.sparkSession

    def write_version(path: str) -> None:
        if not (
            n_files == 1
            and mounted_path(spark, output_dir)
            and _write_concatenated(df, output_dir, path, quote_all)
        ):
            write_csv(df.repartition(n_files), path, quote_all)

    return read_csv(spark, publish_version(spark, output_dir, write_version), df.schema)


def _write_concatenated(
    df: DataFrame, parent_dir: str, path: str, quote_all: bool
) -> bool:
    """Stage part files under ``parent_dir`` and concatenate them into one file in the new directory ``path``.

    Return False if the part files could not be concatenated.
    """
    spark = df.sparkSession
    with files.temporary_folder(spark, parent_dir) as temp_dir:
        parts_dir = f"{temp_dir}/parts"
        merged_dir = f"{temp_dir}/joined"
        write_csv(df, parts_dir, quote_all)
        part_names = files.child_names(spark, parts_dir, "part-")
        if len(part_names) <= 1:
            files.rename(spark, parts_dir, path)
            return True
        files.make_folder(spark, merged_dir)
        if not join_files(
            spark,
            [f"{parts_dir}/{name}" for name in part_names],
            f"{merged_dir}/{part_names[0]}",
        ):
            log.warning(
                "tasks cannot share a file in %s, so one task writes it", parent_dir
            )
            return False
        files.write_text(spark, f"{merged_dir}/_SUCCESS", "")
        files.rename(spark, merged_dir, path)
        return True
