"""Test CSV parsing and writing. All lines are synthetic, and many are intentionally malformed."""

import itertools

import pytest
from pyspark.errors import PySparkException
from moodline.sources import csv_files
from moodline.sources.tables import RAW_LINES_SCHEMA, create_small_table
from moodline.sources.versions import load_table
from tests.support import assert_same_rows, to_sorted_rows
from tests.test_neighbour_costs import shuffled_bytes


def all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def numbered(spark, lines):
    rows = [
        {"file_name": "f.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_small_table(spark, rows, RAW_LINES_SCHEMA)


def reference_split_fields(
    line: str, escapes: tuple[str, ...]
) -> tuple[list[str], bool]:
    """Parse a line character by character. Return its leading valid fields and whether a malformed field follows."""
    fields, pos = [], 0
    while pos <= len(line):
        if line[pos : pos + 1] != '"':
            value = line[pos:].split(",")[0]
            pos += len(value)
        else:
            value, pos = "", pos + 1
            while line[pos : pos + 2] in escapes or line[pos : pos + 1] not in (
                '"',
                "",
            ):
                pos += line[pos : pos + 2] in escapes
                value, pos = value + line[pos], pos + 1
            if line[pos : pos + 2] not in ('"', '",'):
                return fields, True
            pos += 1
        fields.append(value)
        pos += 1
    return fields, False


def test_scored_line_is_valid_iff_predictions_are_binary_or_empty(spark):
    parsed = csv_files.parse_scored(
        numbered(spark, [f"s,t,{suffix}" for suffix in all_strings('12,"', 7)])
    )
    for line, status in to_sorted_rows(parsed.select("line", "status")):
        fields, is_malformed = reference_split_fields(line, ('\\"', "\\\\"))
        assert (status == "ok") == (
            not is_malformed and len(fields) == 5 and set(fields[2:]) <= {"", "1"}
        ), line


def test_strict_mode_error_identifies_invalid_line(spark):
    valid_lines = ["id,label,text", "1,1,fine", ""]
    assert (
        csv_files.parse_labelled(numbered(spark, valid_lines), strict=True).count() == 1
    )
    with pytest.raises(PySparkException, match="f.csv:4: bad_label"):
        csv_files.parse_labelled(
            numbered(spark, [*valid_lines, "2,yes,text"]), strict=True
        ).count()


def test_merge_csv_writes_single_file_without_shuffle(spark, tmp_path):
    df = (
        spark.range(0, 50_000, 1, 5)
        .filter("id div 10000 != 2")
        .selectExpr("concat(' é,', md5(string(id))) AS text")
    )
    output_dir = tmp_path / "my résumé"
    shuffle_bytes_before = shuffled_bytes(spark)
    merged = csv_files.merge_csv(df, str(output_dir))
    assert shuffled_bytes(spark) == shuffle_bytes_before
    assert [file.parent.name for file in output_dir.rglob("*.csv")] == [
        "version-000001"
    ]
    assert_same_rows(merged, df)
