"""Test the application and its CLI on synthetic files."""

import shutil
from pathlib import Path

import pytest

from moodline import cli
from moodline.sources.versions import load_table
from tests import planted
from tests.support import to_sorted_rows


@pytest.fixture
def corpus(tmp_path) -> str:
    path = tmp_path / "train.csv"
    path.write_text(
        "\r\n".join(line for _, _, line in planted.tables()["corpus_lines"])
    )
    return str(path)


def run(command: str, *args: str, **options: object) -> None:
    cli.main(
        [command, *args, *(f"--{name}={value}" for name, value in options.items())]
    )


def test_record_writes_feed_to_single_file(spark, tmp_path):
    Path(tmp_path, "feed.txt").write_text('say "hi"\n\n \n')
    run(
        "record",
        feed=tmp_path / "feed.txt",
        output=tmp_path / "out",
        progress=tmp_path / "progress",
    )
    (merged_file,) = Path(tmp_path, "out/final").rglob("*.csv")
    assert sorted(merged_file.read_text().splitlines()) == ['" "', r'"say \"hi\""']


def test_audit_prints_metrics_and_quarantines_unlabelled_rows(spark, tmp_path, capsys):
    Path(tmp_path, "judged.csv").write_text(
        "Text,A,B,C,Truth\r\nfine,1,0,,1\r\nunjudged,1,1,1,?\r\n"
    )
    run("audit", source=tmp_path / "judged.csv", output=tmp_path / "out")
    assert "|logreg|0|1|0|0|0|1.0|1.0|1.0|" in capsys.readouterr().out.replace(" ", "")
    assert to_sorted_rows(
        load_table(spark, f"{tmp_path}/out/quarantine").select("line_no", "reason")
    ) == [(3, "unjudged")]


def test_job_runs_by_name_and_saves_result(spark, data_dir, tmp_path):
    run("job", "cleaning_report", data=data_dir, output=tmp_path)
    assert load_table(spark, f"{tmp_path}/report").count() == 5


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in cli.JOBS)
