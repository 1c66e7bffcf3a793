"""Test winnowing-based line deduplication against a brute-force search on synthetic documents."""

import random
from itertools import pairwise

import pytest

from moodline.llm import queries
from moodline.llm.line_dedup import delete_repeated_runs, find_repeated_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    sample_documents,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import broadcast_limit, sample_data


def reference_line_dedup(
    rows: list[tuple[int, str]], min_lines: int = 3, min_words: int = 50
) -> list[tuple]:
    """Enumerate every run of lines and delete repeated runs that reach ``min_lines`` or ``min_words``."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        nonblank_lines = [
            (i, line.strip(" \t\r\x0b\x0c"))
            for i, line in enumerate(lines)
            if words_of(line)
        ]
        for start in range(len(nonblank_lines)):
            run, n_words = (), 0
            for _, line in nonblank_lines[start:]:
                run, n_words = (*run, line), n_words + len(words_of(line))
                if run in seen and (len(run) >= min_lines or n_words >= min_words):
                    deleted.update(
                        i for i, _ in nonblank_lines[start : start + len(run)]
                    )
                seen.add(run)
        for (prev_idx, _), (next_idx, _) in pairwise(nonblank_lines):
            deleted.update(
                range(prev_idx, next_idx) if {prev_idx, next_idx} <= deleted else ()
            )
        result.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in deleted),
                len(deleted),
            )
        )
    return result


def test_finds_and_deletes_repeated_runs(spark):
    long_line = random_text(50, 1)
    rows = [
        (1, f"a\nb\nc\nd\n{long_line}\ne"),
        (2, "x\n a\r\n\nb\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, f"p\n{long_line}\ne\nq"),
        (5, "r\nr\nr\nr\nr"),
    ]
    assert sorted(find_repeated_runs(table(spark, rows)).collect()) == [
        (2, 1, 5, 1),
        (4, 1, 2, 1),
        (5, 1, 4, 5),
    ]
    texts = [
        row.text for row in sorted(delete_repeated_runs(table(spark, rows)).collect())
    ]
    assert texts == [rows[0][1], "x\ny", rows[2][1], "p\nq", "r"]


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 70), (1, 50)])
def test_winnowing_matches_brute_force(spark, min_lines, min_words):
    rng = random.Random(2)
    lines = [
        "",
        " ",
        *(
            random_text(n_words, n_words)
            for n_words in (1, 2, 3, 9, 24, 26, 49, 50, 80)
        ),
    ]

    def random_line() -> str:
        return (
            rng.choice(lines)
            if rng.random() < 0.85
            else random_text(4, rng.randrange(10**9))
        )

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(rng.randint(1, 30))))
        for doc_id in range(150)
    ]
    deduplicated = delete_repeated_runs(table(spark, rows), min_lines, min_words)
    assert sorted(deduplicated.collect()) == reference_line_dedup(
        rows, min_lines, min_words
    )


def test_handles_edge_cases_long_texts_and_conflicting_columns_without_broadcast(spark):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, long_text),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
    ]
    rows = [
        *unchanged,
        (0, f"new\n{long_text}\n"),
        (2, "a\nb\nc"),
        (2, "a\nb\nc"),
        (2, "other"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "key runs lines doc n_deleted_lines next deleted"
    )
    with broadcast_limit(spark, 0):
        result = delete_repeated_runs(docs)
    changed = [(0, "new\n", 60_000), (2, "", 3), (2, "", 3), (2, "other", 0)]
    assert (
        sorted(result.columns) == sorted(docs.columns)
        and result.filter("runs != 'own'").isEmpty()
    )
    expected = [*((*row, 0) for row in unchanged), *changed]
    assert sort_rows(result.select("doc_id", "text", "n_deleted_lines")) == sort_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert delete_repeated_runs(table(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark):
    result = queries.deduplicate_lines(spark, sample_data("sf0.001"))
    assert sorted(result.collect()) == reference_line_dedup(sample_documents())
