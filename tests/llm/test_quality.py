"""Test the base rules against a Python reference, and the likelihood ratio against its formula and held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest

from moodline.llm import queries
from moodline.llm.quality import LikelihoodRatio, fit_likelihood_ratio, score_quality
from moodline.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    sample_documents,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import physical_plan, sample_data

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_MODEL = LikelihoodRatio(np.zeros(1))


def reference_base_rules(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_rules_match_reference_on_edge_cases_and_at_thresholds(spark):
    duplicate_lines = f"{random_text(15, 1)}\n{random_text(15, 1)}\n"
    texts = [
        random_text(19, 2),
        random_text(20, 2),
        duplicate_lines + random_text(70, 3),
        duplicate_lines + random_text(69, 3),
        "a " * 8,
        "a " * 9,
        "a\na\na \n a",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, random_text(150_000, 4, 5)]),
        (None, duplicate_lines),
        (None, duplicate_lines),
    ]
    scored = score_quality(
        with_conflicting_columns(table(spark, rows), "KEPT score computed"),
        NEUTRAL_MODEL,
    )
    assert sort_rows(scored.select(BASE_COLUMNS)) == sort_rows(
        reference_base_rules(*row) for row in rows
    )
    assert scored.filter("kept = base_failed OR computed != 'own'").isEmpty()


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    trusted = table(spark, [(1, "a b")])
    raw = table(spark, [(1, "a b"), (2, "a!"), (2, "a!"), (3, None)])
    model = fit_likelihood_ratio(trusted, raw, pseudo_count=1.0)
    # The raw corpus has 3x as many n-grams. "a" has the same relative frequency in both; each text has two other n-grams.
    good_score = 2 * math.log(2 / (1 / 3 + 1)) / 3
    bad_score = 2 * math.log(1 / (2 / 3 + 1)) / 3
    assert [
        row.score for row in sorted(score_quality(raw, model).collect())
    ] == pytest.approx([good_score, bad_score, bad_score, 0])


def test_only_base_rules_apply_without_training_data(spark):
    docs = table(spark, [(1, random_text(30, 1))])
    empty_df = table(spark, [])
    assert score_quality(docs, fit_likelihood_ratio(empty_df, docs)).first().kept
    assert (
        score_quality(empty_df, fit_likelihood_ratio(empty_df, empty_df)).count() == 0
    )


def test_predicts_held_out_labels(spark):
    docs, labels = (
        read_table(spark, sample_data("sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_likelihood_ratio(
        docs.join(labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id"), docs
    )
    held_out = (
        score_quality(docs, model)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    confusion = Counter(map(tuple, held_out.select("quality", "kept").collect()))
    assert (
        confusion[1, False] == 0
        and confusion[1, True] > 100
        and confusion[0, False] >= 10 * max(confusion[0, True], 1)
    )


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark):
    filtered = score_quality(
        read_table(spark, sample_data("sf0.001"), "documents"), NEUTRAL_MODEL
    ).filter("kept")
    assert physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered)


def test_query_scores_every_document(spark):
    result = queries.score_document_quality(spark, sample_data("sf0.001"))
    assert sort_rows(result.select(BASE_COLUMNS)) == sort_rows(
        reference_base_rules(*row) for row in sample_documents()
    )
    assert (
        result.filter("kept AND base_failed").isEmpty()
        and result.filter("kept").count() > 150
    )
