"""Test jobs against a small synthetic dataset with hand-computed expected results.

The word embedding has three words: good is (1, 0), bad is (-1, 0) and day is (0, 1). The logistic regression's odds are
9 to the power of the first feature, so "good" scores 0.9, "good day" 0.75, "day" 0.5, "bad day" 0.25 and "bad" 0.1.
The random forest has a single tree, which scores 0.8 for text containing "day" and 0.2 otherwise.
"""

import math
from datetime import UTC, date, datetime

import pytest

from moodline.plans import audits, corpus, deliveries, scoring, thresholds, vocabulary
from moodline.sources.tables import SCHEMAS, table_path
from tests.support import to_sorted_rows

EVE = datetime(2025, 12, 31, 23, 59, tzinfo=UTC)
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)
SQRT_HALF = math.sqrt(0.5)
LEAF = (None, None, None, None)


def padded_vector(first: float, second: float, size: int = 30) -> list[float]:
    return [float(first), float(second), *[0.0] * (size - 2)]


def out_of_fold_row(
    item_id: int, setting: str, fold: int, score: float | None
) -> tuple:
    return item_id, "logreg", setting, fold, [0.0, score]


TABLES = {
    "stop_words": [("the",)],
    "word_vectors": [
        ("good", padded_vector(1, 0)),
        ("bad", padded_vector(-1, 0)),
        ("day", padded_vector(0, 1)),
    ],
    "logreg_weights": list(enumerate([0.0, *padded_vector(math.log(9), 0)])),
    "forest_trees": [(1, [(2, 0.0, 2, 3, 5, 5), (*LEAF, 4, 1), (*LEAF, 1, 4)])],
    "labelled_tweets": [
        (1, 1, "good good!"),
        (2, 1, "@ann the good day"),
        (3, 0, "baaad"),
        (4, 0, "good"),
        (5, 1, None),
        (6, None, "zork zork good"),
        (7, 0, "good"),
    ],
    "tweet_stream": [
        (1, EVE, None, "@Ann good"),
        (2, EVE, None, "@ann @ANN @bob bad day zork"),
        (3, EVE, None, "@cy the"),
        (4, NEW_YEAR, None, "zork blip blip"),
        (5, NEW_YEAR, None, None),
        (6, NEW_YEAR, None, ""),
    ],
    "audited_tweets": [
        ("good", 1, 1, 0, 1),
        ("good", 1, 1, 0, 1),
        ("bad", 0, 1, 1, 0),
        ("day", 0, 0, 1, 1),
        ("day", 0, 7, None, 0),
        (None, 1, 1, 0, 1),
        ("good", 1, 1, 1, 4),
        ("bad", 1, 1, 1, None),
    ],
    "output_lines": [
        *(
            ("a/1", line_no, line)
            for line_no, line in enumerate(
                ["s,good,1,0,", "t,bad,1,0,0", "t,day,1,1,1"], 1
            )
        ),
        ("a/2", 1, "t,good,1"),
        *(("b/1", line_no, f"s,text {line_no},1,1,0") for line_no in range(1, 11)),
    ],
    "fold_predictions": [
        *(out_of_fold_row(1, setting, 0, 0.9) for setting in "xxy"),
        *(out_of_fold_row(3, setting, 0, 0.4) for setting in "xy"),
        *(out_of_fold_row(2, setting, 1, 0.5) for setting in "xy"),
        *(out_of_fold_row(4, setting, 1, 0.5) for setting in "xy"),
        out_of_fold_row(5, "x", 1, None),
        out_of_fold_row(6, "x", 1, 0.7),
        out_of_fold_row(1, "z", 0, 0.3),
    ],
    "embeddings": [
        (1, padded_vector(1, 0, 64), 5),
        (2, padded_vector(1, 1, 64), 7),
        (3, padded_vector(0, 1, 64), 5),
        (4, padded_vector(-1, 0, 64), None),
        (5, None, 9),
    ],
}


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    """Write the test tables and return a helper that runs a job and compares selected columns with expected rows."""
    data_dir = str(tmp_path_factory.mktemp("by-hand"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(data_dir, name)
        )

    def assert_job_output(
        job, columns: str, expected: list[tuple], **options: object
    ) -> None:
        actual = to_sorted_rows(
            job(spark, data_dir, **options).select(*columns.split())
        )
        assert actual == [pytest.approx(row) for row in expected]

    return assert_job_output


def test_audit_tally(check):
    expected = [
        (0, 0, 1, 1, 1, 1, 1 / 8),
        (0, 1, 1, 0, 1, 1, 1 / 8),
        (0, None, None, 0, 1, 1, 1 / 8),
        (1, 1, 0, 1, 3, 1, 3 / 8),
        (1, 1, 1, None, 2, 2, 2 / 8),
    ]
    check(
        audits.audit_tally,
        "pred_logreg pred_forest pred_knn true_label n_rows n_texts share",
        expected,
    )


def test_audit_majority_baseline_requires_strictly_higher_accuracy(check):
    expected = [
        ("always_positive", 4, 1, 0.8, False),
        ("forest", 3, 1, 0.6, False),
        ("knn", 1, 1, 0.2, False),
        ("logreg", 3, 0, 0.8, False),
        ("majority", 3, 1, 0.6, False),
    ]
    check(
        audits.audit_majority_baseline, "model tp fp accuracy beats_baseline", expected
    )


def test_audit_saved_output_skips_text_with_tied_labels(check):
    labelled = [
        ("a", "forest", 1, 0, 0, 1, 1),
        ("a", "knn", 2, 0, 0, 0, 1),
        ("a", "logreg", 1, 1, 1, 0, 0),
    ]
    unlabelled = [("b", model, 10, 0, 0, 0, 0) for model in ("forest", "knn", "logreg")]
    check(
        audits.audit_saved_output,
        "run model n_unjudged tp fp fn tn",
        labelled + unlabelled,
    )


def test_output_run_check(check):
    expected = [("a", 2, 4, 1, 3, 2, 2, False), ("b", 1, 10, 0, 10, 1, 1, True)]
    check(
        deliveries.output_run_check,
        "run n_files n_lines n_broken n_texts n_stamps n_patterns stuck",
        expected,
    )


def test_apply_threshold_and_attach_labels(check):
    preds = [
        (1, "x", 1),
        (1, "y", 1),
        (1, "z", 0),
        *((item, setting, 0) for item in (2, 3, 4) for setting in "xy"),
    ]
    check(
        thresholds.apply_threshold,
        "item_id setting prediction",
        [*preds, (5, "x", None), (6, "x", 1)],
    )
    check(
        thresholds.attach_labels,
        "item_id setting label",
        [(item, cfg, int(item < 3)) for item, cfg, _ in preds],
    )


def test_tuning_report_selects_first_setting_on_tie(check):
    expected = [
        ("x", 4, 2, 0.75, 0.5, 1.0, True),
        ("y", 4, 2, 0.75, 0.5, 1.0, False),
        ("z", 1, 0, *LEAF[:3], False),
    ]
    check(
        thresholds.tuning_report,
        "setting n_pairs n_folds mean_roc_area min_roc_area max_roc_area is_best",
        expected,
    )


def test_threshold_cross_fold_excludes_held_out_fold_from_tuning(check):
    expected = [
        (setting, *row)
        for setting in "xy"
        for row in [(0, 0.5, 1, 0, 0, 1, 1.0), (1, 0.9, 0, 0, 1, 1, None)]
    ]
    check(
        thresholds.threshold_cross_fold,
        "setting fold threshold tp fp fn tn f1",
        expected,
    )


def test_predict_tuned_threshold(check):
    forest = [
        ("forest", line_id, 0.2, int(line_id == 2), False) for line_id in (1, 2, 3, 4)
    ]
    logreg = [
        ("logreg", line_id, 0.5, int(line_id == 1), False) for line_id in (1, 2, 3, 4)
    ]
    check(
        scoring.predict_tuned_threshold,
        "model line_id threshold prediction changed",
        forest + logreg,
    )


def test_worst_errors_breaks_ties_by_id(check):
    expected = [
        ("forest", 1, 1, 1, 0.2),
        ("logreg", 0, 1, 4, 0.9),
        ("logreg", 1, 1, 5, 0.5),
    ]
    check(scoring.worst_errors, "model label error_rank item_id score", expected, n=1)


def test_metrics_by_flags(check):
    expected = [
        ("forest", 0, 0, 0, 0, 0, 1, 2),
        ("forest", 0, 0, 1, 0, 0, 1, 0),
        ("forest", 0, 1, 0, 0, 0, 0, 1),
        ("forest", 1, 0, 0, 1, 0, 0, 0),
        ("logreg", 0, 0, 0, 0, 2, 1, 0),
        ("logreg", 0, 0, 1, 1, 0, 0, 0),
        ("logreg", 0, 1, 0, 0, 0, 0, 1),
        ("logreg", 1, 0, 0, 1, 0, 0, 0),
    ]
    check(
        scoring.metrics_by_flags,
        f"model {' '.join(scoring.FLAGS)} tp fp fn tn",
        expected,
    )


def test_top_mentions_deduplicates_per_line_and_breaks_ties_by_handle(check):
    expected = [
        (EVE.date(), 1, "ann", 2, 2, 0.5, 0.5),
        (EVE.date(), 2, "bob", 1, 1, 0.0, 1.0),
    ]
    columns = "day handle_rank handle n_lines n_texts share_logreg share_forest"
    check(scoring.top_mentions_by_day, columns, expected, n=2)


def test_vocabulary_counts_coverage_and_unknown_words(check):
    counts = [("good", 6, 5, 2, 2, 0.5), ("zork", 2, 1, 0, 0, None)]
    columns = "word n_occurrences n_tweets n_positive n_negative positive_share"
    check(vocabulary.vocabulary_counts, columns, counts, min_count=2)
    days = [
        (date(2025, 12, 31), 3, 4, 3, 0.75, 1, 0),
        (date(2026, 1, 1), 1, 3, 0, 0.0, 0, 1),
    ]
    check(
        vocabulary.vocabulary_coverage,
        "day n_lines n_tokens n_known coverage n_without_tokens n_all_unknown",
        days,
    )
    unknown = [("blip", 2, 1, 0, False), ("zork", 2, 2, 2, True)]
    check(
        vocabulary.unknown_words,
        "word n_feed n_lines n_corpus learnable",
        unknown,
        min_count=2,
    )


def test_corpus_profile(check):
    expected = [
        (0, 3, 3 / 7, 0, 1.0, 1, 0.0),
        (1, 3, 3 / 7, 1, 4 / 3, 2, 1 / 3),
        (None, 1, 1 / 7, 0, 3.0, 3, 0.0),
    ]
    columns = f"label n_rows share n_without_tokens mean_tokens max_tokens {scoring.FLAGS[2]}_rate"
    check(corpus.corpus_profile, columns, expected)
