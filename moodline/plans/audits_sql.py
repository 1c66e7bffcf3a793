"""DuckDB reference queries for ``audits``."""

from moodline.plans.shared_sql import (
    DOUBLED_QUOTE_FIELD_PATTERN,
    HAND_LABELS,
    CONFUSION_AGGREGATES,
    OUTPUT_LINES,
    QUALITY_METRICS,
    MISSING_COUNT,
    by_model,
    csv_fields,
)

_MODELS = ("logreg", "forest", "knn")
_CLASS_COLUMNS = ("pred_logreg", "pred_forest", "pred_knn", "true_label")

_PARSED_CLASS_COLUMNS = ", ".join(
    f"CASE f{field_no} WHEN '0' THEN 0 WHEN '1' THEN 1 END AS {name}"
    for field_no, name in enumerate(_CLASS_COLUMNS, 2)
)
_JUDGED_LINES = f"""
    SELECT {_PARSED_CLASS_COLUMNS}, true_label AS label FROM ({csv_fields("sheet_lines", DOUBLED_QUOTE_FIELD_PATTERN, 5, has_headers=True)})
    WHERE sound AND f5 IN ('0', '1')"""

_VALIDATED_CLASS_COLUMNS = ", ".join(
    f"if({name} IN (0, 1), {name}, NULL) AS {name}" for name in _CLASS_COLUMNS
)
_AUDITED = f"SELECT *, true_label AS label FROM (SELECT text, {_VALIDATED_CLASS_COLUMNS} FROM audited_tweets)"

COMPARE_MODELS = f"""
    SELECT model, {MISSING_COUNT} AS n_missing, {QUALITY_METRICS} FROM ({by_model(_JUDGED_LINES, *_MODELS)}) GROUP BY model"""

CONFUSION_COUNTS = f"""
    SELECT model, {MISSING_COUNT} AS n_missing, {CONFUSION_AGGREGATES}
    FROM ({by_model(_AUDITED, *_MODELS)}) WHERE label IS NOT NULL GROUP BY model"""

AUDIT_TALLY = f"""
    SELECT pred_logreg, pred_forest, pred_knn, true_label, count(*) AS n_rows, count(DISTINCT text) AS n_texts,
           count(*) / (SELECT count(*) FROM audited_tweets) AS share
    FROM ({_AUDITED}) GROUP BY pred_logreg, pred_forest, pred_knn, true_label"""

_WITH_BASELINES = f"""
    SELECT *, CAST(pred_logreg + pred_forest + pred_knn >= 2 AS INT) AS pred_majority, 1 AS pred_always_positive
    FROM ({_AUDITED}) WHERE pred_logreg + pred_forest + pred_knn + label IS NOT NULL"""

AUDIT_MAJORITY_BASELINE = f"""
    WITH figures AS (
        SELECT model, {QUALITY_METRICS}, avg(CAST(prediction = label AS INT)) AS accuracy
        FROM ({by_model(_WITH_BASELINES, *_MODELS, "majority", "always_positive")}) GROUP BY model)
    SELECT *, tp + tn > (SELECT tp + tn FROM figures WHERE model = 'always_positive') AS beats_baseline FROM figures"""

_LABELLED_OUTPUT = (
    f"SELECT * FROM ({OUTPUT_LINES}) LEFT JOIN ({HAND_LABELS}) USING (text) WHERE whole"
)

AUDIT_SAVED_OUTPUT = f"""
    SELECT run, model, {MISSING_COUNT} AS n_unjudged, {QUALITY_METRICS}
    FROM ({by_model(_LABELLED_OUTPUT, *_MODELS)}) GROUP BY run, model"""
