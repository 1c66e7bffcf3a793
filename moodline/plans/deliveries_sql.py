"""DuckDB reference queries for ``deliveries``."""

from moodline.plans.shared_sql import (
    BACKSLASH_FIELD_PATTERN,
    OUTPUT_LINES,
    SHEET_TEXTS,
    cleaned,
    csv_fields,
    scored,
)

SCAN_LABELLED_CSV = f"""
    WITH checked AS (
        SELECT *, CASE WHEN NOT sound THEN 'bad_quoting'
                       WHEN TRY_CAST(f1 AS BIGINT) IS NULL OR NOT regexp_full_match(f1, '[+-]?[0-9]+') THEN 'bad_id'
                       WHEN f2 IS NULL OR f2 NOT IN ('0', '1') THEN 'bad_label'
                       ELSE 'ok' END AS status
        FROM ({csv_fields("corpus_lines", BACKSLASH_FIELD_PATTERN, 3, has_headers=True)}))
    SELECT file_name, line_no, status, if(status = 'ok', TRY_CAST(f1 AS BIGINT), NULL) AS id,
           if(status = 'ok', TRY_CAST(f2 AS INT), NULL) AS label, if(status = 'ok', f3, NULL) AS text
    FROM checked"""

SCAN_TEXT_CSV = SHEET_TEXTS

CLEAN_UNLABELLED = f"""
    SELECT file_name, line_no, joined AS tokens, alias, repetition, exclamation FROM ({cleaned(SHEET_TEXTS)})"""

INGEST_LABELLED_CSV = f"""
    SELECT id, label, joined AS tokens, alias, repetition, exclamation
    FROM ({cleaned(SCAN_LABELLED_CSV)}) WHERE status = 'ok'"""

COMPACT_OUTPUT = f"SELECT scored_at, text, pred_logreg, pred_forest, pred_knn FROM ({OUTPUT_LINES}) WHERE whole"

OUTPUT_RUN_CHECK = f"""
    SELECT run, count(DISTINCT file_name) AS n_files, count(*) AS n_lines, count(*) FILTER (NOT whole) AS n_broken,
           count(DISTINCT text) FILTER (whole) AS n_texts, count(DISTINCT scored_at) FILTER (whole) AS n_stamps,
           CAST(count(DISTINCT pred_logreg || '' || pred_forest || pred_knn) FILTER (whole) AS INT) AS n_patterns,
           n_texts >= 10 AND n_patterns = 1 AS stuck
    FROM ({OUTPUT_LINES}) GROUP BY run"""

_SAVED_OUTPUT = f"SELECT * RENAME (pred_logreg AS old_logreg, pred_forest AS old_forest) FROM ({OUTPUT_LINES}) WHERE whole"

RESCORE_SAVED_OUTPUT = f"""
    SELECT file_name, line_no, scored_at, text, pred_logreg, pred_forest, pred_knn,
           pred_logreg IS DISTINCT FROM old_logreg OR pred_forest IS DISTINCT FROM old_forest AS changed
    FROM ({scored(_SAVED_OUTPUT)})"""
