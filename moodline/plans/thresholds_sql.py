"""DuckDB reference queries for the ``thresholds`` jobs."""

from moodline.plans.shared_sql import (
    QUALITY_METRICS,
    curve_areas,
    best_bucket,
    f1_buckets,
    threshold_curve,
)

# Check for NaN explicitly: Parquet statistics exclude it, and DuckDB skips range filters that the statistics satisfy.
VALID_PAIRS = "SELECT * FROM score_pairs WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND label IN (0, 1)"

ROUND_THRESHOLD = f"""
    SELECT model, round_even(score * 100, 0) / 100 AS threshold, count(*) AS n_pairs,
           count(*) FILTER (label = 1) AS n_positive
    FROM ({VALID_PAIRS}) GROUP BY 1, 2"""

PRECISION_RECALL_F1 = f"""
    WITH tried AS (SELECT *, unnest([0.3, 0.4, 0.5, 0.6]::DOUBLE[]) AS threshold FROM ({VALID_PAIRS}))
    SELECT model, threshold, {QUALITY_METRICS}
    FROM (SELECT *, CAST(score > threshold AS INT) AS prediction FROM tried) GROUP BY model, threshold"""

F1_BY_THRESHOLD = threshold_curve(VALID_PAIRS, "model")
F1_BUCKETED = f1_buckets(VALID_PAIRS, "model")
BEST_THRESHOLD = best_bucket(VALID_PAIRS, "model")

EVALUATE_HOLDOUT = f"""
    SELECT model, threshold, mean_f1 AS curve_f1, {QUALITY_METRICS}
    FROM (SELECT *, CAST(score > threshold AS INT) AS prediction
          FROM ({VALID_PAIRS}) JOIN ({BEST_THRESHOLD}) USING (model))
    GROUP BY model, threshold, mean_f1"""

AREA_UNDER_PR = f"SELECT model, n_pairs, n_positive, pr_area FROM ({curve_areas(VALID_PAIRS, 'model')})"
AREA_UNDER_ROC = f"SELECT model, n_positive, n_negative, roc_area FROM ({curve_areas(VALID_PAIRS, 'model')})"

POSITIVE_PROBABILITY = """
    SELECT DISTINCT item_id, model, setting, fold,
           if(len(probability) = 2 AND p BETWEEN 0 AND 1 AND NOT isnan(p), p, NULL) AS score
    FROM (SELECT *, probability[2] AS p FROM fold_predictions)"""

APPLY_THRESHOLD = (
    f"SELECT *, CAST(score > 0.5 AS INT) AS prediction FROM ({POSITIVE_PROBABILITY})"
)

ATTACH_LABELS = f"""
    SELECT item_id, model, setting, fold, score, sentiment AS label
    FROM ({POSITIVE_PROBABILITY}) JOIN labelled_tweets USING (item_id)
    WHERE score IS NOT NULL AND sentiment IN (0, 1)"""

TUNING_REPORT = f"""
    WITH settings AS (
        SELECT model, setting, CAST(sum(n_pairs) AS BIGINT) AS n_pairs, CAST(count(roc_area) AS INT) AS n_folds,
               avg(roc_area) AS mean_roc_area, min(roc_area) AS min_roc_area, max(roc_area) AS max_roc_area
        FROM ({curve_areas(ATTACH_LABELS, "model, setting, fold")}) GROUP BY model, setting)
    SELECT *, mean_roc_area IS NOT NULL AND row_number() OVER ranking = 1 AS is_best FROM settings
    WINDOW ranking AS (PARTITION BY model ORDER BY round(mean_roc_area, 9) DESC NULLS LAST, setting)"""

_OTHER_FOLDS = """
    SELECT model, setting, own.fold, score, label
    FROM (SELECT DISTINCT model, setting, fold FROM pairs) own JOIN pairs USING (model, setting)
    WHERE pairs.fold <> own.fold"""

THRESHOLD_CROSS_FOLD = f"""
    WITH pairs AS MATERIALIZED ({ATTACH_LABELS})
    SELECT model, setting, fold, threshold, {QUALITY_METRICS}
    FROM (SELECT *, CAST(score > threshold AS INT) AS prediction
          FROM pairs JOIN ({best_bucket(_OTHER_FOLDS, "model, setting, fold")}) USING (model, setting, fold))
    GROUP BY model, setting, fold, threshold"""
