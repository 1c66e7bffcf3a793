"""DuckDB reference queries for the ``scoring`` jobs."""

from moodline.plans.shared_sql import (
    FEED,
    LABELLED,
    QUALITY_METRICS,
    TWEETS,
    curve_areas,
    best_bucket,
    embedded,
    scored,
    scored_by_model,
)

EMBED_DOCUMENTS = f"""
    SELECT item_id, CAST(generate_subscripts(features, 1) AS INT) AS feature_no, unnest(features) AS value
    FROM ({embedded(TWEETS)})"""

PREDICT_SENTIMENT = f"SELECT line_id, score_logreg, score_forest, pred_logreg, pred_forest FROM ({scored(FEED)})"

EVALUATE_STORED_MODELS = f"""
    WITH pairs AS MATERIALIZED (SELECT model, score, label FROM ({scored_by_model(LABELLED)}))
    SELECT model, threshold, {QUALITY_METRICS}, pr_area
    FROM (SELECT *, CAST(score > threshold AS INT) AS prediction
          FROM pairs JOIN ({best_bucket("FROM pairs", "model")}) USING (model))
    JOIN ({curve_areas("FROM pairs", "model")}) USING (model)
    GROUP BY model, threshold, pr_area"""

PREDICT_TUNED_THRESHOLD = f"""
    WITH cut AS (
        SELECT line_id, model, coalesce(threshold, 0.5) AS threshold, score
        FROM ({scored_by_model(FEED)}) LEFT JOIN ({EVALUATE_STORED_MODELS}) USING (model))
    SELECT *, CAST(score > threshold AS INT) AS prediction, (score > threshold) <> (score > 0.5) AS changed FROM cut"""

METRICS_BY_FLAGS = f"""
    SELECT model, alias, repetition, exclamation, {QUALITY_METRICS}
    FROM ({scored_by_model(LABELLED)}) GROUP BY model, alias, repetition, exclamation"""

WORST_ERRORS = f"""
    SELECT model, label, CAST(row_number() OVER worst AS INT) AS error_rank, item_id, text, score
    FROM ({scored_by_model(LABELLED)}) WHERE prediction <> label
    WINDOW worst AS (PARTITION BY model, label ORDER BY (2 * label - 1) * score, item_id)
    QUALIFY error_rank <= 100"""

TOP_MENTIONS_BY_DAY = f"""
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, handle) AS INT) AS handle_rank,
           handle, count(*) AS n_lines, count(DISTINCT text) AS n_texts,
           avg(pred_logreg) AS share_logreg, avg(pred_forest) AS share_forest
    FROM (SELECT *, unnest(handles) AS handle FROM ({scored(FEED)}))
    GROUP BY day, handle QUALIFY handle_rank <= 10"""
