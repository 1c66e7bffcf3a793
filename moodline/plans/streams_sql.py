"""DuckDB reference queries for the output of the ``streams`` jobs after the feed is fully consumed."""

from moodline.plans.shared_sql import (
    FEED,
    HAND_LABELS,
    QUALITY_METRICS,
    SCORED_AT,
    MISSING_COUNT,
    cleaned,
    scored,
    scored_by_model,
    with_knn_votes,
)

STREAM_CSV_SINK = f"SELECT text FROM ({FEED})"

STREAM_CLEAN_TOKENS = f"""
    SELECT line_id, received_at, joined AS tokens, alias, repetition, exclamation FROM ({cleaned(FEED)})"""

STREAM_SCORE = f"SELECT {SCORED_AT} AS scored_at, text, pred_logreg, pred_forest, pred_knn FROM ({with_knn_votes(scored(FEED))})"

STREAM_HOURLY_SENTIMENT = f"""
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', coalesce(posted_at, received_at)))) AS hour_start,
           count(*) AS n_lines, count(*) FILTER (pred_logreg = 1) AS n_positive_logreg,
           count(*) FILTER (pred_forest = 1) AS n_positive_forest,
           count(*) FILTER (pred_logreg <> pred_forest) AS n_disagree
    FROM ({scored(FEED)}) WHERE received_at <= coalesce(posted_at, received_at) + INTERVAL 10 MINUTES GROUP BY 1"""

STREAM_RUNNING_AUDIT = f"""
    SELECT day, model, {MISSING_COUNT} AS n_unjudged, {QUALITY_METRICS}
    FROM ({scored_by_model(FEED)}) LEFT JOIN ({HAND_LABELS}) USING (text) GROUP BY day, model"""
