"""DuckDB reference queries for ``neighbours``, using exact brute-force search."""

from moodline.plans.shared_sql import (
    IS_NONZERO_VECTOR,
    JUDGED,
    LABELLED,
    QUALITY_METRICS,
    SHEET_TEXTS,
    MISSING_COUNT,
    by_model,
    embedded,
    ranked_neighbours,
    scored,
    with_knn_votes,
)

_TEXTS = "SELECT DISTINCT text FROM audited_tweets WHERE text IS NOT NULL"

KNN_TOPK = ranked_neighbours(_TEXTS, 10)

SIMILARITY_JOIN = f"""
    SELECT text, neighbour_id AS item_id, label, similarity
    FROM ({_TEXTS}) LEFT JOIN ({ranked_neighbours(_TEXTS, 1)}) USING (text)"""

KNN_CLASSIFY = f"SELECT text, n_neighbours, n_positive, pred_knn AS prediction FROM ({with_knn_votes(_TEXTS)})"

KNN_VOTE = f"""
    SELECT n_neighbours, n_positive, pred_knn AS prediction, count(*) AS n_rows,
           count(*) FILTER (pred_knn = label) AS n_right
    FROM ({with_knn_votes(JUDGED)}) GROUP BY n_neighbours, n_positive, pred_knn"""

KNN_BACKFILL = f"SELECT file_name, line_no, text, pred_knn AS prediction FROM ({with_knn_votes(SHEET_TEXTS)})"

KNN_LEGACY_RANKING = f"""
    WITH legacy AS (
        SELECT text, sum(label) AS n FROM ({ranked_neighbours(_TEXTS, 10, "abs(similarity)")}) GROUP BY text)
    SELECT text, CAST(coalesce(n, 0) AS INT) AS legacy_positive, CAST(n >= 5 AS INT) AS pred_legacy,
           prediction AS pred_nearest, coalesce(pred_legacy <> pred_nearest, false) AS changed
    FROM ({KNN_CLASSIFY}) LEFT JOIN legacy USING (text)"""

KNN_K_SWEEP = f"""
    WITH sizes AS (SELECT unnest([1, 3, 5, 10, 20, 50]) AS k),
    votes AS (
        SELECT text, k, CAST(avg(label) >= 0.5 AS INT) AS prediction
        FROM ({ranked_neighbours(_TEXTS, 50)}) JOIN sizes ON neighbour_rank <= k GROUP BY text, k)
    SELECT k, {MISSING_COUNT} AS n_missing, {QUALITY_METRICS}
    FROM (SELECT * FROM ({JUDGED}), sizes) LEFT JOIN votes USING (text, k) GROUP BY k"""

COMPARE_THREE_MODELS = f"""
    SELECT model, {MISSING_COUNT} AS n_missing, {QUALITY_METRICS}
    FROM ({by_model(with_knn_votes(scored(JUDGED)), "logreg", "forest", "knn")}) GROUP BY model"""

KNN_CLASSIFY_VECTORS = f"""
    WITH sound AS MATERIALIZED (
        SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS features FROM embeddings
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
    usable AS (SELECT * FROM sound WHERE {IS_NONZERO_VECTOR}),
    closest AS (
        SELECT one.vec_id, other.label, round(list_cosine_similarity(one.features, other.features), 9) AS similarity
        FROM usable one JOIN usable other ON one.vec_id <> other.vec_id AND other.label IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY one.vec_id ORDER BY similarity DESC, other.vec_id) <= 10),
    winners AS (
        SELECT vec_id, label AS prediction, count(*) AS votes, sum(count(*)) OVER (PARTITION BY vec_id) AS found
        FROM closest GROUP BY vec_id, label
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY count(*) DESC, label DESC) = 1)
    SELECT vec_id, label, CAST(coalesce(found, 0) AS INT) AS n_neighbours, CAST(coalesce(votes, 0) AS INT) AS n_votes,
           prediction
    FROM embeddings LEFT JOIN winners USING (vec_id)"""

NEAREST_WORDS = f"""
    WITH usable AS (FROM (SELECT word, CAST(vector AS DOUBLE[]) AS features FROM word_vectors) WHERE {IS_NONZERO_VECTOR}),
    closest AS (
        SELECT one.word, min((-round(list_cosine_similarity(one.features, other.features), 9), other.word), 10) AS best
        FROM usable one JOIN usable other ON one.word <> other.word GROUP BY one.word)
    SELECT word, CAST(place AS INT) AS neighbour_rank, pair[2] AS neighbour, -pair[1] AS similarity
    FROM (SELECT word, generate_subscripts(best, 1) AS place, unnest(best) AS pair FROM closest)"""

COSINE_SIMILARITY = f"""
    WITH tweets AS MATERIALIZED ({embedded(LABELLED)}),
    centres AS (
        SELECT label, [{", ".join(f"avg(features[{feature}])" for feature in range(1, 31))}] AS centre
        FROM tweets GROUP BY label)
    SELECT item_id, label, if({IS_NONZERO_VECTOR}, list_cosine_similarity(features, centre), NULL) AS similarity
    FROM tweets JOIN centres USING (label)"""
