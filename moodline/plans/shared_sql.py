"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These reference queries favour readability over performance, using brute force where it is simpler, and share no code
with the Spark jobs. They are intended for small datasets only. Each function wraps its input in a new query.
"""

from functools import reduce
from string import ascii_lowercase

TWEETS = "SELECT item_id, sentiment AS label, text FROM labelled_tweets"
LABELLED = f"{TWEETS} WHERE sentiment IN (0, 1)"
JUDGED = (
    "SELECT text, true_label AS label FROM audited_tweets WHERE true_label IN (0, 1)"
)
FEED = """
    SELECT line_id, received_at, posted_at, value AS text, CAST(timezone('UTC', received_at) AS DATE) AS day
    FROM tweet_stream WHERE value <> ''"""
HAND_LABELS = f"""
    SELECT text, CAST(avg(label) > 0.5 AS INT) AS label FROM ({JUDGED})
    WHERE text IS NOT NULL GROUP BY text HAVING avg(label) <> 0.5"""

SCORED_AT = "strftime(timezone('UTC', received_at), '%m-%d--%H_%M_%S')"
IS_NONZERO_VECTOR = "list_dot_product(features, features) > 0"

CONFUSION_AGGREGATES = """
    count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn, count(*) FILTER (prediction = 0 AND label = 0) AS tn"""
QUALITY_METRICS = f"""{CONFUSION_AGGREGATES},
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    if(tp > 0, 2 * "precision" * recall / ("precision" + recall), NULL) AS f1"""
MISSING_COUNT = "count(*) FILTER (prediction IS NULL OR label IS NULL)"

# DuckDB regex patterns do not support backreferences, so repeats are collapsed separately for each letter.
_REPEATS_COLLAPSED = reduce(
    lambda sql, c: f"regexp_replace({sql}, '{c}{{3,}}', '{c}', 'g')",
    ascii_lowercase,
    "without_mentions",
)


def cleaned(texts_sql: str) -> str:
    """Add the output of each cleaning step, ``words``, ``tokens``, ``joined`` tokens, ``handles`` and flag columns."""
    return f"""
    WITH one AS (
        SELECT *, coalesce(text, '') AS raw,
               regexp_replace(coalesce(text, ''), '&(lt)?(gt)?(amp)?(quot)?;', '', 'g') AS without_entities
        FROM ({texts_sql})),
    two AS (SELECT *, regexp_replace(without_entities, 'https?:[/.,!?a-zA-Z0-9]*', '', 'g') AS without_links FROM one),
    three AS (SELECT *, regexp_replace(without_links, '@[a-zA-Z0-9_-]*', '', 'g') AS without_mentions FROM two),
    four AS (SELECT *, {_REPEATS_COLLAPSED} AS cleaned FROM three),
    five AS (
        SELECT *, regexp_extract_all(lower(replace(cleaned, chr(304), 'i' || chr(775))), '[a-z0-9_]+') AS words,
               (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
        FROM four),
    six AS (
        SELECT * EXCLUDE (stop_list), list_filter(words, lambda w: NOT list_contains(stop_list, w)) AS tokens
        FROM five)
    SELECT *, coalesce(array_to_string(tokens, ' '), '') AS joined,
           CAST(contains(without_links, '@') AS INT) AS alias,
           CAST(cleaned <> without_mentions AS INT) AS repetition,
           CAST(contains(cleaned, '!') AS INT) AS exclamation,
           list_distinct([lower(h) FOR h IN regexp_extract_all(without_links, '@([a-zA-Z0-9_-]+)', 1)]) AS handles
    FROM six"""


def embedded(texts_sql: str) -> str:
    """Clean each text and add its mean word vector as ``features``."""
    mean_exprs = ", ".join(
        f"sum(CAST(vector[{feature_no}] AS DOUBLE)) / len(tokens)"
        for feature_no in range(1, 31)
    )
    return f"""
    WITH texts AS MATERIALIZED ({cleaned(texts_sql)}),
    means AS (
        SELECT tokens, [{mean_exprs}] AS mean
        FROM (SELECT tokens, unnest(tokens) AS word FROM (SELECT DISTINCT tokens FROM texts))
        JOIN word_vectors USING (word) GROUP BY tokens)
    SELECT texts.*, coalesce(mean, [0.0::DOUBLE FOR n IN range(30)]) AS features
    FROM texts LEFT JOIN means USING (tokens)"""


def scored(texts_sql: str) -> str:
    """Embed each text and add scores and predictions from both pretrained classifiers."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({embedded(texts_sql)}),
    vectors AS MATERIALIZED (SELECT row_number() OVER () AS vector_no, * FROM (SELECT DISTINCT features FROM inputs)),
    cells AS MATERIALIZED (
        SELECT vector_no, generate_subscripts(features, 1) AS feature_no, unnest(features) AS x FROM vectors),
    margins AS (
        SELECT vector_no, sum(weight * x) + (SELECT weight FROM logreg_weights WHERE feature_no = 0) AS margin
        FROM cells JOIN logreg_weights USING (feature_no) GROUP BY vector_no),
    tree_nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(nodes, 1) AS place, unnest(nodes, max_depth := 2) FROM forest_trees),
    walk AS (
        SELECT vector_no, tree_id, 1 AS place FROM vectors, forest_trees
        UNION ALL
        SELECT vector_no, tree_id, if(x <= threshold, left_pos, right_pos)
        FROM walk JOIN tree_nodes USING (tree_id, place) LEFT JOIN cells USING (vector_no, feature_no)
        WHERE feature_no IS NOT NULL),
    leaves AS (
        SELECT vector_no, avg(n_positive / (n_negative + n_positive)) AS score_forest
        FROM walk JOIN tree_nodes USING (tree_id, place) WHERE feature_no IS NULL GROUP BY vector_no)
    SELECT inputs.*, 1 / (1 + exp(-margin)) AS score_logreg, score_forest,
           CAST(score_logreg > 0.5 AS INT) AS pred_logreg, CAST(score_forest > 0.5 AS INT) AS pred_forest
    FROM inputs JOIN vectors USING (features) JOIN margins USING (vector_no) JOIN leaves USING (vector_no)"""


def by_model(source_sql: str, *models: str) -> str:
    """Unpivot the ``pred_MODEL`` columns into ``model`` and ``prediction``, one row per input row and model."""
    prediction_cols = ", ".join(f"pred_{model}" for model in models)
    return f"SELECT *, unnest({list(models)}) AS model, unnest([{prediction_cols}]) AS prediction FROM ({source_sql})"


def scored_by_model(texts_sql: str) -> str:
    """Select one row per text and classifier, with ``model``, ``prediction`` and the rounded ``score``."""
    unpivoted_sql = by_model(scored(texts_sql), "logreg", "forest")
    return f"SELECT *, round(if(model = 'logreg', score_logreg, score_forest), 9) AS score FROM ({unpivoted_sql})"


def threshold_curve(pairs_sql: str, group_keys: str) -> str:
    """Compute metrics per group with each distinct score as ``threshold``, predicting 1 at or above it."""
    return f"""
    WITH points AS (
        SELECT DISTINCT {group_keys}, score AS threshold,
               count(*) FILTER (label = 1) OVER reached AS tp, count(*) FILTER (label = 0) OVER reached AS fp,
               count(*) FILTER (label = 1) OVER whole - tp AS fn, count(*) FILTER (label = 0) OVER whole - fp AS tn
        FROM ({pairs_sql})
        WINDOW whole AS (PARTITION BY {group_keys}), reached AS (PARTITION BY {group_keys} ORDER BY score DESC))
    SELECT *, tp / (tp + fp) AS "precision", tp / nullif(tp + fn, 0) AS recall,
           fp / nullif(fp + tn, 0) AS false_positive_rate, 2 * tp / (2 * tp + fp + fn) AS f1
    FROM points"""


def curve_areas(pairs_sql: str, group_keys: str) -> str:
    """Compute class counts, PR AUC and ROC AUC per group, using the trapezoidal rule."""
    return f"""
    WITH strips AS (
        SELECT *, (recall - lag(recall, 1, 0) OVER down)
                  * ("precision" + coalesce(lag("precision") OVER down, "precision")) / 2 AS pr_strip,
               (false_positive_rate - lag(false_positive_rate, 1, 0) OVER down)
                  * (recall + lag(recall, 1, 0) OVER down) / 2 AS roc_strip
        FROM ({threshold_curve(pairs_sql, group_keys)}) WINDOW down AS (PARTITION BY {group_keys} ORDER BY threshold DESC))
    SELECT {group_keys}, max(tp + fp) AS n_pairs, max(tp) AS n_positive, max(fp) AS n_negative,
           sum(pr_strip) AS pr_area, sum(roc_strip) AS roc_area
    FROM strips GROUP BY {group_keys}"""


def f1_buckets(pairs_sql: str, group_keys: str) -> str:
    """Compute mean F1 per group and threshold bucket, rounding to the nearest 0.01 and excluding the zero bucket."""
    return f"""
    SELECT {group_keys}, hundredths / 100 AS threshold, count(*) AS n_scores, avg(f1) AS mean_f1
    FROM (SELECT *, round_even(threshold * 100, 0) AS hundredths FROM ({threshold_curve(pairs_sql, group_keys)}))
    WHERE hundredths > 0 GROUP BY {group_keys}, hundredths"""


def best_bucket(pairs_sql: str, group_keys: str) -> str:
    """Select the threshold bucket with the highest mean F1 in each group."""
    return f"""
    SELECT {group_keys}, threshold, mean_f1 FROM ({f1_buckets(pairs_sql, group_keys)})
    QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY round(mean_f1, 9) DESC, threshold) = 1"""


def ranked_neighbours(texts_sql: str, k: int, order_by: str = "similarity DESC") -> str:
    """Select the top ``k`` labelled tweets for each distinct text using a brute-force cosine similarity search."""
    return f"""
    WITH asked AS (SELECT DISTINCT text, features FROM ({embedded(texts_sql)}) WHERE {IS_NONZERO_VECTOR}),
    known AS (SELECT item_id, label, features FROM ({embedded(LABELLED)}) WHERE {IS_NONZERO_VECTOR}),
    compared AS (
        SELECT text, item_id AS neighbour_id, label,
               round(list_cosine_similarity(asked.features, known.features), 9) AS similarity
        FROM asked, known)
    SELECT text, CAST(row_number() OVER (PARTITION BY text ORDER BY {order_by}, neighbour_id) AS INT) AS neighbour_rank,
           neighbour_id, label, similarity
    FROM compared QUALIFY neighbour_rank <= {k}"""


def with_knn_votes(texts_sql: str) -> str:
    """Add ``n_neighbours``, ``n_positive`` and ``pred_knn`` from the ten nearest labelled tweets."""
    return f"""
    WITH voters AS MATERIALIZED ({texts_sql}),
    votes AS (
        SELECT text, count(*) AS found, sum(label) AS positive
        FROM ({ranked_neighbours("SELECT text FROM voters", 10)}) GROUP BY text)
    SELECT voters.*, CAST(coalesce(found, 0) AS INT) AS n_neighbours, CAST(coalesce(positive, 0) AS INT) AS n_positive,
           CAST(2 * positive >= found AS INT) AS pred_knn
    FROM voters LEFT JOIN votes USING (text)"""


BACKSLASH_FIELD_PATTERN = r'(?:"(?:[^"\\]|\\.)*"|[^",][^,]*|)'
DOUBLED_QUOTE_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",][^,]*|)'


def csv_fields(table: str, field_pattern: str, n_fields: int, has_headers: bool) -> str:
    """Parse the first ``n_fields`` fields of each line into ``f1``, ``f2``, etc.

    ``sound`` is true if their quoting is valid; ``complete`` is true if the line has exactly that many valid fields.
    """
    escape_pattern = (
        r'\\(["\\])' if field_pattern == BACKSLASH_FIELD_PATTERN else '"(")'
    )
    raw_exprs = ", ".join(
        f"regexp_extract(ended, '(?s)^(?:{field_pattern},){{{i}}}({field_pattern}),', 1) AS r{i + 1}"
        for i in range(n_fields)
    )
    value_exprs = ", ".join(
        f"""nullif(if(r{i}[1] = '"', regexp_replace(r{i}[2:-2], '{escape_pattern}', '\\1', 'g'), r{i}), '') AS f{i}"""
        for i in range(1, n_fields + 1)
    )
    return f"""
    WITH records AS (SELECT *, regexp_replace(line, '\\r$', '') || ',' AS ended FROM {table}),
    pieces AS (
        SELECT *, {raw_exprs} FROM records WHERE NOT ({has_headers} AND (line_no = 1 OR regexp_full_match(ended, ' *,'))))
    SELECT file_name, line_no, {value_exprs},
           regexp_full_match(ended, '(?s)(?:{field_pattern},){{{n_fields}}}.*|(?:{field_pattern},)*') AS sound,
           regexp_full_match(ended, '(?s)(?:{field_pattern},){{{n_fields}}}') AS complete
    FROM pieces"""


SHEET_TEXTS = f"""
    SELECT file_name, line_no, f1 AS text, NOT sound AS broken
    FROM ({csv_fields("sheet_lines", DOUBLED_QUOTE_FIELD_PATTERN, 1, has_headers=True)})"""

OUTPUT_LINES = f"""
    SELECT file_name, line_no, split_part(file_name, '/', 1) AS run, f1 AS scored_at, f2 AS text,
           TRY_CAST(f3 AS INT) AS pred_logreg, TRY_CAST(f4 AS INT) AS pred_forest, TRY_CAST(f5 AS INT) AS pred_knn,
           complete AND list_has_all(['0', '1'], [f3, f4, f5]) AS whole
    FROM ({csv_fields("output_lines", BACKSLASH_FIELD_PATTERN, 5, has_headers=False)})"""
