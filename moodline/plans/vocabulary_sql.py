"""DuckDB reference queries for the ``vocabulary`` jobs, including exact counts for validating their estimates."""

from moodline.plans.shared_sql import FEED, TWEETS, cleaned, scored

_CORPUS_WORDS = (
    f"SELECT item_id, label, unnest(tokens) AS word FROM ({cleaned(TWEETS)})"
)
_FEED_WORDS = f"SELECT line_id, day, unnest(tokens) AS word FROM ({cleaned(FEED)})"

VOCABULARY_COUNTS = f"""
    SELECT word, count(*) AS n_occurrences, count(DISTINCT item_id) AS n_tweets,
           count(DISTINCT item_id) FILTER (label = 1) AS n_positive,
           count(DISTINCT item_id) FILTER (label = 0) AS n_negative,
           n_positive / nullif(n_positive + n_negative, 0) AS positive_share
    FROM ({_CORPUS_WORDS}) GROUP BY word HAVING count(*) >= 10"""

VOCABULARY_COVERAGE = f"""
    WITH known AS (SELECT line_id, count(*) AS n FROM ({_FEED_WORDS}) JOIN word_vectors USING (word) GROUP BY line_id)
    SELECT day, count(*) AS n_lines, CAST(sum(len(tokens)) AS BIGINT) AS n_tokens,
           CAST(coalesce(sum(n), 0) AS BIGINT) AS n_known, n_known / nullif(n_tokens, 0) AS coverage,
           count(*) FILTER (joined = '') AS n_without_tokens,
           count(*) FILTER (joined <> '' AND n IS NULL) AS n_all_unknown
    FROM ({cleaned(FEED)}) LEFT JOIN known USING (line_id) GROUP BY day"""

UNKNOWN_WORDS = f"""
    WITH in_corpus AS (SELECT word, count(*) AS n FROM ({_CORPUS_WORDS}) GROUP BY word)
    SELECT word, count(*) AS n_feed, count(DISTINCT line_id) AS n_lines, coalesce(n, 0) AS n_corpus,
           coalesce(n, 0) >= 10 AS learnable
    FROM ({_FEED_WORDS}) LEFT JOIN in_corpus USING (word)
    WHERE word NOT IN (SELECT word FROM word_vectors) GROUP BY word, n HAVING count(*) >= 10"""

EXACT_VOCABULARY_SIZE = f"""
    WITH seen AS MATERIALIZED ({_FEED_WORDS})
    SELECT day, (SELECT count(*) FROM seen WHERE seen.day = days.day) AS n_tokens,
           (SELECT count(DISTINCT word) FROM seen WHERE seen.day = days.day) AS n_words,
           (SELECT count(DISTINCT word) FROM seen WHERE seen.day <= days.day) AS n_words_so_far
    FROM (SELECT DISTINCT day FROM ({FEED})) days"""

EXACT_WORD_COUNTS = f"""
    SELECT pred_logreg AS prediction, word, count(*) AS n
    FROM (SELECT pred_logreg, unnest(tokens) AS word FROM ({scored(FEED)})) GROUP BY pred_logreg, word"""
