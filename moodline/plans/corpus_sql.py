"""DuckDB reference queries for ``corpus``."""

from string import ascii_lowercase

from moodline.plans.shared_sql import TWEETS, cleaned

_CLEANED = cleaned(TWEETS)
_REPEATED_LETTER_PATTERN = "|".join(f"{letter}{{3,}}" for letter in ascii_lowercase)

CLEAN_CORPUS = f"SELECT item_id, label, joined AS tokens, alias, repetition, exclamation FROM ({_CLEANED})"

PROJECT_TOKEN_TABLE = f"SELECT * RENAME (item_id AS id) FROM ({CLEAN_CORPUS})"

CLEANED_TEXT = f"""
    SELECT item_id, cleaned, coalesce(array_to_string(words, ' '), '') AS words, CAST(len(words) AS INT) AS n_words
    FROM ({_CLEANED})"""

CLEANING_REPORT = f"""
    WITH removed AS (
        SELECT unnest(['entities', 'links', 'mentions', 'repeats', 'stop_words']) AS step,
               unnest([
                   regexp_extract_all(raw, '&(lt)?(gt)?(amp)?(quot)?;'),
                   regexp_extract_all(without_entities, 'https?:[/.,!?a-zA-Z0-9]*'),
                   regexp_extract_all(without_links, '@[a-zA-Z0-9_-]*'),
                   [letters[2:] FOR letters IN regexp_extract_all(without_mentions, '{_REPEATED_LETTER_PATTERN}')],
                   [w FOR w IN words IF NOT list_contains(tokens, w)]]) AS pieces
        FROM ({_CLEANED}))
    SELECT step, count(*) FILTER (len(pieces) > 0) AS n_rows, CAST(sum(len(pieces)) AS BIGINT) AS n_matches,
           CAST(coalesce(sum(length(array_to_string(pieces, ''))), 0) AS BIGINT) AS n_chars
    FROM removed GROUP BY step"""

PREVIEW_ROWS = f"""
    SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) AS INT) AS row_no, label, text, joined AS tokens,
           alias, repetition, exclamation
    FROM ({_CLEANED}) QUALIFY row_no <= 20"""

CORPUS_PROFILE = f"""
    SELECT label, count(*) AS n_rows, count(*) / (SELECT count(*) FROM labelled_tweets) AS share,
           count(*) FILTER (joined = '') AS n_without_tokens, avg(len(tokens)) AS mean_tokens,
           CAST(max(len(tokens)) AS INT) AS max_tokens, avg(alias) AS alias_rate, avg(repetition) AS repetition_rate,
           avg(exclamation) AS exclamation_rate
    FROM ({_CLEANED}) GROUP BY label"""
