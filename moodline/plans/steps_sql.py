"""DuckDB reference queries for the ``steps`` jobs."""

from moodline.plans.shared_sql import FEED, SCORED_AT, TWEETS, cleaned

_CLEANED = cleaned(TWEETS)

STRIP_ENTITIES = f"SELECT item_id, without_entities AS text FROM ({_CLEANED})"
STRIP_URLS = f"SELECT item_id, without_links AS text FROM ({_CLEANED})"
STRIP_MENTIONS = f"SELECT item_id, without_mentions AS text, alias FROM ({_CLEANED})"
COLLAPSE_REPEATS = f"SELECT item_id, cleaned AS text, repetition FROM ({_CLEANED})"
FLAG_EXCLAMATION = f"SELECT item_id, exclamation FROM ({_CLEANED})"

TOKENIZE = f"""
    SELECT item_id, CAST(generate_subscripts(words, 1) AS INT) AS word_no, unnest(words) AS word FROM ({_CLEANED})"""

REMOVE_STOPWORDS = f"""
    SELECT item_id, joined AS tokens, CAST(len(words) - len(c.tokens) AS INT) AS n_removed FROM ({_CLEANED}) c"""

FILTER_NONEMPTY = f"SELECT line_id, text FROM ({FEED})"
FORMAT_SCORED_AT = f"SELECT line_id, {SCORED_AT} AS scored_at FROM tweet_stream"
