"""Expressions for cleaning and tokenising tweets."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning patterns, in the order they are applied. All four are case-sensitive.
# Stored models were trained on text cleaned with exactly these patterns.
ENTITY_PATTERN = r"&(lt)?(gt)?(amp)?(quot)?;"
URL_PATTERN = r"https?:[/.,!?a-zA-Z0-9]*"
MENTION_PATTERN = r"@[a-zA-Z0-9_-]*"
REPEATED_LETTER_PATTERN = r"([a-z])\1{2,}"

HANDLE_PATTERN = r"@([a-zA-Z0-9_-]+)"

# The only non-ASCII characters whose lower-case form contains an ASCII letter.
_LOWER_CASE_INTO_ASCII = {
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i\N{COMBINING DOT ABOVE}",
    "\N{KELVIN SIGN}": "k",
}


def has_text(text: Column) -> Column:
    """Return true unless the text is null or empty. Whitespace counts as text."""
    return text.isNotNull() & (text != "")


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def _remove_pattern(text: Column, pattern: str, prefix: str) -> Column:
    """Remove regex matches. Checks for ``prefix`` first, since that is much cheaper and most texts lack it."""
    return F.when(text.contains(prefix), F.regexp_replace(text, pattern, "")).otherwise(
        text
    )


def strip_entities(text: Column) -> Column:
    """Remove the four common HTML entities without decoding them. HTML tags are preserved."""
    return _remove_pattern(text, ENTITY_PATTERN, "&")


def strip_links(text: Column) -> Column:
    """Remove lower-case http and https URLs, up to the first unmatched character such as ``-``, ``_`` or ``=``."""
    return _remove_pattern(text, URL_PATTERN, "http")


def strip_mentions(text: Column) -> Column:
    """Remove every ``@`` and the handle that follows it."""
    return _remove_pattern(text, MENTION_PATTERN, "@")


def shrink_repeats(text: Column) -> Column:
    """Collapse runs of three or more identical lower-case letters to one, so ``goood`` becomes ``god``."""
    return F.regexp_replace(text, REPEATED_LETTER_PATTERN, "$1")


def null_to_empty(before: Column, after: Column) -> Column:
    """Return 1 if a cleaning step matched, else 0. Every match shortens the text, so no second search is needed."""
    return (F.octet_length(after) < F.octet_length(before)).cast("int")


def has_exclamation(text: Column) -> Column:
    """Return 1 if the text contains an ASCII exclamation mark, else 0."""
    return text.contains("!").cast("int")


def words(text: Column) -> Column:
    """Tokenise the text into lower-cased runs of ASCII letters, digits and underscores, preserving order.

    Other characters are replaced with spaces before ``lower`` runs. On pure ASCII it ignores the JVM locale, so a
    cluster with a Turkish locale produces the same tokens as any other.
    """
    for upper, lower in _LOWER_CASE_INTO_ASCII.items():
        text = F.replace(text, F.lit(upper), F.lit(lower))
    return F.array_remove(
        F.split(F.lower(F.regexp_replace(text, r"[^\w ]", " ")), " "), ""
    )


def remove_stop_words(words_col: str, stop_words: Collection[str]) -> Column:
    """Remove stop words from the named array column, preserving order and duplicates.

    Stop words that can never match a token, such as those with an apostrophe, are omitted from the expression.
    """
    in_list = ", ".join(
        f"'{word}'" for word in sorted(stop_words) if re.fullmatch("[a-z0-9_]+", word)
    )
    return F.expr(
        f"filter({words_col}, word -> word NOT IN ({in_list}))"
        if in_list
        else words_col
    )


def handles(text: Column) -> Column:
    """Extract the distinct lower-cased handles mentioned in a raw tweet, without the ``@``."""
    matches = F.regexp_extract_all(
        strip_links(strip_entities(text)), F.lit(HANDLE_PATTERN), 1
    )
    return F.array_distinct(F.transform(matches, lambda handle: F.lower(handle)))
