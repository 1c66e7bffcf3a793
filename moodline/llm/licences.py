"""Detect licences by the digest of their normalised text, using only Spark SQL.

Normalisation lowercases the text, strips punctuation, list numbers and copyright lines, and standardises spellings.
The normalised text must match in full, so a licence with a modified condition is not mistaken for the original, and
a sentence that merely mentions a licence does not count as a notice.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.columns import named_exprs
from moodline.llm.batches import document_key
from moodline.llm.licence_texts import known_licence_texts
from moodline.operators.joins import Lookup

# Require a copyright symbol, year or placeholder, so that a wrapped line starting "copyright holders" does not match.
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*\d{4}).{0,200}$"
_LIST_NUMBER = r"\d{1,2}[.)][ \t]"
_IGNORED_PATTERN = rf"(?md)^[ \t#*/;!%<>-]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_RIGHTS_RESERVED = "all rights reserved"

# Maps regex patterns for lowercase spelling variants to their normalised form.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "(author|organ|recogn|util)is": "$1iz",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "programme": "program",
    "whilst": "while",
    "sub[ \n]licens": "sublicens",
    "non[ \n](commercial|infringement)": "non$1",
    "copyright[ \n]owner": "copyright holder",
    "https": "http",
}


def normalise_lines(text: Column) -> Column:
    """Normalise each line of a text, preserving the line feeds."""
    text = F.regexp_replace(F.lower(text), _IGNORED_PATTERN, "")
    text = F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}\n]+", " "
    )
    text = F.regexp_replace(text, " ?\n ?", "\n")
    for pattern, replacement in EQUIVALENT_SPELLINGS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _digest(lines: Column) -> Column:
    """Hash normalised text, dropping "all rights reserved" as part of a copyright line unless it is the entire text."""
    words = F.trim(F.regexp_replace(lines, "\n+", " "))
    terms = F.trim(F.regexp_replace(words, f"{_RIGHTS_RESERVED} ?", ""))
    return F.sha2(F.when(words == _RIGHTS_RESERVED, words).otherwise(terms), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in licence texts and notices as ``licence, text`` rows."""
    catalogue_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in known_licence_texts()]
    )
    parsed = F.from_json(
        F.lit(catalogue_json), "ARRAY<STRUCT<licence STRING, text STRING>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def licence_digests(catalogue: DataFrame) -> DataFrame:
    """Build a ``digest, licence`` lookup table from a catalogue of ``licence, text``.

    If licences share a normalised text, the first by name is kept. Rows with a null licence or no words are ignored.
    """
    texts = catalogue.filter("licence IS NOT NULL").select(
        "licence", normalise_lines(F.col("text")).alias("lines")
    )
    digests = texts.groupBy(_digest(F.col("lines")).alias("digest")).agg(
        F.min("licence").alias("licence")
    )
    return digests.filter(F.col("digest") != F.sha2(F.lit(""), 256))


def scan_licences(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match each full text, and each of its paragraphs and lines, against the digests of known licences.

    Returns one row per document: its id, the ``digest`` of the full text, the ``text_licence`` matching the full text
    (or null), and the sorted ``licences`` found at any level. ``catalogue`` has ``licence`` and ``text`` columns, may
    be of any size, and defaults to ``known_licences``.

    A null text is treated as empty and has no licence. Texts are never truncated. Ids may be null or duplicated,
    and rows with the same id and text count as one document. Other columns are not read.
    """
    lookup = Lookup(
        licence_digests(
            known_licences(docs.sparkSession) if catalogue is None else catalogue
        ),
        "digest",
    )
    full_text = normalise_lines(F.coalesce(text_col, F.lit("")))
    normalised = docs.select(
        document_key(id_col, text_col).alias("doc"), full_text.alias("whole")
    )
    paragraphs = F.when(
        F.col("whole").contains("\n\n"), F.split("whole", "\n\n+")
    ).otherwise(F.array())
    parts = F.posexplode(
        F.concat(F.array("whole"), paragraphs, F.split("whole", "\n"))
    ).alias("part_no", "part")
    digests = normalised.select("doc", parts).select(
        "doc", "part_no", _digest(F.col("part")).alias("digest")
    )
    matches = lookup.join(digests, "left").filter("part_no = 0 OR licence IS NOT NULL")
    per_document = matches.groupBy("doc").agg(
        *named_exprs(
            digest="max(if(part_no = 0, digest, NULL))",
            text_licence="max(if(part_no = 0, licence, NULL))",
            licences="sort_array(collect_set(licence))",
        )
    )
    return per_document.select(
        F.col("doc.id").alias(id_col), "digest", "text_licence", "licences"
    )
