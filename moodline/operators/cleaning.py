"""Cleans the ``text`` column in a single projection shared by training, batch and streaming. No rows are dropped."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions import text
from moodline.functions.columns import named_exprs
from moodline.operators.groups import aggregate_variants

FLAGS = ("alias", "repetition", "exclamation")


class CleaningStep(NamedTuple):
    """A cleaning step: ``apply`` transforms matches of ``pattern`` in column ``before`` to produce column ``after``."""

    name: str
    before: str
    after: str
    apply: Callable[[Column], Column]
    pattern: str


CLEANING_STEPS = (
    CleaningStep(
        "entities", "raw", "without_entities", text.strip_entities, text.ENTITY_PATTERN
    ),
    CleaningStep(
        "links", "without_entities", "without_links", text.strip_links, text.URL_PATTERN
    ),
    CleaningStep(
        "mentions",
        "without_links",
        "without_mentions",
        text.strip_mentions,
        text.MENTION_PATTERN,
    ),
    CleaningStep(
        "repeats",
        "without_mentions",
        "cleaned",
        text.shrink_repeats,
        text.REPEATED_LETTER_PATTERN,
    ),
)

_WORKING_COLUMNS = ("raw", *(step.after for step in CLEANING_STEPS), "words")


def with_cleaning_steps(df: DataFrame) -> DataFrame:
    """Add each step's output column, ending with ``cleaned`` and its ``words``. Null text is treated as empty."""
    df = df.withColumn("raw", text.or_empty(F.col("text")))
    for step in CLEANING_STEPS:
        df = df.withColumn(step.after, step.apply(df[step.before]))
    return df.withColumn("words", text.words(F.col("cleaned")))


def with_flags(cleaned_df: DataFrame) -> DataFrame:
    """Add the three 0/1 style flags to the result of ``with_cleaning_steps``."""
    return cleaned_df.withColumns(
        {
            "alias": text.null_to_empty(
                F.col("without_links"), F.col("without_mentions")
            ),
            "repetition": text.null_to_empty(
                F.col("without_mentions"), F.col("cleaned")
            ),
            "exclamation": text.has_exclamation(F.col("cleaned")),
        }
    )


def with_tokens(
    df: DataFrame, stop_words: Collection[str], flags: bool = False
) -> DataFrame:
    """Add ``tokens`` (the cleaned words with stop words removed) and, optionally, the style flags."""
    cleaned_df = with_cleaning_steps(df).withColumn(
        "tokens", text.remove_stop_words("words", stop_words)
    )
    return (with_flags(cleaned_df) if flags else cleaned_df).drop(*_WORKING_COLUMNS)


def with_joined_tokens(df: DataFrame) -> DataFrame:
    """Convert the ``tokens`` array to a space-separated string for reports and flat files."""
    return df.withColumn("tokens", F.array_join("tokens", " "))


def count_removals_by_step(df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Count what each cleaning step and the stop word filter remove, in one pass: ``step, n_rows, n_matches, n_chars``."""
    cleaned_df = with_cleaning_steps(df).withColumn(
        "tokens", text.remove_stop_words("words", stop_words)
    )
    removal_exprs = named_exprs(
        stop_words_matches="size(words) - size(tokens)",
        stop_words_chars="length(array_join(words, '')) - length(array_join(tokens, ''))",
    )
    for name, input_col, output_col, _, pattern in CLEANING_STEPS:
        removal_exprs.append(
            F.regexp_count(input_col, F.lit(pattern)).alias(f"{name}_matches")
        )
        removal_exprs.append(
            F.expr(f"length({input_col}) - length({output_col}) AS {name}_chars")
        )
    aggregates_by_step = {
        name: {
            "n_rows": f"count_if({name}_matches > 0)",
            "n_matches": f"coalesce(sum({name}_matches), 0)",
            "n_chars": f"coalesce(sum({name}_chars), 0)",
        }
        for name in [*(step.name for step in CLEANING_STEPS), "stop_words"]
    }
    return aggregate_variants(
        cleaned_df.select(*removal_exprs), "step", aggregates_by_step
    )
