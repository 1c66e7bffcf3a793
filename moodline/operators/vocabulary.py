"""Word statistics for a ``tokens`` column. Counts are pre-aggregated within each partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moodline.functions.columns import named_exprs
from moodline.operators.groups import top_n_per_group
from moodline.operators.joins import Lookup
from moodline.operators.sketches import aggregate_in_two_levels
from moodline.sources.scratch import stage

# 2 ** 14 hashes per sketch give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def explode_tokens(texts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per token, with ``columns`` and ``word``.

    With a plain ``explode``, Catalyst would infer a filter that re-evaluates the cleaning of every text.
    """
    return texts.selectExpr(*columns, "explode_outer(tokens) AS word").filter(
        "word IS NOT NULL"
    )


def count_words(texts: DataFrame, min_count: int = 1) -> DataFrame:
    """Return ``word, n_occurrences`` for the tokens that occur at least ``min_count`` times."""
    counts = (
        explode_tokens(texts)
        .groupBy("word")
        .agg(*named_exprs(n_occurrences="count(*)"))
    )
    return counts.filter(f"n_occurrences >= {min_count}")


def min_count_for_budget(word_counts: DataFrame, cost_expr: str, budget: int) -> int:
    """Return the lowest ``n_occurrences`` threshold at which the retained words' total ``cost_expr`` fits ``budget``.

    The running sum is over distinct counts, and N tokens produce fewer than sqrt(2N) of those.
    """
    cost_by_count = word_counts.groupBy("n_occurrences").agg(
        *named_exprs(cost=f"sum({cost_expr})")
    )
    cumulative_cost = cost_by_count.selectExpr(
        "n_occurrences", "sum(cost) OVER (ORDER BY n_occurrences DESC) AS spent"
    )
    return (
        cumulative_cost.filter(f"spent > {budget}")
        .selectExpr("coalesce(max(n_occurrences), 0) + 1")
        .first()[0]
    )


def word_statistics(texts: DataFrame, **predicates: str) -> DataFrame:
    """Return each ``word``'s ``n_occurrences`` and its document frequency among texts matching each SQL predicate."""
    conditions = [f"{condition} AS {name}" for name, condition in predicates.items()]
    # Explode each text's tokens followed by its distinct tokens, so that one aggregation computes both counts.
    exploded = texts.selectExpr(
        *conditions,
        "size(tokens) AS n_tokens",
        "posexplode(concat(tokens, array_distinct(tokens))) AS (place, word)",
    )
    doc_frequency_exprs = {
        name: f"count_if(place >= n_tokens AND {name})" for name in predicates
    }
    return exploded.groupBy("word").agg(
        *named_exprs(n_occurrences="count_if(place < n_tokens)", **doc_frequency_exprs)
    )


def vocabulary_growth(texts: DataFrame) -> DataFrame:
    """Return the exact ``n_tokens`` per ``day``, with approximate daily and cumulative distinct word counts.

    A theta sketch retains the smallest hashes, so its estimate is independent of row order and duplicates. The
    cumulative union processes only one small sketch per day.
    """
    daily = aggregate_in_two_levels(
        texts.selectExpr("day", "explode_outer(tokens) AS word"),
        ["day"],
        build={
            "n_tokens": "count(word)",
            "sketch": f"theta_sketch_agg(word, {_DISTINCT_SKETCH_BITS})",
        },
        merge={
            "n_tokens": "sum(n_tokens)",
            "sketch": f"theta_union_agg(sketch, {_DISTINCT_SKETCH_BITS})",
        },
    )
    cumulative_sketch = f"theta_union_agg(sketch, {_DISTINCT_SKETCH_BITS}) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING)"
    return daily.selectExpr(
        "day",
        "n_tokens",
        "theta_sketch_estimate(sketch) AS n_words",
        f"theta_sketch_estimate({cumulative_sketch}) AS n_words_so_far",
    )


def frequent_words(texts: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` most frequent words per group: ``word_rank``, ``word``, ``n_estimated`` and ``n_tokens``.

    The counts are exact. A sketch reports only words above its error bound, so it could return fewer than ``n``.
    """
    counts = stage(
        explode_tokens(texts, *keys)
        .groupBy(*keys, "word")
        .agg(*named_exprs(n_estimated="count(*)")),
        "counts",
    )
    totals = counts.groupBy(*keys).agg(*named_exprs(n_tokens="sum(n_estimated)"))
    ranked = top_n_per_group(counts, keys, "n_estimated DESC, word", n, "word_rank")
    return ranked.join(totals, list(keys)).select(
        *keys, "word_rank", "word", "n_estimated", "n_tokens"
    )


def count_known_tokens(
    texts: DataFrame, vocabulary: DataFrame, *keys: str
) -> DataFrame:
    """Count total (``n_tokens``) and in-vocabulary (``n_known``) tokens for each text, identified by ``keys``.

    The words in ``vocabulary`` must be distinct.
    """
    vocabulary_lookup = Lookup(
        vocabulary.selectExpr("word", "true AS is_known"), "word"
    )
    tokens = vocabulary_lookup.join(
        texts.selectExpr(*keys, "explode_outer(tokens) AS word"), "left"
    )
    return tokens.groupBy(*keys).agg(
        *named_exprs(n_tokens="count(word)", n_known="count(is_known)")
    )
