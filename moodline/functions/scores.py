"""Expressions on scores, labels and thresholds. A score is the probability of class 1, the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5

# Ranking keys are rounded to this many decimals so that floating-point summation error does not break ties.
TIE_DECIMALS = 9


def is_valid_label(value: Column) -> Column:
    """Return true if the value is 0 or 1."""
    return value.isin(0, 1)


def is_valid_score(value: Column) -> Column:
    """Return true if the value is in [0, 1]. Spark orders NaN above every number, so NaN is invalid."""
    return value.between(0.0, 1.0)


def positive_score(probability: Column) -> Column:
    """Return the positive-class probability, or null unless the array has two elements and the second is valid."""
    score = F.get(probability, 1)
    return F.when((F.size(probability) == 2) & is_valid_score(score), score)


def predict(score: Column, threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0. A null score returns null."""
    return (score > threshold).cast("int")


def nearest_threshold(score: Column) -> Column:
    """Round the score to the nearest multiple of 0.01, using half-even rounding."""
    return F.rint(score * 100) / 100


def count_below(cutoffs: str, score: str, max_cutoffs: int) -> Column:
    """Count the values in the ascending array ``cutoffs`` that are strictly below ``score``, using binary search.

    Both are SQL expressions, and the array must hold at most ``max_cutoffs`` values.
    """
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(max_cutoffs, 1).bit_length()))
    )
    return F.expr(
        f"aggregate(array({steps}), 0, (n, step) -> if(get({cutoffs}, n + step - 1) < {score}, n + step, n))"
    )
