"""Expressions on feature vectors (arrays of doubles) and nearest-neighbour lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_nonzero(vector: Column) -> Column:
    """Return false for the zero vector, for which cosine similarity is undefined."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def is_finite(vector: Column) -> Column:
    """Return true if no element is null, NaN or infinite."""
    return F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )


def fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash as a string, which is a much faster sort and join key than the array itself."""
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), vector)) for salt in (1, 2))
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def cosine(left: Column, right: Column) -> Column:
    """Return the signed cosine similarity of two vectors, or null if either is zero."""
    return F.try_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )


def exclude_self(neighbours: Column, query_id: Column, k: int) -> Column:
    """Return the first ``k`` neighbours, excluding the query row. Search for ``k + 1`` so that enough remain."""
    return F.slice(
        F.filter(neighbours, lambda neighbour: neighbour["id"] != query_id), 1, k
    )


def count_positive(neighbours: Column) -> Column:
    """Count the neighbours with label 1, assuming all labels are 0 or 1."""
    return F.size(F.array_remove(neighbours["label"], 0))


def majority_vote(neighbours: Column) -> Column:
    """Return 1 if at least half of the neighbours have label 1, else 0. Null if there are no neighbours."""
    n_neighbours = F.size(neighbours)
    return F.when(
        n_neighbours > 0, (count_positive(neighbours) * 2 >= n_neighbours).cast("int")
    )


def most_frequent_label(neighbours: Column) -> Column:
    """Return ``(n_votes, label)`` for the most frequent label, or null if there are no neighbours.

    Labels need not be binary. Ties go to the larger label.
    """
    labels = neighbours["label"]

    def count_votes(label: Column) -> Column:
        n_votes = F.size(labels) - F.size(F.array_remove(labels, label))
        return F.struct(n_votes.alias("n_votes"), label.alias("label"))

    return F.array_max(F.transform(labels, count_votes))
