"""General helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Alias each SQL expression by its keyword, e.g. ``df.agg(*named_exprs(n_rows="count(*)"))``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, even if downstream filters reference it.

    Catalyst pushes a predicate below a projection by inlining the projected expression at every reference.
    It cannot push a predicate below the generator that produces its input.
    """
    return F.explode(F.array(expr))
