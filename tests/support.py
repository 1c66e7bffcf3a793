"""Shared test helpers for building and comparing tables, plus Python reference implementations of job logic."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from moodline.operators.joins import BROADCAST_LIMIT_KEY
from moodline.sources.tables import SCHEMAS, table_path
from tests import odd_rows


def sample_data(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def write_tables(data_dir: str, overrides: dict[str, list[tuple]]) -> str:
    """Write the smallest sample tables, or their replacements from ``overrides``, with the edge-case rows appended."""
    for name in SCHEMAS:
        sample = pq.read_table(table_path(sample_data("sf0.001"), name))
        records = [
            dict(zip(sample.column_names, row))
            for row in overrides.get(name, []) + odd_rows.ROWS.get(name, [])
        ]
        parts = [
            *([] if name in overrides else [sample]),
            pa.Table.from_pylist(records, sample.schema),
        ]
        pq.write_table(pa.concat_tables(parts), table_path(data_dir, name))
    return data_dir


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``. A query that exceeds the memory limit fails instead of spilling."""
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "8GB"}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as microseconds."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order. Doubles may differ by one in the ninth decimal place."""
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1.5e-9)
    return left == right


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def broadcast_limit(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily lower the library's broadcast limit so that small inputs exercise the large-data code paths."""
    spark.conf.set(BROADCAST_LIMIT_KEY, str(n_bytes))
    try:
        yield
    finally:
        spark.conf.unset(BROADCAST_LIMIT_KEY)


def roc_area(scores, labels) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    pos_scores = scores[labels == 1]
    neg_scores = np.sort(scores[labels == 0])
    doubled_ranks = np.searchsorted(neg_scores, pos_scores, "left") + np.searchsorted(
        neg_scores, pos_scores, "right"
    )
    return float(doubled_ranks.sum() / (2 * len(pos_scores) * len(neg_scores)))


def cosine_matrix(queries, corpus) -> np.ndarray:
    """Return the rounded cosine similarity of every query-corpus pair, or NaN where either vector is zero."""
    queries = np.asarray(queries, float)
    corpus = np.asarray(corpus, float)
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(corpus, axis=1)
    )
    return np.round(
        queries @ corpus.T / np.where(norm_products > 0, norm_products, np.nan), 9
    )


def top_k_indices(scores: np.ndarray, k: int) -> list[list[int]]:
    """Return the indices of the ``k`` highest non-NaN scores in each row, breaking ties by lowest index."""
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return [
        [int(i) for i in indices if not np.isnan(row[i])]
        for row, indices in zip(scores, top_indices)
    ]
