"""Inverted file (IVF) cells: rows are assigned to their nearest centroid, and queries probe the nearest cells first."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.vectors import is_nonzero
from moodline.operators.arrow import to_lists, to_matrix
from moodline.operators.neighbours.blocks import normalise_vectors
from moodline.sources.scratch import scratch_broadcast

_SAMPLE_PER_CENTRE = 24
_TRIAL_QUERIES = 1000
_MIN_ROWS_PER_CELL = 64
_COARSE_CELLS_PER_BLOCK = 32
_KMEANS_ITERATIONS = 4
_PRODUCT_SIZE = 1 << 20
_GRID = 1 << 20


def choose_cell_count(n_rows: int) -> int:
    """Scale the cell count with the square root of the corpus size, balancing cell selection against search cost.

    This also bounds the broadcast size: the centroids for 250 billion vectors of 30 features take 120 MB.
    """
    return max(1, min(2 * math.isqrt(n_rows), n_rows // _MIN_ROWS_PER_CELL))


def choose_coarse_cell_count(n_rows: int, block_rows: int) -> int:
    """Choose the cell count for an exact search.

    Here cells only serve to co-locate similar rows in a block, and fewer cells make assigning a row cheaper.
    """
    return max(
        1,
        min(choose_cell_count(n_rows), _COARSE_CELLS_PER_BLOCK * n_rows // block_rows),
    )


def draw_sample(corpus: DataFrame, n_rows: int, n_cells: int) -> DataFrame:
    """Sample about two dozen distinct vectors per cell, plus a thousand held out for calibration.

    Returns ``lot, features, is_trial``, where ``lot`` is the vector's hash and ``is_trial`` marks held-out rows.
    The sample is only used to tune the cells, and does not depend on how the corpus is partitioned.
    """
    size = n_cells * _SAMPLE_PER_CENTRE + _TRIAL_QUERIES
    hashed_df = corpus.filter(is_nonzero(F.col("features"))).selectExpr(
        "xxhash64(features) AS lot", "features"
    )
    sample_df = hashed_df.filter(
        f"pmod(lot, {max(n_rows, 1)}L) < {size}"
    ).dropDuplicates(["lot"])
    return sample_df.selectExpr(
        "*",
        f"pmod(xxhash64(lot), {size}L) < {min(_TRIAL_QUERIES, size // 3)} AS is_trial",
    )


def nearest_cells(vectors: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """Return each vector's ``n`` nearest cells (or all, if there are fewer), nearest first."""
    n = min(n, len(centroids))
    centroids = centroids.astype(float)
    cells = np.empty((len(vectors), n), np.int32)
    batch_size = max(1, _PRODUCT_SIZE // len(centroids))
    for offset in range(0, len(vectors), batch_size):
        scores = vectors[offset : offset + batch_size] @ centroids.T
        top_cells = (
            scores.argmax(axis=1)[:, None]
            if n == 1
            else scores.argpartition(-n)[:, -n:]
        )
        order = np.argsort(-np.take_along_axis(scores, top_cells, axis=1))
        cells[offset : offset + batch_size] = np.take_along_axis(
            top_cells, order, axis=1
        )
    return cells


def nearest_cells_with_bound(
    vectors: np.ndarray, centroids: np.ndarray, n_returned: int, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``n_returned`` of each vector's ``n`` nearest cells, and a lower bound on all ``n`` scores.

    A score is the dot product with a cell's centroid. The bound replaces a cell list that would grow with the corpus,
    and includes a tolerance for rounding errors.
    """
    n = min(n, len(centroids))
    centroids = centroids.astype(float)
    cells = np.empty((len(vectors), min(n_returned, n)), np.int32)
    min_scores = np.empty(len(vectors))
    batch_size = max(1, _PRODUCT_SIZE // len(centroids))
    for offset in range(0, len(vectors), batch_size):
        scores = vectors[offset : offset + batch_size] @ centroids.T
        top_cells = scores.argpartition(-n)[:, -n:]
        scores = np.take_along_axis(scores, top_cells, axis=1)
        cells[offset : offset + batch_size] = np.take_along_axis(
            top_cells, np.argsort(-scores)[:, :n_returned], axis=1
        )
        min_scores[offset : offset + batch_size] = scores.min(
            axis=1
        ) - 1e-12 * np.linalg.norm(vectors[offset : offset + batch_size], axis=1)
    return cells, min_scores


def _spherical_kmeans(vectors: np.ndarray, n: int) -> np.ndarray:
    """Fit at most ``n`` centroids with spherical k-means, dropping empty clusters."""
    centroids = np.unique(vectors[:n].round(6), axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_cells(vectors, centroids, 1)[:, 0], vectors)
        centroids = normalise_vectors(sums)
    return centroids[np.unique(nearest_cells(vectors, centroids, 1))]


def _fit_centroids_by_district(
    sample_df: DataFrame, vectors_per_centroid: float
) -> np.ndarray:
    """Run k-means on each coarse cluster (``district``) in parallel and collect the centroids in ``district`` order."""

    def fit_group(group: pa.Table) -> pa.Table:
        vectors = normalise_vectors(to_matrix(group.sort_by("lot")["features"]))
        centroids = _spherical_kmeans(
            vectors, math.ceil(len(vectors) / vectors_per_centroid)
        ).astype(np.float32)
        return pa.table(
            {
                "district": group["district"][: len(centroids)],
                "centre": to_lists(centroids),
            }
        )

    centroids_df = sample_df.groupBy("district").applyInArrow(
        fit_group, "district INT, centre ARRAY<FLOAT>"
    )
    return to_matrix(centroids_df.toArrow().sort_by("district")["centre"])


def fit_centroids(sample_df: DataFrame, n_cells: int, vector_size: int) -> np.ndarray:
    """Fit about ``n_cells`` centroids on the executors with two-level k-means: coarse clusters, then their cells.

    Nearby cells get nearby IDs, and no cell is empty. An empty sample yields a single cell.
    """
    n_sampled = sample_df.count()
    if n_sampled == 0:
        return np.zeros((1, vector_size), np.float32)
    subsample_df = (
        sample_df.orderBy("lot")
        .limit(math.isqrt(n_cells) * _SAMPLE_PER_CENTRE)
        .withColumn("district", F.lit(0))
    )
    coarse_centroids = scratch_broadcast(
        sample_df.sparkSession,
        _fit_centroids_by_district(subsample_df, _SAMPLE_PER_CENTRE),
    )
    centroids = _fit_centroids_by_district(
        sample_df.withColumn("district", nearest_cells_column(coarse_centroids, 1)[0]),
        n_sampled / n_cells,
    )
    assignments_df = sample_df.select(
        nearest_cells_column(scratch_broadcast(sample_df.sparkSession, centroids), 1)[0]
    )
    return centroids[np.sort(assignments_df.distinct().toArrow()[0])]


def estimate_n_probes(
    holdout_df: DataFrame, centroids: Broadcast, recall: float
) -> int:
    """Estimate how many cells to probe to reach ``recall``. ``homes`` holds the cells of a query's true neighbours."""

    @F.arrow_udf("array<int>")
    def rank_cells(features: pa.Array, neighbour_cells: pa.Array) -> pa.Array:
        query_scores = (centroids.value @ query for query in to_matrix(features))
        ranks = [
            (scores >= scores[cell_ids, None]).sum(axis=1)
            for scores, cell_ids in zip(query_scores, neighbour_cells.to_pylist())
        ]
        return pa.array(ranks, pa.list_(pa.int32()))

    ranks_df = holdout_df.select(
        F.explode_outer(rank_cells("features", "homes")).alias("n_visits")
    )
    return math.ceil(ranks_df.select(F.percentile("n_visits", recall)).first()[0] or 1)


def assign_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Assign each vector to a nearby cell deterministically.

    Quantising to integers makes the dot products exact, so equal vectors get the same cell in any task.
    """
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    return nearest_cells(np.rint(scaled * _GRID), np.rint(centroids * _GRID), 1)[:, 0]


def nearest_cells_column(centroids: Broadcast, n: int) -> Column:
    """Return an array column of the ``n`` cells nearest to each row's ``features``."""
    if len(centroids.value) == 1:
        return F.expr("array(0)")

    @F.arrow_udf("array<int>")
    def find_nearest_cells(features: pa.Array) -> pa.Array:
        return to_lists(nearest_cells(to_matrix(features), centroids.value, n))

    return find_nearest_cells("features")
