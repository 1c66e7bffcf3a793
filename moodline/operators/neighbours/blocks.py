"""Task-level top-k search of one corpus block for one batch of queries.

Similarities are computed as small matrix products and filtered immediately, so query-corpus pairs are never
materialised as Spark rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import Literal, TypedDict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodline.functions.scores import TIE_DECIMALS
from moodline.operators.arrow import to_matrix

# "nearest" ranks by highest signed cosine. "orthogonal" ranks by lowest absolute cosine, as legacy models did.
Ranking = Literal["nearest", "orthogonal"]

# Query indices, and the start and stop offsets of the cell or ring that they search.
_SearchRange = tuple[np.ndarray, int, int]

_UNITS = 10**TIE_DECIMALS
_DISTANCES = 2 * _UNITS + 1
_QUERIES_AT_ONCE = 16_384
_PAIRS_AT_ONCE = 512
_CELLS_AT_ONCE = 32
_RING_ROWS = 128
_CLUSTER_ROWS = 3072
_SAMPLE_PER_CLUSTER = 128
_CLUSTER_UPDATES = 6
_STEP_ROWS = 64
_LANES_PER_NEIGHBOUR = 16
_BOX_AXES = 8
_BOX_SAMPLE = 1024
_SMALLEST_PRODUCT = 1 << 15
_PRODUCT_COLUMNS = 1024
_PRODUCT_SIZE = 256 * _PRODUCT_COLUMNS
# Up to this many multiplications, OpenBLAS multiplies matrices without copying the operands, which is twice as fast.
_DIRECT_PRODUCT_TERMS = 1_000_000


class Block(TypedDict):
    """Corpus rows in tie-break order with their unit ``vectors``, and their ``positions`` in cell order.

    ``means`` holds the normalised mean of each cell. ``angles`` holds, for each position, an upper bound on the angle
    between that mean and the cell's rows from that position onwards.
    """

    rows: pa.Table
    vectors: np.ndarray
    cells: np.ndarray
    positions: np.ndarray
    means: np.ndarray
    angles: np.ndarray


def block_bytes(n_rows: int, vector_size: int) -> int:
    """Estimate the size of a block's arrays in bytes, including the float32 copy made during a search."""
    return n_rows * (12 * vector_size + 12)


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def group_duplicates(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct vector, and the inverse index mapping every row to its group."""
    as_bytes = np.ascontiguousarray(vectors).view(
        np.dtype((np.void, vectors.itemsize * vectors.shape[1]))
    )
    return np.unique(as_bytes.ravel(), return_index=True, return_inverse=True)[1:]


def select_candidates(corpus: pa.Table, k: int) -> pa.Table:
    """Sort rows in tie-break order, drop zero vectors and keep only the first ``k`` occurrences of each vector.

    Later duplicates lose every tie, so they can never appear in a result.
    """
    corpus = corpus.sort_by([(name, "ascending") for name in _metadata_columns(corpus)])
    if not len(corpus):
        return corpus
    vectors = normalise_vectors(to_matrix(corpus["features"]))
    # Duplicates share a checksum, which sorts many times faster than full vectors.
    _, checksum, counts = np.unique(
        vectors.view(np.uint32).sum(axis=1), return_inverse=True, return_counts=True
    )
    frequent_idx = np.flatnonzero(counts[checksum] > k)
    _, group_ids = group_duplicates(vectors[frequent_idx])
    order = np.argsort(group_ids, kind="stable")
    keep_mask = vectors.any(axis=1)
    keep_mask[
        frequent_idx[order[k:][group_ids[order[k:]] == group_ids[order[:-k]]]]
    ] = False
    return corpus.filter(keep_mask)


def _metadata_columns(corpus: pa.Table) -> list[str]:
    return [name for name in corpus.column_names if name not in ("features", "cell")]


def make_block(corpus: pa.Table, k: int) -> Block:
    """Build a block from rows with ``features`` and ``cell``. Other columns are neighbour metadata and break ties."""
    corpus = select_candidates(corpus, k)
    vectors = normalise_vectors(to_matrix(corpus["features"]))
    cells = np.asarray(corpus["cell"])
    positions = np.argsort(cells, kind="stable")
    starts = np.unique(cells[positions], return_index=True)[1]
    means = np.empty((len(starts), vectors.shape[1]))
    angles = np.empty(len(cells))
    for mean, member_idx in zip(means, np.split(positions, starts[1:])):
        members = vectors[member_idx]
        mean[:] = normalise_vectors(members.sum(axis=0, keepdims=True))[0]
        angles[member_idx] = _angle(members @ mean)
    # A corpus without cells is scanned in full, and the thresholds rise fastest when rows are not sorted by angle.
    if cells.any():
        positions = np.lexsort((-angles, cells))
    else:
        angles[:] = angles.max(initial=0)
    return {
        "rows": corpus.select(_metadata_columns(corpus)),
        "vectors": vectors,
        "cells": cells[positions],
        "positions": positions,
        "means": means,
        "angles": angles[positions],
    }


def search_block(
    block: Block,
    queries: np.ndarray,
    cells: np.ndarray,
    k: int,
    ranking: Ranking,
    radius: np.ndarray | None = None,
) -> pa.ListArray:
    """Return each query's top ``k`` rows from its row of ``cells``, best first. A zero vector gets no neighbours.

    If a per-query ``radius`` is given, search all *other* cells instead, for rows within that distance.

    A neighbour is a struct of ``distance``, the corpus row's metadata columns and ``similarity``, so that lists from
    several blocks can be merged by sorting them.
    """
    return neighbour_lists(
        find_matches(block, queries, cells, k, ranking, radius), len(queries), ranking
    )


def find_matches(
    block: Block,
    queries: np.ndarray,
    cells: np.ndarray,
    k: int,
    ranking: Ranking,
    radius: np.ndarray | None = None,
    probe_bounds: tuple[np.ndarray, np.ndarray] | None = None,
) -> pa.Table:
    """Return the ``search_block`` matches as a table of ``_query`` index, integer ``_similarity`` and metadata columns.

    ``probe_bounds`` restricts a ``radius`` search. It holds the centroids of all cells and, for each query, the minimum
    dot product with a centroid required to search that cell.
    """
    rows_f32 = _augment_float32(block["vectors"], -1).take(block["positions"], axis=0)
    is_active = (
        np.isin(cells, block["cells"]).any(axis=1)
        if radius is None
        else len(block["vectors"]) > 0
    )
    if radius is not None and ranking == "nearest" and is_active:
        is_active = _distance_lower_bounds(queries, rows_f32[:, :-1]) <= radius
    active = np.flatnonzero(queries.any(axis=1) & is_active)
    batch_size = _TopKMatches.most_queries(len(block["vectors"]))
    is_full_scan = radius is not None and probe_bounds is None and not cells.size
    # Re-sorting the rows for each query cluster is only worthwhile when there are many queries.
    use_clusters = (
        is_full_scan and ranking == "nearest" and len(active) >= _CLUSTER_ROWS
    )
    pruner = _ClusterPruner(rows_f32, block["positions"]) if use_clusters else None
    clusters = (
        [active[idx] for idx in _cluster_vectors(normalise_vectors(queries[active]))]
        if use_clusters
        else [active]
    )
    results = [(np.empty(0, np.int64),) * 3]
    for batch in (
        idx[start : start + batch_size]
        for idx in clusters
        for start in range(0, len(idx), batch_size)
    ):
        top_k = _TopKMatches(
            normalise_vectors(queries[batch]), block["vectors"], k, ranking
        )
        if radius is not None:
            top_k.floor[:] = top_k.floor_at(radius[batch])
        if use_clusters:
            pruner.search(top_k)
        else:
            if radius is None:
                # Probe each query's nearest cell first, because it raises the threshold the most.
                ranges = chain(
                    _probed_cell_ranges(block, cells[batch, :1]),
                    _probed_cell_ranges(block, cells[batch, 1:]),
                )
            else:
                cell_filter = (
                    _within_horizon(
                        queries[batch], probe_bounds[0], probe_bounds[1][batch]
                    )
                    if probe_bounds
                    else None
                )
                ranges = _unprobed_cell_ranges(block, cells[batch], top_k, cell_filter)
            for query_idx, span in _iter_matmul_tiles(ranges):
                top_k.screen(query_idx, block["positions"][span], rows_f32[span])
        query, position, similarity = top_k.finish()
        results.append((batch[query], position, similarity))
    matches = np.concatenate(results, axis=1)
    query, position, similarity = matches.take(
        np.argsort(matches[0], kind="stable"), axis=1
    )
    rows = block["rows"].take(position)
    columns = [query.astype(np.int32), similarity.astype(np.int32), *rows.columns]
    return pa.table(columns, ["_query", "_similarity", *rows.column_names])


def similarity_lower_bounds(
    block: Block, queries: np.ndarray, cells: np.ndarray, k: int
) -> pa.Table:
    """Return ``_query, _similarity`` lower bounds for up to ``k`` distinct rows per query and probed cell.

    These bound the distance to a query's nearest rows for little more than the cost of the matrix products. A cell's
    rows are bucketed round-robin, and only the best row of each bucket is ranked. A zero vector gets no match.
    """
    results = [(np.empty(0, np.int64), np.empty(0))]
    cells = np.where(queries.any(axis=1, keepdims=True), cells, -1)
    for query_idx, start, stop in (
        _probed_cell_ranges(block, cells) if len(block["cells"]) else ()
    ):
        rows = block["vectors"][block["positions"][start:stop]].astype(np.float32)
        n_buckets = min(_LANES_PER_NEIGHBOUR * k, len(rows))
        batch_size = max(_DIRECT_PRODUCT_TERMS // rows[:n_buckets].size, 16)
        for batch in np.split(query_idx, range(batch_size, len(query_idx), batch_size)):
            queries_f32 = np.ascontiguousarray(
                normalise_vectors(queries[batch]).T, np.float32
            )
            bucket_max = rows[:n_buckets] @ queries_f32
            for offset in range(n_buckets, len(rows), n_buckets):
                scores = rows[offset : offset + n_buckets] @ queries_f32
                np.maximum(
                    bucket_max[: len(scores)], scores, out=bucket_max[: len(scores)]
                )
            best = np.sort(bucket_max.T)[:, -k:]
            results.append((batch.repeat(best.shape[1]), best.ravel()))
    query, scores = map(np.concatenate, zip(*results))
    similarity = np.floor(
        np.maximum(scores - _float32_error_bound(queries), -1) * _UNITS
    )
    return pa.table(
        {"_query": query.astype(np.int32), "_similarity": similarity.astype(np.int32)}
    )


def best_matches(matches: pa.Table, k: int, ranking: Ranking) -> pa.Table:
    """Reduce matches from several blocks to the top ``k`` per query, ordered by query and then best first."""
    query = matches["_query"].to_numpy().astype(np.int64)
    keyed = matches.append_column(
        "_key",
        [query * _DISTANCES + _distance(matches["_similarity"].to_numpy(), ranking)],
    )
    sort_keys = [(name, "ascending") for name in ("_key", *matches.column_names[2:])]
    order = pc.sort_indices(keyed.combine_chunks(), sort_keys).to_numpy()
    query = query[order]
    keep_mask = np.ones(len(query), bool)
    keep_mask[k:] = query[k:] != query[:-k]
    return matches.take(order[keep_mask])


def kth_distances(
    best: pa.Table, n_queries: int, k: int, ranking: Ranking
) -> np.ndarray:
    """Return each query's k-th distance in the output of ``best_matches``, or infinity if it has fewer matches."""
    counts = np.bincount(best["_query"].to_numpy(), minlength=n_queries)
    distances = np.full(n_queries, np.inf)
    kth_idx = np.cumsum(counts)[counts == k] - 1
    distances[counts == k] = (
        _distance(best["_similarity"].to_numpy()[kth_idx], ranking) / _UNITS
    )
    return distances


def neighbour_lists(best: pa.Table, n_queries: int, ranking: Ranking) -> pa.ListArray:
    """Group matches into one neighbour list per query. The input must be ordered by query and then best first."""
    query, similarity, *metadata = (column.combine_chunks() for column in best.columns)
    similarity = np.asarray(similarity)
    neighbours = pa.StructArray.from_arrays(
        [_distance(similarity, ranking) / _UNITS, *metadata, similarity / _UNITS],
        ["distance", *best.column_names[2:], "similarity"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(query, np.arange(n_queries + 1)).astype(np.int32), neighbours
    )


def _distance(similarity: np.ndarray, ranking: Ranking) -> np.ndarray:
    """Convert similarity to the ranking's sort key. Both are integers scaled by ``_UNITS``."""
    return _UNITS - similarity if ranking == "nearest" else np.abs(similarity)


def _augment_float32(vectors: np.ndarray, fill_value: float) -> np.ndarray:
    """Return a float32 copy of the vectors with an extra column set to ``fill_value``."""
    augmented = np.full((len(vectors), vectors.shape[1] + 1), fill_value, np.float32)
    augmented[:, :-1] = vectors
    return augmented


def _float32_error_bound(vectors: np.ndarray) -> float:
    """Return an upper bound on the rounding error of a float32 dot product of unit vectors of this dimension."""
    return 2 * (vectors.shape[1] + 4) * np.finfo(np.float32).eps


def _distance_lower_bounds(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Lower-bound each query's distance to the unit ``rows``, using their bounding box along the principal axes."""
    sample = rows[:: 1 + len(rows) // _BOX_SAMPLE].astype(float)
    axes = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False).Vh[
        :_BOX_AXES
    ]
    row_proj = axes.astype(np.float32) @ rows.T
    query_proj = axes @ normalise_vectors(queries).T
    low = row_proj.min(axis=1, keepdims=True) - _float32_error_bound(rows)
    high = row_proj.max(axis=1, keepdims=True) + _float32_error_bound(rows)
    return np.square(query_proj - query_proj.clip(low, high)).sum(
        axis=0
    ) / 2 - _float32_error_bound(rows)


def _sparse_flatnonzero(flags: np.ndarray) -> np.ndarray:
    """Compute ``flatnonzero`` for a sparse boolean mask, scanning eight flags at a time."""
    packed = np.packbits(flags)
    byte_idx = (packed != 0).nonzero()[0]
    bit_idx = np.unpackbits(packed[byte_idx]).view(bool).nonzero()[0]
    return byte_idx[bit_idx >> 3] * 8 + (bit_idx & 7)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1), dtype=float)


def _probed_cell_ranges(block: Block, cells: np.ndarray) -> Iterator[_SearchRange]:
    """Return the row range of each probed cell in the block, with the queries that probe it."""
    query, probe = np.nonzero(
        (cells >= block["cells"][0]) & (cells <= block["cells"][-1])
    )
    order = np.argsort(cells[query, probe], kind="stable")
    cell_ids, starts = np.unique(cells[query, probe][order], return_index=True)
    return zip(
        np.split(query[order], starts[1:]),
        *np.searchsorted(block["cells"], [cell_ids, cell_ids + 1]),
    )


def _products_by_cell(
    queries: np.ndarray, centroids: np.ndarray
) -> Callable[[int], np.ndarray]:
    """Return a function from centroid index to that centroid's dot products with the queries.

    Products are computed in batches and only the latest batch is cached, so centroids should be requested in order.
    """

    @lru_cache(maxsize=1)
    def compute_batch(batch: int) -> np.ndarray:
        return (
            centroids[batch * _CELLS_AT_ONCE : (batch + 1) * _CELLS_AT_ONCE].astype(
                float
            )
            @ queries.T
        )

    return lambda idx: compute_batch(idx // _CELLS_AT_ONCE)[idx % _CELLS_AT_ONCE]


def _within_horizon(
    queries: np.ndarray, centroids: np.ndarray, min_scores: np.ndarray
) -> Callable[[int], np.ndarray]:
    dot_products = _products_by_cell(queries, centroids)
    return lambda cell: dot_products(cell) >= min_scores


def _unprobed_cell_ranges(
    block: Block,
    cells: np.ndarray,
    top_k: _TopKMatches,
    cell_filter: Callable[[int], np.ndarray] | None,
) -> Iterator[_SearchRange]:
    """Yield the rings of each cell, with the queries that have not probed the cell and may have a match in the ring.

    A ring is a range of rows at similar angles from the cell mean. By the triangle inequality, the query-to-row angle
    is at least the query-to-mean angle minus the row-to-mean angle. A distant query therefore needs only the outer
    rings, and a few outliers do not force a scan of the whole cell.
    """
    cell_ids = np.unique(block["cells"])
    dot_products = _products_by_cell(top_k.queries, block["means"])
    spans = zip(cell_ids, *np.searchsorted(block["cells"], [cell_ids, cell_ids + 1]))
    for cell_idx, (cell, start, stop) in enumerate(spans):
        is_active = (cells != cell).all(axis=1)
        if cell_filter:
            is_active &= cell_filter(cell)
        query_idx = np.flatnonzero(is_active)
        if top_k.ranking != "nearest":
            yield query_idx, start, stop
            continue
        min_angles = _angle(dot_products(cell_idx)[query_idx]) - _angle(
            top_k.floor[query_idx]
        )
        while start < stop and len(query_idx):
            in_range = np.flatnonzero(min_angles <= block["angles"][start])
            query_idx = query_idx[in_range]
            min_angles = min_angles[in_range]
            # With few queries, a wider ring is cheaper than an extra matrix product.
            end = min(
                start + max(_RING_ROWS, _SMALLEST_PRODUCT // max(len(query_idx), 1)),
                stop,
            )
            yield query_idx, start, end
            start = end


def _iter_matmul_tiles(
    ranges: Iterator[_SearchRange],
) -> Iterator[tuple[np.ndarray, slice]]:
    """Split search ranges into (query indices, row slice) tiles whose matrix products fit in the CPU cache."""
    for query_idx, start, stop in ranges:
        for tile_start in range(start, stop, _PRODUCT_COLUMNS):
            tile_stop = min(tile_start + _PRODUCT_COLUMNS, stop)
            batch_size = _PRODUCT_SIZE // (tile_stop - tile_start)
            for offset in range(0, len(query_idx), batch_size):
                yield query_idx[offset : offset + batch_size], slice(
                    tile_start, tile_stop
                )


def _cluster_vectors(vectors: np.ndarray) -> list[np.ndarray]:
    """Cluster unit vectors by k-means on a sample and return each cluster's indices. Affects speed, not results."""
    n_clusters = max(len(vectors) // _CLUSTER_ROWS, 1)
    sample = vectors[
        np.random.default_rng(0).integers(
            len(vectors), size=n_clusters * _SAMPLE_PER_CLUSTER
        )
    ]
    centroids = sample[:n_clusters]
    for _ in range(_CLUSTER_UPDATES):
        centroids = normalise_vectors(
            ((sample @ centroids.T).argmax(axis=1) == np.arange(n_clusters)[:, None])
            @ sample
        )
    labels = np.concatenate(
        [
            (chunk @ centroids.T).argmax(axis=1)
            for chunk in np.array_split(vectors, n_clusters)
        ]
    )
    order = np.argsort(labels, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)


class _ClusterPruner:
    """Clusters a block's rows and uses projections to prune those that cannot match a cluster of queries.

    Rows are projected onto the axis from the query mean to their cluster's mean. The angle between a row and a query is
    at least the difference between their angles to this axis. With rows sorted by projection, each query therefore
    needs only the first few, and most need none.
    """

    def __init__(self, rows_f32: np.ndarray, positions: np.ndarray):
        self.patches = [
            (rows_f32.take(idx, axis=0), positions[idx])
            for idx in _cluster_vectors(rows_f32[:, :-1])
        ]
        self.means = np.array([rows[:, :-1].mean(axis=0) for rows, _ in self.patches])

    def search(self, top_k: _TopKMatches) -> None:
        """Screen every row that may meet a query's threshold."""
        axes = normalise_vectors(self.means - top_k.queries.mean(axis=0))
        query_proj = np.clip(axes @ top_k.queries.T, -1, 1)
        threshold = np.clip(top_k.floor.astype(float), -1, 1)
        # Upper bound on a match's projection: cos(query-to-axis angle - threshold angle).
        max_proj = np.where(
            query_proj >= threshold,
            1,
            query_proj * threshold + np.sqrt((1 - query_proj**2) * (1 - threshold**2)),
        )
        max_proj = (max_proj + top_k.slack).astype(np.float32)
        for (rows, positions), axis, limits in zip(
            self.patches, _augment_float32(axes, 0), max_proj
        ):
            row_proj = rows @ axis
            query_idx = (limits >= row_proj.min()).nonzero()[0]
            if not len(query_idx):
                continue
            query_idx = query_idx[limits[query_idx].argsort()]
            candidates = (row_proj <= limits[query_idx[-1]]).nonzero()[0]
            candidates = candidates[row_proj[candidates].argsort()]
            for batch, span in _iter_matmul_tiles(
                _ranges_within_limits(
                    query_idx, limits[query_idx], row_proj[candidates]
                )
            ):
                top_k.screen(
                    batch,
                    positions[candidates[span]],
                    rows.take(candidates[span], axis=0),
                )


def _ranges_within_limits(
    query_idx: np.ndarray, limits: np.ndarray, row_proj: np.ndarray
) -> Iterator[_SearchRange]:
    """Yield row ranges, each with the queries whose limit is at least the projection of its first row.

    ``limits`` and ``row_proj`` must be sorted in ascending order.
    """
    start = 0
    while start < len(row_proj):
        active = query_idx[limits.searchsorted(row_proj[start]) :]
        # Far along the axis, and with few queries, a longer range is cheaper than an extra matrix product.
        extra_rows = start // 2 + _SMALLEST_PRODUCT // len(active)
        stop = min(start + _STEP_ROWS * (1 + extra_rows // _STEP_ROWS), len(row_proj))
        yield active, start, stop
        start = stop


class _TopKMatches:
    """Tracks the running top ``k`` matches of each query.

    Dot products are computed in float32, and only candidates that meet a query's threshold (``floor``) are rescored in
    float64. The threshold is the current k-th best score minus the maximum rounding error, so no true match is
    filtered out. Each match is packed into one integer key that orders by query, distance and corpus position, which
    sorts many times faster than three columns.
    """

    def __init__(
        self, queries: np.ndarray, corpus: np.ndarray, k: int, ranking: Ranking
    ):
        self.queries = queries
        self.corpus = corpus
        self.k = k
        self.ranking = ranking
        self.slack = _float32_error_bound(queries)
        # Augmented queries end in the threshold and augmented rows in -1, so their dot product is cosine - threshold.
        self.rough = _augment_float32(queries, -np.inf)
        self.floor = self.rough[:, -1]
        self.key_shape = (len(queries), _DISTANCES, len(corpus))
        self.keys = np.empty(0, np.int64)
        self.waiting, self.n_waiting = [], 0

    @staticmethod
    def most_queries(corpus_rows: int) -> int:
        """Return the maximum number of queries per batch, capped so that the packed keys fit in 64 bits."""
        return min(
            np.iinfo(np.int64).max // (_DISTANCES * max(corpus_rows, 1)),
            _QUERIES_AT_ONCE,
        )

    def floor_at(self, distance: np.ndarray) -> np.ndarray:
        """Return the score threshold that accepts every match within ``distance``."""
        return (1 if self.ranking == "nearest" else 0) - distance - self.slack

    def screen(
        self, query_idx: np.ndarray, positions: np.ndarray, rows: np.ndarray
    ) -> None:
        """Compare the queries at ``query_idx`` with the corpus at ``positions`` and buffer the candidate matches.

        ``rows`` holds the augmented float32 vectors for those positions.
        """
        queries_f32 = self.rough.take(query_idx, axis=0)
        unset = np.flatnonzero(queries_f32[:, -1] == -np.inf)
        if len(unset) and len(positions) > self.k:
            scores = queries_f32[unset, :-1] @ rows[:, :-1].T
            scores = scores if self.ranking == "nearest" else -np.abs(scores)
            queries_f32[unset, -1] = self.floor[query_idx[unset]] = (
                np.partition(scores, -self.k, axis=1)[:, -self.k] - self.slack
            )
        elif len(unset):
            queries_f32[unset, -1] = -2
        is_candidate = self._reach_floor(queries_f32, rows)
        if not is_candidate.any():
            return
        row, column = np.divmod(_sparse_flatnonzero(is_candidate), len(positions))
        self.waiting.append((query_idx[row], positions[column]))
        self.n_waiting += len(row)
        if self.n_waiting > self.k * len(self.queries):
            self._admit_waiting()

    def finish(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's query index, corpus position and similarity, ordered by query and then best first."""
        if self.waiting:
            self._admit_waiting()
        query, _, position = np.unravel_index(self.keys, self.key_shape)
        return query, position, self._similarity(query, position)

    def _reach_floor(self, queries_f32: np.ndarray, rows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(rows.T)
        is_candidate = np.empty((len(queries_f32), len(rows)), bool)
        batch_size = max(_DIRECT_PRODUCT_TERMS // rows.size, 16)
        for offset in range(0, len(queries_f32), batch_size):
            batch = queries_f32[offset : offset + batch_size]
            out = is_candidate[offset : offset + batch_size]
            if self.ranking == "nearest":
                np.greater_equal(batch @ columns, 0, out=out)
            else:
                np.less_equal(
                    np.abs(batch[:, :-1] @ columns[:-1]), -batch[:, -1:], out=out
                )
        return is_candidate

    def _similarity(self, query: np.ndarray, position: np.ndarray) -> np.ndarray:
        cosines = np.empty(len(query))
        for start in range(0, len(query), _PAIRS_AT_ONCE):
            pairs = slice(start, start + _PAIRS_AT_ONCE)
            cosines[pairs] = np.einsum(
                "ij,ij->i", self.queries[query[pairs]], self.corpus[position[pairs]]
            )
        return np.rint(cosines * _UNITS).astype(np.int64)

    def _admit_waiting(self) -> None:
        query, position = map(np.concatenate, zip(*self.waiting))
        distance = _distance(self._similarity(query, position), self.ranking)
        keys = np.sort(
            np.r_[
                self.keys,
                np.ravel_multi_index((query, distance, position), self.key_shape),
            ]
        )
        query, distance, _ = np.unravel_index(keys, self.key_shape)
        rank = (
            np.arange(len(keys))
            - np.searchsorted(query, np.arange(len(self.queries)))[query]
        )
        is_kth = rank == self.k - 1
        self.floor[query[is_kth]] = self.floor_at(distance[is_kth] / _UNITS)
        self.keys, self.waiting, self.n_waiting = keys[rank < self.k], [], 0
