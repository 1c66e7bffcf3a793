"""Shuffle, comparison and memory bounds for neighbour search on a corpus that exceeds the broadcast limit."""

import time
import tracemalloc

import numpy as np
import pytest

from moodline.operators.neighbours import NeighbourIndex, blocks, index, tiles
from tests.support import top_k_indices, broadcast_limit, cosine_matrix
from tests.test_neighbours import edge_case_vectors, search_neighbour_ids, vector_table


def shuffled_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_approximate_search_shuffle_is_proportional_to_input_size(spark):
    vectors = np.random.default_rng(1).normal(size=(8000, 30))
    with broadcast_limit(spark, 0):
        bytes_before = shuffled_bytes(spark)
        knn_index = NeighbourIndex(
            spark.createDataFrame(vector_table(vectors)),
            30,
            1,
            recall=0.97,
            block_rows=2000,
        )
        assert search_neighbour_ids(knn_index, spark, vectors) == [
            [query_id] for query_id in range(8000)
        ]
    assert shuffled_bytes(spark) - bytes_before < 6 * vectors.nbytes


def test_garbage_collected_index_unpersists_its_rdds(spark):
    def get_persisted_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    ids_before = get_persisted_rdd_ids()
    with broadcast_limit(spark, 0):
        df = spark.createDataFrame(vector_table(np.eye(3)))
        result = NeighbourIndex(df, 3, 1).search(df)
    deadline = time.monotonic() + 30
    while get_persisted_rdd_ids() - ids_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not get_persisted_rdd_ids() - ids_before
    assert sorted(result.selectExpr("id", "neighbours.id").collect()) == [
        (0, [0]),
        (1, [1]),
        (2, [2]),
    ]


def test_outlier_does_not_force_full_scan_of_its_cell(monkeypatch):
    rng = np.random.default_rng(2)
    cells = np.arange(16_000) % 8
    corpus = np.eye(8)[cells] + rng.normal(size=(16_000, 8)) / 20
    corpus[:8] *= -1
    queries = corpus[8:520] + 0.01
    comparison_counts = []
    original_screen = blocks._TopKMatches.screen

    def spy_screen(self, query_indices, positions, rows):
        comparison_counts.append(len(query_indices) * len(positions))
        original_screen(self, query_indices, positions, rows)

    monkeypatch.setattr(blocks._TopKMatches, "screen", spy_screen)
    block = blocks.make_block(vector_table(corpus).append_column("cell", [cells]), 10)
    result = blocks.search_block(
        block, queries, np.empty((512, 0), int), 10, "nearest", np.full(512, 0.05)
    )
    assert [
        [match["id"] for match in row] for row in result.to_pylist()
    ] == top_k_indices(cosine_matrix(queries, corpus), 10)
    assert sum(comparison_counts) < len(queries) * len(corpus) / 4


def test_large_query_batch_prunes_distant_rows_of_overlapping_clusters(monkeypatch):
    rng = np.random.default_rng(6)
    cells = np.arange(28_000) % 4
    corpus, queries = (
        np.eye(30)[cells] + np.eye(30)[4] + rng.normal(size=(28_000, 30)) / 5
        for _ in range(2)
    )
    similarity = cosine_matrix(queries[::101], corpus)
    comparison_counts = []
    original_screen = blocks._TopKMatches.screen
    radii = np.full(len(queries), 1.001 - np.sort(similarity)[:, -10].min())

    def spy_screen(self, query_indices, positions, rows):
        comparison_counts.append(len(query_indices) * len(positions))
        original_screen(self, query_indices, positions, rows)

    monkeypatch.setattr(blocks._TopKMatches, "screen", spy_screen)
    block = blocks.make_block(vector_table(corpus).append_column("cell", [cells]), 10)
    result = blocks.search_block(
        block, queries, np.empty((len(queries), 0), int), 10, "nearest", radii
    )
    assert [
        [match["id"] for match in row] for row in result[::101].to_pylist()
    ] == top_k_indices(similarity, 10)
    assert sum(comparison_counts) < len(queries) * len(corpus) * 0.6


@pytest.mark.parametrize(
    "size, has_reach", [(1, True), (2, True), (3, False), (8, True)]
)
def test_query_clustering_keeps_neighbours_on_search_radius_boundary(
    monkeypatch, size, has_reach
):
    corpus, queries = (
        np.random.default_rng(size).integers(-6, 7, (2, 900, size)).astype(float)
    )
    block = blocks.make_block(
        vector_table(corpus).append_column("cell", [np.zeros(900, int)]), 5
    )
    expected = blocks.find_matches(
        block, queries, np.zeros((900, 1), int), 5, "nearest"
    )
    radii = (
        blocks.kth_distances(expected, 900, 5, "nearest")
        if has_reach
        else np.full(900, np.inf)
    )
    for name, value in {
        "_CLUSTER_ROWS": 40,
        "_STEP_ROWS": 1,
        "_SMALLEST_PRODUCT": 0,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    assert (
        blocks.find_matches(
            block, queries, np.empty((900, 0), int), 5, "nearest", radii
        )
        == expected
    )


def test_orthogonal_search_avoids_shuffling_top_k_of_every_block(spark):
    rng = np.random.default_rng(3)
    corpus = rng.normal(size=(6400, 8))
    queries = np.r_[rng.normal(size=(100, 8)), edge_case_vectors(20, 4)]
    with broadcast_limit(spark, 0):
        knn_index = NeighbourIndex(
            spark.createDataFrame(vector_table(corpus)), 8, 50, block_rows=400
        )
        bytes_before = shuffled_bytes(spark)
        result = knn_index.search(
            spark.createDataFrame(vector_table(queries)), "orthogonal"
        )
        n_bytes = shuffled_bytes(spark) - bytes_before
    ids = [ids for _, ids in sorted(result.selectExpr("id", "neighbours.id").collect())]
    assert ids == top_k_indices(-np.abs(cosine_matrix(queries, corpus)), 50)
    assert n_bytes < 4 * 16 * 50 * len(queries)


def test_search_does_not_copy_all_matched_vectors():
    rng = np.random.default_rng(5)
    corpus = rng.normal(size=(3000, 30))
    queries = rng.normal(size=(16_000, 30))
    block = blocks.make_block(
        vector_table(corpus).append_column("cell", [np.zeros(3000, int)]), 10
    )
    tracemalloc.start()
    try:
        blocks.search_block(block, queries, np.zeros((16_000, 1), int), 10, "nearest")
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 60 << 20


def test_exact_search_first_pass_scales_with_batches_plus_blocks(spark, monkeypatch):
    corpus, queries = np.random.default_rng(7).normal(size=(2, 2700, 8))
    first_pass_tiles = spark.sparkContext.accumulator(0)
    original_search_tile = tiles._search_tile

    def spy_search_tile(query_batch, *args):
        first_pass_tiles.add(int("reach" not in query_batch.column_names))
        return original_search_tile(query_batch, *args)

    monkeypatch.setattr(tiles, "_search_tile", spy_search_tile)
    with broadcast_limit(spark, 0):
        knn_index = NeighbourIndex(
            spark.createDataFrame(vector_table(corpus)), 8, block_rows=500
        )
        assert search_neighbour_ids(knn_index, spark, queries) == top_k_indices(
            cosine_matrix(queries, corpus), 10
        )
    assert 6 <= first_pass_tiles.value <= 16


def test_exact_index_uses_few_centroids(spark):
    corpus = np.random.default_rng(8).normal(size=(16_000, 4))
    with broadcast_limit(spark, 0):
        knn_index = NeighbourIndex(
            spark.createDataFrame(vector_table(corpus)), 4, block_rows=8000
        )
    assert 32 < len(knn_index.centres) < 80


@pytest.mark.parametrize("k", [1, 10, 50])
def test_search_radius_is_tight_upper_bound_on_kth_distance(k):
    corpus = edge_case_vectors(5000, 1)
    queries = edge_case_vectors(700, 2)
    cells = np.r_[np.arange(4995) % 2, [2] * 5]
    probed_cells = np.arange(700)[:, None] % 4
    block = blocks.make_block(
        vector_table(corpus).append_column("cell", [cells]), 2 * k
    )
    lower_bounds = blocks.best_matches(
        blocks.similarity_lower_bounds(block, queries, probed_cells, k), k, "nearest"
    )
    radii = blocks.kth_distances(lower_bounds, 700, k, "nearest")
    distances_at_k, distances_at_2k = (
        blocks.kth_distances(
            blocks.find_matches(block, queries, probed_cells, n, "nearest"),
            700,
            n,
            "nearest",
        )
        for n in (k, 2 * k)
    )
    assert (distances_at_k <= radii).all() and (radii <= distances_at_2k + 1e-5).all()
    assert np.array_equal(np.isinf(radii), np.isinf(distances_at_k))


def test_queries_skip_blocks_outside_their_search_radius(monkeypatch):
    rng = np.random.default_rng(9)
    corpus, distant_queries = (
        np.eye(8)[axis] + rng.normal(size=(4000, 8)) / 50 for axis in (0, 1)
    )
    queries = np.r_[corpus[:20], distant_queries]
    query_counts = []
    original_init = blocks._TopKMatches.__init__

    def spy_init(self, active_queries, *args):
        query_counts.append(len(active_queries))
        original_init(self, active_queries, *args)

    monkeypatch.setattr(blocks._TopKMatches, "__init__", spy_init)
    block = blocks.make_block(
        vector_table(corpus).append_column("cell", [np.zeros(4000, int)]), 1
    )
    matches = blocks.find_matches(
        block, queries, np.empty((4020, 0), int), 1, "nearest", np.full(4020, 0.1)
    )
    assert matches["_query"].to_pylist() == matches["id"].to_pylist() == list(range(20))
    assert sum(query_counts) == 20
