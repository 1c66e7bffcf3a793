"""Tests for all three neighbour search plans against brute force, and for jobs that cannot be expressed in SQL."""

import numpy as np
import pyarrow as pa
import pytest

from moodline.models.knn import with_vote
from moodline.operators.arrow import to_lists, to_matrix
from moodline.operators.neighbours import NeighbourIndex
from moodline.operators.neighbours.blocks import make_block, search_block
from moodline.operators.neighbours.partitioned import merge_neighbour_lists
from moodline.plans import shared_sql
from tests.support import (
    top_k_indices,
    broadcast_limit,
    cosine_matrix,
    physical_plan,
    to_sorted_rows,
    run_sql,
    sample_data,
)

# Broadcast limits that force each plan: the corpus fits, only the queries fit, or neither fits.
PLANS = {"broadcast": 1 << 30, "scan": 60_000, "tiles": 0}


def vector_table(vectors) -> pa.Table:
    ids = np.arange(len(vectors))
    return pa.table(
        {
            "id": ids,
            "label": (ids % 2).astype("i4"),
            "features": to_lists(np.asarray(vectors, float)),
        }
    )


def edge_case_vectors(n: int, seed: int) -> np.ndarray:
    """Generate random vectors, about a third identical, including zeros, scalar multiples and near-duplicates."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, 8))
    vectors[::3] = np.arange(8)
    vectors[1::50] = 0
    vectors[2::50] = np.arange(8) * rng.uniform(-3, 3, (len(vectors[2::50]), 1))
    vectors[4::50] = 1 + rng.normal(size=vectors[4::50].shape) * 1e-4
    return vectors


def search_neighbour_ids(index, spark, queries, ranking="nearest") -> list[list[int]]:
    result = index.search(spark.createDataFrame(vector_table(queries)), ranking)
    return [
        ids
        for _, ids in sorted(result.selectExpr("id", "neighbours.id AS ids").collect())
    ]


@pytest.mark.parametrize(
    "k, ranking, ids, prediction",
    [
        (2, "nearest", [1, 2], 1),
        (2, "orthogonal", [4, 3], 0),
        (4, "nearest", [1, 2, 3, 4], 1),
        (10, "nearest", [1, 2, 3, 4, 5], 0),
    ],
)
def test_neighbours_and_votes_match_hand_computed_results(
    spark, k, ranking, ids, prediction
):
    rows = [
        (1, 1, [1, 0]),
        (2, 1, [4, 3]),
        (3, 0, [3, 4]),
        (4, 0, [0, 1]),
        (5, 0, [-1, 0]),
        (6, 1, [0, 0]),
    ]
    corpus = spark.createDataFrame(rows, "id INT, label INT, features ARRAY<INT>")
    corpus = corpus.withColumn("features", corpus["features"].cast("array<double>"))
    result = NeighbourIndex(corpus, 2, k).search(corpus.filter("id IN (1, 6)"), ranking)
    votes = with_vote(result.selectExpr("id", "neighbours.id AS ids", "neighbours"))
    assert to_sorted_rows(votes.select("id", "ids", "prediction")) == [
        (1, ids, prediction),
        (6, [], None),
    ]


@pytest.mark.parametrize("ranking", ["nearest", "orthogonal"])
@pytest.mark.parametrize("k", [1, 10, 50])
def test_float32_screening_preserves_exact_results(k, ranking):
    corpus = edge_case_vectors(5000, 1)
    queries = edge_case_vectors(700, 2)
    block = make_block(
        vector_table(corpus).append_column("cell", [np.zeros(5000, int)]), k
    )
    result = search_block(
        block, queries, np.zeros((700, 1), int), k, ranking
    ).to_pylist()
    similarity = cosine_matrix(queries, corpus)
    expected = top_k_indices(
        similarity if ranking == "nearest" else -np.abs(similarity), k
    )
    assert [[match["id"] for match in row] for row in result] == expected
    assert [[match["similarity"] for match in row] for row in result] == [
        list(s[ids]) for s, ids in zip(similarity, expected)
    ]


def test_unprobed_cells_return_exact_top_k_within_search_radius():
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=(20, 3))
    cells = rng.integers(20, size=2000)
    corpus = centroids[cells] + rng.normal(size=(2000, 3)) / 8
    queries = rng.normal(size=(300, 3))
    probed_cells = rng.integers(20, size=(300, 2))
    radii = rng.uniform(0, 0.03, 300)
    block = make_block(vector_table(corpus).append_column("cell", [cells]), 10)
    result = search_block(
        block, queries, probed_cells, 10, "nearest", radii
    ).to_pylist()
    similarity = cosine_matrix(queries, corpus)
    similarity[
        (1 - similarity > radii[:, None])
        | (probed_cells[:, :, None] == cells).any(axis=1)
    ] = np.nan
    assert [[match["id"] for match in row] for row in result] == top_k_indices(
        similarity, 10
    )
    assert {0, 10} < set(map(len, result))


@pytest.mark.parametrize("plan", PLANS)
def test_exact_search_matches_brute_force(spark, plan):
    corpus = edge_case_vectors(1500, 3)
    queries = edge_case_vectors(500, 4)
    with broadcast_limit(spark, PLANS[plan]):
        index = NeighbourIndex(
            spark.createDataFrame(vector_table(corpus)), 8, block_rows=200
        )
        assert search_neighbour_ids(index, spark, queries) == top_k_indices(
            cosine_matrix(queries, corpus), 10
        )


@pytest.mark.parametrize("plan", PLANS)
def test_approximate_search_meets_recall_while_probing_subset_of_cells(spark, plan):
    corpus = edge_case_vectors(9000, 5)
    queries = edge_case_vectors(300, 6)
    with broadcast_limit(spark, PLANS[plan]):
        index = NeighbourIndex(
            spark.createDataFrame(vector_table(corpus)), 8, recall=0.97, block_rows=2000
        )
        approx = search_neighbour_ids(index, spark, queries)
    exact = top_k_indices(cosine_matrix(queries, corpus), 10)
    assert index.n_visits <= len(index.centres) / 4
    assert [len(set(ids)) for ids in approx] == [len(ids) for ids in exact]
    assert sum(
        len(set(ids) & set(exact_ids)) for ids, exact_ids in zip(approx, exact)
    ) >= 0.95 * sum(map(len, exact))


def test_recall_holds_for_unseen_queries_on_near_duplicate_corpus(spark):
    rng = np.random.default_rng(7)
    corpus = (
        np.repeat(rng.normal(size=(1000, 16)), 12, axis=0)
        + rng.normal(size=(12_000, 16)) / 20
    )
    queries = rng.normal(size=(500, 16))
    approx = search_neighbour_ids(
        NeighbourIndex(spark.createDataFrame(vector_table(corpus)), 16, recall=0.97),
        spark,
        queries,
    )
    exact = top_k_indices(cosine_matrix(queries, corpus), 10)
    assert (
        np.mean(
            [len(set(ids) & set(exact_ids)) for ids, exact_ids in zip(approx, exact)]
        )
        >= 9.5
    )


@pytest.mark.parametrize("plan", ["broadcast", "tiles"])
def test_zero_vector_corpus_returns_no_neighbours(spark, plan):
    with broadcast_limit(spark, PLANS[plan]):
        index = NeighbourIndex(
            spark.createDataFrame(vector_table(np.zeros((2000, 2)))), 2, recall=0.9
        )
        assert search_neighbour_ids(index, spark, [[1, 0], [0, 0]]) == [[], []]


def test_small_corpus_search_does_not_shuffle_queries(spark):
    df = spark.createDataFrame(vector_table(np.eye(3)))
    assert "Exchange" not in physical_plan(NeighbourIndex(df, 3).search(df))


def test_neighbour_lists_from_many_blocks_merge_hierarchically(spark):
    block_results = spark.range(60).selectExpr(
        "id % 2 AS query_key", "id div 2 AS block", "array(-id, id) AS neighbours"
    )
    assert to_sorted_rows(merge_neighbour_lists(block_results, 30, k=2, fan_in=3)) == [
        (0, [-58, -56]),
        (1, [-59, -57]),
    ]


def embed_with_sql(
    data_dir: str, texts: str, sort_key: str
) -> tuple[pa.Table, np.ndarray]:
    table = run_sql(
        data_dir, f"SELECT * FROM ({shared_sql.embedded(texts)}) ORDER BY {sort_key}"
    )
    return table, to_matrix(table["features"])


def majority_votes(
    neighbour_ids: list[list[int]], labels: np.ndarray
) -> list[int | None]:
    return [int(labels[ids].mean() >= 0.5) if ids else None for ids in neighbour_ids]


def assert_votes_mostly_match(votes: list, exact_votes: list) -> None:
    assert [vote is None for vote in votes] == [vote is None for vote in exact_votes]
    assert (
        np.mean(
            [
                actual != expected
                for actual, expected in zip(votes, exact_votes)
                if expected is not None
            ]
        )
        <= 0.05
    )


@pytest.fixture(params=["odd rows", "enough rows for cells"])
def folder(request, data_dir) -> str:
    return data_dir if request.param == "odd rows" else sample_data("sf0.01")
