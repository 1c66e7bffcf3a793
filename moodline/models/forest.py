"""Random forests: trained with MLlib, stored as a table of trees, and scored from flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.columns import named_exprs
from moodline.functions.sampling import SEED
from moodline.sources.scratch import scratch_path
from moodline.sources.tables import SCHEMAS, create_small_table

# Every task holds the whole forest in memory, at 32 bytes per node. The default parameters give at most 61,410 nodes.
MAX_NODES = 4_000_000

# How often the node ID cache is checkpointed to shared storage, so losing an executor recomputes only a few levels.
_PASSES_PER_CHECKPOINT = 6

# Declares two classes up front, which saves MLlib a pass over the data and works even if a fold is missing a class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# The fields of a saved MLlib forest needed for scoring. Node ids start at 0 within each tree, root first.
_MLLIB_NODE_SCHEMA = (
    "treeID INT, nodeData STRUCT<id INT, impurityStats ARRAY<DOUBLE>, leftChild INT, rightChild INT, "
    "split STRUCT<featureIndex INT, leftCategoriesOrThreshold ARRAY<DOUBLE>>>"
)


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters that control the size of a random forest."""

    max_depth: int = 10
    n_trees: int = 30


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest as flat node arrays. ``children`` has two entries per node, and leaves point to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    positive_share: np.ndarray
    depth: int

    def tree_scores(self, features: np.ndarray, max_depth: int) -> np.ndarray:
        """Return, per tree and row, the positive class fraction of the node reached within ``max_depth`` splits."""
        values = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        scores = np.empty((len(self.roots), len(features)))
        for tree, node in enumerate(self.roots):
            for _ in range(min(max_depth, self.depth)):
                goes_right = (
                    values[row_offsets + self.feature[node]] > self.threshold[node]
                )
                node = self.children[2 * node + goes_right]
            scores[tree] = self.positive_share[node]
        return scores

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1: its leaf's positive class fraction, averaged over all trees."""
        return sum(self.tree_scores(features, self.depth)) / len(self.roots)


def fit_trees(
    examples: DataFrame, params: ForestParams = ForestParams(), seed: int = SEED
) -> DataFrame:
    """Fit a forest on ``label`` and ``features``, and return it as a ``forest_trees`` table."""
    model_path = scratch_path(examples.sparkSession, "forest")
    # MLlib samples rows and caches their node ids by position, so a recomputed partition must keep the same row order.
    vectors = examples.sortWithinPartitions(
        F.expr("features[0]"), "features", "label"
    ).select(
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        array_to_vector(F.col("features")).alias("features"),
    )
    model = RandomForestClassifier(
        numTrees=params.n_trees,
        maxDepth=params.max_depth,
        impurity="gini",
        maxBins=32,
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        cacheNodeIds=True,
        checkpointInterval=_PASSES_PER_CHECKPOINT,
        seed=seed,
    ).fit(vectors)
    model.save(model_path)
    return read_mllib_trees(examples.sparkSession, model_path)


def read_mllib_trees(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved MLlib forest as a ``forest_trees`` table. Only the saved model exposes class counts to Python."""
    node = """struct(
        if(leftChild < 0, NULL, split.featureIndex + 1) AS feature_no,
        if(leftChild < 0, NULL, get(split.leftCategoriesOrThreshold, 0)) AS threshold,
        if(leftChild < 0, NULL, leftChild + 1) AS left_pos,
        if(leftChild < 0, NULL, rightChild + 1) AS right_pos,
        bigint(impurityStats[0]) AS n_negative,
        bigint(impurityStats[1]) AS n_positive)"""
    nodes = (
        spark.read.schema(_MLLIB_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .selectExpr("treeID + 1L AS tree_id", "nodeData.*")
    )
    return nodes.groupBy("tree_id").agg(
        *named_exprs(nodes=f"sort_array(collect_list(struct(id, {node} AS node))).node")
    )


def prune_trees(trees: DataFrame, params: ForestParams) -> DataFrame:
    """Prune a forest to ``params``. Trees are built independently and top-down, so no refit is needed."""
    selected = trees.filter(f"tree_id <= {params.n_trees}").toArrow().to_pylist()
    pruned = [
        {**tree, "nodes": _truncate_to_depth(tree["nodes"], params.max_depth)}
        for tree in selected
    ]
    return create_small_table(trees.sparkSession, pruned, SCHEMAS["forest_trees"])


def _truncate_to_depth(nodes: list[dict], max_depth: int) -> list[dict]:
    """Return the nodes within ``max_depth`` splits of the root, in breadth-first order."""
    pruned, queue = [], [(nodes[0], 0)]
    for node, depth in queue:
        if node["feature_no"] is None or depth == max_depth:
            pruned.append(
                {"n_negative": node["n_negative"], "n_positive": node["n_positive"]}
            )
        else:
            queue += [
                (nodes[node[child] - 1], depth + 1)
                for child in ("left_pos", "right_pos")
            ]
            pruned.append({**node, "left_pos": len(queue) - 1, "right_pos": len(queue)})
    return pruned


def to_forest(trees: DataFrame) -> Forest:
    """Load a ``forest_trees`` table. Its size is bounded by the hyperparameters, regardless of training set size."""
    n_nodes = trees.selectExpr("sum(size(nodes))").first()[0] or 0
    if not 0 < n_nodes <= MAX_NODES:
        raise ValueError(
            f"a forest must have from 1 to {MAX_NODES} nodes, but this one has {n_nodes}"
        )
    node_lists = trees.toArrow().sort_by("tree_id")["nodes"]
    sizes = np.asarray(pc.list_value_length(node_lists), np.int64)
    nodes = pc.list_flatten(node_lists)

    def get_field(name: str) -> np.ndarray:
        return np.asarray(pc.struct_field(nodes, name).fill_null(0))

    roots = np.cumsum(sizes) - sizes
    is_leaf = get_field("feature_no") == 0
    children = (
        np.column_stack([get_field("left_pos"), get_field("right_pos")])
        + np.repeat(roots, sizes)[:, None]
        - 1
    )
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
    depth, frontier = 0, roots
    while not is_leaf[frontier].all():
        depth = depth + 1
        frontier = children[frontier[~is_leaf[frontier]]].ravel()
    # Avoid division by zero: with very few rows, a tree's bootstrap sample can be empty.
    positive_share = get_field("n_positive") / np.maximum(
        get_field("n_negative") + get_field("n_positive"), 1
    )
    feature = np.maximum(get_field("feature_no").astype(np.int64) - 1, 0)
    return Forest(
        roots, feature, get_field("threshold"), children.ravel(), positive_share, depth
    )
