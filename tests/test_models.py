"""Tests for the embedding, both classifiers and the model store, using MLlib as the reference where possible."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator

from moodline import cli
from moodline.models.embedding import Embedding
from moodline.models.forest import ForestParams, prune_trees, fit_trees, to_forest
from moodline.models.logistic import (
    LogisticModel,
    LogisticParams,
    fit_logistic,
    fit_logistic_models,
    weights_table,
)
from moodline.models.scoring import Scorer
from moodline.models.store import FittedModel, ModelStore
from moodline.models.tfidf import fit_tfidf, score_tfidf
from moodline.operators.arrow import to_lists, to_matrix
from moodline.sources.tables import read_table
from tests import planted
from tests.support import (
    assert_same_rows,
    broadcast_limit,
    physical_plan,
    roc_area,
    to_sorted_rows,
)


def make_noisy_examples(n: int = 600) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    features = rng.normal(size=(n, 4)) * [1, 10, 0.01, 1] + [0, 5, 0, 1]
    return features, (features @ [1, 0.1, -80, 0] + rng.logistic(size=n) > 0).astype(
        "i4"
    )


def as_examples(spark, features, labels):
    folds = np.arange(len(labels), dtype="i4") % 3
    columns = {
        "fold": folds,
        "label": np.asarray(labels, "i4"),
        "features": to_lists(np.asarray(features, float)),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def as_vectors(examples):
    return examples.withColumn("features", array_to_vector(examples["features"]))


@pytest.fixture(scope="module")
def tokens(spark):
    rows = [
        (i, label, text.strip("!").split())
        for i, (label, text) in enumerate(planted.generate_tweets(800, 5))
    ]
    rows += [
        (-1, 0, []),
        (-2, 1, ["rare"] * 9),
        (-3, 1, ["alone"] * 10),
        (-4, 1, ["love", "unheard", "love"]),
    ]
    return spark.createDataFrame(
        rows, "id BIGINT, label INT, tokens ARRAY<STRING>"
    ).coalesce(2)


@pytest.mark.parametrize(
    "limit",
    [1 << 30, 1000, 0],
    ids=["all broadcast", "rare words joined", "all joined"],
)
def test_text_vectors_match_mllib(spark, tokens, limit):
    model = Word2Vec(
        vectorSize=5, minCount=10, seed=1, inputCol="tokens", outputCol="theirs"
    ).fit(tokens)
    with broadcast_limit(spark, limit):
        embedding = Embedding(
            model.getVectors().select(
                "word", vector_to_array("vector", "float32").alias("vector")
            )
        )
    result = embedding.with_features(
        model.transform(tokens).withColumn("theirs", vector_to_array("theirs"))
    ).toArrow()
    assert len(result) == 804 and np.allclose(
        to_matrix(result["features"]), to_matrix(result["theirs"]), rtol=0, atol=1e-12
    )


def test_empty_embedding_returns_zero_vectors(spark, tokens):
    embedding = Embedding(spark.createDataFrame([], "word STRING, vector ARRAY<FLOAT>"))
    assert to_sorted_rows(
        embedding.with_features(tokens).select("features").distinct()
    ) == [([0.0] * 30,)]


def test_embedding_rejects_streaming_input_even_when_small(spark):
    embedding = Embedding(
        spark.createDataFrame([("a", [1.0])], "word STRING, vector ARRAY<FLOAT>")
    )
    with pytest.raises(TypeError, match="batch by batch"):
        embedding.with_features(
            spark.readStream.format("rate").load().selectExpr("array('a') AS tokens")
        )


def test_scoring_uses_one_python_udf_and_no_shuffle(spark, data_dir):
    scored = Scorer.pretrained(spark, data_dir).score(
        read_table(spark, data_dir, "labelled_tweets")
    )
    plan = physical_plan(scored.select("item_id", "pred_logreg", "score_forest"))
    assert (
        plan.count("ArrowEvalPython")
        == plan.count("mean_vector(")
        == plan.count("{2,}")
        == 1
    )
    assert "Exchange" not in plan and "sentiment" not in plan


def test_logistic_fits_match_mllib(spark):
    examples = as_examples(spark, *make_noisy_examples())
    param_grid = [
        LogisticParams(0.0, True),
        LogisticParams(0.1, True),
        LogisticParams(0.01, False),
    ]
    for params, fit in zip(
        param_grid,
        fit_logistic_models(examples, [(params, None) for params in param_grid]),
    ):
        estimator = LogisticRegression(
            regParam=params.penalty, fitIntercept=params.has_intercept, tol=1e-10
        )
        mllib_model = estimator.fit(as_vectors(examples))
        assert fit.objective == pytest.approx(
            mllib_model.summary.objectiveHistory[-1], abs=1e-9
        )
        assert fit.model.weights == pytest.approx(
            [mllib_model.intercept, *mllib_model.coefficients], rel=1e-3
        )
        assert fit.n_rows == 600 and fit.n_iterations < 10


def test_logistic_fit_is_independent_of_partition_count(spark):
    examples = as_examples(spark, *make_noisy_examples())
    baseline_fit, repartitioned_fit = (
        fit_logistic_models(df, [(LogisticParams(), None)], max_iterations=1)[0]
        for df in (examples, examples.repartition(70))
    )
    assert repartitioned_fit.model.weights == pytest.approx(baseline_fit.model.weights)


def test_logistic_fit_handles_constant_and_collinear_features(spark):
    features, labels = make_noisy_examples()
    padded = np.column_stack(
        [features, np.full(600, 0.1), np.zeros(600), 2 * features[:, 0]]
    )
    baseline, fit = (
        fit_logistic(as_examples(spark, x, labels), LogisticParams(0.0, False))
        for x in (features, padded)
    )
    assert list(fit.model.weights[[0, 5, 6]]) == [0, 0, 0]
    assert fit.log_loss == pytest.approx(baseline.log_loss, abs=1e-10)


def test_separable_classes_give_finite_weights_and_near_zero_loss(spark):
    features, _ = make_noisy_examples(40)
    fit = fit_logistic(as_examples(spark, features, features[:, 0] > 0))
    assert fit.log_loss < 1e-3 and np.isfinite(fit.model.weights).all()


@pytest.mark.parametrize("condition", ["label = 0", "label = 1", "false"])
def test_logistic_fit_requires_both_classes(spark, condition):
    with pytest.raises(ValueError, match="both classes"):
        fit_logistic(as_examples(spark, *make_noisy_examples()).where(condition))


def test_stored_forest_matches_mllib_and_can_be_pruned(spark):
    features, labels = make_noisy_examples()
    examples = as_examples(spark, features, labels)
    trees = fit_trees(examples, ForestParams(max_depth=4, n_trees=6), seed=3)
    sorted_examples = as_vectors(examples.sortWithinPartitions("features"))
    mllib_model = RandomForestClassifier(maxDepth=4, numTrees=6, seed=3).fit(
        sorted_examples
    )
    expected = [
        row.probability[1]
        for row in mllib_model.transform(as_vectors(examples)).collect()
    ]
    forest = to_forest(trees)
    assert forest.score(features) == pytest.approx(expected, abs=1e-12)

    pruned = to_forest(prune_trees(trees, ForestParams(max_depth=2, n_trees=4)))
    assert (pruned.depth, len(pruned.roots)) == (2, 4)
    assert pruned.score(features) == pytest.approx(
        forest.tree_scores(features, 2)[:4].mean(axis=0)
    )


def test_pruned_forest_matches_quality_of_forest_trained_at_same_size(spark):
    features, labels = make_noisy_examples(4000)
    examples = as_examples(spark, features[:2000], labels[:2000])
    params = ForestParams(max_depth=4, n_trees=20)
    pruned, baseline = (
        to_forest(trees)
        for trees in (
            prune_trees(fit_trees(examples), params),
            fit_trees(examples, params),
        )
    )
    scores = [forest.score(features[2000:]) for forest in (pruned, baseline)]
    assert (pruned.depth, len(pruned.roots)) == (baseline.depth, len(baseline.roots))
    assert roc_area(scores[0], labels[2000:]) == pytest.approx(
        roc_area(scores[1], labels[2000:]), abs=0.01
    )
    assert np.corrcoef(scores)[0, 1] > 0.97


def test_tfidf_weights_minimise_regularised_loss(tokens):
    rows = tokens.orderBy("id").collect()
    model = fit_tfidf(tokens)
    intercept, *words = model.orderBy("word").collect()
    counts = np.array([[row.tokens.count(word.word) for word in words] for row in rows])
    assert {"alone", "love"} <= {word.word for word in words} and counts.sum(
        axis=0
    ).min() == 10
    features = counts * np.log((len(rows) + 1) / ((counts > 0).sum(axis=0) + 1))
    weights = np.array([word.weight for word in words])
    scores = 1 / (1 + np.exp(-features @ weights - intercept.weight))
    errors = scores - [row.label for row in rows]
    assert (
        np.abs([errors.mean(), *(errors @ features / len(rows) + 0.01 * weights)]).max()
        < 1e-4
    )
    assert [
        row.score for row in score_tfidf(tokens, model, "id").orderBy("id").collect()
    ] == pytest.approx(scores)
    with pytest.raises(ValueError, match="both classes"):
        fit_tfidf(tokens.where("label = 1"))


def test_tfidf_with_empty_vocabulary_predicts_class_prior(tokens):
    scores = score_tfidf(tokens, fit_tfidf(tokens, min_count=10**6), "label").toPandas()
    assert scores.score.to_numpy() == pytest.approx(scores.label.mean())


def test_forest_is_independent_of_row_order_within_partition(spark):
    features, labels = make_noisy_examples()
    orderings = (
        as_examples(spark, features[::step], labels[::step]).coalesce(1)
        for step in (1, -1)
    )
    assert_same_rows(
        *(
            fit_trees(examples, ForestParams(max_depth=3, n_trees=2))
            for examples in orderings
        )
    )


def test_forest_routes_threshold_ties_left_and_supports_single_leaf_trees(spark):
    leaf = (None, None, None, None)
    trees = [
        (1, [(2, 0.5, 3, 2, 5, 5), (*leaf, 0, 4), (*leaf, 3, 1)]),
        (2, [(*leaf, 1, 1)]),
    ]
    node_schema = "feature_no INT, threshold DOUBLE, left_pos INT, right_pos INT, n_negative BIGINT, n_positive BIGINT"
    forest = to_forest(
        spark.createDataFrame(
            trees, f"tree_id BIGINT, nodes ARRAY<STRUCT<{node_schema}>>"
        )
    )
    assert list(forest.score(np.array([[9, 0.5], [-9, 0.6]]))) == [0.375, 0.75]


def test_imported_mllib_models_reproduce_original_scores(spark, tokens, tmp_path):
    word2vec = Word2Vec(
        vectorSize=4, seed=1, inputCol="tokens", outputCol="features"
    ).fit(tokens)
    embedded = word2vec.transform(tokens)
    cross_validator = CrossValidator(
        estimator=LogisticRegression(maxIter=3),
        estimatorParamMaps=[{}],
        evaluator=BinaryClassificationEvaluator(),
    )
    mllib_models = {
        "word2vec": word2vec,
        "logreg": cross_validator.setNumFolds(2).fit(embedded),
        "forest": RandomForestClassifier(numTrees=3, maxDepth=3).fit(embedded),
    }
    for name, model in mllib_models.items():
        model.save(f"{tmp_path}/{name}")
    cli.main(
        [
            "import",
            *(f"--{name}={tmp_path}/{name}" for name in (*mllib_models, "models")),
        ]
    )

    scorer = Scorer.from_store(ModelStore(spark, f"{tmp_path}/models"), stop_words=[])
    actual = scorer.score_features(scorer.embedding.with_features(tokens))
    for name in scorer.classifiers:
        expected = (
            mllib_models[name]
            .transform(embedded)
            .select("id", vector_to_array("probability")[1].alias(f"score_{name}"))
        )
        assert_same_rows(actual.select(expected.columns), expected)


def weights(spark, *values: float) -> FittedModel:
    return FittedModel(
        weights_table(spark, LogisticModel(np.array(values))), n_rows=1, parameters={}
    )


def test_store_ignores_partially_written_models(spark, tmp_path):
    complete_version = Path(
        ModelStore(spark, f"{tmp_path}/whole")
        .save("logreg", weights(spark, 1.0, 2.0), "e")
        .folder
    )
    no_card, truncated_card, no_table = (
        tmp_path / f"broken/logreg/version-00000{number}" for number in (1, 2, 3)
    )
    for version in (no_card, truncated_card):
        shutil.copytree(
            complete_version, version, ignore=shutil.ignore_patterns("*card*")
        )
    (truncated_card / "card.json").write_text('{"uid": ')
    shutil.copytree(
        complete_version, no_table, ignore=shutil.ignore_patterns("*part-*")
    )

    store = ModelStore(spark, f"{tmp_path}/broken")
    assert store.find("logreg") is None
    with pytest.raises(FileNotFoundError, match="train one first"):
        store.require("logreg")
    store.save("logreg", weights(spark, 3.0, 4.0), "e")
    assert list(store.require("logreg", "e").model.weights) == [3.0, 4.0]
