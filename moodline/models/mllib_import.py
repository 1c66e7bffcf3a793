"""Import saved MLlib models into the model store without retraining."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from moodline.models.forest import read_mllib_trees
from moodline.models.logistic import LogisticModel, weights_table
from moodline.models.store import FittedModel, ModelStore, StoredModel
from moodline.sources import files


def _resolve_best_model_path(spark: SparkSession, path: str) -> str:
    """Return the ``bestModel`` subfolder if ``path`` is a saved ``CrossValidatorModel``, otherwise ``path``."""
    return f"{path}/bestModel" if files.exists(spark, f"{path}/bestModel") else path


def import_mllib_models(
    store: ModelStore, word2vec: str, logreg: str, forest: str
) -> list[StoredModel]:
    """Import an embedding and the two classifiers trained on it from their MLlib model paths into ``store``."""
    spark = store.spark
    logreg_model = LogisticRegressionModel.load(_resolve_best_model_path(spark, logreg))
    weights = weights_table(
        spark,
        LogisticModel(
            np.r_[logreg_model.intercept, logreg_model.coefficients.toArray()]
        ),
    )
    trees = read_mllib_trees(spark, _resolve_best_model_path(spark, forest))
    vectors = Word2VecModel.load(word2vec).getVectors()
    embedding = store.adopt_embedding(
        vectors.withColumn("vector", vector_to_array(vectors["vector"], "float32"))
    )

    def save_classifier(kind: str, table: DataFrame, path: str) -> StoredModel:
        return store.save(
            kind,
            FittedModel(table, n_rows=0, parameters={"imported_from": path}),
            embedding.card.uid,
        )

    return [
        embedding,
        save_classifier("logreg", weights, logreg),
        save_classifier("forest", trees, forest),
    ]
