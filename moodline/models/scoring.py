"""Compute scores and predictions from raw text using an embedding and the classifiers trained on it."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.scores import TIE_DECIMALS, predict
from moodline.models.embedding import Embedding
from moodline.models.forest import Forest
from moodline.models.logistic import LogisticModel
from moodline.models.store import CLASSIFIERS, ModelStore, StoredModel, load_model
from moodline.operators.arrow import to_matrix
from moodline.operators.cleaning import with_tokens
from moodline.operators.curves import evaluate_at_best_threshold, exact_curve
from moodline.session import run_concurrently
from moodline.sources.tables import read_stop_words


@dataclass(frozen=True)
class Scorer:
    """A scoring pipeline of stop words, an embedding and the classifiers trained on it, keyed by name.

    If the embedding fits within the broadcast limit, every transformation except ``evaluate`` is narrow and needs no
    shuffle.
    """

    stop_words: Collection[str]
    embedding: Embedding
    classifiers: Mapping[str, LogisticModel | Forest]

    @classmethod
    def pretrained(
        cls,
        spark: SparkSession,
        folder: str,
        classifiers: Sequence[str] = CLASSIFIERS,
        models: str | None = None,
    ) -> Scorer:
        """Load ``stop_words`` from ``folder``, and the models from the store at ``models`` or else from ``folder``."""
        if models:
            return cls.from_store(
                ModelStore(spark, models), read_stop_words(spark, folder), classifiers
            )
        loaders = [
            partial(load_model, spark, folder, kind)
            for kind in ("embedding", *classifiers)
        ]
        stop_words, embedding, *loaded = run_concurrently(
            spark, partial(read_stop_words, spark, folder), *loaders
        )
        return cls(stop_words, embedding, dict(zip(classifiers, loaded)))

    @classmethod
    def from_store(
        cls,
        store: ModelStore,
        stop_words: Collection[str],
        classifiers: Sequence[str] = CLASSIFIERS,
    ) -> Scorer:
        """Load the store's latest embedding and the classifiers trained on it."""
        embedding = store.require("embedding")
        stored_classifiers = {
            kind: store.require(kind, embedding.card.uid) for kind in classifiers
        }
        return cls.of({"embedding": embedding, **stored_classifiers}, stop_words)

    @classmethod
    def of(
        cls, models: Mapping[str, StoredModel], stop_words: Collection[str]
    ) -> Scorer:
        """Build a scorer from stored models keyed by kind."""
        loaded = {kind: stored.model for kind, stored in models.items()}
        return cls(stop_words, loaded.pop("embedding"), loaded)

    def embed(self, df: DataFrame, flags: bool = False) -> DataFrame:
        """Add ``tokens``, ``features`` and optionally the style flags, derived from the ``text`` column."""
        return self.embedding.with_features(with_tokens(df, self.stop_words, flags))

    def score_features(self, df: DataFrame) -> DataFrame:
        """Score the ``features`` column, adding ``score_NAME`` and ``pred_NAME`` for each classifier."""
        models = dict(self.classifiers)

        @F.arrow_udf(", ".join(f"score_{name} DOUBLE" for name in models))
        def class_scores(features: pa.Array) -> pa.Array:
            vectors = to_matrix(features)
            scores = [model.score(vectors) for model in models.values()]
            return pa.StructArray.from_arrays(
                scores, [f"score_{name}" for name in models]
            )

        scored = (
            df.withColumn("_scores", class_scores("features"))
            .selectExpr("*", "_scores.*")
            .drop("_scores")
        )
        return scored.withColumns(
            {f"pred_{name}": predict(scored[f"score_{name}"]) for name in models}
        )

    def score(self, df: DataFrame, flags: bool = False) -> DataFrame:
        """Add scores and predictions for the ``text`` column. Spark runs embedding and scoring in one Python call."""
        return self.score_features(self.embed(df, flags)).drop("features")

    def by_model(self, scored: DataFrame, *keep_cols: str) -> DataFrame:
        """Unpivot to one row per input and classifier: ``keep_cols``, ``model``, rounded ``score``, ``prediction``."""
        structs_sql = ", ".join(
            f"struct('{name}' AS model, round(score_{name}, {TIE_DECIMALS}) AS score, pred_{name} AS prediction)"
            for name in self.classifiers
        )
        return scored.selectExpr(*keep_cols, f"inline(array({structs_sql}))")

    def evaluate(self, scored: DataFrame) -> DataFrame:
        """Evaluate scores against ``label``, returning the best threshold, its metrics and both AUCs per ``model``."""
        return evaluate_at_best_threshold(
            exact_curve(self.by_model(scored, "label"), ["model"]), ["model"]
        )


def score_with_both(df: DataFrame, first: Scorer, second: Scorer) -> DataFrame:
    """Apply two scorers as ``first_NAME`` and ``second_NAME``. Text is tokenised once, with ``first``'s stop words."""
    df = with_tokens(df, first.stop_words)
    for prefix, scorer in (("first", first), ("second", second)):
        renamed = replace(
            scorer,
            classifiers={
                f"{prefix}_{name}": model for name, model in scorer.classifiers.items()
            },
        )
        df = renamed.score_features(scorer.embedding.with_features(df)).drop("features")
    return df
