"""Logistic regression on TF-IDF features. No embedding is required.

The model is a table of ``word, idf, weight``. The row with a null ``word`` holds the intercept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moodline.functions.columns import named_exprs
from moodline.models.word2vec import MIN_COUNT
from moodline.operators.joins import Lookup, broadcast_limit, with_row_id
from moodline.operators.vocabulary import word_statistics
from moodline.sources.scratch import scratch_path, stage

DEFAULT_PENALTY = 0.01


def _build_vocabulary(texts_df: DataFrame, n_texts: int, min_count: int) -> DataFrame:
    """Return ``word, idf, feature_no``. The zero-based index is a word's position in its hash bucket plus the bucket offset."""
    frequent_words_df = word_statistics(texts_df, n_texts="true").filter(
        f"n_occurrences >= {min_count}"
    )
    idf_sql = f"ln({n_texts + 1} / (n_texts + 1)) AS idf"
    words_df = stage(
        frequent_words_df.selectExpr("word", idf_sql, "pmod(hash(word), 1024) AS part"),
        "vocabulary",
    )
    offsets_df = (
        words_df.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS start")
    )
    feature_index_sql = "int(start + row_number() OVER (PARTITION BY part ORDER BY word) - 1) AS feature_no"
    return words_df.join(offsets_df, "part").selectExpr(
        "word", "idf", feature_index_sql
    )


def _explode_and_join_tokens(
    texts_df: DataFrame, vocabulary: Lookup, *passthrough_cols: str
) -> DataFrame:
    """Explode the tokens and left join them to the vocabulary. A text without tokens keeps one row."""
    return vocabulary.join(
        texts_df.selectExpr("_row", *passthrough_cols, "explode_outer(tokens) AS word"),
        "left",
    )


def _build_sparse_examples(
    texts_df: DataFrame, vocabulary: Lookup, n_features: int
) -> DataFrame:
    """Return ``label, features``. Sparse vectors are built in SQL in MLlib's storage format and read back as ``VectorUDT``."""
    tfidf_df = (
        _explode_and_join_tokens(texts_df, vocabulary, "label")
        .groupBy("_row", "label", "feature_no")
        .agg(*named_exprs(value="sum(idf)"))
    )
    entries_sql = "sort_array(collect_list(struct(feature_no, value)) FILTER (WHERE value IS NOT NULL))"
    vector_sql = f"struct(0Y AS type, {n_features} AS size, entries.feature_no AS indices, entries.value AS values)"
    examples_df = (
        tfidf_df.groupBy("_row", "label")
        .agg(*named_exprs(entries=entries_sql))
        .selectExpr("label", f"{vector_sql} AS features")
    )
    path = scratch_path(texts_df.sparkSession, "examples")
    examples_df.write.parquet(path)
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return texts_df.sparkSession.read.schema(schema).parquet(path)


def fit_tfidf(
    tokens_df: DataFrame, penalty: float = DEFAULT_PENALTY, min_count: int = MIN_COUNT
) -> DataFrame:
    """Fit on ``label`` and ``tokens``, minimising the mean log loss plus ``penalty / 2`` times the squared weights.

    Each word with at least ``min_count`` occurrences is a feature: its term frequency times ``ln((n + 1) / (d + 1))``,
    where n is the number of texts and d the document frequency. Every task needs all the weights, so a
    ``ValueError`` is raised if they exceed the broadcast limit.
    """
    spark = tokens_df.sparkSession
    texts_df = stage(
        with_row_id(tokens_df.selectExpr("int(label) AS label", "tokens"), "_row"),
        "texts",
    )
    n_texts, n_positive = texts_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if n_positive in (0, n_texts):
        raise ValueError("a logistic regression needs examples of both classes")
    vocabulary = Lookup(_build_vocabulary(texts_df, n_texts, min_count), "word")
    n_words = vocabulary.table.count()
    if 8 * n_words > broadcast_limit(spark):
        raise ValueError(
            f"the weights of {n_words} words exceed the broadcast limit; raise it or min_count"
        )

    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=1000, tol=1e-8
    )
    model = estimator.fit(_build_sparse_examples(texts_df, vocabulary, max(n_words, 1)))
    weights = model.coefficients.toArray()
    weights_df = spark.createDataFrame(
        pa.table(
            {"feature_no": np.arange(len(weights), dtype=np.int32), "weight": weights}
        )
    )
    intercept_df = spark.range(0, 1, 1, 1).selectExpr(f"{model.intercept!r}D AS weight")
    return (
        vocabulary.table.join(weights_df, "feature_no")
        .drop("feature_no")
        .unionByName(intercept_df, allowMissingColumns=True)
    )


def score_tfidf(
    df: DataFrame, model_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Score each row's ``tokens`` and return ``passthrough_cols`` plus ``score``, the probability of class 1."""
    intercept = model_df.filter("word IS NULL").first().weight
    vocabulary = Lookup(
        model_df.filter("word IS NOT NULL").selectExpr("word", "idf * weight AS pull"),
        "word",
    )
    texts_df = stage(
        with_row_id(df.select(*passthrough_cols, "tokens"), "_row"), "texts"
    )
    score_sql = f"1 / (1 + exp(-({intercept!r}D + coalesce(sum(pull), 0))))"
    return (
        _explode_and_join_tokens(texts_df, vocabulary, *passthrough_cols)
        .groupBy("_row", *passthrough_cols)
        .agg(*named_exprs(score=score_sql))
        .drop("_row")
    )
