"""Convert token lists to feature vectors using a table of word vectors."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.columns import named_exprs
from moodline.operators.arrow import to_lists, to_matrix
from moodline.operators.joins import (
    broadcast_limit,
    measure_size,
    row_bytes_sql,
    salted_join,
    with_row_id,
)
from moodline.operators.vocabulary import (
    count_words,
    min_count_for_budget,
    explode_tokens,
)
from moodline.sources.scratch import scratch_broadcast, stage, stage_job_result

VECTOR_SIZE = 30


class Embedding:
    """A word embedding backed by a stored table with one ``vector`` per unique ``word``.

    A vocabulary within the broadcast limit is looked up map-side, with no shuffle. For a larger vocabulary, the most
    frequent words in the input are broadcast, and only the remaining tokens go through a shuffle join. Both
    strategies produce the same features.
    """

    def __init__(self, vectors: DataFrame):
        spark = vectors.sparkSession
        self.vectors = vectors.select("word", "vector")
        self.n_words, n_bytes = measure_size(self.vectors)
        self._limit = broadcast_limit(spark)
        self._all_words = None
        if n_bytes <= self._limit:
            self._all_words = _BroadcastWordVectors(
                self.vectors, VECTOR_SIZE, spark.sparkContext.broadcast
            )
        self.size = (
            self._all_words.size
            if self._all_words
            else len(self.vectors.first().vector)
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add ``features``: the sum of the in-vocabulary ``tokens``' vectors divided by the total token count.

        Features are doubles, and a text with no in-vocabulary tokens gets the zero vector. ``df`` must be a static
        DataFrame or a micro-batch regardless of embedding size, so that a job does not break as its vocabulary grows.
        """
        if df.isStreaming:
            raise TypeError(
                "embed a stream batch by batch, for example through streaming.classify.transform_feed"
            )
        if self._all_words:
            return df.withColumn("features", self._all_words.mean_vector())
        return stage_job_result(
            df.sparkSession, "features", partial(self._join_features, df)
        )

    def _join_features(self, df: DataFrame) -> DataFrame:
        df = stage(with_row_id(df, "_row"), "texts")
        vocab = stage(count_words(df).join(self.vectors, "word"), "used-words")
        is_frequent = vocab["n_occurrences"] >= min_count_for_budget(
            vocab, row_bytes_sql(self.vectors), self._limit
        )
        frequent, rare = (
            vocab.filter(condition).select("word", "vector")
            for condition in (is_frequent, ~is_frequent)
        )
        unmatched = explode_tokens(df, "_row").join(
            F.broadcast(frequent.select("word")), "word", "left_anti"
        )
        sums_sql = ", ".join(f"sum(vector[{feature}])" for feature in range(self.size))
        rare_sums = (
            salted_join(unmatched, rare, ["word"])
            .groupBy("_row")
            .agg(*named_exprs(_rare=f"array({sums_sql})"))
        )
        features = _BroadcastWordVectors(
            frequent, self.size, partial(scratch_broadcast, df.sparkSession)
        ).mean_vector("_rare")
        return (
            df.join(rare_sums, "_row", "left")
            .withColumn("features", features)
            .drop("_row", "_rare")
        )


class _BroadcastWordVectors:
    """Word vectors known to fit the broadcast limit, broadcast as a word-to-index map and one array per feature."""

    def __init__(
        self,
        vectors: DataFrame,
        size_if_empty: int,
        broadcast: Callable[[object], Broadcast],
    ):
        table = vectors.toArrow().sort_by("word")
        vocab = {word: index for index, word in enumerate(table["word"].to_pylist())}
        values = (
            to_matrix(table["vector"]).T.copy()
            if vocab
            else np.zeros((size_if_empty, 0))
        )
        self.size = len(values)
        self._shared = broadcast((vocab, values))

    def mean_vector(self, *partial_sum_cols: str) -> Column:
        """Average the vectors of ``tokens``, including any precomputed sums in the nullable ``partial_sum_cols``."""
        broadcast_vectors = self._shared

        @F.arrow_udf("array<double>")
        def mean_vector(tokens: pa.Array, *partial_sums: pa.Array) -> pa.Array:
            vocab, values = broadcast_vectors.value
            row_idx, word_idx = _known_tokens(tokens, vocab)
            sums = np.column_stack(
                [np.bincount(row_idx, dim[word_idx], len(tokens)) for dim in values]
            ).astype(float)
            for partial_sum in partial_sums:
                sums[np.asarray(partial_sum.is_valid())] += np.asarray(
                    partial_sum.flatten()
                ).reshape(-1, len(values))
            return to_lists(sums / np.maximum(pc.list_value_length(tokens), 1)[:, None])

        return mean_vector("tokens", *partial_sum_cols)


def _known_tokens(
    tokens: pa.ListArray, vocab: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and word index of each in-vocabulary token, sorted so that sums do not depend on word order."""
    encoded = pc.dictionary_encode(pc.list_flatten(tokens))
    word_idx = np.array(
        [vocab.get(token, -1) for token in encoded.dictionary.to_pylist()], np.int64
    )[encoded.indices]
    row_idx = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens))
    return np.divmod(
        np.sort((row_idx * len(vocab) + word_idx)[word_idx >= 0]), max(len(vocab), 1)
    )
