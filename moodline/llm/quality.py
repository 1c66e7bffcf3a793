"""Quality filtering with heuristic rules and a likelihood ratio of trusted text against the raw corpus.

Both the trusted texts and the raw corpus are modelled as multinomials over hashed unigrams and bigrams, as in
"Data Selection for Language Models via Importance Resampling" (Xie et al., 2023). A text's score is its
log-likelihood ratio per n-gram. Filtering uses a fixed threshold instead of sampling, so it is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import (
    Kernel,
    iter_slices,
    use_small_batches,
    with_kernel_columns,
)
from moodline.llm.hashing import (
    TextBytes,
    Tokens,
    window_coverage_mask,
    mix64,
    find_runs,
)
from moodline.sources.scratch import scratch_broadcast

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

DEFAULT_BUCKETS = 1 << 17
MAX_BUCKETS = 1 << 22
DEFAULT_MIN_SCORE = -0.15

_METRICS_SCHEMA = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, score DOUBLE"


def _extract_ngrams(texts: TextBytes) -> tuple[Tokens, Tokens]:
    """Return unigrams and bigrams of letter runs and punctuation runs. Case is preserved, as all caps is a signal."""
    char_classes = texts.in_words().view(np.int8) + texts.in_letters()
    boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.int8(0)))
    is_token = char_classes[boundaries[:-1]] > 0
    unigrams = texts.tokens(boundaries[:-1][is_token], boundaries[1:][is_token])
    return unigrams, unigrams.ngrams(2)


def _bucket_counts(docs: DataFrame, text_col: str, n_buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for texts in iter_slices(batch[0] for batch in batches):
            for ngrams in _extract_ngrams(TextBytes(texts)):
                totals += np.bincount(ngrams.hashes % n_buckets, minlength=n_buckets)
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": totals[nonempty_buckets]}
        )

    use_small_batches(docs.sparkSession)
    partial_counts = docs.select(text_col).mapInArrow(
        count_partition, "bucket BIGINT, n BIGINT"
    )
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(n_buckets)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of each n-gram bucket's probability in trusted text to its probability in the raw corpus."""

    log_ratios: np.ndarray

    def score(self, texts: TextBytes) -> np.ndarray:
        """Return the mean log ratio of each text, or 0 for a text with no words."""
        sums, counts = 0.0, 0
        for ngrams in _extract_ngrams(texts):
            ratios = self.log_ratios[ngrams.hashes % len(self.log_ratios)]
            sums = sums + np.bincount(ngrams.rows(), ratios, len(ngrams.counts))
            counts = counts + ngrams.counts
        return sums / np.maximum(counts, 1)


def fit_likelihood_ratio(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    n_buckets: int = DEFAULT_BUCKETS,
    pseudo_count: float = 20.0,
    text_col: str = "text",
) -> LikelihoodRatio:
    """Fit the model on trusted and raw n-gram counts. Texts are not deduplicated, and nulls are treated as empty.

    Additive smoothing adds ``pseudo_count`` to each trusted bucket and a proportional amount to each raw bucket, so
    an n-gram that is rare in both corpora has little effect. If either corpus has no words, all log ratios are 0.
    """
    if not 1 <= n_buckets <= MAX_BUCKETS:
        raise ValueError(f"n_buckets must be between 1 and {MAX_BUCKETS}")
    trusted_counts, raw_counts = (
        _bucket_counts(docs, text_col, n_buckets) for docs in (trusted_docs, raw_docs)
    )
    if not trusted_counts.any() or not raw_counts.any():
        return LikelihoodRatio(np.zeros(n_buckets))
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return LikelihoodRatio(
        np.log((trusted_counts + pseudo_count) / (expected_counts + pseudo_count))
    )


def _find_duplicate_tokens(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return paired indices of equal tokens within a text. The second array omits one token per duplicate group."""
    keys = tokens.hashes ^ mix64(np.arange(len(tokens.counts)))[tokens.rows()]
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_positions], order[duplicate_positions + 1]


def _compute_base_metrics(texts: TextBytes) -> dict[str, np.ndarray]:
    word_mask = texts.in_words()
    word_starts, word_ends = find_runs(word_mask)
    words = texts.tokens(word_starts, word_ends)
    n_texts = len(words.counts)

    line_starts, line_ends = texts.lines()
    has_word = np.searchsorted(word_starts, line_starts) < np.searchsorted(
        word_starts, line_ends
    )
    lines = texts.tokens(line_starts[has_word], line_ends[has_word])

    repeated_windows = np.union1d(*_find_duplicate_tokens(words.ngrams(REPEAT_WINDOW)))
    repeat_mask = window_coverage_mask(
        words.ngram_starts(REPEAT_WINDOW)[repeated_windows],
        REPEAT_WINDOW,
        len(word_starts),
    )
    is_char_start = texts.bytes & 0xC0 != 0x80
    return {
        "n_words": words.counts,
        "word_chars": texts.count(word_mask & is_char_start),
        "n_symbols": texts.count(
            np.logical_or.reduce([texts.bytes == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": np.bincount(
            lines.rows()[_find_duplicate_tokens(lines)[1]], minlength=n_texts
        ),
        "n_repeat_words": np.bincount(words.rows()[repeat_mask], minlength=n_texts),
    }


def score_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    min_score: float = DEFAULT_MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add the following quality columns, replacing any with the same names. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: words in any eight-word window that occurs more than once in the text.
    - ``score``: the log-likelihood ratio per n-gram. Typical text scores 0 or slightly above, and junk far lower.
    - ``base_failed``: the text has fewer than 20 words, or over 30% of them are in repeated windows.
    - ``kept``: the text passes the base rules and scores at least ``min_score``.

    A null text is treated as empty: its metrics are 0 and it is not kept. Texts are never truncated. Each row is
    scored independently, so duplicate rows get the same result and no shuffle is needed.
    """
    ratios_broadcast = scratch_broadcast(docs.sparkSession, model.log_ratios)

    def make_kernel() -> Kernel:
        worker_model = LikelihoodRatio(ratios_broadcast.value)

        def compute_metrics(batch: pa.Array) -> dict[str, np.ndarray]:
            texts = TextBytes(batch)
            return {**_compute_base_metrics(texts), "score": worker_model.score(texts)}

        return compute_metrics

    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scored = with_kernel_columns(docs, text_col, make_kernel, _METRICS_SCHEMA)
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )
