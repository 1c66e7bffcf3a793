"""Detect benchmark contamination with greedy string tiling, even when an item is fragmented or reordered.

A *seed* is a word n-gram of the minimum tile length. A single pass over the corpus uses a size-bounded Bloom filter
to extract the *excerpts* whose seeds may occur in the benchmark. Excerpts and items are then joined on their seeds,
and each candidate pair is tiled. No text is shuffled, and the benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.columns import named_exprs, evaluate_once
from moodline.llm.batches import (
    Kernel,
    document_key,
    unique_column_name,
    with_kernel_columns,
)
from moodline.llm.hashing import (
    TextBytes,
    Tokens,
    window_coverage_mask,
    to_list_array,
    positions_within_groups,
    find_runs,
)
from moodline.llm.string_tiling import greedy_tiles
from moodline.operators.joins import Lookup
from moodline.session import shuffle_partitions
from moodline.sources.scratch import scratch_broadcast, stage, stage_job_result

_TILE_FIELDS = ("item_start", "doc_start", "n_words")
_MAX_FILTER_WORDS = 1 << 22
# Each seed sets three bits in one 64-bit Bloom filter word. Its low bits select the word; these shifts select the bits.
_BIT_SHIFTS = (40, 46, 52)


def _tokenize_words(batch: pa.Array) -> Tokens:
    """Split texts into lower-cased alphanumeric tokens so that matching ignores case, spacing and punctuation."""
    texts = TextBytes(
        pc.utf8_lower(pc.replace_substring_regex(batch, r"[^\x00-\x7f\pL\pM\pN]+", " "))
    )
    return texts.tokens(*find_runs(texts.in_letters()))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter with at least four 64-bit words per seed, capped at 32 MB.

    A saturated filter only sends more false positives to the join.
    """
    n_words = min(1 << (4 * seeds.count()).bit_length(), _MAX_FILTER_WORDS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    populated = (
        seeds.groupBy(F.expr(f"seed & {n_words - 1} AS word"))
        .agg(F.expr(f"bit_or({mask}) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[populated["word"].to_numpy()] = populated["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    words = bloom[seeds & (len(bloom) - 1)]
    hits = np.flatnonzero(words)
    for shift in _BIT_SHIFTS:
        hits = hits[words[hits] >> (seeds[hits] >> shift & 63) & 1 == 1]
    return hits


def _tile_excerpt(
    item: np.ndarray, words: np.ndarray, positions: np.ndarray, min_match: int
) -> list[tuple]:
    """Run greedy string tiling between a benchmark item and the document words at the given positions."""
    in_item = np.isin(words, item)
    words, positions = words[in_item], positions[in_item]
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    text, positions = np.insert(words.astype(object), gaps, None), np.insert(
        positions, gaps, -1
    )
    tiles = greedy_tiles(item.tolist(), text.tolist(), min_match)
    return sorted(
        (item_start, positions[text_start], length)
        for item_start, text_start, length in tiles
    )


@dataclass(frozen=True)
class Decontaminator:
    """Finds and removes documents that leak benchmark items.

    A document leaks an item when tiles of at least ``min_match`` words cover ``min_percent`` of the item's words.
    The tiles must also cover ``2 * min_match`` words, or all of a shorter item, so that a single common phrase is
    never enough. Words are lower-cased alphanumeric tokens. The benchmark needs ``item_id`` and ``text`` columns.

    Null texts have no words, and a text or item shorter than ``min_match`` words never matches. Long texts are not
    truncated. Ids may be null or duplicated. Rows with the same id and text count as one document or item.
    If either table is empty, no leaks are reported.
    """

    min_match: int = 4
    min_percent: int = 50
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("need min_match >= 1 and 0 < min_percent <= 100")

    def find_leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and leaked item: both ids, ``item_words``, ``covered_words`` and ``coverage``.

        ``tiles`` lists each tile's ``item_start``, ``doc_start`` and ``n_words``. Word offsets are zero-based.
        """
        leaks = stage_job_result(
            docs.sparkSession, "leaks", lambda: self._leaks(docs, benchmark)
        )
        return leaks.select(
            F.col("doc.id").alias(self.id_col),
            F.col("item.id").alias("item_id"),
            "item_words",
            "covered_words",
            F.expr("covered_words / item_words AS coverage"),
            "tiles",
        )

    def remove_leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that leak a benchmark item, preserving all input columns."""
        key = unique_column_name(docs, "key")
        leaks = stage_job_result(
            docs.sparkSession, "leaks", lambda: self._leaks(docs, benchmark)
        )
        contaminated = Lookup(leaks.select(F.col("doc").alias(key)).distinct(), key)
        return contaminated.join(
            docs.withColumn(key, document_key(self.id_col, self.text_col)), "left_anti"
        ).drop(key)

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return ``item, pattern, seeds, needed``: each item's key, word hashes, seeds and minimum covered words."""
        min_match = self.min_match

        def hash_items(batch: pa.Array) -> dict[str, pa.Array]:
            words = _tokenize_words(batch)
            seeds = words.ngrams(min_match)
            return {
                "pattern": to_list_array(words.hashes, words.counts),
                "seeds": to_list_array(seeds.hashes, seeds.counts),
            }

        texts = benchmark.select(
            document_key("item_id", "text").alias("item"), "text"
        ).distinct()
        items = with_kernel_columns(
            texts,
            "text",
            lambda: hash_items,
            "pattern ARRAY<BIGINT>, seeds ARRAY<BIGINT>",
        )
        percent_words_sql = f"(size(pattern) * {self.min_percent}L + 99) DIV 100"
        min_covered_sql = f"greatest({percent_words_sql}, least(size(pattern), {2 * min_match})) AS needed"
        return stage(
            items.selectExpr("item", "pattern", "seeds", min_covered_sql), "items"
        )

    def _telling_seeds(self, seeds: DataFrame) -> DataFrame:
        """Return ``seed, item`` blocking keys. A document must contain at least one of these seeds to leak the item.

        If the seeds an item shares with other items cannot reach its coverage threshold, only its unique seeds are
        used. This avoids generating candidate pairs from a template common to thousands of items and documents.
        """
        seed_flags = seeds.groupBy("seed").agg(
            F.expr("min(xxhash64(item)) != max(xxhash64(item)) AS is_shared")
        )
        shared_words_sql = f"flatten(collect_list(if(is_shared, sequence(start, start + {self.min_match - 1}), NULL)))"
        blocking_seeds_sql = f"""if(size(array_distinct({shared_words_sql})) < needed,
            collect_set(if(is_shared, NULL, seed)), collect_set(seed))"""
        per_item = (
            seeds.join(seed_flags, "seed")
            .groupBy("item", "needed")
            .agg(*named_exprs(seeds=blocking_seeds_sql))
        )
        return per_item.select(F.explode("seeds").alias("seed"), "item")

    def _excerpts(self, docs: DataFrame, bloom: np.ndarray) -> DataFrame:
        """Return ``doc, seeds, words, positions``: the seeds that pass the Bloom filter and the words they cover."""
        min_match = self.min_match
        broadcast_bloom = scratch_broadcast(docs.sparkSession, bloom)

        def make_kernel() -> Kernel:
            def extract_excerpts(batch: pa.Array) -> dict[str, pa.Array]:
                words = _tokenize_words(batch)
                seeds = words.ngrams(min_match).hashes
                row_indices = words.rows()
                hits = _probe_bloom_filter(broadcast_bloom.value, seeds)
                starts = words.ngram_starts(min_match)[hits]
                covered = window_coverage_mask(starts, min_match, len(row_indices))
                n_covered = np.bincount(row_indices[covered], minlength=len(batch))
                return {
                    "seeds": to_list_array(
                        seeds[hits],
                        np.bincount(row_indices[starts], minlength=len(batch)),
                    ),
                    "words": to_list_array(words.hashes[covered], n_covered),
                    "positions": to_list_array(
                        positions_within_groups(words.counts)[covered], n_covered
                    ),
                }

            return extract_excerpts

        texts = docs.select(
            document_key(self.id_col, self.text_col).alias("doc"),
            F.col(self.text_col).alias("text"),
        )
        schema = "seeds ARRAY<BIGINT>, words ARRAY<BIGINT>, positions ARRAY<BIGINT>"
        excerpts = with_kernel_columns(texts, "text", make_kernel, schema).drop("text")
        return stage(excerpts.filter("size(seeds) > 0"), "excerpts")

    def _leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        min_match = self.min_match

        @F.arrow_udf(
            f"ARRAY<STRUCT<{', '.join(f'{name} INT' for name in _TILE_FIELDS)}>>"
        )
        def compute_tiles(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            tile_list_type = pa.list_(
                pa.struct([(name, pa.int32()) for name in _TILE_FIELDS])
            )
            for columns in batches:
                pairs = zip(
                    *(column.to_numpy(zero_copy_only=False) for column in columns)
                )
                yield pa.array(
                    [_tile_excerpt(*pair, min_match) for pair in pairs], tile_list_type
                )

        items = self._items(benchmark)
        seeds = items.select(
            "item", "needed", F.posexplode("seeds").alias("start", "seed")
        )
        excerpts = self._excerpts(docs, _build_bloom_filter(seeds))
        doc_seeds = excerpts.select(
            "doc", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        candidates = (
            Lookup(self._telling_seeds(seeds), "seed")
            .join(doc_seeds)
            .select("doc", "item")
            .distinct()
        )
        with_items = Lookup(items.drop("seeds"), "item").join(candidates)
        pairs = with_items.join(excerpts.drop("seeds").dropDuplicates(["doc"]), "doc")
        repartitioned = pairs.filter("size(words) >= needed").repartition(
            shuffle_partitions(docs.sparkSession), "doc", "item"
        )
        tiled = repartitioned.withColumn(
            "tiles", evaluate_once(compute_tiles("pattern", "words", "positions"))
        ).select(
            "doc",
            "item",
            "needed",
            "tiles",
            *named_exprs(
                item_words="bigint(size(pattern))",
                covered_words="aggregate(tiles.n_words, 0L, (a, b) -> a + b)",
            ),
        )
        return tiled.filter("covered_words >= needed")
