"""Nearest-neighbour index over a vector corpus, built once and reused across tables or streaming micro-batches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from moodline.functions.vectors import fingerprint, is_nonzero
from moodline.operators.arrow import select_struct_fields, to_matrix
from moodline.operators.joins import Lookup, broadcast_limit, measure_size
from moodline.operators.neighbours import cells
from moodline.operators.neighbours.blocks import (
    Ranking,
    block_bytes,
    group_duplicates,
    make_block,
    search_block,
)
from moodline.operators.neighbours.cells import nearest_cells
from moodline.operators.neighbours.partitioned import (
    BLOCK_ROWS,
    neighbours_type,
    search_by_scan,
)
from moodline.operators.neighbours.tiles import (
    pack_corpus,
    search_by_tiles,
    drop_excess_duplicates,
)
from moodline.session import cached, cache_for_lifetime
from moodline.sources.scratch import short_lived_scratch, short_lived_shuffles, stage

DEFAULT_K = 10

# At this recall, fewer than 1% of k-NN votes on tweets differed from those of an exact search.
DEFAULT_RECALL = 0.97


class NeighbourIndex:
    """Finds the ``k`` corpus rows with the most similar ``features``.

    ``corpus`` has a ``features`` column of ``vector_size`` finite doubles, and non-null metadata columns such as
    ``id`` and ``label``. Similarity is the cosine rounded to nine decimals, and ties are broken by the metadata
    columns in order. A zero vector has no neighbours and is never returned as one.

    Without ``recall`` the search is exact. With it, the search is approximate: a query probes only as many of its
    nearest cells as are needed to reach that recall, as measured on held-out corpus vectors.
    """

    def __init__(
        self,
        corpus: DataFrame,
        vector_size: int,
        k: int = DEFAULT_K,
        recall: float | None = None,
        block_rows: int = BLOCK_ROWS,
    ):
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = corpus.sparkSession
        self.k = k
        self._recall = recall
        self._block_rows = block_rows
        self._type = neighbours_type(corpus)
        self._centres = spark.sparkContext.broadcast(np.zeros((1, vector_size)))
        self.n_visits = 1
        self._block = self._blocks = None
        # Drop the vectors so that measuring the corpus does not have to compute them.
        self.n_rows, metadata_bytes = measure_size(corpus.drop("features"))
        if metadata_bytes + block_bytes(self.n_rows, vector_size) <= broadcast_limit(
            spark
        ):
            with cached(corpus) if recall else nullcontext(corpus) as df:
                assigned_df = (
                    self._place_in_cells(df)
                    if recall
                    else df.withColumn("cell", F.lit(0))
                )
                self._block = spark.sparkContext.broadcast(
                    make_block(assigned_df.toArrow(), k)
                )
        else:
            with short_lived_scratch(spark), cached(
                drop_excess_duplicates(corpus, k)
            ) as df:
                self.n_rows = df.count()
                self._blocks = cache_for_lifetime(
                    self, pack_corpus(self._place_in_cells(df), k, block_rows)
                )

    @property
    def centres(self) -> np.ndarray:
        """The centroid of each cell."""
        return self._centres.value

    def search(
        self,
        queries: DataFrame,
        ranking: Ranking = "nearest",
        output_col: str = "neighbours",
        fields: Sequence[str] = (),
    ) -> DataFrame:
        """Add a column of each query's neighbours, best first. Each has the corpus metadata and ``similarity``.

        All query rows are preserved, and equal vectors get equal lists. A corpus within the broadcast limit is searched
        without a shuffle. For a larger one, each distinct query is searched once and the lists are joined back.
        Pass ``fields`` to select the neighbour fields to return and prune the others before that join.
        """
        if ranking != "nearest" and self._recall:
            raise ValueError(
                "cells only help to find the nearest rows; build the index without recall"
            )
        full_struct = self._type.elementType
        output_type = ArrayType(
            StructType([full_struct[name] for name in fields or full_struct.names])
        )
        if self._block is not None:
            return self._search_broadcast(queries, ranking, output_col, output_type)
        return self._search_tiles(queries, ranking, output_col, output_type)

    def _place_in_cells(self, df: DataFrame) -> DataFrame:
        """Fit the centroids, add each row's ``cell`` and, for an approximate search, calibrate ``n_visits``."""
        spark, n_rows = df.sparkSession, self.n_rows
        n_cells = (
            cells.choose_cell_count(n_rows)
            if self._recall
            else cells.choose_coarse_cell_count(n_rows, self._block_rows)
        )
        with cached(cells.draw_sample(df, n_rows, n_cells)) as sample_df:
            centroids = cells.fit_centroids(
                sample_df.filter("NOT is_trial"), n_cells, self.centres.shape[1]
            )
            self._centres = spark.sparkContext.broadcast(centroids)
            assigned_df = df.withColumn(
                "cell", cells.nearest_cells_column(self._centres, 1)[0]
            )
            if self._recall:
                # No cell is empty, so k probes always yield k neighbours.
                self.n_visits = max(
                    self._calibrate(sample_df.filter("is_trial"), assigned_df), self.k
                )
        return assigned_df

    def _calibrate(self, holdout_df: DataFrame, assigned_df: DataFrame) -> int:
        """Estimate the number of probes from held-out corpus vectors, excluding each vector's own cell.

        Otherwise their near-duplicates, which a new query does not have, would make the estimate too optimistic.
        """
        excluded_cell = cells.nearest_cells_column(self._centres, 1).alias("cells")
        queries = holdout_df.select(
            F.hex("lot").alias("query_key"),
            "features",
            excluded_cell,
            F.lit(math.inf).alias("reach"),
        )
        corpus = assigned_df.selectExpr("cell AS home", "features", "cell")
        with short_lived_scratch(assigned_df.sparkSession):
            exact_df = search_by_scan(
                queries.toArrow(), corpus, self.k, "nearest", self._block_rows
            )
            ground_truth_df = exact_df.join(queries, "query_key").selectExpr(
                "features", "neighbours.home AS homes"
            )
            return cells.estimate_n_probes(ground_truth_df, self._centres, self._recall)

    def _search_broadcast(
        self,
        queries: DataFrame,
        ranking: Ranking,
        output_col: str,
        output_type: ArrayType,
    ) -> DataFrame:
        block = self._block
        centroids = self._centres
        n_probes = self.n_visits
        k = self.k

        @F.arrow_udf(output_type)
        def find_neighbours(features: pa.Array) -> pa.Array:
            vectors = to_matrix(features)
            unique_idx, inverse_idx = group_duplicates(vectors)
            probed_cells = nearest_cells(vectors[unique_idx], centroids.value, n_probes)
            neighbours = search_block(
                block.value, vectors[unique_idx], probed_cells, k, ranking
            )
            return select_struct_fields(neighbours, output_type.elementType.names).take(
                inverse_idx
            )

        return queries.withColumn(output_col, find_neighbours("features"))

    def _search_tiles(
        self,
        queries: DataFrame,
        ranking: Ranking,
        output_col: str,
        output_type: ArrayType,
    ) -> DataFrame:
        """Search a partitioned corpus. The final join stays lazy so Spark can prune columns the caller does not use."""
        keyed_df = stage(
            queries.withColumn("query_key", fingerprint(queries["features"])), "queries"
        )
        nonzero_df = keyed_df.filter(is_nonzero(keyed_df["features"])).select(
            "query_key", "features"
        )
        n_probes = self.n_visits if self._recall else None
        search_context = search_by_tiles(
            nonzero_df,
            self._blocks,
            self._centres,
            n_probes,
            self.k,
            ranking,
            output_type,
            self._block_rows,
        )
        with short_lived_shuffles(
            queries.sparkSession
        ), search_context as neighbours_df:
            lookup = Lookup(
                neighbours_df.withColumnRenamed("neighbours", output_col), "query_key"
            )
        return lookup.join(keyed_df, "left").select(
            *queries.columns, F.expr(f"coalesce({output_col}, array()) AS {output_col}")
        )
