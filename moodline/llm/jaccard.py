"""An exact Jaccard similarity join of documents on word shingles, using size-banded tiles with bitmap signatures.

1. Identical texts are deduplicated into one *node*, so exact duplicates cost no more than one document.
2. Prefix filtering (Wang, Li and Feng, 2012) prunes most nodes as having no match. Each remaining node gets a few
   *anchors* (blocking keys), such that two similar nodes always share one. High-frequency shingles are skipped.
3. An anchor's nodes are banded by size, as similar sets have similar sizes. A *cell* is a band together with the next
   one. It is split into *blocks* of bounded weight, and a *tile* is one block or a pair of blocks.
4. Within a tile, bit counts give an upper bound on each overlap, and sorted arrays are intersected only where that
   bound meets the threshold.

No step samples or caps the candidates. The filters only discard pairs that are provably below the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.columns import named_exprs
from moodline.llm.batches import (
    document_key,
    skew_join_aggregate,
    text_digest,
    unique_column_name,
    with_kernel_columns,
)
from moodline.llm.components import connected_components
from moodline.llm.hashing import to_list_array
from moodline.llm.jaccard_tiles import Tile, compute_shingle_sets
from moodline.operators.joins import Lookup
from moodline.session import shuffle_partitions
from moodline.sources.scratch import stage, stage_job_result

_CELL = ["anchor", "band"]
_FIRST_DOC = "min(struct(doc.id IS NULL, doc)).doc"
# Prefixes are extended by _SPARE_SHINGLES + size // _SPARE_DIVISOR shingles, so that as many of their most frequent
# shingles can be skipped.
_SPARE_SHINGLES, _SPARE_DIVISOR = 32, 25
# Fixed weight added to each node's shingle count, which bounds the number of tiny sets in a block.
_NODE_WEIGHT = 128
_PIVOTS_PER_CELL = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links two documents when the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A document's set holds its distinct n-grams
    of ``n_words`` words, or a single shingle of all its words if it has fewer. A null or blank text has an empty set
    and is never linked, not even to its duplicates. Texts are never truncated.

    Every row is a document, even if its id is null or duplicated. Nulls are ignored when taking the smallest id. Empty
    input returns no rows. ``block_weight`` is the approximate number of shingles per block and does not affect results.
    """

    n_words: int = 5
    min_percent: int = 80
    block_weight: int = 1 << 18
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("need n_words >= 1 and 0 < min_percent <= 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``n_shingles`` and ``component_id`` columns on every row.

        ``component_id`` is the smallest id in the document's connected component, including its own.
        """
        digest_col = unique_column_name(docs, "digest")
        groups = stage_job_result(
            docs.sparkSession, "groups", lambda: self._groups(docs)
        )
        labels = Lookup(
            groups.selectExpr(
                f"digest AS {digest_col}", "size AS n_shingles", "component_id"
            ),
            digest_col,
        )
        keyed_docs = docs.drop("n_shingles", "component_id").withColumn(
            digest_col, text_digest(self.text_col)
        )
        component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col(self.id_col)
        )
        return (
            labels.join(keyed_docs)
            .withColumn("component_id", component_id)
            .drop(digest_col)
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate by keeping the row with the smallest id in each component, with all its columns.

        Only one row is kept even if several share that id or all ids are null. Rows without words are all kept.
        """
        key_col = unique_column_name(docs, "key")
        count_col = unique_column_name(docs, "n_rows")
        groups = stage_job_result(
            docs.sparkSession, "groups", lambda: self._groups(docs)
        )
        keyed_docs = docs.withColumn(key_col, document_key(self.id_col, self.text_col))
        canonical_keys = groups.filter("is_keeper AND size > 0").select(
            F.col("doc").alias(key_col)
        )
        canonical_counts = (
            keyed_docs.groupBy(key_col)
            .agg(F.count("*").alias(count_col))
            .join(canonical_keys, key_col)
        )
        count_lookup = Lookup(canonical_counts, key_col)
        with_counts = count_lookup.join(keyed_docs, "left")
        has_word = F.coalesce(
            F.col(self.text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)
        )
        deduplicated = with_counts.filter((F.col(count_col) == 1) | ~has_word)
        if not count_lookup.table.filter(F.col(count_col) > 1).isEmpty():
            deduplicated = deduplicated.union(
                with_counts.filter(F.col(count_col) > 1).dropDuplicates([key_col])
            )
        return deduplicated.drop(key_col, count_col)

    def count_links(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``n_links``, the number of other rows linked to each row, including exact duplicates.

        Tiles return partial counts, so no pair is stored or shuffled. Each link between different texts is still
        verified, which ``components`` avoids.
        """

        def compute_counts() -> DataFrame:
            nodes = self._nodes(docs)
            partial = self._compare(
                self._all_tiles(docs, nodes),
                Tile.link_counts,
                "node BIGINT, n_links BIGINT",
            )
            totals = nodes.join(
                partial.groupBy("node").agg(*named_exprs(n_similar="sum(n_links)")),
                "node",
                "left",
            )
            return totals.selectExpr(
                "digest",
                "if(size = 0, 0, n_copies - 1 + coalesce(n_similar, 0)) AS n_links",
            )

        key_col = unique_column_name(docs, "digest")
        counts = Lookup(
            stage_job_result(docs.sparkSession, "link-counts", compute_counts).toDF(
                key_col, "n_links"
            ),
            key_col,
        )
        return counts.join(
            docs.drop("n_links").withColumn(key_col, text_digest(self.text_col))
        ).drop(key_col)

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``left_id, right_id, intersection, union_size`` for every link between different texts.

        Exact duplicates are represented by their smallest id. The output grows quadratically with the number of
        near-duplicates, which ``components`` avoids.
        """

        def find_pairs() -> DataFrame:
            nodes = self._nodes(docs)
            tiles = self._all_tiles(docs, nodes)
            links = self._compare(
                tiles, Tile.links, "one BIGINT, other BIGINT, intersection BIGINT"
            )
            for side in ("one", "other"):
                node_attrs = nodes.selectExpr(
                    f"node AS {side}", f"doc.id AS {side}_id", f"size AS {side}_size"
                )
                links = links.join(node_attrs, side)
            return links.selectExpr(
                "if(one_id IS NULL OR one_id <= other_id, one_id, other_id) AS left_id",
                "greatest(one_id, other_id) AS right_id",
                "intersection",
                "one_size + other_size - intersection AS union_size",
            )

        return stage_job_result(docs.sparkSession, "pairs", find_pairs)

    def _with_shingles(
        self, texts: DataFrame, prefix_length: Callable[[int], int]
    ) -> DataFrame:
        """Add each text's set ``size`` and its first ``prefix_length(size)`` ``shingles`` in hash order."""
        n_words = self.n_words

        def shingle_batch(batch: pa.Array) -> dict[str, np.ndarray | pa.Array]:
            shingle_sets = compute_shingle_sets(batch, n_words)
            prefixes = [hashes[: prefix_length(len(hashes))] for hashes in shingle_sets]
            shingles = to_list_array(
                np.concatenate(prefixes), np.array([len(hashes) for hashes in prefixes])
            )
            return {
                "size": np.array([len(hashes) for hashes in shingle_sets], np.int64),
                "shingles": shingles,
            }

        return with_kernel_columns(
            texts, "text", lambda: shingle_batch, "size BIGINT, shingles ARRAY<BIGINT>"
        )

    def _texts(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            document_key(self.id_col, self.text_col).alias("doc"),
            F.col(self.text_col).alias("text"),
        )

    def _nodes(self, docs: DataFrame) -> DataFrame:
        """Return ``node, digest, doc, n_copies, size, prefix`` per distinct text. ``doc`` is its first copy's key."""
        max_distance_percent = 100 - self.min_percent

        def prefix_length(size: int) -> int:
            return (
                size * max_distance_percent // 100
                + _SPARE_SHINGLES
                + size // _SPARE_DIVISOR
            )

        texts = self._with_shingles(
            self._texts(docs).withColumn("digest", text_digest("text")), prefix_length
        )
        distinct_texts = texts.groupBy("digest").agg(
            *named_exprs(
                doc=_FIRST_DOC,
                n_copies="count(*)",
                size="first(size)",
                prefix="first(shingles)",
            )
        )
        # Sort within partitions so that a retried task assigns the same node ids.
        nodes = distinct_texts.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
        return stage(nodes, "nodes")

    def _anchored(self, nodes: DataFrame) -> DataFrame:
        """Return ``node, size, anchor``. Similar nodes share an anchor, and nodes that cannot match are dropped.

        The prefixes of similar sets have at least ``min_shared`` shingles in common. Each can therefore skip its
        ``min_shared - 1`` most frequent ones, and both still keep their rarest shared shingle. A shingle's anchor is
        the smallest node id that has it, so near-duplicates get one anchor even if they share hundreds of shingles.
        """
        postings = nodes.select("node", F.explode("prefix").alias("shingle"))
        shared = (
            postings.groupBy("shingle")
            .agg(*named_exprs(n="count(*)", anchor="min(node)"))
            .filter("n > 1")
        )
        sorted_anchors = F.expr(
            "sort_array(collect_list(struct(n, shingle, anchor))).anchor AS anchors"
        )
        ranked = (
            skew_join_aggregate(postings, shared, "shingle")
            .groupBy("node")
            .agg(sorted_anchors)
            .join(nodes, "node")
        )
        min_overlap = f"((size * {self.min_percent} + 99) DIV 100)"
        min_shared = f"least({min_overlap}, {_SPARE_SHINGLES} + {min_overlap} DIV {_SPARE_DIVISOR})"
        rarest_anchors = f"slice(anchors, 1, int(greatest(array_size(anchors) - {min_shared} + 1, 0)))"
        return ranked.selectExpr(
            "node", "size", f"explode(array_distinct({rarest_anchors})) AS anchor"
        )

    def _cell_members(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes of each cell with a candidate pair. A node is in its home band and also the one below."""
        # Slightly wider than the largest size ratio of similar sets, so that rounding cannot put them two bands apart.
        band_width = math.log(100 / self.min_percent) + 1e-6
        exploded = stage(self._anchored(nodes), "anchors").withColumn(
            "is_home", F.expr("explode(array(true, false))")
        )
        members = exploded.withColumn(
            "band", F.expr(f"floor(ln(size) / {band_width}D) - int(NOT is_home)")
        )
        cells = members.groupBy(*_CELL).agg(
            *named_exprs(
                n_members="count(*)",
                has_home="bool_or(is_home)",
                n_blocks=self._n_blocks("true"),
            )
        )
        candidate_cells = cells.filter("n_members > 1 AND has_home").drop("has_home")
        return stage(skew_join_aggregate(members, candidate_cells, *_CELL), "members")

    def _n_blocks(self, condition: str) -> str:
        return f"ceil(sum(if({condition}, size + {_NODE_WEIGHT}, 0)) / {self.block_weight})"

    def _sets(self, docs: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
        """Return ``node, shingles, cells, n_copies``: each cell member's full shingle set and its ``members`` rows.

        Cells are attached before the set is computed, so that it is shuffled only once, directly to its tiles.
        """
        cells = members.groupBy("node").agg(
            F.collect_list(F.struct(*members.drop("node").columns)).alias("cells")
        )
        candidates = Lookup(
            cells.join(nodes.select("node", "doc", "n_copies"), "node"), "doc"
        )
        shingled = self._with_shingles(
            candidates.join(self._texts(docs)), lambda size: size
        )
        sets = stage(shingled.select("node", "shingles", "cells", "n_copies"), "sets")
        # Rows with the same id and text produce duplicate sets.
        return sets.filter("n_copies = 1").union(
            sets.filter("n_copies > 1").dropDuplicates(["node"])
        )

    def _compare(
        self, tiles: DataFrame, tile_fn: Callable[[Tile], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``tile_fn`` to each tile.

        The partition count is explicit, because Spark would size partitions by bytes rather than by compute cost.
        """
        min_percent = self.min_percent
        keys = [*_CELL, "low_block", "high_block"]
        repartitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), *keys)
        return repartitioned.groupBy(*keys).applyInArrow(
            lambda members: tile_fn(Tile(members, min_percent)), schema
        )

    @staticmethod
    def _tiles_within(members: DataFrame) -> DataFrame:
        """Build one tile per block. A few pivots are replicated to all blocks of a cell to connect near-duplicates."""
        is_pivot = f"pmod(hash(node), greatest(n_members DIV {_PIVOTS_PER_CELL}, n_blocks)) = 0"
        blocks = "if(is_pivot, sequence(0L, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
        assigned = members.withColumn("is_pivot", F.expr(is_pivot)).withColumn(
            "block", F.explode(F.expr(blocks))
        )
        return assigned.withColumns(
            {"low_block": F.col("block"), "high_block": F.col("block")}
        )

    def _tiles_across(self, members: DataFrame) -> DataFrame:
        """Build a tile for every pair of a cell's blocks, unless both blocks are in its core."""
        counts = named_exprs(
            n_outer=self._n_blocks("NOT in_core"), n_core=self._n_blocks("in_core")
        )
        with_counts = skew_join_aggregate(
            members, members.groupBy(*_CELL).agg(*counts).filter("n_outer > 0"), *_CELL
        )
        block = "if(in_core, n_outer + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_outer))"
        other_block = "explode(sequence(0L, n_outer + if(in_core, 0, n_core) - 1))"
        paired = with_counts.selectExpr(
            "*", "false AS is_pivot", f"{block} AS block", f"{other_block} AS partner"
        )
        return paired.selectExpr(
            "*",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )

    def _all_tiles(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Build tiles of shingle sets covering all similar pairs. ``earlier_anchors`` assigns each pair to one tile."""
        members = self._cell_members(nodes)
        tiles = self._tiles_across(members.withColumn("in_core", F.lit(False)))
        joined = tiles.join(self._sets(docs, nodes, members), "node")
        return joined.withColumn(
            "earlier_anchors", F.expr("filter(cells.anchor, own -> own < anchor)")
        ).drop("cells")

    def _spanning_links(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return ``node, root`` edges with the same connected components as the full similarity graph.

        The first pass resolves every single-block cell. In a larger cell, the largest component it found is the core,
        whose members need not be compared with each other. This keeps large near-duplicate clusters linear in cost.
        """
        schema = "anchor BIGINT, band BIGINT, node BIGINT, root BIGINT"
        first_pass_tiles = self._tiles_within(
            sets.select("node", "shingles", F.inline("cells"))
        )
        edges = stage(self._compare(first_pass_tiles, Tile.stars, schema), "stars")
        multi_block = members.filter("n_blocks > 1")
        if not multi_block.isEmpty():
            component_sizes = edges.groupBy(*_CELL, "root").count()
            largest = component_sizes.groupBy(*_CELL).agg(
                F.expr("max(struct(count, root)).root AS root")
            )
            core = skew_join_aggregate(edges, largest, *_CELL, "root").selectExpr(
                *_CELL, "node", "true AS in_core"
            )
            flagged = stage(
                multi_block.join(core.distinct(), [*_CELL, "node"], "left").fillna(
                    {"in_core": False}
                ),
                "cores",
            )
            multi_block_sets = sets.filter("array_max(cells.n_blocks) > 1").select(
                "node", "shingles"
            )
            tiles = self._tiles_across(flagged).join(multi_block_sets, "node")
            edges = edges.union(self._compare(tiles, Tile.stars, schema))
        return edges.select("node", "root")

    def _groups(self, docs: DataFrame) -> DataFrame:
        """Return ``digest, doc, size, component_id, is_keeper`` for each distinct text."""
        nodes = self._nodes(docs)
        members = self._cell_members(nodes)
        roots = connected_components(
            self._spanning_links(members, self._sets(docs, nodes, members))
        )
        linked_docs = roots.join(nodes.select("node", "doc"), "node")
        canonical_docs = linked_docs.groupBy("root").agg(
            *named_exprs(keeper=_FIRST_DOC)
        )
        labelled = nodes.join(
            skew_join_aggregate(roots, canonical_docs, "root"), "node", "left"
        )
        resolved = labelled.withColumn("keeper", F.coalesce("keeper", "doc"))
        return resolved.selectExpr(
            "digest",
            "doc",
            "size",
            "keeper.id AS component_id",
            "keeper = doc AS is_keeper",
        )
