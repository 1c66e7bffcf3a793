"""Search in a corpus that is too large to broadcast, as a cross join of corpus blocks with query batches.

Each side is shuffled into partitions of bounded size, packed into one row per partition and cached. The cross join
shuffles nothing: a task reads one block and one batch, and reports only matches. So the space that a search takes
grows with queries plus corpus, and not with their product.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from moodline.operators.arrow import (
    select_struct_fields,
    serialise_table,
    to_lists,
    to_matrix,
    unpack,
)
from moodline.operators.neighbours.blocks import (
    Ranking,
    similarity_lower_bounds,
    best_matches,
    find_matches,
    kth_distances,
    make_block,
    neighbour_lists,
    select_candidates,
)
from moodline.operators.neighbours.cells import nearest_cells_with_bound, assign_cells
from moodline.operators.neighbours.partitioned import coalesce_batches
from moodline.session import cached

# An approximate search starts with this many cells, to learn how good a neighbour has to be.
_FIRST_VISITS = 8

_ROWS_AT_ONCE = 8192
_BATCHES = "batch INT, keys BINARY, queries BINARY"
_CELL_RANGE = "first_cell INT, last_cell INT"

# A batch has as many queries as a block has rows, or fewer if each asks for more neighbours than this.
_FULL_BATCH_K = 16


def drop_excess_duplicates(corpus: DataFrame, k: int) -> DataFrame:
    """Thin out the copies of a vector where they lie, so that a common vector does not crowd its block."""

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in coalesce_batches(batches, 2 * _ROWS_AT_ONCE):
            yield from select_candidates(rows, k).to_batches()

    return corpus.transform(_map_partitions, thin_out, corpus.schema)


def pack_corpus(placed: DataFrame, k: int, block_rows: int) -> DataFrame:
    """``block, rows, first_cell, last_cell``: even runs of neighbouring cells. A crowded cell fills several."""
    sizes = placed.groupBy("cell").count().toArrow()
    n_blocks = math.ceil(max(sizes["count"].to_numpy().sum(), 1) / block_rows)
    dealt = _assign_cell_ranges(placed, sizes, n_blocks, "_block")

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in coalesce_batches(batches, 2 * block_rows):
            packed = pickle.dumps(make_block(rows.drop_columns("_block"), k))
            yield _with_cell_range(
                _to_single_row_batch("block", rows["_block"][0].as_py(), rows=packed),
                rows["cell"].to_numpy(),
            )

    schema = f"block INT, rows BINARY, {_CELL_RANGE}"
    return dealt.repartitionById(n_blocks, "_block").transform(
        _map_partitions, pack_blocks, schema
    )


def _assign_cell_ranges(
    placed: DataFrame, sizes: pa.Table, n_runs: int, name: str
) -> DataFrame:
    """Add the number of each row's run as ``name``. Runs are of even size by the ``cell, count`` in ``sizes``."""
    sizes = sizes.sort_by("cell")
    counts = sizes["count"].to_numpy()
    n_rows = max(int(counts.sum()), 1)
    starts = placed.sparkSession.createDataFrame(
        pa.table(
            {
                "cell": sizes["cell"],
                "_size": counts,
                "_start": np.cumsum(counts) - counts,
            }
        )
    )
    run = f"int(coalesce(_start + pmod(xxhash64(features), _size), 0) * {n_runs} div {n_rows}) AS {name}"
    return placed.join(F.broadcast(starts), "cell", "left").select(
        *placed.columns, F.expr(run)
    )


@contextmanager
def search_by_tiles(
    queries: DataFrame,
    blocks: DataFrame,
    centres: Broadcast,
    n_visits: int | None,
    k: int,
    ranking: Ranking,
    list_type: ArrayType,
    block_rows: int,
) -> Iterator[DataFrame]:
    """``query_key, neighbours`` for each distinct one of the stored ``query_key, features``. Store it in the block.

    A first pass yields only each query's reach, a distance within which its closest cells hold k matches. It gives a
    batch just the blocks with those cells. The second reports the few rows within that reach, from the ``n_visits``
    closest cells or else from all.
    """
    n_blocks = blocks.rdd.getNumPartitions()
    n_queries = queries.select(F.approx_count_distinct("query_key")).first()[0]
    for_all_cores = min(
        2 * queries.sparkSession.sparkContext.defaultParallelism / n_blocks,
        n_queries / _ROWS_AT_ONCE,
    )
    n_batches = math.ceil(
        max(n_queries * max(k / _FULL_BATCH_K, 1) / block_rows, for_all_cores, 1)
    )
    best = partial(best_matches, k=k, ranking=ranking)

    def search_tiles(
        tiles: Iterator[pa.RecordBatch], is_final: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch, asked, block in _iter_rows(tiles):
            matches = _search_tile(
                unpack(asked), block, centres.value if n_visits else None, k, ranking
            )
            reported = (
                matches if is_final else matches.select(["_query", "_similarity"])
            )
            if len(reported):
                yield _to_single_row_batch(
                    "batch", batch.as_py(), matches=serialise_table(reported, "zstd")
                )

    def with_matches(
        batches: DataFrame, searched: DataFrame, is_final: bool
    ) -> DataFrame:
        """One partition per batch, with the batch's own row and one row of ``matches`` per block."""
        tiles = batches.alias("asked").crossJoin(
            searched.hint("shuffle_replicate_nl").alias("held")
        )
        if ranking == "nearest" and not is_final:
            tiles = tiles.filter(
                "asked.first_cell <= held.last_cell AND held.first_cell <= asked.last_cell"
            )
        tiles = tiles.select("batch", "queries", "rows")
        matches = tiles.transform(
            _map_partitions,
            lambda rows: search_tiles(rows, is_final),
            "batch INT, matches BINARY",
        )
        own = batches.drop("queries") if is_final else batches
        return matches.unionByName(own, allowMissingColumns=True).repartitionById(
            n_batches, "batch"
        )

    def merge(
        rows: Iterator[pa.RecordBatch],
    ) -> tuple[list[pa.Scalar], pa.Table | None]:
        own = []

        def reported() -> Iterator[pa.Table]:
            for batch, matches, *packed in _iter_rows(rows):
                if matches.is_valid:
                    yield unpack(matches)
                else:
                    own.extend([batch, *packed])

        return own, _reduce_tables(reported(), best, _FULL_BATCH_K * block_rows // 2)

    def add_reach(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, matches = merge(rows)
        if own:
            batch = own[0].as_py()
            keys = own[1].as_py()
            asked = unpack(own[2]).drop_columns("cells")
            reach = (
                kth_distances(matches, len(asked), k, ranking)
                if matches
                else np.full(len(asked), np.inf)
            )
            yield _to_single_row_batch(
                "batch",
                batch,
                keys=keys,
                queries=serialise_table(asked.append_column("reach", [reach])),
            )

    def list_neighbours(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, matches = merge(rows)
        if matches:
            keys = unpack(own[1])
            lists = select_struct_fields(
                neighbour_lists(matches, len(keys), ranking),
                list_type.elementType.names,
            )
            yield from keys.append_column("neighbours", lists).to_batches(_ROWS_AT_ONCE)

    with ExitStack() as held:
        with cached(
            _pack_queries(queries, n_batches, centres, n_visits, ranking, block_rows)
        ) as batches:
            batches.count()
            # Orthogonal rows lie in any cell. So their reach comes from a few whole blocks instead.
            stride = 2 * math.isqrt(n_blocks)
            first_blocks = (
                blocks
                if ranking == "nearest"
                else blocks.filter(f"block % {stride} = 0")
            )
            first_matches = with_matches(batches, first_blocks, is_final=False)
            reaching = held.enter_context(
                cached(first_matches.transform(_map_partitions, add_reach, _BATCHES))
            )
            reaching.count()
        answer_type = (
            StructType().add("query_key", "string").add("neighbours", list_type)
        )
        yield with_matches(reaching, blocks, is_final=True).transform(
            _map_partitions, list_neighbours, answer_type
        )


def _pack_queries(
    queries: DataFrame,
    n_batches: int,
    centres: Broadcast,
    n_visits: int | None,
    ranking: Ranking,
    block_rows: int,
) -> DataFrame:
    """One row per batch of distinct queries. They are in key order, so a retried task numbers them the same.

    An exact search for the nearest rows skips more of a block the more alike a batch's queries are. So its batches are
    runs of neighbouring cells, and a query lists only its own cell, which keeps the first pass to few blocks.
    """

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in coalesce_batches(batches, 2 * _ROWS_AT_ONCE):
            yield from _deduplicate_queries(rows).to_batches()

    def thin_out_and_place(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in thin_out(batches):
            yield rows.append_column(
                "cell",
                pa.array(assign_cells(to_matrix(rows["features"]), centres.value)),
            )

    def pack_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := _reduce_tables(
            coalesce_batches(batches, _ROWS_AT_ONCE), _deduplicate_queries, block_rows
        ):
            vectors = to_matrix(rows["features"])
            keys = rows.select(["query_key"])
            asked = rows.select(["features"])
            if n_visits:
                cells, horizon = nearest_cells_with_bound(
                    vectors, centres.value, _FIRST_VISITS, n_visits
                )
                asked = asked.append_column("horizon", [horizon])
            else:
                cells = assign_cells(vectors, centres.value)[:, None]
            packed = {
                "keys": serialise_table(keys),
                "queries": serialise_table(
                    asked.append_column("cells", to_lists(cells))
                ),
            }
            yield _with_cell_range(
                _to_single_row_batch("batch", rows["batch"][0].as_py(), **packed), cells
            )

    if ranking == "nearest" and not n_visits and n_batches > 1:
        placed = queries.transform(
            _map_partitions, thin_out_and_place, f"{queries.schema.toDDL()}, cell INT"
        )
        sizes = (
            placed.groupBy("cell")
            .agg(F.approx_count_distinct("query_key").alias("count"))
            .toArrow()
        )
        dealt = _assign_cell_ranges(placed, sizes, n_batches, "batch").drop("cell")
    else:
        thinned = queries.transform(_map_partitions, thin_out, queries.schema)
        dealt = thinned.selectExpr(
            "*", f"int(pmod(xxhash64(query_key), {n_batches})) AS batch"
        )
    schema = f"{_BATCHES}, {_CELL_RANGE}"
    return dealt.repartitionById(n_batches, "batch").transform(
        _map_partitions, pack_batch, schema
    )


def _search_tile(
    asked: pa.Table,
    packed: pa.Scalar,
    centres: np.ndarray | None,
    k: int,
    ranking: Ranking,
) -> pa.Table:
    """Search the listed cells or, once the queries have a reach, all. ``centres`` keeps them within their horizon."""
    block = pickle.loads(packed.as_buffer())
    vectors = to_matrix(asked["features"])
    no_cells = np.empty((len(asked), 0), np.int32)
    if "reach" in asked.column_names:
        horizon = None if centres is None else (centres, asked["horizon"].to_numpy())
        return find_matches(
            block, vectors, no_cells, k, ranking, asked["reach"].to_numpy(), horizon
        )
    if ranking == "orthogonal":
        return find_matches(
            block, vectors, no_cells, k, ranking, np.full(len(asked), np.inf)
        )
    if centres is None:
        return similarity_lower_bounds(block, vectors, to_matrix(asked["cells"]), k)
    return find_matches(block, vectors, to_matrix(asked["cells"]), k, ranking)


def _map_partitions(
    rows: DataFrame, work: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` that hands back Arrow's freed memory after each task, which an idle worker would else keep."""

    def work_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(work_and_release, schema)


def _deduplicate_queries(queries: pa.Table) -> pa.Table:
    keys = queries["query_key"].combine_chunks()
    return queries.take(pc.index_in(keys.unique().sort(), keys))


def _reduce_tables(
    tables: Iterator[pa.Table], shrink: Callable[[pa.Table], pa.Table], n_rows: int
) -> pa.Table | None:
    """``shrink`` of all the tables together, applied whenever ``n_rows`` more have come. None without a table."""
    held, n_new = [], 0
    for table in tables:
        if n_new >= n_rows:
            held, n_new = [shrink(pa.concat_tables(held))], 0
        held.append(table)
        n_new += len(table)
    return shrink(pa.concat_tables(held)) if held else None


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns)


def _with_cell_range(row: pa.RecordBatch, cells: np.ndarray) -> pa.RecordBatch:
    first, last = (pa.array([cell], pa.int32()) for cell in (cells.min(), cells.max()))
    return row.append_column("first_cell", first).append_column("last_cell", last)


def _to_single_row_batch(name: str, number: int, **packed: bytes) -> pa.RecordBatch:
    values = {
        column: pa.array([value], pa.binary()) for column, value in packed.items()
    }
    return pa.record_batch({name: pa.array([number], pa.int32()), **values})
