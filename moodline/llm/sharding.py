"""Size-balanced sharding using a fixed number of virtual slots.

A record's id always hashes to the same one of a few thousand slots. A persisted map assigns each slot to a shard.
When the data or the number of shards changes, the map is rebalanced and stored as a new version, and only records
in reassigned slots change shard. Only per-slot totals are collected to the driver, and executors run no Python.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.llm.batches import unique_column_name
from moodline.sources.tables import collect_bounded
from moodline.sources.versions import list_versions, load_table, store_table

DEFAULT_SLOTS = 8192
MAX_SLOTS = 1 << 18
RECORD_OVERHEAD_BYTES = 8


def rebalance(
    slot_map: Sequence[int | None],
    slot_bytes: Sequence[int],
    n_shards: int,
    tolerance: float,
) -> list[int]:
    """Rebalance a slot map until shard sizes differ by at most ``tolerance`` times the mean, or no move helps.

    Unassigned slots and slots of removed shards are assigned first: the largest to the least loaded shard, and empty
    ones to the shard with the fewest slots. Slots then move one at a time from larger shards to the least loaded.
    """
    slots_by_shard: list[set[int]] = [set() for _ in range(n_shards)]
    loads = [0] * n_shards
    new_map = [
        shard if shard is not None and shard < n_shards else None for shard in slot_map
    ]
    shards = range(n_shards)
    mean_load = sum(slot_bytes) / n_shards

    def assign_slot(slot: int, shard: int) -> None:
        new_map[slot] = shard
        slots_by_shard[shard].add(slot)
        loads[shard] += slot_bytes[slot]

    def find_slot_to_move(target_shard: int) -> int | None:
        for source_shard in sorted(shards, key=lambda shard: -loads[shard]):
            imbalance = loads[source_shard] - loads[target_shard]
            candidates = [
                slot
                for slot in slots_by_shard[source_shard]
                if 0 < slot_bytes[slot] < imbalance
            ]
            if imbalance > tolerance * mean_load and candidates:
                ideal_bytes = min(
                    loads[source_shard] - mean_load, mean_load - loads[target_shard]
                )
                return min(
                    candidates,
                    key=lambda slot: (abs(slot_bytes[slot] - ideal_bytes), slot),
                )
        return None

    for slot in sorted(
        range(len(new_map)), key=lambda slot: (new_map[slot] is None, -slot_bytes[slot])
    ):
        if new_map[slot] is not None:
            assign_slot(slot, new_map[slot])
        elif slot_bytes[slot]:
            assign_slot(slot, loads.index(min(loads)))
        else:
            assign_slot(slot, min(shards, key=lambda shard: len(slots_by_shard[shard])))

    while (
        slot := find_slot_to_move(least_loaded := loads.index(min(loads)))
    ) is not None:
        slots_by_shard[new_map[slot]].remove(slot)
        loads[new_map[slot]] -= slot_bytes[slot]
        assign_slot(slot, least_loaded)
    return new_map


def _slot_table(spark: SparkSession, values: Sequence[dict], schema: str) -> DataFrame:
    """Build one row per slot from a JSON literal, because a DataFrame made from Python rows needs Python workers."""
    parsed = F.from_json(F.lit(json.dumps(values)), f"ARRAY<STRUCT<{schema}>>")
    rows = spark.range(0, 1, 1, 1).select(
        F.posexplode(parsed).alias("virtual_slot", "entry")
    )
    return rows.select("virtual_slot", "entry.*")


def load_slot_map(spark: SparkSession, slot_map_dir: str) -> list[int] | None:
    """Load the latest version of the slot-to-shard map, or return None if no version exists."""
    if not list_versions(spark, slot_map_dir):
        return None
    return [
        row.shard
        for row in sorted(
            collect_bounded(load_table(spark, slot_map_dir), MAX_SLOTS, "a slot map")
        )
    ]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    slot_map_dir: str,
    n_slots: int = DEFAULT_SLOTS,
    tolerance: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and ``position``, replacing any columns with the same names.

    ``size`` is the text's length in UTF-8 bytes (0 for null) plus 8. ``position`` numbers a shard's rows consecutively
    from 0, ordered by slot and then id. The map in ``slot_map_dir`` is rebalanced for these documents and stored as a
    new version if it changed. The slot count is fixed per directory and should be at least 100 times the shard count.

    A document with a null id is hashed by its text. Duplicate rows share a slot and get consecutive positions.
    Duplicate texts with different ids are distributed like any other rows. Empty input returns no rows and
    distributes the slots evenly.
    """
    if not 1 <= n_shards <= n_slots <= MAX_SLOTS:
        raise ValueError(f"need 1 <= n_shards <= n_slots <= {MAX_SLOTS}")
    spark = docs.sparkSession
    stored_map = load_slot_map(spark, slot_map_dir)
    if stored_map and len(stored_map) != n_slots:
        raise ValueError(
            f"the map in {slot_map_dir} has {len(stored_map)} slots, not {n_slots}"
        )

    record_hash = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(
        F.xxhash64(id_col)
    )
    size = (
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )
    docs_with_slots = docs.withColumns(
        {"size": size, "virtual_slot": F.pmod(record_hash, F.lit(n_slots)).cast("int")}
    )

    slot_bytes = [0] * n_slots
    slot_row_counts = [0] * n_slots
    for slot, n_bytes, n_rows in (
        docs_with_slots.groupBy("virtual_slot")
        .agg(F.sum("size"), F.count("*"))
        .collect()
    ):
        slot_bytes[slot], slot_row_counts[slot] = n_bytes, n_rows
    slot_map = rebalance(
        stored_map or [None] * n_slots, slot_bytes, n_shards, tolerance
    )
    if slot_map != stored_map:
        store_table(
            _slot_table(spark, [{"shard": shard} for shard in slot_map], "shard INT"),
            slot_map_dir,
        )

    # Number rows within each slot and add the slot's offset in its shard, so no task has to sort a whole shard.
    shard_row_counts = [0] * n_shards
    slot_offsets = []
    for shard, n_rows in zip(slot_map, slot_row_counts):
        slot_offsets.append({"shard": shard, "position": shard_row_counts[shard]})
        shard_row_counts[shard] += n_rows
    slot_lookup = F.broadcast(
        _slot_table(spark, slot_offsets, "shard INT, position BIGINT")
    )
    rank_col = unique_column_name(docs, "rank")
    slot_window = Window.partitionBy("virtual_slot").orderBy(
        id_col, F.xxhash64(text_col)
    )
    base_docs = docs_with_slots.drop("shard", "position")
    sharded_docs = base_docs.withColumn(
        rank_col, F.row_number().over(slot_window)
    ).join(slot_lookup, "virtual_slot")
    return sharded_docs.select(
        *(f"`{name}`" for name in base_docs.columns),
        "shard",
        (F.col("position") + F.col(rank_col) - 1).alias("position"),
    )
