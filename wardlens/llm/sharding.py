"""Partition records into shards of roughly equal byte size, using a fixed number of virtual slots.

Each record is hashed to a slot by its group key (the text by default), so duplicates are co-located. A persisted,
versioned map assigns slots to shards. Rebalancing updates that map, so data moves in whole slots and most records
stay on their current shard.

Skewed groups that are too large for one slot are listed in the map and salted by record id across all slots. Null
group keys and ids hash like any other value, a null size counts as 0, and duplicate rows get distinct positions.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from wardlens.sources.tables import Table
from wardlens.sources.warehouse import Warehouse

SLOT_MAPS = Table(
    "shard_slot_maps",
    "version int, shards int, slot int, shard int, bytes bigint, spread_groups array<bigint>",
    key=("version", "slot"),
)

# A group is skewed if it exceeds half the mean shard size, or exceeds both _HEAVY_SLOTS times the mean slot size
# and _HEAVY_BYTES.
_HEAVY_SLOTS, _HEAVY_BYTES = 4, 2**24


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot map. `shard_of` maps slots to shards, and `spread` holds the hashes of salted groups."""

    version: int
    shards: int
    shard_of: tuple[int, ...]
    spread: frozenset[int] = frozenset()

    def slot(self, id_col: str = "doc_id", group_col: str = "text") -> Column:
        group_hash = xxhash64(group_col)
        slot_hash = when(
            group_hash.isin(sorted(self.spread)), xxhash64(group_hash, id_col)
        ).otherwise(group_hash)
        return pmod(slot_hash, lit(len(self.shard_of))).cast("int")

    def shard(self, slot: Column) -> Column:
        return lit(np.array(self.shard_of, np.int32))[slot]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard assignment differs from `previous`."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        ]


def load_slot_map(warehouse: Warehouse, version: int | None = None) -> SlotMap | None:
    """Load a version of the slot map (the latest by default), or return None if it doesn't exist."""
    slot_maps = warehouse.read_or_empty(SLOT_MAPS)
    target_version = (
        slot_maps.agg(F.max("version")).scalar() if version is None else version
    )
    rows = sorted(slot_maps.filter(col("version") == target_version).collect())
    if not rows:
        return None
    salted_groups = frozenset(group for row in rows for group in row.spread_groups)
    return SlotMap(
        rows[0].version, rows[0].shards, tuple(row.shard for row in rows), salted_groups
    )


def rebalance(
    warehouse: Warehouse,
    df: DataFrame,
    size: Column,
    shards: int,
    id_col: str = "doc_id",
    group_col: str = "text",
    slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Balance slots across `shards` shards by total `size`, then persist and return the next slot map version.

    The first version fixes the number of `slots`. Later versions start from the previous one and move slots until the
    largest and smallest shards differ by at most `tolerance` times the mean, or no single move narrows the gap.
    If the input is empty, unassigned slots are distributed round-robin.
    """
    base_map = load_slot_map(warehouse) or SlotMap(0, 0, (shards,) * slots)
    slots = len(base_map.shard_of)
    if not 0 < shards <= slots:
        raise ValueError(f"{slots} slots can't be dealt to {shards} shards")
    records = df.select(
        col(id_col).alias("id"), col(group_col).alias("group"), size.alias("size")
    )

    slot_bytes = _bytes_per_slot(records, base_map)
    skew_threshold = float(
        min(
            slot_bytes.sum() / shards / 2,
            max(_HEAVY_SLOTS * slot_bytes.mean(), _HEAVY_BYTES),
        )
    )
    if oversized_slots := np.flatnonzero(slot_bytes > skew_threshold).tolist():
        groups = records.filter(
            base_map.slot("id", "group").isin(oversized_slots)
        ).groupBy(xxhash64("group"))
        skewed_groups = (
            groups.agg(F.sum("size").alias("size"))
            .filter(col("size") > skew_threshold)
            .collect()
        )
        base_map = replace(
            base_map, spread=base_map.spread | {group for group, _ in skewed_groups}
        )
        slot_bytes = _bytes_per_slot(records, base_map)

    slot_to_shard = _rebalance_slots(
        np.array(base_map.shard_of), slot_bytes, shards, tolerance
    )
    new_map = SlotMap(
        base_map.version + 1, shards, tuple(slot_to_shard.tolist()), base_map.spread
    )
    salted_groups_by_slot = [
        [group for group in new_map.spread if group % slots == slot]
        for slot in range(slots)
    ]
    columns = [
        range(slots),
        slot_to_shard,
        slot_bytes,
        pa.array(salted_groups_by_slot, pa.list_(pa.int64())),
    ]
    entries = warehouse.spark.createDataFrame(pa.table(columns, SLOT_MAPS.columns[2:]))
    warehouse.append(
        SLOT_MAPS,
        entries.withColumns({"version": lit(new_map.version), "shards": lit(shards)}),
    )
    return new_map


def assign_shards(
    df: DataFrame, slot_map: SlotMap, id_col: str = "doc_id", group_col: str = "text"
) -> DataFrame:
    """Add `virtual_slot`, `shard` and `position` columns, replacing any existing columns with those names.

    Positions are zero-based and contiguous within each shard, ordered by slot, group hash and id, with ties broken
    arbitrarily. Row numbers are computed per slot, so no task has to sort a whole shard.
    """
    with_slots = df.select(
        struct("*").alias("row"),
        struct(xxhash64(group_col), id_col).alias("order"),
        slot_map.slot(id_col, group_col).alias("slot"),
    )
    slot_counts = (
        with_slots.groupBy("slot")
        .count()
        .withColumn("shard", slot_map.shard(col("slot")))
    )
    slot_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slot")
    ) - col("count")
    # Safe to broadcast: there is at most one row per slot.
    offsets = broadcast(
        slot_counts.select("slot", "shard", slot_offset.alias("offset"))
    )
    position = (
        col("offset")
        + row_number().over(Window.partitionBy("slot").orderBy("order"))
        - 1
    )
    row = (
        col("row")
        .withField("virtual_slot", col("slot"))
        .withField("shard", col("shard"))
    )
    with_positions = with_slots.join(offsets, "slot").withColumn("position", position)
    return with_positions.select(
        row.withField("position", col("position")).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows as Parquet partitioned into `path/shard=N/virtual_slot=M`, so a slot can be moved as a directory."""
    partition_cols = ["shard", "virtual_slot"]
    sharded_df.sortWithinPartitions(*partition_cols, "position").write.parquet(
        path, partitionBy=partition_cols
    )


def _bytes_per_slot(records: DataFrame, slot_map: SlotMap) -> np.ndarray:
    slot_bytes = np.zeros(len(slot_map.shard_of), np.int64)
    for slot, total in (
        records.groupBy(slot_map.slot("id", "group")).sum("size").collect()
    ):
        slot_bytes[slot] = total or 0
    return slot_bytes


def _rebalance_slots(
    slot_to_shard: np.ndarray, slot_bytes: np.ndarray, shards: int, tolerance: float
) -> np.ndarray:
    """Place unassigned slots on the least loaded shard, largest first, then balance by moving one slot at a time."""
    slot_to_shard = np.where(
        (slot_to_shard >= shards) & (slot_bytes == 0),
        np.arange(len(slot_bytes)) % shards,
        slot_to_shard,
    )
    loads = np.array(
        [slot_bytes[slot_to_shard == shard].sum() for shard in range(shards)]
    )
    unassigned_slots = np.flatnonzero(slot_to_shard >= shards)
    for slot in unassigned_slots[
        np.argsort(-slot_bytes[unassigned_slots], kind="stable")
    ]:
        slot_to_shard[slot] = loads.argmin()
        loads[slot_to_shard[slot]] += slot_bytes[slot]

    while (gap := np.ptp(loads)) > tolerance * loads.mean():
        largest_shard = loads.argmax()
        smallest_shard = loads.argmin()
        movable_slots = np.flatnonzero(
            (slot_to_shard == largest_shard) & (slot_bytes > 0) & (slot_bytes < gap)
        )
        if not len(movable_slots):
            break
        slot = movable_slots[np.abs(slot_bytes[movable_slots] - gap / 2).argmin()]
        slot_to_shard[slot] = smallest_shard
        loads[[largest_shard, smallest_shard]] += -slot_bytes[slot], slot_bytes[slot]
    return slot_to_shard
