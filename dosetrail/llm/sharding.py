"""Hash-based sharding with a fixed number of virtual slots.

A record's slot is a hash of its id and never changes. A small, versioned map assigns slots to shards, so rebalancing
or adding shards only updates that map and moves whole slots, leaving all other records in place.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from dosetrail.llm.frames import text_or_empty
from dosetrail.sources.folders import Location
from dosetrail.workspace import create_inline_table

NUM_VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD = 16
TOLERANCE = 0.01

SLOT_MAP_SCHEMA = "virtual_slot int, shard int, shards int"


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping. ``owners[slot]`` is a shard id from 0 to ``shards - 1``."""

    version: int
    shards: int
    owners: tuple[int, ...]

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``. A committed version is never overwritten."""
        if self.version in list_versions(spark, map_dir):
            raise FileExistsError(
                f"Version {self.version} of the slot map is already in {map_dir}"
            )
        rows = [(slot, shard, self.shards) for slot, shard in enumerate(self.owners)]
        create_inline_table(spark, rows, SLOT_MAP_SCHEMA).coalesce(1).write.parquet(
            f"{map_dir}/version={self.version}"
        )

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load the given version, or by default the latest committed one (None if no version is committed)."""
        version = (
            max(list_versions(spark, map_dir), default=None)
            if version is None
            else version
        )
        if version is None:
            return None
        rows = sorted(
            spark.read.schema(SLOT_MAP_SCHEMA)
            .parquet(f"{map_dir}/version={version}")
            .collect()
        )
        return cls(version, rows[0].shards, tuple(row.shard for row in rows))

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots that have been reassigned to a different shard since ``previous``."""
        return [
            slot
            for slot, (old, new) in enumerate(
                zip(previous.owners, self.owners, strict=True)
            )
            if old != new
        ]


def list_versions(
    spark: SparkSession, map_dir: str, complete: bool = True
) -> list[int]:
    """List the versions in ``map_dir``. If ``complete``, skip partial writes, which have no ``_SUCCESS`` marker."""
    entries = [
        (str(entry).rpartition("/")[2], entry)
        for entry in Location(spark, map_dir).children()
    ]
    return [
        int(name.removeprefix("version="))
        for name, entry in entries
        if name.startswith("version=")
        and (not complete or (entry / "_SUCCESS").exists())
    ]


def with_slots(docs_df: DataFrame, slots: int = NUM_VIRTUAL_SLOTS) -> DataFrame:
    """Add each record's ``size`` in bytes and its ``virtual_slot``. Records with a null id are hashed by their text.

    Null text counts as zero bytes. Records are never split and those with the same id share a slot, so a huge record
    or a hot id can skew a shard. Existing columns with the added names are replaced, both here and in ``place``.
    """
    key_hash = when(col("doc_id").isNull(), xxhash64(text_or_empty()))
    key_hash = key_hash.otherwise(xxhash64(col("doc_id").cast("bigint")))
    size = octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD
    return docs_df.withColumns(
        {"size": size, "virtual_slot": pmod(key_hash, lit(slots)).cast("int")}
    )


def rebalance(
    records_df: DataFrame,
    map_dir: str,
    shards: int,
    slots: int = NUM_VIRTUAL_SLOTS,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Update the latest slot map, or create one, to balance the output of ``with_slots`` across shards by byte size.

    Slots are reassigned until the largest and smallest shards differ by at most ``tolerance`` times the mean, or no
    move improves the balance. The result is saved as a new version unless nothing changed. Ties go to the lowest
    shard id. If there are no records, unassigned slots are distributed round-robin.
    """
    spark = records_df.sparkSession
    current = SlotMap.load(spark, map_dir)
    if not 0 < shards <= slots or current and len(current.owners) != slots:
        raise ValueError(
            "There must be between 1 and `slots` shards, and the number of slots can never change"
        )
    slot_sizes = np.zeros(slots, np.int64)
    for slot, size in records_df.groupBy("virtual_slot").sum("size").collect():
        slot_sizes[slot] = size

    owners = np.array(current.owners) if current else np.full(slots, shards)
    _place_unassigned_slots(owners, slot_sizes, shards)
    while _move_one_slot(
        owners, slot_sizes, shards, tolerance * slot_sizes.sum() / shards
    ):
        pass
    if current and (current.shards, current.owners) == (shards, tuple(owners)):
        return current
    updated = SlotMap(
        max(list_versions(spark, map_dir, complete=False), default=0) + 1,
        shards,
        tuple(owners.tolist()),
    )
    updated.save(spark, map_dir)
    return updated


def place(records_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``shard`` and its consecutive, zero-based ``position`` in it, ordered by slot, id and size.

    Records are numbered within their slot and offset by the preceding slots, so no task processes a whole shard.
    Duplicate rows get consecutive positions.
    """
    shard_counts = [0] * slot_map.shards
    slot_offsets = []
    for slot, count in sorted(records_df.groupBy("virtual_slot").count().collect()):
        shard = slot_map.owners[slot]
        slot_offsets.append((slot, shard, shard_counts[shard]))
        shard_counts[shard] += count
    offsets_df = create_inline_table(
        records_df.sparkSession,
        slot_offsets,
        "virtual_slot int, shard int, position bigint",
    )
    index_in_slot = (
        row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size"))
        - 1
    )
    joined_df = records_df.drop("shard", "position").join(
        broadcast(offsets_df), "virtual_slot"
    )
    return joined_df.withColumn("position", col("position") + index_in_slot)


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``place`` to a new Parquet directory partitioned by shard, each file sorted by position."""
    sorted_df = assigned_df.repartitionByRange(
        "shard", "position"
    ).sortWithinPartitions("shard", "position")
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _place_unassigned_slots(
    owners: np.ndarray, slot_sizes: np.ndarray, shards: int
) -> None:
    """Greedily assign unassigned slots, largest first, to the smallest shard. Empty slots are assigned round-robin."""
    shard_sizes = np.bincount(owners, slot_sizes, shards)[:shards]
    unassigned = np.flatnonzero(owners >= shards)
    for i, slot in enumerate(
        unassigned[np.argsort(-slot_sizes[unassigned], kind="stable")]
    ):
        owners[slot] = shard_sizes.argmin() if slot_sizes[slot] else i % shards
        shard_sizes[owners[slot]] += slot_sizes[slot]


def _move_one_slot(
    owners: np.ndarray, slot_sizes: np.ndarray, shards: int, max_gap: float
) -> bool:
    """Move one slot from a larger shard to the smallest, choosing the slot closest to half their size difference.

    Returns False if the shards are within ``max_gap`` of each other or no move would help.
    """
    shard_sizes = np.bincount(owners, slot_sizes, shards)
    target_shard = shard_sizes.argmin()
    for source_shard in np.argsort(-shard_sizes, kind="stable"):
        gap = shard_sizes[source_shard] - shard_sizes[target_shard]
        if gap <= max_gap:
            break
        candidates = np.flatnonzero(
            (owners == source_shard) & (slot_sizes > 0) & (slot_sizes < gap)
        )
        if len(candidates):
            owners[candidates[np.abs(slot_sizes[candidates] - gap / 2).argmin()]] = (
                target_shard
            )
            return True
    return False
