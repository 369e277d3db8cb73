"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Each document is hashed into one of several thousand slots, and the map assigns each slot to a
shard. Rebalancing updates the map, so only reassigned slots have to move.

Identical texts share a slot, which prevents duplicates from leaking between a held-out shard and
the others. The exception is a text whose duplicates would fill more than half a shard: its hash is
salted with the document id, and also with a duplicate index if the id is heavily repeated too.

All per-document processing uses Spark SQL expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from quayload.llm.rows import (
    doc_id,
    literal,
    with_row_number,
    unique_column_name,
    text_or_empty,
)
from quayload.llm.scratch import Scratch, stored
from quayload.storage import ScratchFolder, Storage, join_path

RECORD_OVERHEAD = 16
_STRIPES_PER_SHARD = 1024
# Duplicates are numbered in stripes of at most 2 ** 20 consecutive rows from a single task.
_STRIPE_BITS = 20


@dataclass(frozen=True)
class SlotMap:
    """Each slot's shard and measured size in bytes, plus the hashes of hot keys that need salting.

    Each of the ``spread_texts`` fills over half a shard, so there are fewer than two per shard.
    The duplicates of each of the ``repeated_rows`` exceed the mean slot size, so there are fewer
    such entries than slots.
    """

    version: int
    shards: int
    owners: list[int]
    sizes: list[int]
    spread_texts: list[int]
    repeated_rows: list[int] = field(default_factory=list)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap | None:
        """Load a saved version (the latest by default), or return None if the folder has no map."""
        storage = Storage(spark)
        map_files = storage.children(folder, "slots-*.json")
        if not map_files:
            return None
        file_name = max(map_files) if version is None else _slot_map_file_name(version)
        return cls(**json.loads(storage.read_text(join_path(folder, file_name))))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to a folder atomically. Existing versions are never overwritten."""
        storage = Storage(spark)
        path = join_path(folder, _slot_map_file_name(self.version))
        if storage.exists(path):
            raise FileExistsError(
                f"{folder} already has version {self.version} of the slot map"
            )
        staging_dir = ScratchFolder(storage, folder)
        try:
            storage.write_text(
                join_path(staging_dir.path, "map"), json.dumps(asdict(self))
            )
            storage.rename(join_path(staging_dir.path, "map"), path)
        finally:
            staging_dir.remove()

    def moved_slots(self, previous: SlotMap) -> list[int]:
        """Return the slots whose shard assignment differs from the ``previous`` version."""
        return [
            slot
            for slot, shard in enumerate(self.owners)
            if shard != previous.owners[slot]
        ]


def shard_documents(docs: DataFrame, num_shards: int, map_folder: str) -> DataFrame:
    """Rebalance the latest slot map for these documents, save it as a new version and apply it."""
    spark = docs.sparkSession
    slot_map = plan_shards(docs, num_shards, SlotMap.load(spark, map_folder))
    slot_map.save(spark, map_folder)
    return assign_shards(docs, slot_map)


def plan_shards(
    docs: DataFrame,
    num_shards: int,
    previous: SlotMap | None = None,
    num_slots: int = 8192,
    tolerance: float = 0.01,
) -> SlotMap:
    """Compute slot sizes and build an initial slot map, or the next version of ``previous``.

    An update preserves the slot count. It reassigns the slots of removed shards, then moves other
    slots only while two shards differ by more than ``tolerance`` times the mean shard size.
    """
    owners = previous.owners if previous else [None] * num_slots
    if not 1 <= num_shards <= len(owners):
        raise ValueError(f"there must be from 1 to {len(owners)} shards")
    with Scratch() as scratch:
        records_df = docs.select(
            doc_id(), _text_hash().alias("text_hash"), _record_size().alias("size")
        )
        records_df = scratch.store(records_df)
        total_bytes = records_df.agg(F.sum("size")).first()[0] or 0
        text_sizes_df = records_df.groupBy("text_hash").agg(F.sum("size").alias("size"))
        hot_text_hashes = _collect_oversized_keys(
            text_sizes_df, total_bytes // (2 * num_shards)
        )
        row_sizes_df = records_df.groupBy(_row_hash("text_hash")).agg(
            F.sum("size").alias("size"), count("*").alias("copies")
        )
        hot_row_hashes = _collect_oversized_keys(
            row_sizes_df.filter("copies > 1"), total_bytes // len(owners)
        )
        records_df = _with_copy_numbers(
            records_df, "copy", "text_hash", hot_row_hashes, scratch.store
        )
        slot = _virtual_slot("text_hash", "copy", hot_text_hashes, len(owners))
        bytes_by_slot = dict(records_df.groupBy(slot).agg(F.sum("size")).collect())
    slot_sizes = [bytes_by_slot.get(slot, 0) for slot in range(len(owners))]
    owners = _rebalance_slots(
        owners, slot_sizes, num_shards, tolerance * total_bytes / num_shards
    )
    return SlotMap(
        previous.version + 1 if previous else 1,
        num_shards,
        owners,
        slot_sizes,
        hot_text_hashes,
        hot_row_hashes,
    )


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add the ``size``, ``virtual_slot``, ``shard`` and ``position`` columns.

    ``size`` is the text's length in UTF-8 bytes plus `RECORD_OVERHEAD`. Positions are consecutive
    from 0 within each shard. They are ordered by a hash of id and text, so the order is
    pseudorandom and independent of input partitioning.

    Null texts are treated as empty, and texts are never split, regardless of length. Null ids are
    hashed like any other id. Duplicate rows get distinct positions, in unspecified order. Existing
    columns are preserved unless they share a name with one of the four new columns. Empty input
    produces empty output.
    """
    text_hash_col = unique_column_name(docs, "text_hash")
    copy_col = unique_column_name(docs, "copy")
    sized_df = docs.withColumns({text_hash_col: _text_hash(), "size": _record_size()})
    sized_df = _with_copy_numbers(
        sized_df, copy_col, text_hash_col, slot_map.repeated_rows, stored
    )
    slot = _virtual_slot(
        text_hash_col, copy_col, slot_map.spread_texts, len(slot_map.owners)
    )
    slotted_df = sized_df.withColumn("virtual_slot", slot)
    # The shard is never null. Marking it non-nullable stops the join below from adding a null
    # filter that would hash each text again.
    shard = coalesce(
        literal(slot_map.owners, "array<int>")[col("virtual_slot")], lit(0)
    )
    stripe = pmod(xxhash64(doc_id(), text_hash_col, copy_col), lit(_STRIPES_PER_SHARD))
    assigned_df = with_row_number(
        slotted_df.withColumn("shard", shard),
        "position",
        "shard",
        stripe,
        [text_hash_col, "doc_id"],
    )
    return assigned_df.drop(text_hash_col, copy_col)


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write new Parquet output partitioned by shard.

    Reading a shard's files in name order yields its rows in position order.
    """
    partitioned_df = assigned_df.repartitionByRange("shard", "position")
    partitioned_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _slot_map_file_name(version: int) -> str:
    return f"slots-{version:08d}.json"


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _record_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def _row_hash(text_hash_col: str, *extra_cols: str) -> Column:
    """Hash the text hash, document id and any extra columns.

    Nulls are skipped, so a null duplicate index leaves the row's hash unchanged.
    """
    return xxhash64(text_hash_col, doc_id(), *extra_cols)


def _collect_oversized_keys(sizes_df: DataFrame, max_size: int) -> list[int]:
    return sorted(row[0] for row in sizes_df.filter(col("size") > max_size).collect())


def _with_copy_numbers(
    df: DataFrame,
    output_col: str,
    text_hash_col: str,
    hot_row_hashes: list[int],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a zero-based duplicate index for rows in ``hot_row_hashes``; other rows get null.

    These duplicates differ only in read order, so they are materialized to keep the index stable.
    """
    if not hot_row_hashes:
        return df.withColumn(output_col, lit(None).cast("long"))
    row_hash_col = unique_column_name(df, "row")
    row_id_col = unique_column_name(df, "serial")
    hashed_df = df.withColumn(row_hash_col, _row_hash(text_hash_col))
    is_hot = col(row_hash_col).isin(hot_row_hashes)
    hot_df = materialize(
        hashed_df.filter(is_hot).withColumn(row_id_col, monotonically_increasing_id())
    )
    hot_df = with_row_number(
        hot_df,
        output_col,
        row_hash_col,
        shiftright(row_id_col, _STRIPE_BITS),
        [row_id_col],
    )
    remaining_df = hashed_df.filter(~is_hot)
    return remaining_df.unionByName(hot_df, allowMissingColumns=True).drop(
        row_hash_col, row_id_col
    )


def _virtual_slot(
    text_hash_col: str, copy_col: str, hot_text_hashes: Sequence[int], num_slots: int
) -> Column:
    text_hash = col(text_hash_col)
    slot_key = when(
        text_hash.isin(hot_text_hashes), _row_hash(text_hash_col, copy_col)
    ).otherwise(text_hash)
    return pmod(slot_key, lit(num_slots)).cast("int")


def _rebalance_slots(
    previous_owners: Sequence[int | None],
    slot_sizes: Sequence[int],
    num_shards: int,
    max_gap: float,
) -> list[int]:
    """Assign unassigned slots, largest first, then rebalance the shards one move at a time."""
    owners = list(previous_owners)
    loads = [0] * num_shards
    slots_by_shard: list[set[int]] = [set() for _ in range(num_shards)]

    def assign_slot(slot: int, shard: int) -> None:
        owners[slot] = shard
        loads[shard] += slot_sizes[slot]
        slots_by_shard[shard].add(slot)

    unassigned_slots = []
    for slot, owner in enumerate(previous_owners):
        if owner is None or owner >= num_shards:
            unassigned_slots.append(slot)
        else:
            assign_slot(slot, owner)
    for slot in sorted(unassigned_slots, key=slot_sizes.__getitem__, reverse=True):
        assign_slot(
            slot, loads.index(min(loads)) if slot_sizes[slot] else slot % num_shards
        )

    while (
        slot := _pick_slot_to_move(slots_by_shard, loads, slot_sizes, max_gap)
    ) is not None:
        target_shard = loads.index(min(loads))
        slots_by_shard[owners[slot]].remove(slot)
        loads[owners[slot]] -= slot_sizes[slot]
        assign_slot(slot, target_shard)
    return owners


def _pick_slot_to_move(
    slots_by_shard: Sequence[set[int]],
    loads: Sequence[int],
    slot_sizes: Sequence[int],
    max_gap: float,
) -> int | None:
    """Pick a slot from the most loaded shard that has a movable one, or return None.

    Prefers the slot whose removal brings that shard closest to the mean load.
    """
    min_load = min(loads)
    mean_load = sum(loads) / len(loads)
    for shard in sorted(range(len(loads)), key=loads.__getitem__, reverse=True):
        gap = loads[shard] - min_load
        candidates = (
            [slot for slot in slots_by_shard[shard] if 0 < slot_sizes[slot] < gap]
            if gap > max_gap
            else []
        )
        if candidates:
            target_size = min(gap / 2, loads[shard] - mean_load)
            return min(
                candidates, key=lambda slot: (abs(slot_sizes[slot] - target_size), slot)
            )
    return None
