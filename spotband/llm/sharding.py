"""Byte-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Each record is permanently assigned to one of thousands of slots by the hash of its text, so identical
texts share a shard. The exception is a hot slot that would fill over half a shard, such as one with a
large group of duplicates: its records are salted by key and spread across all slots. Only the byte
totals per slot are collected to the driver.

A shard directory contains ``maps/<version>.json`` and Parquet files partitioned by shard. Rebalancing
updates the map and copies only the reassigned slots. Nothing is deleted, so every version stays readable.
"""

import uuid
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    length,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from spotband.functions.values import as_column, constant
from spotband.llm.batches import ID_COLUMN, TEXT_COLUMN, unique_column_name
from spotband.llm.slot_maps import balance_slots
from spotband.operators.joins import broadcast_if_small
from spotband.session import checkpoint
from spotband.sources import files

DEFAULT_SLOTS = 4096
HOT_SLOT_SHARD_FRACTION = 0.5
SHARD = "shard"
SLOT = "virtual_slot"
POSITION = "position"


@dataclass(frozen=True)
class SlotMap:
    """One version of the shard layout. ``slot_bytes``, ``owners`` and ``folders`` are indexed by slot."""

    version: int
    shards: int
    key: str
    schema: dict
    spread_slots: list[int]
    slot_bytes: list[int]
    owners: list[int]
    folders: list[str]

    def shard_bytes(self) -> list[int]:
        """Return the size of each shard in bytes."""
        sizes = [0] * self.shards
        for shard, size in zip(self.owners, self.slot_bytes, strict=True):
            sizes[shard] += size
        return sizes


def record_size(text: str = TEXT_COLUMN) -> Column:
    """Return the text's UTF-8 byte length (0 for null), plus one byte for the record terminator."""
    return zeroifnull(octet_length(as_column(text))).cast("bigint") + 1


class ShardSet:
    """A versioned, sharded dataset stored in a single directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(
        self,
        docs: DataFrame,
        num_shards: int,
        num_slots: int = DEFAULT_SLOTS,
        key: str = ID_COLUMN,
        text: str = TEXT_COLUMN,
    ) -> SlotMap:
        """Write all rows, including duplicates and rows with nulls, and publish the initial slot map.

        Existing ``shard``, ``virtual_slot`` and ``position`` columns are replaced.
        """
        _validate_shard_count(num_shards, num_slots)
        if self.versions():
            raise FileExistsError(f"{self.folder} already holds shards")
        slot_expr = unsalted_slot = pmod(xxhash64(as_column(text)), lit(num_slots))
        slot_bytes = _sum_bytes_by_slot(docs, slot_expr, num_slots, text)
        hot_threshold = HOT_SLOT_SHARD_FRACTION * sum(slot_bytes) / num_shards
        if hot_slots := [
            slot for slot, size in enumerate(slot_bytes) if size > hot_threshold
        ]:
            salted_slot = pmod(
                xxhash64(as_column(text), as_column(key)), lit(num_slots)
            )
            slot_expr = when(unsalted_slot.isin(hot_slots), salted_slot).otherwise(
                unsalted_slot
            )
            slot_bytes = _sum_bytes_by_slot(docs, slot_expr, num_slots, text)

        slotted_df = docs.withColumn(SLOT, slot_expr.cast("int")).drop(SHARD, POSITION)
        owners = balance_slots(slot_bytes, num_shards)
        folders = [self._store(slotted_df, owners, key)] * num_slots
        schema = slotted_df.schema.jsonValue()
        return self._publish(
            SlotMap(1, num_shards, key, schema, hot_slots, slot_bytes, owners, folders)
        )

    def rebalance(self, num_shards: int) -> SlotMap:
        """Publish a new version with ``num_shards`` shards, copying only the reassigned slots."""
        current_map = self.slot_map()
        _validate_shard_count(num_shards, len(current_map.owners))
        owners = balance_slots(current_map.slot_bytes, num_shards, current_map.owners)
        folders = list(current_map.folders)
        if moved_slots := [
            slot
            for slot, shard in enumerate(owners)
            if shard != current_map.owners[slot]
        ]:
            moved_df = reduce(DataFrame.union, self._scans(current_map, moved_slots))
            new_folder = self._store(moved_df, owners, current_map.key)
            for slot in moved_slots:
                folders[slot] = new_folder
        updates = {
            "version": current_map.version + 1,
            "shards": num_shards,
            "owners": owners,
            "folders": folders,
        }
        return self._publish(replace(current_map, **updates))

    def versions(self) -> list[int]:
        """Return the published versions in ascending order."""
        stems = (
            name.partition(".")[0]
            for name in files.list_names(self.spark, f"{self.folder}/maps")
        )
        return sorted(int(stem) for stem in stems if stem.isdecimal())

    def slot_map(self, version: int | None = None) -> SlotMap:
        """Load the slot map for ``version``, defaulting to the latest."""
        if version is None and not (version := max(self.versions(), default=0)):
            raise FileNotFoundError(f"{self.folder} holds no shards")
        return SlotMap(**files.read_json(self.spark, self._map_path(version)))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the records with their ``virtual_slot``, ``shard`` and contiguous ``position`` in the shard.

        Each shard is ordered by slot, then by key. Positions are derived from Parquet row indexes and
        prefix sums of per-file row counts, which avoids sorting or shuffling the records again.
        """
        slot_map = self.slot_map(version)
        scans = self._scans(slot_map, list(range(len(slot_map.owners))))
        file_col, row_col, offset_col = (
            unique_column_name(scans[0], prefix)
            for prefix in ("_file", "_row", "_shift")
        )

        def add_file_metadata(scan_df: DataFrame) -> DataFrame:
            metadata = scan_df.metadataColumn("_metadata")
            return scan_df.withColumns(
                {file_col: metadata.file_name, row_col: metadata.row_index}
            )

        records_df = reduce(DataFrame.union, map(add_file_metadata, scans))
        row_ranges_df = records_df.groupBy(SHARD, SLOT, file_col).agg(
            F.min(row_col).alias("first"), count("*").alias("n")
        )
        # Sort by name length first: Spark's part file numbers gain a digit at 100,000.
        shard_window = Window.partitionBy(SHARD).orderBy(
            SLOT, length(file_col), file_col
        )
        offsets_df = row_ranges_df.select(
            SLOT,
            file_col,
            (F.sum("n").over(shard_window) - expr("n + first")).alias(offset_col),
        )
        joined_df = records_df.join(
            broadcast_if_small(checkpoint(offsets_df)), [SLOT, file_col]
        )
        position = (col(row_col) + col(offset_col)).alias(POSITION)
        return joined_df.select(*map(as_column, scans[0].columns), position)

    def _scans(self, slot_map: SlotMap, slots: list[int]) -> list[DataFrame]:
        """Read the given slots, returning one DataFrame per directory that contains any of them."""
        schema = StructType.fromJson(slot_map.schema).add(SHARD, "integer")
        scans = []
        for folder in sorted({slot_map.folders[slot] for slot in slots}):
            scan_df = self.spark.read.schema(schema).parquet(f"{self.folder}/{folder}")
            folder_slots = [slot for slot in slots if slot_map.folders[slot] == folder]
            is_full_scan = len(folder_slots) == len(slot_map.folders)
            scans.append(
                scan_df
                if is_full_scan
                else scan_df.filter(col(SLOT).isin(folder_slots))
            )
        return scans

    def _store(self, slotted_df: DataFrame, owners: list[int], key: str) -> str:
        """Write rows to a new directory, range-partitioned so a shard or slot can span many tasks."""
        folder = f"records-{uuid.uuid4().hex[:12]}"
        sort_cols = [SHARD, SLOT, as_column(key)]
        sharded_df = slotted_df.withColumn(
            SHARD, get(constant(owners, "array<int>"), SLOT)
        )
        sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        sorted_df.write.partitionBy(SHARD).parquet(f"{self.folder}/{folder}")
        return folder

    def _publish(self, slot_map: SlotMap) -> SlotMap:
        files.publish_json(
            self.spark, self._map_path(slot_map.version), asdict(slot_map)
        )
        return slot_map

    def _map_path(self, version: int) -> str:
        return f"{self.folder}/maps/{version:06d}.json"


def _validate_shard_count(num_shards: int, num_slots: int) -> None:
    if not 1 <= num_shards <= num_slots:
        raise ValueError(
            f"There must be from 1 to {num_slots} shards, as there are {num_slots} slots"
        )


def _sum_bytes_by_slot(
    docs: DataFrame, slot_expr: Column, num_slots: int, text: str
) -> list[int]:
    bytes_by_slot = dict(
        docs.groupBy(slot_expr).agg(F.sum(record_size(text))).collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(num_slots)]
