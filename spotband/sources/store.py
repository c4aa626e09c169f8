"""Transactional Parquet tables with exactly-once writes.

Tables are partitioned by *cell*, a key made of the day and the region's hash bucket. A transaction
writes its rows to new folders, then commits a small JSON manifest that lists the current folders of
every table and partition. A job that fails before the commit has no visible effect and can be retried;
a retry after the commit is skipped. Files are never overwritten or deleted, so concurrent reads are safe.
"""

import json
import logging
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_add, lit, pmod, unix_date, xxhash64
from pyspark.sql.types import StructType

from spotband.columns import REGION, TIME
from spotband.functions.times import day_of
from spotband.sources import files
from spotband.sources.tables import Table, create_local_dataframe

log = logging.getLogger(__name__)

CELL = "cell"
# Number of region hash buckets in a new store; increase it as the number of regions grows.
BUCKETS_SETTING = "spark.spotband.regionBuckets"
DEFAULT_BUCKETS = 4
# Placeholder for the day in the partition keys of a table that has no time column.
UNDATED = "undated"
# A partition with more appended folders than this is compacted into one.
MAX_FOLDERS_PER_CELL = 16


def get_cell_days(cells: Collection[str]) -> set[str]:
    """Return the distinct days in the given partition keys, as strings."""
    return {cell.partition("_")[0] for cell in cells}


def undated(cells: Collection[str]) -> set[str]:
    """Return the partition keys of the same buckets in a table without a time column."""
    return {f"{UNDATED}_{cell.partition('_')[2]}" for cell in cells}


class Store:
    """A set of tables under ``root`` that are committed atomically. A transaction reads and writes
    only the partitions it affects. Only one writer at a time is supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.root = root
        self._state = self._latest_state() or {
            "version": 0,
            "buckets": int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))),
            "applied": {},
            "properties": {},
            "schemas": dict(schemas),
            "tables": {name: {} for name in schemas},
        }

    @property
    def version(self) -> int:
        """The number of committed transactions."""
        return self._state["version"]

    @property
    def deliveries(self) -> list[str]:
        """The names of the batch loads and streams that have been committed."""
        return list(self._state["applied"])

    @property
    def properties(self) -> dict:
        """Small JSON metadata values that are committed together with the tables."""
        return self._state["properties"]

    def cell_of(self, day: Column, region: Column) -> Column:
        """Build the partition key for a day and region, such as ``2024-01-05_3``."""
        return concat(day.cast("string"), lit("_"), self._bucket(region))

    def cells_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition keys of ``rows``; the count is bounded by days times buckets."""
        return {
            cell
            for (cell,) in rows.select(self._cell(rows)).dropna().distinct().collect()
        }

    def in_cells(self, cells: Collection[str]) -> Column:
        """Build a filter for the given partitions. Its time range is pushed down to Parquet scans."""
        if not cells:
            return lit(False)
        first_day, last_day = (
            lit(cell.partition("_")[0]).cast("date")
            for cell in (min(cells), max(cells))
        )
        start = first_day.cast("timestamp_ntz")
        end = date_add(last_day, 1).cast("timestamp_ntz")
        # Compare partition keys as integers to avoid formatting a date for every row.
        num_buckets = self._state["buckets"]
        key_parts = (cell.split("_") for cell in sorted(cells))
        cell_ids = [
            int(np.datetime64(day, "D").astype(int)) * num_buckets + int(bucket)
            for day, bucket in key_parts
        ]
        row_cell_id = unix_date(day_of(TIME)).cast(
            "bigint"
        ) * num_buckets + self._bucket(col(REGION))
        return (col(TIME) >= start) & (col(TIME) < end) & row_cell_id.isin(cell_ids)

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromDDL(self._state["schemas"][table])

    def read(self, table: str, cells: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A transaction sees its own uncommitted writes."""
        partitions = self._state["tables"][table]
        selected_cells = partitions if cells is None else cells
        paths = [
            f"{self.root}/{table}/{folder}"
            for cell in selected_cells
            for folder in partitions.get(cell, ())
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self._state["schemas"][table])
        return self.spark.read.schema(self.schema(table)).parquet(*paths)

    def apply_once(
        self, delivery: str, write_fn: Callable[[], None], batch: int = 0
    ) -> bool:
        """Run ``write_fn`` as one atomic transaction, unless this delivery and batch were already committed.

        A stream passes its name and its increasing batch ID. Returns whether ``write_fn`` ran.
        """
        if self._state["applied"].get(delivery, -1) >= batch:
            log.info(
                "Skipping %s (batch %d): already in %s", delivery, batch, self.root
            )
            return False
        state_snapshot = json.dumps(self._state)
        try:
            write_fn()
            self._state["applied"][delivery] = batch
            self._state["version"] += 1
            files.publish_json(
                self.spark, self._version_path(self.version), self._state
            )
        except BaseException:
            self._state = json.loads(state_snapshot)
            raise
        return True

    def declare(self, table: str, schema: StructType) -> None:
        """Evolve a table's schema within a transaction; new columns are null for existing rows."""
        self._state["schemas"][table] = schema.toNullable().toDDL()

    def append(
        self, table: str, rows: DataFrame, prepartitioned: bool = False
    ) -> set[str]:
        """Append rows within a transaction and return the keys of the partitions written.

        Set ``prepartitioned`` to skip the shuffle when the rows are already partitioned by cell.
        """
        partitions = self._state["tables"][table]
        new_folders = self._write(table, rows, prepartitioned)
        for cell, folder in new_folders.items():
            partitions.setdefault(cell, []).append(folder)
        if cells_to_compact := {
            cell for cell in new_folders if len(partitions[cell]) > MAX_FOLDERS_PER_CELL
        }:
            self.replace(table, self.read(table, cells_to_compact))
        return set(new_folders)

    def append_open(self, table: str, rows: DataFrame) -> set[str]:
        """Like :meth:`append`, but merge any new columns into the table's schema."""
        aligned_df = self.read(table, ()).unionByName(rows, allowMissingColumns=True)
        self.declare(table, aligned_df.schema)
        return self.append(table, aligned_df)

    def replace(
        self, table: str, rows: DataFrame, prepartitioned: bool = False
    ) -> None:
        """Overwrite the partitions present in ``rows``, within a transaction."""
        new_folders = self._write(table, rows, prepartitioned)
        self._state["tables"][table].update(
            {cell: [folder] for cell, folder in new_folders.items()}
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders that no table references any more, for a retention job to delete.

        Call this only while no transaction is running, or its uncommitted folders will be included.
        """
        unreferenced = []
        for table, partitions in self._state["tables"].items():
            active_folders = {
                folder for folders in partitions.values() for folder in folders
            }
            for name in files.list_names(self.spark, f"{self.root}/{table}"):
                written_folders = set(self._folders_by_cell(table, name).values())
                unreferenced += [
                    f"{self.root}/{table}/{folder}"
                    for folder in written_folders - active_folders
                ]
        return sorted(unreferenced)

    def _bucket(self, region: Column) -> Column:
        return pmod(xxhash64(region), self._state["buckets"])

    def _cell(self, rows: DataFrame) -> Column:
        return self.cell_of(
            day_of(TIME) if TIME in rows.columns else lit(UNDATED), col(REGION)
        )

    def _write(
        self, table: str, rows: DataFrame, prepartitioned: bool
    ) -> dict[str, str]:
        name = uuid.uuid4().hex
        rows = rows.to(self.schema(table))
        writer = rows.write
        if REGION in rows.columns:
            # Rebalancing writes one file per small partition and splits skewed ones across tasks.
            keyed_df = rows.withColumn(CELL, self._cell(rows))
            writer = (
                keyed_df if prepartitioned else keyed_df.hint("rebalance", CELL)
            ).write.partitionBy(CELL)
        writer.parquet(f"{self.root}/{table}/{name}")
        return self._folders_by_cell(table, name)

    def _folders_by_cell(self, table: str, name: str) -> dict[str, str]:
        if REGION not in self.schema(table).names:
            return {UNDATED: name}
        entries = files.list_names(self.spark, f"{self.root}/{table}/{name}")
        cells = (
            entry.removeprefix(f"{CELL}=")
            for entry in entries
            if entry.startswith(f"{CELL}=")
        )
        return {cell: f"{name}/{CELL}={cell}" for cell in cells}

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:012}.json"

    def _latest_state(self) -> dict | None:
        """Load the latest manifest, if any. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            files.read_json(self.spark, self._version_path(latest_version))
            if latest_version
            else None
        )


class StreamedStore(Store, ABC):
    """A store that can act as the sink for a stream of its ``sources`` tables."""

    sources: tuple[Table, ...]

    @abstractmethod
    def add(self, batch: DataFrame) -> None:
        """Apply a micro-batch of new rows to the tables, within a transaction."""
