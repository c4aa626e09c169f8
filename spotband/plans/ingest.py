"""Ingest inputs into typed tables: CSV extracts (with quarantine and audit tables) and Parquet."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from spotband.columns import REGION, TIME
from spotband.operators.joins import join_with_auto_broadcast
from spotband.session import cached, checkpoint, concurrently
from spotband.sources.extracts import (
    FEEDS,
    OK,
    SKIPPED,
    Feed,
    select_valid_rows,
    parse_lines,
    rejected_lines,
)
from spotband.sources.headers import FILE_KEY, read_headers
from spotband.sources.sinks import write_parquet
from spotband.sources.store import StreamedStore
from spotband.sources.tables import LINES, InputError, Table, load, to_ddl

QUARANTINE, AUDIT = "quarantine", "audit"
METADATA_SCHEMAS = {
    QUARANTINE: "line_seq bigint, file_name string, feed string, "
    f"{REGION} string, verdict string, line string",
    AUDIT: "file_name string, feed string, lines bigint, skipped bigint, accepted bigint, "
    "rejected bigint, first_time timestamp_ntz, last_time timestamp_ntz, digest decimal(38, 0)",
}


def ingest_tables(
    spark: SparkSession, folder: str, tables: Sequence[Table], output: str
) -> list[DataFrame]:
    """Rewrite a folder's Parquet tables with the declared types and microsecond timestamps, keeping
    all columns. ``output`` can then be used as the input folder of any batch or streaming job.
    """

    def ingest_table(table: Table) -> DataFrame:
        return write_parquet(
            load(spark, folder, table), output, f"{table.name}.parquet"
        )

    return concurrently(spark, (partial(ingest_table, table) for table in tables))


class ExtractStore(StreamedStore):
    """Store with one table per feed, plus the ``quarantine`` and ``audit`` tables."""

    sources = (LINES,)

    def __init__(
        self, spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS
    ) -> None:
        feed_schemas = {
            feed.name: f"line_seq bigint, {to_ddl(feed.columns)}" for feed in feeds
        }
        super().__init__(spark, root, {**feed_schemas, **METADATA_SCHEMAS})
        self.feeds = feeds

    def load_files(self, lines: DataFrame) -> None:
        """Load complete files, identifying each by its full name and a checksum of its lines.

        Previously loaded files are skipped. Raises ``InputError`` if one has changed since its load.
        """
        if self.version:
            incoming_checksums = lines.groupBy(*FILE_KEY).agg(
                F.sum(_line_checksum()).alias("offered")
            )
            loaded_files = checkpoint(
                incoming_checksums.join(self.read(AUDIT), list(FILE_KEY))
            )
            if changed_file := loaded_files.filter("offered != digest").first():
                raise InputError(
                    f"{changed_file.file_name} has changed since it was loaded"
                )
            lines = join_with_auto_broadcast(
                lines, loaded_files.select(*FILE_KEY), FILE_KEY, "left_anti"
            )
        self.apply_once("files", partial(self._add_lines, lines), batch=self.version)

    def add(self, batch: DataFrame) -> None:
        """Ingest a micro-batch, caching it so it is read only once for all feeds and headers."""
        with cached(batch) as lines:
            self._add_lines(lines)

    def _add_lines(self, lines: DataFrame) -> None:
        """Parse the lines once and write them to all tables as part of the current batch."""
        lines, feeds = read_headers(
            lines.withColumn("digest", _line_checksum()), self.feeds
        )
        with cached(parse_lines(lines, feeds)) as parsed_df:
            writes = [
                *(
                    partial(
                        self.append_open, feed.name, select_valid_rows(parsed_df, feed)
                    )
                    for feed in feeds
                ),
                partial(self.append, QUARANTINE, rejected_lines(parsed_df)),
                partial(self.replace, AUDIT, _merge_audit(self.read(AUDIT), parsed_df)),
            ]
            concurrently(self.spark, writes)

    def audit(self) -> DataFrame:
        """Return each file's skipped, accepted and rejected line counts and its time range."""
        return self.read(AUDIT).drop("digest")

    def verdicts(self, feed: Feed) -> DataFrame:
        """Return a feed's loaded data lines with their validation result and, if accepted, values."""
        verdict = lit(OK).alias("verdict")
        accepted_df = self.read(feed.name).select("line_seq", verdict, *feed.columns)
        file_level_columns = [name for name in feed.columns if name not in feed.fields]
        rejected_df = self.read(QUARANTINE).filter(col("feed") == feed.name)
        return accepted_df.unionByName(
            rejected_df.select("line_seq", "verdict", *file_level_columns),
            allowMissingColumns=True,
        )


def _line_checksum() -> Column:
    """Return a per-line hash whose sum is independent of line order and of how a file is split."""
    return xxhash64("line").cast("decimal(38, 0)")


def _merge_audit(audit_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    verdict = col("verdict")
    count_conditions = {
        "lines": lit(True),
        "skipped": verdict == SKIPPED,
        "accepted": verdict == OK,
        "rejected": ~verdict.isin(SKIPPED, OK),
    }
    flags = (condition.cast("bigint") for condition in count_conditions.values())
    line_stats = parsed_df.select(*FILE_KEY, *flags, TIME, TIME, "digest")
    return (
        audit_df.union(line_stats)
        .groupBy(*FILE_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("digest").alias("digest"),
        )
    )
