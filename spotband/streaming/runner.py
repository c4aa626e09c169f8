"""Read tables as streams and write their micro-batches to a store."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from spotband.sources import files
from spotband.sources.store import StreamedStore
from spotband.sources.tables import Table, scan

SOURCE_COLUMN = "_source"


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, never skips files because of their age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    tables: Sequence[Table],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder's Parquet tables with their declared schemas and union them into one stream.

    Use :func:`select_table_rows` to split a micro-batch by source table.
    """

    def read_table_stream(table: Table) -> DataFrame:
        path = table.path_in(folder)
        if files.is_file(spark, path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = (
            create_stream_reader(spark, files_per_batch)
            .format("parquet")
            .schema(table.schema)
        )
        return scan(reader, path, table.name).withColumn(SOURCE_COLUMN, lit(table.name))

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_table_stream, tables),
    )


def select_table_rows(batch_df: DataFrame, table: Table) -> DataFrame:
    """Select the rows of a micro-batch that came from ``table``."""
    return batch_df.filter(col(SOURCE_COLUMN) == table.name).select(*table.columns)


def start_stream(
    stream_df: DataFrame, store: StreamedStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that applies each micro-batch to ``store`` exactly once, resuming from its checkpoint.

    With ``trigger_interval`` (such as ``"1 minute"``) the query keeps running. Without it, the query
    stops once all available files have been processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.apply_once("stream", partial(store.add, batch_df), batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/stream_progress")
        .trigger(**trigger)
        .start()
    )


def process_available_files(
    store: StreamedStore, folder: str, files_per_batch: int | None = None
) -> None:
    """Process all new files in the store's source tables, blocking until they are committed."""
    stream_df = stream_folder(store.spark, folder, store.sources, files_per_batch)
    start_stream(stream_df, store).awaitTermination()
