"""Input table schemas and the readers that validate them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from spotband.columns import REGION, TIME
from spotband.functions.values import as_column
from spotband.session import concurrently
from spotband.sources import files, nanoseconds

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# For each declared type, the source types that may be cast to it.
SAFE_UPCASTS = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float", "decimal"},
    "timestamp_ntz": {"timestamp", "string"},
    "array<double>": {"array<float>"},
}


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )


@dataclass(frozen=True)
class Table:
    """A table's declared schema. Extra columns are allowed and passed through.

    ``sequence`` names the column that records arrival order. ``free_text`` marks extra columns as
    text that may span multiple lines in CSV.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    sequence: str | None = None
    free_text: bool = False

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    def declared(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, filling missing optional columns with null."""
        for name in set(self.optional) - set(df.columns):
            df = df.withColumn(name, lit(None).cast(self.columns[name]))
        return df.select(*self.columns)

    def with_measures_of(self, df: DataFrame) -> "Table":
        """Return a copy of this table that also declares the numeric columns of ``df``."""
        numeric_fields = (
            field for field in df.schema if isinstance(field.dataType, NumericType)
        )
        measures = {
            field.name: field.dataType.simpleString() for field in numeric_fields
        }
        return replace(self, columns={**self.columns, **measures})

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"


_INTERVAL_TYPES = {REGION: "string", TIME: "timestamp_ntz"}
INTERVAL_SCHEMA = to_ddl(_INTERVAL_TYPES)
MEASURES = ("totaldemand", "availablegeneration", "netinterchange")

PRICES = Table(
    "dispatch_price",
    {
        "price_seq": "bigint",
        **_INTERVAL_TYPES,
        "rrp": "double",
        "price_status": "string",
    },
    optional=("price_status",),
    sequence="price_seq",
)
SUMMARIES = Table(
    "region_summary",
    {"summary_seq": "bigint", **_INTERVAL_TYPES, **dict.fromkeys(MEASURES, "double")},
    sequence="summary_seq",
)
RECORDS = Table(
    "dispatch_constraint",
    {**_INTERVAL_TYPES, "constraintid": "string", "marginalvalue": "double"},
)
LOOKUP = Table(
    "constraint_lookup",
    {
        "lookup_seq": "bigint",
        "genconid": "string",
        "limittype": "string",
        "constrainttype": "string",
    },
    optional=("limittype", "constrainttype"),
    sequence="lookup_seq",
    free_text=True,
)
LINES = Table(
    "extract_lines",
    {
        "line_seq": "bigint",
        **dict.fromkeys(("file_name", "feed", REGION, "line"), "string"),
    },
    sequence="line_seq",
)
FORECASTS = Table(
    "regime_forecasts",
    {
        "forecast_seq": "bigint",
        "model_name": "string",
        **_INTERVAL_TYPES,
        "probability": "array<double>",
    },
    sequence="forecast_seq",
)


@dataclass(frozen=True)
class Market:
    """The four input DataFrames of a feature matrix."""

    prices: DataFrame
    summaries: DataFrame
    records: DataFrame
    lookup: DataFrame


@dataclass(frozen=True)
class MarketPaths:
    """Paths to the four inputs. ``region`` is used for constraint files without a region column."""

    prices: str
    summaries: str
    records: str
    lookup: str
    region: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "MarketPaths":
        return cls(
            *(table.path_in(folder) for table in (PRICES, SUMMARIES, RECORDS, LOOKUP))
        )


def load(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table from its default path in ``folder``."""
    if table is LOOKUP:
        return read_lookup(spark, table.path_in(folder))
    return read_table(spark, table.path_in(folder), table)


def load_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables concurrently from their default paths in ``folder``."""
    return concurrently(
        spark, (partial(load, spark, folder, table) for table in tables)
    )


def load_market(spark: SparkSession, folder: str) -> Market:
    """Read the four feature matrix inputs from their default paths in ``folder``."""
    return read_market(spark, MarketPaths.in_folder(folder))


def read_market(spark: SparkSession, paths: MarketPaths) -> Market:
    """Read and validate the four feature matrix inputs."""
    readers = [
        partial(read_table, spark, paths.prices, PRICES),
        partial(read_table, spark, paths.summaries, SUMMARIES),
        partial(read_table, spark, paths.records, RECORDS, paths.region),
        partial(read_lookup, spark, paths.lookup),
    ]
    return Market(*concurrently(spark, readers))


def read_table(
    spark: SparkSession, path: str, table: Table, region: str | None = None
) -> DataFrame:
    """Read and validate a table, as CSV if the path ends in ``.csv`` and as Parquet otherwise.

    ``region`` is the value to use when the input has no region column.
    """
    if path.endswith(".csv"):
        df = scan_csv(spark, path, table)
    else:
        df = scan_parquet(spark, path, table)
    if region is not None and REGION not in map(str.lower, df.columns):
        df = df.withColumn(REGION, lit(region))
    return conform_to_schema(df, table)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the constraint lookup table from the path chosen by :func:`resolve_lookup_path`."""
    return read_table(spark, resolve_lookup_path(spark, path), LOOKUP)


def resolve_lookup_path(spark: SparkSession, path: str) -> str:
    """Return the lookup table's path, falling back to a CSV of the same name if the Parquet is missing.

    An unreadable Parquet file is still an error: falling back would silently use a lookup table
    that may be stale.
    """
    csv_path = path.removesuffix(".parquet") + ".csv"
    return (
        csv_path
        if not files.exists(spark, path) and files.exists(spark, csv_path)
        else path
    )


def scan_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet, rounding nanosecond timestamps (as written by pandas) down to microseconds."""
    nanoseconds.enable_nanos_as_long(spark)
    df = scan(spark.read.format("parquet"), path, table.name)
    bigint_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "bigint" != table.columns.get(name.lower())
    ]
    if not (timestamp_cols := nanoseconds.find_timestamp_columns(df, bigint_cols)):
        return df
    # Schema merging makes the job fail if some files use a different timestamp unit.
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.withColumns(
        {name: nanoseconds.nanos_to_timestamp_ntz(name) for name in timestamp_cols}
    )


def scan_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read well-formed CSV with a header, applying the declared types and inferring the rest.

    A malformed value is an error; use :mod:`spotband.sources.extracts` for dirty files.
    """
    reader = spark.read.format("csv").options(
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=table.free_text,
        **CSV_DIALECT,
    )
    inferred_schema = scan(
        reader.option("inferSchema", not table.free_text), path, table.name
    ).schema
    # Read timestamps as strings so that both date formats can be parsed later.
    declared_types = {**table.columns, TIME: "string"}
    schema = StructType()
    for field in inferred_schema:
        ddl = declared_types.get(field.name.lower())
        schema.add(field.name, DataType.fromDDL(ddl) if ddl else field.dataType)
    return reader.schema(schema).load(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def scan(
    reader: DataFrameReader | DataStreamReader, path: str | list[str], input_name: str
) -> DataFrame:
    """Load a path, raising an :class:`InputError` that names the input if the path does not exist."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise InputError(f"Input {input_name} is missing: {path}") from None
        raise


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Check for required columns, and normalise declared columns to their lowercase names and types.

    A single-file input may omit the sequence column, which is then derived from row order.
    """
    input_cols = {name.lower() for name in df.columns}
    missing_cols = [
        name for name in table.columns if name not in input_cols | set(table.optional)
    ]
    if table.sequence in missing_cols and len(df.inputFiles()) == 1:
        df = df.select(monotonically_increasing_id().alias(table.sequence), "*")
        missing_cols.remove(table.sequence)
    if missing_cols:
        raise InputError(
            f"Input {table.name} lacks required columns: {', '.join(missing_cols)}"
        )
    return df.select(*(_conform_column(field, table) for field in df.schema))


def _conform_column(field: StructField, table: Table) -> Column:
    column = as_column(field.name)
    name = field.name.lower()
    actual_type = field.dataType.simpleString()
    declared_type = table.columns.get(name)
    if declared_type is None:
        return column
    if actual_type == declared_type:
        return column if name == field.name else column.alias(name)
    if actual_type.partition("(")[0] not in SAFE_UPCASTS.get(declared_type, ()):
        raise InputError(
            f"Column {name} of input {table.name} is {actual_type}, not {declared_type}"
        )
    if actual_type == "string":
        column = F.replace(column, lit("/"), lit("-"))
    return column.cast(declared_type).alias(name)
