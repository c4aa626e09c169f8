"""Read, parse and validate raw CSV extracts.

Extracts are read as text rather than with the CSV reader, so that rejected lines keep their raw
text and get a rejection reason, and mid-file headers are detected. Fields are mapped by position in
schema order, unless :mod:`spotband.sources.headers` has added each file's ``header`` to its lines.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    forall,
    get,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    size,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from spotband.columns import REGION, TIME
from spotband.functions.times import parse_timestamp
from spotband.functions.values import as_column
from spotband.sources.tables import MEASURES, scan

OK, SKIPPED = "ok", "skipped"
HEADER, HEADER_START = "header", "SETTLEMENTDATE"
BYTE_ORDER_MARK = "\ufeff"

# Matches a comma followed by one CSV field, either quoted (with "" as an escaped quote) or unquoted.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


@dataclass(frozen=True)
class Feed:
    """Ordered schema for one type of extract. The last ``optional`` fields may be omitted.

    ``sequence`` names an optional column that gives the arrival order. ``further`` holds extra columns
    discovered in headers; unparseable values in these become null and do not reject the line.
    """

    name: str
    fields: Mapping[str, str]
    optional: int = 0
    sequence: str | None = None
    further: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        """The fields that every file must have."""
        return list(self.fields)[: len(self.fields) - self.optional]

    @property
    def columns(self) -> dict[str, str]:
        """The output column types. A feed without a region field uses the region of its file."""
        return {TIME: "timestamp_ntz", REGION: "string", **self.fields, **self.further}


PRICE_FEED = Feed(
    "price",
    {
        TIME: "timestamp_ntz",
        REGION: "string",
        "rrp": "double",
        "price_status": "string",
    },
    optional=1,
    sequence="price_seq",
)
SUMMARY_FEED = Feed(
    "summary",
    {TIME: "timestamp_ntz", REGION: "string", **dict.fromkeys(MEASURES, "double")},
    sequence="summary_seq",
)
CONSTRAINT_FEED = Feed(
    "constraint",
    {TIME: "timestamp_ntz", "constraintid": "string", "marginalvalue": "double"},
)
FEEDS = (PRICE_FEED, SUMMARY_FEED, CONSTRAINT_FEED)


def read_feed_lines(
    reader: DataFrameReader | DataStreamReader, feed_paths: Sequence[tuple[Feed, str]]
) -> DataFrame:
    """Read raw lines as a batch or a stream, given a directory or glob pattern per feed.

    ``file_name`` is the full path. Its base name starts with the region, as in ``DOV1_price_001.csv``.
    Files are read in parallel splits, so ``line_seq`` is null. ``is_header`` is true if a line contains
    at least two of the feed's field names, regardless of case, order or quoting.
    """
    line = ltrim("value", lit(BYTE_ORDER_MARK))

    def read_lines(feed: Feed, path: str) -> DataFrame:
        name_pattern = f' *"?(?:{"|".join(feed.fields)})"? *'
        return scan(reader.format("text"), path, f"{feed.name} extracts").select(
            lit(None).cast("bigint").alias("line_seq"),
            col("_metadata.file_path").alias("file_name"),
            lit(feed.name).alias("feed"),
            substring_index("_metadata.file_name", "_", 1).alias(REGION),
            line.alias("line"),
            line.rlike(
                f"(?i)(?:^|,){name_pattern},(?:.*,)?{name_pattern}(?:,|$)"
            ).alias("is_header"),
        )

    return reduce(DataFrame.union, (read_lines(*feed_path) for feed_path in feed_paths))


def split_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN), 1)


def unquote(raw_field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unescaped = replace(
        raw_field.substr(lit(2), length(raw_field) - 2), lit('""'), lit('"')
    )
    is_quoted = raw_field.startswith('"') & raw_field.endswith('"')
    return (
        when(raw_field.isin("", '""'), None)
        .when(is_quoted, unescaped)
        .otherwise(raw_field)
    )


def parse_lines(lines_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse each line into its feed's typed columns, with the validation status in ``verdict``."""
    dfs = [
        *(parse_feed(lines_df, feed) for feed in feeds),
        filter_unknown_feed_lines(lines_df, feeds),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def filter_unknown_feed_lines(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the lines that match none of ``feeds``, marking data lines as ``bad_feed``."""
    unknown_df = lines_df.filter(~col("feed").isin([feed.name for feed in feeds]))
    return unknown_df.withColumn(
        "verdict", when(_is_blank_or_header(), SKIPPED).otherwise("bad_feed")
    )


def parse_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate one feed. Valid rows get typed values; the rest keep the raw ``line``.

    ``verdict`` is the first match among ``skipped`` (empty lines and headers), ``bad_fields``,
    ``bad_time``, ``bad_region`` and ``bad_number``, or ``ok`` otherwise. Whitespace is not trimmed.
    Empty fields, missing fields and NaN become null.
    """
    has_header = HEADER in lines_df.columns
    types = {**feed.fields, **feed.further}
    texts = {name: col(f"text_{i}") for i, name in enumerate(types)}
    values = {name: col(f"value_{i}") for i, name in enumerate(types)}

    def extract_field(schema_index: int, name: str) -> Column:
        index = (
            (array_position(HEADER, name) - 1).cast("int")
            if has_header
            else schema_index
        )
        return unquote(get("fields", index))

    is_valid = col("verdict") == OK
    typed_cols = {REGION: col(REGION)} | {
        name: when(is_valid, values[name]) for name in types
    }
    return (
        lines_df.filter(col("feed") == feed.name)
        .withColumn("fields", split_fields(col("line")))
        .withColumns(
            {f"text_{i}": extract_field(i, name) for i, name in enumerate(types)}
        )
        .withColumns(
            {
                f"value_{i}": _cast_field(texts[n], types[n], has_header)
                for i, n in enumerate(types)
            }
        )
        .withColumn("verdict", _validate_line(feed, texts, values, has_header))
        .withColumn("line", when(~is_valid, col("line")))
        .select(
            *lines_df.drop(REGION, HEADER, "is_header").columns,
            "verdict",
            *(typed_cols[name].alias(name) for name in feed.columns),
        )
    )


def select_valid_rows(parsed: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Return the valid, typed rows of one feed."""
    is_valid = (col("feed") == feed.name) & (col("verdict") == OK)
    return parsed.filter(is_valid).select(
        "line_seq", *map(as_column, feed.columns), *extra_cols
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid data lines of all feeds, with their source file and rejection reason."""
    return parsed.filter(~col("verdict").isin(OK, SKIPPED)).select(
        "line_seq", "file_name", "feed", REGION, "verdict", "line"
    )


def _is_blank_or_header() -> Column:
    return (col("line") == "") | col("line").startswith(HEADER_START)


def _validate_line(
    feed: Feed,
    texts: Mapping[str, Column],
    values: Mapping[str, Column],
    has_header: bool,
) -> Column:
    is_skipped = _is_blank_or_header()
    num_fields = size("fields")
    size_ok = num_fields.between(len(feed.required), len(feed.fields))
    if has_header:
        missing = F.slice(HEADER, num_fields + 1, size(HEADER))
        optional = list(feed.fields)[len(feed.required) :]
        size_ok = (num_fields <= size(HEADER)) & forall(
            missing, lambda name: name.isin(optional)
        )
        is_skipped |= col("is_header")
    status = (
        when(is_skipped, SKIPPED)
        .when(~size_ok, "bad_fields")
        .when(values[TIME].isNull(), "bad_time")
    )
    if REGION in feed.fields:
        status = status.when(values[REGION].isNull(), "bad_region")
    for name, dtype in feed.fields.items():
        if dtype == "double":
            status = status.when(
                values[name].isNull() & (texts[name] != "NaN"), "bad_number"
            )
    return status.otherwise(OK)


def _cast_field(text: Column, dtype: str, allow_fractional_seconds: bool) -> Column:
    if dtype == "timestamp_ntz":
        return parse_timestamp(text, allow_fractional_seconds)
    if dtype == "bigint":
        return text.try_cast(dtype)
    if dtype == "double":
        number = text.try_cast("double")
        return when(
            text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return text
