"""Per-file header parsing and schema evolution for CSV extracts."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lower,
    split,
    transform,
    trim,
)

from spotband.functions.values import constant
from spotband.operators.joins import broadcast_if_small, join_on_hash
from spotband.session import checkpoint
from spotband.sources.extracts import HEADER, Feed, split_fields, unquote
from spotband.sources.tables import InputError

FILE_KEY = ("file_name", "feed")


def read_headers(df: DataFrame, feeds: Sequence[Feed]) -> tuple[DataFrame, list[Feed]]:
    """Add each file's ``header`` to its lines and extend the feed schemas with any extra columns.

    Names are lowercased and extra columns sorted, so the result is independent of column and file
    order. Files without a header use the declared schema. Missing required columns, duplicate column
    names or conflicting headers within a file raise ``InputError``. Lines loaded from a table (with no
    ``is_header`` column) are returned unchanged.
    """
    if "is_header" not in df.columns:
        return df, list(feeds)
    names = transform(
        split_fields(col("line")), lambda name: lower(unquote(trim(name)))
    )
    # Column names cannot contain a newline, so it is a safe delimiter.
    header_lines_df = df.filter("is_header").select(
        *FILE_KEY, array_join(names, "\n", "").alias(HEADER)
    )
    is_consistent = (F.min(HEADER) == F.max(HEADER)).alias("agree")
    headers_df = checkpoint(
        header_lines_df.groupBy(*FILE_KEY).agg(
            F.min(HEADER).alias(HEADER), is_consistent
        )
    )
    layouts = (
        headers_df.groupBy("feed", HEADER, "agree").agg(F.min("file_name")).collect()
    )
    extended = [
        _extend_feed_schema(feed, layouts, {*df.columns, HEADER, "verdict"})
        for feed in feeds
    ]

    defaults = constant(
        {feed.name: list(feed.fields) for feed in feeds}, "map<string, array<string>>"
    )
    joined_df = join_on_hash(
        df, broadcast_if_small(headers_df.drop("agree")), FILE_KEY, "left"
    )
    return (
        joined_df.withColumn(
            HEADER, coalesce(split(HEADER, "\n"), defaults[col("feed")])
        ),
        extended,
    )


def _extend_feed_schema(
    feed: Feed, layouts: Sequence[tuple], reserved: set[str]
) -> Feed:
    extra_cols = set()
    for feed_name, header, is_consistent, file_name in layouts:
        if feed_name != feed.name:
            continue
        names = list(filter(None, header.split("\n")))
        if not is_consistent or len(set(names)) < len(names):
            raise InputError(
                f"{file_name} has headers that differ, or names a column twice"
            )
        if missing := [name for name in feed.required if name not in names]:
            raise InputError(
                f"{file_name} lacks required columns: {', '.join(missing)}"
            )
        extra_cols.update(set(names) - set(feed.columns))
        if conflicts := extra_cols & reserved:
            raise InputError(
                f"{file_name} has columns with reserved names: {', '.join(conflicts)}"
            )
    types = {
        name: "bigint" if name == feed.sequence else "double"
        for name in sorted(extra_cols)
    }
    return replace(feed, further=types)
