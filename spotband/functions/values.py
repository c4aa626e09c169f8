"""Column helpers for null handling, safe arithmetic and literals."""

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    nanvl,
    try_divide,
    when,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a name to a Column, escaping dots and backticks. A Column is returned unchanged."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null. The inputs use NaN for missing values, but Spark sorts it above all numbers."""
    return nanvl(as_column(value), lit(None))


def zero_fill(value: ColumnLike) -> Column:
    """Cast to double and replace null and NaN with 0."""
    return coalesce(nan_to_null(as_column(value).cast("double")), lit(0.0))


def magnitude(value: ColumnLike) -> Column:
    """Return the absolute value, or null if the input is null or NaN."""
    return F.abs(nan_to_null(value))


def is_binding(marginal_value: ColumnLike) -> Column:
    """Check whether a constraint is binding, meaning its marginal value is present and nonzero."""
    return zero_fill(marginal_value) != 0


def decimal_magnitude(value: ColumnLike) -> Column:
    """Return the absolute value as a five-place decimal, so sums and ties do not depend on row order."""
    return F.abs(zero_fill(value)).cast("decimal(38,5)")


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def bisect_count(
    sorted_array: Column, predicate: Callable[[Column], Column], max_count: int
) -> Column:
    """Count the elements that satisfy ``predicate`` using binary search.

    The matching elements must form a prefix of the array, at most ``max_count`` long.
    """

    def advance(count: Column, stride: Column) -> Column:
        return count + when(
            predicate(get(sorted_array, count + stride - 1)), stride
        ).otherwise(0)

    strides = [1 << power for power in reversed(range(max(max_count, 1).bit_length()))]
    return aggregate(lit(strides), lit(0), advance)


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of any size, sent to the JVM as one JSON string and constant-folded."""
    return from_json(lit(json.dumps(value)), data_type)


def wall_clock(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Passing a datetime to ``lit`` would apply the system time zone."""
    return lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
