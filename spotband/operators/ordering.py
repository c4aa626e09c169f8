"""Row numbers, lags and running sums over series that are too large for one task.

A window partitioned by region would send a whole region to one task. These operators split each
series into *blocks*, apply the window function within each block, and pass only a few rows per block
to a second window across blocks. The block id can be any column that is non-decreasing along the
series; the ``*_blocks`` functions add one that keeps blocks small regardless of skew.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lag,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from spotband.columns import TIME
from spotband.functions.times import day_of, is_off_grid, month_of
from spotband.functions.values import ColumnLike, as_column, constant
from spotband.session import checkpoint

BLOCK = "_block"
# Fall back to range partitioning when a group, such as a day or a histogram bin, exceeds this many rows.
CROWDED_BLOCK = 2_000_000


class NumberedRows(NamedTuple):
    """A DataFrame with a 0-based ``position`` column, and its row count."""

    rows: DataFrame
    total: int


def assign_day_blocks(intervals: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Assign calendar-day blocks to rows that are unique by series and time, without shuffling them.

    A day has at most 288 on-grid rows, so only off-grid timestamps can make a block oversized. These
    are counted, and if any day has too many, range blocks are used instead.
    """
    off_grid_counts = (
        intervals.filter(is_off_grid(TIME)).groupBy(*series_keys, day_of(TIME)).count()
    )
    if off_grid_counts.filter(col("count") > CROWDED_BLOCK).isEmpty():
        return intervals.withColumn(BLOCK, day_of(TIME))
    return assign_range_blocks(intervals, [*series_keys, TIME])


def assign_month_blocks(
    rows: DataFrame, series_keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Assign calendar-month blocks to rows that may have duplicate timestamps, without shuffling them.

    Each series then has twelve blocks per year, regardless of the partition count. If duplicates make
    any month oversized, the rows are range-partitioned by series and ``order_by`` instead.
    """
    blocked = rows.withColumn(BLOCK, month_of(TIME))
    if (
        blocked.groupBy(*series_keys, BLOCK)
        .count()
        .filter(col("count") > CROWDED_BLOCK)
        .isEmpty()
    ):
        return blocked
    return assign_range_blocks(rows, [*series_keys, *order_by])


def assign_range_blocks(rows: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Range-partition rows into similarly sized blocks by ``order_by``, which must be a unique key.

    The range boundaries are resampled on every execution, so the result is checkpointed.
    """
    return checkpoint(
        rows.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def number_rows(rows: DataFrame, order_by: Sequence[ColumnLike]) -> NumberedRows:
    """Assign global row numbers by ``order_by``, which must be a unique key.

    The result is physically sorted in that order, so writing it needs no further sort.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    checkpointed = checkpoint(
        sorted_rows.withColumns(
            {BLOCK: spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Collects one row per shuffle partition; ids are consecutive within a partition.
    block_stats = sorted(
        checkpointed.groupBy(BLOCK).agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (block_stats[-1][BLOCK] + 1 if block_stats else 0)
    total = 0
    for block_id, first_id, row_count in block_stats:
        offsets[block_id] = total - first_id
        total += row_count
    position = col("_id") + get(constant(offsets, "array<bigint>"), BLOCK)
    return NumberedRows(
        checkpointed.withColumn("position", position).drop(BLOCK, "_id"), total
    )


def add_lags(
    blocked: DataFrame,
    series_keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    values: Sequence[ColumnLike],
    lags: Mapping[str, int],
) -> DataFrame:
    """Add one struct column per entry of ``lags``, with ``values`` from that many rows earlier.

    The struct is null if the series has no such row. Only the first rows of a block need values from
    other blocks, and those always come from a block's first or last rows, so only these boundary
    rows go through the window over the whole series.
    """
    if min(lags.values()) < 1:
        raise ValueError("A lag must be at least one row")
    max_lag = max(lags.values())
    value_struct = struct(*map(as_column, values))
    block_window = Window.partitionBy(BLOCK, *series_keys).orderBy(*order_by)
    series_window = Window.partitionBy(*series_keys).orderBy(*order_by)

    def build_lag_columns(window: Window) -> dict[str, Column]:
        return {
            name: lag(value_struct, offset).over(window)
            for name, offset in lags.items()
        }

    flagged = blocked.withColumns(
        {
            "_head": lag(BLOCK, max_lag).over(block_window).isNull(),
            "_tail": lead(BLOCK, max_lag).over(block_window).isNull(),
        }
    )
    non_head_rows = flagged.withColumns(build_lag_columns(block_window)).filter(
        "NOT _head"
    )
    head_rows = (
        flagged.filter("_head OR _tail")
        .withColumns(build_lag_columns(series_window))
        .filter("_head")
    )
    return non_head_rows.unionByName(head_rows).drop(BLOCK, "_head", "_tail")


def add_running_sums(
    blocked: DataFrame,
    series_keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    expressions: Mapping[str, Column],
) -> DataFrame:
    """Add each expression's running sum, including the current row, as ``<name>`` and its series
    total as ``<name>_total``. Series keys must not be null.
    """
    keys = [BLOCK, *series_keys]
    series_window = Window.partitionBy(*series_keys)
    block_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    block_sums = blocked.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in expressions.items())
    )
    offsets = block_sums.select(
        *keys,
        *(
            (F.sum(name).over(series_window.orderBy(BLOCK)) - col(name)).alias(name)
            for name in expressions
        ),
        *(
            F.sum(name).over(series_window).alias(f"{name}_total")
            for name in expressions
        ),
    )
    running_sums = {
        name: col(name) + F.sum(expr).over(block_window)
        for name, expr in expressions.items()
    }
    return blocked.join(offsets, keys).withColumns(running_sums).drop(BLOCK)
