"""Build the base time series of intervals and split it chronologically."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct, when
from pyspark.sql.types import DoubleType, FloatType

from spotband.columns import ARRIVAL_ORDER_COLUMNS, INTERVAL_KEY, REGION, ROW_KEY, TIME
from spotband.functions.values import as_column, nan_to_null
from spotband.operators.joins import join_with_auto_broadcast, join_with_skew_handling
from spotband.operators.ordering import (
    NumberedRows,
    assign_day_blocks,
    add_lags,
    assign_month_blocks,
    number_rows,
    add_running_sums,
)
from spotband.session import checkpoint

TRAIN_RATIO = 0.8
TRAIN, VALIDATION = "train", "validation"


def has_interval_key() -> Column:
    """Return whether a row has a non-null region and time."""
    return col(REGION).isNotNull() & col(TIME).isNotNull()


def join_price_region(prices: DataFrame, summaries: DataFrame) -> DataFrame:
    """Build the *spine* by inner-joining prices and summaries on region and time.

    Duplicate keys fan out and NaN becomes null. All columns are kept; a non-key column present on
    both sides gets the suffix ``_x`` for the price and ``_y`` for the summary.
    """
    shared_columns = set(map(str.lower, prices.columns)) & set(
        map(str.lower, summaries.columns)
    )
    shared_columns -= set(INTERVAL_KEY)

    def prepare_side(rows: DataFrame, suffix: str) -> DataFrame:
        columns = []
        for field in rows.schema:
            is_float = isinstance(field.dataType, DoubleType | FloatType)
            value = nan_to_null(field.name) if is_float else as_column(field.name)
            column_suffix = suffix if field.name.lower() in shared_columns else ""
            columns.append(value.alias(field.name + column_suffix))
        return rows.select(*columns)

    sides = prepare_side(prices.filter(has_interval_key()), "_x"), prepare_side(
        summaries.filter(has_interval_key()), "_y"
    )
    joined = join_with_skew_handling(*sides, INTERVAL_KEY, "inner", other_repeats=True)
    return joined.select(
        *ROW_KEY, *(as_column(name) for name in joined.columns if name not in ROW_KEY)
    )


def deduplicate_latest(
    rows: DataFrame,
    keys: Sequence[str],
    sequence_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return one row per key, with ``value_columns`` taken at the highest ``sequence_column``, even if null.

    This uses an aggregation rather than a window, so duplicate keys are combined before the shuffle.
    """
    latest_values = (
        max_by(name, sequence_column).alias(name) for name in value_columns
    )
    return rows.groupBy(*keys).agg(
        F.max(sequence_column).alias(sequence_column), *latest_values
    )


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the latest published price for each interval, converting NaN to null."""
    value_columns = [name for name in ("rrp", "price_status") if name in prices.columns]
    keyed = prices.filter(has_interval_key()).withColumn("rrp", nan_to_null("rrp"))
    return deduplicate_latest(keyed, INTERVAL_KEY, "price_seq", value_columns)


def add_previous_interval(
    intervals: DataFrame, value_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``: the time and ``value_columns`` of the region's preceding interval, across any gap.

    ``intervals`` must be unique by region and time.
    """
    blocked = assign_day_blocks(intervals, [REGION])
    return add_lags(blocked, [REGION], [TIME], [TIME, *value_columns], {"previous": 1})


def add_lag_features(
    spine: DataFrame,
    value_columns: Sequence[str],
    lags: Mapping[str, int],
    tie_breakers: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
) -> DataFrame:
    """Add a struct per entry of ``lags`` with the time and ``value_columns`` of an earlier spine row.

    Lags are measured in rows, not minutes: they span gaps, may return a row with the same timestamp,
    and never cross regions.
    """
    order_by = [TIME, *tie_breakers]
    blocked = assign_month_blocks(checkpoint(spine), [REGION], order_by)
    return add_lags(blocked, [REGION], order_by, [TIME, *value_columns], lags)


def drop_first_row_per_region(spine: DataFrame) -> DataFrame:
    """Drop the earliest spine row of each region, using an anti join instead of a lag."""
    checkpointed = checkpoint(spine)
    sort_key = struct(TIME, *ARRIVAL_ORDER_COLUMNS)
    first_rows = checkpointed.groupBy(REGION).agg(F.min(sort_key).alias("first"))
    return join_with_auto_broadcast(
        checkpointed,
        first_rows.select("first.*").drop(TIME),
        ARRIVAL_ORDER_COLUMNS,
        "left_anti",
    )


def train_size(row_count: int, ratio: float) -> int:
    """Return the number of training rows out of ``row_count``."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"The train ratio must lie between 0 and 1, not {ratio}")
    return int(row_count * ratio)


def chronological_split(
    rows: DataFrame,
    ratio: float = TRAIN_RATIO,
    tie_breakers: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
) -> NumberedRows:
    """Number rows in time order across all regions and assign the first ``ratio`` to the train ``split``."""
    numbered, total = number_rows(rows, [TIME, REGION, *tie_breakers])
    return NumberedRows(
        numbered.withColumn("split", assign_split(lit(train_size(total, ratio)))), total
    )


def assign_split(train_row_count: Column) -> Column:
    """Return the split, train or validation, for a row's ``position``."""
    return when(col("position") < train_row_count, TRAIN).otherwise(VALIDATION)


def add_time_positions(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each timestamp's 0-based ``position`` and the ``distinct_times`` count, per ``by`` key.

    ``rows`` must be unique by key and time.
    """
    running_counts = add_running_sums(
        assign_day_blocks(rows, by), by, [TIME], {"position": lit(1)}
    )
    numbered = running_counts.withColumn("position", col("position") - 1)
    return numbered.withColumnRenamed("position_total", "distinct_times")


def get_distinct_times(spine: DataFrame) -> DataFrame:
    """Return the distinct timestamps across all regions, with their positions."""
    return add_time_positions(checkpoint(spine.select(TIME).distinct()))


def boundary_position(ratio: float) -> Column:
    """Return the position of the first timestamp after the training period.

    This counts distinct timestamps rather than rows, so no interval appears in both splits.
    """
    if not 0 <= ratio < 1:
        raise ValueError(
            f"A boundary needs a train ratio from 0 to below 1, not {ratio}"
        )
    return floor(col("distinct_times") * ratio)


def find_split_boundary(
    spine: DataFrame, ratio: float = TRAIN_RATIO
) -> datetime | None:
    """Return the first timestamp after the training period, or ``None`` if the spine is empty."""
    boundary_rows = (
        get_distinct_times(spine)
        .filter(col("position") == boundary_position(ratio))
        .collect()
    )
    return boundary_rows[0][TIME] if boundary_rows else None
