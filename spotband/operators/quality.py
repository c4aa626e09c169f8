"""Data quality checks for the input tables and for the feature matrix before training."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from spotband.columns import DAY, INTERVAL_KEY, REGION, TIME
from spotband.functions.times import day_of, interval_length, is_off_grid
from spotband.functions.values import constant, nan_to_null
from spotband.operators.intervals import (
    TRAIN,
    VALIDATION,
    has_interval_key,
    add_previous_interval,
)


def count_defects(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count rows with null keys, off-grid timestamps, missing values or duplicate keys per region."""
    has_missing_value = reduce(or_, (nan_to_null(name).isNull() for name in value_cols))
    has_null_key = reduce(or_, (F.col(name).isNull() for name in key_cols))
    key_counts = df.groupBy(*key_cols).agg(
        count("*").alias("copies"), count_if(has_missing_value).alias("missing")
    )
    return key_counts.groupBy(REGION).agg(
        F.sum("copies").alias("row_count"),
        _sum_where(has_null_key, F.col("copies")).alias("null_keys"),
        _sum_where(is_off_grid(TIME), F.col("copies")).alias("off_grid"),
        F.sum("missing").alias("missing_values"),
        _sum_where(~has_null_key, F.col("copies") - 1).alias("surplus_rows"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )


def compute_daily_coverage(
    prices: DataFrame, summaries: DataFrame, records: DataFrame
) -> DataFrame:
    """Count what the feature matrix joins would drop, duplicate or zero-fill, per region and day."""
    counts = _count_rows_per_interval(
        prices=prices, summaries=summaries, records=records
    )
    has_price = F.col("prices") > 0
    has_summary = F.col("summaries") > 0
    is_matched = has_price & has_summary
    return counts.groupBy(REGION, day_of(TIME).alias(DAY)).agg(
        count_if(is_matched).alias("matched"),
        count_if(has_price & ~has_summary).alias("price_only"),
        count_if(has_summary & ~has_price).alias("summary_only"),
        F.sum(F.col("prices") * F.col("summaries")).alias("joined_rows"),
        count_if(is_matched & (F.col("records") == 0)).alias("without_constraints"),
        _sum_where(~is_matched, F.col("records")).alias("dropped_records"),
    )


def find_gaps(prices: DataFrame, summaries: DataFrame) -> DataFrame:
    """Find gaps longer than one interval between consecutive joined timestamps in each region."""
    counts = _count_rows_per_interval(prices=prices, summaries=summaries)
    matched_df = counts.filter((F.col("prices") > 0) & (F.col("summaries") > 0)).select(
        *INTERVAL_KEY
    )
    gap_start = F.col("previous")[TIME]
    gap_length = F.col(TIME) - gap_start
    return (
        add_previous_interval(matched_df)
        .filter(gap_length > interval_length())
        .select(
            REGION,
            gap_start.alias("gap_start"),
            F.col(TIME).alias("gap_end"),
            gap_length.cast("bigint").alias("gap_seconds"),
        )
    )


def compare_splits(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Compare each feature's mean and non-zero share between the train and validation splits.

    ``shift`` is the difference in means, measured in training standard deviations. It is null for
    features that are constant in training, since a model cannot learn from them.
    """
    value = F.col("value")
    split_values = {
        split: when(F.col("split") == split, value) for split in (TRAIN, VALIDATION)
    }
    feature_values = array(*features.values()).cast("array<double>")
    feature_stats = (
        df.select("split", posexplode(feature_values).alias("place", "value"))
        .groupBy("place")
        .agg(
            *(avg(col).alias(f"{split}_mean") for split, col in split_values.items()),
            *(
                avg((col != 0).cast("int")).alias(f"{split}_active")
                for split, col in split_values.items()
            ),
            try_divide(
                avg(split_values[VALIDATION]) - avg(split_values[TRAIN]),
                stddev_pop(split_values[TRAIN]),
            ).alias("shift"),
        )
    )
    feature_name = constant(list(features), "array<string>")[F.col("place")]
    return feature_stats.select(feature_name.alias("feature"), "*").drop("place")


def _count_rows_per_interval(**tables: DataFrame) -> DataFrame:
    """Count each table's rows per interval, using a union and one aggregation to avoid join fan-out."""
    tagged_dfs = (
        df.filter(has_interval_key()).select(*INTERVAL_KEY, lit(i).alias("source"))
        for i, df in enumerate(tables.values())
    )
    counts = (
        count_if(F.col("source") == i).alias(name) for i, name in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy(*INTERVAL_KEY).agg(*counts)


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))
