"""Queries on the joined price and region summary series: features, lags, splits and weights."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from spotband.columns import ROW_KEY, TIME
from spotband.functions.categories import encode_status
from spotband.functions.regimes import SIX_REGIMES, THREE_REGIMES
from spotband.functions.times import calendar_features
from spotband.learning.settings import AGGRESSIVE_PRESET
from spotband.operators import intervals
from spotband.operators.spikes import count_spikes_around_boundary
from spotband.operators.weights import (
    balanced_weights,
    boost_class_weight,
    by_label,
    count_labels,
)
from spotband.plans.experiments import persistence_scores
from spotband.plans.matrix import build_encoded_spine
from spotband.queries import sql
from spotband.session import concurrently, make_scratch_path
from spotband.sources.sinks import write_parquet
from spotband.sources.tables import PRICES, SUMMARIES, load, load_tables

# Lag offsets in rows, corresponding to 5 minutes, 30 minutes and 1 day.
HORIZONS = (1, 6, 288)


def join_price_region(spark: SparkSession, folder: str) -> DataFrame:
    """Join prices to region summaries to build the spine for every feature matrix."""
    return intervals.join_price_region(*load_tables(spark, folder, PRICES, SUMMARIES))


SPINE_SQL = f"WITH {sql.SPINE} SELECT * FROM spine"


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spine with the price status encoded and missing values filled with 0."""
    return build_encoded_spine(*load_tables(spark, folder, PRICES, SUMMARIES))


ENCODED_SPINE_SQL = f"WITH {sql.SPINE}, {sql.ENCODED_SPINE} SELECT * FROM coded"


def interval_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute calendar features, the status code and both regime labels for each price row."""
    return PRICES.declared(load(spark, folder, PRICES)).select(
        "price_seq",
        *calendar_features(TIME),
        encode_status("price_status").alias("status_code"),
        THREE_REGIMES.label("rrp").alias("label_three"),
        SIX_REGIMES.label("rrp").alias("label_six"),
    )


INTERVAL_FEATURES_SQL = f"""SELECT price_seq, {sql.CALENDAR}, {sql.STATUS_CODE} AS status_code,
    {sql.scheme_label("3", "rrp")} AS label_three, {sql.scheme_label("6", "rrp")} AS label_six
FROM dispatch_price"""


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lagged price and demand at each row offset in ``HORIZONS``."""
    value_cols = ["rrp", "totaldemand"]
    lags = {f"back_{steps}": steps for steps in HORIZONS}
    spine_df = zero_fill(spark, folder).select(*ROW_KEY, *value_cols)
    lags_by_offset = map_from_arrays(lit(list(HORIZONS)), array(*lags))
    return (
        intervals.add_lag_features(spine_df, value_cols, lags)
        .select(*ROW_KEY, "rrp", explode(lags_by_offset).alias("steps", "earlier"))
        .filter(col("earlier").isNotNull())
        .select(
            *ROW_KEY,
            "steps",
            col("rrp").alias("target_rrp"),
            col("earlier")[TIME].alias("lag_time"),
            *(col("earlier")[name].alias(f"{name}_lag") for name in value_cols),
        )
    )


HORIZON_LAGS_SQL = f"""WITH {sql.SPINE}, {sql.ENCODED_SPINE}
SELECT price_seq, summary_seq, regionid, settlementdate, steps, rrp AS target_rrp,
    lag(settlementdate, steps) OVER series AS lag_time, lag(rrp, steps) OVER series AS rrp_lag,
    lag(totaldemand, steps) OVER series AS totaldemand_lag
FROM (SELECT *, unnest([1, 6, 288]) AS steps FROM coded)
WINDOW series AS (PARTITION BY steps, regionid ORDER BY {sql.TIME_ORDER})
QUALIFY lag_time IS NOT NULL"""


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Number the spine rows chronologically and write separate 80/20 train and validation sets."""
    df = intervals.chronological_split(join_price_region(spark, folder)).rows
    output = make_scratch_path(spark, "split")
    splits = {
        n: df.filter(col("split") == n) for n in (intervals.TRAIN, intervals.VALIDATION)
    }
    concurrently(
        spark,
        (partial(write_parquet, split_df, output, n) for n, split_df in splits.items()),
    )
    return df.select(*ROW_KEY, "position", "split")


SPLIT_SQL = f"""WITH {sql.SPINE}
SELECT price_seq, summary_seq, regionid, settlementdate,
    row_number() OVER (ORDER BY {sql.TIME_ORDER}) - 1 AS position,
    if(position < floor(0.8 * count(*) OVER ()), 'train', 'validation') AS split
FROM spine"""


def distinct_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Number the spine's distinct timestamps, from which the split boundary is chosen."""
    return intervals.get_distinct_times(join_price_region(spark, folder))


DISTINCT_TIMES_SQL = f"WITH {sql.BOUNDARY} SELECT * FROM times"


def split_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training cutoff timestamp and the spike count on each side of it."""
    return count_spikes_around_boundary(join_price_region(spark, folder))


BOUNDARY_SQL = f"""WITH {sql.BOUNDARY}
SELECT (SELECT count(*) FROM times) AS distinct_times, (FROM boundary) AS boundary,
    count(*) FILTER (settlementdate < (FROM boundary)) AS train_spikes,
    count(*) FILTER (settlementdate >= (FROM boundary)) AS later_spikes
FROM (SELECT DISTINCT regionid, settlementdate FROM spine WHERE rrp >= 300)"""


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each training row's regime label, class-balanced weight and spike-boosted weight."""
    spine_df = zero_fill(spark, folder).select(
        *ROW_KEY, THREE_REGIMES.label("rrp").alias("label")
    )
    labelled_df = intervals.drop_first_row_per_region(spine_df)
    train_df = intervals.chronological_split(labelled_df).rows.filter(
        col("split") == intervals.TRAIN
    )
    balanced = balanced_weights(count_labels(train_df))
    aggressive = boost_class_weight(
        balanced, THREE_REGIMES.top, AGGRESSIVE_PRESET.spike_weight
    )
    return train_df.select(
        *ROW_KEY,
        "label",
        by_label(balanced).alias("balanced_weight"),
        by_label(aggressive).alias("aggressive_weight"),
    )


_SPLIT_LAGS_CTES = f"""{sql.SPINE}, {sql.ENCODED_SPINE},
lagged AS (
    SELECT *, lag(rrp) OVER (PARTITION BY regionid ORDER BY {sql.TIME_ORDER}) AS lag_rrp
    FROM coded QUALIFY lag_rrp IS NOT NULL),
parts AS (
    SELECT *,
        row_number() OVER (ORDER BY {sql.TIME_ORDER}) <= floor(0.8 * count(*) OVER ()) AS trains
    FROM lagged)"""
CLASS_WEIGHTS_SQL = f"""WITH {_SPLIT_LAGS_CTES},
train AS (SELECT *, {sql.label("rrp")} AS label FROM parts WHERE trains)
SELECT price_seq, summary_seq, regionid, settlementdate, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
        AS balanced_weight,
    balanced_weight * if(label = 2, 5, 1) AS aggressive_weight
FROM train"""


def persistence_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the persistence baseline, which predicts no regime change, on the validation set."""
    return persistence_scores(zero_fill(spark, folder))


PERSISTENCE_SCORES_SQL = f"""WITH {_SPLIT_LAGS_CTES},
guesses AS (
    SELECT classes, {sql.scheme_label("classes", "rrp")} AS actual,
        {sql.scheme_label("classes", "lag_rrp")} AS guess
    FROM (SELECT *, unnest([3, 6]) AS classes FROM parts WHERE NOT trains)),
labels AS (SELECT classes, unnest(range(classes))::INT AS label FROM (VALUES (3), (6)) t(classes))
SELECT classes, label, count(*) FILTER (actual = label) AS support,
    count(*) FILTER (guess = label) AS predicted,
    count(*) FILTER (actual = label AND guess = label) AS hits, {sql.scores("predicted")}
FROM labels LEFT JOIN guesses USING (classes) GROUP BY classes, label"""
