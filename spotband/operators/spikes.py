"""Detect price spikes and rank constraints by total absolute marginal value during them."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    when,
)

from spotband.columns import INTERVAL_KEY, REGION, TIME
from spotband.functions.regimes import SPIKE_PRICE
from spotband.functions.times import interval_length
from spotband.functions.values import decimal_magnitude, wall_clock, zero_fill
from spotband.operators.intervals import (
    TRAIN_RATIO,
    boundary_position,
    current_prices,
    has_interval_key,
    add_time_positions,
    find_split_boundary,
    add_previous_interval,
)
from spotband.operators.joins import (
    broadcast_if_small,
    join_on_hash,
    join_with_auto_broadcast,
)
from spotband.operators.ordering import assign_day_blocks, add_running_sums
from spotband.session import checkpoint

TOP_K = 20


def count_spikes_around_boundary(
    spine: DataFrame, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Return a single row with the split boundary and the spike counts on either side of it."""
    times_and_spikes = _get_times_and_spikes(spine, SPIKE_PRICE)
    boundary = wall_clock(find_split_boundary(times_and_spikes, train_ratio))
    return times_and_spikes.agg(
        count_distinct(TIME).alias("distinct_times"),
        boundary.alias("boundary"),
        count_if(has_interval_key() & (col(TIME) < boundary)).alias("train_spikes"),
        count_if(has_interval_key() & (col(TIME) >= boundary)).alias("later_spikes"),
    )


def filter_training_spikes(
    spine: DataFrame, train_ratio: float = TRAIN_RATIO, min_price: float = SPIKE_PRICE
) -> tuple[DataFrame, Column]:
    """Return the distinct intervals before the split boundary with any joined price of at least
    ``min_price``, along with the predicate that selects rows before that boundary.
    """
    times_and_spikes = _get_times_and_spikes(spine, min_price)
    in_training = col(TIME) < wall_clock(
        find_split_boundary(times_and_spikes, train_ratio)
    )
    return times_and_spikes.where(has_interval_key() & in_training), in_training


def semi_join_spikes(records: DataFrame, spikes: DataFrame) -> DataFrame:
    """Return the records whose interval is in ``spikes``, including those with a null id."""
    return join_with_auto_broadcast(records, spikes, INTERVAL_KEY, "left_semi")


def filter_non_null_ids(records: DataFrame) -> DataFrame:
    """Drop records with a null constraint id, since they cannot be ranked."""
    return records.where(col("constraintid").isNotNull())


def filter_training_spike_records(
    spine: DataFrame,
    records: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    min_price: float = SPIKE_PRICE,
) -> DataFrame:
    """Return the records in spikes before the split boundary, so later prices cannot leak in."""
    spikes, in_training = filter_training_spikes(spine, train_ratio, min_price)
    return semi_join_spikes(records.where(in_training), spikes)


def sum_abs_by_key(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute ``score`` as the exact sum of absolute marginal values, so opposite signs do not cancel."""
    return records.groupBy(*key_cols).agg(
        F.sum(decimal_magnitude("marginalvalue")).alias("score")
    )


def rank_top_k(
    scores: DataFrame, k: int = TOP_K, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` ids by ``score`` per group, breaking ties by ascending id.

    Spark applies the rank limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("score"), "constraintid")
    other_cols = [name for name in scores.columns if name not in group_cols]
    return (
        scores.select(
            *group_cols, row_number().over(rank_window).alias("rank"), *other_cols
        )
        .where(col("rank") <= k)
        .withColumn("score", col("score").cast("double"))
    )


def rank_top_constraints(records: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank the top ``k`` constraint ids by total absolute marginal value."""
    return rank_top_k(sum_abs_by_key(filter_non_null_ids(records), ["constraintid"]), k)


def rank_top_constraints_approx(
    records: DataFrame, k: int = TOP_K, max_counters: int = 10_000
) -> DataFrame:
    """Approximate :func:`rank_top_constraints`, shuffling at most ``max_counters`` ids per task.

    Each task keeps a weighted Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).
    Scores are never overestimated, and are underestimated by at most the total weight divided by
    ``max_counters + 1``.
    """
    if max_counters < k:
        raise ValueError(
            "The sketch needs at least as many counters as ids are asked for"
        )

    def build_sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64")
        for batch in batches:
            counters = counters.add(
                batch.groupby("constraintid")["weight"].sum(), fill_value=0
            )
            if len(counters) > max_counters:
                top_counters = counters.nlargest(max_counters + 1)
                counters = (
                    top_counters.iloc[:max_counters] - top_counters.iloc[max_counters]
                )
        if len(counters):
            yield pd.DataFrame(
                {"constraintid": counters.index, "weight": counters.to_numpy()}
            )

    weight = F.abs(zero_fill("marginalvalue")).alias("weight")
    weights = filter_non_null_ids(records).select("constraintid", weight)
    sketches = weights.mapInPandas(build_sketch, "constraintid string, weight double")
    return rank_top_k(
        sketches.groupBy("constraintid").agg(F.sum("weight").alias("score")), k
    )


def rank_top_constraints_by_region(
    spine: DataFrame,
    records: DataFrame,
    k: int = TOP_K,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Rank each region's top ``k`` constraints during spikes before that region's split boundary."""
    max_prices = checkpoint(spine.groupBy(*INTERVAL_KEY).agg(F.max("rrp").alias("rrp")))
    training_spikes = (
        add_time_positions(max_prices, [REGION])
        .where(
            (col("position") < boundary_position(train_ratio))
            & (col("rrp") >= SPIKE_PRICE)
        )
        .select(*INTERVAL_KEY)
    )
    scores = (
        semi_join_spikes(filter_non_null_ids(records), training_spikes)
        .groupBy(REGION, "constraintid")
        .agg(
            F.sum(decimal_magnitude("marginalvalue")).alias("score"),
            count_distinct(TIME).alias("spike_intervals"),
        )
    )
    return rank_top_k(scores, k, [REGION])


def find_spike_episodes(
    prices: DataFrame, records: DataFrame, min_price: float = SPIKE_PRICE
) -> DataFrame:
    """Group consecutive spike intervals into episodes, each with its peak price and top constraint.

    The episode id is the running count of episode starts within the region (gaps and islands).
    """
    episode_keys = [REGION, "episode"]
    is_continuation = (col("previous.rrp") >= min_price) & (
        col(TIME) - col(f"previous.{TIME}") <= interval_length()
    )
    intervals = add_previous_interval(
        current_prices(prices).select(*INTERVAL_KEY, "rrp"), ["rrp"]
    )
    flagged_df = checkpoint(
        intervals.where(col("rrp") >= min_price).select(
            *INTERVAL_KEY, "rrp", when(is_continuation, 0).otherwise(1).alias("starts")
        )
    )
    blocked_df = assign_day_blocks(flagged_df, [REGION])
    numbered_df = add_running_sums(
        blocked_df, [REGION], [TIME], {"episode": col("starts")}
    )
    spikes = checkpoint(numbered_df.select(*episode_keys, TIME, "rrp"))

    episode_lookup = broadcast_if_small(spikes.drop("rrp"))
    spike_records = join_on_hash(
        filter_non_null_ids(records), episode_lookup, INTERVAL_KEY, "inner"
    )
    ranked_df = rank_top_k(
        sum_abs_by_key(spike_records, [*episode_keys, "constraintid"]), 1, episode_keys
    )
    episodes = spikes.groupBy(*episode_keys).agg(
        F.min(TIME).alias("start_time"),
        F.max(TIME).alias("end_time"),
        count("*").alias("intervals"),
        F.max("rrp").alias("peak_rrp"),
    )
    top_constraints = ranked_df.select(
        *episode_keys, col("constraintid").alias("top_constraintid")
    )
    return episodes.join(top_constraints, episode_keys, "left").drop("episode")


def _get_times_and_spikes(spine: DataFrame, min_price: float) -> DataFrame:
    """Return the distinct spike intervals, plus non-spike timestamps with a null region.

    Both the split boundary and the spikes derive from this result, so the spine join runs only once.
    """
    spike_region = when(col("rrp") >= min_price, col(REGION))
    return checkpoint(spine.select(spike_region.alias(REGION), TIME).distinct())
